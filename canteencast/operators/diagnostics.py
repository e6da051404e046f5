"""Series diagnostics per site: autocorrelation, partial autocorrelation, portmanteau
tests, unit-root test, residual quantiles and the least-squares autoregression.

Lagged products and moments are computed with window functions and aggregations;
only the per-site recursions (Durbin-Levinson over at most 41 values, the ADF lag
search over one site's daily series) run in grouped pandas functions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from canteencast.functions import stats
from canteencast.operators import linear
from canteencast.operators.seasonal import by_site

MAX_LAG = 40


def present_values(targets: DataFrame, value: str = "log_people") -> DataFrame:
    """Non-null values of each site's series, renumbered ``pos = 0..n-1``."""
    rows = targets.filter(F.col(value).isNotNull()).select("site_id", "date", F.col(value).alias("y"))
    return rows.withColumn("pos", F.row_number().over(by_site()) - 1)


def acf(values: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """``acf(k) = sum_t (y_t - m)(y_{t+k} - m) / sum_t (y_t - m)^2`` for
    ``k = 0..min(max_lag, n-1)``; NULL for every k when the sum of squares is 0."""
    site = Window.partitionBy("site_id")
    centred = (values.withColumn("n", F.count(F.lit(1)).over(site))
               .withColumn("d", F.col("y") - F.avg("y").over(site)))
    w = by_site()
    lagged = centred.select("site_id", "n", *[(F.col("d") * (F.lag("d", k).over(w) if k else F.col("d")))
                                              .alias(f"_p{k}") for k in range(max_lag + 1)])
    products = F.array(*[F.col(f"_p{k}") for k in range(max_lag + 1)])
    long = lagged.select("site_id", "n", F.posexplode(products).alias("lag", "prod"))
    sums = long.groupBy("site_id", "lag").agg(F.sum("prod").alias("s"), F.first("n").alias("n"))
    ss = Window.partitionBy("site_id")
    total = F.max(F.when(F.col("lag") == 0, F.col("s"))).over(ss)
    return (sums.filter(F.col("lag") <= F.least(F.lit(max_lag), F.col("n") - 1))
            .select("site_id", F.col("lag").cast("int").alias("lag"),
                    F.when(total != 0, F.col("s") / total).alias("acf"), "n"))


def pacf(acf_values: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Partial autocorrelation by Durbin-Levinson on the acf (Yule-Walker with
    autocovariances divided by n), lags ``0..min(max_lag, floor(n/2 - 1))``."""
    schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("lag", T.IntegerType()),
                           T.StructField("pacf", T.DoubleType())])

    def per_site(pdf: pd.DataFrame) -> pd.DataFrame:
        n = int(pdf["n"].iloc[0])
        k_max = min(max_lag, math.floor(n / 2 - 1))
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)[: k_max + 1] if k_max >= 0 else np.zeros(0)
        values = stats.durbin_levinson(r) if len(r) and not np.isnan(r).any() else np.full(len(r), np.nan)
        return pd.DataFrame({"site_id": pdf["site_id"].iloc[0], "lag": np.arange(len(r), dtype="int32"),
                             "pacf": values})

    return acf_values.groupBy("site_id").applyInPandas(per_site, schema)


def seasonal_residuals(targets: DataFrame, value: str = "log_people", period: int = 5) -> DataFrame:
    """``y - y[t - period]`` by row position, NULL rows dropped, renumbered."""
    e = F.col(value) - F.lag(value, period).over(by_site())
    rows = targets.select("site_id", "date", e.alias("y")).filter(F.col("y").isNotNull())
    return rows.withColumn("pos", F.row_number().over(by_site()) - 1)


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([stats.chi2_sf(a, int(b)) if pd.notna(a) and pd.notna(b) else np.nan
                      for a, b in zip(x, dof)], dtype="float64")


def ljung_box(residual_acf: DataFrame, lags: int = 5) -> DataFrame:
    """Ljung-Box and Box-Pierce statistics and chi-square p-values for ``h = 1..lags``."""
    rows = residual_acf.filter((F.col("lag") >= 1) & (F.col("lag") <= lags))
    cum = Window.partitionBy("site_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("n").cast("double")
    lb = n * (n + 2) * F.sum(F.col("acf") * F.col("acf") / (n - F.col("lag"))).over(cum)
    bp = n * F.sum(F.col("acf") * F.col("acf")).over(cum)
    out = rows.select("site_id", "lag", lb.alias("lb_stat"), bp.alias("bp_stat"))
    return out.select("site_id", "lag", "lb_stat", chi2_sf_udf("lb_stat", "lag").alias("lb_pvalue"),
                      "bp_stat", chi2_sf_udf("bp_stat", "lag").alias("bp_pvalue"))


@F.pandas_udf(T.DoubleType())
def normal_quantile_udf(p: pd.Series) -> pd.Series:
    return pd.Series([stats.normal_quantile(v) for v in p], dtype="float64")


def residual_qq(residuals: DataFrame, bins: int = 10) -> DataFrame:
    """Normal Q-Q points of the residuals, standardised values and their histogram bin
    (``bins`` equal-width bins from min to max, max in the last)."""
    site = Window.partitionBy("site_id")
    ranked = residuals.withColumn("rank", F.row_number().over(Window.partitionBy("site_id").orderBy("y", "date")))
    m, s = F.avg("y").over(site), F.stddev_samp("y").over(site)
    base = ranked.select("site_id", "rank", F.col("y").alias("residual"), m.alias("m"), s.alias("s"),
                         F.count(F.lit(1)).over(site).alias("n"))
    base = base.withColumn("z", F.when(F.col("s") > 0, (F.col("residual") - F.col("m")) / F.col("s")))
    zmin, zmax = F.min("z").over(site), F.max("z").over(site)
    width = zmax - zmin
    bin_ = F.when(width > 0, F.least(F.floor((F.col("z") - zmin) / width * bins) + 1, F.lit(bins)))
    theoretical = normal_quantile_udf(F.col("rank") / (F.col("n") + 1))
    return base.select("site_id", F.col("rank").cast("int").alias("rank"), "residual", "z",
                       theoretical.alias("theoretical"), (F.col("m") + F.col("s") * theoretical).alias("line"),
                       bin_.cast("int").alias("bin"))


#: 5% critical value of the Dickey-Fuller statistic with a constant and no trend.
ADF_CRITICAL_5PCT = -2.86


def adf_test(values: DataFrame) -> DataFrame:
    """Augmented Dickey-Fuller test per site with the lag order chosen by AIC on a
    common sample; ``stationary`` when the statistic is below the 5% critical value."""
    schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("used_lag", T.IntegerType()),
                           T.StructField("nobs", T.LongType()), T.StructField("stat", T.DoubleType()),
                           T.StructField("stationary", T.BooleanType())])

    def per_site(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("pos")["y"].to_numpy(dtype=float)
        site = pdf["site_id"].iloc[0]
        n = len(y)
        maxlag = int(math.floor(12 * (n / 100.0) ** 0.25))
        dy = np.diff(y)  # dy[t-1] = y[t] - y[t-1]

        def design(p: int, t0: int):
            ts = np.arange(t0, n)
            cols = [np.ones(len(ts)), y[ts - 1]] + [dy[ts - 1 - i] for i in range(1, p + 1)]
            return np.column_stack(cols), dy[ts - 1]

        empty = pd.DataFrame({"site_id": [site], "used_lag": [None], "nobs": [None], "stat": [None],
                              "stationary": [None]})
        if n - maxlag - 1 < maxlag + 3:
            return empty.astype({"used_lag": "Int32", "nobs": "Int64", "stat": "float64", "stationary": "boolean"})
        best_p, best_aic = 0, np.inf
        for p in range(maxlag + 1):
            x, target = design(p, maxlag + 1)
            _, rss, _ = stats.ols_with_se(x, target)
            ns = len(target)
            aic = ns * math.log(rss / ns) + 2 * x.shape[1] if rss > 0 else -np.inf
            if aic < best_aic:
                best_p, best_aic = p, aic
        x, target = design(best_p, best_p + 1)
        beta, _, se = stats.ols_with_se(x, target)
        stat = beta[1] / se[1] if se[1] > 0 else np.nan
        return pd.DataFrame({"site_id": [site], "used_lag": pd.array([best_p], dtype="Int32"),
                             "nobs": pd.array([len(target)], dtype="Int64"), "stat": [stat],
                             "stationary": pd.array([bool(stat < ADF_CRITICAL_5PCT) if np.isfinite(stat) else None],
                                                    dtype="boolean")})

    return values.select("site_id", "pos", "y").groupBy("site_id").applyInPandas(per_site, schema)


def autoregression(targets: DataFrame, value: str = "log_people", lags: int = 5, min_rows: int = 7) -> DataFrame:
    """Least-squares AR(``lags``) with a constant on first differences of the log target,
    with in-sample one-step fitted values and their level ``exp(fitted + previous log)``.

    The fit is a moments aggregation per site plus a tiny solve; fitted values are a
    join of the coefficients back onto the lag columns.
    """
    w = by_site()
    diffs = targets.select("site_id", "date", (F.col(value) - F.lag(value).over(w)).alias("x"),
                           F.lag(value).over(w).alias("prev_log"))
    rows = diffs.filter(F.col("x").isNotNull()).withColumn("pos", F.row_number().over(w) - 1)
    feats = [f"x_lag_{k}" for k in range(1, lags + 1)]
    rows = rows.withColumns({f: F.lag("x", k).over(w) for k, f in enumerate(feats, start=1)})
    rows = rows.filter(F.col("pos") >= lags)
    fits = linear.fit_ols(linear.moments(rows, ["site_id"], feats, "x"), ["site_id"], lags)
    fits = fits.filter(F.col("n") >= min_rows)
    scored = linear.predict(rows.join(fits.select("site_id"), "site_id", "left_semi"), fits, ["site_id"], feats,
                            "fitted")
    return scored.select("site_id", "date", "x", "fitted", F.exp(F.col("fitted") + F.col("prev_log")).alias("level"))


def seasonal_autoregression(targets: DataFrame, value: str = "log_people", lags: tuple[int, ...] = (1, 2, 3, 4, 5),
                            period: int = 5) -> DataFrame:
    """Autoregression on first differences of the log target with an effect for each place in the season.

    ``lags`` may be any positive numbers.  Fitted values are in-sample; they are the same whichever coefficients a site with
    redundant columns gets.  A site needs one row for each coefficient and one more.
    """
    w, lags = by_site(), sorted(set(lags))
    diffs = targets.select("site_id", "date", (F.col(value) - F.lag(value).over(w)).alias("x"),
                           F.lag(value).over(w).alias("prev_log"))
    rows = diffs.where("x is not null").withColumn("pos", F.row_number().over(w) - 1)
    effects = {f"season_{s}": (F.col("pos") % period == s).cast("double") for s in range(1, period)}
    terms = {f"x_lag_{k}": F.lag("x", k).over(w) for k in lags} | effects
    rows = rows.withColumns(terms).where(F.col("pos") >= lags[-1])
    fits = linear.fit_ols(linear.moments(rows, ["site_id"], list(terms), "x"), ["site_id"], len(terms), redundant=True)
    fits = fits.where(F.col("n") >= len(terms) + 2)
    scored = linear.predict(rows, fits, ["site_id"], list(terms), "fitted").where("fitted is not null")
    return scored.select("site_id", "date", "x", "fitted", F.exp(F.col("fitted") + F.col("prev_log")).alias("level"))
