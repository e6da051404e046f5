"""People-to-meals regression: training rows, scaling, elastic net, holdout validation,
tuning, per-weekday fits and the walk-forward backtest.

Scalers are window aggregates over ``(site_id[, seed])`` partitions, fits are
moment aggregations (see :mod:`canteencast.operators.linear`), and tuning evaluates
every trial from the moments of each split's train and test rows, so no step
multiplies raw rows by the number of trials.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from canteencast.functions import columns as C
from canteencast.functions.linear_models import elastic_net_cd
from canteencast.operators import linear

TRAIN_CUTOFF = "2022-11-13"
SNAPSHOT_VALUES = ["people_1000", "people_1130", "people_1220", "meals_sold", "drop_1220", "drop_meals"]
#: Listed day kinds whose dates are left out of training.
EXCLUDED_KINDS = ("event", "holiday")
TERMS = ["intercept", "b", "b2"]
SEEDS = list(range(10))


def training_rows(flagged_snapshots: DataFrame, calendar_days: DataFrame,
                  cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Complete weekday snapshot rows (carrying their calendar flags, at least
    ``is_event``), exceptional dates removed, tagged ``split`` (train up to the cutoff,
    else test) and ``test_week``."""
    rows = flagged_snapshots.filter(C.is_weekday(F.col("date"))).dropna(subset=SNAPSHOT_VALUES)
    excluded = F.broadcast(calendar_days.filter(F.col("kind").isin(*EXCLUDED_KINDS))
                           .select(F.col("day").alias("date")).distinct())
    rows = rows.join(excluded, "date", "left_anti")
    cut = F.lit(cutoff).cast("date")
    return rows.withColumns({
        "weekday": C.weekday(F.col("date")).cast("int"),
        "split": F.when(F.col("date") <= cut, F.lit("train")).otherwise(F.lit("test")),
        "test_week": (F.col("date") > cut) & (F.col("date") < F.date_add(cut, 7)),
    })


def zscore(col: str, part: list[str], train: Column, out: str | None = None) -> Column:
    """``(x - mean) / sd`` with mean and population deviation over the train rows of the
    window partition ``part``; NULL when the deviation is 0."""
    w = Window.partitionBy(*part)
    x = F.col(col).cast("double")
    mean = F.avg(F.when(train, x)).over(w)
    sd = F.stddev_pop(F.when(train, x)).over(w)
    return F.when(sd != 0, (x - mean) / sd).alias(out or f"z_{col}")


def encode_features(rows: DataFrame) -> DataFrame:
    """Z-scored 10:00 and 11:30 counts (train statistics per site), one-hot weekday with
    every level kept, and the event flag."""
    train = F.col("split") == "train"
    return rows.select("site_id", "date",
                       zscore("people_1000", ["site_id"], train), zscore("people_1130", ["site_id"], train),
                       *[(F.col("weekday") == i).cast("int").alias(f"weekday_{i}") for i in range(5)],
                       F.col("is_event").cast("int").alias("is_event"), "split")


def polynomial_features(encoded: DataFrame) -> DataFrame:
    """Monomials up to degree two of ``a = z_people_1000`` and ``b = z_people_1130``, each
    z-scored again with its per-site train statistics."""
    terms = encoded.select("site_id", "date", "split",
                           F.col("z_people_1000").alias("a"), F.col("z_people_1130").alias("b"))
    terms = terms.withColumns({"a2": F.col("a") * F.col("a"), "ab": F.col("a") * F.col("b"),
                               "b2": F.col("b") * F.col("b")})
    train = F.col("split") == "train"
    return terms.select("site_id", "date", *[zscore(c, ["site_id"], train, c) for c in ["a", "b", "a2", "ab", "b2"]],
                        "split")


def meal_features(rows: DataFrame, part: list[str], train: Column, people: str = "people_1130") -> DataFrame:
    """Features of the people-to-meals model: ``b`` = z-scored head count (11:30 by
    default; 10:00 for the same-day model) and ``b2`` = its square z-scored again, both
    with the train statistics of ``part``.  A count that does not vary there has no effect: it is only centred."""
    first = rows.withColumn("b", _standardised(people, part, train))
    return first.withColumn("_bb", F.col("b") * F.col("b")).withColumn("b2", _standardised("_bb", part, train)).drop("_bb")


def fit_people_to_meals(rows: DataFrame, keys: list[str], alpha: float = 1.0, l1_ratio: float = 0.5,
                        params: DataFrame | None = None) -> DataFrame:
    """Elastic net of meals on ``b, b2`` per group of ``keys`` over the given rows; with
    ``params`` (keys, ``alpha``, ``l1_ratio``) each group uses its own penalty."""
    mom = linear.moments(rows, keys, ["b", "b2"], "meals_sold")
    if params is not None:
        mom = mom.join(params.select(*keys, "alpha", "l1_ratio"), keys)
        return linear.fit_elastic_net(mom, keys, 2, F.col("alpha"), F.col("l1_ratio"))
    return linear.fit_elastic_net(mom, keys, 2, alpha, l1_ratio)


def coefficients_long(fits: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group and term: intercept, b and b2."""
    terms = F.array(F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient")),
                    F.struct(F.lit("b").alias("term"), F.col("coef")[0].alias("coefficient")),
                    F.struct(F.lit("b2").alias("term"), F.col("coef")[1].alias("coefficient")))
    return fits.select(*keys, F.inline(terms))


def holdout_splits(train_rows: DataFrame, seeds: list[int] | None = None, test_share: float = 0.25) -> DataFrame:
    """Repeated stratified holdout: per seed and ``(site_id, weekday)`` stratum of ``n`` rows,
    ``ceil(test_share * n)`` rows chosen by a seeded hash are test, the rest train."""
    seeds = SEEDS if seeds is None else seeds
    rows = train_rows.select("site_id", "date", "weekday",
                             F.explode(F.array(*[F.lit(s) for s in seeds])).alias("seed"))
    stratum = Window.partitionBy("seed", "site_id", "weekday")
    ranked = rows.withColumn("_r", F.row_number().over(
        stratum.orderBy(F.xxhash64(F.col("seed"), F.col("site_id"), F.col("date")), "date")))
    n_test = F.ceil(F.count(F.lit(1)).over(stratum) * test_share)
    return ranked.select(F.col("seed").cast("int").alias("seed"), "site_id", "date",
                         F.when(F.col("_r") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("role"))


def split_rows(train_rows: DataFrame, splits: DataFrame, people: str = "people_1130") -> DataFrame:
    """Training rows per seed with their role and split-local features."""
    rows = splits.join(train_rows.select("site_id", "date", people, "meals_sold"), ["site_id", "date"])
    return meal_features(rows, ["site_id", "seed"], F.col("role") == "train", people)


def error_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    err = F.col("pred") - F.col("meals_sold")
    return (scored.filter(F.col("pred").isNotNull()).groupBy(*keys)
            .agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae")))


def validate_splits(train_rows: DataFrame, splits: DataFrame, alpha: float = 1.0,
                    l1_ratio: float = 0.5, people: str = "people_1130") -> tuple[DataFrame, DataFrame]:
    """Fit every split on its train rows and score its test and train rows.

    Returns ``(summary, fits)``: per site the seed-averaged test and train RMSE/MAE
    (``splits`` counts the splits that could be fitted; a site whose strata are too
    small to leave train rows has 0 and NULL errors), and per ``(site_id, seed)`` the
    fitted coefficients.
    """
    rows = split_rows(train_rows, splits, people)
    fits = fit_people_to_meals(rows.filter(F.col("role") == "train"), ["site_id", "seed"], alpha, l1_ratio)
    scored = linear.predict(rows, fits, ["site_id", "seed"], ["b", "b2"])
    per_split = error_metrics(scored, ["site_id", "seed", "role"])
    sites = splits.select("site_id").distinct()
    summary = (sites.join(per_split, "site_id", "left").groupBy("site_id")
               .agg(F.count_distinct("seed").cast("int").alias("splits"),
                    F.avg(F.when(F.col("role") == "test", F.col("rmse"))).alias("test_rmse"),
                    F.avg(F.when(F.col("role") == "test", F.col("mae"))).alias("test_mae"),
                    F.avg(F.when(F.col("role") == "train", F.col("rmse"))).alias("train_rmse"),
                    F.avg(F.when(F.col("role") == "train", F.col("mae"))).alias("train_mae")))
    return summary, fits


def halton(index: int, base: int) -> float:
    """Element ``index`` (1-based) of the van der Corput sequence in ``base``."""
    f, r = 1.0, 0.0
    while index > 0:
        f /= base
        r += f * (index % base)
        index //= base
    return r


def trial_grid(trials: int = 300, log_alpha: tuple[float, float] = (-3.0, 3.0)) -> list[tuple[int, float, float]]:
    """``(trial, alpha, l1_ratio)`` with ``ln(alpha)`` uniform on ``log_alpha`` and
    ``l1_ratio`` uniform on [0, 1], drawn as a two-dimensional Halton sequence so that
    the space is covered evenly and reproducibly."""
    lo, hi = log_alpha
    return [(t, math.exp(lo + (hi - lo) * halton(t + 1, 2)), halton(t + 1, 3)) for t in range(trials)]


def tune(train_rows: DataFrame, splits: DataFrame, trials: int = 300,
         log_alpha: tuple[float, float] = (-3.0, 3.0), people: str = "people_1130") -> DataFrame:
    """Mean test RMSE over the splits for every trial, per site; ``best`` marks the lowest
    loss (ties to the smaller trial number).

    Each split is reduced to the moments of its train rows (to fit) and of its test rows
    (to score), so a trial costs a tiny solve, independent of the number of rows.
    """
    rows = split_rows(train_rows, splits, people)
    keys = ["site_id", "seed"]
    train_m = linear.moments(rows.filter(F.col("role") == "train"), keys, ["b", "b2"], "meals_sold")
    test_m = linear.moments(rows.filter(F.col("role") == "test"), keys, ["b", "b2"], "meals_sold")
    return mean_losses(linear.search_elastic_net(train_m, test_m, keys, 2, trial_grid(trials, log_alpha)))


def mean_losses(scored: DataFrame) -> DataFrame:
    """Test RMSE of every trial per site, averaged over the splits; ``best`` marks the lowest."""
    loss = (scored.groupBy("site_id", "trial", "alpha", "l1_ratio").agg(F.avg(F.sqrt(F.col("sse") / F.col("n"))).alias("loss")))
    rank = Window.partitionBy("site_id").orderBy(F.col("loss").asc_nulls_last(), "trial")
    return loss.withColumn("best", F.row_number().over(rank) == 1)


def coefficient_summary(fits: DataFrame) -> DataFrame:
    """Mean of each coefficient over the split fits and its values in seed order."""
    long = coefficients_long(fits, ["site_id", "seed"])
    return (long.groupBy("site_id", "term")
            .agg(F.avg("coefficient").alias("mean_coefficient"),
                 F.array_sort(F.collect_list(F.struct("seed", "coefficient"))).alias("_v"))
            .select("site_id", "term", "mean_coefficient",
                    F.transform("_v", lambda s: s["coefficient"]).alias("values")))


def fit_by_weekday(snapshots: DataFrame, x: str = "people_1000", y: str = "people_1220") -> DataFrame:
    """Unpenalised ``y = intercept + slope * x`` per site and weekday with in-sample RMSE;
    NULL coefficients for fewer than two rows or constant ``x``."""
    rows = snapshots.filter(C.is_weekday(F.col("date")) & F.col(x).isNotNull() & F.col(y).isNotNull())
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    agg = (rows.groupBy("site_id", C.weekday(F.col("date")).cast("int").alias("weekday"))
           .agg(F.count(F.lit(1)).alias("n"), F.regr_sxx(yy, xx).alias("sxx"), F.regr_sxy(yy, xx).alias("sxy"),
                F.regr_syy(yy, xx).alias("syy"), F.regr_slope(yy, xx).alias("slope"),
                F.regr_intercept(yy, xx).alias("intercept")))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    rmse = F.sqrt(F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0)) / F.col("n"))
    return agg.select("site_id", "weekday", "n", F.when(ok, F.col("intercept")).alias("intercept"),
                      F.when(ok, F.col("slope")).alias("slope"), F.when(ok, rmse).alias("rmse"))


def _prefix_power_sums(snapshots: DataFrame) -> DataFrame:
    """Weekday rows with the 11:30 count ``p`` and meals, numbered per site by date, with
    running sums over the rows before each one: ``s_k = sum u^k`` (k = 0..4) and
    ``t_k = sum y u^k`` (k = 0..2), where ``u`` is ``p`` centred and scaled per site for
    numerical range only; ``distinct_before`` counts distinct ``p`` values before."""
    rows = (snapshots.filter(C.is_weekday(F.col("date")) & F.col("people_1130").isNotNull()
                             & F.col("meals_sold").isNotNull())
            .select("site_id", "date", F.col("people_1130").cast("double").alias("p"),
                    F.col("meals_sold").alias("actual")))
    site = Window.partitionBy("site_id")
    sd = F.stddev_pop("p").over(site)
    rows = rows.withColumn("u", (F.col("p") - F.avg("p").over(site)) / F.when(sd > 0, sd).otherwise(1.0))
    ordered = Window.partitionBy("site_id").orderBy("date")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    first_seen = F.row_number().over(Window.partitionBy("site_id", "p").orderBy("date")) == 1
    rows = rows.withColumn("_new", first_seen.cast("int")).withColumn("pos", F.row_number().over(ordered) - 1)
    u, y = F.col("u"), F.col("actual")
    sums = {f"s{k}": F.sum(u ** k if k else F.lit(1.0)).over(before) for k in range(5)}
    sums.update({f"t{k}": F.sum(y * (u ** k if k else F.lit(1.0))).over(before) for k in range(3)})
    sums["distinct_before"] = F.sum("_new").over(before)
    return rows.withColumns(sums)


def linear_backtest(snapshots: DataFrame, start: int = 150) -> DataFrame:
    """Walk-forward OLS of meals on ``1, p, p^2`` (p = 11:30 count): at each origin
    ``i >= start`` fit on the earlier rows and predict row ``i``.

    Least squares with an intercept is invariant to affine rescaling of ``p``, so the
    per-origin z-score needs no refit: running power sums over the rows before each
    origin (window aggregates) give the normal equations, solved in closed form.  ``p``
    is first centred and scaled per site for numerical range only.
    """
    rows = _prefix_power_sums(snapshots)
    s = [F.col(f"s{k}") for k in range(5)]
    t = [F.col(f"t{k}") for k in range(3)]

    def det3(m):
        return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
                - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
                + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))

    a = [[s[0], s[1], s[2]], [s[1], s[2], s[3]], [s[2], s[3], s[4]]]
    d = det3(a)
    betas = []
    for j in range(3):
        m = [[t[i] if k == j else a[i][k] for k in range(3)] for i in range(3)]
        betas.append(det3(m) / d)
    u = F.col("u")
    pred = betas[0] + betas[1] * u + betas[2] * u * u
    return (rows.filter(F.col("pos") >= start)
            .select("site_id", "date", "actual",
                    F.when(F.col("distinct_before") >= 3, pred).alias("pred")))


def _standardised_prefix_moments(pdf: pd.DataFrame):
    """For each origin row: the prefix-standardised moments of the people-to-meals
    features ``b`` (z-scored count) and ``b2`` (its square, z-scored again), their
    covariance with meals, the mean meal count, and the origin row's own ``b, b2``.

    All follow from the running power sums: with prefix moments ``M_k`` of ``u``, the
    central moments give ``E b^3`` and ``E b^4``; ``b2 = (b^2 - 1) / sqrt(E b^4 - 1)``.
    A feature with no spread on the prefix is the constant 0, as a standard scaler
    leaves it.
    """
    n = pdf["s0"].to_numpy(float)
    m1, m2, m3, m4 = (pdf[f"s{k}"].to_numpy(float) / n for k in range(1, 5))
    ybar = pdf["t0"].to_numpy(float) / n
    uy, uuy = pdf["t1"].to_numpy(float) / n, pdf["t2"].to_numpy(float) / n
    var = np.maximum(m2 - m1 * m1, 0.0)
    c3 = m3 - 3 * m1 * m2 + 2 * m1 ** 3
    c4 = m4 - 4 * m1 * m3 + 6 * m1 * m1 * m2 - 3 * m1 ** 4
    sd = np.sqrt(var)
    has_b = sd > 1e-12
    sd_safe = np.where(has_b, sd, 1.0)
    eb3 = np.where(has_b, c3 / sd_safe ** 3, 0.0)
    v2 = np.where(has_b, c4 / sd_safe ** 4 - 1.0, 0.0)
    has_b2 = v2 > 1e-12
    s2 = np.where(has_b2, np.sqrt(np.where(has_b2, v2, 1.0)), 1.0)
    cov_by = np.where(has_b, (uy - m1 * ybar) / sd_safe, 0.0)
    eb2y = np.where(has_b, (uuy - 2 * m1 * uy + m1 * m1 * ybar) / sd_safe ** 2, 0.0)
    cov_b2y = np.where(has_b2, (eb2y - ybar) / s2, 0.0)
    k = len(pdf)
    cxx = np.zeros((k, 2, 2))
    cxx[:, 0, 0] = np.where(has_b, 1.0, 0.0)
    cxx[:, 1, 1] = np.where(has_b2, 1.0, 0.0)
    cxx[:, 0, 1] = cxx[:, 1, 0] = np.where(has_b2, eb3 / s2, 0.0)
    cxy = np.column_stack([cov_by, cov_b2y])
    b_now = np.where(has_b, (pdf["u"].to_numpy(float) - m1) / sd_safe, 0.0)
    b2_now = np.where(has_b2, (b_now * b_now - 1.0) / s2, 0.0)
    return cxx, cxy, ybar, np.column_stack([b_now, b2_now])


def tune_linear_backtest(snapshots: DataFrame, start: int = 150, trials: int = 150,
                         log_alpha: tuple[float, float] = (-2.0, 2.0)) -> DataFrame:
    """Penalty search for the walk-forward people-to-meals model: for every trial, the
    RMSE over origins ``i >= start`` of the elastic net on ``b, b2`` fitted to the rows
    before ``i`` (features standardised on those rows) and scored on row ``i``.

    Each origin's standardised moments come from the running power sums of
    :func:`_prefix_power_sums`, so a fit costs a 2x2 solve and never revisits rows.
    Origins are spread over all cores; each task adds up squared errors per site and
    trial before the shuffle, so the shuffle carries one row per site, trial and task.
    """
    origins = _prefix_power_sums(snapshots).filter(F.col("pos") >= start)
    origins = origins.select("site_id", "pos", "u", "actual", *[f"s{k}" for k in range(5)],
                             *[f"t{k}" for k in range(3)])
    origins = origins.repartition(max(2 * origins.sparkSession.sparkContext.defaultParallelism, 1), "site_id", "pos")
    grid = trial_grid(trials, log_alpha)
    t_ids = np.array([t for t, _, _ in grid])
    t_alpha = np.array([a for _, a, _ in grid])
    t_l1 = np.array([l for _, _, l in grid])
    schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("trial", T.IntegerType()),
                           T.StructField("n", T.LongType()), T.StructField("sse", T.DoubleType())])

    def solve(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            cxx, cxy, ybar, x_now = _standardised_prefix_moments(pdf)
            k, m = len(pdf), len(grid)
            b = elastic_net_cd(np.repeat(cxx, m, axis=0), np.repeat(cxy, m, axis=0),
                               np.tile(t_alpha, k), np.tile(t_l1, k)).reshape(k, m, 2)
            pred = ybar[:, None] + np.einsum("kmj,kj->km", b, x_now)
            err2 = (pred - pdf["actual"].to_numpy(float)[:, None]) ** 2
            out = pd.DataFrame({"site_id": np.repeat(pdf["site_id"].to_numpy(), m),
                                "trial": np.tile(t_ids, k).astype("int32"), "sse": err2.ravel()})
            out = out.groupby(["site_id", "trial"], as_index=False).agg(n=("sse", "size"), sse=("sse", "sum"))
            yield out.astype({"n": "int64"})[["site_id", "trial", "n", "sse"]]

    params = F.array(*[F.struct(F.lit(t).alias("trial"), F.lit(a).alias("alpha"), F.lit(l).alias("l1_ratio"))
                       for t, a, l in grid])
    losses = (origins.mapInPandas(solve, schema).groupBy("site_id", "trial")
              .agg(F.sum("n").alias("origins"), F.sqrt(F.sum("sse") / F.sum("n")).alias("loss")))
    trial_params = losses.sparkSession.range(1).select(F.inline(params))
    rank = Window.partitionBy("site_id").orderBy(F.col("loss").asc_nulls_last(), "trial")
    return (losses.join(F.broadcast(trial_params), "trial")
            .select("site_id", "trial", "alpha", "l1_ratio", "origins", "loss")
            .withColumn("best", F.row_number().over(rank) == 1))


def people_to_meals_model(train_rows: DataFrame, alpha: float = 1.0, l1_ratio: float = 0.5,
                          params: DataFrame | None = None) -> DataFrame:
    """Per-site people-to-meals model with its scaler statistics, so that new head
    counts can be converted: ``m1, s1`` scale the count into ``b``; ``m2, s2`` scale
    ``b^2`` into ``b2``; then ``meals = intercept + c_b * b + c_b2 * b2``.  With ``params``
    each site uses its own penalty."""
    train = F.lit(True)
    rows = meal_features(train_rows, ["site_id"], train)
    stats = (train_rows.groupBy("site_id")
             .agg(F.avg(F.col("people_1130").cast("double")).alias("m1"),
                  F.stddev_pop(F.col("people_1130").cast("double")).alias("s1")))
    b = rows.select("site_id", (F.col("b") * F.col("b")).alias("bb")).groupBy("site_id").agg(
        F.avg("bb").alias("m2"), F.stddev_pop("bb").alias("s2"))
    fits = fit_people_to_meals(rows, ["site_id"], alpha, l1_ratio, params)
    return (stats.join(b, "site_id").join(fits, "site_id")
            .select("site_id", "m1", "s1", "m2", "s2", "intercept", F.col("coef")[0].alias("c_b"),
                    F.col("coef")[1].alias("c_b2")))


def predict_meals(df: DataFrame, model: DataFrame, people: str, out: str = "meals_pred") -> DataFrame:
    """Convert a head-count column into predicted meals with :func:`people_to_meals_model`."""
    joined = df.join(model, "site_id", "left")
    b = (F.col(people) - F.col("m1")) / F.when(F.col("s1") != 0, F.col("s1")).otherwise(1.0)
    b2 = (b * b - F.col("m2")) / F.when(F.col("s2") != 0, F.col("s2")).otherwise(1.0)
    pred = F.col("intercept") + F.col("c_b") * b + F.col("c_b2") * b2
    return joined.withColumn(out, pred).drop("m1", "s1", "m2", "s2", "intercept", "c_b", "c_b2")


#: Calendar days back whose 12:20 count and drop from 10:00 feed the one-weekday model.
ONE_WEEKDAY_LAGS = [1, 2, 3, 4, 5, 6, 7, 14, 21]


def one_weekday_features(lags: list[int] | None = None) -> list[str]:
    """Feature names of the one-weekday model: the 10:00 count, then the 12:20 count and
    the relative drop from 10:00 to 12:20 on each lag day."""
    lags = ONE_WEEKDAY_LAGS if lags is None else lags
    return (["people_1000"] + [f"people_1220_{k}d_ago" for k in lags]
            + [f"drop_1220_{k}d_ago" for k in lags])


def one_weekday_rows(snapshots: DataFrame, lags: list[int] | None = None, threshold: float = 25) -> DataFrame:
    """Work-day rows (12:20 count above ``threshold``, Monday to Friday) with the 12:20
    label, the weekday and every feature present.

    A lag value is the snapshot exactly k calendar days earlier, weekends included;
    a day without a snapshot gives NULL, and rows with any NULL feature are dropped.
    The range windows run over one site's daily rows, bounded by the calendar.
    """
    lags = ONE_WEEKDAY_LAGS if lags is None else lags
    by_day = Window.partitionBy("site_id").orderBy(F.unix_date("date"))
    lagged = snapshots.select(
        "site_id", "date", "people_1000", "people_1220",
        *[F.max("people_1220").over(by_day.rangeBetween(-k, -k)).alias(f"people_1220_{k}d_ago") for k in lags],
        *[F.max("drop_1220").over(by_day.rangeBetween(-k, -k)).alias(f"drop_1220_{k}d_ago") for k in lags])
    complete = F.lit(True)
    for c in one_weekday_features(lags):
        complete = complete & F.col(c).isNotNull()
    return (lagged.filter(C.is_weekday(F.col("date")) & (F.col("people_1220") > threshold) & complete)
            .withColumn("weekday", C.weekday(F.col("date")).cast("int")))


def _standardised(col: str, part: list[str], train: Column) -> Column:
    """``(x - mean) / sd`` with the train rows' mean and population deviation per
    ``part``; a constant feature is only centred (its scale is taken as 1)."""
    w = Window.partitionBy(*part)
    x = F.col(col).cast("double")
    sd = F.stddev_pop(F.when(train, x)).over(w)
    return ((x - F.avg(F.when(train, x)).over(w)) / F.when(sd > 0, sd).otherwise(F.lit(1.0))).alias(col)


def tune_one_weekday(rows: DataFrame, trials: int = 1000, log_alpha: tuple[float, float] = (-3.0, 2.0),
                     seed: int = 0, lags: list[int] | None = None) -> DataFrame:
    """Elastic net of the 12:20 count on the one-weekday features, one model per site
    and weekday, on one seeded 75/25 split; every trial's test RMSE, ``best`` marking
    the lowest (ties to the smaller trial number).

    Features are standardised with each group's train statistics.  Train and test rows
    are reduced to moments once; each trial is a small solve on the train moments and
    is scored on the test moments, so 1000 trials make no extra pass over the rows.
    """
    features = one_weekday_features(lags)
    part = ["site_id", "weekday"]
    splits = holdout_splits(rows, seeds=[seed]).drop("seed")
    keyed = splits.join(rows, ["site_id", "date"])
    train = F.col("role") == "train"
    scaled = keyed.select(*part, "role", "people_1220", *[_standardised(c, part, train) for c in features])
    train_m = linear.moments(scaled.filter(train), part, features, "people_1220")
    test_m = linear.moments(scaled.filter(~train), part, features, "people_1220")
    scored = linear.search_elastic_net(train_m, test_m, part, len(features), trial_grid(trials, log_alpha))
    rank = Window.partitionBy(*part).orderBy(F.col("loss").asc_nulls_last(), "trial")
    return (scored.select(*part, "trial", "alpha", "l1_ratio", F.col("n").alias("test_rows"),
                          F.sqrt(F.col("sse") / F.col("n")).alias("loss"))
            .withColumn("best", F.row_number().over(rank) == 1))
