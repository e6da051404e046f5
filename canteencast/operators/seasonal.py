"""Weekday series features: seasonal averages, lags, differences and rolling means.

A *series* is one site's Monday-to-Friday rows ordered by date (daily grain).  All
windows are partitioned by site (and weekday where the feature is same-weekday), so a
window partition holds at most one row per calendar day of one site: its size is
bounded by the span of history, never by the volume of sensor data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C

#: Smoothing factors of the same-weekday exponential average: 0.1, 0.2, ..., 1.0.
ALPHAS = [i / 10 for i in range(1, 11)]
CLOSED_FLOOR = 30.0
BASE_ALPHA = 0.2


def weekday_series(snapshots: DataFrame, value: str = "people_1130") -> DataFrame:
    """Monday-to-Friday snapshot rows as ``(site_id, date, y)``."""
    return (snapshots.filter(C.is_weekday(F.col("date")))
            .select("site_id", "date", F.col(value).cast("double").alias("y")))


def by_site() -> Window:
    return Window.partitionBy("site_id").orderBy("date")


def _ewma_fold(rows: Column, alpha: Column, floor: float) -> Column:
    """Fold the date-sorted same-weekday rows into ``[(date, y, ewma)]``.

    For day ``d`` with value ``y`` and average ``e`` at ``d - 7``: no row there gives
    NULL; ``y < floor`` gives ``e``; a missing ``e`` gives ``y``; otherwise
    ``alpha * y + (1 - alpha) * e``.  The value at ``d`` itself is never used.
    """
    out_type = "array<struct<date:date,y:double,ewma:double>>"
    init = F.struct(F.lit(None).cast("date").alias("prev_date"), F.lit(None).cast("double").alias("prev_y"),
                    F.lit(None).cast("double").alias("prev_e"), F.array().cast(out_type).alias("out"))

    def step(acc, x):
        gap = acc["prev_date"].isNull() | (x["date"] != F.date_add(acc["prev_date"], 7))
        e = (F.when(gap, F.lit(None).cast("double"))
             .when(acc["prev_y"] < floor, acc["prev_e"])
             .when(acc["prev_e"].isNull(), acc["prev_y"])
             .otherwise(alpha * acc["prev_y"] + (1 - alpha) * acc["prev_e"]))
        return F.struct(x["date"].alias("prev_date"), x["y"].alias("prev_y"), e.alias("prev_e"),
                        F.concat(acc["out"], F.array(F.struct(x["date"].alias("date"), x["y"].alias("y"),
                                                              e.alias("ewma"))))
                        .alias("out"))

    return F.aggregate(rows, init, step, lambda acc: acc["out"])


def _folded(series: DataFrame, alphas: list[float], floor: float) -> DataFrame:
    grouped = (series.groupBy("site_id", C.weekday(F.col("date")).alias("_wd"))
               .agg(F.array_sort(F.collect_list(F.struct("date", "y"))).alias("rows"))
               .withColumn("alpha", F.explode(F.array(*[F.lit(float(a)) for a in alphas]))))
    return grouped.select("site_id", "alpha", F.inline(_ewma_fold(F.col("rows"), F.col("alpha"), floor)))


def seasonal_ewma(series: DataFrame, alphas: list[float] | None = None,
                  floor: float = CLOSED_FLOOR) -> DataFrame:
    """Same-weekday exponential average of earlier weeks for each alpha (long form:
    one row per series row and alpha).  One shuffle groups each site's weekday rows
    (one row per week of history); the recurrence runs as a JVM-side fold."""
    folded = _folded(series, alphas or ALPHAS, floor)
    return folded.select("site_id", "date", "alpha", "ewma", C.safe_log(F.col("ewma")).alias("log_ewma"))


def with_base(series: DataFrame, alpha: float = BASE_ALPHA, floor: float = CLOSED_FLOOR) -> DataFrame:
    """The series rows with their seasonal average at one alpha:
    ``(site_id, date, y, base)``.  The fold carries ``y`` along, so no join back to the
    series is needed."""
    return _folded(series, [alpha], floor).select("site_id", "date", "y", F.col("ewma").alias("base"))


def base_average(series: DataFrame, alpha: float = BASE_ALPHA, floor: float = CLOSED_FLOOR) -> DataFrame:
    """The seasonal average at one alpha as ``(site_id, date, base)``."""
    return with_base(series, alpha, floor).drop("y")


def past_weeks_mean(series: DataFrame, weeks: int = 3) -> DataFrame:
    """Mean of the rows 7, 14, ... ``7 * weeks`` days earlier that exist; NULL if any of
    them has a NULL value or none exists."""
    w = (Window.partitionBy("site_id", C.weekday(F.col("date"))).orderBy(F.unix_date("date"))
         .rangeBetween(-7 * weeks, -7))
    n_rows, n_vals = F.count(F.lit(1)).over(w), F.count("y").over(w)
    value = F.when((n_rows > 0) & (n_rows == n_vals), F.avg("y").over(w))
    return series.select("site_id", "date", value.alias("past_weeks_mean"))


def fill_closed_days(based: DataFrame, floor: float = CLOSED_FLOOR) -> DataFrame:
    """Replace values under the floor by the seasonal average; log of the result.
    ``based`` is the output of :func:`with_base`."""
    joined = based
    filled = (F.when(F.col("y").isNull(), F.lit(None).cast("double"))
              .when(F.col("y") >= floor, F.col("y")).otherwise(F.col("base")))
    return joined.select("site_id", "date", filled.alias("filled_people"),
                         C.safe_log(filled).alias("log_people"))


def lagged_deviation(based: DataFrame, lags: int = 5) -> DataFrame:
    """``(y - base) / base`` on each of the ``lags`` previous rows of the site's series;
    ``based`` is the output of :func:`with_base`."""
    joined = based
    dev = F.try_divide(F.col("y") - F.col("base"), F.col("base"))
    w = by_site()
    return (joined.withColumn("_dev", dev)
            .select("site_id", "date", *[F.lag("_dev", k).over(w).alias(f"deviation_lag_{k}")
                                         for k in range(1, lags + 1)]))


#: Calendar lags in days, weekends included.
CALENDAR_LAGS = [1, 2, 3, 4, 5, 6, 7, 14, 21, 28]


def calendar_lags(snapshots: DataFrame, value: str = "people_1130",
                  lags: list[int] | None = None) -> DataFrame:
    """The value exactly ``k`` calendar days earlier (long form), by an equi-join on the
    shifted date."""
    lags = lags or CALENDAR_LAGS
    keys = snapshots.select("site_id", "date",
                            F.explode(F.array(*[F.lit(k) for k in lags])).alias("k"))
    keys = keys.withColumn("_src", F.date_sub("date", F.col("k")))
    values = snapshots.select("site_id", F.col("date").alias("_src"), F.col(value).alias("lag_value"))
    return (keys.join(values, ["site_id", "_src"], "left")
            .select("site_id", "date", F.col("k").cast("int").alias("k"), "lag_value"))


def rolling_features(targets: DataFrame, value: str = "log_people", n: int = 5, lags: int = 5) -> DataFrame:
    """Mean of the ``n`` previous rows (NULL unless all exist and are non-null), the
    gap of the value to it and that gap on the ``lags`` previous rows."""
    w = by_site()
    frame = w.rowsBetween(-n, -1)
    mean = F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))
    base = targets.withColumn("rolling_mean", mean).withColumn("gap", F.col(value) - F.col("rolling_mean"))
    return base.select("site_id", "date", "rolling_mean", "gap",
                       *[F.lag("gap", k).over(w).alias(f"gap_lag_{k}") for k in range(1, lags + 1)])


def ewma(targets: DataFrame, value: str = "log_people", alpha: float = 0.2) -> DataFrame:
    """Weight-normalised exponential mean of all earlier rows of a site's series:
    ``sum (1-a)^j y[t-1-j] / sum (1-a)^j`` over earlier non-null values, positions
    counting nulls.  A fold over the site's date-ordered rows keeps the running
    numerator and denominator (numerically stable for any series length)."""
    grouped = (targets.groupBy("site_id")
               .agg(F.array_sort(F.collect_list(F.struct("date", F.col(value).alias("y")))).alias("rows")))
    decay = 1.0 - alpha
    out_type = "array<struct<date:date,ewma:double>>"
    init = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"), F.array().cast(out_type).alias("out"))

    def step(acc, x):
        current = F.when(acc["den"] > 0, acc["num"] / acc["den"])
        num = acc["num"] * decay + F.coalesce(x["y"], F.lit(0.0))
        den = acc["den"] * decay + F.when(x["y"].isNotNull(), 1.0).otherwise(0.0)
        return F.struct(num.alias("num"), den.alias("den"),
                        F.concat(acc["out"], F.array(F.struct(x["date"].alias("date"), current.alias("ewma"))))
                        .alias("out"))

    return grouped.select("site_id", F.inline(F.aggregate("rows", init, step, lambda a: a["out"])))


#: Differencing orders (d, D) used in model identification.
DIFFERENCE_ORDERS = [(1, 0), (0, 1), (1, 1), (0, 2)]


def difference_series(targets: DataFrame, value: str = "log_people", period: int = 5,
                      orders: list[tuple[int, int]] | None = None) -> DataFrame:
    """Ordinary and seasonal differences by row position (long form per order)."""
    orders = orders or DIFFERENCE_ORDERS
    w = by_site()
    max_lag = max(d + D * period for d, D in orders)
    lagged = targets.select("site_id", "date", *[F.lag(value, k).over(w).alias(f"_l{k}") if k else
                                                 F.col(value).alias("_l0") for k in range(max_lag + 1)])

    def diff(d: int, D: int) -> Column:
        # Expand (1 - B)^d (1 - B^p)^D into lag coefficients.
        coeffs = {0: 1}
        for step in [1] * d + [period] * D:
            nxt: dict[int, int] = {}
            for lag, c in coeffs.items():
                nxt[lag] = nxt.get(lag, 0) + c
                nxt[lag + step] = nxt.get(lag + step, 0) - c
            coeffs = nxt
        total = None
        for lag, c in sorted(coeffs.items()):
            if c == 0:
                continue
            term = F.col(f"_l{lag}") * float(c)
            total = term if total is None else total + term
        return total

    parts = F.array(*[F.struct(F.lit(d).alias("d"), F.lit(D).alias("seasonal_d"), diff(d, D).alias("value"))
                      for d, D in orders])
    return lagged.select("site_id", "date", F.inline(parts))


def slice_series(series: DataFrame, start: int = 150, stop: int = 202) -> DataFrame:
    """Rows at zero-based positions ``start <= pos < stop`` of each site's series."""
    pos = (F.row_number().over(by_site()) - 1).cast("int")
    return (series.withColumn("pos", pos).filter((F.col("pos") >= start) & (F.col("pos") < stop))
            .select("site_id", "date", "pos", F.col("y").cast("bigint").alias("y")))
