"""Small table-level helpers used when preparing model inputs: projections, weekday and
date-range filters, exclusions, log transforms, period buckets and trial selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C


def select_features(df: DataFrame, numeric: list[str], categorical: list[str] = (), flags: list[str] = (),
                    label: str | None = None, keys: list[str] | None = None) -> DataFrame:
    """Project the key columns, a model's inputs and its label."""
    keys = keys or ["site_id", "date"]
    cols = [*keys, *numeric, *categorical, *flags] + ([label] if label else [])
    return df.select(*dict.fromkeys(cols))


def filter_weekdays(df: DataFrame, days: tuple[int, ...] = (0, 1, 2, 3, 4), date_col: str = "date") -> DataFrame:
    """Keep rows whose date falls on the given weekdays (0 = Monday)."""
    return df.filter(C.weekday(F.col(date_col)).isin(*days))


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any column, or in ``subset`` only."""
    return df.dropna(how="any", subset=subset)


def split_by_date(df: DataFrame, cutoff: str, date_col: str = "date") -> DataFrame:
    """Tag rows ``train`` up to and including ``cutoff`` and ``test`` after it."""
    cut = F.lit(cutoff).cast("date")
    return df.withColumn("split", F.when(F.col(date_col) <= cut, F.lit("train")).otherwise(F.lit("test")))


def between_dates(df: DataFrame, lo: str, hi: str, date_col: str = "date") -> DataFrame:
    """Rows strictly between ``lo`` and ``hi``."""
    return df.filter((F.col(date_col) > F.lit(lo).cast("date")) & (F.col(date_col) < F.lit(hi).cast("date")))


def exclude_dates(df: DataFrame, dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Remove rows on listed dates of exceptional days."""
    listed = dates.select(F.col(dates.columns[0]).alias("_x")).distinct()
    return df.join(listed, F.col(date_col) == F.col("_x"), "left_anti")


def to_log(df: DataFrame, cols: list[str], prefix: str = "log_") -> DataFrame:
    """Natural log of each column (NULL for non-positive values)."""
    return df.withColumns({f"{prefix}{c}": C.safe_log(F.col(c)) for c in cols})


def from_log(df: DataFrame, cols: list[str], prefix: str = "exp_") -> DataFrame:
    """``exp`` of each column, with no bias correction."""
    return df.withColumns({f"{prefix}{c}": F.exp(F.col(c)) for c in cols})


def period_buckets(df: DataFrame, origin: str = "2022-03-01", date_col: str = "date") -> DataFrame:
    """Month, week counted from ``origin`` (``round(days / 7)``, not the ISO week) and
    month third (``round((day - 5) / 11)``: 0 for days 1-10, 1 for 11-21, 2 after)."""
    d = F.col(date_col)
    return df.withColumns({
        "month": F.month(d),
        "week": F.round(F.datediff(d, F.lit(origin).cast("date")) / 7.0).cast("int"),
        "month_third": F.round((F.dayofmonth(d) - 5) / 11.0).cast("int"),
    })


def undo_log_difference(df: DataFrame, pred: str, log_col: str, out: str = "level_pred") -> DataFrame:
    """Level forecast ``exp(predicted difference + previous actual log)`` along each
    site's series."""
    w = Window.partitionBy("site_id").orderBy("date")
    return df.withColumn(out, F.exp(F.col(pred) + F.lag(log_col).over(w)))


def best_trials(trials: DataFrame, metric: str, by: list[str], k: int = 1, below: float | None = None,
                order_col: str = "trial") -> DataFrame:
    """The ``k`` lowest-``metric`` trials per group (ties to the smaller ``order_col``), or,
    with ``below``, every trial under that cut."""
    if below is not None:
        return trials.filter(F.col(metric) < below)
    rank = Window.partitionBy(*by).orderBy(F.col(metric).asc_nulls_last(), order_col)
    return trials.withColumn("_r", F.row_number().over(rank)).filter(F.col("_r") <= k).drop("_r")


def clock_columns(df: DataFrame, local_ts: str = "local_ts") -> DataFrame:
    """Local date, minute of day, decimal hour, weekday number and name."""
    ts: Column = F.col(local_ts)
    d = F.to_date(ts)
    return df.withColumns({"date": d, "minute_of_day": C.minute_of_day(ts), "decimal_hour": C.decimal_hour(ts),
                           "weekday": C.weekday(d), "weekday_name": C.weekday_name(d)})
