"""Calendars: listed days (events, holidays) and date ranges (school vacations)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of listed days that become flag columns, with the column each one sets.
DAY_KINDS = {
    "event": "is_event",
    "holiday": "is_holiday",
    "holiday_adjacent": "is_holiday_adjacent",
    "regional_holiday": "is_regional_holiday",
}
FLAG_COLUMNS = [*DAY_KINDS.values(), "is_vacation"]


def range_days(ranges: DataFrame) -> DataFrame:
    """One row per date inside a listed range, both ends included; a range entered
    backwards covers the dates between its two ends."""
    lo = F.least("range_start", "range_end")
    hi = F.greatest("range_start", "range_end")
    return ranges.select(F.explode(F.sequence(lo, hi)).alias("date"), "kind")


def calendar_by_date(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """One flag row per date that is listed or lies in a range.

    Its size is bounded by the calendar's span (one row per date), not by the data,
    so joins may broadcast it.
    """
    listed = days.select(F.col("day").alias("date"), "kind", F.lit(False).alias("in_range"))
    spans = range_days(ranges).withColumn("in_range", F.lit(True))
    both = listed.unionByName(spans)
    flags = [F.max(((F.col("kind") == kind) & ~F.col("in_range")).cast("int")).alias(col)
             for kind, col in DAY_KINDS.items()]
    flags.append(F.max(((F.col("kind") == "vacation") & F.col("in_range")).cast("int")).alias("is_vacation"))
    return both.groupBy("date").agg(*flags)


def with_calendar_flags(df: DataFrame, calendar: DataFrame, date_col: str = "date",
                        flags: list[str] | None = None) -> DataFrame:
    """Left-join calendar flags on ``date_col``; dates not listed get 0."""
    flags = flags or FLAG_COLUMNS
    cal = F.broadcast(calendar.select(F.col("date").alias("_cal_date"), *flags))
    joined = df.join(cal, F.col(date_col) == F.col("_cal_date"), "left").drop("_cal_date")
    return joined.withColumns({f: F.coalesce(F.col(f), F.lit(0)) for f in flags})
