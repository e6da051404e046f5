"""Daily snapshots of occupancy at fixed local times, and day classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C

#: Snapshot times as local minute of day: 10:00, 11:30 and 12:20.
SNAPSHOT_MINUTES = {"people_1000": 600, "people_1130": 690, "people_1220": 740}
ANCHOR = "people_1220"


def snapshot_at(curves: DataFrame, minutes: dict[str, int] | None = None,
                anchor: str = ANCHOR) -> DataFrame:
    """One row per site and local day holding occupancy at exactly the given minutes.

    A day without a row at the anchor time is dropped; other absent times are NULL.
    This is an exact lookup, not a nearest-time one, so only rows at those minutes are read.
    """
    minutes = minutes or SNAPSHOT_MINUTES
    aggs = [F.max(F.when(F.col("minute_of_day") == m, F.col("occupancy"))).alias(name)
            for name, m in minutes.items()]
    aggs.append(F.max((F.col("minute_of_day") == minutes[anchor]).cast("int")).alias("_has_anchor"))
    return (curves.filter(F.col("minute_of_day").isin(*minutes.values())).groupBy("site_id", "date").agg(*aggs)
            .filter(F.col("_has_anchor") == 1).drop("_has_anchor"))


def daily_snapshots(curves: DataFrame, sales: DataFrame) -> DataFrame:
    """Snapshots joined with meals sold and the relative drops from 10:00."""
    snaps = snapshot_at(curves)
    joined = snaps.join(sales.select("site_id", "date", "meals_sold"), ["site_id", "date"], "left")
    return joined.select(
        "site_id", "date", "people_1000", "people_1130", "people_1220", "meals_sold",
        C.normalized_difference(F.col("people_1000"), F.col("people_1220")).alias("drop_1220"),
        C.normalized_difference(F.col("people_1000"), F.col("meals_sold")).alias("drop_meals"))


def classify_days(snapshots: DataFrame, threshold: float = 25, col: str = "people_1220") -> DataFrame:
    """``workday`` above the threshold; below it ``holiday`` on Monday to Friday and
    ``closed`` otherwise; NULL when equal or missing."""
    value = F.col(col)
    day_class = (F.when(value > threshold, F.lit("workday"))
                 .when((value < threshold) & C.is_weekday(F.col("date")), F.lit("holiday"))
                 .when(value < threshold, F.lit("closed")))
    return snapshots.select("site_id", "date", col, day_class.alias("day_class"))


def workday_curve_rows(curves: DataFrame, threshold: float = 25, col: str = ANCHOR) -> DataFrame:
    """Curve rows of work days (12:20 occupancy above the threshold).

    The day's 12:20 value is a window aggregate over ``(site_id, date)``, the
    partitioning the curves already have, so no second pass or join is needed.
    """
    day = Window.partitionBy("site_id", "date")
    anchor = F.max(F.when(F.col("minute_of_day") == SNAPSHOT_MINUTES[col], F.col("occupancy"))).over(day)
    return curves.withColumn("_anchor", anchor).filter(F.col("_anchor") > threshold).drop("_anchor")


def is_workday(col: str = ANCHOR, threshold: float = 25):
    """Condition on a snapshot row: classified ``workday``."""
    return F.col(col) > threshold


def workdays(snapshots: DataFrame, threshold: float = 25) -> DataFrame:
    """``(site_id, date)`` of days classified as workdays."""
    return (classify_days(snapshots, threshold).filter(F.col("day_class") == "workday")
            .select("site_id", "date"))
