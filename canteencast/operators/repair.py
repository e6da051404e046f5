"""Running occupancy with the faults of door sensors repaired.

A count is missing where an installed sensor delivered nothing or no number, and impossible where it is negative or far above
what the sensor records otherwise.  Such a count is replaced by what the sensor usually records at that time of the week, raised
or lowered by how busy the site was on that day as far as it is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C
from canteencast.operators.local_time import with_local_time

COUNTS = ["count_in", "count_out"]
#: A count is impossible above this many times the sensor's busiest intervals, and some people more.
FAR_ABOVE = 4
SPARE_PEOPLE = 20
#: Share of a sensor's intervals below its busiest ones: about one interval in every two days is busier.
BUSY_SHARE = 0.998
#: Minutes that share one usual count.
SLOT_MINUTES = 30
#: People added to both sides when a day is compared with a usual one, so that a few people don't make a quiet day a busy one.
STEADY_PEOPLE = 10


def sensor_intervals(clean_flow: DataFrame, sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per sensor and interval, delivered or not, on each local date on which the site has any delivered row.

    ``expected`` tells whether the sensor was installed then.  A site without sensors at some time has rows without a sensor.
    """
    key = ["site_id", "date", "sensor_id", "ts", "minute_of_day"]
    minute = C.minute_of_day(F.col("local_ts")).alias("minute_of_day")
    local = with_local_time(clean_flow, sites)
    got = local.select(*key[:-1], minute, *COUNTS, F.lit(True).alias("delivered"), F.lit(True).alias("expected"))
    midnights = [F.convert_timezone(F.col("time_zone"), F.current_timezone(), F.date_add("day", days).cast("timestamp_ntz")).cast("timestamp")
                 for days in (0, 1)]
    hour = F.expr("interval 1 hour")
    # Few rows become many here, so they are dealt out to all cores.  An hour more on both sides, as clocks may change at
    # midnight; the local date decides.
    days = (local.select("site_id", "time_zone", F.col("date").alias("day")).distinct()
            .repartition(4 * clean_flow.sparkSession.sparkContext.defaultParallelism, "site_id", "day")
            .select("site_id", "day", F.explode(F.sequence(midnights[0] - hour, midnights[1] + hour, F.expr("interval 5 minutes"))).alias("ts")))
    marks = (with_local_time(days, sites).where("date = day").select("site_id", "date", "ts", minute)
             .join(F.broadcast(sensors.select("site_id", "sensor_id", "installed_at", "removed_at")), "site_id", "left"))
    installed = (F.col("ts") >= F.col("installed_at")) & (F.col("removed_at").isNull() | (F.col("ts") < F.col("removed_at")))
    marks = marks.select(*key, *[F.lit(None).cast("long").alias(c) for c in COUNTS],
                         F.lit(False).alias("delivered"), F.coalesce(installed, F.lit(False)).alias("expected"))
    return (got.unionByName(marks).groupBy(*key[:-1])
            .agg(F.first("minute_of_day").alias("minute_of_day"), *[F.max(c).alias(c) for c in (*COUNTS, "delivered", "expected")]))


def without_impossible(intervals: DataFrame) -> DataFrame:
    """Set counts to NULL that are negative or far above the sensor's others."""
    limits = intervals.where("delivered").groupBy("sensor_id").agg(
        *[(F.percentile_approx(c, BUSY_SHARE, 10_000) * FAR_ABOVE + SPARE_PEOPLE).alias(f"most_{c}") for c in COUNTS])
    rows = intervals.join(F.broadcast(limits), "sensor_id", "left")
    return rows.withColumns({c: F.when(F.col(c).between(0, F.col(f"most_{c}")), F.col(c)) for c in COUNTS}).drop(*[f"most_{c}" for c in COUNTS])


def fill_counts(intervals: DataFrame) -> DataFrame:
    """Replace missing counts of expected intervals; counts of other intervals without a delivered row are 0."""
    key = ["sensor_id", "weekday", "slot"]
    rows = intervals.withColumns({"weekday": C.weekday(F.col("date")), "slot": F.floor(F.col("minute_of_day") / SLOT_MINUTES)})
    usual = rows.where("delivered").groupBy(*key).agg(*[F.avg(c).alias(f"usual_{c}") for c in COUNTS])
    day = Window.partitionBy("site_id", "date")
    known = [F.sum(sum(F.when(F.col(c).isNotNull(), F.coalesce(F.col(f"{prefix}{c}"), F.lit(0.0))).otherwise(0.0) for c in COUNTS)).over(day)
             for prefix in ("", "usual_")]
    rows = rows.join(usual, key, "left").withColumn("busy", (known[0] + STEADY_PEOPLE) / (known[1] + STEADY_PEOPLE))
    fill = {c: F.coalesce(F.col(c).cast("double"), F.when(F.col("expected"), F.col(f"usual_{c}") * F.col("busy")), F.lit(0.0)) for c in COUNTS}
    return rows.withColumns(fill).select(*intervals.columns)


def repaired_occupancy(clean_flow: DataFrame, sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """``(site_id, ts, date, minute_of_day, occupancy, delivered)`` for every five minutes of the local dates with delivered rows.

    ``occupancy`` starts from 0 on each local day and is never negative.  ``delivered`` tells whether any sensor has a row.
    """
    intervals = sensor_intervals(clean_flow, sensors, sites).checkpoint()
    site = (fill_counts(without_impossible(intervals)).groupBy("site_id", "date", "ts")
            .agg(F.first("minute_of_day").alias("minute_of_day"), F.max("delivered").alias("delivered"),
                 (F.sum("count_in") - F.sum("count_out")).alias("change")))
    so_far = Window.partitionBy("site_id", "date").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return site.select("site_id", "ts", "date", "minute_of_day", F.greatest(F.sum("change").over(so_far), F.lit(0.0)).alias("occupancy"), "delivered")
