"""Local clock times of many rows.

Rules of a time zone are costly to apply to every row, and clocks change on few days.  So the difference to UTC is worked out once
for each zone and day; only rows of days with a change, and of days outside the covered years, go by the rules themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteencast.functions import columns as C

#: Days since 1970 for which differences are worked out: the years 2010 to 2039.
FIRST_DAY, LAST_DAY = 14_610, 25_566
DAY = 86_400


def day_offsets(sites: DataFrame) -> DataFrame:
    """``(time_zone, offsets)``: seconds from UTC to local time on each UTC day, NULL on days on which the clocks change."""
    def offset(day: Column) -> Column:
        midnight = F.timestamp_seconds(day * DAY)
        return (F.unix_seconds(F.from_utc_timestamp(midnight, F.col("time_zone"))) - F.unix_seconds(midnight)).cast("int")

    days = F.sequence(F.lit(FIRST_DAY).cast("long"), F.lit(LAST_DAY + 1).cast("long"))
    count = LAST_DAY - FIRST_DAY + 1
    return (sites.select("time_zone").distinct().withColumn("midnights", F.transform(days, offset))
            .select("time_zone", F.zip_with(F.slice("midnights", 1, count), F.slice("midnights", 2, count),
                                            lambda now, after: F.when(now == after, now)).alias("offsets")))


def with_local_time(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows of known sites with ``local_ts``, the site's wall-clock time at ``ts``, and its ``date``."""
    seconds = F.unix_seconds("ts")
    rows = (rows.join(sites.select("site_id", "time_zone"), "site_id").join(F.broadcast(day_offsets(sites)), "time_zone", "left")
            .withColumn("offset", F.get("offsets", (F.floor(seconds / DAY) - FIRST_DAY).cast("int"))))
    moved = F.expr("timestamp_ntz'1970-01-01'") + (F.unix_micros("ts") + F.col("offset") * F.lit(1_000_000).cast("long")) * F.expr("interval '0.000001' second")
    return rows.withColumns({
        "local_ts": F.coalesce(moved, C.local_wall_clock(F.col("ts"), F.col("time_zone"))),
        "date": F.coalesce(F.date_from_unix_date(F.floor((seconds + F.col("offset")) / DAY).cast("int")),
                           F.to_date(C.local_wall_clock(F.col("ts"), F.col("time_zone"))))}).drop("offsets", "offset")
