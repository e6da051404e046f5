"""Morning arrivals and lunch leavers per site and weekday, as known at 10:00."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C
from canteencast.operators.seasonal import by_site

#: Local hours before the same-day forecast is made.
KNOWN_HOURS = 10


def arrival_features(curves: DataFrame, snapshots: DataFrame, hours: int = KNOWN_HOURS, weeks: int = 3) -> DataFrame:
    """One row per Monday-to-Friday row of ``snapshots``.

    ``arrivals`` holds the entries of each local hour before ``hours``, NULL where an hour has no rows.  Leavers are the
    people gone between 10:00 and 12:20: those of the site's previous row, and those 1 to ``weeks`` weeks earlier to the day.
    """
    hour = F.floor(F.col("minute_of_day") / 60)
    entries = F.array(*[F.sum(F.when(hour == h, F.col("count_in"))).cast("long") for h in range(hours)])
    arrivals = (curves.where(F.col("minute_of_day") < 60 * hours)
                .groupBy("site_id", "date").agg(entries.alias("arrivals")))
    unknown = F.array_repeat(F.lit(None).cast("long"), hours)
    days = snapshots.where(C.is_weekday(F.col("date"))).select(
        "site_id", "date", (F.col("people_1000") - F.col("people_1220")).cast("long").alias("leavers"))
    by_day = Window.partitionBy("site_id").orderBy(F.unix_date("date"))
    past = [F.max("leavers").over(by_day.rangeBetween(-7 * week, -7 * week)).alias(f"leavers_week_{week}")
            for week in range(1, weeks + 1)]
    return (days.select("site_id", "date", F.lag("leavers").over(by_site()).alias("leavers_previous"), *past)
            .join(arrivals, ["site_id", "date"], "left")
            .select("site_id", "date", F.coalesce("arrivals", unknown).alias("arrivals"), "leavers_previous",
                    *[f"leavers_week_{week}" for week in range(1, weeks + 1)]))
