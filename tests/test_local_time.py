"""Local times worked out by day equal those by the rules of the time zone."""

from pyspark.sql import functions as F

from canteencast.functions import columns as C
from canteencast.operators.local_time import with_local_time


def test_local_times_follow_the_zone(spark):
    """Every quarter of an hour around changes of the clocks, and days outside the covered years."""
    sites = spark.createDataFrame([(1, "Europe/Zurich"), (2, "America/St_Johns"), (3, "Asia/Kolkata"), (4, "Australia/Lord_Howe"), (5, "UTC")],
                                  "site_id long, time_zone string")
    starts = F.array(*[F.lit(day).cast("timestamp") for day in ("1995-03-25", "2009-12-31", "2022-03-12", "2022-03-26", "2022-10-01", "2022-10-29", "2039-12-30", "2045-07-01")])
    times = spark.range(1).select(F.explode(starts).alias("start")).select(
        F.explode(F.sequence("start", F.col("start") + F.expr("interval 3 days"), F.expr("interval 15 minutes"))).alias("ts"))
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = with_local_time(sites.select("site_id").crossJoin(times), sites)
            want = C.local_wall_clock(F.col("ts"), F.col("time_zone"))
            assert rows.count() == 5 * times.count()
            assert rows.where(~F.col("local_ts").eqNullSafe(want) | ~F.col("date").eqNullSafe(F.to_date(want))).isEmpty()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
