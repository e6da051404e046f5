"""Intraday profiles, sampled day curves, same-weekday history and segment means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C

PROFILE_KEYS = ["site_id", "weekday", "minute_of_day"]


def intraday_profile(workday_curves: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of occupancy per site, weekday and minute
    of day, over the given work-day curve rows."""
    return (workday_curves.groupBy(*PROFILE_KEYS)
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("occupancy").alias("mean_occupancy"),
                 F.stddev_samp("occupancy").alias("sd_occupancy")))


def intraday_quantiles(workday_curves: DataFrame,
                       qs: tuple[float, ...] = (0.1, 0.25, 0.75, 0.9)) -> DataFrame:
    """Exact, linearly interpolated occupancy percentiles on the profile grain.

    Each group holds one value per work day, so its size is bounded by the calendar.
    """
    names = [f"q{int(round(q * 100)):02d}" for q in qs]
    agg = (workday_curves.groupBy(*PROFILE_KEYS)
           .agg(F.percentile(F.col("occupancy").cast("double"), F.array(*[F.lit(q) for q in qs])).alias("_q")))
    return agg.select(*PROFILE_KEYS, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sample_days(curves: DataFrame, n: int = 7, seed: int = 42) -> DataFrame:
    """Up to ``n`` distinct days per site and weekday, chosen by a seeded hash of the
    day (repeatable, independent of row order)."""
    days = curves.select("site_id", "weekday", "date").distinct()
    w = Window.partitionBy("site_id", "weekday").orderBy(F.xxhash64(F.lit(seed), "site_id", "date"), "date")
    return days.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select("site_id", "date")


def sample_day_curves(curves: DataFrame, n: int = 7, seed: int = 42) -> DataFrame:
    """The full intraday curves of the sampled days."""
    chosen = sample_days(curves, n, seed)
    return (curves.join(chosen, ["site_id", "date"], "left_semi")
            .select("site_id", "date", "ts", "minute_of_day", "occupancy"))


def same_weekday_history(curves: DataFrame, weeks: int = 4) -> DataFrame:
    """For each anchor day, the site's intraday rows 1..``weeks`` weeks earlier."""
    anchors = curves.select("site_id", "date").distinct()
    wanted = anchors.select(
        "site_id", F.col("date").alias("anchor_date"),
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("weeks_back"))
    wanted = wanted.withColumn("date", F.date_sub("anchor_date", F.col("weeks_back") * 7))
    rows = curves.select("site_id", "date", "ts", "minute_of_day", "occupancy")
    return (wanted.join(rows, ["site_id", "date"], "inner")
            .select("site_id", "anchor_date", F.col("weeks_back").cast("int").alias("weeks_back"),
                    "ts", "minute_of_day", "occupancy"))


def segment_means(workday_snapshots: DataFrame, calendar: DataFrame, origin: str = "2022-03-01") -> DataFrame:
    """Mean 11:30 head count and meals on the given work-day snapshots, overall and per
    segment.

    Every row is tagged with its segment of each dimension and exploded, so all
    dimensions are computed by a single aggregation.
    """
    from canteencast.sources.calendars import with_calendar_flags

    rows = with_calendar_flags(workday_snapshots, calendar, flags=["is_event"])
    dom = F.dayofmonth("date")
    wd = C.weekday(F.col("date"))
    def seg(dim: str, value):
        return F.struct(F.lit(dim).alias("dim"), value.cast("int").alias("value"))

    segments = F.array(
        seg("all", F.lit(0)),
        seg("month_third", F.round((dom - 5) / 11.0)),
        F.when(wd.between(0, 4), seg("weekday", wd)),
        seg("month", F.month("date")),
        seg("week", F.round(F.datediff("date", F.lit(origin).cast("date")) / 7.0)),
        F.when(wd.between(1, 3), seg("event", F.col("is_event"))))
    tagged = rows.select("site_id", "people_1130", "meals_sold",
                         F.explode(F.filter(segments, lambda s: s.isNotNull())).alias("s"))
    return (tagged.groupBy("site_id", F.col("s.dim").alias("dim"), F.col("s.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("people_1130").alias("mean_people"),
                 F.avg("meals_sold").alias("mean_meals")))
