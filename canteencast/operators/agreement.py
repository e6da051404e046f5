"""Agreement of manual head counts with sensor occupancy, per site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def mean_rank(value: str, key: str) -> Column:
    """Rank of a value within ``key``; equal values share their mean rank."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(key, value))
    return F.rank().over(Window.partitionBy(key).orderBy(value)) + (ties - 1) / 2.0


def head_count_agreement(latest: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Median ratio, median differences and rank correlation of the counts of one site on the same days.

    A site's pairs are bounded by the calendar, one for each day with both counts.
    """
    pairs = (latest.select("site_id", F.col("obs_date").alias("date"), "people").dropna()
             .join(snapshots.select("site_id", "date", F.col("people_1130").cast("double").alias("sensor")).dropna(), ["site_id", "date"])
             .withColumns({"rank_people": mean_rank("people", "site_id"), "rank_sensor": mean_rank("sensor", "site_id")}))
    difference = F.col("people") - F.col("sensor")
    spread = F.stddev_pop("rank_people") * F.stddev_pop("rank_sensor")
    return (pairs.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("days"), F.median(F.when(F.col("sensor") > 0, F.col("people") / F.col("sensor"))).alias("ratio"),
                 F.median(difference).alias("median_difference"), F.median(F.abs(difference)).alias("median_abs_difference"),
                 F.try_divide(F.covar_pop("rank_people", "rank_sensor"), spread).alias("rank_correlation")))


def on_sensor_scale(latest: DataFrame, agreement: DataFrame) -> DataFrame:
    """``(site_id, date, people, sensor_people)``: manual counts divided by their site's ratio, where it has one."""
    ratio = F.when(F.col("ratio") != 0, F.col("ratio"))
    return (latest.select("site_id", F.col("obs_date").alias("date"), "people").join(agreement.select("site_id", "ratio"), "site_id", "left")
            .select("site_id", "date", "people", (F.col("people") / F.coalesce(ratio, F.lit(1.0))).alias("sensor_people")))
