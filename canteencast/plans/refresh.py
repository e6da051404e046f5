"""The daily refresh: every stored stage brought up to date with all deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.plans import features, ingest, occupancy

#: Stage, job, column with the time or day of a row, and the column that the report adds up.
STAGES = [
    ("flow", ingest.clean_flow_counts, "ts", "count_in"),
    ("sales", ingest.clean_meal_sales, "date", "meals_sold"),
    ("counts", ingest.latest_head_counts, "obs_date", "people"),
    ("occupancy", occupancy.occupancy_curves, "date", "count_in"),
    ("snapshots", occupancy.daily_snapshots, "date", "people_1130"),
    ("serving", features.serving_features, "date", "log_people"),
]


def refresh_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take all new deliveries into the stages, and report rows, sites and a total for each stage and month."""
    def report(stage: str, table: DataFrame, when: str, value: str) -> DataFrame:
        return (table.groupBy(F.trunc(when, "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("site_id").alias("sites"), F.sum(value).cast("double").alias("total"))
                .select(F.lit(stage).alias("stage"), "month", "rows", "sites", "total"))

    return reduce(DataFrame.unionByName, [report(stage, job(spark, data_dir), when, value) for stage, job, when, value in STAGES])
