"""Long-form hourly weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.sources import schemas


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan long-form weather CSV files with the declared schema."""
    return spark.read.schema(schemas.WEATHER_READINGS).option("header", True).csv(path)


def clean_weather(raw: DataFrame) -> DataFrame:
    """One row per ``(station_code, date, clock, parameter)``.

    Date and clock are taken as written at the stamp's fixed ``+0100`` offset (no
    summer-time shift); the value is the mean of the non-null repeated readings.
    """
    rows = raw.select(
        "station_code", "parameter", "value",
        F.try_to_date(F.substring("stamp", 1, 10), "yyyy-MM-dd").alias("date"),
        F.substring("stamp", 12, 5).alias("clock"))
    return (rows.filter(F.col("date").isNotNull())
            .groupBy("station_code", "date", "clock", "parameter")
            .agg(F.avg("value").alias("value")))
