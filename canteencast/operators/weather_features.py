"""Daily weather features per station from the clean hourly table.

Station series are at daily grain (one row per station and day), so the windows
that run along a station's dates hold a few hundred rows per year each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NOON = "12:00"
MORNING_RAIN_CLOCKS = ("10:00", "11:00", "12:00")


def weather_at(clean: DataFrame, picks: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per station and day with any reading; each output column is the value of
    one ``(parameter, clock)`` pair, NULL when absent.  One conditional aggregation
    serves all picks."""
    aggs = [F.max(F.when((F.col("parameter") == p) & (F.col("clock") == c), F.col("value"))).alias(name)
            for name, (p, c) in picks.items()]
    return clean.groupBy("station_code", "date").agg(*aggs)


def noon_weather(clean: DataFrame, window_days: int = 10) -> DataFrame:
    """Noon temperature carried forward over missing days, its deviation from the mean of
    the last ``window_days`` station rows (this one included) and noon rain minutes."""
    daily = weather_at(clean, {"temperature_raw": ("T", NOON), "rain_minutes": ("RainDur", NOON)})
    by_station = Window.partitionBy("station_code").orderBy("date")
    filled = daily.withColumn(
        "temperature",
        F.last("temperature_raw", ignorenulls=True).over(
            by_station.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    trailing = by_station.rowsBetween(1 - window_days, 0)
    deviation = F.when(F.count("temperature").over(trailing) == window_days,
                       F.col("temperature") - F.avg("temperature").over(trailing))
    return filled.select("station_code", "date", "temperature_raw", "temperature",
                         deviation.alias("temp_deviation"), "rain_minutes")


def rain_features(clean: DataFrame) -> DataFrame:
    """Morning rain ``r`` (mean of the 10:00, 11:00 and 12:00 rain minutes, 0 if none), a
    rain flag, and a signed value: ``r`` when it rained, else minus the station's mean
    noon rain over all its days."""
    rain = F.col("parameter") == "RainDur"
    daily = (clean.groupBy("station_code", "date")
             .agg(F.coalesce(F.avg(F.when(rain & F.col("clock").isin(*MORNING_RAIN_CLOCKS), F.col("value"))),
                             F.lit(0.0)).alias("rain_mean")))
    noon_mean = (clean.filter(rain & (F.col("clock") == NOON) & F.col("value").isNotNull())
                 .groupBy("station_code").agg(F.avg("value").alias("_noon_mean")))
    return (daily.join(noon_mean, "station_code", "left")
            .select("station_code", "date", "rain_mean",
                    (F.col("rain_mean") > 0).cast("int").alias("is_rain"),
                    F.when(F.col("rain_mean") > 0, F.col("rain_mean"))
                    .otherwise(-F.col("_noon_mean")).alias("rain_signed")))
