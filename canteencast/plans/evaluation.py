"""Jobs that score baseline forecasts and prepare their presentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.functions import columns as C
from canteencast.operators import attendance, metrics, seasonal, snapshots, weather_features
from canteencast.operators.calendar_features import adjacent_event_flags
from canteencast.plans import features, ingest
from canteencast.plans.occupancy import daily_snapshots
from canteencast.sources import tables
from canteencast.sources.calendars import with_calendar_flags


def _naive_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.seasonal_naive(features.fill_closed_days(spark, data_dir), "filled_people")


def seasonal_naive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive (five weekday rows back) head-count forecast scored per site."""
    return metrics.forecast_metrics(_naive_targets(spark, data_dir), "filled_people", "pred", ["site_id"])


def log_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive forecast of the log target, scored on both scales."""
    df = metrics.seasonal_naive(features.fill_closed_days(spark, data_dir), "log_people")
    return metrics.log_forecast_metrics(df, "log_people", "pred", ["site_id"])


def residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive errors averaged per site and weekday."""
    df = _naive_targets(spark, data_dir).withColumn("weekday", C.weekday(F.col("date")).cast("int"))
    return metrics.residual_report(df, "filled_people", "pred", ["site_id", "weekday"])


def attendance_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance rate per site and weekday and the error floor of independent attendance."""
    work = daily_snapshots(spark, data_dir).filter(snapshots.is_workday())
    return metrics.attendance_noise_floor(work, tables.load(spark, data_dir, "sites"))


def attendance_days(spark: SparkSession, data_dir: str, least: float = 30) -> DataFrame:
    """Manual head counts of at least ``least`` people on weekdays with known weather, with calendar and weather terms."""
    sites = tables.load(spark, data_dir, "sites").select("site_id", "station_code")
    clean = ingest.clean_weather(spark, data_dir).checkpoint()
    weather = (weather_features.noon_weather(clean).where("temp_deviation is not null")
               .join(weather_features.rain_features(clean), ["station_code", "date"])
               .select("station_code", "date", "temp_deviation", "is_rain"))
    days = (ingest.latest_head_counts(spark, data_dir).withColumnRenamed("obs_date", "date")
            .where((F.col("people") >= least) & C.is_weekday(F.col("date")))
            .select("site_id", "date", "people").join(sites, "site_id").join(weather, ["station_code", "date"]))
    calendar = ingest.calendar_by_date(spark, data_dir)
    return adjacent_event_flags(with_calendar_flags(days, calendar), calendar)


def attendance_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much events, holidays, school breaks, rain and temperature move attendance, over all sites together."""
    return attendance.attendance_effects(attendance_days(spark, data_dir).checkpoint())


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive predictions of head count and meals beside the actual values."""
    snaps = daily_snapshots(spark, data_dir).filter(C.is_weekday(F.col("date")))
    df = metrics.seasonal_naive(metrics.seasonal_naive(snaps, "people_1130", out="pred_people"),
                                "meals_sold", out="pred_meals")
    return metrics.align_predictions(df, {"people": ("people_1130", "pred_people"),
                                          "meals": ("meals_sold", "pred_meals")})


def next_unobserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """First future weekday without a target per site, and holes in the history."""
    return metrics.next_unobserved(features.extend_calendar(spark, data_dir))


__all__ = ["seasonal_naive_scores", "log_forecast_scores", "residual_report", "attendance_noise_floor", "attendance_effects",
           "align_predictions", "next_unobserved", "seasonal"]
