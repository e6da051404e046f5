"""Jobs of the daily serving step: observations into the serving table, the forecast
store and the service slot of each page fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.operators import metrics, seasonal, serving
from canteencast.plans import features, ingest
from canteencast.operators import calendar_features as cf
from canteencast.plans.occupancy import snapshots_stage
from canteencast.sources import stored, tables
from canteencast.sources.calendars import with_calendar_flags


def _observed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    # The series with its seasonal average feeds both the serving table and the
    # closed-day fill of observations: compute it once (daily grain) and reuse it.
    based = seasonal.with_base(features.weekday_series(spark, data_dir)).checkpoint()
    calendar = ingest.calendar_by_date(spark, data_dir)
    serving_rows = with_calendar_flags(seasonal.fill_closed_days(based), calendar,
                                       flags=["is_event", "is_holiday_adjacent"])
    extended = cf.extend_calendar(serving_rows.select("site_id", "date", "log_people", "is_event",
                                                      "is_holiday_adjacent"), calendar)
    return serving.append_observations(extended, ingest.latest_head_counts(spark, data_dir),
                                       based.select("site_id", "date", "base"))


def _store(spark: SparkSession, data_dir: str, name: str) -> str:
    """A store that outlives new deliveries; it belongs to the snapshots, so other input data start a new one."""
    return f"{snapshots_stage(spark, data_dir)}/{name}"


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table with each site's current manual head counts written in as the log
    target; in the stored serving table only groups of sites with changed rows are written again."""
    table = _observed_table(spark, data_dir).checkpoint()
    serving.update_serving(spark, _store(spark, data_dir, "serving"), table)
    return table


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast store with each site's next unobserved date filled by the seasonal-naive
    forecast; the stored table is created when absent and rewritten for touched sites."""
    table = _observed_table(spark, data_dir).checkpoint()
    path = _store(spark, data_dir, "forecasts")
    serving.create_forecasts(spark, path, table)
    serving.update_forecasts(spark, path, serving.naive_next_forecasts(table, metrics.next_unobserved(table)))
    store = stored.read(spark, path)
    return serving.empty_forecast_store(table) if store is None else store


def assign_service_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lunch day, forecast in force and display label of each stored page fetch."""
    return serving.assign_service_slot(*[tables.load(spark, data_dir, name)
                                         for name in ("count_pages", "sites", "calendar_days")])
