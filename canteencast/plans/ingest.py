"""Jobs that load delivered tables into clean, keyed tables.

Each job takes a session and the folder holding the delivered tables.  The clean tables are
stored as stages, with the rejected rows beside them, and later jobs start from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.functions.columns import month_of
from canteencast.plans.stages import take_files
from canteencast.sources import calendars, flow, head_counts, pages, sales, stored, tables, weather


def flow_stage(spark: SparkSession, data_dir: str) -> str:
    """Folder of the clean sensor rows by month, with rejected rows in ``quarantine``."""
    def take(raw: DataFrame, root: str) -> None:
        good, bad = flow.split_flow(raw)
        stored.merge(bad, f"{root}/quarantine", month_of("loaded_at"), DataFrame.distinct)
        stored.merge(flow.flow_rows(good), root, month_of("ts"), flow.merge_flow_rows, by_day=True)

    return take_files(spark, data_dir, "flow_counts", take)


def clean_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered sensor rows as one clean table keyed by ``(sensor_id, ts)``."""
    table = stored.read(spark, flow_stage(spark, data_dir))
    return flow.clean_flow_counts(tables.load(spark, data_dir, "flow_counts")) if table is None else table


def flow_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different sensor rows whose time does not parse, with file name and raw text."""
    table = stored.read(spark, f"{flow_stage(spark, data_dir)}/quarantine")
    return flow.flow_quarantine(tables.load(spark, data_dir, "flow_counts")) if table is None else table


def flow_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: loaded, repeated, superseded and rejected rows."""
    return flow.flow_load_audit(tables.load(spark, data_dir, "flow_counts"))


def sales_stage(spark: SparkSession, data_dir: str) -> str:
    """Folder of the clean sales by month, with rejected rows in ``quarantine``."""
    def take(raw: DataFrame, root: str) -> None:
        stored.merge(sales.sales_quarantine(raw), f"{root}/quarantine", F.lit("all"), DataFrame.distinct)
        stored.merge(sales.sales_rows(raw), root, month_of("date"), sales.merge_sales)

    return take_files(spark, data_dir, "meal_sales", take)


def clean_meal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meals sold per site and day with corrections applied."""
    table = stored.read(spark, sales_stage(spark, data_dir))
    return sales.clean_meal_sales(tables.load(spark, data_dir, "meal_sales")) if table is None else table.drop("corrected")


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings per station, date, clock time and parameter."""
    return weather.clean_weather(tables.load(spark, data_dir, "weather_readings"))


def latest_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current manual head count per site and day."""
    def take(raw: DataFrame, root: str) -> None:
        stored.merge(head_counts.head_count_state(raw), root, month_of("obs_date"), head_counts.merge_states)

    table = stored.read(spark, take_files(spark, data_dir, "head_counts", take))
    return head_counts.latest_head_counts(tables.load(spark, data_dir, "head_counts")) if table is None else head_counts.state_to_latest(table)


def extract_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count displayed on each stored live-count page."""
    return pages.extract_page_counts(tables.load(spark, data_dir, "count_pages"))


def calendar_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar flags, one row per listed date."""
    return calendars.calendar_by_date(tables.load(spark, data_dir, "calendar_days"),
                                      tables.load(spark, data_dir, "calendar_ranges"))
