"""Streaming jobs over the delivered tables.

Checkpoints and results stay in one folder for a table, so a job that was stopped resumes there, and one that is
called again reads only the files delivered since.  Where the table's oldest file has changed, the input is another one and
the stream starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.operators import calendar_features, seasonal
from canteencast.plans import features, ingest
from canteencast.plans.training import meals_model
from canteencast.plans.occupancy import snapshots_stage
from canteencast.plans.stages import stream_root
from canteencast.sources import tables
from canteencast.streaming import flow as flow_stream
from canteencast.streaming import forecasts as forecast_stream
from canteencast.streaming import head_counts as head_count_stream_mod
from canteencast.streaming import live_counts


def head_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the head counts as a stream and return the current table per site and day."""
    root = stream_root(spark, data_dir, "head_counts")
    source, glob = tables.stream_source(spark, data_dir, "head_counts")
    head_count_stream_mod.start(spark, source, root, glob)
    return head_count_stream_mod.current(spark, root)


def flow_stream_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor deliveries as a stream and return the occupancy table it keeps."""
    root = stream_root(spark, data_dir, "flow_counts", ["sites"])
    source, glob = tables.stream_source(spark, data_dir, "flow_counts")
    flow_stream.start(spark, source, tables.load(spark, data_dir, "sites"), root, glob)
    return flow_stream.current(spark, root)


def live_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored live-count pages as a stream and return each site's head count at 11:30 per day."""
    root = stream_root(spark, data_dir, "count_pages", ["sites"])
    source, glob = tables.stream_source(spark, data_dir, "count_pages")
    live_counts.start(spark, source, tables.load(spark, data_dir, "sites"), root, glob)
    return live_counts.current(spark, root)


def daily_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For arriving head counts: append, refit the seasonal model, forecast each touched
    site's next workday and store head count and meals; returns the stored forecasts."""
    root = f"{snapshots_stage(spark, data_dir)}/forecast_stream-{stream_root(spark, data_dir, 'head_counts').rsplit('/', 1)[1]}"
    source, glob = tables.stream_source(spark, data_dir, "head_counts")
    extended = calendar_features.fill_future_weekdays(features.extend_calendar(spark, data_dir),
                                                      ingest.calendar_by_date(spark, data_dir)).checkpoint()
    base = seasonal.base_average(features.weekday_series(spark, data_dir)).checkpoint()
    model = meals_model(spark, data_dir)
    holidays = tables.load(spark, data_dir, "calendar_days").filter(F.col("kind") == "holiday").select("day")
    forecast_stream.start(spark, source, root, extended, base, model, holidays, glob)
    return forecast_stream.forecasts(spark, root).filter(F.col("people").isNotNull())
