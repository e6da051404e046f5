"""Declared schemas of the delivered tables.

Raw files are always read with these schemas: nothing is inferred, so a changed
delivery fails loudly instead of silently changing column types.
"""

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SITES = _schema(("site_id", LongType()), ("site_code", StringType()), ("site_name", StringType()),
                ("time_zone", StringType()), ("station_code", StringType()),
                ("capacity", IntegerType()), ("opened_on", DateType()), ("closed_on", DateType()))

DOOR_SENSORS = _schema(("sensor_id", LongType()), ("site_id", LongType()), ("door_label", StringType()),
                       ("installed_at", TimestampType()), ("removed_at", TimestampType()),
                       ("interval_minutes", IntegerType()))

FLOW_COUNTS = _schema(("sensor_id", LongType()), ("site_id", LongType()), ("ts_text", StringType()),
                      ("count_in", LongType()), ("count_out", LongType()),
                      ("source_file", StringType()), ("loaded_at", TimestampType()))

MEAL_SALES = _schema(("site_id", LongType()), ("sale_date", StringType()),
                     ("sold_menus", DoubleType()), ("file_name", StringType()))

HEAD_COUNTS = _schema(("obs_id", LongType()), ("site_id", LongType()), ("obs_date", DateType()),
                      ("people", DoubleType()), ("received_at", TimestampType()))

WEATHER_READINGS = _schema(("station_code", StringType()), ("stamp", StringType()),
                           ("parameter", StringType()), ("value", DoubleType()))

COUNT_PAGES = _schema(("page_id", LongType()), ("site_id", LongType()), ("fetched_at", TimestampType()),
                      ("url", StringType()), ("html", StringType()))

CALENDAR_DAYS = _schema(("day", DateType()), ("kind", StringType()), ("label", StringType()),
                        ("region", StringType()))

CALENDAR_RANGES = _schema(("range_start", DateType()), ("range_end", DateType()),
                          ("kind", StringType()), ("label", StringType()))

BY_NAME = {
    "sites": SITES,
    "door_sensors": DOOR_SENSORS,
    "flow_counts": FLOW_COUNTS,
    "meal_sales": MEAL_SALES,
    "head_counts": HEAD_COUNTS,
    "weather_readings": WEATHER_READINGS,
    "count_pages": COUNT_PAGES,
    "calendar_days": CALENDAR_DAYS,
    "calendar_ranges": CALENDAR_RANGES,
}
