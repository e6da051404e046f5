"""Sensor coverage: which intervals of a sensor's reporting grid were never delivered.

A sensor reports every ``interval_minutes`` on a grid of whole multiples of that
interval since the epoch (UTC), so a 5-minute sensor reports at :00, :05, ...
Between its first and last delivered interval every grid point is expected; a
local day with fewer delivered grid points than expected had an outage or a lost
delivery.

Plan shape: the clean rows are reduced to one row per sensor and local day by a
partially aggregated count (map-side combine, so the shuffle carries one small row
per sensor-day and task, never the intervals).  Everything after that works on the
sensor-day grain, which is bounded by sensors x days and does not grow with the
reporting frequency.  The only window runs over a sensor's day rows, never its intervals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C


#: Type of the per-day entries generated for a sensor.
_DAY_LIST = "array<struct<date:date,present:bigint,off_grid:bigint>>"


def _local_midnight_seconds(date: Column, time_zone: Column) -> Column:
    """Epoch seconds of 00:00 local time on ``date`` in IANA zone ``time_zone``."""
    wall = F.convert_timezone(time_zone, F.current_timezone(), date.cast("timestamp_ntz"))
    return F.unix_seconds(wall.cast("timestamp"))


def _grid_points_before(seconds: Column, step: Column) -> Column:
    """Number of grid points ``k * step`` (k >= 0) strictly before ``seconds``."""
    return F.ceil(seconds / step).cast("bigint")


def sensor_day_coverage(clean_flow: DataFrame, door_sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Expected, delivered, missing and off-grid intervals per sensor and local day.

    One row per ``(site_id, sensor_id, date)`` for every local day from the sensor's
    first to its last delivered interval, days without any delivery included.  The
    expected grid of a day is clipped to ``[first interval, last interval]`` of the
    sensor, so the first and last days are not charged for the hours before
    deliveries began or after they ended.  Day length follows the site's time zone,
    so summer-time days have 23 or 25 hours of grid.  Sensors missing from
    ``door_sensors`` have no known interval and are left out.

    Days without deliveries are generated from the gap to the previous delivered
    day, so the plan is a single branch: rows -> sensor-days (partial aggregation)
    -> one window over each sensor's day rows -> generate.
    """
    sensors = door_sensors.select("sensor_id", F.col("interval_minutes").cast("bigint").alias("interval_minutes"))
    zones = sites.select("site_id", "time_zone")
    step = F.col("interval_minutes") * 60
    keys = ["site_id", "sensor_id", "interval_minutes", "time_zone"]
    per_day = (clean_flow.select("sensor_id", "site_id", "ts")
               .join(sensors, "sensor_id", "inner")
               .join(zones, "site_id", "inner")
               .withColumn("date", F.to_date(C.local_wall_clock(F.col("ts"), F.col("time_zone"))))
               .withColumn("on_grid", F.unix_seconds("ts") % step == 0)
               .groupBy(*keys, "date")
               .agg(F.count_if("on_grid").alias("present"),
                    F.count_if(~F.col("on_grid")).alias("off_grid"),
                    F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    sensor = Window.partitionBy(*keys)
    in_order = sensor.orderBy("date")
    ordered = per_day.select(*keys, "date", "present", "off_grid",
                             F.lag("date").over(in_order).alias("prev_date"),
                             F.unix_seconds(F.min("first_ts").over(sensor)).alias("first_s"),
                             F.unix_seconds(F.max("last_ts").over(sensor)).alias("last_s"))
    idle = F.when(F.datediff("date", "prev_date") > 1,
                  F.transform(F.sequence(F.date_add("prev_date", 1), F.date_sub("date", 1)),
                              lambda d: F.struct(d.alias("date"), F.lit(0).cast("bigint").alias("present"),
                                                 F.lit(0).cast("bigint").alias("off_grid"))))
    this_day = F.array(F.struct("date", "present", "off_grid"))
    days = (ordered.select(*keys, "first_s", "last_s",
                           F.explode(F.concat(F.coalesce(idle, F.array().cast(_DAY_LIST)), this_day)).alias("day"))
            .select(*keys, "first_s", "last_s", "day.*"))
    start = F.greatest(_local_midnight_seconds(F.col("date"), F.col("time_zone")), F.col("first_s"))
    end = F.least(_local_midnight_seconds(F.date_add("date", 1), F.col("time_zone")), F.col("last_s") + step)
    expected = F.greatest(_grid_points_before(end, step) - _grid_points_before(start, step), F.lit(0))
    return (days.select("site_id", "sensor_id", "date",
                        expected.alias("expected_intervals"),
                        F.col("present").alias("present_intervals"),
                        F.col("off_grid").alias("off_grid_intervals"))
            .withColumn("missing_intervals",
                        F.greatest(F.col("expected_intervals") - F.col("present_intervals"), F.lit(0)))
            .select("site_id", "sensor_id", "date", "expected_intervals", "present_intervals",
                    "missing_intervals", "off_grid_intervals"))


def occupancy_gaps(clean_flow: DataFrame, door_sensors: DataFrame, sites: DataFrame) -> DataFrame:
    """Sensor-days with at least one missing grid interval, with the share delivered."""
    return (sensor_day_coverage(clean_flow, door_sensors, sites)
            .filter(F.col("missing_intervals") > 0)
            .withColumn("coverage", F.try_divide(F.col("present_intervals").cast("double"),
                                                 F.col("expected_intervals").cast("double"))))
