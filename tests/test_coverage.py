"""Sensor coverage on small hand-made deliveries with known gaps."""

import datetime as dt

from canteencast.operators import coverage


def _clean(spark, rows):
    return spark.createDataFrame(
        [(sensor, site, ts, 1, 0) for sensor, site, ts in rows],
        "sensor_id long, site_id long, ts timestamp, count_in long, count_out long")


def _inputs(spark):
    sites = spark.createDataFrame([(1, "UTC"), (2, "Europe/Zurich")], "site_id long, time_zone string")
    sensors = spark.createDataFrame([(10, 1, 60), (20, 2, 60)], "sensor_id long, site_id long, interval_minutes int")
    utc = dt.datetime
    rows = [
        # Site 1 (UTC), hourly: 12:00 missing, one off-grid row, no delivery at all on 8 March.
        (10, 1, utc(2022, 3, 7, 10, 0)), (10, 1, utc(2022, 3, 7, 11, 0)), (10, 1, utc(2022, 3, 7, 13, 0)),
        (10, 1, utc(2022, 3, 7, 13, 30)), (10, 1, utc(2022, 3, 9, 0, 0)), (10, 1, utc(2022, 3, 9, 1, 0)),
        # Site 2 (Zurich): local midnight before and after the 23-hour day of 26 March 2023.
        (20, 2, utc(2023, 3, 24, 23, 0)), (20, 2, utc(2023, 3, 26, 22, 0)),
        # A sensor missing from the registry has no known grid.
        (30, 1, utc(2022, 3, 7, 10, 0)),
    ]
    return _clean(spark, rows), sensors, sites


def test_coverage_counts_every_day_between_first_and_last_delivery(spark):
    clean, sensors, sites = _inputs(spark)
    got = {(r["sensor_id"], r["date"].isoformat()): (r["expected_intervals"], r["present_intervals"],
                                                      r["missing_intervals"], r["off_grid_intervals"])
           for r in coverage.sensor_day_coverage(clean, sensors, sites).collect()}
    assert got == {
        (10, "2022-03-07"): (14, 3, 11, 1),
        (10, "2022-03-08"): (24, 0, 24, 0),
        (10, "2022-03-09"): (2, 2, 0, 0),
        (20, "2023-03-25"): (24, 1, 23, 0),
        (20, "2023-03-26"): (23, 0, 23, 0),
        (20, "2023-03-27"): (1, 1, 0, 0),
    }


def test_gaps_keep_only_days_with_missing_intervals(spark):
    clean, sensors, sites = _inputs(spark)
    got = {(r["sensor_id"], r["date"].isoformat()): r["coverage"]
           for r in coverage.occupancy_gaps(clean, sensors, sites).collect()}
    assert got == {(10, "2022-03-07"): 3 / 14, (10, "2022-03-08"): 0.0,
                   (20, "2023-03-25"): 1 / 24, (20, "2023-03-26"): 0.0}
