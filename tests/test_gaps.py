"""Sites that end early, close for long or have too little history."""

import datetime as dt

import numpy as np

from canteencast.operators import forecasting, profiles

MONDAY = dt.date(2022, 1, 3)
FLAGS = "is_event int, is_holiday_adjacent int"


def _weekdays(start, count):
    days = (start + dt.timedelta(i) for i in range(2 * count + 7))
    return [d for d in days if d.weekday() < 5][:count]


def _calendar(spark, holidays=()):
    rows = [(d, 0, 0) for d in holidays] or [(dt.date(2000, 1, 1), 0, 0)]
    return spark.createDataFrame(rows, f"date date, {FLAGS}")


def _table(spark, observed=80, later=dt.date(2022, 9, 5)):
    rng = np.random.default_rng(1)
    rows = [(1, d, float(4 + 0.2 * d.weekday() + 0.01 * rng.normal()), 0, 0) for d in _weekdays(MONDAY, observed)]
    return spark.createDataFrame(rows + [(1, d, None, 0, 0) for d in _weekdays(later, 5)],
                                 f"site_id long, date date, log_people double, {FLAGS}")


def test_a_short_series_keeps_its_rows(spark):
    short = spark.createDataFrame([(1, d, 5.0) for d in _weekdays(MONDAY, 3)], "site_id long, date date, filled_people double")
    rows = forecasting.holt_winters(short, kinds=("add",)).collect()
    assert len(rows) == 8 and all(r.status != "fitted" for r in rows)
    assert all(r.value is None or np.isnan(r.value) for r in rows)


def test_segments_have_no_weekend(spark):
    days = [(1, MONDAY + dt.timedelta(i), 10.0, 5.0) for i in range(7)]
    frame = spark.createDataFrame(days, "site_id long, date date, people_1130 double, meals_sold double")
    found = profiles.segment_means(frame, _calendar(spark)).where("dim = 'weekday'").collect()
    assert sorted(r.value for r in found) == [0, 1, 2, 3, 4]
