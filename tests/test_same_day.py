"""Forecasts made at 10:00: better than last week's share, and blind to what comes later."""

import datetime as dt
import os

import pandas as pd
import pytest

from canteencast.operators import same_day
from canteencast.plans import forecasting, occupancy
from canteencast.plans.occupancy import snapshots_stage
from canteencast.sources import stored
from tests.support import data_root

LAYOUT = "site_id bigint, date date, people_1000 bigint, people_1130 bigint, people_1220 bigint, meals_sold double"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_beat_last_weeks_share(spark, folder):
    data = os.path.join(data_root(), folder)
    found = forecasting.same_day_forecasts(spark, data).toPandas()
    days = occupancy.daily_snapshots(spark, data).toPandas()
    days = days[(days["people_1000"] > 0) & days["date"].map(lambda day: day.weekday() < 5)]
    both = days.merge(found, on=["site_id", "date"], suffixes=("", "_forecast"))
    assert len(found) == len(days) == len(both)
    tested = 0
    for _, own in both.groupby("site_id"):
        own = own.set_index(pd.to_datetime(own["date"])).sort_index()
        before = own.shift(freq="7D").reindex(own.index)
        for name, value in same_day.TARGETS.items():
            forecast, actual = own[f"{name}_forecast" if f"{name}_forecast" in own else name].astype(float), own[value].astype(float)
            enough = actual.notna().cumsum().shift(1, fill_value=0) >= 50
            assert forecast[enough].notna().all() and not (forecast < 0).any()
            naive = before[value].astype(float) * own["people_1000"] / before["people_1000"].astype(float)
            scored = enough & actual.notna() & naive.notna()
            if scored.sum() >= 50:
                tested += 1
                assert (forecast - actual)[scored].abs().median() <= (naive - actual)[scored].abs().median()
    assert tested >= 3
    kept = stored.read(spark, f"{snapshots_stage(spark, data)}/same_day_forecasts").toPandas()
    pd.testing.assert_frame_equal(*[t[found.columns].sort_values(["site_id", "date"], ignore_index=True) for t in (kept, found)])


def test_later_values_change_nothing(spark):
    dates = [day for day in (dt.date(2022, 1, 3) + dt.timedelta(i) for i in range(140)) if day.weekday() < 5]
    rows = [(1, day, 100 + i % 9, 90 + i % 7, 70 - i % 5, None if i % 4 == 0 else 40.0 + i % 6) for i, day in enumerate(dates)]
    rows += [(2, day, 10, -5, None, None) for day in dates[:3]] + [(2, dates[3], 0, 4, 4, 4.0), (2, dt.date(2022, 1, 8), 9, 9, 9, 9.0)]
    at = 60
    changed = [(*r[:2], r[2] if i <= at else r[2] + 50, *(r[3:] if i < at else (1, 500, 900.0))) if i < len(dates) else r for i, r in enumerate(rows)]
    first, second = ({(r.site_id, r.date): tuple(r)[2:] for r in same_day.same_day_forecasts(spark.createDataFrame(t, LAYOUT)).collect()}
                     for t in (rows, changed))
    assert set(first) == {(1, day) for day in dates} | {(2, day) for day in dates[:3]}
    assert all(first[1, day] == second[1, day] for day in dates[:at + 1]) and first[1, dates[at + 1]] != second[1, dates[at + 1]]
    assert first[1, dates[0]] == (None, None, None) and first[2, dates[2]] == (0.0, None, None)
