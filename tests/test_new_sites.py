"""Estimates for offices without history: never from their own values, and closer than the usual share of the capacity."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from canteencast.operators import new_sites
from canteencast.plans import forecasting, occupancy
from canteencast.sources import tables
from tests.support import data_root

LAYOUT = "site_id bigint, date date, people_1130 double, meals_sold double"


@pytest.mark.parametrize("count", range(1, 8))
def test_middle_without_one_value(spark, count):
    """Made-up shares with ties; every value is left out once."""
    rng = np.random.default_rng(count)
    rows = [(site, dt.date(2022, 3, 1) + dt.timedelta(day), float(rng.integers(0, 5))) for day in range(20) for site in range(count)]
    shares = spark.createDataFrame(rows, "site_id bigint, date date, share double")
    middles = new_sites.middle_shares(shares)
    found = shares.join(middles, "date").select("site_id", "date", new_sites.middle_of_others(F.col("share")).alias("rest"),
                                                new_sites.middle_of_others(F.lit(None).cast("double")).alias("whole")).collect()
    assert len(found) == len(rows)
    for row in found:
        values = {site: share for site, date, share in rows if date == row.date}
        rest = [share for site, share in values.items() if site != row.site_id]
        assert row.rest == (np.median(rest) if rest else None) and row.whole == np.median(list(values.values()))


def test_own_values_change_nothing(spark):
    rng = np.random.default_rng(1)
    dates = [dt.date(2022, 3, 1) + dt.timedelta(i) for i in range(21)]
    rows = [(site, day, float(rng.integers(-5, 90)), None if rng.random() < 0.3 else 40.0) for site in range(1, 7) for day in dates if rng.random() < 0.7]
    sites = spark.createDataFrame([(1, 100), (2, 50), (3, None), (4, 80), (5, 0), (6, 70), (7, 60)], "site_id bigint, capacity int")

    def run(days):
        return {(r.site_id, r.date): (r.people, r.meals) for r in new_sites.new_site_estimates(spark.createDataFrame(days, LAYOUT), sites).collect()}

    first = run(rows)
    open_dates = {day for _, day, _, _ in rows if day.weekday() < 5}
    assert set(first) == {(site, day) for site in (1, 2, 4, 6, 7) for day in open_dates}
    for (site, day), found in first.items():
        for value, column in zip(found, (2, 3)):
            others = [r for r in rows if r[0] in (1, 2, 4, 6) and r[0] != site and r[1].weekday() == day.weekday() and r[column] is not None]
            assert (value is not None) == bool(others) and (value is None or value >= 0)
    second = run([(*r[:2], 1e9, None) if r[0] == 2 else r for r in rows])
    assert all(second[key] == value for key, value in first.items() if key[0] == 2) and first != second
    alone = run([r for r in rows if r[0] == 1])
    assert all(pair == (None, None) for (site, _), pair in alone.items() if site == 1)
    assert run([]) == {}


def test_estimates_beat_the_usual_share_of_the_capacity(spark):
    data = os.path.join(data_root(), "sf0.1")
    found = forecasting.new_site_estimates(spark, data).toPandas()
    sites = tables.load(spark, data, "sites").where("capacity > 0").select("site_id", "capacity").toPandas()
    days = occupancy.daily_snapshots(spark, data).where("weekday(date) < 5").toPandas().merge(sites, on="site_id")
    days["weekday"] = pd.to_datetime(days["date"]).dt.weekday
    both = days.merge(found, on=["site_id", "date"])
    for name, value in new_sites.TARGETS.items():
        plain = []
        for (site, weekday), own in days.groupby(["site_id", "weekday"]):
            others = days[(days["site_id"] != site) & (days["weekday"] == weekday)]
            plain.append((own["capacity"] * (others[value] / others["capacity"]).median() - own[value]).abs())
        assert (both[name] - both[value]).abs().median() <= pd.concat(plain).median()
