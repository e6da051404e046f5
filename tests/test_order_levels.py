"""Orders for chosen levels of supply: how often they suffice, and what they waste."""

import datetime as dt
import os

import pytest

from canteencast.operators import order_levels
from canteencast.plans import forecasting, ingest
from tests.support import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_orders_suffice_as_often_as_asked(spark, folder):
    data = os.path.join(data_root(), folder)
    found = forecasting.food_waste_tradeoff(spark, data).toPandas()
    assert ((found["ordered"] - found["sold"] - found["leftover"] + found["missing"]).abs() < 1e-6).all()
    sales = ingest.clean_meal_sales(spark, data).where("meals_sold is not null").toPandas().sort_values(["site_id", "date"])
    days, naive = 0, 0.0
    for site, own in sales.groupby("site_id"):
        last = own.groupby(own["date"].map(dt.date.weekday))["meals_sold"].shift(1)
        days += max(0, len(own) - 150)
        naive += (own["meals_sold"] - last).abs().iloc[150:].sum()
        assert (site in set(found["site_id"])) == (len(own) > 150)
    totals = found.groupby("level").sum()
    assert (totals["days"] == days).all()
    if days >= 500:
        assert all(abs(1 - row.short_days / row.days - level) <= 0.05 for level, row in totals.iterrows()), totals
    assert totals.loc[0.5, "leftover"] + totals.loc[0.5, "missing"] <= naive


def test_orders_ignore_later_sales_and_rise_with_the_level(spark):
    start = dt.date(2022, 1, 3)
    dates = [start + dt.timedelta(i) for i in range(300) if (start + dt.timedelta(i)).weekday() < 5]
    layout = "site_id bigint, date date, meals double, is_event int, is_holiday_adjacent int"
    rows = [(1, day, float(40 + i * 7 % 23), 0, 0) for i, day in enumerate(dates)] + [(2, day, 0.0, 0, 0) for day in dates]
    cut = dates[180]
    changed = [(*r[:2], r[2] + 500 if r[1] >= cut else r[2], *r[3:]) for r in rows]
    first, second = ({(r.site_id, r.date, r.level): r.ordered for r in order_levels.daily_orders(spark.createDataFrame(t, layout)).collect()}
                     for t in (rows, changed))
    assert len(first) == 2 * 4 * (len(dates) - 150)
    assert all(second[key] == value for key, value in first.items() if key[1] <= cut)
    for site, day in {key[:2] for key in first}:
        orders = [first[site, day, level] for level in order_levels.LEVELS]
        assert orders == sorted(orders) and orders[0] >= 0 and (site == 1 or orders == [0] * 4)
