"""Days-ahead models, weekly orders and head counts on the sensors' scale against plain versions of the same rules."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from canteencast.functions.linear_models import elastic_net_cd
from canteencast.operators import agreement, regression
from canteencast.plans import forecasting, ingest, training

START = dt.date(2022, 1, 3)  # a Monday


@pytest.fixture(scope="module")
def order_days(spark, data_dir):
    return forecasting.order_days(spark, data_dir).checkpoint()


def test_weekly_orders_cover_the_open_days_after_the_last_count(spark, data_dir):
    orders = forecasting.weekly_meal_orders(spark, data_dir).toPandas()
    assert len(orders) and not orders.duplicated(["site_id", "date"]).any()
    assert orders["days_ahead"].between(1, 7).all() and all(day.weekday() < 5 for day in orders["date"])
    assert (orders[["people", "meals"]].dropna() >= 0).all(axis=None)


def test_agreement_with_ties_constant_sides_and_other_scales(spark):
    counts = {1: [(10, 5), (10, 6), (30, 7), (40, 0)], 2: [(8, 4), (8, 6)], 3: [(7, 7)], 4: [(5, 0)]}
    days = [(site, START + dt.timedelta(i), float(p), s) for site, pairs in counts.items() for i, (p, s) in enumerate(pairs)]
    latest = spark.createDataFrame([(s, d, p) for s, d, p, _ in days] + [(1, START + dt.timedelta(9), None)], "site_id bigint, obs_date date, people double")
    sensors = spark.createDataFrame([(s, d, c) for s, d, _, c in days], "site_id bigint, date date, people_1130 bigint")
    got = {r.site_id: r for r in agreement.head_count_agreement(latest, sensors).collect()}
    assert (got[1].days, got[1].ratio, got[1].median_difference, got[1].median_abs_difference) == (4, 2.0, 14.0, 14.0)
    np.testing.assert_allclose(got[1].rank_correlation, np.corrcoef([1.5, 1.5, 3, 4], [2, 3, 4, 1])[0, 1])
    assert got[2].rank_correlation is None and got[3].rank_correlation is None and got[4].ratio is None
    tripled = {r.site_id: r for r in agreement.head_count_agreement(latest.withColumn("people", F.col("people") * 3), sensors).collect()}
    assert tripled[1].ratio == 6.0 and tripled[1].rank_correlation == got[1].rank_correlation


def test_one_head_count_scores_as_it_does_among_others(spark, data_dir, monkeypatch):
    training.meals_model(spark, data_dir)
    monkeypatch.setattr(regression, "people_to_meals_model", None)  # a new fit would fail
    everyone = training.meals_from_head_counts(spark, data_dir).toPandas().set_index(["site_id", "date"])
    assert len(everyone) == ingest.latest_head_counts(spark, data_dir).count()
    ratios = training.head_count_agreement(spark, data_dir)
    one = ingest.latest_head_counts(spark, data_dir).where("people is not null").orderBy("site_id", F.desc("obs_date")).limit(1)
    row = regression.predict_meals(agreement.on_sensor_scale(one, ratios), training.meals_model(spark, data_dir), "sensor_people", "meals").first()
    np.testing.assert_allclose(np.array([row.meals], float), everyone.loc[(row.site_id, row.date), ["meals"]].to_numpy(float))
    scores = training.score_rows(spark, data_dir).join(training.training_set(spark, data_dir), ["site_id", "date"])
    again = regression.predict_meals(scores.select("site_id", "date", "people_1130", "pred"), training.meals_model(spark, data_dir), "people_1130", "meals")
    assert again.where("abs(meals - pred) > 1e-9").isEmpty()


def test_a_site_with_a_constant_count_is_validated_on_all_splits(spark):
    rows = [(site, START + dt.timedelta(i), (START + dt.timedelta(i)).weekday(), 80 if site == 1 else 60 + i % 17, 50.0 + i % 7)
            for site in (1, 2) for i in range(70) if (START + dt.timedelta(i)).weekday() < 5]
    train = spark.createDataFrame(rows, "site_id bigint, date date, weekday int, people_1130 bigint, meals_sold double")
    summary, _ = regression.validate_splits(train, regression.holdout_splits(train))
    for row in summary.collect():
        assert row.splits == 10 and np.isfinite([row.test_rmse, row.test_mae, row.train_rmse, row.train_mae]).all()
    model = regression.people_to_meals_model(train)
    scored = regression.predict_meals(train, model, "people_1130").where("site_id = 1").toPandas()
    np.testing.assert_allclose(scored["meals_pred"], scored["meals_sold"].mean())


def test_penalties_solved_together_or_singly():
    x = np.random.default_rng(2).normal(size=(30, 6))
    x[:, 5] = x[:, 4] + 0.01 * x[:, 0]  # settles later than the others
    y, alpha, l1_ratio = x @ np.arange(6.0), np.geomspace(0.01, 50, 12), np.linspace(0, 1, 12)
    cxx, cxy = np.repeat((x.T @ x / 30)[None], 12, 0), np.repeat((x.T @ y / 30)[None], 12, 0)
    together = elastic_net_cd(cxx, cxy, alpha, l1_ratio)
    singly = [elastic_net_cd(cxx[:1], cxy[:1], alpha[i:i + 1], l1_ratio[i:i + 1])[0] for i in range(12)]
    assert together == pytest.approx(np.array(singly), rel=1e-9, abs=1e-12)
