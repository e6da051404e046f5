"""Comparison of forecasting models, arrival features and the seasonal autoregression against plain versions."""

import datetime as dt

import numpy as np
import pytest

from canteencast.operators import arrivals, comparison, diagnostics
from canteencast.plans import features, forecasting

START = dt.date(2022, 1, 3)  # a Monday
WEEKDAYS = [day for day in (START + dt.timedelta(i) for i in range(400)) if day.weekday() < 5]


def test_all_models_are_scored_on_the_same_days(spark, data_dir):
    found = forecasting.model_predictions(spark, data_dir).toPandas()
    scores = forecasting.compare_forecasts(spark, data_dir).toPandas().set_index(["site_id", "model"])
    series = features.serving_features(spark, data_dir).where("log_people is not null").toPandas().sort_values("date")
    assert len(found) and set(found["model"]) == {"seasonal_naive", "holt_winters", "sarimax", "stl_regression"}
    for site, own in series.groupby("site_id"):
        people = np.exp(own["log_people"].to_numpy())
        if len(people) <= 150:
            assert site not in scores.index
            continue
        actual, naive = people[150:], people[145:-5]
        for model, rows in found[found["site_id"] == site].groupby("model"):
            rows = rows.sort_values("date")
            assert rows["date"].tolist() == own["date"].tolist()[150:]
            np.testing.assert_allclose(rows["actual"], actual)
            assert scores.loc[(site, model), "n"] == len(actual)
            np.testing.assert_allclose(scores.loc[(site, model), "rmse"], np.sqrt(np.mean((rows["pred"] - actual) ** 2)))
        row = scores.loc[(site, "seasonal_naive")]
        np.testing.assert_allclose([row["mae"], row["r2"], row["maloge"]], [
            np.abs(naive - actual).mean(), 1 - np.mean((naive - actual) ** 2) / actual.var(), np.abs(np.log(naive / actual)).mean()])
        own_scores = scores.loc[site]
        assert own_scores["best"].sum() == 1 and own_scores.loc[own_scores["best"], "rmse"].item() == own_scores["rmse"].min()


def test_a_model_that_failed_once_has_no_scores(spark):
    rows = [(1, START, "b", 2.0, 3.0), (1, WEEKDAYS[1], "b", 2.0, None), (1, START, "c", 2.0, 4.0), (1, WEEKDAYS[1], "c", 4.0, 4.0),
            (1, START, "d", 2.0, 4.0), (1, WEEKDAYS[1], "d", 4.0, 4.0), (2, START, "b", 2.0, None)]
    table = spark.createDataFrame(rows, "site_id bigint, date date, model string, actual double, pred double")
    found = {(r.site_id, r.model): (r.n, r.rmse, r.best) for r in comparison.rank_models(table).collect()}
    assert found == {(1, "b"): (2, None, False), (1, "c"): (2, np.sqrt(2), True), (1, "d"): (2, np.sqrt(2), False), (2, "b"): (1, None, False)}


@pytest.mark.parametrize("lags", [(1, 2, 3, 4, 5), (2, 7)])
def test_seasonal_autoregression_fits_with_redundant_columns(spark, lags):
    rng = np.random.default_rng(4)
    steps = {1: rng.normal(size=90), 2: np.tile([0.3, -0.1, 0.2, -0.5, 0.1], 12), 3: rng.normal(size=9)}  # site 2 repeats weekly
    rows = [(site, WEEKDAYS[i], float(v)) for site, x in steps.items() for i, v in enumerate(np.append(0, np.cumsum(x)))]
    rows.append((1, WEEKDAYS[200], None))
    found = diagnostics.seasonal_autoregression(spark.createDataFrame(rows, "site_id bigint, date date, log_people double"), lags=lags)
    found = found.toPandas().sort_values("date")
    assert set(found["site_id"]) == {1, 2}
    for site in (1, 2):
        x, own = steps[site], found[found["site_id"] == site]
        at = np.arange(max(lags), len(x))
        design = np.column_stack([np.ones(len(at)), *[x[at - k] for k in lags], *[at % 5 == s for s in range(1, 5)]]).astype(float)
        fitted = design @ np.linalg.lstsq(design, x[at], rcond=None)[0]
        np.testing.assert_allclose(own["fitted"], fitted, atol=1e-8)
        np.testing.assert_allclose(own["level"], np.exp(fitted + np.append(0, np.cumsum(x))[at]), rtol=1e-7)


def test_later_counts_leave_the_days_arrivals_alone(spark):
    curves = [(1, day, minute, 10 + i) for i, day in enumerate(WEEKDAYS[:12]) for minute in (30, 540, 555, 600, 740)]
    layout = "site_id bigint, date date, minute_of_day int, count_in bigint"
    days = spark.createDataFrame([(1, day, 50 + i, 20) for i, day in enumerate(WEEKDAYS[:12])] + [(2, START, None, 4), (1, START + dt.timedelta(5), 9, 9)],
                                 "site_id bigint, date date, people_1000 bigint, people_1220 bigint")
    first, second = ({(r.site_id, r.date): r for r in arrivals.arrival_features(spark.createDataFrame(rows, layout), days).collect()}
                     for rows in (curves, [(*c[:3], c[3] * (1 if c[2] < 600 else 7)) for c in curves]))
    assert first == second and len(first) == 13
    row = first[1, WEEKDAYS[10]]
    assert row.arrivals == [20, *[None] * 8, 40]
    assert (row.leavers_previous, row.leavers_week_1, row.leavers_week_2, row.leavers_week_3) == (39, 35, 30, None)
    assert first[2, START].arrivals == [None] * 10 and first[2, START].leavers_previous is None
