"""Fits of many series together give what single fits give."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from canteencast.functions import many_series
from canteencast.functions import timeseries as ts
from canteencast.functions.linear_models import elastic_net_cd
from canteencast.operators import forecasting
from canteencast.plans import forecasting as jobs


def _series(seed: int, rows: int = 90) -> tuple[np.ndarray, np.ndarray]:
    """Invented head counts with a weekly season, and event flags."""
    rng = np.random.default_rng(seed)
    event = (rng.random(rows) < 0.1).astype(float)
    return 120 + 3 * seed + np.tile([9.0, 4, 0, -3, -12], rows // 5 + 1)[:rows] + 7 * event + rng.normal(0, 5, rows), event[:, None]


def test_holt_winters_together():
    series = [_series(seed)[0] for seed in range(3)]
    lanes = [(0, 60), (1, 83), (2, 90), (0, 11)]
    got = many_series.holt_winters_next(series, lanes)
    want = [ts.holt_winters(series[at][:rows], 5, "add", 1)["forecast"][0] for at, rows in lanes[:3]]
    assert got[:3] == pytest.approx(want, rel=1e-6) and np.isnan(got[3])


def test_regressor_that_appears_between_origins_keeps_the_whole_model():
    y, x = _series(4)
    x[:] = 0.0
    x[72] = 1.0
    order = (1, 0, 1), (0, 1, 1, 5)
    got = many_series.walk_forward_sarimax([(y, x)], [range(70, 80)], *order, horizon=3)[0]
    want = ts.forecast_sarimax(ts.fit_sarimax(y[:77], x[:77], *order), x[77:80], 3)
    assert got[7] == pytest.approx(want, rel=1e-4)


def test_walk_forward_of_many_series():
    series, order = [_series(seed) for seed in range(3)], ((0, 0, 1), (0, 1, 1, 5))
    got = many_series.walk_forward_sarimax(series, [range(60, 75)] * 3, *order)
    for (y, x), preds in zip(series, got):
        for i in (60, 74):
            want = ts.forecast_sarimax(ts.fit_sarimax(y[:i], x[:i], *order), x[i:i + 1], 1)
            assert preds[i - 60] == pytest.approx(want, rel=1e-5)


@pytest.mark.parametrize("span", [7, 13, 23])
def test_seasons_together(span):
    y = np.stack([_series(seed, 83)[0] for seed in range(3)])
    want = [ts.stl(row, 5, span)["seasonal"] for row in y]
    assert np.allclose(many_series.stl_season(y, 5, span), want, atol=1e-8)


@pytest.mark.parametrize("order", [((0, 0, 0), (0, 2, 0, 5)), ((1, 1, 1), (1, 0, 1, 5)), ((1, 0, 0), (1, 1, 0, 5))])
def test_orders_fitted_to_many_series(order):
    series = [_series(seed) for seed in range(many_series.FEW)]
    fits = many_series.fit_sarimax([many_series.prepare(y, x, *order) for y, x in series], [(at, 90) for at in range(len(series))], *order)
    for (y, x), aic, residuals in zip(series, fits.aic, fits.residuals):
        want = ts.fit_sarimax(y, x, *order)
        assert aic == pytest.approx(want.aic, rel=1e-5)
        assert np.allclose(residuals, want.residuals[~np.isnan(want.residuals)], atol=0.01)


def test_autoregressions_together():
    series, order = [_series(seed)[0] for seed in range(3)], ((1, 1, 0), (0, 0, 0, 5))
    fits = many_series.fit_sarimax([many_series.prepare(y, None, *order) for y in series], [(0, 90), (1, 80), (2, 90)], *order, horizon=2)
    for y, rows, got in zip(series, (90, 80, 90), fits.forecast):
        assert got[0] == pytest.approx(ts.forecast_sarimax(ts.fit_sarimax(y[:rows], None, *order), None, 1)[0], rel=1e-6)


def test_regression_forecasts_do_not_depend_on_the_other_series():
    y, event = (np.stack(part) for part in zip(*((y, x[:, 0]) for y, x in map(_series, range(3)))))
    penalties = np.array([0.2, 1.0]), np.array([0.5, 0.9])
    together = forecasting._regression_forecasts(y, event, 10, *penalties)
    alone = [forecasting._regression_forecasts(y[at:at + 1], event[at:at + 1], 10, *penalties)[0] for at in range(3)]
    assert np.isfinite(together).all() and np.allclose(together, alone, rtol=1e-9)


def test_a_backtest_with_two_scores_forecasts_once(spark, monkeypatch):
    runs = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            runs.add(len(batch))
            yield batch

    rows = spark.range(1, 4).selectExpr("1L as site_id", "ln(id) as actual_log", "ln(id) as pred_log", "double(id) as actual", "double(id) as pred")
    monkeypatch.setattr(jobs, "sarimax_predictions", lambda *_: rows.mapInPandas(count, rows.schema))
    scores = jobs.sarimax_backtest(spark, "").collect()
    assert [(row.n, row.rmse, row.log_rmse) for row in scores] == [(3, 0.0, 0.0)] and runs.value == 3


def test_lag_undone_in_stretches():
    u, c = np.random.default_rng(1).normal(size=(83, 4)), np.array([0.9, -0.4, 0.0, 0.99])
    for lag in (1, 5, 90):
        want = u.copy()
        for t in range(lag, len(u)):
            want[t] -= c * want[t - lag]
        assert many_series._undo_lag(u, c, lag) == pytest.approx(want, rel=1e-12, abs=1e-12)


def _short_series(spark):
    return forecasting.numbered(spark.range(120).selectExpr("id % 40 as site_id", "date_add(date'2022-01-03', int(id)) as date", "1.0 as y"), "y")


def _task_of_each(series: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.DataFrame({"site_id": [one["site_id"].iloc[0] for one in series], "task": np.int32(TaskContext.get().partitionId())})


def test_fits_stay_in_many_tasks_whatever_the_shuffle_before(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2 * spark.sparkContext.defaultParallelism)
    try:
        rows = forecasting.fit_together(_short_series(spark), _task_of_each, "site_id bigint, task int").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(rows) == 40 and len({row["task"] for row in rows}) > 1


def test_order_search_fits_one_differencing_pair_in_a_task(spark):
    rows = forecasting.deal_by_differencing(_short_series(spark)).select("*", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 6 * 120 and len({(row["d"], row["sd"]) for row in rows}) == 6
    assert len({(row["task"], row["d"], row["sd"]) for row in rows}) == len({row["task"] for row in rows})


def test_series_of_an_origin_block_are_fitted_together(spark):
    """Few tasks share a block, however many sites there are, and every series stays whole."""
    rows = spark.range(40 * 180).selectExpr("id div 180 AS site_id", "cast(id % 180 AS int) AS pos", "180 AS n")
    blocks = forecasting.origin_blocks(rows, 150, 10)
    dealt = forecasting.deal_by_block(blocks).withColumn("task", F.spark_partition_id()).checkpoint()
    assert dealt.drop("task").exceptAll(blocks).isEmpty() and dealt.count() == blocks.count()
    assert dealt.groupBy("site_id", "block").agg(F.count_distinct("task").alias("tasks")).where("tasks > 1").isEmpty()
    tasks = dealt.groupBy("block").agg(F.count_distinct("task").alias("tasks")).collect()
    assert len(tasks) == 3 and all(row.tasks <= -(-spark.sparkContext.defaultParallelism // 8) for row in tasks)


def test_elastic_nets_start_from_similar_problems():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(6, 80, 5))
    cxx = x.transpose(0, 2, 1) @ x / 80
    cxy, alpha, l1_ratio = rng.normal(size=(6, 5)), np.linspace(0.05, 0.8, 6), np.linspace(0.1, 0.9, 6)
    want = elastic_net_cd(cxx, cxy, alpha, l1_ratio)
    assert np.allclose(elastic_net_cd(cxx, cxy, alpha, l1_ratio, start=1.05 * want, max_sweeps=0), want, atol=1e-10)
    assert np.allclose(elastic_net_cd(cxx, cxy, alpha, l1_ratio, start=-want), want, atol=1e-10)
