"""Walk-forward comparison of the head-count forecasting models on the same days."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import many_series
from canteencast.operators import forecasting as fc
from canteencast.operators import metrics

PREDICTION = ["site_id", "date", "model", "actual", "pred"]
#: Fits that take each step of a search together.
LANES = 1024


def naive_backtest(series: DataFrame, value: str = "people", start: int = 150, period: int = 5) -> DataFrame:
    """Predict each row from ``start`` on by the value ``period`` rows earlier."""
    rows = metrics.seasonal_naive(fc.numbered(series, value), value, period)
    return rows.where(F.col("pos") >= start).select("site_id", "date", "pos", F.col(value).alias("actual"), "pred")


def holt_winters_backtest(series: DataFrame, value: str = "people", start: int = 150,
                          period: int = 5) -> DataFrame:
    """At each row from ``start`` on, fit additive trend and season on the earlier rows and predict the row."""
    rows = fc.numbered(series.select("site_id", "date", F.col(value).alias("y")), "y")

    def work(series: list[pd.DataFrame]) -> pd.DataFrame:
        values, found = [one["y"].to_numpy(float) for one in series], {}
        lanes = [(at, i) for i in range(start, max(map(len, values))) for at, y in enumerate(values) if len(y) > i]
        for first in range(0, len(lanes), LANES):
            some = lanes[first:first + LANES]
            found |= dict(zip(some, many_series.holt_winters_next(values, some, period)))
        return fc._origin_rows(series, [start] * len(series), found)

    return fc.fit_together(rows, work, fc.PRED_SCHEMA)


def backtest_models(series: DataFrame, start: int = 150) -> DataFrame:
    """``(site_id, date, model, actual, pred)`` for each model and row from ``start`` on.

    ``series`` has ``log_people``, ``people`` and the calendar flags.  ``pred`` is NULL where a model could not be fitted.
    """
    runs = {
        "seasonal_naive": naive_backtest(series, start=start),
        "holt_winters": holt_winters_backtest(series, start=start),
        "sarimax": fc.sarimax_backtest(series, level="people", start=start),
        "stl_regression": fc.stl_regression_forecast(series, "people", start=start),
    }
    found = None
    for model, run in runs.items():
        run = run.withColumns({"model": F.lit(model), "pred": F.nanvl("pred", F.lit(None).cast("double"))}).select(*PREDICTION)
        found = run if found is None else found.unionByName(run)
    return found


def rank_models(predictions: DataFrame) -> DataFrame:
    """Scores of each model per site, and whether it has the site's lowest error.

    A model without a prediction for some row has NULL scores: it can't be compared on the same days.
    """
    actual, pred = F.col("actual"), F.col("pred")
    ratio = F.avg(F.when((actual > 0) & (pred > 0), F.abs(F.ln(pred / actual))))
    scores = predictions.groupBy("site_id", "model").agg(
        F.count(F.lit(1)).alias("n"), F.count("pred").alias("predicted"), *metrics.metric_columns(actual, pred), ratio.alias("maloge"))
    whole = F.col("predicted") == F.col("n")
    scores = scores.select("site_id", "model", "n", *[F.when(whole, F.col(c)).alias(c) for c in ("rmse", "mae", "r2", "maloge")])
    lowest = Window.partitionBy("site_id").orderBy(F.col("rmse").asc_nulls_last(), "model")
    return scores.withColumn("best", F.col("rmse").isNotNull() & (F.row_number().over(lowest) == 1))
