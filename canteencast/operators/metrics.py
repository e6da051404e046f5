"""Forecast scoring and the seasonal-naive baseline.

Scores are single aggregations per group (partial aggregation before the shuffle),
so they scale with the number of scored rows at no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteencast.functions import columns as C
from canteencast.operators.seasonal import by_site

SEASONAL_PERIOD = 5


def seasonal_naive(df: DataFrame, col: str, period: int = SEASONAL_PERIOD, out: str = "pred") -> DataFrame:
    """Predict each row by the value ``period`` rows earlier in the site's series."""
    return df.withColumn(out, F.lag(col, period).over(by_site()))


def metric_columns(actual: Column, pred: Column, prefix: str = "") -> list[Column]:
    """RMSE, MAE and R2 (1 - MSE / population variance of actual, NULL when that is 0)."""
    err = pred - actual
    mse = F.avg(err * err)
    return [F.sqrt(mse).alias(f"{prefix}rmse"), F.avg(F.abs(err)).alias(f"{prefix}mae"),
            (F.lit(1.0) - F.try_divide(mse, F.nullif(F.var_pop(actual), F.lit(0.0)))).alias(f"{prefix}r2")]


def forecast_metrics(df: DataFrame, actual: str, pred: str, by: list[str]) -> DataFrame:
    """RMSE, MAE, R2 and mean absolute log ratio per group; rows with a NULL side skipped."""
    rows = df.filter(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    a, p = F.col(actual), F.col(pred)
    maloge = F.avg(F.when((a > 0) & (p > 0), F.abs(F.ln(p / a))))
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *metric_columns(a, p), maloge.alias("maloge"))


def log_forecast_metrics(df: DataFrame, actual: str, pred: str, by: list[str]) -> DataFrame:
    """For log-scale forecasts: MAE and RMSE on the log scale, then RMSE, MAE and R2 after
    ``exp`` (no bias correction)."""
    rows = df.filter(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    a, p = F.col(actual), F.col(pred)
    err = p - a
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("log_mae"), F.sqrt(F.avg(err * err)).alias("log_rmse"),
        *metric_columns(F.exp(a), F.exp(p)))


def residual_report(df: DataFrame, actual: str, pred: str, by: list[str]) -> DataFrame:
    """Mean signed (pred - actual), absolute and squared errors per group."""
    rows = df.filter(F.col(actual).isNotNull() & F.col(pred).isNotNull())
    err = F.col(pred) - F.col(actual)
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mean_error"),
                                 F.avg(F.abs(err)).alias("mean_abs_error"), F.avg(err * err).alias("mean_sq_error"))


def attendance_noise_floor(workday_snapshots: DataFrame, sites: DataFrame, group_size: int = 1) -> DataFrame:
    """Attendance rate ``p = mean(people_1130) / capacity`` per site and weekday, and the
    error left if groups of ``group_size`` attend independently:
    ``rmse = sqrt(g * N * p * (1 - p))``, ``mae = rmse * sqrt(2 / pi)``."""
    rows = (workday_snapshots.filter(F.col("people_1130").isNotNull())
            .join(sites.filter(F.col("capacity").isNotNull()).select("site_id", "capacity"), "site_id"))
    rate = (rows.groupBy("site_id", C.weekday(F.col("date")).cast("int").alias("weekday"))
            .agg((F.avg("people_1130") / F.first("capacity")).alias("p"), F.first("capacity").alias("_n")))
    p = F.col("p")
    rmse = F.when((p >= 0) & (p <= 1), F.sqrt(F.lit(float(group_size)) * F.col("_n") * p * (1 - p)))
    return rate.select("site_id", "weekday", "p", rmse.alias("rmse_floor"),
                       (rmse * F.sqrt(F.lit(2.0) / F.pi())).alias("mae_floor"))


#: Fixed error bands drawn around forecasts, per target.
ERROR_BANDS = {"people": 21.7, "meals": 21.9}


def align_predictions(df: DataFrame, targets: dict[str, tuple[str, str]],
                      bands: dict[str, float] | None = None) -> DataFrame:
    """Long table of actual and predicted values per target with month, day and a fixed
    band; ``targets`` maps a target name to its ``(actual, pred)`` columns."""
    bands = bands or ERROR_BANDS
    parts = F.array(*[F.struct(F.lit(t).alias("target"), F.col(a).cast("double").alias("actual"),
                               F.col(p).cast("double").alias("pred"), F.lit(float(bands[t])).alias("band"))
                      for t, (a, p) in targets.items()])
    rows = df.select("site_id", "date", F.inline(parts))
    return rows.select("site_id", "date", "target", "actual", "pred",
                       F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
                       (F.col("pred") - F.col("band")).alias("lower"), (F.col("pred") + F.col("band")).alias("upper"))


def next_unobserved(extended: DataFrame, col: str = "log_people") -> DataFrame:
    """Per site: last observed date, first later date without a target, and whether the
    observed history has a hole."""
    last = extended.groupBy("site_id").agg(F.max(F.when(F.col(col).isNotNull(), F.col("date"))).alias("last_observed"))
    joined = extended.join(last, "site_id")
    missing = F.col(col).isNull()
    return joined.groupBy("site_id").agg(
        F.first("last_observed").alias("last_observed"),
        F.min(F.when(missing & (F.col("date") > F.col("last_observed")), F.col("date"))).alias("next_date"),
        F.coalesce(F.max(missing & (F.col("date") < F.col("last_observed"))), F.lit(False)).alias("has_gap"))


def horizon_accuracy(preds: DataFrame) -> DataFrame:
    """Per site and step ahead: errors of ``pred`` against ``actual`` (and of ``pred_log``
    against ``actual_log``), the same errors of the ``naive`` forecast, and the skill
    ``1 - rmse / naive_rmse``.  Rows without a finite prediction are left out."""
    rows = preds.filter(F.col("actual").isNotNull() & F.col("pred").isNotNull() & ~F.isnan("pred"))
    err = F.col("pred") - F.col("actual")
    log_err = F.col("pred_log") - F.col("actual_log")
    naive_err = F.col("naive") - F.col("actual")
    out = (rows.groupBy("site_id", "step")
           .agg(F.count(F.lit(1)).alias("n"),
                F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
                F.avg(F.abs(log_err)).alias("log_mae"), F.sqrt(F.avg(log_err * log_err)).alias("log_rmse"),
                F.avg(F.abs(naive_err)).alias("naive_mae"), F.sqrt(F.avg(naive_err * naive_err)).alias("naive_rmse")))
    return out.withColumn("skill", F.lit(1.0) - F.try_divide(F.col("rmse"), F.col("naive_rmse")))

