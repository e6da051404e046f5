"""Jobs that run series diagnostics per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteencast.operators import diagnostics as diag
from canteencast.plans import features


def acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample autocorrelation of each site's log head count up to 40 lags."""
    values = diag.present_values(features.fill_closed_days(spark, data_dir))
    return diag.acf(values).drop("n")


def pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yule-Walker partial autocorrelation of each site's log head count."""
    values = diag.present_values(features.fill_closed_days(spark, data_dir))
    return diag.pacf(diag.acf(values))


def ljung_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portmanteau tests of the seasonal-naive log residuals, lags 1-5."""
    residuals = diag.seasonal_residuals(features.fill_closed_days(spark, data_dir))
    return diag.ljung_box(diag.acf(residuals, 5))


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q points and histogram bins of the seasonal-naive log residuals."""
    return diag.residual_qq(diag.seasonal_residuals(features.fill_closed_days(spark, data_dir)))


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each site's log head count."""
    return diag.adf_test(diag.present_values(features.fill_closed_days(spark, data_dir)))


def autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(5) on log head-count differences with fitted one-step values."""
    return diag.autoregression(features.fill_closed_days(spark, data_dir))


def seasonal_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """AR(5) on log head-count differences with weekday-cycle effects."""
    return diag.seasonal_autoregression(features.fill_closed_days(spark, data_dir))
