"""Forecasting jobs: decomposition, smoothing, seasonal ARIMA fits, forecasts, order
search, walk-forward backtests and the conversion of head counts into meals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.operators import forecasting as fc
from canteencast.functions import columns as C
from canteencast.operators import calendar_features, comparison, meal_orders, metrics, new_sites, order_levels, regression, same_day, serving
from canteencast.plans import features, ingest
from canteencast.plans.occupancy import daily_snapshots, snapshots_stage
from canteencast.plans.training import meals_model
from canteencast.plans.stages import CALENDARS, follow, inputs_key
from canteencast.sources import stored, tables
from canteencast.sources.calendars import with_calendar_flags


def model_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's weekday series with the filled and log targets and calendar flags."""
    targets = features.fill_closed_days(spark, data_dir)
    return with_calendar_flags(targets, ingest.calendar_by_date(spark, data_dir),
                               flags=["is_event", "is_holiday_adjacent"])


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust STL of each site's filled head count for seasonal spans 7, 13, 23 and 33."""
    return fc.stl_decompose(model_series(spark, data_dir))


def holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holt-Winters fits (additive and multiplicative season) with five forecasts."""
    return fc.holt_winters(model_series(spark, data_dir))


def fit_sarimax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-flag regression with (1,0,1)(0,1,1,5) errors on the log head count."""
    return fc.fit_sarimax(model_series(spark, data_dir))


def forecast_sarimax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head counts of the five weekdays after each site's last one, from the serving table."""
    table = calendar_features.fill_future_weekdays(features.extend_calendar(spark, data_dir),
                                                   ingest.calendar_by_date(spark, data_dir))
    return fc.forecast_sarimax(table)


def sarimax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.sarimax_backtest(model_series(spark, data_dir))


def sarimax_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward seasonal ARIMA from row 150, refitted at every origin; errors pooled
    per site on the log scale and on head counts."""
    preds = sarimax_predictions(spark, data_dir).checkpoint()  # both scores read them, and each origin costs a fit
    level = metrics.forecast_metrics(preds, "actual", "pred", ["site_id"])
    logs = metrics.log_forecast_metrics(preds, "actual_log", "pred_log", ["site_id"]).select(
        "site_id", "log_mae", "log_rmse")
    return level.join(logs, "site_id", "left")


def search_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """AIC and residual RMSE of the 96 seasonal ARIMA orders per site."""
    return fc.search_orders(model_series(spark, data_dir))


def stl_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-origin STL plus elastic-net forecasts of the head count from row 150."""
    return fc.stl_regression_forecast(model_series(spark, data_dir))


def tune_stl_regression(spark: SparkSession, data_dir: str, trials: int = 100) -> DataFrame:
    """Walk-forward search of the STL-plus-elastic-net forecast: ln(alpha) over [-2, 2],
    the mix over [0, 1] and the seasonal span from 7, 13 and 23, 100 trials per site."""
    return fc.tune_stl_regression(model_series(spark, data_dir), trials=trials)


def stl_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-origin STL plus ARIMA(1,1,0) forecasts of the head count from row 150."""
    return fc.stl_arima_forecast(model_series(spark, data_dir))


def flag_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with a seasonal-model residual below -0.25 or an STL weight below 0.2."""
    series = model_series(spark, data_dir)
    return fc.flag_outliers(fc.fit_sarimax(series), fc.stl_decompose(series, spans=[13]))


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward head-count forecasts converted into meals with each site's
    people-to-meals model and scored against meals sold (actual first)."""
    preds = sarimax_predictions(spark, data_dir)
    model = meals_model(spark, data_dir)
    sales = ingest.clean_meal_sales(spark, data_dir)
    meals = regression.predict_meals(preds.select("site_id", "date", F.col("pred").alias("people_pred")),
                                     model, "people_pred")
    scored = meals.join(sales, ["site_id", "date"], "inner")
    return metrics.forecast_metrics(scored, "meals_sold", "meals_pred", ["site_id"])


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the serving seasonal ARIMA forecasts by the number of weekdays ahead.

    Walk-forward from row 150: each origin refits once and forecasts the next five
    weekdays with their known calendar flags.  Per site and step: errors on head counts
    and on the log scale, the same errors of the same-weekday-last-week forecast made
    at the same origin, and the skill ``1 - rmse / naive_rmse`` (positive when the
    model beats that forecast).
    """
    return metrics.horizon_accuracy(fc.horizon_backtest(model_series(spark, data_dir)))


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward predictions of every forecasting model, stored by month."""
    source = features.serving_stage(spark, data_dir)

    def build(_: list[str] | None) -> DataFrame:
        series = features.serving_features(spark, data_dir).where("log_people is not null")
        return comparison.backtest_models(series.withColumn("people", F.exp("log_people")).checkpoint())

    table = stored.read(spark, follow(spark, f"{source}/model_predictions", [source], build, C.month_of("date")))
    layout = "site_id bigint, date date, model string, actual double, pred double"
    return spark.createDataFrame([], layout) if table is None else table


def compare_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the forecasting models on the same days from row 150, and the best one of each site."""
    return comparison.rank_models(model_predictions(spark, data_dir))


def food_waste_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meals left over and missing per site if orders had sufficed on 50, 80, 90 or 95% of days.

    The orders of each day are stored by month beside the sales.
    """
    source = ingest.sales_stage(spark, data_dir)

    def build(_: list[str] | None) -> DataFrame:
        sales = ingest.clean_meal_sales(spark, data_dir).where("meals_sold is not null")
        days = sales.select("site_id", "date", F.col("meals_sold").cast("double").alias("meals"))
        return order_levels.daily_orders(with_calendar_flags(days, ingest.calendar_by_date(spark, data_dir),
                                                             flags=["is_event", "is_holiday_adjacent"]).checkpoint())

    table = stored.read(spark, follow(spark, f"{source}/order_levels-{inputs_key(spark, data_dir, CALENDARS)}", [source], build,
                                      C.month_of("date")))
    layout = "site_id bigint, date date, level double, sold double, ordered double"
    return order_levels.waste_tradeoff(spark.createDataFrame([], layout) if table is None else table)


def order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays up to each site's last observed one and the weekdays of the week after it, with people, meals and calendar flags.

    Listed holidays carry no values, as they say nothing about open days.
    """
    snaps = daily_snapshots(spark, data_dir)
    last = (features.serving_features(spark, data_dir).where("log_people is not null").groupBy("site_id").agg(F.max("date").alias("last_date")))
    past = (snaps.where(C.is_weekday(F.col("date"))).join(last, "site_id").where("date <= last_date")
            .select("site_id", "date", F.col("people_1130").cast("double").alias("people"), F.col("meals_sold").alias("meals"),
                    F.lit(None).cast("int").alias("order_ahead")))
    coming = meal_orders.next_week(last).select(
        "site_id", "date", *[F.lit(None).cast("double").alias(c) for c in ("people", "meals")], F.col("days_ahead").alias("order_ahead"))
    days = with_calendar_flags(past.unionByName(coming), ingest.calendar_by_date(spark, data_dir),
                               flags=["is_event", "is_holiday_adjacent", "is_holiday"])
    return days.withColumns({c: F.when(F.col("is_holiday") == 0, F.col(c)) for c in ("people", "meals")})


def weekly_meal_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and meals to expect at each site on every workday of the seven days after its last observed one."""
    days = order_days(spark, data_dir).checkpoint()
    open_days = days.where("order_ahead is not null and is_holiday = 0").select("site_id", "date", F.col("order_ahead").alias("days_ahead"))
    people, meals = (meal_orders.forecast(days, value, F.col("days_ahead") == F.col("order_ahead")) for value in ("people", "meals"))
    orders = (open_days.join(people, ["site_id", "date", "days_ahead"], "left").join(meals, ["site_id", "date", "days_ahead"], "left")
              .select("site_id", "date", "days_ahead", "people", "meals").checkpoint())
    serving.update_forecasts(spark, f"{snapshots_stage(spark, data_dir)}/meal_orders", orders)
    return orders


def same_day_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head counts at 11:30 and 12:20 and meals of each weekday, as forecast at 10:00; stored by site and day."""
    forecasts = same_day.same_day_forecasts(daily_snapshots(spark, data_dir)).checkpoint()
    serving.update_forecasts(spark, f"{snapshots_stage(spark, data_dir)}/same_day_forecasts", forecasts)
    return forecasts


def new_site_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance and meals to expect at each office if it had no history, from the other offices and its capacity."""
    return new_sites.new_site_estimates(daily_snapshots(spark, data_dir), tables.load(spark, data_dir, "sites"))
