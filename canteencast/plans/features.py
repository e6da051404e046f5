"""Jobs that derive daily weather, calendar and seasonal features and the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.functions import columns as C
from canteencast.operators import calendar_features as cf
from canteencast.operators import arrivals, seasonal, weather_features
from canteencast.plans import ingest
from canteencast.plans.occupancy import daily_snapshots, occupancy_curves, snapshots_stage
from canteencast.plans.stages import CALENDARS, follow, inputs_key
from canteencast.sources import stored, tables
from canteencast.sources.calendars import with_calendar_flags


def noon_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noon temperature (forward-filled), its ten-day deviation and noon rain per station."""
    return weather_features.noon_weather(ingest.clean_weather(spark, data_dir))


def rain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning rain amount, rain flag and signed rain value per station and day."""
    return weather_features.rain_features(ingest.clean_weather(spark, data_dir))


def date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, season, month-part and calendar flags for every snapshot day."""
    return cf.date_flags(daily_snapshots(spark, data_dir), ingest.calendar_by_date(spark, data_dir))


def weekday_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's Monday-to-Friday 11:30 head counts."""
    return seasonal.weekday_series(daily_snapshots(spark, data_dir))


def seasonal_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-weekday exponential averages for ten smoothing factors."""
    return seasonal.seasonal_ewma(weekday_series(spark, data_dir))


def past_weeks_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean head count on the same weekday one to three weeks earlier."""
    return seasonal.past_weeks_mean(weekday_series(spark, data_dir))


def lagged_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative deviation from the seasonal average on the five previous rows."""
    return seasonal.lagged_deviation(seasonal.with_base(weekday_series(spark, data_dir)))


def fill_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasting target: closed days replaced by the seasonal average, and its log."""
    return seasonal.fill_closed_days(seasonal.with_base(weekday_series(spark, data_dir)))


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11:30 head count exactly k calendar days earlier."""
    return seasonal.calendar_lags(daily_snapshots(spark, data_dir))


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the five previous log targets, the gap to it and lagged gaps."""
    return seasonal.rolling_features(fill_closed_days(spark, data_dir))


def ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight-normalised exponential mean of earlier log targets."""
    return seasonal.ewma(fill_closed_days(spark, data_dir))


def difference_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary and seasonal differences of the log target."""
    return seasonal.difference_series(fill_closed_days(spark, data_dir))


def slice_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows 150 to 201 (zero-based) of each site's weekday series."""
    return seasonal.slice_series(weekday_series(spark, data_dir))


def arrival_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Morning arrivals by hour and earlier days' lunch leavers, for same-day models."""
    return arrivals.arrival_features(occupancy_curves(spark, data_dir), daily_snapshots(spark, data_dir))


def serving_stage(spark: SparkSession, data_dir: str) -> str:
    """Folder of the serving features by month.  Averages reach back over a site's history, so all rows are computed."""
    source = snapshots_stage(spark, data_dir)

    def build(_: list[str] | None) -> DataFrame:
        flagged = with_calendar_flags(fill_closed_days(spark, data_dir), ingest.calendar_by_date(spark, data_dir),
                                      flags=["is_event", "is_holiday_adjacent"])
        return flagged.select("site_id", "date", "log_people", "is_event", "is_holiday_adjacent")

    return follow(spark, f"{source}/serving-{inputs_key(spark, data_dir, CALENDARS)}", [source], build, C.month_of("date"))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log target with the event and holiday-adjacent flags per site weekday."""
    table = stored.read(spark, serving_stage(spark, data_dir))
    layout = "site_id bigint, date date, log_people double, is_event int, is_holiday_adjacent int"
    return spark.createDataFrame([], layout) if table is None else table


def extend_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving table plus future weekday rows (2023-07-03 to 2024-01-01) without target."""
    return cf.extend_calendar(serving_features(spark, data_dir), ingest.calendar_by_date(spark, data_dir))


def build_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide weekday feature table per site: snapshots, sales, seasonal averages,
    calendar flags, weather, past-week means, lagged deviations and the target.

    Every input is reduced to ``(site_id, date)`` grain before the joins; weather is
    attached through the site's station.
    """
    snaps = daily_snapshots(spark, data_dir).filter(C.is_weekday(F.col("date")))
    calendar = ingest.calendar_by_date(spark, data_dir)
    sites = tables.load(spark, data_dir, "sites").select("site_id", "station_code")
    series = seasonal.weekday_series(snaps)
    alphas = seasonal.ALPHAS
    ew = seasonal._folded(series, alphas, seasonal.CLOSED_FLOOR).checkpoint()
    names = {a: f"{int(round(a * 10)):02d}" for a in alphas}
    ew_wide = (ew.groupBy("site_id", "date")
               .agg(*[F.max(F.when(F.col("alpha") == a, F.col("ewma"))).alias(f"ewma_{n}") for a, n in names.items()],
                    *[F.max(F.when(F.col("alpha") == a, C.safe_log(F.col("ewma")))).alias(f"log_ewma_{n}")
                      for a, n in names.items()]))
    based = ew.filter(F.col("alpha") == seasonal.BASE_ALPHA).select("site_id", "date", "y", F.col("ewma").alias("base"))
    flags = cf.date_flags(snaps, calendar)
    clean = ingest.clean_weather(spark, data_dir).checkpoint()
    weather = (weather_features.noon_weather(clean)
               .join(weather_features.rain_features(clean), ["station_code", "date"], "full")
               .select("station_code", "date", "temperature", "temp_deviation", "rain_minutes",
                       "rain_signed", "is_rain"))
    out = (snaps
           .join(flags, ["site_id", "date"], "left")
           .join(ew_wide, ["site_id", "date"], "left")
           .join(seasonal.past_weeks_mean(series), ["site_id", "date"], "left")
           .join(seasonal.lagged_deviation(based), ["site_id", "date"], "left")
           .join(seasonal.fill_closed_days(based), ["site_id", "date"], "left")
           .join(sites, "site_id", "left")
           .join(weather, ["station_code", "date"], "left")
           .drop("station_code"))
    return out
