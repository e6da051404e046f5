"""Small hand-made inputs with known answers, including odd rows (nulls, gaps, ties)."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from canteencast.operators import metrics, occupancy, profiles, seasonal, snapshots
from canteencast.operators.diagnostics import acf, present_values
from canteencast.sources import calendars, flow, sales

D0 = dt.date(2022, 3, 7)  # a Monday


def _utc(*args):
    return dt.datetime(*args)


def _series(spark, values, step_days=1, site=1, start=D0, col="y"):
    rows = [Row(site_id=site, date=start + dt.timedelta(days=i * step_days), **{col: None if v is None else float(v)})
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"site_id long, date date, {col} double")


def _col(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def _close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9)
               for x, y in zip(a, b)) and len(a) == len(b)


def test_running_occupancy_resets_each_local_day(spark):
    sites = spark.createDataFrame([(1, "UTC")], "site_id long, time_zone string")
    rows = [(10, 1, _utc(2022, 3, 7, 9, 0), 5, 0), (10, 1, _utc(2022, 3, 7, 9, 5), 3, 1),
            (10, 1, _utc(2022, 3, 7, 9, 10), 0, 9), (10, 1, _utc(2022, 3, 8, 9, 0), 2, 0)]
    clean = spark.createDataFrame(rows, "sensor_id long, site_id long, ts timestamp, count_in long, count_out long")
    curves = occupancy.occupancy_curves(clean, sites)
    assert _col(curves, "occupancy", "ts") == [5, 7, -2, 2]


def test_smoothing_is_zero_padded_and_crosses_midnight(spark):
    sites = spark.createDataFrame([(1, "UTC")], "site_id long, time_zone string")
    rows = [(10, 1, _utc(2022, 3, 7, 23, 55), 3, 0), (10, 1, _utc(2022, 3, 8, 0, 0), 6, 0),
            (10, 1, _utc(2022, 3, 8, 0, 5), 9, 0)]
    clean = spark.createDataFrame(rows, "sensor_id long, site_id long, ts timestamp, count_in long, count_out long")
    sm = occupancy.smoothed_flow(occupancy.occupancy_curves(clean, sites))
    assert _close(_col(sm, "smooth_in", "ts"), [3.0, 6.0, 5.0])


def test_summer_time_follows_zone_rules(spark):
    sites = spark.createDataFrame([(1, "Europe/Zurich")], "site_id long, time_zone string")
    summer = ["2022-03-27", "2022-06-29", "2022-10-29", "2023-03-26", "2023-10-28"]
    winter = ["2022-02-28", "2022-03-26", "2022-10-30", "2023-03-25", "2023-10-29"]
    rows = [(10, 1, dt.datetime.fromisoformat(d + "T12:00:00"), 1, 0) for d in summer + winter]
    clean = spark.createDataFrame(rows, "sensor_id long, site_id long, ts timestamp, count_in long, count_out long")
    got = {r["ts"].date().isoformat(): r["local_ts"].hour for r in occupancy.occupancy_curves(clean, sites).collect()}
    assert all(got[d] == 14 for d in summer) and all(got[d] == 13 for d in winter)


def test_clock_columns(spark):
    sites = spark.createDataFrame([(1, "UTC")], "site_id long, time_zone string")
    rows = [(10, 1, _utc(2022, 3, 7, h, m), 1, 0) for h, m in [(10, 0), (11, 30), (12, 20)]]
    clean = spark.createDataFrame(rows, "sensor_id long, site_id long, ts timestamp, count_in long, count_out long")
    curves = occupancy.occupancy_curves(clean, sites)
    assert _col(curves, "decimal_hour", "ts") == [10.0, 11.5, 12.33]
    assert _col(curves, "weekday_name", "ts") == ["Monday"] * 3


def test_snapshot_needs_the_anchor_and_is_exact(spark):
    sites = spark.createDataFrame([(1, "UTC")], "site_id long, time_zone string")
    rows = [(10, 1, _utc(2022, 3, 7, 10, 0), 4, 0), (10, 1, _utc(2022, 3, 7, 12, 20), 1, 0),
            (10, 1, _utc(2022, 3, 8, 10, 0), 4, 0), (10, 1, _utc(2022, 3, 8, 11, 35), 1, 0)]
    clean = spark.createDataFrame(rows, "sensor_id long, site_id long, ts timestamp, count_in long, count_out long")
    snaps = snapshots.snapshot_at(occupancy.occupancy_curves(clean, sites)).collect()
    assert len(snaps) == 1 and snaps[0]["people_1000"] == 4 and snaps[0]["people_1130"] is None
    assert snaps[0]["people_1220"] == 5


def test_normalized_difference_and_classification(spark):
    df = spark.createDataFrame([(1, D0, 200, 150), (1, D0 + dt.timedelta(1), 0, 5),
                                (1, D0 + dt.timedelta(2), 100, None), (1, D0 + dt.timedelta(5), 10, 25),
                                (1, D0 + dt.timedelta(6), 10, 3)],
                               "site_id long, date date, people_1000 long, people_1220 long")
    from canteencast.functions.columns import normalized_difference
    got = _col(df.select("date", normalized_difference(F.col("people_1000"), F.col("people_1220")).alias("v")), "v")
    assert got[:3] == [0.25, None, None]
    classes = _col(snapshots.classify_days(df), "day_class")
    assert classes == ["workday", "holiday", None, None, "closed"]


def test_forward_fill_and_trailing_deviation(spark):
    w = spark.createDataFrame(
        [("S", D0 + dt.timedelta(i), "12:00", "T", v) for i, v in enumerate([None, 4.0, None, 7.0])],
        "station_code string, date date, clock string, parameter string, value double")
    from canteencast.operators.weather_features import noon_weather
    assert _col(noon_weather(w), "temperature") == [None, 4.0, 4.0, 7.0]
    w2 = spark.createDataFrame(
        [("S", D0 + dt.timedelta(i), "12:00", "T", v) for i, v in enumerate([1.0, 2.0, 6.0, 10.0])],
        "station_code string, date date, clock string, parameter string, value double")
    assert _col(noon_weather(w2, window_days=3), "temp_deviation") == [None, None, 3.0, 4.0]


@pytest.mark.parametrize("values, expected", [
    ([100, 10, 200, 30, 150], [None, 100, 100, 120, 102]),
    ([100, None, 200, 150], [None, 100, None, 200]),
])
def test_seasonal_ewma_weekly(spark, values, expected):
    s = _series(spark, values, step_days=7)
    got = _col(seasonal.seasonal_ewma(s, [0.2]), "ewma")
    assert _close(got, [None if e is None else float(e) for e in expected])


def test_seasonal_ewma_restarts_after_absent_week(spark):
    weeks = [0, 1, 3, 4]
    s = spark.createDataFrame([(1, D0 + dt.timedelta(days=7 * w), v) for w, v in zip(weeks, [100.0, 200.0, 50.0, 80.0])],
                              "site_id long, date date, y double")
    assert _close(_col(seasonal.seasonal_ewma(s, [0.2]), "ewma"), [None, 100.0, None, 50.0])


def test_past_weeks_mean(spark):
    s = _series(spark, [100, 10, 190, 40, 70], step_days=7)
    assert _close(_col(seasonal.past_weeks_mean(s), "past_weeks_mean"), [None, 100.0, 55.0, 100.0, 80.0])


def test_rolling_mean_and_ewma(spark):
    s = _series(spark, [2, 4, 9, 1], col="log_people")
    assert _close(_col(seasonal.rolling_features(s, n=2), "rolling_mean"), [None, None, 3.0, 6.5])
    e = _series(spark, [3, 6, 12, 1], col="log_people")
    assert _close(_col(seasonal.ewma(e, alpha=0.5), "ewma"), [None, 3.0, 5.0, 9.0])


def test_differences_by_position(spark):
    s = _series(spark, list(range(1, 13)), col="log_people")
    got = {(r["d"], r["seasonal_d"], r["date"]): r["value"] for r in seasonal.difference_series(s).collect()}
    last = D0 + dt.timedelta(11)
    assert got[(1, 0, last)] == 1.0 and got[(0, 1, last)] == 5.0 and got[(1, 1, last)] == 0.0
    assert got[(0, 2, last)] == 0.0 and got[(0, 2, D0 + dt.timedelta(9))] is None


def test_quantiles_interpolate(spark):
    rows = [(1, 0, 600, D0 + dt.timedelta(i), float(v)) for i, v in enumerate([1, 2, 4, 10])]
    curves = spark.createDataFrame(rows, "site_id long, weekday int, minute_of_day int, date date, occupancy double")
    q = profiles.intraday_quantiles(curves).collect()[0]
    assert _close([q["q10"], q["q25"], q["q75"], q["q90"]], [1.3, 1.75, 5.5, 8.2])


def test_forecast_metrics(spark):
    df = spark.createDataFrame([(1, 100.0, 110.0), (1, 200.0, 180.0), (1, None, 5.0)],
                               "site_id long, actual double, pred double")
    m = metrics.forecast_metrics(df, "actual", "pred", ["site_id"]).collect()[0]
    assert m["n"] == 2 and abs(m["rmse"] - 15.811388) < 1e-6 and m["mae"] == 15.0
    assert abs(m["r2"] - 0.9) < 1e-12 and abs(m["maloge"] - 0.100335) < 1e-6


def test_acf_small(spark):
    s = _series(spark, [1, 2, 3, 4, 5], col="log_people")
    got = {r["lag"]: r["acf"] for r in acf(present_values(s)).collect()}
    assert abs(got[1] - 0.4) < 1e-12 and abs(got[2] + 0.1) < 1e-12 and got[0] == 1.0


def test_month_thirds_and_weeks(spark):
    days = [1, 10, 11, 21, 22, 31]
    df = spark.createDataFrame([(1, dt.date(2022, 3, d), 50, 10.0) for d in days],
                               "site_id long, date date, people_1130 long, meals_sold double")
    cal = spark.createDataFrame([], "date date, is_event int")
    out = profiles.segment_means(df, cal)
    thirds = {r["value"]: r["days"] for r in out.filter(F.col("dim") == "month_third").collect()}
    assert thirds == {0: 2, 1: 2, 2: 2}


def test_calendar_counts_backwards_ranges_and_repeats(spark):
    days = spark.createDataFrame([(D0, "event", "a", None), (D0, "event", "a", None)],
                                 "day date, kind string, label string, region string")
    ranges = spark.createDataFrame([(D0 + dt.timedelta(3), D0 + dt.timedelta(1), "vacation", "b")],
                                   "range_start date, range_end date, kind string, label string")
    rows = {r["date"]: r for r in calendars.calendar_by_date(days, ranges).collect()}
    assert len(rows) == 4 and rows[D0]["is_event"] == 1 and rows[D0]["is_vacation"] == 0
    assert all(rows[D0 + dt.timedelta(k)]["is_vacation"] == 1 for k in (1, 2, 3))


def test_flow_cleaning_rules(spark):
    rows = [
        (1, 9, "2022-03-07T10:00Z", 5, 1, "a.csv", _utc(2022, 4, 1)),
        (1, 9, "2022-03-07T10:00Z", 5, 1, "a.csv", _utc(2022, 4, 1)),   # exact repeat
        (1, 9, "2022-03-07T10:00Z", 7, -1, "a-fix.csv", _utc(2022, 5, 1)),  # later correction
        (1, 9, "07.03.2022 10:05", 1, 1, "a.csv", _utc(2022, 4, 1)),   # other layout
        (1, 9, "2022-03-07T10:10Z", None, 2, "a.csv", _utc(2022, 4, 1)),
        (1, 9, "2022-03-07T10:10Z", 4, 2, "a.csv", _utc(2022, 4, 1)),   # repeat with the gap filled
    ]
    raw = spark.createDataFrame(rows, "sensor_id long, site_id long, ts_text string, count_in long, "
                                      "count_out long, source_file string, loaded_at timestamp")
    clean = {r["ts"].minute: r for r in flow.clean_flow_counts(raw).collect()}
    assert set(clean) == {0, 10}
    assert clean[0]["count_in"] == 7 and clean[0]["count_out"] is None and clean[0]["source_file"] == "a-fix.csv"
    assert clean[10]["count_in"] == 4
    audit = {r["source_file"]: r for r in flow.flow_load_audit(raw).collect()}
    assert audit["a.csv"]["bad_ts"] == 1 and audit["a.csv"]["repeats"] == 2 and audit["a.csv"]["superseded"] == 1
    assert audit["a.csv"]["kept"] == 1 and audit["a-fix.csv"]["kept"] == 1


def test_sales_parsing_and_corrections(spark):
    rows = [(1, " 5.3.2022 ", 10.0, "s_202203.csv"), (1, "05.03.2022", 12.0, "s_202203_corr.csv"),
            (1, "6.3.2022", None, "s_202203.csv"), (1, "6.3.2022", 9.0, "s_202203.csv"),
            (1, "31.2.2022", 1.0, "s_202203.csv"), (1, "2022-03-07", 1.0, "s_202203.csv")]
    raw = spark.createDataFrame(rows, "site_id long, sale_date string, sold_menus double, file_name string")
    got = {r["date"].day: r["meals_sold"] for r in sales.clean_meal_sales(raw).collect()}
    assert got == {5: 12.0, 6: 9.0}
    assert sales.sales_quarantine(raw).count() == 2


def test_attendance_noise_floor(spark):
    snaps = spark.createDataFrame([(1, D0, 50), (1, D0 + dt.timedelta(7), 30)],
                                  "site_id long, date date, people_1130 long")
    sites = spark.createDataFrame([(1, 100), (2, None)], "site_id long, capacity int")
    r = metrics.attendance_noise_floor(snaps, sites).collect()[0]
    assert r["p"] == 0.4 and abs(r["rmse_floor"] - math.sqrt(100 * 0.4 * 0.6)) < 1e-12


def test_frame_helpers(spark):
    from canteencast.operators import frames
    df = spark.createDataFrame([(1, dt.date(2022, 3, d), float(d)) for d in (1, 10, 11, 21, 22, 31)],
                               "site_id long, date date, v double")
    b = {r["date"].day: r["month_third"] for r in frames.period_buckets(df).collect()}
    assert b == {1: 0, 10: 0, 11: 1, 21: 1, 22: 2, 31: 2}
    assert frames.filter_weekdays(df, (1, 2, 3)).count() == 4  # 1, 22 March 2022 are Tuesdays; 10, 31 Thursdays
    assert frames.between_dates(df, "2022-03-10", "2022-03-22").count() == 2
    assert frames.exclude_dates(df, spark.createDataFrame([(dt.date(2022, 3, 1),)], "d date")).count() == 5
    lg = frames.undo_log_difference(frames.to_log(df, ["v"]).withColumn("p", F.lit(0.0)), "p", "log_v")
    assert _close(_col(lg, "level_pred"), [None, 1.0, 10.0, 11.0, 21.0, 22.0])
    t = spark.createDataFrame([(1, 0, 3.0), (1, 1, 2.0), (1, 2, 2.0)], "site_id long, trial int, loss double")
    assert [r["trial"] for r in frames.best_trials(t, "loss", ["site_id"]).collect()] == [1]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from canteencast.plans import features
    a = features.seasonal_ewma(spark, data_dir).toPandas()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = features.seasonal_ewma(spark, data_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    from tests.support import assert_frames_match
    assert_frames_match(a, b)


def test_horizon_accuracy_scores_each_step_and_skips_failed_fits(spark):
    rows = [  # site, step, actual, pred, naive; the NaN prediction stands for a failed fit
        (1, 1, 10.0, 12.0, 14.0), (1, 1, 20.0, 18.0, 20.0), (1, 2, 10.0, float("nan"), 11.0),
        (1, 2, 10.0, 13.0, 16.0),
    ]
    preds = spark.createDataFrame(
        [(s, k, a, p, math.log(a), math.log(p) if p == p else float("nan"), n) for s, k, a, p, n in rows],
        "site_id long, step int, actual double, pred double, actual_log double, pred_log double, naive double")
    got = {r["step"]: r for r in metrics.horizon_accuracy(preds).collect()}
    assert got[1]["n"] == 2 and abs(got[1]["rmse"] - 2.0) < 1e-12 and abs(got[1]["mae"] - 2.0) < 1e-12
    assert abs(got[1]["naive_rmse"] - math.sqrt(8.0)) < 1e-12
    assert abs(got[1]["skill"] - (1 - 2.0 / math.sqrt(8.0))) < 1e-12
    assert got[2]["n"] == 1 and abs(got[2]["rmse"] - 3.0) < 1e-12 and abs(got[2]["skill"] - 0.5) < 1e-12
    assert abs(got[2]["log_mae"] - abs(math.log(13.0) - math.log(10.0))) < 1e-12
