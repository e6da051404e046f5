"""Repaired occupancy: complete days, small changes where there are no faults, and planted faults mostly undone."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from canteencast.functions import columns as C
from canteencast.operators import occupancy, repair, snapshots
from canteencast.plans import ingest
from canteencast.plans import occupancy as jobs
from canteencast.sources import tables


def at_half_past_eleven(curves):
    rows = curves.where("minute_of_day = 690 and weekday(date) < 5").select("site_id", "date", "occupancy").toPandas()
    return rows.set_index(["site_id", "date"])["occupancy"]


def test_days_are_complete_and_keep_delivered_rows(spark, data_dir):
    found = jobs.repaired_occupancy(spark, data_dir).toPandas()
    curves = jobs.occupancy_curves(spark, data_dir).select("site_id", "ts").toPandas()
    assert not found.duplicated(["site_id", "ts"]).any() and (found["occupancy"] >= 0).all()
    assert set(map(tuple, found.loc[found["delivered"], ["site_id", "ts"]].values)) == set(map(tuple, curves.values))
    zones = {r.site_id: ZoneInfo(r.time_zone) for r in tables.load(spark, data_dir, "sites").collect()}
    for (site, date), rows in found.groupby(["site_id", "date"]):
        ends = [dt.datetime.combine(date + dt.timedelta(i), dt.time(), zones[site]).timestamp() for i in (0, 1)]
        assert len(rows) == (ends[1] - ends[0]) / 300, (site, date)
    plain = jobs.daily_snapshots(spark, data_dir).where("weekday(date) < 5").toPandas().set_index(["site_id", "date"])["people_1130"].dropna()
    change = (at_half_past_eleven(jobs.repaired_occupancy(spark, data_dir)).reindex(plain.index) - plain).abs()
    assert ((change <= 3) | (change <= 0.05 * plain)).groupby("site_id").mean().min() >= 0.5


@pytest.mark.parametrize("fault", ["impossible", "missing"])
def test_planted_faults_are_mostly_undone(spark, data_dir, fault):
    """On every tenth day, counts of one sensor are made up or left out between 08:00 and 10:00."""
    sites, sensors = tables.load(spark, data_dir, "sites"), tables.load(spark, data_dir, "door_sensors")
    flow = ingest.clean_flow_counts(spark, data_dir)
    local = C.local_wall_clock(F.col("ts"), F.col("time_zone"))
    rows = flow.join(sites.select("site_id", "time_zone"), "site_id").withColumns({"hour": F.hour(local), "minute": F.minute(local), "date": F.to_date(local)})
    hit = (F.pmod(F.unix_date("date"), F.lit(10)) == 3) & F.col("hour").between(8, 9)
    if fault == "missing":
        rows = rows.where(~hit)
    else:
        rows = rows.withColumn("count_in", F.col("count_in") + F.when(hit & (F.col("hour") == 9) & (F.col("minute") == 0), 1000).otherwise(0))
    faulty = rows.select(flow.columns).checkpoint()
    days = rows.where(F.pmod(F.unix_date("date"), F.lit(10)) == 3).where("weekday(date) < 5").select("site_id", "date").distinct().toPandas()
    index = days.set_index(["site_id", "date"]).index

    def change(curves, before):
        return (at_half_past_eleven(curves) - at_half_past_eleven(before)).reindex(index).abs().median()

    repaired = change(repair.repaired_occupancy(faulty, sensors, sites), jobs.repaired_occupancy(spark, data_dir))
    assert repaired <= change(occupancy.occupancy_curves(faulty, sites), jobs.occupancy_curves(spark, data_dir)) / 3


def test_only_installed_sensors_are_filled(spark):
    """Two sensors with made-up steady counts: one is removed after a week, the other fails for an hour."""
    start = dt.datetime(2022, 3, 21)  # the clock change of March 27 lies in the first week
    flow = [(sensor, 1, start + dt.timedelta(minutes=5 * i), 2, 1, "f", start) for sensor in (1, 2) for i in range(288 * 14)
            if (sensor == 1 or i < 288 * 7) and not (sensor == 1 and 288 * 10 + 100 <= i < 288 * 10 + 112)]
    flow[5] = (*flow[5][:3], None, -1, "f", start)
    table = spark.createDataFrame(flow, "sensor_id bigint, site_id bigint, ts timestamp, count_in bigint, count_out bigint, source_file string, loaded_at timestamp")
    sensors = spark.createDataFrame([(1, 1, start, None), (2, 1, start, start + dt.timedelta(7))], "sensor_id bigint, site_id bigint, installed_at timestamp, removed_at timestamp")
    sites = spark.createDataFrame([(1, "Europe/Zurich")], "site_id bigint, time_zone string")
    found = repair.repaired_occupancy(table, sensors, sites).toPandas().sort_values("ts")
    by_day = found.groupby("date")["occupancy"]
    assert by_day.size()[dt.date(2022, 3, 27)] == 276 and by_day.size()[dt.date(2022, 3, 26)] == 288
    assert by_day.last()[dt.date(2022, 3, 26)] == 2 * 288 and by_day.last()[dt.date(2022, 3, 27)] == 2 * 276
    assert abs(by_day.last()[dt.date(2022, 3, 31)] - 288) < 1e-6 and (~found["delivered"]).sum() >= 12
    assert repair.repaired_occupancy(table.limit(0), sensors, sites).count() == 0
