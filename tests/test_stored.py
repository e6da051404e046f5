"""Stored tables survive broken writes and repeated runs; saved models score like fresh fits."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from canteencast.functions import columns as C
from canteencast.operators import linear, regression
from canteencast.plans import training
from canteencast.plans.stages import stage
from canteencast.sources import flow, stored, tables

DAY = dt.date(2022, 9, 5)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_write_replaces_only_its_partitions(spark, tmp_path):
    root = str(tmp_path / "table")
    assert stored.read(spark, root) is None
    stored.write(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), root, F.col("k"))
    stored.write(spark.createDataFrame([("b", 20)], "k string, v int"), root, F.col("k"))
    assert {row.v for row in stored.read(spark, root).collect()} == {1, 20, 3}
    assert [row.v for row in stored.read(spark, root, [None]).collect()] == [3]
    stored.write(spark.createDataFrame([], "k string, v int"), root, F.col("k"))
    assert stored.read(spark, root).count() == 3


def test_rows_dealt_out_by_day_are_stored_without_another_shuffle(spark, tmp_path):
    root, days = str(tmp_path / "table"), spark.range(0, 600).selectExpr("id", "date_add(date'2022-09-01', cast(id % 60 as int)) as day")
    stored.write(days.repartition(4, "day"), root, C.month_of("day"), by_day=True)
    table = stored.read(spark, root).select("day", F.input_file_name().alias("file")).collect()
    assert len(table) == 600 and len({(row.day, row.file) for row in table}) == 60  # no day is in two files
    assert len({row.file for row in table}) > 2  # one more shuffle, by month, would leave a file a month


def test_merged_sensor_rows_keep_what_the_latest_load_has(spark):
    layout = "sensor_id long, site_id long, ts timestamp, count_in long, count_out long, source_file string, loaded_at timestamp"
    at, load, later = dt.datetime(2022, 9, 5, 10), dt.datetime(2022, 10, 1), dt.datetime(2022, 11, 1)
    rows = spark.createDataFrame([(1, 1, at, 90, 90, "z", load), (1, 1, at, None, 5, "a", later), (1, 1, at, 4, None, "b", later),
                                  (2, 1, at, 7, 7, "a", load), (2, 1, at, None, 3, "a", later)], layout)
    merged = flow.merge_flow_rows(rows)
    assert _rows(merged.select("sensor_id", F.coalesce("count_in", F.lit(-1)), "count_out", "source_file")) == [(1, 4, 5, "b"), (2, -1, 3, "a")]
    assert "Window" not in merged._jdf.queryExecution().executedPlan().toString()


def test_a_broken_write_changes_nothing_and_the_next_one_succeeds(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    stored.write(first, root, F.col("k"))
    # A writer that is lost before the commit leaves its files without the mark of a complete write.
    broken = os.path.join(root, "version=00000001", "part=a")
    first.limit(0).write.parquet(broken)
    assert _rows(stored.read(spark, root)) == [("a", 1), ("b", 2)]
    stored.write(spark.createDataFrame([("a", 5)], "k string, v int"), root, F.col("k"))
    assert _rows(stored.read(spark, root)) == [("a", 5), ("b", 2)]


def test_a_stage_is_computed_once_for_the_same_files(spark, tmp_path):
    folder, calls = str(tmp_path), []
    path = f"{folder}/numbers.parquet"
    pq.write_table(spark.range(3).toArrow(), path)

    def build():
        calls.append(1)
        return spark.read.parquet(path).select((F.col("id") * 2).alias("double"))

    assert _rows(stage(spark, folder, "doubles", ["numbers"], build)) == [(0,), (2,), (4,)]
    assert _rows(stage(spark, folder, "doubles", ["numbers"], build)) == [(0,), (2,), (4,)]
    assert len(calls) == 1
    pq.write_table(spark.range(4).toArrow(), path)
    spark.catalog.refreshByPath(path)
    assert stage(spark, folder, "doubles", ["numbers"], build).count() == 4


def test_a_loaded_model_scores_like_a_fresh_fit(spark, data_dir):
    training.fit_elastic_net(spark, data_dir)
    got = training.score_rows(spark, data_dir).toPandas().sort_values(["site_id", "date"])
    rows = regression.meal_features(training._training_rows(spark, data_dir), ["site_id"], F.col("split") == "train")
    fits = regression.fit_people_to_meals(rows.filter("split = 'train'"), ["site_id"])
    want = linear.predict(rows, fits, ["site_id"], ["b", "b2"]).toPandas().sort_values(["site_id", "date"])
    assert len(got) == len(want) > 0
    np.testing.assert_allclose(got["pred"].to_numpy(float), want["pred"].to_numpy(float), rtol=1e-9)


def test_exchange_formats_and_unions(spark, tmp_path):
    first = spark.createDataFrame([(1, "a")], "id int, name string")
    second = spark.createDataFrame([(2,)], "id int")
    both = tables.union_batches([first, second])
    for fmt in ("parquet", "csv"):
        path = str(tmp_path / fmt)
        tables.write_table(both, path, fmt)
        assert {tuple(row) for row in tables.read_table(spark, path, fmt, both.schema).collect()} == {(1, "a"), (2, None)}
