"""Stages and streams that take deliveries one after another hold what all deliveries together give."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from canteencast.operators import snapshots
from canteencast.operators.occupancy import occupancy_curves
from canteencast.plans import features, ingest, occupancy, refresh, streams
from canteencast.sources import flow, head_counts, sales, stored, tables
from canteencast.streaming import flow as flow_stream
from tests.support import assert_frames_match

ORDER = {"flow_counts": "loaded_at", "meal_sales": "file_name", "head_counts": "received_at"}
WHOLE = ["sites", "calendar_days", "calendar_ranges"]


@pytest.fixture
def deliver(data_dir, tmp_path):
    """Write deliveries of the given parts, in tenths, to a folder of tables; returns the folder and the function."""
    sources = {name: pq.read_table(os.path.join(data_dir, f"{name}.parquet")).sort_by(column) for name, column in ORDER.items()}
    for name in WHOLE:
        pq.write_table(pq.read_table(os.path.join(data_dir, f"{name}.parquet")), tmp_path / f"{name}.parquet")

    def add(first: int, last: int, only: list[str] | None = None) -> None:
        for name in only or ORDER:
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            size = sources[name].num_rows
            rows = sources[name].slice(size * first // 10, size * last // 10 - size * first // 10)
            pq.write_table(rows, tmp_path / f"{name}.parquet" / f"part-{first}-{last}.parquet")

    return str(tmp_path), add


def test_deliveries_in_any_order_give_the_same_stages(spark, deliver):
    folder, add = deliver
    for first, last in ((6, 10), (0, 3), (3, 6)):
        add(first, last)
        refresh.refresh_stages(spark, folder)
    raw = {name: tables.load(spark, folder, name) for name in [*ORDER, "sites"]}
    curves = occupancy_curves(flow.clean_flow_counts(raw["flow_counts"]), raw["sites"])
    expected = {ingest.clean_flow_counts: (flow.clean_flow_counts(raw["flow_counts"]), ["sensor_id", "ts"]),
                ingest.clean_meal_sales: (sales.clean_meal_sales(raw["meal_sales"]), ["site_id", "date"]),
                ingest.latest_head_counts: (head_counts.latest_head_counts(raw["head_counts"]), ["site_id", "obs_date"]),
                occupancy.occupancy_curves: (curves, ["site_id", "ts"]),
                occupancy.daily_snapshots: (snapshots.daily_snapshots(curves, sales.clean_meal_sales(raw["meal_sales"])), ["site_id", "date"])}
    for job, (table, keys) in expected.items():
        assert_frames_match(job(spark, folder).toPandas(), table.toPandas(), keys=keys)
    bad = flow.flow_quarantine(raw["flow_counts"]).distinct()
    assert ingest.flow_quarantine(spark, folder).exceptAll(bad).isEmpty() and ingest.flow_quarantine(spark, folder).count() == bad.count()

    def files():
        return {path for job in (*expected, features.serving_features) for path in job(spark, folder).inputFiles()}

    report, before = refresh.refresh_stages(spark, folder).toPandas(), files()
    assert_frames_match(refresh.refresh_stages(spark, folder).toPandas(), report, keys=["stage", "month"])
    assert files() == before and set(report["stage"]) == {stage for stage, *_ in refresh.STAGES}


def test_a_late_file_rewrites_only_the_months_it_changes(spark, deliver):
    folder, add = deliver
    add(0, 10)
    roots = [occupancy.occupancy_stage(spark, folder), ingest.flow_stage(spark, folder), occupancy.snapshots_stage(spark, folder)]
    versions = [stored.changed_parts(spark, root)[0] for root in roots]
    late = (ingest.clean_flow_counts(spark, folder).where("count_in > 0 and ts between '2022-11-10' and '2022-11-20'").limit(1)
            .select("sensor_id", "site_id", F.date_format("ts", "yyyy-MM-dd'T'HH:mm'Z'").alias("ts_text"), (F.col("count_in") + 5).alias("count_in"),
                    "count_out", F.lit("late.csv").alias("source_file"), F.expr("loaded_at + interval 400 days").alias("loaded_at"))).toArrow()
    assert late.num_rows == 1
    schema = pq.read_schema(os.path.join(folder, "flow_counts.parquet", "part-0-10.parquet"))
    pq.write_table(pa.table({f.name: late[f.name].cast(f.type) for f in schema}), os.path.join(folder, "flow_counts.parquet", "late.parquet"))
    again = [occupancy.occupancy_stage(spark, folder), ingest.flow_stage(spark, folder), occupancy.snapshots_stage(spark, folder)]
    assert again == roots
    changed = [stored.changed_parts(spark, root, version)[1] for root, version in zip(roots, versions)]
    assert changed[:2] == [["2022-11"]] * 2 and changed[2] in ([], ["2022-11"])
    assert ingest.clean_flow_counts(spark, folder).where("source_file = 'late.csv'").count() == 1


def test_stages_of_other_input_are_never_reused(spark, deliver):
    folder, add = deliver
    add(0, 5, ["head_counts"])
    assert ingest.latest_head_counts(spark, folder).count() > 0
    path = os.path.join(folder, "head_counts.parquet", "part-0-5.parquet")
    pq.write_table(pq.read_table(path).slice(0, 3), path)
    spark.catalog.refreshByPath(folder)
    expected = head_counts.latest_head_counts(tables.load(spark, folder, "head_counts"))
    assert_frames_match(ingest.latest_head_counts(spark, folder).toPandas(), expected.toPandas(), keys=["site_id", "obs_date"])


def test_streams_read_folders_and_only_new_files(spark, deliver):
    folder, add = deliver
    add(0, 6)
    assert streams.head_count_stream(spark, folder).count() == ingest.latest_head_counts(spark, folder).count() > 0
    assert streams.flow_stream_occupancy(spark, folder).count() == occupancy.occupancy_curves(spark, folder).count() > 0
    before = set(streams.flow_stream_occupancy(spark, folder).inputFiles())
    add(6, 10)
    got = streams.flow_stream_occupancy(spark, folder)
    assert before < set(got.inputFiles())  # the earlier rows stay where they are
    want = occupancy.occupancy_curves(spark, folder).select(*flow_stream.OUTPUT_COLUMNS)
    assert_frames_match(got.toPandas(), want.toPandas(), keys=["site_id", "ts"])
    assert_frames_match(streams.head_count_stream(spark, folder).toPandas(), ingest.latest_head_counts(spark, folder).drop("versions").toPandas(),
                        keys=["site_id", "obs_date"])


def test_compaction_leaves_the_table_equal(spark, deliver, tmp_path):
    folder, add = deliver
    root, sites = str(tmp_path / "stream"), tables.load(spark, folder, "sites")
    for tenth in (5, 6, 7):
        add(tenth, tenth + 1, ["flow_counts"])
    flow_stream.start(spark, f"{folder}/flow_counts.parquet", sites, root, max_files_per_trigger=1)
    before = flow_stream.current(spark, root).toPandas()
    flow_stream.compact(spark, root, above=1)
    assert len(stored._live_changes(spark, f"{root}/clean")) == len(stored._live_changes(spark, f"{root}/occupancy")) == 1
    assert_frames_match(flow_stream.current(spark, root).toPandas(), before, keys=["site_id", "ts"])
    add(8, 10, ["flow_counts"])
    flow_stream.start(spark, f"{folder}/flow_counts.parquet", sites, root)
    want = occupancy_curves(flow.clean_flow_counts(tables.load(spark, folder, "flow_counts")), sites)
    assert_frames_match(flow_stream.current(spark, root).toPandas(), want.select(*flow_stream.OUTPUT_COLUMNS).toPandas(), keys=["site_id", "ts"])
