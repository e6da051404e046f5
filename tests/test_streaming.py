"""Streams equal the batch jobs after many micro-batches, a restart and a replayed batch."""

import os
import tempfile

import pyarrow.parquet as pq

from canteencast.operators.occupancy import occupancy_curves
from canteencast.sources import flow, head_counts, tables
from canteencast.streaming import flow as flow_stream
from canteencast.streaming import head_counts as hc_stream
from canteencast.streaming import live_counts
from tests.support import assert_frames_match


def _stage(data_dir, table, order_col, parts):
    """Copy a delivered table into ``parts`` files in arrival order (``order_col``)."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    src = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).sort_by(order_col)
    bounds = [round(src.num_rows * k / parts) for k in range(parts + 1)]
    paths = []
    for k in range(parts):
        path = os.path.join(root, f"batch-{k:03d}.parquet")
        pq.write_table(src.slice(bounds[k], bounds[k + 1] - bounds[k]), path)
        paths.append(path)
    return root, paths


def test_head_count_stream_equals_batch_with_restart_and_replay(spark, data_dir):
    raw = tables.load(spark, data_dir, "head_counts")
    src, paths = _stage(data_dir, "head_counts", "received_at", 6)
    hidden = tempfile.mkdtemp(prefix="stream-hold-")
    # First run sees only the first half of the files; the rest arrive after a restart.
    for p in paths[3:]:
        os.rename(p, os.path.join(hidden, os.path.basename(p)))
    root = tempfile.mkdtemp(prefix="stream-run-")
    hc_stream.start(spark, src, root, max_files_per_trigger=1)
    for p in paths[3:]:
        os.rename(os.path.join(hidden, os.path.basename(p)), p)
    hc_stream.start(spark, src, root, max_files_per_trigger=1)
    # Replaying the last batch leaves the table unchanged.
    before = hc_stream.current(spark, root).toPandas()
    hc_stream.merge_batch(spark, spark.read.schema(raw.schema).parquet(paths[-1]), 5, f"{root}/state")
    after = hc_stream.current(spark, root).toPandas()
    expected = head_counts.latest_head_counts(raw).drop("versions").toPandas()
    assert_frames_match(before, expected)
    assert_frames_match(after, expected)
    versions = head_counts.state_to_latest(hc_stream.state(spark, root)).select("site_id", "obs_date", "versions")
    want = head_counts.latest_head_counts(raw).select("site_id", "obs_date", "versions")
    assert_frames_match(versions.toPandas(), want.toPandas())


def test_flow_stream_equals_batch_occupancy(spark, data_dir):
    raw = tables.load(spark, data_dir, "flow_counts")
    sites = tables.load(spark, data_dir, "sites")
    src, paths = _stage(data_dir, "flow_counts", "loaded_at", 4)
    hidden = tempfile.mkdtemp(prefix="stream-hold-")
    for p in paths[2:]:
        os.rename(p, os.path.join(hidden, os.path.basename(p)))
    root = tempfile.mkdtemp(prefix="stream-run-")
    flow_stream.start(spark, src, sites, root, max_files_per_trigger=1)
    for p in paths[2:]:
        os.rename(os.path.join(hidden, os.path.basename(p)), p)
    flow_stream.start(spark, src, sites, root, max_files_per_trigger=1)
    # Replay the last file as batch 99: nothing changes.
    flow_stream.process_batch(spark, spark.read.schema(raw.schema).parquet(paths[-1]), 99, root, sites)
    got = flow_stream.current(spark, root).toPandas()
    want = occupancy_curves(flow.clean_flow_counts(raw), sites).select(*flow_stream.OUTPUT_COLUMNS).toPandas()
    assert_frames_match(got, want, keys=["site_id", "ts"])
    bad = flow_stream.quarantine(spark, root).select("ts_text").distinct().count()
    assert bad == flow.flow_quarantine(raw).select("ts_text").distinct().count()


def test_live_counts_are_the_same_in_any_order_and_after_restarts(spark, data_dir):
    sites, found = tables.load(spark, data_dir, "sites"), []
    for order in ("fetched_at", "html"):
        src, paths = _stage(data_dir, "count_pages", order, 4)
        hidden, root = tempfile.mkdtemp(prefix="stream-hold-"), tempfile.mkdtemp(prefix="stream-run-")
        late = os.path.join(hidden, "late.parquet")
        os.rename(paths[1], late)
        live_counts.start(spark, src, sites, root, max_files_per_trigger=1)
        os.rename(late, os.path.join(src, "late.parquet"))
        live_counts.start(spark, src, sites, root)
        found.append(live_counts.current(spark, root).toPandas())
    expected = live_counts.closest(live_counts.observations(tables.load(spark, data_dir, "count_pages"), sites)).toPandas()
    assert len(expected)
    for table in found:
        assert_frames_match(table, expected)
