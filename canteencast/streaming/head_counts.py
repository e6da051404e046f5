"""Manual head counts as a stream: a table of the current observation per site and day.

Each micro-batch is reduced to merge state (winner plus the set of seen observation
ids per site and day).  The stored state is partitioned by month of the observed day;
a batch reads only the months it touches, merges, and stores new versions of them.  The
merge is idempotent (latest arrival wins, id sets are unions), so a replayed batch or a
restart after a broken write leaves the same table, and late rows update their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.sources import head_counts, schemas, stored


def _month(col: str = "obs_date"):
    return F.date_format(col, "yyyy-MM")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_path: str) -> None:
    """Merge one batch of raw head counts into the stored state."""
    batch_state = head_counts.head_count_state(batch).withColumn("month", _month()).checkpoint()
    months = [row["month"] for row in batch_state.select("month").distinct().collect()]
    merged, previous = batch_state.drop("month"), stored.read(spark, state_path, months)
    if previous is not None:
        merged = head_counts.merge_head_count_state(previous, merged)
    stored.write(merged, state_path, _month())


def start(spark: SparkSession, source: str, root: str, glob: str | None = None,
          max_files_per_trigger: int | None = None):
    """Start the stream over head-count files in ``source`` and run until all available
    files are processed; progress is checkpointed under ``root``."""
    reader = spark.readStream.schema(schemas.HEAD_COUNTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state_path = f"{root}/state"
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, batch_id: merge_batch(spark, df, batch_id, state_path))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def state(spark: SparkSession, root: str) -> DataFrame:
    """The stored merge state (one row per site and day, with the seen ids)."""
    table = stored.read(spark, f"{root}/state")
    return head_counts.head_count_state(spark.createDataFrame([], schemas.HEAD_COUNTS)) if table is None else table


def current(spark: SparkSession, root: str) -> DataFrame:
    """The current table: one row per site and day."""
    return head_counts.state_to_latest(state(spark, root)).drop("versions")
