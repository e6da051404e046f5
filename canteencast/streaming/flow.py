"""Sensor deliveries as a stream: the occupancy table kept current.

Per micro-batch: unparseable rows go to quarantine (keyed by batch, so a replay
replaces the same rows); parsed rows are added to a log of clean rows; then the occupancy of every
site and local day the batch touches is computed from that log and added to a log of occupancy.
So one late file stores its own rows and the site days it changes.  Readers take the latest rows of a key,
which makes repeats and replays harmless, and logs that grow long are compacted.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.functions import columns as C
from canteencast.functions.columns import month_of
from canteencast.operators.occupancy import occupancy_curves
from canteencast.sources import flow, schemas, stored

OUTPUT_COLUMNS = ["site_id", "ts", "date", "count_in", "count_out", "cum_in", "cum_out", "occupancy"]
_OUTPUT_TYPES = ["bigint", "timestamp", "date", *["bigint"] * 5]


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, sites: DataFrame) -> None:
    """Apply one delivered batch to the quarantine, clean and occupancy tables."""
    good, bad = flow.split_flow(batch)
    stored.write(bad, f"{root}/quarantine", F.lit(batch_id))
    rows, clean, zones = flow.flow_rows(good), f"{root}/clean", sites.select("site_id", "time_zone")
    stored.append(rows, clean, month_of("ts"))

    # A correction can move an interval to another site, so days are compared over all sites of the touched dates.
    days = [row["date"] for row in _local_days(rows, zones).select("date").distinct().collect()]
    if not days:
        return
    day = datetime.timedelta(days=1)
    near = sorted({(date + shift).strftime("%Y-%m") for date in days for shift in (-day, 0 * day, day)})
    known = _local_days(stored.read_changes(spark, clean, near).drop("change"), zones).where(F.col("date").isin(days)).drop("date", "time_zone")
    keys = rows.select("sensor_id", "ts").distinct()
    touched = (_local_days(known.select("site_id", "sensor_id", "ts").join(keys, ["sensor_id", "ts"], "left_semi"), zones)
               .select("site_id", "date").distinct().checkpoint())
    curves = occupancy_curves(flow.merge_flow_rows(known), sites)
    stored.append(touched.join(curves, ["site_id", "date"], "left").select(*OUTPUT_COLUMNS), f"{root}/occupancy", month_of("date"))


def _local_days(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows with the local ``date`` of their site."""
    return rows.join(zones, "site_id").withColumn("date", F.to_date(C.local_wall_clock(F.col("ts"), F.col("time_zone"))))


def _latest_days(changes: DataFrame) -> DataFrame:
    """The rows of the latest change of each site and day; a day that has lost its rows keeps one without ``ts``."""
    newest = F.max("change").over(Window.partitionBy("site_id", "date"))
    return changes.withColumn("_newest", newest).where("change = _newest").drop("_newest")


def compact(spark: SparkSession, root: str, above: int = 16) -> None:
    """Merge the logs of more than ``above`` changes; the tables that readers see stay equal."""
    stored.compact(spark, f"{root}/clean", month_of("ts"), lambda changes: flow.merge_flow_rows(changes.drop("change")), above)
    stored.compact(spark, f"{root}/occupancy", month_of("date"), _latest_days, above)


def start(spark: SparkSession, source: str, sites: DataFrame, root: str, glob: str | None = None,
          max_files_per_trigger: int | None = None):
    """Run the stream over delivered flow files in ``source`` until all available files
    are processed; progress is checkpointed under ``root``."""
    reader = spark.readStream.schema(schemas.FLOW_COUNTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(lambda df, batch_id: process_batch(spark, df, batch_id, root, sites))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    compact(spark, root)
    return query


def current(spark: SparkSession, root: str) -> DataFrame:
    """The occupancy table as it stands."""
    changes = stored.read_changes(spark, f"{root}/occupancy")
    if changes is None:
        return spark.createDataFrame([], ", ".join(map(" ".join, zip(OUTPUT_COLUMNS, _OUTPUT_TYPES))))
    return _latest_days(changes).where("ts is not null").select(*OUTPUT_COLUMNS)


def quarantine(spark: SparkSession, root: str) -> DataFrame | None:
    """Rejected rows; None where there are none."""
    return stored.read(spark, f"{root}/quarantine")
