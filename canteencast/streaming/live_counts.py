"""Stored live-count pages as a stream: a table of each site's head count at lunch time per day.

Of a day's pages the one fetched closest to 11:30 local time counts.  That choice is the same in whatever order and however
often pages arrive, so a replayed batch changes nothing.  A batch reads and stores only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.functions import columns as C
from canteencast.sources import pages, schemas, stored

LUNCH = "11:30:00"
_LAYOUT = "site_id bigint, date date, people bigint, page_id bigint, fetched_at timestamp, minutes_off double"


def observations(count_pages: DataFrame, sites: DataFrame) -> DataFrame:
    """A row for each page with a readable count of a listed site, with its distance from lunch time in minutes."""
    found = pages.extract_page_counts(count_pages).where("count is not null").join(sites.select("site_id", "time_zone"), "site_id")
    found = found.withColumn("date", F.to_date(C.local_wall_clock(F.col("fetched_at"), F.col("time_zone"))))
    lunch = F.to_utc_timestamp(F.concat_ws(" ", "date", F.lit(LUNCH)).cast("timestamp"), F.col("time_zone"))
    off = (F.unix_micros("fetched_at") - F.unix_micros(lunch)) / 60e6
    return found.select("site_id", "date", F.col("count").alias("people"), "page_id", "fetched_at", off.alias("minutes_off"))


def closest(rows: DataFrame) -> DataFrame:
    """One observation per site and day: the closest to lunch time, then the earlier, then the smaller page id."""
    values = ["people", "page_id", "fetched_at", "minutes_off"]
    best = F.min_by(F.struct(*values), F.struct(F.abs("minutes_off"), "fetched_at", "page_id"))
    return rows.groupBy("site_id", "date").agg(best.alias("best")).select("site_id", "date", *[f"best.{v}" for v in values])


def start(spark: SparkSession, source: str, sites: DataFrame, root: str, glob: str | None = None,
          max_files_per_trigger: int | None = None) -> None:
    """Read all pages that have arrived in ``source`` since the last call; progress is kept under ``root``."""
    reader = spark.readStream.schema(schemas.COUNT_PAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def take(batch: DataFrame, _: int) -> None:
        rows = closest(observations(batch, sites)).checkpoint()
        stored.merge(rows, f"{root}/counts", C.month_of("date"), closest)

    (reader.parquet(source).writeStream.foreachBatch(take).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def current(spark: SparkSession, root: str) -> DataFrame:
    """The table as it stands: one row per site and day."""
    table = stored.read(spark, f"{root}/counts")
    return spark.createDataFrame([], _LAYOUT) if table is None else table
