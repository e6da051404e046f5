"""Door-sensor flow deliveries: parsing, cleaning, quarantine and load audit.

Sensor files arrive monthly, sometimes late, sometimes twice, and corrections come
as later ``-fix`` files.  The clean table holds one row per ``(sensor_id, ts)``:
the row of the latest load wins and exact repeats collapse.  The single shuffle is
on the day, so a large site does not skew it and a task stores few months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from canteencast.sources import schemas

#: The one accepted layout of ``ts_text``: minute precision, UTC marked by a trailing Z.
TS_LAYOUT = "____-__-__T__:__Z"


def parse_flow_ts(ts_text: Column) -> Column:
    """UTC instant of a ``yyyy-MM-ddTHH:mmZ`` string; NULL for any other layout or an
    impossible date.

    Once the places of the separators are checked, the text is completed to ISO 8601 with
    seconds and cast, which takes only digits between them.  That is cheaper per row than a
    pattern-based parse and gives the same instants (the trailing ``Z`` keeps it independent
    of the session time zone).
    """
    iso = F.concat(F.substring(ts_text, 1, 16), F.lit(":00Z"))
    return F.when(ts_text.like(TS_LAYOUT), iso.try_cast("timestamp"))


def read_flow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of delivered flow CSV files with the declared schema."""
    return spark.read.schema(schemas.FLOW_COUNTS).option("header", True).csv(path)


def _non_negative(c: str) -> Column:
    return F.when(F.col(c) >= 0, F.col(c))


def split_flow(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into parsed rows (with ``ts``) and quarantined rows."""
    parsed = raw.withColumn("ts", parse_flow_ts(F.col("ts_text")))
    good = parsed.filter(F.col("ts").isNotNull())
    bad = (parsed.filter(F.col("ts").isNull())
           .select("source_file", "sensor_id", "site_id", "ts_text", "loaded_at"))
    return good, bad


def flow_rows(good: DataFrame) -> DataFrame:
    """Parsed rows in the shape of the clean table, with negative counts as NULL."""
    return good.select("sensor_id", "site_id", "ts",
                       _non_negative("count_in").alias("count_in"),
                       _non_negative("count_out").alias("count_out"),
                       "source_file", "loaded_at")


def merge_flow_rows(rows: DataFrame) -> DataFrame:
    """Collapse rows (delivered or already clean) to one per ``(sensor_id, ts)``.

    The row with the latest ``loaded_at`` wins; rows sharing that ``loaded_at`` are
    repeats and merge column by column, preferring non-null values (``max`` skips
    NULLs).  The merge is associative and idempotent, so merging a stored clean table
    with a new delivery gives the same result as cleaning everything at once.

    Plan: one exchange on the day and one sort.  The largest pair of ``loaded_at`` and a
    column's value holds that column's merged value, NULLs being the smallest.  Repeats
    are rare, so an aggregation before the exchange would not shrink the shuffle.
    """
    columns = ["site_id", "count_in", "count_out", "source_file"]
    return (rows.where(F.col("loaded_at").isNotNull()).withColumn("_day", F.to_date("ts")).repartition("_day")
            .groupBy("_day", "sensor_id", "ts")
            .agg(*[F.max(F.struct("loaded_at", c))[c].alias(c) for c in columns], F.max("loaded_at").alias("loaded_at"))
            .select("sensor_id", "site_id", "ts", "count_in", "count_out", "source_file", "loaded_at"))


def clean_flow_counts(raw: DataFrame) -> DataFrame:
    """One row per ``(sensor_id, ts)`` from all delivered rows.

    The row with the latest ``loaded_at`` wins; rows sharing that ``loaded_at`` are
    repeats and merge column by column, preferring non-null values.  Negative counts
    become NULL.  The result does not depend on row or file order.
    """
    good, _ = split_flow(raw)
    return merge_flow_rows(flow_rows(good))


def flow_quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose ``ts_text`` is not in the accepted layout, with file name and raw text."""
    return split_flow(raw)[1]


def flow_load_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file: rows, bad timestamps, repeats, superseded rows, kept rows,
    rows with a null count and the number of months its times cover."""
    by_key = Window.partitionBy("sensor_id", "ts", "rejected_row")
    ordered = by_key.orderBy("loaded_at", "source_file", "count_in", "count_out")
    bad = F.col("ts").isNull()
    rows = (raw.withColumn("ts", parse_flow_ts(F.col("ts_text")))
            # Rejected rows are spread by their text, so that they don't meet in one window.
            .withColumn("rejected_row", F.when(bad, F.struct("ts_text", "loaded_at", "source_file")))
            .withColumn("repeat", ~bad & F.coalesce(F.lag("loaded_at").over(ordered) == F.col("loaded_at"), F.lit(False)))
            .withColumn("superseded", ~bad & ~F.col("repeat") & (F.col("loaded_at") < F.max("loaded_at").over(by_key))))
    return (rows.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad_ts"),
                 F.count_if("repeat").alias("repeats"), F.count_if("superseded").alias("superseded"),
                 F.count_if(F.col("count_in").isNull() | F.col("count_out").isNull()).alias("null_counts"),
                 F.count_distinct(F.date_trunc("month", "ts")).alias("ts_months"))
            .select("source_file", "rows", "bad_ts", "repeats", "superseded",
                    (F.col("rows") - F.col("bad_ts") - F.col("repeats") - F.col("superseded")).alias("kept"),
                    "null_counts", "ts_months"))
