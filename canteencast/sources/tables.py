"""Reading and writing stage tables.

``load`` reads one delivered table (Parquet by default) from a data folder with its
declared schema.  ``write_table`` / ``read_table`` exchange tables with other tools as
Parquet or CSV; tables that jobs keep up to date are in :mod:`canteencast.sources.stored`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteencast.sources import schemas


def load(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read.schema(schemas.BY_NAME[name]) if name in schemas.BY_NAME else spark.read
    if fmt == "parquet":
        return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if fmt == "csv":
        return reader.option("header", True).csv(f"{data_dir.rstrip('/')}/{name}")
    raise ValueError(f"unsupported format {fmt!r}")


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file name pattern from which a stream reads table ``name``: a single file or a folder of files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return path, None
    return data_dir, f"{name}.parquet"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a table to a new folder; an existing one is an error."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Reload a stage table written by :func:`write_table`."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate delivered batches by column name, keeping duplicates; columns
    missing from a batch are filled with NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
