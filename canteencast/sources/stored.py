"""Stored tables that are never rewritten in place.

Every write adds a folder ``version=<n>`` with the partitions it replaces.  A version counts once Spark has
marked it complete, and a read takes each partition from the newest version that holds it.  So a write that
breaks off changes nothing, a repeated write gives the same table, and running readers keep their files.
Nothing is deleted; versions whose partitions are all replaced may be removed once no job reads them.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder) if status.isDirectory()]
    return sorted(name for name in names if name.startswith(prefix))


def _is_complete(spark: SparkSession, path: str) -> bool:
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def write_note(spark: SparkSession, root: str, value: object) -> None:
    """Keep a small value beside a table, as JSON; it appears whole or not at all."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    draft, note = (hadoop.Path(f"{root}/{kind}={time.time_ns():020d}") for kind in ("draft", "note"))
    files = note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(draft)
    out.write(bytearray(json.dumps(value).encode()))
    out.close()
    files.rename(draft, note)


def read_note(spark: SparkSession, root: str) -> object:
    """The newest value kept by :func:`write_note`; None where there is none."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    notes = [status.getPath() for status in files.listStatus(folder)] if files.exists(folder) else []
    notes = sorted((path for path in notes if path.getName().startswith("note=")), key=lambda path: path.getName())
    if not notes:
        return None
    stream = files.open(notes[-1])
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return json.loads(text)


def write(df: DataFrame, root: str, part: Column | None = None, by_day: bool = False) -> None:
    """Store the rows as a new version; each value of ``part`` found in them replaces that partition.

    Without ``part`` the rows replace the whole table.  A version without rows replaces nothing.  Rows that their
    last shuffle dealt out ``by_day`` are stored from where they are, as each day adds to one file at most.
    """
    versions = _folders(df.sparkSession, root, "version=")
    number = int(versions[-1].split("=")[1]) + 1 if versions else 0
    part = F.lit("all") if part is None else part.cast("string")
    df = df.withColumn("part", part)
    ((df if by_day else df.hint("rebalance", "part"))
     .write.partitionBy("part").parquet(f"{root}/version={number:08d}"))


def read(spark: SparkSession, root: str, parts: list[str | None] | None = None) -> DataFrame | None:
    """The table as it stands, or only some of its partitions; None where nothing is stored."""
    newest = {}
    for version in _folders(spark, root, "version="):
        if _is_complete(spark, f"{root}/{version}"):
            newest |= {name: f"{root}/{version}/{name}" for name in _folders(spark, f"{root}/{version}", "part=")}
    if parts is not None:
        wanted = {f"part={_NULL_PART if part is None else part}" for part in parts}
        newest = {name: path for name, path in newest.items() if name in wanted}
    return spark.read.parquet(*newest.values()) if newest else None


def merge(rows: DataFrame, root: str, part: Column, combine: Callable[[DataFrame], DataFrame], by_day: bool = False) -> None:
    """Add rows to a table that ``combine`` keeps at one row per key; only partitions with new rows are stored again.

    ``by_day`` tells that ``combine`` deals out the rows by day, see :func:`write`.
    """
    spark = rows.sparkSession
    if _folders(spark, root, "version="):
        parts = [row[0] for row in rows.select(part.cast("string")).distinct().collect()]
        present = read(spark, root, parts)
        rows = rows if present is None else present.unionByName(rows)
    write(combine(rows), root, part, by_day)


def write_changed(df: DataFrame, root: str, part: Column) -> None:
    """Store those partitions whose rows differ from the stored ones."""
    def prints(table: DataFrame) -> dict:
        marks = F.count(F.lit(1)), F.bit_xor(F.xxhash64(*df.columns))
        return {row[0]: row[1:] for row in table.groupBy(part.cast("string")).agg(*marks).collect()}

    df = df.checkpoint()
    new = prints(df)
    present = read(df.sparkSession, root, list(new))
    old = {} if present is None else prints(present.select(*df.columns))
    changed = [name for name in new if new[name] != old.get(name)]
    if changed:
        keep = part.cast("string").isin([name for name in changed if name is not None])
        write(df.where(F.coalesce(keep, F.lit(None in changed))), root, part)


def changed_parts(spark: SparkSession, root: str, since: int = -1) -> tuple[int, list[str]]:
    """Number of the newest complete version, and the partitions stored after version ``since``."""
    newest, parts = since, set()
    for version in _folders(spark, root, "version="):
        number = int(version.split("=")[1])
        if number > since and _is_complete(spark, f"{root}/{version}"):
            newest = number
            parts |= {name.split("=", 1)[1] for name in _folders(spark, f"{root}/{version}", "part=")}
    return newest, sorted(parts)


def append(df: DataFrame, root: str, part: Column) -> None:
    """Add rows to a log of changes, which :func:`read_changes` returns; nothing else is stored again."""
    last = _folders(df.sparkSession, root, "change=")
    number = int(last[-1].split("=")[1].split("-")[0]) + 1 if last else 0
    df.withColumn("part", part.cast("string")).write.partitionBy("part").parquet(f"{root}/change={number:08d}")


def _live_changes(spark: SparkSession, root: str) -> list[str]:
    names = [name for name in _folders(spark, root, "change=") if _is_complete(spark, f"{root}/{name}")]
    whole = [at for at, name in enumerate(names) if name.endswith("-all")]
    return names[whole[-1]:] if whole else names


def read_changes(spark: SparkSession, root: str, parts: list[str] | None = None) -> DataFrame | None:
    """Rows of a log of changes with the column ``change``, which is larger for later ones."""
    frames = []
    for name in _live_changes(spark, root):
        here = [f"{root}/{name}/{part}" for part in _folders(spark, f"{root}/{name}", "part=")
                if parts is None or part.split("=", 1)[1] in parts]
        if here:
            frames.append(spark.read.parquet(*here).withColumn("change", F.lit(name.split("=")[1])))
    table = frames[0] if frames else None
    for frame in frames[1:]:
        table = table.unionByName(frame)
    return table


def compact(spark: SparkSession, root: str, part: Column, combine: Callable[[DataFrame], DataFrame], above: int = 16) -> None:
    """Store a log of more than ``above`` changes as one, in which ``combine`` has settled them."""
    names = _live_changes(spark, root)
    if len(names) > above:
        last = names[-1].split("=")[1].split("-")[0]
        whole = combine(read_changes(spark, root)).withColumn("part", part.cast("string"))
        whole.drop("change").hint("rebalance", "part").write.partitionBy("part").parquet(f"{root}/change={last}-all")
