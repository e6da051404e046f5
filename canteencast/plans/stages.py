"""Stage tables: results that later jobs start from instead of the raw deliveries.

Tables that grow with the deliveries stay in one place.  Each remembers what it was made from: the files it has
taken, or the versions of the earlier stages.  A new file is merged into the months it has rows for, and later
stages follow for the months that changed.  Where a file that was taken is changed or missing, the input is another
one and the stages start anew.

Models are stored under a name made from the files they were computed from (path, size and time of change), and read
back as long as those files stay as they are.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.session import store_dir
from canteencast.sources import schemas, stored

#: Packages whose code decides what stages hold.  A change in them starts new stages.
_CODE = ["functions", "operators", "plans", "sources"]

SNAPSHOTS = ["flow_counts", "sites", "meal_sales"]
CALENDARS = ["calendar_days", "calendar_ranges"]


@functools.cache
def code_key() -> str:
    """Fingerprint of the code that computes stages."""
    files = [file for name in _CODE for file in (resources.files("canteencast") / name).iterdir() if file.name.endswith(".py")]
    return f"{zlib.crc32(b''.join(file.read_bytes() for file in sorted(files, key=str))):08x}"


def _files(spark: SparkSession, data_dir: str, table: str) -> set[tuple]:
    """Path, size and time of change of a table's files."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{data_dir.rstrip('/')}/{table}.parquet")
    return {tuple(row) for row in listed.select("path", "length", F.unix_micros("modificationTime")).collect()}


def take_files(spark: SparkSession, data_dir: str, table: str, take: Callable[[DataFrame, str], None]) -> str:
    """Hand the rows of files that are new since the last call to ``take(rows, root)`` and return ``root``.

    ``take`` stores them below ``root`` in a way that a repeated call doesn't change: a file counts as taken
    only once all of it is stored.
    """
    base = f"{store_dir(spark, 'stages')}/{code_key()}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}/{table}"
    sets, present = stored._folders(spark, base, "set="), _files(spark, data_dir, table)
    root = f"{base}/{sets[-1]}" if sets else ""
    taken = {tuple(file) for file in (root and stored.read_note(spark, root)) or []}
    if not taken or taken - present:
        root, taken = f"{base}/set={len(sets):06d}", set()
    new = sorted(present - taken)
    if new:
        take(spark.read.schema(schemas.BY_NAME[table]).parquet(*[path for path, _, _ in new]), root)
        stored.write_note(spark, root, sorted(present))
    return root


def follow(spark: SparkSession, root: str, sources: list[str], build: Callable[[list[str] | None], DataFrame], part: Column,
           by_day: bool = False) -> str:
    """Bring a stage up to date with the stages it is made from.

    ``build`` gets the partitions of the sources that were stored since the last call, or None where all rows are
    needed.  Of its result, partitions that differ from the stored ones are stored.  ``by_day`` tells that it deals
    out its rows by day, see :func:`stored.write`.
    """
    seen = stored.read_note(spark, root) or {}
    found = {source: stored.changed_parts(spark, source, seen.get(source, -1)) for source in sources}
    changed = sorted({name for _, parts in found.values() for name in parts})
    if changed:
        if seen:
            stored.write_changed(build(changed), root, part)
        else:
            stored.write(build(None), root, part, by_day)
        stored.write_note(spark, root, {source: version for source, (version, _) in found.items()})
    return root


def inputs_key(spark: SparkSession, data_dir: str, tables: list[str]) -> str:
    """Fingerprint of the present files of some tables."""
    files = sorted(file for table in tables for file in _files(spark, data_dir, table))
    return f"{zlib.crc32(repr(files).encode()):08x}"


def stream_root(spark: SparkSession, data_dir: str, table: str, others: list[str] | None = None) -> str:
    """Folder of a stream over ``table``; other contents of its oldest file or of the ``others`` give another one."""
    oldest = min(_files(spark, data_dir, table), key=lambda file: (file[2], file[0]), default=None)
    key = zlib.crc32(repr((oldest, inputs_key(spark, data_dir, others or []))).encode())
    return f"{store_dir(spark, 'streams')}/{table}/{code_key()}-{key:08x}"


def folder(spark: SparkSession, data_dir: str, name: str, tables: list[str]) -> str:
    """The folder of ``name`` for the present files of the given tables."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([f"{data_dir.rstrip('/')}/{table}.parquet" for table in tables]))
    key = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{store_dir(spark, name)}/{code_key()}-{key[0]}-{key[1] & 0xFFFFFFFFFFFFFFFF:016x}"


def stage(spark: SparkSession, data_dir: str, name: str, tables: list[str], build: Callable[[], DataFrame],
          part: Column | None = None) -> DataFrame:
    """The stored result of ``build``, which reads the given tables; it is computed and stored when absent."""
    root = folder(spark, data_dir, name, tables)
    table = stored.read(spark, root)
    if table is not None:
        return table
    result = build()
    stored.write(result, root, part)
    table = stored.read(spark, root)
    return result if table is None else table  # a result without rows leaves no files
