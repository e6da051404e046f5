"""Best-fit packing of token pieces into training sequences of fixed length.

Pieces are placed by decreasing length, each into the fullest sequence that still has room
for it.  Pieces of equal length are alike, so the packing is planned from the number of pieces
of each length, which is a small table for a corpus of any size.  The plan fills whole runs of
equally full sequences at once; a segment tree over remaining capacities finds the tightest one
in logarithmic time.  Every piece then looks up its place by its length and its rank among
pieces of that length.  The result is that of packing the whole corpus piece by piece.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteencast.llm.text import text_slices
from canteencast.llm.tokens import add_end, encode_texts, from_planes, load_tokenizer, to_planes

_PIECE = "doc_id long, piece int, start long, length int, ids_crc32 long, planes array<binary>, part int, place long"


class OpenCapacities:
    """Segment tree that tells which remaining capacities have open sequences."""

    def __init__(self, largest: int):
        self.size = 1 << largest.bit_length()
        self.any = [False] * (2 * self.size)

    def set(self, capacity: int, filled: bool) -> None:
        node = self.size + capacity
        self.any[node] = filled
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def tightest(self, needed: int) -> int | None:
        """Smallest open capacity of at least ``needed``."""
        node = self.size + needed
        while not self.any[node]:
            while node & 1:  # a right child: go up
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.size


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing for ``counts[length]`` pieces.

    Rows ``(length, first_rank, end_rank, sequence, each, offset)``: the pieces of that length
    with these ranks go to consecutive sequences from ``sequence`` on, ``each`` to a sequence, the first
    at ``offset``.
    """
    rows, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = {}
    tree = OpenCapacities(capacity)

    def leave(left: int, first: int, number: int) -> None:
        if number and left:
            room.setdefault(left, []).append((first, number))
            tree.set(left, True)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            left = tree.tightest(length)
            if left is None:
                left, number = capacity, -(-(total - rank) // (capacity // length))
                first, opened = opened, opened + number
            else:
                first, number = room[left].pop()
                tree.set(left, bool(room[left]))
            each = left // length
            full, rest = divmod(min(total - rank, number * each), each)
            for sequence, used, fill in ((first, full, each), (first + full, int(rest > 0), rest)):
                if used:
                    rows.append((length, rank, rank + used * fill, sequence, fill, capacity - left))
                    leave(left - fill * length, sequence, used)
                    rank += used * fill
            used = full + (rest > 0)
            leave(left, first + used, number - used)
    return rows


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool) -> DataFrame:
    """Token pieces of every document, numbered by length within each partition."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, loaded = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64), load_tokenizer(tokenizer)
        for part in text_slices(batches, limit=8 << 20):
            ids, bounds = add_end(*encode_texts(part.column("text"), loaded), end_id)
            sizes = np.diff(bounds)
            number = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            stop = sizes[row] - (number[row] - 1 - piece) * capacity
            start = np.maximum(0, stop - capacity)
            start[piece > 0] = stop[piece > 0] - capacity
            length = stop - start
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            place = np.empty(len(row), np.int64)
            place[order] = np.arange(len(row)) - first + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            views = [ids[a:b].astype("<u4") for a, b in zip((bounds[row] + start).tolist(), (bounds[row] + stop).tolist())]
            yield pa.record_batch([
                part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(length.astype(np.int32)), pa.array([zlib.crc32(v) for v in views], pa.int64()),
                pa.array([to_planes(v, 1) if keep_ids else None for v in views], pa.list_(pa.binary())),
                pa.array(np.full(len(row), task, np.int32)), pa.array(place)], [c.split()[0] for c in _PIECE.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECE)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every token piece.

    Each text's ids get ``end_id`` at their end.  Only texts longer than ``capacity`` are cut; their
    first piece may be shorter than the others.  ``start`` counts the document's ids before
    the piece, ``offset`` the sequence's.  With ``keep_ids`` a column ``ids`` has the piece's ids.
    Null and empty texts consist of the end id; every row is packed, repeated ones too.
    """
    pieces = cut_pieces(docs, tokenizer, end_id, capacity, keep_ids).checkpoint()
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    bases = counts.select("part", "length", before.alias("before"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most
    plan = docs.sparkSession.createDataFrame(
        plan_packing(totals, capacity), "length int, first_rank long, end_rank long, sequence long, each long, shift long")
    rank, inner = F.col("place") + F.col("before"), F.col("rank") - F.col("first_rank")
    placed = (pieces.join(bases, ["part", "length"]).withColumn("rank", rank)
              .join(F.broadcast(plan), "length").where("rank >= first_rank and rank < end_rank")
              .select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
                      (F.col("sequence") + F.floor(inner / F.col("each"))).alias("sequence_id"),
                      (F.col("shift") + inner % F.col("each") * F.col("length")).alias("offset"), "planes"))
    if not keep_ids:
        return placed.drop("planes")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([from_planes(p) for p in batch.column("planes").to_pylist()], pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema if f.name != "planes")
    return placed.mapInArrow(unpack, f"{schema}, ids array<int>")
