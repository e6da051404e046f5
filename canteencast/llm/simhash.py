"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each bit position that is set in more than half of the hashes of
a text's word shingles.  Texts are linked if their fingerprints differ in few bits.

* Equal fingerprints are merged by aggregation first, so exact copies cost nothing later.
* The 64 bits are cut into ``max_distance + 2`` blocks.  Two linked fingerprints agree in at
  least two blocks, so each fingerprint goes to one bucket for each pair of blocks.
* A bucket is compared bit-sliced: the fingerprints' bits are stored as vertical planes, 64
  rows to a machine word, and one pass over the planes counts the differences of 64 pairs at
  once in carry-save counters.  Words whose pairs all exceed the distance are abandoned.
* A bucket with more than ``BUCKET_LIMIT`` different fingerprints (a large family of near
  copies) is linked exactly by a way that is linear in its size: two fingerprints are within
  distance ``2 r`` if and only if some 64-bit value is within ``r`` of both, and the rows that share
  such a value are few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from canteencast.llm.components import connected_components
from canteencast.llm.text import text_slices

BUCKET_LIMIT = 1024
_HASH_SEED = 42
_ALL = np.uint64(2 ** 64 - 1)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a text as an unsigned integer; zero if it has no words.

    A-Z are lower-cased; shingles count as often as they occur; a text with fewer words than
    a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(_HASH_SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every text as a signed 64-bit integer."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in part.column("text")], np.uint64)
            yield pa.record_batch([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(fingerprints, "doc_id long, bits long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``b`` holds bit ``b`` of all values, 64 values to a word, with a spare word at the end."""
    width = (len(values) + 63) // 64 + 1
    padded = np.zeros(width * 64, np.uint64)
    padded[:len(values)] = values
    return np.stack([np.packbits(padded >> np.uint64(b) & np.uint64(1) != 0, bitorder="little").view("<u8")
                     for b in range(64)])


def close_pairs(planes: np.ndarray, wanted: np.ndarray, lag: int, max_distance: int) -> np.ndarray:
    """Rows ``i`` with ``wanted[i]`` whose value differs from row ``i + lag`` in few enough bits."""
    mask = np.zeros(planes.shape[1] * 64, bool)
    mask[:len(wanted)] = wanted
    mask = np.packbits(mask, bitorder="little").view("<u8")
    at = np.flatnonzero(mask)
    over = ~mask[at]
    # Counters start so high that they overflow at the first difference beyond the distance.
    digits = max(1, max_distance.bit_length())
    spare = 2 ** digits - 1 - max_distance
    counters = [np.full(len(at), _ALL if spare >> d & 1 else 0, np.uint64) for d in range(digits)]
    skip, shift = divmod(lag, 64)
    last = planes.shape[1] - 1
    for number, plane in enumerate(planes):
        other = plane[np.minimum(at + skip, last)] >> np.uint64(shift)
        if shift:
            other |= plane[np.minimum(at + skip + 1, last)] << np.uint64(64 - shift)
        carry = plane[at] ^ other
        for d in range(digits):
            counters[d], carry = counters[d] ^ carry, counters[d] & carry
        over |= carry
        if number % 8 == 7:
            alive = over != _ALL
            if not alive.all():
                at, over, counters = at[alive], over[alive], [c[alive] for c in counters]
                if not len(at):
                    break
    near = np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    row, bit = np.nonzero(near)
    return at[row] * 64 + bit


def link_buckets(buckets: np.ndarray, values: np.ndarray, max_distance: int) -> np.ndarray:
    """For rows sorted by bucket: each row's root among the rows it is linked to, itself if none."""
    roots = list(range(len(values)))

    def root(i: int) -> int:
        while roots[i] != i:
            roots[i] = roots[roots[i]]
            i = roots[i]
        return i

    planes, lag = bit_planes(values), 1
    while lag < len(values):
        same = buckets[lag:] == buckets[:-lag]
        if not same.any():
            break
        for i in close_pairs(planes, same, lag, max_distance).tolist():
            a, b = root(i), root(i + lag)
            roots[max(a, b)] = min(a, b)
        lag += 1
    return np.array([root(i) for i in range(len(values))], np.int64)


def _bucket_links(max_distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: np.ndarray) -> pa.RecordBatch:
            root = link_buckets(rows[0], rows[1].view(np.uint64), max_distance)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.record_batch([pa.array(rows[2][moved]), pa.array(rows[2][root[moved]])], ["a", "b"])

        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            if whole >= 65536:  # the last bucket may go on in the next batch
                yield linked(held[:, :whole])
                held = held[:, whole:]
        if held.shape[1]:
            yield linked(held)

    return links


def link_fingerprints(prints: DataFrame, max_distance: int = 2, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect all rows of ``prints(bits, node)`` within the distance.

    ``bits`` must be distinct.  Links are a spanning set: no pair is listed that others imply.
    """
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be an even number of at least 2")
    blocks = max_distance + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(2 ** b for k in pair for b in range(edges[k], edges[k + 1])) for pair in combinations(range(blocks), 2)]
    signed = [m - 2 ** 64 if m >= 2 ** 63 else m for m in masks]
    buckets = prints.select(
        F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))).alias("bucket"),
        "bits", "node")
    large = buckets.groupBy("bucket").count().where(F.col("count") > bucket_limit).select("bucket")
    found = (buckets.join(large, "bucket", "left_anti").repartition("bucket").sortWithinPartitions("bucket", "bits")
             .mapInArrow(_bucket_links(max_distance), "a long, b long"))
    flips = [0]
    for size in range(1, max_distance // 2 + 1):
        flips += [sum(2 ** b for b in bits) for bits in combinations(range(64), size)]
    flips = F.array(*(F.lit(f - 2 ** 64 if f >= 2 ** 63 else f).cast("long") for f in flips))
    family = buckets.join(large, "bucket", "left_semi").select("bits", "node").distinct()
    shared = (family.select("node", F.explode(F.transform(flips, lambda f: F.col("bits").bitwiseXOR(f))).alias("value"))
              .groupBy("value").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1))
    return found.union(shared.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` has 16 lower-case hex digits; ``component_id`` is the smallest ``doc_id``
    reachable over links, the document itself included.  Null and empty texts have the
    fingerprint zero and are linked like any other.  Repeated rows come back repeated; a row
    without ``doc_id`` gets the component of its fingerprint, null if no row there has an id.
    """
    prints = add_fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    links = link_fingerprints(nodes.where("node is not null"), max_distance)
    groups = nodes.join(connected_components(links), "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows that stand for their group of near duplicates, with all their columns.

    The smallest ``doc_id`` of each group stays.  Rows without ``doc_id`` stay, and so do rows that repeat a
    ``doc_id`` that stays.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_distance)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone.hint("shuffle_hash"), docs["doc_id"].cast("long") == gone["_gone"], "left_anti")
