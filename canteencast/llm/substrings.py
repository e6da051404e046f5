"""Removal of passages that repeat across a corpus.

A window is a run of ``window_words`` consecutive words of one text.  A window repeats if its
words also start earlier: in a text with a smaller ``doc_id``, or further up in the same text.
Every word of a repeating window is removed; windows are judged on the texts as they came.

The windows are counted in buckets, like k-mers of a genome.  The minimiser of a window is
the run of ``MINIMISER_WORDS`` words in it with the smallest hash.  Equal windows have equal
minimisers and meet in one bucket, and consecutive windows mostly share theirs, so they travel
together as one packed string (a super-k-mer) that names the text and the first word once.
A bucket sorts its windows by their 64-bit hashes; the first of equals stays.

* Windows that repeat within one slice of the input are settled there: only the earliest is
  sent to a bucket, so a passage found in a third of all texts reaches its bucket a few times.
* Runs of words that make up more than ``1 / COMMON_SHARE`` of the corpus rank behind all
  others when minimisers are chosen.  Otherwise the different windows around a very common line would
  all go to the bucket of that line.  At most ``COMMON_SHARE`` such runs exist; they decide the
  way that a window takes and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.llm.text import find_words, gram_places, hash_grams, hash_words, mix, text_bytes, text_slices

MINIMISER_WORDS = 4
COMMON_SHARE = 2 ** 14
_CELL_SHIFT = np.uint64(44)
_CELLS = 2 ** 20


def common_runs(docs: DataFrame, words: int = MINIMISER_WORDS) -> np.ndarray:
    """Mark the hash cells (leading 20 bits) of runs of words that are very common in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(_CELLS, np.int64)
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            grams = hash_grams(hash_words(data, find_words(data, offsets)), words)
            cells += np.bincount((grams >> _CELL_SHIFT).astype(np.int64), minlength=_CELLS)
        heavy = np.flatnonzero(cells > cells.sum() // (2 * COMMON_SHARE))
        yield pa.record_batch([pa.array(np.append(heavy, -1)), pa.array(np.append(cells[heavy], cells.sum()))],
                              ["cell", "n"])

    counts = (docs.select("text").mapInArrow(count, "cell long, n long")
              .groupBy("cell").agg(F.sum("n").alias("n")).checkpoint())
    total = counts.where("cell = -1").agg(F.sum("n")).first()[0] or 0
    common = np.zeros(_CELLS, bool)
    common[[r.cell for r in counts.where((F.col("cell") >= 0) & (F.col("n") * COMMON_SHARE > total)).collect()]] = True
    return common


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    span, low = 1, values
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def repeats(hashes: np.ndarray, minimisers: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True for windows that an earlier one equals; rows come in order of text and first word."""
    order = np.argsort(hashes, kind="stable")
    h, m = hashes[order], minimisers[order]
    fresh = np.ones(len(h), bool)
    fresh[1:] = (h[1:] != h[:-1]) | (m[1:] != m[:-1])
    first = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    out = np.zeros(len(h), bool)
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of each run, given where a new run starts."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def pack_windows(part: pa.RecordBatch, window: int, buckets: int, common: np.ndarray) -> Iterator[tuple]:
    """The super-k-mers of a slice as ``(bucket, docs, starts, counts, minimisers, hashes)``.

    Runs of windows that are settled already have no hashes.
    """
    docs = part.column("doc_id").to_numpy()
    data, offsets = text_bytes(part.column("text"))
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    grams = hash_grams(hashes, MINIMISER_WORDS)
    at = np.flatnonzero(gram_places(words.bounds, window))
    if not len(at):
        return
    keys = grams >> np.uint64(1) | common[(grams >> _CELL_SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    minimiser = mix(sliding_min(keys, window - MINIMISER_WORDS + 1)[at])
    hashes = hash_grams(hashes, window)[at]
    row = words.rows()[at]
    doc, start = docs[row], at - words.bounds[row]
    known = repeats(hashes, minimiser, doc, start)
    breaks = np.ones(len(at), bool)
    breaks[1:] = ((np.diff(at) != 1) | (row[1:] != row[:-1]) | (known[1:] != known[:-1])
                  | ~known[1:] & (minimiser[1:] != minimiser[:-1]))
    first, count = _runs(breaks)
    settled = known[first]
    bucket = np.where(settled, mix(doc[first]), minimiser[first]) % np.uint64(buckets)
    order = np.lexsort((settled, bucket))
    where = np.repeat(first[order] - np.append(0, np.cumsum(count[order])[:-1]), count[order]) + np.arange(len(at))
    ends = np.cumsum(count[order])
    group = np.append(bucket[order][1:] != bucket[order][:-1], True) | np.append(np.diff(settled[order].astype(np.int8)) != 0, True)
    a = 0
    for b in (np.flatnonzero(group) + 1).tolist():
        runs = order[a:b]
        sent = b"" if settled[runs[0]] else hashes[where[ends[a] - count[runs[0]]:ends[b - 1]]].tobytes()
        yield (int(bucket[runs[0]]), doc[first[runs]].tobytes(), start[first[runs]].astype(np.int32).tobytes(),
               count[runs].astype(np.int32).tobytes(), (minimiser[first[runs]] >> np.uint64(32)).astype(np.uint32).tobytes(), sent)
        a = b


_PACKED = "bucket int, docs binary, starts binary, counts binary, minimisers binary, hashes binary"
_SPANS = "doc_id long, start int, stop int"


def judge_bucket(rows: list[dict], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of words ``(doc, start, stop)`` covered by the repeating windows of one bucket."""
    spans = []
    for settled in (True, False):
        part = [r for r in rows if (not r["hashes"]) == settled]
        if not part:
            continue
        doc, start, count, minimiser = (np.concatenate([np.frombuffer(r[k], t) for r in part]) for k, t in (
            ("docs", np.int64), ("starts", np.int32), ("counts", np.int32), ("minimisers", np.uint32)))
        if not settled:
            hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in part])
            begin = np.append(0, np.cumsum(count)[:-1])
            order = np.lexsort((start, doc))
            count = count[order]
            inner = np.arange(len(hashes)) - np.repeat(np.append(0, np.cumsum(count)[:-1]), count)
            hashes = hashes[np.repeat(begin[order], count) + inner]
            doc, minimiser = np.repeat(doc[order], count), np.repeat(minimiser[order], count)
            start = np.repeat(start[order], count) + inner
            again = repeats(hashes, minimiser, doc, start)
            doc, start = doc[again], start[again]
            breaks = np.ones(len(doc), bool)
            breaks[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
            first, count = _runs(breaks)
            doc, start = doc[first], start[first]
        spans.append((doc, start, start + count + window - 1))
    return tuple(np.concatenate(x) for x in zip(*spans))


def repeated_spans(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Word spans ``(doc_id, start, stop)`` of ``docs(doc_id, text)`` covered by repeating windows.

    Spans may touch or overlap.  Texts without ``doc_id`` are left out.
    """
    if window_words < MINIMISER_WORDS:
        raise ValueError(f"window_words must be at least {MINIMISER_WORDS}")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    common = common_runs(docs)
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _PACKED.split(", ")]
        for part in text_slices(batches):
            rows = list(pack_windows(part.sort_by("doc_id"), window_words, buckets, common))
            if rows:
                yield pa.record_batch([pa.array(c, pa.binary() if i else pa.int32()) for i, c in enumerate(zip(*rows))], names)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(rows: list[dict]) -> pa.RecordBatch:
            doc, start, stop = judge_bucket(rows, window_words)
            return pa.record_batch([pa.array(doc), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
                                   ["doc_id", "start", "stop"])

        held: list[dict] = []
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                if held and held[0]["bucket"] != row["bucket"]:
                    yield judged(held)
                    held = []
                held.append(row)
        if held:
            yield judged(held)

    return (docs.mapInArrow(pack, _PACKED).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(judge, _SPANS))


def keep_words(text: str | None, starts: list[int] | None, stops: list[int] | None) -> tuple[str, int, int]:
    """The text without the spans, its words joined by single spaces; words before, words removed."""
    words = (text or "").encode().split()
    if not starts:
        return b" ".join(words).decode(), len(words), 0
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, np.minimum(starts, len(words)), 1)
    np.add.at(depth, np.minimum(stops, len(words)), -1)
    kept = np.cumsum(depth)[:-1] == 0
    return b" ".join(compress(words, kept.tolist())).decode(), len(words), int(len(words) - kept.sum())


def remove_repeats(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: every text without its repeated passages.

    Null and empty texts come back empty.  A row without ``doc_id`` keeps all its words; rows
    that share a ``doc_id`` count as one text and lose the same places.
    """
    spans = (repeated_spans(docs, window_words).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = [keep_words(t.as_py(), a.as_py(), b.as_py()) for t, a, b in
                    zip(part.column("text"), part.column("starts"), part.column("stops"))]
            text, total, removed = zip(*rows)
            yield pa.record_batch([part.column("doc_id"), pa.array(text, pa.string()), pa.array(total, pa.int64()),
                                   pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(spans.hint("shuffle_hash"), "doc_id", "left")
            .mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long"))
