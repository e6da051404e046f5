"""Phrases whose words stand together more often than chance explains, per language.

Counting every run of words directly would shuffle many times the corpus, so fingerprints thin
it out first:

1. Texts are stored as blocks of one language.  Prefix polynomials of a block's word hashes give the
   fingerprint of each run.  Words and pairs of words travel by fingerprint, each different one once for a
   block, with its count and places, and the fingerprints that reach the minimum go back to their blocks.
2. A longer phrase can only be frequent where all its pairs are.  Runs of frequent pairs are
   extended to longer phrases, whose fingerprints are counted in the same way.
3. Each block reads its remaining phrases from its text at one of their places, and the final counts are made on these
   words.  Two phrases with one fingerprint are told apart here, so fingerprints can be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteencast.llm.text import find_words, hash_spans, mix, text_bytes, text_slices
from canteencast.llm.tokens import from_planes, spread, to_planes
from canteencast.session import run_dir

BLOCK_BYTES = 8 << 20
_GRAMS_IN_TASK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_BREAKS = b".,;:!?\n\v\f\r"
_BLOCK = "block long, lang string, n_words long, text binary"
_GRAMS = "block long, size int, heads array<binary>, tails array<binary>, counts array<binary>, places array<binary>"
_SPELLED = "part int, lang string, sizes array<binary>, counts array<binary>, lengths array<binary>, text binary"
_COUNTED = "lang string, size int, phrase string, n long"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9] = 32
_PLAIN[list(_BREAKS)] = 10


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary())}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema)


def run_fingerprints(symbols: np.ndarray, size: int) -> np.ndarray:
    """48-bit fingerprint of each run of ``size`` symbols: a difference of prefix polynomials."""
    count = max(0, len(symbols) - size + 1)
    powers = np.full(len(symbols) + 1, _BASE, np.uint64)
    inverse = np.full(count + 1, _INVERSE, np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(symbols * np.multiply.accumulate(powers)[:-1], dtype=np.uint64))
    runs = (sums[size:] - sums[:-size])[:count] * np.multiply.accumulate(inverse)[:-1] if count else np.zeros(0, np.uint64)
    return mix(runs + np.uint64(size)) >> np.uint64(16)


def _pack(prints: np.ndarray, counts: np.ndarray, places: np.ndarray) -> tuple:
    """Compressed planes of ascending fingerprints, their counts and places."""
    return (to_planes(np.diff(prints >> np.uint64(16), prepend=np.uint64(0)), 1), to_planes(prints & np.uint64(0xFFFF), 1),
            to_planes(counts, 1), to_planes(places, 1))


def _unpack(heads: list[bytes], tails: list[bytes], counts: list[bytes], places: list[bytes]) -> tuple:
    prints = (np.cumsum(from_planes(heads), dtype=np.uint64) << np.uint64(16)) | from_planes(tails).astype(np.uint64)
    return prints, from_planes(counts).astype(np.int64), from_planes(places).astype(np.int64)


def _deal(block: int, size: int, prints: np.ndarray, counts: np.ndarray, starts: np.ndarray, places: np.ndarray,
          every: bool, parts: int) -> Iterator[tuple]:
    """Rows of a block's different runs for each range of fingerprints.

    ``places`` from ``starts`` on are a run's places; only the first is sent unless ``every``.
    """
    order = np.argsort(prints, kind="stable")
    prints, counts, starts = prints[order], counts[order], starts[order]
    part = ((prints >> np.uint64(16)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
    for a, b in zip(edges, edges[1:]):
        own = places[spread(starts[a:b], counts[a:b])] if every else places[starts[a:b]]
        yield int(part[a]), block, size, *_pack(prints[a:b], counts[a:b], own)


def _group(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order that sorts the codes, where each different one starts in it, and how often it occurs."""
    order = np.argsort(codes, kind="stable")
    ranked = codes[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
    return order, starts, np.diff(np.append(starts, len(ranked)))


def _fill_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plain texts of one language together: lower case, one space between words, a line for each piece."""
    schema, held, size, block = _arrow(_BLOCK), {}, {}, TaskContext.get().partitionId() << 33

    def store(lang: str) -> pa.RecordBatch:
        data = np.concatenate(held.pop(lang))
        words = find_words(data, np.array([0, len(data)]))
        size.pop(lang)
        return _batch([(block, lang, len(words.starts), zstandard.compress(data.tobytes(), 3))], schema)

    for part in text_slices(batches):
        langs = part.column("lang").to_pylist()
        data, offsets = text_bytes(part.column("text"))
        for lang in dict.fromkeys(langs):
            rows = np.flatnonzero([own == lang for own in langs])
            lengths = np.diff(offsets)[rows]
            text = np.full(int(lengths.sum()) + len(rows), 10, np.uint8)
            text[spread(np.cumsum(lengths + 1) - lengths - 1, lengths)] = _PLAIN[data[spread(offsets[rows], lengths)]]
            double = np.append(False, (text[1:] == 32) & (text[:-1] == 32))
            held.setdefault(lang, []).append(text[~double])
            size[lang] = size.get(lang, 0) + len(held[lang][-1])
        while size and (sum(size.values()) > 3 * BLOCK_BYTES or max(size.values()) > BLOCK_BYTES):
            yield store(max(size, key=size.get))
            block += 1
    for lang in list(held):
        yield store(lang)
        block += 1


def _read_words(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text of a block, start and end of its words, and whether the next word follows in the same piece."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    words = find_words(data, np.array([0, len(data)]))
    return data, words.starts, words.ends, data[words.ends[:-1]] == 32


def count_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``min_count`` times in a language, single words included.

    Returns ``(lang, size, phrase, n)`` and the number of words ``(lang, n)`` of every language.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "phrases")
    (docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").mapInArrow(_fill_blocks, _BLOCK)
     .write.option("compression", "none").parquet(path))
    blocks = spark.read.parquet(path)
    words = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // _GRAMS_IN_TASK))
    dealt, grams, spelled_out, counted = _arrow(f"part int, {_GRAMS}"), _arrow(_GRAMS), _arrow(_SPELLED), _arrow(_COUNTED)

    def short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Different words and pairs of a block."""
        for batch in batches:
            for block, packed, lang in zip(*(batch.column(c).to_pylist() for c in ("block", "text", "lang"))):
                data, starts, ends, joined = _read_words(packed)
                if not len(starts):
                    continue
                sizes = ends - starts
                offsets = np.append(0, np.cumsum(sizes))
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[spread(starts, sizes)])])
                found = column.dictionary_encode()
                codes = found.indices.to_numpy().astype(np.int64)
                spelled, bounds = text_bytes(found.dictionary)
                seed = hash_spans(np.frombuffer(f"{lang} ".encode(), np.uint8), np.zeros(1, np.int64))
                symbols = mix(hash_spans(spelled, bounds[:-1]) + seed)[codes]
                for size, own, at in ((1, codes, np.arange(len(codes))),
                                      (2, (codes[:-1] * len(bounds) + codes[1:])[joined], np.flatnonzero(joined))):
                    order, first, counts = _group(own)
                    prints = run_fingerprints(symbols, size)[at[order[first]]]
                    rows = list(_deal(block, size, prints, counts, first, at[order], size == 2, parts))
                    if rows:
                        yield _batch(rows, dealt)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs whose fingerprints reach the minimum over all blocks, for each block that has them."""
        rows = [(block, size, *_unpack(*packed)) for batch in batches for _, block, size, *packed in zip(*(c.to_pylist() for c in batch.columns))]
        if not rows:
            return
        _, which = np.unique(np.concatenate([r[2] for r in rows]), return_inverse=True)
        enough, a = (np.bincount(which, np.concatenate([r[3] for r in rows])) >= min_count)[which], 0
        for block, size, prints, counts, places in rows:
            kept = enough[a:a + len(prints)]
            a += len(prints)
            if kept.any():
                own = places[np.repeat(kept, counts) if size == 2 else kept]
                yield _batch([(block, size, *_pack(prints[kept], counts[kept], own))], grams)

    def longer_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Different runs of three words or more in which every pair is frequent."""
        for batch in batches:
            for block, found in zip(*(c.to_pylist() for c in batch.columns)):
                prints, counts, places = (np.concatenate(c) for c in zip(*(_unpack(*f.values()) for f in found)))
                order = np.argsort(places)
                places, codes = places[order], np.repeat(np.arange(len(prints)), counts)[order]
                symbols, at = prints[codes], np.arange(len(places))
                for size in range(3, longest + 1):
                    # A run goes on where the run that starts at the next word has been kept too.
                    follows = np.flatnonzero((np.diff(at) == 1) & (np.diff(places[at]) == 1))
                    codes = codes[follows] * (int(codes.max(initial=0)) + 1) + codes[follows + 1]
                    at = at[follows]
                    if not len(at):
                        break
                    order, first, counts = _group(codes)
                    codes = np.empty(len(at), np.int64)
                    codes[order] = np.repeat(np.arange(len(first)), counts)
                    fingerprints = run_fingerprints(symbols, size - 1)[at[order[first]]] ^ np.uint64(size)
                    yield _batch(list(_deal(block, size, fingerprints, counts, first, places[at[order]], False, parts)), dealt)

    def read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of a block's remaining runs, packed for each range of their hashes."""
        for batch in batches:
            for lang, packed, found in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "found"))):
                data, starts, ends, _ = _read_words(packed)
                sizes, counts, places = [], [], []
                for one in found:
                    n, at = from_planes(one["counts"]).astype(np.int64), from_planes(one["places"]).astype(np.int64)
                    sizes.append(np.full(len(n), one["size"]))
                    counts.append(n)
                    places.append(at[np.cumsum(n) - n] if one["size"] == 2 else at)
                sizes, counts, places = (np.concatenate(c) for c in (sizes, counts, places))
                lengths = ends[places + sizes - 1] - starts[places]
                hashes = hash_spans(data[spread(starts[places], lengths)], np.cumsum(lengths) - lengths)
                part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                edges = [*np.flatnonzero(np.diff(part[order], prepend=-1)).tolist(), len(order)]
                yield _batch([(int(part[own[0]]), lang, to_planes(sizes[own], 1), to_planes(counts[own], 1), to_planes(lengths[own], 1),
                               zstandard.compress(data[spread(starts[places[own]], lengths[own])].tobytes(), 1))
                              for own in (order[a:b] for a, b in zip(edges, edges[1:]))], spelled_out)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact counts of the phrases of some ranges."""
        tables = []
        for batch in batches:
            for _, lang, sizes, counts, lengths, text in zip(*(c.to_pylist() for c in batch.columns)):
                ends = np.append(0, np.cumsum(from_planes(lengths), dtype=np.int64))
                phrases = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(zstandard.decompress(text)))
                tables.append(pa.table({"lang": pa.array([lang] * len(phrases)).dictionary_encode(), "phrase": phrases,
                                        "size": from_planes(sizes).astype(np.int32), "n": from_planes(counts).astype(np.int64)}))
        if tables:
            total = pa.concat_tables(tables).unify_dictionaries().group_by(["lang", "size", "phrase"]).aggregate([("n", "sum")])
            total = total.filter(pc.greater_equal(total["n_sum"], min_count)).rename_columns({"n_sum": "n"})
            yield from total.select(["lang", "size", "phrase", "n"]).cast(counted).to_batches()

    packed = [F.col(c) for c in ("heads", "tails", "counts", "places")]
    short = (blocks.select("block", "lang", "text").mapInArrow(short_runs, f"part int, {_GRAMS}")
             .repartition(parts, "part").mapInArrow(frequent, _GRAMS).checkpoint())
    long = (short.where("size = 2").groupBy("block").agg(F.collect_list(F.struct(*packed)).alias("found"))
            .mapInArrow(longer_runs, f"part int, {_GRAMS}").repartition(parts, "part").mapInArrow(frequent, _GRAMS))
    found = short.unionByName(long).groupBy("block").agg(F.collect_list(F.struct("size", "counts", "places")).alias("found"))
    phrases = (blocks.select("block", "lang", "text").join(found, "block")
               .mapInArrow(read_phrases, _SPELLED).repartition(parts, "part").mapInArrow(add_up, _COUNTED))
    return phrases.checkpoint(), words


def score_phrases(counted: DataFrame, words: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by how far their weakest cut exceeds chance.

    A cut after ``k`` words scores ``floor(1000 a n / (l r))`` with the counts of the phrase, all words and both parts.
    Phrases that occur only inside one longer phrase are left out.
    """
    exact = "cast({} as decimal(18, 0))".format
    phrases = counted.where("size > 1")
    parts = counted.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring_index(phrase, ' ', k - size)"))
            .join(parts.withColumnsRenamed({"part": "head", "part_n": "l"}), ["lang", "head"])
            .join(parts.withColumnsRenamed({"part": "tail", "part_n": "r"}), ["lang", "tail"])
            .join(words.withColumnRenamed("n", "all_n"), "lang")
            .withColumn("score", F.expr(f"cast(({exact('n')} * {exact('all_n')} * 1000) div ({exact('l')} * {exact('r')}) as long)")))
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("n").alias("a"), F.first("all_n").alias("n"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ends = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    covered = phrases.where("size > 2").select("lang", F.explode(ends).alias("phrase"), F.col("n").alias("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covered, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def find_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)`` for ``docs(text, lang)``; see ``score_phrases``.

    ``A``-``Z`` count as lower case, and phrases end at punctuation and line breaks.  Rows without a language belong to ``und``,
    null and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    return score_phrases(*count_phrases(docs, min_count, longest), top)
