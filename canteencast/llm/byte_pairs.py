"""Byte-level BPE for a whole corpus: every different word is encoded once.

1. Texts are cut into words at single spaces, which the split pattern never joins over, so a word is one or
   more whole pre-tokens.  A block of texts becomes its different words and, for each place, a word's number.
2. The different words of all blocks are shuffled by their hash.  A task meets every block's copy of a
   word, encodes it at the first one, and sends the ids back to each block.
3. Ids join their block again and are laid out by place.

A very common word has one short entry for each block of several megabytes, however often it
occurs.  Decoding looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.llm.text import hash_spans, text_bytes, text_slices
from canteencast.llm.tokens import find_units, from_planes, spread, to_planes

#: Split pattern of the rank files: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 16 << 20
_BYTES_IN_TASK = 32 << 20
_WORDS_AT_ONCE = 1 << 18
_PLACES = "block long, check long, doc_ids array<long>, bounds array<binary>, places array<binary>, n_words long"
_WORDS = "part int, block long, check long, sizes array<binary>, words binary"


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are the ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class WordIds(dict):
    """Ids of words as 32-bit integers; a word is encoded when it is first asked for."""

    def __init__(self, ranks: str):
        import tiktoken
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(self.encode(word), "<u4").tobytes()
        return ids


def _strings(sizes: np.ndarray, data: bytes) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data))


def _runs(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of documents with a bounded number of words, or one document."""
    a = 0
    while a < len(bounds) - 1:
        b = max(a + 1, int(np.searchsorted(bounds, bounds[a] + _WORDS_AT_ONCE, side="right")) - 1)
        yield a, b
        a = b


class Block(NamedTuple):
    """Some texts as their different words, in order of hash, and the word at each place."""

    number: int
    check: int
    doc_ids: pa.Array
    data: np.ndarray
    bounds: np.ndarray
    places: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    number = TaskContext.get().partitionId() << 33
    for part in text_slices(batches, limit=BLOCK_BYTES):
        data, offsets = text_bytes(part.column("text"))
        starts = find_units(data, offsets)
        hashes, first, places = np.unique(hash_spans(data, starts), return_index=True, return_inverse=True)
        sizes = np.append(starts[1:], len(data))[first] - starts[first]
        check = int(np.bitwise_xor.reduce(hashes, initial=np.uint64(0)) >> np.uint64(1))
        yield Block(number, check, part.column("doc_id"), data, np.searchsorted(starts, offsets), places, hashes, starts[first], sizes)
        number += 1


def _list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    planes = pa.list_(pa.binary())
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), planes, planes, pa.int64()]
    for b in _blocks(batches):
        row = b.number, b.check, b.doc_ids.to_pylist(), to_planes(b.bounds, 1), to_planes(b.places, 1), len(b.hashes)
        yield pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], [c.split()[0] for c in _PLACES.split(", ")])


def encode_corpus(docs: DataFrame, ranks: str) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``.

    ``ids`` are little-endian unsigned 32-bit integers, those that the ``tiktoken`` library gives for the whole
    text without special tokens.  Null and empty texts have none.  Repeated rows and null keys are
    kept; other columns are ignored.  ``docs`` is read twice and must give its rows in the same order, as a stored
    table does; otherwise the job stops with an error.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // _BYTES_IN_TASK))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block's words, packed for each range of hashes."""
        types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.binary()]
        for b in _blocks(batches):
            part = ((b.hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            edges = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
            rows = [(int(part[i]), b.number, b.check, to_planes(b.sizes[i:j], 1),
                     zstandard.compress(b.data[spread(b.starts[i:j], b.sizes[i:j])].tobytes(), 3)) for i, j in zip(edges, edges[1:])]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in _WORDS.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None
        for batch in batches:
            known = known or WordIds(ranks)
            for part, block, check, sizes, words in zip(*(c.to_pylist() for c in batch.columns)):
                ids = [known[w] for w in _strings(from_planes(sizes), zstandard.decompress(words)).to_pylist()]
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([block]), pa.array([check]), pa.array([to_planes(counts, 1)]),
                                       pa.array([to_planes(np.frombuffer(b"".join(ids), "<u4"), 1)])], ["part", "block", "check", "counts", "ids"])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, bounds, places, answers = (batch.column(c)[row].as_py() for c in ("doc_ids", "bounds", "places", "answers"))
                answers = answers or []
                counts = np.concatenate([from_planes(a["counts"]) for a in answers] or [np.zeros(0)]).astype(np.int64)
                ids = np.concatenate([from_planes(a["ids"]) for a in answers] or [np.zeros(0, np.uint32)])
                if len(counts) != batch.column("n_words")[row].as_py():
                    raise RuntimeError("the texts changed between two reads; store them first")
                starts, places, bounds = np.cumsum(counts) - counts, from_planes(places), from_planes(bounds).astype(np.int64)
                for a, b in _runs(bounds):
                    own = places[bounds[a]:bounds[b]]
                    sizes = counts[own]
                    out = ids[spread(starts[own], sizes)].astype("<u4")
                    ends = 4 * np.append(0, np.cumsum(sizes))[bounds[a:b + 1] - bounds[a]]
                    yield pa.record_batch([pa.array(docs[a:b], pa.int64()), pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(out)]).cast(pa.binary())], ["doc_id", "ids"])

    answers = (texts.mapInArrow(list_words, _WORDS).repartition(parts, "part")
               .mapInArrow(encode, "part int, block long, check long, counts array<binary>, ids array<binary>")
               .groupBy("block", "check").agg(F.sort_array(F.collect_list(F.struct("part", "counts", "ids"))).alias("answers")))
    return texts.mapInArrow(_list_places, _PLACES).join(answers, ["block", "check"], "left").mapInArrow(lay_out, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str, column: str = "decoded") -> DataFrame:
    """Add the bytes behind ``ids`` as ``column``; null ids give none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            if table is None:
                tokens = {rank: token for token, rank in read_ranks(ranks).items()}
                table = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())
            for part in text_slices([batch], "ids"):
                ids, offsets = text_bytes(part.column("ids"))
                found = table.take(pa.array(ids.view("<u4")))
                ends = np.frombuffer(found.buffers()[1], np.int64)[offsets // 4]
                whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), found.buffers()[2]])
                yield pa.record_batch([*part.columns, whole.cast(pa.binary())], [*part.schema.names, column])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, {column} binary")
