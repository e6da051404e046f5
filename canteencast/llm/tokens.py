"""Token ids of texts, and a compact file format for them.

**Encoding.**  A byte-level tokenizer never joins two words over a single space, so a batch is
cut there, each different unit is encoded once, and the ids are laid out in text order.  Units that
a Python worker has met before, in this task or an earlier one, keep their ids in a table of bounded
size.  A special token spelled out in a text gets its own id, as the tokenizer does by default.

**Files.**  A token data set is a Parquet folder written by Spark, so lost tasks are repeated
and only whole results count.  Each row is a chunk of whole documents.  Its ids stand in
blocks of ``BLOCK_IDS`` 32-bit integers; a block is transposed into four byte planes (all lowest
bytes, then all second bytes, and so on), and each plane is compressed with zstandard.  The
other columns are the index: shard, chunk, place of the chunk in its shard, the documents and their lengths.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteencast.llm.text import _IS_SPACE, hash_spans, text_bytes, text_slices

BLOCK_IDS = 65536
CHUNK_IDS = 4 * BLOCK_IDS
_PLANES = 4
_JOINED_BYTES = 1 << 16
_CHUNK = ("shard int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<int>, planes array<binary>")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class KnownWords:
    """A tokenizer, and the ids of the words that it has encoded so far, at most ``limit`` of them."""

    def __init__(self, path: str, limit: int = 1 << 20):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        splitter = self.tokenizer.pre_tokenizer
        if not isinstance(splitter, pre_tokenizers.ByteLevel) or splitter.add_prefix_space:
            raise ValueError(f"{path} is not a byte-level tokenizer without a prefix space")
        vocabulary, added = self.tokenizer.get_vocab(with_added_tokens=True), self.tokenizer.get_added_tokens_decoder()
        if any(t.lstrip or t.rstrip or " " in t.content for t in added.values()):
            raise ValueError(f"{path} has added tokens that take in spaces, where texts are cut")
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.token_bytes[list(added)] = [len(t.content.encode()) for t in added.values()]
        self.hashes, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each hash in the table, and whether it is there."""
        at = np.searchsorted(self.hashes, hashes)
        seen = at < len(self.hashes)
        seen[seen] = self.hashes[at[seen]] == hashes[seen]
        return at, seen

    def add(self, at: np.ndarray, hashes: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Keep new words, as long as there is room."""
        room = max(0, self.limit - len(self.hashes))
        at, hashes, counts = at[:room], hashes[:room], counts[:room]
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.hashes, self.starts = np.insert(self.hashes, at, hashes), np.insert(self.starts, at, starts)
        self.counts, self.ids = np.insert(self.counts, at, counts), np.append(self.ids, ids[:counts.sum()])


def load_tokenizer(path: str) -> KnownWords:
    """The tokenizer of a file; the tasks that a Python worker runs one after another share it with its words."""
    shared = sys.__dict__.setdefault("_canteencast_tokenizers", {})
    key = path, os.path.getmtime(path)
    if key not in shared:
        shared[key] = KnownWords(path)
    return shared[key]


def _solid(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that surely do not start, and do not end, a white space character of any script."""
    space_lead = np.isin(data, [0xC2, 0xE1, 0xE2, 0xE3])
    starts = ~_IS_SPACE[data] & ~space_lead
    ends = ~_IS_SPACE[data]
    ends[1:] &= ~space_lead[:-1]
    ends[2:] &= ~space_lead[:-2]
    return starts, ends


def find_units(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts may be cut: their starts, and single spaces between two other characters."""
    starts_word, ends_word = _solid(data)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & ends_word[:-2] & starts_word[2:]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


def _encode_units(data: np.ndarray, head: np.ndarray, tail: np.ndarray, known: KnownWords) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the units from ``head`` to ``tail``, end to end, and their number for each unit."""
    starts_word, ends_word = _solid(data)
    # Units of one space and a word may follow each other in a text that is encoded at once.
    plain = (data[head] == 32) & (tail - head > 1) & starts_word[np.minimum(head + 1, len(data) - 1)] & ends_word[tail - 1]
    raw = data.tobytes()
    order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
    sizes_in_bytes = (tail - head)[order]
    joined = int(plain.sum())
    group = (np.cumsum(sizes_in_bytes[:joined]) // _JOINED_BYTES)
    bounds = [*np.flatnonzero(np.append(True, group[1:] != group[:-1])).tolist(), joined] if joined else [0]
    spans = [raw[a:b] for a, b in zip(head[order].tolist(), tail[order].tolist())]
    texts = [b"".join(spans[a:b]).decode() for a, b in zip(bounds, bounds[1:])] + [s.decode() for s in spans[joined:]]
    ids = np.concatenate([np.array(e.ids, np.uint32) for e in known.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    # Tokens keep within their units, so bytes tell where a unit's ids end.
    reached = np.append(0, np.cumsum(known.token_bytes[ids]))
    edge = np.searchsorted(reached, np.append(0, np.cumsum(sizes_in_bytes)))
    starts, counts = np.empty(len(head), np.int64), np.empty(len(head), np.int64)
    starts[order], counts[order] = edge[:-1], np.diff(edge)
    return ids[spread(starts, counts)], counts


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of the spans of these sizes, end to end."""
    total = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])


def encode_texts(column: pa.Array, known: KnownWords) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows end to end, and where each row's ids begin (null: no ids)."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
    starts = find_units(data, offsets)
    hashes, first, which = np.unique(hash_spans(data, starts), return_index=True, return_inverse=True)
    at, seen = known.find(hashes)
    unit_start, unit_size, ids = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64), known.ids
    unit_start[seen], unit_size[seen] = known.starts[at[seen]], known.counts[at[seen]]
    if not seen.all():
        new = ~seen
        new_ids, counts = _encode_units(data, starts[first[new]], np.append(starts[1:], len(data))[first[new]], known)
        unit_start[new], unit_size[new] = len(ids) + np.cumsum(counts) - counts, counts
        ids = np.append(ids, new_ids)
        known.add(at[new], hashes[new], counts, new_ids)
    counts = unit_size[which]
    total = np.append(0, np.cumsum(counts))
    return ids[spread(unit_start[which], counts)], total[np.searchsorted(starts, offsets)]


def add_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end_id`` after each text."""
    return np.insert(ids, bounds[1:], end_id).astype(np.uint32), bounds + np.arange(len(bounds))


def to_planes(ids: np.ndarray, level: int = 3) -> list[bytes]:
    """Compressed byte planes of the ids, four for each block."""
    pack, out = zstandard.ZstdCompressor(level=level).compress, []
    for at in range(0, len(ids), BLOCK_IDS):
        planes = ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, _PLANES).T
        out += [pack(np.ascontiguousarray(p)) for p in planes]
    return out


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack, out = zstandard.ZstdDecompressor().decompress, [np.zeros(0, np.uint32)]
    for at in range(0, len(planes), _PLANES):
        block = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[at:at + _PLANES]], axis=1)
        out.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(out)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs(doc_id, text)`` and write them in ascending ``doc_id`` order to a new folder.

    A null text is empty and has the end id only.  A null ``doc_id`` sorts first; repeated ids
    stand next to each other.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number, start, loaded = TaskContext.get().partitionId(), 0, 0, load_tokenizer(tokenizer)
        for part in text_slices(batches, limit=8 << 20):
            ids, bounds = add_end(*encode_texts(part.column("text"), loaded), end_id)
            group, rows, a = bounds[1:-1] // CHUNK_IDS, [], 0
            for b in [*(np.flatnonzero(np.diff(group, prepend=0)) + 1).tolist(), part.num_rows]:
                own = ids[bounds[a]:bounds[b]]
                rows.append((shard, number, start, len(own), part.column("doc_id")[a:b].to_pylist(),
                             np.diff(bounds[a:b + 1]), to_planes(own)))
                number, start, a = number + 1, start + len(own), b
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in _CHUNK.split(", ")])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(chunks, _CHUNK).write.option("compression", "none").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` for every document of a token data set.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids of all documents before it.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths = (batch.column(c)[row].values for c in ("doc_ids", "lengths"))
                raw = from_planes(batch.column("planes")[row].as_py()).astype("<u4")
                ends = np.append(0, np.cumsum(lengths.to_numpy(), dtype=np.int64))
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(4 * ends), pa.py_buffer(raw)])
                yield pa.record_batch([docs, pa.array(ends[:-1] + batch.column("before")[row].as_py()), ids.cast(pa.binary())],
                                      ["doc_id", "start", "ids"])

    chunks = spark.read.parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")  # one row for each shard
    return (chunks.join(shards.select("shard", before.alias("skipped")), "shard")
            .select("doc_ids", "lengths", "planes", (F.col("start") + F.col("skipped")).alias("before"))
            .mapInArrow(documents, "doc_id long, start long, ids binary"))
