"""Texts that contain test items of a benchmark.

The items form an inverted index with BM25 weights, scaled so that an item scores 1 against
itself.  Every passage of every text is a query: passages are twice as long as the longest
item and overlap by half, so each quoted item lies whole in one of them.  Retrieval returns
all items from ``MIN_SCORE`` on and skips by upper bounds, as block-max WAND does: items of similar length
form small blocks, each term has its largest weight in each block, and the items of a block
are scored only if the bounds of the passage's terms reach the threshold.

A retrieved item counts as found if its question and its answer both appear: most words of
each must stand in runs of three words that the passage shares.  The last sentence of an item is its
answer; an item of one sentence is its own answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.llm.text import find_words, hash_grams, hash_words, text_bytes, text_slices

MIN_SCORE = 0.6
MIN_OVERLAP = 0.8
#: Items indexed at a time; more are searched in several passes.
ITEMS_PER_INDEX = 20_000
BLOCK_ITEMS = 4
#: Passages are compared in groups with so many passages times blocks.
_GROUP_CELLS = 1 << 22
_RUN = 3
_K1, _B = 1.2, 0.75

#: ASCII signs other than letters and digits separate words.
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all rows, and where each row's words begin."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    data = _PLAIN[data]
    words = find_words(data, offsets)
    return hash_words(data, words), words.bounds


@dataclass
class ItemIndex:
    """BM25 weights by term and item, and their bounds by term and block of items."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[int]
    terms: np.ndarray
    weights: list[dict[int, float]]
    opens: np.ndarray
    blocks: np.ndarray
    bounds: np.ndarray
    step: int


def split_answer(text: str) -> str:
    """The part of an item before its last sentence; empty if it has only one."""
    ends = [m.end() for m in re.finditer(r"[.!?]\s+", text.rstrip())]
    return text[:ends[-1]] if ends else ""


def index_items(ids: list[int], texts: list[str]) -> ItemIndex:
    """Index the items that have a word, sorted by length."""
    hashes, bounds = plain_words(pa.array(texts, pa.string()))
    asked = np.diff(plain_words(pa.array([split_answer(t) for t in texts], pa.string()))[1])
    order = np.argsort(np.diff(bounds), kind="stable")
    filled = order[np.diff(bounds)[order] > 0]
    words = [hashes[bounds[i]:bounds[i + 1]] for i in filled]
    terms = np.unique(hashes)
    counts = [np.unique(np.searchsorted(terms, w), return_counts=True) for w in words]
    found = np.bincount(np.concatenate([t for t, _ in counts]), minlength=len(terms)) if words else np.zeros(0)
    rarity = np.log(1 + (len(words) - found + 0.5) / (found + 0.5))
    mean = np.mean([len(w) for w in words]) if words else 1
    weights = []
    for (term, n), w in zip(counts, words):
        weight = rarity[term] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(w) / mean))
        weights.append(dict(zip(term.tolist(), (weight / weight.sum()).tolist())))
    largest: dict[tuple[int, int], float] = {}
    for item, own in enumerate(weights):
        for term, weight in own.items():
            key = (term, item // BLOCK_ITEMS)
            largest[key] = max(largest.get(key, 0.0), weight)
    keys = sorted(largest)
    term, block = (np.array([k[i] for k in keys], np.int64) for i in (0, 1))
    bound = np.array([largest[k] for k in keys])
    return ItemIndex([ids[i] for i in filled], words, [int(asked[i]) for i in filled], terms, weights,
                     np.append(0, np.cumsum(np.bincount(term, minlength=len(terms)))), block, bound,
                     max((len(w) for w in words), default=1))


def candidate_blocks(hashes: np.ndarray, bounds: np.ndarray, index: ItemIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages and blocks that may hold an item above the threshold, and each passage's first word.

    Passage ``k`` of a text has the words from ``k * step`` to ``(k + 2) * step``.
    """
    near = np.searchsorted(index.terms, hashes)
    at = np.flatnonzero(index.terms[np.minimum(near, len(index.terms) - 1)] == hashes)
    counts = -(-np.diff(bounds) // index.step)  # passages of each text
    first = np.append(0, np.cumsum(counts))
    row = np.searchsorted(bounds, at, side="right") - 1
    inner = (at - bounds[row]) // index.step
    passage = np.concatenate([first[row] + inner, (first[row] + inner - 1)[inner > 0]])
    hits = np.unique(passage * len(index.terms) + np.concatenate([near[at], near[at[inner > 0]]]))
    passage, term = hits // len(index.terms), hits % len(index.terms)
    blocks, found = -(-len(index.words) // BLOCK_ITEMS), []
    size = max(1, _GROUP_CELLS // blocks)
    for low in range(0, int(first[-1]), size):
        a, b = np.searchsorted(passage, [low, low + size])
        number = np.diff(index.opens)[term[a:b]]
        place = np.repeat(index.opens[term[a:b]] - np.append(0, np.cumsum(number))[:-1], number) + np.arange(number.sum())
        cell = np.repeat((passage[a:b] - low) * blocks, number) + index.blocks[place]
        found.append(np.flatnonzero(np.bincount(cell, index.bounds[place]) >= MIN_SCORE) + low * blocks)
    found = np.concatenate(found)
    starts = np.repeat(bounds[:-1] - first[:-1] * index.step, counts) + np.arange(first[-1]) * index.step
    return found // blocks, found % blocks, starts


def overlap(item: np.ndarray, asked: int, passage: np.ndarray) -> tuple[float, float]:
    """Shares of the question's and the answer's words in runs that the passage has too."""
    size = min(_RUN, len(item))
    shared = np.isin(hash_grams(item, size), hash_grams(passage, size))
    covered = np.zeros(len(item), bool)
    for i in range(size):
        covered[i:i + len(shared)] |= shared
    answer = float(covered[asked:].mean())
    return (float(covered[:asked].mean()) if asked else answer), answer


def find_items(column: pa.Array, index: ItemIndex) -> list[tuple[int, int, float, float, float, int]]:
    """``(row, item_id, score, question_overlap, answer_overlap, first_word)`` of each item in each text."""
    hashes, bounds = plain_words(column)
    if not len(hashes) or not index.words:
        return []
    best: dict[tuple[int, int], tuple] = {}
    passages, blocks, starts = candidate_blocks(hashes, bounds, index)
    rows = np.searchsorted(bounds, starts[passages], side="right") - 1
    for row, block, start in zip(rows.tolist(), blocks.tolist(), starts[passages].tolist()):
        passage = hashes[start:min(start + 2 * index.step, bounds[row + 1])]
        near = np.minimum(np.searchsorted(index.terms, passage), len(index.terms) - 1)
        present = set(near[index.terms[near] == passage].tolist())
        for item in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(index.words))):
            score = sum(w for t, w in index.weights[item].items() if t in present)
            if score >= MIN_SCORE:
                question, answer = overlap(index.words[item], index.answers[item], passage)
                if min(question, answer) >= MIN_OVERLAP:
                    key = (row, index.ids[item])
                    best[key] = max(best.get(key, (0.0,)), (score, question, answer, start - int(bounds[row])))
    return [(*key, *found) for key, found in sorted(best.items())]


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over at most about ``ITEMS_PER_INDEX`` items each."""
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    parts = -(-items.count() // ITEMS_PER_INDEX)
    for part in range(parts):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").toArrow()
        yield index_items(table["item_id"].to_pylist(), table["text"].to_pylist())


_FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each item of ``items(item_id, text)`` in each text of ``docs(doc_id, text)``.

    ``first_word`` counts the words before the passage that holds it.  Null and empty texts and
    items have no words and are never found.  Repeated documents are reported once each.
    """

    def search(index: ItemIndex):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                rows = find_items(part.column("text"), index)
                if rows:
                    row, *values = zip(*rows)
                    yield pa.record_batch([part.column("doc_id").take(pa.array(row)), *map(pa.array, values)],
                                          [c.split()[0] for c in _FOUND.split(", ")])
        return found

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    out = texts.sparkSession.createDataFrame([], _FOUND)
    for index in _indexes(items):
        out = out.union(texts.mapInArrow(search(index), _FOUND))
    return out


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows whose text holds no item, with all their columns."""

    def clean(index: ItemIndex):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                kept = np.ones(part.num_rows, bool)
                kept[[row for row, *_ in find_items(part.column("text"), index)]] = False
                yield part.filter(pa.array(kept))
        return keep

    for index in _indexes(items):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
