"""Language identification with unigram models over a fixed vocabulary of pieces.

A word's probability in a language is summed over all its segmentations into pieces by the
forward algorithm, so no single best segmentation has to be right.  The piece probabilities of each
language are expected counts over the segmentations of its training words (one
expectation step from equal probabilities).  Each batch scores its different words once.

Only letters count: texts are lower-cased and everything else separates words.  In scripts without
spaces a word may be a whole line, so the sums are brought back to a common size every ``SCALED_BYTES`` bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.llm.text import Words, find_words, hash_words, text_bytes, text_slices

UNKNOWN = "und"
SCALED_BYTES = 16
SMOOTHING = 0.1


def read_pieces(path: str) -> list[bytes]:
    """The lower-case letter pieces of a sentencepiece model, all single bytes included.

    A leading space marks pieces that start a word.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        letters = piece.removeprefix("▁")
        if not model.is_byte(i) and letters.isalpha() and letters == letters.lower():
            pieces.add(piece.replace("▁", " ").encode())
    return sorted(pieces)


@dataclass
class PieceModel:
    """Piece probabilities: ``weights[piece, language]``."""

    pieces: list[bytes]
    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Next node by node and byte (0: none), and the piece that ends at each node (-1: none)."""
        nodes: dict[tuple[int, int], int] = {}
        ends = {}
        for number, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = nodes.setdefault((node, byte), len(nodes) + 1)
            ends[node] = number
        follow = np.zeros((len(nodes) + 1, 256), np.int32)
        for (node, byte), child in nodes.items():
            follow[node, byte] = child
        piece_at = np.full(len(nodes) + 1, -1, np.int32)
        piece_at[list(ends)] = list(ends.values())
        return follow, piece_at


class Lattice:
    """All segmentations of many words into pieces, as edges between places in the words."""

    def __init__(self, model: PieceModel, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        sizes = lengths + 1  # a space goes before each word
        heads = np.append(0, np.cumsum(sizes))
        total = heads[-1]
        word = np.repeat(np.arange(len(sizes)), sizes)
        inner = np.arange(total) - heads[word]
        text = np.where(inner == 0, 32, data[np.minimum(starts[word] + np.maximum(inner - 1, 0), len(data) - 1)])
        follow, piece_at = model.trie
        at, node, size, found = np.arange(total), np.zeros(total, np.int32), 0, []
        while len(at):
            node = follow[node, text[at + size]]
            size += 1
            piece = piece_at[node]
            hit = piece >= 0
            found.append((at[hit], np.full(int(hit.sum()), size), piece[hit]))
            more = (node > 0) & (inner[at] + size < sizes[word[at]])
            at, node = at[more], node[more]
        at, size, piece = (np.concatenate(x) for x in zip(*found))
        # Within a step, all edges start equally far into their words and are equally long.
        self.reach = int(size.max())
        kind = np.uint16 if int(sizes.max()) * (self.reach + 1) < 2 ** 16 else np.int64
        step = inner[at].astype(kind) * kind(self.reach) + size.astype(kind) - kind(1)
        order = np.argsort(step, kind="stable")
        step = step[order]
        self.word, self.piece = word[at[order]], piece[order]
        self.tail = at[order] + self.word
        self.head = self.tail + size[order]
        self.steps = np.append(np.flatnonzero(np.append(True, step[1:] != step[:-1])), len(step)).tolist()
        self.first, self.last = heads[:-1] + np.arange(len(sizes)), heads[1:] + np.arange(len(sizes))
        self.places = int(total) + len(sizes)
        # The block of SCALED_BYTES bytes in which each step starts.
        self.blocks = (step[self.steps[:-1]].astype(np.int64) // self.reach // SCALED_BYTES).tolist()

    def _rescale(self, sums: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Bring the sums still in use at the start of a block to at most one; returns the words and the logs taken out."""
        start = block * SCALED_BYTES
        words = np.flatnonzero(self.last - self.first > start)
        places = np.minimum((self.first[words] + start)[:, None] + np.arange(self.reach), self.last[words][:, None])
        sizes = sums[places].max(axis=1)
        sizes[sizes == 0] = 1
        sums[places] /= sizes[:, None]
        return words, np.log(sizes)

    def forward(self, weights: np.ndarray, scales: dict[int, tuple] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Summed weight of all ways from a word's start to each place, and the logs taken out of each word.

        ``scales`` gets the words and logs of each block.
        """
        sums, logs, now = np.zeros((self.places, weights.shape[1])), np.zeros((len(self.first), weights.shape[1])), 0
        sums[self.first] = 1
        for block, a, b in zip(self.blocks, self.steps, self.steps[1:]):
            if block > now:
                words, taken = self._rescale(sums, block)
                logs[words] += taken
                now = block
                if scales is not None:
                    scales[block] = words, taken[:, 0]
            sums[self.head[a:b]] += sums[self.tail[a:b]] * weights[self.piece[a:b]]
        return sums, logs

    def likelihood(self, weights: np.ndarray) -> np.ndarray:
        """Log-probability of each word, summed over all its segmentations."""
        sums, logs = self.forward(weights)
        return np.log(sums[self.last]) + logs

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Probability that a segmentation of its word uses each edge."""
        scales: dict[int, tuple] = {}
        ahead = self.forward(weights, scales)[0][:, 0]
        # Going back, each block takes out what the forward sums lost at its start, so that the products stay probabilities.
        behind, flat = np.zeros(self.places), weights[self.piece, 0]
        behind[self.last] = 1 / ahead[self.last]
        used, now = np.zeros(len(self.piece)), self.blocks[-1]
        for block, a, b in reversed(list(zip(self.blocks, self.steps, self.steps[1:]))):
            while now > block:
                words, taken = scales[now]
                start = self.first[words] + now * SCALED_BYTES
                places = np.minimum(start[:, None] + np.arange(self.reach), self.last[words][:, None])
                behind[places] /= np.exp(taken)[:, None]
                now -= 1
            way = behind[self.head[a:b]] * flat[a:b]
            used[a:b] = ahead[self.tail[a:b]] * way
            behind[self.tail[a:b]] += way
        return used


def letters(column: pa.Array) -> tuple[np.ndarray, Words]:
    """Lower-case text and its runs of letters."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(column, "")), r"[^\p{L}]+", " ")
    data, offsets = text_bytes(plain)
    return data, find_words(data, offsets)


def _different(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different word, and which of them each word is."""
    hashes = hash_words(data, words)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return first, which


def train(docs: DataFrame, vocabulary: str) -> PieceModel:
    """Fit on all rows of ``docs(text, lang)`` with a language.

    What comes to the driver has one row for each language and piece at most.
    """
    blank = PieceModel(read_pieces(vocabulary), [], np.zeros((0, 0)), np.zeros(0))
    size = len(blank.pieces)
    equal = np.full((size, 1), 1 / size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in text_slices(batches):
            data, words = letters(part.column("text"))
            names = part.column("lang").dictionary_encode()
            codes = names.indices.to_numpy()
            if len(words.starts):
                first, which = _different(data, words)
                lattice = Lattice(blank, data, words.starts[first], (words.ends - words.starts)[first])
                used, row_code = lattice.expected(equal), codes[words.rows()]
            for code, name in enumerate(names.dictionary.to_pylist()):
                total = totals.setdefault(name, np.zeros(size + 1))
                total[size] += np.count_nonzero(codes == code)
                if len(words.starts):
                    times = np.bincount(which[row_code == code], minlength=len(first))
                    total[:size] += np.bincount(lattice.piece, used * times[lattice.word], minlength=size)
        for name, total in totals.items():
            piece = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(piece), pa.string()), pa.array(piece), pa.array(total[piece])],
                                  ["lang", "piece", "n"])

    rows = (docs.where("lang is not null").select("text", "lang").mapInArrow(count, "lang string, piece long, n double")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((size + 1, len(languages)))
    counts[rows["piece"], [languages.index(x) for x in rows["lang"]]] = rows["n"]
    weights = counts[:size] + SMOOTHING
    prior = counts[size] / max(1, counts[size].sum())
    return PieceModel(blank.pieces, languages, weights / weights.sum(axis=0), prior)


def score_texts(column: pa.Array, model: PieceModel) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its probability given the text."""
    data, words = letters(column)
    scores = np.tile(np.log(np.maximum(model.prior, 1e-300)), (len(column), 1))
    filled = np.diff(words.bounds) > 0
    if not filled.any() or not model.languages:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    first, which = _different(data, words)
    lattice = Lattice(model, data, words.starts[first], (words.ends - words.starts)[first])
    likelihood = lattice.likelihood(model.weights)
    scores[filled] += np.add.reduceat(likelihood[which], words.bounds[:-1][filled])
    best = scores.argmax(axis=1)
    certain = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return ([model.languages[b] if f else UNKNOWN for b, f in zip(best, filled)], np.where(filled, certain, 0.0))


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    A text that is null or has no letter gets ``und`` and score 0, and so does every text if the
    model was trained on no rows.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            languages, scores = score_texts(part.column("text"), model)
            yield pa.record_batch([part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores)],
                                  ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
