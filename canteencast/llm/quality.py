"""Quality of texts: base counts and a classifier learned from labelled texts.

The classifier is a logistic regression over hashed word n-grams (one and two words) and
character n-grams (four bytes), each averaged over the text.  It is fitted on a bounded sample
of the labelled texts, calibrated to probabilities on a part held back from the fit, and applied
to Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.llm.text import Words, find_words, gram_places, hash_grams, hash_words, mix, text_bytes, text_slices

#: Labelled texts that the classifier is fitted on at most.
MAX_TRAINING_ROWS = 2000
#: Texts with a lower probability of being good are rejected.
MIN_PROBABILITY = 0.3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
_REPEAT_WORDS = 5
_BITS = 17
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each two neighbouring bounds."""
    total = np.append(0, np.cumsum(values))
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_lines(column: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(pc.fill_null(column, ""), "\n")
    flat = lines.flatten().dictionary_encode()
    has_word = pc.not_equal(pc.ascii_trim_whitespace(flat.dictionary), "").to_numpy(zero_copy_only=False)
    code = flat.indices.to_numpy()
    row = np.repeat(np.arange(len(column)), pc.list_value_length(lines).to_numpy())
    filled = has_word[code]
    row, code = row[filled], code[filled].astype(np.int64)
    different = np.unique(row * len(has_word) + code) // max(1, len(has_word))
    return np.bincount(row, minlength=len(column)) - np.bincount(different, minlength=len(column))


def base_counts(column: pa.Array, data: np.ndarray, offsets: np.ndarray, words: Words,
                hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, their code points, symbols, repeated lines, words in repeated five-word windows."""
    in_word = np.zeros(len(data) + 1, np.int8)
    in_word[words.starts] = 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8) > 0
    row = words.rows()
    grams = hash_grams(hashes, _REPEAT_WORDS)
    at = np.flatnonzero(gram_places(words.bounds, _REPEAT_WORDS))
    _, which, times = np.unique(grams[at] ^ mix(row[at]), return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), bool)
    again = at[times[which] > 1]
    for i in range(_REPEAT_WORDS):
        covered[again + i] = True
    return {"n_words": np.diff(words.bounds), "word_chars": sums(in_word & (data & 0xC0 != 0x80), offsets),
            "n_symbols": sums(_IS_SYMBOL[data], offsets), "n_dup_lines": repeated_lines(column),
            "n_repeat_words": sums(covered, words.bounds)}


def hashed_features(data: np.ndarray, offsets: np.ndarray, words: Words,
                    hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features as ``(cells, bounds)``: hash cells in text order and where texts begin."""
    shift = np.uint64(64 - _BITS)
    pairs, codes = hash_grams(hashes, 2), np.zeros(max(0, len(data) - 3), np.uint32)
    for i in range(4):
        codes |= data[i:i + len(codes)].astype(np.uint32) << np.uint32(8 * i)
    codes *= np.uint32(0x9E3779B1)
    kinds = []
    for number, (cells, bounds, size) in enumerate((
            ((hashes >> shift).astype(np.int32), words.bounds, 1), ((pairs >> shift).astype(np.int32), words.bounds, 2),
            ((codes >> np.uint32(32 - _BITS)).astype(np.int32), offsets, 4))):
        whole = gram_places(bounds, size)
        kinds.append((cells[whole] + number * 2 ** _BITS, np.append(0, np.cumsum(whole))[np.minimum(bounds, len(whole))]))
    return kinds


@dataclass
class QualityModel:
    """Weights by hash cell; ``slope`` and ``offset`` turn a raw score into calibrated log-odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, kinds: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        score = self.bias + sum(sums(self.weights[cells], bounds) / np.maximum(1, np.diff(bounds)) for cells, bounds in kinds)
        return _sigmoid(self.slope * score + self.offset)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_logistic(rows: np.ndarray, cells: np.ndarray, values: np.ndarray, good: np.ndarray,
                 rounds: int = 60, rate: float = 2.0, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias over sparse features, by gradient steps scaled per weight."""
    weights, bias, seen, seen_bias = np.zeros(3 * 2 ** _BITS), 0.0, np.full(3 * 2 ** _BITS, 1e-12), 1e-12
    for _ in range(rounds):
        error = _sigmoid(np.bincount(rows, weights[cells] * values, len(good)) + bias) - good
        step = np.bincount(cells, error[rows] * values, len(weights)) / len(good) + decay * weights
        seen += step * step
        seen_bias += error.mean() ** 2
        weights -= rate * step / np.sqrt(seen)
        bias -= 0.1 * error.mean() / np.sqrt(seen_bias)
    return weights, bias


def calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds that fit the held-back texts, by Newton steps."""
    x, theta = np.stack([score, np.ones(len(score))]), np.array([1.0, 0.0])
    share = (good.sum() + 1) / (len(good) + 2)
    target = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
    for _ in range(30):
        p = _sigmoid(theta @ x)
        slope = x @ (p - target) + 1e-3 * (theta - [1, 0])
        theta = theta - np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), slope)
    return (float(theta[0]), float(theta[1])) if theta[0] > 0 else (0.0, float(np.log(share / (1 - share))))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` texts of ``docs(doc_id, text)`` with a label in ``labels(doc_id, quality)``.

    The sample is the rows with the smallest hash of ``doc_id``; its texts are featurised where
    they lie.  Without texts of both kinds, every text gets the same probability.
    """
    sample = (labels.where("quality is not null and doc_id is not null")
              .select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("double").alias("good")).distinct()
              .orderBy(F.xxhash64("labelled"), "good").limit(max_rows))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part.column("text"))
            words = find_words(data, offsets)
            kinds, rows = hashed_features(data, offsets, words, hash_words(data, words)), []
            for i in range(part.num_rows):
                found = [np.unique(cells[b[i]:b[i + 1]], return_counts=True) for cells, b in kinds]
                rows.append((np.concatenate([c for c, _ in found]).astype(np.int32).tobytes(),
                             np.concatenate([n / max(1, n.sum()) for _, n in found]).astype(np.float32).tobytes()))
            cells, values = zip(*rows)
            yield pa.record_batch([part.column("labelled"), part.column("good"), pa.array(cells, pa.binary()),
                                   pa.array(values, pa.binary())], ["labelled", "good", "cells", "weights"])

    joined = docs.select(F.col("doc_id").cast("long").alias("labelled"), "text").join(F.broadcast(sample), "labelled")
    table = (joined.select("labelled", "good", "text").mapInArrow(featurise, "labelled long, good double, cells binary, weights binary")
             .toArrow().sort_by([("labelled", "ascending"), ("good", "ascending")]))
    good = table["good"].to_numpy()
    if len(set(good.tolist())) < 2:
        return QualityModel(np.zeros(3 * 2 ** _BITS), 50.0 if not len(good) or good[0] else -50.0)
    cells = [np.frombuffer(c.as_py(), np.int32) for c in table["cells"]]
    rows = np.repeat(np.arange(len(cells), dtype=np.int32), [len(c) for c in cells])
    cells, values = np.concatenate(cells), np.concatenate([np.frombuffer(v.as_py(), np.float32) for v in table["weights"]])
    back = np.arange(len(good)) % 4 == 3
    fitted = ~back[rows]
    place = np.cumsum(~back) - 1
    weights, bias = fit_logistic(place[rows[fitted]], cells[fitted], values[fitted], good[~back])
    score = np.bincount(rows, weights[cells] * values, len(good)) + bias
    return QualityModel(weights, bias, *calibrate(score[back], good[back]))


def assess(column: pa.Array, model: QualityModel) -> dict[str, np.ndarray]:
    """Base counts, ``base_failed``, ``probability`` of being good, and ``kept`` for each text."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    hashes = hash_words(data, words)
    out = base_counts(column, data, offsets, words, hashes)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["probability"] = model.probability(hashed_features(data, offsets, words, hashes))
    out["kept"] = ~out["base_failed"] & (out["probability"] >= MIN_PROBABILITY)
    return out


def rate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, base counts, base_failed, probability, kept)`` for every row of ``docs(doc_id, text)``.

    Null and empty texts have no words and fail the base rules.
    """

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = assess(part.column("text"), model)
            yield pa.record_batch([part.column("doc_id"), *(pa.array(v.astype(np.int64) if k in _COUNTS else v) for k, v in found.items())],
                                  ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rate, f"doc_id long, {', '.join(f'{c} long' for c in _COUNTS)}, base_failed boolean, probability double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows whose text passes, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(assess(part.column("text"), model)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
