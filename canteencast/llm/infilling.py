"""Fill-in-the-middle training texts: prefix, suffix and middle, rearranged around markers.

A text is cut twice between lines.  Its parts travel as pieces of bounded size, keyed by document
and place in the output: one shuffle and a sort inside each partition bring them into output
order, where they stream through a digest, so that no task holds a whole text.  Sorting the same
pieces again, by what the markers in the output say, restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteencast.llm.text import text_slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_RESTORED = {PREFIX: 1, MIDDLE: 2, SUFFIX: 3}
_ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
_PIECE = f"row long, place long, piece binary, {_ABOUT}"
_SORTED = f"row long, part int, place long, piece binary, {_ABOUT}, output_sha256 string, output string"
_RESULT = f"{_ABOUT}, output_sha256 string, restored_sha256 string, output string"


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)


def _count_chars(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))  # bytes that start a code point


def cut_text(text: bytes, doc_id: int | None, seed: int, rate: int, spm_rate: int) -> tuple[tuple, list[bytes]]:
    """Number of lines, form and part lengths of a text, and its parts in output order."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    ends = np.concatenate([[0], breaks, [len(text)] if text and not text.endswith(b"\n") else []]).astype(np.int64)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chance, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or chance % 100 >= rate or any(marker in text for marker in _RESTORED):
        return (len(ends) - 1, "plain", None, None), [text]
    low, high = sorted((first % len(ends), second % len(ends)))
    prefix, middle, suffix = text[:ends[low]], text[ends[low]:ends[high]], text[ends[high]:]
    about = (_count_chars(prefix), _count_chars(middle))
    if order % 100 < spm_rate:
        return (len(ends) - 1, "spm", *about), [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    return (len(ends) - 1, "psm", *about), [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50,
                   keep_output: bool = False, piece_bytes: int = 1 << 18) -> DataFrame:
    """Rearrange ``docs(doc_id, text)``; one row per document.

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of these with the suffix first.  The
    cuts follow from ``seed`` and ``doc_id`` alone.  Columns: ``n`` lines, ``form`` (``plain``, ``psm``
    or ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain), ``output_sha256`` and ``restored_sha256``,
    which equals the digest of the text; with ``keep_output`` also the text in ``output``.

    Empty and null texts and texts that hold a marker stay plain.  Repeated rows give repeated
    results, a null ``doc_id`` is drawn like an empty one, and other columns are ignored.
    """
    piece_schema, sorted_schema, result_schema = _arrow(_PIECE), _arrow(_SORTED), _arrow(_RESULT)
    nothing = (None,) * 5

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for part in text_slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.large_binary()).to_pylist()):
                (n, form, *sizes), parts = cut_text(text or b"", doc_id, seed, rate, spm_rate)
                pieces = [p[i:i + piece_bytes] for p in parts for i in range(0, len(p), piece_bytes)] or [b""]
                rows.append((row, 0, pieces[0], doc_id, n, form, *sizes))
                rows += [(row, place, piece, *nothing) for place, piece in enumerate(pieces[1:], 1)]
                row += 1
            yield _batch(rows, piece_schema)

    def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Digest each output, label its pieces by the markers before them, and add a row about the document."""
        current, about, section, digest, kept = None, nothing, 1, None, []

        def finish() -> list[tuple]:
            if current is None:
                return []
            output = b"".join(kept).decode() if keep_output else None
            return [(current, 0, 0, None, *about, digest.hexdigest(), output)]

        for batch in batches:
            rows = []
            for row, place, piece, *found in zip(*(c.to_pylist() for c in batch.columns)):
                if row != current:
                    rows += finish()
                    current, about, section, digest, kept = row, tuple(found), 1, hashlib.sha256(), []
                digest.update(piece)
                if keep_output:
                    kept.append(piece)
                if about[2] != "plain" and piece in _RESTORED:
                    section = _RESTORED[piece]
                else:
                    rows.append((row, section, place, piece, *nothing, None, None))
            yield _batch(rows, sorted_schema)
        yield _batch(finish(), sorted_schema)

    def digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, digest = None, None
        for batch in batches:
            rows = []
            for _, section, _, piece, *found in zip(*(c.to_pylist() for c in batch.columns)):
                if section:
                    digest.update(piece)
                    continue
                if about:
                    rows.append((*about[:6], digest.hexdigest(), about[6]))
                about, digest = found, hashlib.sha256()
            yield _batch(rows, result_schema)
        yield _batch([(*about[:6], digest.hexdigest(), about[6])] if about else [], result_schema)

    result = (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)
              .repartition("row").sortWithinPartitions("row", "place").mapInArrow(digest_output, _SORTED)
              .sortWithinPartitions("row", "part", "place").mapInArrow(digest_restored, _RESULT))
    return result if keep_output else result.drop("output")
