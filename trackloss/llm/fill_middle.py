"""Fill-in-the-middle training texts: a middle part moves behind the rest, with a mark before each part.

A batch of texts is one run of bytes, and so is its output.  All bytes of a part move equally far.  Only
the change of that distance is noted where a part begins; the running sum gives the distance of every
byte, and one scatter builds all outputs.  Going back, the marks tell where the parts lie, and the same
distances say from where each byte of the text is gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trackloss.llm.chunks import bounded_batches, text_buffers

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
#: Percent of the texts that stay plain, and of the others that put the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20
SEED = 1

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

#: Parts of a text as they follow each other in the output of a form.
ORDER = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARKS = (PREFIX, MIDDLE, SUFFIX)


def draws(doc_ids: list, seed: int) -> np.ndarray:
    """Four pseudo-random 32-bit numbers per document, which depend on its id and the seed alone."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in doc_ids)
    return np.frombuffer(digests, dtype=">u4").reshape(-1, 4).astype(np.int64)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units begin in the bytes: runs of the letters A to Z, and every other character by itself."""
    letter = LETTER[data]
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


def marks_in(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks stand in the bytes, and in which text; one that runs over the end of its text is none."""
    if len(data) < MARK:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    names = np.frombuffer(b"".join(m[1:2] for m in MARKS), np.uint8)
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], names))
    row = np.searchsorted(offsets, at, side="right") - 1
    whole = at + MARK <= offsets[row + 1]
    return at[whole], row[whole]


def _distances(begins: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """The distance of every byte, given that of each part by its first byte; empty parts count for nothing."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, begins, np.diff(distances, prepend=0))
    return np.cumsum(change[:-1])


def _layout(sizes: np.ndarray, forms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each part (a column each for prefix, middle and suffix) begins in the output texts."""
    places = np.zeros_like(sizes)
    for form, order in ORDER.items():
        rows = forms == form
        at = offsets[:-1][rows]
        for part in order:
            places[rows, part] = at + MARK
            at = at + MARK + sizes[rows, part]
    plain = forms == "plain"  # everything is prefix
    places[plain] = offsets[:-1][plain, None] + np.array([0, 1, 1]) * sizes[plain, :1]
    return places


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def rearranged(texts: pa.Array, doc_ids: list, seed: int = SEED) -> dict[str, pa.Array]:
    """``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of each text."""
    data, offsets = text_buffers(texts)
    starts, chars = unit_starts(data, offsets), np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    borders = np.searchsorted(starts, offsets)
    n, h = np.diff(borders), draws(doc_ids, seed)
    cuts = np.sort(h[:, :2] % (n + 1)[:, None], axis=1)
    cut_at = np.minimum(np.append(starts, len(data))[borders[:-1, None] + cuts], offsets[1:, None])
    forms = np.where(h[:, 3] % 100 < SUFFIX_FIRST, "spm", "psm").astype("<U5")
    forms[(h[:, 2] % 100 >= 100 - PLAIN) | (n == 0)] = "plain"
    forms[marks_in(data, offsets)[1]] = "plain"
    plain = forms == "plain"
    cut_at[plain] = offsets[1:][plain, None]

    begins = np.column_stack([offsets[:-1], cut_at])
    sizes = np.diff(np.column_stack([begins, offsets[1:]]), axis=1)
    ends = np.concatenate([[0], np.cumsum(np.diff(offsets) + np.where(plain, 0, len(MARKS) * MARK))])
    places = _layout(sizes, forms, ends)
    output = np.zeros(ends[-1], dtype=np.uint8)
    output[np.arange(len(data)) + _distances(begins.ravel(), (places - begins).ravel(), len(data))] = data
    for part, mark in enumerate(MARKS):
        output[places[~plain, part, None] - MARK + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    counts = np.diff(chars[np.column_stack([begins, offsets[1:]])], axis=1)
    return {"n": pa.array(n, pa.int64()), "form": pa.array(forms.tolist(), pa.string()),
            "prefix_chars": pa.array(counts[:, 0], pa.int64(), mask=plain), "middle_chars": pa.array(counts[:, 1], pa.int64(), mask=plain),
            "output": _texts(output, ends)}


def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that :func:`rearranged` made ``outputs`` of."""
    data, offsets = text_buffers(outputs)
    forms = np.array(forms.to_pylist(), dtype="<U5")
    moved = np.flatnonzero(forms != "plain")
    at, row = marks_in(data, offsets)
    at = at[np.isin(row, moved)].reshape(-1, len(MARKS))
    begins = np.column_stack([offsets[:-1], offsets[1:], offsets[1:]])  # a plain text is all prefix
    ends = np.repeat(offsets[1:, None], len(MARKS), axis=1)
    behind = np.column_stack([at[:, 1:], offsets[1:][moved]])
    for form, order in ORDER.items():
        some = forms[moved] == form
        for place, part in enumerate(order):
            begins[moved[some], part], ends[moved[some], part] = at[some, place] + MARK, behind[some, place]
    sizes = ends - begins
    own = np.concatenate([[0], np.cumsum(sizes.ravel())])
    sources = np.arange(own[-1]) + _distances(own[:-1], (begins.ravel() - own[:-1]), own[-1])
    return _texts(data[sources], own[::len(MARKS)])


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    The text is cut at two places drawn from its ``n + 1`` borders of units.  Form ``psm`` is
    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, and ``spm`` has the suffix with its mark first.  Form
    ``plain`` leaves the text as it is: a share of all texts, empty or null ones, and those that contain
    a mark.  The draw depends on ``doc_id`` and ``seed`` alone, so rows that repeat an id and a text are
    alike; a null id counts as an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            made = rearranged(batch.column("text"), batch.column("doc_id").to_pylist(), seed)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **made})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(rows: DataFrame) -> DataFrame:
    """``rows`` (``output`` and ``form`` among its columns) with the original text as ``restored``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "output"):
            yield pa.RecordBatch.from_arrays([*batch.columns, restored(batch.column("output"), batch.column("form"))],
                                             names=[*batch.schema.names, "restored"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("restored", StringType())]))
