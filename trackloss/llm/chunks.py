"""Words of Arrow text columns as dictionary-coded chunks, so that each distinct one is encoded once.

Sub-word tokenizers split a text into pre-tokens and encode each by itself.  A text may thus be
cut at any place that is a pre-token boundary whatever stands around it, and the pieces encoded
apart.  The cuts are found on the UTF-8 bytes of a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SPACE = 0x20


def _may_follow_cut() -> np.ndarray:
    """Bytes that start a character which is surely neither white space nor ``<``.

    Lead bytes of characters that include some Unicode space are left out; a place without a cut
    costs time, never correctness.  ``<`` could open a special token, before which a run of
    spaces counts as the end of a text."""
    ok = np.ones(256, dtype=bool)
    ok[: 0x21] = False
    ok[[ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False
    return ok


BEFORE_WORD = _may_follow_cut()


def byte_level_cuts(data: np.ndarray) -> np.ndarray:
    """Cut before a space that a word follows: byte-level BPE joins that space to the word."""
    return np.flatnonzero((data[:-1] == SPACE) & BEFORE_WORD[data[1:]])


def space_run_cuts(data: np.ndarray) -> np.ndarray:
    """Cut before a run of spaces: no piece of the vocabulary has a space behind a letter.

    0x81 ends the character that stands for a space inside the vocabulary."""
    return np.flatnonzero((data[1:] == SPACE) & (data[:-1] != SPACE) & (data[:-1] != 0x81)) + 1


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets (one more than rows) of a text column; null counts as empty."""
    texts = pa.array(texts) if not isinstance(texts, (pa.Array, pa.ChunkedArray)) else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def dictionary(texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray]
               ) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray]:
    """Chunks of a batch of texts: (row borders, codes, distinct chunks, starts-a-text flags).

    Row ``i`` consists of ``codes[borders[i]:borders[i + 1]]``; an empty text has no chunk."""
    data, offsets = text_buffers(texts)
    if not len(data):
        return np.zeros(len(offsets), dtype=np.int64), np.zeros(0, np.int64), [], np.zeros(0, bool)
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    inner = cuts(data) if len(data) > 1 else np.zeros(0, np.int64)
    begins = np.zeros(len(data), dtype=bool)
    begins[inner] = True
    if cuts is byte_level_cuts:
        begins[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False  # the byte behind it belongs to the next text
    begins[filled] = True
    starts = np.flatnonzero(begins)
    borders = np.searchsorted(starts, offsets)
    at = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    first = np.zeros(len(starts), dtype=bool)
    first[np.searchsorted(starts, filled)] = True
    return borders, coded.indices.to_numpy(), coded.dictionary.to_pylist(), first


def gather(values: np.ndarray, borders: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists ``rows`` of a ragged array (row ``i`` is ``values[borders[i]:borders[i + 1]]``), joined;
    and the borders of the result."""
    sizes = borders[rows + 1] - borders[rows]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(borders[rows] - (ends - sizes), sizes)
    return values[at], np.concatenate([[0], ends]).astype(np.int64)


def bounded_ranges(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """First row and end of runs of about ``max_bytes`` of text each; one long text stays whole."""
    _, offsets = text_buffers(texts)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield begin, end
        begin = end


def bounded_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20
                    ) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``max_bytes`` of text each; one long text stays whole."""
    for batch in batches:
        for begin, end in bounded_ranges(batch.column(column), max_bytes):
            yield batch.slice(begin, end - begin)
