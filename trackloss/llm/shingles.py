"""Sets of word shingles as sorted 64-bit hashes, computed for a whole Arrow batch of texts at once.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trackloss.llm.chunks import bounded_ranges, text_buffers

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
#: Text whose words are hashed at once: that takes about fifty times its size in memory.
HASHED_BYTES = 1 << 18


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of unsigned 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, borders of each text among them, and where each word begins in the bytes."""
    data, offsets = text_buffers(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    white = WHITE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)  # a text ends the word that stands at its end
    edge[offsets] = True
    inside = ~white
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], white[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate([white[1:], [True]]))) + 1
    powers, back = _powers(BASE, len(data)), _powers(INVERSE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers)])
    words = mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
    return words, np.searchsorted(starts, offsets), starts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by the position of its first word."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, dtype=np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * BASE % (1 << 64)
        total += words[k: k + n] * np.uint64(factor)
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Distinct shingle hashes of each text, ascending.

    A text of fewer words is one shingle as a whole; one without words has none."""
    sets = []
    for first, last in bounded_ranges(texts, HASHED_BYTES):
        words, borders, _ = word_hashes(texts[first:last])
        windows = window_hashes(words, size)
        for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if end - begin >= size:
                sets.append(np.unique(windows[begin: end - size + 1]))
            else:
                sets.append(window_hashes(words[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64))
    return sets
