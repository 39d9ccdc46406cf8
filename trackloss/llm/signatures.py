"""Signatures of shingle sets: sets with Jaccard similarity of at least 3/4 share one.

Such sets of sizes r and s differ in at most (r + s) / 7 shingles.  The universe of shingles is cut
into segments, as many as suits the size band of the smaller set, and the part of a set within a
segment is hashed as a whole.  As every difference spoils one segment, a set needs to show only one
segment more than it may have differences.  It shows the least costly ones: every set ranks them
alike, so the best segment that two similar sets have in common is shown by both.  Cost is how
common the shingles of a segment are in the corpus; any table of common shingles gives right results.

Sets of up to 5 shingles differ in at most one: they show the whole set, and larger ones also each
subset that lacks one shingle.
"""

from __future__ import annotations

import numpy as np

from trackloss.llm.shingles import mixed

#: Similarity as a fraction, and growth of the size bands.
PART, WHOLE, GROWTH = 3, 4, 2.25
SMALL = 5


def _band_starts() -> np.ndarray:
    """First set size of each band."""
    starts = [1, SMALL + 1]
    while starts[-1] < 1 << 31:
        starts.append(int(starts[-1] * GROWTH) + 1)
    return np.array(starts)


STARTS = _band_starts()


def largest_partner(size: int) -> int:
    return size * WHOLE // PART


def most_differences(r: int, s: int) -> int:
    return (r + s) * (WHOLE - PART) // (WHOLE + PART)


def _segments(values: np.ndarray, tiers: np.ndarray, band: int, shown: int) -> np.ndarray:
    """The ``shown`` least costly segments of a set, by the partition of the universe for ``band``."""
    count = largest_partner(int(STARTS[band + 1]) - 1) * 2 + 1
    place = (values >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    content = mixed(np.add.reduceat(values, first) + place[first] * np.uint64(2 * band + 1))
    cost = np.minimum.reduceat(tiers, first).astype(np.uint64)
    if len(first) < shown:  # empty segments are the most costly
        empty = np.setdiff1d(np.arange(count, dtype=np.uint64), place[first])
        content = np.concatenate([content, mixed(empty + np.uint64((2 * band + 1) << 33))])
        cost = np.concatenate([cost, np.full(len(empty), 63, dtype=np.uint64)])
    rank = (cost << np.uint64(58)) | (content >> np.uint64(6))
    return content[np.argpartition(rank, shown - 1)[:shown]] if shown < len(rank) else content


def signatures(values: np.ndarray, tiers: np.ndarray) -> np.ndarray:
    """Signatures of a set of ascending hashes; ``tiers`` (0 to 62) says how common each is."""
    n = len(values)
    if not n:
        return values
    band = int(np.searchsorted(STARTS, n, side="right")) - 1
    found = []
    if n <= largest_partner(SMALL):
        whole = values.sum(dtype=np.uint64)
        found.append(mixed(np.array([whole]) + np.uint64(n)))
        if n > PART:
            found.append(mixed(whole - values + np.uint64(n - 1)))
    if band > 0:
        found.append(_segments(values, tiers, band, most_differences(n, largest_partner(n)) + 1))
        below = int(STARTS[band]) - 1  # partners in the band below
        if band > 1 and n <= largest_partner(below):
            found.append(_segments(values, tiers, band - 1, most_differences(n, below) + 1))
    return np.concatenate(found)
