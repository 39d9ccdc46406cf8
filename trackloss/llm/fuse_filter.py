"""Static binary fuse filter: membership in a fixed set of 64-bit keys at about 9 bits a key.

Every key owns three cells in neighbouring segments; their XOR equals the key's 8-bit fingerprint.
A key of the set is always found; any other passes with a chance of 1 in 256.  Construction takes
cells that a single key owns away in rounds and fills them in reverse order.
"""

from __future__ import annotations

import math
import struct

import numpy as np

HEADER = struct.Struct("<QIII")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _cells(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of each key, one row per cell."""
    first = ((mixed >> np.uint64(32)) * np.uint64(segment * segments) >> np.uint64(32)).astype(np.int64)
    base = first // segment * segment
    inside = [((mixed >> np.uint64(s)) & np.uint64(segment - 1)).astype(np.int64) for s in (0, 16)]
    return np.stack([first, base + segment + inside[0], base + 2 * segment + inside[1]])


def _fingerprint(mixed: np.ndarray) -> np.ndarray:
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of a set of unsigned 64-bit keys; repeated keys count once."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = min(1 << 16, 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25)))
    cells = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))) + 8
    segments = max(1, -(-cells // segment) - 2)
    for seed in range(1, 1000):
        table = _try(keys, seed, segment, segments)
        if table is not None:
            return HEADER.pack(seed, segment, segments, len(keys)) + table.tobytes()
        if seed % 8 == 0:
            segments += max(1, segments // 16)
    raise ValueError("no arrangement found for the keys")


def _try(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray | None:
    mixed = _mixed(keys, seed)
    cells = _cells(mixed, segment, segments)
    size = segment * (segments + 2)
    owners = np.bincount(cells.ravel(), minlength=size)
    sums = np.zeros(size, dtype=np.int64)
    rows = np.tile(np.arange(len(keys)), 3)
    np.bitwise_xor.at(sums, cells.ravel(), rows)
    rounds, left, free = [], len(keys), np.flatnonzero(owners == 1)
    while len(free):
        taken, at = np.unique(sums[free], return_index=True)
        rounds.append((taken, free[at]))
        left -= len(taken)
        touched = cells[:, taken].ravel()
        np.subtract.at(owners, touched, 1)
        np.bitwise_xor.at(sums, touched, np.tile(taken, 3))
        free = np.unique(touched)
        free = free[owners[free] == 1]
    if left:
        return None
    table, prints = np.zeros(size, dtype=np.uint8), _fingerprint(mixed)
    for taken, own in reversed(rounds):
        table[own] = 0
        a, b, c = table[cells[:, taken]]
        table[own] = prints[taken] ^ a ^ b ^ c
    return table


def may_contain(data: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, False if it is surely not in the set."""
    seed, segment, segments, n = HEADER.unpack_from(data)
    if not n:
        return np.zeros(len(keys), dtype=bool)
    table = np.frombuffer(data, dtype=np.uint8, offset=HEADER.size)
    mixed = _mixed(keys.astype(np.uint64), seed)
    a, b, c = table[_cells(mixed, segment, segments)]
    return (a ^ b ^ c) == _fingerprint(mixed)
