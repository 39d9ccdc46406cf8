"""Byte-level BPE encoding and decoding of whole texts, many words at once.

Every pre-token has a segment tree whose leaves are its adjacent pairs, each holding
``rank * width + position`` of the pair (or a value above all others where the vocabulary has no
such merge).  The root is thus the leftmost pair of lowest rank.  A merge rewrites three leaves and
their ancestors, until no root names a mergeable pair.  The trees of all words of similar length
are rows of one array, so each step merges one pair in every unfinished word.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trackloss.llm.chunks import bounded_batches, byte_level_cuts, dictionary, gather

#: How byte-level BPE vocabularies of this kind split a text into pre-tokens.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = np.iinfo(np.int64).max
MAX_CELLS = 1 << 21

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, mapped to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        byte_of = _byte_characters()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = special
        self.special_pattern = re.compile("|".join(f"({re.escape(t)})" for t in sorted(special, key=len, reverse=True)) or r"(?!)")
        self.pre_token = regex.compile(PRE_TOKEN)
        self.first_ids = np.zeros(256, dtype=np.int64)
        for char, byte in byte_of.items():
            self.first_ids[byte] = vocab[char]
        self.base = max([*vocab.values(), *special.values()]) + 1
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int64)
        pieces = [b""] * self.base
        for token, i in vocab.items():
            pieces[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in special.items():
            pieces[i] = token.encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.piece_borders = np.concatenate([[0], np.cumsum([len(p) for p in pieces])]).astype(np.int64)

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Tree values of pairs of token ids at positions ``at``."""
        key = left * self.base + right
        slot = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[slot] == key, self.pair_ranks[slot] * width + at, NO_MERGE)

    def _merge_rows(self, data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, width: int
                    ) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of byte strings of at most ``width`` bytes, joined, and how many each has."""
        n, cell = len(sizes), np.arange(width)
        inside = cell < sizes[:, None]
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[:, :width][inside] = self.first_ids[data[np.where(inside, begins[:, None] + cell, 0)[inside]]]
        tree = np.full((n, 2 * width), NO_MERGE, dtype=np.int64)
        paired = cell[:-1] < (sizes - 1)[:, None]
        row, at = np.nonzero(paired)
        tree[row, width + at] = self._leaves(ids[row, at], ids[row, at + 1], at, width)
        level = width
        while level > 1:
            level //= 2
            tree[:, level: 2 * level] = np.minimum(tree[:, 2 * level: 4 * level: 2], tree[:, 2 * level + 1: 4 * level: 2])
        after = np.minimum(np.tile(np.arange(1, width + 2), (n, 1)), sizes[:, None])
        before = np.tile(np.arange(-1, width), (n, 1))
        live = np.flatnonzero(tree[:, 1] != NO_MERGE) if width > 1 else np.zeros(0, np.int64)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            new, right, left = self.merged[rank], after[live, gone], before[live, at]
            ids[live, at], ids[live, gone] = new, -1
            after[live, at] = right
            tree[live, width + gone] = NO_MERGE
            ends = right >= sizes[live]
            tree[live, width + at] = np.where(ends, NO_MERGE, self._leaves(new, ids[live, np.minimum(right, width)], at, width))
            inner = ~ends
            before[live[inner], right[inner]] = at[inner]
            has_left = left >= 0
            rows, spot = live[has_left], left[has_left]
            tree[rows, width + spot] = self._leaves(ids[rows, spot], new[has_left], spot, width)
            for leaf, of in ((gone, live), (at, live), (spot, rows)):
                node = (leaf + width) // 2
                while len(node) and node[0]:
                    tree[of, node] = np.minimum(tree[of, 2 * node], tree[of, 2 * node + 1])
                    node = node // 2
            live = live[tree[live, 1] != NO_MERGE]
        kept = ids[:, :width] >= 0
        return ids[:, :width][kept], kept.sum(axis=1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pre-tokens as a ragged array: (ids, borders)."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        begins = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(words) or b"\0", dtype=np.uint8)
        widths = np.maximum(1, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        counts, parts = np.zeros(len(words), dtype=np.int64), []
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            step = max(1, MAX_CELLS // int(width))
            for k in range(0, len(members), step):
                some = members[k: k + step]
                ids, counts[some] = self._merge_rows(data, begins[some], sizes[some], int(width))
                parts.append((some, ids))
        borders = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        out = np.zeros(borders[-1], dtype=np.int64)
        for some, ids in parts:
            n = counts[some]
            out[np.arange(len(ids)) + np.repeat(borders[some] - (np.cumsum(n) - n), n)] = ids
        return out, borders

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of chunks of text as a ragged array, special tokens recognised."""
        seen: dict[str, int] = {}
        word_of, n_words = [], np.zeros(len(chunks), dtype=np.int64)
        for i, chunk in enumerate(chunks):
            if "<" in chunk and self.special_pattern.search(chunk):
                parts = [p for p in self.special_pattern.split(chunk) if p]
                words = [w for p in parts for w in ([p] if p in self.special else self.pre_token.findall(p))]
            else:
                words = self.pre_token.findall(chunk)
            n_words[i] = len(words)
            word_of += [seen.setdefault(w, len(seen)) for w in words]
        plain = [b"" if w in self.special else w.encode() for w in seen]
        ids, borders = self.encode_words(plain)
        for w, i in self.special.items():
            if w in seen:
                at = seen[w]
                ids = np.insert(ids, borders[at], i)
                borders[at + 1:] += 1
        ids, ends = gather(ids, borders, np.array(word_of, dtype=np.int64))
        return ids, ends[np.concatenate([[0], np.cumsum(n_words)])]

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a column of texts as a ragged array; null counts as empty."""
        rows, codes, chunks, _ = dictionary(texts, byte_level_cuts)
        ids, borders = self.encode_chunks(chunks)
        ids, ends = gather(ids, borders, codes.astype(np.int64))
        return ids, ends[rows]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no valid UTF-8 become replacement characters."""
        data, _ = gather(self.piece_bytes, self.piece_borders, ids)
        return data.tobytes().decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(content: str) -> BytePairCodec:
    return BytePairCodec(content)


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode each whole text; digests of both show the round trip.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer_json`` is the content of a byte-level BPE
    tokenizer file, so that tasks need no access to the file.  Returns a row for every input row,
    repeated ones too: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (UTF-8).  Null and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in bounded_batches(batches, "text"):
            ids, borders = own.encode_texts(batch.column("text"))
            id_digests, text_digests = [], []
            for begin, end in zip(borders[:-1], borders[1:]):
                part = ids[begin:end]
                id_digests.append(hashlib.sha256(part.astype("<u4").tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(own.decode(part).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(borders)), pa.array(id_digests, pa.string()),
                 pa.array(text_digests, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, ENCODED)
