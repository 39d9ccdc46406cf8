"""Passages of over 50 words that several documents contain, wherever they begin and end.

Texts are cut into paragraphs by their words alone: a paragraph of 25 words starts at each position
whose hash is the smallest within a stretch of 26.  Any passage of 50 words holds such a position, so
documents that share it share a paragraph, whatever stands around it.  Paragraphs with a common
MinHash band collide; different ones are compared by the Jaccard similarity of their shingles, first
with one of their band and then, where that leaves them apart, with each other.  Linked ones form a
component.

A shared passage goes on for at most 25 words before its first and behind its last shared paragraph.
There, occurrences are extended by the shingles that other documents have around the same passage;
what overlaps becomes one span.  The first document with a passage keeps it, the others lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.llm.chunks import bounded_batches, text_buffers
from trackloss.llm.contraction import components_of
from trackloss.llm.near_duplicates import all_links, bitmap, holder_groups, pairs_with_first
from trackloss.llm.shingles import mixed, window_hashes, word_hashes
from trackloss.llm.storage import stored
from trackloss.operators.joins import shuffled, small

SHINGLE, PARAGRAPH, STRETCH = 5, 25, 26
PART, WHOLE = 3, 4
#: A pair with a similarity of 0.75 shares a band with a chance of 98.7 %, one of 0.3 with 20 %.
BANDS, HASHES = 8, 3
ENTRIES_PER_BUCKET = 300_000
#: Text handled at once; its words, shingles and bands take some fifty times as much memory.
TEXT_BYTES = 2 << 20

WITHIN = np.arange(PARAGRAPH - SHINGLE + 1)
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, len(WITHIN) + BANDS * HASHES, dtype=np.uint64) | np.uint64(1)


def anchors(hashes: np.ndarray) -> np.ndarray:
    """Positions with the smallest hash of some stretch."""
    if len(hashes) <= STRETCH:
        return np.array([hashes.argmin()]) if len(hashes) else np.zeros(0, np.int64)
    stretches = np.lib.stride_tricks.sliding_window_view(hashes, STRETCH)
    return np.unique(stretches.argmin(axis=1) + np.arange(len(stretches)))


def paragraphs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end byte within the text, and shingle hashes of every paragraph."""
    data, offsets = text_buffers(texts)
    words, borders, starts = word_hashes(texts)
    hashes = window_hashes(words, SHINGLE)
    rows, first = [], []
    for row, (begin, end) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
        if end - begin >= PARAGRAPH:
            at = anchors(hashes[begin: end - PARAGRAPH + 1]) + begin
            first.append(at)
            rows.append(np.full(len(at), row))
    if not first:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros((0, len(WITHIN)), np.uint64),)
    row, at = np.concatenate(rows), np.concatenate(first)
    following = np.append(starts, len(data))[at + PARAGRAPH]
    ends = np.minimum(following, offsets[row + 1])  # the white space behind goes with the paragraph
    return row, starts[at] - offsets[row], ends - offsets[row], hashes[at[:, None] + WITHIN]


def _contents(shingles: np.ndarray) -> np.ndarray:
    """Identity of each paragraph's words."""
    return mixed((shingles * FACTORS[: len(WITHIN)]).sum(axis=1, dtype=np.uint64)).astype(np.int64)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """MinHash bands of each paragraph, a row per band."""
    bands = np.zeros((BANDS, len(shingles)), np.uint64)
    for k in range(BANDS * HASHES if len(shingles) else 0):
        band = k // HASHES
        bands[band] = mixed(bands[band] + (shingles * FACTORS[len(WITHIN) + k]).min(axis=1) + np.uint64(band))
    return bands


def _packed(entries: np.ndarray, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row for each bucket of the hashes ``keys``, with its entries as bytes."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    entries, bucket = entries[order], bucket[order]
    begins = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else []
    parts = np.split(entries, begins[1:]) if len(bucket) else []
    return pa.RecordBatch.from_arrays([pa.array(bucket[begins] if len(bucket) else [], pa.int64()),
                                       pa.array([p.tobytes() for p in parts], pa.binary())], names=["bucket", "entries"])


def occurrences(docs: DataFrame) -> DataFrame:
    """Every paragraph: ``content``, ``doc_id``, ``begin`` and ``end``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", TEXT_BYTES):
            row, begin, end, shingles = paragraphs(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(_contents(shingles)), batch.column("doc_id").take(pa.array(row)), pa.array(begin, pa.int64()),
                                              pa.array(end, pa.int64())], names=["content", "doc_id", "begin", "end"])

    return docs.select("doc_id", "text").mapInArrow(place, "content long, doc_id long, begin long, end long")


def collisions(docs: DataFrame, buckets: int) -> DataFrame:
    """``(holders, key)``: the different contents that several documents have in a band, a group for each
    distinct set of them.

    Half of a band's hash chooses the bucket and the other half tells bands apart in it."""
    kind = np.dtype([("band", "<u4"), ("doc", "<u4"), ("content", "<i8")])

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", TEXT_BYTES):
            row, _, _, shingles = paragraphs(batch.column("text"))
            bands = _bands(shingles)
            entries = np.zeros(bands.shape, dtype=kind)
            entries["content"], entries["band"] = _contents(shingles), bands & np.uint64(0xFFFFFFFF)
            entries["doc"] = (mixed(batch.column("doc_id").to_numpy().astype(np.uint64)) >> np.uint64(32))[row]
            yield _packed(entries.ravel(), bands.ravel(), buckets)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        e = np.frombuffer(b"".join(rows["entries"]), dtype=kind)
        e = e[np.argsort(e["band"], kind="stable")]
        begins = np.flatnonzero(np.concatenate([[True], e["band"][1:] != e["band"][:-1]]))
        several = np.minimum.reduceat(e["doc"], begins) != np.maximum.reduceat(e["doc"], begins)
        e = e[np.repeat(several, np.diff(np.append(begins, len(e))))]
        return holder_groups(e["band"], e["content"])

    packed = docs.select("doc_id", "text").mapInArrow(show, "bucket long, entries binary")
    return packed.groupBy("bucket").applyInPandas(meet, "holders long, key long").distinct()


def _described(sets: DataFrame) -> DataFrame:
    """``key``, ``n`` and ``bitmap`` of the contents in ``sets``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = [np.unique(np.frombuffer(s, np.uint64)) for s in batch.column("shingles").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array([len(s) for s in distinct], pa.int64()),
                                              pa.array([bitmap(s) for s in distinct], pa.binary())], names=["key", "n", "bitmap"])

    return sets.mapInArrow(describe, "key long, n long, bitmap binary")


def similar_contents(places: DataFrame, docs: DataFrame, buckets: int = 12) -> DataFrame:
    """Links ``(a, b)`` between different contents of a band with a similarity of at least 3/4.

    They join all contents that such pairs join; pairs within a group that is joined already are left out."""
    held = stored(collisions(docs, buckets), "collisions")
    wanted = small(stored(held.select(F.col("key").alias("content")).distinct(), "wanted"))
    sources = stored(places.join(wanted, "content", "left_semi").groupBy("content").agg(F.min("doc_id").alias("doc_id")), "sources")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", TEXT_BYTES):
            *_, shingles = paragraphs(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(_contents(shingles)), pa.array([s.tobytes() for s in shingles], pa.binary())],
                                             names=["content", "shingles"])

    def decide(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            keep = []
            for x, y in zip(p["x"], p["y"]):
                x, y = np.unique(np.frombuffer(x, np.uint64)), np.unique(np.frombuffer(y, np.uint64))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(WHOLE * both >= PART * (len(x) + len(y) - both))
            yield p.loc[np.array(keep, dtype=bool), ["a", "b"]]

    texts = docs.join(small(sources.select("doc_id").distinct()), "doc_id", "left_semi").select("text")
    sets = stored(texts.mapInArrow(collect, "content long, shingles binary").join(wanted, "content", "left_semi")
                  .dropDuplicates(["content"]), "shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(shuffled(sets.select(F.col("content").alias("a"), F.col("shingles").alias("x"))), "a") \
            .join(shuffled(sets.select(F.col("content").alias("b"), F.col("shingles").alias("y"))), "b")
        return stored(both.select("a", "b", "x", "y").mapInPandas(decide, "a long, b long"), "similar")

    classes = stored(_described(sets), "described")
    return all_links(verified(pairs_with_first(held, classes)), held, classes, buckets, verified)


def _spans(group: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where a new span starts among parts sorted by ``group`` and ``begin``; overlapping parts are one span."""
    new_group = np.concatenate([[False], group[1:] != group[:-1]])
    base = np.cumsum(new_group) << 33
    reach = np.maximum.accumulate(base + end)
    return np.flatnonzero(np.concatenate([[True], (base + begin)[1:] >= reach[:-1]]))


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``first`` up to ``last`` (exclusive) of each pair, and which pair they are from."""
    sizes = np.maximum(last - first, 0)
    pair = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(pair)) - (np.cumsum(sizes) - sizes)[pair] + first[pair], pair


def surroundings(seeds: DataFrame, docs: DataFrame, buckets: int) -> DataFrame:
    """Shingles around the ``seeds`` that another document has at a passage which stays in the same document.

    Returns ``doc_id``, ``begin``, ``end``, ``near`` (where the passage stays) and ``first_doc_id`` of the shingle."""
    kind = np.dtype([("key", "<u8"), ("doc", "<i8"), ("near", "<i8"), ("begin", "<u4"), ("end", "<u4")])

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", TEXT_BYTES):
            data, offsets = text_buffers(batch.column("text"))
            words, borders, starts = word_hashes(batch.column("text"))
            hashes, following = window_hashes(words, SHINGLE), np.append(starts, len(data))
            lists = batch.column("seeds")
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            begin, end, near = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
            a, b = np.searchsorted(starts, offsets[row] + begin), np.searchsorted(starts, offsets[row] + end)
            order = np.lexsort((a, near, row))
            row, near, a, b = row[order], near[order], a[order], b[order]
            if not len(row):
                continue
            group = np.cumsum(np.concatenate([[False], (row[1:] != row[:-1]) | (near[1:] != near[:-1])]))
            at = _spans(group, a, b)
            row, near, a, b = row[at], near[at], a[at], np.maximum.reduceat(b, at)
            doc, last = batch.column("doc_id").to_numpy(zero_copy_only=False)[row], borders[row + 1] - SHINGLE + 1
            parts = []
            for low, high, inner in ((a - PARAGRAPH, a, False), (b - SHINGLE + 1, b + PARAGRAPH - SHINGLE + 1, False),
                                     (a, np.where(doc == near, b - SHINGLE + 1, a), True)):
                word, run = _ranges(np.maximum(low, borders[row]), np.minimum(high, last))
                part = np.zeros(len(word), dtype=kind)
                part["key"] = mixed(hashes[word] + near[run].astype(np.uint64) * FACTORS[0])
                part["doc"], part["near"], part["begin"] = doc[run], near[run], starts[word] - offsets[row[run]]
                if not inner:  # the inside of a passage is there to be found, not to be extended
                    part["end"] = np.minimum(following[word + SHINGLE], offsets[row[run] + 1]) - offsets[row[run]]
                parts.append(part)
            entries = np.concatenate(parts)
            yield _packed(entries, entries["key"], buckets)

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        e = np.frombuffer(b"".join(rows["entries"]), dtype=kind)
        e = e[np.argsort(e["key"], kind="stable")]
        begins = np.flatnonzero(np.concatenate([[True], e["key"][1:] != e["key"][:-1]]))
        sizes = np.diff(np.append(begins, len(e)))
        lowest, highest = np.minimum.reduceat(e["doc"], begins), np.maximum.reduceat(e["doc"], begins)
        found = np.repeat(lowest != highest, sizes) & (e["end"] > 0)
        e, first = e[found], np.repeat(lowest, sizes)[found]
        return pd.DataFrame({"doc_id": e["doc"], "begin": e["begin"].astype(np.int64), "end": e["end"].astype(np.int64),
                             "near": e["near"], "first_doc_id": first})

    own = stored(seeds.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end", "first_doc_id")).alias("seeds")), "seeds")
    sharing = docs.join(small(own.select("doc_id")), "doc_id", "left_semi")  # other texts need not travel
    packed = sharing.join(shuffled(own), "doc_id").select("doc_id", "text", "seeds").mapInArrow(show, "bucket long, entries binary")
    return packed.groupBy("bucket").applyInPandas(meet, "doc_id long, begin long, end long, near long, first_doc_id long")


def whole_passages(seeds: DataFrame, docs: DataFrame, buckets: int) -> DataFrame:
    """The ``seeds`` (``passage_id``, ``doc_id``, ``begin``, ``end``, ``first_doc_id``) extended and merged.

    Seeds that meet in some document and stay in the same one are one passage.  Words around it that only
    later documents share are a passage of their own, which stays in the first of these."""
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "near", "begin"], kind="stable")
        doc, near, begin, end, first, passage, seed = (rows[c].to_numpy() for c in (
            "doc_id", "near", "begin", "end", "first_doc_id", "passage_id", "seed"))
        group = np.cumsum(np.concatenate([[False], (doc[1:] != doc[:-1]) | (near[1:] != near[:-1])]))
        at = _spans(group, begin, end)
        chain = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(rows))))
        node = np.minimum.reduceat(np.where(seed, passage, np.iinfo(np.int64).max), at)[chain]
        links = np.unique(np.stack([node[seed], passage[seed]]), axis=1)
        kept = np.logical_or.reduceat(seed, at)[chain]  # a shingle that no seed leads to is no part of the passage
        order = np.flatnonzero(kept)
        order = order[np.lexsort((begin[order], first[order], chain[order]))]
        doc, near, begin, end, first, node, chain = (x[order] for x in (doc, near, begin, end, first, node, chain))
        at = _spans(np.cumsum(np.concatenate([[False], (chain[1:] != chain[:-1]) | (first[1:] != first[:-1])])), begin, end) \
            if len(order) else order
        spans = pd.DataFrame({"doc_id": doc[at], "begin": begin[at], "end": np.maximum.reduceat(end, at) if len(at) else end, "near": near[at],
                              "first_doc_id": first[at], "node": node[at], "other": node[at]})
        nothing = np.full(links.shape[1], -1)
        return pd.concat([spans, pd.DataFrame({"doc_id": nothing, "begin": nothing, "end": nothing, "near": nothing,
                                               "first_doc_id": nothing, "node": links[0], "other": links[1]})])

    parts = seeds.select("doc_id", "begin", "end", F.col("first_doc_id").alias("near"), "first_doc_id", "passage_id", F.lit(True).alias("seed")) \
        .unionByName(surroundings(seeds, docs, buckets).withColumns({"passage_id": F.lit(0).cast("long"), "seed": F.lit(False)}))
    merged = stored(parts.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")).applyInPandas(
        merge, "doc_id long, begin long, end long, near long, first_doc_id long, node long, other long"), "merged")
    named = stored(components_of(merged.where("begin < 0").select(F.col("node").alias("a"), F.col("other").alias("b"))), "named")
    passage = F.when(F.col("first_doc_id") == F.col("near"), F.col("component")).otherwise(F.xxhash64("component", "first_doc_id"))
    return merged.where("begin >= 0").join(shuffled(named), "node").select(
        "doc_id", "begin", "end", passage.alias("passage_id"), "first_doc_id", (F.col("doc_id") == F.col("first_doc_id")).alias("kept")).distinct()


def find_repeats(docs: DataFrame) -> DataFrame:
    """Occurrences of passages that several documents of ``docs`` (``doc_id``, ``text``) contain.

    Returns ``doc_id``, ``begin`` and ``end`` (bytes of the UTF-8 text), ``passage_id``, ``first_doc_id``
    (where it stays) and ``kept``.  Texts of fewer than 25 words, null ones among them, have no
    paragraphs.  Rows that repeat a ``doc_id`` count as one document, and a null id as -1."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size * BANDS // (80 * ENTRIES_PER_BUCKET)) + 12  # about one paragraph in 80 bytes
    places = stored(occurrences(docs), "paragraphs")
    members = stored(components_of(similar_contents(places, docs, buckets)), "passages")
    placed = stored(places.join(small(members.withColumnRenamed("node", "content")), "content", "left")
                    .select(F.coalesce("component", "content").alias("passage_id"), "doc_id", "begin", "end"), "occurrences")
    first = placed.groupBy("passage_id").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")) \
        .where("first_doc_id <> last").drop("last")
    seeds = stored(placed.join(shuffled(stored(first, "first")), "passage_id"), "shared")
    return whole_passages(seeds, docs, buckets)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text`` but for its first document."""
    cuts = find_repeats(docs).where("not kept").groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("cuts"))
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("own_id"))
    joined = row.join(shuffled(stored(cuts, "cuts")), F.col("own_id") == F.col("cut_id"), "left")

    @F.pandas_udf("string")
    def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def cut(text: str | None, parts: np.ndarray | None) -> str | None:
            if text is None or parts is None:
                return text
            data, at, kept = text.encode(), 0, []
            for span in parts:
                kept.append(data[at: max(at, span["begin"])])
                at = max(at, span["end"])
            return b"".join([*kept, data[at:]]).decode()
        return pd.Series([cut(t, s) for t, s in zip(texts, spans)])

    return joined.select(*[without(F.col("row.text"), F.col("cuts")).alias("text") if c == "text" else F.col(f"row.`{c}`")
                           for c in docs.columns])
