"""Groups of documents whose shingle sets have a Jaccard similarity of at least 3/4, found exactly.

Equal sets are one class.  Every class shows the signatures of :mod:`signatures`; classes that share
one are candidates.  In a first round the holders of a signature are compared with one of them, which
joins groups of many copies with few comparisons.  In the next one each class that is still apart from
others of its group is compared with the nearest of them, and in the last one all pairs that are still
apart are compared.  Bitmaps of the sets tell how many differences there are at
least and so rule out most pairs before their texts are fetched.  What remains is decided on the sets.

Bitmaps grow with their sets, so that few shingles hide each other.  The largest size holds ``SAMPLED``
shingles; a larger set is represented by its shingles from a part of the universe, halved until about as
many are left.  Similar sets have about as small a share of differences there as in whole; the bound leaves room for eight standard deviations, which a similar pair exceeds with a chance of
less than one in a trillion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.llm.chunks import bounded_batches
from trackloss.llm.contraction import components_of
from trackloss.llm.shingles import mixed, shingle_sets
from trackloss.llm.signatures import PART, WHOLE, most_differences, signatures
from trackloss.llm.storage import stored, with_row_key, without_rows
from trackloss.operators.joins import shuffled, small

WORDS = 5
#: Bitmaps have 8 bits or more for each shingle; those of scale 0 hold up to 64, and each further scale twice as many.
LEAST_BITS, MOST_BITS, SAMPLED = 512, 4096, 512
FULL = 3
COMMON, PROPOSED = 1 << 18, 1 << 15
SIGNATURES_PER_BUCKET = 500_000
#: Holders compared in one task.
HOLDERS_PER_BUCKET = 30_000
BLOCK_ROWS = 128

Sets = Callable[[pa.Array], list[np.ndarray]]


def _key(values: np.ndarray) -> int:
    """Identity of a set; a set without shingles has none."""
    return int(mixed(np.array([values.sum(dtype=np.uint64) + np.uint64(len(values))]))[0].astype(np.int64))


def scales(n: np.ndarray) -> np.ndarray:
    """Scale of the bitmap for sets of ``n`` shingles; similar sets are at most one scale apart."""
    first = SAMPLED >> FULL
    return np.ceil(np.log2(np.maximum(n, first) / first)).astype(np.int64)


def halvings(scale: np.ndarray) -> np.ndarray:
    """How often the universe is halved at a scale."""
    return np.maximum(scale - FULL, 0)


def bitmap(values: np.ndarray) -> bytes:
    """Bits that the values of a set switch on, packed."""
    scale = int(scales(np.array(len(values))))
    level, size = max(scale - FULL, 0), min(LEAST_BITS << scale, MOST_BITS)
    own = values[values & np.uint64((1 << level) - 1) == 0]
    bits = np.zeros(size, dtype=bool)
    bits[(own >> np.uint64(level) & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _even_bits(words: np.ndarray) -> np.ndarray:
    """The bits at even places, moved together."""
    words = words & np.uint64(0x5555555555555555)
    for shift, mask in ((1, 0x3333333333333333), (2, 0x0F0F0F0F0F0F0F0F), (4, 0x00FF00FF00FF00FF), (8, 0x0000FFFF0000FFFF),
                        (16, 0x00000000FFFFFFFF)):
        words = (words | words >> np.uint64(shift)) & np.uint64(mask)
    return np.ascontiguousarray(words.astype(np.uint32)).view(np.uint64)


def comparable(words: np.ndarray, scale: int, other: int) -> np.ndarray:
    """Bitmaps of ``scale``, a row each, in the form in which they compare with those of the scale ``other``.

    The larger scale folds its bitmaps in half.  Where it also halves the universe, the shingles that
    remain are at the even places of the smaller scale's bitmaps."""
    if scale > other:
        half = words.shape[1] // 2
        return words[:, :half] | words[:, half:]
    return _even_bits(words) if FULL <= scale < other else words


def describe(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n``, ``key``, ``bitmap`` of its set; and, in rows of their own, the
    ``shingle``s that are common somewhere, with the number of documents (``n``) that have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "row_key", "n", "key", "bitmap", "shingle"]
        often, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in bounded_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"), WORDS)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), batch.column("row_key").cast(pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_key(s) if len(s) else None for s in sets], pa.int64()), pa.array([bitmap(s) for s in sets], pa.binary()),
                pa.nulls(len(sets), pa.int64())], names=names)
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            often, at = np.unique(np.concatenate([often, found[n > 2]]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n[n > 2]]), minlength=len(often)).astype(np.int64)
            if len(often) > 4 * PROPOSED:
                top = np.sort(np.argpartition(-counts, 2 * PROPOSED)[: 2 * PROPOSED])
                often, counts = often[top], counts[top]
        top = np.argsort(-counts, kind="stable")[:PROPOSED]
        nothing = len(top)
        yield pa.RecordBatch.from_arrays([pa.nulls(nothing, pa.int64()), pa.nulls(nothing, pa.binary()), pa.array(counts[top]), pa.nulls(nothing, pa.int64()),
                                          pa.nulls(nothing, pa.binary()), pa.array(often[top].astype(np.int64))], names=names)

    return docs.select("doc_id", "row_key", "text").mapInArrow(run, "doc_id long, row_key binary, n long, key long, bitmap binary, shingle long")


def _common_shingles(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """At most ``COMMON`` shingles, ascending, and how common each is as a power of two."""
    rows = described.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "shingle").limit(COMMON).toPandas()
    values = rows["shingle"].to_numpy(np.int64).astype(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(np.maximum(rows["n"].to_numpy(np.float64)[order], 1)).astype(np.int64)


def holder_groups(marks: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
    """``holders`` and ``key`` of the keys that have a mark in common, once for marks with the same keys."""
    order = np.lexsort((keys, marks))
    marks, keys = marks[order], keys[order]
    new = np.concatenate([[True], (marks[1:] != marks[:-1]) | (keys[1:] != keys[:-1])])[: len(marks)]
    marks, keys = marks[new], keys[new]
    begins = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]])[: len(marks)])
    sizes = np.diff(np.append(begins, len(marks)))
    sums = np.add.reduceat(mixed(keys.astype(np.uint64)), begins) if len(begins) else np.zeros(0, np.uint64)
    holders = mixed(sums + sizes.astype(np.uint64)).astype(np.int64)
    _, first = np.unique(holders, return_index=True)
    first = first[sizes[first] > 1]
    taken = np.zeros(len(begins), dtype=bool)
    taken[first] = True
    rows_taken = np.repeat(taken, sizes)
    return pd.DataFrame({"holders": np.repeat(holders, sizes)[rows_taken], "key": keys[rows_taken]})


def shared_signatures(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], buckets: int) -> DataFrame:
    """``(holders, key)``: the classes that hold a signature in common, a group for each distinct set of
    holders.  Signatures travel in packed arrays, a row per bucket and batch."""
    known = docs.sparkSession.sparkContext.broadcast(common)

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, tiers = known.value
        for batch in bounded_batches(batches, "text"):
            sets = {_key(s): s for s in shingle_sets(batch.column("text"), WORDS) if len(s)}
            if not sets:
                continue
            shown = []
            for values in sets.values():
                at = np.minimum(np.searchsorted(shingles, values), max(len(shingles) - 1, 0))
                cost = np.where(shingles[at] == values, tiers[at], 0) if len(shingles) else np.zeros(len(values), np.int64)
                shown.append(signatures(values, cost))
            marks = np.concatenate(shown)
            keys = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(s) for s in shown])
            bucket = ((marks >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            marks, keys, bucket = marks[order], keys[order], bucket[order]
            ends = np.flatnonzero(np.concatenate([bucket[1:] != bucket[:-1], [True]])) + 1
            begins = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[begins]), pa.array([marks[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                pa.array([keys[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())], names=["bucket", "marks", "keys"])

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.frombuffer(b"".join(rows["marks"]), dtype=np.uint64)
        keys = np.frombuffer(b"".join(rows["keys"]), dtype=np.int64)
        return holder_groups(marks, keys)

    packed = docs.select("text").mapInArrow(show, "bucket long, marks binary, keys binary")
    return packed.groupBy("bucket").applyInPandas(meet, "holders long, key long").distinct()


def _may_link(n_a: np.ndarray, n_b: np.ndarray, level: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether sets can be similar whose bitmaps after ``level`` halvings differ in ``bits``."""
    expected = most_differences(n_a, n_b) / 2.0 ** level
    deviation = np.sqrt(expected * (1 - 0.5 ** level))  # of the differences that fall into the part that is left
    limit = np.where(level > 0, expected + 8 * deviation + 20, expected)
    return (np.minimum(n_a, n_b) * WHOLE >= np.maximum(n_a, n_b) * PART) & (bits <= limit)


def _words(bitmaps: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bitmaps), dtype=np.uint64).reshape(len(bitmaps), -1)


def pairs_with_first(held: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of each holder with the one of smallest key, where a link is possible."""
    first = held.groupBy("holders").agg(F.min("key").alias("a"))
    pairs = held.join(shuffled(first), "holders").where("key <> a").select("a", F.col("key").alias("b")).distinct()
    side = lambda c: shuffled(classes.select(F.col("key").alias(c), F.col("n").alias(f"n_{c}"), F.col("bitmap").alias(f"bits_{c}")))

    def prune(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in parts:
            if len(p):
                n_a, n_b = p["n_a"].to_numpy(), p["n_b"].to_numpy()
                x, y = scales(n_a), scales(n_b)
                keep = np.zeros(len(p), dtype=bool)
                for own, other in {(i, j) for i, j in zip(x.tolist(), y.tolist()) if abs(i - j) < 2}:
                    at = np.flatnonzero((x == own) & (y == other))
                    a = comparable(_words(p["bits_a"].iloc[at]), own, other)
                    b = comparable(_words(p["bits_b"].iloc[at]), other, own)
                    bits = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
                    keep[at] = _may_link(n_a[at], n_b[at], halvings(max(own, other)), bits)
                yield p.loc[keep, ["a", "b"]]

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(prune, "a long, b long")


def shares_group(groups: np.ndarray, sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test which of some members are in a group with a given one.  ``groups`` lists the groups of all
    members, one member after another, ``sizes`` how many each has; every member has one at least."""
    names, groups = np.unique(groups, return_inverse=True)
    ends, own = np.cumsum(sizes), np.zeros(len(names), dtype=bool)
    begins = ends - sizes

    def test(member: int, others: np.ndarray) -> np.ndarray:
        own[:] = False
        own[groups[begins[member]: ends[member]]] = True
        n = sizes[others]
        first = np.cumsum(n) - n
        return np.logical_or.reduceat(own[groups[np.arange(n.sum()) + np.repeat(begins[others] - first, n)]], first)

    return test


def cells(placed: DataFrame, classes: DataFrame) -> DataFrame:
    """The groups of ``placed`` (``holders``, ``key``, ``component``) that several components meet in, by cell:
    those with the same smallest key.  Classes that are much alike meet in many groups; each is in a cell once,
    with its bitmap and its ``groups``."""
    several = placed.groupBy("holders").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("key").alias("cell")) \
        .where("low <> high").select("holders", "cell")
    return placed.join(shuffled(several), "holders").repartition("key").groupBy("key", "component", "cell") \
        .agg(F.collect_list("holders").alias("groups")).join(shuffled(classes.select("key", "n", "bitmap")), "key")


def pairs_apart(held: DataFrame, classes: DataFrame, links: DataFrame, buckets: int, nearest: bool) -> DataFrame:
    """Pairs ``(a, b)`` of holders that ``links`` leave in different components, where a link is possible.

    Only members outside the largest component of a cell are compared with all others; with ``nearest``,
    each of them gives only pairs with fewest differing bits, one for sets of about its size."""
    joined = shuffled(stored(components_of(links), "joined").withColumnRenamed("node", "key"))
    placed = stored(held.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key")), "placed")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("cell", kind="stable")
        cell, key, part = (rows[c].to_numpy() for c in ("cell", "key", "component"))
        n = rows["n"].to_numpy()
        scale, place, tables = scales(n), np.zeros(len(n), np.int64), {}
        for one in np.unique(scale).tolist():
            at = np.flatnonzero(scale == one)
            place[at], tables[one] = np.arange(len(at)), _words(rows["bitmap"].iloc[at])
        words = cache(lambda own, other: comparable(tables[own], own, other))
        ends = np.append(np.flatnonzero(cell[1:] != cell[:-1]) + 1, len(cell))
        found, begin = [np.zeros((2, 0), np.int64)], 0
        for end in ends.tolist():
            names, which, sizes = np.unique(part[begin:end], return_inverse=True, return_counts=True)
            apart = begin + np.flatnonzero(which != sizes.argmax())
            groups = rows["groups"].iloc[begin:end]
            meets = shares_group(np.concatenate(groups.to_list()), groups.map(len).to_numpy()) if len(apart) else None
            for x_scale in np.unique(scale[apart]).tolist():
                outside = apart[scale[apart] == x_scale]
                for y_scale in (x_scale - 1, x_scale, x_scale + 1):
                    others = begin + np.flatnonzero(scale[begin:end] == y_scale)
                    if not len(others):
                        continue
                    ys = words(y_scale, x_scale)[place[others]].T.copy()
                    for k in range(0, len(outside), BLOCK_ROWS):
                        own = outside[k: k + BLOCK_ROWS, None]
                        xs = words(x_scale, y_scale)[place[own[:, 0]]]
                        bits = np.zeros((len(own), len(others)), dtype=np.int16)
                        for w in range(len(ys)):
                            bits += np.bitwise_count(xs[:, w, None] ^ ys[w])
                        possible = _may_link(n[own], n[others], halvings(max(x_scale, y_scale)), bits) & (part[own] != part[others])
                        for x in np.flatnonzero(possible.any(axis=1)).tolist():
                            y = np.flatnonzero(possible[x])
                            y = y[meets(own[x, 0] - begin, others[y] - begin)]
                            if nearest:
                                y = y[np.argsort(bits[x, y], kind="stable")[:1]]
                            found.append(np.stack([np.full(len(y), key[own[x, 0]]), key[others[y]]]))
            begin = end
        a, b = np.concatenate(found, axis=1)
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        return pd.DataFrame({"a": pairs[0], "b": pairs[1]})

    return cells(placed, classes).groupBy(F.pmod("cell", F.lit(buckets)).alias("bucket")).applyInPandas(compare, "a long, b long").distinct()


def all_links(links: DataFrame, held: DataFrame, classes: DataFrame, buckets: int, verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``links`` and further ones, until no two classes that share a group and are similar are left apart."""
    for nearest in (True, False):
        links = links.union(verify(pairs_apart(held, classes, links, buckets, nearest)))
    return links


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose sets have a similarity of at least 3/4, by the sets themselves."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = stored(classes.join(shuffled(wanted), "key").select("key", F.col("first_doc").alias("doc_id")), "texts")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text"):
            rows = {_key(s): i for i, s in enumerate(shingle_sets(batch.column("text"), WORDS)) if len(s)}
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), batch.column("text").take(pa.array(list(rows.values()), pa.int64()))],
                                             names=["key", "text"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_batches([batch], "x"):
                sides = []
                for key, text in (("a", "x"), ("b", "y")):  # one document can stand in very many pairs
                    _, first, at = np.unique(part.column(key).to_numpy(), return_index=True, return_inverse=True)
                    sides.append((shingle_sets(part.column(text).take(pa.array(first)), WORDS), at))
                (xs, x_at), (ys, y_at) = sides
                keep = []
                for i, j in zip(x_at, y_at):
                    both = len(np.intersect1d(xs[i], ys[j], assume_unique=True))
                    keep.append(WHOLE * both >= PART * (len(xs[i]) + len(ys[j]) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Texts travel, not their sets: compressed they take less than half the room.
    found = docs.join(small(texts.select("doc_id")), "doc_id", "left_semi").select("text") \
        .mapInArrow(collect, "key long, text string").dropDuplicates(["key"])
    both = pairs.join(shuffled(found.select(F.col("key").alias("a"), F.col("text").alias("x"))), "a") \
        .join(shuffled(found.select(F.col("key").alias("b"), F.col("text").alias("y"))), "b")
    return stored(both.select("a", "b", "x", "y").mapInArrow(decide, "a long, b long"), "similar")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over pairs of documents with a
    similarity of at least 3/4.  A null or empty text, or one of white space only, has no shingles and
    is alone.  Repeated rows have equal sets and so share a component."""
    rows, named = _named_sets(docs)
    return rows.join(shuffled(named), "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _named_sets(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``row_key``, ``n`` and set ``key`` of every row; ``component`` and ``component_id`` of every set."""
    row_key = F.col("row_key") if "row_key" in docs.columns else F.lit(None).cast("binary").alias("row_key")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key, "text")
    described = stored(describe(docs), "described")
    rows = described.where("shingle is null").select("doc_id", "row_key", "n", "key", "bitmap")
    classes = stored(rows.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first_doc"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap")), "classes")
    total = classes.agg(F.sum("n")).first()[0] or 0
    buckets = total // (2 * SIGNATURES_PER_BUCKET) + 1
    held = stored(shared_signatures(docs, _common_shingles(described), max(buckets, 12)), "holders")

    links = all_links(verified(pairs_with_first(held, classes), classes, docs), held, classes, max(held.count() // HOLDERS_PER_BUCKET, 12),
                      lambda pairs: verified(pairs, classes, docs))
    groups = stored(components_of(links), "groups")
    home = classes.join(shuffled(groups.withColumnRenamed("node", "key")), "key", "left") \
        .select("key", "first_doc", F.coalesce("component", "key").alias("component"))
    smallest = stored(home.groupBy("component").agg(F.min("first_doc").alias("component_id")), "smallest")
    named = stored(home.join(shuffled(smallest), "component").select("key", "component", "component_id"), "named")
    return rows.drop("bitmap"), named


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that of the smallest ``doc_id``; all columns stay.

    Rows without shingles are near duplicates of nothing and all stay."""
    keyed = with_row_key(docs)
    rows, named = _named_sets(keyed)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    placed = rows.join(shuffled(named), "key").select("component", "doc_id", "row_key")
    first = placed.groupBy("component").agg(F.min(order).alias("first")).select("first.row_key")
    return without_rows(keyed, placed.join(shuffled(first), "row_key", "left_anti")).select(*[F.col(f"`{c}`") for c in docs.columns])
