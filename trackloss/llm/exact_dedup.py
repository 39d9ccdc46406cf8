"""Exact deduplication of a corpus that grows by batches.

A snapshot is the set of distinct texts stored so far, in buckets by digest, with a static filter
for each bucket.  The distinct texts of an incoming batch are first held against the filters;
most new ones end there.  Those that pass are compared with the stored digests, byte by byte.
Copies within the batch are grouped apart.  Only digests and lengths are ever shuffled, never texts,
and copies are counted before the shuffle, so a text that fills a third of the corpus is one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloss.llm import fuse_filter
from trackloss.llm.storage import stored, with_row_key, without_rows
from trackloss.operators.joins import shuffled

WHITE = " \t\n\x0b\x0c\r"
KEYS_PER_FILTER = 4096


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` of the original text and SHA-256 ``digest`` of the text without white space; and
    ``row_key``, if ``docs`` has one."""
    text = F.coalesce("text", F.lit(""))
    key = F.col("row_key") if "row_key" in docs.columns else F.lit(None).cast("binary").alias("row_key")
    return docs.select("doc_id", key, F.length(text).alias("n_chars"),
                       F.unhex(F.sha2(F.translate(text, WHITE, ""), 256)).alias("digest"))


def _groups(prints: DataFrame) -> DataFrame:
    """One row per distinct text: its rows and the best of them (longest text, then smallest id)."""
    return prints.groupBy("digest").agg(F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), "row_key")).alias("best"),
                                        F.count("*").alias("n"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), dtype="<u8")


def build_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """The static filter of each bucket of stored digests: ``bucket``, ``filter``."""
    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": [key[0]], "filter": [fuse_filter.build(_keys(rows["digest"]))]})

    return groups.select(_bucket(buckets), "digest").groupBy("bucket").applyInPandas(build, "bucket long, filter binary")


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``groups`` that the filters do not rule out."""
    def check(own: pd.DataFrame, filter_rows: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(filter_rows):
            return own[["digest"]].iloc[:0]
        return own.loc[fuse_filter.may_contain(filter_rows["filter"].iloc[0], _keys(own["digest"])), ["digest"]]

    return groups.select(_bucket(buckets), "digest").groupBy("bucket") \
        .cogroup(filters.groupBy("bucket")).applyInPandas(check, "digest binary")


def merge_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The groups of a snapshot after a batch of groups has been added to it."""
    buckets = max(1, -(-snapshot.count() // KEYS_PER_FILTER))
    passed = screen(batch, stored(build_filters(snapshot, buckets), "filters"), buckets)
    known = snapshot.select("digest", F.col("best").alias("old"), F.col("n").alias("n_old"))
    both = stored(shuffled(passed).join(shuffled(known), "digest").join(shuffled(batch), "digest")
                  .select("digest", F.greatest("old", "best").alias("best"), (F.col("n") + F.col("n_old")).alias("n")), "both")
    hits = shuffled(both.select("digest"))
    return both.unionByName(snapshot.join(hits, "digest", "left_anti")).unionByName(batch.join(hits, "digest", "left_anti"))


def _batches(prints: DataFrame, count: int) -> Iterator[DataFrame]:
    for k in range(count):
        yield prints.where(F.pmod(F.xxhash64("doc_id", "digest"), F.lit(count)) == k)


def _all_groups(prints: DataFrame, batches: int) -> DataFrame:
    """One row per distinct text, with the rows taken in batch by batch."""
    groups = None
    for batch in _batches(prints, batches):
        own = stored(_groups(batch), "batch")
        groups = own if groups is None else stored(merge_batch(groups, own), "snapshot")
    return groups


def find_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the row of equal text that stays.

    Texts are equal if they agree once ASCII white space is deleted; null counts as empty.  The rows
    are taken in as ``batches`` batches, each merged into the snapshot of those before; together
    they are all rows.  Of equal texts the one with most characters stays, then the smallest
    ``doc_id``; a null id comes last.  Rows that repeat the id that stays are all marked as kept.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    prints = stored(fingerprints(docs), "fingerprints")
    groups = _all_groups(prints, batches)
    keep = (-F.col("best.minus_id")).alias("keep_id")
    return prints.join(shuffled(groups.select("digest", keep, F.col("n").alias("group_size"))), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """One row of ``docs`` for each distinct text, chosen as above; all columns stay.

    Of rows that repeat id and text, any one stays."""
    keyed = with_row_key(docs)
    prints = stored(fingerprints(keyed), "fingerprints")
    staying = _all_groups(prints, batches).select("best.row_key")
    return without_rows(keyed, prints.join(shuffled(staying), "row_key", "left_anti")).select(*[F.col(f"`{c}`") for c in docs.columns])
