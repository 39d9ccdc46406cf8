"""The operators applied to the tables of a corpus folder: functions of ``(spark, tables_dir)``.

Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.llm import (bpe, contamination, exact_dedup, fill_middle, html_text, merkle, mixing, near_duplicates, quality,
                           repeated_passages, token_counts, token_files, url_filter)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    return bpe.encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files; place, size and checksum as read back."""
    return token_files.store_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode())


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group with equal text."""
    return exact_dedup.find_copies(_table(spark, tables_dir, "documents"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules on its address and on its aliases."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sample of half of all tokens in which large sources and languages weigh less."""
    return mixing.sample(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality metrics and verdict of every document."""
    return quality.judge(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents repeat passages of other documents."""
    return repeated_passages.find_repeats(_table(spark, tables_dir, "documents"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests and proofs of every document, checked against a copy in which half of the texts lost their line breaks."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    docs = _table(spark, tables_dir, "documents")
    own = merkle.leaf_digest([F.col(c) for c in [*columns, "text"]])
    altered = merkle.leaf_digest([*[F.col(c) for c in columns], F.translate("text", "\n", "")])
    hit = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    leaves = docs.select("doc_id", "source", own.alias("leaf"), F.when(hit, altered).otherwise(own).alias("copy"))
    listed = merkle.manifest(leaves, "source", "doc_id", "leaf")
    return listed.select("doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("proof")).alias("proof_sha256"),
                         merkle.fold(F.col("copy"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and the text rebuilt from that, as digests."""
    made = fill_middle.restore(fill_middle.fill_in_middle(_table(spark, tables_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how much of them."""
    found = contamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
