"""From raw documents to training tokens: filter, remove copies, balance the sources, encode.

Every stage takes ``(spark, docs, tables_dir)`` and returns a table that is written and read again as
the next one's ``docs``; all but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackloss.llm import bpe, exact_dedup, mixing, near_duplicates, quality
from trackloss.llm.queries import tokenizer_file
from trackloss.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group with equal text."""
    return exact_dedup.drop_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def balanced_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which large sources and languages weigh less."""
    return mixing.draw(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded documents."""
    return bpe.encode_and_decode(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", balanced_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` in ``tables_dir`` on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
