"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.operators.joins import small
from trackloss.session import work_dir


def shared_path(spark: SparkSession, name: str) -> str:
    """A path of its own below the session's checkpoint folder; nothing is created there yet."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    The lineage is cut at a copy that outlives lost executors, later steps prune its columns,
    and a step that is used twice runs once."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, name: str = "row_key") -> DataFrame:
    """``docs`` with a column that tells all rows apart, also those that repeat each other.

    The key is a digest of the file and the place in it that a row is read from, so it is the same
    whenever the rows are read.  Rows that come from elsewhere are stored first."""
    place = F.unhex(F.md5(F.concat_ws(":", "_metadata.file_path", "_metadata.row_index"))).alias(name)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    try:
        return docs.select(*columns, place)
    except AnalysisException:
        return stored(docs, "rows").select(*columns, place)


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``row_key`` is not among those of ``dropped``."""
    return keyed.join(small(stored(dropped.select("row_key"), "dropped")), "row_key", "left_anti")
