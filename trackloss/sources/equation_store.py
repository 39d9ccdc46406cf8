"""Published loss equations: a term table with a version for every time it was published.

Earlier versions stay, so an estimate can be repeated with the equations of its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.sources.tables import path_exists


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the last version; 0 before the first."""
    if not path_exists(spark, root):
        return 0
    return spark.read.parquet(root).agg(F.max("version")).first()[0] or 0


def publish(terms: DataFrame, root: str) -> int:
    """Store ``terms`` as the next version and return its number.  There may be one publisher at a time."""
    version = latest_version(terms.sparkSession, root) + 1
    terms.write.parquet(f"{root.rstrip('/')}/version={version}")
    return version


def read_terms(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The terms of a version, by default the latest; they can stand in for the configured ones."""
    version = version or latest_version(spark, root)
    if not version:
        raise FileNotFoundError(f"no loss equations are published in {root}")
    return spark.read.parquet(root).where(F.col("version") == version).drop("version")
