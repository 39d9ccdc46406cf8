"""The clean telemetry table: one value per (plant, kind, column, timestamp) with its load time,
stored partitioned by day, and merged in place by upserts.

All plants share a day's partition: the number of files grows with the calendar, not with the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.functions.numeric import on_ten_minute_grid, parse_reading
from trackloss.sources.tables import path_exists
from trackloss.sources.telemetry import TELEMETRY_KEY

CLEAN_COLUMNS = TELEMETRY_KEY + ["loaded_at", "value"]


def winners(raw: DataFrame) -> DataFrame:
    """One row per on-grid key: latest load, then greatest number (NULL only if all NULL)."""
    w = (raw.where(on_ten_minute_grid(F.col("ts")))
         .groupBy(*TELEMETRY_KEY)
         .agg(F.max(F.struct(F.col("loaded_at"), parse_reading(F.col("reading")).alias("value"))).alias("w")))
    return w.select(*TELEMETRY_KEY, F.col("w.loaded_at").alias("loaded_at"), F.col("w.value").alias("value"))


def upsert_clean(spark: SparkSession, new_winners: DataFrame, clean_dir: str) -> None:
    """Merge per-key winners into the clean table, reading and replacing only the days they
    touch.  Idempotent: merging the same rows again changes nothing."""
    new_winners = new_winners.withColumn("day", F.to_date("ts"))
    if path_exists(spark, clean_dir):
        touched = new_winners.select("day").distinct()
        current = (spark.read.parquet(clean_dir)
                   .join(F.broadcast(touched), "day", "left_semi")
                   .select(*CLEAN_COLUMNS, "day"))
        merged_input = current.unionByName(new_winners.select(*CLEAN_COLUMNS, "day"))
    else:
        merged_input = new_winners.select(*CLEAN_COLUMNS, "day")
    merged = (merged_input.groupBy(*TELEMETRY_KEY, "day")
              .agg(F.max(F.struct("loaded_at", "value")).alias("w"))
              .select(*TELEMETRY_KEY, F.col("w.loaded_at").alias("loaded_at"), F.col("w.value").alias("value"), "day"))
    # Written to the checkpoint folder first, so the table's own files are not being read
    # while their partitions are replaced.
    merged = merged.checkpoint(eager=True)
    (merged.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(clean_dir))


def read_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    return spark.read.parquet(clean_dir).select(*TELEMETRY_KEY, "value")


def store_state(spark: SparkSession, raw: DataFrame, clean_dir: str, cutoff) -> None:
    """The clean table as of a cut-off: rows loaded up to then."""
    upsert_clean(spark, winners(raw.where(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz"))), clean_dir)


def merge_increment(spark: SparkSession, raw: DataFrame, clean_dir: str, cutoff) -> DataFrame:
    """Merge rows loaded after the cut-off into the stored clean table; returns the increment's
    winners.  Afterwards the table equals the cleaning of all rows."""
    inc = winners(raw.where(F.col("loaded_at") > F.lit(cutoff).cast("timestamp_ntz"))).checkpoint(eager=True)
    upsert_clean(spark, inc, clean_dir)
    return inc
