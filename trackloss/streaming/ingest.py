"""Continuous ingest of irradiance telemetry into the clean table.

Raw files land in a folder; a file-source stream picks them up in micro-batches.  Each batch
(``foreachBatch``):

1. sets aside off-grid and non-numeric rows in the quarantine table (one folder per batch id,
   rewritten if the batch is replayed, so a restart never doubles rows);
2. reduces the batch to one winner per key with the same rule as the batch job (latest
   ``loaded_at``, then greatest number);
3. upserts the winners into the clean table, partitioned by day: only the partitions the
   batch touches are read, merged and replaced (dynamic partition overwrite).

Progress lives in the stream checkpoint; the merge is idempotent, so a batch replayed after a
failure leaves the same table.  After all files have been processed the clean table equals
the batch cleaning of the whole raw table, whatever the batch sizes and arrival delays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.functions.numeric import is_number_text, on_ten_minute_grid
from trackloss.sources.clean_table import read_clean, upsert_clean, winners
from trackloss.sources.tables import RAW_SCHEMAS

__all__ = ["raw_telemetry_stream", "process_batch", "start_clean_ingest", "read_clean"]


#: Bounds the size of a batch after a long stop; in normal running a batch takes all files that have landed.
FILES_PER_BATCH = 1000


def raw_telemetry_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(RAW_SCHEMAS["irradiance_raw"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def _quarantine(batch: DataFrame) -> DataFrame:
    reason = (F.when(~on_ten_minute_grid(F.col("ts")), F.lit("off_grid"))
              .when(F.col("reading").isNotNull() & ~is_number_text(F.col("reading")), F.lit("not_numeric")))
    return (batch.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit("irradiance").alias("source"), "plant_id", "kind",
                    F.col("col_pos").cast("string").alias("channel"), "ts", "reading", "loaded_at", "reason"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, clean_dir: str, quarantine_dir: str) -> None:
    batch = batch.checkpoint(eager=True)
    _quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/batch_id={batch_id}")
    upsert_clean(spark, winners(batch), clean_dir)


def start_clean_ingest(spark: SparkSession, landing_dir: str, clean_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True,
                       interval: str = "1 minute"):
    """Start the ingest stream; returns the ``StreamingQuery``."""
    stream = raw_telemetry_stream(spark, landing_dir, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(spark, df, bid, clean_dir, quarantine_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
