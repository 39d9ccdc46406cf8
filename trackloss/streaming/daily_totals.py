"""Running daily totals per telemetry channel, closed two days after each day ends.

Each micro-batch is reduced to one row per 10-minute slot: its winning reading and how many rows were
ignored.  These rows are written under the batch's id, so a repeated batch replaces itself, and the
totals are aggregates over all of them.  A row counts only if it was loaded no later than the end of
its day plus 48 hours and lies on the 10-minute grid; its slot keeps the latest load (then the greatest
number), exactly as the batch cleaning.  Late rows are counted as ignored, on the grid or not.  Nothing depends on the order in which files land, and a row that comes late by any time
only adds to the day's count of ignored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.functions.numeric import on_ten_minute_grid, parse_reading

EPOCH = dt.datetime(1970, 1, 1)
CLOSE_HOURS = 48
KEY = ["plant_id", "kind", "col_pos", "day"]


def _micros(col: F.Column) -> F.Column:
    """Naive timestamp as microseconds since 1970-01-01 (read as UTC wall clock), computed
    from its calendar fields so the session time zone plays no part."""
    days = F.datediff(F.to_date(col), F.lit(EPOCH.date())).cast("bigint")
    seconds = (F.hour(col) * 3600 + F.minute(col) * 60).cast("bigint")
    micros = (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + seconds * 1_000_000 + micros


def prepare(raw: DataFrame) -> DataFrame:
    """Rows with parsed values, whether they are on the grid, and the day's close time."""
    day = F.to_date("ts")
    close_us = _micros(F.date_add(day, 1).cast("timestamp_ntz")) + CLOSE_HOURS * 3_600_000_000
    return raw.select("plant_id", "kind", "col_pos", day.alias("day"), on_ten_minute_grid(F.col("ts")).alias("on_grid"),
                    _micros(F.col("ts")).alias("ts_us"), _micros(F.col("loaded_at")).alias("loaded_us"),
                    parse_reading(F.col("reading")).alias("value"), close_us.alias("close_us"))


def slot_winners(prepared: DataFrame) -> DataFrame:
    """Per slot the winning ``reading``, the number of ignored rows and the newest load time."""
    on_time = F.col("loaded_us") <= F.col("close_us")
    return prepared.groupBy(*KEY, "close_us", "ts_us").agg(
        F.max(F.when(on_time & F.col("on_grid"), F.struct("loaded_us", "value"))).alias("reading"),
        F.count_if(~on_time).alias("n_ignored"), F.max("loaded_us").alias("newest_us"))


def totals(slots: DataFrame) -> DataFrame:
    """Daily totals over the slot rows of any number of batches."""
    merged = slots.groupBy(*KEY, "close_us", "ts_us").agg(F.max("reading").alias("reading"), F.sum("n_ignored").alias("n_ignored"))
    return merged.groupBy(*KEY, "close_us").agg(
        (F.sum("reading.value") / 6.0).alias("total"), F.count("reading.value").alias("n_values"), F.sum("n_ignored").alias("n_ignored"))


def start_daily_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1000, available_now: bool = True):
    """Start the daily totals stream; returns the ``StreamingQuery``."""
    from trackloss.streaming.ingest import raw_telemetry_stream

    def write(batch: DataFrame, batch_id: int) -> None:
        slot_winners(batch).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (prepare(raw_telemetry_stream(spark, landing_dir, max_files_per_trigger)).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_totals(spark: SparkSession, out_dir: str, closed_only: bool = True) -> DataFrame:
    """Totals of everything that has arrived.

    A day is closed once a row loaded after its close has come.  When the input has ended no more rows
    can come, and all days are final: read them with ``closed_only=False``."""
    slots = spark.read.parquet(out_dir)
    found = totals(slots)
    if closed_only:
        found = found.where(F.col("close_us") <= F.lit(slots.agg(F.max("newest_us")).first()[0]))
    return found.select(*KEY, "total", "n_values", "n_ignored")


def batch_daily_totals(raw: DataFrame) -> DataFrame:
    """The same daily totals computed in one batch over a whole table."""
    return totals(slot_winners(prepare(raw))).select(*KEY, "total", "n_values", "n_ignored")
