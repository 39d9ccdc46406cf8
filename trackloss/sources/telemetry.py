"""Cleaning of raw telemetry and weather readings.

Raw rows carry text readings, repeated rows, re-sent corrections with a later ``loaded_at`` and
timestamps off the 10-minute grid.  For every key the row loaded last wins; among rows loaded
at the same instant the greatest number wins, NULL only if all are NULL.  The winner is taken
with one ``max(struct(loaded_at, value))`` aggregate, which Spark computes partially before the
shuffle, so repeats and corrections collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from trackloss.functions.naming import sensor_name
from trackloss.functions.numeric import is_number_text, on_ten_minute_grid, parse_reading

TELEMETRY_KEY = ["plant_id", "kind", "col_pos", "ts"]
WEATHER_KEY = ["plant_id", "kind", "ts"]


def latest_readings(raw: DataFrame, key: list[str], extra: list[str] | None = None) -> DataFrame:
    """On-grid rows reduced to one per key: value of the last loaded row (see module doc)."""
    extra = extra or []
    fields = [F.col("loaded_at"), parse_reading(F.col("reading")).alias("value")] + [F.col(c) for c in extra]
    winners = (raw.where(on_ten_minute_grid(F.col("ts")))
               .groupBy(*key)
               .agg(F.max(F.struct(*fields)).alias("w")))
    return winners.select(*key, *[F.col("w")[c].alias(c) for c in ["loaded_at", "value"] + extra])


def on_grid_rows(raw: DataFrame) -> DataFrame:
    return raw.where(on_ten_minute_grid(F.col("ts")))


def telemetry_ingest(irradiance_raw: DataFrame) -> DataFrame:
    """One numeric value per (plant_id, kind, col_pos, ts) on the grid."""
    return latest_readings(irradiance_raw, TELEMETRY_KEY).select(*TELEMETRY_KEY, "value")


def weather_ingest(weather_raw: DataFrame) -> DataFrame:
    """One numeric value per (plant_id, kind, ts) with the channel name after the last backslash."""
    latest = latest_readings(weather_raw, WEATHER_KEY, extra=["tag"])
    return latest.select(*WEATHER_KEY, F.substring_index(F.col("tag"), "\\", -1).alias("channel"), "value")


def channel_names(irradiance_raw: DataFrame) -> DataFrame:
    """Sensor name of every telemetry column by position; header from the latest load."""
    # The smallest age is the latest load; a row without a load time or a header comes last.
    age = F.expr("timestamp_ntz'2200-01-01' - coalesce(loaded_at, timestamp_ntz'1900-01-01')")
    header = F.struct(age.alias("age"), F.col("source_col").isNull().alias("unnamed"), "source_col")
    channels = (irradiance_raw.groupBy("plant_id", "kind", "col_pos").agg(F.min(header).alias("w"))
                .select("plant_id", "kind", "col_pos", F.col("w.source_col").alias("source_col")))
    gti_rank = F.dense_rank().over(Window.partitionBy("plant_id", "kind").orderBy("col_pos"))
    return channels.select("plant_id", "kind", "col_pos",
                           sensor_name(F.col("kind"), gti_rank).alias("sensor"), "source_col")


def quarantine_rows(irradiance_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be used: off the grid, or a non-NULL reading that is not a number."""
    def reason(df: DataFrame) -> DataFrame:
        r = (F.when(~on_ten_minute_grid(F.col("ts")), F.lit("off_grid"))
             .when(F.col("reading").isNotNull() & ~is_number_text(F.col("reading")), F.lit("not_numeric")))
        return df.withColumn("reason", r).where(F.col("reason").isNotNull())

    irr = reason(irradiance_raw).select(
        F.lit("irradiance").alias("source"), "plant_id", "kind",
        F.col("col_pos").cast("string").alias("channel"), "ts", "reading", "loaded_at", "reason")
    wea = reason(weather_raw).select(
        F.lit("weather").alias("source"), "plant_id", "kind",
        F.col("tag").alias("channel"), "ts", "reading", "loaded_at", "reason")
    return irr.unionByName(wea)


# Equivalent SQL (DuckDB, raw tables registered as views under their names) stating the same
# results; the test suite compares the Spark jobs with it.
_NUMERIC_SQL = (r"CASE WHEN regexp_full_match(trim(reading), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
                r" AND isfinite(TRY_CAST(trim(reading) AS DOUBLE)) THEN TRY_CAST(trim(reading) AS DOUBLE) END")
_ON_GRID_SQL = "(minute(ts) % 10 = 0 AND date_trunc('minute', ts) = ts)"

TELEMETRY_INGEST_SQL = f"""
SELECT plant_id, kind, col_pos, ts, value FROM (
  SELECT plant_id, kind, col_pos, ts, loaded_at, {_NUMERIC_SQL} AS value
  FROM irradiance_raw WHERE {_ON_GRID_SQL})
QUALIFY row_number() OVER (PARTITION BY plant_id, kind, col_pos, ts
                           ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1
"""

WEATHER_INGEST_SQL = f"""
SELECT plant_id, kind, ts, regexp_extract(tag, '([^\\\\]*)$', 1) AS channel, value FROM (
  SELECT plant_id, kind, ts, tag, loaded_at, {_NUMERIC_SQL} AS value
  FROM weather_raw WHERE {_ON_GRID_SQL})
QUALIFY row_number() OVER (PARTITION BY plant_id, kind, ts
                           ORDER BY loaded_at DESC, value DESC NULLS LAST, tag DESC) = 1
"""

CHANNEL_NAMES_SQL = """
WITH c AS (
  SELECT plant_id, kind, col_pos, source_col FROM irradiance_raw
  QUALIFY row_number() OVER (PARTITION BY plant_id, kind, col_pos ORDER BY loaded_at DESC, source_col ASC) = 1),
r AS (SELECT *, dense_rank() OVER (PARTITION BY plant_id, kind ORDER BY col_pos) AS rk FROM c)
SELECT plant_id, kind, col_pos,
  CASE WHEN kind = 'gti' THEN
         CASE WHEN rk <= 26 THEN chr(64 + rk::INT)
              WHEN rk <= 702 THEN chr(64 + ((rk - 1) // 26)::INT) || chr(65 + ((rk - 1) % 26)::INT)
              ELSE chr(64 + ((rk - 703) // 676 + 1)::INT) || chr(65 + (((rk - 703) // 26) % 26)::INT)
                   || chr(65 + ((rk - 1) % 26)::INT) END
       WHEN kind = 'ghi' THEN 'GHI' WHEN kind = 'ca_power' THEN 'AC' ELSE upper(kind) END AS sensor,
  source_col
FROM r
"""

QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT 'irradiance' AS source, plant_id, kind, CAST(col_pos AS VARCHAR) AS channel, ts, reading, loaded_at,
         CASE WHEN NOT {_ON_GRID_SQL} THEN 'off_grid'
              WHEN reading IS NOT NULL AND ({_NUMERIC_SQL}) IS NULL THEN 'not_numeric' END AS reason
  FROM irradiance_raw
  UNION ALL
  SELECT 'weather', plant_id, kind, tag, ts, reading, loaded_at,
         CASE WHEN NOT {_ON_GRID_SQL} THEN 'off_grid'
              WHEN reading IS NOT NULL AND ({_NUMERIC_SQL}) IS NULL THEN 'not_numeric' END
  FROM weather_raw)
WHERE reason IS NOT NULL
"""
