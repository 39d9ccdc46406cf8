"""Data-quality and freshness reports on the raw telemetry, and change detection for
incremental refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.functions.numeric import is_number_text, on_ten_minute_grid, parse_reading
from trackloss.sources.telemetry import TELEMETRY_KEY, WEATHER_KEY

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def _day_end(day: F.Column) -> F.Column:
    return F.date_add(day, 1).cast("timestamp_ntz")


def reading_quality_report(irradiance_raw: DataFrame) -> DataFrame:
    """Rows, NULL and junk readings, off-grid rows, repeats, missing slots and late loads per
    source column and day.  Two partial aggregates: per timestamp, then per day."""
    r = irradiance_raw.withColumn("day", F.to_date("ts"))
    per_ts = (r.groupBy("plant_id", "kind", "col_pos", "day", "ts")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("reading").isNull()).alias("n_null"),
                   F.count_if(F.col("reading").isNotNull() & ~is_number_text(F.col("reading"))).alias("n_junk"),
                   F.count_if(F.col("loaded_at") > F.timestamp_add("HOUR", F.lit(24), _day_end(F.col("day"))))
                   .alias("n_late"))
              .withColumn("on_grid", on_ten_minute_grid(F.col("ts"))))
    return (per_ts.groupBy("plant_id", "kind", "col_pos", "day")
            .agg(F.sum("n").alias("n_rows"), F.sum("n_null").alias("n_null"), F.sum("n_junk").alias("n_junk"),
                 F.sum(F.when(~F.col("on_grid"), F.col("n")).otherwise(0)).alias("n_off_grid"),
                 (F.sum(F.when(F.col("on_grid"), F.col("n")).otherwise(0)) - F.count_if(F.col("on_grid")))
                 .alias("n_repeated"),
                 (F.lit(144) - F.count_if(F.col("on_grid"))).cast("bigint").alias("n_missing_slots"),
                 F.sum("n_late").alias("n_late")))


def late_arrival_report(irradiance_raw: DataFrame, weather_raw: DataFrame, close_hours: int = 48) -> DataFrame:
    cols = ["plant_id", "kind", "ts", "loaded_at"]
    rows = (irradiance_raw.select(F.lit("irradiance").alias("source"), *cols)
            .unionByName(weather_raw.select(F.lit("weather").alias("source"), *cols))
            .withColumn("day", F.to_date("ts")))
    close = F.timestamp_add("HOUR", F.lit(close_hours), _day_end(F.col("day")))
    delay_h = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("loaded_at")) / 3.6e9
    return (rows.groupBy("source", "plant_id", "kind", "day")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("loaded_at") > close).alias("n_after_close"),
                 F.max(delay_h).alias("max_delay_hours")))


def _state_and_increment(raw: DataFrame, key: list[str], cutoff) -> DataFrame:
    """Per key with on-grid rows loaded after the cut-off: the clean value before the
    cut-off (if any) and over all rows, in one grouped pass."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    v = parse_reading(F.col("reading"))
    before = F.col("loaded_at") <= c
    g = (raw.where(on_ten_minute_grid(F.col("ts")))
         .groupBy(*key)
         .agg(F.max(F.struct(F.col("loaded_at"), v.alias("value"))).alias("all_w"),
              F.max(F.when(before, F.struct(F.col("loaded_at"), v.alias("value")))).alias("old_w"),
              F.count_if(~before).alias("n_new")))
    return g.where(F.col("n_new") > 0)


def latest_reading_upsert(irradiance_raw: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Insert / update / unchanged action per telemetry key touched by rows loaded after the
    cut-off, with the stored value before and the clean value after."""
    g = _state_and_increment(irradiance_raw, TELEMETRY_KEY, cutoff)
    old, new = F.col("old_w.value"), F.col("all_w.value")
    action = (F.when(F.col("old_w").isNull(), F.lit("insert"))
              .when(~old.eqNullSafe(new), F.lit("update")).otherwise(F.lit("unchanged")))
    return g.select(*TELEMETRY_KEY, old.alias("old_value"), new.alias("new_value"), action.alias("action"))


def changed_weather_keys(weather_raw: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    g = _state_and_increment(weather_raw, WEATHER_KEY, cutoff)
    old, new = F.col("old_w.value"), F.col("all_w.value")
    changed = F.col("old_w").isNull() | ~old.eqNullSafe(new)
    return g.where(changed).select(*WEATHER_KEY)


def incremental_loss_refresh(irradiance_raw: DataFrame, weather_raw: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Plant-days whose stage tables must be recomputed after the increment: the day of every
    inserted or updated key and its neighbours (smoothing crosses midnight)."""
    tel = (latest_reading_upsert(irradiance_raw, cutoff).where(F.col("action") != "unchanged")
           .select("plant_id", "ts", F.lit(1).alias("t"), F.lit(0).alias("w")))
    wea = changed_weather_keys(weather_raw, cutoff).select("plant_id", "ts", F.lit(0).alias("t"), F.lit(1).alias("w"))
    days = (tel.unionByName(wea).select("plant_id", F.to_date("ts").alias("d"), "t", "w")
            .groupBy("plant_id", "d").agg(F.max("t").alias("t"), F.max("w").alias("w")))
    spread = days.select("plant_id", F.explode(F.array(F.date_add("d", -1), F.col("d"), F.date_add("d", 1))).alias("day"),
                         "t", "w")
    agg = spread.groupBy("plant_id", "day").agg(F.max("t").alias("t"), F.max("w").alias("w"))
    reason = (F.when((F.col("t") == 1) & (F.col("w") == 1), F.lit("both"))
              .when(F.col("t") == 1, F.lit("telemetry")).otherwise(F.lit("weather")))
    return agg.select("plant_id", "day", reason.alias("reason"))


# Equivalent SQL (DuckDB) for the quality reports; compared with the Spark jobs in the tests.
_NUMERIC = (r"(regexp_full_match(trim(reading), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
            r" AND coalesce(isfinite(TRY_CAST(trim(reading) AS DOUBLE)), false))")
_VALUE = f"CASE WHEN {_NUMERIC} THEN TRY_CAST(trim(reading) AS DOUBLE) END"
_ON_GRID = "(minute(ts) % 10 = 0 AND date_trunc('minute', ts) = ts)"

READING_QUALITY_REPORT_SQL = f"""
SELECT plant_id, kind, col_pos, CAST(ts AS DATE) AS day,
  count(*) AS n_rows,
  count(*) FILTER (WHERE reading IS NULL) AS n_null,
  count(*) FILTER (WHERE reading IS NOT NULL AND NOT {_NUMERIC}) AS n_junk,
  count(*) FILTER (WHERE NOT {_ON_GRID}) AS n_off_grid,
  count(*) FILTER (WHERE {_ON_GRID}) - count(DISTINCT ts) FILTER (WHERE {_ON_GRID}) AS n_repeated,
  144 - count(DISTINCT ts) FILTER (WHERE {_ON_GRID}) AS n_missing_slots,
  count(*) FILTER (WHERE loaded_at > CAST(ts AS DATE) + INTERVAL 48 HOUR) AS n_late
FROM irradiance_raw GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT source, plant_id, kind, day, count(*) AS n_rows,
  count(*) FILTER (WHERE loaded_at > day + INTERVAL 72 HOUR) AS n_after_close,
  max(epoch_us(loaded_at) - epoch_us(ts)) / 3.6e9 AS max_delay_hours
FROM (SELECT 'irradiance' AS source, plant_id, kind, ts, loaded_at, CAST(ts AS DATE) AS day FROM irradiance_raw
      UNION ALL
      SELECT 'weather', plant_id, kind, ts, loaded_at, CAST(ts AS DATE) FROM weather_raw)
GROUP BY ALL
"""

LATEST_READING_UPSERT_SQL = f"""
WITH v AS (SELECT plant_id, kind, col_pos, ts, loaded_at, {_VALUE} AS value FROM irradiance_raw WHERE {_ON_GRID}),
keys AS (SELECT DISTINCT plant_id, kind, col_pos, ts FROM v WHERE loaded_at > TIMESTAMP '2024-07-01 00:00:00'),
new AS (SELECT plant_id, kind, col_pos, ts, value FROM v
        QUALIFY row_number() OVER (PARTITION BY plant_id, kind, col_pos, ts ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
old AS (SELECT plant_id, kind, col_pos, ts, value FROM v WHERE loaded_at <= TIMESTAMP '2024-07-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY plant_id, kind, col_pos, ts ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1)
SELECT k.plant_id, k.kind, k.col_pos, k.ts, old.value AS old_value, new.value AS new_value,
  CASE WHEN old.ts IS NULL THEN 'insert' WHEN old.value IS DISTINCT FROM new.value THEN 'update' ELSE 'unchanged' END AS action
FROM keys k JOIN new USING (plant_id, kind, col_pos, ts) LEFT JOIN old USING (plant_id, kind, col_pos, ts)
"""

INCREMENTAL_LOSS_REFRESH_SQL = f"""
WITH tel AS (SELECT plant_id, ts FROM ({LATEST_READING_UPSERT_SQL}) WHERE action <> 'unchanged'),
wv AS (SELECT plant_id, kind, ts, loaded_at, {_VALUE} AS value FROM weather_raw WHERE {_ON_GRID}),
wkeys AS (SELECT DISTINCT plant_id, kind, ts FROM wv WHERE loaded_at > TIMESTAMP '2024-07-01 00:00:00'),
wnew AS (SELECT plant_id, kind, ts, value FROM wv
         QUALIFY row_number() OVER (PARTITION BY plant_id, kind, ts ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
wold AS (SELECT plant_id, kind, ts, value FROM wv WHERE loaded_at <= TIMESTAMP '2024-07-01 00:00:00'
         QUALIFY row_number() OVER (PARTITION BY plant_id, kind, ts ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
wea AS (SELECT k.plant_id, k.ts FROM wkeys k JOIN wnew USING (plant_id, kind, ts) LEFT JOIN wold USING (plant_id, kind, ts)
        WHERE wold.ts IS NULL OR wold.value IS DISTINCT FROM wnew.value),
d AS (SELECT plant_id, CAST(ts AS DATE) AS d, 1 AS t, 0 AS w FROM tel
      UNION ALL SELECT plant_id, CAST(ts AS DATE), 0, 1 FROM wea),
s AS (SELECT plant_id, CAST(d + o * INTERVAL 1 DAY AS DATE) AS day, t, w FROM d, (VALUES (-1), (0), (1)) AS x(o))
SELECT plant_id, day, CASE WHEN max(t) = 1 AND max(w) = 1 THEN 'both' WHEN max(t) = 1 THEN 'telemetry' ELSE 'weather' END AS reason
FROM s GROUP BY plant_id, day
"""
