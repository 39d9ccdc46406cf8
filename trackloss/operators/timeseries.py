"""Time grid, clear-sky curve, analysis windows, night mask and smoothing.

Every grouping, window and join includes ``plant_id``: the whole fleet runs in one plan.
"""

from __future__ import annotations

import zoneinfo

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloss.functions import solar
from trackloss.operators.joins import small

SLOTS_PER_DAY = 144
SLOT_MINUTES = 10
KNOWN_ZONES = sorted(zoneinfo.available_timezones())


def _slot_ts(day: F.Column, slot: F.Column) -> F.Column:
    return F.timestamp_add("MINUTE", slot * SLOT_MINUTES, day.cast("timestamp_ntz"))


def time_grid(telemetry: DataFrame) -> DataFrame:
    """Every 10-minute slot of every calendar day from each plant's first to last GHI day."""
    span = (telemetry.where(F.col("kind") == "ghi")
            .groupBy("plant_id")
            .agg(F.min("ts").alias("t0"), F.max("ts").alias("t1")))
    days = span.select("plant_id", F.explode(F.sequence(F.to_date("t0"), F.to_date("t1"),
                                                        F.expr("INTERVAL 1 DAY"))).alias("day"))
    # The span aggregate is tiny and adaptive execution would leave it in one partition, so
    # the whole grid would be generated by one task: spread the plant-days first.
    n = int(telemetry.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    days = days.repartition(n, "plant_id", "day")
    slots = days.select("plant_id", "day",
                        F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))).alias("slot"))
    return slots.select("plant_id", "day", _slot_ts(F.col("day"), F.col("slot")).alias("ts"))


def known_zones(spark) -> list[str]:
    """IANA zone names known both to Python's tz database and to the JVM's, so that a zone
    the JVM cannot resolve is treated as unknown instead of failing the job."""
    try:
        jvm_zones = set(spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    except Exception:
        return KNOWN_ZONES
    return [z for z in KNOWN_ZONES if z in jvm_zones]


def localize_time(grid: DataFrame, plant_sites: DataFrame) -> DataFrame:
    """UTC wall-clock instant of each naive plant-local slot; NULL for a NULL or unknown zone."""
    zones = plant_sites.select("plant_id", "tz")
    known = F.col("tz").isin(known_zones(grid.sparkSession))
    ts_utc = F.when(known, F.convert_timezone(F.col("tz"), F.lit("UTC"), F.col("ts")))
    return grid.join(small(zones), "plant_id", "left").select("plant_id", "ts", ts_utc.alias("ts_utc"))


def solar_position(localized: DataFrame, plant_sites: DataFrame) -> DataFrame:
    """Sun geometry and clear-sky GHI per plant and slot (the columns later stages need)."""
    sites = plant_sites.select("plant_id", "latitude", "longitude", "altitude")
    g = localized.join(small(sites), "plant_id", "left")
    geo = solar.solar_geometry(F.col("ts_utc"), F.col("latitude"), F.col("longitude"))
    g = g.select("plant_id", "ts", *[c.alias(n) for n, c in geo.items()], "altitude")
    cs = solar.clearsky_ghi(F.col("cos_zenith"), F.col("zenith_deg"), F.col("extra_irradiance"),
                            F.col("altitude"))
    return g.select("plant_id", "ts", "cos_zenith", "zenith_deg", "sun_west", "extra_irradiance",
                    F.coalesce(cs, F.lit(0.0)).alias("clearsky_ghi"))


def clearsky(position: DataFrame) -> DataFrame:
    return position.select("plant_id", "ts", "clearsky_ghi")


def solar_landmarks(clearsky_df: DataFrame) -> DataFrame:
    """Per plant-day with sun: first and last sunny slot and the first slot of the maximum."""
    sunny = clearsky_df.where(F.col("clearsky_ghi") > 0).withColumn("day", F.to_date("ts"))
    return (sunny.groupBy("plant_id", "day")
            .agg(F.min("ts").alias("sunrise"),
                 F.min(F.struct(-F.col("clearsky_ghi"), F.col("ts"))).alias("pk"),
                 F.max("ts").alias("sunset"))
            .select("plant_id", "day", "sunrise", F.col("pk.ts").alias("peak"), "sunset"))


def period_limits(landmarks: DataFrame) -> DataFrame:
    """Analysis window of each day.

    ``start = floor(0.75·(peak − sunrise)/600)·600`` and
    ``end = floor(1.15·(sunset − peak + 36000)/600)·600`` seconds after midnight: durations used
    as clock times, computed in doubles, multiplying before dividing.
    """
    a = F.timestamp_diff("SECOND", F.col("sunrise"), F.col("peak")).cast("double")
    b = F.timestamp_diff("SECOND", F.col("peak"), F.col("sunset")).cast("double") + 36000.0
    start_s = F.floor(F.lit(0.75) * a / 600.0) * 600
    end_s = F.floor(F.lit(1.15) * b / 600.0) * 600
    midnight = F.col("day").cast("timestamp_ntz")
    return landmarks.select("plant_id", "day",
                            F.timestamp_add("SECOND", start_s, midnight).alias("start_ts"),
                            F.timestamp_add("SECOND", end_s, midnight).alias("end_ts"))


def night_mask(grid: DataFrame, limits: DataFrame, telemetry: DataFrame, channels: DataFrame) -> DataFrame:
    """Every channel on the full grid; 0.0 outside the day's window, the reading inside.

    Slots and readings are brought together by channel in one shuffle, which the smoothing can use again."""
    chans = small(channels.select("plant_id", "kind", "col_pos", "sensor"))
    columns = ["plant_id", "kind", "sensor", "col_pos", "ts"]
    slots = grid.join(chans, "plant_id").select(*columns, F.lit(None).cast("double").alias("value"), F.lit(True).alias("on_grid"))
    readings = telemetry.join(chans, ["plant_id", "kind", "col_pos"]).select(*columns, "value", F.lit(False).alias("on_grid"))
    with_values = (slots.unionByName(readings).repartition("plant_id", "kind", "sensor").groupBy(*columns)
                   .agg(F.max("value").alias("value"), F.max("on_grid").alias("on_grid")).where("on_grid"))
    with_limits = with_values.withColumn("day", F.to_date("ts")).join(small(limits), ["plant_id", "day"], "left")
    inside = F.col("ts").between(F.col("start_ts"), F.col("end_ts"))
    value = F.when(inside, F.col("value")).otherwise(F.lit(0.0))
    return with_limits.select("plant_id", "kind", "sensor", "ts", value.alias("value"))


def centered_mean(masked: DataFrame, half_width: int = 5) -> DataFrame:
    """Centred (2·half_width + 1)-row mean per channel across days; NULL unless all rows exist."""
    return with_centered_mean(masked, half_width).select(
        "plant_id", "kind", "sensor", "ts", F.col("avg").alias("value"))


def _month_halo(masked: DataFrame, half_width: int) -> DataFrame:
    """Rows tagged with the calendar month whose window they serve: their own month, plus the
    neighbouring month for the first and last ``half_width`` slots of a month.  The grid is
    contiguous, so those slots are exactly the neighbours a window needs across the month
    boundary; every window partition is then one channel-month (at most 31·144 + 2·half_width
    rows), however large a plant or a channel's history grows."""
    month = F.trunc("ts", "month")
    slot = (F.hour("ts") * 60 + F.minute("ts")) / SLOT_MINUTES
    first = (F.dayofmonth("ts") == 1) & (slot < half_width)
    last = (F.to_date("ts") == F.last_day("ts")) & (slot >= SLOTS_PER_DAY - half_width)
    serves = F.array_compact(F.array(month, F.when(first, F.add_months(month, -1)),
                                     F.when(last, F.add_months(month, 1))))
    return masked.select("*", month.alias("home"), F.explode(serves).alias("wmonth"))


def with_centered_mean(masked: DataFrame, half_width: int = 5) -> DataFrame:
    """The masked series as ``original`` with its centred mean as ``avg`` in the same rows.

    The mean spans 2·half_width + 1 rows of the channel in time order, across day and month
    boundaries, and is NULL unless all of them exist and are not NULL (see :func:`_month_halo`
    for how the window is bounded)."""
    rows = _month_halo(masked, half_width)
    w = (Window.partitionBy("plant_id", "kind", "sensor", "wmonth").orderBy("ts")
         .rowsBetween(-half_width, half_width))
    full = F.count("value").over(w) == 2 * half_width + 1
    return (rows.select("plant_id", "kind", "sensor", "ts", F.col("value").alias("original"),
                        F.when(full, F.avg("value").over(w)).alias("avg"), "home", "wmonth")
            .where(F.col("home") == F.col("wmonth"))
            .drop("home", "wmonth"))


def half_day_split(smoothed: DataFrame, limits: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Morning ``[start, 12:00:00]`` and afternoon ``[12:00:01, end]`` rows of gti and ghi."""
    s = smoothed.where(F.col("kind").isin("gti", "ghi")).withColumn("day", F.to_date("ts"))
    lim = limits.join(landmarks, ["plant_id", "day"])
    j = s.join(small(lim), ["plant_id", "day"])
    noon = F.timestamp_add("HOUR", F.lit(12), F.col("day").cast("timestamp_ntz"))
    half = (F.when((F.col("ts") >= F.col("start_ts")) & (F.col("ts") <= noon), F.lit("morning"))
            .when((F.col("ts") > noon) & (F.col("ts") <= F.col("end_ts")), F.lit("afternoon")))
    sun_up = (F.col("ts") >= F.col("sunrise")) & (F.col("ts") <= F.col("sunset"))
    return (j.select("plant_id", "day", half.alias("half"), "kind", "sensor", "ts",
                     sun_up.alias("sun_up"), "value")
            .where(F.col("half").isNotNull()))


def data_extent(telemetry: DataFrame) -> DataFrame:
    """First and last tracker-plane timestamp per plant and a default range of the last week."""
    e = telemetry.where(F.col("kind") == "gti").groupBy("plant_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return e.select("plant_id", "first_ts", "last_ts",
                    F.timestamp_add("DAY", F.lit(-7), F.col("last_ts")).alias("default_from"),
                    F.col("last_ts").alias("default_to"))


# Equivalent SQL (DuckDB) on the cleaned telemetry (the telemetry ingest SQL as a view named
# ``telemetry``); compared with the Spark jobs in the tests.
TIME_GRID_SQL_TEMPLATE = """
WITH span AS (SELECT plant_id, CAST(min(ts) AS DATE) AS d0, CAST(max(ts) AS DATE) AS d1
              FROM ({telemetry}) WHERE kind = 'ghi' GROUP BY plant_id),
days AS (SELECT plant_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT plant_id, day, CAST(day AS TIMESTAMP) + k * INTERVAL 10 MINUTE AS ts FROM days, range(144) r(k)
"""

DATA_EXTENT_SQL_TEMPLATE = """
SELECT plant_id, min(ts) AS first_ts, max(ts) AS last_ts, max(ts) - INTERVAL 7 DAY AS default_from,
       max(ts) AS default_to
FROM ({telemetry}) WHERE kind = 'gti' GROUP BY plant_id
"""
