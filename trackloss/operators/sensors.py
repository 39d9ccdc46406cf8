"""Checks of the sensors themselves: pyranometers against their peers, and clocks against the sun."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloss.operators.classification import available_readings
from trackloss.operators.joins import shuffled
from trackloss.operators.timeseries import SLOT_MINUTES, SLOTS_PER_DAY


def _median_of_others(values: Column, at: Column) -> Column:
    """Median of the ascending ``values`` without the one at place ``at``."""
    def other(k: Column) -> Column:
        return F.get(values, k + (k >= at).cast("int"))["value"]

    n = F.size(values) - 1
    middle = F.floor(n / 2).cast("int")
    return F.when(n % 2 == 1, other(middle)).otherwise((other(middle - 1) + other(middle)) / 2.0)


def calibration(masked: DataFrame, intervals: DataFrame) -> DataFrame:
    """Gain of each tracker-plane sensor against the median of its peers, per month, and its drift in percent
    since the sensor's first month.

    A sensor takes part in a slot where it is available and has a reading.  Slots without a peer, or with
    peers at zero or below, say nothing and are skipped."""
    readings = available_readings(intervals, masked).where(F.col("value").isNotNull())
    slots = readings.groupBy("plant_id", "ts").agg(F.array_sort(F.collect_list(F.struct("value", "sensor"))).alias("all")).where(F.size("all") > 1)
    pairs = slots.select("plant_id", F.trunc("ts", "month").alias("month"), F.explode(F.transform("all", lambda x, i: F.struct(
        x["sensor"].alias("sensor"), x["value"].alias("value"), _median_of_others(F.col("all"), i).alias("peer")))).alias("pair"))
    gains = pairs.where("pair.peer > 0").groupBy("plant_id", "pair.sensor", "month").agg(
        F.count("*").alias("n_slots"), (F.sum("pair.value") / F.sum("pair.peer")).alias("gain"))
    first = F.first("gain").over(Window.partitionBy("plant_id", "sensor").orderBy("month"))
    return gains.withColumn("drift_pct", 100.0 * (F.col("gain") / F.when(first != 0, first) - 1.0)) \
        .select("plant_id", "sensor", "month", "n_slots", "gain", "drift_pct")


#: Offsets that are tried, in slots: half a day to both sides.
OFFSETS = np.arange(-SLOTS_PER_DAY // 2, SLOTS_PER_DAY // 2 + 1)
SUMS = ("n", "x", "y", "xx", "yy", "xy")


def _by_day(series: DataFrame, value: str) -> DataFrame:
    """A row per plant and day with its slots (0 to 143) and their values."""
    slot = ((F.hour("ts") * 60 + F.minute("ts")) / SLOT_MINUTES).cast("int")
    return series.where(F.col(value).isNotNull()).groupBy("plant_id", F.to_date("ts").alias("day")).agg(
        F.collect_list(F.struct(slot.alias("slot"), F.col(value).alias("value"))).alias(value))


def clock_offsets(telemetry: DataFrame, clearsky: DataFrame) -> DataFrame:
    """Per plant and month, by how many minutes the readings' clock runs ahead of the sun.

    Horizontal irradiance is correlated with the clear-sky curve at every offset of up to half a day; the
    best one is reported (of equal ones the smallest, then the negative one).  Days are compared as
    arrays, so the 145 offsets multiply sums, not rows."""
    readings = _by_day(telemetry.where(F.col("kind") == "ghi"), "value")
    shifts = F.explode(F.array(*[F.struct(F.date_add("day", -k).alias("day"), F.lit(k).alias("shift")) for k in (-1, 0, 1)]))
    place = lambda s: F.struct((s["slot"] + (F.col("at.shift") + 1) * SLOTS_PER_DAY).alias("slot"), s["value"].alias("value"))
    sky = (_by_day(clearsky, "clearsky_ghi").select("plant_id", shifts.alias("at"), "clearsky_ghi")
           .select("plant_id", F.col("at.day").alias("day"), F.transform("clearsky_ghi", place).alias("sky"))
           .groupBy("plant_id", "day").agg(F.flatten(F.collect_list("sky")).alias("sky")))
    # Flat arrays of numbers take a few bytes a slot in Python, structs hundreds.
    days = shuffled(readings).join(shuffled(sky), ["plant_id", "day"]).select(
        "plant_id", F.trunc("day", "month").alias("month"), F.col("value.slot").alias("at"), F.col("value.value").alias("x"),
        F.col("sky.slot").alias("sky_at"), F.col("sky.value").alias("sky"))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (plant, month), rows in batch.groupby(["plant_id", "month"]):
                total = np.zeros((len(SUMS), len(OFFSETS)))
                for at, x, sky_at, sky in zip(rows["at"], rows["x"], rows["sky_at"], rows["sky"]):
                    curve = np.full(3 * SLOTS_PER_DAY, np.nan)
                    curve[sky_at] = sky
                    y = curve[at + SLOTS_PER_DAY - OFFSETS[:, None]]
                    known = ~np.isnan(y)
                    x, y = np.where(known, x, 0.0), np.where(known, y, 0.0)
                    total += np.stack([known.sum(axis=1), *(v.sum(axis=1) for v in (x, y, x * x, y * y, x * y))])
                yield pd.DataFrame({"plant_id": plant, "month": month, "offset": OFFSETS * SLOT_MINUTES, **dict(zip(SUMS, total))})

    schema = "plant_id long, month date, offset int, " + ", ".join(f"{s} double" for s in SUMS)
    total = days.mapInPandas(sums, schema).groupBy("plant_id", "month", "offset").agg(*[F.sum(s).alias(s) for s in SUMS])
    n, x, y, xx, yy, xy = (F.col(s) for s in SUMS)
    spread_x, spread_y = n * xx - x * x, n * yy - y * y
    # Rounding leaves a constant series a tiny spread instead of none.
    defined = (spread_x > 1e-9 * n * xx) & (spread_y > 1e-9 * n * yy)
    r = F.when(defined, (n * xy - x * y) / F.sqrt(F.when(defined, spread_x * spread_y)))
    best = F.max(F.struct(r.alias("r"), (-F.abs("offset")).alias("near"), (-F.col("offset")).alias("minus")))
    return total.where(r.isNotNull()).groupBy("plant_id", "month").agg(best.alias("best")).select(
        "plant_id", "month", (-F.col("best.minus")).alias("offset_minutes"), F.col("best.r").alias("correlation"))
