"""Reports that hold outages and sensors against the measurements, on made-up rows with known answers."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trackloss.functions import solar
from trackloss.operators import sensors

DAY = dt.date(2024, 6, 3)
at = lambda hour, minute=0, day=DAY: dt.datetime.combine(day, dt.time(hour, minute))


def test_calibration_against_the_median_of_peers(spark):
    later = dt.date(2024, 8, 1)
    rows = [(1, s, at(12), v) for s, v in zip("ABC", (990.0, 1000.0, 1020.0))] + [(1, "D", at(12), 5.0), (1, "E", at(12), None), (2, "A", at(12), 9.0)]
    rows += [(1, "A", at(12, 10), 0.0), (1, "B", at(12, 10), 0.0)]  # peers at zero say nothing
    rows += [(1, s, at(9, 0, later), v) for s, v in zip("ABDE", (900.0, 1000.0, 1100.0, 1300.0))]
    status = [(p, d, s, "stow" if (s, d) == ("D", DAY) else "available") for p, d in ((1, DAY), (1, later), (2, DAY)) for s in "ABCDE"]
    masked = spark.createDataFrame(rows, "plant_id long, sensor string, ts timestamp_ntz, value double").withColumn("kind", F.lit("gti"))
    intervals = spark.createDataFrame(status, "plant_id long, day date, sensor string, status string").select(
        "*", F.lit("gti").alias("kind"), F.col("day").cast("timestamp_ntz").alias("start_ts"),
        F.timestamp_add("SECOND", F.lit(86399), F.col("day").cast("timestamp_ntz")).alias("end_ts"))
    got = {(r.plant_id, r.sensor, r.month.month): tuple(r)[3:] for r in sensors.calibration(masked, intervals).collect()}
    june = {"A": 990 / 1010, "B": 1000 / 1005, "C": 1020 / 995}
    august = {"A": 900 / 1100, "B": 1000 / 1100, "D": 1100 / 1000, "E": 1300 / 1000}
    want = {(1, s, 6): (1, g, 0.0) for s, g in june.items()}
    want |= {(1, s, 8): (1, g, 100 * (g / june[s] - 1) if s in june else 0.0) for s, g in august.items()}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def _clear_days(n):
    """Six days of a made-up sun, and readings of it with clouds and gaps."""
    rng = np.random.default_rng(n)
    ts = pd.date_range("2024-05-29", periods=6 * 144, freq="10min")
    sky = np.maximum(0, 900 * np.cos((ts.hour + ts.minute / 60 - 12.3) / 24 * 2 * np.pi + 0.1))
    seen = np.where(rng.random(len(ts)) < 0.1, np.nan, sky * rng.uniform(0.6, 1.0, len(ts)))
    return ts, sky, seen


@pytest.mark.parametrize("shift", [0, 60, -720])
def test_clock_offset(spark, shift):
    ts, sky, seen = _clear_days(4)
    stamps = ts + pd.Timedelta(minutes=shift)
    table = lambda t, v, name: spark.createDataFrame([(1, x.to_pydatetime(), None if np.isnan(y) else float(y)) for x, y in zip(t, v)],
                                                     f"plant_id long, ts timestamp_ntz, {name} double")
    found = sensors.clock_offsets(table(stamps, seen, "value").withColumn("kind", F.lit("ghi")), table(ts, sky, "clearsky_ghi"))
    got = {r.month.month: (r.offset_minutes, r.correlation) for r in found.collect()}
    curve, want = pd.Series(sky, ts), {}
    for month in (5, 6):
        own = pd.Series(seen, stamps)[stamps.month == month]
        r = {k: own.corr(curve.reindex(own.index - pd.Timedelta(minutes=k)).set_axis(own.index)) for k in range(-720, 721, 10)}
        best = max((c, -abs(k), -k) for k, c in r.items() if not np.isnan(c))
        want[month] = (-best[2], best[0])
    assert got == {m: (k, pytest.approx(c, abs=1e-9)) for m, (k, c) in want.items()}
    assert shift == -720 or got[6][0] == shift


def test_constant_readings_have_no_clock(spark):
    ts, sky, _ = _clear_days(1)
    rows = spark.createDataFrame([(1, t.to_pydatetime(), float(s), 333.3) for t, s in zip(ts, sky)], "plant_id long, ts timestamp_ntz, clearsky_ghi double, value double")
    assert sensors.clock_offsets(rows.withColumn("kind", F.lit("ghi")), rows).count() == 0


def test_an_unknown_place_has_no_sun(spark):
    row = spark.createDataFrame([(at(3), None, 10.0)], "ts timestamp_ntz, latitude double, longitude double")
    sun = solar.solar_geometry(F.col("ts"), F.col("latitude"), F.col("longitude"))
    light = solar.clearsky_ghi(sun["cos_zenith"], sun["zenith_deg"], sun["extra_irradiance"], F.lit(0.0))
    assert tuple(row.select(sun["cos_zenith"], light).first()) == (None, 0.0)
