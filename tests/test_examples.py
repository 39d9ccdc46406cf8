"""Worked examples at each threshold, on small rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trackloss.functions.naming import letter_code
from trackloss.functions.numeric import parse_reading, round2
from trackloss.operators import classification, losses, modelling, reports, screening, timeseries

D = dt.date(2024, 3, 5)


def T(h, m=0, s=0, day=D):
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=h, minutes=m, seconds=s)


SPLIT_SCHEMA = "plant_id long, day date, half string, kind string, sensor string, ts timestamp_ntz, sun_up boolean, value double"


def split_rows(spark, rows):
    return spark.createDataFrame(rows, SPLIT_SCHEMA)


def test_parse_reading(spark):
    # Made-up exported readings for the test, junk included.
    texts = ["12.5", "Bad", "1,5", " 7 ", "1e999", "NaN", ".5", "12.", "0 W/m²", "-3e-1", None, "", "+4"]
    df = spark.createDataFrame([(t,) for t in texts], "r string")
    got = [r.v for r in df.select(parse_reading(F.col("r")).alias("v")).collect()]
    assert got == [12.5, None, None, 7.0, None, None, 0.5, 12.0, None, -0.3, None, None, 4.0]


def test_round2_half_even_and_no_negative_zero(spark):
    df = spark.createDataFrame([(0.575,), (-0.001,), (0.125,), (1.005,)], "x double")
    got = [r.y for r in df.select(round2(F.col("x")).alias("y")).collect()]
    assert got[0] == 0.57 and got[2] == 0.12
    assert got[1] == 0.0 and math.copysign(1.0, got[1]) == 1.0


def test_letter_codes(spark):
    df = spark.createDataFrame([(r,) for r in (1, 26, 27, 28, 52, 53, 702, 703, 728, 729)], "r int")
    got = [x.c for x in df.select(letter_code(F.col("r")).alias("c")).collect()]
    assert got == ["A", "Z", "AA", "AB", "AZ", "BA", "ZZ", "AAA", "AAZ", "ABA"]


def test_period_limits(spark):
    lm = spark.createDataFrame([(1, D, T(6), T(12), T(18))],
                               "plant_id long, day date, sunrise timestamp_ntz, peak timestamp_ntz, sunset timestamp_ntz")
    r = timeseries.period_limits(lm).first()
    assert (r.start_ts, r.end_ts) == (T(4, 30), T(18, 20))


def test_night_mask(spark):
    grid = spark.createDataFrame([(1, D, T(4, 20)), (1, D, T(4, 30)), (1, D, T(18, 30))],
                                 "plant_id long, day date, ts timestamp_ntz")
    limits = spark.createDataFrame([(1, D, T(4, 30), T(18, 20))],
                                   "plant_id long, day date, start_ts timestamp_ntz, end_ts timestamp_ntz")
    tel = spark.createDataFrame([(1, "gti", 0, T(4, 20), None), (1, "gti", 0, T(4, 30), 7.0), (1, "gti", 0, T(18, 30), 7.0)],
                                "plant_id long, kind string, col_pos int, ts timestamp_ntz, value double")
    ch = spark.createDataFrame([(1, "gti", 0, "A")], "plant_id long, kind string, col_pos int, sensor string")
    got = {r.ts: r.value for r in timeseries.night_mask(grid, limits, tel, ch).collect()}
    assert got == {T(4, 20): 0.0, T(4, 30): 7.0, T(18, 30): 0.0}


def test_centered_mean(spark):
    rows = [(1, "gti", "A", T(0, 10 * k), float(k + 1)) for k in range(12)]
    df = spark.createDataFrame(rows, "plant_id long, kind string, sensor string, ts timestamp_ntz, value double")
    got = [r.value for r in timeseries.centered_mean(df).orderBy("ts").collect()]
    assert got == [None] * 5 + [6.0, 7.0] + [None] * 5


def test_half_day_split(spark):
    sm = spark.createDataFrame([(1, "gti", "A", T(12), 1.0), (1, "gti", "A", T(12, 10), 2.0), (1, "gti", "A", T(3), 0.0)],
                               "plant_id long, kind string, sensor string, ts timestamp_ntz, value double")
    limits = spark.createDataFrame([(1, D, T(4, 30), T(18, 20))],
                                   "plant_id long, day date, start_ts timestamp_ntz, end_ts timestamp_ntz")
    lm = spark.createDataFrame([(1, D, T(6), T(12), T(18))],
                               "plant_id long, day date, sunrise timestamp_ntz, peak timestamp_ntz, sunset timestamp_ntz")
    got = {r.ts: r.half for r in timeseries.half_day_split(sm, limits, lm).collect()}
    assert got == {T(12): "morning", T(12, 10): "afternoon"}


def _flat_case(spark, n_equal):
    rows = [(1, D, "morning", "gti", "A", T(8, 10 * k), True, 500.0 if k < n_equal else 500.0 + 10 * k)
            for k in range(n_equal + 3)]
    return screening.screen_flags(split_rows(spark, rows)).first().flat


def test_flatline_six_kept_seven_rejected(spark):
    assert _flat_case(spark, 6) is False
    assert _flat_case(spark, 7) is True


def test_spread_threshold(spark):
    def spread(h2, m2):
        rows = [(1, D, "morning", "gti", "A", T(7), True, 100.0), (1, D, "morning", "gti", "A", T(h2, m2), True, 100.0)]
        return screening.screen_flags(split_rows(spark, rows)).first().spread
    assert spread(11, 20) is False
    assert spread(11, 30) is True


def _deficit(spark, third_total):
    rows = []
    for sensor, total in (("A", 20000.0), ("B", 20000.0), ("C", third_total)):
        for k in range(4):
            rows.append((1, D, "morning", "gti", sensor, T(9, 10 * k), True, total / 4))
    split = split_rows(spark, rows)
    flags = screening.screen_flags(split)
    d = screening.peer_deficit(split, flags)
    return {r.sensor: r.rejected for r in d.collect()}["C"]


def test_peer_deficit_limit(spark):
    assert _deficit(spark, 12500.0) is False
    assert _deficit(spark, 12497.0) is True


def test_classify_by_ratio(spark):
    rows = [(1, D, "morning", "gti", s, T(9, 10 * k), True, v) for s, v in (("A", 100.0), ("B", 81.0), ("C", 80.0))
            for k in range(2)]
    got = {r.sensor: r.status for r in classification.classify_by_ratio(split_rows(spark, rows)).collect()}
    assert got == {"A": "available", "B": "available", "C": "stow"}


def _shape(spark, sensors):
    rows = [(1, D, "morning", "ghi", "GHI", T(9, 10 * k), True, 100.0) for k in range(2)]
    rows += [(1, D, "morning", "gti", s, T(9, 10 * k), True, v) for s, v in sensors.items() for k in range(2)]
    return {r.sensor: r.status for r in classification.classify_by_shape(split_rows(spark, rows)).collect()}


def test_classify_by_shape_examples(spark):
    assert _shape(spark, {"A": 150.0, "B": 140.0, "C": 101.0}) == {"A": "available", "B": "available", "C": "stow"}
    assert _shape(spark, {"A": 200.0, "B": 130.0, "C": 130.0}) == {"A": "available", "B": "available", "C": "available"}
    assert _shape(spark, {"A": 101.0}) == {"A": "stow"}
    assert _shape(spark, {"A": 103.0}) == {"A": "available"}


def test_reference_median_of_available(spark):
    iv = spark.createDataFrame(
        [(1, D, "morning", "gti", s, st, T(0), T(23, 59, 59)) for s, st in (("A", "available"), ("B", "available"), ("C", "stow"))],
        "plant_id long, day date, half string, kind string, sensor string, status string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    series = spark.createDataFrame([(1, "gti", s, T(10), v) for s, v in (("A", 100.0), ("B", 110.0), ("C", 40.0))],
                                   "plant_id long, kind string, sensor string, ts timestamp_ntz, value double")
    got = classification.reference_gti(iv, series, series.limit(0)).collect()
    assert [(r.variant, r.reference_gti) for r in got] == [("original", 105.0)]
    approx = classification.reference_gti(iv, series, series.limit(0), approximate_above=50).collect()
    assert [r.reference_gti for r in approx] == [105.0]


def test_clear_sky_index(spark):
    grid = spark.createDataFrame([(1, D, T(12)), (1, D, T(12, 10))], "plant_id long, day date, ts timestamp_ntz")
    cs = spark.createDataFrame([(1, T(12), 500.0), (1, T(12, 10), 500.0)], "plant_id long, ts timestamp_ntz, clearsky_ghi double")
    status = spark.createDataFrame([(1, D, h, T(12), "ghi", "GHI", "available") for h in ("morning", "afternoon")],
                                   "plant_id long, day date, half string, period_ts timestamp_ntz, kind string, sensor string, status string")

    def csi(a, b):
        sm = spark.createDataFrame([(1, "ghi", "GHI", T(12), a), (1, "ghi", "GHI", T(12, 10), b)],
                                   "plant_id long, kind string, sensor string, ts timestamp_ntz, value double")
        return losses.clear_sky_index(sm, cs, status).first().csi
    assert csi(400.0, 334.0) == 0.73
    assert csi(540.0, 540.0) == 1.0


def test_loss_table_percent(spark):
    el = spark.createDataFrame([(1, D, 0.8)], "plant_id long, day date, csi double")
    exp = spark.createDataFrame([(1, "avg", None, T(12), 1000.0)], "plant_id long, variant string, angle int, ts timestamp_ntz, pac double")
    stuck = spark.createDataFrame([(1, "avg", -60, T(12), 850.0), (1, "avg", 0, T(12), 1020.0)],
                                  "plant_id long, variant string, angle int, ts timestamp_ntz, pac double")
    got = {r.angle: r.loss_pct for r in losses.loss_table(el, exp, stuck).collect()}
    assert got == {-60: 15.0, 0: -2.0}


def test_outage_loss_uses_signed_angle(spark):
    prof = spark.createDataFrame([(7, 1, D, -60.0, 10.0)], "profile_id long, plant_id long, day date, mean_angle double, unavailable_pct double")
    lt = spark.createDataFrame([(1, D, 0.5, a, 1.0) for a in (-60, 0)], "plant_id long, day date, csi double, angle int, loss_pct double")
    terms = spark.createDataFrame([(1, 0, 0, 2.0), (1, 1, 2, 0.01)], "plant_id long, csi_power int, angle_power int, coef double")
    r = losses.outage_loss(prof, lt, terms).collect()
    assert len(r) == 1 and abs(r[0].outage_loss_pct - 2.0) < 1e-12


def test_iqr_fences(spark):
    rows = [(1, D, 0.5, 0, float(v)) for v in (1, 2, 3, 4, 100)]
    df = spark.createDataFrame(rows, "plant_id long, day date, csi double, angle int, loss_pct double")
    kept = sorted(r.loss_pct for r in modelling.iqr_filter(df).collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]


def test_equation_accuracy(spark):
    df = spark.createDataFrame([(1, 10.0, 11.0), (1, 20.0, 17.0)], "plant_id long, loss_pct double, predicted double")
    assert modelling.equation_accuracy(df).first().accuracy == 98.0


def test_loss_by_csi_bin_keeps_empty_bins(spark):
    df = spark.createDataFrame([(1, D, c, 0, 5.0) for c in (0.30, 0.90, 1.00)],
                               "plant_id long, day date, csi double, angle int, loss_pct double")
    got = {r.bin: r.n_rows for r in reports.loss_by_csi_bin(df).where("angle = 0").collect()}
    assert got["[0.30, 0.40)"] == 1 and got["[0.90, 1.00]"] == 2
    assert sum(1 for v in got.values() if v == 0) == 8


def test_loss_by_csi_quantile_chunks(spark):
    df = spark.createDataFrame([(1, D + dt.timedelta(days=i), i / 100, 0, 1.0) for i in range(23)],
                               "plant_id long, day date, csi double, angle int, loss_pct double")
    sizes = [r.n_rows for r in reports.loss_by_csi_quantile(df).orderBy("chunk").collect()]
    assert sizes == [3] * 7 + [2]


def test_loss_at_csi_levels(spark):
    df = spark.createDataFrame([(1, D, c, 0, 1.0) for c in (0.25, 0.34, 0.35, 0.95)],
                               "plant_id long, day date, csi double, angle int, loss_pct double")
    got = sorted((r.level, r.date_label) for r in reports.loss_at_csi_levels(df).collect())
    assert got == [(0.3, "05/03/2024"), (1.0, "05/03/2024")]


@pytest.mark.parametrize("n_rows", [1, 7])
def test_sample_days_are_seeded_and_whole(spark, n_rows):
    rows = [(1, D + dt.timedelta(days=d), 0.95 if d % 2 else 0.2, a, float(a)) for d in range(n_rows) for a in (-60, 0, 60)]
    df = spark.createDataFrame(rows, "plant_id long, day date, csi double, angle int, loss_pct double")
    a = reports.sample_day_profiles(df, seed=3).collect()
    b = reports.sample_day_profiles(df, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per_sample = {}
    for r in a:
        per_sample.setdefault(r.sample, set()).add(r.day)
    assert all(len(days) == 1 for days in per_sample.values())
    assert all(sum(1 for r in a if r.sample == s) == 3 for s in per_sample)
