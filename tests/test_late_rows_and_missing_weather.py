"""Rows that come very late, and slots that lack one weather value."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from trackloss.functions.naming import letter_code
from trackloss.functions.solar import ac_power_kw
from trackloss.sources.tables import RAW_SCHEMAS
from trackloss.streaming import daily_totals


def test_a_very_late_row_only_counts_as_ignored(spark):
    day = dt.datetime(2024, 3, 1, 12)
    row = lambda minutes, value, loaded: (1, "ghi", day + dt.timedelta(minutes=minutes), 0, "g", value, day + loaded)
    # Made-up readings; the second file holds an on-time row that lands after a newer one, and one 60 days late.
    files = [[row(0, "600", dt.timedelta(hours=1)), row(10, "300", dt.timedelta(hours=30))],
             [row(20, "60", dt.timedelta(hours=2)), row(0, "9", dt.timedelta(days=60))]]
    run = tempfile.mkdtemp(prefix="run-")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, RAW_SCHEMAS["irradiance_raw"]).coalesce(1).write.parquet(f"{run}/landing/{i}")
        daily_totals.start_daily_totals(spark, f"{run}/landing/*", f"{run}/out", f"{run}/checkpoint").awaitTermination()
    got = [tuple(r)[4:] for r in daily_totals.current_totals(spark, f"{run}/out").collect()]
    assert got == [(160.0, 3, 1)]


def test_power_is_null_without_any_one_input(spark):
    cases = [(800.0, 20.0, 2.0), (None, 20.0, 2.0), (800.0, None, 2.0), (800.0, 20.0, None)]
    df = spark.createDataFrame(cases, "poa double, temp double, wind double")
    power = ac_power_kw(F.col("poa"), F.col("temp"), F.col("wind"), F.lit(10), F.lit(5.0), F.lit(1000.0))
    assert [r[0] is None for r in df.select(power).collect()] == [False, True, True, True]


def test_sensor_letters_go_on_behind_three(spark):
    ranks = {1: "A", 26: "Z", 27: "AA", 702: "ZZ", 703: "AAA", 18278: "ZZZ", 18279: "AAAA"}
    df = spark.createDataFrame([(k,) for k in ranks], "n int")
    assert {r.n: r.code for r in df.select("n", letter_code(F.col("n")).alias("code")).collect()} == ranks
