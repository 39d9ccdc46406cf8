"""Stream jobs against the batch cleaning and a brute-force daily total, on made-up rows
that arrive in several files with a stop and restart in between."""

import datetime as dt
import os
import tempfile

import pandas as pd

from trackloss.sources.tables import RAW_SCHEMAS
from trackloss.sources.telemetry import telemetry_ingest
from trackloss.streaming import daily_totals, ingest

D = dt.datetime(2024, 5, 1)


def made_up_raw():
    """Made-up telemetry for the test: repeats, corrections, junk, an off-grid row and late days."""
    rows = []
    for day in range(3):
        for k in range(0, 144, 6):
            ts = D + dt.timedelta(days=day, minutes=10 * k)
            load = ts + dt.timedelta(minutes=20)
            rows.append((1, "gti", ts, 0, "POA 1", f"{100 + k}", load))
            rows.append((1, "ghi", ts, 0, "GHI", f"{50 + k}.5", load))
        rows.append((1, "gti", D + dt.timedelta(days=day, hours=9), 0, "POA 1", "Bad", D + dt.timedelta(days=day, hours=9, minutes=5)))
    ts = D + dt.timedelta(hours=10)
    rows.append((1, "gti", ts, 0, "POA 1", "999", ts + dt.timedelta(hours=30)))       # correction, counted
    rows.append((1, "gti", ts, 0, "POA 1", "555", ts + dt.timedelta(days=5)))         # correction after close
    rows.append((1, "gti", ts, 0, "POA 1", "555", ts + dt.timedelta(days=5)))         # exact repeat
    rows.append((1, "gti", D + dt.timedelta(hours=11, seconds=7), 0, "POA 1", "1", D + dt.timedelta(hours=12)))
    rows.append((1, "ghi", D + dt.timedelta(days=1, hours=8), 0, "GHI", " 12,5", D + dt.timedelta(days=1, hours=9)))
    rows.append((1, "gti", D + dt.timedelta(hours=13, seconds=7), 0, "POA 1", "1", D + dt.timedelta(days=9)))   # late and off the grid
    rows.append((1, "gti", D + dt.timedelta(days=40, seconds=7), 0, "POA 1", "1", D + dt.timedelta(days=60)))  # all that its day has
    rows.append((1, "ghi", D + dt.timedelta(days=70), 0, "GHI", "5", D + dt.timedelta(days=70, hours=1)))  # its day is still open
    return rows


def land(spark, rows, landing, n_files, start=0):
    rows = sorted(rows, key=lambda r: r[6])
    step = max(1, len(rows) // n_files)
    os.makedirs(landing, exist_ok=True)
    i = start
    for lo in range(0, len(rows), step):
        part = spark.createDataFrame(rows[lo:lo + step], RAW_SCHEMAS["irradiance_raw"])
        part.coalesce(1).write.parquet(f"{landing}/arrival-{i:04d}")
        i += 1
    return i


def test_stream_ingest_equals_batch_cleaning_across_restart(spark):
    run = tempfile.mkdtemp(prefix="run-")
    rows = made_up_raw()
    half = len(rows) // 2
    ordered = sorted(rows, key=lambda r: r[6])
    paths = dict(landing=f"{run}/landing", clean=f"{run}/clean", quarantine=f"{run}/q", ckpt=f"{run}/ckpt")
    n = land(spark, ordered[:half], paths["landing"], 3)
    q = ingest.start_clean_ingest(spark, paths["landing"] + "/*", paths["clean"], paths["quarantine"], paths["ckpt"])
    q.awaitTermination()
    land(spark, ordered[half:], paths["landing"], 3, start=n)
    q = ingest.start_clean_ingest(spark, paths["landing"] + "/*", paths["clean"], paths["quarantine"], paths["ckpt"])
    q.awaitTermination()
    q = ingest.start_clean_ingest(spark, paths["landing"] + "/*", paths["clean"], paths["quarantine"], paths["ckpt"])
    q.awaitTermination()
    got = ingest.read_clean(spark, paths["clean"])
    want = telemetry_ingest(spark.createDataFrame(rows, RAW_SCHEMAS["irradiance_raw"]))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    quarantined = spark.read.parquet(paths["quarantine"])
    assert quarantined.count() == 7
    assert set(r.reason for r in quarantined.collect()) == {"off_grid", "not_numeric"}


def brute_force_totals(rows):
    df = pd.DataFrame(rows, columns=["plant_id", "kind", "ts", "col_pos", "source_col", "reading", "loaded_at"])
    df["on_grid"] = (df.ts.dt.minute % 10 == 0) & (df.ts.dt.second == 0)
    df["value"] = pd.to_numeric(df.reading.str.strip(), errors="coerce")
    df.loc[~df.reading.str.strip().str.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?").fillna(False), "value"] = None
    df["day"] = df.ts.dt.normalize()
    close = df.day + pd.Timedelta(days=1) + pd.Timedelta(hours=48)
    df["counted"] = df.loaded_at <= close
    out = {}
    for key, g in df.groupby(["plant_id", "kind", "col_pos", "day"]):
        c = g[g.counted & g.on_grid].sort_values(["loaded_at", "value"], na_position="first")
        winners = c.groupby("ts").tail(1)
        vals = winners.value.dropna()
        out[(key[0], key[1], key[2], key[3].date())] = (
            float(vals.sum() / 6) if len(vals) else None, len(vals), int((~g.counted).sum()))
    return out


def test_daily_totals_stream_matches_brute_force(spark):
    run = tempfile.mkdtemp(prefix="run-")
    rows = made_up_raw()
    landing = f"{run}/landing"
    half = len(rows) // 2
    n = land(spark, rows[:half], landing, 4)
    daily_totals.start_daily_totals(spark, landing + "/*", f"{run}/out", f"{run}/ckpt").awaitTermination()
    land(spark, rows[half:], landing, 2, start=n)
    daily_totals.start_daily_totals(spark, landing + "/*", f"{run}/out", f"{run}/ckpt").awaitTermination()
    got = {(r.plant_id, r.kind, r.col_pos, r.day): (r.total, r.n_values, r.n_ignored)
           for r in daily_totals.current_totals(spark, f"{run}/out", closed_only=False).collect()}
    still_open = dt.date(2024, 7, 10)
    closed = {r.day for r in daily_totals.current_totals(spark, f"{run}/out").collect()}
    assert closed == {day for *_, day in got} - {still_open}
    want = brute_force_totals(rows)
    assert set(got) == set(want)
    for k, (t, nv, ni) in want.items():
        gt, gnv, gni = got[k]
        assert (gnv, gni) == (nv, ni), k
        assert (gt is None and t is None) or abs(gt - t) < 1e-9, k


def test_clean_table_has_a_partition_per_day_however_many_plants(spark):
    from trackloss.sources import clean_table
    run = tempfile.mkdtemp(prefix="run-")
    rows = [(plant, *r[1:]) for plant in (1, 2, 3) for r in made_up_raw()]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["irradiance_raw"])
    late = D + dt.timedelta(days=2)
    clean_table.store_state(spark, raw, f"{run}/clean", late)
    clean_table.merge_increment(spark, raw.where("plant_id < 3"), f"{run}/clean", late)
    clean_table.merge_increment(spark, raw.where("plant_id = 3"), f"{run}/clean", late)
    got, want = clean_table.read_clean(spark, f"{run}/clean"), telemetry_ingest(raw)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    folders = [f for f in os.listdir(f"{run}/clean") if "=" in f]
    assert len(folders) == want.selectExpr("date(ts)").distinct().count()
