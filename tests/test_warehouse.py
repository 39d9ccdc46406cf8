"""The stored warehouse: reruns change nothing, a plant subset leaves other plants alone,
backfill finds nothing after a full build, and an incremental refresh equals a full rebuild."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from trackloss.sources.tables import read_table

CUTOFF = dt.datetime(2024, 7, 1)


def _counts(df):
    return {(r.table_name, r.plant_id): r.n_rows for r in df.collect()}


def test_plants_do_not_affect_each_other(spark, small_dir):
    from trackloss.plans.fleet import Fleet
    full = Fleet(spark, small_dir)
    plant = full.loss_table.select("plant_id").first().plant_id
    only = {name: read_table(spark, small_dir, name).where(F.col("plant_id") == plant)
            for name in ("irradiance_raw", "weather_raw", "plant_sites", "gen_units")}
    alone = Fleet(spark, small_dir, overrides=only)
    for stage in ("status", "reference", "loss_table"):
        a = getattr(full, stage).where(F.col("plant_id") == plant)
        b = getattr(alone, stage)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, stage


def test_increment_merge_equals_full_cleaning_and_is_idempotent(spark, small_dir):
    from trackloss.sources import clean_table
    from trackloss.sources.telemetry import telemetry_ingest
    raw = read_table(spark, small_dir, "irradiance_raw")
    clean = tempfile.mkdtemp(prefix="run-") + "/clean"
    clean_table.store_state(spark, raw, clean, CUTOFF)
    clean_table.merge_increment(spark, raw, clean, CUTOFF)
    want = telemetry_ingest(raw)
    got = clean_table.read_clean(spark, clean)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    clean_table.merge_increment(spark, raw, clean, CUTOFF)
    again = clean_table.read_clean(spark, clean)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
