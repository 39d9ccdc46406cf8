"""Skipping days without readings changes no status, reference, clear-sky index or loss."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from trackloss.plans.fleet import Fleet
from trackloss.sources.tables import RAW_SCHEMAS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_results_on_busy_days_only(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    full, busy = Fleet(spark, tables), Fleet(spark, tables, busy_only=True)
    for stage in ("status", "intervals", "csi", "eligible", "loss_table"):
        a, b = getattr(full, stage), getattr(busy, stage)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), stage
    assert full.reference.exceptAll(busy.reference).isEmpty() and full.reference.count() == busy.reference.count()
    assert busy.variants.count() < full.variants.count()
    assert full.status.where(F.col("status") != "unavailable").count() > 0


def test_stuck_power_cleans_and_smooths_horizontal_irradiance_only(spark, tmp_path):
    """Made-up readings of one plant: every sensor on two days, and tracker-plane sensors only on one between them."""
    slots = [(day, hour, minute) for day in (1, 5, 9) for hour in range(24) for minute in range(0, 60, 10)]
    columns = [("ghi", 0), ("gti", 0), ("gti", 1), ("ca_power", 0)]
    at = lambda day, hour, minute: datetime(2024, 6, day, hour, minute)
    tables = {
        "plant_sites": [(1, "P1", "Plant", 40.0, -3.0, 600.0, "Europe/Madrid", 100, 10.0, 900.0, "m", None)],
        "gen_units": [],
        "irradiance_raw": [(1, kind, at(*slot), pos, f"{kind}{pos}", str(500 + slot[1] + slot[2]), at(10, 0, 0))
                           for slot in slots for kind, pos in columns if slot[0] != 5 or kind == "gti"],
        "weather_raw": [(1, kind, at(*slot), kind, "20", at(10, 0, 0)) for slot in slots for kind in ("wind_speed", "amb_temp")],
        "loss_terms": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    light, full = Fleet.for_stuck_power(spark, str(tmp_path)), Fleet(spark, str(tmp_path))
    assert light.stuck.exceptAll(full.stuck).isEmpty() and light.stuck.count() == full.stuck.count() > 0
    assert {r.kind for r in light.variants.select("kind").distinct().collect()} == {"ghi"}
    assert light.telemetry.count() == 2 * 144 and light.position.count() == 4 * 144 < full.position.count()
