"""Physical checks of the clear-sky and power expressions, and plan checks of the chain."""

import datetime as dt

from pyspark.sql import functions as F

from trackloss.functions import solar
from trackloss.operators import timeseries
from trackloss.plans.fleet import Fleet


def _day_curve(spark, lat=-15.0, lon=-47.0, tz="America/Sao_Paulo", alt=500.0, day=dt.date(2024, 3, 20)):
    grid = spark.createDataFrame(
        [(1, day, dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=10 * k)) for k in range(144)],
        "plant_id long, day date, ts timestamp_ntz")
    sites = spark.createDataFrame([(1, lat, lon, alt, tz)], "plant_id long, latitude double, longitude double, altitude double, tz string")
    return timeseries.solar_position(timeseries.localize_time(grid, sites), sites).orderBy("ts").collect()


def test_clearsky_zero_at_night_single_peak_near_noon(spark):
    rows = _day_curve(spark)
    cs = [r.clearsky_ghi for r in rows]
    assert cs[0] == 0.0 and cs[-1] == 0.0 and min(cs) >= 0.0
    peak = max(range(144), key=lambda k: cs[k])
    assert 11 * 6 <= peak <= 13 * 6 + 3           # local solar noon near 12:00-12:30 at -47° in UTC-3
    up = [k for k in range(144) if cs[k] > 0]
    assert all(cs[k] <= cs[k + 1] for k in range(up[0], peak)) and all(cs[k] >= cs[k + 1] for k in range(peak, up[-1]))
    assert 900 < cs[peak] < 1150


def test_localize_time_and_unknown_zone(spark):
    grid = spark.createDataFrame([(1, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 12)), (2, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 12))],
                                 "plant_id long, day date, ts timestamp_ntz")
    sites = spark.createDataFrame([(1, "America/Bahia"), (2, "Mars/Olympus")], "plant_id long, tz string")
    got = {r.plant_id: r.ts_utc for r in timeseries.localize_time(grid, sites).collect()}
    assert got == {1: dt.datetime(2024, 1, 1, 15), 2: None}


def test_stuck_plane_at_zero_is_ghi_and_east_wins_in_morning(spark):
    df = spark.createDataFrame([(0.5, 60.0, -0.6, 1361.0, 400.0)], "cz double, z double, west double, i0 double, ghi double")
    args = [F.col("cz"), F.col("z"), F.col("west"), F.col("i0")]
    r = df.select(solar.stuck_plane_irradiance(F.col("ghi"), F.lit(0.0), *args).alias("flat"),
                  solar.stuck_plane_irradiance(F.col("ghi"), F.lit(-30.0), *args).alias("east"),
                  solar.stuck_plane_irradiance(F.col("ghi"), F.lit(30.0), *args).alias("west")).first()
    assert abs(r.flat - 400.0) < 1e-9
    assert r.east > r.flat > r.west


def test_chain_has_no_python_udf(spark, small_dir):
    f = Fleet(spark, small_dir, reuse=None)
    plan = f.loss_table._jdf.queryExecution().optimizedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_block_rollup_equals_plant_power(spark, small_dir):
    """Each block gets the share of the AC limit of its strings, so the per-block sum equals
    the plant computed as one block."""
    from trackloss.operators import power
    f = Fleet(spark, small_dir)
    cond = power.expected_conditions(f.reference, f.weather).where("variant = 'avg'")
    rolled = power.plant_power_rollup(power.unit_power(cond, f.blocks)).select("plant_id", "ts", F.col("pac").alias("r"))
    plant = f.expected.where("variant = 'avg'").select("plant_id", "ts", F.col("pac").alias("p"))
    j = rolled.join(plant, ["plant_id", "ts"])
    assert j.count() == plant.count() > 0
    worst = j.select(F.max(F.abs(F.col("r") - F.col("p")) / F.greatest(F.abs("p"), F.lit(1.0))).alias("w")).first().w
    assert worst < 1e-9


def test_sensor_fault_days_add_up(spark, small_dir):
    from trackloss.operators import screening
    f = Fleet(spark, small_dir)
    days = screening.sensor_fault_days(f.flags, f.deficit)
    total = days.agg(F.sum("n_half_days").alias("n")).first().n
    assert total == f.flags.count()
    bad = days.where((F.col("n_rejected") > F.col("n_half_days"))
                     | (F.col("n_rejected") < F.greatest("n_gap", "n_flat", "n_spread", "n_peer_deficit"))).count()
    assert bad == 0
