"""Published loss equations, tables that the user supplies, and exports with a column per sensor."""

import datetime as dt
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trackloss.operators import equations, modelling
from trackloss.plans.fleet import Fleet
from trackloss.plans import jobs
from trackloss.sources import equation_store
from trackloss.sources.wide_exports import wide_telemetry

TERMS = "plant_id long, csi_power int, angle_power int, coef double"


@pytest.fixture(scope="module")
def history(spark):
    """Made-up losses of plants 1 to 3 with noise; plant 4 has training months only."""
    rng, rows = np.random.default_rng(6), []
    for plant, month, day, angle in itertools.product((1, 2, 3, 4), (1, 2, 3, 4, 5, 7, 9), (3, 12, 21), range(-60, 61, 20)):
        if plant < 4 or month in (1, 3, 5):
            csi = round(float(rng.uniform(0.2, 1)), 2)
            loss = plant * csi + 0.002 * angle ** 2 * csi + 0.01 * plant * angle + rng.normal(0, 0.3)
            rows.append((plant, dt.date(2024, month, day), csi, angle, float(loss)))
    rows += rows[:40]  # repeated rows count each time
    table = spark.createDataFrame(rows, "plant_id long, day date, csi double, angle int, loss_pct double")
    return rows, modelling.seasonal_split(table).cache()


def _predict(terms, csi, angle):
    return sum(c * csi ** p * angle ** q for p, q, c in terms)


def _rmse(rows, terms):
    errors = [(loss - _predict(terms, csi, angle)) ** 2 for _, day, csi, angle, loss in rows if day.month in (2, 4, 7, 10)]
    return float(np.sqrt(np.mean(errors))) if errors else None


def test_the_better_equation_is_published(spark, history):
    rows, split = history
    good, bad = [(1, 0, 0.5), (1, 0, 0.5), (1, 2, 0.002), (0, 1, 0.01)], [(0, 0, 50.0)]
    configured = [(1, *t) for t in good] + [(2, *t) for t in bad] + [(4, *t) for t in bad] + [(9, *t) for t in good[2:]]
    fitted = [(p, 1, 2, 0.002) for p in (2, 3, 4)] + [(2, 1, 0, 2.0), (1, 0, 0, 9.0)]
    best = equations.better_equations(split, spark.createDataFrame(configured, TERMS), spark.createDataFrame(fitted, TERMS))
    found = {}
    for r in best.collect():
        found.setdefault((r.plant_id, r.source, r.rmse), set()).add((r.csi_power, r.angle_power, round(r.coef, 9)))
    own = lambda plant: [r for r in rows if r[0] == plant]
    want = {(1, "configured"): (good[:1] * 2 + good[2:], {(1, 0, 1.0), (1, 2, 0.002), (0, 1, 0.01)}),
            (2, "fitted"): ([(1, 2, 0.002), (1, 0, 2.0)], {(1, 2, 0.002), (1, 0, 2.0)}), (3, "fitted"): ([(1, 2, 0.002)], {(1, 2, 0.002)}),
            (4, "configured"): (bad, set(bad)), (9, "configured"): (good[2:], set(good[2:]))}
    assert {k[:2]: v for k, v in found.items()} == {k: terms for k, (_, terms) in want.items()}
    for plant, source, rmse in found:
        expected = _rmse(own(plant), want[plant, source][0])
        assert rmse is None if expected is None else rmse == pytest.approx(expected)


def test_equal_equations_leave_the_configured_one(spark, history):
    same = spark.createDataFrame([(1, 0, 0, 2.0)], TERMS)
    assert [r.source for r in equations.better_equations(history[1], same, same).collect()] == ["configured"]


def test_shared_equation_is_the_fit_over_all_other_plants(spark, history):
    rows, split = history
    plants = spark.createDataFrame([(p,) for p in (1, 2, 3, 4, 77)], "plant_id long")
    found = {}
    for r in equations.shared_equations(split, plants).collect():
        found.setdefault((r.plant_id, r.rmse), []).append((r.csi_power, r.angle_power, r.coef))
    powers = [(i, j) for i in range(4) for j in range(4 - i)]
    assert len(found) == 5
    for (plant, rmse), terms in found.items():
        train = [r for r in rows if r[0] != plant and r[1].month not in (2, 4, 7, 10)]
        x = np.array([[csi ** i * (angle / 60) ** j for i, j in powers] for _, _, csi, angle, _ in train])
        beta = np.linalg.lstsq(x, np.array([r[4] for r in train]), rcond=None)[0]
        for _, _, csi, angle, _ in rows[:50]:
            want = sum(b * csi ** i * (angle / 60) ** j for b, (i, j) in zip(beta, powers))
            assert _predict(terms, csi, angle) == pytest.approx(want, rel=1e-6, abs=1e-8)
        expected = _rmse([r for r in rows if r[0] == plant], terms)
        assert rmse is None if expected is None else rmse == pytest.approx(expected)
    with pytest.raises(ValueError):
        equations.shared_equations(split, plants, 5)


def test_gaps_are_filled_with_shared_equations(spark):
    own, shared = spark.createDataFrame([(1, 0, 0, 1.0)], TERMS), spark.createDataFrame([(1, 0, 0, 5.0), (2, 1, 0, 6.0)], TERMS)
    assert sorted(map(tuple, equations.fill_gaps(own, shared).collect())) == [(1, 0, 0, 1.0), (2, 1, 0, 6.0)]


def test_outage_estimates_read_the_published_version(spark, small_dir, tmp_path):
    root = str(tmp_path / "equations")
    with pytest.raises(FileNotFoundError):
        equation_store.read_terms(spark, root)
    plants = spark.read.parquet(f"{small_dir}/loss_archive.parquet").select("plant_id").distinct()
    for coef in (3.0, 8.0):
        equation_store.publish(plants.select("plant_id", F.lit(0).alias("csi_power"), F.lit(0).alias("angle_power"), F.lit(coef).alias("coef")), root)
    for version, coef in ((None, 8.0), (1, 3.0)):
        fleet = Fleet(spark, small_dir, "archive", overrides={"loss_terms": equation_store.read_terms(spark, root, version)})
        found = fleet.outage_loss.where("mean_angle is not null and unavailable_pct > 0").collect()
        assert found and all(r.outage_loss_pct == pytest.approx(coef * r.unavailable_pct / 100) for r in found)


def test_losses_from_supplied_tables(spark, small_dir):
    """A sun from 6 to 18 o'clock and a stuck tracker that loses half a percent per degree."""
    grid = jobs.time_grid(spark, small_dir).cache()
    hour = F.hour("ts") + F.minute("ts") / 60.0
    clearsky = grid.select("plant_id", "ts", (1000.0 * F.greatest(F.lit(0.0), 1.0 - ((hour - 12.0) / 6.0) ** 2)).alias("clearsky_ghi"))
    expected = clearsky.select("plant_id", "ts", F.col("clearsky_ghi").alias("pac"))
    stuck = expected.crossJoin(spark.range(-12, 13).select((F.col("id") * 5).cast("int").alias("angle"))).withColumn("pac", F.expr("pac * (1 - angle / 200.0)"))
    only_readings = {n: spark.createDataFrame([], jobs.Inputs(spark, small_dir).__getattr__(n).schema) for n in ("plant_sites", "gen_units", "weather_raw")}
    fleet = Fleet(spark, small_dir, overrides=only_readings, supplied={"clearsky": clearsky, "expected": expected, "stuck": stuck})
    times = {tuple(t.strftime("%H:%M") for t in r) for r in fleet.landmarks.join(fleet.limits, ["plant_id", "day"]).select(
        "sunrise", "peak", "sunset", "start_ts", "end_ts").distinct().collect()}
    assert times == {("06:10", "12:00", "17:50", "04:20", "18:10")}
    found = fleet.loss_table.collect()
    assert found and all(r.loss_pct == r.angle / 2 for r in found) and {r.angle for r in found} == set(range(-60, 61, 5))


@pytest.mark.parametrize("whole_bytes", [1 << 20, 0])
def test_exports_are_read_by_position(spark, tmp_path, whole_bytes):
    """Made-up exports whose headers say nothing; one file has no sensor at all."""
    def export(plant, kind, **columns):
        folder = tmp_path / f"plant_id={plant}" / f"kind={kind}"
        folder.mkdir(parents=True)
        pq.write_table(pa.table({k.replace("_", " "): pa.array(v, pa.string()) for k, v in columns.items()}), folder / "x.parquet")

    export(5, "gti", Zeit=["2024-03-01 10:00:00", "2024-03-01 10:10:03", "2024-03-01 10:20:00", "?"], b=["1.5", "2", "Bad", "3"], a_1=[" 7 ", "2", None, "3"])
    export(5, "ghi", timestamp=["2024-03-01 10:00"], a_1=["1e2"])
    export(6, "ca_power", t=["2024-03-01 10:00:00"], b=["4,5"])
    export(7, "gti", t=["2024-03-01 10:00:00"])
    found = sorted(((r.plant_id, r.kind, r.position, r.sensor, r.ts.minute), r.value) for r in wide_telemetry(spark, str(tmp_path), whole_bytes).collect())
    assert found == [((5, "ghi", 1, "GHI", 0), 100.0), ((5, "gti", 1, "A", 0), 1.5), ((5, "gti", 1, "A", 20), None), ((5, "gti", 2, "B", 0), 7.0),
                     ((5, "gti", 2, "B", 20), None), ((6, "ca_power", 1, "AC", 0), None)]
