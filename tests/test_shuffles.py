"""How often rows are shuffled, and what is handed to Python."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from trackloss.operators import classification, screening, sensors
from trackloss.plans import jobs
from trackloss.plans.fleet import Fleet
from trackloss.sources import wide_exports

SPLIT = "plant_id long, day date, half string, kind string, sensor string, ts timestamp_ntz, sun_up boolean, value double"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("step", [screening.screen_flags, classification.classify_by_shape, classification.peer_envelope])
def test_readings_of_a_day_are_brought_together_once(spark, step):
    assert plan(step(spark.createDataFrame([], SPLIT))).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("job", [jobs.screened_readings, jobs.sensor_calibration, jobs.outage_loss_validation])
def test_days_without_readings_are_left_out(spark, small_dir, job):
    Fleet.forget()
    job(spark, small_dir)
    assert "variants" not in vars(Fleet.shared(spark, small_dir))


def test_power_is_summed_before_the_scenarios_are_put_together(spark, small_dir):
    rollup = plan(jobs.plant_power_rollup(spark, small_dir))
    assert rollup.index("Union") < rollup.index("Exchange")


def test_clock_check_hands_flat_arrays_to_python(spark):
    readings = spark.createDataFrame([], "plant_id long, kind string, ts timestamp_ntz, value double")
    sky = spark.createDataFrame([], "plant_id long, ts timestamp_ntz, clearsky_ghi double")
    node = sensors.clock_offsets(readings, sky)._jdf.queryExecution().analyzed()
    while node.nodeName() != "MapInPandas":
        node = node.children().head()
    assert "struct<" not in node.children().head().schema().simpleString().removeprefix("struct<")


def test_wide_files_are_turned_into_rows_in_small_parts():
    stamps = pa.array([f"2024-01-01 {i}" for i in range(900)])
    table = pa.table([stamps] + [pa.array(["1"] * 900)] * 600, names=[str(i) for i in range(601)])
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    file = pa.RecordBatch.from_pydict({"path": ["file"], "content": [sink.getvalue().to_pybytes()]})
    parts = [b.num_rows for b in wide_exports._cells_of_files(iter([file]))]
    assert sum(parts) == 900 * 600 and max(parts) <= 200_000
