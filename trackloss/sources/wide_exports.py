"""Telemetry exports as plants deliver them: a file per plant and kind, with a column per sensor.

A file lies in ``plant_id=<id>/kind=<kind>/`` below a common folder.  Its first column is the timestamp as
text and every further one a sensor, in the plant's own order and under its own headers.  As headers and
their number differ from file to file, columns are told apart by position alone.

Spark lists and fetches the files, whatever store they are in; a task opens those it is given and turns
their columns into rows.  A file of over ``WHOLE_BYTES`` is read by Spark itself, split over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.functions.naming import sensor_name
from trackloss.functions.numeric import on_ten_minute_grid, parse_reading

WHOLE_BYTES = 256 << 20
#: Cells that a task turns into rows at once, however many sensors a file has.
BATCH_CELLS = 200_000

CELLS = "path string, position int, timestamp string, reading string"


def _cells_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sensor column and line of each file (``path``, ``content``)."""
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            for lines in file.iter_batches(max(1, BATCH_CELLS // len(file.schema_arrow))):
                stamps, sensors = lines.column(0).cast(pa.string()), lines.columns[1:]
                if sensors:
                    rows = lines.num_rows
                    yield pa.RecordBatch.from_arrays([
                        pa.array([path.as_py()] * (rows * len(sensors)), pa.string()),
                        pa.array(np.repeat(np.arange(1, len(sensors) + 1, dtype=np.int32), rows)),
                        pa.concat_arrays([stamps] * len(sensors)), pa.concat_arrays([s.cast(pa.string()) for s in sensors])],
                        names=["path", "position", "timestamp", "reading"])


def _cells_of_large_file(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.parquet(path)
    stamp, *sensors = [F.col(f"`{c}`").cast("string") for c in lines.columns if c not in ("plant_id", "kind")]
    return lines.select(stamp.alias("timestamp"), F.posexplode(F.array(*sensors)).alias("place", "reading")).select(
        F.lit(path).alias("path"), (F.col("place") + 1).alias("position"), "timestamp", "reading")


def wide_telemetry(spark: SparkSession, folder: str, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """``plant_id``, ``kind``, ``position`` (from 1), ``sensor``, ``ts`` and ``value`` of every cell on the 10-minute grid.

    A cell that is no number gives NULL, as in the long form of the telemetry.  Lines off the grid, or
    whose timestamp can't be read, have no rows.  A file without sensor columns has none either."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    cells = files.where(F.col("length") <= whole_bytes).select("path", "content").mapInArrow(_cells_of_files, CELLS)
    for row in files.where(F.col("length") > whole_bytes).select("path").toLocalIterator():
        cells = cells.unionByName(_cells_of_large_file(spark, row.path))
    part = lambda name: F.regexp_extract("path", f"{name}=([^/]+)/", 1)
    rows = cells.select(part("plant_id").try_cast("long").alias("plant_id"), part("kind").alias("kind"), "position",
                        F.col("timestamp").try_cast("timestamp_ntz").alias("ts"), parse_reading(F.col("reading")).alias("value"))
    return rows.where(on_ten_minute_grid(F.col("ts"))).select(
        "plant_id", "kind", "position", sensor_name(F.col("kind"), F.col("position")).alias("sensor"), "ts", "value")
