"""Declared schemas of the raw inputs and a reader that applies them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "plant_sites": T.StructType([
        T.StructField("plant_id", T.LongType()),
        T.StructField("plant_code", T.StringType()),
        T.StructField("plant_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("tz", T.StringType()),
        T.StructField("n_strings", T.IntegerType()),
        T.StructField("string_kw", T.DoubleType()),
        T.StructField("ac_limit_kw", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("loss_equation", T.StringType()),
    ]),
    "gen_units": T.StructType([
        T.StructField("unit_id", T.LongType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("unit_key", T.StringType()),
        T.StructField("unit_order", T.IntegerType()),
        T.StructField("inverter", T.StringType()),
        T.StructField("n_strings_per_input", T.ArrayType(T.IntegerType())),
    ]),
    "irradiance_raw": T.StructType([
        T.StructField("plant_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("col_pos", T.IntegerType()),
        T.StructField("source_col", T.StringType()),
        T.StructField("reading", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "weather_raw": T.StructType([
        T.StructField("plant_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("tag", T.StringType()),
        T.StructField("reading", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "outage_profiles": T.StructType([
        T.StructField("profile_id", T.LongType()),
        T.StructField("plant_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("mean_angle", T.DoubleType()),
        T.StructField("unavailable_pct", T.DoubleType()),
    ]),
    "loss_archive": T.StructType([
        T.StructField("plant_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("csi", T.DoubleType()),
        T.StructField("angle", T.IntegerType()),
        T.StructField("loss_pct", T.DoubleType()),
    ]),
    "loss_terms": T.StructType([
        T.StructField("plant_id", T.LongType()),
        T.StructField("csi_power", T.IntegerType()),
        T.StructField("angle_power", T.IntegerType()),
        T.StructField("coef", T.DoubleType()),
    ]),
}


#: Tables without which a fleet can still be worked on: plants can lack outage records and weather.
OPTIONAL = ("outage_profiles", "weather_raw")


class MissingInputError(FileNotFoundError):
    """A required input table is absent."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system Spark resolves ``path`` to."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, required: bool = True) -> DataFrame:
    """Read one input table with its declared schema.

    A missing required input fails at once, naming the table and folder; a missing optional
    input (outage records, weather) is logged and read as an empty table.
    """
    path = table_path(tables_dir, name)
    schema = RAW_SCHEMAS[name]
    if not path_exists(spark, path):
        if required:
            raise MissingInputError(f"input table '{name}' not found at {path}")
        log.warning("optional input %s absent at %s; treated as empty", name, path)
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class Inputs:
    """The raw input tables of one folder, read lazily with their declared schemas.

    ``overrides`` replaces named tables by given DataFrames (for example the rows loaded up to
    a cut-off)."""

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in ("overrides", "spark", "tables_dir"):
            raise AttributeError(name)
        if name in self.overrides:
            return self.overrides[name]
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name, required=name not in OPTIONAL)
        raise AttributeError(name)
