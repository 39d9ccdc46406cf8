"""The stage tables of the loss estimation for a whole fleet, as one lazy plan.

``Fleet`` wires the operators together once; each property is a DataFrame built on the ones
before it.  Nothing runs until an action (a write or a collect) is called, so asking for the
loss table plans the whole chain and Catalyst prunes the columns it does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.session import work_dir
from trackloss.operators import classification, losses, power, screening, timeseries
from trackloss.operators.joins import small
from trackloss.sources import catalog, telemetry
from trackloss.sources.tables import Inputs


def input_state(spark: SparkSession, tables_dir: str) -> tuple:
    """Changes whenever a file below ``tables_dir`` is added, removed or rewritten; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables_dir)
    return tuple(files.select(F.xxhash64("path", "length", "modificationTime").alias("file"))
                 .agg(F.count("*"), F.expr("bit_xor(file)")).first())


class Fleet:
    """Stage tables of one input folder.

    The stages that several later stages read are materialised once, so plans that branch
    over them neither recompute them nor grow deep:

    * ``reuse="checkpoint"`` (default) writes each such stage to the session's checkpoint
      folder (a shared file system on a cluster) and continues from the written copy, which
      cuts the lineage and survives lost executors;
    * ``reuse="cache"`` persists them in memory, spilling to disk;
    * ``reuse=None`` keeps one lazy plan.

    :meth:`shared` returns one instance per session and input folder, so jobs run one after
    another in a session share the materialised stages until a file in the folder changes.
    """

    _instances: dict[tuple, tuple[tuple, "Fleet"]] = {}

    def __init__(self, spark: SparkSession, tables_dir: str, loss_source: str = "computed",
                 reuse: str | None = "checkpoint", overrides: dict[str, DataFrame] | None = None,
                 days: DataFrame | None = None, supplied: dict[str, DataFrame] | None = None,
                 busy_only: bool = False, light_only: bool = False):
        """``days`` (plant_id, day) restricts the computation to those plant-days (and needs
        their neighbours included for the smoothing); the grid keeps the calendar of the
        whole input so that restricted and full runs agree on those days.

        ``supplied`` replaces built-in physics by tables of the user, such as a better simulator's
        output: ``clearsky`` (plant_id, ts, clearsky_ghi), ``expected`` (plant_id, ts, pac; with a
        ``variant`` of avg or original, or for both) and ``stuck`` (plant_id, angle, ts, pac).  Stages
        whose only use was to compute a supplied table, and their inputs, are not read.

        ``busy_only`` puts only irradiance, and only days with readings, on the grid.  All stages from the
        sensor status on are the same as without; the telemetry variants lack the other rows.

        ``light_only`` cleans and smooths only horizontal irradiance, and only days with readings of it: all that
        stuck power is computed from besides the weather."""
        self.spark = spark
        self.inputs = Inputs(spark, tables_dir, overrides)
        self.loss_source = loss_source
        self.reuse = reuse
        self.days = days
        self.supplied = dict(supplied or {})
        self.busy_only = busy_only
        self.light_only = light_only
        if reuse == "checkpoint":
            work_dir(spark)

    @classmethod
    def shared(cls, spark: SparkSession, tables_dir: str, loss_source: str = "computed", busy_only: bool = False,
               light_only: bool = False) -> "Fleet":
        key = (spark.sparkContext.applicationId, id(spark), tables_dir, loss_source, busy_only, light_only)
        state = input_state(spark, tables_dir)
        if key not in cls._instances or cls._instances[key][0] != state:
            cls._instances[key] = (state, cls(spark, tables_dir, loss_source, busy_only=busy_only, light_only=light_only))
        return cls._instances[key][1]

    @classmethod
    def for_status(cls, spark: SparkSession, tables_dir: str) -> "Fleet":
        """The shared instance for jobs that need the sensor status and what follows from it: the full one
        if its telemetry is on the grid already, else one that skips days without readings."""
        full = cls.shared(spark, tables_dir)
        return full if "variants" in vars(full) else cls.shared(spark, tables_dir, busy_only=True)

    @classmethod
    def for_stuck_power(cls, spark: SparkSession, tables_dir: str) -> "Fleet":
        """The shared instance for jobs that need stuck power but no status: one that has smoothed its telemetry
        already, else one that does so for horizontal irradiance only."""
        fleet = cls.for_status(spark, tables_dir)
        return fleet if "variants" in vars(fleet) else cls.shared(spark, tables_dir, light_only=True)

    @classmethod
    def forget(cls) -> None:
        """Drop the shared instances, so that the next job computes every stage anew."""
        cls._instances.clear()

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.reuse == "checkpoint":
            return df.checkpoint(eager=True)
        if self.reuse == "cache":
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        return df

    # -- cleaned inputs -------------------------------------------------------------------
    def _on_days(self, raw: DataFrame) -> DataFrame:
        if self.days is None:
            return raw
        return (raw.withColumn("day", F.to_date("ts"))
                .join(self.days.select("plant_id", "day"), ["plant_id", "day"], "left_semi").drop("day"))

    @cached_property
    def telemetry(self) -> DataFrame:
        raw = self._on_days(self.inputs.irradiance_raw)
        return self._keep(telemetry.telemetry_ingest(raw.where(F.col("kind") == "ghi") if self.light_only else raw))

    @cached_property
    def channels(self) -> DataFrame:
        names = telemetry.channel_names(self.inputs.irradiance_raw)
        return names.where(F.col("kind") == "ghi") if self.light_only else names

    @cached_property
    def weather(self) -> DataFrame:
        return self._keep(telemetry.weather_ingest(self._on_days(self.inputs.weather_raw)))

    @cached_property
    def subunits(self) -> DataFrame:
        return catalog.subunit_catalog(self.inputs.gen_units)

    @cached_property
    def plants(self) -> DataFrame:
        return catalog.plant_catalog(self.inputs.plant_sites, self.subunits, self.inputs.loss_terms)

    @cached_property
    def blocks(self) -> DataFrame:
        return power.string_blocks(self.inputs.plant_sites, self.subunits)

    # -- time grid and sun ----------------------------------------------------------------
    @cached_property
    def grid(self) -> DataFrame:
        if self.days is None:
            grid = timeseries.time_grid(self.telemetry)
            return grid.join(small(self.days_around(self.days_read)), ["plant_id", "day"], "left_semi") if self.light_only else grid
        full = timeseries.time_grid(telemetry.on_grid_rows(self.inputs.irradiance_raw))
        return full.join(self.days.select("plant_id", "day"), ["plant_id", "day"], "left_semi")

    @cached_property
    def localized(self) -> DataFrame:
        return timeseries.localize_time(self.grid, self.inputs.plant_sites)

    @cached_property
    def position(self) -> DataFrame:
        return self._keep(timeseries.solar_position(self.localized, self.inputs.plant_sites))

    @cached_property
    def clearsky(self) -> DataFrame:
        if "clearsky" in self.supplied:
            return self.supplied["clearsky"].select("plant_id", "ts", "clearsky_ghi")
        return timeseries.clearsky(self.position)

    @cached_property
    def landmarks(self) -> DataFrame:
        return timeseries.solar_landmarks(self.clearsky)

    @cached_property
    def limits(self) -> DataFrame:
        return self._keep(timeseries.period_limits(self.landmarks))

    # -- telemetry variants ---------------------------------------------------------------
    @property
    def days_read(self) -> DataFrame:
        """Plant-days with irradiance readings."""
        return self.telemetry.where(F.col("kind").isin("gti", "ghi")).select("plant_id", F.to_date("ts").alias("day")).distinct()

    def days_around(self, days: DataFrame) -> DataFrame:
        """The days and those beside them, which the smoothing needs."""
        around = F.explode(F.array(*[F.date_add("day", k) for k in (-1, 0, 1)])).alias("day")
        return self._keep(days.select("plant_id", around).distinct())

    @cached_property
    def busy_days(self) -> DataFrame:
        """Plant-days with irradiance readings and the days beside them, which the smoothing needs.

        Days on which the sun isn't up at noon, or the window starts later, are listed too: on all others an
        irradiance sensor without readings has a gap in both halves, passes the other screens and is unavailable."""
        noon = F.timestamp_add("HOUR", F.lit(12), F.col("day").cast("timestamp_ntz"))
        up = (F.col("sunrise") <= noon) & (F.col("sunset") >= F.timestamp_add("MINUTE", F.lit(10), noon))
        early = F.timestamp_diff("HOUR", F.col("sunrise"), F.col("peak")) < 16  # the window starts after 3/4 of that time
        return self.days_around(self.days_read.unionByName(self.landmarks.where(~(up & early)).select("plant_id", "day")))

    @cached_property
    def variants(self) -> DataFrame:
        """Both telemetry variants side by side (``original`` masked, ``avg`` smoothed), so the
        grid-sized table is materialised once."""
        grid, telemetry_rows, channels = self.grid, self.telemetry, self.channels
        if self.busy_only:
            grid = grid.join(small(self.busy_days), ["plant_id", "day"], "left_semi")
            telemetry_rows, channels = (df.where(F.col("kind").isin("gti", "ghi")) for df in (telemetry_rows, channels))
        masked = timeseries.night_mask(grid, self.limits, telemetry_rows, channels)
        return self._keep(timeseries.with_centered_mean(masked))

    @cached_property
    def masked(self) -> DataFrame:
        return self.variants.select("plant_id", "kind", "sensor", "ts", F.col("original").alias("value"))

    @cached_property
    def meter(self) -> DataFrame:
        """AC power on the grid, zero outside the day's window; with ``busy_only`` on busy days only, as there
        is no expected power on others."""
        if not self.busy_only:
            return self.masked.where(F.col("kind") == "ca_power")
        power_of = lambda df: df.where(F.col("kind") == "ca_power")
        grid = self.grid.join(small(self.busy_days), ["plant_id", "day"], "left_semi")
        return timeseries.night_mask(grid, self.limits, power_of(self.telemetry), power_of(self.channels))

    @cached_property
    def smoothed(self) -> DataFrame:
        return self.variants.select("plant_id", "kind", "sensor", "ts", F.col("avg").alias("value"))

    @cached_property
    def split(self) -> DataFrame:
        return self._keep(timeseries.half_day_split(self.smoothed, self.limits, self.landmarks))

    # -- screening and status -------------------------------------------------------------
    @cached_property
    def flags(self) -> DataFrame:
        return self._keep(screening.screen_flags(self.split))

    @cached_property
    def deficit(self) -> DataFrame:
        return screening.peer_deficit(self.split, self.flags)

    @cached_property
    def screened(self) -> DataFrame:
        return self._keep(screening.screened_readings(self.split, screening.passing_groups(self.flags, self.deficit)))

    @property
    def status_of_empty_days(self) -> DataFrame:
        empty = self.limits.join(small(self.busy_days), ["plant_id", "day"], "left_anti")
        return classification.status_of_empty_days(empty, self.channels)

    @cached_property
    def status(self) -> DataFrame:
        status = classification.sensor_status(self.split, self.screened)
        if self.busy_only:
            status = status.unionByName(self.status_of_empty_days)
        return self._keep(status)

    @cached_property
    def intervals(self) -> DataFrame:
        return classification.status_intervals(self.status)

    @cached_property
    def reference(self) -> DataFrame:
        return self._keep(classification.reference_gti_from_variants(self.intervals, self.variants))

    # -- power and losses -----------------------------------------------------------------
    @cached_property
    def expected(self) -> DataFrame:
        if "expected" in self.supplied:
            given = self.supplied["expected"]
            variant = F.col("variant") if "variant" in given.columns else F.explode(F.array(F.lit("avg"), F.lit("original")))
            return given.select("plant_id", variant.alias("variant"), F.lit(None).cast("int").alias("angle"), "ts", "pac")
        return power.expected_power(self.reference, self.weather, self.blocks)

    @cached_property
    def stuck(self) -> DataFrame:
        if "stuck" in self.supplied:
            return self.supplied["stuck"].select("plant_id", F.lit("avg").alias("variant"), "angle", "ts", "pac")
        return power.stuck_power(self.smoothed, self.position, self.weather, self.blocks)

    @cached_property
    def csi(self) -> DataFrame:
        return losses.clear_sky_index(self.smoothed, self.clearsky, self.status)

    @cached_property
    def eligible(self) -> DataFrame:
        return losses.eligible_days(self.csi, self.status)

    @cached_property
    def loss_table(self) -> DataFrame:
        return losses.loss_table(self.eligible, self.expected, self.stuck)

    @cached_property
    def stored_losses(self) -> DataFrame:
        """The loss table the outage and modelling jobs read: the archive, or the one computed."""
        if self.loss_source == "archive":
            return self.inputs.loss_archive
        return self.loss_table

    @cached_property
    def outage_loss(self) -> DataFrame:
        return losses.outage_loss(catalog.outage_profile(self.inputs.outage_profiles),
                                  self.stored_losses, self.inputs.loss_terms)

    def telemetry_tables(self) -> DataFrame:
        """Both variants of the cleaned, gridded telemetry in one table."""
        return (self.masked.withColumn("variant", F.lit("original"))
                .unionByName(self.smoothed.withColumn("variant", F.lit("avg")))
                .select("plant_id", "variant", "kind", "sensor", "ts", "value"))
