"""Named jobs: each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the raw input tables as ``<name>.parquet``.  The jobs return lazy
DataFrames; jobs whose purpose is to store tables write them below the session's working
folder (see :func:`trackloss.session.work_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackloss.functions.polynomial import BOUNDS
from trackloss.operators import (classification, equations, losses, modelling, outages, power, quality, reports,
                                 screening, sensors, timeseries)
from trackloss.plans.fleet import Fleet
from trackloss.session import new_run_dir
from trackloss.sources import catalog, equation_store, telemetry
from trackloss.sources.tables import Inputs


# -- sources --------------------------------------------------------------------------------
def telemetry_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned irradiance and AC power: one number per plant, kind, column and grid timestamp."""
    return Fleet.shared(spark, tables_dir).telemetry


def channel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor name (A, B, … for tracker-plane columns; GHI; AC) and latest header of every column."""
    return Fleet.shared(spark, tables_dir).channels


def weather_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned wind speed and ambient temperature with the short channel name."""
    return Fleet.shared(spark, tables_dir).weather


def outage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outage records as stored; plants without records are logged and contribute no rows."""
    i = Inputs(spark, tables_dir)
    return catalog.outage_profile(i.outage_profiles, i.plant_sites)


def subunit_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable sub-units with their string counts."""
    return Fleet.shared(spark, tables_dir).subunits


def plant_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location, zone, total strings and whether a loss equation is configured, per plant."""
    return Fleet.shared(spark, tables_dir).plants


def catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants whose configuration or inputs cannot feed the loss jobs, one row per problem."""
    i = Inputs(spark, tables_dir)
    return catalog.catalog_validation(i.plant_sites, i.gen_units, i.loss_terms, i.irradiance_raw, i.weather_raw)


def quarantine_bad_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows set aside: off the 10-minute grid or not a number."""
    i = Inputs(spark, tables_dir)
    return telemetry.quarantine_rows(i.irradiance_raw, i.weather_raw)


# -- time grid, sun and telemetry variants --------------------------------------------------
def time_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 10-minute slot of every day between each plant's first and last GHI day."""
    return Fleet.shared(spark, tables_dir).grid


def localize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC instant of every grid slot from the plant's zone."""
    return Fleet.shared(spark, tables_dir).localized


def clearsky_ghi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloudless horizontal irradiance per plant and slot."""
    return Fleet.shared(spark, tables_dir).clearsky


def solar_landmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sunny slot and the clear-sky peak per plant-day."""
    return Fleet.shared(spark, tables_dir).landmarks


def period_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis window of each plant-day."""
    return Fleet.shared(spark, tables_dir).limits


def night_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every channel on the grid, zero outside the day's window (original variant)."""
    return Fleet.shared(spark, tables_dir).masked


def centered_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred 11-sample mean of the masked channels (avg variant)."""
    return Fleet.shared(spark, tables_dir).smoothed


def half_day_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed gti and ghi rows assigned to morning or afternoon, with a sun-up flag."""
    return Fleet.shared(spark, tables_dir).split


def data_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last tracker-plane timestamp per plant and the last week as default range."""
    return timeseries.data_extent(Fleet.shared(spark, tables_dir).telemetry)


# -- screening and classification -----------------------------------------------------------
def _screen(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    f = Fleet.shared(spark, tables_dir)
    return screening.screen_result(f.flags, f.deficit, name)


def screen_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor half-days rejected for a missing sun-up reading."""
    return _screen(spark, tables_dir, "gap")


def screen_flatline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor half-days rejected for seven equal consecutive sun-up readings."""
    return _screen(spark, tables_dir, "flat")


def screen_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor half-days rejected for a time-of-day spread above 130 minutes."""
    return _screen(spark, tables_dir, "spread")


def screen_peer_deficit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracker-plane survivors rejected for a total far below their peers' mean curve."""
    return _screen(spark, tables_dir, "peer_deficit")


def screened_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-day readings of the sensors that pass every screen."""
    return Fleet.for_status(spark, tables_dir).screened


def classify_by_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available or stow from the ratio to the best sensor, where GHI is unusable."""
    return classification.classify_by_ratio(Fleet.for_status(spark, tables_dir).screened)


def peer_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top and middle peer curves per timestamp, where GHI is usable."""
    return classification.peer_envelope(Fleet.for_status(spark, tables_dir).screened)


def classify_by_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available or stow from the curve's distances to GHI and the peer envelope."""
    return classification.classify_by_shape(Fleet.for_status(spark, tables_dir).screened)


def sensor_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every irradiance sensor per half-day."""
    return Fleet.for_status(spark, tables_dir).status


def status_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each status stretched over its part of the day."""
    return Fleet.for_status(spark, tables_dir).intervals


def reference_gti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median of the available tracker-plane sensors per plant, variant and timestamp."""
    return Fleet.for_status(spark, tables_dir).reference


def approx_reference_gti(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference irradiance with an approximate median above 50 sensors."""
    f = Fleet.for_status(spark, tables_dir)
    return classification.reference_gti_from_variants(f.intervals, f.variants, approximate_above=50)


# -- power ----------------------------------------------------------------------------------
def align_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference irradiance, wind and temperature aligned on timestamp."""
    f = Fleet.for_status(spark, tables_dir)
    return power.align_conditions(f.reference, f.weather)


def expected_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant AC power with working trackers, both variants."""
    return Fleet.for_status(spark, tables_dir).expected


def stuck_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant AC power with every tracker stuck at each angle from −60 to 60 degrees."""
    return Fleet.for_stuck_power(spark, tables_dir).stuck


def plant_power_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-block power of the working-tracker scenario (both variants) and every stuck angle,
    summed per plant, variant, angle and timestamp."""
    f = Fleet.for_status(spark, tables_dir)
    expected = power.expected_conditions(f.reference, f.weather)
    stuck = power.stuck_conditions(f.smoothed, f.position, f.weather)
    # Summed apart: the blocks of a slot lie together already, and a union would have them shuffled.
    working, parked = (power.plant_power_rollup(power.unit_power(c, f.blocks)) for c in (expected, stuck))
    return working.unionByName(parked)


# -- losses ---------------------------------------------------------------------------------
def clear_sky_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clear-sky index per plant-day, when GHI is available all day."""
    return Fleet.for_status(spark, tables_dir).csi


def eligible_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant-days usable for loss estimation."""
    return Fleet.for_status(spark, tables_dir).eligible


def loss_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of daily energy lost per eligible plant-day and stuck angle."""
    return Fleet.for_status(spark, tables_dir).loss_table


def predict_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured loss equation evaluated on every stored loss row."""
    i = Inputs(spark, tables_dir)
    return losses.predict_loss(i.loss_archive, i.loss_terms).select(
        "plant_id", "day", "csi", "angle", "loss_pct", "predicted")


def outage_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outage losses over the stored loss table (the archive) and the configured equations."""
    i = Inputs(spark, tables_dir)
    return losses.outage_loss(catalog.outage_profile(i.outage_profiles), i.loss_archive, i.loss_terms)


# -- reports --------------------------------------------------------------------------------
def loss_by_csi_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss statistics at −60, 0 and 60 degrees per clear-sky index bin."""
    return reports.loss_by_csi_bin(Inputs(spark, tables_dir).loss_archive)


def loss_by_csi_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss statistics at −60, 0 and 60 degrees per clear-sky-sorted chunk."""
    return reports.loss_by_csi_quantile(Inputs(spark, tables_dir).loss_archive)


def sample_day_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss by angle of one seeded random clear day and one cloudy day per plant."""
    return reports.sample_day_profiles(Inputs(spark, tables_dir).loss_archive)


def loss_at_csi_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss rows at clear-sky index levels 0.3, 0.5, 0.7 and 1."""
    return reports.loss_at_csi_levels(Inputs(spark, tables_dir).loss_archive)


def daily_outage_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clear-sky index, unavailable share and outage loss per plant."""
    return reports.daily_outage_loss(outage_loss(spark, tables_dir))


def outage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily outage loss and unavailability per month and overall."""
    return reports.outage_summary(daily_outage_loss(spark, tables_dir))


def approx_loss_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles of loss per plant and angle."""
    return reports.approx_loss_quantiles(Inputs(spark, tables_dir).loss_archive)


def sensor_availability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-days available, stowed or unavailable per sensor and month."""
    return reports.sensor_availability_summary(Fleet.for_status(spark, tables_dir).status)


def irradiance_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor, reference, GHI and clear-sky series over the report range."""
    f = Fleet.shared(spark, tables_dir)
    return reports.irradiance_overlay(f.smoothed, f.reference, f.clearsky, timeseries.data_extent(f.telemetry))


def status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status intervals with a display description over the report range."""
    f = Fleet.for_status(spark, tables_dir)
    return reports.status_timeline(f.intervals, timeseries.data_extent(f.telemetry))


# -- modelling ------------------------------------------------------------------------------
def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    archive = Inputs(spark, tables_dir).loss_archive
    return modelling.seasonal_split(modelling.iqr_filter(archive)).checkpoint(eager=True)


def iqr_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss rows inside the interquartile fences of csi, angle and loss, per plant."""
    return modelling.iqr_filter(Inputs(spark, tables_dir).loss_archive)


def seasonal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered loss rows marked train or test by month."""
    return _split(spark, tables_dir)


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares loss = a·csi + b·angle + c per plant."""
    return modelling.linear_fit(_split(spark, tables_dir))


def polynomial_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares polynomial loss model per plant at its cross-validated degree."""
    return modelling.polynomial_fit(_split(spark, tables_dir)).drop("degree")


def degree_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polynomial degree with the best mean cross-validated R² per plant."""
    return modelling.degree_selection(_split(spark, tables_dir))


def _fitted(spark: SparkSession, tables_dir: str):
    split = _split(spark, tables_dir)
    lin = modelling.linear_fit(split).checkpoint(eager=True)
    poly = modelling.polynomial_fit(split).checkpoint(eager=True)
    return split, lin, poly


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out R² and RMSE of the linear and polynomial models."""
    split, lin, poly = _fitted(spark, tables_dir)
    return modelling.regression_metrics(split, {"linear": modelling.linear_terms(lin),
                                                "polynomial": poly.drop("degree")})


def model_equation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted models as readable equations."""
    _, lin, poly = _fitted(spark, tables_dir)
    return modelling.model_equation(lin, poly)


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per plant and fitted model with its held-out scores."""
    split, lin, poly = _fitted(spark, tables_dir)
    metrics = modelling.regression_metrics(split, {"linear": modelling.linear_terms(lin),
                                                   "polynomial": poly.drop("degree")})
    degrees = poly.select("plant_id", "degree").distinct()
    return modelling.model_leaderboard(metrics, degrees)


def model_selection(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The best model of several families per plant, stored as a term table in ``path`` (by default a new
    folder below the working folder) and read back from there."""
    path = path or new_run_dir(spark, "model_selection")
    modelling.model_selection(_split(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def compare_loss_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of linear, polynomial and searched models per plant with the printed
    polynomial equation."""
    split, lin, poly = _fitted(spark, tables_dir)
    metrics = modelling.regression_metrics(split, {"linear": modelling.linear_terms(lin),
                                                   "polynomial": poly.drop("degree")})
    searched = modelling.model_selection(split).checkpoint(eager=True)
    s_terms = searched.select("plant_id", "csi_power", "angle_power", "coef", *BOUNDS)
    s_metrics = modelling.regression_metrics(split, {"searched": s_terms})
    s_rows = (s_metrics.join(searched.select("plant_id", "model", "degree").distinct()
                             .withColumnRenamed("model", "family"), "plant_id")
              .select("plant_id", F.col("family").alias("model"), "degree", "r2", "rmse"))
    board = modelling.model_leaderboard(metrics, poly.select("plant_id", "degree").distinct(), s_rows)
    eq = modelling.model_equation(None, poly.drop("degree")).select("plant_id", "equation")
    return board.join(eq, "plant_id", "left")


def equation_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 minus the mean absolute error of the configured equation per plant."""
    i = Inputs(spark, tables_dir)
    return modelling.equation_accuracy(losses.predict_loss(i.loss_archive, i.loss_terms))


def apply_fitted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outage losses with the freshly fitted polynomial in place of the configured equation."""
    i = Inputs(spark, tables_dir)
    _, _, poly = _fitted(spark, tables_dir)
    terms = poly.drop("degree")
    fitted_plants = terms.select("plant_id").distinct()
    profiles = catalog.outage_profile(i.outage_profiles).join(fitted_plants, "plant_id", "left_semi")
    return losses.outage_loss(profiles, i.loss_archive, terms)


def publish_loss_equations(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The better of the configured and the freshly fitted equation of every plant, published as the next
    version in ``root`` (by default a folder of its own), which outage estimates can read."""
    split = _split(spark, tables_dir)
    better = equations.better_equations(split, Inputs(spark, tables_dir).loss_terms, modelling.polynomial_fit(split))
    root = root or new_run_dir(spark, "equations")
    return equation_store.read_terms(spark, root, equation_store.publish(better, root))


def shared_loss_equation(spark: SparkSession, tables_dir: str, degree: int = 3, root: str | None = None) -> DataFrame:
    """An equation for every plant that is learned from all other plants, published in ``root`` as above."""
    i = Inputs(spark, tables_dir)
    plants = i.plant_sites.select("plant_id").unionByName(i.loss_archive.select("plant_id"))
    shared = equations.shared_equations(_split(spark, tables_dir), plants, degree)
    root = root or new_run_dir(spark, "shared-equations")
    return equation_store.read_terms(spark, root, equation_store.publish(shared, root))


# -- outages and sensors against the measurements -------------------------------------------
def estimate_stuck_angles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed angle that explains each half-day best in which a sensor wasn't tracking."""
    f = Fleet.for_status(spark, tables_dir)
    return outages.stuck_angles(f.split, f.flags, f.status, f.position)


def outage_loss_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated outage losses beside the losses that the AC meter shows."""
    f = Fleet.for_status(spark, tables_dir)
    return outages.loss_validation(f.outage_loss, f.expected, f.meter, f.inputs.outage_profiles)


def outage_energy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected energy and energy lost to outages per plant and month, and for the fleet."""
    f = Fleet.shared(spark, tables_dir)
    return outages.energy_report(f.outage_loss, f.expected, f.grid, f.inputs.outage_profiles)


def sensor_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gain of each tracker-plane sensor against its peers, and its drift."""
    f = Fleet.for_status(spark, tables_dir)
    return sensors.calibration(f.masked, f.intervals)


def clock_offset_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes by which the clock of each plant's readings runs ahead of the sun, per month."""
    f = Fleet.shared(spark, tables_dir)
    return sensors.clock_offsets(f.telemetry, f.clearsky)


def loss_from_tables(spark: SparkSession, tables_dir: str, clearsky: DataFrame, expected: DataFrame, stuck: DataFrame) -> DataFrame:
    """The loss table from the user's own clear-sky and power tables (see :class:`Fleet`)."""
    return Fleet(spark, tables_dir, supplied={"clearsky": clearsky, "expected": expected, "stuck": stuck}, busy_only=True).loss_table


# -- quality and freshness ------------------------------------------------------------------
def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, junk, off-grid, repeats, missing slots and late loads per column and day."""
    return quality.reading_quality_report(Inputs(spark, tables_dir).irradiance_raw)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delays and rows after the day closed, per plant, kind and day."""
    i = Inputs(spark, tables_dir)
    return quality.late_arrival_report(i.irradiance_raw, i.weather_raw)


def latest_reading_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update or unchanged for each key touched by rows loaded after the cut-off."""
    return quality.latest_reading_upsert(Inputs(spark, tables_dir).irradiance_raw)


def incremental_loss_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant-days to recompute after rows loaded past the cut-off."""
    i = Inputs(spark, tables_dir)
    return quality.incremental_loss_refresh(i.irradiance_raw, i.weather_raw)


# -- stored builds --------------------------------------------------------------------------
def scenario_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stuck-power scenarios still to compute when nothing is stored yet."""
    from trackloss.sources import warehouse
    return warehouse.missing_scenarios(Fleet.shared(spark, tables_dir).grid, None, power.ANGLES)


def build_loss_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage table for every plant into a fresh warehouse folder; stored row counts."""
    from trackloss.plans import builds
    return builds.build_loss_warehouse(spark, tables_dir, new_run_dir(spark, "warehouse"))


def warehouse_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage tables written per plant and month and read back: (table_name, plant_id, n_rows)."""
    return build_loss_warehouse(spark, tables_dir)


def build_telemetry_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine, clear-sky and both telemetry variants written and read back."""
    from trackloss.plans import builds
    return builds.build_telemetry_tables(spark, tables_dir, new_run_dir(spark, "telemetry"))


def sensor_fault_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-days each screen rejected, per sensor and day."""
    f = Fleet.shared(spark, tables_dir)
    return screening.sensor_fault_days(f.flags, f.deficit)
