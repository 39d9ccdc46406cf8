"""Plant and sub-unit catalogues, outage records and the pre-build validation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def subunit_catalog(gen_units: DataFrame) -> DataFrame:
    """Usable sub-units: first generating unit (order 0, smallest unit_id) of keys containing
    ``SU`` (case-sensitive) whose inverter is known (no ``?????``)."""
    first = (gen_units.where(F.col("unit_order") == 0)
             .groupBy("plant_id", "unit_key")
             .agg(F.min(F.struct("unit_id", "inverter", "n_strings_per_input")).alias("u")))
    strings = F.aggregate(F.coalesce(F.col("u.n_strings_per_input"), F.array().cast("array<int>")),
                          F.lit(0).cast("bigint"),
                          lambda acc, x: acc + F.coalesce(x.cast("bigint"), F.lit(0).cast("bigint")))
    return (first.where(F.col("unit_key").contains("SU")
                        & ~F.coalesce(F.col("u.inverter").contains("?????"), F.lit(False)))
            .select("plant_id", "unit_key", F.col("u.inverter").alias("inverter"),
                    strings.alias("n_strings")))


def plant_catalog(plant_sites: DataFrame, subunits: DataFrame, loss_terms: DataFrame) -> DataFrame:
    """Location, zone, total string count and whether a loss equation is configured."""
    su = subunits.groupBy("plant_id").agg(F.sum("n_strings").alias("su_strings"))
    eq = loss_terms.select("plant_id").distinct().withColumn("has_terms", F.lit(True))
    return (plant_sites.join(su, "plant_id", "left").join(eq, "plant_id", "left")
            .select("plant_id", "latitude", "longitude", "altitude", "tz",
                    F.coalesce(F.col("su_strings"), F.col("n_strings").cast("bigint")).alias("strings_total"),
                    F.coalesce(F.col("has_terms"), F.lit(False)).alias("has_equation")))


def outage_profile(outage_profiles: DataFrame, plant_sites: DataFrame | None = None) -> DataFrame:
    """Outage records as stored; plants without records simply contribute no rows.

    When the catalogue is given, the plants without records are logged as skipped (a small
    anti-join on the plant catalogue, evaluated lazily only if logging is enabled)."""
    if plant_sites is not None and log.isEnabledFor(logging.WARNING):
        skipped = plant_sites.select("plant_id").join(outage_profiles.select("plant_id"), "plant_id", "left_anti")
        for row in skipped.toLocalIterator():
            log.warning("plant %s has no outage records; skipped", row.plant_id)
    return outage_profiles.select("profile_id", "plant_id", "day", "mean_angle", "unavailable_pct")


def catalog_validation(plant_sites: DataFrame, gen_units: DataFrame, loss_terms: DataFrame,
                       irradiance_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """One row per (plant, problem) that keeps the plant from feeding the loss jobs."""
    catalog = plant_catalog(plant_sites, subunit_catalog(gen_units), loss_terms)
    kinds = (irradiance_raw.groupBy("plant_id")
             .agg(F.max((F.col("kind") == "gti").cast("int")).alias("has_gti"),
                  F.max((F.col("kind") == "ghi").cast("int")).alias("has_ghi")))
    weather = (weather_raw.groupBy("plant_id")
               .agg(F.max((F.col("kind") == "wind_speed").cast("int")).alias("has_wind"),
                    F.max((F.col("kind") == "amb_temp").cast("int")).alias("has_temp")))
    sites = plant_sites.select("plant_id", "latitude", "longitude", "tz")
    joined = (sites.join(catalog.select("plant_id", "strings_total", "has_equation"), "plant_id", "left")
              .join(kinds, "plant_id", "left").join(weather, "plant_id", "left"))
    problems = F.array(
        F.when(F.coalesce(F.col("has_gti"), F.lit(0)) == 0, F.lit("no_gti")),
        F.when(F.coalesce(F.col("has_ghi"), F.lit(0)) == 0, F.lit("no_ghi")),
        F.when((F.coalesce(F.col("has_wind"), F.lit(0)) == 0) | (F.coalesce(F.col("has_temp"), F.lit(0)) == 0),
               F.lit("no_weather")),
        F.when(~F.col("has_equation"), F.lit("no_equation")),
        F.when(F.col("strings_total").isNull() | (F.col("strings_total") <= 0), F.lit("no_strings")),
        F.when(~F.col("latitude").between(-90, 90) | ~F.col("longitude").between(-180, 180)
               | F.col("latitude").isNull() | F.col("longitude").isNull()
               | F.col("tz").isNull() | (F.trim(F.col("tz")) == ""), F.lit("bad_location")),
    )
    in_catalog = (joined.select("plant_id", F.explode(problems).alias("problem"))
                  .where(F.col("problem").isNotNull()))
    telemetry_plants = irradiance_raw.select("plant_id").unionByName(weather_raw.select("plant_id")).distinct()
    orphans = (telemetry_plants.join(plant_sites.select("plant_id"), "plant_id", "left_anti")
               .select("plant_id", F.lit("not_in_catalog").alias("problem")))
    return in_catalog.unionByName(orphans)


def require_inputs(validation: DataFrame, required: tuple[str, ...] = ("no_gti", "no_ghi")) -> None:
    """Fail early, naming plant and input, when a plant lacks a required input.

    The message gives the number of problems and the first of them as examples."""
    bad = validation.where(F.col("problem").isin(*required))
    examples = bad.orderBy("plant_id", "problem").limit(20).collect()
    if examples:
        detail = ", ".join(f"plant {r.plant_id}: {r.problem}" for r in examples)
        raise ValueError(f"{bad.count()} inputs missing before the build, such as {detail}")


# Equivalent SQL (DuckDB) for the catalogue jobs; compared with the Spark jobs in the tests.
SUBUNIT_CATALOG_SQL = """
WITH first AS (
  SELECT * FROM gen_units WHERE unit_order = 0
  QUALIFY row_number() OVER (PARTITION BY plant_id, unit_key ORDER BY unit_id) = 1)
SELECT plant_id, unit_key, inverter,
       CAST(coalesce(list_sum(n_strings_per_input), 0) AS BIGINT) AS n_strings
FROM first
WHERE contains(unit_key, 'SU') AND NOT coalesce(contains(inverter, '?????'), false)
"""

PLANT_CATALOG_SQL = f"""
WITH su AS (SELECT plant_id, sum(n_strings) AS s FROM ({SUBUNIT_CATALOG_SQL}) GROUP BY plant_id),
eq AS (SELECT DISTINCT plant_id FROM loss_terms)
SELECT p.plant_id, latitude, longitude, altitude, tz,
       CAST(coalesce(su.s, p.n_strings) AS BIGINT) AS strings_total, eq.plant_id IS NOT NULL AS has_equation
FROM plant_sites p LEFT JOIN su USING (plant_id) LEFT JOIN eq USING (plant_id)
"""

OUTAGE_PROFILE_SQL = """
SELECT profile_id, plant_id, day, mean_angle, unavailable_pct FROM outage_profiles
"""

CATALOG_VALIDATION_SQL = f"""
WITH cat AS ({PLANT_CATALOG_SQL}),
k AS (SELECT plant_id, bool_or(kind = 'gti') AS g, bool_or(kind = 'ghi') AS h FROM irradiance_raw GROUP BY plant_id),
w AS (SELECT plant_id, bool_or(kind = 'wind_speed') AS ws, bool_or(kind = 'amb_temp') AS t FROM weather_raw GROUP BY plant_id),
j AS (SELECT p.plant_id, p.latitude, p.longitude, p.tz, cat.strings_total, cat.has_equation, k.g, k.h, w.ws, w.t
      FROM plant_sites p LEFT JOIN cat USING (plant_id) LEFT JOIN k USING (plant_id) LEFT JOIN w USING (plant_id))
SELECT plant_id, 'no_gti' AS problem FROM j WHERE NOT coalesce(g, false)
UNION ALL SELECT plant_id, 'no_ghi' FROM j WHERE NOT coalesce(h, false)
UNION ALL SELECT plant_id, 'no_weather' FROM j WHERE NOT (coalesce(ws, false) AND coalesce(t, false))
UNION ALL SELECT plant_id, 'no_equation' FROM j WHERE NOT has_equation
UNION ALL SELECT plant_id, 'no_strings' FROM j WHERE strings_total IS NULL OR strings_total <= 0
UNION ALL SELECT plant_id, 'bad_location' FROM j
  WHERE latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90
     OR longitude NOT BETWEEN -180 AND 180 OR tz IS NULL OR trim(tz) = ''
UNION ALL SELECT DISTINCT plant_id, 'not_in_catalog' FROM
  (SELECT plant_id FROM irradiance_raw UNION SELECT plant_id FROM weather_raw)
  WHERE plant_id NOT IN (SELECT plant_id FROM plant_sites)
"""
