"""Power scenarios: AC power with working trackers and with every tracker stuck at an angle.

A plant is a set of string blocks: its usable sub-units, or the whole plant when it has none.
Each block gets a share of the plant's AC limit proportional to its strings, so the sum over
blocks equals the plant computed as one block with all strings; the loss jobs use that
identity and never fan out to blocks, while ``plant_power_rollup`` shows the per-block sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.functions import solar
from trackloss.operators.joins import shuffled, small

ANGLES = list(range(-60, 61, 5))


def angle_column() -> F.Column:
    return F.explode(F.sequence(F.lit(-60), F.lit(60), F.lit(5))).alias("angle")


def weather_wide(weather: DataFrame) -> DataFrame:
    """Wind speed and ambient temperature side by side per plant and timestamp."""
    return (weather.groupBy("plant_id", "ts")
            .agg(F.max(F.when(F.col("kind") == "wind_speed", F.col("value"))).alias("wind_speed"),
                 F.max(F.when(F.col("kind") == "amb_temp", F.col("value"))).alias("amb_temp")))


def align_conditions(reference: DataFrame, weather: DataFrame, variant: str = "avg") -> DataFrame:
    """Full outer alignment of reference irradiance, wind and temperature on (plant, ts).

    Done as one union and one grouped aggregate instead of two outer joins: a single shuffle."""
    ref = (reference.where(F.col("variant") == variant)
           .select("plant_id", "ts", F.col("reference_gti").alias("irradiance"),
                   F.lit(None).cast("double").alias("wind_speed"),
                   F.lit(None).cast("double").alias("amb_temp")))
    wea = weather.select("plant_id", "ts", F.lit(None).cast("double").alias("irradiance"),
                         F.when(F.col("kind") == "wind_speed", F.col("value")).alias("wind_speed"),
                         F.when(F.col("kind") == "amb_temp", F.col("value")).alias("amb_temp"))
    return (ref.unionByName(wea).groupBy("plant_id", "ts")
            .agg(F.max("irradiance").alias("irradiance"), F.max("wind_speed").alias("wind_speed"),
                 F.max("amb_temp").alias("amb_temp")))


def string_blocks(plant_sites: DataFrame, subunits: DataFrame) -> DataFrame:
    """Blocks of strings per plant with their AC cap share."""
    su = subunits.select("plant_id", "unit_key", F.col("n_strings").cast("double").alias("n_strings"))
    has_su = su.select("plant_id").distinct()
    whole = (plant_sites.join(has_su, "plant_id", "left_anti")
             .select("plant_id", F.lit("PLANT").alias("unit_key"),
                     F.col("n_strings").cast("double").alias("n_strings")))
    blocks = su.unionByName(whole)
    sites = plant_sites.select("plant_id", "string_kw", "ac_limit_kw")
    total = blocks.groupBy("plant_id").agg(F.sum("n_strings").alias("strings_total"))
    return (blocks.join(total, "plant_id").join(sites, "plant_id")
            .select("plant_id", "unit_key", "n_strings", "string_kw",
                    (F.col("ac_limit_kw") * F.col("n_strings") / F.col("strings_total")).alias("ac_cap_kw")))


def plant_ratings(blocks: DataFrame) -> DataFrame:
    """The plant as one block: all strings and the whole AC limit."""
    return (blocks.groupBy("plant_id")
            .agg(F.sum("n_strings").alias("n_strings"), F.first("string_kw").alias("string_kw"),
                 F.sum("ac_cap_kw").alias("ac_cap_kw")))


def expected_conditions(reference: DataFrame, weather: DataFrame) -> DataFrame:
    """Reference irradiance of both variants with the weather of each slot."""
    wide = weather_wide(weather).withColumn("variant", F.explode(F.array(F.lit("avg"), F.lit("original"))))
    ref = reference.select("plant_id", "variant", "ts", F.col("reference_gti").alias("poa"))
    return shuffled(ref).join(shuffled(wide), ["plant_id", "variant", "ts"], "full")


def stuck_conditions(smoothed: DataFrame, position: DataFrame, weather: DataFrame) -> DataFrame:
    """Plane irradiance at each stuck angle from smoothed GHI and the sun's position.

    Only slots with positive smoothed GHI are listed: without light the plane irradiance and
    the power are zero, so the omitted rows add nothing to any energy sum, and the table stays
    proportional to daylight data rather than to the calendar grid."""
    ghi = (smoothed.where((F.col("kind") == "ghi") & (F.col("value") > 0))
           .select("plant_id", "ts", F.col("value").alias("ghi")))
    pos = position.select("plant_id", "ts", "cos_zenith", "zenith_deg", "sun_west", "extra_irradiance")
    base = (shuffled(ghi).join(shuffled(pos), ["plant_id", "ts"], "left")
            .join(shuffled(weather_wide(weather)), ["plant_id", "ts"], "left"))
    with_angle = base.select("*", angle_column())
    poa = solar.stuck_plane_irradiance(F.col("ghi"), F.col("angle").cast("double"), F.col("cos_zenith"),
                                       F.col("zenith_deg"), F.col("sun_west"), F.col("extra_irradiance"))
    return with_angle.select("plant_id", F.lit("avg").alias("variant"), "angle", "ts",
                             poa.alias("poa"), "wind_speed", "amb_temp")


def power_of(conditions: DataFrame, ratings: DataFrame, keys: list[str]) -> DataFrame:
    pac = solar.ac_power_kw(F.col("poa"), F.col("amb_temp"), F.col("wind_speed"),
                            F.col("n_strings"), F.col("string_kw"), F.col("ac_cap_kw"))
    return conditions.join(small(ratings), "plant_id").select(*keys, pac.alias("pac"))


def expected_power(reference: DataFrame, weather: DataFrame, blocks: DataFrame) -> DataFrame:
    """Plant AC power with working trackers, both variants; missing input gives 0."""
    p = power_of(expected_conditions(reference, weather), plant_ratings(blocks), ["plant_id", "variant", "ts"])
    return p.select("plant_id", "variant", F.lit(None).cast("int").alias("angle"), "ts",
                    F.coalesce(F.col("pac"), F.lit(0.0)).alias("pac"))


def stuck_power(smoothed: DataFrame, position: DataFrame, weather: DataFrame, blocks: DataFrame) -> DataFrame:
    """Plant AC power with every tracker stuck at each angle −60…60 (step 5), avg variant."""
    p = power_of(stuck_conditions(smoothed, position, weather), plant_ratings(blocks),
                 ["plant_id", "variant", "angle", "ts"])
    return p.select("plant_id", "variant", "angle", "ts", F.coalesce(F.col("pac"), F.lit(0.0)).alias("pac"))


def unit_power(conditions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Power of every block; NULL where an input is missing."""
    keys = ["plant_id", "unit_key", "variant", "angle", "ts"]
    if "angle" not in conditions.columns:
        conditions = conditions.withColumn("angle", F.lit(None).cast("int"))
    return power_of(conditions, blocks, keys)


def plant_power_rollup(units: DataFrame) -> DataFrame:
    """Σ block power per plant, variant, angle and timestamp; all missing gives 0."""
    return (units.groupBy("plant_id", "variant", "angle", "ts")
            .agg(F.coalesce(F.sum("pac"), F.lit(0.0)).alias("pac"),
                 F.count(F.lit(1)).alias("n_units")))
