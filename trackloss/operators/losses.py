"""Clear-sky index, eligible days, the daily loss table and outage losses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.functions.numeric import round2
from trackloss.functions.polynomial import bounded, evaluate_terms, terms_by_plant
from trackloss.operators.joins import shuffled, small


def _ghi_available_both_halves(status: DataFrame) -> DataFrame:
    g = status.where(F.col("kind") == "ghi")
    return (g.groupBy("plant_id", "day")
            .agg(F.count_if((F.col("half") == "morning") & (F.col("status") == "available")).alias("am"),
                 F.count_if((F.col("half") == "afternoon") & (F.col("status") == "available")).alias("pm"))
            .where((F.col("am") > 0) & (F.col("pm") > 0))
            .select("plant_id", "day", F.lit(True).alias("ghi_ok")))


def clear_sky_index(smoothed: DataFrame, clearsky_df: DataFrame, status: DataFrame) -> DataFrame:
    """csi = min(round(ΣGHI / Σclear-sky, 2), 1) over slots with sun, only when GHI is available
    in both halves of the day.  The clear-sky table has one row per grid slot, so it also
    supplies the plant-days."""
    ghi = smoothed.where(F.col("kind") == "ghi").select("plant_id", "ts", F.col("value").alias("ghi"))
    rows = (shuffled(clearsky_df).join(shuffled(ghi), ["plant_id", "ts"], "left")
            .withColumn("day", F.to_date("ts")))
    sunny = F.col("clearsky_ghi") > 0
    daily = rows.groupBy("plant_id", "day").agg(
        F.sum(F.when(sunny, F.col("ghi"))).alias("s"),
        F.sum(F.when(sunny, F.col("clearsky_ghi"))).alias("z"))
    ratio = round2(F.coalesce(F.col("s"), F.lit(0.0)) / F.col("z"))
    csi = F.when(F.col("ghi_ok") & (F.col("z") > 0), F.when(ratio > 1.0, F.lit(1.0)).otherwise(ratio))
    return (daily.join(_ghi_available_both_halves(status), ["plant_id", "day"], "left")
            .select("plant_id", "day", csi.alias("csi")))


def eligible_days(csi: DataFrame, status: DataFrame) -> DataFrame:
    """Days with a csi and at least one available gti sensor in each half."""
    g = status.where((F.col("kind") == "gti") & (F.col("status") == "available"))
    both = (g.groupBy("plant_id", "day").agg(F.countDistinct("half").alias("halves"))
            .where(F.col("halves") == 2))
    return csi.where(F.col("csi").isNotNull()).join(both.select("plant_id", "day"), ["plant_id", "day"], "left_semi")


def daily_energy(power: DataFrame) -> DataFrame:
    """Σ power per plant, day and angle (NULL angle: working trackers)."""
    return (power.withColumn("day", F.to_date("ts"))
            .groupBy("plant_id", "day", "angle").agg(F.sum("pac").alias("energy")))


def loss_table(eligible: DataFrame, expected: DataFrame, stuck: DataFrame) -> DataFrame:
    """Per eligible day and angle: round((E − E_angle) / E · 100, 2); NULL if E is 0 or NULL."""
    e = (daily_energy(expected.where(F.col("variant") == "avg"))
         .select("plant_id", "day", F.col("energy").alias("e")))
    ea = daily_energy(stuck).select("plant_id", "day", "angle", F.col("energy").alias("ea"))
    j = shuffled(eligible).join(shuffled(ea), ["plant_id", "day"]).join(shuffled(e), ["plant_id", "day"], "left")
    loss = round2((F.col("e") - F.col("ea")) / F.when(F.col("e") != 0, F.col("e")) * 100.0)
    return (j.select("plant_id", "day", "csi", F.col("angle").cast("int").alias("angle"),
                     loss.alias("loss_pct"))
            .orderBy("plant_id", "day", "angle"))


def predict_loss(rows: DataFrame, terms: DataFrame, csi: str = "csi", angle: str = "angle",
                 how: str = "inner") -> DataFrame:
    """Adds ``predicted``: the plant's loss model at each row's csi and angle, unclamped."""
    packed = terms_by_plant(terms)
    j = rows.join(small(packed), "plant_id", how)
    return j.withColumn("predicted", evaluate_terms(F.col("terms"), F.col(csi), F.col(angle), bounded(terms))).drop("terms")


def outage_loss(profiles: DataFrame, losses: DataFrame, terms: DataFrame) -> DataFrame:
    """Each outage record on a day of the loss table, per distinct csi of that day:
    f(csi, mean_angle) · unavailable_pct / 100, unrounded."""
    day_csi = losses.select("plant_id", "day", "csi").distinct()
    j = shuffled(profiles).join(shuffled(day_csi), ["plant_id", "day"])
    p = predict_loss(j, terms, angle="mean_angle", how="left")
    out = F.col("predicted") * F.col("unavailable_pct") / 100.0
    return (p.select("profile_id", "plant_id", "day", "csi", "mean_angle", "unavailable_pct",
                     out.alias("outage_loss_pct"))
            .orderBy("plant_id", "day", "mean_angle", "profile_id"))


# Equivalent SQL (DuckDB) over the stored loss table (the archive) and the term table.
PREDICT_LOSS_SQL = """
SELECT a.plant_id, a.day, a.csi, a.angle, a.loss_pct,
  CASE WHEN a.csi IS NULL OR a.angle IS NULL THEN NULL
       ELSE sum(t.coef * pow(a.csi, t.csi_power) * pow(CAST(a.angle AS DOUBLE), t.angle_power)) END AS predicted
FROM (SELECT *, row_number() OVER () AS rid FROM loss_archive) a
JOIN loss_terms t USING (plant_id)
GROUP BY a.rid, a.plant_id, a.day, a.csi, a.angle, a.loss_pct
"""

OUTAGE_LOSS_SQL = """
WITH dc AS (SELECT DISTINCT plant_id, day, csi FROM loss_archive),
f AS (SELECT o.profile_id, o.plant_id, o.day, dc.csi, o.mean_angle, o.unavailable_pct
      FROM outage_profiles o JOIN dc USING (plant_id, day)),
p AS (SELECT f.profile_id, f.csi,
        CASE WHEN f.csi IS NULL OR f.mean_angle IS NULL OR count(t.coef) = 0 THEN NULL
             ELSE sum(t.coef * pow(f.csi, t.csi_power) * pow(f.mean_angle, t.angle_power)) END AS model
      FROM f LEFT JOIN loss_terms t USING (plant_id) GROUP BY f.profile_id, f.csi, f.mean_angle)
SELECT f.profile_id, f.plant_id, f.day, f.csi, f.mean_angle, f.unavailable_pct,
       p.model * f.unavailable_pct / 100 AS outage_loss_pct
FROM f JOIN p ON f.profile_id = p.profile_id AND f.csi IS NOT DISTINCT FROM p.csi
ORDER BY f.plant_id, f.day, f.mean_angle
"""
