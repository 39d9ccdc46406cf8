"""Screening of irradiance sensors per half-day, on the smoothed series.

A sensor is rejected for a half-day when it has a gap while the sun is up, a flat run of seven
equal sun-up readings, a time-of-day spread above 130 minutes, or (tracker-plane sensors only) a
total more than 5000 below the mean curve of the sensors that passed the first three screens.

All windows and aggregates are keyed by ``(plant_id, day, half, ...)``; once the rows are
clustered by plant and day they need no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloss.functions.numeric import minute_of_day

GROUP = ["plant_id", "day", "half", "kind", "sensor"]
HALF = ["plant_id", "day", "half"]


def screen_flags(split: DataFrame, flat_run: int = 7, flat_tolerance: float = 1e-9,
                 max_spread_minutes: float = 130.0) -> DataFrame:
    """One row per sensor half-day with the three independent screens as booleans."""
    split = split.repartition("plant_id", "day")
    run = (Window.partitionBy(*GROUP, "sun_up").orderBy("ts").rowsBetween(-(flat_run - 1), 0))
    lo, hi = F.min("value").over(run), F.max("value").over(run)
    scale = F.max(F.abs(F.col("value"))).over(run)
    flat_here = (F.col("sun_up") & (F.count(F.lit(1)).over(run) == flat_run)
                 & (F.count("value").over(run) == flat_run)
                 & (hi - lo <= flat_tolerance * scale))
    whole = Window.partitionBy(*GROUP)
    t = minute_of_day(F.col("ts")).cast("double")
    w = F.col("value")
    sum_w = F.sum(w).over(whole)
    mu = F.sum(w * t).over(whole) / F.when(sum_w != 0, sum_w)
    rows = split.select(*GROUP, "sun_up", "value", t.alias("t"),
                        flat_here.alias("flat_here"), sum_w.alias("sum_w"), mu.alias("mu"))
    agg = rows.groupBy(*GROUP).agg(
        F.coalesce(F.bool_or(F.col("sun_up") & F.col("value").isNull()), F.lit(False)).alias("gap"),
        F.coalesce(F.bool_or(F.col("flat_here")), F.lit(False)).alias("flat"),
        F.sum(F.col("value") * (F.col("t") - F.col("mu")) ** 2).alias("sw_dev"),
        F.first("sum_w").alias("sum_w"))
    variance = F.col("sw_dev") / F.when(F.col("sum_w") != 0, F.col("sum_w"))
    spread = F.coalesce((variance >= 0) & (F.sqrt(F.when(variance >= 0, variance)) > max_spread_minutes),
                        F.lit(False))
    return agg.select(*GROUP, "gap", "flat", spread.alias("spread"))


def peer_deficit(split: DataFrame, flags: DataFrame, limit: float = -5000.0) -> DataFrame:
    """For gti survivors of the first three screens: rejected when Σvalue − Σpeer < limit.

    ``peer`` is the per-timestamp mean of the survivors (each sensor in its own peer); any
    NULL term in either sum lets the sensor pass."""
    survivors = flags.where((F.col("kind") == "gti") & ~F.col("gap") & ~F.col("flat") & ~F.col("spread"))
    rows = split.where(F.col("kind") == "gti").join(survivors.select(*GROUP), GROUP, "left_semi")
    peer = F.avg("value").over(Window.partitionBy(*HALF, "kind", "ts"))
    rows = rows.select(*GROUP, "value", peer.alias("peer"))
    agg = rows.groupBy(*GROUP).agg(
        F.sum("value").alias("sv"), F.sum("peer").alias("sp"),
        F.count(F.lit(1)).alias("n"), F.count("value").alias("nv"), F.count("peer").alias("np"))
    complete = (F.col("nv") == F.col("n")) & (F.col("np") == F.col("n"))
    rejected = F.coalesce(complete & (F.col("sv") - F.col("sp") < limit), F.lit(False))
    return agg.select(*GROUP, rejected.alias("rejected"))


def passing_groups(flags: DataFrame, deficit: DataFrame) -> DataFrame:
    """Sensor half-days that pass all screens (ghi: the first three)."""
    first3 = flags.where(~F.col("gap") & ~F.col("flat") & ~F.col("spread")).select(*GROUP)
    ghi_ok = first3.where(F.col("kind") == "ghi")
    gti_ok = deficit.where(~F.col("rejected")).select(*GROUP)
    return ghi_ok.unionByName(gti_ok)


def screened_readings(split: DataFrame, passing: DataFrame) -> DataFrame:
    return split.join(passing, GROUP, "left_semi")


def screen_result(flags: DataFrame, deficit: DataFrame, screen: str) -> DataFrame:
    """One named screen as (group keys, rejected)."""
    if screen == "peer_deficit":
        return deficit
    return flags.select(*GROUP, F.col(screen).alias("rejected"))


def sensor_fault_days(flags: DataFrame, deficit: DataFrame) -> DataFrame:
    """Per plant, sensor and day: how many half-days each screen rejected, to rank failing
    pyranometers (a half-day can fail several screens)."""
    d = deficit.select(*GROUP, F.col("rejected").alias("deficit"))
    j = flags.join(d, GROUP, "left")
    return (j.groupBy("plant_id", "kind", "sensor", "day")
            .agg(F.count(F.lit(1)).alias("n_half_days"),
                 F.count_if("gap").alias("n_gap"), F.count_if("flat").alias("n_flat"),
                 F.count_if("spread").alias("n_spread"),
                 F.count_if(F.coalesce(F.col("deficit"), F.lit(False))).alias("n_peer_deficit"),
                 F.count_if(F.col("gap") | F.col("flat") | F.col("spread")
                            | F.coalesce(F.col("deficit"), F.lit(False))).alias("n_rejected")))
