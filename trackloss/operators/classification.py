"""Status of each sensor per half-day and the reference irradiance of a working tracker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloss.operators.screening import GROUP, HALF
from trackloss.operators.joins import shuffled, small

SENSOR_HALF = HALF + ["sensor"]


def _ghi_survived(screened: DataFrame) -> DataFrame:
    return screened.where(F.col("kind") == "ghi").select(*HALF).distinct()


def classify_by_ratio(screened: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Half-days without usable GHI: available when a sensor's mean exceeds ratio × best mean."""
    gti = screened.where(F.col("kind") == "gti").join(_ghi_survived(screened), HALF, "left_anti")
    means = gti.groupBy(*SENSOR_HALF).agg(F.avg("value").alias("m"))
    best = F.max("m").over(Window.partitionBy(*HALF))
    r = F.try_divide(F.col("m"), F.when(best != 0, best))
    status = F.when(F.coalesce(r > ratio, F.lit(False)), F.lit("available")).otherwise(F.lit("stow"))
    return means.select(*SENSOR_HALF, status.alias("status"))


def _with_ghi(screened: DataFrame, near_share: float) -> DataFrame:
    """gti survivors of half-days whose GHI survived, beside GHI, and whether the sensor's curve, and every
    survivor's, is near it.  All windows lie within a plant-day, so the rows are shuffled once."""
    half, sensor = Window.partitionBy(*HALF), Window.partitionBy(*SENSOR_HALF)
    is_ghi = F.col("kind") == "ghi"
    rows = (screened.select(*SENSOR_HALF, "kind", "ts", "value").repartition("plant_id", "day")
            .withColumn("ghi", F.max(F.when(is_ghi, F.col("value"))).over(Window.partitionBy(*HALF, "ts")))
            .withColumn("has_ghi", F.max(is_ghi).over(half))
            .where((F.col("kind") == "gti") & F.col("has_ghi"))
            .select(*SENSOR_HALF, "ts", F.col("value").alias("x"), "ghi"))
    near = F.sum(F.abs(F.col("x") - F.col("ghi"))).over(sensor) < near_share * F.sum("ghi").over(sensor)
    return rows.withColumn("near", F.coalesce(near, F.lit(False))).withColumn("all_near", F.min("near").over(half))


def _envelope() -> dict[str, Column]:
    in_mid = F.col("all_near") | ~F.col("near")
    return {"top": F.max("x"), "mid": F.avg(F.when(in_mid, F.col("x")))}


def peer_envelope(screened: DataFrame, near_share: float = 0.25) -> DataFrame:
    """Per timestamp: ``top`` is the max of all survivors, ``mid`` the mean of those not near GHI
    (or of all when every survivor is near GHI)."""
    return _with_ghi(screened, near_share).groupBy(*HALF, "ts").agg(*[c.alias(n) for n, c in _envelope().items()])


def classify_by_shape(screened: DataFrame, near_share: float = 0.25, flat_share: float = 0.025) -> DataFrame:
    """Half-days with usable GHI: a sensor tracks when its curve is closer to the peers' top than
    to GHI; it is available when it tracks and is not flat against both GHI and mid."""
    slot = Window.partitionBy(*HALF, "ts")
    rows = _with_ghi(screened, near_share).select("*", *[c.over(slot).alias(n) for n, c in _envelope().items()])
    zero = F.lit(0.0)
    agg = rows.groupBy(*SENSOR_HALF).agg(
        F.coalesce(F.sum((F.col("x") - F.col("ghi")) ** 2), zero).alias("e1"),
        F.coalesce(F.sum((F.col("x") - F.col("top")) ** 2), zero).alias("e2"),
        F.coalesce(F.sum((F.col("x") - F.col("mid")) ** 2), zero).alias("e3"),
        F.coalesce(F.sum(F.abs(F.col("x") - F.col("ghi"))), zero).alias("d_ghi"),
        F.coalesce(F.sum("ghi"), zero).alias("s_ghi"),
        F.coalesce(F.sum(F.abs(F.col("x") - F.col("mid"))), zero).alias("d_mid"),
        F.coalesce(F.sum("mid"), zero).alias("s_mid"))
    e1, e2, e3 = F.col("e1"), F.col("e2"), F.col("e3")
    tracks = ((e1 - e3) ** 2 < (e2 - e3) ** 2) | (e1 > e2)
    flat = (F.col("d_ghi") < flat_share * F.col("s_ghi")) & (F.col("d_mid") < flat_share * F.col("s_mid"))
    status = F.when(tracks & ~flat, F.lit("available")).otherwise(F.lit("stow"))
    return agg.select(*SENSOR_HALF, status.alias("status"))


def sensor_status(split: DataFrame, screened: DataFrame) -> DataFrame:
    """available / stow / unavailable per sensor half-day, with the half-day's first timestamp."""
    groups = split.groupBy(*GROUP).agg(F.min("ts").alias("period_ts"))
    passed = screened.select(*GROUP).distinct().withColumn("passed", F.lit(True))
    by_class = (classify_by_shape(screened).unionByName(classify_by_ratio(screened))
                .withColumn("kind", F.lit("gti")))
    j = shuffled(groups).join(shuffled(passed), GROUP, "left").join(shuffled(by_class), GROUP, "left")
    passed_c = F.coalesce(F.col("passed"), F.lit(False))
    status = (F.when(~passed_c, F.lit("unavailable"))
              .when(F.col("kind") == "ghi", F.lit("available"))
              .otherwise(F.coalesce(F.col("status"), F.lit("unavailable"))))
    return j.select("plant_id", "day", "half", "period_ts", "kind", "sensor", status.alias("status"))


def status_of_empty_days(limits: DataFrame, channels: DataFrame) -> DataFrame:
    """The status of every irradiance sensor on days of ``limits`` without any reading: unavailable."""
    noon = F.timestamp_add("HOUR", F.lit(12), F.col("day").cast("timestamp_ntz"))
    after_noon = F.timestamp_add("MINUTE", F.lit(10), noon)
    halves = F.array_compact(F.array(
        F.when(F.col("start_ts") <= noon, F.struct(F.lit("morning").alias("half"), F.col("start_ts").alias("period_ts"))),
        F.when(F.col("end_ts") >= after_noon, F.struct(F.lit("afternoon").alias("half"), after_noon.alias("period_ts")))))
    sensors = channels.where(F.col("kind").isin("gti", "ghi")).select("plant_id", "kind", "sensor")
    return limits.withColumn("part", F.explode(halves)).join(small(sensors), "plant_id").select(
        "plant_id", "day", "part.half", "part.period_ts", "kind", "sensor", F.lit("unavailable").alias("status"))


def status_intervals(status: DataFrame) -> DataFrame:
    """Morning runs from midnight to one second before the afternoon's start (or 23:59:59);
    the afternoon from its first timestamp to 23:59:59."""
    w = Window.partitionBy("plant_id", "day", "kind", "sensor")
    pm_start = F.min(F.when(F.col("half") == "afternoon", F.col("period_ts"))).over(w)
    midnight = F.col("day").cast("timestamp_ntz")
    day_end = F.timestamp_add("SECOND", F.lit(86399), midnight)
    start = F.when(F.col("half") == "morning", midnight).otherwise(F.col("period_ts"))
    end = F.when(F.col("half") == "morning",
                 F.coalesce(F.timestamp_add("SECOND", F.lit(-1), pm_start), day_end)).otherwise(day_end)
    return status.select("plant_id", "day", "half", "kind", "sensor", "status",
                         start.alias("start_ts"), end.alias("end_ts"))


def available_readings(intervals: DataFrame, series: DataFrame) -> DataFrame:
    """gti readings that fall in an interval where their sensor is available."""
    avail = (intervals.where((F.col("kind") == "gti") & (F.col("status") == "available"))
             .select("plant_id", "day", "sensor", "start_ts", "end_ts"))
    s = series.where(F.col("kind") == "gti").withColumn("day", F.to_date("ts"))
    j = shuffled(s).join(shuffled(avail), ["plant_id", "day", "sensor"])
    return j.where(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))


def reference_gti_from_variants(intervals: DataFrame, variants: DataFrame,
                                approximate_above: int | None = None, accuracy: int = 10000) -> DataFrame:
    """Median of the available gti sensors per plant, variant and timestamp, from the table holding both
    variants side by side.

    Exact by default.  With ``approximate_above`` set, timestamps with more non-NULL values than
    that use ``percentile_approx`` (bounded memory for plants with very many sensors) and the
    others the exact median.  Both medians are taken in one grouping, and only then become rows."""
    gti = variants.where(F.col("kind") == "gti").select("plant_id", "kind", "sensor", "ts", "original", "avg")
    rows = available_readings(intervals, gti).select("plant_id", "ts", "original", "avg")
    slot = Window.partitionBy("plant_id", "ts")

    def median(name: str) -> Column:
        if approximate_above is None:
            return F.median(name)
        few = F.col(f"few_{name}")
        return F.coalesce(F.median(F.when(few, F.col(name))), F.percentile_approx(F.when(~few, F.col(name)), 0.5, accuracy))

    if approximate_above is not None:
        rows = rows.select("*", *[(F.count(n).over(slot) <= approximate_above).alias(f"few_{n}") for n in ("original", "avg")])
    medians = rows.groupBy("plant_id", "ts").agg(*[median(n).alias(n) for n in ("original", "avg")])
    both = F.explode(F.array(*[F.struct(F.lit(n).alias("variant"), F.col(n).alias("value")) for n in ("original", "avg")]))
    return (medians.select("plant_id", "ts", both.alias("v")).where(F.col("v.value").isNotNull())
            .select("plant_id", "v.variant", "ts", F.col("v.value").alias("reference_gti")))


def reference_gti(intervals: DataFrame, original: DataFrame, smoothed: DataFrame,
                  approximate_above: int | None = None, accuracy: int = 10000) -> DataFrame:
    """As :func:`reference_gti_from_variants`, from a table for each variant."""
    columns = ["plant_id", "kind", "sensor", "ts"]
    variants = (original.select(*columns, F.col("value").alias("original"))
                .unionByName(smoothed.select(*columns, F.col("value").alias("avg")), allowMissingColumns=True))
    return reference_gti_from_variants(intervals, variants, approximate_above, accuracy)
