"""Report tables behind the dashboards: loss summaries, samples, timelines and overlays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloss.functions.numeric import round2
from trackloss.operators.joins import small

REPORT_ANGLES = (-60, 0, 60)
N_CSI_BINS = 10


def _two_decimals(x: F.Column) -> F.Column:
    """Text with two decimals, rounding the exact binary value half to even."""
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def _loss_stats() -> list[F.Column]:
    return [F.count(F.lit(1)).alias("n_rows"), F.min("loss_pct").alias("min_loss"),
            round2(F.avg("loss_pct")).alias("mean_loss"), F.max("loss_pct").alias("max_loss")]


def loss_by_csi_bin(losses: DataFrame) -> DataFrame:
    """Loss statistics at angles −60, 0 and 60 per CSI bin of width 0.1, empty bins kept.

    Bins are decided on the decimal value of csi (0.3 lies in [0.30, 0.40)); the last bin
    [0.90, 1.00] is closed."""
    rows = losses.where(F.col("angle").isin(*REPORT_ANGLES) & F.col("csi").between(0.0, 1.0))
    b = F.least(F.floor(F.col("csi").cast("decimal(20,10)") * 10), F.lit(N_CSI_BINS - 1)).cast("int")
    stats = rows.withColumn("b", b).groupBy("plant_id", "angle", "b").agg(*_loss_stats())
    frame = (losses.select("plant_id").distinct()
             .select("plant_id", F.explode(F.array(*[F.lit(a) for a in REPORT_ANGLES])).alias("angle"))
             .select("plant_id", "angle", F.explode(F.sequence(F.lit(0), F.lit(N_CSI_BINS - 1))).alias("b")))
    lo = F.col("b") / 10.0
    hi = (F.col("b") + 1) / 10.0
    label = F.concat(F.lit("["), _two_decimals(lo), F.lit(", "), _two_decimals(hi),
                     F.when(F.col("b") == N_CSI_BINS - 1, F.lit("]")).otherwise(F.lit(")")))
    return (frame.join(stats, ["plant_id", "angle", "b"], "left")
            .select("plant_id", F.col("angle").cast("int").alias("angle"), label.alias("bin"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                    "min_loss", "mean_loss", "max_loss"))


def loss_by_csi_quantile(losses: DataFrame, q: float = 0.1) -> DataFrame:
    """Loss statistics over CSI-sorted chunks of ceil(n·q) rows (the last possibly shorter).

    Rows are ordered by (csi, day, loss), NULL csi last.  A row's position is the number of
    rows before its (csi, day) group, from a running sum over the small per-(csi, day) count
    table, plus its rank inside the group, so no window holds a whole plant's rows."""
    pa = ["plant_id", "angle"]
    rows = (losses.where(F.col("angle").isin(*REPORT_ANGLES))
            .withColumn("ck", F.coalesce(F.col("csi"), F.lit(float("inf")))))
    groups = rows.groupBy(*pa, "ck", "day").agg(F.count(F.lit(1)).alias("ng"))
    running = (Window.partitionBy(*pa).orderBy("ck", "day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = groups.select(*pa, "ck", "day", (F.sum("ng").over(running) - F.col("ng")).alias("before"),
                            F.sum("ng").over(Window.partitionBy(*pa)).alias("n"))
    inner = F.row_number().over(Window.partitionBy(*pa, "ck", "day").orderBy("loss_pct"))
    size = F.ceil(F.col("n") * F.lit(float(q)))
    chunk = (F.floor((F.col("before") + inner - 1) / size) + 1).cast("int")
    placed = rows.join(offsets, pa + ["ck", "day"]).withColumn("chunk", chunk)
    agg = (placed.groupBy(*pa, "chunk")
           .agg(F.min("csi").alias("lo"), F.max("csi").alias("hi"), *_loss_stats()))
    label = F.concat(F.lit("["), _two_decimals(F.col("lo")), F.lit(", "), _two_decimals(F.col("hi")), F.lit("]"))
    return agg.select("plant_id", F.col("angle").cast("int").alias("angle"), "chunk", label.alias("bin"),
                      F.col("n_rows").cast("bigint").alias("n_rows"), "min_loss", "mean_loss", "max_loss")


def sample_day_profiles(losses: DataFrame, seed: int = 42, clear_above: float = 0.9,
                        cloudy_below: float = 0.4) -> DataFrame:
    """One seeded random clear day and one cloudy day per plant, with all their loss rows.

    Each candidate day gets a seeded hash; the smallest hash wins, which draws uniformly and
    deterministically without sorting or collecting the candidates."""
    clear = losses.where(F.col("csi") > clear_above).select("plant_id", "day", F.lit("clear").alias("sample"))
    cloudy = losses.where(F.col("csi") < cloudy_below).select("plant_id", "day", F.lit("cloudy").alias("sample"))
    cands = clear.unionByName(cloudy).distinct()
    h = F.xxhash64(F.lit(seed), F.col("plant_id"), F.col("day"), F.col("sample"))
    picked = (cands.groupBy("plant_id", "sample").agg(F.min(F.struct(h.alias("h"), F.col("day"))).alias("p"))
              .select("plant_id", "sample", F.col("p.day").alias("day")))
    return (small(picked).join(losses, ["plant_id", "day"])
            .select("plant_id", "sample", "day", "csi", "angle", "loss_pct",
                    (F.col("loss_pct") > 0).alias("is_loss")))


def loss_at_csi_levels(losses: DataFrame, levels: tuple[float, ...] = (0.3, 0.5, 0.7, 1.0)) -> DataFrame:
    """Rows whose csi rounds (half to even, one decimal) to one of the levels."""
    level = F.rint(F.col("csi") * 10.0) / 10.0
    return (losses.withColumn("level", level).where(F.col("level").isin(*levels))
            .select("plant_id", "level", "day", F.date_format("day", "dd/MM/yyyy").alias("date_label"),
                    "angle", "loss_pct", (F.col("loss_pct") > 0).alias("is_loss")))


def daily_outage_loss(outage: DataFrame) -> DataFrame:
    zero = F.lit(0.0)
    return (outage.groupBy("plant_id", "day")
            .agg(F.min("csi").alias("csi"),
                 F.coalesce(F.sum("unavailable_pct"), zero).alias("unavailable_pct"),
                 F.coalesce(F.sum("outage_loss_pct"), zero).alias("outage_loss_pct"),
                 F.count(F.lit(1)).alias("n_records")))


def outage_summary(daily: DataFrame) -> DataFrame:
    """Mean daily outage loss and unavailability per calendar month and over all days."""
    d = daily.withColumn("month", F.month("day"))
    return (d.rollup("plant_id", "month")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 round2(F.avg("outage_loss_pct")).alias("mean_loss"),
                 round2(F.avg("unavailable_pct")).alias("mean_unavailable"))
            .where(F.col("plant_id").isNotNull())
            .select("plant_id", F.col("month").cast("int").alias("month"), "n_days", "mean_loss",
                    "mean_unavailable"))


def sensor_availability_summary(status: DataFrame) -> DataFrame:
    s = status.withColumn("month", F.trunc("day", "month"))
    return (s.groupBy("plant_id", "kind", "sensor", "month")
            .agg(F.count(F.lit(1)).alias("n_half_days"),
                 F.count_if(F.col("status") == "available").alias("n_available"),
                 F.count_if(F.col("status") == "stow").alias("n_stow"),
                 F.count_if(F.col("status") == "unavailable").alias("n_unavailable")))


def approx_loss_quantiles(losses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of loss per plant and angle (bounded-memory sketch per group)."""
    ps = [round(0.1 * k, 1) for k in range(1, 10)]
    q = (losses.where(F.col("loss_pct").isNotNull()).groupBy("plant_id", "angle")
         .agg(F.percentile_approx("loss_pct", ps, accuracy).alias("qs")))
    return q.select("plant_id", "angle", F.posexplode("qs").alias("i", "loss_q")).select(
        "plant_id", "angle", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"), "loss_q")


def report_range(extent: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Per plant date range: the given dates, else the last week of data."""
    return extent.select("plant_id",
                         (F.lit(date_from).cast("date") if date_from else F.to_date("default_from")).alias("d0"),
                         (F.lit(date_to).cast("date") if date_to else F.to_date("default_to")).alias("d1"))


def irradiance_overlay(smoothed: DataFrame, reference: DataFrame, clearsky_df: DataFrame,
                       extent: DataFrame, plants: list[int] | None = None,
                       date_from=None, date_to=None) -> DataFrame:
    """Every gti sensor, the reference irradiance, GHI and clear-sky over a date range."""
    series = (smoothed.where(F.col("kind").isin("gti", "ghi")).select("plant_id", F.col("sensor").alias("series"), "ts", "value")
              .unionByName(reference.where(F.col("variant") == "avg")
                           .select("plant_id", F.lit("reference_gti").alias("series"), "ts",
                                   F.col("reference_gti").alias("value")))
              .unionByName(clearsky_df.select("plant_id", F.lit("clearsky").alias("series"), "ts",
                                              F.col("clearsky_ghi").alias("value"))))
    rng = report_range(extent, date_from, date_to)
    if plants is not None:
        rng = rng.where(F.col("plant_id").isin(*plants))
    j = series.join(small(rng), "plant_id")
    return (j.where(F.to_date("ts").between(F.col("d0"), F.col("d1")))
            .select("plant_id", "series", "ts", "value"))


def status_timeline(intervals: DataFrame, extent: DataFrame, date_from=None, date_to=None) -> DataFrame:
    rng = report_range(extent, date_from, date_to)
    j = intervals.join(small(rng), "plant_id").where(F.col("day").between(F.col("d0"), F.col("d1")))
    fmt = "yyyy-MM-dd HH:mm:ss"
    desc = F.concat(F.col("sensor"), F.lit(" <br>"), F.date_format("start_ts", fmt), F.lit(" - "),
                    F.date_format("end_ts", fmt), F.lit(" <br>"), F.col("status"))
    return (j.select("plant_id", "sensor", "status", "start_ts", "end_ts", desc.alias("description"))
            .orderBy("plant_id", "sensor", "start_ts"))


# Equivalent SQL (DuckDB) over the stored loss table; compared with the Spark jobs in the tests.
_R2 = "(round_even(({x}) * 100, 0) / 100 + 0.0)"

LOSS_BY_CSI_BIN_SQL = f"""
WITH r AS (SELECT plant_id, angle, loss_pct,
             least(floor(CAST(csi AS DECIMAL(20, 10)) * 10), 9)::INT AS b
           FROM loss_archive WHERE angle IN (-60, 0, 60) AND csi BETWEEN 0 AND 1),
frame AS (SELECT plant_id, a AS angle, b FROM (SELECT DISTINCT plant_id FROM loss_archive),
          (VALUES (-60), (0), (60)) x(a), range(10) y(b)),
s AS (SELECT plant_id, angle, b, count(*) AS n, min(loss_pct) AS mn, avg(loss_pct) AS av, max(loss_pct) AS mx
      FROM r GROUP BY ALL)
SELECT frame.plant_id, frame.angle,
  '[' || printf('%.2f', frame.b / 10) || ', ' || printf('%.2f', (frame.b + 1) / 10)
      || CASE WHEN frame.b = 9 THEN ']' ELSE ')' END AS bin,
  coalesce(s.n, 0) AS n_rows, s.mn AS min_loss, {_R2.format(x='s.av')} AS mean_loss, s.mx AS max_loss
FROM frame LEFT JOIN s USING (plant_id, angle, b)
"""

LOSS_BY_CSI_QUANTILE_SQL = f"""
WITH r AS (SELECT plant_id, angle, csi, loss_pct,
             row_number() OVER (PARTITION BY plant_id, angle ORDER BY csi NULLS LAST, day, loss_pct) AS rn,
             ceil(count(*) OVER (PARTITION BY plant_id, angle) * 0.1) AS size
           FROM loss_archive WHERE angle IN (-60, 0, 60))
SELECT plant_id, angle, CAST(floor((rn - 1) / size) + 1 AS INT) AS chunk,
  '[' || printf('%.2f', min(csi)) || ', ' || printf('%.2f', max(csi)) || ']' AS bin,
  count(*) AS n_rows, min(loss_pct) AS min_loss, {_R2.format(x='avg(loss_pct)')} AS mean_loss, max(loss_pct) AS max_loss
FROM r GROUP BY plant_id, angle, chunk
"""

LOSS_AT_CSI_LEVELS_SQL = """
SELECT plant_id, round_even(csi * 10, 0) / 10 AS level, day, strftime(day, '%d/%m/%Y') AS date_label,
       angle, loss_pct, loss_pct > 0 AS is_loss
FROM loss_archive WHERE round_even(csi * 10, 0) / 10 IN (0.3, 0.5, 0.7, 1.0)
"""


DAILY_OUTAGE_LOSS_SQL_TEMPLATE = """
SELECT plant_id, day, min(csi) AS csi, coalesce(sum(unavailable_pct), 0.0) AS unavailable_pct,
       coalesce(sum(outage_loss_pct), 0.0) AS outage_loss_pct, count(*) AS n_records
FROM ({outage}) GROUP BY plant_id, day
"""

OUTAGE_SUMMARY_SQL_TEMPLATE = f"""
WITH d AS ({{daily}})
SELECT plant_id, CAST(month(day) AS INT) AS month, count(*) AS n_days,
       {_R2.format(x='avg(outage_loss_pct)')} AS mean_loss, {_R2.format(x='avg(unavailable_pct)')} AS mean_unavailable
FROM d GROUP BY plant_id, month(day)
UNION ALL
SELECT plant_id, NULL, count(*), {_R2.format(x='avg(outage_loss_pct)')}, {_R2.format(x='avg(unavailable_pct)')}
FROM d GROUP BY plant_id
"""
