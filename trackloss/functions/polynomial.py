"""Loss models as term tables: ``loss = Σ coef · csi^csi_power · angle^angle_power``.

A term can be limited to a region by the columns of ``BOUNDS`` (lower ends belong to it, upper ones do
not; NULL is unbounded).  The leaves of a regression tree are constant terms, each in a region of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BOUNDS = ("csi_from", "csi_below", "angle_from", "angle_below")


def bounded(terms: DataFrame) -> bool:
    """Whether the term table can hold terms that are limited to a region."""
    return set(BOUNDS) <= set(terms.columns)


def terms_by_plant(terms: DataFrame, keys: tuple[str, ...] = ("plant_id",)) -> DataFrame:
    """One row per plant (or ``keys``) with its terms packed as ``array<struct<cp, ap, coef, …>>``."""
    fields = [F.col("csi_power").cast("int").alias("cp"), F.col("angle_power").cast("int").alias("ap"), F.col("coef").cast("double").alias("coef")]
    if bounded(terms):
        fields += [F.col(c).cast("double").alias(c) for c in BOUNDS]
    return terms.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("terms"))


def evaluate_terms(terms: Column, csi: Column, angle: Column, regions: bool = False) -> Column:
    """Σ coef·csi^i·angle^j over packed terms; 0^0 = 1, the angle is a signed number.

    With ``regions`` only the terms count whose region the point lies in.  NULL when csi, angle or the
    term array is NULL."""
    c = csi.cast("double")
    a = angle.cast("double")

    def value(t: Column) -> Column:
        own = t["coef"] * F.pow(c, t["cp"].cast("double")) * F.pow(a, t["ap"].cast("double"))
        if not regions:
            return own
        outside = (c < t["csi_from"]) | (c >= t["csi_below"]) | (a < t["angle_from"]) | (a >= t["angle_below"])
        return F.when(F.coalesce(outside, F.lit(False)), F.lit(0.0)).otherwise(own)

    total = F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + value(t))
    return F.when(c.isNull() | a.isNull() | terms.isNull(), F.lit(None).cast("double")).otherwise(total)
