"""Which loss equation a plant should use: its configured one, a fresh fit, or one learned from other plants."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.functions.polynomial import evaluate_terms
from trackloss.operators.joins import small
from trackloss.operators.modelling import _solve, _system, _to_plain_terms, moment_sums, monomials, training_rows

TERM = ["csi_power", "angle_power"]


def held_out_errors(split_rows: DataFrame, terms: DataFrame, by: list[str]) -> DataFrame:
    """``rmse`` of each model (``by``: plant_id and further columns of ``terms``) over its plant's test rows."""
    models = terms.groupBy(*by).agg(F.collect_list(F.struct(
        F.col("csi_power").alias("cp"), F.col("angle_power").alias("ap"), "coef")).alias("terms"))
    test = split_rows.where(F.col("split") == "test").select("plant_id", "csi", "angle", "loss_pct")
    error = F.col("loss_pct") - evaluate_terms(F.col("terms"), F.col("csi"), F.col("angle"))
    return test.join(small(models), "plant_id").groupBy(*by).agg(F.sqrt(F.avg(error * error)).alias("rmse"))


def better_equations(split_rows: DataFrame, configured: DataFrame, fitted: DataFrame) -> DataFrame:
    """Terms of the equation, configured or fitted, with the smaller error on each plant's held-out months.

    The configured one stays on a tie and where there is nothing to judge by.  Coefficients of a term that
    is configured twice are added up."""
    own = configured.groupBy("plant_id", *TERM).agg(F.sum("coef").alias("coef")).withColumn("source", F.lit("configured"))
    both = own.unionByName(fitted.select("plant_id", *TERM, "coef", F.lit("fitted").alias("source"))).checkpoint(eager=True)
    errors = held_out_errors(split_rows, both, ["plant_id", "source"])
    rated = both.select("plant_id", "source").distinct().join(small(errors.checkpoint(eager=True)), ["plant_id", "source"], "left")
    # The order of the names settles ties.
    place = F.struct(F.col("rmse").isNull().alias("unrated"), "rmse", "source")
    best = rated.groupBy("plant_id").agg(F.min(place).alias("best")).select("plant_id", "best.source", "best.rmse")
    return both.join(small(best), ["plant_id", "source"]).select("plant_id", *TERM, "coef", "source", "rmse")


def shared_equations(split_rows: DataFrame, plants: DataFrame, degree: int = 3) -> DataFrame:
    """For every plant of ``plants`` a polynomial fitted to the training rows of all other plants together.

    The sums over all plants less the plant's own are those over the others, so one pass over the rows
    serves every plant.  Csi and angle are scaled by their ranges rather than by the data, so that a
    plant's own rows have no part in its equation.  ``rmse`` is the error on the plant's own test rows."""
    if not 2 <= degree <= 4:
        raise ValueError("degree must be 2, 3 or 4")
    used = training_rows(split_rows).where(F.col("csi").isNotNull() & F.col("angle").isNotNull() & F.col("loss_pct").isNotNull())
    scaled = used.select("plant_id", (F.col("csi") * 2.0 - 1.0).alias("u"), (F.col("angle") / 60.0).alias("v"), F.col("loss_pct").alias("y"))
    own = moment_sums(scaled, ["plant_id"], degree).checkpoint(eager=True)
    names = [c for c in own.columns if c != "plant_id"]
    total = own.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in names]).first().asDict()
    terms = monomials(degree)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                others = {c: total[c] - row[c] for c in names}
                beta = _solve(*_system(others, terms), others["n"])
                if beta is not None:
                    out += [(row["plant_id"], *powers, c) for powers, c in _to_plain_terms(beta, terms, 0.5, 0.5, 0.0, 60.0).items()]
            yield pd.DataFrame(out, columns=["plant_id", *TERM, "coef"])

    all_plants = plants.select("plant_id").distinct().join(own, "plant_id", "left").fillna(0.0, names)
    fitted = all_plants.mapInPandas(solve, "plant_id long, csi_power int, angle_power int, coef double").checkpoint(eager=True)
    errors = held_out_errors(split_rows, fitted, ["plant_id"])
    return fitted.join(small(errors.checkpoint(eager=True)), "plant_id", "left")


def fill_gaps(terms: DataFrame, shared: DataFrame) -> DataFrame:
    """``terms`` and, for plants that have none, those of ``shared``."""
    columns = ["plant_id", *TERM, "coef"]
    known = terms.select("plant_id").distinct()
    return terms.select(*columns).unionByName(shared.join(small(known), "plant_id", "left_anti").select(*columns))
