"""Loss-model fits against numpy least squares and a planted polynomial."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackloss.functions.polynomial import evaluate_terms, terms_by_plant
from trackloss.operators import modelling

D0 = dt.date(2024, 1, 1)


def planted_rows(seed=0, n_days=60, noise=0.0):
    """Made-up loss rows for the test, from a planted polynomial plus optional noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for d in range(n_days):
        day = D0 + dt.timedelta(days=6 * d)
        csi = round(float(rng.uniform(0.2, 1.0)), 2)
        for a in range(-60, 61, 5):
            y = 2 + 10 * csi + 0.004 * csi * a * a - 0.02 * a + 3 * csi ** 3
            rows.append((1, day, csi, a, float(y + noise * rng.normal())))
    return rows


SCHEMA = "plant_id long, day date, csi double, angle int, loss_pct double"


def _fitted_values(spark, rows, terms_df):
    df = spark.createDataFrame(rows, SCHEMA).join(terms_by_plant(terms_df), "plant_id")
    return np.array([r.p for r in df.select(evaluate_terms(F.col("terms"), F.col("csi"), F.col("angle")).alias("p")).collect()])


@pytest.mark.parametrize("degree", [2, 3, 4])
def test_polynomial_fit_matches_lstsq(spark, degree):
    rows = planted_rows(noise=0.3)
    split = modelling.seasonal_split(spark.createDataFrame(rows, SCHEMA), test_months=())
    terms = modelling.polynomial_fit(split, degree=degree).drop("degree")
    x = np.array([[r[2] ** i * float(r[3]) ** j for i, j in modelling.monomials(degree)] for r in rows])
    y = np.array([r[4] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    ours = _fitted_values(spark, rows, terms)
    np.testing.assert_allclose(ours, x @ beta, rtol=1e-6, atol=1e-6)


def test_planted_polynomial_is_recovered(spark):
    rows = planted_rows()
    split = modelling.seasonal_split(spark.createDataFrame(rows, SCHEMA), test_months=())
    got = {(r.csi_power, r.angle_power): r.coef for r in modelling.polynomial_fit(split, degree=3).collect()}
    want = {(0, 0): 2.0, (1, 0): 10.0, (1, 2): 0.004, (0, 1): -0.02, (3, 0): 3.0}
    for k, v in got.items():
        assert abs(v - want.get(k, 0.0)) < 1e-6, (k, v)


def test_linear_fit_matches_lstsq_and_rank_deficiency(spark):
    rows = planted_rows(noise=0.5, n_days=20)
    split = modelling.seasonal_split(spark.createDataFrame(rows, SCHEMA), test_months=())
    got = {r.term: r.coef for r in modelling.linear_fit(split).collect()}
    x = np.array([[1.0, r[2], float(r[3])] for r in rows])
    beta, *_ = np.linalg.lstsq(x, np.array([r[4] for r in rows]), rcond=None)
    np.testing.assert_allclose([got["intercept"], got["csi"], got["angle"]], beta, rtol=1e-8)
    one_csi = [(1, D0, 0.5, a, float(a)) for a in range(-60, 61, 5)]
    split = modelling.seasonal_split(spark.createDataFrame(one_csi, SCHEMA), test_months=())
    assert modelling.linear_fit(split).count() == 0


def test_degree_selection_folds_and_choice(spark):
    rows = planted_rows(noise=0.05, n_days=30)
    split = modelling.seasonal_split(spark.createDataFrame(rows, SCHEMA), test_months=())
    folds = modelling.assign_folds(modelling.training_rows(split)).groupBy("fold").count().orderBy("fold").collect()
    sizes = [r["count"] for r in folds]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    best = modelling.degree_selection(split).first()
    assert best.degree == 3


def test_model_equation_text(spark):
    lin = spark.createDataFrame([(1, "intercept", 1.675), (1, "csi", 0.125), (1, "angle", -0.02)],
                                "plant_id long, term string, coef double")
    poly = spark.createDataFrame([(1, 0, 0, 2.0), (1, 1, 0, 10.0), (1, 0, 1, -0.02), (1, 2, 0, 0.0), (1, 1, 2, 0.004)],
                                 "plant_id long, csi_power int, angle_power int, coef double")
    got = {r.model: r.equation for r in modelling.model_equation(lin, poly).collect()}
    assert got["linear"] == "Estimated loss = (0.12 * CSI) + (-0.02 * Angle) + 1.68"
    assert got["polynomial"] == "Estimated loss = 2.00 + (10.00 * CSI) - (0.02 * Angle) + (0.00 * CSI * Angle^2) "
