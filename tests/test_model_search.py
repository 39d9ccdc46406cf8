"""The search over model families: a plant with a jump is served by a tree, a smooth one by a polynomial."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from trackloss.operators import losses, modelling


@pytest.fixture(scope="module")
def chosen(spark):
    """Made-up losses: plant 1 jumps at an angle and a csi, plant 2 is a polynomial."""
    rng, rows = np.random.default_rng(3), []
    for month, day, angle in itertools.product(range(1, 13), range(1, 11), range(-60, 61, 5)):
        csi = round(float(rng.uniform(0.1, 1)), 2)
        jump = (20.0 if angle > 22 else 3.0) + (9.0 if csi >= 0.6 and angle <= 22 else 0.0)
        for plant, loss in ((1, jump), (2, 2 + 5 * csi + 0.003 * csi * angle ** 2)):
            rows.append((plant, dt.date(2024, month, day), csi, angle, float(loss + rng.normal(0, 0.05))))
    table = spark.createDataFrame(rows, "plant_id long, day date, csi double, angle int, loss_pct double")
    split = modelling.seasonal_split(table).cache()
    return table, split, modelling.model_selection(split).cache()


def test_each_plant_gets_the_family_that_suits_it(chosen):
    best = {r.plant_id: r for r in chosen[2].groupBy("plant_id").agg(F.first("model").alias("model"), F.count("*").alias("n"),
                                                                     F.first("mean_cv_r2").alias("r2")).collect()}
    assert best[1].model == "RegressionTree" and best[1].n >= 3 and best[1].r2 > 0.99
    assert best[2].model in ("PolynomialRegression", "RidgeRegression") and best[2].r2 > 0.99


def test_saved_model_predicts_the_same(spark, chosen, tmp_path):
    table, split, model = chosen
    model.write.parquet(str(tmp_path / "model"))
    found = losses.predict_loss(table, spark.read.parquet(str(tmp_path / "model")))
    worst = found.where("plant_id = 1").agg(F.max(F.abs(F.col("loss_pct") - F.col("predicted")))).first()[0]
    assert found.count() == table.count() and worst < 0.5
    scores = {r.plant_id: r.r2 for r in modelling.regression_metrics(split, {"searched": model}).collect()}
    assert scores == {1: 1.0, 2: 1.0}
    missing = table.limit(1).withColumn("csi", F.lit(None).cast("double"))
    assert losses.predict_loss(missing, model).first().predicted is None


def test_leaves_cover_every_bin_once_and_hold_the_mean():
    rng = np.random.default_rng(0)
    n = rng.integers(0, 4, (101, 37)).astype(float)
    y = n * rng.normal(0, 1, n.shape)
    seen = np.zeros(n.shape)
    for c0, c1, a0, a1, mean in modelling.grow_tree(n, y, 5):
        seen[c0:c1, a0:a1] += 1
        assert n[c0:c1, a0:a1].sum() >= modelling.SMALLEST_LEAF
        assert mean == pytest.approx(y[c0:c1, a0:a1].sum() / n[c0:c1, a0:a1].sum())
    assert (seen == 1).all()
    assert modelling.grow_tree(np.zeros((3, 3)), np.zeros((3, 3)), 2) == [(0, 3, 0, 3, 0.0)]
