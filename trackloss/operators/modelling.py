"""Loss models per plant: outlier fences, seasonal split, least-squares fits, cross-validated
degree choice, a small model search, scores and readable equations.

Fits never ship a plant's rows anywhere.  Each plant's training rows are reduced by Spark to
moment sums of standardised monomials (a partial aggregate before the shuffle, so the cost is
one pass whatever the plant's size); a grouped pandas step then solves the tiny normal
equations per plant and converts the coefficients back to plain ``csi^i · angle^j`` terms.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackloss.functions.numeric import round2
from trackloss.functions.polynomial import BOUNDS, bounded, evaluate_terms, terms_by_plant
from trackloss.operators.joins import small

LOSS_COLUMNS = ["plant_id", "day", "csi", "angle", "loss_pct"]
DEFAULT_TEST_MONTHS = (2, 4, 7, 10)
MAX_DEGREE = 4
N_FOLDS = 5


def monomials(degree: int) -> list[tuple[int, int]]:
    """(csi power, angle power) in degree order, falling csi power within a degree."""
    return [(i, total - i) for total in range(degree + 1) for i in range(total, -1, -1)]


# -- outliers and split ----------------------------------------------------------------------
def iqr_filter(losses: DataFrame, columns: tuple[str, ...] = ("csi", "angle", "loss_pct"),
               k: float = 2.0) -> DataFrame:
    """Per plant, keep rows inside [round(q1 − k·IQR, 2), round(q3 + k·IQR, 2)] for each column in
    turn, each on the rows kept so far.  Exact quartiles with linear interpolation; Spark's
    exact percentile keeps one counter per distinct value, so memory follows the few distinct
    values of these columns, not the row count."""
    kept = losses.select(*LOSS_COLUMNS)
    for c in columns:
        q = (kept.where(F.col(c).isNotNull()).groupBy("plant_id")
             .agg(F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("q")))
        iqr = F.col("q")[1] - F.col("q")[0]
        fences = q.select("plant_id", round2(F.col("q")[0] - k * iqr).alias("lo"),
                          round2(F.col("q")[1] + k * iqr).alias("hi"))
        kept = (kept.join(small(fences), "plant_id")
                .where((F.col(c) >= F.col("lo")) & (F.col(c) <= F.col("hi")))
                .select(*LOSS_COLUMNS))
    return kept


def seasonal_split(rows: DataFrame, test_months: tuple[int, ...] = DEFAULT_TEST_MONTHS) -> DataFrame:
    split = F.when(F.month("day").isin(*test_months), F.lit("test")).otherwise(F.lit("train"))
    return rows.select(*LOSS_COLUMNS, split.alias("split"))


# -- moments and solves ----------------------------------------------------------------------
def _standardisers(train: DataFrame) -> DataFrame:
    return (train.groupBy("plant_id")
            .agg(F.avg("csi").alias("mc"), F.stddev_pop("csi").alias("sc"),
                 F.avg(F.col("angle").cast("double")).alias("ma"),
                 F.stddev_pop(F.col("angle").cast("double")).alias("sa")))


def _std_scale(col: str) -> F.Column:
    return F.when(F.col(col) > 0, F.col(col)).otherwise(F.lit(1.0))


def _moments(train: DataFrame, by: list[str], degree: int) -> DataFrame:
    """Σ u^p·v^q (p+q ≤ 2·degree), Σ y·u^p·v^q (p+q ≤ degree), Σy², n per group, where u and v
    are the plant-standardised csi and angle."""
    st = _standardisers(train)
    r = (train.where(F.col("csi").isNotNull() & F.col("angle").isNotNull() & F.col("loss_pct").isNotNull())
         .join(st, "plant_id")
         .select(*by, ((F.col("csi") - F.col("mc")) / _std_scale("sc")).alias("u"),
                 ((F.col("angle") - F.col("ma")) / _std_scale("sa")).alias("v"),
                 F.col("loss_pct").alias("y")))
    return moment_sums(r, by, degree).join(st, "plant_id")


def moment_sums(rows: DataFrame, by: list[str], degree: int) -> DataFrame:
    """Per group the sums that a least-squares polynomial of ``y`` in ``u`` and ``v`` needs; they add up."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    for p, q in monomials(2 * degree):
        aggs.append(F.sum(F.pow("u", p) * F.pow("v", q)).alias(f"m_{p}_{q}"))
    for p, q in monomials(degree):
        aggs.append(F.sum(F.col("y") * F.pow("u", p) * F.pow("v", q)).alias(f"b_{p}_{q}"))
    return rows.groupBy(*by).agg(*aggs)


def _solve(g: np.ndarray, b: np.ndarray, n: float, ridge: float = 0.0) -> np.ndarray | None:
    k = len(b)
    if n < k:
        return None
    eig = np.linalg.eigvalsh(g)
    if eig[0] <= max(eig[-1], 1e-300) * 1e-12:
        return None
    if ridge:
        g = g + ridge * n * np.diag([0.0] + [1.0] * (k - 1))
    return np.linalg.solve(g, b)


def _to_plain_terms(beta: np.ndarray, terms: list[tuple[int, int]], mc, sc, ma, sa) -> dict:
    """Coefficients of Σ β·u^p·v^q as coefficients of plain csi^r·angle^s."""
    sc = sc if sc and sc > 0 else 1.0
    sa = sa if sa and sa > 0 else 1.0
    out: dict[tuple[int, int], float] = {}
    for coef, (p, q) in zip(beta, terms):
        for r in range(p + 1):
            cr = comb(p, r) * (-mc) ** (p - r) / sc ** p
            for s in range(q + 1):
                cs = comb(q, s) * (-ma) ** (q - s) / sa ** q
                out[(r, s)] = out.get((r, s), 0.0) + coef * cr * cs
    return out


def _system(row, terms):
    g = np.array([[row[f"m_{a[0] + b[0]}_{a[1] + b[1]}"] for b in terms] for a in terms], dtype=float)
    v = np.array([row[f"b_{p}_{q}"] for p, q in terms], dtype=float)
    return g, v


COEF_SCHEMA = T.StructType([
    T.StructField("plant_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("degree", T.IntegerType()), T.StructField("ridge", T.DoubleType()),
    T.StructField("fold", T.IntegerType()), T.StructField("csi_power", T.IntegerType()),
    T.StructField("angle_power", T.IntegerType()), T.StructField("coef", T.DoubleType())])


def _fit_all(moments: DataFrame, specs: list[tuple[str, int, float]], with_folds: bool) -> DataFrame:
    """Solve every (model, degree, ridge) spec per plant: on all training rows (fold −1) and,
    with folds, once per held-out fold (moments of the other folds)."""
    def solve_plant(pdf: pd.DataFrame) -> pd.DataFrame:
        plant = int(pdf["plant_id"].iloc[0])
        stats = pdf.iloc[0]
        mc, sc, ma, sa = (float(stats[c]) if pd.notna(stats[c]) else 0.0 for c in ("mc", "sc", "ma", "sa"))
        total = pdf.drop(columns=["plant_id", "fold"] if "fold" in pdf else ["plant_id"]).sum(numeric_only=True)
        cases = [(-1, total)]
        if with_folds:
            for _, fold_row in pdf.iterrows():
                rest = total - fold_row.drop(labels=["plant_id", "fold"])
                cases.append((int(fold_row["fold"]), rest))
        out = []
        for model, degree, ridge in specs:
            terms = monomials(degree)
            for fold, mom in cases:
                g, v = _system(mom, terms)
                beta = _solve(g, v, float(mom["n"]), ridge)
                if beta is None:
                    continue
                for (r, s), c in _to_plain_terms(beta, terms, mc, sc, ma, sa).items():
                    out.append((plant, model, degree, ridge, fold, r, s, float(c)))
        return pd.DataFrame(out, columns=COEF_SCHEMA.fieldNames())

    return moments.groupBy("plant_id").applyInPandas(solve_plant, COEF_SCHEMA)


def training_rows(split_rows: DataFrame) -> DataFrame:
    return split_rows.where(F.col("split") == "train").select(*LOSS_COLUMNS)


def linear_fit(split_rows: DataFrame) -> DataFrame:
    """OLS of loss on csi and angle with an intercept; terms intercept, csi, angle."""
    train = training_rows(split_rows)
    coefs = _fit_all(_moments(train, ["plant_id"], 1), [("linear", 1, 0.0)], with_folds=False)
    name = (F.when((F.col("csi_power") == 0) & (F.col("angle_power") == 0), F.lit("intercept"))
            .when(F.col("csi_power") == 1, F.lit("csi")).otherwise(F.lit("angle")))
    return coefs.where(F.col("fold") == -1).select("plant_id", name.alias("term"), "coef")


def assign_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Contiguous folds over each plant's rows ordered by (day, angle), larger folds first.

    The global row position is a per-day offset (a running count over the plant's days, a
    small table) plus the rank within the day, so no window ever holds a whole plant."""
    per_day = train.groupBy("plant_id", "day").agg(F.count(F.lit(1)).alias("nd"))
    w = Window.partitionBy("plant_id").orderBy("day")
    offsets = per_day.select("plant_id", "day",
                             (F.sum("nd").over(w) - F.col("nd")).alias("offset"),
                             F.sum("nd").over(Window.partitionBy("plant_id")).alias("n"))
    within = F.row_number().over(Window.partitionBy("plant_id", "day")
                                 .orderBy("angle", "csi", "loss_pct")) - 1
    r = train.join(offsets, ["plant_id", "day"]).withColumn("idx", F.col("offset") + within)
    q = F.floor(F.col("n") / n_folds)
    rem = F.col("n") % n_folds
    big = rem * (q + 1)
    fold = F.when(F.col("idx") < big, F.floor(F.col("idx") / (q + 1))).otherwise(
        rem + F.floor((F.col("idx") - big) / F.when(q > 0, q)))
    return r.select(*LOSS_COLUMNS, "n", fold.cast("int").alias("fold"))


def cross_validate(split_rows: DataFrame, specs: list[tuple[str, int, float]], tree_depths: tuple[int, ...] = ()) -> DataFrame:
    """Mean held-out R² over five contiguous folds for each spec and tree depth, per plant."""
    folded = assign_folds(training_rows(split_rows)).where(F.col("n") >= N_FOLDS)
    top = max(d for _, d, _ in specs)
    coefs = _fit_all(_moments(folded, ["plant_id", "fold"], top), specs, with_folds=True)
    if tree_depths:
        coefs = coefs.unionByName(fit_trees(folded, tree_depths), allowMissingColumns=True)
    packed = terms_by_plant(coefs.where(F.col("fold") >= 0), ("plant_id", "model", "degree", "ridge", "fold"))
    fold_mean = F.avg("loss_pct").over(Window.partitionBy("plant_id", "fold"))
    rows = folded.select(*LOSS_COLUMNS, "fold", fold_mean.alias("ybar"))
    scored = rows.join(small(packed), ["plant_id", "fold"])
    err = F.col("loss_pct") - evaluate_terms(F.col("terms"), F.col("csi"), F.col("angle"), bounded(coefs))
    per_fold = (scored.groupBy("plant_id", "model", "degree", "ridge", "fold")
                .agg(F.sum(err * err).alias("sse"), F.sum((F.col("loss_pct") - F.col("ybar")) ** 2).alias("sst")))
    r2 = 1.0 - F.col("sse") / F.when(F.col("sst") > 0, F.col("sst"))
    return (per_fold.groupBy("plant_id", "model", "degree", "ridge")
            .agg(F.avg(r2).alias("mean_cv_r2"), F.count(F.lit(1)).alias("n_folds")))


def degree_selection(split_rows: DataFrame, degrees: tuple[int, ...] = (2, 3, 4)) -> DataFrame:
    cv = cross_validate(split_rows, [("polynomial", d, 0.0) for d in degrees])
    best = F.row_number().over(Window.partitionBy("plant_id")
                               .orderBy(F.col("mean_cv_r2").desc_nulls_last(), "degree"))
    return (cv.where(F.col("mean_cv_r2").isNotNull()).withColumn("rk", best).where(F.col("rk") == 1)
            .select("plant_id", "degree", "mean_cv_r2"))


def polynomial_fit(split_rows: DataFrame, degree: int | None = None) -> DataFrame:
    """Least-squares polynomial per plant as a term table (csi_power, angle_power, coef).

    ``degree=None`` uses each plant's cross-validated degree."""
    train = training_rows(split_rows)
    if degree is not None:
        specs = [("polynomial", degree, 0.0)]
        coefs = _fit_all(_moments(train, ["plant_id"], degree), specs, with_folds=False)
        return coefs.where(F.col("fold") == -1).select("plant_id", "csi_power", "angle_power", "coef",
                                                       "degree")
    chosen = degree_selection(split_rows).select("plant_id", F.col("degree").alias("chosen"))
    specs = [("polynomial", d, 0.0) for d in (2, 3, 4)]
    coefs = _fit_all(_moments(train, ["plant_id"], MAX_DEGREE), specs, with_folds=False)
    return (coefs.where(F.col("fold") == -1).join(chosen, "plant_id")
            .where(F.col("degree") == F.col("chosen"))
            .select("plant_id", "csi_power", "angle_power", "coef", "degree"))


def linear_terms(linear: DataFrame) -> DataFrame:
    cp = F.when(F.col("term") == "csi", 1).otherwise(0)
    ap = F.when(F.col("term") == "angle", 1).otherwise(0)
    return linear.select("plant_id", cp.alias("csi_power"), ap.alias("angle_power"), "coef")


def regression_metrics(split_rows: DataFrame, models: dict[str, DataFrame]) -> DataFrame:
    """Held-out R² and RMSE per plant and model (term tables keyed by model name)."""
    test = split_rows.where(F.col("split") == "test").select(*LOSS_COLUMNS)
    out = None
    for name, terms in models.items():
        packed = terms_by_plant(terms)
        rows = test.join(small(packed), "plant_id")
        pred = evaluate_terms(F.col("terms"), F.col("csi"), F.col("angle"), bounded(terms))
        ybar = F.avg("loss_pct").over(Window.partitionBy("plant_id"))
        scored = rows.select("plant_id", "loss_pct", (F.col("loss_pct") - pred).alias("e"), ybar.alias("ybar"))
        m = (scored.groupBy("plant_id")
             .agg(F.sum(F.col("e") ** 2).alias("sse"), F.sum((F.col("loss_pct") - F.col("ybar")) ** 2).alias("sst"),
                  F.avg(F.col("e") ** 2).alias("mse"), F.count(F.lit(1)).alias("n_test"))
             .select("plant_id", F.lit(name).alias("model"),
                     round2(1.0 - F.col("sse") / F.when(F.col("sst") != 0, F.col("sst"))).alias("r2"),
                     round2(F.sqrt("mse")).alias("rmse"), "n_test"))
        out = m if out is None else out.unionByName(m)
    return out


def _term_name(cp: F.Column, ap: F.Column) -> F.Column:
    def part(name, p):
        return F.when(p == 1, F.lit(name)).when(p > 1, F.concat(F.lit(name + "^"), p.cast("string")))
    return F.concat_ws(" * ", part("CSI", cp), part("Angle", ap))


def _num(x: F.Column) -> F.Column:
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def model_equation(linear: DataFrame | None, polynomial: DataFrame | None) -> DataFrame:
    """Readable equations with two-decimal coefficients (exact binary value, half to even)."""
    parts = []
    if linear is not None:
        lin = (linear.groupBy("plant_id")
               .agg(F.max(F.when(F.col("term") == "csi", F.col("coef"))).alias("a"),
                    F.max(F.when(F.col("term") == "angle", F.col("coef"))).alias("b"),
                    F.max(F.when(F.col("term") == "intercept", F.col("coef"))).alias("c")))
        parts.append(lin.select("plant_id", F.lit("linear").alias("model"), F.concat(
            F.lit("Estimated loss = ("), _num(F.col("a")), F.lit(" * CSI) + ("), _num(F.col("b")),
            F.lit(" * Angle) + "), _num(F.col("c"))).alias("equation")))
    if polynomial is not None:
        is_const = (F.col("csi_power") == 0) & (F.col("angle_power") == 0)
        text = F.concat(F.when(F.col("coef") >= 0, F.lit("+")).otherwise(F.lit("-")), F.lit(" ("),
                        _num(F.abs(F.col("coef"))), F.lit(" * "), _term_name(F.col("csi_power"), F.col("angle_power")),
                        F.lit(") "))
        key = F.struct((F.col("csi_power") + F.col("angle_power")).alias("d"), (-F.col("csi_power")).alias("c"), text.alias("t"))
        poly = (polynomial.groupBy("plant_id")
                .agg(F.max(F.when(is_const, F.col("coef"))).alias("c0"),
                     F.array_sort(F.collect_list(F.when(~is_const & (F.col("coef") != 0), key))).alias("ts")))
        parts.append(poly.select("plant_id", F.lit("polynomial").alias("model"), F.concat(
            F.lit("Estimated loss = "), _num(F.coalesce(F.col("c0"), F.lit(0.0))), F.lit(" "),
            F.array_join(F.transform("ts", lambda x: x["t"]), "")).alias("equation")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def model_leaderboard(metrics: DataFrame, degrees: DataFrame | None = None,
                      searched: DataFrame | None = None) -> DataFrame:
    name = F.when(F.col("model") == "linear", F.lit("LinearRegression")).otherwise(F.lit("PolynomialRegression"))
    m = metrics
    if degrees is not None:
        m = m.join(degrees.select("plant_id", F.col("degree").alias("chosen")), "plant_id", "left")
    else:
        m = m.withColumn("chosen", F.lit(None).cast("int"))
    board = m.select("plant_id", name.alias("model"),
                     F.when(F.col("model") == "polynomial", F.col("chosen")).cast("int").alias("degree"),
                     "r2", "rmse")
    if searched is not None:
        board = board.unionByName(searched.select("plant_id", "model", "degree", "r2", "rmse"))
    return board


def equation_accuracy(predicted: DataFrame) -> DataFrame:
    """100 minus the mean absolute error (each error rounded to 2 decimals) per plant."""
    e = round2(F.abs(F.col("loss_pct") - F.col("predicted")))
    used = predicted.where(F.col("loss_pct").isNotNull() & F.col("predicted").isNotNull())
    return (used.groupBy("plant_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), (100.0 - round2(F.avg(e))).alias("accuracy")))


# -- model search ----------------------------------------------------------------------------
SEARCH_GRID: list[tuple[str, int, float]] = (
    [("LinearRegression", 1, 0.0)]
    + [("PolynomialRegression", d, 0.0) for d in (2, 3, 4)]
    + [("RidgeRegression", d, a) for d in (2, 3, 4) for a in (1e-4, 1e-3, 1e-2, 1e-1)]
)


TREE_DEPTHS = (2, 3, 4, 6)
#: Histogram of a plant: bins of 0.01 csi and 5 degrees; what lies beyond belongs to the outer bins.
CSI_BINS, ANGLE_BINS, ANGLE_STEP = 101, 37, 5.0
SMALLEST_LEAF = 10


def grow_tree(n: np.ndarray, y: np.ndarray, depth: int) -> list[tuple[int, int, int, int, float]]:
    """Leaves of a regression tree as half-open ranges of bins and their mean.

    ``n`` and ``y`` hold the number of rows and their sum per bin of csi and angle.  Every split cuts a
    rectangle of bins where that lowers the squared error most; leaves keep ``SMALLEST_LEAF`` rows."""
    def split(c0: int, c1: int, a0: int, a1: int, left: int) -> list[tuple[int, int, int, int, float]]:
        own_n, own_y = n[c0:c1, a0:a1], y[c0:c1, a0:a1]
        rows, total = own_n.sum(), own_y.sum()
        best, cut = 1e-9 * abs(total), None
        for axis in (0, 1) if left else ():
            below_n, below_y = (np.cumsum(v.sum(axis=1 - axis))[:-1] for v in (own_n, own_y))
            fits = (below_n >= SMALLEST_LEAF) & (rows - below_n >= SMALLEST_LEAF)
            if fits.any():
                above_n = np.where(fits, rows - below_n, 1)
                gain = np.where(fits, below_y ** 2 / np.where(fits, below_n, 1) + (total - below_y) ** 2 / above_n - total ** 2 / rows, -np.inf)
                if gain.max() > best:
                    best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
        if cut is None:
            return [(c0, c1, a0, a1, total / max(rows, 1))]
        axis, at = cut
        if axis == 0:
            return split(c0, c0 + at, a0, a1, left - 1) + split(c0 + at, c1, a0, a1, left - 1)
        return split(c0, c1, a0, a0 + at, left - 1) + split(c0, c1, a0 + at, a1, left - 1)

    return split(0, n.shape[0], 0, n.shape[1], depth)


TREE_SCHEMA = T.StructType(COEF_SCHEMA.fields + [T.StructField(c, T.DoubleType()) for c in BOUNDS])


def fit_trees(folded: DataFrame, depths: tuple[int, ...]) -> DataFrame:
    """Regression trees of each depth per plant, on all rows (fold -1) and without each fold.

    Rows are first counted into the bins of their plant and fold, so a plant of any size is a table of
    bounded size when its trees grow.  A leaf is a constant term in its region; ``degree`` is the depth."""
    place = lambda value, bins: F.least(F.greatest(F.rint(value), F.lit(0.0)), F.lit(bins - 1.0)).cast("int")
    cells = folded.where(F.col("csi").isNotNull() & F.col("angle").isNotNull() & F.col("loss_pct").isNotNull()).groupBy(
        "plant_id", "fold", place(F.col("csi") * 100.0, CSI_BINS).alias("c"),
        place(F.col("angle") / ANGLE_STEP + ANGLE_BINS // 2, ANGLE_BINS).alias("a")).agg(F.count("*").alias("n"), F.sum("loss_pct").alias("y"))

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((2, N_FOLDS, CSI_BINS, ANGLE_BINS))
        for k, column in enumerate(("n", "y")):
            np.add.at(sums[k], (rows["fold"], rows["c"], rows["a"]), rows[column].astype(float))
        edge = lambda k, last, of: None if k in (0, last) else of(k - 0.5)
        csi, angle = lambda k: k / 100.0, lambda k: (k - ANGLE_BINS // 2) * ANGLE_STEP
        out = []
        for depth in depths:
            for fold in range(-1, N_FOLDS):
                n, y = sums.sum(axis=1) - (sums[:, fold] if fold >= 0 else 0)
                for c0, c1, a0, a1, mean in grow_tree(n, y, depth):
                    out.append((rows["plant_id"].iloc[0], "RegressionTree", depth, 0.0, fold, 0, 0, mean, edge(c0, CSI_BINS, csi),
                                edge(c1, CSI_BINS, csi), edge(a0, ANGLE_BINS, angle), edge(a1, ANGLE_BINS, angle)))
        return pd.DataFrame(out, columns=TREE_SCHEMA.fieldNames())

    return cells.groupBy("plant_id").applyInPandas(grow, TREE_SCHEMA)


def model_selection(split_rows: DataFrame, grid: list[tuple[str, int, float]] | None = None,
                    tree_depths: tuple[int, ...] = TREE_DEPTHS) -> DataFrame:
    """Linear, polynomial and ridge-regularised polynomial models and regression trees under the same
    contiguous folds; the best mean CV R² per plant, refitted on all training rows.

    The result is a term table that predicts by itself (see :mod:`trackloss.functions.polynomial`)."""
    grid = grid or SEARCH_GRID
    cv = cross_validate(split_rows, grid, tree_depths)
    best = F.row_number().over(Window.partitionBy("plant_id").orderBy(
        F.col("mean_cv_r2").desc_nulls_last(), "degree", "ridge", "model"))
    chosen = (cv.where(F.col("mean_cv_r2").isNotNull()).withColumn("rk", best).where(F.col("rk") == 1)
              .select("plant_id", "model", "degree", "ridge", "mean_cv_r2"))
    train = training_rows(split_rows)
    full = _fit_all(_moments(train, ["plant_id"], MAX_DEGREE), grid, with_folds=False)
    full = full.unionByName(fit_trees(train.withColumn("fold", F.lit(0)), tree_depths), allowMissingColumns=True)
    return (full.where(F.col("fold") == -1).join(chosen, ["plant_id", "model", "degree", "ridge"])
            .select("plant_id", "model", "degree", "ridge", "mean_cv_r2", "csi_power", "angle_power", "coef", *BOUNDS))


# Equivalent SQL (DuckDB) over the stored loss table; compared with the Spark jobs in the tests.
_R2 = "(round_even(({x}) * 100, 0) / 100 + 0.0)"


def _iqr_round_sql(source: str, col: str) -> str:
    return f"""
SELECT s.* FROM ({source}) s JOIN (
  SELECT plant_id,
    {_R2.format(x=f"quantile_cont({col}, 0.25) - 2 * (quantile_cont({col}, 0.75) - quantile_cont({col}, 0.25))")} AS lo,
    {_R2.format(x=f"quantile_cont({col}, 0.75) + 2 * (quantile_cont({col}, 0.75) - quantile_cont({col}, 0.25))")} AS hi
  FROM ({source}) WHERE {col} IS NOT NULL GROUP BY plant_id) f USING (plant_id)
WHERE s.{col} >= f.lo AND s.{col} <= f.hi"""


IQR_FILTER_SQL = _iqr_round_sql(_iqr_round_sql(_iqr_round_sql(
    "SELECT plant_id, day, csi, angle, loss_pct FROM loss_archive", "csi"), "angle"), "loss_pct")

SEASONAL_SPLIT_SQL = f"""
SELECT plant_id, day, csi, angle, loss_pct,
       CASE WHEN month(day) IN (2, 4, 7, 10) THEN 'test' ELSE 'train' END AS split
FROM ({IQR_FILTER_SQL})
"""

EQUATION_ACCURACY_SQL = """
WITH a AS (SELECT *, row_number() OVER () AS rid FROM loss_archive),
p AS (SELECT a.rid, a.plant_id, a.loss_pct,
        CASE WHEN a.csi IS NULL OR a.angle IS NULL THEN NULL
             ELSE sum(t.coef * pow(a.csi, t.csi_power) * pow(CAST(a.angle AS DOUBLE), t.angle_power)) END AS predicted
      FROM a JOIN loss_terms t USING (plant_id) GROUP BY a.rid, a.plant_id, a.loss_pct, a.csi, a.angle)
SELECT plant_id, count(*) AS n_rows,
       100 - (round_even(avg(round_even(abs(loss_pct - predicted) * 100, 0) / 100 + 0.0) * 100, 0) / 100 + 0.0) AS accuracy
FROM p WHERE loss_pct IS NOT NULL AND predicted IS NOT NULL GROUP BY plant_id
"""
