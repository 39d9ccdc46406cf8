"""Sampling documents so that the token shares of sources, languages and topics meet their targets.

Token totals per combination of source, language and topic are scaled to each target in turn
(iterative proportional fitting) until all of them hold, or as nearly as they can: ten small sources in one
language can't all grow while that language must not.  ``shares`` lists what is reached.  The fitted over the actual total of a
combination is the weight of its documents, and how often they are drawn is in proportion to it: a
document of a small source can be drawn several times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloss.llm.storage import stored
from trackloss.operators.joins import small

DIMENSIONS = ("source", "lang", "topic")
SMOOTHING = {"source": 0.7, "lang": 0.7, "topic": 1.0}
ROUNDS, TOLERANCE, SEED = 4, 0.01, 17
#: Fitting ends when a pass leaves more than this part of the error: targets that contradict each other never hold.
LEAST_GAIN = 0.95

#: Topic of a text by the first of these patterns found in it; none: general.
TOPICS = (("legal", r"(?i)licen[sc]e|copyright|warranty"), ("technical", r"https?://|[A-Za-z_] = "),
          ("contact", r"[\w.]@[\w.]"))


def topic_of(text: Column) -> Column:
    topic = F.lit("general")
    for name, pattern in reversed(TOPICS):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def weighted(docs: DataFrame) -> DataFrame:
    """``doc_id``, the three dimensions and ``tokens``, estimated as a quarter of the UTF-8 bytes.

    A missing source or language is a value of its own."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
                       topic_of(text).alias("topic"), (F.octet_length(text) / 4.0).alias("tokens"))


def _total(dimension: str, column: str) -> Column:
    """Sum of ``column`` over the rows with the same value of ``dimension``."""
    return F.sum(column).over(Window.partitionBy(dimension))


def fit(cells: DataFrame, smoothing: dict[str, float]) -> DataFrame:
    """Raked total ``fitted`` of each cell (dimensions, ``tokens``, targets ``to_<dimension>``)."""
    now, before = cells.withColumn("fitted", F.col("tokens")), None
    while True:
        for _ in range(ROUNDS):
            for d in smoothing:
                now = now.withColumn("fitted", F.col("fitted") * F.col(f"to_{d}") / _total(d, "fitted"))
        now = stored(now, "raked")
        off = [F.max(F.abs(F.col(f"is_{d}") / F.col(f"to_{d}") - 1)) for d in smoothing]
        shares = now.select("*", *[_total(d, "fitted").alias(f"is_{d}") for d in smoothing])
        error = shares.agg(F.greatest(*off, F.lit(0.0)).alias("error")).first().error
        if error is None or error <= TOLERANCE or (before is not None and error > LEAST_GAIN * before):
            return now
        before = error


def probabilities(docs: DataFrame, smoothing: dict[str, float] | None = None, keep: float = 0.5) -> DataFrame:
    """How often each combination is drawn: the dimensions, ``tokens``, ``weight`` and ``probability``.

    A ``probability`` above 1 is the expected number of draws of each document.

    The target share of a value is its actual share to the power of its dimension's ``smoothing``
    (1 keeps the shares, 0 makes them equal), and ``keep`` is the part of all tokens to draw."""
    return _chances(weighted(docs), smoothing, keep)


def _chances(rows: DataFrame, smoothing: dict[str, float] | None, keep: float) -> DataFrame:
    """:func:`probabilities` of documents that :func:`weighted` has read."""
    smoothing = smoothing or SMOOTHING
    cells = stored(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    for d, power in smoothing.items():
        raw = cells.groupBy(d).agg(F.pow(F.sum("tokens") / total, F.lit(power)).alias("raw"))
        norm = raw.agg(F.sum("raw")).first()[0] or 1.0
        cells = cells.join(raw.select(d, (F.col("raw") / norm * total).alias(f"to_{d}")), d)
    weights = stored(fit(cells, smoothing).select(*DIMENSIONS, "tokens", (F.col("fitted") / F.col("tokens")).alias("weight")), "weights")
    return weights.withColumn("probability", F.col("weight") * keep)


def shares(docs: DataFrame, smoothing: dict[str, float] | None = None, keep: float = 0.5) -> DataFrame:
    """``target`` and ``expected`` share of the drawn tokens for each ``value`` of each ``dimension``."""
    smoothing = smoothing or SMOOTHING
    cells = probabilities(docs, smoothing, keep)
    values = [cells.groupBy(F.lit(d).alias("dimension"), F.col(d).alias("value")).agg(
        F.pow(F.sum("tokens"), F.lit(power)).alias("raw"), F.sum(F.col("tokens") * F.col("probability")).alias("drawn"))
        for d, power in smoothing.items()]
    return reduce(DataFrame.unionByName, values).select(
        "dimension", "value", (F.col("raw") / _total("dimension", "raw")).alias("target"),
        (F.col("drawn") / _total("dimension", "drawn")).alias("expected"))


def _draws(key: Column, seed: int) -> Column:
    """How often a document is drawn, given its ``probability``: whole draws are certain, and the rest is a chance."""
    place = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    whole = F.floor("probability")
    return (whole + (place < F.col("probability") - whole).cast("long")).cast("int")


def _drawn(docs: DataFrame, keep: float, seed: int) -> DataFrame:
    """Documents that are drawn, and how often (``draws``)."""
    rows = stored(weighted(docs), "weighted")
    chance = _chances(rows, None, keep).select(*DIMENSIONS, "weight", "probability")
    return rows.join(small(chance), list(DIMENSIONS)).withColumn("draws", _draws(F.col("doc_id"), seed)).where("draws > 0")


def _repeated(rows: DataFrame) -> DataFrame:
    """Each row as often as ``draws`` says."""
    return rows.withColumn("draws", F.explode(F.sequence(F.lit(1), "draws")))


def sample(docs: DataFrame, keep: float = 0.5, seed: int = SEED) -> DataFrame:
    """The drawn documents: ``doc_id``, dimensions, ``tokens``, ``weight``, ``probability``; a row per draw.

    The draw depends on ``doc_id`` and ``seed`` alone, so it can be repeated, and rows that repeat
    an id are drawn together.  Texts without any tokens are never drawn."""
    return _repeated(_drawn(docs, keep, seed)).select("doc_id", *DIMENSIONS, "tokens", "weight", "probability")


def draw(docs: DataFrame, keep: float = 0.5) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns, each as often as it is drawn.

    Every row is drawn by itself; one without an id by its text."""
    chance = _chances(stored(weighted(docs), "weighted"), None, keep).select(*DIMENSIONS, "probability")
    own = weighted(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"), "text", "source", "lang")).drop("tokens")
    key = F.coalesce(F.col("doc_id.doc_id").cast("long"), F.xxhash64("doc_id.text"))
    drawn = own.join(small(chance), list(DIMENSIONS)).withColumn("draws", _draws(key, SEED)).where("draws > 0")
    return _repeated(drawn).select(*[F.col(f"doc_id.`{c}`") for c in docs.columns])
