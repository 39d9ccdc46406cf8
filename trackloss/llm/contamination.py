"""Documents that contain passages of benchmark items.

A window is a run of ``WINDOW`` words of an item.  Documents and items are winnowed: every window is
marked by the smallest hash among the shorter runs of words inside it.  Equal windows have equal marks,
so a text without a mark of any item contains none of their windows.  Neighbouring windows mostly share
their mark, which leaves few to look up.  Texts with a hit are read again: there, hits are extended to
whole windows, and windows that overlap to spans.

An item with fewer words is one window as a whole; documents are marked once for each length of window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackloss.llm.storage import stored
from trackloss.operators.joins import small

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of ASCII characters other than letters and digits; all other characters are parts of words.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A to Z in lower case; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), "")


def _following(column: str, first: Column, at: Column, size: int) -> list[Column]:
    """``first``, the element of the array ``column`` at ``at``, and those behind it: ``size`` in all, null past the end."""
    return [first, *[F.get(column, at + k) for k in range(1, size)]]


def with_marks(texts: DataFrame, length: int) -> DataFrame:
    """``texts`` (``words``: hashes) with ``marks``, the mark of each window of ``length`` words."""
    run = (length + 1) // 2
    runs = F.transform("words", lambda word, i: F.xxhash64(F.lit(length), *_following("words", word, i, run)))
    width = length - run + 1
    marks = F.transform(F.slice("runs", 1, F.greatest(F.size("words") - length + 1, F.lit(0))),
                        lambda own, i: F.least(*_following("runs", own, i, width)) if width > 1 else own)
    return texts.withColumn("runs", runs).withColumn("marks", marks).drop("runs")


def windows(texts: DataFrame, length: int) -> DataFrame:
    """All windows of ``length`` words: the columns of ``texts`` but ``words``, ``begin``, ``end``, ``mark`` and hash ``content``."""
    found = F.transform("marks", lambda mark, i: F.struct(i.alias("begin"), (i + length).alias("end"), mark.alias("mark"),
                                                          F.xxhash64(*_following("words", F.get("words", i), i, length)).alias("content")))
    return with_marks(texts, length).withColumn("window", F.explode(found)).select(
        *[c for c in texts.columns if c != "words"], "window.*")


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def item_windows(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``mark``, ``content``, ``length`` and ``owners`` of all distinct windows, and the ``item_id``s of each set of owners."""
    texts = stored(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), _hashed(words_of(F.col("text"))).alias("words"))
                   .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(WINDOW))), "items")
    found = None
    for length in sorted(r.length for r in texts.select("length").distinct().collect()):  # at most WINDOW rows
        own = windows(texts.where(F.col("length") == length), length)
        found = own if found is None else found.unionByName(own)
    if found is None:
        found = windows(texts, WINDOW)
    sets = stored(found.groupBy("mark", "content", "length").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
                  .withColumn("owners", F.md5(F.to_json("items"))), "windows")
    return sets.drop("items"), sets.groupBy("owners").agg(F.first("items").alias("items"))


def covered(spans: DataFrame) -> DataFrame:
    """``n_hit`` words that the ``spans`` (``key``, ``begin``, ``end``) of each text cover together."""
    longest = spans.groupBy("key", "begin").agg(F.max("end").alias("end"))
    before = F.max("end").over(Window.partitionBy("key").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1))
    fresh = longest.select("key", (F.col("end") - F.greatest("begin", F.least("end", F.coalesce(before, F.lit(0))))).alias("fresh"))
    return fresh.groupBy("key").agg(F.sum("fresh").alias("n_hit"))


def owners_of(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """``key`` and ``items``: all items with a window in the text, in ascending order.

    Texts with the same windows are the rule, and a window can belong to very many items; the items of
    each combination of sets are put together once."""
    own = stored(matches.groupBy("key").agg(F.array_sort(F.collect_set("owners")).alias("owners")), "owners")
    united = own.select("owners").distinct().withColumn("one", F.explode("owners")) \
        .join(small(sets.withColumnRenamed("owners", "one")), "one").withColumn("item_id", F.explode("items")) \
        .groupBy("owners").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return own.join(small(stored(united, "united")), "owners").select("key", "items")


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words inside a window of some row of ``items`` (``item_id``, ``text``), and
    ``items`` lists the ids of all items with such a window, as text in ascending order.  Null texts have
    no words, a null item id counts as empty, and rows of one item id are one item.  Rows that repeat a
    text have the same result, whatever their ids."""
    known, sets = item_windows(items)
    lengths = sorted(r.length for r in known.select("length").distinct().collect())  # at most WINDOW rows
    key = F.md5("text").alias("key")
    rows = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"), key)
    texts = docs.where("text is not null").select(key, "text")
    hashed = lambda some: some.select("key", _hashed(words_of(F.col("text"))).alias("words"))
    marks = small(known.select("mark").distinct())
    hit = matches = None
    for length in lengths:
        own = with_marks(hashed(texts), length).select("key", F.explode(F.array_distinct("marks")).alias("mark")).join(marks, "mark", "left_semi").select("key")
        hit = own if hit is None else hit.unionByName(own)
    if hit is None:
        return rows.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    hit = small(stored(hit.distinct(), "hits"))
    for length in lengths:
        own = windows(hashed(texts.join(hit, "key", "left_semi")), length) \
            .join(small(known.where(F.col("length") == length).drop("length")), ["mark", "content"]).select("key", "begin", "end", "owners")
        matches = own if matches is None else matches.unionByName(own)
    matches = stored(matches.distinct(), "matches")
    found = stored(covered(matches).join(owners_of(matches, sets), "key"), "found")
    return rows.join(small(found), "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
