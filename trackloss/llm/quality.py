"""Rule-based quality filter for texts: one projection of built-in functions.

``METRICS`` derives counts and ratios from a text, ``RULES`` is the table of allowed ranges; it is
compiled into a single boolean expression, so a rule is changed by editing its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_CLASS, WORD_CLASS = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
SYMBOL_CLASS = "[#*$%&|<>]"

#: Very frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "it", "with", "as", "on", "be", "at", "by", "this", "are",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "et", "des", "en", "un", "une", "du", "que", "est", "pour", "qui", "dans", "sur", "pas", "avec",
    "el", "los", "las", "y", "por", "con", "una", "su", "para", "es", "del", "se", "no", "al", "lo", "de",
)

#: Languages of these words.  A text in another one, by its column ``lang``, isn't judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")

#: (metric, smallest allowed value, largest allowed value); None leaves a side open.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_words", 50, None),
    ("repeat_ratio", None, 0.5),
    ("mean_word_length", 2.0, 12.0),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.3),
)


def verdict(lang: Column, rules: tuple[tuple[str, float | None, float | None], ...] = RULES) -> Column:
    """One boolean expression: every metric lies within its range.

    The stop word ratio is only held against texts whose language is unknown or has a list."""
    tests = [F.lit(True)]
    for metric, low, high in rules:
        if low is not None:
            other = F.coalesce(~lang.isin(*STOP_WORD_LANGUAGES), F.lit(False)) if metric == "stop_word_ratio" else F.lit(False)
            tests.append(other | (F.col(metric) >= low))
        if high is not None:
            tests.append(F.col(metric) <= high)
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result


#: A text has fewer words than this, as Spark strings are shorter than 2 GB.
MAX_WORDS = 1 << 30


def _same_window(x: Column, y: Column) -> Column:
    """Whether two sorted entries may belong to the same three words: equal above the position bits."""
    return F.shiftright(x, 30) == F.shiftright(y, 30)


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the metrics of ``text``.

    Words are runs of characters other than ASCII white space; a null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*keep, text.alias("text")).select(
        *keep, F.array_remove(F.split("text", WHITE_CLASS + "+"), "").alias("words"),
        F.regexp_count("text", F.lit(SYMBOL_CLASS)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CLASS)).alias("lines"))
    # One hash for each window of three words; positions matter only where some hash repeats.
    hashes = split.select(
        *keep, "words", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= 3, F.transform(
            F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(1))),
            lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))).alias("hashes"))
    # A long for each window: the upper bits of its hash, then its position.  Sorted, repeated
    # windows are neighbours; only those few are compared by their full hashes.
    entries = hashes.select(
        *keep, "words", "n_symbols", "n_lines", "n_dup_lines",
        F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(F.transform(
            "hashes", lambda h, i: h.bitwiseAND(F.lit(-MAX_WORDS)).bitwiseOR(i.cast("long"))))).alias("entries"))
    candidates = entries.select(
        *keep, "words", "n_symbols", "n_lines", "n_dup_lines",
        F.transform(F.filter("entries", lambda e, k: _same_window(e, F.get("entries", k + 1))
                             | _same_window(e, F.get("entries", k - 1))),
                    lambda e: e.bitwiseAND(F.lit(MAX_WORDS - 1)).cast("int")).alias("at"))
    hashed = candidates.select(
        *keep, "words", "n_symbols", "n_lines", "n_dup_lines",
        F.sort_array(F.transform("at", lambda i: F.struct(
            F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))).alias("windows"))
    repeated = hashed.select(
        *keep, "words", "n_symbols", "n_lines", "n_dup_lines",
        F.filter("windows", lambda w, k: (w["h"] == F.get("windows", k + 1)["h"])
                 | (w["h"] == F.get("windows", k - 1)["h"])).alias("again"))
    counts = repeated.select(
        *keep, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(F.size(F.array_distinct(F.flatten(F.transform(
            "again", lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).cast("long").alias("n_stop_words"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return counts.select(
        "*", (F.col("n_repeat_words") / words).alias("repeat_ratio"), (F.col("word_chars") / words).alias("mean_word_length"),
        (F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbol_ratio"),
        (F.col("n_stop_words") / words).alias("stop_word_ratio"), (F.col("n_dup_lines") / lines).alias("duplicate_line_ratio"))


def judge(docs: DataFrame) -> DataFrame:
    """Metrics and verdict of every row of ``docs`` (``doc_id``, ``text`` and, if there is one, ``lang``).

    ``base_failed``: under 50 words, or more than half of them in repeated three-word windows;
    ``kept``: within the ranges of :data:`RULES`.  Null and empty texts fail; repeated rows are
    judged alike."""
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return measure(docs.select("doc_id", "text", lang.alias("lang")), "doc_id", "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & verdict(F.col("lang"))).alias("kept"), "n_stop_words", "n_lines")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    Kept rows come out of an array of one row: a plain filter would be moved below the steps of
    :func:`measure` and repeat them all."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    lang = F.col("row.lang") if "lang" in docs.columns else F.lit(None).cast("string")
    return measure(packed, "row").select(F.inline(F.when(verdict(lang), F.array("row"))))
