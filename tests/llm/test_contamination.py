"""Benchmark passages in documents against a search word by word."""

import random
import re

import pytest

from trackloss.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items):
    windows = {}
    for name, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k: k + 10]), set()).add(str("" if name is None else name))
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k: k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k: k + n])]
        out.append((i, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with parts of items of 1 to 60 words; É and é are different letters, E and e are not."""
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "漢字", "ÜBER"]
    text = lambda n: rng.choices(vocabulary, k=n)
    common = text(12)
    items = [(i, [*text(rng.randrange(10, 40)), *(common if i % 2 else []), *text(8)]) for i in range(30)]
    items += [(30, text(3)), (31, text(7)), (32, text(9)), (2, text(10)), (None, text(15)), (34, []), (35, ["zebra"])]
    docs = []
    for i in range(150):
        parts = text(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            source = rng.choice(items)[1]
            at = rng.randrange(max(1, len(source) - 9))
            parts += source[at: at + rng.choice([9, 10, 11, 30])] + text(rng.randrange(5))
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(parts).upper().replace("ÜBER", "ÜbeR") if i % 3 else " ".join(parts)))
    docs += [(None, docs[5][1]), (5, docs[5][1]), (900, None), (901, ""), (902, "..."), (903, " ".join(text(20_000) + items[0][1])), (904, "a Zebra!")]
    return docs, [(i, " ".join(w)) for i, w in items] + [(77, None)]


def test_hits_words_and_items(spark, tables):
    docs, items = tables
    found = contamination.contaminated(spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, mark int").repartition(3),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(docs, items)


def test_long_items_only(spark, tables):
    docs, items = tables
    items = [r for r in items if len(words(r[1])) > 9]
    found = contamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(docs, items)


def test_empty_tables(spark, tables):
    docs, items = tables
    some, none = spark.createDataFrame(docs[:3], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert contamination.contaminated(none, items).count() == 0
    assert [r.n_hit for r in contamination.contaminated(some, items.limit(0)).collect()] == [0, 0, 0]
