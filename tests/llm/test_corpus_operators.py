"""Operators that compare documents, against direct computations on small made-up rows."""

import hashlib
import random
import re
import tracemalloc
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest

from trackloss.llm import exact_dedup, fuse_filter, mixing, near_duplicates, repeated_passages, url_filter
from trackloss.llm import contraction
from trackloss.llm.components import connected_components
from trackloss.llm.shingles import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: families of copies with some words changed, shared passages, short and empty texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    passage = " ".join(rng.choices(words, k=60))
    out = [None, "", " \n", "one two", "ONE  two", "a b c d e", "a b c d e f"]
    for size in [6, 9, 30, 120] * 3 + [500, 700, 1600, 5000]:
        base = rng.choices(words, k=size)
        for changes in (0, 0, 1, 2, 4, 8) if size < 500 else (0, size // 38, size // 36, size // 34, size // 20):
            text = list(base)
            for _ in range(changes):
                text[rng.randrange(len(text))] = rng.choice(words)
            out.append(" ".join(text))
    for _ in range(6):
        out.append(" ".join([*rng.choices(words, k=40), passage, *rng.choices(words, k=rng.randrange(30, 90))]))
    return [(i, t, "x" if i % 2 else None, None) for i, t in enumerate(out)] + [(0, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")


def test_exact_copies(docs, rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    want = sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g)
    for batches in (1, 3):
        assert sorted(tuple(r) for r in exact_dedup.find_copies(docs, batches).collect()) == want


def test_near_duplicates(docs, rows):
    sets, parent = {}, {}
    for i, t, *_ in rows:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k: k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_classes_that_meet_in_many_groups_are_compared_once_and_only_with_those_they_meet(spark):
    sets = {k: np.arange(k, k + 60, dtype=np.uint64) for k in range(1, 6)}  # all are similar
    classes = spark.createDataFrame([(k, len(s), bytearray(near_duplicates.bitmap(s))) for k, s in sets.items()], "key long, n long, bitmap binary")
    groups = [(1, 2, 3)] * 40 + [(1, 4)] * 20 + [(2, 5)]
    held = spark.createDataFrame([(i, k) for i, g in enumerate(groups) for k in g], "holders long, key long")
    placed = held.withColumn("component", held.key)
    got = {(r.cell, r.key): len(r.groups) for r in near_duplicates.cells(placed, classes).collect()}
    assert got == {(1, 1): 60, (1, 2): 40, (1, 3): 40, (1, 4): 20, (2, 2): 1, (2, 5): 1}
    assert near_duplicates.cells(placed, classes).count() == len(got)
    links = spark.createDataFrame([(1, 3)], "a long, b long")
    pairs = near_duplicates.pairs_apart(held, classes, links, 2, nearest=False)
    assert sorted(map(tuple, pairs.collect())) == [(1, 2), (1, 4), (2, 3), (2, 5)]


def test_bitmaps_rule_out_unlike_sets_of_any_size_but_no_similar_ones():
    """Made-up shingle hashes: sets with the highest number of differences allowed, and sets with nothing in common."""
    rng = np.random.default_rng(1)
    words = lambda s: np.frombuffer(near_duplicates.bitmap(s), np.uint64)[None]
    for n in (3, 68, 100, 300, 511, 513, 600, 700, 1200, 1500, 9000, 60_000):
        sets = [rng.integers(0, 1 << 63, n * 8 // 7 + 1).astype(np.uint64) for _ in range(20)]
        pairs = [(s[: n], s[n // 7:][: n]) for s in sets] + [(s[: n], s[: n * 3 // 4]) for s in sets if n % 4 == 0]
        unlike = [(x[:n], y[:n]) for x, y in zip(sets, sets[1:])]
        for some, want in ((pairs, True), (unlike, False)):
            a, b = ([p[k] for p in some] for k in (0, 1))
            n_a, n_b = (np.array([len(s) for s in side]) for side in (a, b))
            x, y = near_duplicates.scales(n_a), near_duplicates.scales(n_b)
            bits = [np.bitwise_count(near_duplicates.comparable(words(p), i, j) ^ near_duplicates.comparable(words(q), j, i)).sum()
                    for p, q, i, j in zip(a, b, x.tolist(), y.tolist())]
            assert (near_duplicates._may_link(n_a, n_b, near_duplicates.halvings(np.maximum(x, y)), np.array(bits)) == want).all(), n


def test_halved_sets_are_ruled_out_by_the_spread_of_their_differences():
    """Sets of 600 shingles may differ in 171; half of the universe holds 86 of these, and up to 157 by chance."""
    n = np.array([600, 600])
    assert near_duplicates._may_link(n, n, np.array([1, 1]), np.array([157, 165])).tolist() == [True, False]


def test_shingles_of_many_texts_take_little_memory():
    """Words are hashed a part of the texts at a time, and the sets are the same as those of each text alone."""
    texts = pa.array([" ".join(f"w{i * k % 9973}" for k in range(3000)) for i in range(1, 201)] + ["", None, "a b"])
    tracemalloc.start()
    sets = shingle_sets(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 10 * texts.nbytes
    assert all(np.array_equal(s, shingle_sets(texts[i: i + 1])[0]) for i, s in enumerate(sets)) and len(sets) == len(texts)


def test_bands_of_many_texts_take_little_memory():
    """12 MB of made-up words in one batch, of which a part is held at a time."""
    rng = np.random.default_rng(3)
    words = np.array([f"w{i:05d}" for i in range(50_000)])
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(600)), "text": [" ".join(rng.choice(words, 2900)) for _ in range(600)]})
    table = MagicMock()
    repeated_passages.collisions(table, 12)
    show = table.select.return_value.mapInArrow.call_args.args[0]
    tracemalloc.start()
    try:
        n_bytes = sum(packed.nbytes for packed in show(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_bytes > 10 << 20 and peak < 150 << 20, (n_bytes, peak)


def test_repeated_passages(docs, rows):
    seen = {}
    for i, t, *_ in rows:
        w = WORD.findall((t or "").lower())
        for k in range(len(w) - 49):
            seen.setdefault(tuple(w[k: k + 50]), set()).add(i)
    want = {i for s in seen.values() if len(s) > 1 for i in s}
    assert want and want <= {r.doc_id for r in repeated_passages.find_repeats(docs).collect()}
    left = repeated_passages.remove_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(rows)


def test_shared_passages_are_found_and_cut_whole(spark):
    """Made-up texts around passages of 51 and 120 words; two of the documents also share the 8 words before one."""
    rng = random.Random(4)
    fresh = (f"w{i}" for i in range(10**6))
    some = lambda n: [next(fresh) for _ in range(n)]
    long, brief, lead = some(120), some(51), some(8)
    rows, own = [], []
    for i in range(12):
        before, behind = some(rng.randrange(60)), some(rng.randrange(60))
        rows.append((i, " ".join([*before, *(lead if i in (4, 6) else []), *(brief if i % 2 else long), *behind])))
        own.append([*before, *(lead if i == 4 else []), *((brief if i % 2 else long) if i < 2 else []), *behind])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in repeated_passages.remove_repeats(docs).collect()} == dict(enumerate(own))
    found = repeated_passages.find_repeats(docs).collect()
    spans = sorted((r.doc_id, rows[r.doc_id][1][r.begin: r.end].split()) for r in found if r.first_doc_id < 2)
    assert spans == [(i, brief if i % 2 else long) for i in range(12)]
    assert len({r.passage_id for r in found if r.first_doc_id < 2}) == 2


def test_similar_paragraphs_are_joined(spark):
    """Made-up passages, 20 copies each with 6 of 120 words changed."""
    rng = random.Random(8)
    words, texts = [f"w{i}" for i in range(3000)], []
    for _ in range(12):
        base = rng.choices(words, k=120)
        for _ in range(20):
            text = list(base)
            for at in rng.sample(range(120), 6):
                text[at] = rng.choice(words)
            texts.append(" ".join(text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = repeated_passages.similar_contents(repeated_passages.occurrences(docs), docs)
    part = {r.node: r.component for r in contraction.components_of(links).collect()}
    row, *_, shingles = repeated_passages.paragraphs(pa.array(texts))
    names = repeated_passages._contents(shingles).tolist()
    sets, home = dict(zip(names, map(set, shingles.tolist()))), {}
    for name, i in zip(names, row.tolist()):
        home.setdefault(name, set()).add(i)
    similar = [(a, b) for a in sets for b in sets if a < b and len(home[a] | home[b]) > 1
               and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    joined = [(a, b) for a, b in similar if part.get(a, a) == part.get(b, b)]
    assert len(similar) > 100 and len(joined) >= 0.95 * len(similar), f"{len(joined)} of {len(similar)} similar pairs are joined"


def test_filter_knows_all_its_keys():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 17, 5000):
        keys = rng.integers(0, 1 << 63, n).astype(np.uint64)
        data = fuse_filter.build(keys)
        assert fuse_filter.may_contain(data, keys).all()
        assert fuse_filter.may_contain(data, rng.integers(0, 1 << 63, 20_000).astype(np.uint64)).mean() < 0.01


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(500, i) for i in range(501, 540)] + [(7000, 7000), (None, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 500 for i in range(500, 540)}, 7000: 7000}


@pytest.mark.parametrize("held", [4_000_000, 40])
def test_contracted_links_give_the_same_components(spark, monkeypatch, held):
    rng = random.Random(3)
    links = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)] + [(2000 + i, 2001 + i) for i in range(80)] + [(None, 5000), (None, None), (7, 7)]
    table = spark.createDataFrame(links, "a long, b long").repartition(30)
    want = {r.node: r.component for r in connected_components(table).collect()}
    monkeypatch.setattr(contraction, "HELD", held)
    got = [tuple(r) for r in contraction.components_of(table).collect()]
    assert len(got) == len(want) and dict(got) == want
    assert contraction.components_of(table.limit(0)).count() == 0


def test_block_follows_links_but_not_past_an_allowed_address(spark):
    link = '<head><link rel="canonical" href="{}"></head>'
    pages = [(1, "http://a.net/x", link.format("https://b.com/de/1")), (2, "https://c.net/y?utm_source=f", link.format("http://a.net/x#top")),
             (3, "http://d.net/", '<meta http-equiv=refresh content="0; url=/z">'), (4, None, None), (5, "b.com/de/", ""),
             (6, "http://E.org/a", link.format("http://b.com/de/2")), (7, "http://B.com/de/2?q#f", ""), (8, "http://f.net/", link.format("//b.com/de/2"))]
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: ("a.net", None, "block"), 2: ("c.net", None, "block"), 3: ("d.net", None, "allow"), 4: ("", None, "allow"),
                   5: ("", None, "allow"), 6: ("e.org", "org/", "allow"), 7: ("b.com", "com/de/", "block"), 8: ("f.net", None, "allow")}


def test_mix_meets_its_targets(spark):
    rows = [(i, "x" * 400, "big" if i % 10 else f"s{i % 3}", "en" if i % 4 else "de") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    cells = mixing.probabilities(docs, {"source": 0.5, "lang": 0.5}, keep=0.3).toPandas()
    raked = (cells.tokens * cells.weight).groupby(cells.lang).sum()
    assert abs(raked["de"] / raked["en"] - (0.25 / 0.75) ** 0.5) < 0.02
    assert abs((cells.tokens * cells.probability).sum() / cells.tokens.sum() - 0.3) < 0.001
    assert mixing.sample(docs.limit(0)).count() == 0


def test_small_sources_meet_their_targets(spark):
    rows = [(i, "x" * 400, "a" if i % 100 > 9 else "b" if i % 100 else "c", "en") for i in range(10000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    raw = {"a": 0.9 ** 0.7, "b": 0.09 ** 0.7, "c": 0.01 ** 0.7}
    drawn = mixing.draw(docs).groupBy("source").count().toPandas().set_index("source")["count"]
    assert abs(drawn.sum() / len(rows) - 0.5) < 0.02
    assert abs(drawn["c"] / drawn.sum() / (raw["c"] / sum(raw.values())) - 1) < 0.15
    for r in mixing.shares(docs).where("dimension = 'source'").collect():
        assert abs(r.target - raw[r.value] / sum(raw.values())) < 1e-6 and abs(r.expected / r.target - 1) < 0.01


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert exact_dedup.find_copies(none).count() == near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.find_repeats(none).count() == 0
