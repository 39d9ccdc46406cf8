"""Fill-in-the-middle texts against a rearrangement text by text."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from trackloss.llm import fill_middle


def one(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n, digest = len(units), hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k: 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of pieces that come close to a mark, with characters of one to four bytes."""
    rng = random.Random(2)
    pieces = ["<", "P", "S>", ">", "<M", " ", "\n", "ab", "Zz", "é", "漢", "😀", "0", "\x00", "<s>", "M>"]
    texts = [None, "", "<P>", "a<S>", "<P", "<", ">", "x" * 300_000]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(600)]
    return [(None if i == 20 else i, t) for i, t in enumerate(texts)] + [(7, "x" * 300_000)]


def test_output_and_way_back(spark, rows):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, output int").repartition(3)
    found = fill_middle.restore(fill_middle.fill_in_middle(docs)).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in found), key=key) == sorted(((i, *one(i, t), t or "") for i, t in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_empty_table_and_empty_batch(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_middle.restore(fill_middle.fill_in_middle(none)).count() == 0
    assert len(fill_middle.rearranged(pa.array([], pa.string()), [])["output"]) == 0
