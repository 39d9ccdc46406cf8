"""The corpus pipeline, and that its stages tell rows apart which repeat an id or each other."""

import random

import pytest

from trackloss.llm import exact_dedup, mixing, near_duplicates, quality, url_filter
from trackloss.llm.html_text import main_text


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = [f"w{i}" for i in range(900)]
    return [" ".join(rng.choices(words, k=80)) for _ in range(6)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Made-up rows: exact copies, near copies, repeated rows, missing and repeated ids, and a column with a dot."""
    near = texts[1] + " more"
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (2, texts[1]), (3, near), (None, texts[2]), (None, texts[2]), (None, texts[3]), (7, None), (7, None), (8, "")]
    return spark.createDataFrame([(*r, "en", "web", k) for k, r in enumerate(rows)], "doc_id long, text string, lang string, source string, `a.b` int")


def test_one_row_of_each_text_stays(docs, texts):
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted(
        [(1, texts[0]), (2, texts[1]), (3, texts[1] + " more"), (0, texts[2]), (0, texts[3]), (7, "")])


def test_one_row_of_each_group_of_near_duplicates_stays(docs, texts):
    left = near_duplicates.keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted(
        [(1, texts[0]), (2, texts[1]), (0, texts[2]), (0, texts[3]), (7, ""), (7, ""), (8, "")])


def test_rows_without_an_id_are_drawn_too(docs):
    drawn = mixing.draw(docs, keep=1.0)
    assert drawn.columns == docs.columns and drawn.where("doc_id is null").count() >= 3


def test_mix_ends_where_targets_contradict_each_other(spark):
    """Ten small German sources would have to grow, while German as a whole must not grow as much."""
    rows = [(i, "x" * 400, f"s{i % 10}" if i % 10 == i % 100 else "big", "de" if i % 10 == i % 100 else "en") for i in range(5000)]
    shares = mixing.shares(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), {"source": 0.2, "lang": 1.0})
    found = {(r.dimension, r.value): (r.target, r.expected) for r in shares.collect()}
    assert abs(sum(e for (d, _), (_, e) in found.items() if d == "source") - 1) < 1e-9
    assert found["source", "s1"][1] < 0.9 * found["source", "s1"][0]


def test_stop_words_judge_only_languages_with_a_list(spark):
    text = " ".join(f"słowo{i}" for i in range(120))
    rows = spark.createDataFrame([(1, text, "pl"), (2, text, "en"), (3, text, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.judge(rows).where("kept").collect()} == {r.doc_id for r in quality.keep_good(rows).collect()} == {1}
    assert quality.judge(rows.drop("lang")).where("kept").count() == 0


def test_layout_classes_and_other_languages_keep_their_text():
    """Made-up pages; the Polish and the Japanese one have no article element."""
    story = "<p>" + "The story of the river is long, and it was told in the town for years. " * 4 + "</p>"
    for around in ("content with-sidebar", "page has-banner", "layout-sidebar"):
        assert main_text(f'<div class="{around}"><article>{story}</article></div>').startswith("The story")
        assert main_text(f'<div class="{around}">{story}</div>').startswith("The story")
    assert main_text(f'<div class="site-footer">{story}</div><div id="comments">{story}</div>') == ""
    polish = "Rzeka płynie przez miasto od setek lat, a jej brzegi porastają stare wierzby oraz topole. " * 4
    assert main_text(f'<ul><li><a href="/">Strona główna</a></li></ul><p>{polish}</p>') == polish.strip()
    japanese = "川は何百年も前から町を流れており、岸辺には古い柳が並んでいます。" * 10
    assert main_text(f"<div><a href='/'>ホーム</a></div><p>{japanese}</p>") == japanese


def test_links_count_only_in_the_head_and_outside_comments(spark):
    link = '<link title="a > b" rel="canonical" href="http://b.com/de/1">'
    pages = [f"<head>{link}</head><body></body>", f"<head><!-- {link} --></head>", f"<head></head><body><p>{link}</p></body>", f"<head><!-- <body> {link}"]
    table = spark.createDataFrame([(i, f"http://a{i}.net/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(table).collect()} == {0: "block", 1: "allow", 2: "allow", 3: "allow"}


def test_whole_pipeline(spark, small_dir):
    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 0 < tokens.select("doc_id").distinct().count() < docs.count()
    assert tokens.join(docs, "doc_id", "left_anti").count() == 0 and tokens.where("n_tokens < 50").count() == 0
