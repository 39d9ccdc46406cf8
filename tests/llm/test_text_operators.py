"""Operators that judge, encode and store texts, against direct computations on small made-up rows."""

import io
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trackloss.llm import bpe, html_text, quality, token_counts, token_files
from trackloss.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, source string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: null, empty, blank, repeated, special tokens, odd spaces and a very long text.
TEXTS = [None, "", "  \n\t ", "a", "It's  the end ", " x <|endoftext|>  <|endoftext|>y", "the cat sat on the mat, the cat sat\nthe cat\nthe cat",
         "é à　b\x85c ▁ d", "日本 🎉🎉 x\0y", "word " * 30000, "A" * 5000, "\n\n a\n\nb  "]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 3 else "s", "clash") for i, t in enumerate(TEXTS)] + [(3, "a", "s", None), (None, "b", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json").decode()


def test_codec_equals_the_tokenizer_library(byte_bpe):
    from tokenizers import Tokenizer
    library, own = Tokenizer.from_str(byte_bpe), bpe.codec(byte_bpe)
    ids, borders = own.encode_texts(pa.array(TEXTS))
    for text, begin, end in zip(TEXTS, borders[:-1], borders[1:]):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert ids[begin:end].tolist() == want
        assert own.decode(ids[begin:end]) == library.decode(want, skip_special_tokens=False) == (text or "")


def test_token_counts_equal_the_model(docs):
    import sentencepiece
    proto = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs, proto).collect())
    want = Counter((r.doc_id, len((r.text or "").encode()), n := len(model.encode(r.text or "")), n > 4096) for r in docs.collect())
    assert got == want


def test_token_files_round_trip(docs, byte_bpe):
    from tokenizers import Tokenizer
    library, start, want = Tokenizer.from_str(byte_bpe), 0, []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id)):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.append((-1 if r.doc_id is None else r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.store_tokens(docs, byte_bpe).collect()) == sorted(want)


def test_reader_fetches_single_documents_and_finds_damage():
    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, 2)
    for i in range(5):
        writer.add(10 * i, np.arange(200_000) % 50_000 + i)
    writer.close()
    reader = token_files.TokenFileReader(Source(out.getvalue()))
    assert len(reader.frames) == 4
    assert [(i, ids[0], len(ids)) for i, ids in reader.find([30, 99])] == [(30, 3, 200_000)]
    data = bytearray(out.getvalue())
    data[100] ^= 1
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(Source(bytes(data))).find([0]))


def test_quality_metrics_equal_a_direct_count(docs):
    def direct(text):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        n = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in quality.judge(docs).collect():
        assert tuple(r)[1:6] == direct(texts[r.doc_id])
        assert not (r.kept and r.base_failed)
    assert quality.keep_good(docs).columns == docs.columns


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="no-comments"><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies.</div><header>Site</header><article><h1>A &amp; B</h1><p>One <b>two</b>
      three<p>Four<br>five<aside>Ad</aside><ul><li>Six</ul><form>Sign up</form><script>var t="</p>";</script></article>
      <section id="comments"><p>Nice article!</p></section><footer>(c)</footer>"""
    assert html_text.main_text(page) == "A & B\nOne two three\nFour five\nSix"
    assert [html_text.main_text(p) for p in (None, "", "<p", "<script>x")] == ["", "", "", ""]
    long = "This is the text of the page and it is the part that a reader of the site came for in the first place. " * 3
    assert html_text.main_text(f"<div>{long}</div><div><a href=x>{long}</a></div>") == long.strip()


def test_text_outside_of_article_elements_is_found():
    """Made-up pages that use <article> for comments and teasers."""
    text = "This is the text of the page and it is the part that a reader of the site came for in the first place."
    remark = "I have read all of this and it was a pleasure for me to see that it is on the web at last, so thank you."
    page = f"<div class=post><p>{text}</div>{{}}"
    assert html_text.main_text(page.format(f"<div id=comments><article class=comment><p>{remark}</article></div>")) == text
    assert html_text.main_text(page.format(f"<article class=comment><p>{remark}</article>")) == text
    assert html_text.main_text(page.format(f"<article><p><a href=/2>{remark}</a></article>")) == text
    assert html_text.main_text(f"<nav><a href=/>Home</a><article class='post category-social'><p>{text}</article>") == text
    foreign = "Zażółć gęślą jaźń " * 9
    assert html_text.main_text(f"<nav>Menu</nav><article><p>{foreign}</article><footer>(c)</footer>") == foreign.strip()
