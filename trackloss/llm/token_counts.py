"""Token counts of whole texts without shuffling or encoding every word.

A first pass finds the pre-tokens that are frequent in the corpus; their token counts travel to
every task as a table of at most ``FREQUENT`` entries.  A second pass cuts each text into
pre-tokens and adds up their counts; rarer ones are encoded once per worker and cached.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackloss.llm.chunks import bounded_batches, dictionary, space_run_cuts, text_buffers

#: Entries of the table sent to every task, of each task's proposal for it, and of a worker's cache.
FREQUENT, PROPOSED, CACHED = 65_536, 8_192, 400_000

COUNTED = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


@lru_cache(maxsize=2)
def _model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


def _word(chunk: str) -> str:
    """The text whose encoding equals that of the chunk: a text gets a space put before it."""
    return chunk[1:] if chunk.startswith(" ") else chunk


def _encoded_lengths(model: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[int]:
    """Tokens of each word; a lone space, here an empty word, is one token."""
    return [len(ids) or 1 for ids in model.encode(words, num_threads=1)]


def frequent_words(docs: DataFrame) -> DataFrame:
    """(word, n) of words that are frequent somewhere in the corpus: each task proposes its most
    frequent ones from all its rows, and the proposals are added up."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in bounded_batches(batches, "text"):
            _, codes, chunks, _ = dictionary(batch.column("text"), space_run_cuts)
            n = np.bincount(codes, minlength=len(chunks))
            often = np.flatnonzero(n > 1)
            for i in often:
                counts[_word(chunks[i])] += int(n[i])
            if len(counts) > 16 * PROPOSED:
                counts = Counter(dict(counts.most_common(4 * PROPOSED)))
        top = counts.most_common(PROPOSED)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                                         names=["word", "n"])

    return docs.select("text").mapInArrow(propose, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_tokens(docs: DataFrame, model_proto: bytes, limit: int = 4096) -> DataFrame:
    """Tokens of each whole text by a SentencePiece BPE model, without begin or end tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``model_proto`` is the content of the model file.  The
    model's pieces must not have a space behind another character, as is usual.  Returns a row for
    every input row, repeated ones too: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).  Null and empty texts have no tokens.
    """
    context = docs.sparkSession.sparkContext
    top = [r.word for r in frequent_words(docs).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()]
    frequent = context.broadcast((top, np.array(_encoded_lengths(_model(model_proto), top), dtype=np.int32)))
    proto = context.broadcast(model_proto)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(proto.value)
        words, lengths = frequent.value
        known = dict(zip(words, lengths.tolist()))
        cache: dict[str, int] = {}
        for batch in bounded_batches(batches, "text"):
            rows, codes, chunks, first = dictionary(batch.column("text"), space_run_cuts)
            chunk_words = [_word(c) for c in chunks]
            missing = [w for w in dict.fromkeys(chunk_words) if w not in known and w not in cache]
            if len(cache) + len(missing) > CACHED:
                cache.clear()
                missing = [w for w in dict.fromkeys(chunk_words) if w not in known]
            cache.update(zip(missing, _encoded_lengths(model, missing)))
            sizes = np.fromiter((known[w] if w in known else cache[w] for w in chunk_words), np.int64, len(chunks))
            n = sizes[codes]
            for k in np.flatnonzero(first):  # only a text's own first spaces get another one before them
                if chunks[codes[k]].startswith(" "):
                    n[k] = len(model.encode(chunks[codes[k]]))
            total = np.concatenate([[0], np.cumsum(n)])
            tokens = total[rows[1:]] - total[rows[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(text_buffers(batch.column("text"))[1])),
                 pa.array(tokens), pa.array(tokens > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, COUNTED)
