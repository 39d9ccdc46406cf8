"""Token ids of a corpus in seekable compressed files.

A file holds the documents of one range of ids as independent Zstandard frames, followed by an
index frame and, in a skippable frame at the very end, a seek table with the sizes and checksum of
each frame.  A reader fetches the table and the index, then only the frames of the documents it is
asked for.  Any Zstandard tool can still decompress the whole file.

Layout, integers little-endian: data frame = token ids, 2 or 4 bytes each; index frame = number
of documents and width of an id (8 bytes each), then per document its id, frame, first token within
the frame and number of tokens (8 bytes each, column by column); seek table = the public seekable
format of Zstandard, with the low 32 bits of XXH64 as checksum.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackloss.llm.chunks import BEFORE_WORD, bounded_batches, byte_level_cuts, dictionary, gather
from trackloss.llm.storage import shared_path, stored

SKIPPABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FRAME_TOKENS = 1 << 18
CACHED = 800_000
JOINED = 100

MANIFEST = "shard int, path string, n_docs long, n_tokens long"
STORED = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFileWriter:
    """Writes documents in order; frames end at document borders."""

    def __init__(self, out, width: int):
        self.out, self.width = out, width
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int, int]] = []
        self.pending: list[np.ndarray] = []
        self.in_frame = self.n_tokens = 0
        self.index: list[tuple[int, int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.index.append((doc_id, len(self.frames), self.in_frame, len(ids)))
        self.pending.append(ids)
        self.in_frame += len(ids)
        self.n_tokens += len(ids)
        if self.in_frame >= FRAME_TOKENS:
            self._end_frame()

    def _put(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.out.write(packed)

    def _end_frame(self) -> None:
        if self.pending:
            self._put(np.concatenate(self.pending).astype(f"<u{self.width}").tobytes())
            self.pending, self.in_frame = [], 0

    def close(self) -> None:
        self._end_frame()
        index = np.array(self.index, dtype="<i8").reshape(-1, 4)
        self._put(struct.pack("<QQ", len(index), self.width) + index.T.tobytes())
        table = b"".join(struct.pack("<III", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Reads documents from a token file, decompressing only the frames they lie in."""

    def __init__(self, source):
        self.source, self.decompressor = source, zstandard.ZstdDecompressor()
        size = source.size()
        n, flags, magic = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        table = np.frombuffer(self._bytes(size - 9 - 12 * n, 12 * n), dtype="<u4").reshape(n, 3)
        self.frames = table.astype(np.int64)
        self.at = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]
        index = self.frame(n - 1)
        rows, self.width = struct.unpack("<QQ", index[:16])
        self.doc_ids, self.frame_of, self.first, self.sizes = np.frombuffer(index[16:], dtype="<i8").reshape(4, rows)

    def _bytes(self, begin: int, size: int) -> bytes:
        self.source.seek(begin)
        return self.source.read(size)

    def frame(self, i: int) -> bytes:
        packed, size, checksum = self.frames[i]
        data = self.decompressor.decompress(self._bytes(int(self.at[i]), int(packed)), max_output_size=max(int(size), 1))
        if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} is damaged")
        return data

    def documents(self, rows: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(document id, token ids) of the given positions in the file, of all by default."""
        last, ids = -1, np.zeros(0)
        for k in range(len(self.doc_ids)) if rows is None else rows:
            if self.frame_of[k] != last:
                last = int(self.frame_of[k])
                ids = np.frombuffer(self.frame(last), dtype=f"<u{self.width}")
            yield int(self.doc_ids[k]), ids[self.first[k]: self.first[k] + self.sizes[k]]

    def find(self, doc_ids: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
        """The documents with these ids; ids that the file lacks are left out."""
        return self.documents(np.flatnonzero(np.isin(self.doc_ids, list(doc_ids))))


def open_file(path: str):
    """A random-access source; ``path`` may be a URI of any store that Arrow can open."""
    system, name = fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


@lru_cache(maxsize=1)
def _tokenizer(content: str):
    """The tokenizer, the bytes that each id stands for, and the chunks encoded so far, for all tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    own = Tokenizer.from_str(content)
    own.no_truncation()
    own.no_padding()
    sizes = np.zeros(own.get_vocab_size(), dtype=np.int64)
    for token, i in own.get_vocab().items():
        sizes[i] = len(token)  # the vocabulary writes each byte as one character
    return own, sizes, {}


def _joins(chunk: str) -> bool:
    return len(chunk) > 1 and chunk[0] == " " and bool(BEFORE_WORD[ord(chunk[1]) if chunk[1] < "\x80" else chunk[1].encode()[0]])


def _encode_chunks(tokenizer, sizes: np.ndarray, chunks: list[str]) -> Iterator[bytes]:
    """Ids of each chunk.  Chunks are encoded many at a time, which saves most calls; one that does not
    begin with a space and a word starts a new text, as it could grow together with the one before it."""
    texts, part = [], []
    for chunk in chunks:
        if part and (len(part) == JOINED or not _joins(chunk)):
            texts.append("".join(part))
            part = []
        part.append(chunk)
    texts.append("".join(part))
    ids = np.concatenate([np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(c.encode()) for c in chunks])) + 1
    data, begin = ids.tobytes(), 0
    for end in (4 * ends).tolist():
        yield data[begin:end]
        begin = end


def _encoded(tokenizer, sizes: np.ndarray, texts: pa.Array, cache: dict[str, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of whole texts; each distinct chunk is encoded once per worker."""
    rows, codes, chunks, _ = dictionary(texts, byte_level_cuts)
    missing = [c for c in chunks if c not in cache]
    if len(cache) + len(missing) > CACHED:
        cache.clear()
        missing = chunks
    for k in range(0, len(missing), 10_000):
        some = missing[k: k + 10_000]
        cache.update(zip(some, _encode_chunks(tokenizer, sizes, some)))
    lists = [cache[c] for c in chunks]
    borders = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)) // 4)]).astype(np.int64)
    ids, ends = gather(np.frombuffer(b"".join(lists), dtype=np.int32), borders, codes.astype(np.int64))
    return ids, ends[rows]


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, end_id: int = 0) -> DataFrame:
    """Write the token ids of all documents, each followed by ``end_id``, to files in ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty text, and a null id sorts first and
    is stored as -1.  Repeated rows are all stored.  Files hold ascending ranges of ids.  Each task
    writes a file of its own name, and only files of tasks that succeeded are in the returned
    manifest (``shard``, ``path``, ``n_docs``, ``n_tokens``), so lost executors do no harm."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        (tokenizer, sizes, cache), writer = _tokenizer(shared.value), None
        shard = TaskContext.get().partitionId()
        path = f"{folder}/part-{shard:05d}-{uuid.uuid4().hex[:12]}.zst"
        system, name = fs.FileSystem.from_uri(path)
        width = 2 if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in bounded_batches(batches, "text"):
            if writer is None:
                system.create_dir(os.path.dirname(name), recursive=True)
                out = system.open_output_stream(name, compression=None)
                writer = TokenFileWriter(out, width)
            ids, borders = _encoded(tokenizer, sizes, batch.column("text"), cache)
            for doc_id, begin, end in zip(batch.column("doc_id").to_pylist(), borders[:-1], borders[1:]):
                writer.add(-1 if doc_id is None else doc_id, np.append(ids[begin:end], end_id))
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path],
                                              "n_docs": [len(writer.index)], "n_tokens": [writer.n_tokens]})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-files")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read every file back: per document ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with open_file(path) as source:
                    reader = TokenFileReader(source)
                    sums = [zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in reader.documents()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(reader.doc_ids), pa.array(start + np.cumsum(reader.sizes) - reader.sizes),
                         pa.array(reader.sizes), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.select("path", "start").repartition(max(1, manifest.count())).mapInArrow(read, STORED)


def store_tokens(docs: DataFrame, tokenizer_json: str, end_id: int = 0) -> DataFrame:
    """Write all documents to token files in the shared folder and read them back."""
    return read_token_files(write_token_files(docs, tokenizer_json, shared_path(docs.sparkSession, "tokens"), end_id))
