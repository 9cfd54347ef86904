"""Token ids in files with random access: directly addressable codes.

An id is split into 8-bit chunks.  Level 0 holds the lowest chunk of every id;
a bitmap marks the ids that go on, whose next chunks follow in level 1, and so
on.  The position of an id's chunk in the next level is the number of marks
before it, which a rank directory (one count per 512 bits) answers at once.
So small ids take one byte and any id or range is read without decoding what
lies before it.

A token file set is a Parquet table of segments in ascending document order.
Parquet carries the bytes to any store Spark can write; each row is one
self-contained segment: the ids' codes, the ids of its documents and where
each document ends.

Layout of a segment's codes, all numbers little-endian: ``b"DAC1"``, the
number of levels (uint32) and per level its number of chunks (uint64); then
per level the chunks, the bitmap (first id in the highest bit, zero-padded to
whole 512-bit groups) and the directory (uint32 marks before each group).
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.frames import column
from clickwise.session import new_run_dir
from clickwise.sources.sinks import write_table

MAGIC = b"DAC1"
GROUP_BITS = 512
SEGMENT_IDS = 1_000_000

# Encoded words a worker remembers, in two generations of this many.
REMEMBERED_WORDS = 600_000

SEGMENTS = """part int, segment int, doc_ids array<bigint>, doc_ends array<bigint>,
              n_ids bigint, codes binary"""


def encode_ids(ids: np.ndarray) -> bytes:
    """The codes of a sequence of unsigned ids."""
    rest, levels = np.asarray(ids, np.uint64), []
    while not levels or len(rest):
        goes_on = rest > 255
        groups = -(-len(rest) // GROUP_BITS)
        bitmap = np.zeros(groups * GROUP_BITS // 8, np.uint8)
        packed = np.packbits(goes_on)
        bitmap[:len(packed)] = packed
        marks = (np.bitwise_count(bitmap).reshape(groups, GROUP_BITS // 8)
                 .sum(1, dtype=np.uint32))
        before = np.cumsum(marks, dtype=np.uint32) - marks
        levels.append((len(rest), (rest & np.uint64(255)).astype(np.uint8).tobytes(),
                       bitmap.tobytes(), before.astype("<u4").tobytes()))
        rest = rest[goes_on] >> np.uint64(8)
    head = MAGIC + struct.pack(f"<I{len(levels)}Q", len(levels), *(level[0] for level in levels))
    return head + b"".join(part for level in levels for part in level[1:])


class TokenCodes:
    """Reads single ids or ranges of ids out of a segment's codes."""

    def __init__(self, codes: bytes):
        if codes[:4] != MAGIC:
            raise ValueError("not a token segment")
        count, = struct.unpack_from("<I", codes, 4)
        sizes = struct.unpack_from(f"<{count}Q", codes, 8)
        at, self.levels = 8 + 8 * count, []
        for size in sizes:
            groups = -(-size // GROUP_BITS)
            parts = []
            for kind, length in ((np.uint8, size), (np.uint8, groups * GROUP_BITS // 8),
                                 (np.dtype("<u4"), groups)):
                parts.append(np.frombuffer(codes, kind, length, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * level)
            if not (int(bitmap[position // 8]) >> (7 - position % 8)) & 1:
                break
            position = self._rank(level, position)
        return value

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids at [start, end) as uint32."""
        return self._read(0, start, end)

    def _rank(self, level: int, position: int) -> int:
        """How many of the level's ids before ``position`` go on."""
        _, bitmap, directory = self.levels[level]
        if position // GROUP_BITS >= len(directory):
            return len(self.levels[level + 1][0]) if level + 1 < len(self.levels) else 0
        group = position // GROUP_BITS
        first = group * GROUP_BITS // 8
        inside = np.unpackbits(bitmap[first:position // 8 + 1])[:position - group * GROUP_BITS]
        return int(directory[group]) + int(inside.sum())

    def _read(self, level: int, start: int, end: int) -> np.ndarray:
        chunks, bitmap, _ = self.levels[level]
        values = chunks[start:end].astype(np.uint32)
        bits = np.unpackbits(bitmap[start // 8:-(-end // 8)])[start % 8:][:end - start]
        goes_on = np.flatnonzero(bits)
        if len(goes_on):
            first = self._rank(level, start)
            values[goes_on] |= self._read(level + 1, first, first + len(goes_on)) << 8
        return values


@lru_cache(maxsize=1)  # a worker keeps its encoded words from task to task
def word_encoder(tokenizer_file: str) -> Callable[[bytes], np.ndarray]:
    """A function from UTF-8 text to the tokenizer's ids, without special tokens.

    Where the tokenizer cuts at white space and drops it, a text's ids are its
    words' ids in a row.  Each distinct word is then encoded once and
    remembered, which is several times faster than encoding running text.  If
    the tokenizer also ignores case and cuts off a final stop, "Word." shares
    the entry of "word".  Other tokenizers get the whole text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = "Two words,\tit's\n 3 more.  é a"
    if ids(probe) != [i for word in probe.split() for i in ids(word)]:
        return lambda text: np.array(ids(text.decode()), np.uint32)
    plain = all(ids(f"{word}{stop}") == ids(word.lower()) + ids(stop)
                for word in ("Two", "MORE", "x", "é3b") for stop in (".", ","))

    def parts(word: bytes) -> tuple[bytes, bytes]:
        """What to encode of a word, and a final stop to encode apart."""
        if not plain:
            return word, b""
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            return word[:-1].lower(), word[-1:]
        return word.lower(), b""

    known: dict[bytes, bytes] = {}
    older: dict[bytes, bytes] = {}

    def learn(words: set[bytes]) -> None:
        cut = {word: parts(word) for word in words}
        needed = {part for pair in cut.values() for part in pair if part}
        known.update((part, older[part]) for part in needed if part not in known and part in older)
        new = [part for part in needed if part not in known]
        for part, code in zip(new, tokenizer.encode_batch_fast(
                [part.decode() for part in new], add_special_tokens=False)):
            known[part] = array("I", code.ids).tobytes()
        known.update((word, known[stem] + (known[stop] if stop else b""))
                     for word, (stem, stop) in cut.items())

    def encode(text: bytes) -> np.ndarray:
        nonlocal known, older
        if len(known) > REMEMBERED_WORDS:
            known, older = {}, known
        words = text.split()  # ASCII white space; the tokenizer sees any other
        codes = list(map(known.get, words))
        if None in codes:
            learn({word for word, code in zip(words, codes) if code is None})
            codes = map(known.__getitem__, words)
        return np.frombuffer(b"".join(codes), np.uint32)

    return encode


def _segments(tokenizer_file: str, end_id: int):
    """Arrow batches of (doc_id, text) in order to rows of SEGMENTS."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        part, segment = TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        ids: list[np.ndarray] = []
        docs: list[int | None] = []
        ends: list[int] = []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int32()),
                pa.array([docs], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                pa.array([ends[-1]], pa.int64()),
                pa.array([encode_ids(np.concatenate(ids))], pa.binary())],
                names=["part", "segment", "doc_ids", "doc_ends", "n_ids", "codes"])

        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for doc_id, text in zip(batch.column(0).to_pylist(), texts):
                ids += [encode(text.as_py() or b""), end]
                docs.append(doc_id)
                ends.append((ends[-1] if ends else 0) + len(ids[-2]) + 1)
                if ends[-1] >= SEGMENT_IDS:
                    yield row()
                    segment += 1
                    ids, docs, ends = [], [], []
        if docs:
            yield row()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write the token files to a new folder.

    Documents follow each other in ascending ``doc_id`` order (nulls first,
    repeated ids by text), each closed by ``end_id``.  A null or empty text
    is just ``end_id``.
    """
    ordered = (docs.select(column("doc_id").cast("bigint").alias("doc_id"),
                           column("text").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    write_table(ordered.mapInArrow(_segments(tokenizer_file, end_id), SEGMENTS), path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each segment: its place there and its ids' checksum."""
    for batch in batches:
        for row in range(batch.num_rows):
            part, segment, docs, ends, codes = (batch.column(i)[row].as_py() for i in range(5))
            stops = np.array(ends, np.int64)
            starts = np.concatenate([[0], stops[:-1]])
            ids = TokenCodes(codes).read(0, int(stops[-1])).astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array([part] * len(docs), pa.int32()), pa.array([segment] * len(docs), pa.int32()),
                pa.array(docs, pa.int64()), pa.array(starts), pa.array(stops - starts),
                pa.array(sums, pa.int64())],
                names=["part", "segment", "doc_id", "inside", "n_tokens", "ids_crc32"])


def segment_starts(segments: DataFrame) -> DataFrame:
    """(part, segment, first_id): the ids before each segment in the whole set."""
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    # One row per written partition, so this running total stays small.
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids"))
                          .alias("before"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment"))
    return (segments.select("part", "segment", "n_ids").join(before, "part")
            .select("part", "segment", (F.col("before") + in_part - F.col("n_ids")).alias("first_id")))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document in a folder of token files: ``start`` (ids before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` over its ids as
    little-endian uint32."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    documents = segments.select("part", "segment", "doc_ids", "doc_ends", "codes").mapInArrow(
        _documents, """part int, segment int, doc_id bigint, inside bigint, n_tokens bigint,
                       ids_crc32 bigint""")
    return documents.join(segment_starts(segments), ["part", "segment"]).select(
        "doc_id", (F.col("first_id") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the documents' token files to a new shared folder and index them."""
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'token-files')}/tokens"
    write_token_files(docs, path, tokenizer_file, end_id)
    return token_index(spark, path)
