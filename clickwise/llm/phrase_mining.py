"""Phrases whose words belong together, mined with a sample and its border.

A phrase can only be frequent if all its parts are.  Toivonen's method uses this
to count few phrases, yet exactly:

1. A sample of the documents proposes phrases that are probably frequent.
2. One pass over all documents counts every phrase whose two longest parts were
   proposed: the proposed phrases and their negative border, the shortest
   phrases around them that were not proposed.
3. Where a phrase of the border turns out frequent, the sample had missed it,
   and longer phrases around it are still uncounted.  A further pass counts
   those, and at once all still longer ones that they may lead to, so that
   afterwards no frequent phrase has uncounted neighbours.

These passes count hashes, which are far smaller than phrases.  A last pass
counts the phrases themselves, only those whose hash was frequent.  Sets of
phrases are kept as bitmaps of fixed size over the hashes.  Where two phrases
share a hash or a bit, some more phrases are counted, which costs time but
changes no result.

Frequent phrases are scored by how rarely their parts occur without each other,
and a phrase that mostly occurs inside a longer one gives way to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.frames import column
from clickwise.sources.sinks import persist_table

MIN_COUNT = 30
LONGEST = 4
SAMPLE_SHARE = 0.1

FILTER_BITS = 2 ** 26
# Hashes are cut to so many bits before the shuffle, which makes it smaller.
HASH_BITS = 40
# The low bits of a hash that pass the shuffle one by one; hashes share a row by the others.
LOW_BITS = 30
# UTF-8 bytes of text counted together in a task.
BLOCK_BYTES = 3_000_000
# Occurrences of phrases that a task sums up before it passes them on.
COUNTED_AT_ONCE = 4_000_000

# Marks the end of a piece; the byte never occurs in UTF-8.
BREAK = b"\xff"
# A-Z in lower case, tabs as spaces, and the ends of pieces marked.
TEXT_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r",
                             b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)

HASHES = "part int, hashes array<int>, counts array<int>"
COUNTS = "lang string, phrase string, n_words int, count bigint"

# A phrase's score is this many times its count over the summed counts of its parts.
SCORE_UNIT = 2_000_000
# A phrase gives way to a longer one with at least this percentage of its count.
COVERED_PERCENT = 80


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """Prepared texts by language, about BLOCK_BYTES at a time.

    A longer text is cut where a piece ends, so no phrase is cut.
    """
    block: dict[str, list[bytes]] = {}
    size = 0
    slices = (batch.slice(first, 500) for batch in batches
              for first in range(0, batch.num_rows, 500))
    for rows in slices:
        for lang, text in zip(rows.column(0), rows.column(1).cast(pa.large_binary())):
            rest = (text.as_py() or b"").translate(TEXT_BYTES)
            while rest:
                end = len(rest)
                if end > BLOCK_BYTES:
                    end = (rest.rfind(BREAK, 0, BLOCK_BYTES) + 1
                           or rest.find(BREAK, BLOCK_BYTES) + 1 or end)
                block.setdefault(lang.as_py(), []).append(rest[:end])
                size, rest = size + end, rest[end:]
                if size >= BLOCK_BYTES:
                    yield block
                    block, size = {}, 0
    if block:
        yield block


def _mix(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases that go on with one more word."""
    mixed = (hashes ^ words) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))


def _has(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = hashes % np.uint64(FILTER_BITS)
    return (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


class _Tokens:
    """The words of a block in order, numbered and hashed; BREAK ends each piece."""

    def __init__(self, block: dict[str, list[bytes]]):
        self.tokens: list[bytes] = []
        ends = []
        for texts in block.values():
            self.tokens += BREAK.join(texts).replace(BREAK, b" %b " % BREAK).split()
            self.tokens.append(BREAK)
            ends.append(len(self.tokens))
        coded = pa.array(self.tokens, pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self.words = coded.indices.to_numpy().astype(np.int64)
        self.n_distinct = len(distinct)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64,
                                  len(distinct))[self.words]
        self.langs = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        self.lang_hashes = np.fromiter(map(xxhash.xxh64_intdigest, block), np.uint64, len(block))
        self.starts = np.flatnonzero(self.words != distinct.index(BREAK))

    def empty(self, kind: type) -> np.ndarray:
        """A value per token, and one after the last."""
        return np.zeros(len(self.tokens) + 1, kind)


def _occurrences(block: dict[str, list[bytes]], longest: int, proposed: np.ndarray | None,
                 counted: np.ndarray | None) -> Iterator[np.ndarray]:
    """Per phrase length, the hashes of the block's phrases, repeats included.

    A phrase takes part if both its longest parts do and are in the bitmap
    ``proposed`` (None: all are).  Those that took part under the bitmap
    ``counted`` are not given again; of the others nothing is known yet, so they
    count as proposed.
    """
    text = _Tokens(block)
    at = text.starts
    took_part = np.full(len(at), counted is not None)
    hashes = _mix(text.lang_hashes[text.langs[at]], text.hashes[at])
    for length in range(1, longest + 1):
        yield hashes[~took_part]
        # Of the phrase that starts at each token.
        whole, now, before = text.empty(np.uint64), text.empty(bool), text.empty(bool)
        whole[at], now[at], before[at] = hashes, True, took_part
        if proposed is not None:
            now[at] = _has(proposed, hashes) | (~took_part if counted is not None else False)
        if counted is not None:
            before[at] &= _has(counted, hashes)
        at = at[now[at] & now[at + 1]]
        took_part = before[at] & before[at + 1]
        hashes = _mix(whole[at], text.hashes[np.minimum(at + length, len(text.hashes) - 1)])


def _count_hashes(longest: int, proposed=None, counted=None):
    """Arrow batches of (lang, text) to rows of HASHES, COUNTED_AT_ONCE occurrences
    at a time.  The bitmaps are broadcast values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            occurrences = np.concatenate(waiting)
            waiting.clear()
            occurrences &= np.uint64(2 ** HASH_BITS - 1)
            occurrences.sort()
            starts = np.flatnonzero(np.diff(occurrences, prepend=~occurrences[:1]))
            hashes, counts = occurrences[starts], np.diff(starts, append=len(occurrences))
            parts = hashes >> np.uint64(LOW_BITS)
            firsts = np.flatnonzero(np.diff(parts, prepend=~parts[:1]))
            offsets = pa.array(np.append(firsts, len(parts)), pa.int32())
            low = (hashes & np.uint64(2 ** LOW_BITS - 1)).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(parts[firsts].astype(np.int32)), pa.ListArray.from_arrays(offsets, low),
                 pa.ListArray.from_arrays(offsets, counts.astype(np.int32))],
                names=["part", "hashes", "counts"])

        for block in _blocks(batches):
            waiting += _occurrences(block, longest, proposed and proposed.value,
                                    counted and counted.value)
            if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
                yield rows()
        if waiting:
            yield rows()
    return run


def _frequent_hashes(least: int):
    """The rows of HASHES of one part to the hashes with ``least`` occurrences."""
    def run(rows: pa.Table) -> pa.Table:
        counts = pa.table([pc.list_flatten(rows["hashes"]), pc.list_flatten(rows["counts"])],
                          ["hash", "count"])
        sums = counts.group_by("hash", use_threads=False).aggregate([("count", "sum")])
        low = sums.filter(pc.field("count_sum") >= least)["hash"].to_numpy().astype(np.int64)
        return pa.table({"hash": low + (rows["part"][0].as_py() << LOW_BITS)})
    return run


def _count_phrases(longest: int, frequent):
    """Arrow batches of (lang, text) to rows of COUNTS, by block: the phrases in the
    broadcast bitmap ``frequent``, and all words of each language as a row
    without phrase."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            names, text = pa.array(list(block), pa.string()), _Tokens(block)

            def rows(langs, phrases, length, counts) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([
                    names.take(pa.array(langs)), phrases,
                    pa.array(np.full(len(langs), length, np.int32)),
                    pa.array(counts.astype(np.int64))], names=["lang", "phrase", "n_words", "count"])

            at = text.starts
            yield rows(np.arange(len(names)), pa.nulls(len(names), pa.string()), 0,
                       np.bincount(text.langs[at], minlength=len(names)))
            hashes = _mix(text.lang_hashes[text.langs[at]], text.hashes[at])
            numbers = text.langs[at]  # of the phrase so far, without its last word
            for length in range(1, longest + 1):
                kept = _has(frequent.value, hashes)
                at, hashes = at[kept], hashes[kept]
                codes = numbers[kept] * text.n_distinct + text.words[at + length - 1]
                _, first, numbers, counts = np.unique(codes, return_index=True, return_inverse=True,
                                                      return_counts=True)
                phrases = [b" ".join(text.tokens[i:i + length]) for i in at[first].tolist()]
                yield rows(text.langs[at[first]], pa.array(phrases, pa.binary()).cast(pa.string()),
                           length, counts)
                inside = text.empty(bool)
                inside[at] = True
                longer = inside[at + 1]
                at, numbers = at[longer], numbers[longer]
                hashes = _mix(hashes[longer],
                              text.hashes[np.minimum(at + length, len(text.hashes) - 1)])
    return run


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """The bitmap of a column of hashes: FILTER_BITS bits, however many there are."""
    bits = (hashes.select(F.pmod("hash", F.lit(FILTER_BITS)).alias("bit"))
            .groupBy(F.expr("bit div 64").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[bits.column(0).to_numpy()] = bits.column(1).to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST,
                     sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """(lang, phrase, n_words, count) of every phrase with ``min_count`` occurrences.

    Phrases have up to ``longest`` words, joined by one space, and do not cross
    the end of a piece (``. , ; : ! ?`` or a line break).  A row without phrase
    holds the number of all words of its language.  A null language is ``und``;
    null texts have no words.  ``sample_share`` decides what is proposed first,
    not what is found.
    """
    spark = documents.sparkSession
    lang, text = F.coalesce(column("lang"), F.lit("und")).alias("lang"), column("text").alias("text")
    texts = documents.select(lang, text)
    sample = documents.where(F.pmod(F.xxhash64(column("doc_id"), column("text")), F.lit(1_000_000))
                             < int(sample_share * 1_000_000)).select(lang, text)

    def frequent_in(rows: DataFrame, least: int, length: int, *bitmaps: np.ndarray) -> np.ndarray:
        run = _count_hashes(length, *map(spark.sparkContext.broadcast, bitmaps))
        return _bitmap(rows.mapInArrow(run, HASHES).groupBy("part")
                       .applyInArrow(_frequent_hashes(least), "hash bigint"))

    # What the sample misses costs less to find later than rare phrases to count.
    proposed = frequent_in(sample, max(2, round(min_count * sample_share)), longest - 1)
    frequent = frequent_in(texts, min_count, longest, proposed)
    if (frequent & ~proposed).any():
        frequent |= frequent_in(texts, min_count, longest, proposed | frequent, proposed)
    run = _count_phrases(longest, spark.sparkContext.broadcast(frequent))
    return (texts.mapInArrow(run, COUNTS).groupBy("lang", "phrase", "n_words")
            .agg(F.sum("count").alias("count"))
            .where((F.col("count") >= min_count) | F.col("phrase").isNull()))


def _least_bound_cuts(counts: DataFrame) -> DataFrame:
    """(lang, phrase, n_words, a, l, r, score) of every phrase of two words or
    more, cut where its parts belong together least."""
    cuts = (counts.where(F.col("n_words") > 1)
            .select("lang", "phrase", "n_words", F.col("count").alias("a"),
                    F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
            .withColumns({"_head": F.expr("substring_index(phrase, ' ', k)"),
                          "_tail": F.expr("substring_index(phrase, ' ', k - n_words)")}))
    heads, tails = (counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name))
                    for part, name in (("_head", "l"), ("_tail", "r")))
    # The product may need more than 64 bits.
    score = F.expr(f"cast(({SCORE_UNIT}BD * a) div cast(l + r as decimal(20, 0)) as bigint)")
    return (cuts.join(heads, ["lang", "_head"]).join(tails, ["lang", "_tail"])
            .groupBy("lang", "phrase", "n_words", "a")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "n_words", "a", "cut.l", "cut.r", "cut.score"))


def _most_frequent_around(counts: DataFrame) -> DataFrame:
    """(lang, phrase, around): the highest count of a longer phrase that holds it."""
    inside = F.expr("""explode(flatten(transform(sequence(2, n_words - 1), size ->
        transform(sequence(1, n_words - size + 1), at ->
            array_join(slice(split(phrase, ' '), at, size), ' ')))))""")
    return (counts.where(F.col("n_words") > 2).select("lang", inside.alias("phrase"), "count")
            .groupBy("lang", "phrase").agg(F.max("count").alias("around")))


def collocations(documents: DataFrame, top: int = 2000, min_count: int = MIN_COUNT,
                 longest: int = LONGEST, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases.

    ``a``, ``l`` and ``r`` count the phrase and its two parts at its weakest cut,
    ``n`` all words of the language.  Equal scores go by higher ``a``, then by
    phrase.  See ``frequent_phrases`` for what a phrase is.
    """
    counts = persist_table(documents.sparkSession, "frequent-phrases",
                           frequent_phrases(documents, min_count, longest, sample_share))
    phrases = counts.where(F.col("phrase").isNotNull())
    totals = counts.where(F.col("phrase").isNull()).select("lang", F.col("count").alias("n"))
    covered = F.col("around") * 100 >= F.col("a") * COVERED_PERCENT
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (_least_bound_cuts(phrases)
            .join(_most_frequent_around(phrases), ["lang", "phrase"], "left")
            .where(~F.coalesce(covered, F.lit(False)))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n",
                    "score"))
