"""Benchmark decontamination with one Aho-Corasick automaton.

Test questions and answers are normalised to lower-case words and cut into
windows of 13 consecutive words (a shorter item is one window).  All windows
go into a single automaton over word numbers, and every document is scanned
once: each word moves the automaton one step, whatever the number of windows.
A document word inside an occurring window is *hit*; a document is
contaminated when at least one in twenty of its words is hit.

The automaton is sent to every executor, so its size is bounded: a benchmark
of more than ``block_words`` words is cut into blocks of whole items, and the
documents are scanned once per block while the spans found so far travel with
the rows.
"""

from __future__ import annotations

import re
from itertools import repeat

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickwise.llm.frames import LOWER_ASCII, annotate, column, free_name

WINDOW_WORDS = 13
HIT_SHARE = 20  # contaminated from one hit word in this many
BLOCK_WORDS = 200_000

# Letters, digits and everything outside ASCII belong to words.  The table
# maps single bytes to single bytes, so offsets stay those of the original.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER_ASCII)
_WORD = re.compile(rb"[^ ]+")

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
CONTAMINATION = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("item_ids", ArrayType(StringType())),
    StructField("word_spans", ArrayType(SPAN)),
    StructField("text_spans", ArrayType(SPAN)),
])


def normalised_words(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text; none for null."""
    return text.translate(_WORD_BYTES).split() if text else []


def item_windows(words: list[bytes], size: int = WINDOW_WORDS) -> set[tuple[bytes, ...]]:
    """The windows of an item: ``size`` consecutive words, or all if fewer."""
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


class ItemAutomaton:
    """Finds the windows of a set of benchmark items in word lists."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], size: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            for window in item_windows(normalised_words(text), size):
                key = tuple(self.numbers.setdefault(word, len(self.numbers) + 1)
                            for word in window)
                owners.setdefault(key, set()).update([] if item_id is None else [item_id])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, ids in owners.items():
            self.automaton.add_word(key, (len(key), tuple(ids)))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The merged [start, end) spans of hit words, and the items found."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        if words and not self.empty:
            for last, (length, ids) in self.automaton.iter(
                    tuple(map(self.numbers.get, words, repeat(0)))):
                spans.append((last + 1 - length, last + 1))
                found.update(ids)
        return merge_spans(spans), found


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; touching spans become one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def text_spans(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word spans as [start, end) character offsets in the original text."""
    if not spans:
        return []
    places = [m.span() for m in _WORD.finditer(text.translate(_WORD_BYTES))]
    out, at, chars = [], 0, 0
    for first, last in spans:
        ends = []
        for byte in (places[first][0], places[last - 1][1]):
            chars += len(text[at:byte].decode("utf-8", "replace"))
            at = byte
            ends.append(chars)
        out.append((ends[0], ends[1]))
    return out


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_words: int) -> list[list]:
    """The items in lists of about ``block_words`` words, one list at a time."""
    items = benchmark.select(column(item_id).cast("string").alias("item_id"),
                             column(text).cast("binary").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, -(-size // (6 * block_words)))  # six bytes to a word, roughly
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for number in range(count):
        rows = items if count == 1 else items.filter(block == number)
        yield [(r["item_id"], None if r["text"] is None else bytes(r["text"]))
               for r in rows.collect()]


def find_items(docs: DataFrame, benchmark: DataFrame, keep: list[str], name: str,
               text: str = "text", item_id: str = "item_id", item_text: str = "text",
               window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the struct column ``name`` describing the benchmark text in each row.

    The struct holds the number of words and of hit words, the sorted ids of
    the items found, and the hit passages as word and as character offsets.
    Null and empty texts have no words; an empty benchmark hits nothing; an
    item without an id hits words but is not listed.
    """
    spark = docs.sparkSession
    found = None
    frame, columns = docs, keep
    for block in _blocks(benchmark, item_id, item_text, block_words):
        automaton = spark.sparkContext.broadcast(block)

        def start(items=automaton):
            search = ItemAutomaton(items.value, window)

            def scan(texts: list[bytes | None]) -> dict[str, list]:
                out: dict[str, list] = {field: [] for field in CONTAMINATION.names}
                for value in texts:
                    words = normalised_words(value)
                    spans, ids = search.scan(words)
                    out["n_words"].append(len(words))
                    out["n_hit"].append(sum(end - first for first, end in spans))
                    out["item_ids"].append(sorted(ids))
                    out["word_spans"].append([{"start": a, "end": b} for a, b in spans])
                    out["text_spans"].append([{"start": a, "end": b}
                                              for a, b in text_spans(value or b"", spans)])
                return out
            return scan

        step = free_name(frame, name if found is None else "block")
        carried = [*columns, *([] if text in columns else [text]), *([found] if found else [])]
        frame = annotate(frame, text, carried, step, CONTAMINATION, start)
        if found is None:
            found = step
        else:
            frame = frame.withColumn(found, _united(column(found), column(step))).drop(step)
    return frame.select(*[column(c) for c in keep], column(found).alias(name))


def _united(a, b):
    """Two blocks' findings in one text, overlapping spans merged."""
    def merged(field: str):
        spans = F.array_sort(F.concat(a[field], b[field]))
        empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

        def add(done, span):
            last = F.element_at(done, -1)
            joined = F.struct(last["start"].alias("start"),
                              F.greatest(last["end"], span["end"]).alias("end"))
            return (F.when(F.size(done) == 0, F.array(span))
                    .when(span["start"] <= last["end"],
                          F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                    .otherwise(F.concat(done, F.array(span))))
        return F.aggregate(spans, empty, add)

    words = merged("word_spans")
    return F.struct(
        a["n_words"].alias("n_words"),
        F.aggregate(words, F.lit(0).cast("bigint"),
                    lambda total, s: total + s["end"] - s["start"]).alias("n_hit"),
        F.array_sort(F.array_union(a["item_ids"], b["item_ids"])).alias("item_ids"),
        words.alias("word_spans"),
        merged("text_spans").alias("text_spans"))


def is_contaminated(found, share: int = HIT_SHARE):
    """True when at least one word in ``share`` lies in a benchmark window."""
    return (found["n_hit"] > 0) & (found["n_hit"] * share >= found["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    name = free_name(docs, "found")
    scanned = find_items(docs, benchmark, docs.columns, name, text)
    return scanned.filter(~is_contaminated(column(name))).drop(name)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found and the verdict.

    ``items_sha256`` is the digest of the found ids, sorted as strings and
    joined by commas; ``text_spans`` are the hit passages in the original.
    """
    found = F.col("found")
    return (find_items(docs, benchmark, ["doc_id"], "found")
            .select("doc_id", found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
                    F.size(found["item_ids"]).cast("bigint").alias("n_items"),
                    F.sha2(F.concat_ws(",", found["item_ids"]), 256).alias("items_sha256"),
                    is_contaminated(found).alias("contaminated"),
                    found["text_spans"].alias("text_spans")))
