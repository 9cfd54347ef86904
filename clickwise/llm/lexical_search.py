"""Ranked lexical search of many queries at once, by a dual tree.

A document scores, for each distinct term of an item, the term's weight (rarer
terms weigh more) times its impact in the document (how often it occurs, against
the document's length).  Both sides are vectors over the items' terms, and a
score is their product.

Documents and items are each put into a hierarchy whose nodes hold the largest
value of every coordinate below them.  The product of a document node and an
item node bounds every score between them.  Where it lies under the weakest
k-th score of the node's items, all these pairs are skipped at once; elsewhere
their children are compared, down to single scores.  Nothing is lost: the bound
and the scores are whole numbers below 2**53, so doubles hold them exactly.

Every task searches its share of the documents, and the tasks' best rows are
merged.  A search of a small share of the documents comes first: its k-th scores
are lower bounds of the final ones, so tasks can skip from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.frames import column
from clickwise.sources.sinks import persist_table

# Items searched together: their terms are kept in every task.
BLOCK_TERMS = 4096
BLOCK_ITEMS = 1024
# One document in so many is searched first, for the starting bounds.
FIRST_SHARE = 64

# Documents compared at a time, and children per node from the root down.
DOCUMENTS_AT_ONCE = 2048
DOCUMENT_FANOUT = (8, 16)
ITEM_FANOUT = (4, 4)

# Letters and digits stay, with A-Z in lower case; other ASCII separates terms.
TERM_BYTES = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)) \
    + bytes(range(128, 256))
NO_ID = np.iinfo(np.int64).min

VECTORS = "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>"
FOUND = "item int, doc_id bigint, score bigint"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(TERM_BYTES).split()


@dataclass
class ItemBlock:
    """Items searched together; terms are numbers in ``vocabulary``."""

    ids: list
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


def item_blocks(items: DataFrame) -> Iterator[ItemBlock]:
    """Items in blocks of bounded size, read one after the other.

    Rows with one ``item_id`` are one item with all their terms.  Items without
    terms are left out.
    """
    block = ItemBlock([], [], {})
    grouped = (items.select(column("item_id").alias("item_id"), column("text").alias("text"))
               .groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")))
    for row in grouped.orderBy("item_id").toLocalIterator():
        terms = set(terms_of(row["text"].encode()))
        if not terms:
            continue
        new = terms - block.vocabulary.keys()
        if block.ids and (len(block.ids) == BLOCK_ITEMS
                          or len(block.vocabulary) + len(new) > BLOCK_TERMS):
            yield block
            block, new = ItemBlock([], [], {}), terms
        for term in sorted(new):
            block.vocabulary[term] = len(block.vocabulary)
        block.ids.append(row["item_id"])
        block.terms.append(np.array(sorted(block.vocabulary[term] for term in terms)))
    if block.ids:
        yield block


def _vectors(vocabulary: dict[bytes, int]):
    """Arrow batches of (doc_id, text) to rows of VECTORS."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                codes, lengths = [], []
                for row, text in enumerate(rows.column(1).cast(pa.large_binary())):
                    words = terms_of(text.as_py() or b"")
                    lengths.append(len(words))
                    found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                    codes.append(found[found >= 0] + row * size)
                codes, counts = np.unique(np.concatenate(codes), return_counts=True)
                ends = np.searchsorted(codes, np.arange(len(lengths) + 1) * size).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(lengths, pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array((codes % size).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))],
                    names=["doc_id", "n_terms", "terms", "counts"])
    return run


def _levels(rows: np.ndarray, fanout: tuple[int, ...], merge) -> list[np.ndarray]:
    """The rows, and above them one level per fanout that merges so many nodes;
    widest nodes first.  Missing rows count as zero."""
    levels = [rows]
    for children in reversed(fanout):
        below = levels[0]
        missing = -len(below) % children
        below = np.concatenate([below, np.zeros((missing, *below.shape[1:]), below.dtype)])
        levels[0] = below
        levels.insert(0, merge(below.reshape(-1, children, *below.shape[1:]), axis=1))
    return levels


class _Search:
    """The best ``k`` documents of every item among those offered so far."""

    def __init__(self, terms: list[np.ndarray], weights: np.ndarray, bounds: np.ndarray, k: int):
        self.k, self.weights = k, weights
        vectors = np.zeros((len(terms), len(weights)))
        for item, own in enumerate(terms):
            vectors[item, own] = weights[own]
        # Items with the same rarest term lie side by side.
        self.order = np.argsort(vectors.argmax(1), kind="stable")
        self.items = _levels(vectors[self.order], ITEM_FANOUT, np.max)
        self.used = [[np.flatnonzero(node) for node in level] for level in self.items]
        self.bounds = bounds[self.order].astype(float)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, docs: np.ndarray, impacts: np.ndarray) -> None:
        """Compare documents, given by id and impact of every term."""
        order = np.argsort((impacts * self.weights).argmax(1), kind="stable")
        self.docs = docs[order]
        self.nodes = _levels(impacts[order], DOCUMENT_FANOUT, np.max)
        # An item without a k-th score yet takes any score above zero.  Nodes
        # filled up with missing items get the bound 1, which hides none.
        self.weakest = _levels(np.maximum(self.bounds, 1), ITEM_FANOUT, np.min)
        self.weakest = [np.maximum(level, 1) for level in self.weakest]
        self.found: list[tuple] = []
        self._compare(0, slice(0, len(self.nodes[0])), slice(0, len(self.items[0])))
        if self.found:
            self._keep_best()

    def _compare(self, level: int, docs: slice, items: slice) -> None:
        used = (self.used[level][items.start] if items.stop - items.start == 1 else
                np.unique(np.concatenate(self.used[level][items])))
        products = self.nodes[level][docs][:, used] @ self.items[level][items][:, used].T
        pairs = np.nonzero(products >= self.weakest[level][items])
        if level == len(DOCUMENT_FANOUT):
            self.found.append((pairs[1] + items.start, pairs[0] + docs.start, products[pairs]))
            return
        wide, tall = DOCUMENT_FANOUT[level], ITEM_FANOUT[level]
        for doc, item in zip((pairs[0] + docs.start).tolist(), (pairs[1] + items.start).tolist()):
            self._compare(level + 1, slice(doc * wide, doc * wide + wide),
                          slice(item * tall, item * tall + tall))

    def _keep_best(self) -> None:
        item, doc, score = (np.concatenate(part) for part in zip(*self.found))
        item = np.concatenate([self.item, item])
        doc = np.concatenate([self.doc, self.docs[doc]])
        score = np.concatenate([self.score, score.astype(np.int64)])
        order = np.lexsort((doc, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        best = place < self.k
        self.item, self.doc, self.score = item[best], doc[order][best], score[order][best]
        last = place[best] == self.k - 1
        self.bounds[self.item[last]] = np.maximum(self.bounds[self.item[last]], self.score[last])

    def rows(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(self.order[self.item].astype(np.int32)),
            pa.array(self.doc, mask=self.doc == NO_ID), pa.array(self.score)],
            names=["item", "doc_id", "score"])


def _search(terms: list[np.ndarray], weights: np.ndarray, bounds: np.ndarray, k: int):
    """Arrow batches of (doc_id, norm, terms, counts) to rows of FOUND."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(terms, weights, bounds, k)
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                rows = batch.slice(first, DOCUMENTS_AT_ONCE)
                docs = rows.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                lengths = rows.column(2).value_lengths().to_numpy(zero_copy_only=False)
                place = np.repeat(np.arange(len(docs)), lengths)
                norms = np.repeat(rows.column(1).to_numpy(), lengths)
                counts = rows.column(3).flatten().to_numpy()
                impacts = np.zeros((len(docs), len(weights)))
                impacts[place, rows.column(2).flatten().to_numpy()] = (
                    1_000_000_000 * counts // (1000 * counts + 20 * norms))
                search.offer(docs, impacts)
        yield search.rows()
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each item's first ``k`` rows over all tasks, with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank_block(documents: DataFrame, block: ItemBlock, k: int) -> DataFrame:
    spark = documents.sparkSession
    texts = documents.select(column("doc_id").cast("bigint").alias("doc_id"),
                             column("text").alias("text"))
    vectors = persist_table(spark, "term-vectors", texts.mapInArrow(
        _vectors(block.vocabulary), VECTORS).where(F.col("n_terms") > 0))
    n_docs, n_terms = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row per term of the block.
    holding = np.zeros(len(block.vocabulary))
    for row in (vectors.select(F.explode("terms").alias("term")).groupBy("term").count()).collect():
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                        for df in holding.tolist()], float)
    norm = F.expr(f"50 + (50BD * n_terms * {n_docs}BD) div {max(n_terms, 1)}BD")
    matching = vectors.where(F.size("terms") > 0).select(
        "doc_id", norm.cast("bigint").alias("norm"), "terms", "counts")

    def search(rows: DataFrame, bounds: np.ndarray) -> DataFrame:
        return _best(rows.mapInArrow(_search(block.terms, weights, bounds, k), FOUND), k)

    bounds = np.zeros(len(block.ids))
    first = search(matching.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0), bounds)
    for row in first.where(F.col("rank") == k).collect():
        bounds[row["item"]] = row["score"]
    names = spark.createDataFrame(list(enumerate(block.ids)), "item int, item_id bigint")
    return search(matching, bounds).join(F.broadcast(names), "item").select(
        "item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` best documents.

    Terms are runs of letters and digits, only A-Z in lower case.  Only scores
    above zero count; equal ones go by ascending ``doc_id``, null first.  Texts
    that are null or hold no term match nothing and do not count as documents.
    Repeated document rows are ranked one by one.  Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = documents.sparkSession
    ranked = None
    for block in item_blocks(items):
        part = persist_table(spark, "search-results", _rank_block(documents, block, k))
        ranked = part if ranked is None else ranked.unionByName(part)
    if ranked is None:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return ranked
