"""Ranked search against scoring every pair of item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clickwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item_id in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item_id for t in terms(text)}
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        found += [(item_id, rank, doc_id, -score)
                  for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with copies, nulls, empty and long texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(400)]

    def text(n):
        return "".join(w.title() + rng.choice([" ", ", ", "-", "\n"])
                       for w in rng.choices(words, [1 / (i + 1) for i in range(400)], k=n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(3000)]
    docs += [(5000 + i, docs[9][1]) for i in range(200)]
    docs += [(None, docs[9][1]), (9001, None), (9002, ""), (9003, " -- "), (9004, text(20_000)), docs[0]]
    items = [(i, text(rng.randint(1, 12))) for i in range(60)]
    items += [(100, docs[9][1]), (101, None), (102, "?!"), (103, "unknownword"), (3, text(4))]
    return docs, items


@pytest.mark.parametrize("limit", [None, 40])
def test_best_documents_match_brute_force(spark, tables, monkeypatch, limit):
    docs, items = tables
    if limit:  # several blocks of items
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", limit)
        items = items[:12]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, rank string")
        .repartition(3),
        spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, score int"), 50)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, 50)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id bigint, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"),
                                         items.limit(0)).count() == 0
