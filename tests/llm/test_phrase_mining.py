"""Phrases against counting every phrase of a small corpus."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from clickwise.llm import phrase_mining


def plain_counts(rows):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts, totals


def plain_collocations(rows, top, least):
    counts, totals = plain_counts(rows)
    found = []
    for lang, count in counts.items():
        candidates = {p: c for p, c in count.items() if " " in p and c >= least}
        kept = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * c >= 80 * a
                   for longer, c in candidates.items()):
                continue
            words = phrase.split(" ")
            score, _, left, right = min(
                (2_000_000 * a // (count[h] + count[t]), k, count[h], count[t])
                for k in range(1, len(words))
                for h, t in [(" ".join(words[:k]), " ".join(words[k:]))])
            kept.append((-score, -a, phrase.encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in which some words often follow each other."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["Été", "x\x00y", "z z"]
    fixed = ["New York City", "as well as the", "red tape", "a a a a a"]
    rows = []
    for i in range(400):
        parts = [rng.choice(fixed if rng.random() < 0.2 else words) + rng.choice([" ", " ", "\t", ". ", "\n"])
                 for _ in range(rng.randint(0, 60))]
        rows.append((i, rng.choice(["en", "de", None]), "".join(parts)))
    return rows + [(900, "en", None), (901, "und", "red tape " * 3000), (None, "en", rows[5][2]), rows[0]]


@pytest.mark.parametrize("share", [0.0, 0.1, 1.0])
def test_phrases_match_plain_counts(spark, rows, monkeypatch, share):
    monkeypatch.setattr(phrase_mining, "BLOCK_BYTES", 3000)
    docs = spark.createDataFrame([(*r, 1) for r in rows],
                                 "doc_id bigint, lang string, text string, count int").repartition(2)
    found = phrase_mining.collocations(docs, top=40, min_count=12, sample_share=share)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 40, 12)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, lang string, text string")
    assert phrase_mining.collocations(docs).count() == 0


def test_counted_hashes_share_rows():
    words = [f"w{i}" for i in range(20_000)] + ["w7"] * 3
    texts = pa.record_batch({"lang": ["en"], "text": [" ".join(words)]})
    rows = pa.Table.from_batches(phrase_mining._count_hashes(1)([texts]))
    assert rows.num_rows <= 2 ** (phrase_mining.HASH_BITS - phrase_mining.LOW_BITS)

    def frequent(least):
        return [h for i in range(rows.num_rows)
                for h in phrase_mining._frequent_hashes(least)(rows.slice(i, 1))["hash"].to_pylist()]
    assert len(set(frequent(1))) == 20_000 and len(frequent(4)) == 1 and not frequent(5)
    assert set(frequent(4)) < set(frequent(1)) and max(frequent(1)) < 2 ** phrase_mining.HASH_BITS
