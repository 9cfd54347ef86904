"""The balanced sample: shares that are met, as many documents as possible, odd rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickwise.llm import mixing

CELLS = "source string, lang string, topic string, tokens bigint"


def sums(rows, name: str, value: str) -> Counter:
    total = Counter()
    for row in rows:
        total[row[name]] += row[value]
    return total


def test_rare_languages_keep_their_own_targets(spark):
    rows = [(s, lang, "", n) for s in "ab" for lang, n in (("en", 60_000), ("de", 39_900))]
    rows += [("a", "fo", "", 60), ("b", "fo", "", 20), ("a", "gd", "", 50), ("b", "gd", "", 70)]
    cells = spark.createDataFrame(rows, CELLS)
    targets = {"source": [("a", 0.6), ("b", 0.4)], "topic": [("", 1.0)],
               "lang": [("en", 0.5), ("de", 0.4985), ("fo", 0.001), ("gd", 0.0005)]}
    assert sorted(mixing.common_languages(cells)) == ["de", "en"]
    fitted = mixing.fit_cells(cells, {d: spark.createDataFrame(t, "value string, wanted double")
                                      for d, t in targets.items()}).collect()
    for dimension, wanted in targets.items():
        assert sums(fitted, dimension, "weight") == pytest.approx(dict(wanted), rel=0.01)


def test_default_shares_thin_large_groups_and_never_contradict_each_other(spark):
    # The topic "law" exists in English only, so English can't shrink freely.
    cells = spark.createDataFrame([("a", "en", "law", 500), ("a", "en", "", 300), ("b", "de", "", 150),
                                   ("b", "fr", "", 50)], CELLS)
    targets = mixing.thinned_shares(cells)
    fitted = mixing.fit_cells(cells, targets)
    for dimension, table in targets.items():
        wanted = {row["value"]: row["wanted"] for row in table.collect()}
        assert sum(wanted.values()) == pytest.approx(1)
        assert sums(fitted.collect(), dimension, "weight") == pytest.approx(wanted, rel=0.02)
    english = targets["lang"].filter("value = 'en'").first()["wanted"]
    assert english < 0.8


def test_the_default_sample_is_the_largest_with_the_wanted_mix(spark):
    cells = spark.createDataFrame([("a", "", "", 800, 0.5), ("b", "", "", 200, 0.5)], CELLS + ", weight double")
    # Half of the sample from the 200 tokens of b: 400 tokens, and up to 1 % of the mix may be missing.
    assert mixing.largest_share(cells) == pytest.approx(0.4)
    found = {row["source"]: row["probability"] for row in mixing.inclusion_probabilities(cells).collect()}
    assert found == pytest.approx({"a": 0.25, "b": 1.0})
    smaller = {r["source"]: r["probability"] for r in mixing.inclusion_probabilities(cells, 0.1).collect()}
    assert smaller == pytest.approx({"a": 0.0625, "b": 0.25})


def test_even_corpora_are_kept_whole(spark):
    docs = spark.createDataFrame([(i, "one two three", "abcd"[i % 4], "wxyz"[i // 4 % 4]) for i in range(160)],
                                 "doc_id bigint, text string, lang string, source string")
    plan = mixing.mixing_plan(docs).collect()
    assert len(plan) == 160 and all(row["sampled"] and row["n_tokens"] == 3 for row in plan)


def test_odd_rows_and_clashing_names(spark):
    rows = [(1, None, None, None, "x"), (1, "a b c", None, "s", "x"), (1, "a b c", None, "s", "x"),
            (None, "", "en", "s", "x"), (3, "d e", "en", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, mix string")
    mixed, name = mixing.mix(docs)
    found = mixed.collect()
    assert name != "mix" and len(found) == len(rows)
    assert not any(row[name]["sampled"] for row in found if not row["text"])
    twins = [row[name] for row in found if row["text"] == "a b c"]
    assert twins[0] == twins[1] and twins[0]["n_tokens"] == 3
    assert mixing.sample_mix(docs).columns == docs.columns
    nothing = docs.withColumn("text", F.lit(None).cast("string"))
    assert mixing.sample_mix(nothing).collect() == []
