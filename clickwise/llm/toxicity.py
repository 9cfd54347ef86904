"""Toxicity classifier with a counterfactual penalty on identity terms.

A logistic model scores a text by which words and word beginnings occur in it.
Labelled data tends to mention some groups mostly in abuse, so a plain model
learns that naming the group is toxic.  Here every labelled text that names a
group is copied with the term swapped for another group's and for a neutral
word, and the fit is penalised for each change of score between the copies.
Identity terms so lose the weight that the labels alone would give them.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from clickwise.llm.frames import annotate, column, free_name, id_bucket
from clickwise.sources.sinks import persist_table

# The most labelled texts the model is fitted on, and the most features it has.
SAMPLE_ROWS = 20_000
MAX_FEATURES = 4_000
MIN_ASSOCIATION = 15.0  # log-likelihood ratio of a feature with the label
PREFIX_LENGTHS = range(4, 9)

# Terms for groups of people; the last of each line is a neutral stand-in.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "local"),
    ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist", "religious"),
    ("muslims", "jews", "christians", "hindus", "buddhists", "atheists", "believers"),
    ("black", "white", "asian", "latino", "african", "european", "american", "foreign"),
    ("immigrants", "refugees", "foreigners", "migrants", "residents"),
    ("disabled", "blind", "deaf", "elderly", "young"),
    ("frauen", "männer", "muslime", "juden", "christen", "ausländer", "menschen"),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "étrangers", "gens"),
    ("mujeres", "hombres", "musulmanes", "judíos", "cristianos", "extranjeros", "personas"),
)
NEXT_TERM = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS
             for i, term in enumerate(group)}
NEUTRAL_TERM = {term: group[-1] for group in IDENTITY_TERMS for term in group}

_LETTERS = re.compile(r"[^\W\d_]+")
REMEMBERED_WORDS = 100_000


def text_words(text: bytes | None) -> set[str]:
    """The distinct lower-case letter sequences of a text."""
    return set(_LETTERS.findall(text.decode("utf-8", "replace").lower())) if text else set()


def word_features(word: str) -> list[str]:
    """The word itself and, marked ``*``, its beginnings of 4 to 8 letters."""
    return [word, *(word[:n] + "*" for n in PREFIX_LENGTHS if n <= len(word))]


class FeatureIndex:
    """The numbers of the selected features that occur in a text."""

    def __init__(self, features: list[str]):
        self.number = {feature: i for i, feature in enumerate(features)}
        self.seen: dict[str, tuple[int, ...]] = {}

    def __call__(self, words: set[str]) -> list[int]:
        found: set[int] = set()
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen.clear()
        for word in words:
            numbers = self.seen.get(word)
            if numbers is None:
                numbers = self.seen[word] = tuple(
                    self.number[f] for f in word_features(word) if f in self.number)
            if numbers:
                found.update(numbers)
        return sorted(found)


def counterfactuals(words: set[str]) -> list[set[str]]:
    """The words with each identity term swapped, and with each made neutral."""
    if words.isdisjoint(NEXT_TERM):
        return []
    return [{terms.get(word, word) for word in words} for terms in (NEXT_TERM, NEUTRAL_TERM)]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` texts with a 0/1 label, chosen by a hash of their id.

    Repeated labels of one document count as toxic if any is."""
    chosen = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "toxic"))


def _select_features(sample: DataFrame, limit: int) -> list[str]:
    """The features most associated with the label, by log-likelihood ratio."""
    def start():
        def run(texts):
            return {"names": [[f for w in text_words(t) for f in word_features(w)] for t in texts]}
        return run
    kind = StructType([StructField("names", ArrayType(StringType()))])
    named = annotate(sample, "text", ["toxic"], "features", kind, start)
    counts = (named.select("toxic", F.explode(F.array_distinct("features.names")).alias("feature"))
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= 3))
    total = sample.agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).first()
    toxic, rows = float(total["t"] or 0), float(total["n"])
    if not 0 < toxic < rows:
        return []

    def term(observed, expected):
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
    n, t = F.col("n").cast("double"), F.col("toxic").cast("double")
    ratio = 2 * (term(t, n * toxic / rows) + term(n - t, n * (rows - toxic) / rows)
                 + term(toxic - t, (rows - n) * toxic / rows)
                 + term(rows - toxic - n + t, (rows - n) * (rows - toxic) / rows))
    best = (counts.withColumn("ratio", ratio).filter(F.col("ratio") >= MIN_ASSOCIATION)
            .orderBy(F.desc("ratio"), "feature").limit(limit))
    return [row["feature"] for row in best.collect()]


class ToxicityModel:
    """Feature weights and a bias; ``score`` gives probabilities of label 1."""

    def __init__(self, features: list[str], weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def scorer(self):
        index = FeatureIndex(self.features)
        weights = self.weights.tolist()

        def score(texts: list[bytes | None]) -> list[float]:
            logits = [self.bias + sum(weights[i] for i in index(text_words(t))) for t in texts]
            return [1 / (1 + math.exp(-max(-50.0, min(50.0, z)))) for z in logits]
        return score


def fit_weights(rows: list[list[int]], labels: np.ndarray, swaps: list[tuple[int, list[int]]],
                size: int, fairness: float = 10.0, ridge: float = 1e-5,
                steps: int = 2_000) -> tuple[np.ndarray, float]:
    """Logistic weights over present features, by accelerated gradient steps.

    ``swaps`` pairs a row's number with the features of a copy whose identity
    terms were swapped; ``fairness`` weighs the squared change of its logit.
    """
    count = max(1, len(rows))
    lengths = np.array([len(r) for r in rows], np.int64)
    of_row = np.repeat(np.arange(len(rows)), lengths)
    feature = np.array([i for r in rows for i in r], np.int64)
    changed = [(k, i, sign) for k, (row, copy) in enumerate(swaps)
               for sign, these, those in ((1.0, copy, rows[row]), (-1.0, rows[row], copy))
               for i in set(these) - set(those)]
    pair, moved, sign = (np.array(c) for c in zip(*changed)) if changed else (np.zeros(0, int),) * 3

    weights, velocity = np.zeros(size + 1), np.zeros(size + 1)
    bias = np.array([math.log((labels.sum() + 1) / (count - labels.sum() + 1))])
    weights[-1] = bias[0]
    # One rate per feature, from a bound on the loss's curvature along it.
    curve = np.append(np.bincount(feature, lengths[of_row] + 1.0, minlength=size),
                      (lengths + 1.0).sum()) / (4 * count)
    if len(moved):
        together = np.bincount(pair)[pair].astype(float)
        curve[:size] += 2 * fairness * np.bincount(moved, together, minlength=size) / count
    rate = 1.0 / (curve + ridge + 1e-9)
    for _ in range(steps):
        ahead = weights + velocity * 0.9
        logits = np.bincount(of_row, ahead[feature], minlength=len(rows)) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels
        gradient = np.append(np.bincount(feature, error[of_row], minlength=size), error.sum()) / count
        if len(moved):
            change = np.bincount(pair, sign * ahead[moved], minlength=len(swaps))
            gradient[:size] += 2 * fairness * np.bincount(
                moved, sign * change[pair], minlength=size) / count
        gradient[:size] += ridge * ahead[:size]
        velocity = 0.9 * velocity - rate * gradient
        weights = weights + velocity
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                 max_features: int = MAX_FEATURES, fairness: float = 10.0) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled texts.

    The driver receives at most ``sample_rows`` short lists of feature numbers.
    Without both labels in the sample every text gets the only label's
    probability, or 0 without any label.
    """
    sample = persist_table(docs.sparkSession, "toxicity", labelled_sample(docs, labels, sample_rows))
    features = _select_features(sample, max_features)

    def start():
        index = FeatureIndex(features)

        def run(texts):
            words = [text_words(t) for t in texts]
            return {"own": [index(w) for w in words],
                    "swapped": [[index(c) for c in counterfactuals(w)] for w in words]}
        return run
    numbers = ArrayType(IntegerType())
    kind = StructType([StructField("own", numbers), StructField("swapped", ArrayType(numbers))])
    rows = annotate(sample, "text", ["toxic"], "numbers", kind, start).collect()
    truth = np.array([r["toxic"] for r in rows], float)
    if not 0 < truth.sum() < len(truth):
        return ToxicityModel([], np.zeros(0), 50.0 if len(truth) and truth[0] else -50.0)
    swaps = [(k, copy) for k, r in enumerate(rows) for copy in r["numbers"]["swapped"]]
    weights, bias = fit_weights([r["numbers"]["own"] for r in rows], truth, swaps,
                                len(features), fairness)
    return ToxicityModel(features, weights, bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], name: str,
                  text: str = "text") -> DataFrame:
    """The ``keep`` columns and the struct column ``name`` with the ``score``."""
    def start():
        score = model.scorer()
        return lambda texts: {"score": score(texts)}
    return annotate(docs, text, keep, name, StructType([StructField("score", DoubleType())]), start)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every text with a model that never saw fold 0 of the ids.

    Empty and null texts get the score of a text without known features.
    Repeated rows are scored each time.
    """
    held_out = id_bucket("doc_id", folds) == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    scored = with_toxicity(docs, model, ["doc_id"], "toxicity")
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"),
                         F.when(score >= 0.5, 1).otherwise(0).alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents scored below ``threshold``, with all their columns."""
    name = free_name(docs, "toxicity")
    scored = with_toxicity(docs, fit_toxicity(docs, labels), docs.columns, name)
    return scored.filter(column(name)["score"] < threshold).drop(name)
