"""Quality filter by weak supervision.

Several rough rules look at each text and vote good, bad or abstain.  No rule
decides alone: expectation maximisation over the votes of all texts estimates
how often each rule is right about good and about bad texts, and every text
gets the posterior probability that it is good.

Texts that fail a hard minimum (too short, or mostly repeating itself) are
dropped whatever the votes.  Everything runs on built-in column expressions;
the estimation works on the table of distinct vote patterns, which has at most
3^rules rows however many texts there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.sources.sinks import persist_table

SPACE = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
ROUNDS = 30
# The most often that a rule may be taken to call a good text bad.  Junk mostly
# breaks a single rule; without this bound the estimate would side with the
# majority of rules and take the one objection for an error.
FALSE_ALARMS = 0.002


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, though used many times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def text_words(text: Column) -> Column:
    """The words of a text between white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda word: word != "")


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``window`` words found more than once.

    Windows are compared by 64-bit hashes.  Only texts in which a hash repeats
    sort them; the words covered by repeated windows are then added up from
    the gaps between the windows' places."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(ordered: Column) -> Column:
            twins = F.filter(F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)),
                                        lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                             lambda pair: pair["a"]["h"] == pair["b"]["h"])
            return F.sort_array(F.array_distinct(F.flatten(F.transform(
                twins, lambda pair: F.array(pair["a"]["i"], pair["b"]["i"])))))
        start = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("bigint").alias("total"))
        return F.aggregate(
            _let(placed, places), start,
            lambda done, at: F.struct(at.alias("last"), (
                done["total"] + F.least(F.lit(window), at - done["last"])).alias("total")),
            lambda done: done["total"])

    def counted(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes),
                      F.lit(0).cast("bigint")).otherwise(covered(hashes))
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1),
                         lambda at: F.xxhash64(F.slice(words, at, window)))
    return F.when(F.size(words) <= window, F.lit(0).cast("bigint")).otherwise(_let(hashes, counted))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document the counts that the rules look at."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = _let(text_words(text), lambda words: F.struct(
        _size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words")))
    by_lines = _let(lines, lambda kept: F.struct(
        _size(kept).alias("n_lines"), (_size(kept) - _size(F.array_distinct(kept)))
        .alias("n_dup_lines")))

    def characters(dropped: str) -> Column:
        return F.length(F.regexp_replace(text, dropped, "")).cast("bigint")
    return docs.select(
        "doc_id", by_words.alias("w"), by_lines.alias("l"),
        characters(SPACE + "+").alias("word_chars"),
        characters(r"[^#*$%&|<>]+").alias("n_symbols"),
        characters(r"[^\p{Lu}]+").alias("n_upper"),
        characters(r"[^.!?;:,]+").alias("n_stops"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_upper", "n_stops")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules over the columns of ``text_counts``: 1 good, -1 bad, 0 abstain."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))

    def share(name: str, of: Column) -> Column:
        return F.col(name) / of
    return {
        "length": _vote(words >= 50, words < MIN_WORDS),
        "repeats": _vote(share("n_repeat_words", words) < 0.02, share("n_repeat_words", words) > 0.3),
        "symbols": _vote(share("n_symbols", words) < 0.01, share("n_symbols", words) > 0.2),
        "lines": _vote(share("n_dup_lines", F.greatest(F.col("n_lines"), F.lit(1))) < 0.05,
                       share("n_dup_lines", F.greatest(F.col("n_lines"), F.lit(1))) > 0.5),
        "word_length": _vote((chars / words).between(3.5, 9), ~(chars / words).between(2.5, 12)),
        "capitals": _vote(share("n_upper", chars) < 0.1, share("n_upper", chars) > 0.3),
        "punctuation": _vote(share("n_stops", words).between(0.03, 0.4),
                             ~share("n_stops", words).between(0.005, 0.8)),
    }


def estimate_accuracies(patterns: DataFrame, rules: list[str], rounds: int = ROUNDS) -> Column:
    """Expectation maximisation over vote patterns with their number ``n``.

    Returns the posterior log-odds of *good* as a column over the votes.  An
    abstention says nothing: shares are of the votes that a rule casts.  Each
    round is one small aggregate; the driver keeps two shares per rule."""
    votes = (-1, 1)
    good = {rule: {-1: FALSE_ALARMS, 1: 1 - FALSE_ALARMS} for rule in rules}
    bad = {rule: {-1: 0.4, 1: 0.6} for rule in rules}
    prior = 0.8

    def log_odds() -> Column:
        total = F.lit(math.log(prior / (1 - prior)))
        for rule in rules:
            weight = {v: math.log(good[rule][v] / bad[rule][v]) for v in votes}
            total = total + (F.when(F.col(rule) == 1, weight[1]).when(F.col(rule) == -1, weight[-1])
                             .otherwise(0.0))
        return total
    for _ in range(rounds):
        is_good = 1 / (1 + F.exp(-log_odds()))
        rows = patterns.select("n", *rules, is_good.alias("p"))
        sums = [F.sum(F.col("n") * F.col("p")).alias("good"), F.sum("n").alias("n")]
        for rule in rules:
            for vote in votes:
                with_vote = F.when(F.col(rule) == vote, F.col("n")).otherwise(0)
                sums += [F.sum(with_vote * F.col("p")).alias(f"{rule} {vote} good"),
                         F.sum(with_vote).alias(f"{rule} {vote}")]
        found = rows.agg(*sums).first()
        if not found["n"]:
            break
        before, prior = prior, min(0.999, max(0.001, found["good"] / found["n"]))
        for rule in rules:
            # One pseudo-vote each keeps all shares positive.
            in_good = {vote: found[f"{rule} {vote} good"] + 1 for vote in votes}
            in_bad = {vote: max(0.0, found[f"{rule} {vote}"] + 1 - in_good[vote]) + 1 for vote in votes}
            alarms = min(FALSE_ALARMS, in_good[-1] / sum(in_good.values()))
            good[rule] = {-1: alarms, 1: 1 - alarms}
            bad[rule] = {vote: in_bad[vote] / sum(in_bad.values()) for vote in votes}
        if abs(prior - before) < 1e-5:
            break
    return log_odds()


def quality_verdicts(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per document its counts, the posterior ``quality`` and whether it is kept.

    Null and empty texts have no words and fail the minimum; repeated rows
    count and are returned each time; an empty table gives an empty result.
    """
    votes = rule_votes()
    counts = persist_table(docs.sparkSession, "quality",
                           text_counts(docs).select("*", *[v.alias(f"v_{n}") for n, v in votes.items()]))
    rules = [f"v_{name}" for name in votes]
    patterns = persist_table(docs.sparkSession, "quality",
                             counts.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")))
    quality = 1 / (1 + F.exp(-estimate_accuracies(patterns, rules)))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return counts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (quality >= threshold)).alias("kept"),
        quality.alias("quality"))
