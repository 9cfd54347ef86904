"""Sampling documents so that the corpus has a wanted mix.

The wanted shares of tokens are given per source, per language and per topic,
not for their combinations.  Iterative proportional fitting finds token
weights for the combinations: it scales them to the source shares, then to the
language shares, then to the topic shares, and again, until all three hold.
Each document is then drawn with a probability in proportion to its
combination's weight, calibrated to the wanted sample size: by default the
largest sample that has the wanted mix.

Only the table of combinations is fitted, with one aggregation per round.
Neither the number of documents nor of sources matters to the driver, which
holds one factor per common language and per topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.frames import column, free_name
from clickwise.operators.skew import salted_join
from clickwise.sources.sinks import persist_table

DIMENSIONS = ("source", "lang", "topic")
TOPICS = 16
# A topic word occurs in this range of the documents' share.
TOPIC_RANGE = (0.005, 0.1)
# Without given targets, larger groups are thinned to this share of the corpus.
LARGEST_GROUP = 1 / 3
# Languages with a smaller share of the tokens are fitted together, then each on its own.
LANGUAGE_SHARE = 0.001
# How much of the wanted mix may be missing because its documents are used up.
SHORTFALL = 0.01
ROUNDS = 20
TOLERANCE = 0.005
# Combinations up to this many are sent to every executor.
BROADCAST_ROWS = 100_000


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def topic_words(docs: DataFrame, topics: int = TOPICS) -> list[str]:
    """The words that stand for topics: the most widespread words that are
    neither rare nor found in texts of any kind."""
    total = docs.count()
    spread = (docs.select(F.explode(F.array_distinct(F.filter(
        _words(F.col("text")), lambda w: F.length(w).between(5, 20)))).alias("word"))
        .groupBy("word").count()
        .filter(F.col("count").between(max(2, TOPIC_RANGE[0] * total), TOPIC_RANGE[1] * total)))
    return [row["word"] for row in spread.orderBy(F.desc("count"), "word").limit(topics).collect()]


def topic_of(text: Column, words: list[str]) -> Column:
    """The topic word that occurs most often in a text, ties by the word; '' if none."""
    if not words:
        return F.lit("")
    hits = F.filter(_words(text), lambda word: word.isin(words))
    best = F.element_at(F.transform(F.array(hits), lambda found: F.array_max(F.transform(
        F.array_distinct(found), lambda word: F.struct(
            F.size(F.filter(found, lambda other: other == word)).alias("n"), word.alias("word"))))), 1)
    return F.coalesce(best["word"], F.lit(""))


def thinned_shares(cells: DataFrame, largest: float = LARGEST_GROUP) -> dict[str, DataFrame]:
    """Per dimension (value, wanted): the shares once every large group is thinned.

    A group with more than ``largest`` of all tokens shrinks to that many; at most
    1 / ``largest`` groups a dimension do.  The shares are those of one thinned
    corpus, so they never contradict each other, as separately chosen ones may
    where a topic exists in one language only."""
    limit = largest * (cells.agg(F.sum("tokens").alias("tokens")).first()["tokens"] or 0)
    left = F.col("tokens").cast("double")
    for dimension in DIMENSIONS:
        sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("tokens"))
        for row in sums.filter(F.col("tokens") > limit).collect():
            left = left * F.when(F.col(dimension) == row[dimension], limit / row["tokens"]).otherwise(1.0)
    thinned = cells.withColumn("left", left)
    whole = thinned.agg(F.sum("left")).scalar()
    return {dimension: thinned.groupBy(F.col(dimension).alias("value")).agg(F.sum("left").alias("left")).select(
        "value", F.coalesce(F.try_divide("left", whole), F.lit(0.0)).alias("wanted"))
        for dimension in DIMENSIONS}


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS) -> DataFrame:
    """Cells with ``weight``, their share of tokens in the wanted mix.

    ``targets`` has (value, wanted) per dimension.  Values without a target or
    with the target 0 get weight 0.  Fitting ends when no share is off by more
    than TOLERANCE, or after ``rounds``: shares that contradict each other are
    then met for the first dimension only.

    The first dimension may have any number of values: each is one row with
    its cells, whose factor follows from the others'.  The other dimensions
    have few values, so a round is one aggregation of the cells to the
    combinations of these, and their factors are kept as plain numbers."""
    first, *others = targets
    wanted = {d: {row["value"]: row["wanted"] for row in targets[d].collect()} for d in others}
    factors = {d: dict.fromkeys(wanted[d], 1.0) for d in others}
    rows = persist_table(cells.sparkSession, "mixing", cells.groupBy(first).agg(
        F.collect_list(F.struct(*others, "tokens")).alias("cells")).join(
        targets[first].select(F.col("value").alias(first), "wanted"), first, "left"))

    def weighted() -> DataFrame:
        maps = {d: F.create_map(*[F.lit(x) for pair in factors[d].items() for x in pair])
                for d in others if factors[d]}

        def mass(cell: Column) -> Column:
            value = cell["tokens"].cast("double")
            for d in others:
                value = value * (F.coalesce(maps[d][cell[d]], F.lit(0.0)) if d in maps else F.lit(0.0))
            return value
        whole = F.aggregate("cells", F.lit(0.0), lambda total, cell: total + mass(cell))
        scale = F.when(F.col("whole") > 0, F.coalesce("wanted", F.lit(0.0)) / F.col("whole")).otherwise(0.0)
        return (rows.withColumn("whole", whole)
                .select(first, scale.alias("scale"), F.explode("cells").alias("cell"))
                .select(first, "cell.*", (F.col("scale") * mass(F.col("cell"))).alias("weight")))

    for _ in range(rounds):
        sums = {tuple(row[d] for d in others): row["weight"] for row in
                weighted().groupBy(*others).agg(F.sum("weight").alias("weight")).collect()}
        off = 0.0
        for at, d in enumerate(others):
            now = dict.fromkeys(wanted[d], 0.0)
            for key, weight in sums.items():
                if key[at] in now:
                    now[key[at]] += weight
            change = {value: wanted[d][value] / now[value] for value in now if now[value]}
            off = max([off, *(abs(c - 1) for c in change.values() if c)])
            factors[d].update((value, factors[d][value] * c) for value, c in change.items())
            sums = {key: weight * change.get(key[at], 0.0) for key, weight in sums.items()}
        if off < TOLERANCE:
            break
    return weighted()


def common_languages(cells: DataFrame, share: float = LANGUAGE_SHARE) -> list[str]:
    """The languages with at least ``share`` of all tokens: 1 / share at most."""
    whole = cells.agg(F.sum("tokens")).scalar()
    sums = cells.groupBy("lang").agg(F.sum("tokens").alias("tokens"))
    return [row["lang"] for row in sums.filter(F.col("tokens") >= share * whole).select("lang").collect()]


def fit_cells(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``rake`` for any number of languages.

    Rare languages are fitted as one group with the sum of their targets.  Each
    language's cells are then scaled to its own target, which moves the other
    shares by no more than the rare languages weigh."""
    common = common_languages(cells)

    def group(language: Column) -> Column:
        return F.when(language.isin(common), F.concat(F.lit("="), language)).otherwise("")
    grouped = cells.withColumn("lang", group(F.col("lang"))).groupBy(*DIMENSIONS).agg(
        F.sum("tokens").alias("tokens"))
    shares = targets["lang"].groupBy(group(F.col("value")).alias("value")).agg(
        F.sum("wanted").alias("wanted"))
    density = rake(grouped, targets | {"lang": shares}).select(
        "source", F.col("lang").alias("group"), "topic", F.try_divide("weight", "tokens").alias("density"))
    spread = cells.withColumn("group", group(F.col("lang"))).join(density, ["source", "group", "topic"]).select(
        *DIMENSIONS, "tokens", (F.col("tokens") * F.coalesce("density", F.lit(0.0))).alias("weight"))
    scales = spread.groupBy("lang").agg(F.sum("weight").alias("whole")).join(
        targets["lang"].withColumnRenamed("value", "lang"), "lang").select(
        "lang", F.try_divide("wanted", "whole").alias("scale"))
    return spread.join(scales, "lang", "left").select(
        *DIMENSIONS, "tokens", (F.col("weight") * F.coalesce("scale", F.lit(0.0))).alias("weight"))


def largest_share(cells: DataFrame, shortfall: float = SHORTFALL) -> float:
    """The largest share of all tokens, in whole percents, that can be sampled in
    the wanted mix with at most ``shortfall`` of it missing.

    A cell falls short where the mix asks for more tokens than it has."""
    sizes = [percent / 100 for percent in range(1, 101)]
    whole = cells.agg(F.sum("tokens")).scalar()
    missing = cells.select("weight", F.try_divide("tokens", whole).alias("present")).agg(
        F.sum("weight").alias("weight"),
        *[F.sum(F.greatest(F.lit(0.0), F.col("weight") - F.col("present") / size)).alias(str(at))
          for at, size in enumerate(sizes)]).first()
    met = [size for at, size in enumerate(sizes)
           if (missing[str(at)] or 0.0) <= shortfall * (missing["weight"] or 0.0)]
    return max(met, default=sizes[0])


def inclusion_probabilities(cells: DataFrame, share: float | None = None) -> DataFrame:
    """Cells with ``probability``: in proportion to weight per token, at most 1,
    and such that ``share`` of all tokens is expected in the sample.

    Without ``share`` the sample is the largest one that has the wanted mix.
    A larger one takes the cells that are used up whole and leaves their part out."""
    share = largest_share(cells) if share is None else share
    whole = cells.agg(F.sum("tokens")).scalar()
    return cells.withColumn("probability", F.least(F.lit(1.0), F.coalesce(
        F.try_divide(F.col("weight") * share * whole, F.col("tokens")), F.lit(0.0))))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, share: float | None = None,
        seed: int = 7) -> tuple[DataFrame, str]:
    """The documents with a struct column of their part in the mix, and its name.

    The struct holds the topic, the number of tokens (words), the probability
    and whether the document is sampled.  Without ``share``, as many documents
    are sampled as the wanted mix allows.  A draw depends only on the document,
    so it is the same on every run.  Missing sources and missing languages form
    a group of their own, ''.  Texts without words (null, empty) weigh nothing
    and are never sampled; repeated rows share one draw.
    """
    name = free_name(docs, "mix")
    words = topic_words(docs)
    text = F.col("text")
    tokens = F.coalesce(F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")),
                        F.lit(0)).cast("bigint")
    key = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in DIMENSIONS[:2]]
    facts = docs.withColumn(name, F.struct(*key, topic_of(text, words).alias("topic"),
                                           tokens.alias("tokens")))
    cells = persist_table(docs.sparkSession, "mixing", facts.select(f"{name}.*").groupBy(
        *DIMENSIONS).agg(F.sum("tokens").alias("tokens")))
    targets = targets or thinned_shares(cells)
    cell, chance = free_name(facts, "cell"), free_name(facts, "chance")
    weighted = persist_table(docs.sparkSession, "mixing", fit_cells(cells, targets))
    fitted = persist_table(docs.sparkSession, "mixing", inclusion_probabilities(weighted, share).select(
        F.struct(*DIMENSIONS).alias(cell), F.col("probability").alias(chance)))
    parts = column(name)
    keyed = facts.withColumn(cell, F.struct(*[parts[d].alias(d) for d in DIMENSIONS]))
    if fitted.count() <= BROADCAST_ROWS:
        joined = keyed.join(F.broadcast(fitted), cell, "left")
    else:
        joined = salted_join(keyed, fitted, [cell], "left", salt_columns=["doc_id", "text"])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    probability = F.coalesce(column(chance), F.lit(0.0))
    result = F.struct(column(name)["topic"].alias("topic"), column(name)["tokens"].alias("n_tokens"),
                      probability.alias("probability"),
                      ((column(name)["tokens"] > 0) & (draw < probability)).alias("sampled"))
    return joined.select(*[column(c) for c in docs.columns], result.alias(name)), name


def sample_mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None,
               share: float | None = None) -> DataFrame:
    """The sampled documents, with all their columns."""
    mixed, name = mix(docs, targets, share)
    return mixed.filter(column(name)["sampled"]).drop(name)


def mixing_plan(docs: DataFrame) -> DataFrame:
    """Per document its groups, its probability and whether it is sampled."""
    mixed, name = mix(docs.select("doc_id", "text", "source", "lang"))
    return mixed.select("doc_id", "source", "lang", f"{name}.*")
