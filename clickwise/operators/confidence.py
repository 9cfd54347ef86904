"""Confidence intervals of mean scores by a Poisson bootstrap.

The bootstrap asks how the mean would vary had other displays been held out: each
replicate gives every display a random weight, as if drawn that often.  Displays
with equal scores under all rankers are interchangeable, so only their number
matters; a group of m displays gets a Poisson weight with mean m at once.  All
replicates are summed in one aggregation over the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLICATES = 2000
DIGITS = 9


def bootstrap_means(scores: DataFrame, names: list[str], seed: int,
                    replicates: int = REPLICATES) -> DataFrame:
    """(replicate, one mean per name) for rows with one score column per name.

    The weights depend on the seed and the scores only, not on partitions.
    """
    groups = scores.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).select(
        F.xxhash64(*names, F.lit(seed)).alias("_seed"), "_n", *names)
    columns = ["_weight", *names]

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((replicates, len(columns)))
        for batch in batches:
            seeds, counts, *values = (column.to_numpy() for column in batch.columns)
            values = np.stack([np.ones(len(counts)), *values], 1)
            for own, count, row in zip(seeds.view(np.uint64).tolist(), counts.tolist(), values):
                sums += np.outer(np.random.default_rng(own).poisson(count, replicates), row)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(replicates, dtype=np.int32)), *map(pa.array, sums.T)],
            names=["replicate", *columns])

    schema = "replicate int, " + ", ".join(f"`{name}` double" for name in columns)
    drawn = groups.mapInArrow(draw, schema).groupBy("replicate").agg(
        *[F.sum(f"`{name}`").alias(name) for name in columns]).where(F.col("_weight") > 0)
    return drawn.select("replicate", *[(F.col(name) / F.col("_weight")).alias(name) for name in names])


def ranker_intervals(scores: DataFrame, names: list[str], baseline: str, seed: int,
                     replicates: int = REPLICATES) -> DataFrame:
    """(ranker, n_displays, map_at_k, map_low, map_high, lead, lead_low, lead_high).

    ``scores`` have one row per display and one column per ranker.  The limits
    enclose 95 % of the replicates; ``lead`` is a ranker's mean minus the
    baseline's, taken within each replicate.  Without displays they are NULL.
    """
    def rounded(value: F.Column, name: str) -> F.Column:
        return F.round(value, DIGITS).alias(name)

    def lead(name: str) -> F.Column:
        return F.round(F.col(name) - F.col(baseline), DIGITS)

    limits = bootstrap_means(scores, names, seed, replicates).agg(*[
        F.percentile(value, [0.025, 0.975]).alias(f"{kind}_{name}")
        for name in names for kind, value in (("map", F.col(name)), ("lead", lead(name)))])
    means = scores.agg(F.count(F.lit(1)).alias("n_displays"), *[F.avg(n).alias(n) for n in names])
    rows = F.explode(F.array(*[F.struct(
        F.lit(name).alias("ranker"), F.col(name).alias("map_at_k"),
        rounded(F.col(f"map_{name}")[0], "map_low"), rounded(F.col(f"map_{name}")[1], "map_high"),
        lead(name).alias("lead"), rounded(F.col(f"lead_{name}")[0], "lead_low"),
        rounded(F.col(f"lead_{name}")[1], "lead_high")) for name in names]))
    # Both sides are a single row.
    joined = means.join(limits, F.lit(True)).select("n_displays", rows.alias("_r"))
    return joined.select("_r.ranker", "n_displays", "_r.map_at_k", "_r.map_low", "_r.map_high",
                         "_r.lead", "_r.lead_low", "_r.lead_high")
