"""Choice strengths: how well an ad wins clicks against the ads beside it.

A click-through rate treats an ad shown beside weak ads like one shown beside
strong ones.  Here a click in a display is a choice among its ads, ad a being
chosen with probability s_a / S, where S sums the strengths of the display's
ads.  The strengths solve, for all ads together,

    s_a * (reg + sum over displays with a of clicks / S) = reg + wins_a

``reg`` pulls rarely shown ads towards 1, the mean strength.  The equations are
solved by repeated substitution, which converges from any start.  A common
factor of all strengths would settle last; dividing by the mean after each
round removes it.

The displays are cut into blocks that stay where they are.  A round sends a block
the strength of each of its ads once, however many of its displays show the ad, and
gets one sum per ad back.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import click_flag
from clickwise.sources.sinks import persist_table

# The largest relative error that a strength may keep.
TOLERANCE = 2e-4
# Ads of displays in a block, about: one task holds them in memory.  There are always
# some blocks, to use several tasks.
BLOCK_CHOICES, LEAST_BLOCKS = 8_000_000, 8
# Partitions per block, so that few blocks share one.
SPREAD = 2


def ad_choices(rows: DataFrame) -> DataFrame:
    """(display_id, ad_id, won): each ad of a display once, ``won`` = 1 if any of
    its rows there was clicked."""
    return rows.groupBy("display_id", "ad_id").agg(F.max(click_flag()).alias("won"))


def _decided_displays(rows: DataFrame) -> DataFrame:
    """(display_id, ads, won): the ads of every display with a click, and the clicked ones.

    A display is a page's handful of ads, so its lists stay small.
    """
    # Dealt by display first, so that both groupings need no further shuffle.
    choices = ad_choices(rows.select("display_id", "ad_id", "clicked").repartition("display_id"))
    return (choices.groupBy("display_id").agg(
        F.collect_list("ad_id").alias("ads"),
        F.collect_list(F.when(F.col("won") == 1, F.col("ad_id"))).alias("won"))
        .where(F.size("won") > 0))


def _block_shares(displays: pa.Table, strengths: pa.Table) -> pa.Table:
    """(ad_id, share): per ad of a block, clicks / S summed over the block's displays."""
    ads, lists = strengths["ad_id"].combine_chunks(), displays["ads"].combine_chunks()
    at = pc.index_in(lists.flatten(), value_set=ads).to_numpy()
    sizes = lists.value_lengths().to_numpy()
    total = np.add.reduceat(strengths["strength"].to_numpy()[at], np.cumsum(sizes) - sizes)
    shares = np.repeat(displays["clicks"].to_numpy() / total, sizes)
    return pa.table({"ad_id": ads, "share": np.bincount(at, shares, len(ads))})


def _next_round(displays: DataFrame, strengths: DataFrame, reg: float) -> DataFrame:
    """(ad_id, wins, blocks, strength, before): the strengths after one substitution."""
    sent = strengths.select(F.explode("blocks").alias("block"), "ad_id", "strength")
    shares = (displays.groupBy("block").cogroup(sent.groupBy("block"))
              .applyInArrow(_block_shares, "ad_id bigint, share double")
              .groupBy("ad_id").agg(F.sum("share").alias("share")))
    return strengths.join(shares, "ad_id").select(
        "ad_id", "wins", "blocks", ((F.col("wins") + reg) / (F.col("share") + reg)).alias("strength"),
        F.col("strength").alias("before"))


def choice_strengths(rows: DataFrame, reg: float = 10, tolerance: float = TOLERANCE,
                     block_choices: int = BLOCK_CHOICES) -> DataFrame:
    """(ad_id, wins, strength) of every ad in ``rows``, which must name display and ad.

    Only displays with a click tell ads apart, so only they are stored and read
    again in each round; ads of no such display have strength 1.
    """
    if reg <= 0:
        raise ValueError("reg must be positive")
    spark = rows.sparkSession
    decided = persist_table(spark, "choices", _decided_displays(rows))
    total = decided.agg(F.sum(F.size("ads"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, math.ceil(total / block_choices))
    decided = decided.withColumn("block", F.pmod(F.xxhash64("display_id"), F.lit(blocks)).cast("int"))
    strengths = persist_table(spark, "strengths", decided.select(
        "block", F.explode("ads").alias("ad_id"), F.array_contains("won", F.col("ad_id")).alias("_won"))
        .groupBy("ad_id", "block").agg(F.count_if("_won").alias("wins"))
        .groupBy("ad_id").agg(F.sum("wins").alias("wins"), F.collect_list("block").alias("blocks"))
        .withColumn("strength", F.lit(1.0)))
    displays = (decided.select("block", "ads", F.size("won").alias("clicks"))
                .repartition(SPREAD * blocks, "block").sortWithinPartitions("block")
                .persist(StorageLevel.DISK_ONLY))
    step, error = None, None
    while error is None or error > tolerance:
        found = persist_table(spark, "strengths", _next_round(displays, strengths, reg))
        growth = F.col("strength") / F.col("before")
        mean, most, least = found.agg(F.avg("strength"), F.max(growth), F.min(growth)).first()
        if mean is None:
            break
        strengths = found.select("ad_id", "wins", "blocks", (F.col("strength") / mean).alias("strength"))
        last, step = step, max(most / mean - 1, 1 - least / mean)
        if last:
            # Steps shrink by a steady rate, so all that follow sum up to this.
            rate = min(step / last, 0.99)
            error = step * rate / (1 - rate)
        elif step == 0:
            break
    displays.unpersist()
    return (rows.select("ad_id").distinct().join(strengths, "ad_id", "left")
            .select("ad_id", F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
                    F.coalesce("strength", F.lit(1.0)).alias("strength")))
