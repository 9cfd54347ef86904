"""Ads that the same viewers click: the nearest ads by overlap of clickers.

Two ads are as similar as their clickers overlap: common clickers over the
clickers of at least one.  Listing all pairs of ads of every viewer would cost
the square of a robot's clicks, and moving the pairs between tasks would cost far
more than moving the clicks.  The exact nearest ``n`` come from three sets of
candidates that stay small.

1. Pairs that share only *core* viewers, the few most active of all.  Their
   similarity depends on the set of common core viewers and the ads' sizes only.
   Among all ads that hold such a set, the ``n`` + 1 smallest (ties by id) leave no
   room for a larger one, so one short list per set of core viewers suffices.
2. Pairs that share other viewers.  The ads are cut into blocks.  A viewer's list of
   clicked ads goes once to each block with one of them, where one task counts the
   common clickers of the block's ads and keeps the nearest ``n`` of each.
3. Pairs of *popular* ads, the few with the most clickers.  A block would receive
   the lists of too many viewers for such an ad, so it is in none: the blocks of the
   other ads find its neighbours, and the few pairs of popular ads are counted apart.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.coclick_counts import FOUND, nearest_in_block
from clickwise.operators.factorization import user_ad_clicks
from clickwise.operators.sampling import valid_rows
from clickwise.sources.sinks import persist_table, persist_tables

# Sets of core viewers are few because these are: 2 ** 8 at most.
CORE_VIEWERS = 8
POPULAR_ADS = 64
# Clicks on the ads of a block, about: one task holds the lists of their viewers in
# memory.  There are always some blocks, to use several tasks.
BLOCK_CLICKS, LEAST_BLOCKS = 250_000, 32
# Partitions per block, so that few blocks share one.
SPREAD = 2


def ad_clickers(impressions: DataFrame, display_log: DataFrame) -> DataFrame:
    """(ad_id, uuid): the distinct viewers who clicked each ad."""
    return user_ad_clicks(valid_rows(impressions), display_log).select("ad_id", "uuid").distinct()


def _smallest(ads: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` ads with the fewest clickers per key, ties by id."""
    order = Window.partitionBy(*keys).orderBy("size", "ad_id")
    return ads.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= n).drop("_n")


def _as_neighbor(ads: DataFrame) -> DataFrame:
    return ads.withColumnsRenamed({"ad_id": "neighbor_id", "size": "neighbor_size",
                                   "core": "neighbor_core"})


def _similarity(size: F.Column, neighbor_size: F.Column, common: F.Column) -> F.Column:
    return common / (size + neighbor_size - common)


def _common_core() -> F.Column:
    return F.bit_count(F.col("core").bitwiseAND(F.col("neighbor_core")))


PAIR = ["ad_id", "size", "neighbor_id", "neighbor_size"]


def _core_pairs(ads: DataFrame, n: int) -> DataFrame:
    """Each ad's nearest ``n`` by the core viewers alone.  Everything here but ``ads``
    has at most one row per set, or pair of sets, of core viewers and place in a list."""
    with_core = ads.where(F.col("core") > 0)
    sets = with_core.select("core").distinct()
    neighbors = _as_neighbor(_smallest(with_core, ["core"], n + 1))
    pairs = sets.join(F.broadcast(neighbors), _common_core() > 0).withColumn("common", _common_core())
    order = Window.partitionBy("core", "common").orderBy("neighbor_size", "neighbor_id")
    lists = (pairs.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= n + 1)
             .groupBy("core").agg(F.collect_list(F.struct("neighbor_id", "neighbor_size", "common")).alias("_near")))

    def scored(other: F.Column) -> F.Column:
        return F.struct((-_similarity(F.col("size"), other["neighbor_size"], other["common"])).alias("_far"),
                        other["neighbor_id"].alias("neighbor_id"),
                        other["neighbor_size"].alias("neighbor_size"), other["common"].alias("common"))
    others = F.filter("_near", lambda other: other["neighbor_id"] != F.col("ad_id"))
    nearest = F.slice(F.array_sort(F.transform(others, scored)), 1, n)
    return (with_core.join(F.broadcast(lists), "core")
            .select("ad_id", "size", F.inline(nearest)).select(*PAIR, "common"))


def _block_pairs(clicks: DataFrame, blocks: int, popular: list[int], n: int) -> DataFrame:
    """Each ad's nearest ``n`` that share a viewer outside the core, and for popular
    ads the nearest ``n`` of each block."""
    block = F.pmod(F.xxhash64("ad_id"), F.lit(blocks)).cast("int").alias("block")
    # Dealt by viewer first, so that both groupings and their join need no further shuffle.
    dealt = clicks.repartition("uuid")
    lists = (dealt.groupBy("uuid").agg(F.collect_list(F.struct("ad_id", "size", "core")).alias("_all"))
             .where(F.size("_all") > 1))
    own = (dealt.where(~F.col("ad_id").isin(popular)).groupBy("uuid", block)
           .agg(F.collect_list("ad_id").alias("own")))
    viewers = own.join(lists, "uuid").select(
        "block", "own", F.col("_all.ad_id").alias("ads"), F.col("_all.size").alias("sizes"),
        F.col("_all.core").alias("cores"))
    return (viewers.repartition(blocks * SPREAD, "block").groupBy("block")
            .applyInArrow(nearest_in_block(n, popular), FOUND))


def _popular_pairs(clicks: DataFrame, popular: list[int]) -> DataFrame:
    """All pairs of popular ads that share a viewer outside the core."""
    entries = clicks.where(F.col("ad_id").isin(popular))
    return (entries.join(_as_neighbor(entries), "uuid").where(F.col("ad_id") != F.col("neighbor_id"))
            .groupBy(*PAIR, "core", "neighbor_core").agg(F.count(F.lit(1)).alias("shared"))
            .select(*PAIR, (F.col("shared") + _common_core()).cast("int").alias("common")))


def also_clicked_ads(clickers: DataFrame, n: int = 10, core_viewers: int = CORE_VIEWERS,
                     popular_ads: int = POPULAR_ADS, block_clicks: int = BLOCK_CLICKS) -> DataFrame:
    """(ad_id, rank, neighbor_id, common, similarity): the ``n`` ads whose clickers
    overlap most with an ad's own, ties by smaller id.

    ``clickers`` has one row per ad and viewer (``ad_clickers``).  Ads without a
    common clicker are no neighbours.
    """
    if n < 1:
        raise ValueError("the neighbour count must be positive")
    if not 0 <= core_viewers <= 16:
        raise ValueError("there may be 0 to 16 core viewers")
    spark = clickers.sparkSession
    clickers = persist_table(spark, "ad-clickers", clickers)
    most_active = (clickers.groupBy("uuid").agg(F.count(F.lit(1)).alias("ads"))
                   .orderBy(F.col("ads").desc(), "uuid").limit(core_viewers))
    bit = F.expr("shiftleft(1, row_number() over (order by uuid) - 1)")
    core = F.broadcast(most_active.select("uuid", bit.alias("_bit")))
    marked = persist_table(spark, "also-clicked", clickers.join(core, "uuid", "left"), "marked")
    ads = persist_table(spark, "also-clicked", marked.groupBy("ad_id").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.coalesce(F.sum("_bit"), F.lit(0)).cast("int").alias("core")), "ads")
    popular = [row["ad_id"] for row in ads.orderBy(F.col("size").desc(), "ad_id").limit(popular_ads).collect()]
    clicks = marked.where(F.col("_bit").isNull()).select("ad_id", "uuid").join(ads, "ad_id")
    blocks = max(LEAST_BLOCKS, math.ceil(marked.count() / block_clicks))
    candidates = (_core_pairs(ads, n).unionByName(_block_pairs(clicks, blocks, popular, n))
                  .unionByName(_popular_pairs(clicks, popular)))
    # Core viewers alone may count too few common clickers; the largest count holds.
    pairs = (candidates.repartition("ad_id").groupBy(*PAIR)
             .agg(F.max("common").cast("bigint").alias("common")))
    order = Window.partitionBy("ad_id").orderBy(F.col("similarity").desc(), "neighbor_id")
    return (pairs.withColumn("similarity", _similarity(F.col("size"), F.col("neighbor_size"), F.col("common")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("ad_id", "rank", "neighbor_id", "common", "similarity"))
