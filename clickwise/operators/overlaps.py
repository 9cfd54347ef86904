"""How many readers advertisers and publishers have in common, for the best pairs only.

A viewer who clicked many advertisers and read many publishers is common to all
their pairs, so listing the pairs of every viewer grows with the square of the log.
Here both sides are cut into blocks.  A viewer sends two short lists to each pair
of blocks, the advertisers clicked and the publishers read there, and one task adds
the lists of all viewers up in a table of counts of fixed size.  Only pairs that may
be among an advertiser's best leave the task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.factorization import dense_index
from clickwise.operators.pair_counts import FOUND, count_blocks
from clickwise.sources.sinks import persist_tables

# Advertisers and publishers of a block at most; their product is the size of the
# table of counts.  There are always some blocks, to use several tasks.
ADVERTISERS, PUBLISHERS = 16384, 4096
LEAST_BLOCKS = 5


def best_overlaps(audience: DataFrame, read: DataFrame, readers: int, n: int) -> DataFrame:
    """(advertiser_id, publisher_id, audience, publisher_readers, common): each
    advertiser's ``n`` publishers with the highest excess above 0, and some more.

    ``audience`` has one row per advertiser_id and uuid, ``read`` one per
    publisher_id and uuid.  The excess is common - audience * publisher_readers / readers.
    """
    spark = audience.sparkSession

    def numbered(rows: DataFrame, key: str, index: str, total: str) -> DataFrame:
        return (rows.groupBy(key).agg(F.count(F.lit(1)).alias(total))
                .join(dense_index(rows, key, index), key))
    sides = persist_tables(spark, "overlaps", {
        "advertisers": numbered(audience, "advertiser_id", "advertiser", "audience"),
        "publishers": numbered(read, "publisher_id", "publisher", "publisher_readers")})
    advertisers, publishers = sides["advertisers"], sides["publishers"]

    def cut(members: DataFrame, most: int) -> tuple[int, int]:
        total = members.count()
        blocks = max(LEAST_BLOCKS, math.ceil(total / most))
        return blocks, max(math.ceil(total / blocks), 1)
    (down, height), (across, width) = cut(advertisers, ADVERTISERS), cut(publishers, PUBLISHERS)

    def place(index: str, size: int) -> list[F.Column]:
        return [F.floor(F.col(index) / size).cast("int").alias(f"{index}_block"),
                (F.col(index) % size).cast("short").alias(index)]

    def lists(rows: DataFrame, members: DataFrame, key: str, index: str, size: int) -> DataFrame:
        return (rows.join(members.select(key, index), key).select("uuid", *place(index, size))
                .groupBy("uuid", f"{index}_block").agg(F.collect_list(index).alias(f"{index}s")))

    def totals(members: DataFrame, index: str, size: int, total: str) -> DataFrame:
        return (members.select(*place(index, size), total).groupBy(f"{index}_block")
                .agg(F.collect_list(F.struct(index, total)).alias("_all"))
                .select(f"{index}_block", F.col(f"_all.{index}").alias(f"{index}s"),
                        F.col(f"_all.{total}").alias("totals")))
    block = (F.col("advertiser_block") * across + F.col("publisher_block")).alias("block")
    nobody, none = F.array().cast("array<short>"), F.lit(None).cast("array<bigint>")
    viewers = (lists(audience, advertisers, "advertiser_id", "advertiser", height)
               .join(lists(read, publishers, "publisher_id", "publisher", width), "uuid")
               .select(block, "advertisers", "publishers", none.alias("totals")))
    rows = (viewers
            .unionByName(totals(advertisers, "advertiser", height, "audience")
                         .withColumn("publisher_block", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
                         .select(block, "advertisers", nobody.alias("publishers"), "totals"))
            .unionByName(totals(publishers, "publisher", width, "publisher_readers")
                         .withColumn("advertiser_block", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
                         .select(block, nobody.alias("advertisers"), "publishers", "totals")))
    found = (rows.repartition(down * across, "block").sortWithinPartitions("block")
             .mapInArrow(count_blocks((height, width), across, readers, n), FOUND))
    return (found.join(advertisers, "advertiser").join(publishers, "publisher")
            .select("advertiser_id", "publisher_id", "audience", "publisher_readers", "common"))
