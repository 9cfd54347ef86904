"""A reproducible shuffle of rows into shards, with places that can be computed.

Rows get global numbers 0 .. N-1 by their content.  A Feistel network permutes
the numbers: a number is split into two halves, and each half in turn is
shifted by a hash of the other, which can always be undone.  The halves'
ranges have a product just above N, and a result of N or more is permuted again
until it falls below N (cycle walking), so the result is a permutation of
0 .. N-1.  Place p lies in shard ``p mod shards`` at slot ``p div shards``: shard
sizes differ by one row at most, slots have no gaps, and whoever knows N, the
seed and a row's number can compute its place without the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.llm.frames import column
from clickwise.sources.sinks import persist_table

SHARDS = 16
SEED = 13
ROUNDS = 6

# Hash buckets in which rows are numbered: a bucket is sorted in one task.
BUCKETS = 4096
# Copies of one row written out at a time.
COPIES_AT_ONCE = 10_000


def number_rows(rows: DataFrame, buckets: int = BUCKETS) -> tuple[DataFrame, int]:
    """(row, number) with numbers from 0 without gaps, and how many rows there are.

    ``row`` is a struct of all columns, so column names cannot clash.  Numbers
    depend on the rows' content only, not on files or partitions.  Equal rows
    are counted first and numbered as one run, so no number of copies makes a
    bucket large.  Columns must be comparable (no maps).
    """
    counted = persist_table(rows.sparkSession, "row-numbers", (
        rows.select(F.struct(*[column(name) for name in rows.columns]).alias("row"))
        .groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))))
    sizes = counted.groupBy("bucket").agg(F.sum("copies").alias("size"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # One row per bucket, so this running total stays small.
    starts = sizes.select("bucket", (F.sum("size").over(Window.orderBy("bucket")) - F.col("size"))
                          .alias("start"))
    before = F.sum("copies").over(Window.partitionBy("bucket").orderBy("row")) - F.col("copies")
    runs = (counted.select("row", "bucket", "copies", before.alias("before"))
            .join(F.broadcast(starts), "bucket")
            .select("row", "copies", (F.col("start") + F.col("before")).alias("first")))
    step = F.lit(COPIES_AT_ONCE).cast("bigint")
    parts = runs.select("row", "copies", "first", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1, step)).alias("part"))
    copy = F.explode(F.sequence("part", F.least(F.col("part") + step, "copies") - 1)).alias("copy")
    return (parts.select("row", "first", copy)
            .select("row", (F.col("first") + F.col("copy")).alias("number")), total)


def _permute_once(frame: DataFrame, total: int, seed: int) -> DataFrame:
    """``place`` after one pass of the network over [0, left * right)."""
    left, right = _sides(total)
    halves = frame.withColumns({"_left": F.expr(f"place div {right}L"),
                                "_right": F.pmod("place", F.lit(right))})
    for turn in range(ROUNDS):
        half, other, size = (("_left", "_right", left), ("_right", "_left", right))[turn % 2]
        shift = F.pmod(F.xxhash64(other, F.lit(seed), F.lit(turn)), F.lit(size))
        halves = halves.withColumn(half, F.pmod(F.col(half) + shift, F.lit(size)))
    return (halves.withColumn("place", F.col("_left") * F.lit(right) + F.col("_right"))
            .drop("_left", "_right"))


def _sides(total: int) -> tuple[int, int]:
    left = math.isqrt(max(total - 1, 0)) + 1
    return left, max(-(-total // left), 1)


def _passes(spark: SparkSession, total: int, seed: int) -> int:
    """How many passes bring every number below ``total`` back below it.

    A walk only leads through the numbers from ``total`` on, fewer than the
    square root of ``total``.  Of these, those that stay outside get fewer
    with each pass until only closed circles are left, which no walk enters.
    """
    left, right = _sides(total)
    outside = spark.range(total, left * right).select(F.col("id").alias("place"))
    passes, staying = 1, left * right - total
    while staying:
        outside = _permute_once(outside, total, seed).where(F.col("place") >= total)
        before, staying = staying, outside.count()
        if staying == before:
            break
        passes += 1
    return passes


def shuffled_places(numbers: DataFrame, total: int, shards: int = SHARDS,
                    seed: int = SEED) -> DataFrame:
    """``numbers`` with the ``shard`` and ``slot`` of each ``number`` below ``total``."""
    if shards < 1:
        raise ValueError("the number of shards must be positive")
    placed = _permute_once(numbers.withColumn("place", F.col("number")), total, seed)
    for _ in range(_passes(numbers.sparkSession, total, seed) - 1):
        again = _permute_once(placed.withColumn("_at", F.col("place")), total, seed)
        placed = again.withColumn("place", F.when(F.col("_at") < total, F.col("_at"))
                                  .otherwise(F.col("place"))).drop("_at")
    return placed.withColumns({"shard": F.pmod("place", F.lit(shards)).cast("int"),
                               "slot": F.expr(f"place div {shards}L")}).drop("place")


def shard_rows(rows: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """(row, number, shard, slot): every row with its place in the shuffle.

    ``row`` is a struct of the given columns, null values included; repeated
    rows all keep a place of their own.  An empty table gives no rows.
    """
    numbered, total = number_rows(rows)
    return shuffled_places(numbered, total, shards, seed)


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the rows of ``shard_rows`` as Parquet, a folder per shard.

    Within a shard, files in name order hold the rows in slot order.
    """
    (placed.select("row.*", F.col("shard").alias("shard"), F.col("slot").alias("slot"))
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
