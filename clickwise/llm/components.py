"""Connected components of a link table, by star contraction.

Each round rewires the links towards the smallest id a node can see, first
among all its neighbours and then among the smaller ones, until every
component is a star around its smallest id.  Only partially aggregated
minimums and joins between stored tables are used, so a node with very many
neighbours is spread over tasks by Spark's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.sources.sinks import persist_table


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links but the smallest
    of each component; ``component`` is that smallest node.  Links of a node
    to itself and links with a null end are ignored."""
    pairs = _directed(links.filter(F.col("a") != F.col("b")))
    edges = persist_table(spark, "components", pairs)
    state = _fingerprint(edges)
    while state[0]:
        edges = _towards_smallest(spark, edges, both_ways=True)
        edges = _towards_smallest(spark, edges, both_ways=False)
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _towards_smallest(spark: SparkSession, edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the node's smallest neighbour: its
    larger neighbours (``both_ways``), or else its smaller ones and itself."""
    seen = edges.union(edges.select("b", "a")).toDF("a", "b") if both_ways else edges
    smallest = persist_table(spark, "components", seen.groupBy("a").agg(
        F.least(F.min("b"), F.first("a")).alias("low")))
    joined = seen.join(smallest, "a")
    if both_ways:
        rewired = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                                F.col("low").alias("b"))
    else:
        rewired = (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .union(smallest.select("a", "low")).filter(F.col("a") != F.col("b")))
    return persist_table(spark, "components", rewired.distinct())
