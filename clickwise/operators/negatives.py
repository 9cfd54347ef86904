"""Unclicked ads per viewer, drawn without listing what each viewer did not click.

A viewer's id puts the numbers of all ads into an order of its own, in which any
place can be computed alone.  Of a viewer with r clicked ads, the first n + r
places hold at least n unclicked ones, and the first n of those are the draw.
So the work follows the clicks, not viewers x ads, and every unclicked ad is
equally likely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.permutation import keyed_permutation, permutation_sides
from clickwise.operators.factorization import dense_index
from clickwise.operators.sampling import DEFAULT_SEED
from clickwise.sources.sinks import persist_table

# Places of one viewer written out at a time.
PLACES_AT_ONCE = 10_000


def draw_unclicked_ads(viewers: DataFrame, ads: DataFrame, clicks: DataFrame, n: int = 10,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """(uuid, draw, ad_id): ``n`` different ads per viewer that it did not click, all of
    them when there are fewer.

    ``viewers`` have one row per uuid, ``ads`` name the ads to draw from, and
    ``clicks`` are (uuid, ad_id).  The draw depends on the ids and the seed only.
    """
    if n < 1:
        raise ValueError("the number of draws must be positive")
    spark = viewers.sparkSession
    numbered = persist_table(spark, "numbered-ads", dense_index(ads, "ad_id", "_place"))
    clicked = clicks.select("uuid", "ad_id").distinct()
    total = numbered.count()
    sides = permutation_sides(total)
    places = sides[0] * sides[1]
    per_viewer = clicked.groupBy("uuid").agg(F.count(F.lit(1)).alias("_clicked"))
    # Places beyond the last ad are passed over like clicked ads.
    needed = F.least(F.coalesce("_clicked", F.lit(0)) + n + places - total, F.lit(places))
    step = F.lit(PLACES_AT_ONCE).cast("bigint")
    parts = (viewers.select("uuid").join(per_viewer, "uuid", "left")
             .select("uuid", needed.cast("bigint").alias("_needed"))
             .select("uuid", "_needed", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                             F.col("_needed") - 1, step)).alias("_from")))
    turns = parts.select("uuid", F.explode(F.sequence("_from", F.least(F.col("_from") + step,
                                                                       "_needed") - 1)).alias("_turn"))
    place = keyed_permutation(F.col("_turn"), sides, F.col("uuid"), F.lit(seed))
    order = Window.partitionBy("uuid").orderBy("_turn")
    return (turns.withColumn("_place", place).join(numbered, "_place")
            .join(clicked, ["uuid", "ad_id"], "left_anti")
            .withColumn("draw", F.row_number().over(order)).where(F.col("draw") <= n)
            .select("uuid", "draw", "ad_id"))
