"""Similar-ad scoring: a CTR for ads that have none, from their neighbours.

An ad's profile is five attributes: its landing document, campaign and
advertiser (from the ad catalogue) and that document's source and
publisher (from document metadata).  The similarity of two ads is how many
of the five are equal, NULL counting as equal to NULL, so 0 to 5.

*Warm* ads have a training click and so a CTR; *cold* ads were shown but
never clicked in training.  A cold ad with a profile takes the plain mean
CTR of its ``n`` most similar warm ads (ties by smaller ad id).

Nearest neighbours without all pairs
------------------------------------
Comparing every cold ad with every warm ad is quadratic.  Instead, for each
of the 32 subsets S of the five attributes, warm ads are grouped by their
values on S and only the ``n`` smallest ad ids of each group are kept (a
per-group top-n that Spark limits before the shuffle).  A cold ad joins the
group of each subset that matches its own values.  This is exact: a true
neighbour that matches on exactly the attributes S is outranked by every
smaller-id warm ad of the same group, since those match on at least S, so
it is among that group's first ``n``.  Each cold ad meets at most 32 * n
candidates, and the empty subset supplies the similarity-0 fill.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import click_flag, smoothed_ctr_expr
from clickwise.operators.ctr import check_reg
from clickwise.operators.sampling import in_holdout
from clickwise.operators.skew import salted_join

ATTRIBUTES = ["document_id", "campaign_id", "advertiser_id", "source_id", "publisher_id"]
CATALOG_ATTRIBUTES = ["document_id", "campaign_id", "advertiser_id"]


def catalog_rows(promoted_ads: DataFrame) -> DataFrame:
    """One catalogue row per ad: of several, the smallest by
    (document_id, campaign_id, advertiser_id), NULL before any value.

    A single aggregate (a struct minimum) with a map-side partial stage.
    """
    chosen = F.min(F.struct(*CATALOG_ATTRIBUTES)).alias("_row")
    return (promoted_ads.where(F.col("ad_id").isNotNull())
            .groupBy("ad_id").agg(chosen)
            .select("ad_id", *[F.col(f"_row.{c}").alias(c) for c in CATALOG_ATTRIBUTES]))


def ad_profiles(promoted_ads: DataFrame, doc_meta: DataFrame) -> DataFrame:
    """(ad_id, document_id, campaign_id, advertiser_id, source_id, publisher_id)."""
    documents = (doc_meta.where(F.col("document_id").isNotNull())
                 .select("document_id", "source_id", "publisher_id"))
    return (catalog_rows(promoted_ads).join(documents, "document_id", "left")
            .select("ad_id", *ATTRIBUTES))


def ad_activity(rows: DataFrame, fraction: float, seed: int, reg: float) -> DataFrame:
    """(ad_id, train_views, train_clicks, ctr) for every ad of the valid rows.

    One aggregate over training and validation rows: ``ctr`` is NULL for
    ads without a training click (the cold ads).
    """
    check_reg(reg)
    train = ~in_holdout(fraction, seed)
    counts = rows.groupBy("ad_id").agg(
        F.sum(train.cast("int")).cast("bigint").alias("train_views"),
        F.sum((train & (click_flag() == 1)).cast("int")).cast("bigint").alias("train_clicks"))
    return counts.withColumn(
        "ctr", F.when(F.col("train_clicks") > 0,
                      smoothed_ctr_expr("train_clicks", "train_views", reg)))


def warm_ads(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("ctr").isNotNull()).select("ad_id", "ctr")


def cold_ads(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("ctr").isNull()).select("ad_id")


def ad_profiles_with_ctr(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every warm ad with its CTR and profile (NULL profile when uncatalogued)."""
    return (warm_ads(activity).join(profiles, "ad_id", "left")
            .select("ad_id", *ATTRIBUTES, "ctr"))


def _subset_key(mask: F.Column, prefix: str = "") -> F.Column:
    """The attribute values kept by a subset mask; others become NULL."""
    fields = []
    for bit, name in enumerate(ATTRIBUTES):
        kept = (mask.bitwiseAND(F.lit(1 << bit)) != 0)
        fields.append(F.when(kept, F.col(f"{prefix}{name}")).alias(name))
    return F.struct(*fields)


def _all_masks() -> F.Column:
    return F.explode(F.array(*[F.lit(m) for m in range(1 << len(ATTRIBUTES))]))


def similarity_expr(left: str, right: str) -> F.Column:
    """How many attributes are equal, NULL equal to NULL."""
    equal = [F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}")).cast("int")
             for a in ATTRIBUTES]
    return reduce(lambda a, b: a + b, equal)


def nearest_warm_ads(cold_profiles: DataFrame, warm_profiles: DataFrame,
                     n: int = 10) -> DataFrame:
    """(ad_id, rank, neighbor_id, similarity, ctr): the ``n`` warm ads most
    similar to each cold ad, highest similarity first, ties by smaller id."""
    if n < 1:
        raise ValueError("the neighbour count must be positive")
    warm = warm_profiles.select(F.col("ad_id").alias("neighbor_id"), "ctr",
                                F.struct(*ATTRIBUTES).alias("_warm"))
    by_group = Window.partitionBy("_mask", "_key").orderBy("neighbor_id")
    candidates = (warm.withColumn("_mask", _all_masks())
                  .withColumn("_key", _subset_key(F.col("_mask"), "_warm."))
                  .withColumn("_slot", F.row_number().over(by_group))
                  .where(F.col("_slot") <= n)
                  .drop("_slot"))
    cold = (cold_profiles.select("ad_id", F.struct(*ATTRIBUTES).alias("_cold"))
            .withColumn("_mask", _all_masks())
            .withColumn("_key", _subset_key(F.col("_mask"), "_cold.")))
    # The empty subset is one key shared by every cold ad, and a popular
    # publisher is another hot key: they are spread over tasks by cold ad.
    pairs = (salted_join(cold, candidates, ["_mask", "_key"], salt_columns=["ad_id"])
             .select("ad_id", "neighbor_id", "ctr",
                     similarity_expr("_cold", "_warm").alias("similarity"))
             .repartition("ad_id")
             .dropDuplicates(["ad_id", "neighbor_id"]))
    order = Window.partitionBy("ad_id").orderBy(F.col("similarity").desc(),
                                                F.col("neighbor_id").asc())
    return (pairs.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("ad_id", "rank", "neighbor_id", "similarity", "ctr"))


def neighbor_mean_ctr(nearest: DataFrame) -> DataFrame:
    """(ad_id, score): the unweighted mean CTR of each cold ad's neighbours."""
    return nearest.groupBy("ad_id").agg(F.avg("ctr").alias("score"))


def ctr_with_fallback(activity: DataFrame, neighbor_scores: DataFrame,
                      fallback: bool = True) -> DataFrame:
    """(ad_id, score, source) for every ad of the valid rows.

    Its own CTR when warm ('ctr'), else its neighbours' mean CTR when it
    has a profile and warm ads exist ('neighbors'), else 0 ('none').
    """
    scored = activity.select("ad_id", "ctr")
    if fallback:
        scored = scored.join(neighbor_scores.withColumnRenamed("score", "_neighbors"),
                             "ad_id", "left")
    else:
        scored = scored.withColumn("_neighbors", F.lit(None).cast("double"))
    return scored.select(
        "ad_id",
        F.coalesce("ctr", "_neighbors", F.lit(0.0)).alias("score"),
        F.when(F.col("ctr").isNotNull(), "ctr")
        .when(F.col("_neighbors").isNotNull(), "neighbors")
        .otherwise("none").alias("source"))
