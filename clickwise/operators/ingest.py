"""Validation and de-duplication of the raw tables, and batch-merge rules.

Validation tags every impression row with the first reason that rejects it,
or none, in one projection; the caller writes kept and rejected rows in a
single pass.  The merge rules say how a batch combines with a stored
table.  Keeping the smallest catalogue row is associative, commutative
and idempotent; adding counts is associative and commutative, and the
table's batch log makes a repeated batch a no-op.  Either way, batch
order and boundaries do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.reports import ad_totals
from clickwise.operators.similarity import catalog_rows

NULL_DISPLAY = "null_display"
NULL_AD = "null_ad"
BAD_CLICKED = "bad_clicked"


def rejection_reason() -> F.Column:
    """The first rule an impression row breaks, NULL when it is kept.

    NULL display, else NULL ad, else a click flag that is neither NULL nor
    0 or 1.  A NULL flag is kept: the ad was shown and not clicked.
    """
    return (F.when(F.col("display_id").isNull(), F.lit(NULL_DISPLAY))
            .when(F.col("ad_id").isNull(), F.lit(NULL_AD))
            .when(F.col("clicked").isNotNull() & ~F.col("clicked").isin(0, 1),
                  F.lit(BAD_CLICKED)))


def tag_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions with ``reason`` (NULL when kept) and ``outcome``."""
    return (impressions.select("display_id", "ad_id", "clicked")
            .withColumn("reason", rejection_reason())
            .withColumn("outcome", F.when(F.col("reason").isNull(), "kept")
                        .otherwise("rejected")))


def unique_display_log(display_log: DataFrame) -> DataFrame:
    """One row per display_id; re-delivered copies are identical rows."""
    return display_log.dropDuplicates(["display_id"])


def unique_doc_meta(doc_meta: DataFrame) -> DataFrame:
    """One row per document: the smallest by (source_id, publisher_id,
    publish_time), NULL first, values as stored."""
    row = F.min(F.struct("source_id", "publisher_id", "publish_time")).alias("_row")
    return (doc_meta.groupBy("document_id").agg(row)
            .select("document_id", "_row.source_id", "_row.publisher_id",
                    "_row.publish_time"))


def merge_catalog(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Keep, per ad, the smallest catalogue row of the table and the batch."""
    columns = ["ad_id", "document_id", "campaign_id", "advertiser_id"]
    return catalog_rows(current.select(*columns).unionByName(batch.select(*columns)))


def batch_ad_counts(batch: DataFrame) -> DataFrame:
    """(ad_id, views, clicks) of one batch of impressions."""
    return ad_totals(batch)


def merge_ad_counts(current: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Add a batch's per-ad counts to the stored counts."""
    return (current.select("ad_id", "views", "clicks")
            .unionByName(batch_counts.select("ad_id", "views", "clicks"))
            .groupBy("ad_id")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.sum("clicks").cast("bigint").alias("clicks")))
