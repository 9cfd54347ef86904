"""Who was reached: campaign reach over time, and what advertisers' clickers read.

The impression log is collapsed to one row per display and ad before any join,
and each viewer counts once per group however many rows they have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import is_click, utc_date
from clickwise.operators.overlaps import best_overlaps
from clickwise.operators.reports import unique_displays
from clickwise.operators.sampling import valid_rows
from clickwise.operators.similarity import catalog_rows
from clickwise.operators.skew import salted_join
from clickwise.sources.sinks import persist_tables

TOP_PUBLISHERS = 10


def _known_viewers(display_log: DataFrame) -> DataFrame:
    return unique_displays(display_log).where(F.col("uuid").isNotNull())


def campaign_reach(impressions: DataFrame, display_log: DataFrame,
                   promoted_ads: DataFrame) -> DataFrame:
    """(campaign_id, day, views, viewers, new_viewers, reach) per campaign and UTC day.

    ``new_viewers`` saw no ad of the campaign on an earlier day; ``reach`` is
    their sum so far.  Only ``views`` counts repeated rows.
    """
    shown = (valid_rows(impressions).groupBy("display_id", "ad_id")
             .agg(F.count(F.lit(1)).alias("views")))
    viewers = _known_viewers(display_log).select("display_id", "uuid", utc_date("event_time").alias("day"))
    campaigns = catalog_rows(promoted_ads).select("ad_id", "campaign_id")
    reached = (salted_join(shown.join(viewers, "display_id"), campaigns, ["ad_id"],
                           salt_columns=["display_id"])
               .groupBy("campaign_id", "uuid", "day").agg(F.sum("views").alias("views")))
    first_day = F.min("day").over(Window.partitionBy("campaign_id", "uuid"))
    daily = (reached.withColumn("is_new", (F.col("day") == first_day).cast("int"))
             .groupBy("campaign_id", "day")
             .agg(F.sum("views").cast("bigint").alias("views"),
                  F.count(F.lit(1)).alias("viewers"),
                  F.sum("is_new").cast("bigint").alias("new_viewers")))
    so_far = (Window.partitionBy("campaign_id").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("reach", F.sum("new_viewers").over(so_far))


def advertiser_audiences(impressions: DataFrame, display_log: DataFrame, promoted_ads: DataFrame,
                         page_view_log: DataFrame, doc_meta: DataFrame,
                         n: int = TOP_PUBLISHERS) -> DataFrame:
    """Per advertiser the ``n`` publishers that its clickers read more than readers at large.

    ``audience`` counts the readers who clicked one of the advertiser's ads,
    ``common`` those of them who read the publisher, and ``excess`` how many
    more that is than chance would give.  Only publishers with a positive
    excess are returned, ties by the smaller ``publisher_id``.
    """
    views = (page_view_log.where(F.col("uuid").isNotNull())
             .select("uuid", "document_id").distinct())
    publishers = (doc_meta.where(F.col("publisher_id").isNotNull())
                  .select("document_id", "publisher_id").distinct())
    read = (salted_join(views, publishers, ["document_id"], salt_columns=["uuid"])
            .select("uuid", "publisher_id").distinct())
    clicks = (valid_rows(impressions).where(is_click()).select("display_id", "ad_id").distinct()
              .join(_known_viewers(display_log).select("display_id", "uuid"), "display_id"))
    advertisers = (catalog_rows(promoted_ads).where(F.col("advertiser_id").isNotNull())
                   .select("ad_id", "advertiser_id"))
    audience = (salted_join(clicks, advertisers, ["ad_id"], salt_columns=["display_id"])
                .select("advertiser_id", "uuid").distinct()
                .join(views.select("uuid").distinct(), "uuid", "left_semi"))

    stored = persist_tables(impressions.sparkSession, "audiences", {"audience": audience, "read": read})
    readers = views.agg(F.count_distinct("uuid")).first()[0]
    excess = F.round(F.col("common") - F.col("audience") * F.col("publisher_readers") / readers, 6)
    best = Window.partitionBy("advertiser_id").orderBy(F.desc("excess"), "publisher_id")
    return (best_overlaps(stored["audience"], stored["read"], readers, n)
            .withColumn("excess", excess).where(F.col("excess") > 0)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("advertiser_id", "rank", "publisher_id", "audience", "common", "excess"))
