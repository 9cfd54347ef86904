"""What happened around an impression: its context, earlier and later events.

The display log gives each display its viewer and time.  From there an
impression can be widened with page and ad attributes, counted by how often
its viewer had seen the ad before, or followed to the ad's landing page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import click_flag, is_click
from clickwise.operators.reports import unique_displays
from clickwise.operators.sampling import valid_rows
from clickwise.operators.similarity import catalog_rows
from clickwise.operators.skew import hot_keys, salted_join


def enriched_impressions(impressions: DataFrame, display_log: DataFrame,
                         promoted_ads: DataFrame, doc_meta: DataFrame) -> DataFrame:
    """Every valid impression with its viewer, page, ad and document attributes.

    Repeated rows stay; whatever is not known is NULL.  Page attributes are
    added to the displays and landing-page attributes to the ads first, so the
    impressions themselves are joined only twice: to the ads while they are narrow,
    then to the displays, whose text is never sent once per impression.
    """
    documents = doc_meta.where(F.col("document_id").isNotNull())

    def described(side: str) -> DataFrame:
        return documents.select(F.col("document_id").alias(f"{side}_document_id"),
                                F.col("source_id").alias(f"{side}_source_id"),
                                F.col("publisher_id").alias(f"{side}_publisher_id"))

    displays = salted_join(
        unique_displays(display_log).withColumnRenamed("document_id", "page_document_id"),
        described("page"), ["page_document_id"], "left", salt_columns=["display_id"])
    ads = (catalog_rows(promoted_ads).withColumnRenamed("document_id", "landing_document_id")
           .join(described("landing"), "landing_document_id", "left"))
    rows = valid_rows(impressions).select("display_id", "ad_id", "clicked")
    return (salted_join(rows, ads, ["ad_id"], "left", salt_columns=["display_id"],
                        hot=hot_keys(rows, ["ad_id"]))
            .join(displays, "display_id", "left")
            .select("display_id", "ad_id", "clicked", "uuid", "event_time", "platform",
                    "geo_location", "page_document_id", "page_source_id", "page_publisher_id",
                    "landing_document_id", "campaign_id", "advertiser_id", "landing_source_id",
                    "landing_publisher_id"))


def ctr_by_prior_exposures(impressions: DataFrame, display_log: DataFrame) -> DataFrame:
    """(exposures, views, clicks, ctr): the click rate by the number of earlier
    displays in which the viewer had been shown the same ad.

    Displays without a known viewer are left out.  Displays at the same time
    follow each other by id.
    """
    shown = (valid_rows(impressions).groupBy("display_id", "ad_id")
             .agg(F.count(F.lit(1)).alias("views"), F.sum(click_flag()).alias("clicks")))
    viewers = (unique_displays(display_log).where(F.col("uuid").isNotNull())
               .select("display_id", "uuid", "event_time"))
    order = Window.partitionBy("uuid", "ad_id").orderBy("event_time", "display_id")
    return (shown.join(viewers, "display_id")
            .withColumn("exposures", (F.row_number().over(order) - 1).cast("bigint"))
            .groupBy("exposures")
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.sum("clicks").cast("bigint").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("views")))


def landing_page_visits(impressions: DataFrame, display_log: DataFrame, promoted_ads: DataFrame,
                        page_view_log: DataFrame) -> DataFrame:
    """Per clicked ad of a display, when its viewer first opened the ad's
    landing page at or after the display (``visit_time``, NULL if never).

    Clicks and page views of one viewer and page are put on one time line and
    each click looks ahead to the next view, so the work grows with the events
    and not with their pairs.
    """
    clicks = valid_rows(impressions).where(is_click()).select("display_id", "ad_id").distinct()
    viewers = (unique_displays(display_log).where(F.col("uuid").isNotNull())
               .select("display_id", "uuid", "event_time"))
    pages = (catalog_rows(promoted_ads).where(F.col("document_id").isNotNull())
             .select("ad_id", "document_id"))
    clicked = salted_join(clicks.join(viewers, "display_id"), pages, ["ad_id"],
                          salt_columns=["display_id"])
    views = page_view_log.select("uuid", "document_id", F.col("view_time").alias("event_time"),
                                 F.col("view_time").alias("view_time")).distinct()
    events = clicked.unionByName(views, allowMissingColumns=True)
    # Latest first; a view at the time of a click counts for the click.
    ahead = (Window.partitionBy("uuid", "document_id")
             .orderBy(F.desc("event_time"), F.desc_nulls_last("view_time"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("visit_time", F.last("view_time", ignorenulls=True).over(ahead))
            .where(F.col("display_id").isNotNull())
            .select("display_id", "ad_id", "uuid", "document_id", "event_time", "visit_time"))
