"""Click-through reports over the whole log.

Every report first collapses the impression rows to one row per ad or per
display with a partially aggregated ``groupBy`` (a hot ad or a robot
viewer is summed map-side before the shuffle) and only then joins the
dimension tables, so joins see one row per key instead of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import click_flag, utc_date
from clickwise.operators.sampling import valid_rows
from clickwise.operators.similarity import catalog_rows


def _rate(views: str = "views", clicks: str = "clicks") -> F.Column:
    return (F.col(clicks) / F.col(views)).alias("ctr")


def ad_totals(impressions: DataFrame) -> DataFrame:
    """(ad_id, views, clicks) over all valid rows, repeats counted."""
    return (valid_rows(impressions).groupBy("ad_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum(click_flag()).cast("bigint").alias("clicks")))


def display_totals(impressions: DataFrame) -> DataFrame:
    """(display_id, views, clicks) over all valid rows, repeats counted."""
    return (valid_rows(impressions).groupBy("display_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum(click_flag()).cast("bigint").alias("clicks")))


def unique_displays(display_log: DataFrame) -> DataFrame:
    """The display log with re-delivered copies collapsed to one row."""
    return display_log.where(F.col("display_id").isNotNull()).dropDuplicates(["display_id"])


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.sum("views").cast("bigint").alias("views"),
                 F.sum("clicks").cast("bigint").alias("clicks")))


def ctr_by_advertiser(impressions: DataFrame, promoted_ads: DataFrame) -> DataFrame:
    per_ad = ad_totals(impressions).join(catalog_rows(promoted_ads), "ad_id", "left")
    return (_sum_counts(per_ad, "advertiser_id")
            .select("advertiser_id", "views", "clicks", _rate()))


def ctr_by_campaign(impressions: DataFrame, promoted_ads: DataFrame) -> DataFrame:
    per_ad = ad_totals(impressions).join(catalog_rows(promoted_ads), "ad_id", "left")
    return (per_ad.groupBy("campaign_id")
            .agg(F.min("advertiser_id").alias("advertiser_id"),
                 F.sum("views").cast("bigint").alias("views"),
                 F.sum("clicks").cast("bigint").alias("clicks"))
            .select("campaign_id", "advertiser_id", "views", "clicks", _rate()))


def ctr_by_publisher(impressions: DataFrame, promoted_ads: DataFrame,
                     doc_meta: DataFrame) -> DataFrame:
    documents = (doc_meta.where(F.col("document_id").isNotNull())
                 .select("document_id", "publisher_id"))
    per_ad = (ad_totals(impressions).join(catalog_rows(promoted_ads), "ad_id", "left")
              .join(documents, "document_id", "left"))
    return _sum_counts(per_ad, "publisher_id").select("publisher_id", "views", "clicks",
                                                      _rate())


def _per_display(impressions: DataFrame, display_log: DataFrame, *columns: str) -> DataFrame:
    """Display totals with display-log columns; NULL for unlogged displays."""
    logged = unique_displays(display_log).select("display_id", *columns)
    return display_totals(impressions).join(logged, "display_id", "left")


def ctr_by_platform(impressions: DataFrame, display_log: DataFrame) -> DataFrame:
    per_display = _per_display(impressions, display_log, "platform")
    return _sum_counts(per_display, "platform").select("platform", "views", "clicks", _rate())


def daily_ctr_trend(impressions: DataFrame, display_log: DataFrame) -> DataFrame:
    per_display = (_per_display(impressions, display_log, "event_time")
                   .withColumn("day", utc_date("event_time")))
    return (per_display.groupBy("day")
            .agg(F.count(F.lit(1)).alias("displays"),
                 F.sum("views").cast("bigint").alias("views"),
                 F.sum("clicks").cast("bigint").alias("clicks"))
            .select("day", "displays", "views", "clicks", _rate()))


def document_display_ctr(impressions: DataFrame, display_log: DataFrame,
                         doc_meta: DataFrame) -> DataFrame:
    per_page = _sum_counts(_per_display(impressions, display_log, "document_id"),
                           "document_id")
    publishers = (doc_meta.where(F.col("document_id").isNotNull())
                  .select("document_id", "publisher_id"))
    return (per_page.join(publishers, "document_id", "left")
            .select("document_id", "publisher_id", "views", "clicks", _rate()))


def viewer_click_counts(impressions: DataFrame, display_log: DataFrame) -> DataFrame:
    per_display = (_per_display(impressions, display_log, "uuid")
                   .where(F.col("uuid").isNotNull()))
    return (per_display.groupBy("uuid")
            .agg(F.count(F.lit(1)).alias("displays"),
                 F.sum("views").cast("bigint").alias("views"),
                 F.sum("clicks").cast("bigint").alias("clicks")))


def top_ads_by_impressions(impressions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most shown ads (ties by smaller id) with their share of all
    valid rows.  The top-n is a per-partition top-n merged in one task,
    and the total is a scalar subquery."""
    totals = ad_totals(impressions)
    all_views = valid_rows(impressions).agg(F.count(F.lit(1))).scalar()
    top = totals.orderBy(F.col("views").desc(), F.col("ad_id").asc()).limit(n)
    order = Window.orderBy(F.col("views").desc(), F.col("ad_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "ad_id", "views", "clicks",
                      (F.col("views") / all_views).alias("share"))


def viewer_country() -> F.Column:
    """The country of a geo_location: the text up to its first '>'."""
    return F.substring_index(F.col("geo_location"), ">", 1)


def ctr_by_country(impressions: DataFrame, display_log: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR per viewer country of the display log;
    displays absent from the log or with no location fall in NULL."""
    per_display = (_per_display(impressions, display_log, "geo_location")
                   .withColumn("country", viewer_country()))
    return _sum_counts(per_display, "country").select("country", "views", "clicks", _rate())
