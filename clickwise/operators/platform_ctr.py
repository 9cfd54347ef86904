"""Click-through rates of ads per viewer platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import click_flag, smoothed_ctr_expr
from clickwise.operators.ctr import check_reg
from clickwise.operators.reports import unique_displays
from clickwise.operators.skew import hot_keys, salted_join


def add_platform(rows: DataFrame, display_log: DataFrame) -> DataFrame:
    """(display_id, ad_id, clicked, platform): rows with their display's platform,
    NULL for displays that are not logged or have none."""
    platforms = unique_displays(display_log).select("display_id", "platform")
    return rows.select("display_id", "ad_id", "clicked").join(platforms, "display_id", "left")


def platform_ctr(rows: DataFrame, reg: float = 10) -> DataFrame:
    """(ad_id, platform, views, clicks, ctr) of the ads clicked on a platform;
    ``rows`` come from ``add_platform``."""
    check_reg(reg)
    return (rows.groupBy("ad_id", "platform")
            .agg(F.count(F.lit(1)).alias("views"), F.sum(click_flag()).alias("clicks"))
            .where(F.col("clicks") > 0)
            .withColumn("ctr", smoothed_ctr_expr("clicks", "views", reg)))


def attach_platform_scores(rows: DataFrame, scores: DataFrame, score: str) -> DataFrame:
    """Rows with the score of their ad on their platform, 0 where there is none."""
    def keyed(frame: DataFrame) -> DataFrame:  # joins do not match NULL with NULL
        return frame.withColumn("_platform", F.coalesce(F.col("platform").cast("string"), F.lit("")))
    found = keyed(scores).select("ad_id", "_platform", F.col(score).alias("_score"))
    joined = salted_join(keyed(rows), found, ["ad_id", "_platform"], "left",
                         salt_columns=["display_id"], hot=hot_keys(keyed(rows), ["ad_id", "_platform"]))
    return joined.withColumn("score", F.coalesce("_score", F.lit(0.0))).drop("_score", "_platform")
