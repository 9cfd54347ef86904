"""Per-ad impression and click counts, smoothed CTR and score lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import click_flag, smoothed_ctr_expr
from clickwise.operators.skew import DEFAULT_SHARE, hot_keys_from_counts, salted_join


def check_reg(reg: float) -> None:
    if reg < 0:
        raise ValueError("reg must not be negative")


def ad_counts(rows: DataFrame) -> DataFrame:
    """(ad_id, views, clicks) over impression rows, repeats counted.

    One aggregate gives both counts in a single pass; its partial
    (map-side) stage collapses a hot ad before the shuffle.
    """
    return (rows.groupBy("ad_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum(click_flag()).cast("bigint").alias("clicks")))


def smoothed_ctr(train: DataFrame, reg: float = 10) -> DataFrame:
    """(ad_id, views, clicks, ctr) for ads with at least one training click."""
    check_reg(reg)
    return (ad_counts(train).where(F.col("clicks") > 0)
            .withColumn("ctr", smoothed_ctr_expr("clicks", "views", reg)))


def attach_scores(rows: DataFrame, scores: DataFrame, score_col: str = "score",
                  default: float = 0.0, hot: DataFrame | None = None) -> DataFrame:
    """Give each row its ad's score, ``default`` when the ad has none.

    ``scores`` holds one row per ad.  Adaptive execution broadcasts it when
    its measured size is small; otherwise the rows of hot ads are spread
    over many tasks by a salted join (salted by display).  ``hot`` may name
    the hot ads when an earlier count already found them.
    """
    keyed = scores.select("ad_id", F.col(score_col).alias("_score"))
    return (salted_join(rows, keyed, ["ad_id"], "left", salt_columns=["display_id"], hot=hot)
            .withColumn("score", F.coalesce(F.col("_score"), F.lit(float(default))))
            .drop("_score"))


def hot_ads(counts: DataFrame, share: float = DEFAULT_SHARE) -> DataFrame:
    """Ads holding more than ``share`` of the counted rows (at most 1/share)."""
    return hot_keys_from_counts(counts, ["ad_id"], "views", share)
