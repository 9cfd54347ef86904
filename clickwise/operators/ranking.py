"""Ranking the ads of a display, and nested views of a display's ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import click_flag

CLICK_COLUMN = "_click"


def ranking_window(ascending: bool = False, keys: tuple[str, ...] = ("display_id",)):
    """Order of the ads within a display.

    Score first (highest first unless ``ascending``), ties by smaller ad_id,
    and the rows of one ad with a click before those without, so that the
    first row of an ad tells whether the ad was clicked in the display;
    the raw ``clicked`` value settles the order of the remaining rows.
    ``keys`` may add columns in front of display_id, so that several
    rankings of the same display are ranked in one pass.  The window orders by the ``_click`` column that ``with_click_column``
    adds, so that every window over the same order shares one sort.
    """
    score = F.col("score").asc() if ascending else F.col("score").desc()
    return (Window.partitionBy(*keys)
            .orderBy(score, F.col("ad_id").asc(), F.col(CLICK_COLUMN).desc(),
                     F.col("clicked").asc_nulls_first()))


def with_click_column(rows: DataFrame) -> DataFrame:
    return rows.withColumn(CLICK_COLUMN, click_flag())


def rank_ads(scored: DataFrame, ascending: bool = False) -> DataFrame:
    """Add a 1-based ``position`` to each row of a display by its score."""
    return (with_click_column(scored)
            .withColumn("position", F.row_number().over(ranking_window(ascending)))
            .drop(CLICK_COLUMN))


def top_k_ads(ranked: DataFrame, k: int = 12) -> DataFrame:
    """The first ``k`` positions of each display's ranking."""
    return ranked.where(F.col("position") <= k)


def display_items(rows: DataFrame) -> DataFrame:
    """(display_id, items): the (ad_id, clicked) pairs of a display, sorted.

    A display is a few ads shown together, so its list stays small.
    """
    return (rows.groupBy("display_id")
            .agg(F.sort_array(F.collect_list(F.struct("ad_id", "clicked")))
                 .alias("items")))


def relevance_lists(ranked: DataFrame) -> DataFrame:
    """(display_id, predicted, actual): ranked ad ids and clicked ad ids."""
    pairs = F.sort_array(F.collect_list(F.struct("position", "ad_id", "clicked")))
    return (ranked.groupBy("display_id").agg(pairs.alias("_ranked"))
            .select("display_id",
                    F.transform("_ranked", lambda r: r["ad_id"]).alias("predicted"),
                    F.transform(F.filter("_ranked", lambda r: F.coalesce(r["clicked"] == 1,
                                                                        F.lit(False))),
                                lambda r: r["ad_id"]).alias("actual")))
