"""Average precision at k per display, and its mean over displays.

For one display in ranked order: A is the number of clicked rows, repeats
included.  Position i <= k is a hit when its ad has a clicked row in the
display and has not appeared earlier.  AP = (sum over hits of
hits-so-far / i) / min(A, k), or 0 when A = 0.  A repeated ad still takes
up a position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.ranking import CLICK_COLUMN, ranking_window, with_click_column


def display_totals(rows: DataFrame, keys: tuple[str, ...] = ("display_id",)) -> DataFrame:
    """(*keys, _clicked_rows, n_rows) per display, partially aggregated."""
    return (with_click_column(rows).groupBy(*keys)
            .agg(F.sum(CLICK_COLUMN).alias("_clicked_rows"), F.count(F.lit(1)).alias("n_rows")))


def display_precision(scored: DataFrame, k: int = 12, ascending: bool = False,
                      keys: tuple[str, ...] = ("display_id",)) -> DataFrame:
    """(*keys, _precision_sum): the sum of hits-so-far / i over the hits
    among the first k ranked rows of each display.

    The first k rows come from a per-display top-k that Spark limits on
    each map partition before the shuffle, so no task holds all rows of a
    large display.
    """
    if k < 1:
        raise ValueError("k must be positive")
    order = ranking_window(ascending, keys)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    top = (with_click_column(scored).withColumn("position", F.row_number().over(order))
           .where(F.col("position") <= k))
    previous = F.lag("ad_id").over(order)
    first_click = (previous.isNull() | (previous != F.col("ad_id"))) & (F.col(CLICK_COLUMN) == 1)
    hits = (top.withColumn("_hit", first_click.cast("int"))
            .withColumn("_hits_so_far", F.sum("_hit").over(running)))
    return hits.groupBy(*keys).agg(
        F.sum(F.when(F.col("_hit") == 1, F.col("_hits_so_far") / F.col("position"))
              .otherwise(0.0)).alias("_precision_sum"))


def combine_ap(totals: DataFrame, precision: DataFrame, k: int, keys: tuple[str, ...],
               with_rows: bool = False) -> DataFrame:
    """(*keys, [n_rows,] ap) from per-display totals and precision sums;
    the totals may be keyed by display alone and shared by all rankings."""
    shared = [c for c in totals.columns if c in keys]
    extra = ["n_rows"] if with_rows else []
    return precision.join(totals, shared).select(
        *keys, *extra,
        F.when(F.col("_clicked_rows") > 0,
               F.col("_precision_sum") / F.least(F.col("_clicked_rows"), F.lit(k)))
        .otherwise(0.0).alias("ap"))


def display_ap(scored: DataFrame, k: int = 12, ascending: bool = False,
               keys: tuple[str, ...] = ("display_id",), with_rows: bool = False) -> DataFrame:
    """(*keys, ap) for every display of the scored rows.

    ``keys`` ends with display_id and may start with the columns of several
    rankings evaluated together; ``with_rows`` adds n_rows, the display's
    row count.  A score belongs to an ad, so all rows of one ad in a
    display carry the same score and rank next to each other.  AP@k needs
    only the first k rows in ranked order (``display_precision``) and the
    number of clicked rows (``display_totals``).
    """
    return combine_ap(display_totals(scored, keys), display_precision(scored, k, ascending, keys),
                      k, keys, with_rows)


def list_ap(items: Column, scorer: int, k: int = 12) -> Column:
    """AP@k of one display from the list of its rows, each a struct of ad_id,
    click (1 or 0) and scores, ranked by the score at index ``scorer``."""
    if k < 1:
        raise ValueError("k must be positive")
    ranked = F.slice(F.array_sort(F.transform(items, lambda row: F.struct(
        (-row["scores"][scorer]).alias("order"), row["ad_id"].alias("ad_id"),
        (-row["click"]).alias("unclicked")))), 1, k)

    def add(so_far: Column, row: Column) -> Column:
        place = so_far["place"] + 1
        hit = (row["unclicked"] == -1) & ~row["ad_id"].eqNullSafe(so_far["ad_id"])
        hits = so_far["hits"] + hit.cast("int")
        return F.struct(place.alias("place"), hits.alias("hits"), row["ad_id"].alias("ad_id"),
                        (so_far["total"] + F.when(hit, hits / place).otherwise(0.0)).alias("total"))
    start = F.struct(F.lit(0).alias("place"), F.lit(0).alias("hits"),
                     F.lit(None).cast("bigint").alias("ad_id"), F.lit(0.0).alias("total"))
    clicks = F.aggregate(items, F.lit(0), lambda total, row: total + row["click"])
    return F.when(clicks > 0, F.aggregate(ranked, start, add)["total"] / F.least(clicks, F.lit(k))).otherwise(0.0)


def mean_ap(ap: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """n_displays and map_at_k, the unweighted mean AP (NULL if none).

    One row, or one row per value of the ``by`` columns.
    """
    return ap.groupBy(*by).agg(F.count(F.lit(1)).alias("n_displays"),
                               F.avg("ap").alias("map_at_k"))
