"""Size and shape profiles of the click log, returned as (metric, value) rows.

Each group of metrics is one aggregate; the one-row results are unpivoted
into (metric, value) rows and concatenated, so no result passes through
the driver and no one-row tables are joined.
"""

from __future__ import annotations

from functools import reduce

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import click_flag, valid_impression
from clickwise.operators.sampling import DEFAULT_SEED, in_holdout, sampled_rows, valid_rows


def _as_metrics(one_row: DataFrame) -> DataFrame:
    """Unpivot a one-row aggregate into (metric, value BIGINT) rows."""
    columns = one_row.columns
    return (one_row.select(*[F.col(c).cast("bigint") for c in columns])
            .unpivot([], columns, "metric", "value"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _distinct_count(df: DataFrame, column: str, metric: str) -> DataFrame:
    """Exact distinct count, NULL included, as a (metric, value) row.

    ``distinct`` first, then a count, so the work is one partially
    aggregated shuffle on the column.
    """
    keys = df.select(column).distinct()
    return _as_metrics(keys.agg(F.count(F.lit(1)).alias(metric)))


def dataset_profile(page_view_log: DataFrame, impressions: DataFrame,
                    display_log: DataFrame) -> DataFrame:
    """views, viewers, displays, ads and events_displays."""
    return _union([
        _as_metrics(page_view_log.agg(F.count(F.lit(1)).alias("views"))),
        _distinct_count(page_view_log, "uuid", "viewers"),
        _distinct_count(impressions, "display_id", "displays"),
        _distinct_count(impressions, "ad_id", "ads"),
        _distinct_count(display_log, "display_id", "events_displays"),
    ])


def click_log_shape(impressions: DataFrame, long_display: int = 12) -> DataFrame:
    """Rows, displays, ads and the irregular displays a ranking must handle."""
    bad_clicked = F.col("clicked").isNull() | ~F.col("clicked").isin(0, 1)
    raw = impressions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid_impression()).alias("valid_rows"),
        F.count_if(valid_impression() & bad_clicked).alias("bad_clicked_rows"))
    valid = valid_rows(impressions)
    pairs = (valid.groupBy("display_id", "ad_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(click_flag()).alias("clicks")))
    displays = (pairs.groupBy("display_id")
                .agg(F.sum("n").alias("n"), F.sum("clicks").alias("clicks"),
                     F.count(F.lit(1)).alias("pairs")))
    per_display = displays.agg(
        F.count(F.lit(1)).alias("displays"),
        F.count_if(F.col("clicks") == 0).alias("no_click_displays"),
        F.count_if(F.col("clicks") >= 2).alias("multi_click_displays"),
        F.count_if(F.col("n") > long_display).alias("long_displays"),
        F.coalesce(F.sum(F.col("n") - F.col("pairs")), F.lit(0)).alias("repeated_pair_rows"))
    return _union([
        _as_metrics(raw),
        _as_metrics(per_display),
        _distinct_count(valid, "ad_id", "ads"),
    ])


def preview_impressions(impressions: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by (display_id, ad_id, clicked), NULL first."""
    return (impressions.orderBy(F.col("display_id").asc_nulls_first(),
                                F.col("ad_id").asc_nulls_first(),
                                F.col("clicked").asc_nulls_first())
            .limit(n))


def split_summary(impressions: DataFrame, portion: float = 1.0, fraction: float = 0.2,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Displays and rows on each side of the split, and warm and cold ads."""
    rows = sampled_rows(impressions, portion, seed).withColumn("_valid",
                                                               in_holdout(fraction, seed))
    per_display = (rows.groupBy("display_id")
                   .agg(F.first("_valid").alias("_valid"), F.count(F.lit(1)).alias("n")))
    sides = per_display.agg(
        F.count_if(~F.col("_valid")).alias("train_displays"),
        F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("n"))), F.lit(0)).alias("train_rows"),
        F.count_if(F.col("_valid")).alias("valid_displays"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("n"))), F.lit(0)).alias("valid_rows"))
    per_ad = (rows.groupBy("ad_id")
              .agg(F.max((~F.col("_valid") & (click_flag() == 1)).cast("int")).alias("warm")))
    ads = per_ad.agg(F.count_if(F.col("warm") == 1).alias("warm_ads"),
                     F.count_if(F.col("warm") == 0).alias("cold_ads"))
    return _union([_as_metrics(sides), _as_metrics(ads)])


def unmatched_keys(link: str, rows: DataFrame, other: DataFrame) -> DataFrame:
    """(link, rows, null_rows, missing_rows, missing_keys): how many rows refer,
    by the column that ``link`` ends with, to nothing in ``other``.

    Rows are counted per key first, so a hot key is one row of the join."""
    key = link.split(".")[-1]
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    known = other.select(key).where(F.col(key).isNotNull()).distinct().withColumn("known", F.lit(True))
    missing = F.col(key).isNotNull() & F.col("known").isNull()

    def total(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    return counts.join(known, key, "left").agg(
        total(F.lit(True)).alias("rows"), total(F.col(key).isNull()).alias("null_rows"),
        total(missing).alias("missing_rows"), F.count(F.when(missing, 1)).alias("missing_keys"),
    ).select(F.lit(link).alias("link"), "rows", "null_rows", "missing_rows", "missing_keys")


def audit_references(impressions: DataFrame, display_log: DataFrame, promoted_ads: DataFrame,
                     doc_meta: DataFrame, page_view_log: DataFrame) -> DataFrame:
    """One row of ``unmatched_keys`` for each link between the tables."""
    links = [("impressions.display_id", impressions, display_log),
             ("impressions.ad_id", impressions, promoted_ads),
             ("display_log.display_id", display_log, impressions),
             ("promoted_ads.document_id", promoted_ads, doc_meta),
             ("display_log.document_id", display_log, doc_meta),
             ("page_view_log.document_id", page_view_log, doc_meta)]
    return reduce(DataFrame.union, [unmatched_keys(*link) for link in links])
