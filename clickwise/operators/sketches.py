"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``)
with 2^16 buckets: a relative standard error of about 0.4%, so a 2% bound
is five deviations, and small counts are kept as exact coupon lists.  Its
sketches are small (tens of KB) and mergeable, so the aggregate's partial
stage sends one sketch per group and partition through the shuffle.
Quantiles use ``percentile_approx`` with a rank error of 1/10,000.

Heavy hitters use a Misra-Gries summary of k counters.  Each partition
builds its summary in one pass over its Arrow batches (memory: k counters
plus one batch), and the summaries are merged on Spark: counters are
summed per ad and reduced by the (k+1)-th largest sum.  Every estimate is
at most the true count and at least the true count minus N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions import click_flag, utc_date
from clickwise.operators.sampling import valid_rows
from clickwise.session import shared_dir

HLL_LG_K = 16
QUANTILE_ACCURACY = 10_000
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_distinct(column: str) -> F.Column:
    """Estimated number of distinct non-NULL values of a column."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K)).cast("bigint")


def approx_distinct_viewers(page_view_log: DataFrame) -> DataFrame:
    return page_view_log.agg(approx_distinct("uuid").alias("viewers"))


def approx_daily_viewers(page_view_log: DataFrame) -> DataFrame:
    return (page_view_log.withColumn("day", utc_date("view_time")).groupBy("day")
            .agg(approx_distinct("uuid").alias("viewers")))


def approx_displays_per_geo(display_log: DataFrame) -> DataFrame:
    """Distinct displays per country: geo_location up to its first '>'."""
    country = F.substring_index(F.col("geo_location"), ">", 1)
    return (display_log.withColumn("country", country).groupBy("country")
            .agg(approx_distinct("display_id").alias("displays")))


def approx_ctr_quantiles(impressions: DataFrame, min_views: int = 20,
                         quantiles: list[float] | None = None) -> DataFrame:
    """(q, ctr_q): approximate quantiles of the CTR of ads with enough views."""
    qs = DECILES if quantiles is None else quantiles
    per_ad = (valid_rows(impressions).groupBy("ad_id")
              .agg(F.count(F.lit(1)).alias("views"), F.sum(click_flag()).alias("clicks"))
              .where(F.col("views") >= min_views)
              .select((F.col("clicks") / F.col("views")).alias("ctr")))
    values = per_ad.agg(F.percentile_approx("ctr", qs, QUANTILE_ACCURACY).alias("v"))
    levels = F.array(*[F.lit(q) for q in qs])
    return (values.select(F.arrays_zip(levels.alias("q"), F.col("v").alias("ctr_q"))
                          .alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.q").cast("double").alias("q"),
                    F.col("z.ctr_q").cast("double").alias("ctr_q")))


# Theta sketches can also be intersected.  Their error is 0.4 % of the union.
THETA_LG_K = 16


def reader_summaries(page_view_log: DataFrame) -> DataFrame:
    """(day, readers): a theta sketch of each UTC day's readers."""
    return (page_view_log.where(F.col("view_time").isNotNull())
            .groupBy(utc_date("view_time").alias("day"))
            .agg(F.theta_sketch_agg("uuid", THETA_LG_K).alias("readers")))


def merge_reader_summaries(current: DataFrame, new: DataFrame) -> DataFrame:
    """The union of two tables of summaries.  Readers already known change nothing."""
    return (current.unionByName(new).groupBy("day")
            .agg(F.theta_union_agg("readers", THETA_LG_K).alias("readers")))


def returning_readers(summaries: DataFrame) -> DataFrame:
    """(day, later_day, readers, either_day, returning) for every two days, estimated
    from one summary per day."""
    later = summaries.select(F.col("day").alias("later_day"), F.col("readers").alias("_later"))
    estimates = {
        "readers": F.theta_sketch_estimate("readers"),
        "either_day": F.theta_sketch_estimate(F.theta_union("readers", "_later", THETA_LG_K)),
        "returning": F.theta_sketch_estimate(F.theta_intersection("readers", "_later")),
    }
    return (summaries.join(later, F.col("day") < F.col("later_day"))
            .select("day", "later_day", *[e.cast("bigint").alias(n) for n, e in estimates.items()]))


SUMMARY_SCHEMA = "ad_id bigint, count bigint, is_total boolean"


def _summarise(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            merged = counters.add(batch["ad_id"].value_counts(), fill_value=0)
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            counters = merged.astype("int64")
        yield pd.DataFrame({"ad_id": counters.index.astype("int64"),
                            "count": counters.values.astype("int64"),
                            "is_total": False})
        yield pd.DataFrame({"ad_id": pd.array([None], dtype="Int64"),
                            "count": [total], "is_total": [True]})
    return summarise


def heavy_ads(impressions: DataFrame, share: float = 0.01, k: int = 200) -> DataFrame:
    """(ad_id, views): ads that may hold more than ``share`` of valid rows.

    Reported are the ads whose lower-bound estimate exceeds half of ``share``
    of the N rows, so with k >= 2 / share every ad above ``share`` of N is
    reported and none at or below half of it, each with views in
    [true - N / (k + 1), true].
    """
    if k < 1:
        raise ValueError("k must be positive")
    summaries = (valid_rows(impressions).select("ad_id")
                 .mapInPandas(_summarise(k), SUMMARY_SCHEMA))
    # One aggregate of the summaries feeds everything below; the row totals
    # form its NULL group.  It holds at most (partitions x (k + 1)) rows and
    # is checkpointed, so the pass over the impressions runs exactly once.
    shared_dir(impressions.sparkSession)
    merged = summaries.groupBy("ad_id").agg(F.sum("count").alias("count")).checkpoint()
    n_rows = merged.where(F.col("ad_id").isNull()).select("count").scalar()
    counters = merged.where(F.col("ad_id").isNotNull())
    cut = (counters.orderBy(F.col("count").desc()).limit(k + 1)
           .agg(F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0)))
           .scalar())
    estimates = counters.select("ad_id", (F.col("count") - cut).alias("views"))
    return (estimates.where(F.col("views") > n_rows * F.lit(share / 2))
            .select("ad_id", F.col("views").cast("bigint").alias("views")))
