"""Approximate-count jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import sketches
from clickwise.sources import load_display_log, load_impressions, load_page_view_log


def approx_distinct_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readers of the page-view log, within a small relative error."""
    return sketches.approx_distinct_viewers(load_page_view_log(spark, data_dir))


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readers per UTC day, within a small relative error."""
    return sketches.approx_daily_viewers(load_page_view_log(spark, data_dir))


def approx_displays_per_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct displays per viewer country, within a small relative error."""
    return sketches.approx_displays_per_geo(load_display_log(spark, data_dir))


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of ad CTR over ads with at least 20 impressions."""
    return sketches.approx_ctr_quantiles(load_impressions(spark, data_dir))


def approx_heavy_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads holding more than 1% of impressions, in one bounded-memory pass."""
    return sketches.heavy_ads(load_impressions(spark, data_dir), 0.01, 200)
