"""Jobs of the similar-ad scorer over a data folder.

Defaults are the project's settings for this scorer: a validation
fraction of 0.01, seed 123, smoothing constant 10 and ten neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import coclicks, similarity
from clickwise.operators.sampling import DEFAULT_SEED, sampled_rows
from clickwise.plans import evaluation
from clickwise.sources import (
    load_display_log,
    load_doc_meta,
    load_impressions,
    load_promoted_ads,
)

FRACTION = 0.01


def _activity(spark: SparkSession, data_dir: str, fraction: float, seed: int,
              reg: float) -> DataFrame:
    rows = sampled_rows(load_impressions(spark, data_dir), 1.0, seed)
    return similarity.ad_activity(rows, fraction, seed, reg)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.ad_profiles(load_promoted_ads(spark, data_dir),
                                  load_doc_meta(spark, data_dir))


def ad_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per catalogued ad: catalogue attributes and its document's
    source and publisher."""
    return _profiles(spark, data_dir)


def ad_profiles_with_ctr(spark: SparkSession, data_dir: str, fraction: float = FRACTION,
                         seed: int = DEFAULT_SEED, reg: float = 10) -> DataFrame:
    """Each warm ad's training CTR with its profile."""
    return similarity.ad_profiles_with_ctr(_activity(spark, data_dir, fraction, seed, reg),
                                           _profiles(spark, data_dir))


def cold_ads(spark: SparkSession, data_dir: str, fraction: float = FRACTION,
             seed: int = DEFAULT_SEED) -> DataFrame:
    """Ads shown in training or validation without a training click."""
    return similarity.cold_ads(_activity(spark, data_dir, fraction, seed, 0))


def nearest_warm_ads(spark: SparkSession, data_dir: str, fraction: float = FRACTION,
                     seed: int = DEFAULT_SEED, reg: float = 10,
                     neighbors: int = 10) -> DataFrame:
    """The most similar warm ads of each profiled cold ad."""
    activity = _activity(spark, data_dir, fraction, seed, reg)
    profiles = _profiles(spark, data_dir)
    return similarity.nearest_warm_ads(
        similarity.cold_ads(activity).join(profiles, "ad_id"),
        similarity.ad_profiles_with_ctr(activity, profiles), neighbors)


def neighbor_mean_ctr(spark: SparkSession, data_dir: str, fraction: float = FRACTION,
                      seed: int = DEFAULT_SEED, reg: float = 10,
                      neighbors: int = 10) -> DataFrame:
    """A CTR estimate for each profiled cold ad: its neighbours' mean CTR."""
    return similarity.neighbor_mean_ctr(
        nearest_warm_ads(spark, data_dir, fraction, seed, reg, neighbors))


def ctr_with_fallback(spark: SparkSession, data_dir: str, fraction: float = FRACTION,
                      seed: int = DEFAULT_SEED, reg: float = 10,
                      neighbors: int = 10) -> DataFrame:
    """A score for every shown ad: CTR, else neighbours' mean CTR, else 0."""
    return evaluation.fallback_scores(load_impressions(spark, data_dir),
                                      load_promoted_ads(spark, data_dir),
                                      load_doc_meta(spark, data_dir), 1.0, fraction, seed,
                                      reg, neighbors)


def evaluate_similar_ad_ranking(spark: SparkSession, data_dir: str, portion: float = 1.0,
                                fraction: float = FRACTION, seed: int = DEFAULT_SEED,
                                reg: float = 10, neighbors: int = 10, k: int = 12,
                                fallback: bool = True) -> DataFrame:
    """MAP@k of the CTR ranking with the similar-ad fallback for cold ads;
    ``fallback=False`` scores cold ads 0, which is the plain CTR ranking."""
    return evaluation.evaluate_similar_ad_ranking(load_impressions(spark, data_dir),
                                                  load_promoted_ads(spark, data_dir),
                                                  load_doc_meta(spark, data_dir), portion,
                                                  fraction, seed, reg, neighbors, k, fallback)


def also_clicked_ads(spark: SparkSession, data_dir: str, neighbors: int = 10) -> DataFrame:
    """For each clicked ad, the ads whose clickers overlap most with its own."""
    clickers = coclicks.ad_clickers(load_impressions(spark, data_dir),
                                    load_display_log(spark, data_dir))
    return coclicks.also_clicked_ads(clickers, neighbors)
