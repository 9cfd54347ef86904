"""Jobs of the click-log reports and profiles over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import audiences, history, journeys, profiling, reports
from clickwise.operators.sampling import DEFAULT_SEED
from clickwise.plans import evaluation
from clickwise.sources import (
    load_display_log,
    load_doc_meta,
    load_impressions,
    load_page_view_log,
    load_promoted_ads,
)
from clickwise.sources.sinks import persist_table


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five size counts: page views, readers, displays, ads, logged displays."""
    return profiling.dataset_profile(load_page_view_log(spark, data_dir),
                                     load_impressions(spark, data_dir),
                                     load_display_log(spark, data_dir))


def click_log_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, displays, ads and irregular displays of the impression log."""
    return profiling.click_log_shape(load_impressions(spark, data_dir))


def preview_impressions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first impression rows in a fixed order."""
    return profiling.preview_impressions(load_impressions(spark, data_dir), n)


def split_summary(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Displays and rows per side of the split, warm and cold ads."""
    return profiling.split_summary(load_impressions(spark, data_dir), 1.0, fraction, seed)


def ctr_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per advertiser."""
    return reports.ctr_by_advertiser(load_impressions(spark, data_dir),
                                     load_promoted_ads(spark, data_dir))


def ctr_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per campaign."""
    return reports.ctr_by_campaign(load_impressions(spark, data_dir),
                                   load_promoted_ads(spark, data_dir))


def ctr_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per publisher of the ads' landing pages."""
    return reports.ctr_by_publisher(load_impressions(spark, data_dir),
                                    load_promoted_ads(spark, data_dir),
                                    load_doc_meta(spark, data_dir))


def ctr_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per viewer platform."""
    return reports.ctr_by_platform(load_impressions(spark, data_dir),
                                   load_display_log(spark, data_dir))


def daily_ctr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displays, impressions, clicks and CTR per UTC day."""
    return reports.daily_ctr_trend(load_impressions(spark, data_dir),
                                   load_display_log(spark, data_dir))


def document_display_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per page that displayed ads."""
    return reports.document_display_ctr(load_impressions(spark, data_dir),
                                        load_display_log(spark, data_dir),
                                        load_doc_meta(spark, data_dir))


def viewer_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Displays, impressions and clicks per viewer."""
    return reports.viewer_click_counts(load_impressions(spark, data_dir),
                                       load_display_log(spark, data_dir))


def top_ads_by_impressions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most shown ads with their share of all impressions."""
    return reports.top_ads_by_impressions(load_impressions(spark, data_dir), n)


def reg_sweep(spark: SparkSession, data_dir: str, fraction: float = 0.2,
              seed: int = DEFAULT_SEED, k: int = 12) -> DataFrame:
    """MAP@k of the CTR ranking for a range of smoothing constants."""
    return evaluation.reg_sweep(load_impressions(spark, data_dir), None, fraction, seed, k)


def compare_rankers(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                    seed: int = DEFAULT_SEED, k: int = 12) -> DataFrame:
    """MAP@k of four scorers on the same validation split."""
    return evaluation.compare_rankers(load_impressions(spark, data_dir),
                                      load_promoted_ads(spark, data_dir),
                                      load_doc_meta(spark, data_dir), fraction, seed, k=k)


def ranker_confidence(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                      seed: int = DEFAULT_SEED, k: int = 12) -> DataFrame:
    """95 % intervals of the rankers' MAP@k and of their lead over the CTR ranking."""
    return evaluation.ranker_confidence(load_impressions(spark, data_dir),
                                        load_promoted_ads(spark, data_dir),
                                        load_doc_meta(spark, data_dir), fraction, seed, k=k)


def learn_ctr_smoothing(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                        seed: int = DEFAULT_SEED, k: int = 12) -> DataFrame:
    """How strongly to smooth click rates, learned from the log, and the MAP@k of it."""
    return evaluation.learned_smoothing(load_impressions(spark, data_dir), fraction, seed, k)


def map_by_display_size(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                        seed: int = DEFAULT_SEED, k: int = 12) -> DataFrame:
    """MAP@k of the CTR ranking by the size of a held-out display."""
    return evaluation.map_by_display_size(load_impressions(spark, data_dir), fraction, seed,
                                          k=k)


def ctr_by_geo_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and CTR per viewer country."""
    return reports.ctr_by_country(load_impressions(spark, data_dir),
                                  load_display_log(spark, data_dir))


def evaluate_ctr_ranking_by_day(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                                seed: int = DEFAULT_SEED, k: int = 12) -> DataFrame:
    """MAP@k of the CTR ranking per UTC day of the held-out displays."""
    return evaluation.map_by_day(load_impressions(spark, data_dir),
                                 load_display_log(spark, data_dir), fraction, seed, k=k)


def evaluate_ctr_ranking_by_platform(spark: SparkSession, data_dir: str,
                                     fraction: float = 0.2, seed: int = DEFAULT_SEED,
                                     k: int = 12) -> DataFrame:
    """MAP@k of the CTR ranking per viewer platform of the held-out displays."""
    return evaluation.map_by_platform(load_impressions(spark, data_dir),
                                      load_display_log(spark, data_dir), fraction, seed, k=k)


def backtest_ctr_ranking(spark: SparkSession, data_dir: str, reg: float = 10,
                         k: int = 12) -> DataFrame:
    """MAP@k per day of the CTR ranking learned from the days before."""
    return evaluation.backtest_ctr_ranking(load_impressions(spark, data_dir),
                                           load_display_log(spark, data_dir), reg, k)


def audit_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and keys of each link between the tables that point to nothing."""
    return profiling.audit_references(
        load_impressions(spark, data_dir), load_display_log(spark, data_dir),
        load_promoted_ads(spark, data_dir), load_doc_meta(spark, data_dir),
        load_page_view_log(spark, data_dir))


def ctr_by_prior_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTR by how often the viewer had been shown the ad before."""
    return journeys.ctr_by_prior_exposures(load_impressions(spark, data_dir),
                                           load_display_log(spark, data_dir))


def landing_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the viewer of each click first opened the ad's landing page."""
    return journeys.landing_page_visits(
        load_impressions(spark, data_dir), load_display_log(spark, data_dir),
        load_promoted_ads(spark, data_dir), load_page_view_log(spark, data_dir))


def enriched_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every impression with its viewer, page, ad and document attributes."""
    return persist_table(spark, "enriched_impressions", journeys.enriched_impressions(
        load_impressions(spark, data_dir), load_display_log(spark, data_dir),
        load_promoted_ads(spark, data_dir), load_doc_meta(spark, data_dir)))


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers that each campaign reached per day, the new ones, and all so far."""
    return audiences.campaign_reach(load_impressions(spark, data_dir), load_display_log(spark, data_dir),
                                    load_promoted_ads(spark, data_dir))


def advertiser_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publishers that each advertiser's clickers read more than others do."""
    return audiences.advertiser_audiences(
        load_impressions(spark, data_dir), load_display_log(spark, data_dir),
        load_promoted_ads(spark, data_dir), load_page_view_log(spark, data_dir),
        load_doc_meta(spark, data_dir))


def click_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training table of a click model: impressions with their past."""
    return persist_table(spark, "click-history", history.click_history_features(
        load_impressions(spark, data_dir), load_display_log(spark, data_dir),
        load_page_view_log(spark, data_dir)))
