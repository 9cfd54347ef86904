"""Jobs of the smoothed-CTR ranker over a data folder.

Each job takes a session and the folder holding the tables, and returns a
DataFrame.  Defaults are the project's settings: seed 123, a validation
fraction of 0.2, smoothing constant 10 and k = 12; the ``*_sampled`` and
key-list jobs work on a quarter sample of displays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import choice, ranking, sampling
from clickwise.operators.ctr import ad_counts as count_ads
from clickwise.operators.ctr import attach_scores
from clickwise.operators.ctr import smoothed_ctr as smoothed_ctr_op
from clickwise.operators.metrics import combine_ap, display_precision, display_totals, mean_ap
from clickwise.operators.platform_ctr import add_platform, platform_ctr
from clickwise.operators.sampling import DEFAULT_SEED
from clickwise.plans import evaluation
from clickwise.session import new_run_dir
from clickwise.sources import (
    load_display_log,
    load_doc_meta,
    load_impressions,
    load_promoted_ads,
)
from clickwise.sources.sinks import persist_table, write_table


def sample_displays(spark: SparkSession, data_dir: str, portion: float = 0.25,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible sample of distinct displays."""
    return sampling.sample_displays(load_impressions(spark, data_dir), portion, seed)


def holdout_displays(spark: SparkSession, data_dir: str, portion: float = 0.25,
                     fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """The validation displays: a reproducible fraction of the sampled ones."""
    return sampling.holdout_displays(load_impressions(spark, data_dir), portion, fraction, seed)


def train_display_keys(spark: SparkSession, data_dir: str, portion: float = 0.25,
                       fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """The sampled displays that are not held out."""
    return sampling.train_display_keys(load_impressions(spark, data_dir), portion, fraction,
                                       seed)


def write_split(impressions: DataFrame, out_dir: str, portion: float = 0.25,
                fraction: float = 0.2, seed: int = DEFAULT_SEED) -> dict[str, str]:
    """Write training and validation rows in one pass over the input.

    The output is partitioned by side: ``<out_dir>/split=train`` and
    ``<out_dir>/split=valid`` are the two tables.
    """
    rows = sampling.assign_split(impressions, portion, fraction, seed)
    write_table(rows.select("display_id", "ad_id", "clicked", "split"), out_dir,
                partition_by=["split"])
    return {side: f"{out_dir}/split={side}" for side in ("train", "valid")}


def split_train_valid(spark: SparkSession, data_dir: str, portion: float = 0.25,
                      fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the training and validation rows as two tables; return both
    with a ``split`` column."""
    out_dir = f"{new_run_dir(spark, 'split_train_valid')}/impressions"
    write_split(load_impressions(spark, data_dir), out_dir, portion, fraction, seed)
    schema = "display_id bigint, ad_id bigint, clicked int, split string"
    return spark.read.schema(schema).parquet(out_dir)


def ad_counts(spark: SparkSession, data_dir: str, portion: float = 1.0, fraction: float = 0.2,
              seed: int = DEFAULT_SEED) -> DataFrame:
    """Training impressions and clicks per ad."""
    train, _ = sampling.split_train_valid(load_impressions(spark, data_dir), portion,
                                          fraction, seed)
    return count_ads(train)


def smoothed_ctr(spark: SparkSession, data_dir: str, portion: float = 1.0,
                 fraction: float = 0.2, seed: int = DEFAULT_SEED, reg: float = 10) -> DataFrame:
    """Smoothed training CTR of every clicked ad."""
    train, _ = sampling.split_train_valid(load_impressions(spark, data_dir), portion,
                                          fraction, seed)
    return smoothed_ctr_op(train, reg)


def evaluate_ctr_ranking(spark: SparkSession, data_dir: str, portion: float = 1.0,
                         fraction: float = 0.2, seed: int = DEFAULT_SEED, reg: float = 10,
                         k: int = 12, ascending: bool = False) -> DataFrame:
    """MAP@k of the smoothed-CTR ranking of the held-out displays."""
    return evaluation.evaluate_ctr_ranking(load_impressions(spark, data_dir), portion,
                                           fraction, seed, reg, k, ascending)


def evaluate_ctr_ranking_sampled(spark: SparkSession, data_dir: str, portion: float = 0.25,
                                 fraction: float = 0.2, seed: int = DEFAULT_SEED,
                                 reg: float = 10, k: int = 12) -> DataFrame:
    """Quick MAP@k estimate on a reproducible sample of the displays."""
    return evaluation.evaluate_ctr_ranking(load_impressions(spark, data_dir), portion,
                                           fraction, seed, reg, k)


def display_ap(spark: SparkSession, data_dir: str, fraction: float = 0.2,
               seed: int = DEFAULT_SEED, reg: float = 10, k: int = 12) -> DataFrame:
    """AP@k of each held-out display under the smoothed-CTR ranking."""
    return evaluation.ctr_display_ap(load_impressions(spark, data_dir), 1.0, fraction, seed,
                                     reg, k)


def rank_validation_displays(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                             seed: int = DEFAULT_SEED, reg: float = 10) -> DataFrame:
    """Write the ranking of every held-out display as a table."""
    ranked = evaluation.ranked_validation(load_impressions(spark, data_dir), 1.0, fraction,
                                          seed, reg)
    return persist_table(spark, "rank_validation_displays", ranked, "ranking")


def top_ads_per_display(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                        seed: int = DEFAULT_SEED, reg: float = 10, k: int = 12) -> DataFrame:
    """The first k ads of each held-out display's ranking."""
    ranked = evaluation.ranked_validation(load_impressions(spark, data_dir), 1.0, fraction,
                                          seed, reg)
    return ranking.top_k_ads(ranked, k)


def relevance_lists(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                    seed: int = DEFAULT_SEED, reg: float = 10) -> DataFrame:
    """Each held-out display's ranked ad ids and clicked ad ids."""
    ranked = evaluation.ranked_validation(load_impressions(spark, data_dir), 1.0, fraction,
                                          seed, reg)
    return ranking.relevance_lists(ranked)


def display_items(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Each held-out display's (ad_id, clicked) pairs as one sorted list."""
    _, valid = sampling.split_train_valid(load_impressions(spark, data_dir), 1.0, fraction,
                                          seed)
    return ranking.display_items(valid.select("display_id", "ad_id", "clicked"))


def ad_choice_strengths(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                        seed: int = DEFAULT_SEED, reg: float = 10) -> DataFrame:
    """How well each training ad wins clicks against the ads beside it."""
    train, _ = sampling.split_train_valid(load_impressions(spark, data_dir), 1.0, fraction, seed)
    return choice.choice_strengths(train, reg)


def evaluate_choice_ranking(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                            seed: int = DEFAULT_SEED, reg: float = 10, k: int = 12) -> DataFrame:
    """MAP@k of ranking held-out displays by choice strength; unseen ads score 1."""
    _, valid = sampling.split_train_valid(load_impressions(spark, data_dir), 1.0, fraction, seed)
    strengths = ad_choice_strengths(spark, data_dir, fraction, seed, reg)
    rows = valid.select("display_id", "ad_id", "clicked")
    precision = display_precision(attach_scores(rows, strengths, "strength", default=1.0), k)
    # The click totals need no scores, so they are taken from the rows themselves.
    return mean_ap(combine_ap(display_totals(rows), precision, k, ("display_id",)))


def ad_ctr_by_platform(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                       seed: int = DEFAULT_SEED, reg: float = 10) -> DataFrame:
    """Smoothed training CTR of every ad on each platform where it was clicked."""
    train, _ = sampling.split_train_valid(load_impressions(spark, data_dir), 1.0, fraction, seed)
    return platform_ctr(add_platform(train, load_display_log(spark, data_dir)), reg)


def evaluate_platform_ctr_ranking(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                                  seed: int = DEFAULT_SEED, reg: float = 10,
                                  k: int = 12) -> DataFrame:
    """MAP@k of ranking held-out displays by the CTR on their own platform."""
    return evaluation.evaluate_platform_ctr_ranking(
        load_impressions(spark, data_dir), load_display_log(spark, data_dir), fraction, seed, reg, k)


def evaluate_click_model_ranking(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                                 seed: int = DEFAULT_SEED, k: int = 12) -> DataFrame:
    """MAP@k and log loss of a logistic click model over ad and display attributes."""
    return evaluation.evaluate_click_model_ranking(
        load_impressions(spark, data_dir), load_display_log(spark, data_dir),
        load_promoted_ads(spark, data_dir), load_doc_meta(spark, data_dir), fraction, seed, k)
