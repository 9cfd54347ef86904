"""Jobs of the matrix-factorisation scorer over a data folder.

Defaults are the project's settings: a validation fraction of 0.2, seed
123, rank 5, 10 iterations and regularisation 0.01.  The fit writes the
rating table and both factor tables under a fresh run folder in the shared
folder, and every later step reads them back from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import factorization as fz
from clickwise.operators.metrics import display_ap, mean_ap
from clickwise.operators.negatives import draw_unclicked_ads
from clickwise.operators.product_search import best_unrated_ads
from clickwise.operators.reports import unique_displays
from clickwise.operators.sampling import DEFAULT_SEED, split_train_valid, train_display_keys
from clickwise.operators.skew import hot_keys, salted_join
from clickwise.plans.evaluation import evaluate_scores
from clickwise.session import new_run_dir
from clickwise.sources import load_display_log, load_impressions
from clickwise.sources.sinks import persist_table, write_table


@dataclass
class FittedFactors:
    ratings: DataFrame       # (user_idx, ad_idx, rating)
    users: DataFrame         # (user_idx, uuid, features)
    ads: DataFrame           # (ad_idx, ad_id, features)
    rank: int
    model_path: str | None   # the saved ALS model, when kept

    def user_factors(self) -> DataFrame:
        return self.users.select(F.col("user_idx").alias("id"), "features")

    def ad_factors(self) -> DataFrame:
        return self.ads.select(F.col("ad_idx").alias("id"), "features")


def fit_factors(spark: SparkSession, impressions: DataFrame, display_log: DataFrame,
                portion: float = 1.0, fraction: float = 0.2, seed: int = DEFAULT_SEED,
                rank: int = 5, iterations: int = 10, reg_param: float = 0.01,
                als_seed: int = DEFAULT_SEED, blocks: int | None = None,
                save_model: bool = False) -> FittedFactors:
    """Fit viewer and ad factors to the training clicks and store them.

    Each step writes its table and the next one reads it back: the click
    rows, the two dense indexes, the ratings and the factors (and the
    model itself when ``save_model``, for Spark ML's recommendation API).
    Nothing is computed twice and a lost executor restarts from stored
    files.  ``blocks`` (default: the cluster's default parallelism) sets
    ALS's user and item block counts.
    """
    run_dir = new_run_dir(spark, "als_fit")

    def stored(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{run_dir}/{name}")
        return spark.read.parquet(f"{run_dir}/{name}")

    train, _ = split_train_valid(impressions, portion, fraction, seed)
    clicks = stored("clicks", fz.user_ad_clicks(train, display_log))
    users = stored("user_index", fz.dense_index(clicks, "uuid", "user_idx"))
    ads = stored("ad_index", fz.dense_index(clicks, "ad_id", "ad_idx"))
    ratings = stored("ratings", fz.indexed_ratings(clicks, users, ads))
    n_blocks = blocks or max(spark.sparkContext.defaultParallelism, 1)
    model = fz.fit_als(ratings, rank, iterations, reg_param, als_seed, n_blocks)
    model_path = f"{run_dir}/model"
    if save_model:
        model.write().save(model_path)
    user_factors = stored("user_factors", model.userFactors.withColumnRenamed("id", "user_idx")
                          .join(users, "user_idx").select("user_idx", "uuid", "features"))
    ad_factors = stored("ad_factors", model.itemFactors.withColumnRenamed("id", "ad_idx")
                        .join(ads, "ad_idx").select("ad_idx", "ad_id", "features"))
    return FittedFactors(ratings, user_factors, ad_factors, rank,
                         model_path if save_model else None)


def _fit(spark: SparkSession, data_dir: str, portion: float, fraction: float, seed: int,
         rank: int, iterations: int, reg_param: float,
         save_model: bool = False) -> FittedFactors:
    return fit_factors(spark, load_impressions(spark, data_dir),
                       load_display_log(spark, data_dir), portion, fraction, seed, rank,
                       iterations, reg_param, save_model=save_model)


def training_display_log(spark: SparkSession, data_dir: str, portion: float = 0.25,
                         fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """The display log of the sampled training displays: their viewers."""
    keys = train_display_keys(load_impressions(spark, data_dir), portion, fraction, seed)
    return (unique_displays(load_display_log(spark, data_dir))
            .join(keys, "display_id", "left_semi").select("display_id", "uuid"))


def user_index(spark: SparkSession, data_dir: str, fraction: float = 0.2,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """The viewers of the training displays numbered densely from zero."""
    train, _ = split_train_valid(load_impressions(spark, data_dir), 1.0, fraction, seed)
    return fz.user_index(train, load_display_log(spark, data_dir))


def user_ad_clicks(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """Every training click with the viewer of its display."""
    train, _ = split_train_valid(load_impressions(spark, data_dir), 1.0, fraction, seed)
    return fz.user_ad_clicks(train, load_display_log(spark, data_dir))


def als_fit(spark: SparkSession, data_dir: str, fraction: float = 0.2,
            seed: int = DEFAULT_SEED, rank: int = 5, iterations: int = 10,
            reg_param: float = 0.01) -> DataFrame:
    """The fitted factors: (kind 'user' or 'ad', id as text, features)."""
    fitted = _fit(spark, data_dir, 1.0, fraction, seed, rank, iterations, reg_param)
    return (fitted.users.select(F.lit("user").alias("kind"), F.col("uuid").alias("id"),
                                "features")
            .unionByName(fitted.ads.select(F.lit("ad").alias("kind"),
                                           F.col("ad_id").cast("string").alias("id"),
                                           "features")))


def ad_scores(fitted: FittedFactors) -> DataFrame:
    """(ad_id, score): each ad's mean completed rating."""
    means = fz.ad_mean_rating(fitted.ratings, fitted.user_factors(), fitted.ad_factors(),
                              fitted.rank)
    return means.join(fitted.ads.select("ad_idx", "ad_id"), "ad_idx").select("ad_id", "score")


def ad_mean_rating(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                   seed: int = DEFAULT_SEED, rank: int = 5, iterations: int = 10,
                   reg_param: float = 0.01) -> DataFrame:
    """Each rated ad's mean rating over the completed viewer x ad matrix."""
    return ad_scores(_fit(spark, data_dir, 1.0, fraction, seed, rank, iterations, reg_param))


def evaluate_als_ranking(spark: SparkSession, data_dir: str, portion: float = 1.0,
                         fraction: float = 0.2, seed: int = DEFAULT_SEED, rank: int = 5,
                         iterations: int = 10, reg_param: float = 0.01,
                         k: int = 12) -> DataFrame:
    """MAP@k of ranking held-out displays by the ads' mean completed rating.

    Scores are rounded to 9 decimals before ranking; unrated ads score 0.
    """
    impressions = load_impressions(spark, data_dir)
    fitted = fit_factors(spark, impressions, load_display_log(spark, data_dir), portion,
                         fraction, seed, rank, iterations, reg_param)
    scores = ad_scores(fitted).select("ad_id", F.round("score", 9).alias("score"))
    _, valid = split_train_valid(impressions, portion, fraction, seed)
    return evaluate_scores(valid, scores, k)


def score_for_viewers(rows: DataFrame, display_log: DataFrame, fitted: FittedFactors) -> DataFrame:
    """(display_id, ad_id, clicked, personal, score): each row scored for the
    viewer of its display.

    The score is the prediction for viewer and ad where both have factors
    (``personal``), else the ad's mean rating, else 0, to 9 decimals."""
    viewers = salted_join(
        unique_displays(display_log).where(F.col("uuid").isNotNull()).select("display_id", "uuid"),
        fitted.users.select("uuid", F.col("features").alias("_viewer")), ["uuid"],
        salt_columns=["display_id"]).select("display_id", "_viewer")
    ads = fitted.ads.select("ad_id", F.col("features").alias("_ad")).join(
        ad_scores(fitted).withColumnRenamed("score", "_mean"), "ad_id", "left")
    rows = rows.select("display_id", "ad_id", "clicked")
    joined = salted_join(rows.join(viewers, "display_id", "left"), ads, ["ad_id"], "left",
                         salt_columns=["display_id"], hot=hot_keys(rows, ["ad_id"]))
    prediction = fz.dot("_viewer", "_ad", fitted.rank)
    return joined.select("display_id", "ad_id", "clicked", prediction.isNotNull().alias("personal"),
                         F.round(F.coalesce(prediction, "_mean", F.lit(0.0)), 9).alias("score"))


def evaluate_personal_als_ranking(spark: SparkSession, data_dir: str, portion: float = 1.0,
                                  fraction: float = 0.2, seed: int = DEFAULT_SEED, rank: int = 5,
                                  iterations: int = 10, reg_param: float = 0.01,
                                  k: int = 12) -> DataFrame:
    """MAP@k of ranking held-out displays by the ratings predicted for their
    own viewers, and how many rows had such a prediction."""
    impressions, display_log = load_impressions(spark, data_dir), load_display_log(spark, data_dir)
    fitted = fit_factors(spark, impressions, display_log, portion, fraction, seed, rank,
                         iterations, reg_param)
    _, valid = split_train_valid(impressions, portion, fraction, seed)
    scored = persist_table(spark, "personal_scores", score_for_viewers(valid, display_log, fitted))
    personal = scored.agg(F.count(F.when(F.col("personal"), 1))).scalar()
    return mean_ap(display_ap(scored, k)).select("n_displays", personal.alias("personal_rows"),
                                                 "map_at_k")


def als_user_recommendations(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                             seed: int = DEFAULT_SEED, rank: int = 5, iterations: int = 10,
                             reg_param: float = 0.01, k: int = 12) -> DataFrame:
    """For each viewer with factors, the k unclicked ads with the highest
    predicted rating (ties by smaller ad id)."""
    fitted = _fit(spark, data_dir, 1.0, fraction, seed, rank, iterations, reg_param)
    return recommend_unrated(fitted, k).join(fitted.users.select("user_idx", "uuid"), "user_idx").select(
        "uuid", "rank", "ad_id", "rating")


def recommend_unrated(fitted: FittedFactors, k: int = 12) -> DataFrame:
    """(user_idx, rank, ad_id, rating, compared): the best ads a viewer has not rated."""
    rated = fitted.ratings.join(fitted.ads.select("ad_idx", "ad_id"), "ad_idx")
    return best_unrated_ads(fitted.users, fitted.ads, rated, k)


def sample_unclicked_ads(spark: SparkSession, data_dir: str, n: int = 10, seed: int = DEFAULT_SEED,
                         fraction: float = 0.2, split_seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw unclicked training ads for each modelled viewer, as negative examples.

    Beside them, the table ``ratings`` of the run holds 1.0 for every clicked and
    0.0 for every drawn pair of viewer and ad.
    """
    display_log = load_display_log(spark, data_dir)
    train, _ = split_train_valid(load_impressions(spark, data_dir), 1.0, fraction, split_seed)
    clicks = persist_table(spark, "clicks", fz.user_ad_clicks(train, display_log))
    draws = draw_unclicked_ads(fz.training_viewers(train, display_log).select("uuid").distinct(),
                               train.select("ad_id"), clicks, n, seed)
    stored = persist_table(spark, "unclicked_ads", draws)
    persist_table(spark, "rating_table", name="ratings", df=(
        clicks.select("uuid", "ad_id", F.lit(1.0).alias("rating")).distinct()
        .unionByName(stored.select("uuid", "ad_id", F.lit(0.0).alias("rating")))))
    return stored
