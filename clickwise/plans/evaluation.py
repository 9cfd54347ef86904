"""Score, rank and evaluate held-out displays.

A scorer is any DataFrame of (ad_id, score).  Evaluation joins the scores
to the validation rows (ads without a score get 0), ranks each display and
averages AP@k over the displays:

    impressions -> split by display -> scorer(train) -> score valid rows
                -> rank within display -> AP@k -> mean

Every step is a DataFrame transformation; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions import click_flag, utc_date
from clickwise.operators import click_model, similarity
from clickwise.operators.confidence import ranker_intervals
from clickwise.operators.reports import unique_displays
from clickwise.operators.skew import hot_keys_from_counts, salted_join
from clickwise.operators.ctr import ad_counts, attach_scores, check_reg, hot_ads, smoothed_ctr
from clickwise.operators.metrics import (
    combine_ap,
    display_ap,
    display_precision,
    display_totals,
    list_ap,
    mean_ap,
)
from clickwise.operators.platform_ctr import add_platform, attach_platform_scores, platform_ctr
from clickwise.operators.ranking import rank_ads
from clickwise.operators.smoothing import fit_click_rates
from clickwise.operators.sampling import (
    DEFAULT_SEED,
    sampled_rows,
    split_train_valid,
    valid_rows,
)
from clickwise.session import new_run_dir
from clickwise.sources.sinks import persist_table


def ctr_scores(train: DataFrame, reg: float = 10) -> DataFrame:
    """(ad_id, score): the smoothed CTR of every ad with a training click."""
    return smoothed_ctr(train, reg).select("ad_id", F.col("ctr").alias("score"))


def score_rows(valid: DataFrame, scores: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Validation rows with their ad's score, 0 for ads without one."""
    return attach_scores(valid.select("display_id", "ad_id", "clicked"), scores, hot=hot)


def scored_display_ap(valid: DataFrame, scores: DataFrame, k: int = 12,
                      ascending: bool = False, with_rows: bool = False,
                      hot: DataFrame | None = None) -> DataFrame:
    """(display_id, [n_rows,] ap) of ranking the validation rows by ``scores``.

    Click totals come from the validation rows themselves, so only the
    top-k branch carries the score join.
    """
    rows = valid.select("display_id", "ad_id", "clicked")
    precision = display_precision(score_rows(rows, scores, hot), k, ascending)
    return combine_ap(display_totals(rows), precision, k, ("display_id",), with_rows)


def evaluate_scores(valid: DataFrame, scores: DataFrame, k: int = 12,
                    ascending: bool = False, hot: DataFrame | None = None) -> DataFrame:
    """(n_displays, map_at_k) of ranking the validation rows by ``scores``;
    ``hot`` may name the hot ads when a count already found them."""
    return mean_ap(scored_display_ap(valid, scores, k, ascending, hot=hot))


def ranked_validation(impressions: DataFrame, portion: float = 1.0, fraction: float = 0.2,
                      seed: int = DEFAULT_SEED, reg: float = 10,
                      ascending: bool = False) -> DataFrame:
    """(display_id, position, ad_id, clicked, score) of every validation row."""
    train, valid = split_train_valid(impressions, portion, fraction, seed)
    ranked = rank_ads(score_rows(valid, ctr_scores(train, reg)), ascending)
    return ranked.select("display_id", "position", "ad_id", "clicked", "score")


def ctr_display_ap(impressions: DataFrame, portion: float = 1.0, fraction: float = 0.2,
                   seed: int = DEFAULT_SEED, reg: float = 10, k: int = 12,
                   ascending: bool = False) -> DataFrame:
    """(display_id, ap) of each validation display under the CTR ranking."""
    train, valid = split_train_valid(impressions, portion, fraction, seed)
    return scored_display_ap(valid, ctr_scores(train, reg), k, ascending,
                             hot=hot_ads(ad_counts(train)))


def evaluate_ctr_ranking(impressions: DataFrame, portion: float = 1.0, fraction: float = 0.2,
                         seed: int = DEFAULT_SEED, reg: float = 10, k: int = 12,
                         ascending: bool = False) -> DataFrame:
    """MAP@k of ranking held-out displays by smoothed CTR learned on the rest."""
    check_reg(reg)
    return mean_ap(ctr_display_ap(impressions, portion, fraction, seed, reg, k, ascending))


def fallback_scores(impressions: DataFrame, promoted_ads: DataFrame, doc_meta: DataFrame,
                    portion: float = 1.0, fraction: float = 0.01, seed: int = DEFAULT_SEED,
                    reg: float = 10, neighbors: int = 10, fallback: bool = True,
                    activity: DataFrame | None = None) -> DataFrame:
    """(ad_id, score, source): CTR, else the neighbours' mean CTR, else 0."""
    if activity is None:
        activity = similarity.ad_activity(sampled_rows(impressions, portion, seed), fraction,
                                          seed, reg)
    if not fallback:
        return similarity.ctr_with_fallback(activity, None, fallback=False)
    profiles = similarity.ad_profiles(promoted_ads, doc_meta)
    nearest = similarity.nearest_warm_ads(
        similarity.cold_ads(activity).join(profiles, "ad_id"),
        similarity.ad_profiles_with_ctr(activity, profiles), neighbors)
    return similarity.ctr_with_fallback(activity, similarity.neighbor_mean_ctr(nearest))


def evaluate_similar_ad_ranking(impressions: DataFrame, promoted_ads: DataFrame,
                                doc_meta: DataFrame, portion: float = 1.0,
                                fraction: float = 0.01, seed: int = DEFAULT_SEED,
                                reg: float = 10, neighbors: int = 10, k: int = 12,
                                fallback: bool = True) -> DataFrame:
    """MAP@k of the CTR ranking where cold ads take their neighbours' mean CTR.

    Scores are rounded to 9 decimals before ranking, so that sums taken in
    a different order cannot flip a tie.
    """
    activity = similarity.ad_activity(sampled_rows(impressions, portion, seed), fraction, seed,
                                      reg)
    scores = fallback_scores(impressions, promoted_ads, doc_meta, portion, fraction, seed,
                             reg, neighbors, fallback, activity)
    _, valid = split_train_valid(impressions, portion, fraction, seed)
    hot = hot_keys_from_counts(activity, ["ad_id"], "train_views")
    return evaluate_scores(valid, scores.select("ad_id", F.round("score", 9).alias("score")),
                           k, hot=hot)


def evaluate_many(valid: DataFrame, ad_values: DataFrame, scorers: dict, key: str,
                  k: int = 12, hot: DataFrame | None = None) -> DataFrame:
    """(key, n_displays, map_at_k) of several scorers on the same rows.

    ``ad_values`` holds one row per ad with the columns the scorers need,
    and ``scorers`` maps each key value to a score expression over them
    (NULL scores count as 0).  Every key gets a row, with 0 displays and a
    NULL metric when there is nothing to rank.  The validation rows are joined to
    ``ad_values`` once, shuffled by display once and gathered into one list per
    display, which every scorer ranks in turn.  So a task never holds a copy of
    its rows per scorer.
    """
    found = mean_ap(display_ap_of_many(valid, ad_values, scorers, key, k, hot), by=(key,))
    names = valid.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(name) for name in scorers])).alias(key))
    return names.join(found, key, "left").withColumn(
        "n_displays", F.coalesce("n_displays", F.lit(0).cast("bigint")))


def display_ap_of_many(valid: DataFrame, ad_values: DataFrame, scorers: dict, key: str,
                       k: int = 12, hot: DataFrame | None = None) -> DataFrame:
    """(key, display_id, ap) of every scorer; see ``evaluate_many``."""
    joined = salted_join(valid.select("display_id", "ad_id", "clicked"), ad_values,
                         ["ad_id"], "left", salt_columns=["display_id"], hot=hot)
    scores = F.array(*[F.coalesce(expr.cast("double"), F.lit(0.0)) for expr in scorers.values()])
    items = (joined.repartition("display_id")
             .select("display_id", F.struct("ad_id", click_flag().alias("click"),
                                            scores.alias("scores")).alias("_item"))
             .groupBy("display_id").agg(F.collect_list("_item").alias("_items")))
    found = F.array(*[F.struct(F.lit(name).alias(key), list_ap(F.col("_items"), i, k).alias("ap"))
                      for i, name in enumerate(scorers)])
    return (items.select("display_id", F.explode(found).alias("_found"))
            .select(F.col(f"_found.{key}").alias(key), "display_id", F.col("_found.ap").alias("ap")))


REG_SWEEP = [0, 1, 2, 5, 10, 20, 50, 100, 200]


def _ctr(reg: float) -> F.Column:
    return F.when(F.col("clicks") > 0, F.col("clicks") / (F.col("views") + F.lit(reg)))


def reg_sweep(impressions: DataFrame, regs: list[int] | None = None, fraction: float = 0.2,
              seed: int = DEFAULT_SEED, k: int = 12) -> DataFrame:
    """(reg, n_displays, map_at_k) for each smoothing constant."""
    regs = list(REG_SWEEP if regs is None else regs)
    for reg in regs:
        check_reg(reg)
    train, valid = split_train_valid(impressions, 1.0, fraction, seed)
    counts = ad_counts(train).where(F.col("clicks") > 0)
    scorers = {reg: _ctr(reg) for reg in regs}
    return evaluate_many(valid, counts, scorers, "reg", k,
                         hot=hot_ads(ad_counts(train))).select("reg", "n_displays", "map_at_k")


def compare_rankers(impressions: DataFrame, promoted_ads: DataFrame, doc_meta: DataFrame,
                    fraction: float = 0.2, seed: int = DEFAULT_SEED, reg: float = 10,
                    neighbors: int = 10, k: int = 12) -> DataFrame:
    """(ranker, n_displays, map_at_k) of four scorers on one split.

    'ctr' (smoothed, highest first), 'ctr_ascending' (lowest first, ties
    still by smaller ad id), 'ctr_raw' (no smoothing) and 'ctr_fallback'
    (similar-ad fallback for cold ads, scores rounded to 9 decimals).
    """
    inputs = _ranker_inputs(impressions, promoted_ads, doc_meta, fraction, seed, reg, neighbors)
    return evaluate_many(*inputs[:3], "ranker", k, hot=inputs[3]).select("ranker", "n_displays",
                                                                         "map_at_k")


def _ranker_inputs(impressions: DataFrame, promoted_ads: DataFrame, doc_meta: DataFrame,
                   fraction: float, seed: int, reg: float, neighbors: int) -> tuple:
    """Validation rows, values per ad, scorers and hot ads of ``compare_rankers``."""
    check_reg(reg)
    train, valid = split_train_valid(impressions, 1.0, fraction, seed)
    counts = ad_counts(train).where(F.col("clicks") > 0)
    fallback = fallback_scores(impressions, promoted_ads, doc_meta, 1.0, fraction, seed, reg,
                               neighbors).select("ad_id", F.col("score").alias("fallback"))
    scorers = {
        "ctr": _ctr(reg),
        # Lowest score first with ties still by ad id: rank by the negated score.
        "ctr_ascending": -_ctr(reg),
        "ctr_raw": _ctr(0),
        "ctr_fallback": F.round("fallback", 9),
    }
    return valid, counts.join(fallback, "ad_id", "full"), scorers, hot_ads(ad_counts(train))


def ranker_confidence(impressions: DataFrame, promoted_ads: DataFrame, doc_meta: DataFrame,
                      fraction: float = 0.2, seed: int = DEFAULT_SEED, reg: float = 10,
                      neighbors: int = 10, k: int = 12) -> DataFrame:
    """The rankers of ``compare_rankers`` with 95 % intervals of their MAP@k and
    of their lead over the CTR ranking."""
    valid, values, scorers, hot = _ranker_inputs(impressions, promoted_ads, doc_meta, fraction,
                                                 seed, reg, neighbors)
    ap = display_ap_of_many(valid, values, scorers, "ranker", k, hot)
    per_display = ap.groupBy("display_id").agg(
        *[F.max(F.when(F.col("ranker") == name, F.col("ap"))).alias(name) for name in scorers])
    stored = persist_table(impressions.sparkSession, "ranker_ap", per_display)
    return ranker_intervals(stored, list(scorers), "ctr", seed)


def learned_smoothing(impressions: DataFrame, fraction: float = 0.2, seed: int = DEFAULT_SEED,
                      k: int = 12) -> DataFrame:
    """(n_ads, alpha, beta, log_likelihood, n_displays, map_at_k) of ranking held-out
    displays by click rates smoothed as the training log suggests.

    Without training rows only the counts are not NULL.
    """
    train, valid = split_train_valid(impressions, 1.0, fraction, seed)
    counts = persist_table(impressions.sparkSession, "ad_counts", ad_counts(train))
    fitted = fit_click_rates(counts)
    n_ads, alpha, beta, likelihood = fitted or (0, None, None, None)
    prior, weight = (alpha, alpha + beta) if fitted else (0.0, 1.0)
    rate = F.round((F.col("clicks") + prior) / (F.col("views") + weight), 9)
    scored = attach_scores(valid.select("display_id", "ad_id", "clicked"),
                           counts.select("ad_id", rate.alias("score")),
                           default=round(prior / weight, 9), hot=hot_ads(counts))
    found = mean_ap(display_ap(scored, k))
    return found.select(
        F.lit(n_ads).cast("bigint").alias("n_ads"),
        *[F.lit(value).cast("double").alias(name) for name, value in (
            ("alpha", alpha), ("beta", beta), ("log_likelihood", likelihood))],
        "n_displays", F.when(F.lit(fitted is not None), F.col("map_at_k")).alias("map_at_k"))


def map_by_display_size(impressions: DataFrame, fraction: float = 0.2,
                        seed: int = DEFAULT_SEED, reg: float = 10, k: int = 12) -> DataFrame:
    """(n_rows, n_displays, map_at_k) by the row count of a held-out display."""
    train, valid = split_train_valid(impressions, 1.0, fraction, seed)
    ap = scored_display_ap(valid, ctr_scores(train, reg), k, with_rows=True,
                           hot=hot_ads(ad_counts(train)))
    return mean_ap(ap, by=("n_rows",))


def map_by_display_attribute(impressions: DataFrame, display_log: DataFrame,
                             attribute: F.Column, name: str, fraction: float = 0.2,
                             seed: int = DEFAULT_SEED, reg: float = 10,
                             k: int = 12) -> DataFrame:
    """(name, n_displays, map_at_k) of the CTR ranking per value of a
    display-log attribute of the held-out displays; unlogged displays fall
    in the NULL group.  AP is computed per display first, so the join to
    the display log sees one row per display."""
    train, valid = split_train_valid(impressions, 1.0, fraction, seed)
    ap = scored_display_ap(valid, ctr_scores(train, reg), k, hot=hot_ads(ad_counts(train)))
    groups = unique_displays(display_log).select("display_id", attribute.alias(name))
    return mean_ap(ap.join(groups, "display_id", "left"), by=(name,))


def map_by_day(impressions: DataFrame, display_log: DataFrame, fraction: float = 0.2,
               seed: int = DEFAULT_SEED, reg: float = 10, k: int = 12) -> DataFrame:
    """(day, n_displays, map_at_k) per UTC day of the held-out displays."""
    return map_by_display_attribute(impressions, display_log, utc_date("event_time"), "day",
                                    fraction, seed, reg, k)


def map_by_platform(impressions: DataFrame, display_log: DataFrame, fraction: float = 0.2,
                    seed: int = DEFAULT_SEED, reg: float = 10, k: int = 12) -> DataFrame:
    """(platform, n_displays, map_at_k) per viewer platform of the held-out
    displays."""
    return map_by_display_attribute(impressions, display_log, F.col("platform"), "platform",
                                    fraction, seed, reg, k)


def backtest_ctr_ranking(impressions: DataFrame, display_log: DataFrame, reg: float = 10,
                         k: int = 12) -> DataFrame:
    """(day, n_displays, map_at_k) of ranking each UTC day's displays by the
    smoothed CTR of all earlier days, as a live ranker would.

    Counts are summed per ad and day first; the running total is taken over
    that table, which has at most one row per ad and day.
    """
    check_reg(reg)
    days = unique_displays(display_log).select("display_id", utc_date("event_time").alias("day"))
    rows = valid_rows(impressions).select("display_id", "ad_id", "clicked").join(days, "display_id")
    daily = rows.groupBy("ad_id", "day").agg(F.count(F.lit(1)).alias("views"),
                                             F.sum(click_flag()).alias("clicks"))
    before = Window.partitionBy("ad_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    views, clicks = F.sum("views").over(before), F.sum("clicks").over(before)
    scores = daily.select("ad_id", "day", F.when(clicks > 0, clicks / (views + F.lit(reg)))
                          .otherwise(0.0).alias("score"))
    scored = salted_join(rows, scores, ["ad_id", "day"], salt_columns=["display_id"])
    ap = combine_ap(display_totals(rows), display_precision(scored, k), k, ("display_id",))
    return mean_ap(ap.join(days, "display_id"), by=("day",))


def evaluate_platform_ctr_ranking(impressions: DataFrame, display_log: DataFrame,
                                  fraction: float = 0.2, seed: int = DEFAULT_SEED,
                                  reg: float = 10, k: int = 12) -> DataFrame:
    """MAP@k of ranking held-out displays by the CTR on their own platform."""
    train, valid = split_train_valid(impressions, 1.0, fraction, seed)
    scores = platform_ctr(add_platform(train, display_log), reg)
    scored = attach_platform_scores(add_platform(valid, display_log), scores, "ctr")
    return mean_ap(display_ap(scored, k))


def evaluate_click_model_ranking(impressions: DataFrame, display_log: DataFrame,
                                 promoted_ads: DataFrame, doc_meta: DataFrame,
                                 fraction: float = 0.2, seed: int = DEFAULT_SEED, k: int = 12,
                                 model_path: str | None = None) -> DataFrame:
    """(n_displays, map_at_k, train_log_loss, base_log_loss) of ranking held-out
    displays by the click probability that the logistic model gives.

    The fitted model is saved at ``model_path`` (default: a new folder in the
    shared folder) and can be loaded from there with Spark ML.  Training rows
    without any click, or with nothing else, fit no model: then all rows get the
    click share.
    """
    spark = impressions.sparkSession
    train, valid = split_train_valid(impressions, 1.0, fraction, seed)
    profiles = persist_table(spark, "ad_profiles", similarity.ad_profiles(promoted_ads, doc_meta))
    cases = persist_table(spark, "click_model_cases",
                          click_model.count_cases(add_platform(train, display_log), profiles))
    model = click_model.fit_click_model(cases)
    if model is not None:
        model.write().save(model_path or f"{new_run_dir(spark, 'click_model')}/model")
    share = cases.agg(F.coalesce(F.sum("clicks") / F.sum("views"), F.lit(0.0))).first()[0]
    train_loss, base_loss = click_model.log_losses(
        click_model.click_probabilities(model, cases, share))
    rows = add_platform(valid, display_log)
    scores = click_model.click_probabilities(model, click_model.count_cases(rows, profiles), share)
    ranking = mean_ap(display_ap(attach_platform_scores(rows, scores, "probability"), k))
    return ranking.select("n_displays", "map_at_k",
                          F.lit(train_loss).cast("double").alias("train_log_loss"),
                          F.lit(base_loss).cast("double").alias("base_log_loss"))
