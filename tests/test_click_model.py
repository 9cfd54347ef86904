"""The click model finds planted effects and keeps its log loss below the base."""

from __future__ import annotations

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clickwise.plans import evaluation, ranking_jobs
from clickwise.plans.sql import statement
from clickwise.sources import SCHEMAS, load_impressions
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def planted(spark):
    """A made-up log: ads of advertiser 1 win 80 % of the time, and each ad is
    shown in one display only, so no ad has a history."""
    rng = random.Random(4)
    rows, ads, log = [], [], []
    for display in range(3000):
        first = rng.randrange(2)
        winner = first if rng.random() < 0.8 else 1 - first
        log.append((display, "v", 1, None, 1 + display % 3, None))
        for place in range(2):
            ad = rng.randrange(10 ** 9)
            rows.append((display, ad, int(place == winner)))
            ads.append((ad, 5, 7, 1 if place == first else rng.randrange(2, 5)))
    frames = {"impressions": rows, "display_log": log, "promoted_ads": ads, "doc_meta": []}
    return [spark.createDataFrame(r, SCHEMAS[name]) for name, r in frames.items()]


def test_attributes_rank_unseen_ads(spark, planted, tmp_path):
    path = str(tmp_path / "model")
    row = evaluation.evaluate_click_model_ranking(*planted, model_path=path).first()
    plain = evaluation.evaluate_ctr_ranking(planted[0]).first()
    assert row["n_displays"] == plain["n_displays"]
    assert row["map_at_k"] > 0.87 > 0.8 > plain["map_at_k"]
    assert row["train_log_loss"] < row["base_log_loss"] - 0.1
    assert row["base_log_loss"] == pytest.approx(0.693147, abs=1e-4)
    assert isinstance(PipelineModel.load(path), PipelineModel)


def test_log_loss_on_given_tables(spark, odd):
    row = ranking_jobs.evaluate_click_model_ranking(spark, odd).first()
    assert row["n_displays"] == ranking_jobs.evaluate_ctr_ranking(spark, odd).first()["n_displays"]
    assert 0 < row["map_at_k"] < 1 and row["train_log_loss"] <= row["base_log_loss"] + 0.001


@pytest.mark.parametrize("clicked, losses", [(0, (0, 0)), (1, (0, 0)), (None, (None, None))])
def test_one_outcome_only_or_nothing(spark, planted, clicked, losses):
    rows = planted[0].where(F.col("display_id") < 50).withColumn("clicked", F.lit(clicked or 0))
    rows = rows.where(F.lit(clicked is not None))
    row = evaluation.evaluate_click_model_ranking(rows, *planted[1:]).first()
    assert (row["train_log_loss"], row["base_log_loss"]) == losses


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_platform_rates_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(ranking_jobs.ad_ctr_by_platform(spark, data_dir), data_dir,
                   statement("ad_ctr_by_platform"))


def test_each_platform_is_ranked_by_its_own_rates(spark):
    # Made-up log: ad 1 wins on desktop, ad 2 on mobile and where the platform is missing.
    rows = [(d, ad, int(ad == (1 if d % 3 == 0 else 2))) for d in range(600) for ad in (1, 2)]
    log = [(d, None, 1, None, [1, 2, None][d % 3], None) for d in range(600)]
    result = evaluation.evaluate_platform_ctr_ranking(
        spark.createDataFrame(rows, SCHEMAS["impressions"]),
        spark.createDataFrame(log, SCHEMAS["display_log"])).first()
    assert result["map_at_k"] == 1


def test_ranking_jobs_read_csv_exports(spark, sf0001, tmp_path):
    from clickwise.sources import CsvFolder
    load_impressions(spark, sf0001).repartition(3).write.option("header", True).csv(
        str(tmp_path / "impressions.csv"))
    exports = CsvFolder(str(tmp_path))
    assert (ranking_jobs.evaluate_ctr_ranking(spark, exports).first()
            == ranking_jobs.evaluate_ctr_ranking(spark, sf0001).first())
