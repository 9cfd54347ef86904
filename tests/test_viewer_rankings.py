"""Hand-worked cases of rankings that depend on the day or on the viewer."""

from __future__ import annotations

from datetime import datetime

import pytest

from clickwise.plans.evaluation import backtest_ctr_ranking
from clickwise.plans.factorization_jobs import FittedFactors, score_for_viewers
from clickwise.sources.schemas import SCHEMAS


def display_log(spark, rows):
    return spark.createDataFrame(rows, "display_id bigint, uuid string, event_time timestamp")


def test_each_day_is_ranked_by_earlier_days_only(spark):
    rows = spark.createDataFrame(
        [(1, 10, 1), (1, 11, 0),              # first day: no scores, ad 10 is first by id
         (2, 5, 0), (2, 10, 1),               # second day: ad 10 leads by its click
         (3, 7, 0), (3, 8, 1), (3, None, 1),  # second day: ad 8 is new and comes second
         (4, 8, 1)],                          # not in the display log
        SCHEMAS["impressions"])
    log = display_log(spark, [(1, "a", datetime(2020, 1, 1, 12)), (1, "a", datetime(2020, 1, 1, 12)),
                              (2, "a", datetime(2020, 1, 2, 12)), (3, None, datetime(2020, 1, 2, 13))])
    found = [tuple(r)[1:] for r in backtest_ctr_ranking(rows, log).orderBy("day").collect()]
    assert found == [(1, 1.0), (2, pytest.approx(0.75))]


def test_rows_are_scored_for_their_own_viewer(spark):
    fitted = FittedFactors(
        ratings=spark.createDataFrame([(0, 0, 1.0)], "user_idx int, ad_idx int, rating float"),
        users=spark.createDataFrame([(0, "u", [1.0, 2.0]), (1, "w", [0.0, 1.0])],
                                    "user_idx int, uuid string, features array<float>"),
        ads=spark.createDataFrame([(0, 1, [0.5, 0.25])],
                                  "ad_idx int, ad_id bigint, features array<float>"),
        rank=2, model_path=None)
    rows = spark.createDataFrame([(1, 1, 1), (2, 1, 0), (3, 1, 0), (3, 9, 0)], SCHEMAS["impressions"])
    when = datetime(2020, 1, 1)
    log = display_log(spark, [(1, "u", when), (1, "u", when), (2, "w", when), (3, "stranger", when)])
    scored = {(r["display_id"], r["ad_id"]): (r["personal"], r["score"])
              for r in score_for_viewers(rows, log, fitted).collect()}
    # The mean rating of ad 1: viewer u's 1.0 and the prediction 0.25 for w, over two viewers.
    assert scored == {(1, 1): (True, 1.0), (2, 1): (True, 0.25), (3, 1): (False, 0.625),
                      (3, 9): (False, 0.0)}
