"""Learned smoothing, bootstrap intervals and returning readers against known truth."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators import sketches
from clickwise.operators.confidence import ranker_intervals
from clickwise.operators.smoothing import fit_click_rates
from clickwise.plans import ingest_jobs, report_jobs
from clickwise.sources import load_page_view_log


def likelihood(rows, a, b):
    def beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(beta(c + a, v - c + b) - beta(a, b) for v, c in rows)


def test_planted_rates_are_recovered(spark):
    rng = np.random.default_rng(1)
    views = rng.integers(1, 400, 4000)
    clicks = rng.binomial(views, rng.beta(3, 12, 4000))
    rows = list(zip(views.tolist(), clicks.tolist()))
    n, alpha, beta, found = fit_click_rates(spark.createDataFrame(rows, "views bigint, clicks bigint"))
    assert n == 4000 and alpha == pytest.approx(3, rel=0.1) and beta == pytest.approx(12, rel=0.1)
    assert found == pytest.approx(likelihood(rows, alpha, beta), rel=1e-9)
    for a, b in ((1.01, 1.01), (1.01, 0.99), (0.99, 1), (1, 1.02)):
        assert found >= likelihood(rows, alpha * a, beta * b) - 1e-6


@pytest.mark.parametrize("rows, best", [
    ([(5, 0), (9, 0)], 0),                                   # no click: the rate is 0
    ([(5, 5), (9, 9)], 0),                                   # only clicks
    ([(10, 5)] * 50, 500 * math.log(0.5)),                   # all rates alike
])
def test_extreme_logs_come_close_to_the_bound(spark, rows, best):
    _, alpha, beta, found = fit_click_rates(spark.createDataFrame(rows, "views bigint, clicks bigint"))
    assert 0 < alpha < math.inf and 0 < beta < math.inf
    assert best - 0.01 <= found <= best + 1e-6


def test_learned_smoothing_ranks_the_log(spark, odd):
    row = report_jobs.learn_ctr_smoothing(spark, odd).first()
    assert row["n_ads"] > 0 and row["map_at_k"] > 0.3
    nothing = fit_click_rates(spark.createDataFrame([], "views bigint, clicks bigint"))
    assert nothing is None


def test_intervals_cover_the_true_mean(spark):
    rng = np.random.default_rng(7)
    covered = 0
    for seed in range(40):
        ctr = rng.choice([0, 0.25, 0.5, 1], 300)
        other = np.where(rng.random(300) < 0.5, ctr, rng.choice([0, 0.25, 0.5, 1], 300))
        frame = spark.createDataFrame(np.stack([ctr, other], 1).tolist(), "ctr double, other double")
        rows = {r["ranker"]: r for r in ranker_intervals(frame, ["ctr", "other"], "ctr", seed).collect()}
        covered += rows["ctr"]["map_low"] <= 0.4375 <= rows["ctr"]["map_high"]
        width = 2 * 1.96 * np.std(other - ctr) / math.sqrt(300)
        assert rows["other"]["lead_high"] - rows["other"]["lead_low"] == pytest.approx(width, rel=0.15)
        assert rows["ctr"]["lead_low"] == rows["ctr"]["lead_high"] == 0
    assert covered >= 34  # 95 % of 40 is 38


def test_ranker_confidence_agrees_with_the_comparison(spark, odd):
    rows = report_jobs.ranker_confidence(spark, odd).collect()
    assert sorted(map(str, rows)) == sorted(map(str, report_jobs.ranker_confidence(spark, odd).collect()))
    plain = {r["ranker"]: r for r in report_jobs.compare_rankers(spark, odd).collect()}
    assert len(rows) == len(plain)
    for row in rows:
        assert row["n_displays"] == plain[row["ranker"]]["n_displays"]
        assert row["map_at_k"] == pytest.approx(plain[row["ranker"]]["map_at_k"])
        assert row["map_low"] <= row["map_at_k"] <= row["map_high"]


def test_no_displays_give_no_intervals(spark):
    frame = spark.createDataFrame([], "ctr double, other double")
    for row in ranker_intervals(frame, ["ctr", "other"], "ctr", 1).collect():
        assert row["n_displays"] == 0 and set(row[2:]) == {None}


def test_returning_readers_from_summaries(spark, sf001, tmp_path):
    views = load_page_view_log(spark, sf001)
    table = ingest_jobs.reader_summaries_table(spark, str(tmp_path / "readers"))
    for part in range(3):
        ingest_jobs.merge_page_views_batch(table, views.where(F.hash("uuid", "view_time") % 3 == part),
                                           f"b{part}")
        ingest_jobs.merge_page_views_batch(table, views.where(F.hash("uuid", "view_time") % 3 == -part),
                                           f"c{part}")
    days = {}
    for row in views.selectExpr("uuid", "to_date(view_time) as day").distinct().collect():
        days.setdefault(row["day"], set()).add(row["uuid"])
    found = sketches.returning_readers(table.read()).collect()
    assert len(found) == len(days) * (len(days) - 1) // 2
    for row in found:
        one, two = days[row["day"]], days[row["later_day"]]
        assert row["day"] < row["later_day"]
        for name, exact, base in (("readers", one, one), ("either_day", one | two, one | two),
                                  ("returning", one & two, one | two)):
            assert abs(row[name] - len(exact)) <= max(2, 0.02 * len(base))
