"""Choice strengths against the equations that define them."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickwise.operators.choice import _block_shares, choice_strengths
from clickwise.operators.sampling import split_train_valid
from clickwise.plans import ranking_jobs
from clickwise.sources import SCHEMAS, load_impressions


def solve(rows, reg=10.0):
    """Many plain substitutions over dicts."""
    won = defaultdict(dict)
    for display, ad, clicked in rows:
        won[display][ad] = max(won[display].get(ad, 0), int(clicked == 1))
    strength = {ad: 1.0 for ads in won.values() for ad in ads}
    wins = {ad: sum(ads.get(ad, 0) for ads in won.values()) for ad in strength}
    for _ in range(300):
        share = defaultdict(float)
        for ads in won.values():
            part = sum(ads.values()) / sum(strength[ad] for ad in ads)
            for ad in ads:
                share[ad] += part
        strength = {ad: (reg + wins[ad]) / (reg + share[ad]) for ad in strength}
    return {ad: (wins[ad], strength[ad]) for ad in strength}


def test_strengths_solve_the_equations(spark, sf0001):
    train, _ = split_train_valid(load_impressions(spark, sf0001))
    wanted = solve(map(tuple, train.select("display_id", "ad_id", "clicked").collect()))
    found = ranking_jobs.ad_choice_strengths(spark, sf0001).collect()
    assert len(found) == len(wanted)
    for row in found:
        assert row["wins"] == wanted[row["ad_id"]][0]
        assert row["strength"] == pytest.approx(wanted[row["ad_id"]][1], rel=1e-3)
    assert sum(r["strength"] for r in found) / len(found) == pytest.approx(1)


def test_beating_a_strong_ad_counts_more(spark):
    # Ad 1 wins often; 2 and 3 have the same click rate, but 2 beats 1 and 3 beats the weak 4.
    rows = [(d, 1, 1) for d in range(60)] + [(d, 4, 0) for d in range(60)]
    rows += [(100 + d, 2, d % 2) for d in range(20)] + [(100 + d, 1, 1 - d % 2) for d in range(20)]
    rows += [(200 + d, 3, d % 2) for d in range(20)] + [(200 + d, 4, 1 - d % 2) for d in range(20)]
    rows += [(300, 9, 0), (300, 8, None), (5, 1, 1)]  # no click; a copy
    found = {r["ad_id"]: r for r in choice_strengths(
        spark.createDataFrame(rows, SCHEMAS["impressions"])).collect()}
    assert found[2]["strength"] > found[3]["strength"]
    assert found[9]["strength"] == found[8]["strength"] == 1 and found[1]["wins"] == 70


def test_a_block_sends_each_ad_once(spark, sf0001):
    # 1,000 displays of ads 7 and 9, one click each: the sums are 1,000 / (1 + 3).
    displays = pa.table({"ads": [[7, 9]] * 1000, "clicks": [1] * 1000})
    strengths = pa.table({"ad_id": [9, 7], "strength": [1.0, 3.0]})
    assert _block_shares(displays, strengths).to_pydict() == {"ad_id": [9, 7], "share": [250.0, 250.0]}

    train, _ = split_train_valid(load_impressions(spark, sf0001))
    few, many = ({r["ad_id"]: (r["wins"], r["strength"]) for r in choice_strengths(
        train, block_choices=size).collect()} for size in (10 ** 6, 200))
    assert few.keys() == many.keys()
    for ad, (wins, strength) in few.items():
        assert many[ad] == (wins, pytest.approx(strength, rel=1e-9))


def test_ranking_by_strength_and_empty_log(spark, sf0001):
    result = ranking_jobs.evaluate_choice_ranking(spark, sf0001).first()
    assert result["n_displays"] > 0 and 0.3 < result["map_at_k"] < 1
    empty = load_impressions(spark, sf0001).where(F.lit(False))
    assert choice_strengths(empty).count() == 0


def test_held_out_rows_meet_the_strengths_once(spark, sf0001, monkeypatch):
    strengths = spark.createDataFrame([(1, 0, 2.0)], "ad_id bigint, wins bigint, strength double")
    monkeypatch.setattr(ranking_jobs.choice, "choice_strengths", lambda rows, reg: strengths)
    result = ranking_jobs.evaluate_choice_ranking(spark, sf0001)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line and "_salt" in line]
    assert len(joins) == 1 and result.first()["n_displays"] > 0
