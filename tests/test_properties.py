"""Properties of the split and the evaluations, and checks of their plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from clickwise.operators.sampling import assign_split
from clickwise.plans import evaluation, ranking_jobs, similarity_jobs
from clickwise.sources import load_doc_meta, load_impressions, load_promoted_ads


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_split_keeps_displays_whole(spark, odd):
    rows = assign_split(load_impressions(spark, odd), 0.25, 0.2, 123)
    sides = rows.groupBy("display_id").agg(F.count_distinct("split").alias("sides"))
    assert sides.where("sides > 1").count() == 0
    assert rows.select("split").distinct().count() == 2


def test_results_do_not_depend_on_partitioning(spark, odd):
    impressions = load_impressions(spark, odd)
    results = set()
    for parts in (1, 7, 23):
        row = evaluation.evaluate_ctr_ranking(impressions.repartition(parts)).first()
        results.add((row["n_displays"], round(row["map_at_k"], 12)))
    assert len(results) == 1


def test_ap_lies_between_zero_and_one(spark, odd):
    ap = ranking_jobs.display_ap(spark, odd)
    assert ap.where((F.col("ap") < 0) | (F.col("ap") > 1) | F.col("ap").isNull()).count() == 0


def test_similar_ads_without_fallback_is_the_ctr_ranking(spark, odd):
    args = (load_impressions(spark, odd), load_promoted_ads(spark, odd), load_doc_meta(spark, odd))
    without = evaluation.evaluate_similar_ad_ranking(*args, fraction=0.01, fallback=False).first()
    ctr = evaluation.evaluate_ctr_ranking(args[0], fraction=0.01).first()
    assert without["n_displays"] == ctr["n_displays"]
    assert without["map_at_k"] == pytest.approx(ctr["map_at_k"], abs=1e-12)


@pytest.mark.parametrize("job", [ranking_jobs.evaluate_ctr_ranking,
                                 similarity_jobs.evaluate_similar_ad_ranking])
def test_headline_plans_stay_in_the_jvm_and_partitioned(spark, odd, job):
    plan = _plan(job(spark, odd))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                     "ArrowEvalPython"):
        assert operator not in plan
    # Every window is partitioned: a window over all rows would show an
    # empty partition list in its arguments.
    windows = [line for line in plan.splitlines()
               if line.startswith("Arguments: [") and "windowspecdefinition" in line]
    assert windows
    assert not any("], [], [" in line for line in windows)


def test_parquet_scan_reads_only_needed_columns(spark, odd):
    plan = _plan(ranking_jobs.evaluate_ctr_ranking(spark, odd))
    assert "ReadSchema: struct<display_id:bigint,ad_id:bigint,clicked:int>" in plan
    assert "PushedFilters: [IsNotNull(display_id), IsNotNull(ad_id)]" in plan
