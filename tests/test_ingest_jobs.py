"""Ingestion jobs and the batch-merge table."""

from __future__ import annotations

import pytest

from clickwise.operators import ingest
from clickwise.plans import ingest_jobs
from clickwise.plans.sql import statement
from clickwise.session import new_run_dir
from clickwise.sources import SCHEMAS
from tests.oracle import assert_matches

JOBS = ["ingest_impressions", "ingest_display_log", "ingest_page_views", "ingest_doc_meta"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(ingest_jobs, name)(spark, odd), odd, statement(name))


def test_every_impression_lands_in_exactly_one_table(spark):
    rows = [(1, 10, 1), (1, 10, 1), (None, 10, 0), (2, None, 0), (None, None, 2),
            (3, 11, 2), (3, 12, -1), (4, 13, None), (4, 14, 0)]
    df = spark.createDataFrame(rows, SCHEMAS["impressions"])
    out = f"{new_run_dir(spark, 'test_ingest')}/impressions"
    ingest_jobs.write_checked_impressions(spark, df, out)
    kept = ingest_jobs.read_checked(spark, out, "kept")
    rejected = ingest_jobs.read_checked(spark, out, "rejected")
    assert sorted(kept.collect(), key=str) == sorted(
        [(1, 10, 1), (1, 10, 1), (4, 13, None), (4, 14, 0)], key=str)
    reasons = sorted((r["display_id"], r["ad_id"], r["reason"]) for r in rejected.collect()
                     if r["display_id"] is not None)
    assert reasons == [(2, None, "null_ad"), (3, 11, "bad_clicked"), (3, 12, "bad_clicked")]
    nulls = [r["reason"] for r in rejected.collect() if r["display_id"] is None]
    assert nulls == ["null_display", "null_display"]
    report = {r["metric"]: r["value"] for r in ingest_jobs.ingest_report(spark, out).collect()}
    assert report == {"read": 9, "kept": 4, "rejected": 5}


def test_catalog_merge_is_idempotent_and_order_free(spark):
    schema = SCHEMAS["promoted_ads"]
    a = spark.createDataFrame([(1, 100, 5, 7), (2, None, 6, 8)], schema)
    b = spark.createDataFrame([(1, 90, 9, 9), (2, 50, 1, 1), (3, 70, 2, 2)], schema)
    results = []
    for order in ([("a", a), ("b", b), ("a", a)], [("b", b), ("a", a), ("b", b)]):
        table = ingest_jobs.ad_catalog_table(spark, new_run_dir(spark, "test_catalog"))
        for batch_id, batch in order:
            out = ingest_jobs.merge_ad_catalog_batch(table, batch, batch_id)
        results.append(sorted(out.collect()))
        assert len(table.commits()) == 2
    assert results[0] == results[1] == [(1, 90, 9, 9), (2, None, 6, 8), (3, 70, 2, 2)]


def test_ad_count_merge_skips_a_replayed_batch(spark):
    schema = SCHEMAS["impressions"]
    first = spark.createDataFrame([(1, 10, 1), (1, 11, 0), (None, 10, 1)], schema)
    second = spark.createDataFrame([(2, 10, 0), (2, 10, 0), (3, 12, 9)], schema)
    table = ingest_jobs.ad_counts_table(spark, new_run_dir(spark, "test_counts"))
    ingest_jobs.merge_ad_counts_batch(table, first, "first")
    ingest_jobs.merge_ad_counts_batch(table, second, "second")
    out = ingest_jobs.merge_ad_counts_batch(table, first, "first")
    assert sorted(out.collect()) == [(10, 3, 1), (11, 1, 0), (12, 1, 0)]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    schema = SCHEMAS["impressions"]
    table = ingest_jobs.ad_counts_table(spark, str(tmp_path / "counts"))

    def files():
        return {str(f): f.read_bytes() for f in (tmp_path / "counts").rglob("*.parquet")}

    ads = [None if ad == 0 else ad for ad in range(200)]
    ingest_jobs.merge_ad_counts_batch(table, spark.createDataFrame([(1, ad, 0) for ad in ads], schema), "a")
    before = files()
    out = ingest_jobs.merge_ad_counts_batch(table, spark.createDataFrame([(2, 7, 1)], schema), "b")
    after = files()
    assert {r["ad_id"]: (r["views"], r["clicks"]) for r in out.collect()} == {
        ad: (2, 1) if ad == 7 else (1, 0) for ad in range(1, 200)}
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert len(before) == table.buckets
    ingest_jobs.merge_ad_counts_batch(table, spark.createDataFrame([(2, 7, 1)], schema), "b")
    nothing = ingest_jobs.merge_ad_counts_batch(table, spark.createDataFrame([], schema), "c")
    assert files().keys() == after.keys() and nothing.count() == 199


def test_rejection_reason_order(spark):
    df = spark.createDataFrame([(None, None, 5)], SCHEMAS["impressions"])
    assert df.select(ingest.rejection_reason()).first()[0] == "null_display"
