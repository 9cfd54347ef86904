"""Jobs over a click log without rows, and the boundary of the heavy-ad report."""

from __future__ import annotations

import tempfile

import pytest

from clickwise.operators.sketches import heavy_ads
from clickwise.plans import ingest_jobs, ranking_jobs, report_jobs
from clickwise.sources import SCHEMAS


@pytest.fixture(scope="module")
def empty(spark) -> str:
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_written_tables_are_read_back_without_rows(spark, empty):
    assert ingest_jobs.ingest_impressions(spark, empty).count() == 0
    assert ranking_jobs.split_train_valid(spark, empty).count() == 0


@pytest.mark.parametrize("job, rows", [(report_jobs.reg_sweep, 9), (report_jobs.compare_rankers, 4)])
def test_every_scorer_is_reported_without_displays(spark, empty, job, rows):
    found = job(spark, empty).collect()
    assert len(found) == rows
    assert all(r["n_displays"] == 0 and r["map_at_k"] is None for r in found)


def test_an_ad_with_half_the_share_is_not_heavy(spark):
    # 1,000 rows: ad 1 has 20, ad 2 exactly half a percent, the rest are unique.
    ads = [1] * 20 + [2] * 5 + list(range(100, 1075))
    rows = spark.createDataFrame([(i, ad, 0) for i, ad in enumerate(ads)], SCHEMAS["impressions"])
    assert [r["ad_id"] for r in heavy_ads(rows.coalesce(1)).collect()] == [1]
