"""Approximate aggregates stay within their stated error of exact counts."""

from __future__ import annotations

import pytest

from clickwise.operators import sketches
from clickwise.plans import sketch_jobs
from clickwise.sources import SCHEMAS
from tests.oracle import duck_rows


def _close(estimate: int, exact: int, rel: float = 0.02, small: int = 2) -> bool:
    if exact < 100:
        return abs(estimate - exact) <= small
    return abs(estimate - exact) <= rel * exact


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_viewers(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sketch_jobs.approx_distinct_viewers(spark, data_dir).first()["viewers"]
    _, rows = duck_rows(data_dir, "SELECT count(DISTINCT uuid) FROM page_view_log")
    assert _close(got, rows[0][0])


def test_daily_viewers(spark, odd):
    got = {r["day"]: r["viewers"] for r in sketch_jobs.approx_daily_viewers(spark, odd).collect()}
    _, rows = duck_rows(odd, """SELECT cast(timezone('UTC', view_time) AS DATE), count(DISTINCT uuid)
                               FROM page_view_log GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    assert all(_close(got[day], exact) for day, exact in rows)


def test_displays_per_geo(spark, odd):
    got = {r["country"]: r["displays"]
           for r in sketch_jobs.approx_displays_per_geo(spark, odd).collect()}
    _, rows = duck_rows(odd, """SELECT CASE WHEN geo_location IS NULL THEN NULL
                                           ELSE split_part(geo_location, '>', 1) END,
                                      count(DISTINCT display_id)
                               FROM display_log GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    assert all(_close(got[country], exact) for country, exact in rows)


def test_ctr_quantiles_rank_error(spark, odd):
    got = sketch_jobs.approx_ctr_quantiles(spark, odd).collect()
    _, rows = duck_rows(odd, """SELECT count(*) FILTER (WHERE clicked = 1) / count(*)
                               FROM impressions WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
                               GROUP BY ad_id HAVING count(*) >= 20""")
    ctrs = sorted(r[0] for r in rows)
    n = len(ctrs)
    assert [r["q"] for r in got] == sketches.DECILES
    for row in got:
        below = sum(1 for c in ctrs if c < row["ctr_q"])
        at_most = sum(1 for c in ctrs if c <= row["ctr_q"])
        target = row["q"] * n
        assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_heavy_ads_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["ad_id"]: r["views"] for r in sketch_jobs.approx_heavy_ads(spark, data_dir).collect()}
    _, rows = duck_rows(data_dir, """SELECT ad_id, count(*) FROM impressions
                                     WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
                                     GROUP BY ad_id""")
    exact = dict(rows)
    n = sum(exact.values())
    for ad, count in exact.items():
        if count > 0.01 * n:
            assert ad in got
        if count <= 0.005 * n:
            assert ad not in got
    for ad, views in got.items():
        assert exact[ad] - 0.005 * n <= views <= exact[ad]


def test_heavy_ads_on_a_skewed_stream(spark):
    # Made-up impressions: ad 1 holds a third of the rows, ad 2 a tenth,
    # the rest are spread thinly, over many small partitions.
    rows = [(i, 1, 0) for i in range(3000)] + [(i, 2, 1) for i in range(900)]
    rows += [(i, 100 + i % 1500, 0) for i in range(5100)]
    df = spark.createDataFrame(rows, SCHEMAS["impressions"]).repartition(16)
    got = {r["ad_id"]: r["views"] for r in sketches.heavy_ads(df, 0.01, 200).collect()}
    assert set(got) == {1, 2}
    assert 3000 - 45 <= got[1] <= 3000 and 900 - 45 <= got[2] <= 900


def test_heavy_ads_summarise_each_partition_once(spark, sf0001, monkeypatch):
    from clickwise.sources import load_impressions

    calls = spark.sparkContext.accumulator(0)
    original = sketches._summarise

    def counted(k):
        summarise = original(k)

        def run(batches):
            calls.add(1)
            yield from summarise(batches)
        return run

    monkeypatch.setattr(sketches, "_summarise", counted)
    impressions = load_impressions(spark, sf0001).repartition(3)
    sketches.heavy_ads(impressions, 0.01, 200).collect()
    assert calls.value == 3
