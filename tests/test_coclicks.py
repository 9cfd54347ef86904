"""Nearest ads by common clickers against comparing all pairs of ads."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from clickwise.operators import coclick_counts
from clickwise.operators.coclicks import also_clicked_ads
from clickwise.plans import similarity_jobs
from clickwise.plans.sql import statement
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_job_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(similarity_jobs.also_clicked_ads(spark, data_dir), data_dir,
                   statement("also_clicked_ads"))


def all_pairs(clicks, n):
    clickers = {}
    for ad, viewer in clicks:
        clickers.setdefault(ad, set()).add(viewer)
    found = []
    for ad, own in clickers.items():
        near = sorted((-len(own & other) / len(own | other), b, len(own & other))
                      for b, other in clickers.items() if b != ad and own & other)
        found += [(ad, rank, b, common, -s) for rank, (s, b, common) in enumerate(near[:n], 1)]
    return sorted(found)


@pytest.mark.parametrize("seed, core", [(1, 0), (2, 2), (3, 3)])
def test_robots_and_small_ads(spark, seed, core):
    rng = random.Random(seed)
    # Made-up clicks: a few viewers click most ads, many ads have one or two clickers.
    clicks = {(ad, f"robot{r}") for r in range(3) for ad in range(90) if rng.random() < 0.7}
    clicks |= {(rng.randrange(90), f"v{int(rng.paretovariate(0.6)) % 60}") for _ in range(260)}
    found = also_clicked_ads(spark.createDataFrame(sorted(clicks), "ad_id bigint, uuid string"), 4, core)
    assert sorted(map(tuple, found.collect())) == all_pairs(clicks, 4)


@pytest.mark.parametrize("popular, core", [(0, 0), (5, 1), (200, 2)])
def test_blocks_and_popular_ads(spark, popular, core):
    rng = random.Random(popular)
    # Made-up clicks: most viewers click a popular ad and a few others.
    clicks = {(int(rng.paretovariate(0.5)) % 120, f"v{rng.randrange(150)}") for _ in range(900)}
    found = also_clicked_ads(spark.createDataFrame(sorted(clicks), "ad_id bigint, uuid string"), 3, core,
                             popular, block_clicks=10)
    assert sorted(map(tuple, found.collect())) == all_pairs(clicks, 3)


def test_only_nearest_neighbors_leave_a_block(monkeypatch):
    monkeypatch.setattr(coclick_counts, "PAIRS_AT_ONCE", 50)
    # Made-up viewers who all click most of 40 ads; ad 0 is popular, so it is in no block.
    rng = random.Random(4)
    clicked = [sorted({0, *rng.sample(range(1, 40), 25)}) for _ in range(30)]
    sizes = {ad: sum(ad in ads for ads in clicked) for ad in range(40)}
    block = pa.table({"own": [[ad for ad in ads if ad % 2] for ads in clicked], "ads": clicked,
                      "sizes": [[sizes[ad] for ad in ads] for ads in clicked],
                      "cores": [[0] * len(ads) for ads in clicked]})
    found = coclick_counts.nearest_in_block(3, [0])(block).to_pylist()
    near = all_pairs([(ad, viewer) for viewer, ads in enumerate(clicked) for ad in ads], 3)
    assert sorted((row["ad_id"], row["neighbor_id"], row["common"]) for row in found if row["ad_id"]) == sorted(
        (ad, neighbor, common) for ad, _, neighbor, common, _ in near if ad % 2)
    assert len([row for row in found if row["ad_id"] == 0]) == 3
