"""Common readers of advertisers and publishers, with a viewer who is in all of them."""

from __future__ import annotations

from collections import Counter

import pytest

from clickwise.operators import pair_counts
from clickwise.operators.overlaps import best_overlaps


def test_a_viewer_of_everything_does_not_list_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(pair_counts, "PAIRS_AT_ONCE", 50)
    audience = [(a, "all") for a in range(60)] + [(a, f"u{a}") for a in range(60)]
    read = ([(p, "all") for p in range(60)] + [(p, f"u{p}") for p in range(60)]
            + [(p, f"r{r}") for p in range(60) for r in range(p)])
    readers = len({u for _, u in read})
    found = best_overlaps(spark.createDataFrame(audience, "advertiser_id bigint, uuid string"),
                          spark.createDataFrame(read, "publisher_id bigint, uuid string"),
                          readers, 2).collect()
    assert len(found) <= 60 * 5 * 2
    common = Counter((a, p) for a, u in audience for p, v in read if u == v)
    known = Counter(p for p, _ in read)
    assert all(r["common"] == common[r["advertiser_id"], r["publisher_id"]] for r in found)

    def excess(a: int, p: int) -> float:
        return common[a, p] - 2 * known[p] / readers
    for a in range(60):
        best = sorted((excess(a, p) for p in range(60)), reverse=True)[:2]
        kept = sorted((excess(a, r["publisher_id"]) for r in found if r["advertiser_id"] == a), reverse=True)
        assert kept[:2] == pytest.approx([x for x in best if x > 0])
