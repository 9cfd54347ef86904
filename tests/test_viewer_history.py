"""Hand-worked cases of viewers' histories, campaign reach and erasure."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from clickwise.operators import audiences, erasure, history
from clickwise.sources import SCHEMAS


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2020, 1, day, hour, minute)


@pytest.fixture(scope="module")
def logs(spark):
    """Made-up logs: ad 10 is shown four times, to viewers a and b and to an unknown one."""
    shown = [(1, "a", at(1, 9)), (2, "b", at(1, 9, 30)), (3, "a", at(2, 9)), (4, None, at(2, 9))]
    tables = {
        "impressions": [(1, 10, 1), (1, 20, 0), (2, 10, 0), (2, 10, 0), (3, 10, 1), (4, 10, 0), (None, 10, 1), (9, 10, 1)],
        "display_log": [(d, u, 5, t, 1, None) for d, u, t in [*shown, shown[0]]],
        "promoted_ads": [(10, 5, 100, 7), (20, 5, 100, 7)],
        "page_view_log": [("a", 5, t, 1, None, 1) for t in (at(1, 8), at(1, 9), at(1, 10))],
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}


def test_features_count_only_what_came_before(logs):
    found = history.click_history_features(logs["impressions"], logs["display_log"], logs["page_view_log"]).collect()
    past = sorted((r["display_id"], r["ad_id"], *[-1 if v is None else v for v in r[4:]]) for r in found)
    assert past == [
        (1, 10, 0, 0, 0, 0, 1), (1, 20, 0, 0, 0, 0, 1),
        (2, 10, 1, 1, 0, 0, 0), (2, 10, 1, 1, 0, 0, 0),
        (3, 10, 3, 1, 1, 1, 3), (4, 10, 3, 1, -1, -1, -1)]


def test_reach_counts_a_viewer_once(logs):
    found = audiences.campaign_reach(logs["impressions"], logs["display_log"], logs["promoted_ads"]).collect()
    assert sorted(tuple(r)[2:] for r in found) == [(1, 1, 0, 2), (4, 2, 2, 2)]


def test_audiences_are_compared_with_all_readers(spark, logs):
    # Two of four readers read publisher 1; the only clicker among them does.
    views = spark.createDataFrame([(u, d, at(1), 1, None, 1) for u, d in [("a", 5), ("a", 5), ("b", 5), ("c", 6), ("d", 6)]],
                                  SCHEMAS["page_view_log"])
    pages = spark.createDataFrame([(5, 1, 1, at(1)), (6, 1, 2, at(1))], SCHEMAS["doc_meta"])
    found = audiences.advertiser_audiences(logs["impressions"], logs["display_log"], logs["promoted_ads"], views, pages)
    assert [tuple(r) for r in found.collect()] == [(7, 1, 1, 1, 1, 0.5)]


def test_erasure_can_stop_midway_and_repeat(spark, tmp_path, logs):
    stored = erasure.stored_logs(spark, str(tmp_path), buckets=4)
    views = logs["page_view_log"].unionByName(spark.createDataFrame(
        [(" A ", 5, at(3), 1, None, 1), ("b", 5, at(3), 1, None, 1), (None, 5, at(3), 1, None, 1)],
        SCHEMAS["page_view_log"]))
    for name, rows in {**logs, "page_view_log": views}.items():
        if name in stored:
            erasure.append_rows(stored[name], rows, "first")
    requests = spark.createDataFrame([("A",), ("nobody",), (None,)], "uuid string")
    # As if an earlier run had stopped after the impressions of display 1.
    stored["impressions"].merge(spark.createDataFrame([(1,)], "display_id bigint"), "stopped",
                                lambda current, gone: current.join(gone, "display_id", "left_anti"))
    report = {r[0]: tuple(r)[1:] for r in erasure.erase_viewers(spark, stored, requests).collect()}
    assert report == {"impressions": (6, 1, 5), "display_log": (5, 3, 2), "page_view_log": (6, 4, 2)}
    again = erasure.erase_viewers(spark, stored, requests).collect()
    assert [r["rows_erased"] for r in again] == [0, 0, 0]
    replaced = stored["page_view_log"].replaced_folders()
    assert replaced and all(glob.glob(f"{folder}/*.parquet") for folder in replaced)


def test_totals_before_are_added_to_the_rows_themselves(spark):
    # Made-up events: equal times do not count each other, and a later hour adds up the earlier ones.
    rows = [(1, "a", at(1, 9), 1), (2, "a", at(1, 9), 10), (3, "a", at(1, 9, 5), 100),
            (4, "a", at(1, 10), 1000), (5, "b", at(1, 10), 1), (6, "a", None, 5)]
    events = spark.createDataFrame(rows, "id int, key string, event_time timestamp, n int")
    found = history.add_totals_before(events, "key", ("n",)).collect()
    assert {r["id"]: r["n"] for r in found} == {1: 0, 2: 0, 3: 11, 4: 111, 5: 0, 6: None}
