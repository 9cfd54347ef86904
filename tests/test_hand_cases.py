"""Small hand-worked cases of the metric, the scorers and the readers."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickwise.operators import similarity
from clickwise.operators.metrics import display_ap
from clickwise.plans import evaluation
from clickwise.sources import SCHEMAS
from clickwise.sources.csv import read_csv_table

SCORED = "display_id long, ad_id long, clicked int, score double"


def _ap(spark, ranking):
    """AP@12 of one display given as (ad, clicked) in ranked order."""
    n = len(ranking)
    rows = [(1, ad, clicked, float(n - i)) for i, (ad, clicked) in enumerate(ranking)]
    return display_ap(spark.createDataFrame(rows, SCORED)).first()["ap"]


@pytest.mark.parametrize("ranking, expected", [
    ([(1, 1), (2, 0), (3, 0)], 1.0),
    ([(1, 0), (2, 0), (3, 1)], 1 / 3),
    ([(1, 1), (2, 0), (3, 1)], 5 / 6),
    ([(1, 0), (2, 0)], 0.0),
    ([(i, 0) for i in range(1, 13)] + [(13, 1)], 0.0),
    ([(i, 1) for i in range(1, 14)], 1.0),
])
def test_average_precision(spark, ranking, expected):
    assert _ap(spark, ranking) == pytest.approx(expected)


def test_repeated_ads(spark):
    # A repeated clicked ad enlarges the denominator but scores once.
    rows = [(1, 1, 1, 3.0), (1, 1, 1, 3.0), (1, 2, 0, 1.0)]
    assert display_ap(spark.createDataFrame(rows, SCORED)).first()["ap"] == pytest.approx(0.5)
    # Relevance belongs to the ad: its first row counts even if unclicked.
    rows = [(1, 1, 0, 3.0), (1, 1, 1, 3.0), (1, 2, 0, 1.0)]
    assert display_ap(spark.createDataFrame(rows, SCORED)).first()["ap"] == pytest.approx(1.0)
    # A repeated ad still takes up a position.
    rows = [(1, 1, 0, 3.0), (1, 1, 0, 3.0), (1, 2, 1, 1.0)]
    assert display_ap(spark.createDataFrame(rows, SCORED)).first()["ap"] == pytest.approx(1 / 3)


def _split_case(spark):
    """Displays 1-4 train, 5-6 validation; clicked ads marked with 1."""
    rows = [(1, 10, 1), (1, 20, 0), (1, 30, 0), (2, 10, 1), (2, 20, 0),
            (3, 10, 0), (3, 20, 1), (3, 30, 0), (4, 40, 1), (4, 10, 0),
            (5, 10, 1), (5, 20, 0), (5, 40, 0), (6, 20, 1), (6, 30, 0), (6, 50, 0)]
    df = spark.createDataFrame(rows, SCHEMAS["impressions"])
    train = df.where("display_id <= 4")
    valid = df.where("display_id >= 5")
    return train, valid


@pytest.mark.parametrize("reg, ascending, expected", [
    (0, False, 3 / 4), (0, True, 5 / 12), (10, False, 1.0), (10, True, 1 / 3)])
def test_smoothing_and_direction(spark, reg, ascending, expected):
    train, valid = _split_case(spark)
    result = evaluation.evaluate_scores(valid, evaluation.ctr_scores(train, reg), 12,
                                        ascending).first()
    assert result["n_displays"] == 2
    assert result["map_at_k"] == pytest.approx(expected)


def test_reg_must_not_be_negative(spark):
    train, _ = _split_case(spark)
    with pytest.raises(ValueError):
        evaluation.ctr_scores(train, -1)


PROFILE = ("ad_id long, document_id long, campaign_id long, advertiser_id long, "
           "source_id long, publisher_id long")


@pytest.mark.parametrize("n, expected", [(1, 0.4), (2, 0.3), (10, 0.5)])
def test_neighbour_mean_ctr(spark, n, expected):
    cold = spark.createDataFrame([(9, 100, 1, 1, None, None)], PROFILE)
    warm = spark.createDataFrame(
        [(1, 100, 1, 2, None, None, 0.4), (2, 200, 2, 1, 5, 5, 0.2),
         (3, 300, 3, 3, 6, 6, 0.9)], PROFILE + ", ctr double")
    nearest = similarity.nearest_warm_ads(cold, warm, n)
    sims = {r["neighbor_id"]: r["similarity"] for r in nearest.collect()}
    assert sims == {1: 4, 2: 1, 3: 0} if n == 10 else len(sims) == n
    score = similarity.neighbor_mean_ctr(nearest).first()["score"]
    assert score == pytest.approx(expected)


def test_malformed_csv(spark):
    # Made-up export with a short row, a long row, bad text and an empty id.
    folder = tempfile.mkdtemp(prefix="csv-case-")
    path = os.path.join(folder, "clicks.csv")
    with open(path, "w") as f:
        f.write("display_id,ad_id,clicked\n1,2,3\n4,5\n6,7,8,9\nx,1,0\n,1,0\n")
    df = read_csv_table(spark, path, "impressions")
    assert sorted(df.collect(), key=str) == sorted([(1, 2, 3), (None, 1, 0), (None, 1, 0)],
                                                   key=str)
    assert df.select("ad_id").count() == 3


def test_csv_round_trip(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="csv-trip-")
    original = spark.read.parquet(f"{sf0001}/promoted_ads.parquet")
    original.select("advertiser_id", "ad_id", "campaign_id", "document_id").write.csv(
        f"{folder}/promoted", header=True)
    back = read_csv_table(spark, f"{folder}/promoted", "promoted_ads")
    assert sorted(back.collect(), key=str) == sorted(original.collect(), key=str)


def _brute_ap(rows, k=12):
    """AP@k of one display from (ad, clicked, score) rows, by the definition."""
    ranked = sorted(rows, key=lambda r: (-r[2], r[0], -(r[1] == 1)))
    clicked_ads = {ad for ad, c, _ in rows if c == 1}
    a = sum(1 for _, c, _ in rows if c == 1)
    if a == 0:
        return 0.0
    seen, hits, total = set(), 0, 0.0
    for i, (ad, _, _) in enumerate(ranked[:k], start=1):
        if ad in clicked_ads and ad not in seen:
            hits += 1
            total += hits / i
        seen.add(ad)
    return total / min(a, k)


def test_ap_of_a_display_holding_most_rows(spark):
    # Made-up display 1 with 3,000 rows (repeated ads, ties and clicks) beside
    # a few ordinary displays, spread over many partitions.
    big = [(1, 100 + i % 250, int(i % 7 == 0), float((i % 250) * 7 % 13)) for i in range(3000)]
    small = [(2, 5, 1, 0.5), (2, 6, 0, 0.9), (3, 7, 0, 0.1)]
    df = spark.createDataFrame(big + small, SCORED).repartition(16)
    got = {r["display_id"]: r["ap"] for r in display_ap(df).collect()}
    assert got[1] == pytest.approx(_brute_ap([(a, c, s) for _, a, c, s in big]))
    assert got[2] == pytest.approx(0.5)
    assert got[3] == 0.0


def test_restrict_and_exclude_displays(spark):
    from clickwise.operators.sampling import exclude_displays, restrict_to_displays

    rows = spark.createDataFrame([(1, 10, 1), (2, 11, 0), (3, 12, 0), (None, 13, 0)],
                                 SCHEMAS["impressions"])
    keys = spark.createDataFrame([(1,), (1,), (None,)], "display_id long")
    assert sorted(restrict_to_displays(rows, keys).collect()) == [(1, 10, 1)]
    kept = exclude_displays(rows, keys).collect()
    assert sorted(kept, key=str) == sorted([(2, 11, 0), (3, 12, 0), (None, 13, 0)], key=str)


def test_salted_join_equals_the_plain_join(spark):
    from clickwise.operators.skew import hot_keys, salted_join

    # Made-up rows: key 1 holds a third of them, key 2 has no match.
    large = spark.createDataFrame([(i, 1 if i % 3 == 0 else 2 + i % 50) for i in range(3000)],
                                  "row long, k long")
    small = spark.createDataFrame([(1, "a"), (3, "b"), (4, None), (999, "z")], "k long, v string")
    hot = [r["k"] for r in hot_keys(large, ["k"], 0.1).collect()]
    assert hot[0] == 1 and len(hot) == 10
    for how in ("inner", "left"):
        plain = sorted(large.join(small, "k", how).collect(), key=str)
        salted = sorted(salted_join(large, small, ["k"], how, share=0.1, buckets=7)
                        .select(*large.join(small, "k", how).columns).collect(), key=str)
        assert salted == plain


def test_no_validation_display_gives_a_null_metric(spark):
    train, _ = _split_case(spark)
    empty = train.where("display_id < 0")
    result = evaluation.evaluate_scores(empty, evaluation.ctr_scores(train, 10)).collect()
    assert [tuple(r) for r in result] == [(0, None)]


def test_csv_round_trip_with_renamed_time_column(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="csv-trip-")
    original = spark.read.parquet(f"{sf0001}/display_log.parquet")
    export = original.withColumnRenamed("event_time", "timestamp")
    export.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(
        f"{folder}/events", header=True)
    back = read_csv_table(spark, f"{folder}/events", "display_log")
    assert back.columns == original.columns
    assert sorted(back.collect(), key=str) == sorted(original.collect(), key=str)
