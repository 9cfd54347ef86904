"""Matrix factorisation: dense ids, the fit, the closed-form ad mean."""

from __future__ import annotations

import itertools
from functools import reduce
from operator import add, mul

import pytest
from pyspark.sql import functions as F

from clickwise.operators import factorization as fz
from clickwise.operators.negatives import draw_unclicked_ads
from clickwise.operators.product_search import best_unrated_ads
from clickwise.plans import factorization_jobs as fj
from clickwise.plans.sql import statement
from tests.oracle import assert_matches, duck_rows


@pytest.mark.parametrize("name", ["training_display_log", "user_ad_clicks"])
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(fj, name)(spark, odd), odd, statement(name))


def test_dense_index_numbers_each_value_once(spark):
    values = [("u%03d" % i,) for i in range(300)] + [("u001",), (None,), ("U001 ",)]
    df = spark.createDataFrame(values, "uuid string")
    rows = fz.dense_index(df, "uuid", "user_idx", buckets=7).collect()
    assert sorted(r["user_idx"] for r in rows) == list(range(301))
    assert len({r["uuid"] for r in rows}) == 301


def test_user_index_covers_training_viewers(spark, odd):
    index = fj.user_index(spark, odd)
    n = index.count()
    stats = index.agg(F.min("user_idx"), F.max("user_idx"),
                      F.count_distinct("user_idx"), F.count_distinct("uuid")).first()
    assert tuple(stats) == (0, n - 1, n, n)
    _, expected = duck_rows(odd, """
        SELECT count(DISTINCT dl.uuid) FROM display_log dl
        WHERE dl.uuid IS NOT NULL AND dl.display_id IN (
            SELECT display_id FROM impressions
            WHERE display_id IS NOT NULL AND ad_id IS NOT NULL
              AND cast('0x' || substr(md5('split:123:' || display_id), 1, 8) AS BIGINT)
                  >= 0.2 * 4294967296)""")
    assert n == expected[0][0]


def test_closed_form_mean_equals_the_explicit_grid(spark):
    rank = 3
    users = [(0, [0.5, -1.0, 2.0]), (1, [1.5, 0.25, -0.5]), (2, [-0.75, 0.5, 1.0])]
    ads = [(10, [1.0, 2.0, -1.0]), (11, [0.0, -0.5, 0.5])]
    ratings = [(0, 10), (0, 10), (1, 10), (2, 11)]
    user_df = spark.createDataFrame(users, "id int, features array<float>")
    ad_df = spark.createDataFrame(ads, "id int, features array<float>")
    rating_df = spark.createDataFrame([(u, a, 1.0) for u, a in ratings],
                                      "user_idx int, ad_idx int, rating float")
    got = {r["ad_idx"]: r["score"]
           for r in fz.ad_mean_rating(rating_df, user_df, ad_df, rank).collect()}
    for ad, v in ads:
        completed = [1.0 for u, a in ratings if a == ad]
        rated = {u for u, a in ratings if a == ad}
        for u, f in users:
            if u not in rated:
                completed.append(sum(x * y for x, y in zip(f, v)))
        assert got[ad] == pytest.approx(sum(completed) / len(completed), rel=1e-6)


def test_fit_reproduces_the_ratings(spark, odd):
    fitted = fj._fit(spark, odd, 1.0, 0.2, 123, 5, 10, 0.01)
    joined = (fitted.ratings.join(fitted.users.withColumnRenamed("features", "u"), "user_idx")
              .join(fitted.ads.withColumnRenamed("features", "v"), "ad_idx"))
    mse = joined.select(F.avg((F.col("rating") - fz.dot("u", "v", 5)) ** 2)).first()[0]
    assert mse < 0.1
    assert {len(r["features"]) for r in fitted.users.collect()} == {5}
    rated_users = fitted.ratings.select("user_idx").distinct().count()
    assert fitted.users.count() == rated_users


def test_als_ranking_counts_every_held_out_display(spark, odd):
    row = fj.evaluate_als_ranking(spark, odd).first()
    _, expected = duck_rows(odd, statement("evaluate_ctr_ranking"))
    assert row["n_displays"] == expected[0][0]
    assert 0.0 <= row["map_at_k"] <= 1.0


def test_recommendations_skip_rated_ads(spark, sf0001):
    recs = fj.als_user_recommendations(spark, sf0001)
    per_user = recs.groupBy("uuid").agg(F.count("*").alias("n"), F.max("rank").alias("m"))
    assert per_user.where((F.col("n") != F.col("m")) | (F.col("n") > 12)).count() == 0
    clicks = fj.user_ad_clicks(spark, sf0001).select("uuid", "ad_id")
    assert recs.join(clicks, ["uuid", "ad_id"]).count() == 0
    ranked = recs.collect()
    by_user = itertools.groupby(sorted(ranked, key=lambda r: (r["uuid"], r["rank"])),
                                key=lambda r: r["uuid"])
    for _, rows in by_user:
        ratings = [r["rating"] for r in rows]
        assert ratings == sorted(ratings, reverse=True)


def test_pair_predictions_and_completion(spark):
    user_df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0])],
                                    "id int, features array<float>")
    ad_df = spark.createDataFrame([(7, [2.0, 0.5])], "id int, features array<float>")
    pairs = spark.createDataFrame([(0, 7), (1, 7), (5, 7), (0, 8)], "user_idx int, ad_idx int")
    predicted = fz.predict_pairs(pairs, user_df, ad_df, 2)
    assert sorted(predicted.collect()) == [(0, 7, 3.0), (1, 7, 0.5)]
    observed = spark.createDataFrame([(0, 9, 1.0)], "user_idx int, ad_idx int, rating float")
    completed = fz.complete_ratings(observed, predicted).collect()
    assert sorted(completed) == [(0, 7, 3.0, False), (0, 9, 1.0, True), (1, 7, 0.5, False)]


def _fitted_arrays(fitted):
    import numpy as np

    users = fitted.users.select("user_idx", "uuid", "features").toPandas()
    ads = fitted.ads.select("ad_idx", "ad_id", "features").toPandas()
    ratings = fitted.ratings.select("user_idx", "ad_idx").toPandas()
    u = np.array(users["features"].tolist(), dtype=float)
    v = np.array(ads["features"].tolist(), dtype=float)
    return users, ads, ratings, u, v


def test_ad_mean_rating_equals_the_explicit_grid(spark, sf0001):
    import numpy as np

    fitted = fj._fit(spark, sf0001, 1.0, 0.2, 123, 5, 10, 0.01)
    users, ads, ratings, u, v = _fitted_arrays(fitted)
    grid = u @ v.T                                   # every viewer x every ad
    user_pos = {idx: i for i, idx in enumerate(users["user_idx"])}
    ad_pos = {idx: j for j, idx in enumerate(ads["ad_idx"])}
    rated = np.zeros_like(grid, dtype=bool)
    counts = np.zeros(len(ads))
    for user_idx, ad_idx in ratings.itertuples(index=False):
        rated[user_pos[user_idx], ad_pos[ad_idx]] = True
        counts[ad_pos[ad_idx]] += 1
    expected = {}
    for j, ad_id in enumerate(ads["ad_id"]):
        unrated = grid[~rated[:, j], j]
        expected[ad_id] = (counts[j] + unrated.sum()) / (counts[j] + len(unrated))
    got = {r["ad_id"]: r["score"] for r in fj.ad_scores(fitted).collect()}
    assert set(got) == set(expected)
    for ad_id, score in expected.items():
        assert got[ad_id] == pytest.approx(score, rel=1e-4, abs=1e-5)


@pytest.mark.parametrize("block", [20, 50_000])
def test_recommendations_equal_an_exhaustive_top_k(spark, sf0001, block):
    fitted = fj._fit(spark, sf0001, 1.0, 0.2, 123, 5, 10, 0.01)
    ads, ratings, users = (frame.toPandas() for frame in (fitted.ads, fitted.ratings, fitted.users))
    ad_of = dict(zip(ads["ad_idx"], ads["ad_id"]))
    rated = {(u, ad_of[a]) for u, a in zip(ratings["user_idx"], ratings["ad_idx"])}
    pairs = spark.createDataFrame(sorted(rated), "user_idx int, ad_id bigint")
    # Some ads get equal factors, so that ids decide.
    twins = fitted.ads.withColumn("features", F.when(F.col("ad_id") % 3 > 0, F.col("features"))
                                  .otherwise(F.array(*[F.lit(0.3).cast("float")] * 5)))
    found = best_unrated_ads(fitted.users, twins, pairs, 12, block).collect()
    mine = {user: [(r["ad_id"], r["rating"]) for r in sorted(rows, key=lambda r: r["rank"])]
            for user, rows in itertools.groupby(sorted(found, key=lambda r: r["user_idx"]),
                                                key=lambda r: r["user_idx"])}
    factors = [(r["ad_id"], [float(x) for x in r["features"]]) for r in twins.collect()]
    for user, own in zip(users["user_idx"], users["features"]):
        own = [float(x) for x in own]
        # Plain additions: sum() would round less.
        scores = sorted((-reduce(add, map(mul, own, other)), ad)
                        for ad, other in factors if (user, ad) not in rated)
        assert mine[user] == [(ad, -score) for score, ad in scores[:12]]


def test_short_factors_are_skipped(spark):
    # Made-up factors of falling length; rating 1.0 is the length of the longest.
    ads = spark.createDataFrame([(i, [1 / (1 + i / 50), 0.0]) for i in range(5000)],
                                "ad_id bigint, features array<float>")
    users = spark.createDataFrame([(u, [1.0, u / 10]) for u in range(5)],
                                  "user_idx int, features array<float>")
    rated = spark.createDataFrame([(0, 0), (0, 1)], "user_idx int, ad_id bigint")
    found = best_unrated_ads(users, ads, rated, 3, block_ads=1000).collect()
    best = {u: [r["ad_id"] for r in found if r["user_idx"] == u] for u in range(5)}
    assert best == {0: [2, 3, 4], **{u: [0, 1, 2] for u in range(1, 5)}}
    assert max(r["compared"] for r in found) <= 64


def test_unclicked_ads_are_drawn_evenly(spark):
    viewers = [(f"v{i}",) for i in range(4000)]
    clicks = [(v, ad) for v, in viewers for ad in (3, 7)] + [("v1", ad) for ad in range(1, 28)]
    def draws(seed, parts):
        return draw_unclicked_ads(
            spark.createDataFrame(viewers, "uuid string").repartition(parts),
            spark.createDataFrame([(ad,) for ad in range(1, 32)] * 2, "ad_id bigint").repartition(parts),
            spark.createDataFrame(clicks, "uuid string, ad_id bigint"), 10, seed).collect()
    found = draws(1, 2)
    assert sorted(found) == sorted(draws(1, 5)) != sorted(draws(2, 2))
    assert len({(r["uuid"], r["ad_id"]) for r in found}) == len(found) == 3999 * 10 + 4
    assert not {(r["uuid"], r["ad_id"]) for r in found} & set(clicks)
    times = [sum(r["ad_id"] == ad for r in found) for ad in range(1, 32) if ad not in (3, 7)]
    mean = 39990 / 29
    # 28 degrees of freedom; draws without repeats spread a little less.
    assert sum((t - mean) ** 2 / mean for t in times) < 57


def test_unclicked_ads_of_the_log(spark, odd):
    found = fj.sample_unclicked_ads(spark, odd)
    assert found.select("uuid").distinct().count() == fj.user_index(spark, odd).count()
    assert found.join(fj.user_ad_clicks(spark, odd), ["uuid", "ad_id"]).count() == 0
    assert found.count() == found.select("uuid", "ad_id").distinct().count()
