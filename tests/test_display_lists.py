"""Average precision from one list per display."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwise.operators.metrics import display_ap, list_ap
from clickwise.plans.evaluation import display_ap_of_many


def test_a_list_gives_the_same_precision_as_ranked_rows(spark):
    # Made-up displays: a repeated ad, tied scores, several clicks, and no click.
    rows = [(1, 5, 1, .2), (1, 5, 0, .2), (1, 3, 1, .2), (1, 9, 0, .9), (1, 8, 1, .1),
            (2, 1, 0, .5), (3, 2, 1, .5), (3, 2, 1, .5), (3, 1, 0, .6)]
    scored = spark.createDataFrame(rows, "display_id bigint, ad_id bigint, clicked int, score double")
    items = scored.groupBy("display_id").agg(F.collect_list(F.struct(
        "ad_id", F.col("clicked").alias("click"), F.array("score").alias("scores"))).alias("items"))
    for k in (1, 2, 12):
        ranked = {r["display_id"]: r["ap"] for r in display_ap(scored, k).collect()}
        listed = {r["display_id"]: r["ap"] for r in items.select(
            "display_id", list_ap(F.col("items"), 0, k).alias("ap")).collect()}
        assert listed == pytest.approx(ranked)


def test_scorers_do_not_sort_a_copy_of_the_rows_each(spark):
    valid = spark.createDataFrame([(1, 5, 1), (1, 3, 0)], "display_id bigint, ad_id bigint, clicked int")
    values = spark.createDataFrame([(5, 1.0), (3, 2.0)], "ad_id bigint, value double")
    ap = display_ap_of_many(valid, values, {"up": F.col("value"), "down": -F.col("value")}, "scorer")
    assert "row_number" not in ap._jdf.queryExecution().optimizedPlan().toString()
    assert {r["scorer"]: r["ap"] for r in ap.collect()} == {"up": 0.5, "down": 1.0}
