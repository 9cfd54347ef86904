"""Shards of a shuffle: even, gapless, reproducible, and computable from numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwise.llm import sharding


@pytest.mark.parametrize("total", [0, 1, 2, 3, 5, 16, 17, 1000, 4099])
def test_places_are_a_permutation(spark, total):
    numbers = spark.range(total).select(F.col("id").alias("number"))
    found = sharding.shuffled_places(numbers, total, shards=4, seed=3).collect()
    assert sorted(r["slot"] * 4 + r["shard"] for r in found) == list(range(total))
    if total >= 1000:
        moved = sum(r["slot"] * 4 + r["shard"] != r["number"] for r in found)
        assert moved > 0.98 * total


def test_rows_keep_their_places_however_they_arrive(spark):
    # Made-up rows: nulls, names that results use too, and a row repeated often.
    rows = [(i, f"text {i}", None) for i in range(300)] + [(None, None, "x")] * 3 + [(7, "same", "y")] * 900
    schema = "doc_id bigint, shard string, `odd.name` string"
    one = sharding.shard_rows(spark.createDataFrame(rows, schema).coalesce(1), shards=5)
    other = sharding.shard_rows(spark.createDataFrame(rows[::-1], schema).repartition(7), shards=5)
    places = sorted(map(str, one.collect()))
    assert places == sorted(map(str, other.collect()))
    found = one.collect()
    assert sorted(map(str, (tuple(r["row"]) for r in found))) == sorted(map(str, rows))
    slots = {shard: sorted(r["slot"] for r in found if r["shard"] == shard) for shard in range(5)}
    assert all(slots[shard] == list(range(len(slots[shard]))) for shard in slots)
    assert {len(at) for at in slots.values()} <= {240, 241}
    again = sharding.shard_rows(spark.createDataFrame(rows, schema), shards=5, seed=99)
    assert places != sorted(map(str, again.collect()))


def test_written_shards_hold_their_rows_in_slot_order(spark, tmp_path):
    placed = sharding.shard_rows(spark.range(100).withColumnRenamed("id", "doc_id"), shards=3)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    for shard in range(3):
        stored = spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}"))
        wanted = placed.where(F.col("shard") == shard).orderBy("slot").select("row.doc_id", "slot")
        assert sorted(stored.collect(), key=lambda r: r["slot"]) == wanted.collect()
