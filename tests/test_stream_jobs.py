"""Streaming jobs: final results equal the batch definition, and a restart
after new input arrives neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from clickwise.session import new_run_dir
from clickwise.sources.merge_table import ChangeLogTable
from clickwise.plans.ingest_jobs import AD_COUNTS_SCHEMA


def _split_table(source_dir: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Write a table as several files of one folder, as if they arrived apart.

    The rows keep the stored order, which is their arrival order.
    """
    folder = tempfile.mkdtemp(prefix="stream-source-")
    con = duckdb.connect()
    con.execute("SET preserve_insertion_order = true")
    rows = con.sql(f"SELECT count(*) FROM '{source_dir}/{name}.parquet'").fetchall()[0][0]
    step = rows // parts + 1
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f"staged-{i}")
        con.sql(f"""COPY (SELECT * FROM '{source_dir}/{name}.parquet'
                          LIMIT {step} OFFSET {i * step}) TO '{path}' (FORMAT PARQUET)""")
        staged.append(path)
    return folder, staged


def _arrive(folder: str, staged: str, name: str, i: int) -> None:
    os.rename(staged, os.path.join(folder, f"{name}-{i}.parquet"))


def test_changelog_ignores_a_replayed_batch(spark):
    table = ChangeLogTable(spark, new_run_dir(spark, "test_changelog"), AD_COUNTS_SCHEMA,
                           ["ad_id"])
    first = spark.createDataFrame([(1, 5, 1), (2, 3, 0)], AD_COUNTS_SCHEMA)
    second = spark.createDataFrame([(1, 9, 2)], AD_COUNTS_SCHEMA)
    table.append(first, "epoch-0")
    table.append(second, "epoch-1")
    table.append(first, "epoch-0")
    assert sorted(table.read().collect()) == [(1, 9, 2), (2, 3, 0)]


def test_changelog_compaction_keeps_the_latest_rows(spark):
    table = ChangeLogTable(spark, new_run_dir(spark, "test_compaction"), AD_COUNTS_SCHEMA,
                           ["ad_id"], compact_every=3)
    for epoch in range(5):
        batch = spark.createDataFrame([(1, epoch, 0), (10 + epoch, 1, 1)], AD_COUNTS_SCHEMA)
        table.append(batch, f"epoch-{epoch}")
    kinds = [r["kind"] for r in table.commits()]
    assert "compacted" in kinds
    expected = [(1, 4, 0)] + [(10 + e, 1, 1) for e in range(5)]
    assert sorted(table.read().collect()) == expected
    table.append(spark.createDataFrame([(1, 99, 9)], AD_COUNTS_SCHEMA), "epoch-2")
    assert sorted(table.read().collect()) == expected
