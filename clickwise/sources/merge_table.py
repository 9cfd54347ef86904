"""Stored tables that batches are merged into, each batch at most once.

A table is a series of immutable Parquet folders plus a commit log: one
small JSON record per merged batch naming the batch, the folder it
produced and the parts of the table that the folder replaces.  A merge writes a new folder and then appends its record; the record is the commit, so a merge that dies before
it leaves no trace that readers see, and a batch whose id is already in
the log is skipped.  Nothing is ever overwritten or deleted.  One writer
at a time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from clickwise.sources.sinks import persist_table, write_table

COMMIT_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("batch_id", StringType(), False),
    StructField("snapshot", StringType(), False),
    StructField("kind", StringType(), True),
    StructField("buckets", ArrayType(IntegerType()), True),
])


class _CommitLog:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def _log_dir(self) -> str:
        return f"{self.path}/_commits"

    def commits(self) -> list:
        """The commit records, oldest first (one small row per batch)."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self._log_dir)
        except AnalysisException:
            return []
        return sorted(log.collect(), key=lambda r: r["seq"])

    def merged_batches(self) -> set[str]:
        return {r["batch_id"] for r in self.commits()}

    def _commit(self, seq: int, batch_id: str, snapshot: str, kind: str,
                buckets: list[int] | None = None) -> None:
        record = self.spark.createDataFrame([(seq, batch_id, snapshot, kind, buckets)],
                                            COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._log_dir)


BUCKET = "_bucket"


class MergeTable(_CommitLog):
    """Rows lie in buckets by a hash of their key; a merge rewrites only the
    buckets that its batch has keys of.  A bucket is written by one task, so
    ``buckets`` should grow with the table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str,
                 buckets: int = 32):
        super().__init__(spark, path, schema)
        self.key = key
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _read(self, commits: list, only: set[int]) -> DataFrame:
        """The rows of some buckets, each from the last folder that holds it."""
        latest = {bucket: r["snapshot"] for r in commits for bucket in r["buckets"]}
        folders: dict[str, list[int]] = {}
        for bucket, folder in latest.items():
            if bucket in only:
                folders.setdefault(folder, []).append(bucket)
        schema = StructType([*self.schema.fields, StructField(BUCKET, IntegerType())])
        rows = self.spark.createDataFrame([], self.schema)
        for folder, held in folders.items():
            stored = self.spark.read.schema(schema).parquet(folder).where(F.col(BUCKET).isin(held))
            rows = rows.unionByName(stored.drop(BUCKET))
        return rows

    def read(self) -> DataFrame:
        return self._read(self.commits(), set(range(self.buckets)))

    def replaced_folders(self) -> list[str]:
        """The bucket folders that later merges replaced and no reader needs."""
        commits = self.commits()
        latest = {bucket: r["snapshot"] for r in commits for bucket in r["buckets"]}
        return [f"{r['snapshot']}/{BUCKET}={bucket}" for r in commits for bucket in r["buckets"]
                if latest[bucket] != r["snapshot"]]

    def merge(self, batch: DataFrame, batch_id: str,
              combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Merge one batch with ``combine(current, batch)``, which must keep each
        key's rows together; a no-op when the batch id was merged before."""
        commits = self.commits()
        if batch_id in {r["batch_id"] for r in commits}:
            return self.read()
        seq = commits[-1]["seq"] + 1 if commits else 1
        folder = f"{self.path}/snapshot-{seq:06d}-{uuid.uuid4().hex[:8]}"
        batch = persist_table(self.spark, "merge-batch", batch)
        touched = sorted(r[0] for r in batch.select(self._bucket()).distinct().collect())
        merged = combine(self._read(commits, set(touched)), batch).select(*self.schema.names)
        write_table(merged.withColumn(BUCKET, self._bucket()).repartition(BUCKET), folder,
                    partition_by=[BUCKET])
        self._commit(seq, batch_id, folder, "snapshot", touched)
        return self.read()


class ChangeLogTable(_CommitLog):
    """Each batch appends its changed rows; a key's latest row wins on read.

    Writes cost the size of the batch, not of the table, which suits
    streaming micro-batches that update a few keys each.  Every
    ``compact_every`` parts the latest rows are written as one compacted
    part, and reads start from the newest compaction.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 compact_every: int = 64):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.compact_every = compact_every

    def _write_part(self, rows: DataFrame, seq: int, batch_id: str, kind: str) -> None:
        part = f"{self.path}/part-{seq:06d}-{uuid.uuid4().hex[:8]}"
        write_table(rows.select(*self.schema.names).withColumn("_seq", F.lit(seq)), part)
        self._commit(seq, batch_id, part, kind)

    def append(self, batch: DataFrame, batch_id: str) -> None:
        """Record one batch of changed rows, at most once per batch id."""
        commits = self.commits()
        if batch_id in {r["batch_id"] for r in commits}:
            return
        seq = commits[-1]["seq"] + 1 if commits else 1
        self._write_part(batch, seq, batch_id, "part")
        if len(self._live(commits)) + 1 >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Write the current table as one part that later reads start from."""
        commits = self.commits()
        if not commits:
            return
        seq = commits[-1]["seq"] + 1
        self._write_part(self.read(), seq, f"compaction-{seq}", "compacted")

    @staticmethod
    def _live(commits: list) -> list:
        """Commits from the newest compaction on."""
        start = 0
        for i, record in enumerate(commits):
            if record["kind"] == "compacted":
                start = i
        return commits[start:]

    def read(self) -> DataFrame:
        parts = [r["snapshot"] for r in self._live(self.commits())]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        values = [c for c in self.schema.names if c not in self.keys]
        rows = self.spark.read.parquet(*parts)
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("_seq")).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
