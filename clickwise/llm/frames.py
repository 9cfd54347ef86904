"""Shared plumbing of the text operators: table readers and text annotation.

``annotate`` runs a Python function over the whole texts of a DataFrame in
Arrow batches and adds its results as one struct column, so the other columns
of a table, whatever their names, pass through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from clickwise.sources.sinks import persist_table

# Rows turned into Python objects at a time: bounds a worker's memory.
ROWS_AT_ONCE = 500

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the text tables (documents, benchmark, labels, pages)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def persist_and_free(spark: SparkSession, job: str, frame: DataFrame) -> DataFrame:
    """``persist_table`` for a frame that is computed only once: the files that
    it shuffled go from the executors' disks as soon as the table is written."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        return persist_table(spark, job, frame)
    finally:
        spark.conf.set(setting, before)


def column(name: str):
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(frame: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column has that name."""
    taken = {name.lower() for name in frame.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def annotate(frame: DataFrame, text: str, keep: list[str], name: str, kind: StructType,
             start: Callable[[], Callable[[list[bytes | None]], dict[str, list]]]) -> DataFrame:
    """The ``keep`` columns plus the struct column ``name`` computed from ``text``.

    ``start`` is called once per task and returns the function that turns a
    list of UTF-8 texts (None for null) into one list per field of ``kind``.
    """
    columns = [*keep, *([] if text in keep else [text])]
    source = frame.select(*[column(c) for c in columns])
    schema = StructType([*(source.schema[i] for i in range(len(keep))),
                         StructField(name, kind, True)])
    types = [(field.name, to_arrow_type(field.dataType)) for field in kind.fields]
    at, kept = columns.index(text), len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                values = function(rows.column(at).cast(pa.large_binary()).to_pylist())
                struct = pa.StructArray.from_arrays(
                    [pa.array(values[field], type=of) for field, of in types],
                    fields=[pa.field(field, of) for field, of in types])
                yield pa.RecordBatch.from_arrays([*rows.columns[:kept], struct],
                                                 names=schema.names)

    return source.mapInArrow(run, schema)


def id_bucket(key: str, buckets: int):
    """crc32 of an id's text, modulo ``buckets``; 0 for a null id."""
    return F.coalesce(F.crc32(column(key).cast("string").cast("binary")) % buckets, F.lit(0))
