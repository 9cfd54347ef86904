"""Readers for the click-log tables, always with a declared schema.

A data folder holds one ``<table>.parquet`` per table.  Reading with the
declared schema skips schema inference and fixes the column types, and the
Parquet scan still receives the projections and filters of each query.

Wherever a job takes a data folder, it also takes a ``CsvFolder``: the same
tables as CSV exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickwise.sources.csv import read_csv_table
from clickwise.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class CsvFolder:
    """A folder with one ``<table>.csv`` per table, each a file or a folder of
    files that start with a header line."""

    path: str


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | CsvFolder, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    if isinstance(data_dir, CsvFolder):
        return read_csv_table(spark, f"{data_dir.path.rstrip('/')}/{name}.csv", name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream: ``<table>.parquet`` and any later
    ``<table>-*.parquet``, each a single file or a folder of part files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}")


def load_impressions(spark: SparkSession, data_dir: str | CsvFolder) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def load_display_log(spark: SparkSession, data_dir: str | CsvFolder) -> DataFrame:
    return read_table(spark, data_dir, "display_log")


def load_promoted_ads(spark: SparkSession, data_dir: str | CsvFolder) -> DataFrame:
    return read_table(spark, data_dir, "promoted_ads")


def load_doc_meta(spark: SparkSession, data_dir: str | CsvFolder) -> DataFrame:
    return read_table(spark, data_dir, "doc_meta")


def load_page_view_log(spark: SparkSession, data_dir: str | CsvFolder) -> DataFrame:
    return read_table(spark, data_dir, "page_view_log")
