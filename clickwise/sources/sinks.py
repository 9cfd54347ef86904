"""Writing result tables to the shared folder and reading them back.

A job that must leave a table behind writes it as Parquet into a fresh run
folder under the shared folder (``clickwise.session.shared_dir``) and
returns the table read back from storage.  Reading back cuts the lineage:
later steps and lost executors restart from the stored files, not from the
source scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.session import new_run_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table; an existing path is an error, never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def persist_tables(spark: SparkSession, job: str,
                   tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table under one new run folder and read them back."""
    run_dir = new_run_dir(spark, job)
    stored = {}
    for name, df in tables.items():
        path = f"{run_dir}/{name}"
        write_table(df, path)
        stored[name] = spark.read.schema(df.schema).parquet(path)
    return stored


def persist_table(spark: SparkSession, job: str, df: DataFrame, name: str = "table") -> DataFrame:
    return persist_tables(spark, job, {name: df})[name]
