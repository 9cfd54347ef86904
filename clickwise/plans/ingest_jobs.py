"""Ingestion jobs: read with declared schemas, validate, de-duplicate and
write the tables, and merge batches into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StructField, StructType

from clickwise.operators import ingest, sketches
from clickwise.session import new_run_dir
from clickwise.sources import SCHEMAS, CsvFolder, load_impressions, read_table
from clickwise.sources.merge_table import MergeTable
from clickwise.sources.sinks import persist_table, write_table

AD_COUNTS_SCHEMA = StructType([
    StructField("ad_id", LongType(), True),
    StructField("views", LongType(), True),
    StructField("clicks", LongType(), True),
])

READER_SUMMARIES_SCHEMA = StructType([
    StructField("day", DateType(), True),
    StructField("readers", BinaryType(), True),
])

# Declared, so that tables without any row can be read back.
CHECKED_SCHEMA = "display_id bigint, ad_id bigint, clicked int, reason string, outcome string"


def write_checked_impressions(spark: SparkSession, impressions: DataFrame,
                              out_dir: str) -> dict[str, str]:
    """Write kept and rejected rows in one pass over the input.

    The output is partitioned by outcome: ``<out_dir>/outcome=kept`` is the
    clean table and ``<out_dir>/outcome=rejected`` the quarantine table
    (with ``reason``); each input row lands in exactly one of them.
    """
    write_table(ingest.tag_impressions(impressions), out_dir, partition_by=["outcome"])
    return {"clean": f"{out_dir}/outcome=kept", "quarantine": f"{out_dir}/outcome=rejected"}


def read_checked(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    checked = spark.read.schema(CHECKED_SCHEMA).parquet(out_dir).where(F.col("outcome") == outcome)
    if outcome == "kept":
        return checked.select("display_id", "ad_id", "clicked")
    return checked.select("display_id", "ad_id", "clicked", "reason")


def ingest_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """(metric, value): rows read, kept and rejected, from the stored tables."""
    checked = spark.read.schema(CHECKED_SCHEMA).parquet(out_dir)
    counts = checked.agg(F.count(F.lit(1)).alias("read"),
                         F.count_if(F.col("outcome") == "kept").alias("kept"),
                         F.count_if(F.col("outcome") == "rejected").alias("rejected"))
    return counts.unpivot([], ["read", "kept", "rejected"], "metric", "value")


def ingest_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the impression log into clean and quarantine tables, write a
    count report beside them and return the clean rows."""
    run_dir = new_run_dir(spark, "ingest_impressions")
    out_dir = f"{run_dir}/impressions"
    write_checked_impressions(spark, read_table(spark, data_dir, "impressions"), out_dir)
    write_table(ingest_report(spark, out_dir), f"{run_dir}/report")
    return read_checked(spark, out_dir, "kept")


def import_click_csv(spark: SparkSession, folder: CsvFolder) -> DataFrame:
    """The impression log of a folder of CSV exports, written as a table.

    Lines with a wrong number of fields are dropped; a value that is no number
    becomes NULL and its line stays.
    """
    return persist_table(spark, "import_click_csv", load_impressions(spark, folder), "impressions")


def ingest_display_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display log with one row per display, written as a table."""
    table = ingest.unique_display_log(read_table(spark, data_dir, "display_log"))
    return persist_table(spark, "ingest_display_log", table, "display_log")


def ingest_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-view log, unchanged, written as a table."""
    return persist_table(spark, "ingest_page_views",
                         read_table(spark, data_dir, "page_view_log"), "page_view_log")


def ingest_doc_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document metadata with one row per document, written as a table."""
    table = ingest.unique_doc_meta(read_table(spark, data_dir, "doc_meta"))
    return persist_table(spark, "ingest_doc_meta", table, "doc_meta")


def ad_catalog_table(spark: SparkSession, path: str) -> MergeTable:
    """The ad dimension: one catalogue row per ad."""
    return MergeTable(spark, path, SCHEMAS["promoted_ads"], "ad_id")


def merge_ad_catalog_batch(table: MergeTable, batch: DataFrame, batch_id: str) -> DataFrame:
    """Upsert a batch of catalogue rows; re-merging a batch changes nothing."""
    return table.merge(batch, batch_id, ingest.merge_catalog)


def ad_counts_table(spark: SparkSession, path: str) -> MergeTable:
    """The per-ad impressions and clicks table."""
    return MergeTable(spark, path, AD_COUNTS_SCHEMA, "ad_id")


def merge_ad_counts_batch(table: MergeTable, batch: DataFrame, batch_id: str) -> DataFrame:
    """Add a batch of impression rows to the per-ad counts, at most once."""
    return table.merge(ingest.batch_ad_counts(batch), batch_id, ingest.merge_ad_counts)


def reader_summaries_table(spark: SparkSession, path: str) -> MergeTable:
    """One small summary of the readers per day of the page-view log."""
    return MergeTable(spark, path, READER_SUMMARIES_SCHEMA, "day")


def merge_page_views_batch(table: MergeTable, batch: DataFrame, batch_id: str) -> DataFrame:
    """Add a batch of page views to the days' summaries, late rows included.

    ``sketches.returning_readers`` answers from the summaries; the page views are
    not read again.
    """
    return table.merge(sketches.reader_summaries(batch), batch_id, sketches.merge_reader_summaries)
