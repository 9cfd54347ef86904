"""Readers for headered CSV exports of the click-log tables.

A row with the wrong number of fields is dropped, and a value that does
not parse as its column's type becomes NULL (``try_cast``), so one bad
value never fails a job.  Columns are picked by header name, since the
column order of an export is not fixed; a column missing from the header
reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.sources.schemas import SCHEMAS

# Header names of the CSV exports that differ from the table's column names.
CSV_COLUMN_NAMES = {
    "display_log": {"event_time": "timestamp"},
    "page_view_log": {"view_time": "timestamp"},
}


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """All columns as strings; rows with a wrong field count are dropped.

    Spark's CSV column pruning would let a short or long row through when
    a query reads only some columns, so it is switched off for the session
    before the read.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    return spark.read.csv(path, header=True, mode="DROPMALFORMED")


def read_csv_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A CSV export read into the table's declared schema."""
    raw = csv_scan(spark, path)
    renames = CSV_COLUMN_NAMES.get(table, {})
    columns = []
    for field in SCHEMAS[table].fields:
        source = renames.get(field.name, field.name)
        if source in raw.columns:
            value = F.col(f"`{source}`").try_cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return raw.select(*columns)
