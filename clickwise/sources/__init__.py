"""Readers and writers of the click-log tables."""

from clickwise.sources.schemas import SCHEMAS
from clickwise.sources.tables import (
    CsvFolder,
    load_display_log,
    load_doc_meta,
    load_impressions,
    load_page_view_log,
    load_promoted_ads,
    read_table,
    read_table_stream,
    table_path,
)

__all__ = [
    "CsvFolder",
    "SCHEMAS",
    "load_display_log",
    "load_doc_meta",
    "load_impressions",
    "load_page_view_log",
    "load_promoted_ads",
    "read_table",
    "read_table_stream",
    "table_path",
]
