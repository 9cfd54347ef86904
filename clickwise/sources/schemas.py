"""Declared schemas of the five click-log tables.

Every column is nullable: the source enforces nothing, and the operators
decide themselves which NULLs make a row unusable.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


IMPRESSIONS = _schema(
    ("display_id", LongType()),
    ("ad_id", LongType()),
    ("clicked", IntegerType()),
)

DISPLAY_LOG = _schema(
    ("display_id", LongType()),
    ("uuid", StringType()),
    ("document_id", LongType()),
    ("event_time", TimestampType()),
    ("platform", IntegerType()),
    ("geo_location", StringType()),
)

PROMOTED_ADS = _schema(
    ("ad_id", LongType()),
    ("document_id", LongType()),
    ("campaign_id", LongType()),
    ("advertiser_id", LongType()),
)

DOC_META = _schema(
    ("document_id", LongType()),
    ("source_id", LongType()),
    ("publisher_id", LongType()),
    ("publish_time", TimestampType()),
)

PAGE_VIEW_LOG = _schema(
    ("uuid", StringType()),
    ("document_id", LongType()),
    ("view_time", TimestampType()),
    ("platform", IntegerType()),
    ("geo_location", StringType()),
    ("traffic_source", IntegerType()),
)

SCHEMAS = {
    "impressions": IMPRESSIONS,
    "display_log": DISPLAY_LOG,
    "promoted_ads": PROMOTED_ADS,
    "doc_meta": DOC_META,
    "page_view_log": PAGE_VIEW_LOG,
}
