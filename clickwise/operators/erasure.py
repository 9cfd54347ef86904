"""Erasing viewers from the stored logs on request.

The logs are stored in buckets (``MergeTable``), so an erasure rewrites only
the buckets that hold rows of the viewers.  Replaced files stay on disk, as the
library deletes nothing that it finds: ``MergeTable.replaced_folders`` lists
them, and the erasure is complete once their owner has removed them.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.sources.merge_table import MergeTable
from clickwise.sources.schemas import SCHEMAS
from clickwise.sources.sinks import persist_table

LOG_KEYS = {"impressions": "display_id", "display_log": "uuid", "page_view_log": "uuid"}


def stored_logs(spark: SparkSession, folder: str, buckets: int = 32) -> dict[str, MergeTable]:
    """The three logs that name viewers or their displays, as stored under ``folder``."""
    return {name: MergeTable(spark, f"{folder}/{name}", SCHEMAS[name], key, buckets)
            for name, key in LOG_KEYS.items()}


def append_rows(log: MergeTable, batch: DataFrame, batch_id: str) -> None:
    """Add a batch of log rows, repeats included; a batch id counts once."""
    log.merge(batch, batch_id, lambda current, new: current.unionByName(new))


def same_viewer(column: str = "uuid") -> Column:
    """A viewer id without the differences between the systems that write it:
    surrounding spaces and the case of A-Z."""
    return F.translate(F.trim(F.col(column)), string.ascii_uppercase, string.ascii_lowercase)


def _erase(log: MergeTable, keys: DataFrame) -> None:
    if not keys.isEmpty():
        log.merge(keys, f"erasure-{uuid.uuid4().hex}",
                  lambda current, gone: current.join(gone, log.key, "left_anti"))


def erase_viewers(spark: SparkSession, logs: dict[str, MergeTable], requests: DataFrame) -> DataFrame:
    """Remove the viewers in ``requests`` (uuid) from all logs, and their displays'
    impressions; returns (table_name, rows_before, rows_erased, rows_left).

    Impressions go first, while the display log still tells whose they are.
    So a run that stopped midway is completed by running it again, and a
    further run finds nothing left to erase.  Rows without a key stay.
    """
    wanted = requests.select(same_viewer().alias("viewer")).distinct()
    before = {name: log.read().count() for name, log in logs.items()}
    displays = logs["display_log"].read().withColumn("viewer", same_viewer()).join(
        wanted, "viewer", "left_semi")
    gone = {"impressions": logs["impressions"].read().join(displays, "display_id", "left_semi")}
    gone |= {name: logs[name].read().withColumn("viewer", same_viewer()).join(wanted, "viewer", "left_semi")
             for name in ("display_log", "page_view_log")}
    for name, rows in gone.items():
        _erase(logs[name], persist_table(spark, "erasure", rows.select(LOG_KEYS[name]).distinct()))
    left = {name: log.read().count() for name, log in logs.items()}
    return spark.createDataFrame([(name, before[name], before[name] - left[name], left[name]) for name in logs],
                                 "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
