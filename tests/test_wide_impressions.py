"""The wide impression table."""

from __future__ import annotations

import re

from clickwise.operators.journeys import enriched_impressions
from clickwise.sources import SCHEMAS


def test_displays_join_last(spark):
    tables = [spark.createDataFrame([], SCHEMAS[name])
              for name in ("impressions", "display_log", "promoted_ads", "doc_meta")]
    plan = enriched_impressions(*tables)._jdf.queryExecution().analyzed().toString()
    last_join = re.search(r"Join LeftOuter, (.*)", plan).group(1)
    assert "display_id" in last_join and "ad_id" not in last_join
