"""Reports, profiles and multi-scorer evaluations against their SQL."""

from __future__ import annotations

import pytest

from clickwise.plans import report_jobs
from clickwise.plans.sql import statement
from tests.oracle import assert_matches

JOBS = [
    "dataset_profile",
    "click_log_shape",
    "preview_impressions",
    "split_summary",
    "ctr_by_advertiser",
    "ctr_by_campaign",
    "ctr_by_publisher",
    "ctr_by_platform",
    "daily_ctr_trend",
    "document_display_ctr",
    "viewer_click_counts",
    "top_ads_by_impressions",
    "reg_sweep",
    "compare_rankers",
    "map_by_display_size",
    "ctr_by_geo_country",
    "evaluate_ctr_ranking_by_day",
    "evaluate_ctr_ranking_by_platform",
    "audit_references",
    "ctr_by_prior_exposures",
    "landing_page_visits",
    "enriched_impressions",
    "campaign_reach",
    "advertiser_audiences",
    "click_history_features",
]


@pytest.mark.parametrize("name", ["compare_rankers", "click_log_shape", "daily_ctr_trend",
                                  "campaign_reach", "advertiser_audiences", "click_history_features"])
def test_job_matches_sql_at_sf001(spark, sf001, name):
    assert_matches(getattr(report_jobs, name)(spark, sf001), sf001, statement(name))
