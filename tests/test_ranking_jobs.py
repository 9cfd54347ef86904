"""The smoothed-CTR ranking jobs against their SQL statements."""

from __future__ import annotations

import pytest

from clickwise.plans import ranking_jobs
from clickwise.plans.sql import statement
from tests.oracle import assert_matches

JOBS = [
    "sample_displays",
    "holdout_displays",
    "train_display_keys",
    "split_train_valid",
    "ad_counts",
    "smoothed_ctr",
    "evaluate_ctr_ranking",
    "evaluate_ctr_ranking_sampled",
    "display_ap",
    "rank_validation_displays",
    "top_ads_per_display",
    "relevance_lists",
    "display_items",
]


@pytest.mark.parametrize("name", ["evaluate_ctr_ranking", "display_ap", "smoothed_ctr"])
def test_job_matches_sql_at_sf001(spark, sf001, name):
    assert_matches(getattr(ranking_jobs, name)(spark, sf001), sf001, statement(name))


def test_reg_below_zero_is_rejected(spark, sf0001):
    with pytest.raises(ValueError):
        ranking_jobs.evaluate_ctr_ranking(spark, sf0001, reg=-1)
