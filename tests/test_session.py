"""The shared folder comes from the session, and run folders are fresh."""

from __future__ import annotations

from clickwise.session import RECOMMENDED_CONF, new_run_dir, shared_dir


def test_shared_dir_is_the_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_dirs_are_new_each_time(spark):
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(shared_dir(spark))


def test_recommended_settings_keep_adaptive_execution_on():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
