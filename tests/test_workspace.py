"""Test intermediate result storage, session configuration and concurrent actions."""

from unittest import mock

import pytest

from martline import workspace
from martline.session import JOB_SETTINGS, job_settings


def make_cluster_session(settings):
    session = mock.Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_temp_path(session, "work").startswith(
        "hdfs:///shared/martline/work-"
    )


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_cluster_session({}))


def test_materialized_dataframe_is_read_from_shared_dir(spark):
    df = workspace.materialized(spark.range(10))
    shared_dir = workspace.get_shared_dir(spark).removeprefix("file:")
    assert df.count() == 10
    assert df.inputFiles() and all(shared_dir in file for file in df.inputFiles())


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_job_settings_respect_session_overrides_and_are_reverted_on_exit(spark):
    session = spark.newSession()
    overridden_key, unset_key, *_ = JOB_SETTINGS
    session.conf.set(overridden_key, "false")
    with job_settings(session):
        assert (
            session.conf.get(overridden_key) == "false" != JOB_SETTINGS[overridden_key]
        )
        assert session.conf.get(unset_key) == JOB_SETTINGS[unset_key]
    assert session.conf.get(unset_key, None) is None
