from unittest import mock

import pytest

from kerbline import workspace


def make_session(master, checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared/")
    first, second = (workspace.new_scratch_path(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/kerbline/job-") and first != second
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_session("yarn", None))


def test_run_concurrently_propagates_action_failure(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(3).count, spark.range(5).count]
    ) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
