"""Tests for checkpoint directory and default output path resolution."""

from unittest.mock import Mock

import pytest

from demandcast.workspace import (
    map_concurrently,
    resolve_output_path,
    get_shared_folder,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///checkpoints")
    assert get_shared_folder(session) == "hdfs:///checkpoints"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///checkpoints")


def test_local_session_gets_default_checkpoint_dir():
    session = make_mock_session("local[2]", None)
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_default_output_paths_are_unique(spark):
    first_path, second_path = (
        resolve_output_path(spark, None, "forecast") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(get_shared_folder(spark))
    assert (
        resolve_output_path(spark, "hdfs:///out", "forecast") == "hdfs:///out/forecast"
    )


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [5, 1, 3]
    ) == [5, 1, 3]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
