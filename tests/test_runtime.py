"""Test the shared checkpoint directory, temporary config overrides and concurrent actions."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from wearline.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    materialize,
    settings,
    get_shared_dir,
)


def mock_cluster_session(conf: dict, checkpoint_dir: str | None = None) -> Mock:
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": checkpoint_dir})
    return Mock(sparkContext=context, conf=conf)


@pytest.mark.parametrize("in_use", [None, "file:/somewhere/else/1f"])
def test_cluster_uses_configured_checkpoint_dir(in_use):
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}, in_use)
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(mock_cluster_session({}))


def test_materialize_writes_checkpoint_to_shared_dir(spark):
    checkpoint_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints


def test_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.wearline.unset": "x"}
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_failed_action_does_not_cancel_other_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(2).count())], 1
        )
    assert results == [2]
