from types import SimpleNamespace

import pytest

from groundswell.plans.reuse import materialize
from groundswell.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    session_settings,
    new_work_dir,
)


def mock_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.example", "local-cluster[2,1,1024]"]
)
def test_new_work_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_work_dir(mock_session_without_checkpoint_dir(master), "step")


def test_new_work_dir_is_unique_per_call_in_local_mode():
    session = mock_session_without_checkpoint_dir("local[2]")
    assert new_work_dir(session, "step") != new_work_dir(session, "step")


def test_session_settings_are_restored_after_failure(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "test.unset": "1"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("test.unset", None),
    ) == ("8", None)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(5).count())
        )
    assert row_counts == [5]
