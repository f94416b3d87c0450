import threading
from pathlib import Path
from unittest.mock import Mock

import pytest

from tollgauge import workspace


def session_without_setting(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_generated_output_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.CHECKPOINT_DIR_KEY, str(tmp_path))
    paths = {workspace.generate_output_path(session, "audit") for _ in range(2)}
    assert len(paths) == 2 and all(
        Path(path).is_relative_to(tmp_path) for path in paths
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session_without_setting(master))


def test_local_mode_falls_back_to_temp_dir():
    session = session_without_setting("local[2]")
    shared_dir = workspace.get_shared_dir(session)
    assert Path(shared_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def action(result):
        barrier.wait()
        return result

    assert workspace.run_concurrently(
        spark, lambda: action("a"), lambda: action("b")
    ) == ["a", "b"]


def test_exception_is_raised_only_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
