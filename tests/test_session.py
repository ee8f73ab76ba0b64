"""Tests that intermediate results are stored in the directory shared by all executors."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from casewatch.errors import BusinessError
from casewatch.session import materialize, get_shared_dir, staging


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_staged_tables_are_deleted_on_context_exit(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    with staging(spark) as stage:
        assert stage(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before


def test_materialized_df_is_checkpointed_and_survives_input_deletion(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    with staging(spark) as stage:
        df = materialize(stage(spark.range(3)))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(BusinessError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_shared_dir(master))


def test_get_shared_dir_falls_back_to_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_dir("local[2]")
    shared_dir = get_shared_dir(session)
    assert Path(shared_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
