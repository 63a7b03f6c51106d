from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tillhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(checkpoint_dir in path for path in written_files)


def test_cleanup_removes_only_folders_created_inside_context(spark):
    outer_dir = create_scratch_folder(spark, "lasting")
    with short_lived_scratch(spark):
        scoped_dir = create_scratch_folder(spark, "passing")
        assert Path(scoped_dir).exists()
    assert Path(outer_dir).exists() and not Path(scoped_dir).exists()


def session_without_shared_folder(master):
    session = MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session_without_shared_folder("yarn"), "step")


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    create_scratch_folder(session, "step")
    (temp_dir,) = tmp_path.iterdir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(temp_dir))
