from pathlib import Path
from types import SimpleNamespace

import pytest

from clickloom.runtime import files
from clickloom.runtime.parallel import run_concurrently
from clickloom.runtime.scratch import ScratchFolder, shared_folder


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        assert scratch.path.startswith(shared_folder(spark))
    assert not files.exists(spark, scratch.path)
    assert files.exists(spark, shared_folder(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_gets_default_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert shared_folder(session) == shared_folder(session) == checkpoint_dirs[1]
    assert (
        shared_folder(
            SimpleNamespace(sparkContext=context, conf={"spark.checkpoint.dir": "set"})
        )
        == "set"
    )


def test_managed_folder_cleanup_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    with files.ManagedFolder(spark, str(tmp_path), "work") as folder:
        Path(folder.child("ours")).write_text("gone")
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_json(spark, path, {"é": [1.5]})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"é": [1.5]}
    assert files.list_names(spark, str(tmp_path)) == ["note.json"]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(2).count]) == [
        3,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
