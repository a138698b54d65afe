import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from sessionflow import runtime


def test_work_path_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_work_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_space_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "kept.txt").touch()
    with runtime.Scratch(spark, "job", parent=str(tmp_path)) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert Path(scratch.path).exists()
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_package_is_shipped_once_via_shared_root(spark):
    for _ in range(2):
        runtime.ship_package(spark)
    (archive,) = Path(runtime.get_shared_root(spark)).glob("sessionflow-*.zip")
    assert "sessionflow/runtime.py" in zipfile.ZipFile(archive).namelist()
    assert [
        path for path in spark.sparkContext.listFiles if path.endswith(archive.name)
    ]


def test_settings_are_restored_on_exit(spark):
    with runtime.settings(
        spark, {"spark.sql.shuffle.partitions": 3, "sessionflow.flag": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("sessionflow.flag", None) is None
