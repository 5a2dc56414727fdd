"""Tests for working directories and small-file I/O."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from siftline import storage

_MISSING_CONFIG_SCRIPT = """
from pyspark.sql import SparkSession
from siftline import storage

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get(storage.SHARED_FOLDER_SETTING, None) is None
folder = storage.shared_folder(spark)
assert storage.exists(spark, folder) and storage.shared_folder(spark) == folder
"""


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_local_mode_creates_and_reuses_temp_directory(monkeypatch, tmp_path):
    monkeypatch.setenv("SPARK_CONF_DIR", str(tmp_path))
    monkeypatch.setenv("TMPDIR", str(tmp_path))
    command = [sys.executable, "-c", _MISSING_CONFIG_SCRIPT]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=120)


def test_snapshot_removes_only_its_own_directory_on_error(spark):
    shared_dir = Path(storage.shared_folder(spark))
    entries_before = set(shared_dir.iterdir())
    with pytest.raises(KeyError), storage.snapshot(spark.range(3)) as df:
        assert df.count() == 3 and len(set(shared_dir.iterdir()) - entries_before) == 1
        raise KeyError
    assert set(shared_dir.iterdir()) == entries_before


def test_failed_write_preserves_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    storage.write_file(spark, path, "größe\nzwei")
    with pytest.raises(Py4JJavaError):
        storage.write_file(
            spark, path, "later", followed_by=[str(tmp_path / "missing")]
        )
    assert storage.read_text(spark, path) == "größe\nzwei"
    assert storage.read_first_line(spark, path) == "größe"
    assert list(storage.list_folder(spark, str(tmp_path))) == ["note.txt"]
