"""Table locations and the shared working folder."""

from __future__ import annotations

import os

import pytest

from quotecraft.sources.tables import checkpoint_root, scan_table, table_path


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = os.path.join(path, "ctx-id")


class _Session:
    """A stand-in exposing only what the folder lookup reads (made up for the test)."""

    def __init__(self, conf_dir, master, ctx_dir=None):
        self.conf, self.sparkContext = _Conf(conf_dir), _Context(master, ctx_dir)


def test_checkpoint_folder_comes_from_the_session():
    assert checkpoint_root(_Session("hdfs://cluster/shared/ck", "yarn")) == "hdfs://cluster/shared/ck"
    assert checkpoint_root(_Session(None, "yarn", "hdfs://cluster/ck/abc")) == "hdfs://cluster/ck"


def test_private_folder_only_in_local_mode():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None, "spark://cluster:7077"))
    s = _Session(None, "local[2]")
    first = checkpoint_root(s)
    assert os.path.isdir(first) and checkpoint_root(s) == first


def test_tables_resolve_as_files_or_folders(spark, tables, scratch_dir):
    root = os.path.join(tables, "sf0.001")
    assert table_path(root, "raw_coin").endswith("raw_coin.parquet")
    spark.read.parquet(table_path(root, "raw_coin")).write.parquet(os.path.join(scratch_dir, "raw_coin"))
    assert table_path(scratch_dir, "raw_coin") == os.path.join(scratch_dir, "raw_coin")
    assert scan_table(spark, scratch_dir, "raw_coin").count() == scan_table(spark, root, "raw_coin").count()
