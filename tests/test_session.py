"""The shared folder comes from the session; only local mode gets a private one."""

from __future__ import annotations

import pytest

from faregrid.session import local_path, new_run_dir, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A made-up stand-in exposing only what ``shared_dir`` reads."""

    def __init__(self, configured, master):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    session = _Session("hdfs:///shared/ckpt/", "yarn")
    assert shared_dir(session) == "hdfs:///shared/ckpt"
    assert new_run_dir(session, "job").startswith("hdfs:///shared/ckpt/faregrid/job-")


def test_local_mode_without_setting_gets_a_private_folder():
    session = _Session(None, "local[2]")
    folder = shared_dir(session)
    assert session.sparkContext.getCheckpointDir() == folder
    assert shared_dir(session) == folder


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, "yarn"))


def test_local_path():
    assert local_path("file:/tmp/a") == "/tmp/a"
    assert local_path("file:///tmp/a") == "/tmp/a"
    assert local_path("s3a://bucket/a") is None
