"""The shared checkpoint folder: taken from the session, private only for local sessions."""

from types import SimpleNamespace

import pytest

from edgebook.session import checkpoint_root


class _Context:
    """A stand-in for a SparkContext that records the folder it is given."""

    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def _session(master, conf_dir=None, context_dir=None):
    conf = SimpleNamespace(get=lambda key, default=None: conf_dir if key == "spark.checkpoint.dir" else default)
    return SimpleNamespace(conf=conf, sparkContext=_Context(master, context_dir))


def test_configured_folder_wins():
    assert checkpoint_root(_session("spark://cluster:7077", conf_dir="hdfs://shared/ck/")) == "hdfs://shared/ck"
    assert checkpoint_root(_session("yarn", context_dir="s3a://bucket/ck")) == "s3a://bucket/ck"


def test_cluster_without_a_shared_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_session("spark://cluster:7077"))


def test_local_session_gets_a_private_folder():
    s = _session("local[2]")
    root = checkpoint_root(s)
    assert root and s.sparkContext.folder == root
