"""The shared work folder: read from the session, never a machine-local folder on a cluster."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from linkmart.session import CHECKPOINT_CONF, shared_dir


class _NoDir:
    def isDefined(self) -> bool:
        return False


def _session(master: str, conf: dict) -> SimpleNamespace:
    """A stand-in for a session with no checkpoint folder, on the given master."""
    jsc = SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=_NoDir))
    context = SimpleNamespace(master=master, _jsc=jsc, setCheckpointDir=lambda path: None)
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default), set=conf.__setitem__),
        sparkContext=context,
    )


# The master URLs and the storage path below are made up for the test.
def test_cluster_session_without_a_folder_is_refused():
    with pytest.raises(ValueError):
        shared_dir(_session("spark://cluster:7077", {}))


def test_cluster_session_uses_its_setting():
    assert shared_dir(_session("yarn", {CHECKPOINT_CONF: "hdfs://nn/shared/work/"})) == "hdfs://nn/shared/work"


def test_local_session_gets_a_fresh_folder():
    assert os.path.isdir(shared_dir(_session("local[2]", {})))


def test_real_session_keeps_its_setting(spark):
    assert shared_dir(spark) == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
