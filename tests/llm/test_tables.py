"""Where intermediate tables go."""

from types import SimpleNamespace

import pytest

from tillwise.llm import tables


def _session(master):
    """As much of a session as the folder depends on, without a checkpoint folder."""
    unset = SimpleNamespace(isDefined=lambda: False)
    context = SimpleNamespace(master=master, _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getCheckpointDir=lambda: unset)))
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)


def test_a_cluster_must_name_its_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        tables.shared_folder(_session("spark://host:7077"))
    assert tables.shared_folder(_session("local[2]")) == tables.shared_folder(_session("local[8]"))
