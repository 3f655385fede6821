"""Where intermediate tables are kept."""

from types import SimpleNamespace

import pytest

from shopkeep.session import checkpoint_root


def test_a_cluster_needs_a_shared_folder():
    unset = SimpleNamespace(get=lambda name, default=None: default, set=lambda name, value: None)
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: unset)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf=unset))


def test_a_set_folder_is_used(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getCheckpointDir().removeprefix("file:")
