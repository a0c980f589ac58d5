"""The scratch area: a new path under the session's checkpoint folder on every call."""

from unittest.mock import MagicMock

import pytest

from isobar.session import checkpoint_root, scratch_path


def test_scratch_paths_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/isobar/x-") and b.startswith(root + "/isobar/x-")


def test_a_cluster_needs_a_shared_scratch_folder():
    session = MagicMock()
    session.conf.get.return_value = session.sparkContext.getConf.return_value.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        session.sparkContext.master = master
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session)
