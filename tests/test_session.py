"""Where intermediate data goes, and what may be removed."""

from types import SimpleNamespace

import pytest

from basketlake.session import checkpoint_root, remove_scratch, scratch_location


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_only_own_scratch_folders_are_removed(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/kept")
    with pytest.raises(ValueError):
        remove_scratch(spark, f"{scratch_dir}/kept")
    own = scratch_location(spark, "test")
    spark.range(3).write.parquet(own)
    remove_scratch(spark, own)
    assert spark.read.parquet(f"{scratch_dir}/kept").count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(own)
