"""Test that scratch data goes to the session's shared folder and cleanup deletes only that data."""

from unittest.mock import Mock

import pytest

from saldo.sources.files import HadoopFileSystem
from saldo.sources.scratch import Scratch, get_shared_folder


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_shared_folder_is_read_from_session_config():
    assert get_shared_folder(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session(master))


def test_scratch_space_is_cleaned_up_on_context_exit(spark):
    with Scratch(spark) as scratch:
        (path,) = scratch.store(spark.range(0, 3, numPartitions=1)).inputFiles()
        assert get_shared_folder(spark) in path
    assert not HadoopFileSystem(spark).exists(path)
    assert HadoopFileSystem(spark).exists(get_shared_folder(spark))


def test_new_folder_raises_if_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        HadoopFileSystem(spark).new_folder(str(tmp_path))
