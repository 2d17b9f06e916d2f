"""Session settings: the cluster profile and where jobs may write."""

import pytest

from qualiscope.session import checkpoint_root, cluster_conf


def test_cluster_profile_bounds_the_shuffle_partitions():
    assert cluster_conf(100)["spark.sql.shuffle.partitions"] == "2000"
    assert cluster_conf(1000)["spark.sql.shuffle.partitions"] == "4000"
    assert cluster_conf(100000)["spark.sql.shuffle.partitions"] == "400000"
    assert cluster_conf(100000, 50000)["spark.sql.shuffle.partitions"] == "50000"
    conf = cluster_conf(8000)
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == conf["spark.sql.shuffle.partitions"]
    assert int(conf["spark.sql.autoBroadcastJoinThreshold"]) == 64 * 1024 * 1024


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master, self._conf = master, _Conf(values)

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return None


class _Session:
    """A stand-in exposing only what checkpoint_root reads."""

    def __init__(self, master, values):
        self.sparkContext = _Context(master, values)
        self.conf = _Conf(values)


def test_cluster_sessions_must_name_a_shared_folder():
    with pytest.raises(ValueError):
        checkpoint_root(_Session("yarn", {}))
    assert checkpoint_root(_Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/work"})) == "hdfs:///shared/work"
