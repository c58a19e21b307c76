"""Session helpers: cluster sizing and the shared work folder."""

from ipmlens.session import RECOMMENDED_CONF, checkpoint_root, cluster_conf, work_dir


def test_cluster_conf_scales_with_input():
    small = cluster_conf(1 << 20, cores=8)
    big = cluster_conf(100 * (1 << 40), cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (128 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == "128m"


def test_recommended_conf_keeps_adaptive_execution_and_ui_off():
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert RECOMMENDED_CONF["spark.ui.enabled"] == "false"


def test_work_folders_live_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
