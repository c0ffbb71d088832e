from types import SimpleNamespace

import pytest

from tablekit.session import fresh_path, work_dir


def test_work_dir_is_stable_and_paths_are_fresh(spark):
    first = work_dir(spark)
    assert first and work_dir(spark) == first
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(first.rstrip("/"))


def test_sessions_carry_the_settings_jobs_rely_on(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.sparkContext.getConf().get("spark.ui.enabled") == "false"


def test_a_cluster_needs_a_shared_work_folder():
    def session(master, warehouse):
        settings = {"spark.sql.warehouse.dir": warehouse}
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: "set")
        return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=settings.get, set=settings.__setitem__))

    for warehouse in ("file:/opt/app/spark-warehouse", "/opt/app/spark-warehouse"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            work_dir(session("spark://head:7077", warehouse))
        assert "spark-warehouse/tablekit-" in work_dir(session("local[2]", warehouse))
    assert work_dir(session("yarn", "hdfs://store/warehouse")).startswith("hdfs://store/warehouse/tablekit-")
