from types import SimpleNamespace

import pytest

from tillstream import scratch
from tillstream.concurrency import run_concurrently
from tillstream.sinks.database import Database


def session(master, conf):
    """Return a SparkSession stub with only the attributes needed to resolve the scratch directory."""
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_configured_directory_is_used_for_checkpoints():
    spark = session("yarn", {scratch.CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert scratch.new_scratch_path(spark).startswith("hdfs:///shared/tillstream-")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_local_mode_reuses_default_directory_when_unconfigured(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = session("local[2]", {})
    assert scratch.get_shared_dir(spark) == scratch.get_shared_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url(master):
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_dir(session(master, {}))
    with pytest.raises(ValueError, match="spark.jdbc.url"):
        Database.from_settings_or_embedded(session(master, {}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
