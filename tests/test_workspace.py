"""Removing intermediate tables."""

import os
import subprocess
import sys

from fareflow import workspace


def test_only_stages_of_this_process_are_removed(spark):
    workspace.remove_stages(spark)
    layer = workspace.run_folder(spark, "layer")
    spark.range(3).write.parquet(layer)
    stage = workspace.materialize(spark.range(5), "stage")
    folder = os.path.dirname(stage.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    assert workspace.remove_stages(spark) == 1
    assert not os.path.exists(folder)
    assert spark.read.parquet(layer).count() == 3
    assert workspace.remove_stages(spark) == 0


PLAIN_SESSION = """
import sys
from pyspark.sql import SparkSession
from fareflow.plans import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
assert jobs.bronze_standard(spark, sys.argv[1]).count() > 0
assert spark.range(3).checkpoint().count() == 3
"""


def test_local_session_without_a_shared_folder_stores_tables(data_root, tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    subprocess.run([sys.executable, "-c", PLAIN_SESSION, f"{data_root}/sf0.001"], env=env, cwd=tmp_path, check=True)
