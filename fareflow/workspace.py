"""Where jobs keep intermediate and stored tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder ``DataFrame.checkpoint`` uses), so
every executor can read what another wrote and a lost executor loses nothing.
Only a local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Intermediate tables that this process stored and hasn't removed.
_stages: list[str] = []


class WorkspaceError(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a private one.

    ``DataFrame.checkpoint`` writes under the same folder from then on.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise WorkspaceError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
            )
        # the session keeps the folder: a running one doesn't take the setting any more
        context.setCheckpointDir(tempfile.mkdtemp(prefix="fareflow-"))
        root = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/fareflow/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a new Parquet folder under the shared root and read it back.

    Cuts the lineage (later steps and recovery from a lost executor start from
    the stored rows) without carrying the original plan along, unlike
    ``DataFrame.checkpoint``, whose relation keeps the plan's inferred
    constraints — costly to derive for wide projections of parsed text.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    _stages.append(path)
    return spark.read.parquet(path)


def remove_stages(spark: SparkSession) -> int:
    """Delete the intermediate tables this process stored; return how many.

    Call it once the results are written: DataFrames built on those tables can't
    be read afterwards. Layers and published tables stay.
    """
    removed = 0
    while _stages:
        path = spark._jvm.org.apache.hadoop.fs.Path(_stages.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed
