"""Session helpers: where jobs keep their intermediate and scratch data.

Jobs that cut lineage or stage output use the shared folder named by
spark.checkpoint.dir, so that work survives the loss of an executor. The
setting is read from the session; a caller (for example a test) sets it
when the cluster does not.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the session (spark.checkpoint.dir or the context's checkpoint
    folder). When neither is set and Spark runs in local mode, every task
    runs on this machine, so a fresh local folder is shared by all of them
    and is set as the session's checkpoint folder. On a cluster an unset
    folder is an error: a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and sc.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="placeloom-checkpoints-")
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return d.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/placeloom-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint folder (reliable, not
    executor-local), so later stages do not recompute its whole plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once as Parquet in the shared folder and return it reread.

    Later stages then neither recompute it nor depend on the executors that
    made it, and Spark knows its size when it chooses a join.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
