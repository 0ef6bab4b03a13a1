"""Session-level helpers: shared scratch space for checkpoints and stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state between runs write below this
    folder, because every executor can reach it.  On a cluster a missing
    setting is an error: a machine-local fallback would lose data when an
    executor dies.  A session in local mode runs all executors on this
    machine, so there a fresh temporary folder is shared by all of them and
    is set as the session's checkpoint folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cooccur-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder, for one run's output."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder as a compressed table and drop its lineage.

    Used between the levels of iterative jobs so that plans do not grow with
    the number of iterations and a lost executor does not force a recompute
    from the first level.
    """
    return store_table(df, "step")


def store_table(df: DataFrame, purpose: str, partition_key: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder of the shared folder and read it back.

    With ``partition_key`` the rows are hash-distributed by that column before
    the write, so each file holds all rows of its keys.
    """
    path = fresh_dir(df.sparkSession, purpose)
    out = df.repartition(partition_key) if partition_key else df
    out.write.parquet(path)
    return df.sparkSession.read.parquet(path)
