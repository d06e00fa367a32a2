"""Where jobs put their results, checkpoints and state when no location is given.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which a cluster points at shared
storage. Each run takes a fresh, uniquely named folder beneath it, so runs
never overwrite one another and nothing has to be deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class NoCheckpointDirError(RuntimeError):
    """The session names no checkpoint folder and is not local."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A local session without one gets a fresh temporary folder, as tests do;
    a cluster session must name shared storage in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise NoCheckpointDirError(
                "set spark.checkpoint.dir to a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder name for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written once under the checkpoint folder and read back.

    Unlike an eager checkpoint, which runs the plan again to write it, this computes
    the rows once. They survive the loss of executors.
    """
    path = run_folder(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
