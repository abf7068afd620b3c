"""Where jobs keep intermediate and output tables.

Jobs that write (snapshots, quarantines, streaming checkpoints) or cut a long
lineage need a folder every executor can reach.  That folder is the one the
cluster names in ``spark.checkpoint.dir``; it is read from the session and
never invented here, because a machine-local folder is invisible to the
other executors.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


class WorkDirUnset(RuntimeError):
    pass


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkDirUnset(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs write their snapshots and checkpoints below it"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the
    SparkContext does not know it yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "lineage"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return os.path.join(work_root(spark), job, f"run-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a plan would otherwise grow with every iteration of a loop or
    where two later steps must see exactly the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_round(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and return that table.

    For loops with many rounds: a checkpoint keeps the planner's estimate of
    its size, which joins multiply from round to round until planning stalls;
    a table is as large as its files."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for several jobs that would each compute it again.

    The first one leaves its rows, partitioned as they are, on the executors'
    disks; they are dropped at the end of the block."""
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()
