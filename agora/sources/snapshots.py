"""Writing tables as new, never-overwritten snapshot folders.

Parquet folders cannot be updated in place, and overwriting a folder that
the plan itself reads deletes the input before it is read.  Every write
therefore goes to a new folder with Spark's ``errorifexists`` mode, and a
table counts as written only once Spark's committer has left its
``_SUCCESS`` marker.

Reruns are idempotent: a snapshot folder is named from a fingerprint of the
input files, a table already committed there is reused as it is, and a
folder left half-written by a stopped run is left untouched while the table
is written again beside it (``<name>.1``, ``<name>.2``, ...).  The jobs are
deterministic, so a rerun writes the same rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from agora.sources.work import work_root


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def file_signatures(spark: SparkSession, paths: list[str]) -> list[str]:
    """Name, length and modification time of each file; asks the storage once
    for each folder, however many files it holds."""
    found = []
    for folder in sorted({os.path.dirname(p) for p in paths}):
        names = {os.path.basename(p) for p in paths if os.path.dirname(p) == folder}
        fs, p = _fs_path(spark, folder)
        for status in fs.listStatus(p):
            if status.getPath().toUri().getRawPath().rpartition("/")[2] in names:
                found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(found)


def fingerprint(spark: SparkSession, frames: dict[str, DataFrame], salt: str = "") -> str:
    """A short hash of the files behind ``frames``."""
    h = hashlib.sha256(salt.encode())
    for name in sorted(frames):
        h.update(name.encode())
        for signature in file_signatures(spark, list(frames[name].inputFiles())):
            h.update(signature.encode())
    return h.hexdigest()[:16]


def snapshot_dir(spark: SparkSession, job: str, frames: dict[str, DataFrame], salt: str = "") -> str:
    """``<spark.checkpoint.dir>/snapshots/<job>-<fingerprint of inputs>``."""
    return os.path.join(work_root(spark), "snapshots", f"{job}-{fingerprint(spark, frames, salt)}")


def committed_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """The committed copy of table ``name`` in ``folder``, if any."""
    k = 0
    while True:
        path = os.path.join(folder, name if k == 0 else f"{name}.{k}")
        if not path_exists(spark, path):
            return None
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return path
        k += 1


def commit_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` of snapshot ``folder`` unless it is
    already committed there, and return the committed table."""
    spark = df.sparkSession
    done = committed_path(spark, folder, name)
    if done is None:
        k = 0
        while path_exists(spark, os.path.join(folder, name if k == 0 else f"{name}.{k}")):
            k += 1
        done = os.path.join(folder, name if k == 0 else f"{name}.{k}")
        df.write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)
