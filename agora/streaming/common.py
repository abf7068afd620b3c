"""Pieces shared by the streaming jobs.

Sources: a table folder (new files are new arrivals) or a single Parquet
file, read with Structured Streaming's file source and the declared schema.

Sinks: every micro-batch writes its rows into its own folder through
``commit_table``, so a batch replayed after a failure finds its folder
committed and writes nothing twice; a ``BatchLog`` reads back the committed
batches only.  Together with the query checkpoint this gives exactly-once
results on restart.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from agora.schema import TableSpec
from agora.sources.snapshots import _fs_path, commit_table, committed_path, file_signatures, path_exists
from agora.sources.work import work_root

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_FILES_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("signature", T.StringType())])
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_path(path: str) -> str:
    """The file source needs a folder or a glob; a single file becomes a
    glob matching only itself."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def files_of(spark: SparkSession, sources: list[str]) -> dict[str, str]:
    """Name, length and time of every file of the sources, by its name."""
    paths = [p for source in sources for p in spark.read.schema("id bigint").parquet(source).inputFiles()]
    return {signature.rsplit(":", 2)[0]: signature for signature in file_signatures(spark, paths)}


def stream_dir(spark: SparkSession, job: str, *sources: str, tables: tuple[str, ...] = ()) -> str:
    """Where a stream over ``sources`` keeps its checkpoint and its output,
    below ``<spark.checkpoint.dir>/streams``.

    A rerun resumes there and reads only new files.  Spark skips every file
    that it has read, by name, so their lengths and times are noted here: once
    one of them has been replaced or removed, the stream starts afresh in a
    new folder and counts what is there now.  It also does when any of
    ``tables`` changes, on whose rows earlier output depends."""
    fixed = sorted(files_of(spark, list(tables)).values()) if tables else []
    name = hashlib.sha256("\n".join([*sources, *fixed]).encode()).hexdigest()[:16]
    home = os.path.join(work_root(spark), "streams", f"{job}-{name}")
    now = files_of(spark, list(sources))
    start = 0
    while path_exists(spark, os.path.join(home, str(start + 1))):
        start += 1
    noted = BatchLog(spark, os.path.join(home, str(start), "files"), _FILES_SCHEMA)
    rows = noted.read().collect()
    if any(now.get(r.name) != r.signature for r in rows):
        noted, rows = BatchLog(spark, os.path.join(home, str(start + 1), "files"), _FILES_SCHEMA), []
    new = [(name, signature) for name, signature in now.items() if name not in {r.name for r in rows}]
    if new:
        # Before they are read, so that a run that breaks off has noted them.
        noted.write(spark.createDataFrame(new, _FILES_SCHEMA).coalesce(1), max((r.batch_id for r in rows), default=-1) + 1)
    return os.path.dirname(noted.folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising a
    failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def drain(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a stream over all that has arrived since its checkpoint.

    De-duplication remembers every key it has seen, so the state is kept in
    RocksDB, on disk, and not in executor memory, unless the session names a
    state store of its own.  A query reads the setting when it starts."""
    chosen = spark.conf.get(STATE_STORE, None)
    if not chosen:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if not chosen:
            spark.conf.unset(STATE_STORE)
    run_available(query)


class BatchLog:
    """A table written one committed folder per micro-batch.

    Rows carry ``batch_id``; readers see only committed batches.  Once many
    have gathered, ``compact`` writes them as one, which readers then take in
    their place."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark = spark
        self.folder = folder
        self.schema = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        commit_table(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), self.folder, f"b{batch_id:012d}")

    def _committed(self) -> dict[str, str]:
        """Folders of the latest compacted table and of all later batches."""
        if not path_exists(self.spark, self.folder):
            return {}
        fs, p = _fs_path(self.spark, self.folder)
        names = sorted({s.getPath().getName().split(".")[0] for s in fs.listStatus(p)}, reverse=True)
        found: dict[str, str] = {}
        for name in (n for n in names if n.startswith("m")):
            if done := committed_path(self.spark, self.folder, name):
                found[name] = done
                break
        last = next(iter(found), "m")[1:]
        batches = {n: committed_path(self.spark, self.folder, n) for n in names if n.startswith("b") and n[1:] > last}
        return found | {n: path for n, path in batches.items() if path}

    def read(self) -> DataFrame:
        paths = list(self._committed().values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def compact(self, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows, batches: int = 16) -> None:
        """Write all rows as one table, after ``merge``, if more than
        ``batches`` folders hold them.  No batch may be running."""
        found = self._committed()
        if len(found) > batches:
            rows = merge(self.read()).select(self.schema.names)
            commit_table(rows, self.folder, "m" + max(n[1:] for n in found))


def add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of a log of changes to counts."""
    counts = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in counts), F.max("batch_id").alias("batch_id"))
