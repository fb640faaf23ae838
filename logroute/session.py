"""Session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Options a job needs from its session.  AQE re-plans joins at run time (turning a
# small side into a broadcast and splitting skewed partitions of a hot device or
# user); ANSI mode stays on, so dirty input is only ever read with try_* functions.
# Streams keep their state on disk and store only what a batch changed.
JOB_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the options the jobs rely on to an existing session."""
    for key, value in JOB_OPTIONS.items():
        spark.conf.set(key, value)
    return spark


PARTITIONS = "spark.sql.shuffle.partitions"


def start_stream(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Starts a stream that deals its state and its batches' rows out to two partitions a core.

    Every partition of the state is opened and stored in every batch, however few rows it
    gets, and a stream's batches are never dealt out to fewer partitions when they are small.
    The session's own number is kept when it is less, and for all else that it runs; a stream
    that has begun keeps the number in its checkpoint.
    """
    asked = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(asked), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, asked)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, device state and intermediate tables of a run go below
    it.  Only when the session names none (a laptop or a test) is a fresh local
    folder taken and recorded in the session.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="logroute-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once below the checkpoint root, for plans that read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def numbered_files(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """The numbers of the files and folders in ``path`` named ``prefix`` and a number."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in store.listStatus(folder)] if store.exists(folder) else []
    return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of ``name`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/logroute/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def database_of(run: str) -> str:
    """Name of the catalog database that belongs to a folder of ``run_folder``."""
    job, number = run.rstrip("/").split("/")[-2:]
    return f"{job}_{number}"
