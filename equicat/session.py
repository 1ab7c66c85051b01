"""Session-level helpers: working folders and staged tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="equicat-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new, unique folder under the checkpoint root for one run of a
    job. Spark creates it with the first write."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


_staged: list[str] = []


def staged_tables() -> int:
    """How many intermediate tables :func:`stage` has written in this process and not
    dropped. Pass it to :func:`drop_staged` later to drop only those that came after."""
    return len(_staged)


def drop_staged(spark: SparkSession, since: int = 0, but_last: bool = False) -> int:
    """Delete the intermediate tables that :func:`stage` has written in this process,
    and return their number. Call it when the results of all jobs are saved: DataFrames
    that were built on these tables can't be read afterwards.

    A job can clean up after itself: with ``since``, the result of :func:`staged_tables`
    at its start, only later tables go, and with ``but_last`` the newest one stays."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    end = len(_staged) - 1 if but_last else len(_staged)
    paths, _staged[since:end] = _staged[since:end], []
    for name in paths:
        path = jvm.org.apache.hadoop.fs.Path(name)
        path.getFileSystem(conf).delete(path, True)
    return len(paths)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the checkpoint
    root and read it back.

    Used between the stages of long jobs: it cuts the lineage (a lost
    executor does not replay earlier stages), keeps plans small, and gives
    the next stage real sizes for its join decisions. The tables stay until
    :func:`drop_staged` is called.
    """
    path = run_folder(df.sparkSession, purpose)
    _staged.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that hold a completed write
    (a ``_SUCCESS`` marker); empty when ``path`` does not exist. Works on any
    file system the session's Hadoop configuration can reach."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            names.append(st.getPath().getName())
    return sorted(names)


def write_keyed_table(df: DataFrame, purpose: str, key: str) -> DataFrame:
    """Write ``df`` as a table range-partitioned and sorted by ``key`` in a
    new folder under the checkpoint root, and read it back. Files then hold
    disjoint key ranges, so lookups by key prune files by their statistics."""
    path = run_folder(df.sparkSession, purpose)
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
