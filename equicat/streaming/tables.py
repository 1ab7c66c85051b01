"""Stream sources and keyed tables maintained from micro-batches.

A keyed table is merge-on-read: each micro-batch writes only its changed
rows, tagged with the batch id, to ``delta/batch-<id>``; readers keep, per
key, the row of the newest batch. Whenever ``compact_every`` batches have been written, the table
is compacted into ``base/v=<id>`` (the merged table as of that batch), and
readers then only merge deltas newer than the base. A batch's write cost is
proportional to the batch, not to the table. Replaying a batch after a
failure rewrites the same delta (and the same base) from the same inputs,
so the table never holds a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equicat.session import list_subfolders

VERSION = "v="
BATCH = "batch-"
BATCH_COL = "__batch"
COMPACT_EVERY = 20


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, in arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the completed versions under ``root``."""
    return sorted(int(n[len(VERSION):]) for n in list_subfolders(spark, root) if n.startswith(VERSION))


def applied_batches(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the batches already written to the keyed table under ``root``."""
    return sorted(int(n[len(BATCH):]) for n in list_subfolders(spark, f"{root}/delta") if n.startswith(BATCH))


def merged_view(
    spark: SparkSession, root: str, keys: list[str], upto: int | None = None, base_before: int | None = None
) -> DataFrame | None:
    """The keyed table as of batch ``upto`` (default: all batches): the
    newest base at or before it (or before ``base_before``) plus the newer
    deltas, newest row per key."""
    bases = [
        v
        for v in versions(spark, f"{root}/base")
        if (upto is None or v <= upto) and (base_before is None or v < base_before)
    ]
    base_id = bases[-1] if bases else None
    deltas = [b for b in applied_batches(spark, root) if (upto is None or b <= upto) and (base_id is None or b > base_id)]
    parts = []
    if base_id is not None:
        parts.append(spark.read.parquet(f"{root}/base/{VERSION}{base_id}"))
    if deltas:
        parts.append(spark.read.parquet(*[f"{root}/delta/{BATCH}{b}" for b in deltas]))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    if not deltas:
        return rows
    cols = [c for c in rows.columns if c not in keys and c != BATCH_COL]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(BATCH_COL, *cols), F.col(BATCH_COL)).alias("__r"))
    return newest.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in [BATCH_COL, *cols]])


def upsert_batch(
    spark: SparkSession, root: str, updates: DataFrame, keys: list[str], batch_id: int, compact_every: int = COMPACT_EVERY
) -> None:
    """Merge ``updates`` into the keyed table under ``root``: rows with a key
    in ``updates`` replace older rows of that key. Writes the batch's delta
    and, once ``compact_every`` batches follow the newest base, a compacted base."""
    updates.withColumn(BATCH_COL, F.lit(int(batch_id))).write.mode("overwrite").parquet(
        f"{root}/delta/{BATCH}{batch_id}"
    )
    newest = max((v for v in versions(spark, f"{root}/base") if v < batch_id), default=-1)
    if sum(newest < b <= batch_id for b in applied_batches(spark, root)) >= compact_every:
        merged = merged_view(spark, root, keys, upto=batch_id, base_before=batch_id)
        merged.write.mode("overwrite").parquet(f"{root}/base/{VERSION}{batch_id}")


def read_keyed_table(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current content of a keyed table (empty when nothing was written)."""
    merged = merged_view(spark, root, keys)
    if merged is None:
        return spark.createDataFrame([], schema)
    return merged.drop(BATCH_COL)
