"""Balanced shards whose equal texts stay together.

Documents are grouped by the hash of their text and the groups are ordered by
that hash. The order is cut into contiguous shards so that the largest shard is
as small as possible: a binary search finds the smallest capacity with which a
greedy pass still needs no more than the wanted number of shards, and the cuts
are then placed as evenly as that capacity allows. Because shards are ranges of
the hash, a document finds its shard by comparing its own hash with the cuts: no
join, and a text that fills a third of the table moves no rows.

Two summaries of fixed size reach the driver: the few largest groups, and the
group sizes added up to runs of at most 1/1024 of a shard. A run is never longer
than that unless it is one single group, so small tables are cut exactly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equicat.session import stage

HASH_BUCKETS = 4096
RUNS_PER_SHARD = 1024
ROWS_PER_CHUNK = 50_000


def own_shards(largest: list[int], total: int, shards: int) -> int:
    """How many of the largest groups (sizes, falling) need a shard of their
    own because they reach the mean of what is left."""
    alone = 0
    for size in largest:
        if shards - alone <= 1 or size * (shards - alone) < total:
            break
        total -= size
        alone += 1
    return alone


def minimax_cuts(ends: list[int], shards: int) -> list[int]:
    """Cut ordered sizes into at most ``shards`` contiguous parts with the
    smallest possible largest part.

    ``ends`` holds the running total after each atomic size. Returns the index
    of the last element of every part but the last one. Among the cuts that the
    smallest capacity allows, the one nearest to an even share is taken.
    """
    if not ends:
        return []

    def parts(capacity: int) -> int:
        n, start = 0, 0
        while start < ends[-1]:
            i = bisect_right(ends, start + capacity) - 1
            if i < 0 or ends[i] <= start:
                return shards + 1
            start, n = ends[i], n + 1
            if n > shards:
                break
        return n

    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if parts(mid) <= shards else (mid + 1, high)

    earliest = [ends[-1]]  # from the right: where each part may end at the earliest
    for _ in range(shards - 1):
        i = bisect_left(ends, earliest[-1] - low)
        earliest.append(0 if earliest[-1] <= low else ends[i])
    cuts, start = [], 0
    for k in range(shards - 1, 0, -1):
        even = start + (ends[-1] - start) / (k + 1)
        i = min(bisect_left(ends, even), len(ends) - 1)
        if i and even - ends[i - 1] < ends[i] - even:
            i -= 1
        i = max(i, bisect_left(ends, max(earliest[k], start)))
        i = min(i, bisect_right(ends, start + low) - 1)
        cuts.append(i)
        start = ends[i] if i >= 0 else 0
    return cuts


def _sized(docs: DataFrame, key: str, text: str) -> DataFrame:
    body = F.col(text)
    return docs.select(
        F.col(key).alias("doc_id"),
        (F.coalesce(F.octet_length(body), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.xxhash64(body).alias("text_hash"),
    )


def _shard_of(rows: DataFrame, shards: int) -> Column:
    """The shard of a row as an expression over its ``text_hash``."""
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    groups = groups.withColumn("bucket", F.shiftright("text_hash", 52))  # 4096 ranges of the hash, in its order
    total = rows.agg(F.sum("size")).first()[0] or 0
    largest = [tuple(r) for r in groups.orderBy(F.desc("bytes"), "text_hash").select("text_hash", "bytes").limit(shards).collect()]
    alone = [h for h, _ in largest[: own_shards([b for _, b in largest], total, shards)]]
    rest = groups.where(~F.col("text_hash").isin(alone)) if alone else groups
    left = shards - len(alone)

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rest.groupBy("bucket").agg(F.sum("bytes").alias("b")).select(
        "bucket", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("bucket").orderBy("text_hash")
    run = max(1, total // (shards * RUNS_PER_SHARD))
    runs = (
        rest.join(F.broadcast(offsets), "bucket")  # one row per hash range: HASH_BUCKETS rows at most
        .withColumn("end", F.col("offset") + F.sum("bytes").over(within))
        .groupBy(F.floor((F.col("end") - 1) / run).alias("run"))
        .agg(F.max("end").alias("end"), F.max("text_hash").alias("last_hash"))
    )
    found = sorted((r["end"], r["last_hash"]) for r in runs.collect())
    cuts = [found[i][1] for i in minimax_cuts([e for e, _ in found], left) if i >= 0]
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (F.col("text_hash") > F.lit(cut)).cast("int")
    for i, h in enumerate(alone):
        shard = F.when(F.col("text_hash") == F.lit(h), F.lit(i)).otherwise(shard)
    return shard.cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every document a shard from 0 to ``shards - 1`` and a place in it.

    A document's size is its UTF-8 bytes plus 8. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``; slots run from 0 without gaps in each
    shard, in an order that mixes the documents, so a shard can be read in order
    for training. A group of equal texts that reaches the mean shard size gets a
    shard of its own and the others share the rest.

    Null texts count as no bytes, have no checksum and stay together, apart from
    empty texts. Repeated rows are placed one by one. An empty table gives no
    rows. With fewer distinct texts than shards, some shards stay empty. Other
    columns of ``docs`` are ignored.
    """
    rows = stage(_sized(docs, key, text), "shard-sizes")
    chunks = max(1, -(-rows.count() // ROWS_PER_CHUNK))
    placed = rows.select(
        "doc_id", "size", "text_crc32", _shard_of(rows, shards).alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"),
    )
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "chunk").count().select(
        "shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))
    )


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write ``docs`` to one folder per shard, in slot order within each file."""
    place = assigned.select(F.col("doc_id").alias(key), "shard", "slot")
    rows = docs.drop("shard", "slot").join(place, key)
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
