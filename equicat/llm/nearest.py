"""Approximate nearest neighbours by inner product over balanced posting lists.

Vectors get one more component that lifts them all to the same length, so that the
largest inner product is the smallest distance. Centroids come from a balanced
clustering of a bounded sample; each vector joins the posting list of its nearest
centroid, and those of others that are almost as near, so that vectors at a boundary
are found from either side. Centroids are searched by walking a graph of their
neighbours in memory. A query reads the lists whose centroids are at most a given ratio
farther than the nearest one: few lists where the data has clusters, many where it has
none.

Posting lists are packed into blocks of bounded size, long lists over several, and the
queries visit each block in batches. Copies of one vector are stored once with the few
smallest ids that an answer can use, so a vector that fills a third of the table costs
no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equicat.llm.vectors import matrix, usable_vectors
from equicat.session import stage

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 8_192
QUERY_ROWS = 8_192
BOUNDARY = 1.01  # a vector joins lists up to this ratio of its smallest distance
PRUNING = 1.13  # a query reads lists up to this ratio,
STARTS = 64  # where a walk begins; centroids are in tree order, so these lie in all its branches
LEAST_READ = 100  # and at least so many vectors for each answer wanted: in a dense group all distances are small


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 0) -> np.ndarray:
    """Means of ``lists`` clusters of equal size, by repeated halving between two means."""
    rng = np.random.default_rng(seed)
    todo, means = [(sample, lists)], []
    while todo:
        rows, n = todo.pop()
        if n <= 1 or len(rows) < 2:
            means.append(rows.mean(axis=0))
            continue
        a, b = rows[rng.choice(len(rows), 2, replace=False)]
        for _ in range(5):
            order = np.argsort(rows @ (b - a), kind="stable")
            half = len(rows) * (n // 2) // n or 1
            left, right = rows[order[:half]], rows[order[half:]]
            a, b = left.mean(axis=0), right.mean(axis=0)
        todo += [(left, n // 2), (right, n - n // 2)]
    return np.array(means)


@dataclass
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray  # for each centroid its nearest ones and a few at random

    @classmethod
    def build(cls, centroids: np.ndarray, near: int = 16, far: int = 8, seed: int = 0) -> CentroidGraph:
        n = len(centroids)
        square = (centroids**2).sum(axis=1)
        links = []
        for i in range(0, n, 1024):
            apart = square - 2 * centroids[i : i + 1024] @ centroids.T
            links.append(np.argsort(apart, axis=1, kind="stable")[:, : near + 1])
        random = np.random.default_rng(seed).integers(0, n, (n, far))
        return cls(centroids, np.hstack([np.vstack(links), random]))

    def within(self, rows: np.ndarray, ratio: float) -> np.ndarray:
        """Distances of ``rows`` to the centroids that a walk finds within
        ``ratio`` of the nearest one; infinite elsewhere. The walk itself goes on up to
        ``PRUNING``, as the centroid of a dense group has few neighbours that lead to it."""
        n = len(self.centroids)
        square, own = (self.centroids**2).sum(axis=1), (rows**2).sum(axis=1)
        known = np.full((len(rows), n), np.inf)
        walked = np.zeros((len(rows), n), dtype=bool)
        at = np.arange(len(rows))
        step = np.tile(np.linspace(0, n - 1, min(n, STARTS)).astype(int), (len(rows), 1))
        while len(at):
            apart = own[at, None] + square[step] - 2 * np.einsum("rd,rsd->rs", rows[at], self.centroids[step])
            known[at[:, None], step] = np.sqrt(np.maximum(apart, 0))
            open_ = np.where(walked[at], np.inf, known[at])
            nearest = open_.argmin(axis=1)
            goes = open_[np.arange(len(at)), nearest] <= known[at].min(axis=1) * max(ratio, PRUNING)
            at, nearest = at[goes], nearest[goes]
            walked[at, nearest] = True
            step = self.links[nearest]
        return np.where(known <= known.min(axis=1, keepdims=True) * ratio, known, np.inf)


def best_rows(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Of all (query, id, score), the ``most`` best ids of each query, each once;
    ties go to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    new = np.r_[True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])][: len(query)]
    query, ids, scores = query[new], ids[new], scores[new]
    first = np.r_[True, query[1:] != query[:-1]][: len(query)]
    place = np.arange(len(query)) - np.maximum.accumulate(np.where(first, np.arange(len(query)), 0))
    keep = place < most
    return query[keep], ids[keep], scores[keep]


@dataclass
class Index:
    graph: CentroidGraph
    longest: float  # length of the longest vector
    first: np.ndarray  # by list: its first block
    parts: np.ndarray  # by list: over how many blocks it goes
    sizes: np.ndarray

    def lift(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    def lists_to_read(self, rows: np.ndarray, least: int) -> np.ndarray:
        """Which lists each query reads; those of at least ``least`` vectors in all."""
        length = np.linalg.norm(rows, axis=1, keepdims=True)
        lifted = np.column_stack([rows / length * self.longest, np.zeros(len(rows))])
        read = np.isfinite(self.graph.within(lifted, PRUNING))
        for i in np.flatnonzero(read @ self.sizes < least):
            order = np.argsort(((self.graph.centroids - lifted[i]) ** 2).sum(axis=1), kind="stable")
            read[i, order[: np.searchsorted(np.cumsum(self.sizes[order]), least) + 1]] = True
        return read


def _search_block(most: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        query, ids, scores = np.empty(0, int), np.empty(0, int), np.empty(0)
        if len(stored) and len(asked):
            wanted = matrix(asked["vector"])
            floor = np.full(len(asked), -np.inf)
            reads: dict[int, list[int]] = {}
            for i, lists in enumerate(asked["lists"]):
                for number in lists:
                    reads.setdefault(number, []).append(i)
            for number, part in stored.groupby("list"):
                who = np.array(reads.get(number, []), dtype=int)
                vectors = matrix(part["vector"])
                for some in np.array_split(who, ceil(len(who) * len(part) / 4e6) or 1):
                    near = wanted[some] @ vectors.T
                    low = np.partition(near, -most, axis=1)[:, -most] if len(part) > most else np.full(len(some), -np.inf)
                    row, col = np.nonzero(near >= np.maximum(low, floor[some])[:, None] - 1e-12)
                    exact = np.einsum("ij,ij->i", wanted[some[row]], vectors[col])
                    copies = part["ids"].to_numpy()[col]
                    n = np.array([len(c) for c in copies], dtype=int)
                    new = (np.repeat(some[row], n), np.concatenate([*copies, np.empty(0, int)]).astype(int), np.repeat(exact, n))
                    query, ids, scores = best_rows(*(np.concatenate(x) for x in zip((query, ids, scores), new)), most)
                    last = np.flatnonzero(np.bincount(query, minlength=len(asked)) == most)
                    floor[last] = scores[np.searchsorted(query, last, side="right") - 1]
        return pd.DataFrame({"rep": asked["rep"].to_numpy()[query] if len(asked) else query, "vec_id": ids, "score": scores})

    return search


def build_index(stored: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[Index, DataFrame] | None:
    """Fit the centroids and file every vector of ``stored`` (``vector``, ``ids``)
    in its lists. Returns the index and the postings; nothing for an empty table.

    ``sample_rows`` vectors, drawn by hash, are fitted. There are about half as many
    lists as the square root of the number of vectors, at most one per 16 fitted.
    """
    rows, longest = stored.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()
    if not rows:
        return None
    drawn = stored.orderBy(F.xxhash64("vector"), "vector").select("vector").limit(sample_rows).toPandas()
    lists = max(1, min(ceil(sqrt(rows) / 2), len(drawn) // 16))
    none = np.zeros(0, dtype=int)
    index = Index(CentroidGraph.build(np.zeros((1, 1))), longest, none, none, none)
    index.graph = CentroidGraph.build(balanced_centroids(index.lift(matrix(drawn["vector"])), lists))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                some = batch.iloc[at : at + 2048]
                row, number = np.nonzero(np.isfinite(index.graph.within(index.lift(matrix(some["vector"])), BOUNDARY)))
                yield some.iloc[row].assign(list=number)

    kind = stored.schema["vector"].dataType.simpleString()
    posted = stage(stored.mapInPandas(file, f"vector {kind}, ids array<long>, list int"), "posting-lists")
    sizes = np.zeros(lists, dtype=int)
    for number, n in posted.groupBy("list").count().collect():
        sizes[number] = n
    parts = np.maximum(1, -(-sizes // BLOCK_ROWS))
    first, block, room = np.zeros(lists, dtype=int), -1, 0
    for i, size in enumerate(sizes):
        if parts[i] > 1 or size > room:
            first[i], block, room = block + 1, block + parts[i], BLOCK_ROWS - size if parts[i] == 1 else 0
        else:
            first[i], room = block, room - size
    index.first, index.parts, index.sizes = first, parts, sizes
    return index, posted


def nearest_vectors(
    rows: DataFrame, queries: DataFrame, most: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each query its ``most`` nearest other rows found: ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the inner product in double precision. Ties go
    to the smaller id.

    ``queries`` has the same columns as ``rows``; a row is no answer to a query with
    its own id. Vectors that are null, empty or zero, or hold null or non-finite
    components, take no part. Repeated rows count once. Other columns are ignored.
    """
    spark = rows.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    copy = Window.partitionBy("vector").orderBy("vec_id")
    usable = usable_vectors(rows, key, vector).distinct()
    kind = usable.schema["vector"].dataType.simpleString()
    few = usable.withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= most + 1)
    stored = stage(few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    built = build_index(stored)
    if built is None:
        return spark.createDataFrame([], result)
    index, posted = built

    questions = usable_vectors(queries, key, vector).distinct()
    first = questions.groupBy("vector").agg(F.min("vec_id").alias("rep"))
    asked = stage(questions.join(first, "vector").withColumnRenamed("vec_id", "query_id"), "vector-queries")
    different = asked.where(F.col("query_id") == F.col("rep"))
    batches = max(1, ceil(different.count() / QUERY_ROWS))
    batch_of = F.pmod(F.xxhash64("rep"), F.lit(batches)).cast("int")

    def visits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 2048):
                some = frame.iloc[at : at + 2048].reset_index(drop=True)
                read = index.lists_to_read(matrix(some["vector"]), LEAST_READ * most)
                out = []
                for i, lists in enumerate(map(np.flatnonzero, read)):
                    blocks: dict[int, list[int]] = {}
                    for number in lists:
                        for block in range(index.first[number], index.first[number] + index.parts[number]):
                            blocks.setdefault(block, []).append(number)
                    out += [(i, block, own) for block, own in blocks.items()]
                where, block, own = zip(*out)
                yield some.iloc[list(where)].assign(block=block, lists=own)

    to_ask = different.select("rep", "vector", batch_of.alias("batch")).mapInPandas(
        visits, f"rep long, vector {kind}, batch int, block int, lists array<int>"
    )
    layout = spark.createDataFrame(
        [(i, int(a), int(p)) for i, (a, p) in enumerate(zip(index.first, index.parts))], "list int, first int, parts int"
    )
    blocks = posted.join(F.broadcast(layout), "list").select(  # one row per list, bounded by the sample
        "list", "vector", "ids", (F.col("first") + F.pmod(F.xxhash64("vector"), F.col("parts"))).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("batch"),
    )
    found = (
        blocks.groupBy("block", "batch")
        .cogroup(to_ask.groupBy("block", "batch"))
        .applyInPandas(_search_block(most + 1), "rep long, vec_id long, score double")
        .groupBy("rep", "vec_id").agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("rep").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most + 1)
    rank = Window.partitionBy("query_id").orderBy("place")
    return (
        asked.select("query_id", "rep").join(found, "rep").where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )
