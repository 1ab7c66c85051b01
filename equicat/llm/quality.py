"""Text quality by an interpolated modified Kneser-Ney model of characters.

The model is trained on trusted text. Runs of five characters are counted once for the whole
corpus, with the number of times each occurs in trusted text; discounts, continuation counts
and back-off weights follow from these by group-bys and joins on the runs, and give a
probability to every run that occurs anywhere. A document's perplexity is the geometric mean
of the inverse probabilities of its characters. It is kept if that is no higher than a quantile
of trusted documents of its language which the model has not seen.

A run is one number, 12 bits for each character, so its parts are found by shifting.
Characters from U+1000 on share these 4096 codes. The table of probabilities goes to every
task if it is small enough; beyond that, the runs of each document are joined with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equicat.session import stage

ORDER = 5
BITS = 12
QUANTILE = 0.995
SHARED_RUNS = 8_000_000  # 12 bytes each
SHARED_IDS = 10_000_000
SLICE_CHARS = 4_000_000
BUCKET_BITS = 22


def runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each character, and the number of its text. White space
    counts as one space, and four spaces stand before a text."""
    plain = [" ".join((t or "").split()) for t in texts]
    lengths = np.array([len(t) for t in plain], dtype=np.int64)
    pad = " " * (ORDER - 1)
    codes = np.frombuffer("".join(pad + t for t in plain).encode("utf-32-le", "replace"), np.uint32) & (2**BITS - 1)
    owner = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(owner)) + (owner + 1) * (ORDER - 1)
    key = np.zeros(len(owner), np.int64)
    for back in range(ORDER - 1, -1, -1):
        key = (key << BITS) | codes[at - back]
    return key, owner


def _slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy() + 1)
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_CHARS)))
        yield batch.slice(at, to - at)
        at = to


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in _slices(batch, 0):
            key, owner = runs(some.column(0).to_pylist())
            trains = some.column(1).to_numpy(zero_copy_only=False).astype(bool)[owner]
            there = np.unique(key)
            own, n = np.unique(key[trains], return_counts=True)
            count = np.zeros(len(there), np.int64)
            count[np.searchsorted(there, own)] = n
            yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(count)], ["run", "count"])


def _last(run: Column, n: int) -> Column:
    return run.bitwiseAND(F.lit(2 ** (BITS * n) - 1))


def run_probabilities(counted: DataFrame) -> DataFrame:
    """``run`` and ``cost`` (the negative logarithm of the probability of its last
    character after the others) of all runs of ``counted``, by their counts in
    trusted text."""
    seen = [counted.where("count > 0")]
    for n in range(ORDER - 1, 0, -1):  # lower orders count the different characters before a run
        seen.insert(0, seen[0].groupBy(_last(F.col("run"), n).alias("run")).agg(F.count("*").alias("count")))
    of_counts = [F.count_if(F.col("count") == i).alias(f"n{i}") for i in range(1, 5)]
    found = counted.select("run", F.lit(2.0**-BITS).alias("p"))
    for n, table in enumerate(seen, 1):
        n1, n2, n3, n4 = table.agg(*of_counts).first()
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        discounts = [
            min(max(i - (i + 1) * y * above / own, 0.1), i - 0.1) if own else 0.5 * i for i, own, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))
        ]
        less = F.element_at(F.array(*map(F.lit, discounts)), F.least("count", F.lit(3)).cast("int"))
        context = F.shiftright("run", BITS)
        totals = table.groupBy(context.alias("context")).agg(F.sum("count").alias("total"), F.sum(less).alias("freed"))
        own = table.select(F.col("run").alias("own"), (F.col("count") - less).alias("rest"))
        found = (
            found.withColumn("own", _last(F.col("run"), n)).withColumn("context", F.shiftright("own", BITS))
            .join(own, "own", "left").join(totals, "context", "left")
            .select("run", F.coalesce((F.coalesce("rest", F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total"), "p").alias("p"))
        )
    return found.select("run", (-F.log("p")).cast("float").alias("cost"))


def _mean_costs(texts: DataFrame, costs: DataFrame, shared_runs: int) -> DataFrame:
    """Mean cost of the characters of each text, by ``row``."""
    if costs.count() > shared_runs:

        def own_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for some in _slices(batch, 1):
                    key, owner = runs(some.column(1).to_pylist())
                    yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(owner)), pa.array(key)], ["row", "run"])

        each = texts.select("row", "text").mapInArrow(own_runs, "row long, run long").groupBy("row", "run").count()
        joined = each.join(costs, "run").groupBy("row")
        return joined.agg((F.sum(F.col("count") * F.col("cost")) / F.sum("count")).alias("mean_cost"))

    table = costs.orderBy("run").toArrow()
    shared = texts.sparkSession.sparkContext.broadcast((table["run"].to_numpy(), table["cost"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, cost = shared.value
        shift = ORDER * BITS - BUCKET_BITS
        start = np.searchsorted(known, np.arange(2**BUCKET_BITS + 1) << shift).astype(np.int32)
        for batch in batches:
            for some in _slices(batch, 1):
                key, owner = runs(some.column(1).to_pylist())
                at = start[key >> shift]  # most ranges of runs hold one known run: then this is it
                off = np.flatnonzero(known[at] != key) if len(known) else np.empty(0, int)
                at[off] = np.searchsorted(known, key[off])
                n = np.bincount(owner, minlength=len(some))
                total = np.bincount(owner, cost[at], len(some))
                mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
                yield pa.RecordBatch.from_arrays([some.column(0), mean], ["row", "mean_cost"])

    return texts.select("row", "text").mapInArrow(score, "row long, mean_cost double")


def rate_quality(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    quantile: float = QUANTILE, shared_runs: int = SHARED_RUNS,
) -> DataFrame:
    """``doc_id``, ``perplexity``, ``limit`` and ``kept`` of every document.

    ``trusted`` lists ids of documents known to be good. Half of them, by hash, train the
    model; ``limit`` is the ``quantile`` of the perplexities of the others in the document's
    language, and in all languages where none is trusted. Without trusted documents
    everything is kept.

    Null texts and texts of white space have no perplexity and are not kept. Ids are
    unique whole numbers; a null language is a language of its own. Other columns are
    ignored.
    """
    ids = trusted.select(F.col(key).cast("long").alias("row")).dropna().distinct()
    ids = stage(ids.withColumn("trains", F.pmod(F.xxhash64("row"), F.lit(2)) == 0), "trusted-ids")
    marks = F.broadcast(ids) if ids.count() <= SHARED_IDS else ids
    body = docs.select(F.col(key).cast("long").alias("row"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    marked = body.join(marks, "row", "left").select("text", F.coalesce("trains", F.lit(False)).alias("trains"))
    counted = marked.mapInArrow(_count_runs, "run long, count long").groupBy("run").agg(F.sum("count").alias("count"))
    costs = stage(run_probabilities(stage(counted, "run-counts")), "run-costs")
    rated = stage(_mean_costs(body, costs, shared_runs), "text-costs").join(body.select("row", "lang"), "row", "right")
    rated = rated.select("row", "lang", F.exp("mean_cost").alias("perplexity"))

    unseen = rated.join(ids.where(~F.col("trains")), "row").where("perplexity is not null")
    limits = unseen.groupBy("lang").agg(F.percentile_approx("perplexity", quantile, 10_000).alias("own"))
    limits = limits.withColumnRenamed("lang", "of")
    overall = unseen.agg(F.percentile_approx("perplexity", quantile, 10_000)).first()[0]
    limit = F.coalesce("own", F.lit(overall if overall is not None else float("inf")))
    return rated.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        F.col("row").alias("doc_id"), "perplexity", limit.alias("limit"),
        F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept"),
    )
