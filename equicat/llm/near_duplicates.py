"""Near-duplicate texts by weighted minwise sketches (DartMinHash).

A text is the weighted set of its runs of five words, a run that occurs n times having
weight n. Darts, fixed by hashes, hit the plane of weights and ranks of every run; a text
owns those below its weights. Each dart belongs to one coordinate of the sketch, and the
one with the lowest rank is kept there. About k ln k darts per text fill k coordinates, so a
long text costs little more than reading it. Two texts agree in a coordinate with the
probability of their weighted Jaccard similarity.

Texts with equal sets are one class from the start. Classes that agree in a whole band of
coordinates meet in a bucket, where their sketches are compared. Where these leave open
whether two texts are similar enough, the runs themselves are compared. Large buckets are split
into blocks that are compared in parallel. What a block has not connected with most of its
bucket is then compared with the bucket's other blocks: no link between components is lost,
and no task ever holds a whole large bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.operators.graph import connected_components
from equicat.session import stage

WORDS = 5
LEAST = 0.8
MARGIN = 0.1  # four standard errors of an estimate; pairs within it are compared exactly
COORDINATES = 256
BANDS = 20
BAND_ROWS = 5
BLOCK_ROWS = 512
SLICE_CHARS = 1_000_000
EMPTY = np.uint64(2**64 - 1)
ODD = np.uint64(0x9E3779B97F4A7C15)
ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
POISSON = np.cumsum([np.exp(-1) / f for f in np.cumprod([1, *range(1, 16)], dtype=float)])  # of 0, 1, 2, ... darts


def mix(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a text whose words are parted by single spaces."""
    data = np.frombuffer(text + b" ", dtype=np.uint8)
    ends = np.flatnonzero(data == 32)
    out, done = [], 0
    while done < len(ends):  # in parts of some megabytes, however long the text is
        begin = ends[done - 1] + 1 if done else 0
        to = max(done + 1, int(np.searchsorted(ends, begin + 4_000_000)))
        part = data[begin : ends[to - 1] + 1].astype(np.uint64) + np.uint64(1)
        power = np.full(len(part), ODD)
        power[0] = 1
        total = np.concatenate([[np.uint64(0)], np.cumsum(part * np.cumprod(power))])
        stop = ends[done:to] - begin
        start = np.concatenate([[0], stop[:-1] + 1])
        power = np.full(len(part), ODD_INVERSE)
        power[0] = 1
        out.append(mix((total[stop] - total[start]) * np.cumprod(power)[start]))
        done = to
    return np.concatenate(out)


def weighted_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts: the number of the text, and a hash for each unit of
    weight. A text of fewer than five words is one run."""
    words = [word_hashes(w.encode()) if (w := " ".join((t or "").lower().split())) else np.empty(0, np.uint64) for t in texts]
    lengths = np.array([len(w) for w in words])
    word = np.concatenate([*words, np.zeros(WORDS, np.uint64)])
    owner = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(owner))  # words from here to the end
    first = left == np.repeat(lengths, lengths)
    run = np.zeros(len(owner), np.uint64)
    for i in range(WORDS):
        run = run * ODD + np.where(left > i, word[i : i + len(owner)], np.uint64(0))
    keep = first | (left >= WORDS)
    both = (owner[keep].astype(np.uint64) << np.uint64(48)) | (mix(run[keep]) >> np.uint64(16))
    both.sort()
    new = np.concatenate([[True], both[1:] != both[:-1]])[: len(both)]
    place = np.arange(len(both)) - np.maximum.accumulate(np.where(new, np.arange(len(both)), 0))
    unit = mix((both & np.uint64(2**48 - 1)) + place.astype(np.uint64) * ODD)
    return (both >> np.uint64(48)).astype(np.int64), unit


def sketch(owner: np.ndarray, unit: np.ndarray, texts: int, size: int = COORDINATES) -> np.ndarray:
    """The sketch of each text: per coordinate its lowest dart. A text without
    runs keeps ``EMPTY`` everywhere."""
    lowest = np.full((texts, size), EMPTY)
    weight = np.bincount(owner, minlength=texts)
    low = np.zeros(texts)
    high = size * (np.log(size) + 2) / np.maximum(weight, 1)
    while len(owner):
        # Ranks are cut into ranges of length 1; each unit of weight has a Poisson number of darts in each.
        begin = np.floor(low[owner]).astype(np.int64)
        ranges = np.ceil(high[owner]).astype(np.int64) - begin
        at = np.repeat(np.arange(len(owner)), ranges)
        rank = np.arange(len(at)) - np.repeat(np.cumsum(ranges) - ranges, ranges) + begin[at]
        seed = mix(unit[at] + (rank + 1).astype(np.uint64) * ODD)
        darts = np.searchsorted(POISSON, (seed >> np.uint64(11)) / 2.0**53, side="right")
        which = np.repeat(np.arange(len(at)), darts)
        number = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(seed[which] + (number + 1).astype(np.uint64) * ODD)
        text = owner[at[which]]
        part = dart & np.uint64(2**32 - 1)
        near = rank[which] + part / 2.0**32 < high[text]
        coordinate = ((dart >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        value = (rank[which].astype(np.uint64) << np.uint64(32)) | part
        np.minimum.at(lowest.reshape(-1), text[near] * size + coordinate[near].astype(np.int64), value[near])
        open_ = (lowest == EMPTY).any(axis=1)
        low, high = high, 2 * high
        some = open_[owner]
        owner, unit = owner[some], unit[some]
    return lowest


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    at, sizes = 0, np.cumsum(np.maximum(1, batch.column(2).to_numpy()))
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_CHARS)))
        some = batch.slice(at, min(to - at, 4096))
        at += len(some)
        yield some


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in _slices(batch):
            owner, unit = weighted_runs(some.column(1).to_pylist())
            parts = np.split(unit, np.cumsum(np.bincount(owner, minlength=len(some)))[:-1])
            runs = pa.array([np.unique(part.astype(np.uint32)).tobytes() for part in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([some.column(0), runs], ["rep", "runs"])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in _slices(batch):
            owner, unit = weighted_runs(some.column(1).to_pylist())
            lowest = sketch(owner, unit, len(some))
            weight = np.bincount(owner, minlength=len(some))
            total = np.concatenate([[np.uint64(0)], np.cumsum(unit)])
            ends = np.cumsum(weight)
            hashes = mix(lowest)
            bands = np.zeros((len(some), BANDS), np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands * ODD + hashes[:, i * BANDS : (i + 1) * BANDS] + np.arange(BANDS, dtype=np.uint64))
            flat = pa.array(bands.view(np.int64).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [
                    some.column(0), pa.array(weight), pa.array((total[ends] - total[ends - weight]).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat),
                    pa.array([row.tobytes() for row in hashes.astype(np.uint8)], pa.binary()),
                ],
                ["doc_id", "weight", "total", "buckets", "sketch"],
            )


def _smallest(rep: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each row the smallest id that the links ``i``, ``j`` connect it with."""
    label = rep.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        if (label == before).all():
            return label


def _connect(least: float, crosswise: bool):
    """Compare the sketches of each block in rows sorted by ``bucket`` and ``block``,
    and link every row with the smallest id it is surely connected with there. Rows in
    ``doubt`` may be similar to others that they are not connected with. ``crosswise``:
    compare only the guests of a block with the others."""

    def link(group: np.ndarray, rep: np.ndarray, rows: np.ndarray, guest: np.ndarray) -> pa.RecordBatch:
        one, two, maybe = [], [], []
        for shift in range(1, len(group)):
            i = np.flatnonzero(group[shift:] == group[:-shift])
            if not len(i):
                break
            if crosswise:
                i = i[guest[i] != guest[i + shift]]
            for some in np.array_split(i, len(i) // 20_000 + 1):
                agree = (rows[some] == rows[some + shift]).mean(axis=1)
                likeness = (agree - 1 / 256) / (1 - 1 / 256)  # bytes also agree by chance
                sure = some[likeness >= least + MARGIN]
                one.append(sure)
                two.append(sure + shift)
                open_ = some[np.abs(likeness - least) <= MARGIN]
                maybe.append(np.stack([open_, open_ + shift]))
        i, j = (np.concatenate([*x, np.empty(0, int)]).astype(int) for x in (one, two))
        label = _smallest(rep, i, j)
        i, j = np.concatenate([*maybe, np.empty((2, 0), int)], axis=1).astype(int)
        doubt = np.zeros(len(rep), bool)
        doubt[i[label[i] != label[j]]] = doubt[j[label[i] != label[j]]] = True
        told = doubt | (label != rep)
        columns = [pa.array(x[told]) for x in (group, rep, label, guest, doubt)]
        return pa.RecordBatch.from_arrays(columns, ["group", "a", "b", "guest", "doubt"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            group = table.column("group").to_numpy()
            starts = np.flatnonzero(group[1:] != group[:-1]) + 1
            begin = int(starts[-1]) if len(starts) else 0
            held = table.slice(begin).to_batches()  # its group may go on in the next batch
            if begin:
                yield link(*_columns(table.slice(0, begin)))
        if held:
            yield link(*_columns(pa.Table.from_batches(held)))

    return run


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    rows = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(table), -1)
    return table.column("group").to_numpy(), table.column("rep").to_numpy(), rows, table.column("guest").to_numpy()


def _compare(least: float, crosswise: bool):
    """As :func:`_connect`, by the runs of the rows in doubt of one block."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        rep, guest = block["rep"].to_numpy(), block["guest"].to_numpy()
        runs = [np.frombuffer(x, np.uint32) for x in block["runs"]]
        size = np.array([len(x) for x in runs])
        start = np.cumsum(size) - size
        unit = np.unique(np.concatenate(runs), return_inverse=True)[1]
        mark = np.zeros(len(unit), np.int32)
        links = [np.empty((2, 0), int)]
        for i in np.flatnonzero(guest) if crosswise else range(len(rep)):
            own = unit[start[i] : start[i] + size[i]]
            mark[own] = 1
            shared = np.add.reduceat(mark[unit], start)
            mark[own] = 0
            near = shared / (size + size[i] - shared) >= least
            j = np.flatnonzero(near & ~guest if crosswise else near)
            links.append(np.stack([np.full(len(j), i), j]))
        label = _smallest(rep, *np.concatenate(links, axis=1))
        return pd.DataFrame({"a": rep, "b": label})[label != rep]

    return run


def _links(rows: DataFrame, sketches: DataFrame, body: DataFrame, least: float, crosswise: bool) -> DataFrame:
    """Links found in blocks; ``rows`` has ``bucket``, ``block``, ``rep``, ``guest``."""
    group = F.xxhash64("bucket", "block").alias("group")
    blocks = rows.select(group, "rep", "guest").join(sketches, "rep").repartition("group").sortWithinPartitions("group", "rep")
    found = stage(
        blocks.select("group", "rep", "guest", "sketch").mapInArrow(
            _connect(least, crosswise), "group long, a long, b long, guest boolean, doubt boolean"
        ),
        "sketch-links",
    )
    open_ = found.where("doubt").select("group", F.col("a").alias("rep"), "guest")
    ids = stage(open_.select(F.col("rep").alias("doc_id")).distinct(), "texts-in-doubt")
    runs = body.join(ids, "doc_id").select("doc_id", "text", "chars").mapInArrow(_runs, "rep long, runs binary")
    exact = open_.join(runs.dropDuplicates(["rep"]), "rep").groupBy("group").applyInPandas(
        _compare(least, crosswise), "a long, b long"
    )
    return found.where("a <> b").select("a", "b").unionByName(exact).distinct()


def near_duplicates(docs: DataFrame, least: float = LEAST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts have a weighted Jaccard similarity of
    ``least`` or more over runs of five lower-case words, directly or through others.

    Returns ``doc_id``, ``component_id`` (the smallest id of the group) and ``kept``
    (whether that is the document's own). Similarities are estimated from 256
    coordinates, with a standard error of 0.025 at 0.8, and computed from all runs where
    the estimate is within 0.1 of ``least``. Runs are compared as 32-bit hashes: two long
    texts of 20,000 words share one by chance in one of ten cases.

    Null texts and texts without words are like nothing and kept. Ids are whole
    numbers; a repeated row gives a repeated row. An empty table gives no rows, and
    other columns are ignored.
    """
    body = docs.select(
        F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"),
        F.coalesce(F.length(F.col(text)), F.lit(0)).alias("chars"),
    )
    drawn = stage(
        body.mapInArrow(_sketches, "doc_id long, weight long, total long, buckets array<long>, sketch binary"), "sketches"
    )
    worded = drawn.where("weight > 0")
    classes = stage(worded.groupBy("weight", "total").agg(F.min("doc_id").alias("rep")), "text-classes")
    reps = worded.join(classes.select(F.col("rep").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    reps = reps.select(F.col("doc_id").alias("rep"), "buckets", "sketch")

    meets = reps.select("rep", F.explode("buckets").alias("bucket"))
    shared = meets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    members = stage(
        meets.join(shared, "bucket").select(
            "bucket", "rep", blocks.alias("blocks"), F.pmod(F.xxhash64("rep", "bucket"), blocks).cast("int").alias("block")
        ),
        "bucket-members",
    )
    sketches = reps.select("rep", "sketch")
    links = stage(_links(members.withColumn("guest", F.lit(False)), sketches, body, least, False), "text-links")

    # In buckets of several blocks, those outside the largest component visit the other blocks.
    large = members.where("blocks > 1")
    component = connected_components(links, "a", "b").withColumnRenamed("node", "rep")
    known = large.join(component, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    largest = known.groupBy("bucket", "component").count().groupBy("bucket").agg(F.max_by("component", "count").alias("most"))
    apart = known.join(largest, "bucket").where("component <> most")
    guests = apart.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("to"), "rep", "block"
    ).where("to <> block").select("bucket", F.col("to").alias("block"), "rep", F.lit(True).alias("guest"))
    hosts = large.join(guests.select("bucket").distinct(), "bucket", "left_semi")
    visits = hosts.select("bucket", "block", "rep", F.lit(False).alias("guest")).unionByName(guests)
    links = links.unionByName(stage(_links(visits, sketches, body, least, True), "text-links"))

    component = connected_components(links, "a", "b").withColumnRenamed("node", "rep")
    named = classes.join(component, "rep", "left").select("weight", "total", F.coalesce("component", "rep").alias("component_id"))
    found = drawn.select("doc_id", "weight", "total").join(named, ["weight", "total"], "left")
    group = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", group.alias("component_id"), (group == F.col("doc_id")).alias("kept"))
