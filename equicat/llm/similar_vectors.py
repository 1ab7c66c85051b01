"""Near-duplicate vectors by a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a random direction.
Vectors close to a median go to both sides, so that near ones are seldom parted, and
many trees make it unlikely that all of them part a pair. Vectors that share a leaf are
compared exactly; pairs at or above the wanted cosine are links, and linked vectors
form a component.

The upper splits of each tree are fitted on a bounded sample and deal the vectors out
into cells; each cell goes on splitting in memory down to its leaves. Equal vectors are
compared once and counted with their number, so a vector that fills a third of the
table is a single row here.

Splitting would part most pairs of a group larger than a leaf. Wherever vectors have many
links, centres are laid so that each such vector is within the wanted cosine of one. A
vector that close to a centre is at home there, and by the triangle inequality of angles
all its links lie within twice that angle of the centre. It is compared with exactly
those, in blocks that return a count and one link of the component for each row instead
of all pairs. The trees then link only the vectors without a home.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.llm.vectors import is_usable, unit_rows, usable_vectors
from equicat.operators.graph import connected_components
from equicat.session import stage

TREES = 10
SAMPLE_ROWS = 20_000
CELL_ROWS = 8_192
LEAF_ROWS = 512
MANY_LINKS = 128  # in a cell; vectors with more are compared around centres
BLOCK_ROWS = 2_048
SPILL = 0.06  # share of the vectors on either side of a median that go to both sides


@dataclass
class Split:
    """A direction, and the range around its median that belongs to both sides."""

    direction: np.ndarray
    low: float
    high: float

    @classmethod
    def fit(cls, rows: np.ndarray, rng: np.random.Generator) -> Split:
        direction = rng.normal(size=rows.shape[1])
        return cls(direction, *np.quantile(rows @ direction, [0.5 - SPILL, 0.5 + SPILL]))

    def sides(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = rows @ self.direction
        return np.flatnonzero(at <= self.high), np.flatnonzero(at >= self.low)


def fit_tree(rows: np.ndarray, depth: int, rng: np.random.Generator) -> list[Split]:
    """The splits of a tree's upper levels; those of node i are 2i + 1 and 2i + 2."""
    nodes, splits = [rows], []
    for i in range(2**depth - 1):
        own = nodes[i] if len(nodes[i]) > 1 else rows
        splits.append(Split.fit(own, rng))
        nodes += [own[side] for side in splits[i].sides(own)]
    return splits


def cells(rows: np.ndarray, splits: list[Split]) -> Iterator[tuple[int, np.ndarray]]:
    """Each lowest node of a fitted tree with the numbers of its rows."""
    todo = [(0, np.arange(len(rows)))]
    while todo:
        node, own = todo.pop()
        if node >= len(splits):
            yield node, own
        elif len(own):
            todo += [(2 * node + k, own[side]) for k, side in enumerate(splits[node].sides(rows[own]), 1)]


def leaves(rows: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Split on in memory. Where a split does not part the rows, because most lie on
    its median, they are dealt out no further."""
    todo = [np.arange(len(rows))]
    while todo:
        own = todo.pop()
        if len(own) > LEAF_ROWS:
            sides = Split.fit(rows[own], rng).sides(rows[own])
            if max(map(len, sides)) < 0.8 * len(own):
                todo += [own[s] for s in sides]
                continue
        yield own


def close_pairs(rows: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers i < j of the rows of unit length whose cosine is at least ``least``."""
    found = []
    for at in range(0, len(rows), 1024):
        i, j = np.nonzero(rows[at : at + 1024] @ rows[at:].T >= least)
        found.append((i[j > i] + at, j[j > i] + at))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 2


def centres(rows: np.ndarray, least: float) -> list[np.ndarray]:
    """Directions such that each row with more than ``MANY_LINKS`` links among ``rows``
    has a cosine of at least ``least`` with one of them."""
    links = np.concatenate([(rows[at : at + 1024] @ rows.T >= least).sum(axis=1) - 1 for at in range(0, len(rows), 1024)])
    links[links <= MANY_LINKS] = 0
    found = []
    while links.any():
        most = links.argmax()
        centre = rows[rows @ rows[most] >= least].mean(axis=0)
        found.append(centre / np.linalg.norm(centre))
        links[rows @ found[-1] >= least] = 0
        links[most] = 0  # it is that close, but for rounding
    return found


def _place(middle: np.ndarray, least: float):
    """Add to each vector its ``home``, the nearest centre if that is close enough or
    else -1, and ``near``, all centres at whose homes it can have links."""
    reach = np.cos(min(np.pi, 2 * np.arccos(least))) - 1e-6

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), step := max(1, 4_000_000 // max(1, len(middle)))):
                some = frame.iloc[at : at + step]
                if not len(middle):
                    yield some.assign(home=-1, near=[[]] * len(some))
                    continue
                cosine = unit_rows(some["vector"]) @ middle.T
                home = np.where(cosine.max(axis=1) >= least - 1e-9, cosine.argmax(axis=1), -1)
                yield some.assign(home=home, near=[np.flatnonzero(c >= reach) for c in cosine])

    return run


def _count(least: float):
    """Compare the vectors at home in a block with its guests. Returns for each the
    number of ``others`` it is linked with, and the smallest id it is connected with."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        own, guests = block[~block["guest"]], block[block["guest"]]
        if own.empty or guests.empty:
            return pd.DataFrame({"rep": [], "others": [], "label": []}).astype("int64")
        a, b = own["rep"].to_numpy(), guests["rep"].to_numpy()
        same = a[:, None] == b
        linked = (unit_rows(own["vector"]) @ unit_rows(guests["vector"]).T >= least) | same
        one, two = a, b
        while True:
            before = two
            two = np.minimum(two, np.where(linked, one[:, None], two).min(axis=0))
            one = np.minimum(one, np.where(linked, two, one[:, None]).min(axis=1))
            if (two == before).all():
                break
        linked &= ~same
        homeless = (guests["home"] == -1).to_numpy()  # the others are counted at their own homes
        return pd.DataFrame({
            "rep": np.concatenate([a, b]),
            "others": np.concatenate([
                linked @ guests["copies"].to_numpy(), np.where(homeless, own["copies"].to_numpy() @ linked, 0)
            ]),
            "label": np.concatenate([one, two]),
        })

    return run


def _around_centres(placed: DataFrame, least: float) -> DataFrame:
    """``rep``, ``others`` and ``label`` of the vectors in each block around a centre."""
    columns = ["rep", "vector", "copies", "home"]
    own = placed.where("home >= 0").select(F.col("home").alias("centre"), *columns)
    guests = placed.select(F.explode("near").alias("centre"), *columns)

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))

    grid = blocks(own, "rows").join(blocks(guests, "columns"), "centre")

    def deal(rows: DataFrame, guest: bool) -> DataFrame:
        fixed, every = ("columns", "rows") if guest else ("rows", "columns")
        return rows.join(grid, "centre").select(
            "centre", *columns, F.lit(guest).alias("guest"), F.pmod(F.xxhash64("rep"), F.col(fixed)).alias(f"{fixed}_at"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(every).cast("long") - 1)).alias(f"{every}_at"),
        )

    dealt = deal(own, False).unionByName(deal(guests, True))
    return dealt.groupBy("centre", "rows_at", "columns_at").applyInPandas(_count(least), "rep long, others long, label long")


def similar_vectors(
    rows: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding", seed: int = 0
) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more. Returns one row for each row:
    ``vec_id``, ``n_links`` (other rows linked with it), ``component_id`` (the smallest
    id that links lead to, its own included) and ``kept`` (whether that is its own).

    Vectors that are null, empty or zero, or hold null or non-finite components, link
    with nothing. Repeated rows count and are returned once each. Other columns are
    ignored.
    """
    usable = usable_vectors(rows, key, vector)
    kind = usable.schema["vector"].dataType.simpleString()
    distinct = stage(
        usable.groupBy("vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "distinct-vectors"
    )
    members = usable.join(distinct, "vector").select("vec_id", "rep")
    drawn = distinct.orderBy(F.xxhash64("vector"), "vector").select("vector").limit(SAMPLE_ROWS).toPandas()["vector"]
    fitted = unit_rows(drawn) if len(drawn) else np.zeros((1, 1))
    depth = min(ceil(log2(max(1, distinct.count() / CELL_ROWS))), int(log2(max(1, len(fitted) // 4))))
    trees = [fit_tree(fitted, depth, np.random.default_rng([seed, t])) for t in range(TREES)]

    def deal(rows: DataFrame, trees: list[list[Split]]) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                unit = unit_rows(frame["vector"])
                for number, splits in enumerate(trees):
                    for cell, own in cells(unit, splits):
                        yield frame.iloc[own].assign(tree=number, cell=cell)

        dealt = rows.select("rep", "vector").mapInPandas(run, f"rep long, vector {kind}, tree int, cell int")
        return dealt.groupBy("tree", "cell")

    def lay(cell: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"centre": pd.Series(centres(unit_rows(cell["vector"]), least), dtype=object)})

    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("rep")
        unit, rep = unit_rows(cell["vector"]), cell["rep"].to_numpy()
        pairs = np.empty(0, dtype=np.int64)
        for own in leaves(unit, np.random.default_rng([seed, *map(int, key)])):
            own = np.sort(own)
            i, j = close_pairs(unit[own], least)
            pairs = np.union1d(pairs, own[i] * len(cell) + own[j])
        return pd.DataFrame({"a": rep[pairs // len(cell)], "b": rep[pairs % len(cell)]})

    laid = deal(distinct, trees[:1]).applyInPandas(lay, "centre array<double>").toPandas()["centre"]
    middle = np.stack(laid.to_numpy()) if len(laid) else np.empty((0, 0))
    placed = stage(
        distinct.select("rep", "vector", "copies").mapInPandas(
            _place(middle, least), f"rep long, vector {kind}, copies long, home int, near array<int>"
        ),
        "placed-vectors",
    )
    links = stage(deal(placed.where("home = -1"), trees).applyInPandas(compare, "a long, b long").distinct(), "vector-links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    copies = distinct.select(F.col("rep").alias("b"), "copies")
    counts = both.join(copies, "b").select(F.col("a").alias("rep"), F.col("copies").alias("others"))
    if len(middle):
        around = stage(_around_centres(placed, least), "links-around-centres")
        counts = counts.unionByName(around.select("rep", "others"))
        links = links.unionByName(around.where("rep <> label").select(F.col("rep").alias("a"), F.col("label").alias("b")))
    others = counts.groupBy("rep").agg(F.sum("others").alias("others"))
    component = connected_components(links, "a", "b").withColumnRenamed("node", "rep")
    classes = distinct.select("rep", "copies").join(others, "rep", "left").join(component, "rep", "left").select(
        "rep", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    found = members.join(classes, "rep").select("vec_id", "n_links", "component_id")
    alone = rows.select(F.col(key).alias("vec_id"), F.col(vector).alias("embedding"))
    alone = alone.where(~is_usable("embedding"))
    return found.unionByName(
        alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
