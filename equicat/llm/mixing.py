"""Mix sources to target weights by balanced sampling.

Every source gets a target number of words. A source that has to shrink keeps a
part of its documents, one that has to grow repeats them. With r = target / size,
each document is taken floor(r) times, and once more with probability r - floor(r).

Which documents get the extra copy is settled by the cube method: the vector of
probabilities takes random steps in the null space of two constraints, the number
of words and the number of documents, until almost every entry is 0 or 1. Both
totals therefore stay exactly as targeted, up to the one or two documents per
source that no step can settle any more. These and ten documents of all lengths land
together on the rounding that misses the word target least.

A source is cut into blocks of some thousand documents that take their steps in
parallel. The few unsettled documents of each block meet in the next level until
one block per source is left, so a source with a third of all rows is no hot spot.
"""

from __future__ import annotations

import random
from math import ceil, floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.session import stage

BLOCK_ROWS = 8192
LANDING_ROWS = 10
NEAR = 1e-9
WORD = r"[^\x20\x09-\x0D]+"


def share_words(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, none above ``most`` times its
    own size; what is cut off is shared again among the others."""
    targets, free, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while free:
        weight = sum(weights[i] for i in free)
        over = [i for i in free if left * weights[i] / weight > most * sizes[i]]
        if not over:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in over:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in over)
        free = [i for i in free if i not in set(over)]
    return targets


def cube_flight(chances: list[float], words: list[int], rng: random.Random) -> list[float]:
    """Move ``chances`` to 0 or 1, keeping their sum and their word-weighted sum.
    At most two entries stay in between."""
    p = list(chances)
    held: list[int] = []
    todo = iter([i for i, x in enumerate(p) if NEAR < x < 1 - NEAR])
    while True:
        while len(held) < 3 and (i := next(todo, None)) is not None:
            held.append(i)
        if len(held) == 3:
            a, b, c = (words[i] for i in held)
            step = (float(c - b), float(a - c), float(b - a)) if not a == b == c else (1.0, -1.0, 0.0)
        elif len(held) == 2 and words[held[0]] == words[held[1]]:
            step = (1.0, -1.0)
        else:
            return p
        up = min((1 - p[i]) / u if u > 0 else -p[i] / u for i, u in zip(held, step) if u)
        down = min(p[i] / u if u > 0 else (p[i] - 1) / u for i, u in zip(held, step) if u)
        move = up if rng.random() * (up + down) < down else -down
        for i, u in zip(held, step):
            p[i] += move * u
            if p[i] < NEAR or p[i] > 1 - NEAR:
                p[i] = float(round(p[i]))
        held = [i for i in held if 0 < p[i] < 1]


def land(chances: list[float], words: list[int]) -> list[float]:
    """Round the open entries so that the words miss their expected total least,
    then the documents theirs. Tries all roundings of a dozen entries."""
    free = [i for i, x in enumerate(chances) if 0 < x < 1]
    if not free:
        return list(chances)
    ends = (np.arange(2 ** len(free))[:, None] >> np.arange(len(free))) & 1
    off = ends - np.array([chances[i] for i in free])
    missed = np.round(np.abs(off @ np.array([float(words[i]) for i in free])), 6)
    best = np.lexsort((np.abs(off.sum(axis=1)), missed))[0]
    out = list(chances)
    for i, end in zip(free, ends[best]):
        out[i] = float(end)
    return out


def _settle(last: bool, seed: int):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        if last:  # keep documents of all lengths for the landing, at the end
            every = max(1, len(pdf) // LANDING_ROWS)
            kept = (np.arange(len(pdf)) % every == every // 2) & (np.arange(len(pdf)) < every * LANDING_ROWS)
            pdf = pd.concat([pdf[~kept], pdf[kept]])
        words, chances = pdf["size"].tolist(), pdf["chance"].tolist()
        flown = len(pdf) - int(kept.sum()) if last else len(pdf)
        chances = cube_flight(chances[:flown], words, random.Random(f"{seed}:{key}")) + chances[flown:]
        return pdf.assign(chance=land(chances, words) if last else chances)

    return run


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, seed: int = 0,
    key: str = "doc_id", source: str = "source", text: str = "text",
) -> DataFrame:
    """Decide how often each document enters the mix.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the words of all documents; no source is taken more than ``most`` times over.
    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its
    source) and ``copies``. Runs over the same rows agree.

    Null and empty texts have no words; they are drawn like the others of their
    source, and a source without any words is left out. Repeated rows are drawn
    one by one. An empty table gives no rows. Other columns are ignored. The
    driver holds one line per source.
    """
    rows = stage(
        docs.select(
            F.col(key).alias("doc_id"), F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    found = [tuple(r) for r in rows.groupBy("source").agg(F.sum("size"), F.count("*")).collect()]
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    targets = share_words([r[1] for r in found], [weights[i % len(weights)] for i in range(len(found))], most)
    plan = [
        (i, name, size, target, floor(r := round(target / size, 12) if size else 0.0), r - floor(r), ceil(n / BLOCK_ROWS))
        for i, ((name, size, n), target) in enumerate(zip(found, targets))
    ]
    plans = docs.sparkSession.createDataFrame(
        plan, "source_no int, source string, source_size long, target double, whole int, chance double, blocks int"
    )
    drawn = rows.join(F.broadcast(plans), rows["source"].eqNullSafe(plans["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target", "whole", "chance",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("blocks")).cast("int").alias("block"),
    )
    blocks = max((p[-1] for p in plan), default=1)
    done, level = None, 0
    while True:
        last = blocks == 1
        settled = drawn.groupBy("source_no", "block").applyInPandas(_settle(last, seed + level), drawn.schema)
        if not last:
            settled = stage(settled, "mix-level")
        sure = settled if last else settled.where("chance in (0, 1)")
        done = sure if done is None else done.unionByName(sure)
        if last:
            break
        blocks, level = ceil(blocks / 1024), level + 1
        drawn = settled.where("chance not in (0, 1)").withColumn("block", F.pmod("block", F.lit(blocks)).cast("int"))
    return done.select(
        "doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    )
