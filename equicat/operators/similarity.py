"""Near-duplicate names by character-trigram Jaccard similarity.

An exact set-similarity self-join by partition signatures (Arasu, Ganti and
Kaushik, "Efficient exact set-similarity joins", VLDB 2006): two sets of
``n`` and ``m`` trigrams that reach the threshold ``t`` differ in at most
``d = (n + m) * (1 - t) / (1 + t)`` trigrams. Dealt by hash into ``d + 1``
parts, they agree in at least one whole part, so names meet on whole parts,
never on one trigram that many names share. Sizes are banded, because the
number of parts depends on them; a name can only match names of its own band
or the next ones.

Names that meet are compared by a sketch first: 256 bits, each flipped by every
trigram that falls on it. Two sketches differ in no more bits than the sets in
trigrams, so this drops no qualifying pair. What is left is verified exactly.

The trigram sets and signatures are written to the checkpoint folder, since the
self-join and the verification read each of them twice.
"""

from __future__ import annotations

from math import ceil, floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.session import stage

SKETCH_WORDS = 4  # of 64 bits
NEAR = 1e-9


def shingles(col: str, k: int = 3) -> F.Column:
    """The set of ``k``-character substrings of a text."""
    c = F.col(col)
    n = F.length(c) - (k - 1)
    return F.when(
        n >= 1, F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(c, i, k)))
    ).otherwise(F.array())


def part_signatures(hashes: np.ndarray, band: int, parts: int) -> np.ndarray:
    """One number for each part of a set, equal for equal parts of the same band."""
    signatures = np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)
    np.add.at(signatures, (hashes >> np.uint64(32)) % np.uint64(parts), hashes | np.uint64(1))
    return signatures.view(np.int64)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of the hashes fall on them."""
    odd = np.bincount((hashes % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def candidate_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Different pairs ``(a, b)`` of ``row_no`` that may reach the threshold, among them all
    that do. ``sets`` has ``row_no``, the set ``sh`` and its size ``n``, at least 1."""
    t = float(threshold)
    apart = max(0.0, (1 - t) / (1 + t))  # share of both sizes in which similar sets can differ
    width = -log(min(t, 0.9))

    def parts(band: int) -> int:
        largest = ceil(np.exp(width * (band + 1)) - NEAR) - 1
        return floor(2 * largest * apart + NEAR) + 1

    @F.pandas_udf("own array<long>, next array<long>, sketch array<long>")
    def sign(sets: pd.Series) -> pd.DataFrame:
        rows = []
        for hashes in sets:
            hashes = np.asarray(hashes, np.int64).view(np.uint64)
            band = floor(log(len(hashes)) / width + NEAR)
            rows.append((*(part_signatures(hashes, b, parts(b)) for b in (band, band + 1)), parity_sketch(hashes)))
        return pd.DataFrame(rows, columns=["own", "next", "sketch"])

    signed = sets.select("row_no", "n", sign(F.transform("sh", lambda s: F.xxhash64(s))).alias("s"))
    words = [F.col("s.sketch")[i].alias(f"w{i}") for i in range(SKETCH_WORDS)]
    signed = stage(signed.select("row_no", "n", "s.own", "s.next", *words), "similarity-signatures")
    kept = ["row_no", "n", *(f"w{i}" for i in range(SKETCH_WORDS))]
    larger = signed.select(*kept, F.explode("own").alias("part")).alias("x")
    smaller = signed.select(*kept, F.explode(F.concat("own", "next")).alias("part")).alias("y")
    differing = sum(F.bit_count(F.col(f"x.w{i}").bitwiseXOR(F.col(f"y.w{i}"))) for i in range(SKETCH_WORDS))
    first = (F.col("x.n") > F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.row_no") < F.col("y.row_no")))
    return (
        larger.join(smaller, F.col("x.part") == F.col("y.part"))
        .where(first & (F.col("y.n") >= F.col("x.n") * F.lit(t) - F.lit(NEAR)))
        .where(differing <= (F.col("x.n") + F.col("y.n")) * F.lit(apart) + F.lit(NEAR))
        .select(F.col("x.row_no").alias("a"), F.col("y.row_no").alias("b"))
        .distinct()
    )


def similar_names(names: DataFrame, col: str, threshold: float) -> DataFrame:
    """All pairs ``(name_a, name_b)``, ``name_a < name_b``, of distinct names
    whose trigram sets have Jaccard similarity at least ``threshold``, a number above 0."""
    sets = names.select(F.col(col).alias("name")).distinct().withColumn("sh", shingles("name"))
    sets = sets.withColumn("n", F.size("sh")).where(F.col("n") > 0)
    sets = stage(sets.withColumn("row_no", F.monotonically_increasing_id()), "similarity-sets")
    sa = sets.select(F.col("row_no").alias("a"), F.col("name").alias("one"), F.col("sh").alias("sh_a"))
    sb = sets.select(F.col("row_no").alias("b"), F.col("name").alias("other"), F.col("sh").alias("sh_b"))
    scored = candidate_pairs(sets, threshold).join(sa, "a").join(sb, "b").select(
        F.least("one", "other").alias("name_a"),
        F.greatest("one", "other").alias("name_b"),
        (
            F.size(F.array_intersect("sh_a", "sh_b")).cast("double") / F.size(F.array_union("sh_a", "sh_b")).cast("double")
        ).alias("similarity"),
    )
    return scored.where(F.col("similarity") >= F.lit(float(threshold)))
