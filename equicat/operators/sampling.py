"""Reproducible stratified sampling.

Each row is kept when a hash of its id and the seed, read as a number in
[0, 1), falls below the fraction. The decision depends only on the id and
the seed, never on partitioning or task order, so the same seed gives the
same sample on any cluster. Each stratum also keeps its row with the
smallest hash, so no stratum comes back empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_LONG = 0x7FFFFFFFFFFFFFFF


def uniform_hash(id_col: str, seed: int) -> F.Column:
    """A deterministic pseudo-random number in [0, 1) per id."""
    h = F.xxhash64(F.col(id_col).cast("string"), F.lit(int(seed))).bitwiseAND(F.lit(_MAX_LONG))
    return h.cast("double") / F.lit(float(2**63))


def stratified_sample(df: DataFrame, stratum: str, id_col: str, fraction: float, seed: int) -> DataFrame:
    """Rows of ``df`` kept with probability ``fraction`` per stratum, at
    least one per stratum; returns ``(id_col, stratum)``."""
    scored = df.select(id_col, stratum).withColumn("__u", uniform_hash(id_col, seed))
    kept = scored.where(F.col("__u") < F.lit(float(fraction))).select(id_col, stratum)
    floor = (
        scored.groupBy(stratum)
        .agg(F.min_by(F.col(id_col), F.struct("__u", id_col)).alias(id_col))
        .select(id_col, stratum)
    )
    return kept.unionByName(floor).distinct()
