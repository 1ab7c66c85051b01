"""Concept resolution: which RxNorm concept each listed package gets.

Links are many-to-many, a seventh of packages have none, and some link to an
id ending in 9 beside their real family. Resolution is global: a candidate's
weight is how often it occurs across the whole table, so every step is a
table-wide aggregation joined back, never a per-row lookup.

Skew: all unlinked packages share the null concept, and one dose key or
brand can hold a large share of rows. Null concepts are spread into
distinct non-matching join keys or left out of the counts, votes are
pre-aggregated to distinct (group, concept) pairs before any table-wide
step, and group results are joined back on unique keys so adaptive
execution can split a hot partition of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equicat.operators.terminology import concept_family, normalized_links


def _numeric(c: Column) -> Column:
    return c.try_cast("decimal(38,0)")


def link_concepts(listing: DataFrame, links: DataFrame) -> DataFrame:
    """Every listed NDC with each distinct concept linked to it, or one row
    with a null concept when none is. Links for unlisted NDCs give nothing."""
    pairs = normalized_links(links).where(F.col("rxcui").isNotNull())
    return listing.select("ndc").join(pairs, "ndc", "left").select("ndc", "rxcui")


def _spread_key(value: Column, spread: Column) -> Column:
    """Join key that keeps real values and turns each null into a distinct
    value that matches nothing, so null rows spread over all partitions
    instead of piling into one."""
    return F.coalesce(value, F.concat(F.lit("\u0000"), spread.cast("string")))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"__r_{k}" for k in keys])


def choose_concept(candidates: DataFrame) -> DataFrame:
    """One concept per NDC from ``(ndc, rxcui, dose_key)`` candidates.

    Each non-null candidate is weighted by how many candidate rows share its
    ``(rxcui, dose_key)`` pair across the whole table; the heaviest wins, ties
    going to the lower numeric id. An NDC whose only candidate is null keeps
    a null concept. Returns ``(ndc, rxcui)``.
    """
    counts = (
        candidates.where(F.col("rxcui").isNotNull())
        .groupBy("rxcui", "dose_key")
        .agg(F.count(F.lit(1)).alias("weight"))
        .select(F.col("rxcui").alias("__k"), F.col("dose_key").alias("__d"), "weight")
    )
    key = _spread_key(F.col("rxcui"), F.col("ndc"))
    scored = candidates.join(
        counts, (key == F.col("__k")) & F.col("dose_key").eqNullSafe(F.col("__d")), "left"
    )
    return scored.groupBy("ndc").agg(
        F.max_by(
            "rxcui", F.struct(F.coalesce("weight", F.lit(0)), -_numeric(F.col("rxcui")), F.col("rxcui"))
        ).alias("rxcui")
    )


def _vote(df: DataFrame, src: str, groups: list[str], out: str) -> DataFrame:
    """Give every row the member of its group whose ``src`` value is most
    frequent over the whole table (ties: lower numeric id; a group with no
    value gets null).

    Rows are first reduced to distinct ``(group, value)`` pairs with their
    row counts (partial aggregation map-side); the table-wide count per
    value and the per-group winner are computed on those pairs, so the full
    table is shuffled only for the final join of winners back to rows."""
    pairs = df.where(F.col(src).isNotNull()).groupBy(*groups, src).agg(F.count(F.lit(1)).alias("__m"))
    counts = pairs.groupBy(src).agg(F.sum("__m").alias("__n"))
    winners = (
        pairs.join(counts, src)
        .groupBy(*groups)
        .agg(F.max_by(F.col(src), F.struct(F.col("__n"), -_numeric(F.col(src)), F.col(src))).alias(out))
    )
    return _null_safe_join(df, winners, groups)


def repaired_concept(own: Column, won: Column) -> Column:
    """The vote's winner for a missing concept, and for an id ending in 9 whose next
    decade of ids holds the winner; else the package's own concept."""
    next_decade = (F.floor(_numeric(own) / 10) + 1) == F.floor(_numeric(won) / 10)
    return (
        F.when(own.isNull(), won)
        .when(own.endswith("9") & won.isNotNull() & F.coalesce(next_decade, F.lit(False)), won)
        .otherwise(own)
    )


def most_frequent(concept: str, count: str) -> Column:
    """Aggregate: the concept with the highest count; ties go to the lower number."""
    return F.max_by(concept, F.struct(F.col(count), -_numeric(F.col(concept)), F.col(concept)))


def repair_concepts(rows: DataFrame) -> DataFrame:
    """Fill missing concepts and re-home ids ending in 9 by two votes.

    ``rows`` has one row per NDC with ``rxcui``, ``dose_key``, ``brand`` and
    ``substance``. The first vote runs over (dose key, lower-cased brand)
    groups, the second over (dose key, substance) groups using the first
    vote's result. Only rows with a null id or an id ending in 9 take the
    outcome, and an id ending in 9 only when the winner lies in the next
    decade of ids. Adds ``repaired_rxcui`` and ``family`` (the repaired id
    without its last digit).
    """
    base = rows.withColumn("__brand", F.lower("brand"))
    first = _vote(base, "rxcui", ["dose_key", "__brand"], "__v1")
    second = _vote(first, "__v1", ["dose_key", "substance"], "__v2")
    return (
        second.withColumn("repaired_rxcui", repaired_concept(F.col("rxcui"), F.col("__v2")))
        .withColumn("family", concept_family(F.col("repaired_rxcui")))
        .drop("__brand", "__v1", "__v2")
    )
