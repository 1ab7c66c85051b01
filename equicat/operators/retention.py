"""How much of a supplier's range two releases have in common, from stored summaries.

A range is summarized by the smallest hashes of its NDCs. Two summaries give the smallest hashes
of both ranges together: how far these reach tells how many NDCs there are, and the share that
both hold tells how many were kept. Ranges of up to ``HASHES`` NDCs are summarized
whole, so their numbers are exact; beyond that the standard error is below 1 percent of the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equicat.functions.text import trim_ws

HASHES = 16_384


def summarize_ranges(catalog: DataFrame, hashes: int = HASHES) -> DataFrame:
    """``supplier, release, hashes`` with the smallest hashes of each supplier's NDCs in each
    release, in rising order. A release's summaries don't depend on other releases."""
    rows = catalog.select(F.upper(trim_ws("supplier")).alias("supplier"), "release", F.xxhash64("ndc").alias("hash"))
    smallest = Window.partitionBy("supplier", "release").orderBy("hash")
    ranked = rows.dropna().distinct().withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= hashes)
    return ranked.groupBy("supplier", "release").agg(F.array_sort(F.collect_list("hash")).alias("hashes"))


def range_retention(summaries: DataFrame, hashes: int = HASHES) -> DataFrame:
    """``supplier, earlier_release, later_release, kept, total`` for every two releases that
    list a supplier: the estimated numbers of NDCs in both and in at least one of its ranges."""
    earlier = summaries.select("supplier", F.col("release").alias("earlier_release"), F.col("hashes").alias("a"))
    later = summaries.select("supplier", F.col("release").alias("later_release"), F.col("hashes").alias("b"))
    pairs = earlier.join(later, "supplier").where("earlier_release < later_release")
    both = pairs.withColumn("together", F.slice(F.array_sort(F.array_union("a", "b")), 1, hashes))
    both = both.withColumn("shared", F.size(F.array_intersect("together", F.array_intersect("a", "b"))))
    reach = (F.element_at("together", -1).cast("double") + 2.0**63) / 2.0**64  # share of all hashes up to the last
    total = F.when(F.size("together") < hashes, F.size("together").cast("double")).otherwise((hashes - 1) / reach)
    return both.select(
        "supplier", "earlier_release", "later_release",
        F.round(F.col("shared") / F.size("together") * total).cast("long").alias("kept"), F.round(total).cast("long").alias("total"),
    )
