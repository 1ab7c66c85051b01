"""When equivalent packages were on the market.

Marketing periods are swept from their first day to the day after their last: each start adds
one to a running count and each end takes one away. Changes that fall on one day are summed before
they are sorted, so even the most common code has no more rows than there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equicat.functions.ndc import normalize_ndc
from equicat.functions.text import trim_ws
from equicat.operators.listing import _yyyymmdd


def _running(change: str, by: list[str]) -> Column:
    return F.sum(change).over(Window.partitionBy(*by).orderBy("day"))


def _members_present(periods: DataFrame, member: str, name: str) -> DataFrame:
    """Per code and day, the change in the number of members with at least one
    period that covers the day."""
    by = ["equiv_code", member]
    days = F.explode(F.array(
        F.struct(F.col("from").alias("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"))
    ))
    changes = periods.select(*by, days.alias("x")).select(*by, "x.*").where(F.col("day").isNotNull())
    daily = changes.groupBy(*by, "day").agg(F.sum("change").alias("change")).where("change <> 0")
    level = daily.withColumn("level", _running("change", by))
    turned = (F.col("level") > 0).cast("int") - (F.col("level") - F.col("change") > 0).cast("int")
    return level.groupBy("equiv_code", "day").agg(F.sum(turned).alias(name))


def market_coverage(release: DataFrame, packages: DataFrame) -> DataFrame:
    """Per equivalence code the runs of days with the same numbers of packages and suppliers on
    the market: ``equiv_code, valid_from, valid_to, packages, suppliers``.

    Runs follow each other without holes from the first day on; a gap in supply is a run with
    0 and 0. The last run has no end. A listing record without a readable start, or that
    ends before it starts, covers no day; one without a readable end goes on for ever. Several
    records of a package count once."""
    periods = packages.select(
        normalize_ndc("ndcpackagecode").alias("ndc"), _yyyymmdd("startmarketingdate").alias("from"),
        F.date_add(_yyyymmdd("endmarketingdate"), 1).alias("until"),
    ).where("from is not null and (until is null or until > from)")
    coded = release.where("equiv_code is not null").select("equiv_code", "ndc", F.upper(trim_ws("supplier")).alias("supplier"))
    sold = coded.distinct().join(periods, "ndc")
    counted = _members_present(sold, "ndc", "packages").join(
        _members_present(sold.where("supplier is not null"), "supplier", "suppliers"), ["equiv_code", "day"], "full"
    ).na.fill(0)
    changed = counted.where("packages <> 0 or suppliers <> 0")
    return changed.select(
        "equiv_code", F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(Window.partitionBy("equiv_code").orderBy("day")), 1).alias("valid_to"),
        _running("packages", ["equiv_code"]).alias("packages"), _running("suppliers", ["equiv_code"]).alias("suppliers"),
    )
