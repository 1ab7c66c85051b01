"""Groups of packages whose unrounded doses are nearly equal.

Rounded strengths merge small doses (88 and 100 micrograms both print as 0.1 mg) and part
others that labels state slightly differently. Here the totals of comparable packages are put in
order, and a new group begins wherever one lies clearly above the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOLERANCE = 0.02


def dose_groups(standardized: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``ndc, dose_group, packages`` of every package with a substance and all totals.

    ``standardized`` has one row per NDC with ``substancename``, ``dose_class`` and the
    ``ingredients`` with their totals. Packages are comparable if these texts and the lists of
    units are equal. They form a group if none of their ingredients parts them; the group is named by
    its smallest NDC. Equal totals are put in order once, however many packages have them."""
    total = F.transform("ingredients", lambda x: F.when(x["has_slash"], x["total"]).otherwise(x["value"]))
    rows = standardized.where("substancename is not null").select(
        "ndc", total.alias("totals"),
        F.to_json(F.struct("substancename", "dose_class", F.transform("ingredients", lambda x: x["measure_unit"]).alias("units"))).alias("kind"),
    ).where(F.forall("totals", lambda x: x.isNotNull()))
    each = rows.select("ndc", "kind", F.posexplode("totals").alias("position", "total"))
    rising = Window.partitionBy("kind", "position").orderBy("total")
    levels = each.select("kind", "position", "total").distinct().withColumn("before", F.lag("total").over(rising))
    apart = F.coalesce(F.col("total") > F.col("before") * (1 + tolerance), F.lit(False)).cast("int")
    levels = levels.withColumn("level", F.sum(apart).over(rising)).drop("before")
    placed = each.join(levels, ["kind", "position", "total"]).groupBy("ndc", "kind").agg(
        F.array_sort(F.collect_list(F.struct("position", "level"))).alias("levels")
    )
    groups = placed.groupBy("kind", "levels").agg(F.min("ndc").alias("dose_group"), F.count(F.lit(1)).alias("packages"))
    return placed.join(groups, ["kind", "levels"]).select("ndc", "dose_group", "packages")
