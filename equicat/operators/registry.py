"""A lasting registry of equivalence codes.

Codes cut from a digest can collide, and a rebuilt catalog may give a group another one. The
registry gives every group of equivalent packages a sequential number and a code of its own.
Each release adds the groups that are new in it as further rows; stored rows never change.

A group asks for the code that most of its packages have. Where an earlier group holds it, the
group goes on to the next free code, counting up. All groups do so at once, in rounds: of
those at one code the earliest stays and the others move on. That ends with the same codes as
registering them one after another, because every code prefers the earlier group.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equicat.operators.codes import _SPARK_BASE32, CODE_ALPHABET, CODE_LENGTH
from equicat.session import list_subfolders, stage

KEY = ["generic_description", "dosage_route", "strength", "measure"]
CODE = f"^[{CODE_ALPHABET}]+\\z"
REGISTRY = T.StructType(
    [T.StructField(c, T.StringType()) for c in KEY]
    + [T.StructField("number", T.LongType()), T.StructField("code", T.StringType()), T.StructField("first_release", T.DateType())]
)


def _value(code: Column) -> Column:
    """The number that a code writes in its 32 digits."""
    return F.conv(F.translate(code, CODE_ALPHABET, _SPARK_BASE32), 32, 10).cast("long")


def _code(value: Column, width: Column) -> Column:
    digits = F.translate(F.conv(value.cast("string"), 10, 32), _SPARK_BASE32, CODE_ALPHABET)
    return F.lpad(digits, width, "0")


def numbered(rows: DataFrame, order: list[str], after: int) -> DataFrame:
    """Add ``number``, counting on from ``after`` in the given order. Rows are sorted by
    ranges, so no task sees more than its share; only the ranges' sizes reach the driver."""
    ranges = stage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("__range", F.spark_partition_id()).withColumn("__at", F.monotonically_increasing_id()),
        "ranked-rows",
    )
    first, starts = after + 1, []
    for r in ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("n"), F.min("__at").alias("at")).orderBy("__range").collect():
        starts.append((r["__range"], first - r["at"]))
        first += r["n"]
    offsets = rows.sparkSession.createDataFrame(starts, "__range int, __offset long")
    found = ranges.join(F.broadcast(offsets), "__range")  # one row for each range
    return found.withColumn("number", F.col("__at") + F.col("__offset")).drop("__range", "__at", "__offset")


def settle_codes(new: DataFrame, taken: DataFrame) -> DataFrame:
    """``number``, ``width`` and ``value`` of each row of ``new``, moved on to the next free
    value of its width where a smaller number holds it. ``taken`` holds values that stay."""
    full = new.select("width").unionByName(taken.select("width")).groupBy("width").count()
    if full.where(F.col("count") > F.pow(F.lit(32.0), F.col("width"))).head(1):
        raise ValueError("more groups than codes: use a larger code length")
    placed = stage(new.select("number", "width", "value"), "registry-codes")
    open_ = placed
    while True:
        # Only values that a row moved to in the last round can be contested.
        asked = open_.select("width", "value").distinct()
        rivals = placed.unionByName(taken.select("number", "width", "value")).join(asked, ["width", "value"], "left_semi")
        # Each rival ends behind all earlier ones, so the third can go on by two at once.
        behind = rivals.withColumn("behind", F.row_number().over(Window.partitionBy("width", "value").orderBy("number")) - 1)
        after = (F.col("value") + F.col("behind")) % F.pow(F.lit(32.0), F.col("width")).cast("long")
        open_ = stage(behind.where("behind > 0").select("number", "width", after.alias("value")), "registry-moves")
        if open_.isEmpty():
            return placed
        placed = stage(placed.join(open_, "number", "left_anti").unionByName(open_), "registry-codes")


def read_registry(spark: SparkSession, root: str) -> DataFrame:
    parts = [f"{root}/{name}" for name in list_subfolders(spark, root)]
    return spark.read.schema(REGISTRY).parquet(*parts) if parts else spark.createDataFrame([], REGISTRY)


def register_release(release: DataFrame, release_date, root: str, code_length: int = CODE_LENGTH) -> None:
    """Add the groups of a release that the registry under ``root`` lacks.

    A group is a combination of substances, route, strength and measure. Rows in which one of
    these or a valid code is missing don't count. New groups are numbered in the order of
    their texts. A release without new groups, such as one registered before, writes nothing."""
    spark = release.sparkSession
    known = read_registry(spark, root)
    valid = release.dropna(subset=KEY).where(F.col("equiv_code").rlike(CODE))
    votes = valid.groupBy(*KEY, "equiv_code").agg(F.count(F.lit(1)).alias("n"))
    asked = votes.groupBy(*KEY).agg(F.min_by("equiv_code", F.struct(-F.col("n"), "equiv_code")).alias("asked"))
    new = numbered(asked.join(known, KEY, "left_anti"), KEY, known.count())
    new = new.withColumn("asked", F.left("asked", F.lit(code_length)))
    new = stage(new.withColumn("width", F.length("asked")).withColumn("value", _value(F.col("asked"))), "registry-new")
    if new.isEmpty():
        return
    taken = known.select("number", F.length("code").alias("width"), _value(F.col("code")).alias("value"))
    codes = settle_codes(new, taken).select("number", _code(F.col("value"), F.col("width")).alias("code"))
    rows = new.join(codes, "number").withColumn("first_release", F.lit(release_date).cast("date")).select(*REGISTRY.names)
    rows.write.parquet(f"{root}/{release_date}-{uuid.uuid4().hex[:12]}")


def code_registry(catalog: DataFrame, root: str, code_length: int = CODE_LENGTH) -> DataFrame:
    """Register all releases of a published catalog in the order of their dates, and
    return the registry. Releases registered before change nothing."""
    dates = [r["release"] for r in catalog.select("release").where("release is not null").distinct().orderBy("release").collect()]
    for date in dates:
        register_release(catalog.where(F.col("release") == F.lit(date)), date, root, code_length)
    return read_registry(catalog.sparkSession, root)
