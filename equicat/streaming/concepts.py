"""Keep the concept of every listed package repaired while terminology links arrive.

The batch job weighs all links and votes over all groups anew. Here the counts behind both are
stored, and a micro-batch only revisits what its links touch: packages that share a dose key and
concept with a new link choose again, and groups that hold a concept whose count changed vote
again. Every table is as it was before a batch until the batch is done, so a batch that is run
again after a stop starts from the same counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from equicat.operators.concepts import most_frequent, repaired_concept
from equicat.operators.terminology import concept_family, normalized_links
from equicat.plans.catalog import _standardized
from equicat.session import run_folder, stage
from equicat.sources.tables import SCHEMAS, table_path
from equicat.streaming.tables import BATCH_COL, merged_view, read_keyed_table, read_stream, upsert_batch

# The stored tables: their keys, and all their columns.
LINKS = (["ndc", "rxcui"], "ndc string, rxcui string, dose_key string")
WEIGHTS = (["dose_key", "rxcui"], "dose_key string, rxcui string, n long")
COUNTS = (["rxcui"], "rxcui string, n long")
PACKAGES = (["ndc"], "ndc string, rxcui string, first string, second string")
RESULT = "ndc string, rxcui string, family string"


def voting_keys(standardized: DataFrame) -> DataFrame:
    """``ndc``, ``dose_key`` and the two groups each listed package votes in. Missing
    names form a group of their own."""

    def group(name: Column) -> Column:
        return F.concat("dose_key", F.lit("\u0001"), F.coalesce(name, F.lit("\u0000")))

    return standardized.select(
        "ndc", "dose_key", group(F.lower("proprietaryname")).alias("brand_group"), group(F.col("substancename")).alias("substance_group")
    )


def _changes(packages: DataFrame, before: str, after: str) -> DataFrame:
    """How the number of packages with each concept changes. Concepts that as many
    packages left as took stay in, since their groups changed."""
    moved = packages.where(~F.col(before).eqNullSafe(F.col(after)))
    sides = F.array(F.struct(F.col(before).alias("rxcui"), F.lit(-1).alias("d")), F.struct(F.col(after).alias("rxcui"), F.lit(1).alias("d")))
    return moved.select(F.explode(sides).alias("x")).where("x.rxcui is not null").groupBy("x.rxcui").agg(F.sum("x.d").alias("d"))


def _added(counts: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """The new counts of the keys in ``changes``."""
    return changes.join(counts, keys, "left").select(*keys, (F.coalesce("n", F.lit(0)) + F.col("d")).alias("n"))


def _votes(packages: DataFrame, concept: str, group: str, changed: DataFrame, counts: DataFrame) -> DataFrame:
    """``group`` and ``winner`` of each group that holds a concept of ``changed``."""
    held = packages.select(group, F.col(concept).alias("rxcui")).where("rxcui is not null").distinct()
    again = held.join(changed, "rxcui", "left_semi").select(group).distinct()
    return held.join(again, group, "left_semi").join(counts, "rxcui").groupBy(group).agg(most_frequent("rxcui", "n").alias("winner"))


def apply_links(links: DataFrame, keys: DataFrame, root: str, batch_id: int) -> None:
    """Add the links of one micro-batch to the tables under ``root``."""
    spark = keys.sparkSession

    def stored(name: str, table: tuple[list[str], str], upto: int = batch_id - 1) -> DataFrame:
        found = merged_view(spark, f"{root}/{name}", table[0], upto=upto)
        return spark.createDataFrame([], table[1]) if found is None else found.drop(BATCH_COL)

    def save(name: str, table: tuple[list[str], str], rows: DataFrame) -> DataFrame:
        upsert_batch(spark, f"{root}/{name}", rows, table[0], batch_id)
        return stored(name, table, batch_id)

    fresh = normalized_links(links).where("rxcui is not null").join(keys.select("ndc", "dose_key"), "ndc")
    fresh = stage(fresh.select("ndc", "rxcui", "dose_key").distinct().join(stored("links", LINKS), LINKS[0], "left_anti"), "new-links")
    if fresh.isEmpty():
        return
    linked = save("links", LINKS, fresh)
    heavier = fresh.groupBy(*WEIGHTS[0]).agg(F.count(F.lit(1)).alias("d"))
    weights = save("weights", WEIGHTS, _added(stored("weights", WEIGHTS), heavier, WEIGHTS[0]))
    choosing = linked.join(heavier, WEIGHTS[0], "left_semi").select("ndc").distinct()
    chosen = linked.join(choosing, "ndc", "left_semi").join(weights, WEIGHTS[0]).groupBy("ndc").agg(most_frequent("rxcui", "n").alias("chosen"))

    before = keys.join(stored("packages", PACKAGES), "ndc", "left")
    packages = stage(before.join(chosen, "ndc", "left").withColumn("chosen", F.coalesce("chosen", "rxcui")), "package-choices")
    for concept, old, group, name in (("chosen", "rxcui", "brand_group", "first"), ("new_first", "first", "substance_group", "second")):
        changed = stage(_changes(packages, old, concept), "changed-concepts")
        counts = save(f"{old}-counts", COUNTS, _added(stored(f"{old}-counts", COUNTS), changed, COUNTS[0]))
        votes = _votes(packages, concept, group, changed, counts)
        packages = stage(packages.join(votes, group, "left").withColumn(f"new_{name}", F.coalesce("winner", name)).drop("winner"), "package-votes")

    moved = packages.where(~F.struct("rxcui", "first", "second").eqNullSafe(F.struct("chosen", "new_first", "new_second")))
    upsert_batch(
        spark, f"{root}/packages", moved.select("ndc", F.col("chosen").alias("rxcui"), F.col("new_first").alias("first"), F.col("new_second").alias("second")),
        ["ndc"], batch_id,
    )
    family = concept_family(repaired_concept(F.col("chosen"), F.col("new_second")))
    old_family = concept_family(repaired_concept(F.col("rxcui"), F.col("second")))
    other = moved.where(~F.struct("rxcui", old_family).eqNullSafe(F.struct("chosen", family)))
    upsert_batch(spark, f"{root}/result", other.select("ndc", F.col("chosen").alias("rxcui"), family.alias("family")), ["ndc"], batch_id)


def start_concept_repair(links: DataFrame, keys: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply a stream of terminology links. ``keys`` are the :func:`voting_keys` of the
    whole listing; :func:`repaired_packages` reads the result at any time."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_links(batch, keys, root, batch_id)

    writer = links.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def repaired_packages(spark: SparkSession, keys: DataFrame, root: str) -> DataFrame:
    """``ndc``, ``rxcui`` and ``family`` of every listed package, null where no link
    says anything yet."""
    found = read_keyed_table(spark, f"{root}/result", ["ndc"], spark.createDataFrame([], RESULT).schema)
    return keys.select("ndc").join(found, "ndc", "left").select("ndc", "rxcui", "family")


def stream_concept_repair(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The repaired concepts of all listed packages after streaming every link."""
    root = run_folder(spark, "stream-concepts")
    keys = stage(voting_keys(_standardized(spark, tables_dir)[1]), "voting-keys")
    links = read_stream(spark, table_path(tables_dir, "rxn_ndc"), SCHEMAS["rxn_ndc"], files_per_batch)
    query = start_concept_repair(links, keys, root, f"{root}/checkpoint")
    query.awaitTermination()
    return repaired_packages(spark, keys, root)
