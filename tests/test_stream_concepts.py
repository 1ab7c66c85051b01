"""Repairing concepts link by link against the job over all links."""

from pyspark.sql import functions as F

from equicat.plans.catalog import _standardized, resolve_concepts
from equicat.session import run_folder, stage
from equicat.streaming.concepts import apply_links, repaired_packages, stream_concept_repair, voting_keys
from equicat.streaming.tables import applied_batches, upsert_batch, versions


def rows(df):
    return sorted(map(tuple, df.select("ndc", "rxcui", "family").collect()))


def test_every_state_equals_the_whole_job(spark, sf001):
    tables, standardized = _standardized(spark, sf001)
    keys, root = stage(voting_keys(standardized), "voting-keys"), run_folder(spark, "concepts-test")
    dealt = stage(tables.rxn_ndc.withColumn("part", F.pmod(F.xxhash64("rxcui", "ndc"), F.lit(3))), "dealt-links")
    for batch in range(3):
        earlier = rows(repaired_packages(spark, keys, root))
        apply_links(dealt.where(F.col("part") == batch), keys, root, batch)
        if batch == 1:  # a batch that is run again after a stop
            apply_links(dealt.where(F.col("part") == batch), keys, root, batch)
        if batch:
            assert rows(repaired_packages(spark, keys, root)) == rows(resolve_concepts(standardized, dealt.where(F.col("part") <= batch)))
    apply_links(dealt.limit(50), keys, root, 3)  # known links change nothing
    assert applied_batches(spark, f"{root}/result") == [0, 1, 2]
    written = rows(spark.read.parquet(f"{root}/result/delta/batch-2"))
    assert written and not set(written) & set(earlier)  # only packages whose result changed


def test_streamed_links_without_terminology(spark, odd):
    found = stream_concept_repair(spark, odd)
    assert found.count() == found.select("ndc").distinct().count() > 0


def test_tables_with_dates_as_batches_are_compacted(spark):
    root = run_folder(spark, "compaction-test")
    for i, day in enumerate((20260105, 20260202, 20260302, 20260406)):
        upsert_batch(spark, root, spark.createDataFrame([(1, i)], "k int, v int"), ["k"], day, compact_every=2)
    assert versions(spark, f"{root}/base") == [20260202, 20260406]
