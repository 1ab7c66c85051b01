"""Structured Streaming jobs.

Each ``start_*`` function wires a streaming DataFrame to its sink with a
checkpoint folder, so a stopped query restarts where it left off: file
sources remember which files they read, state stores hold aggregation state,
and sinks are idempotent per micro-batch. The ``*_job`` functions run a
stream over a folder of source tables to completion (available-now trigger)
and return the resulting table.

Streams never drop late rows: there is no watermark, because every result
here must equal the batch answer over all rows. Aggregation state therefore
grows with the number of distinct keys, which the state store keeps on
disk (use the RocksDB state store provider on a cluster).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from equicat.functions.ndc import normalize_ndc
from equicat.operators import pricing as pr
from equicat.operators.listing import DEFAULT_STRENGTH, DEFAULT_UNIT
from equicat.operators.releases import DIFF_COLUMNS, diff_releases
from equicat.plans import sqlparts as _q
from equicat.session import run_folder
from equicat.sources.tables import SCHEMAS, table_path
from equicat.streaming.tables import VERSION, read_keyed_table, read_stream, upsert_batch, versions

STREAM_LISTING_COLUMNS = [
    "ndc",
    "package_src_order",
    "productndc",
    "product_id",
    "packagedescription",
    "labelername",
    "substancename",
    "active_numerator_strength",
    "active_ingred_unit",
]


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Listing ingest -------------------------------------------------------------


def start_listing_ingest(
    packages: DataFrame, products: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one listing row per NDC from a stream of package records.

    Each package joins the product records of its product NDC (a static
    table); the stateful aggregation keeps, per NDC, the joined pair with the
    smallest package then product source order, so a later record never
    replaces an earlier one and a late record still lands when its NDC is
    new. Changed NDCs of each micro-batch are upserted into the table.
    """
    spark = packages.sparkSession
    pk = packages.where(F.col("ndcpackagecode").isNotNull()).select(
        normalize_ndc("ndcpackagecode").alias("ndc"),
        F.col("src_order").alias("package_src_order"),
        "productndc",
        "packagedescription",
    )
    pr_ = products.select(
        "productndc",
        F.col("src_order").alias("product_src_order"),
        "product_id",
        "labelername",
        "substancename",
        "active_numerator_strength",
        "active_ingred_unit",
    )
    carried = [c for c in STREAM_LISTING_COLUMNS if c != "ndc"]
    best = (
        pk.join(pr_, "productndc")
        .groupBy("ndc")
        .agg(F.min_by(F.struct(*carried), F.struct("package_src_order", "product_src_order")).alias("r"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ndc", "r.*").select(
            "ndc",
            "package_src_order",
            "productndc",
            "product_id",
            F.replace(F.col("packagedescription"), F.lit("*"), F.lit("/")).alias("packagedescription"),
            "labelername",
            "substancename",
            F.coalesce("active_numerator_strength", F.lit(DEFAULT_STRENGTH)).alias("active_numerator_strength"),
            F.coalesce("active_ingred_unit", F.lit(DEFAULT_UNIT)).alias("active_ingred_unit"),
        )
        upsert_batch(spark, table_root, rows, ["ndc"], batch_id)

    writer = best.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_listing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing table after streaming every package record."""
    root = run_folder(spark, "stream-listing")
    packages = read_stream(spark, table_path(tables_dir, "fda_package"), SCHEMAS["fda_package"])
    products = spark.read.schema(SCHEMAS["fda_product"]).parquet(table_path(tables_dir, "fda_product"))
    _run(start_listing_ingest(packages, products, f"{root}/table", f"{root}/checkpoint"))
    schema = T.StructType([T.StructField(c, T.LongType() if c == "package_src_order" else T.StringType()) for c in STREAM_LISTING_COLUMNS])
    return read_keyed_table(spark, f"{root}/table", ["ndc"], schema).select(*STREAM_LISTING_COLUMNS)


# Price merge ----------------------------------------------------------------


def start_price_merge(
    crosswalk: DataFrame,
    limits: DataFrame,
    addendum: DataFrame,
    effective_date: str,
    table_path_out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Price crosswalk rows as they arrive and append them to a Parquet
    table. Limits and Addendum B are static tables, which the planner may broadcast; the
    file sink commits each batch once through its log, so a restart never
    prices a row twice."""
    priced = pr.build_prices(crosswalk, limits, addendum, effective_date)
    writer = priced.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table_path_out)


def stream_price_merge(spark: SparkSession, tables_dir: str, effective_date: str = "2026-10-05") -> DataFrame:
    """The price table after streaming every crosswalk row."""
    root = run_folder(spark, "stream-prices")
    cw = read_stream(spark, table_path(tables_dir, "ndc_crosswalk"), SCHEMAS["ndc_crosswalk"])
    lim = spark.read.schema(SCHEMAS["asp_limits"]).parquet(table_path(tables_dir, "asp_limits"))
    add = spark.read.schema(SCHEMAS["addendum_b"]).parquet(table_path(tables_dir, "addendum_b"))
    _run(start_price_merge(cw, lim, add, effective_date, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").select(*pr.PRICE_COLUMNS)


# Distinct counts ------------------------------------------------------------


def start_distinct_counts(
    stream: DataFrame, group_col: str, item_col: str, out_col: str, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running count of distinct ``item_col`` per ``group_col``: pairs are
    de-duplicated in state, counts aggregated in state, and every batch's
    changed groups upserted into the table. Exact, and independent of arrival
    order."""
    spark = stream.sparkSession
    counts = stream.dropDuplicates([group_col, item_col]).groupBy(group_col).agg(F.count(F.lit(1)).alias(out_col))

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, table_root, batch, [group_col], batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def stream_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct linked NDCs per concept after streaming every link row."""
    root = run_folder(spark, "stream-links")
    links = read_stream(spark, table_path(tables_dir, "rxn_ndc"), SCHEMAS["rxn_ndc"])
    pairs = links.select("rxcui", normalize_ndc("ndc").alias("ndc")).where(F.col("ndc").isNotNull())
    _run(start_distinct_counts(pairs, "rxcui", "ndc", "ndcs", f"{root}/table", f"{root}/checkpoint"))
    schema = T.StructType([T.StructField("rxcui", T.StringType()), T.StructField("ndcs", T.LongType())])
    return read_keyed_table(spark, f"{root}/table", ["rxcui"], schema).select("rxcui", "ndcs")


def marketing_month(col: str) -> F.Column:
    """``YYYYMM`` of a ``YYYYMMDD`` text date when year and month are valid."""
    m = F.substring(F.col(col), 1, 6)
    ok = m.rlike("^[0-9]{6}$") & (F.substring(m, 5, 2).cast("int").between(1, 12))
    return F.when(ok, m)


def stream_packages_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct packages per marketing start month after streaming every
    package record; late records update their old month."""
    root = run_folder(spark, "stream-months")
    pk = read_stream(spark, table_path(tables_dir, "fda_package"), SCHEMAS["fda_package"])
    rows = pk.select(marketing_month("startmarketingdate").alias("month"), normalize_ndc("ndcpackagecode").alias("ndc"))
    rows = rows.where(F.col("month").isNotNull() & F.col("ndc").isNotNull())
    _run(start_distinct_counts(rows, "month", "ndc", "packages", f"{root}/table", f"{root}/checkpoint"))
    schema = T.StructType([T.StructField("month", T.StringType()), T.StructField("packages", T.LongType())])
    return read_keyed_table(spark, f"{root}/table", ["month"], schema).select("month", "packages")


# Release changes ------------------------------------------------------------

RELEASE_CHANGE_COLUMNS = ["old_release", "new_release", *DIFF_COLUMNS]


def start_release_changes(
    releases: DataFrame, state_root: str, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the changes of each release against the release before it.

    The rows of every micro-batch are kept as state, so a release may arrive in parts
    and in any order: each batch compares the releases it adds to, and those after them,
    again from all rows so far. The changes of a release go to
    ``out_root/<release>/v=<batch>``, where the newest version holds; see
    :func:`read_release_changes`. A replayed batch rewrites its own versions. Rows
    without a release are left out.
    """
    spark = releases.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("release").isNotNull())
        dated.sortWithinPartitions("release").write.mode("overwrite").parquet(f"{state_root}/{VERSION}{batch_id}")
        arrived = {r.release for r in spark.read.parquet(f"{state_root}/{VERSION}{batch_id}").select("release").distinct().collect()}
        rows = spark.read.parquet(*[f"{state_root}/{VERSION}{v}" for v in versions(spark, state_root) if v <= batch_id])
        dates = sorted(r.release for r in rows.select("release").distinct().collect())
        for old, new in zip(dates, dates[1:]):
            if old in arrived or new in arrived:
                before, after = (rows.where(F.col("release") == F.lit(d)).dropDuplicates(["ndc"]) for d in (old, new))
                changes = diff_releases(before, after).select(
                    F.lit(old).alias("old_release"), F.lit(new).alias("new_release"), *DIFF_COLUMNS
                )
                changes.write.mode("overwrite").parquet(f"{out_root}/{new}/{VERSION}{batch_id}")

    writer = releases.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_release_changes(spark: SparkSession, out_root: str, dates: list[dt.date]) -> DataFrame:
    """The newest changes of the releases of ``dates``; the first release has none."""
    schema = T.StructType(
        [T.StructField("old_release", T.DateType()), T.StructField("new_release", T.DateType())]
        + [T.StructField(c, T.StringType()) for c in DIFF_COLUMNS]
    )
    found = [f"{out_root}/{d}/{VERSION}{v[-1]}" for d in dates if (v := versions(spark, f"{out_root}/{d}"))]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def stream_release_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All release-to-release changes after streaming every release."""
    root = run_folder(spark, "stream-releases")
    cat = read_stream(spark, table_path(tables_dir, "published_catalog"), SCHEMAS["published_catalog"])
    _run(start_release_changes(cat, f"{root}/state", f"{root}/out", f"{root}/checkpoint"))
    dates = spark.read.parquet(table_path(tables_dir, "published_catalog")).select("release").distinct().collect()
    return read_release_changes(spark, f"{root}/out", [r.release for r in dates if r.release])


# Reference SQL (DuckDB, source tables as views) for the streamed results;
# each equals the batch answer over all rows.

STREAM_LISTING_INGEST_SQL = f"""
WITH {_q.LISTING_CTE}
SELECT ndc, package_src_order, productndc, product_id, packagedescription, labelername, substancename,
       active_numerator_strength, active_ingred_unit
FROM listing
"""

STREAM_PRICE_MERGE_SQL = f"WITH {_q.price_rows_cte('2026-10-05')} SELECT * FROM prices"

STREAM_LINK_COUNTS_SQL = f"WITH {_q.LINKS_CTE} SELECT rxcui, count(*) AS ndcs FROM links GROUP BY rxcui"

STREAM_PACKAGES_BY_MONTH_SQL = f"""
SELECT month, count(DISTINCT ndc) AS packages FROM (
  SELECT substring(startmarketingdate, 1, 6) AS month, {_q.ndc('ndcpackagecode')} AS ndc FROM fda_package
) WHERE regexp_full_match(month, '[0-9]{{6}}') AND CAST(substring(month, 5, 2) AS INTEGER) BETWEEN 1 AND 12
  AND ndc IS NOT NULL
GROUP BY month
"""

STREAM_RELEASE_CHANGES_SQL = """
WITH rels AS (SELECT release AS new_release, lag(release) OVER (ORDER BY release) AS old_release
              FROM (SELECT DISTINCT release FROM published_catalog)),
pairs AS (SELECT * FROM rels WHERE old_release IS NOT NULL),
cat AS (SELECT DISTINCT * FROM published_catalog),
o AS (SELECT p.old_release, p.new_release, c.* EXCLUDE (release) FROM pairs p JOIN cat c ON c.release = p.old_release),
n AS (SELECT p.old_release, p.new_release, c.* EXCLUDE (release) FROM pairs p JOIN cat c ON c.release = p.new_release),
j AS (
  SELECT coalesce(o.old_release, n.old_release) AS old_release, coalesce(o.new_release, n.new_release) AS new_release,
         coalesce(o.ndc, n.ndc) AS ndc, o.equiv_code AS oc, n.equiv_code AS nc, o.description AS od, n.description AS nd,
         o.strength AS os, n.strength AS ns, o.measure AS om, n.measure AS nm
  FROM o FULL OUTER JOIN n ON o.ndc = n.ndc AND o.new_release = n.new_release
)
SELECT old_release, new_release, ndc,
       CASE WHEN oc IS NULL AND nc IS NOT NULL THEN 'new' WHEN oc IS NOT NULL AND nc IS NULL THEN 'deprecated' ELSE 'changed' END AS change,
       oc AS old_code, nc AS new_code,
       CASE WHEN oc IS NOT NULL AND nc IS NULL THEN od ELSE nd END AS description,
       CASE WHEN oc IS NOT NULL AND nc IS NULL THEN os ELSE ns END AS strength,
       CASE WHEN oc IS NOT NULL AND nc IS NULL THEN om ELSE nm END AS measure,
       CAST(NULL AS VARCHAR) AS old_description, CAST(NULL AS VARCHAR) AS new_description
FROM j WHERE (oc IS NULL) <> (nc IS NULL) OR oc <> nc
UNION ALL
SELECT old_release, new_release, ndc, 'description', oc, nc, NULL, NULL, NULL, od, nd
FROM j WHERE (oc IS NOT NULL OR nc IS NOT NULL) AND od IS DISTINCT FROM nd
"""
