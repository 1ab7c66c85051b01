"""Jobs over published catalog releases: diffs, histories, the current
catalog table and release quality checks.

Jobs that maintain a table (current catalog, code history) apply releases
one at a time in date order and write only the rows that each release changes,
in a folder named after it; readers keep the newest row per key. A restarted job
lists the releases already applied, so none is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equicat.functions.ndc import normalize_ndc
from equicat.functions.text import trim_ws
from equicat.operators import market, registry, retention
from equicat.operators import releases as rl
from equicat.operators.listing import build_listing
from equicat.plans import sqlparts as _q
from equicat.plans.catalog import catalog_from_tables
from equicat.session import run_folder, stage
from equicat.sources.tables import Tables
from equicat.streaming.tables import applied_batches, merged_view, upsert_batch


def _pair(spark: SparkSession, tables_dir: str, old_release, new_release):
    cat = Tables(spark, tables_dir).published_catalog
    old, new = rl.resolve_pair(cat, old_release, new_release)
    return rl.release_rows(cat, old), rl.release_rows(cat, new)


def diff_releases(spark: SparkSession, tables_dir: str, old_release=None, new_release=None) -> DataFrame:
    """Code and description changes between two releases (default: the two
    latest), written as a change table and read back."""
    return stage(diff_release_rows(spark, tables_dir, old_release, new_release), "release-changes")


def diff_release_rows(spark: SparkSession, tables_dir: str, old_release=None, new_release=None) -> DataFrame:
    """Code and description changes between two releases, lazily."""
    old, new = _pair(spark, tables_dir, old_release, new_release)
    return rl.diff_releases(old, new)


def diff_codes(spark: SparkSession, tables_dir: str, old_release=None, new_release=None) -> DataFrame:
    """New, deprecated and recoded NDCs between two releases."""
    d = diff_release_rows(spark, tables_dir, old_release, new_release)
    return d.where(F.col("change") != rl.CHANGE_DESCRIPTION).select(
        "ndc", "change", "old_code", "new_code", "description", "strength", "measure"
    )


def diff_descriptions(spark: SparkSession, tables_dir: str, old_release=None, new_release=None) -> DataFrame:
    """NDCs whose description changed between two releases."""
    d = diff_release_rows(spark, tables_dir, old_release, new_release)
    return d.where(F.col("change") == rl.CHANGE_DESCRIPTION).select("ndc", "old_description", "new_description")


def release_churn_by_supplier(spark: SparkSession, tables_dir: str, old_release=None, new_release=None) -> DataFrame:
    """Changes per supplier and change type between two releases."""
    old, new = _pair(spark, tables_dir, old_release, new_release)
    return rl.release_churn_by_supplier(old, new)


def code_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of constant code per NDC over all releases, maintained as a
    history table that each release appends to."""
    cat = Tables(spark, tables_dir).published_catalog
    return maintain_code_history(spark, cat, run_folder(spark, "code-history")).select(
        "ndc", "valid_from", "valid_to", "equiv_code"
    )


def code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes given to packages with different strength, measure or route."""
    return rl.code_collisions(Tables(spark, tables_dir).published_catalog)


def suppliers_per_code(spark: SparkSession, tables_dir: str, release=None) -> DataFrame:
    """Packages, suppliers and routes per code of one release (default: the
    latest)."""
    cat = Tables(spark, tables_dir).published_catalog
    rel = release if release is not None else rl.latest_releases(cat, 1)[-1]
    return rl.suppliers_per_code(rl.release_rows(cat, rel))


def code_registry(spark: SparkSession, tables_dir: str, code_length: int = registry.CODE_LENGTH) -> DataFrame:
    """Lasting codes and numbers of all groups of equivalent packages, registered release
    by release."""
    cat = Tables(spark, tables_dir).published_catalog
    return registry.code_registry(cat, run_folder(spark, "code-registry"), code_length)


def market_coverage(spark: SparkSession, tables_dir: str, release=None) -> DataFrame:
    """When each code of one release (default: the latest) was on the market, with how many
    packages and suppliers, gaps included."""
    t = Tables(spark, tables_dir)
    date = release if release is not None else rl.latest_releases(t.published_catalog, 1)[-1]
    return market.market_coverage(rl.release_rows(t.published_catalog, date), t.fda_package)


def range_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each supplier's range any two releases have in common, estimated from
    summaries that are stored once per supplier and release."""
    summaries = retention.summarize_ranges(Tables(spark, tables_dir).published_catalog)
    return retention.range_retention(stage(summaries, "range-summaries"))


def catalog_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog row and rule it breaks, written to a quarantine table
    and read back; :func:`check_counts` reports rows per rule."""
    return stage(rl.catalog_checks(Tables(spark, tables_dir).published_catalog), "quarantine-catalog-checks")


def check_counts(violations: DataFrame) -> DataFrame:
    """Violation rows per release and rule."""
    return violations.groupBy("release", "problem").agg(F.count(F.lit(1)).alias("rows"))


def catalog_check_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each catalog rule per release: the report that goes
    with the quarantine table of :func:`catalog_checks`."""
    return check_counts(catalog_checks(spark, tables_dir))


def listing_catalog_gaps(spark: SparkSession, tables_dir: str, release=None) -> DataFrame:
    """Listed NDCs missing from a release and release NDCs no longer listed."""
    t = Tables(spark, tables_dir)
    cat = t.published_catalog
    rel = release if release is not None else rl.latest_releases(cat, 1)[-1]
    listed = build_listing(t.fda_package, t.fda_product).select("ndc", F.lit(True).alias("l"))
    released = rl.release_rows(cat, rel).select("ndc", F.lit(True).alias("c")).distinct()
    j = listed.join(released, "ndc", "full_outer")
    return j.where(F.col("l").isNull() | F.col("c").isNull()).select(
        "ndc", F.when(F.col("c").isNull(), F.lit("not_in_catalog")).otherwise(F.lit("not_listed")).alias("side")
    )


def approx_ndcs_per_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct NDCs per supplier over all releases. An exact distributed count:
    repeats are combined before the shuffle, and no supplier's NDCs meet in one task."""
    cat = Tables(spark, tables_dir).published_catalog.select("supplier", "ndc")
    return cat.distinct().groupBy("supplier").agg(F.count("ndc").alias("ndcs_estimate"))


def compare_fresh_catalog(spark: SparkSession, tables_dir: str, release=None) -> DataFrame:
    """Differences between a published release (default: the latest) and a catalog
    built afresh from the source tables, written as a table for review before the new
    catalog is published."""
    published = Tables(spark, tables_dir).published_catalog
    release = release if release is not None else rl.latest_releases(published, 1)[-1]
    fresh = catalog_from_tables(spark, tables_dir)
    return stage(rl.diff_releases(rl.release_rows(published, release), fresh), "fresh-catalog-changes")


def replace_retired_packages(spark: SparkSession, tables_dir: str, old_release=None, new_release=None) -> DataFrame:
    """Interchangeable packages still available for each one that left the catalog."""
    return rl.replace_retired_packages(*_pair(spark, tables_dir, old_release, new_release))


def map_old_codes(spark: SparkSession, tables_dir: str, old_release=None, new_release=None) -> DataFrame:
    """How the equivalence codes of one release continue in the next."""
    return rl.map_old_codes(*_pair(spark, tables_dir, old_release, new_release))


def propose_billing_codes(spark: SparkSession, tables_dir: str, release=None) -> DataFrame:
    """Billing codes for packages of a release (default: the latest) that the
    crosswalk lacks."""
    t = Tables(spark, tables_dir)
    release = release if release is not None else rl.latest_releases(t.published_catalog, 1)[-1]
    billing = t.ndc_crosswalk.select(normalize_ndc("ndc2").alias("ndc"), trim_ws("hcpcs_code").alias("hcpcs_code"))
    return rl.propose_billing_codes(rl.release_rows(t.published_catalog, release), billing)


def concept_match_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well terminology concepts alone find interchangeable packages."""
    return rl.concept_match_quality(Tables(spark, tables_dir).published_catalog)


def _apply_releases(spark: SparkSession, catalog: DataFrame, table_root: str, keys: list[str], changes) -> list:
    """Apply each release not yet applied to the keyed table under ``table_root``, in
    date order; each writes only the rows it changes. Returns all release dates."""
    releases = [r.release for r in catalog.select("release").distinct().orderBy("release").collect()]
    done = set(applied_batches(spark, table_root))
    for previous, day in zip([None, *releases], releases):
        number = int(f"{day:%Y%m%d}")
        if number not in done:
            current = merged_view(spark, table_root, keys, upto=number - 1)
            upsert_batch(spark, table_root, changes(current, rl.release_rows(catalog, day), day, previous), keys, number)
    return releases


def maintain_current_catalog(spark: SparkSession, catalog: DataFrame, table_root: str) -> DataFrame:
    """Upsert every pending release into the current catalog table under
    ``table_root`` and return the table with a ``retired`` flag."""
    releases = _apply_releases(spark, catalog, table_root, ["ndc"], rl.catalog_changes)
    return merged_view(spark, table_root, ["ndc"]).select(
        "ndc", *[c for c in rl.CURRENT_COLUMNS if c != "package_count"], F.col("package_count").cast("long").alias("package_count"),
        "first_release", F.coalesce("last_release", F.lit(releases[-1])).alias("last_release"),
        F.col("last_release").isNotNull().alias("retired"),
    )


def maintain_code_history(spark: SparkSession, catalog: DataFrame, table_root: str) -> DataFrame:
    """Append every pending release to the code history table under
    ``table_root``."""
    _apply_releases(spark, catalog, table_root, ["ndc", "valid_from"], rl.history_changes)
    return merged_view(spark, table_root, ["ndc", "valid_from"]).select("ndc", "valid_from", "valid_to", "equiv_code")


def upsert_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalog after merging every release in date order."""
    cat = Tables(spark, tables_dir).published_catalog
    return maintain_current_catalog(spark, cat, run_folder(spark, "current-catalog"))


# Reference SQL (DuckDB, source tables as views) for jobs whose result is
# fully specified; tests compare each job with it.

DIFF_RELEASES_SQL = f"""
WITH {_q.LATEST_PAIR_CTE}
SELECT ndc, change, old_code, new_code, description, strength, measure, old_description, new_description FROM diff
"""

DIFF_CODES_SQL = f"""
WITH {_q.LATEST_PAIR_CTE}
SELECT ndc, change, old_code, new_code, description, strength, measure FROM diff WHERE change <> 'description'
"""

DIFF_DESCRIPTIONS_SQL = f"""
WITH {_q.LATEST_PAIR_CTE}
SELECT ndc, old_description, new_description FROM diff WHERE change = 'description'
"""

RELEASE_CHURN_BY_SUPPLIER_SQL = f"""
WITH {_q.LATEST_PAIR_CTE}
SELECT supplier, change, count(*) AS ndcs FROM diff GROUP BY supplier, change
"""

CODE_HISTORY_SQL = """
WITH rels AS (SELECT release, row_number() OVER (ORDER BY release) AS idx, lead(release) OVER (ORDER BY release) AS nxt
              FROM (SELECT DISTINCT release FROM published_catalog)),
rows AS (SELECT DISTINCT c.ndc, c.release, c.equiv_code, r.idx, r.nxt FROM published_catalog c JOIN rels r USING (release)),
s AS (
  SELECT *, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
                   OR lag(equiv_code) OVER w IS DISTINCT FROM equiv_code THEN 1 ELSE 0 END AS st
  FROM rows WINDOW w AS (PARTITION BY ndc ORDER BY idx)
),
p AS (SELECT *, sum(st) OVER (PARTITION BY ndc ORDER BY idx ROWS UNBOUNDED PRECEDING) AS period FROM s)
SELECT ndc, min(release) AS valid_from, arg_max_null(nxt, idx) AS valid_to, any_value(equiv_code) AS equiv_code
FROM p GROUP BY ndc, period
"""

CODE_COLLISIONS_SQL = """
WITH r AS (SELECT * FROM published_catalog WHERE equiv_code IS NOT NULL)
SELECT release, equiv_code, count(DISTINCT (strength, measure, dosage_route)) AS variants, count(DISTINCT ndc) AS ndcs
FROM r GROUP BY release, equiv_code HAVING count(DISTINCT (strength, measure, dosage_route)) >= 2
"""

SUPPLIERS_PER_CODE_SQL = f"""
SELECT equiv_code, count(DISTINCT ndc) AS ndcs, count(DISTINCT upper({_q.trim('supplier')})) AS suppliers,
       count(DISTINCT dosage_route) AS routes
FROM published_catalog
WHERE release = (SELECT max(release) FROM published_catalog) AND equiv_code IS NOT NULL
GROUP BY equiv_code
"""

CATALOG_CHECKS_SQL = f"""
WITH d AS (SELECT release, ndc, count(*) > 1 AS dup FROM published_catalog GROUP BY release, ndc),
c AS (SELECT p.*, d.dup FROM published_catalog p JOIN d ON d.release = p.release AND d.ndc = p.ndc)
SELECT DISTINCT release, ndc, problem FROM (
  SELECT release, ndc, 'ndc_format' AS problem FROM c WHERE NOT coalesce(regexp_full_match(ndc, '{_q.NDC_542}'), false)
  UNION ALL SELECT release, ndc, 'code_missing' FROM c WHERE equiv_code IS NULL
  UNION ALL SELECT release, ndc, 'code_format' FROM c
    WHERE equiv_code IS NOT NULL AND NOT regexp_full_match(equiv_code, '[0-9abcdefghjkmnpqrstvwxyz]{{1,7}}')
  UNION ALL SELECT release, ndc, 'strength_measure' FROM c
    WHERE strength IS NOT NULL AND measure IS NOT NULL AND len(string_split(strength, '; ')) <> len(string_split(measure, '; '))
  UNION ALL SELECT release, ndc, 'duplicate_ndc' FROM c WHERE dup
)
"""

LISTING_CATALOG_GAPS_SQL = f"""
WITH {_q.LISTING_CTE},
cat AS (SELECT DISTINCT ndc FROM published_catalog WHERE release = (SELECT max(release) FROM published_catalog))
SELECT ndc, 'not_in_catalog' AS side FROM listing WHERE ndc NOT IN (SELECT ndc FROM cat WHERE ndc IS NOT NULL)
UNION ALL
SELECT ndc, 'not_listed' FROM cat WHERE ndc NOT IN (SELECT ndc FROM listing)
"""

UPSERT_CATALOG_SQL = """
WITH latest AS (SELECT max(release) AS r FROM published_catalog)
SELECT ndc,
       arg_max_null(equiv_code, release) AS equiv_code, arg_max_null(rxcui, release) AS rxcui,
       arg_max_null(description, release) AS description, arg_max_null(strength, release) AS strength,
       arg_max_null(measure, release) AS measure, arg_max_null(supplier, release) AS supplier,
       arg_max_null(dosage_form, release) AS dosage_form, arg_max_null(dosage_route, release) AS dosage_route,
       arg_max_null(package_count, release) AS package_count,
       min(release) AS first_release, max(release) AS last_release, max(release) < (SELECT r FROM latest) AS retired
FROM published_catalog GROUP BY ndc
"""


CATALOG_CHECK_COUNTS_SQL = f"SELECT release, problem, count(*) AS rows FROM ({CATALOG_CHECKS_SQL}) GROUP BY release, problem"
