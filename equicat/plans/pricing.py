"""Jobs over the Medicare Part B pricing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equicat.functions.ndc import is_well_formed_ndc, normalize_ndc
from equicat.functions.text import trim_ws
from equicat.operators import pricing as pr
from equicat.operators import spelling
from equicat.operators.listing import build_listing
from equicat.operators.packaging import pack_levels, package_unit_count, with_unit_dose
from equicat.operators.releases import latest_releases, release_rows
from equicat.plans import sqlparts as _q
from equicat.session import stage
from equicat.sources.tables import Tables

DEFAULT_EFFECTIVE_DATE = "2026-10-05"


def clean_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crosswalk columns the price merge uses, trimmed and renamed."""
    return pr.clean_crosswalk(Tables(spark, tables_dir).ndc_crosswalk)


def price_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk rows priced from the payment limits."""
    t = Tables(spark, tables_dir)
    return pr.price_packages(pr.clean_crosswalk(t.ndc_crosswalk), t.asp_limits).select(
        "hcpcs_code", "ndc", "payment_limit", "asp"
    )


def attach_status(spark: SparkSession, tables_dir: str, effective_date: str = DEFAULT_EFFECTIVE_DATE) -> DataFrame:
    """Status indicator and effective date for every crosswalk row."""
    t = Tables(spark, tables_dir)
    return pr.attach_status(pr.clean_crosswalk(t.ndc_crosswalk), t.addendum_b, effective_date).select(
        "hcpcs_code", "ndc", "si", "effective_start_date"
    )


def build_prices(spark: SparkSession, tables_dir: str, effective_date: str = DEFAULT_EFFECTIVE_DATE) -> DataFrame:
    """The per-package price table, written and read back. The NDC format audit of
    the written table is a table beside it."""
    prices = stage(price_rows(spark, tables_dir, effective_date), "prices")
    stage(pr.audit_ndc_format(prices), "prices-ndc-audit")
    return prices


def price_rows(spark: SparkSession, tables_dir: str, effective_date: str = DEFAULT_EFFECTIVE_DATE) -> DataFrame:
    """The rows of the price table, lazily."""
    t = Tables(spark, tables_dir)
    return pr.build_prices(t.ndc_crosswalk, t.asp_limits, t.addendum_b, effective_date)


def merge_price_reports(
    spark: SparkSession,
    crosswalk_path: str,
    limits_path: str,
    addendum_path: str,
    effective_date: str,
    out_path: str,
    code_column: str = "_2026_CODE",
    markup: float = pr.DEFAULT_MARKUP,
) -> DataFrame:
    """The price merge from the agency report files: reads the three
    ISO-8859-1 reports (headers at records 8, 8 and 4), writes the price
    table to ``out_path`` and returns the NDC format audit as a side result.
    The crosswalk's code column carries the year in its name, so it is a
    parameter."""
    from equicat.sources.files import read_report_csv

    cw_cols = [code_column, "NDC2", "Short Description", "Drug Name", "PKG SIZE", "PKG QTY", "BILLUNITSPKG"]
    cw = read_report_csv(spark, crosswalk_path, 8, cw_cols).select(
        F.col(code_column).alias("hcpcs_code"),
        F.col("NDC2").alias("ndc2"),
        F.col("Short Description").alias("short_description"),
        F.col("Drug Name").alias("drug_name"),
        *[trim_ws(c).try_cast("double").alias(n) for c, n in (("PKG SIZE", "pkg_size"), ("PKG QTY", "pkg_qty"), ("BILLUNITSPKG", "billunitspkg"))],
    )
    lim = read_report_csv(spark, limits_path, 8, ["HCPCS Code", "Payment Limit"]).select(
        F.col("HCPCS Code").alias("hcpcs_code"), F.col("Payment Limit").alias("payment_limit")
    )
    add = read_report_csv(spark, addendum_path, 4, ["HCPCS Code", "SI"]).select(
        F.col("HCPCS Code").alias("hcpcs_code"), F.col("SI").alias("si")
    )
    pr.build_prices(cw, lim, add, effective_date, markup).write.mode("overwrite").parquet(out_path)
    return pr.audit_ndc_format(spark.read.parquet(out_path))


def audit_ndc_format(spark: SparkSession, tables_dir: str, effective_date: str = DEFAULT_EFFECTIVE_DATE) -> DataFrame:
    """NDC format audit of the price table."""
    return pr.audit_ndc_format(price_rows(spark, tables_dir, effective_date))


def correct_drug_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed names that misspelled drug names of the crosswalk most likely mean."""
    t = Tables(spark, tables_dir)
    return spelling.correct_drug_names(t.ndc_crosswalk, t.fda_product)


def unpriced_billing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk billing codes without a payment limit, written to their own
    quarantine table and read back."""
    t = Tables(spark, tables_dir)
    return stage(pr.unpriced_billing_codes(t.ndc_crosswalk, t.asp_limits), "quarantine-unpriced-codes")


def limit_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment limit rows whose limit text is not a number."""
    return pr.limit_parse_errors(Tables(spark, tables_dir).asp_limits)


def asp_by_status(spark: SparkSession, tables_dir: str, effective_date: str = DEFAULT_EFFECTIVE_DATE) -> DataFrame:
    """ASP statistics per status indicator."""
    return pr.asp_by_status(price_rows(spark, tables_dir, effective_date))


def approx_limit_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payment limit percentiles per billing-code letter."""
    return pr.approx_limit_quantiles(Tables(spark, tables_dir).asp_limits)


def crosswalk_listing_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which crosswalk NDCs are listed after normalization."""
    t = Tables(spark, tables_dir)
    listed = build_listing(t.fda_package, t.fda_product).select("ndc", F.lit(True).alias("listed"))
    cw = t.ndc_crosswalk.where(F.col("ndc2").isNotNull()).select("ndc2", trim_ws("hcpcs_code").alias("code"))
    per = cw.groupBy("ndc2").agg(F.count_distinct("code").alias("codes")).withColumn("ndc", normalize_ndc("ndc2"))
    return per.join(listed, "ndc", "left").select(
        "ndc2", "ndc", F.coalesce("listed", F.lit(False)).alias("in_listing"), "codes"
    )


def price_per_code(
    spark: SparkSession, tables_dir: str, release=None, effective_date: str = DEFAULT_EFFECTIVE_DATE
) -> DataFrame:
    """Price statistics per equivalence code of a catalog release."""
    t = Tables(spark, tables_dir)
    cat = t.published_catalog
    rel = release if release is not None else latest_releases(cat, 1)[-1]
    codes = release_rows(cat, rel).where(F.col("equiv_code").isNotNull()).select("ndc", "equiv_code")
    prices = price_rows(spark, tables_dir, effective_date).where(F.col("asp").isNotNull())
    joined = prices.join(codes, "ndc")
    return joined.groupBy("equiv_code").agg(
        F.count_distinct("ndc").alias("priced_ndcs"),
        F.count_distinct("hcpcs_code").alias("billing_codes"),
        F.min("asp").alias("min_asp"),
        F.max("asp").alias("max_asp"),
        F.max(F.when(F.col("bupp").isNotNull(), F.col("asp") * F.col("bupp"))).alias("package_asp_max"),
    )


def _name_key(col) -> F.Column:
    """Upper-case letters and digits only, for matching names across files."""
    return F.regexp_replace(F.upper(trim_ws(col)), "[^A-Z0-9]", "")


def match_crosswalk_to_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest listing NDCs for crosswalk rows whose NDC is missing or
    malformed.

    Candidates share brand (drug name) and labeler after reducing both to
    letters and digits, and agree in size: one point if the crosswalk package size
    equals the package's unit-dose amount or quantity, and one if the package quantity
    equals its dose-unit count; without a point there is no match. ``tied`` marks
    matches that another candidate equals. The best candidate
    per crosswalk row is kept (ties: smallest NDC), with the number of
    candidates considered. Identical crosswalk rows are combined first
    (``rows`` counts them), so repeats do not multiply the candidate pairs.
    """
    t = Tables(spark, tables_dir)
    cw = t.ndc_crosswalk.select(
        trim_ws("hcpcs_code").alias("hcpcs_code"),
        F.col("ndc2"),
        "drug_name",
        "labeler_name",
        "pkg_size",
        "pkg_qty",
    )
    keys = ["hcpcs_code", "ndc2", "drug_name", "labeler_name", "pkg_size", "pkg_qty"]
    bad = cw.where(~is_well_formed_ndc(normalize_ndc("ndc2"))).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    bad = bad.withColumn("brand_key", _name_key("drug_name")).withColumn("labeler_key", _name_key("labeler_name"))
    listing = with_unit_dose(build_listing(t.fda_package, t.fda_product))
    listing = listing.select(
        "ndc",
        _name_key("proprietaryname").alias("brand_key"),
        _name_key("labelername").alias("labeler_key"),
        "amount",
        F.col("quantity").try_cast("double").alias("qty"),
        package_unit_count(pack_levels("packagedescription")).alias("units"),
    )
    pairs = bad.join(listing, ["brand_key", "labeler_key"], "left")
    size_hit = F.coalesce((F.col("pkg_size") == F.col("amount")) | (F.col("pkg_size") == F.col("qty")), F.lit(False))
    qty_hit = F.coalesce(F.col("pkg_qty") == F.col("units").cast("double"), F.lit(False))
    scored = pairs.withColumn("ndc", F.when(size_hit | qty_hit, F.col("ndc"))).withColumn("score", size_hit.cast("int") + qty_hit.cast("int"))
    w = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("ndc"))
    ranked = scored.withColumn("rk", F.row_number().over(w)).withColumn(
        "candidates", F.count("ndc").over(Window.partitionBy(*keys))
    ).withColumn("as_good", F.count("ndc").over(Window.partitionBy(*keys, "score")))
    return ranked.where(F.col("rk") == 1).select(
        *keys,
        "rows",
        F.col("ndc").alias("matched_ndc"),
        F.when(F.col("ndc").isNotNull(), F.col("score")).alias("score"),
        "candidates",
        (F.col("ndc").isNotNull() & (F.col("as_good") > 1)).alias("tied"),
    )


# Reference SQL (DuckDB, source tables as views) for jobs whose result is
# fully specified; tests compare each job with it.

CLEAN_CROSSWALK_SQL = f"""
SELECT {_q.trim('hcpcs_code')} AS hcpcs_code, {_q.trim('ndc2')} AS ndc, {_q.trim('short_description')} AS description,
       {_q.trim('drug_name')} AS drug_name, pkg_size, pkg_qty, billunitspkg AS bupp
FROM ndc_crosswalk
"""

PRICE_PACKAGES_SQL = f"""
WITH {_q.price_rows_cte(DEFAULT_EFFECTIVE_DATE)}
SELECT hcpcs_code, ndc, payment_limit, asp FROM prices
"""

ATTACH_STATUS_SQL = f"""
SELECT c.hcpcs_code, c.ndc, a.si, DATE '{DEFAULT_EFFECTIVE_DATE}' AS effective_start_date
FROM (SELECT {_q.trim('hcpcs_code')} AS hcpcs_code, {_q.trim('ndc2')} AS ndc FROM ndc_crosswalk) c
LEFT JOIN (SELECT {_q.trim('hcpcs_code')} AS hcpcs_code, si FROM addendum_b) a ON a.hcpcs_code = c.hcpcs_code
"""

BUILD_PRICES_SQL = f"WITH {_q.price_rows_cte(DEFAULT_EFFECTIVE_DATE)} SELECT * FROM prices"

AUDIT_NDC_FORMAT_SQL = f"""
WITH {_q.price_rows_cte(DEFAULT_EFFECTIVE_DATE)},
f AS (
  SELECT ndc FROM prices
  WHERE (ndc IS NULL OR NOT regexp_full_match(ndc, '{_q.NDC_542}')) AND NOT coalesce(starts_with(hcpcs_code, 'Q'), false)
)
SELECT (SELECT count(*) FROM f) AS invalid_count,
       coalesce((SELECT list(ndc ORDER BY ndc) FROM (SELECT DISTINCT ndc FROM f WHERE ndc IS NOT NULL ORDER BY ndc LIMIT 10)),
                CAST([] AS VARCHAR[])) AS samples
"""

UNPRICED_BILLING_CODES_SQL = f"""
WITH cw AS (SELECT {_q.trim('hcpcs_code')} AS hcpcs_code, {_q.trim('ndc2')} AS ndc FROM ndc_crosswalk),
lim AS (SELECT DISTINCT {_q.trim('hcpcs_code')} AS hcpcs_code FROM asp_limits WHERE hcpcs_code IS NOT NULL)
SELECT hcpcs_code, count(*) AS rows, count(DISTINCT ndc) AS ndcs FROM cw
WHERE NOT EXISTS (SELECT 1 FROM lim WHERE lim.hcpcs_code = cw.hcpcs_code)
GROUP BY hcpcs_code
"""

LIMIT_PARSE_ERRORS_SQL = f"""
SELECT hcpcs_code, payment_limit FROM asp_limits
WHERE payment_limit IS NOT NULL AND NOT regexp_full_match({_q.trim('payment_limit')}, '{_q.PLAIN_DECIMAL}')
"""

ASP_BY_STATUS_SQL = f"""
WITH {_q.price_rows_cte(DEFAULT_EFFECTIVE_DATE)}
SELECT si, count(*) AS rows, count(asp) AS priced, avg(asp) AS mean_asp, max(asp) AS max_asp FROM prices GROUP BY si
"""

CROSSWALK_LISTING_MATCH_SQL = f"""
WITH {_q.LISTING_CTE},
per AS (SELECT ndc2, count(DISTINCT {_q.trim('hcpcs_code')}) AS codes FROM ndc_crosswalk WHERE ndc2 IS NOT NULL GROUP BY ndc2)
SELECT ndc2, {_q.ndc('ndc2')} AS ndc, {_q.ndc('ndc2')} IN (SELECT ndc FROM listing) AS in_listing, codes FROM per
"""

PRICE_PER_CODE_SQL = f"""
WITH {_q.price_rows_cte(DEFAULT_EFFECTIVE_DATE)},
rel AS (SELECT DISTINCT ndc, equiv_code FROM published_catalog
        WHERE release = (SELECT max(release) FROM published_catalog) AND equiv_code IS NOT NULL)
SELECT r.equiv_code, count(DISTINCT p.ndc) AS priced_ndcs, count(DISTINCT p.hcpcs_code) AS billing_codes,
       min(p.asp) AS min_asp, max(p.asp) AS max_asp, max(CASE WHEN p.bupp IS NOT NULL THEN p.asp * p.bupp END) AS package_asp_max
FROM prices p JOIN rel r ON r.ndc = p.ndc WHERE p.asp IS NOT NULL GROUP BY r.equiv_code
"""
