"""Jobs over the FDA listing: NDC normalization, the listing table, package
and strength parsing, classification and listing quality reports.

Each job takes a session and the folder holding the source tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equicat.functions.text import trim_ws
from equicat.operators import discrepancies as ds
from equicat.operators import ingredient_names as names
from equicat.operators import listing as lst
from equicat.operators import strength as st
from equicat.operators.concepts import link_concepts
from equicat.operators.display import dea_digit, to_hcl
from equicat.operators.dosage import dosage_class, simplify_form, simplify_route
from equicat.operators import packaging as pkg
from equicat.operators.packaging import pack_levels, with_unit_dose
from equicat.operators.sampling import stratified_sample
from equicat.operators.similarity import similar_names
from equicat.operators.terminology import normalized_links
from equicat.plans import sqlparts as _q
from equicat.session import stage, write_keyed_table
from equicat.sources.tables import Tables

DEFAULT_AS_OF = "2026-10-05"


def normalize_ndc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw package NDC of the listing and the link table in 5-4-2 form,
    flagged when still malformed."""
    t = Tables(spark, tables_dir)
    return lst.normalized_ndcs(t.fda_package, t.rxn_ndc).select("source", "raw_ndc", "ndc", "well_formed")


def load_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One listing row per normalized package NDC (lazy, not written)."""
    t = Tables(spark, tables_dir)
    return lst.build_listing(t.fda_package, t.fda_product)


def load_listing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing written as a table keyed (range-partitioned and sorted) by
    NDC under the checkpoint folder, read back."""
    return write_keyed_table(load_listing(spark, tables_dir), "listing", "ndc")


def listing_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package records whose product NDC matches no product, written to
    their own quarantine table and read back."""
    t = Tables(spark, tables_dir)
    return stage(lst.listing_orphans(t.fda_package, t.fda_product), "quarantine-listing-orphans")


def repeated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NDCs listed more than once after normalization."""
    return lst.repeated_listings(Tables(spark, tables_dir).fda_package)


def active_packages_by_labeler(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct packages on the market at ``as_of`` per labeler code."""
    return lst.active_packages_by_labeler(Tables(spark, tables_dir).fda_package, as_of)


def dea_schedule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Controlled-substance product records per labeler and schedule digit."""
    p = Tables(spark, tables_dir).fda_product
    return (
        p.select(F.upper(trim_ws("labelername")).alias("labeler"), dea_digit("deaschedule").alias("schedule"))
        .where(F.col("schedule").isNotNull())
        .groupBy("labeler", "schedule")
        .agg(F.count(F.lit(1)).alias("products"))
    )


def format_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schedule digit and HCl spelling per product record."""
    p = Tables(spark, tables_dir).fda_product
    return p.select("product_id", dea_digit("deaschedule").alias("dea"), to_hcl("substancename").alias("substance"))


def simplify_form_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simplified dosage form and route per product record."""
    p = Tables(spark, tables_dir).fda_product
    return p.select(
        "product_id", simplify_form("dosageformname").alias("form"), simplify_route("routename").alias("route")
    )


def split_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product and ingredient position."""
    return st.split_ingredients(Tables(spark, tables_dir).fda_product)


def label_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's ingredients with the common name and amount that belong to each."""
    return names.label_ingredients(Tables(spark, tables_dir).fda_product)


def convert_strength_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milligram conversion factor and converted value per ingredient."""
    return st.convert_strength_units(Tables(spark, tables_dir).fda_product)


def package_unit_dose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Innermost packaging level of every package record."""
    pk = Tables(spark, tables_dir).fda_package.select("src_order", "packagedescription")
    return with_unit_dose(pk).select("src_order", "amount", "unit", "quantity", "container")


def package_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packaging levels of every package description, outermost first."""
    pk = Tables(spark, tables_dir).fda_package.where(F.col("packagedescription").isNotNull())
    return pk.select("src_order", F.posexplode(pack_levels("packagedescription")).alias("pos", "lv")).select(
        "src_order",
        (F.col("pos") + 1).cast("int").alias("level"),
        "lv.quantity",
        "lv.item",
        "lv.count",
        "lv.container",
    )


def package_unit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dose units per package record."""
    pk = Tables(spark, tables_dir).fda_package
    return pk.select("src_order", pkg.package_unit_count(pack_levels("packagedescription")).alias("package_count"))


def _classified_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = load_listing(spark, tables_dir)
    df = with_unit_dose(listing)
    return df.withColumn(
        "dosage_class", dosage_class(simplify_form("dosageformname"), simplify_route("routename"), "container")
    )


def dosage_route_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dose class of every listed NDC."""
    return _classified_listing(spark, tables_dir).select("ndc", "dosage_class")


def _strength_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength text of every listed NDC as listed and with the label-discrepancy
    rules applied; each ingredient list is parsed once."""
    df = with_unit_dose(load_listing(spark, tables_dir))
    df = df.withColumn("parsed", st.ingredients("active_numerator_strength", "active_ingred_unit", "substancename"))

    def text(rules: st.ValueOverrides) -> Column:
        return st.joined_text(st.strength_totals(F.col("parsed"), "amount", "unit", "substancename", rules), "text")

    return df.select(
        "ndc", "substancename", text(st.NO_OVERRIDES).alias("listed_strength"), text(st.ValueOverrides()).alias("corrected_strength")
    )


def strength_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed total strength of every listed NDC as it enters the dose key
    (without override rules)."""
    return _strength_texts(spark, tables_dir).select("ndc", F.col("listed_strength").alias("strength_text"))


def strength_key_with_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength text of every listed NDC with known label discrepancies corrected,
    as the catalog build uses it."""
    return _strength_texts(spark, tables_dir).select("ndc", F.col("corrected_strength").alias("strength_text"))


def apply_value_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength text of every listed NDC with and without the label
    discrepancy rules, and whether a rule changed it."""
    changed = ~F.col("listed_strength").eqNullSafe(F.col("corrected_strength"))
    return _strength_texts(spark, tables_dir).withColumn("overridden", changed)


def find_label_discrepancies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts and strengths that labels of the same drug state slightly differently, as
    candidates for new correction rules."""
    listing = load_listing_table(spark, tables_dir)
    return ds.find_label_discrepancies(listing, link_concepts(listing, Tables(spark, tables_dir).rxn_ndc))


def unlinked_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed NDCs without any terminology link, for manual curation."""
    t = Tables(spark, tables_dir)
    listing = lst.build_listing(t.fda_package, t.fda_product)
    linked = normalized_links(t.rxn_ndc).select("ndc")
    return listing.join(linked, "ndc", "left_anti").select("ndc", "labelername", "proprietaryname", "substancename")


def sample_listing_by_class(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """About ``fraction`` of listed NDCs per dose class, at least one per
    class, reproducible for a seed."""
    return stratified_sample(dosage_route_class(spark, tables_dir), "dosage_class", "ndc", fraction, seed)


def similar_generic_names(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct generic names with trigram Jaccard similarity at
    least ``threshold``."""
    p = Tables(spark, tables_dir).fda_product
    generic = p.select(
        F.upper(F.regexp_replace(trim_ws("nonproprietaryname"), "\\s+", " ")).alias("name")
    ).where(F.col("name").isNotNull() & (F.length("name") >= 3))
    return similar_names(generic.distinct(), "name", threshold)


# Reference SQL (DuckDB, source tables as views) for jobs whose result is
# fully specified; tests compare each job with it.

NORMALIZE_NDC_SQL = f"""
WITH raw AS (
  SELECT DISTINCT 'fda_package' AS source, ndcpackagecode AS raw_ndc FROM fda_package WHERE ndcpackagecode IS NOT NULL
  UNION
  SELECT DISTINCT 'rxn_ndc', ndc FROM rxn_ndc WHERE ndc IS NOT NULL
)
SELECT source, raw_ndc, {_q.ndc('raw_ndc')} AS ndc, {_q.well_formed(_q.ndc('raw_ndc'))} AS well_formed FROM raw
"""

LOAD_LISTING_SQL = f"WITH {_q.LISTING_CTE} SELECT * FROM listing"

LISTING_ORPHANS_SQL = """
SELECT src_order, ndcpackagecode, productndc FROM fda_package pk
WHERE NOT EXISTS (SELECT 1 FROM fda_product p WHERE p.productndc = pk.productndc)
"""

REPEATED_LISTINGS_SQL = f"""
SELECT {_q.ndc('ndcpackagecode')} AS ndc, count(*) AS records, min(src_order) AS first_src_order,
       count(DISTINCT packagedescription) AS descriptions
FROM fda_package WHERE ndcpackagecode IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def _date8(x: str) -> str:
    t = _q.trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END)"


ACTIVE_PACKAGES_BY_LABELER_SQL = f"""
SELECT substring(ndc, 1, 5) AS labeler, count(DISTINCT ndc) AS active_packages
FROM (
  SELECT {_q.ndc('ndcpackagecode')} AS ndc FROM fda_package
  WHERE ndcpackagecode IS NOT NULL AND {_date8('startmarketingdate')} <= DATE '{DEFAULT_AS_OF}'
    AND ({_date8('endmarketingdate')} IS NULL OR {_date8('endmarketingdate')} >= DATE '{DEFAULT_AS_OF}')
) GROUP BY 1
"""

DEA_SCHEDULE_COUNTS_SQL = f"""
SELECT upper({_q.trim('labelername')}) AS labeler, {_q.dea('deaschedule')} AS schedule, count(*) AS products
FROM fda_product WHERE deaschedule IS NOT NULL GROUP BY 1, 2
"""

FORMAT_ATTRIBUTES_SQL = f"""
SELECT product_id, {_q.dea('deaschedule')} AS dea,
       replace(replace(replace(replace(substancename, 'HYDROCHLORIDE', 'HCl'), 'Hydrochloride', 'HCl'),
               'hydrochloride', 'HCl'), 'Hcl', 'HCl') AS substance
FROM fda_product
"""

SIMPLIFY_FORM_ROUTE_SQL = """
SELECT product_id,
       CASE WHEN strpos(dosageformname, 'INJECT') > 0 THEN 'INJECTABLE' ELSE dosageformname END AS form,
       CASE WHEN strpos(routename, 'INTRAMUSCULAR') > 0 THEN 'INTRAMUSCULAR'
            WHEN strpos(routename, 'EPIDURAL') > 0 THEN 'EPIDURAL'
            WHEN strpos(routename, 'INTRAVENOUS') > 0 THEN 'INTRAVENOUS'
            WHEN strpos(routename, 'INFILTRATION') > 0 THEN 'INFILTRATION' ELSE routename END AS route
FROM fda_product
"""

INGREDIENTS_CTE = _q.ingredients_cte()

SPLIT_INGREDIENTS_SQL = f"""
WITH {INGREDIENTS_CTE}
SELECT product_id, position, substance, value, unit, num_factor, num_unit, den_factor, den_unit FROM ingredients
"""

CONVERT_STRENGTH_UNITS_SQL = f"""
WITH {_q.ingredients_cte('fda_product', ('substancename',))},
conv AS (
  SELECT product_id, position, value,
    CASE WHEN NOT slash THEN struct_pack(u := num_unit, f := 1.0::DOUBLE)
         WHEN num_unit = 'g' THEN struct_pack(u := 'mg', f := 1000.0::DOUBLE)
         WHEN num_unit = 'ug' THEN struct_pack(u := 'mg', f := 0.001::DOUBLE)
         WHEN num_unit = 'meq' AND substancename = 'POTASSIUM CHLORIDE' THEN struct_pack(u := 'mg', f := 74.5::DOUBLE)
         WHEN num_unit = 'meq' AND substancename = 'SODIUM CHLORIDE' THEN struct_pack(u := 'mg', f := 58.5::DOUBLE)
         WHEN num_unit = '[iU]' AND substancename = 'BLEOMYCIN SULFATE' THEN struct_pack(u := '[USP''U]', f := (1.0 / 1000)::DOUBLE)
         WHEN num_unit = '[iU]' AND substancename = 'HUMAN RHO(D) IMMUNE GLOBULIN' THEN struct_pack(u := 'mg', f := (1.0 / 5000)::DOUBLE)
         WHEN num_unit = '[USP''U]' AND substancename = 'PETROLATUM' THEN struct_pack(u := 'mg', f := 1000.0::DOUBLE)
         ELSE struct_pack(u := num_unit, f := 1.0::DOUBLE) END AS c
  FROM ingredients
)
SELECT product_id, position, c.u AS unit_out, c.f AS factor, value * c.f AS converted FROM conv
"""

PACKAGE_UNIT_DOSE_SQL = f"SELECT src_order, {_q.unit_dose_columns('packagedescription')} FROM fda_package"

LEVELS_CTE = f"""k AS (
  SELECT DISTINCT src_order, packagedescription,
         list_transform(string_split(replace(packagedescription, '*', '/'), ' / '),
                        lambda x: regexp_replace(x, '[(][^)]*[)]', '', 'g')) AS s
  FROM fda_package WHERE packagedescription IS NOT NULL
),
n AS (
  SELECT src_order, packagedescription, unnest(s) AS sec, unnest(generate_series(1, len(s))) AS pos,
         regexp_extract(sec, '^[0-9]+([.][0-9]+)?') AS quantity,
         regexp_extract_all(substring(sec, length(quantity) + 1), '[0-9]+|[^0-9]+') AS runs
  FROM k
),
levels AS (
  SELECT src_order, packagedescription,
         CAST(row_number() OVER (PARTITION BY src_order, packagedescription ORDER BY pos) AS INTEGER) AS level,
         quantity, {_q.trim(f"regexp_replace({_q.trim('runs[1]')}, 'in$', '')")} AS item, runs[2] AS count,
         {_q.trim("coalesce(string_split_regex(runs[3], '[()]')[1], '')")} AS container
  FROM n
  WHERE quantity <> '' AND suffix({_q.trim('runs[1]')}, 'in') AND NOT regexp_matches(runs[1], '[()]') AND len(runs) > 1
)"""

PACKAGE_LEVELS_SQL = f"""
WITH {LEVELS_CTE}
SELECT p.src_order, l.level, l.quantity, l.item, l.count, l.container
FROM fda_package p JOIN levels l ON l.src_order = p.src_order AND l.packagedescription = p.packagedescription
"""

PACKAGE_UNIT_COUNT_SQL = f"""
WITH {LEVELS_CTE},
first AS (SELECT src_order, packagedescription, container AS c1 FROM levels WHERE level = 1),
chain AS (
  SELECT l.*, lag(item) OVER (PARTITION BY l.src_order, l.packagedescription ORDER BY level) AS prev_item, f.c1
  FROM levels l JOIN first f USING (src_order, packagedescription)
),
flag AS (
  SELECT *, coalesce(container = coalesce(prev_item, c1) AND item NOT IN ('mL', 'L', 'g', 'mg')
                     AND regexp_full_match(quantity, '[0-9]+'), false) AS ok
  FROM chain
),
stops AS (SELECT src_order, packagedescription, min(CASE WHEN NOT ok THEN level END) AS stop_at FROM flag GROUP BY 1, 2),
counts AS (
  SELECT f.src_order, f.packagedescription,
         product(CAST(quantity AS DOUBLE)) FILTER (WHERE level < coalesce(s.stop_at, 1000000)) AS n
  FROM flag f JOIN stops s USING (src_order, packagedescription) GROUP BY 1, 2
)
SELECT p.src_order, coalesce(CAST(c.n AS BIGINT), 1) AS package_count
FROM fda_package p LEFT JOIN counts c ON c.src_order = p.src_order AND c.packagedescription = p.packagedescription
"""

DOSAGE_ROUTE_CLASS_SQL = f"""
WITH {_q.LISTING_CTE},
u AS (SELECT ndc, dosageformname, routename, {_q.unit_dose_columns('packagedescription')} FROM listing)
SELECT ndc, {_q.dose_class('dosageformname', 'routename', 'container')} AS dosage_class FROM u
"""

UNLINKED_PACKAGES_SQL = f"""
WITH {_q.LISTING_CTE}, {_q.LINKS_CTE}
SELECT ndc, labelername, proprietaryname, substancename FROM listing
WHERE ndc NOT IN (SELECT ndc FROM links WHERE ndc IS NOT NULL)
"""


STRENGTH_KEY_SQL = f"""
WITH {_q.LISTING_CTE},
u AS (SELECT ndc, product_id, {_q.unit_dose_columns('packagedescription')} FROM listing),
{_q.ingredients_cte("listing", ("ndc", "substancename"))},
conv AS (
  SELECT i.*, x.amount, x.unit AS pkg_unit,
    CASE WHEN num_unit = 'g' THEN 1000.0::DOUBLE WHEN num_unit = 'ug' THEN 0.001::DOUBLE
         WHEN num_unit = 'meq' AND substancename = 'POTASSIUM CHLORIDE' THEN 74.5::DOUBLE
         WHEN num_unit = 'meq' AND substancename = 'SODIUM CHLORIDE' THEN 58.5::DOUBLE
         WHEN num_unit = '[iU]' AND substancename = 'BLEOMYCIN SULFATE' THEN (1.0 / 1000)::DOUBLE
         WHEN num_unit = '[iU]' AND substancename = 'HUMAN RHO(D) IMMUNE GLOBULIN' THEN (1.0 / 5000)::DOUBLE
         WHEN num_unit = '[USP''U]' AND substancename = 'PETROLATUM' THEN 1000.0::DOUBLE ELSE 1.0::DOUBLE END AS factor
  FROM ingredients i JOIN u x ON x.ndc = i.ndc
),
tot AS (
  SELECT ndc, position, slash, value,
    (value * (factor * (coalesce(num_factor, 1.0::DOUBLE) * (CASE WHEN den_factor IS NULL THEN 1.0::DOUBLE
         WHEN den_factor = 0 THEN NULL ELSE 1.0::DOUBLE / den_factor END))))
      * (CASE WHEN den_unit = pkg_unit AND amount IS NOT NULL AND amount <> 0 THEN amount ELSE 1.0::DOUBLE END) AS total
  FROM conv
),
k AS (
  SELECT ndc, position, slash, value,
    CASE WHEN slash AND total IS NOT NULL AND NOT isnan(total) AND abs(total) < 1e16
         THEN CAST(replace(printf('%.2f', abs(total)), '.', '') AS BIGINT) END AS k, total < 0 AS neg
  FROM tot
),
txt AS (
  SELECT ndc, position,
    CASE WHEN NOT slash THEN CASE WHEN abs(value) < 1e16 THEN CAST(value AS VARCHAR) END
         WHEN k IS NULL THEN NULL
         ELSE (CASE WHEN neg AND {_q.nine_rule('k')} <> 0 THEN '-' ELSE '' END) || {_q.print_hundredths(_q.nine_rule('k'))} END AS t
  FROM k
)
SELECT ndc, CASE WHEN count(*) FILTER (WHERE t IS NULL) > 0 THEN NULL ELSE string_agg(t, '; ' ORDER BY position) END AS strength_text
FROM txt GROUP BY ndc
"""
