"""The catalog build: one row per listed NDC with its concept, equivalence
key and code, supplier and display attributes.

Stages (each a DataFrame step, one lazy plan overall):

1. listing: package records joined to products, first record per NDC;
2. standardize: unit dose, dose class, ingredient totals, dose key and
   package count, all row-local expressions;
3. resolve: candidate concepts weighted table-wide, one per NDC, then two
   voting passes that fill gaps and re-home ids ending in 9;
4. enrich: dose form, form group and description per chosen concept;
5. encode and display: route, key, code and formatted text.

Shuffles: product NDC (listing join), NDC (first record), concept and
dose-key aggregations for the votes, concept for the terminology joins.
Form attributes are a fixed vocabulary, which the planner
broadcasts by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equicat.functions.text import trim_ws
from equicat.operators.codes import equivalence_code, equivalence_key
from equicat.operators.concepts import choose_concept, link_concepts, repair_concepts
from equicat.operators.display import (
    api_measure,
    dea_digit,
    format_description,
    measure_text,
    replace_form_in_description,
    strength_display,
    synthesize_description,
    to_hcl,
)
from equicat.operators.dosage import dosage_class, refine_route, resolve_form, simplify_form, simplify_route
from equicat.operators.dose_groups import dose_groups
from equicat.operators.listing import build_listing
from equicat.operators.packaging import pack_levels, package_unit_count, with_unit_dose
from equicat.operators.strength import NO_OVERRIDES, ValueOverrides, ingredients, joined_text, strength_totals
from equicat.operators.terminology import descriptions, dose_forms, terminology_slices
from equicat.session import stage
from equicat.sources.tables import Tables

CATALOG_COLUMNS = [
    "ndc",
    "rxcui",
    "equiv_code",
    "package_count",
    "supplier",
    "description",
    "dosage_form",
    "dosage_route",
    "strength",
    "measure",
    "anda",
    "generic_description",
    "dea",
]


def standardize_listing(listing: DataFrame, overrides: ValueOverrides = NO_OVERRIDES) -> DataFrame:
    """Add the row-local standardized columns to listing rows: unit dose
    (``amount``, ``unit``, ``quantity``, ``container``), simplified form and
    route, ``dose_class``, ingredient totals, ``strength_text``,
    ``measure_units``, ``dose_key`` and ``package_count``."""
    df = with_unit_dose(listing, "packagedescription")
    df = df.withColumn("form_simple", simplify_form("dosageformname")).withColumn(
        "route_simple", simplify_route("routename")
    )
    df = df.withColumn("dose_class", dosage_class("form_simple", "route_simple", "container"))
    ings = ingredients("active_numerator_strength", "active_ingred_unit", "substancename")
    df = df.withColumn(
        "ingredients", strength_totals(ings, "amount", "unit", "substancename", overrides)
    )
    df = df.withColumn("strength_text", joined_text(F.col("ingredients"), "text")).withColumn(
        "measure_units", F.array_join(F.transform("ingredients", lambda x: x.getField("measure_unit")), "; ")
    )
    df = df.withColumn(
        "dose_key", F.concat(F.coalesce("dose_class", F.lit("nan")), F.coalesce("strength_text", F.lit("nan")))
    )
    return df.withColumn("package_count", package_unit_count(pack_levels("packagedescription")))


def resolve_concepts(standardized: DataFrame, links: DataFrame) -> DataFrame:
    """Choose one concept per NDC and repair it by the two votes, on the
    narrow key columns only: ``(ndc, dose_key, rxcui, repaired_rxcui,
    family)`` with ``rxcui`` the chosen concept."""
    keys = standardized.select("ndc", "dose_key", "proprietaryname", "substancename")
    candidates = link_concepts(keys.select("ndc"), links).join(keys.select("ndc", "dose_key"), "ndc", "inner")
    chosen = choose_concept(candidates)
    rows = keys.join(chosen, "ndc", "left").select(
        "ndc", "rxcui", "dose_key", F.col("proprietaryname").alias("brand"), F.col("substancename").alias("substance")
    )
    return repair_concepts(rows).select("ndc", "dose_key", "rxcui", "repaired_rxcui", "family")


def enrich_concepts(resolved: DataFrame, rel: DataFrame, conso: DataFrame) -> DataFrame:
    """Attach dose form (``df``), form group (``dfg``) and terminology
    description of each NDC's chosen concept."""
    slices = terminology_slices(rel, conso)
    concepts = resolved.select("rxcui").where(F.col("rxcui").isNotNull()).distinct()
    dims = dose_forms(concepts, slices).join(descriptions(concepts, slices), "rxcui", "left")
    return resolved.join(dims, "rxcui", "left")


def attach_resolution(standardized: DataFrame, enriched: DataFrame) -> DataFrame:
    """Join the per-NDC concept resolution onto the wide standardized rows:
    the only shuffle of the wide rows after standardization."""
    return standardized.join(enriched.drop("dose_key"), "ndc", "left")


def encode_and_display(enriched: DataFrame) -> DataFrame:
    """Route, key, code and display columns; returns the catalog columns plus
    ``pre_hash_key`` and ``strength_exact``, the unrounded totals (the key's
    two-decimal strengths merge very small doses, so the exact values are
    kept for review)."""
    df = enriched.withColumn("dosage_form", resolve_form("df", "container")).withColumn(
        "dosage_route", refine_route("dose_class", "dfg")
    )
    df = df.withColumn(
        "pre_hash_key",
        equivalence_key("family", "substancename", "dosage_route", "strength_text", "container", "dosage_form", "proprietaryname"),
    )
    df = df.withColumn("equiv_code", equivalence_code(F.col("pre_hash_key")))
    term = replace_form_in_description("description", "df", "dosage_form")
    made = synthesize_description(
        "nonproprietaryname", "substancename", "strength_text", api_measure("measure_units"), "dosage_form", "proprietaryname"
    )
    df = df.withColumn("description_raw", F.coalesce(term, made))
    return df.select(
        "ndc",
        "rxcui",
        "equiv_code",
        F.col("package_count").cast("long").alias("package_count"),
        F.col("labelername").alias("supplier"),
        format_description("description_raw").alias("description"),
        "dosage_form",
        "dosage_route",
        strength_display("strength_text").alias("strength"),
        measure_text("measure_units").alias("measure"),
        F.col("applicationnumber").alias("anda"),
        to_hcl("substancename").alias("generic_description"),
        dea_digit("deaschedule").alias("dea"),
        "pre_hash_key",
        F.array_join(F.transform("ingredients", lambda x: x.getField("total").cast("string")), "; ").alias("strength_exact"),
    )


def build_catalog(
    packages: DataFrame,
    products: DataFrame,
    links: DataFrame,
    rel: DataFrame,
    conso: DataFrame,
    overrides: ValueOverrides | None = None,
) -> DataFrame:
    """The full equivalence catalog, one row per listed NDC, with the
    pre-hash key as an extra column."""
    rules = ValueOverrides() if overrides is None else overrides
    listing = build_listing(packages, products)
    standardized = stage(standardize_listing(listing, rules), "catalog-standardized")
    resolved = stage(resolve_concepts(standardized, links), "catalog-resolved")
    enriched = enrich_concepts(resolved, rel, conso)
    return encode_and_display(attach_resolution(standardized, enriched))


def catalog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return build_catalog(t.fda_package, t.fda_product, t.rxn_ndc, t.rxn_rel, t.rxn_conso)


def catalog_from_files(
    spark: SparkSession, packages_csv: str, products_csv: str, terminology_dir: str, out_path: str
) -> DataFrame:
    """Build the catalog from the published package and product CSV files and a
    folder of terminology tables, write it as a headed CSV file under ``out_path``,
    sorted by route, then code, and return its rows.

    Columns are found by name, so extra ones and their order change nothing; a missing
    file or column fails the job."""
    from equicat.sources.files import read_listing_csv
    from equicat.sources.tables import SCHEMAS

    packages, products = (
        read_listing_csv(spark, path, [c for c in SCHEMAS[name].names if c != "src_order"])
        for path, name in ((packages_csv, "fda_package"), (products_csv, "fda_product"))
    )
    t = Tables(spark, terminology_dir)
    built = build_catalog(packages, products, t.rxn_ndc, t.rxn_rel, t.rxn_conso).select(CATALOG_COLUMNS)
    catalog = stage(built, "catalog-from-files")
    publish_catalog(catalog, out_path)
    return catalog


def equivalence_groups(catalog: DataFrame) -> DataFrame:
    """Packages, distinct suppliers and distinct codes per equivalence key:
    which packages are interchangeable and how many suppliers sell them."""
    return catalog.groupBy("pre_hash_key").agg(
        F.min("equiv_code").alias("equiv_code"),
        F.count(F.lit(1)).alias("packages"),
        F.count_distinct(F.upper(trim_ws("supplier"))).alias("suppliers"),
        F.first("dosage_route").alias("dosage_route"),
        F.first("strength").alias("strength"),
    )


def build_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full catalog with the pre-hash key and the unrounded strengths."""
    return catalog_from_tables(spark, tables_dir).select(*CATALOG_COLUMNS, "pre_hash_key", "strength_exact")


def equivalence_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interchangeable package groups of a freshly built catalog."""
    return equivalence_groups(catalog_from_tables(spark, tables_dir))


def _standardized(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, tables_dir)
    listing = build_listing(t.fda_package, t.fda_product)
    return t, stage(standardize_listing(listing, ValueOverrides()), "catalog-standardized")


def choose_concept_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen concept of every listed NDC with its dose key and number of
    candidate concepts."""
    t, std = _standardized(spark, tables_dir)
    keys = std.select("ndc", "dose_key")
    candidates = link_concepts(keys.select("ndc"), t.rxn_ndc).join(keys, "ndc", "inner")
    n = candidates.groupBy("ndc").agg(F.count("rxcui").alias("candidates"))
    return choose_concept(candidates).join(keys, "ndc").join(n, "ndc").select("ndc", "rxcui", "dose_key", "candidates")


def repair_concepts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen concept, repaired concept and family of every listed NDC."""
    t, std = _standardized(spark, tables_dir)
    return resolve_concepts(std, t.rxn_ndc).select("ndc", "rxcui", "repaired_rxcui", "family", "dose_key")


def assign_equivalence_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equivalence key and code of every listed NDC."""
    return catalog_from_tables(spark, tables_dir).select("ndc", "pre_hash_key", "equiv_code")


def dose_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages grouped by unrounded doses within a tolerance of 2 percent."""
    return dose_groups(_standardized(spark, tables_dir)[1])


def synthesize_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composed descriptions for NDCs whose concept has no terminology
    description."""
    t, std = _standardized(spark, tables_dir)
    resolved = stage(resolve_concepts(std, t.rxn_ndc), "catalog-resolved")
    enriched = attach_resolution(std, enrich_concepts(resolved, t.rxn_rel, t.rxn_conso)).where(
        F.col("description").isNull()
    )
    df = enriched.withColumn("dosage_form", resolve_form("df", "container"))
    made = synthesize_description(
        "nonproprietaryname", "substancename", "strength_text", api_measure("measure_units"), "dosage_form", "proprietaryname"
    )
    return df.select("ndc", "rxcui", made.alias("raw_description"), format_description(made).alias("description"))


def format_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display form of every RXNORM branded and generic drug name."""
    conso = Tables(spark, tables_dir).rxn_conso
    names = conso.where((F.col("sab") == "RXNORM") & F.col("tty").isin("SBD", "SCD"))
    return names.select("rxaui", "rxcui", "tty", F.col("str").alias("name"), format_description("str").alias("description"))


def publish_catalog(catalog: DataFrame, path: str, include_key: bool = False) -> None:
    """Write the catalog as a headed CSV sorted by route, then code (then NDC
    so equal codes keep a stable order), nulls as empty cells; optionally
    with the pre-hash key column."""
    from equicat.sources.files import write_csv

    cols = CATALOG_COLUMNS + (["pre_hash_key"] if include_key else [])
    write_csv(catalog.select(*cols), path, order_by=["dosage_route", "equiv_code", "ndc"])


def publish_catalog_files_job(spark: SparkSession, tables_dir: str, include_key: bool = True) -> DataFrame:
    """Build the catalog, publish it as CSV in a new folder under the
    checkpoint root, and read the published rows back."""
    from equicat.session import run_folder
    from equicat.sources.files import read_listing_csv

    path = run_folder(spark, "published-catalog")
    publish_catalog(catalog_from_tables(spark, tables_dir), path, include_key)
    cols = CATALOG_COLUMNS + (["pre_hash_key"] if include_key else [])
    return read_listing_csv(spark, path, cols).drop("src_order")


def _linked_listing(spark: SparkSession, tables_dir: str) -> tuple[Tables, DataFrame]:
    """Standardized listing rows with their chosen concept and its family."""
    from equicat.operators.terminology import concept_family

    t, std = _standardized(spark, tables_dir)
    keys = std.select("ndc", "dose_key")
    chosen = choose_concept(link_concepts(keys.select("ndc"), t.rxn_ndc).join(keys, "ndc"))
    return t, std.join(chosen, "ndc", "left").withColumn("family", concept_family(F.col("rxcui")))


def _with_dose_forms(t: Tables, linked: DataFrame) -> DataFrame:
    concepts = linked.select("rxcui").where(F.col("rxcui").isNotNull()).distinct()
    return linked.join(dose_forms(concepts, terminology_slices(t.rxn_rel, t.rxn_conso)), "rxcui", "left")


def predict_dose_form_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dose form predicted for every package without a terminology link,
    from a model trained on the linked packages."""
    from equicat.operators.learning import dose_form_text, predict_dose_form, train_dose_form

    rows = stage(_with_dose_forms(*_linked_listing(spark, tables_dir)).withColumn("text", dose_form_text()), "dose-form-features")
    model = train_dose_form(rows.where(F.col("df").isNotNull()))
    return predict_dose_form(model, rows.where(F.col("rxcui").isNull())).select(
        "ndc", "dosageformname", "routename", "predicted_df", "confidence"
    )


def _family_rows(df: DataFrame) -> DataFrame:
    return df.select(
        "ndc",
        F.upper(F.col("substancename")).alias("substance"),
        "strength_text",
        "dose_class",
        F.lower(F.col("proprietaryname")).alias("brand"),
        F.upper(trim_ws("labelername")).alias("labeler"),
        "family",
        "rxcui",
    )


def impute_concept_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concept family imputed for every package without a terminology link
    from back-off frequency tables learned on linked packages."""
    from equicat.operators.learning import family_tables, impute_family

    rows = stage(_family_rows(_linked_listing(spark, tables_dir)[1]), "family-features")
    tables = family_tables(rows.where(F.col("family").isNotNull()))
    return impute_family(rows.where(F.col("rxcui").isNull()), tables).select(
        "ndc", "substance", "strength_text", "dose_class", "imputed_family", "level", "confidence"
    )


def code_key_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per equivalence code of a freshly built catalog: how many distinct
    keys and packages carry it, and its smallest and largest key. More than
    one key means a digest collision, whose number grows with the square of the number
    of keys; grouping on the key keeps such packages apart."""
    cat = catalog_from_tables(spark, tables_dir)
    return cat.groupBy("equiv_code").agg(
        F.count_distinct("pre_hash_key").alias("keys"),
        F.count(F.lit(1)).alias("packages"),
        F.min("pre_hash_key").alias("first_key"),
        F.max("pre_hash_key").alias("last_key"),
    )


def concept_vote_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed NDCs whose concept family the two repair votes set or change:
    the chosen concept, its own family, the repaired concept and family."""
    from equicat.operators.terminology import concept_family

    t, std = _standardized(spark, tables_dir)
    res = resolve_concepts(std, t.rxn_ndc)
    own = concept_family(F.col("rxcui"))
    return res.where(~own.eqNullSafe(F.col("family"))).select(
        "ndc", "dose_key", "rxcui", own.alias("own_family"), "repaired_rxcui", "family"
    )


# Reference SQL (DuckDB, source tables as views) for the concept repair job.
def _rules_values(kind: str, rules) -> str:
    rows = [f"('{kind}', '{sub.replace(chr(39), chr(39) * 2)}', {float(k)!r}, {float(v)!r})" for sub, t in rules.items() for k, v in t.items()]
    return ",\n  ".join(rows)


def _repair_sql() -> str:
    from equicat.operators.strength import DENOMINATOR_OVERRIDES, PACKAGE_OVERRIDES, STRENGTH_OVERRIDES
    from equicat.plans import sqlparts as q

    rules = ",\n  ".join(
        [
            _rules_values("strength", STRENGTH_OVERRIDES),
            _rules_values("denominator", DENOMINATOR_OVERRIDES),
            _rules_values("package", PACKAGE_OVERRIDES),
        ]
    )
    num = "TRY_CAST({c} AS DECIMAL(38, 0))"
    return f"""
WITH {q.LISTING_CTE},
rules(kind, rule_substance, from_value, to_value) AS (VALUES
  {rules}),
u AS (SELECT ndc, product_id, dosageformname, routename, substancename, proprietaryname,
             {q.unit_dose_columns('packagedescription')} FROM listing),
cls AS (SELECT ndc, {q.dose_class('dosageformname', 'routename', 'container')} AS c FROM u),
{q.ingredients_cte("(SELECT l.*, l.substancename AS whole FROM listing l)", ("ndc", "whole"))},
conv AS (
  SELECT i.*, x.amount, x.unit AS pkg_unit,
    CASE WHEN i.num_unit = 'g' THEN 1000.0::DOUBLE WHEN i.num_unit = 'ug' THEN 0.001::DOUBLE
         WHEN i.num_unit = 'meq' AND i.substance = 'POTASSIUM CHLORIDE' THEN 74.5::DOUBLE
         WHEN i.num_unit = 'meq' AND i.substance = 'SODIUM CHLORIDE' THEN 58.5::DOUBLE
         WHEN i.num_unit = '[iU]' AND i.substance = 'BLEOMYCIN SULFATE' THEN (1.0 / 1000)::DOUBLE
         WHEN i.num_unit = '[iU]' AND i.substance = 'HUMAN RHO(D) IMMUNE GLOBULIN' THEN (1.0 / 5000)::DOUBLE
         WHEN i.num_unit = '[USP''U]' AND i.substance = 'PETROLATUM' THEN 1000.0::DOUBLE ELSE 1.0::DOUBLE END AS factor,
    coalesce(rv.to_value, i.value) AS v2,
    CASE WHEN den_factor IS NULL THEN NULL ELSE coalesce(rd.to_value, den_factor) END AS d2,
    (den_unit = x.unit AND x.amount IS NOT NULL AND x.amount <> 0) AS use_pkg,
    coalesce(rp.to_value, x.amount) AS a2
  FROM ingredients i JOIN u x ON x.ndc = i.ndc
  LEFT JOIN rules rv ON rv.kind = 'strength' AND rv.rule_substance = i.whole AND rv.from_value = i.value
  LEFT JOIN rules rd ON rd.kind = 'denominator' AND rd.rule_substance = i.whole AND rd.from_value = i.den_factor
  LEFT JOIN rules rp ON rp.kind = 'package' AND rp.rule_substance = i.whole AND rp.from_value = x.amount
),
tot AS (
  SELECT ndc, position, slash, value,
    (v2 * (factor * (coalesce(num_factor, 1.0::DOUBLE) * (CASE WHEN d2 IS NULL THEN 1.0::DOUBLE
         WHEN d2 = 0 THEN NULL ELSE 1.0::DOUBLE / d2 END))))
      * (CASE WHEN coalesce(use_pkg, false) THEN a2 ELSE 1.0::DOUBLE END) AS total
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
    CASE WHEN NOT slash THEN CAST(value AS VARCHAR) WHEN k IS NULL THEN NULL
         ELSE (CASE WHEN neg AND {q.nine_rule('k')} <> 0 THEN '-' ELSE '' END) || {q.print_hundredths(q.nine_rule('k'))} END AS t
  FROM k
),
st AS (
  SELECT ndc, CASE WHEN count(*) FILTER (WHERE t IS NULL) > 0 THEN NULL ELSE string_agg(t, '; ' ORDER BY position) END AS s
  FROM txt GROUP BY ndc
),
keys AS (
  SELECT u.ndc, coalesce(cls.c, 'nan') || coalesce(st.s, 'nan') AS dose_key,
         lower(u.proprietaryname) AS brand, u.substancename AS substance
  FROM u JOIN cls USING (ndc) LEFT JOIN st USING (ndc)
),
{q.LINKS_CTE},
cand AS (SELECT k.ndc, k.dose_key, l.rxcui FROM keys k LEFT JOIN (SELECT * FROM links WHERE rxcui IS NOT NULL) l ON l.ndc = k.ndc),
w AS (SELECT rxcui, dose_key, count(*) AS weight FROM cand WHERE rxcui IS NOT NULL GROUP BY ALL),
chosen AS (
  SELECT c.ndc, c.rxcui FROM cand c LEFT JOIN w ON w.rxcui = c.rxcui AND w.dose_key IS NOT DISTINCT FROM c.dose_key
  QUALIFY row_number() OVER (PARTITION BY c.ndc ORDER BY coalesce(w.weight, 0) DESC,
          ({num.format(c='c.rxcui')}) IS NULL, {num.format(c='c.rxcui')} ASC, c.rxcui DESC NULLS LAST) = 1
),
r0 AS (SELECT k.*, ch.rxcui FROM keys k JOIN chosen ch USING (ndc)),
n1 AS (SELECT rxcui, count(*) AS n FROM r0 WHERE rxcui IS NOT NULL GROUP BY rxcui),
g1 AS (
  SELECT DISTINCT dose_key, brand,
    first(r0.rxcui ORDER BY coalesce(n1.n, 0) DESC, ({num.format(c='r0.rxcui')}) IS NULL, {num.format(c='r0.rxcui')} ASC,
          r0.rxcui DESC NULLS LAST) OVER (PARTITION BY dose_key, brand) AS v1
  FROM r0 LEFT JOIN n1 ON n1.rxcui = r0.rxcui
),
r1 AS (SELECT r0.*, g1.v1 FROM r0 JOIN g1 ON g1.dose_key IS NOT DISTINCT FROM r0.dose_key AND g1.brand IS NOT DISTINCT FROM r0.brand),
n2 AS (SELECT v1, count(*) AS n FROM r1 WHERE v1 IS NOT NULL GROUP BY v1),
g2 AS (
  SELECT DISTINCT dose_key, substance,
    first(r1.v1 ORDER BY coalesce(n2.n, 0) DESC, ({num.format(c='r1.v1')}) IS NULL, {num.format(c='r1.v1')} ASC,
          r1.v1 DESC NULLS LAST) OVER (PARTITION BY dose_key, substance) AS v2
  FROM r1 LEFT JOIN n2 ON n2.v1 = r1.v1
),
r2 AS (SELECT r1.*, g2.v2 FROM r1 JOIN g2 ON g2.dose_key IS NOT DISTINCT FROM r1.dose_key AND g2.substance IS NOT DISTINCT FROM r1.substance),
rep AS (
  SELECT ndc, rxcui, dose_key,
    CASE WHEN rxcui IS NULL THEN v2
         WHEN rxcui LIKE '%9' AND v2 IS NOT NULL
              AND floor({num.format(c='rxcui')} / 10) + 1 = floor({num.format(c='v2')} / 10) THEN v2
         ELSE rxcui END AS repaired_rxcui
  FROM r2
)
SELECT ndc, rxcui, repaired_rxcui,
       CASE WHEN length(repaired_rxcui) >= 2 THEN substring(repaired_rxcui, 1, length(repaired_rxcui) - 1) END AS family,
       dose_key
FROM rep
"""


REPAIR_CONCEPTS_SQL = _repair_sql()
