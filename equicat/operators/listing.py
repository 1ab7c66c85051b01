"""FDA listing operators: package NDC normalization, the package-product
join that yields one listing row per NDC, and listing quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.functions.ndc import is_well_formed_ndc, labeler_code, normalize_ndc
from equicat.functions.text import trim_ws

# Product columns carried into the listing, in output order.
LISTING_PRODUCT_COLUMNS = [
    "product_id",
    "proprietaryname",
    "nonproprietaryname",
    "dosageformname",
    "routename",
    "labelername",
    "substancename",
    "active_numerator_strength",
    "active_ingred_unit",
    "applicationnumber",
    "deaschedule",
]

LISTING_COLUMNS = [
    "ndc",
    "package_src_order",
    "productndc",
    "product_id",
    "packagedescription",
    "proprietaryname",
    "nonproprietaryname",
    "dosageformname",
    "routename",
    "labelername",
    "substancename",
    "active_numerator_strength",
    "active_ingred_unit",
    "applicationnumber",
    "deaschedule",
]

# Strength and unit a product without them gets: a liquid then counts its
# package volume as its strength.
DEFAULT_STRENGTH = "1"
DEFAULT_UNIT = "mL/mL"


def normalized_ndcs(packages: DataFrame, links: DataFrame) -> DataFrame:
    """Every distinct raw package NDC of the listing and of the terminology
    link, with its 5-4-2 form and whether that form is well formed."""
    raw = packages.select(F.lit("fda_package").alias("source"), F.col("ndcpackagecode").alias("raw_ndc")).unionByName(
        links.select(F.lit("rxn_ndc").alias("source"), F.col("ndc").alias("raw_ndc"))
    )
    return (
        raw.where(F.col("raw_ndc").isNotNull())
        .distinct()
        .withColumn("ndc", normalize_ndc("raw_ndc"))
        .withColumn("well_formed", is_well_formed_ndc("ndc"))
    )


def build_listing(packages: DataFrame, products: DataFrame) -> DataFrame:
    """One listing row per normalized package NDC.

    A package record joins every product record with the same product NDC
    (exact text); of all joined pairs of an NDC the one with the smallest
    package ``src_order``, then product ``src_order``, is kept. Kit separators
    ``*`` become ``/`` and missing strengths and units get listing defaults.

    The pick is an aggregation with ``min_by`` on the order pair, so
    repeated packages are combined map-side before the shuffle on NDC.
    """
    pk = packages.where(F.col("ndcpackagecode").isNotNull()).select(
        normalize_ndc("ndcpackagecode").alias("ndc"),
        F.col("src_order").alias("package_src_order"),
        "productndc",
        "packagedescription",
    )
    pr = products.select("productndc", F.col("src_order").alias("product_src_order"), *LISTING_PRODUCT_COLUMNS)
    joined = pk.join(pr, "productndc", "inner")
    carried = [c for c in LISTING_COLUMNS if c != "ndc"]
    first = joined.groupBy("ndc").agg(
        F.min_by(
            F.struct(*carried),
            F.struct("package_src_order", "product_src_order"),
        ).alias("r")
    )
    return first.select("ndc", "r.*").select(
        *[
            F.replace(F.col(c), F.lit("*"), F.lit("/")).alias(c)
            if c == "packagedescription"
            else F.coalesce(F.col(c), F.lit(DEFAULT_STRENGTH)).alias(c)
            if c == "active_numerator_strength"
            else F.coalesce(F.col(c), F.lit(DEFAULT_UNIT)).alias(c)
            if c == "active_ingred_unit"
            else F.col(c)
            for c in LISTING_COLUMNS
        ]
    )


def listing_orphans(packages: DataFrame, products: DataFrame) -> DataFrame:
    """Package records whose product NDC matches no product record."""
    keys = products.select("productndc").where(F.col("productndc").isNotNull())
    return packages.join(keys, "productndc", "left_anti").select("src_order", "ndcpackagecode", "productndc")


def repeated_listings(packages: DataFrame) -> DataFrame:
    """NDCs held by two or more package records after normalization."""
    return (
        packages.where(F.col("ndcpackagecode").isNotNull())
        .select(normalize_ndc("ndcpackagecode").alias("ndc"), "src_order", "packagedescription")
        .groupBy("ndc")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("src_order").alias("first_src_order"),
            F.count_distinct("packagedescription").alias("descriptions"),
        )
        .where(F.col("records") >= 2)
    )


def _yyyymmdd(col: str):
    t = trim_ws(F.col(col))
    return F.when(t.rlike("^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def active_packages_by_labeler(packages: DataFrame, as_of: str) -> DataFrame:
    """Distinct package NDCs on the market at ``as_of`` per labeler code.

    A record is active when its start date is on or before ``as_of`` and its
    end date is missing, unreadable or on or after ``as_of``.
    """
    d = F.to_date(F.lit(as_of))
    start = _yyyymmdd("startmarketingdate")
    end = _yyyymmdd("endmarketingdate")
    active = packages.where(
        F.col("ndcpackagecode").isNotNull() & start.isNotNull() & (start <= d) & (end.isNull() | (end >= d))
    ).select(normalize_ndc("ndcpackagecode").alias("ndc"))
    return (
        active.select(labeler_code("ndc").alias("labeler"), "ndc")
        .groupBy("labeler")
        .agg(F.count_distinct("ndc").alias("active_packages"))
    )
