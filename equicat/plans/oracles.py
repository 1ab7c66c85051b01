"""Index of the reference SQL constants kept beside each job."""

from __future__ import annotations

from equicat.plans import listing as _listing

ORACLE_SQL = {
    "normalize_ndc": _listing.NORMALIZE_NDC_SQL,
    "load_listing": _listing.LOAD_LISTING_SQL,
    "listing_orphans": _listing.LISTING_ORPHANS_SQL,
    "repeated_listings": _listing.REPEATED_LISTINGS_SQL,
    "active_packages_by_labeler": _listing.ACTIVE_PACKAGES_BY_LABELER_SQL,
    "dea_schedule_counts": _listing.DEA_SCHEDULE_COUNTS_SQL,
    "format_attributes": _listing.FORMAT_ATTRIBUTES_SQL,
    "simplify_form_route": _listing.SIMPLIFY_FORM_ROUTE_SQL,
    "split_ingredients": _listing.SPLIT_INGREDIENTS_SQL,
    "convert_strength_units": _listing.CONVERT_STRENGTH_UNITS_SQL,
    "package_unit_dose": _listing.PACKAGE_UNIT_DOSE_SQL,
    "package_levels": _listing.PACKAGE_LEVELS_SQL,
    "package_unit_count": _listing.PACKAGE_UNIT_COUNT_SQL,
    "dosage_route_class": _listing.DOSAGE_ROUTE_CLASS_SQL,
    "unlinked_packages": _listing.UNLINKED_PACKAGES_SQL,
    "strength_key": _listing.STRENGTH_KEY_SQL,
}

ORACLE_SQL.update(
    {
    }
)

from equicat.plans import pricing as _pricing
from equicat.plans import releases as _releases

ORACLE_SQL.update(
    {
        "clean_crosswalk": _pricing.CLEAN_CROSSWALK_SQL,
        "price_packages": _pricing.PRICE_PACKAGES_SQL,
        "attach_status": _pricing.ATTACH_STATUS_SQL,
        "build_prices": _pricing.BUILD_PRICES_SQL,
        "audit_ndc_format": _pricing.AUDIT_NDC_FORMAT_SQL,
        "unpriced_billing_codes": _pricing.UNPRICED_BILLING_CODES_SQL,
        "limit_parse_errors": _pricing.LIMIT_PARSE_ERRORS_SQL,
        "asp_by_status": _pricing.ASP_BY_STATUS_SQL,
        "crosswalk_listing_match": _pricing.CROSSWALK_LISTING_MATCH_SQL,
        "price_per_code": _pricing.PRICE_PER_CODE_SQL,
        "diff_releases": _releases.DIFF_RELEASES_SQL,
        "diff_codes": _releases.DIFF_CODES_SQL,
        "diff_descriptions": _releases.DIFF_DESCRIPTIONS_SQL,
        "release_churn_by_supplier": _releases.RELEASE_CHURN_BY_SUPPLIER_SQL,
        "code_history": _releases.CODE_HISTORY_SQL,
        "code_collisions": _releases.CODE_COLLISIONS_SQL,
        "suppliers_per_code": _releases.SUPPLIERS_PER_CODE_SQL,
        "catalog_checks": _releases.CATALOG_CHECKS_SQL,
        "listing_catalog_gaps": _releases.LISTING_CATALOG_GAPS_SQL,
        "upsert_catalog": _releases.UPSERT_CATALOG_SQL,
        "catalog_check_counts": _releases.CATALOG_CHECK_COUNTS_SQL,
    }
)

from equicat.streaming import jobs as _streaming

ORACLE_SQL.update(
    {
        "stream_listing_ingest": _streaming.STREAM_LISTING_INGEST_SQL,
        "stream_price_merge": _streaming.STREAM_PRICE_MERGE_SQL,
        "stream_link_counts": _streaming.STREAM_LINK_COUNTS_SQL,
        "stream_packages_by_month": _streaming.STREAM_PACKAGES_BY_MONTH_SQL,
        "stream_release_changes": _streaming.STREAM_RELEASE_CHANGES_SQL,
    }
)

from equicat.plans import catalog as _catalog

ORACLE_SQL["repair_concepts"] = _catalog.REPAIR_CONCEPTS_SQL
