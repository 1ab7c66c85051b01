"""Medicare Part B price merge.

The NDC crosswalk (billing code to package) is joined to the quarterly
payment limits and to Addendum B's status indicators. Limits and Addendum B
are one row per billing code (about a thousand rows each, not growing with
the crosswalk), so both joins broadcast them after a size check and the
crosswalk never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equicat.functions.ndc import NDC_542_PATTERN
from equicat.functions.numbers import PLAIN_DECIMAL_PATTERN, parse_plain_decimal, round_scaled_half_even
from equicat.functions.text import trim_ws

DEFAULT_MARKUP = 0.06
ASP_DECIMALS = 3
AUDIT_SAMPLES = 10
# Billing codes that may carry NDCs in other layouts.
NDC_EXEMPT_PREFIX = "Q"

PRICE_COLUMNS = [
    "hcpcs_code",
    "ndc",
    "description",
    "drug_name",
    "pkg_size",
    "pkg_qty",
    "bupp",
    "payment_limit",
    "asp",
    "si",
    "effective_start_date",
]


def clean_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Trim code, NDC, drug name and description and rename the columns the
    price merge uses. Every row is kept; empty text stays empty."""
    return crosswalk.select(
        trim_ws("hcpcs_code").alias("hcpcs_code"),
        trim_ws("ndc2").alias("ndc"),
        trim_ws("short_description").alias("description"),
        trim_ws("drug_name").alias("drug_name"),
        "pkg_size",
        "pkg_qty",
        F.col("billunitspkg").alias("bupp"),
    )


def clean_limits(limits: DataFrame) -> DataFrame:
    """``(hcpcs_code, payment_limit)`` with trimmed codes and limits read as
    plain decimal numbers (anything else becomes null)."""
    return limits.select(
        trim_ws("hcpcs_code").alias("hcpcs_code"), parse_plain_decimal("payment_limit").alias("payment_limit")
    )


def clean_addendum(addendum: DataFrame) -> DataFrame:
    return addendum.select(trim_ws("hcpcs_code").alias("hcpcs_code"), "si")


def average_sales_price(limit: Column | str, markup: float = DEFAULT_MARKUP) -> Column:
    """ASP from a payment limit that includes the markup, to 3 decimals."""
    lim = F.col(limit) if isinstance(limit, str) else limit
    return round_scaled_half_even(lim / F.lit(1.0 + markup), ASP_DECIMALS)


def price_packages(cleaned: DataFrame, limits: DataFrame, markup: float = DEFAULT_MARKUP) -> DataFrame:
    """Crosswalk rows joined to every limits row of their billing code, with
    ``payment_limit`` and ``asp``. Unpriced codes drop out; repeats multiply."""
    lim = clean_limits(limits).where(F.col("hcpcs_code").isNotNull())
    return cleaned.join(lim, "hcpcs_code", "inner").withColumn("asp", average_sales_price("payment_limit", markup))


def attach_status(df: DataFrame, addendum: DataFrame, effective_date: str) -> DataFrame:
    """Add each billing code's status indicator (null when absent) and the
    effective date."""
    add = clean_addendum(addendum).where(F.col("hcpcs_code").isNotNull())
    return df.join(add, "hcpcs_code", "left").withColumn("effective_start_date", F.to_date(F.lit(effective_date)))


def build_prices(
    crosswalk: DataFrame,
    limits: DataFrame,
    addendum: DataFrame,
    effective_date: str,
    markup: float = DEFAULT_MARKUP,
) -> DataFrame:
    """The per-package price table."""
    priced = price_packages(clean_crosswalk(crosswalk), limits, markup)
    return attach_status(priced, addendum, effective_date).select(*PRICE_COLUMNS)


def audit_ndc_format(prices: DataFrame) -> DataFrame:
    """One row: how many price rows have a missing or non-5-4-2 NDC (billing
    codes starting with ``Q`` exempt), and the ten smallest distinct
    offending NDCs. Only the ten samples per task reach the final step."""
    ndc = F.col("ndc")
    exempt = F.coalesce(F.col("hcpcs_code").startswith(NDC_EXEMPT_PREFIX), F.lit(False))
    flagged = prices.where((ndc.isNull() | ~ndc.rlike(NDC_542_PATTERN)) & ~exempt)
    count = flagged.agg(F.count(F.lit(1)).alias("invalid_count"))
    samples = (
        flagged.select("ndc")
        .where(ndc.isNotNull())
        .distinct()
        .orderBy("ndc")
        .limit(AUDIT_SAMPLES)
        .agg(F.array_sort(F.collect_list("ndc")).alias("samples"))
    )
    both = count.select("invalid_count", F.lit(None).cast("array<string>").alias("samples")).unionByName(
        samples.select(F.lit(None).cast("long").alias("invalid_count"), "samples")
    )
    return both.agg(
        F.max("invalid_count").cast("long").alias("invalid_count"),
        F.coalesce(F.max("samples"), F.array().cast("array<string>")).alias("samples"),
    )


def unpriced_billing_codes(crosswalk: DataFrame, limits: DataFrame) -> DataFrame:
    """Crosswalk billing codes with no payment limit, with their row count and
    distinct NDCs; a null code never matches and is reported too."""
    cw = crosswalk.select(trim_ws("hcpcs_code").alias("hcpcs_code"), trim_ws("ndc2").alias("ndc"))
    codes = clean_limits(limits).select("hcpcs_code").where(F.col("hcpcs_code").isNotNull()).distinct()
    unmatched = cw.join(codes, "hcpcs_code", "left_anti")
    return unmatched.groupBy("hcpcs_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ndc").alias("ndcs")
    )


def limit_parse_errors(limits: DataFrame) -> DataFrame:
    """Limit rows whose limit text is present but not a plain decimal."""
    t = trim_ws("payment_limit")
    return limits.where(F.col("payment_limit").isNotNull() & ~t.rlike(PLAIN_DECIMAL_PATTERN)).select(
        "hcpcs_code", "payment_limit"
    )


def asp_by_status(prices: DataFrame) -> DataFrame:
    """Row counts and ASP statistics per status indicator."""
    return prices.groupBy("si").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("asp").alias("priced"),
        F.avg("asp").alias("mean_asp"),
        F.max("asp").alias("max_asp"),
    )


def approx_limit_quantiles(limits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile limits per billing-code
    prefix letter; each value is an actual limit within rank error
    ``1 / accuracy`` of the group's row count."""
    lim = limits.select(
        F.substring(trim_ws("hcpcs_code"), 1, 1).alias("group"), parse_plain_decimal("payment_limit").alias("v")
    ).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy)
    return lim.groupBy("group").agg(q.alias("q")).select(
        "group", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
