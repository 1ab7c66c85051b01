"""Catalog release comparison, history and quality checks.

A release holds one row per NDC. Comparing two releases is one full outer
join on NDC; per-NDC histories are windows partitioned by NDC (a handful of
rows each, one per release), so no step gathers a large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equicat.functions.ndc import NDC_542_PATTERN

CHANGE_NEW = "new"
CHANGE_DEPRECATED = "deprecated"
CHANGE_CHANGED = "changed"
CHANGE_DESCRIPTION = "description"

DIFF_COLUMNS = [
    "ndc",
    "change",
    "old_code",
    "new_code",
    "description",
    "strength",
    "measure",
    "old_description",
    "new_description",
]

# Letters a code may use: digits and lower-case letters without i, l, o, u.
CODE_PATTERN = "^[0-9abcdefghjkmnpqrstvwxyz]{1,7}\\z"


def latest_releases(catalog: DataFrame, n: int = 2) -> list[dt.date]:
    """The ``n`` most recent release dates, newest last. Reads only the
    release column and returns at most ``n`` values to the driver."""
    rows = catalog.select("release").distinct().orderBy(F.desc("release")).limit(n).collect()
    return sorted(r.release for r in rows)


def resolve_pair(catalog: DataFrame, old_release=None, new_release=None) -> tuple:
    """The two releases to compare: by default the latest one, and the newest
    before the new one."""
    if new_release is None:
        new_release = latest_releases(catalog, 1)[-1]
    if old_release is None:
        older = latest_releases(catalog.where(F.col("release") < F.lit(_as_date(new_release))), 1)
        if not older:
            raise ValueError(f"no release before {new_release} to compare with")
        old_release = older[-1]
    return _as_date(old_release), _as_date(new_release)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def release_rows(catalog: DataFrame, release) -> DataFrame:
    """The rows of one release, one per NDC (copies of a row count once). The
    literal filter reaches the scan; de-duplicating on NDC partitions the
    rows by NDC, which the comparison joins reuse."""
    return catalog.where(F.col("release") == F.lit(_as_date(release))).dropDuplicates(["ndc"])


def _side(df: DataFrame, suffix: str) -> DataFrame:
    cols = ["equiv_code", "description", "strength", "measure", "supplier"]
    return df.select("ndc", *[F.col(c).alias(f"{c}_{suffix}") for c in cols])


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join of two releases on NDC with ``_old`` / ``_new``
    columns; an NDC absent from a side has nulls there."""
    return _side(old, "old").join(_side(new, "new").withColumn("in_new", F.lit(True)), "ndc", "full_outer")


def diff_rows(joined: DataFrame) -> DataFrame:
    """Change rows of a release comparison, with the NDC's supplier: new,
    deprecated and recoded NDCs, and NDCs whose description changed while a side has
    a code. Each joined row gives up to two of them, so releases are joined once."""
    o, n = F.col("equiv_code_old"), F.col("equiv_code_new")
    change = (
        F.when(o.isNull() & n.isNotNull(), F.lit(CHANGE_NEW))
        .when(o.isNotNull() & n.isNull(), F.lit(CHANGE_DEPRECATED))
        .when(o != n, F.lit(CHANGE_CHANGED))
    )
    none = F.lit(None).cast("string")

    def told(column: str) -> Column:
        old, new = F.col(f"{column}_old"), F.col(f"{column}_new")
        return F.when(change == CHANGE_DEPRECATED, old).otherwise(new).alias(column)

    code_row = F.struct(
        change.alias("change"), told("description"), told("strength"), told("measure"),
        none.alias("old_description"), none.alias("new_description"),
    )
    redescribed = (o.isNotNull() | n.isNotNull()) & ~F.col("description_old").eqNullSafe(F.col("description_new"))
    description_row = F.struct(
        F.lit(CHANGE_DESCRIPTION).alias("change"), none.alias("description"), none.alias("strength"), none.alias("measure"),
        F.col("description_old").alias("old_description"), F.col("description_new").alias("new_description"),
    )
    rows = F.array_compact(F.array(F.when(change.isNotNull(), code_row), F.when(redescribed, description_row)))
    supplier = F.when(F.col("in_new"), F.col("supplier_new")).otherwise(F.col("supplier_old"))
    return joined.select(
        "ndc", o.alias("old_code"), n.alias("new_code"), supplier.alias("supplier"), F.explode(rows).alias("row")
    ).select("ndc", "old_code", "new_code", "supplier", "row.*")


def diff_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """All change rows between two releases."""
    return diff_rows(compare_releases(old, new)).select(*DIFF_COLUMNS)


def release_churn_by_supplier(old: DataFrame, new: DataFrame) -> DataFrame:
    """Change rows per supplier (taken from the new release, or the old one
    for NDCs absent from the new release) and change type."""
    rows = diff_rows(compare_releases(old, new))
    return rows.groupBy("supplier", "change").agg(F.count(F.lit(1)).alias("ndcs"))


def release_index(catalog: DataFrame) -> DataFrame:
    """``(release, idx, next_release)`` for every distinct release, oldest
    first. One row per release."""
    rel = catalog.select("release").distinct()
    w = Window.orderBy("release")
    return rel.select(
        "release", F.row_number().over(w).alias("idx"), F.lead("release").over(w).alias("next_release")
    )


def code_history(catalog: DataFrame) -> DataFrame:
    """Periods of constant equivalence code per NDC across releases.

    A period is a run of consecutive releases holding the NDC with the same
    code (nulls equal); ``valid_to`` is the release after the run's last one,
    or null when that is the latest release.
    """
    idx = release_index(catalog)
    rows = catalog.select("ndc", "release", "equiv_code").join(idx, "release")
    w = Window.partitionBy("ndc").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    prev_code = F.lag("equiv_code").over(w)
    starts = rows.withColumn(
        "start",
        F.when(prev_idx.isNull() | (prev_idx != F.col("idx") - 1) | ~prev_code.eqNullSafe(F.col("equiv_code")), 1).otherwise(0),
    ).withColumn("period", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        starts.groupBy("ndc", "period")
        .agg(
            F.min("release").alias("valid_from"),
            F.max_by("next_release", "idx").alias("valid_to"),
            F.first("equiv_code").alias("equiv_code"),
        )
        .select("ndc", "valid_from", "valid_to", "equiv_code")
    )


def code_collisions(catalog: DataFrame) -> DataFrame:
    """Codes that one release gives to packages with different strength,
    measure or route."""
    rows = catalog.where(F.col("equiv_code").isNotNull())
    triple = F.struct("strength", "measure", "dosage_route")
    per_code = rows.groupBy("release", "equiv_code").agg(
        F.count_distinct("ndc").alias("ndcs"),
    )
    variants = (
        rows.select("release", "equiv_code", triple.alias("t"))
        .distinct()
        .groupBy("release", "equiv_code")
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    return (
        variants.where(F.col("variants") >= 2)
        .join(per_code.select("release", "equiv_code", "ndcs"), ["release", "equiv_code"])
        .select("release", "equiv_code", "variants", "ndcs")
    )


def suppliers_per_code(release: DataFrame) -> DataFrame:
    """Packages, distinct suppliers (case and outer spaces ignored) and
    distinct routes per equivalence code of one release."""
    from equicat.functions.text import trim_ws

    return (
        release.where(F.col("equiv_code").isNotNull())
        .groupBy("equiv_code")
        .agg(
            F.count_distinct("ndc").alias("ndcs"),
            F.count_distinct(F.upper(trim_ws("supplier"))).alias("suppliers"),
            F.count_distinct("dosage_route").alias("routes"),
        )
    )


def catalog_checks(catalog: DataFrame) -> DataFrame:
    """Every (release, NDC, rule) a catalog row breaks."""
    dup = catalog.groupBy("release", "ndc").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    rows = catalog.join(dup.select("release", "ndc", F.lit(True).alias("dup")), ["release", "ndc"], "left")
    s_len = F.size(F.split(F.col("strength"), "; "))
    m_len = F.size(F.split(F.col("measure"), "; "))
    rules = F.array(
        F.when(~F.coalesce(F.col("ndc").rlike(NDC_542_PATTERN), F.lit(False)), F.lit("ndc_format")),
        F.when(F.col("equiv_code").isNull(), F.lit("code_missing")),
        F.when(F.col("equiv_code").isNotNull() & ~F.col("equiv_code").rlike(CODE_PATTERN), F.lit("code_format")),
        F.when(F.col("strength").isNotNull() & F.col("measure").isNotNull() & (s_len != m_len), F.lit("strength_measure")),
        F.when(F.col("dup").isNotNull(), F.lit("duplicate_ndc")),
    )
    return (
        rows.select("release", "ndc", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("problem"))
        .distinct()
    )


CURRENT_COLUMNS = [
    "equiv_code", "rxcui", "description", "strength", "measure", "supplier", "dosage_form", "dosage_route", "package_count"
]


def catalog_changes(current: DataFrame | None, release: DataFrame, release_date, previous_date) -> DataFrame:
    """The rows of the current catalog, keyed by NDC, that a release adds or changes.

    New and returning packages and those with other values take the release's row;
    packages that it lacks get ``previous_date`` as their last release, which is null as
    long as a package is in the newest one. Unchanged packages give no row."""
    incoming = release.select("ndc", *CURRENT_COLUMNS).withColumn("there", F.lit(True))
    if current is None:
        current = incoming.where("false").withColumns(
            {c: F.lit(None).cast("date") for c in ("first_release", "last_release")}
        )
    known = current.select("ndc", *CURRENT_COLUMNS, "first_release", "last_release").withColumn("known", F.lit(True))
    both = known.alias("c").join(incoming.alias("i"), "ndc", "full_outer")
    same = F.lit(True)
    for c in CURRENT_COLUMNS:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"i.{c}"))
    there, held = F.col("there").isNotNull(), F.col("known").isNotNull()
    changed = F.when(there, ~held | F.col("last_release").isNotNull() | ~same).otherwise(F.col("last_release").isNull())
    return both.where(changed).select(
        "ndc", *[F.when(there, F.col(f"i.{c}")).otherwise(F.col(f"c.{c}")).alias(c) for c in CURRENT_COLUMNS],
        F.coalesce("first_release", F.lit(_as_date(release_date))).alias("first_release"),
        F.when(~there, F.lit(previous_date).cast("date")).alias("last_release"),
    )


def history_changes(history: DataFrame | None, release: DataFrame, release_date, previous_date=None) -> DataFrame:
    """The rows of a code history, keyed by NDC and ``valid_from``, that a release adds
    or changes: a new code or a missing NDC closes the open period at this release, and a
    new code opens a period. Periods that go on and closed ones give no row."""
    day = F.lit(_as_date(release_date))
    none = F.lit(None).cast("date")
    incoming = release.select("ndc", F.col("equiv_code").alias("new_code"), F.lit(True).alias("there"))
    if history is None:
        return incoming.select("ndc", day.alias("valid_from"), none.alias("valid_to"), F.col("new_code").alias("equiv_code"))
    open_ = history.where(F.col("valid_to").isNull()).select("ndc", "valid_from", "equiv_code", F.lit(True).alias("open"))
    both = open_.join(incoming, "ndc", "full_outer")
    goes_on = F.col("open").isNotNull() & F.col("there").isNotNull() & F.col("equiv_code").eqNullSafe(F.col("new_code"))
    closed = F.when(F.col("open").isNotNull(), F.struct("valid_from", day.alias("valid_to"), "equiv_code"))
    opened = F.when(
        F.col("there").isNotNull(), F.struct(day.alias("valid_from"), none.alias("valid_to"), F.col("new_code").alias("equiv_code"))
    )
    rows = F.array_compact(F.array(closed, opened))
    return both.where(~goes_on).select("ndc", F.explode(rows).alias("period")).select("ndc", "period.*")


def replace_retired_packages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each package of ``old`` that ``new`` lacks, with every package of ``new`` that
    has its equivalence code; nulls where there is none."""
    retired = old.join(new.select("ndc"), "ndc", "left_anti").select("ndc", "equiv_code", "supplier", "package_count")
    available = new.where(F.col("equiv_code").isNotNull()).select(
        "equiv_code", F.col("ndc").alias("replacement_ndc"), F.col("supplier").alias("replacement_supplier"),
        F.col("package_count").alias("replacement_package_count"),
    )
    return retired.join(available, "equiv_code", "left").select(
        "ndc", "equiv_code", "supplier", "package_count", "replacement_ndc", "replacement_supplier", "replacement_package_count"
    )


def map_old_codes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old and new code of the packages in both releases, with the number of packages
    that link them and of the codes that each is linked to. More than one new code is a
    split group, more than one old code a merged one."""
    old_codes = old.where(F.col("equiv_code").isNotNull()).select("ndc", F.col("equiv_code").alias("old_code"))
    new_codes = new.where(F.col("equiv_code").isNotNull()).select("ndc", F.col("equiv_code").alias("new_code"))
    links = old_codes.join(new_codes, "ndc").groupBy("old_code", "new_code").agg(F.count("*").alias("ndcs"))
    split = links.groupBy("old_code").agg(F.count("*").alias("new_codes"))
    merged = links.groupBy("new_code").agg(F.count("*").alias("old_codes"))
    mapped = links.join(split, "old_code").join(merged, "new_code")
    return old_codes.select("old_code").distinct().join(mapped, "old_code", "left").select(
        "old_code", "new_code", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("ndcs", "new_codes", "old_codes")]
    )


def propose_billing_codes(release: DataFrame, billing: DataFrame) -> DataFrame:
    """Billing codes for packages without one, from packages with the same
    equivalence code. ``billing`` holds ``ndc`` and ``hcpcs_code``."""
    coded = release.select("ndc", "equiv_code")
    billed = billing.dropna().distinct()
    support = coded.where(F.col("equiv_code").isNotNull()).join(billed, "ndc").groupBy("equiv_code", "hcpcs_code").agg(
        F.count("*").alias("supporting_ndcs")
    )
    candidates = support.groupBy("equiv_code").agg(F.count("*").alias("candidates"))
    open_ = coded.join(billing.select("ndc").dropna().distinct(), "ndc", "left_anti")
    return open_.join(support.join(candidates, "equiv_code"), "equiv_code").select(
        "ndc", "hcpcs_code", "equiv_code", "supporting_ndcs", "candidates"
    )


def concept_match_quality(catalog: DataFrame) -> DataFrame:
    """Per release, how many pairs of packages share an equivalence code, a concept,
    or both. Pairs are counted from group sizes, never formed."""
    rows = catalog.select("release", "ndc", "equiv_code", "rxcui").dropDuplicates(["release", "ndc"])

    def pairs(name: str, *keys: str) -> DataFrame:
        sizes = rows.dropna(subset=list(keys)).groupBy("release", *keys).agg(F.count("*").alias("n"))
        return sizes.groupBy("release").agg(F.sum(F.expr("n * (n - 1) div 2")).alias(name))

    counted = rows.select("release").distinct()
    for name, keys in (("code_pairs", ["equiv_code"]), ("concept_pairs", ["rxcui"]), ("shared_pairs", ["equiv_code", "rxcui"])):
        counted = counted.join(pairs(name, *keys), "release", "left").fillna(0, [name])
    return counted.withColumns(
        {
            "coverage": F.try_divide(F.col("shared_pairs").cast("double"), F.col("code_pairs")),
            "precision": F.try_divide(F.col("shared_pairs").cast("double"), F.col("concept_pairs")),
        }
    )
