"""Table-level behaviour: concept votes, release tables, graph, similarity,
sampling and approximate answers, each against a brute-force restatement
or a property. Small inputs are made up for the tests."""

import datetime as dt
import itertools
import math
import random
import tempfile

import duckdb
from pyspark.sql import functions as F

from equicat.operators.concepts import choose_concept, repair_concepts
from equicat.operators.graph import connected_components
from equicat.operators.releases import code_history, history_changes
from equicat.operators.similarity import candidate_pairs, shingles, similar_names
from equicat.plans import listing, pricing, releases
from equicat.plans.catalog import build_catalog_job, equivalence_groups
from equicat.sources.tables import read_table
from helpers import rows_of


def test_choose_concept_prefers_table_wide_weight(spark):
    rows = [("A", "100011", "K"), ("A", "200021", "K"), ("B", "100011", "K"), ("C", "100011", "K"), ("D", None, "K")]
    df = spark.createDataFrame(rows, "ndc string, rxcui string, dose_key string")
    got = dict(tuple(r) for r in choose_concept(df).collect())
    assert got == {"A": "100011", "B": "100011", "C": "100011", "D": None}


def _repair(spark, rows):
    df = spark.createDataFrame(rows, "ndc string, rxcui string, dose_key string, brand string, substance string")
    return {r.ndc: r.family for r in repair_concepts(df).collect()}


def test_repair_fills_missing_and_rehomes_nines(spark):
    same = ("K", "Brand", "SUB")
    assert _repair(spark, [("A", None, *same), ("B", "100011", *same), ("C", "100011", *same)])["A"] == "10001"
    assert _repair(spark, [("A", "100019", *same), ("B", "100021", *same), ("C", "100021", *same)])["A"] == "10002"
    assert _repair(spark, [("A", "100019", *same), ("B", "100051", *same), ("C", "100051", *same)])["A"] == "10001"
    assert _repair(spark, [("A", "100012", *same), ("B", "100051", *same), ("C", "100051", *same)])["A"] == "10001"
    assert _repair(spark, [("A", None, *same)])["A"] is None


def test_catalog_has_one_row_per_ndc_and_equal_keys_share_codes(spark, sf001):
    cat = build_catalog_job(spark, sf001)
    listing_ndcs = listing.load_listing(spark, sf001).select("ndc")
    assert cat.count() == listing_ndcs.count() == cat.select("ndc").distinct().count()
    assert cat.groupBy("pre_hash_key").agg(F.count_distinct("equiv_code").alias("n")).where("n > 1").count() == 0
    groups = equivalence_groups(cat)
    assert groups.agg(F.sum("packages")).first()[0] == cat.count()


def test_catalog_is_independent_of_partitioning(spark, sf001):
    a = rows_of(build_catalog_job(spark, sf001).select("ndc", "pre_hash_key", "equiv_code", "description"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = rows_of(build_catalog_job(spark, sf001).select("ndc", "pre_hash_key", "equiv_code", "description"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_release_compared_with_itself_is_empty(spark, sf001):
    cat = read_table(spark, sf001, "published_catalog")
    r = cat.select(F.max("release")).first()[0]
    assert releases.diff_releases(spark, sf001, r, r).count() == 0


def test_incremental_history_equals_whole_history(spark, sf001):
    cat = read_table(spark, sf001, "published_catalog")
    root = tempfile.mkdtemp(prefix="history-")
    incremental = releases.maintain_code_history(spark, cat, root)
    assert rows_of(incremental) == rows_of(code_history(cat))


def test_upsert_resumes_without_reapplying(spark, sf001):
    cat = read_table(spark, sf001, "published_catalog")
    root = tempfile.mkdtemp(prefix="current-")
    first_dates = [r.release for r in cat.select("release").distinct().orderBy("release").collect()]
    partial = releases.maintain_current_catalog(spark, cat.where(F.col("release") <= first_dates[1]), root)
    assert partial.count() > 0
    resumed = releases.maintain_current_catalog(spark, cat, root)
    fresh = releases.maintain_current_catalog(spark, cat, tempfile.mkdtemp(prefix="current-"))
    again = releases.maintain_current_catalog(spark, cat, root)
    assert rows_of(resumed) == rows_of(fresh) == rows_of(again)


def test_history_gets_only_changed_rows(spark):
    r1 = spark.createDataFrame([("N1", "a"), ("N2", "b"), ("N3", None)], "ndc string, equiv_code string")
    r2 = spark.createDataFrame([("N1", "a"), ("N3", "c")], "ndc string, equiv_code string")
    first = history_changes(None, r1, "2026-01-01")
    got = {tuple(str(x) for x in r) for r in history_changes(first, r2, "2026-04-01").collect()}
    assert got == {
        ("N2", "2026-01-01", "2026-04-01", "b"), ("N3", "2026-01-01", "2026-04-01", "None"), ("N3", "2026-04-01", "None", "c")
    }


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=int)] = min(ra, rb, key=int)
    return {x: find(x) for x in list(parent)}


def test_connected_components_match_union_find(spark):
    edges = [("1", "10"), ("2", "10"), ("2", "11"), ("3", "12"), ("4", "11"), ("5", "13"), ("6", "13"), ("7", "7")]
    chain = [(str(100 + i), str(101 + i)) for i in range(30)]
    df = spark.createDataFrame(edges + chain, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = _union_find(edges + chain)
    assert got == expected


def _jaccard(a, b):
    sa = {a[i : i + 3] for i in range(len(a) - 2)}
    sb = {b[i : i + 3] for i in range(len(b) - 2)}
    return len(sa & sb) / len(sa | sb)


def test_similar_names_finds_every_qualifying_pair(spark):
    # made-up drug names with spelling variants
    names = ["PALUMVIR HCL", "PALUMVIR HC1", "PALUMVIRR HCL", "BETAMIN", "BETAMINE", "ALPHATRON", "ALFATRON", "XY", "ACETAMINOPHEN"]
    df = spark.createDataFrame([(n,) for n in names], "name string").where(F.length("name") >= 3)
    got = {(r.name_a, r.name_b): r.similarity for r in similar_names(df, "name", 0.5).collect()}
    kept = [n for n in names if len(n) >= 3]
    expected = {
        (a, b): _jaccard(a, b) for a, b in itertools.combinations(sorted(kept), 2) if _jaccard(a, b) >= 0.5
    }
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k]) for k in got)


def test_names_that_share_common_trigrams_are_rarely_compared(spark):
    # made-up names of few syllables, so that each trigram is in many of them
    r = random.Random(5)
    names = {"".join(r.choices(["BA", "CE", "DI", "FO", "GU", "LAN"], k=r.choice([6, 9, 150]))) for _ in range(1200)}
    names |= {n[:-1] + "X" for n in sorted(names)[:200]}
    df = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    sets = df.select(F.monotonically_increasing_id().alias("row_no"), shingles("name").alias("sh")).withColumn("n", F.size("sh"))
    found = {(r.name_a, r.name_b) for r in similar_names(df, "name", 0.8).collect()}
    grams = {n: {n[i : i + 3] for i in range(len(n) - 2)} for n in names}
    expected = {
        (a, b) for a, b in itertools.combinations(sorted(names), 2) if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])
    }
    assert found == expected
    assert candidate_pairs(sets, 0.8).count() < 1.5 * len(expected)


def test_similar_generic_names_against_brute_force(spark, sf001):
    got = {(r.name_a, r.name_b) for r in listing.similar_generic_names(spark, sf001).collect()}
    p = read_table(spark, sf001, "fda_product").select("nonproprietaryname").collect()
    import re

    names = sorted({re.sub(r"\s+", " ", n.strip()).upper() for (n,) in p if n and len(n.strip()) >= 3})
    names = [n for n in names if len(n) >= 3]
    expected = {(a, b) for a, b in itertools.combinations(names, 2) if _jaccard(a, b) >= 0.8}
    assert got == expected


def test_stratified_sample_bounds_and_reproducibility(spark, sf001):
    classes = listing.dosage_route_class(spark, sf001)
    a = listing.sample_listing_by_class(spark, sf001, 0.1, 3)
    b = listing.sample_listing_by_class(spark, sf001, 0.1, 3)
    assert rows_of(a) == rows_of(b)
    assert a.count() == a.select("ndc").distinct().count()
    assert a.join(classes, ["ndc"]).where(~a["dosage_class"].eqNullSafe(classes["dosage_class"])).count() == 0
    n = {r[0]: r[1] for r in classes.groupBy("dosage_class").count().collect()}
    k = {r[0]: r[1] for r in a.groupBy("dosage_class").count().collect()}
    for s, size in n.items():
        assert s in k
        assert abs(k[s] - 0.1 * size) <= 4 * math.sqrt(0.1 * size) + 1


def test_approx_ndcs_per_supplier_within_error(spark, sf001):
    got = {r.supplier: r.ndcs_estimate for r in releases.approx_ndcs_per_supplier(spark, sf001).collect()}
    cat = read_table(spark, sf001, "published_catalog")
    exact = {r[0]: r[1] for r in cat.groupBy("supplier").agg(F.count_distinct("ndc")).collect()}
    assert got.keys() == exact.keys()
    for s, n in exact.items():
        assert got[s] == n if n < 100 else abs(got[s] - n) <= 0.05 * n


def test_approx_limit_quantiles_rank_error(spark, sf001, data_root):
    got = {r.group: r for r in pricing.approx_limit_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT substring(trim(hcpcs_code), 1, 1), TRY_CAST(trim(payment_limit) AS DOUBLE)
            FROM read_parquet('{sf001}/asp_limits.parquet') WHERE TRY_CAST(trim(payment_limit) AS DOUBLE) IS NOT NULL"""
    ).fetchall()
    by = {}
    for g, v in rows:
        by.setdefault(g, []).append(v)
    for g, vals in by.items():
        vals.sort()
        n = len(vals)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = getattr(got[g], field)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_price_examples(spark):
    cw = spark.createDataFrame(
        [("J0001 ", "12345-6789-01", "D", "X", 1.0, 1.0, 1.0), ("J0002", "12345", "D", "X", 1.0, 1.0, None),
         ("Q0001", "12345", "D", "X", 1.0, 1.0, 2.0), ("J0003", None, "D", "X", None, None, None),
         ("J0009", "11111-2222-33", "D", "X", None, None, None)],
        "hcpcs_code string, ndc2 string, short_description string, drug_name string, pkg_size double, pkg_qty double, billunitspkg double",
    )
    lim = spark.createDataFrame([("J0001", "10.600"), ("J0002", " 1 "), ("Q0001", "N/A"), ("J0003", "2")], "hcpcs_code string, payment_limit string")
    add = spark.createDataFrame([("J0001", "K")], "hcpcs_code string, si string")
    from equicat.operators.pricing import audit_ndc_format, build_prices, clean_crosswalk, price_packages

    priced = {r.hcpcs_code: r.asp for r in price_packages(clean_crosswalk(cw), lim).collect()}
    assert priced == {"J0001": 10.0, "J0002": 0.943, "Q0001": None, "J0003": 1.887}
    prices = build_prices(cw, lim, add, "2026-01-01")
    si = {r.hcpcs_code: r.si for r in prices.collect()}
    assert si == {"J0001": "K", "J0002": None, "Q0001": None, "J0003": None}
    audit = audit_ndc_format(prices).first()
    assert audit.invalid_count == 2 and audit.samples == ["12345"]
    assert prices.where(F.col("effective_start_date") == F.lit(dt.date(2026, 1, 1))).count() == 4


def test_dose_form_model_beats_majority_on_held_out_packages(spark, sf001):
    from equicat.operators.learning import dose_form_text, holdout_flag, predict_dose_form, train_dose_form
    from equicat.plans.catalog import _linked_listing, _with_dose_forms

    rows = _with_dose_forms(*_linked_listing(spark, sf001)).withColumn("text", dose_form_text()).where(F.col("df").isNotNull())
    rows = rows.withColumn("held", holdout_flag("ndc")).cache()
    model = train_dose_form(rows.where(~F.col("held")))
    test = predict_dose_form(model, rows.where(F.col("held")))
    n = test.count()
    acc = test.where(F.col("predicted_df") == F.col("df")).count() / n
    majority = rows.where(~F.col("held")).groupBy("df").count().orderBy(F.desc("count")).first()["df"]
    base = test.where(F.col("df") == majority).count() / n
    assert n > 50 and acc > base + 0.1


def test_family_backoff_beats_majority_on_held_out_packages(spark, sf001):
    from equicat.operators.learning import family_tables, holdout_flag, impute_family
    from equicat.plans.catalog import _family_rows, _linked_listing

    rows = _family_rows(_linked_listing(spark, sf001)[1]).where(F.col("family").isNotNull())
    rows = rows.withColumn("held", holdout_flag("ndc")).cache()
    tables = family_tables(rows.where(~F.col("held")))
    test = impute_family(rows.where(F.col("held")).drop("held"), tables)
    n = test.count()
    acc = test.where(F.col("imputed_family") == F.col("family")).count() / n
    assert n > 50 and acc > 0.5


def test_code_key_spread_accounts_for_every_package(spark, sf001):
    from equicat.plans.catalog import code_key_spread

    spread = code_key_spread(spark, sf001)
    cat = build_catalog_job(spark, sf001)
    assert spread.agg(F.sum("packages")).first()[0] == cat.count()
    assert spread.where("keys = 1 AND first_key <> last_key").count() == 0


def test_concept_vote_changes_only_touch_missing_or_nine_ids(spark, sf001):
    from equicat.plans.catalog import concept_vote_changes

    ch = concept_vote_changes(spark, sf001)
    assert ch.where(F.col("rxcui").isNotNull() & ~F.col("rxcui").endswith("9")).count() == 0


def test_match_crosswalk_to_listing_against_brute_force(spark, sf001):
    import re

    from equicat.operators.packaging import pack_levels, package_unit_count, with_unit_dose

    got = {
        (r.hcpcs_code, r.ndc2, r.drug_name, r.labeler_name, r.pkg_size, r.pkg_qty): (r.matched_ndc, r.score, r.candidates)
        for r in pricing.match_crosswalk_to_listing(spark, sf001).collect()
    }
    lst = with_unit_dose(listing.load_listing(spark, sf001)).select(
        "ndc", "proprietaryname", "labelername", "amount", "quantity",
        package_unit_count(pack_levels("packagedescription")).alias("units"),
    ).collect()

    def key(s):
        return re.sub("[^A-Z0-9]", "", (s or "").strip().upper()) if s is not None else None

    def well(n):
        return n is not None and re.fullmatch(r"[0-9]{5}-[0-9]{4}-[0-9]{2}", n) is not None

    from equicat.functions.ndc import normalize_ndc

    cw = read_table(spark, sf001, "ndc_crosswalk").select(
        F.regexp_replace("hcpcs_code", "^[\\s\\u00a0]+|[\\s\\u00a0]+$", "").alias("hcpcs_code"),
        "ndc2", normalize_ndc("ndc2").alias("n"), "drug_name", "labeler_name", "pkg_size", "pkg_qty",
    ).collect()
    expected = {}
    for r in cw:
        if well(r.n):
            continue
        k = (r.hcpcs_code, r.ndc2, r.drug_name, r.labeler_name, r.pkg_size, r.pkg_qty)
        cands = [p for p in lst if key(p.proprietaryname) == key(r.drug_name) and key(p.labelername) == key(r.labeler_name)]

        def score(p):
            qty = float(p.quantity) if p.quantity is not None else None
            s1 = r.pkg_size is not None and (r.pkg_size == p.amount or r.pkg_size == qty)
            s2 = r.pkg_qty is not None and r.pkg_qty == float(p.units)
            return int(bool(s1)) + int(bool(s2))

        cands = [p for p in cands if score(p)]
        if not cands:
            expected[k] = (None, None, 0)
            continue

        best = sorted(cands, key=lambda p: (-score(p), p.ndc))[0]
        expected[k] = (best.ndc, score(best), len(cands))
    assert got == expected
