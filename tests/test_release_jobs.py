"""Jobs over small made-up catalog releases."""

import datetime as dt

import pytest

from equicat.operators import releases as rl

COLUMNS = "ndc string, equiv_code string, supplier string, package_count long, rxcui string, description string, strength string, measure string"


def release(spark, rows):
    full = [(n, c, s, 1, x, f"about {n}", "1.0", "mg") for n, c, s, x in rows]
    return spark.createDataFrame(full, COLUMNS)


@pytest.fixture(scope="module")
def pair(spark):
    old = release(spark, [("1", "a", "S", "11"), ("2", "a", "T", "11"), ("3", "b", "S", None), ("4", None, "S", "12"), ("5", "c", None, "12")])
    new = release(spark, [("2", "a", "T", "11"), ("3", "a", "U", "11"), ("5", "d", None, "12"), ("6", "d", "U", None), ("7", None, "U", "12")])
    return old, new


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replacements_of_retired_packages(pair):
    assert rows(rl.replace_retired_packages(*pair)) == [
        ("1", "a", "S", 1, "2", "T", 1), ("1", "a", "S", 1, "3", "U", 1), ("4", None, "S", 1, None, None, None)
    ]


def test_codes_map_to_their_successors(pair):
    assert rows(rl.map_old_codes(*pair)) == [("a", "a", 1, 1, 2), ("b", "a", 1, 1, 2), ("c", "d", 1, 1, 1)]
    assert all(o == n for o, n, *_ in rows(rl.map_old_codes(pair[0], pair[0])))


def test_billing_codes_come_from_equivalents(spark, pair):
    billing = spark.createDataFrame([("2", "J1"), ("2", "J1"), ("2", "J2"), ("5", "J3"), (None, "J4"), ("7", None)], "ndc string, hcpcs_code string")
    assert rows(rl.propose_billing_codes(pair[1], billing)) == [("3", "J1", "a", 1, 2), ("3", "J2", "a", 1, 2), ("6", "J3", "d", 1, 1)]


def test_pairs_are_counted_from_groups(spark):
    day = dt.date(2026, 1, 5)
    catalog = spark.createDataFrame(
        [(day, "1", "a", "11"), (day, "2", "a", "11"), (day, "3", "a", None)], "release date, ndc string, equiv_code string, rxcui string"
    )
    assert rows(rl.concept_match_quality(catalog)) == [(day, 3, 1, 1, 1 / 3, 1.0)]


def test_one_joined_row_gives_up_to_two_changes(pair):
    old, new = pair
    changes = {(r["ndc"], r["change"]) for r in rl.diff_releases(old, new).collect()}
    code = {("1", "deprecated"), ("3", "changed"), ("5", "changed"), ("6", "new")}
    assert changes == code | {("1", "description"), ("6", "description")}
    assert rl.diff_releases(old, old).count() == 0
    churn = {(r["supplier"], r["change"]): r["ndcs"] for r in rl.release_churn_by_supplier(old, new).collect()}
    assert churn[("U", "changed")] == 1 and churn[(None, "changed")] == 1 and churn[("S", "deprecated")] == 1


def test_the_old_release_is_the_newest_before_the_new_one(spark):
    days = [dt.date(2026, m, 1) for m in (1, 4, 7)]
    catalog = spark.createDataFrame([(d,) for d in days], "release date")
    assert rl.resolve_pair(catalog) == (days[1], days[2])
    assert rl.resolve_pair(catalog, new_release="2026-04-01") == (days[0], days[1])
    with pytest.raises(ValueError):
        rl.resolve_pair(catalog, new_release="2026-01-01")
