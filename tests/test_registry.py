"""The registry against registering made-up groups one after another."""

import datetime as dt
import random
from collections import Counter

import pytest

from equicat.operators import registry
from equicat.session import run_folder

DIGITS = "0123456789abcdefghjkmnpqrstvwxyz"
COLUMNS = "release date, ndc string, generic_description string, dosage_route string, strength string, measure string, equiv_code string"


def one_after_another(rows, length):
    found = {}
    for day in sorted({r[0] for r in rows}):
        votes = {}
        for _, _, *key, code in (r for r in rows if r[0] == day):
            if None not in key and code and set(code) <= set(DIGITS):
                votes.setdefault(tuple(key), Counter())[code] += 1
        for key in sorted(set(votes) - set(found), key=lambda k: [x.encode() for x in k]):
            most = max(votes[key].values())
            code = min(c for c, n in votes[key].items() if n == most)[:length]
            value = sum(DIGITS.index(d) * 32**i for i, d in enumerate(reversed(code)))
            taken = {c for _, c, _ in found.values()}
            while (text := "".join(DIGITS[value // 32**i % 32] for i in range(len(code) - 1, -1, -1))) in taken:
                value = (value + 1) % 32 ** len(code)
            found[key] = (len(found) + 1, text, day)
    return found


def made_up_rows(seed, groups, codes):
    r = random.Random(seed)
    rows = []
    for day in (dt.date(2026, 1, 5), dt.date(2026, 2, 2), dt.date(2026, 3, 2)):
        for i in range(groups):
            key = (r.choice(["É", "Z", "a", "b", None]) if r.random() < 0.2 else f"drug {r.randint(0, groups)}", "ORAL", r.choice(["1", "2"]), "mg")
            rows += [(day, str(i), *key, r.choice(codes)) for _ in range(r.randint(1, 3))]
    return rows


@pytest.mark.parametrize("length, codes", [(2, ["zz", "zy9", "00", "7", None, "UPPER", "a1", "a1b2c3d"]), (7, [f"abc12{i}{j}" for i in "3z" for j in "489z"])])
def test_equals_registering_one_after_another(spark, length, codes):
    rows = made_up_rows(length, 12, codes)
    catalog, root = spark.createDataFrame(rows, COLUMNS), run_folder(spark, "registry-test")
    first = registry.code_registry(catalog.where("release < '2026-02-15'"), root, length).collect()
    found = registry.code_registry(catalog, root, length).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == one_after_another(rows, length)
    assert len({r["code"] for r in found}) == len(found)
    assert set(map(tuple, first)) <= set(map(tuple, found))
    assert sorted(registry.code_registry(catalog, root, length).collect()) == sorted(found)


def test_too_many_groups_for_the_codes(spark):
    rows = [(dt.date(2026, 1, 5), str(i), f"drug {i}", "ORAL", "1", "mg", "a") for i in range(33)]
    with pytest.raises(ValueError):
        registry.code_registry(spark.createDataFrame(rows, COLUMNS), run_folder(spark, "registry-test"))
