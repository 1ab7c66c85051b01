"""Corrections of made-up names against comparing all names."""

import random
from collections import Counter

from equicat.operators.spelling import correct_drug_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_comparing_all_names(spark):
    r = random.Random(3)
    listed = ["".join(r.choices("abÉ漢", k=r.choice([1, 2, 3, 5, 8, 12]))) for _ in range(60)] + ["zinc  Oxide", "long name " * 30, None, " "]
    drugs = ["Zinc oxid", "ZINC OXIDE ", "long name " * 29 + "lng nme", None, "", "a", "qqqqqqqq", "qqqqqqqq"]
    for name in filter(None, listed[:60]):
        letters = list(name)
        for _ in range(r.randint(0, 3)):
            at = r.randint(0, len(letters))
            letters[at : at + r.randint(0, 1)] = r.choice(["", "a", "b"])
        drugs.append("".join(letters))
    found = correct_drug_names(
        spark.createDataFrame([(d,) for d in drugs], "drug_name string"),
        spark.createDataFrame([(n, listed[i - 1]) for i, n in enumerate(listed)], "proprietaryname string, nonproprietaryname string"),
    ).collect()
    plain = lambda names: [" ".join(n.upper().split()) for n in names if n and n.strip()]
    known, rows = set(plain(listed)), Counter(plain(drugs))
    wanted = set()
    for drug in set(rows) - known:
        near = [(drug, n, e, rows[drug]) for n in known if (e := edits(drug, n)) <= 2]
        wanted |= set(near or [(drug, None, None, rows[drug])])
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted
