"""Made-up labels with planted discrepancies, and concept chains against plain searches."""

import random

from equicat.operators.discrepancies import find_label_discrepancies
from equicat.operators.graph import concept_ancestors


def test_planted_discrepancies_are_found(spark):
    def tube(ndc, amount, strength="5", substance="ZINC OXIDE"):
        return (ndc, f"1 TUBE in 1 CARTON / {amount} g in 1 TUBE", strength, "mg/g", substance)

    rows = [tube(f"a{i}", "30") for i in range(4)] + [tube("b1", "28.35"), tube("b2", "28.35"), tube("c", "15"), tube("d", "29", substance=None)]
    rows += [tube("e", "30", "5.1"), ("f", None, None, None, "ZINC OXIDE")]
    links = [(f"a{i}", "1") for i in range(4)] + [("b1", "1"), ("b2", "2"), ("c", "1"), ("d", "1"), ("e", "1"), ("f", None), ("b1", "1")]
    listing = spark.createDataFrame(rows, "ndc string, packagedescription string, active_numerator_strength string, active_ingred_unit string, substancename string")
    found = find_label_discrepancies(listing, spark.createDataFrame(links, "ndc string, rxcui string")).collect()
    assert sorted(map(tuple, found)) == [
        ("amount", 0, "ZINC OXIDE", "g", 28.35, 30.0, 1, 0.5), ("strength", 1, "ZINC OXIDE", "mg/g", 5.1, 5.0, 1, 1.0)
    ]


def test_ancestors_equal_breadth_first_search(spark):
    r = random.Random(9)
    for size, edges in ((4, [(1, 2), (2, 3), (3, 1), (1, 3)]), (40, [(r.randint(1, 40), r.randint(1, 40)) for _ in range(60)]), (12, [(i, i + 1) for i in range(1, 12)])):
        rows = [(str(a), str(b), r.choice(["dose_form_of", "inverse_isa"]), "RXNORM") for a, b in edges + edges[:2]]
        rows += [("1", "99", "isa", "RXNORM"), ("1", "98", "inverse_isa", "OTHER")]
        wanted = set()
        for start in range(1, size + 1):
            seen, front, distance = {start}, {start}, 0
            while front:
                front = {b for a, b in edges if a in front} - seen
                seen |= front
                distance += 1
                wanted |= {(str(start), str(x), distance) for x in front}
        found = concept_ancestors(spark.createDataFrame(rows, "rxcui1 string, rxcui2 string, rela string, sab string")).collect()
        assert len(found) == len(wanted) and set(map(tuple, found)) == wanted
