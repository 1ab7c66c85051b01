"""Pairing made-up names and substances against trying every order."""

import itertools
import random
from os.path import commonprefix

from pyspark.sql import functions as F
from equicat.operators.ingredient_names import label_ingredients, pair_names


def by_trying_all(names, substances):
    orders = itertools.permutations(range(len(names)))
    return [names[j] for j in max(orders, key=lambda o: (sum(len(commonprefix([s.lower(), names[j].lower()])) for s, j in zip(substances, o)), [-j for j in o]))]


def test_pairing_equals_trying_all_orders():
    r = random.Random(12)
    for _ in range(400):
        n = r.randint(1, 6)
        names, substances = (["".join(r.choices("aAbc", k=r.randint(1, 4))) for _ in range(n)] for _ in range(2))
        assert pair_names(names, substances) == by_trying_all(names, substances)
    many = [f"{i:03d} drug" for i in range(60)]
    assert pair_names(r.sample(many, 60), many) == many


def test_label_ingredients(spark):
    rows = [
        ("1", "Zinc oxide and Camphor", "1; 2", "mg/1; g/1", "CAMPHOR; ZINC OXIDE"), ("2", "Sand,  AND\tlime,", "1; 2", "mg/1; mg/1", "LIME; SAND"),
        ("3", "Mixture", "1; 2", "mg/1; mg/1", "A; B"), ("4", None, None, None, "A"), ("5", "X", "1", "mg/1", None), ("6", "X", "1; 2", "mg/1; mg/1", "Y; "),
    ]
    products = spark.createDataFrame(rows, "product_id string, nonproprietaryname string, active_numerator_strength string, active_ingred_unit string, substancename string")
    assert [tuple(x) for x in label_ingredients(products).orderBy("product_id", "position").collect()] == [
        ("1", 1, "CAMPHOR", "Camphor", 1.0, "mg/1"), ("1", 2, "ZINC OXIDE", "Zinc oxide", 2.0, "g/1"),
        ("2", 1, "LIME", "lime", 1.0, "mg/1"), ("2", 2, "SAND", "Sand", 2.0, "mg/1"), ("3", 1, "A", "A", 1.0, "mg/1"), ("3", 2, "B", "B", 2.0, "mg/1"),
        ("4", 1, "A", "A", 1.0, "mL/mL"), ("6", 1, "Y", "X", 1.0, "mg/1"),
    ]
