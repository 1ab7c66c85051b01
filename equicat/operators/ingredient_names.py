"""Which of a product's common names belongs to which of its ingredients.

Labels list substances, amounts and the words of the common name each in an order of their own.
Names and substances are paired so that they have the most letters in common from the start, all
pairs taken together.
"""

from __future__ import annotations

from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equicat.functions.text import WHITESPACE_CLASS, trim_ws
from equicat.operators.listing import DEFAULT_STRENGTH, DEFAULT_UNIT
from equicat.operators.strength import ingredients


def name_parts(name: Column | str) -> Column:
    """A common name cut at its commas and at each word "and"."""
    parts = F.split(name, f",|(?i)(?<={WHITESPACE_CLASS})and(?={WHITESPACE_CLASS})")
    return F.filter(F.transform(parts, trim_ws), lambda x: x != "")


def cheapest_pairing(cost: list[list[int]]) -> list[int]:
    """For each row of a square table its column in the pairing of least total cost, by the
    Hungarian method: rows join one by one, each along a cheapest path of exchanges."""
    n = len(cost)
    row_price, column_price, row_of = [0] * n, [0] * (n + 1), [-1] * (n + 1)
    for row in range(n):
        row_of[n], at = row, n
        slack, came_from, done = [None] * n, [n] * n, set()
        while row_of[at] >= 0:
            done.add(at)
            own = row_of[at]
            for j in set(range(n)) - done:
                here = cost[own][j] - row_price[own] - column_price[j]
                if slack[j] is None or here < slack[j]:
                    slack[j], came_from[j] = here, at
            nearest = min(set(range(n)) - done, key=lambda j: slack[j])
            step = slack[nearest]
            for j in done:
                row_price[row_of[j]] += step
                column_price[j] -= step
            for j in set(range(n)) - done:
                slack[j] -= step
            at = nearest
        while at != n:
            row_of[at], at = row_of[came_from[at]], came_from[at]
    columns = [0] * n
    for column, row in enumerate(row_of[:n]):
        columns[row] = column
    return columns


def pair_names(names: list[str], substances: list[str]) -> list[str]:
    """The name of each substance, or the substances themselves if their numbers differ.
    Of equally good pairings the first substance gets the earliest name, then the second."""
    n = len(substances)
    if len(names) != n:
        return substances
    if n == 1:
        return names
    lower, base = [x.lower() for x in names], n + 1
    cost = [
        [j * base ** (n - 1 - i) - len(commonprefix([s.lower(), name])) * base**n for j, name in enumerate(lower)]
        for i, s in enumerate(substances)
    ]
    return [names[j] for j in cheapest_pairing(cost)]


@F.pandas_udf(T.ArrayType(T.StringType()))
def paired_names(names: pd.Series, substances: pd.Series) -> pd.Series:
    return pd.Series([pair_names([] if a is None else list(a), list(b)) for a, b in zip(names, substances)], dtype=object)


def label_ingredients(products: DataFrame) -> DataFrame:
    """One row per product and ingredient with a substance: ``product_id, position,
    substance, name, value, unit``."""
    parsed = ingredients(
        F.coalesce("active_numerator_strength", F.lit(DEFAULT_STRENGTH)), F.coalesce("active_ingred_unit", F.lit(DEFAULT_UNIT)), "substancename"
    )
    named = F.filter(parsed, lambda x: x["substance"].isNotNull() & (x["substance"] != ""))
    rows = products.select("product_id", name_parts("nonproprietaryname").alias("names"), named.alias("i")).where(F.size("i") > 0)
    paired = rows.withColumn("name", paired_names("names", F.transform("i", lambda x: x["substance"])))
    each = paired.select("product_id", F.explode(F.arrays_zip("i", "name")).alias("x"))
    return each.select("product_id", "x.i.position", "x.i.substance", "x.name", "x.i.value", "x.i.unit")
