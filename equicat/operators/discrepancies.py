"""Amounts and strengths that labels of one drug state slightly differently.

A 30 g tube is labelled as 28.35 g by some suppliers. Such pairs are candidates for the correction
rules that :mod:`equicat.operators.strength` applies before strengths are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equicat.operators.packaging import with_unit_dose
from equicat.operators.strength import ingredients

SUBJECT = ["part", "position", "substancename", "unit"]
NEAR = 0.08


def stated_numbers(listing: DataFrame) -> DataFrame:
    """The numbers that each package states: its package amount (position 0) and the
    strength of each ingredient (from 1), with ``SUBJECT`` columns, ``number`` and ``ndc``."""
    rows = with_unit_dose(listing, prefix="pack_").where("substancename is not null")
    one = F.struct(F.lit("amount").alias("part"), F.lit(0).alias("position"), F.col("pack_unit").alias("unit"), F.col("pack_amount").alias("number"))
    strengths = F.transform(
        ingredients("active_numerator_strength", "active_ingred_unit", "substancename"),
        lambda i: F.struct(F.lit("strength").alias("part"), i["position"].alias("position"), i["unit"].alias("unit"), i["value"].alias("number")),
    )
    found = rows.select("ndc", "substancename", F.explode(F.concat(F.array(one), strengths)).alias("x"))
    return found.select("ndc", "substancename", "x.*").where("number is not null and unit is not null")


def find_label_discrepancies(listing: DataFrame, links: DataFrame, near: float = NEAR) -> DataFrame:
    """Pairs of numbers (``stated``, ``corrected``) of one subject that lie less than ``near`` of
    the larger apart, where more packages state the second and packages of both share a concept.
    ``support`` counts the packages with the first that share a concept with one that has the
    second, ``confidence`` is their share of all packages with the first.

    ``links`` holds ``ndc`` and ``rxcui``. Packages are grouped by number and concept before
    numbers are compared, so a common drug gives as many pairs as it has different numbers."""
    numbers = stated_numbers(listing)
    common = numbers.groupBy(*SUBJECT, "number").agg(F.count_distinct("ndc").alias("packages"))
    linked = numbers.join(links.where("rxcui is not null").select("ndc", "rxcui").distinct(), "ndc")
    of_concept = linked.select(*SUBJECT, "rxcui", "number").distinct().join(common, [*SUBJECT, "number"])
    stated = of_concept.withColumnsRenamed({"number": "stated", "packages": "stated_packages"})
    corrected = of_concept.withColumnsRenamed({"number": "corrected", "packages": "corrected_packages"})
    apart = F.abs(F.col("stated") - F.col("corrected")) < near * F.greatest(F.abs("stated"), F.abs("corrected"))
    pairs = stated.join(corrected, [*SUBJECT, "rxcui"]).where(apart & (F.col("corrected_packages") > F.col("stated_packages")))
    supported = pairs.join(linked.withColumnRenamed("number", "stated"), [*SUBJECT, "rxcui", "stated"])
    return (
        supported.groupBy(*SUBJECT, "stated", "corrected", "stated_packages").agg(F.count_distinct("ndc").alias("support"))
        .select(*SUBJECT, "stated", "corrected", "support", (F.col("support") / F.col("stated_packages")).alias("confidence"))
    )
