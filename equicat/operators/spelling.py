"""Find the listed names that misspelled drug names most likely mean.

Two names within two edits of each other have one of three parts in common: an edit spoils at most one
part. So each listed name is cut into three parts, and a drug name looks these up among its own
pieces, which an edit before them can have moved by two places at most. Only names that
share a part are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equicat.functions.text import WHITESPACE_CLASS, nullif_empty, trim_ws

EDITS = 2


def plain_name(name: Column | str) -> Column:
    """Upper case with single spaces; null if nothing is left."""
    return nullif_empty(F.upper(F.regexp_replace(trim_ws(name), f"{WHITESPACE_CLASS}+", " ")))


def _part(text: Column, size: Column, part: Column, moved: Column) -> Column:
    """Key of one part of a name of ``size`` characters, looked for ``moved`` places on."""
    start, end = F.floor(size * part / (EDITS + 1)), F.floor(size * (part + 1) / (EDITS + 1))
    at = start + moved
    fits = (at >= 0) & (at + end - start <= F.length(text))
    piece = F.substr(text, (at + 1).cast("int"), (end - start).cast("int"))
    return F.when(fits, F.struct(size.cast("int").alias("size"), part.cast("int").alias("part"), piece.alias("piece")))


def correct_drug_names(crosswalk: DataFrame, products: DataFrame) -> DataFrame:
    """``drug_name, listed_name, edits, crosswalk_rows``: each drug name of the crosswalk that
    isn't listed, with every listed name within two edits, or nulls if there is none. Letter case and
    extra white space don't count; missing names are left out."""
    drugs = crosswalk.select(plain_name("drug_name").alias("drug_name")).dropna().groupBy("drug_name").agg(F.count(F.lit(1)).alias("crosswalk_rows"))
    listed = products.select(F.explode(F.array(plain_name("proprietaryname"), plain_name("nonproprietaryname"))).alias("listed_name")).dropna().distinct()
    unknown = drugs.join(listed, drugs["drug_name"] == listed["listed_name"], "left_anti")
    parts, near = F.array(*[F.lit(i) for i in range(EDITS + 1)]), F.array(*[F.lit(i) for i in range(-EDITS, EDITS + 1)])
    name, size = F.col("drug_name"), F.length("drug_name")
    asked = F.flatten(F.transform(near, lambda d: F.flatten(F.transform(parts, lambda p: F.transform(near, lambda m: _part(name, size + d, p, m))))))
    keys = F.transform(parts, lambda p: _part(F.col("listed_name"), F.length("listed_name"), p, F.lit(0)))
    lookups = unknown.select("drug_name", F.explode(F.array_distinct(F.array_compact(asked))).alias("key"))
    met = lookups.join(listed.select("listed_name", F.explode(keys).alias("key")), "key").select("drug_name", "listed_name").distinct()
    close = met.withColumn("edits", F.levenshtein("drug_name", "listed_name", EDITS)).where("edits >= 0")
    return unknown.join(close, "drug_name", "left").select("drug_name", "listed_name", "edits", "crosswalk_rows")
