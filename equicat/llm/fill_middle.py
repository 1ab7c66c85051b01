"""Rearrange texts for fill-in-the-middle training.

A text is read as a row of units, by default its characters. One match of the repeated
unit against the whole text keeps the end of every repetition, which gives both the number of
units and the places of the two cuts. The middle part moves to the end, behind a mark, so
that a model which reads from left to right learns to fill a gap.

Which texts are rearranged, how, and where they are cut follows from a hash of the document's
id and a seed, so a rerun gives the same texts.
"""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHARACTER = r"(?s:.)"
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20


def draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 for each id, from the first digits of a hash."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = CHARACTER, seed: int = 1,
    rearranged_percent: int = REARRANGED_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """``doc_id``, number of units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output`` of each document.

    Forms: ``psm`` has prefix, suffix and middle in this order, ``spm`` suffix, prefix and
    middle, each behind its mark; ``plain`` is the text as it is, without part lengths. Texts
    stay plain if they are empty, hold a mark themselves, are not made of ``unit`` (a pattern
    of the regex library) throughout, or by the draw. Null texts count as empty, null ids as
    empty ids. Repeated rows give repeated rows; other columns are ignored. A task needs about
    60 bytes for each unit of its longest text.
    """
    whole = f"({unit})*"

    @F.pandas_udf("n long, first long, second long")
    def cut(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        match, found = regex.compile(whole).fullmatch, []
        for t, a, b in zip(texts, one, other):
            units = match(t)
            ends = units.ends(1) if units else []
            n = len(ends)
            found.append((n, *((ends[k - 1] if k else 0) for k in sorted((a % (n + 1), b % (n + 1))))))
        return pd.DataFrame(found, columns=["n", "first", "second"])

    h = draws(F.col(key), seed)
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *[x.alias(f"h{i}") for i, x in enumerate(h)])
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("cuts.n") == 0) | marked | (F.col("h2") % 100 >= rearranged_percent)
    form = F.when(plain, "plain").when(F.col("h3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.length("text")))
    return (
        rows.withColumn("cuts", cut("text", "h0", "h1"))
        .withColumn("form", form)
        .select(
            "doc_id", F.col("cuts.n").alias("n"), "form",
            F.when(F.col("form") != "plain", F.col("cuts.first")).alias("prefix_chars"),
            F.when(F.col("form") != "plain", F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
            F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
            .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
            .otherwise(F.col("text")).alias("output"),
        )
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from. The marks are
    found again because no rearranged text holds one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
