"""National Drug Code (NDC) expressions.

Package NDCs arrive in three hyphenated layouts (4-4-2, 5-3-2, 5-4-1), as
bare 10- or 11-digit strings, or as 12 digits with a leading zero. The
catalog keys every package by the 11-digit labeler-product-package form
``LLLLL-PPPP-KK``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equicat.functions.text import trim_ws

# Exactly five digits, a hyphen, four digits, a hyphen and two digits.
NDC_542_PATTERN = "^[0-9]{5}-[0-9]{4}-[0-9]{2}\\z"


def normalize_ndc(col: Column | str) -> Column:
    """Put a package NDC into 5-4-2 form.

    After removing outer white space: a value without hyphens loses its first
    character when it is 12 long and gets hyphens after characters 5 and 9;
    a hyphenated value of 13 characters is kept; any other hyphenated value
    gets one zero, in the labeler part when character 6 is not a hyphen, else
    in the product part when character 10 is a hyphen, else in the package
    part. Nothing else is validated, so malformed input stays malformed.
    """
    raw = F.col(col) if isinstance(col, str) else col
    s = trim_ws(raw)
    bare = F.when(F.length(s) == 12, F.substring(s, 2, 1 << 30)).otherwise(s)
    unhyphenated = F.concat_ws(
        "-", F.substring(bare, 1, 5), F.substring(bare, 6, 4), F.substring(bare, 10, 1 << 30)
    )
    hyphenated = (
        F.when(F.length(s) == 13, s)
        .when(F.substring(s, 6, 1) != "-", F.concat(F.lit("0"), s))
        .when(F.substring(s, 10, 1) == "-", F.concat(F.substring(s, 1, 6), F.lit("0"), F.substring(s, 7, 1 << 30)))
        .otherwise(F.concat(F.substring(s, 1, 11), F.lit("0"), F.substring(s, 12, 1 << 30)))
    )
    return F.when(raw.isNull(), F.lit(None).cast("string")).when(
        F.instr(s, "-") == 0, unhyphenated
    ).otherwise(hyphenated)


def is_well_formed_ndc(col: Column | str) -> Column:
    """True when the value is exactly 5-4-2 digits; null input gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(NDC_542_PATTERN), F.lit(False))


def labeler_code(ndc: Column | str) -> Column:
    """The labeler part of a normalized NDC: its first five characters."""
    c = F.col(ndc) if isinstance(ndc, str) else ndc
    return F.substring(c, 1, 5)
