"""Text column expressions shared by the catalog and pricing jobs.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation and never round-trip through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming source text: ASCII white
# space plus the Unicode spaces that appear in agency files (no-break space,
# figure and narrow spaces, ideographic space, byte-order mark, NEL).
WHITESPACE_CLASS = (
    "[\\s\\x1c-\\x1f\\u0085\\u00a0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"
)
_OUTER_WS = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, including no-break spaces.

    Spark's ``trim`` only strips the ASCII space, so a regular expression is
    used. Nulls stay null and an all-blank value becomes the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _OUTER_WS, "")


def title_case(col: Column | str) -> Column:
    """Title-case text the way a word processor would for labels.

    Every run of letters starts upper-case and continues lower-case; a new
    run starts after any non-letter, so ``AUTO-INJECTOR`` becomes
    ``Auto-Injector`` and ``2ML`` becomes ``2Ml``. Spark's ``initcap`` only
    starts words after spaces, so a marker followed by a space is inserted
    after every non-letter, ``initcap`` is applied and the markers removed.
    """
    c = F.col(col) if isinstance(col, str) else col
    marked = F.regexp_replace(c, "([^\\p{L}])", "$1\u0001 ")
    return F.replace(F.initcap(marked), F.lit("\u0001 "), F.lit(""))


def upper_first(col: Column | str) -> Column:
    """Upper-case the first character and leave the rest as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def capitalize(col: Column | str) -> Column:
    """First character upper-case, all following characters lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def nullif_empty(col: Column | str) -> Column:
    """Turn the empty string into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
