"""Numeric expressions with exactly specified rounding and printing.

Equivalence keys contain printed strengths, so one differing character
changes a code. Rounding therefore follows the exact binary value of a double
(as a correctly rounded decimal conversion does), not Spark's ``round``,
which rounds the shortest decimal representation half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equicat.functions.text import trim_ws

# Veltkamp splitter for doubles, 2**27 + 1 (Dekker 1971).
_SPLITTER = 134217729.0

# Optional sign, then digits with at most one decimal point.
PLAIN_DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

# Values at or above this magnitude would print in exponent form; they are
# treated as unusable strengths.
STRENGTH_LIMIT = 1e16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column | str, type_name: str) -> Column:
    """Cast that yields null instead of failing on unreadable input."""
    return _col(c).try_cast(type_name)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Nested helpers reference their input several times; binding it through a
    one-element ``transform`` keeps the expression tree linear in size instead
    of multiplying copies of the inner expression.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def round_hundredths(x: Column | str) -> Column:
    """Round a double to a whole number of hundredths, as a long.

    The product ``x * 100`` is formed with its exact rounding error (Dekker's
    two-product). Only when the rounded product lies exactly halfway between
    two integers does the error decide the direction; an exact tie goes to
    the even neighbour. The result equals rounding the exact binary value of
    ``x`` to two decimals, half to even. Null, NaN and values of 1e16 or more
    in magnitude give null.
    """

    def body(v: Column) -> Column:
        p = v * F.lit(100.0)
        c = v * F.lit(_SPLITTER)
        hi = c - (c - v)
        err = (hi * F.lit(100.0) - p) + (v - hi) * F.lit(100.0)
        fl = F.floor(p).cast("double")
        half = (p - fl) == F.lit(0.5)
        k = F.when(half & (err > 0), fl + 1).when(half & (err < 0), fl).otherwise(F.rint(p))
        bad = v.isNull() | F.isnan(v) | (F.abs(v) >= F.lit(STRENGTH_LIMIT))
        return F.when(bad, F.lit(None).cast("long")).otherwise(k.cast("long"))

    return let(_col(x).cast("double"), body)


def snap_nines(k: Column | str) -> Column:
    """Apply the nine rule to a count of hundredths.

    When the last non-zero digit of the printed value is a 9 that is not its
    first character, the value is rounded up at that digit: 4.99 -> 5.0,
    190 -> 200, 0.9 -> 1.0, while 9, 90 and 1.95 stay. Works on magnitude and
    keeps the sign.
    """

    def body(kk: Column) -> Column:
        mag = F.abs(kk)
        digits = mag.cast("string")
        stripped = F.regexp_replace(digits, "0+$", "")
        zeros = F.length(digits) - F.length(stripped)
        last = F.substring(stripped, -1, 1)
        first_printed = (mag >= 100) & (F.length(stripped) == 1)
        bump = F.pow(F.lit(10.0), zeros).cast("long")
        snapped = F.when((mag > 0) & (last == "9") & ~first_printed, mag + bump).otherwise(mag)
        return F.when(kk.isNull(), F.lit(None).cast("long")).otherwise(F.signum(kk).cast("long") * snapped)

    return let(_col(k), body)


def format_hundredths(k: Column | str) -> Column:
    """Print a count of hundredths as the shortest decimal with at least one
    decimal place: 500 -> ``5.0``, 499 -> ``4.99``, 5 -> ``0.05``."""

    def body(kk: Column) -> Column:
        mag = F.abs(kk)
        whole = F.floor(mag / 100).cast("long")
        frac = mag % 100
        frac_text = (
            F.when(frac == 0, F.lit("0"))
            .when(frac % 10 == 0, F.floor(frac / 10).cast("long").cast("string"))
            .otherwise(F.lpad(frac.cast("string"), 2, "0"))
        )
        sign = F.when(kk < 0, F.lit("-")).otherwise(F.lit(""))
        return F.when(kk.isNull(), F.lit(None).cast("string")).otherwise(
            F.concat(sign, whole.cast("string"), F.lit("."), frac_text)
        )

    return let(_col(k), body)


def strength_text(x: Column | str) -> Column:
    """Round to hundredths, snap nines and print: the key text of one
    ingredient strength."""
    return format_hundredths(snap_nines(round_hundredths(x)))


def number_text(x: Column | str) -> Column:
    """Print a double as the shortest decimal with at least one decimal place:
    ``5.0``, ``10000000.0``, ``0.0005``. Below 0.0001 an exponent of two digits is
    used (``5e-05``); values of 1e16 and more give null."""
    c = _col(x)
    shortest = c.cast("string")
    fixed = F.rtrim(c.cast("decimal(38,21)").cast("string"), F.lit("0"))
    fixed = F.when(fixed.endswith("."), F.concat(fixed, F.lit("0"))).otherwise(fixed)
    digits = F.regexp_replace(F.split_part(shortest, F.lit("E-"), F.lit(1)), "[.]0$", "")
    small = F.concat(digits, F.lit("e-"), F.lpad(F.split_part(shortest, F.lit("E-"), F.lit(2)), 2, "0"))
    size = F.abs(c)
    return (
        F.when(size >= STRENGTH_LIMIT, F.lit(None).cast("string"))
        .when(~shortest.contains("E"), shortest).when(size >= 1e-4, fixed).otherwise(small)
    )


def parse_plain_decimal(col: Column | str) -> Column:
    """Read trimmed text as a double when it is a plain decimal number
    (optional sign, digits, at most one point), else null."""
    t = trim_ws(_col(col))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.cast("double")).otherwise(F.lit(None).cast("double"))


def round_scaled_half_even(x: Column | str, decimals: int) -> Column:
    """Round by scaling, ``rint`` and unscaling: the rounding array libraries
    apply to prices (``10.6 / 1.06`` gives ``10.0``)."""
    scale = float(10**decimals)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)
