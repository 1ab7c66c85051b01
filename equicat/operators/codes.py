"""Equivalence keys and short codes.

Packages that are operationally interchangeable share an equivalence key:
concept family (or the substance text when there is none), route class,
printed strength and a few specifiers that the family does not capture. The
key is turned into a seven-character code: five bytes of its SHAKE-256
digest written in base 32. Codes can collide; anything that groups packages
should group on the key, not the code.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Code alphabet: digits and lower-case letters without i, l, o and u.
CODE_ALPHABET = "0123456789abcdefghjkmnpqrstvwxyz"
# Digits Spark's base conversion writes for base 32.
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
CODE_LENGTH = 7
DIGEST_BYTES = 5

# Key specifiers: containers, dosage forms and lower-cased brands that are
# appended to the key when present.
SPECIFIER_CONTAINERS = ["AMPULE", "SYRINGE"]
SPECIFIER_FORMS = ["Auto-Injector"]
SPECIFIER_BRANDS = ["solu-medrol"]

# Text that stands for a missing part inside a key.
MISSING_KEY_PART = "nan"


@pandas_udf(T.StringType())
def shake256_hex(keys: pd.Series) -> pd.Series:
    """Hex of the first five bytes of SHAKE-256 over each key's UTF-8 bytes.

    Spark has no SHAKE function; this Arrow-batched helper is the only Python
    step of the catalog build."""
    return keys.map(lambda k: None if k is None else hashlib.shake_256(k.encode("utf-8")).hexdigest(DIGEST_BYTES))


def code_from_digest(hex_digest: Column | str) -> Column:
    """Write a hex digest in the 32-letter alphabet (no zero padding; zero is
    ``0``) and keep the first seven characters."""
    h = F.col(hex_digest) if isinstance(hex_digest, str) else hex_digest
    b32 = F.translate(F.conv(h, 16, 32), _SPARK_BASE32[10:], CODE_ALPHABET[10:])
    return F.substring(b32, 1, CODE_LENGTH)


def equivalence_code(key: Column | str) -> Column:
    """The short code of an equivalence key."""
    k = F.col(key) if isinstance(key, str) else key
    return code_from_digest(shake256_hex(k))


def equivalence_key(
    family: Column | str,
    substance: Column | str,
    route: Column | str,
    strength: Column | str,
    container: Column | str,
    dosage_form: Column | str,
    brand: Column | str,
) -> Column:
    """Concatenate the key parts with no separator.

    Missing family falls back to the substance text; a part that is still
    missing is written as ``nan``. Specifiers follow the strength: the
    container when it is an ampule or syringe, the dosage form when it is an
    auto-injector, and the lower-cased brand when it is listed.
    """

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    miss = F.lit(MISSING_KEY_PART)
    lower_brand = F.lower(c(brand))
    spec = F.concat(
        F.when(c(container).isin(SPECIFIER_CONTAINERS), c(container)).otherwise(F.lit("")),
        F.when(c(dosage_form).isin(SPECIFIER_FORMS), c(dosage_form)).otherwise(F.lit("")),
        F.when(lower_brand.isin(SPECIFIER_BRANDS), lower_brand).otherwise(F.lit("")),
    )
    return F.concat(
        F.coalesce(c(family), c(substance), miss),
        F.coalesce(c(route), miss),
        F.coalesce(c(strength), miss),
        spec,
    )
