"""Package description parsing.

An FDA package description lists packaging levels from the outside in,
joined by `` / `` (kit parts by ``*``), each as
``<quantity> <item> in <count> <container>``, e.g. ``10 VIAL in 1 CARTON
(12345-678-90) / 2 mL in 1 VIAL, SINGLE-DOSE``. These operators read the
innermost level as a unit dose, split all levels, and multiply the levels'
quantities into a count of dose units per package.

Everything is a column expression (regular expressions and array lambdas),
so parsing runs in the JVM next to the scan and fuses with later steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equicat.functions.numbers import try_cast
from equicat.functions.text import trim_ws

# Units that measure an amount; any other unit names a dose container.
MEASURE_UNITS = ["g", "h", "L", "mg", "mL"]
# Items that end the container chain because they measure rather than count.
UNCOUNTED_ITEMS = ["mL", "L", "g", "mg"]

# A level of one amount and one count: "2 mL in 1 VIAL". A text between the numbers starts
# with a character that is no digit, space or parenthesis.
_AMOUNT = "(?:[0-9]*[.])?[0-9]+"
_DOSE_LEVEL = f"(?s)^.*?({_AMOUNT})\\s*([^0-9\\s()][^()]*?)\\s*in\\s*([0-9]+)\\s*([^0-9\\s()][^(]*).*$"
_MARK = "\u0001"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def kit_to_levels(desc: Column | str) -> Column:
    """Kit parts (``*``) are read as further levels (``/``)."""
    return F.replace(_c(desc), F.lit("*"), F.lit("/"))


def with_unit_dose(df: DataFrame, desc_col: str = "packagedescription", prefix: str = "") -> DataFrame:
    """Add ``amount``, ``unit``, ``quantity`` and ``container``, read from the
    innermost level.

    The level is the first "amount unit in quantity container" after the last ``/``. A
    unit that is not a measure (``TABLET``) is really the dose container: it replaces the
    container, its number becomes the quantity, and amount and unit become null. The
    container ends before its first comma (``VIAL, SINGLE-DOSE`` gives ``VIAL``). A null
    description or no level gives four nulls.

    One replacement marks the four parts, so every text is parsed once per row."""
    found = "__parts"
    level = F.translate(F.substring_index(kit_to_levels(desc_col), "/", -1), _MARK, " ")
    marked = F.regexp_replace(level, _DOSE_LEVEL, _MARK.join(["$1", "$2", "$3", "$4"]))
    number, unit, count, container = (F.get(found, F.lit(i)) for i in range(4))
    unit, container = trim_ws(unit), trim_ws(container)
    matched = count.isNotNull()
    measured = matched & unit.isin(MEASURE_UNITS)
    return df.withColumn(found, F.split(marked, _MARK)).select(
        "*",
        F.when(measured, number.cast("double")).alias(prefix + "amount"),
        F.when(measured, unit).alias(prefix + "unit"),
        F.when(measured, count).when(matched, number).alias(prefix + "quantity"),
        F.substring_index(F.when(measured, container).when(matched, unit), ",", 1).alias(prefix + "container"),
    ).drop(found)


def pack_levels(desc: Column | str) -> Column:
    """All levels, outermost first, as an array of ``struct(quantity, item,
    count, container)``.

    Sections are split on `` / `` and lose text in parentheses. A section is read as
    numbers and the texts between them: a level is a number, a text that ends in
    "in", a number and a text. Sections that are not are dropped.
    """
    sections = F.split(kit_to_levels(desc), " / ")
    runs = F.transform(
        sections,
        lambda s: F.regexp_extract_all(
            F.regexp_replace(s, "[(][^)]*[)]", ""), F.lit("^[0-9]+[.][0-9]+|[0-9]+|[^0-9]+"), F.lit(0)
        ),
    )
    levels = F.transform(
        runs,
        lambda r: F.struct(
            F.get(r, F.lit(0)).alias("quantity"),
            trim_ws(F.get(r, F.lit(1))).alias("item"),
            F.get(r, F.lit(2)).alias("count"),
            trim_ws(F.split(F.coalesce(F.get(r, F.lit(3)), F.lit("")), "[()]", 2)[0]).alias("container"),
        ),
    )
    kept = F.filter(
        levels,
        lambda x: x["quantity"].rlike("^[0-9]") & x["item"].endswith("in") & ~x["item"].rlike("[()]") & x["count"].isNotNull(),
    )
    return F.transform(kept, lambda x: x.withField("item", trim_ws(F.left(x["item"], F.length(x["item"]) - 2))))


def package_unit_count(levels: Column | str) -> Column:
    """Dose units per package from an array of levels.

    Starting from 1 and the first level's container, each level that is
    contained in the expected container, and whose item is not a measure,
    multiplies the count by its whole-number quantity and makes its item the
    next expected container. The walk stops at the first level that breaks
    the chain or has a fractional quantity (a level's quantity is digits with
    an optional decimal part, so "whole" means it has no point). No levels
    gives 1.
    """
    lv = _c(levels)  # used once below, so that an inline parse runs once per row
    init = F.struct(
        F.lit(1).cast("long").alias("n"),
        F.lit(None).cast("string").alias("expected"),  # that of the first level
        F.lit(False).alias("stopped"),
    )

    def step(acc: Column, x: Column) -> Column:
        whole = F.instr(x.getField("quantity"), ".") == 0
        cont = (
            ~acc.getField("stopped")
            & (x.getField("container") == F.coalesce(acc.getField("expected"), x.getField("container")))
            & ~x.getField("item").isin(UNCOUNTED_ITEMS)
            & whole
        )
        cont = F.coalesce(cont, F.lit(False))
        return F.struct(
            F.when(cont, F.try_multiply(acc.getField("n"), try_cast(x.getField("quantity"), "long")))
            .otherwise(acc.getField("n"))
            .alias("n"),
            F.when(cont, x.getField("item")).otherwise(acc.getField("expected")).alias("expected"),
            (acc.getField("stopped") | ~cont).alias("stopped"),
        )

    return F.coalesce(F.aggregate(lv, init, step, lambda acc: acc.getField("n")), F.lit(1).cast("long"))
