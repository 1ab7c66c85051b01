"""Dosage form and route classification.

The dose class (injectable, inhalant, otic, ophthalmic, irrigation, or the
simplified form) is the first half of the dose key; the accepted route list
and the terminology form group refine it for display and for the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equicat.functions.text import title_case

# Routes checked in this order; the first contained in the route text wins.
SIMPLIFIED_ROUTES = ["INTRAMUSCULAR", "EPIDURAL", "INTRAVENOUS", "INFILTRATION"]

# Routes that make a product injectable.
INJECTION_ROUTES = [
    "EPIDURAL",
    "INFILTRATION",
    "INTRACAVERNOUS",
    "INTRADERMAL",
    "INTRAMUSCULAR",
    "INTRATHECAL",
    "INTRAVENOUS",
    "INTRAVENTRICULAR",
    "INTRAVESICAL",
    "INTRAVITREAL",
    "PARENTERAL",
    "PERINEURAL",
    "SUBCUTANEOUS",
]

# Drop-style routes and the class they give.
DROP_ROUTES = {"AURICULAR (OTIC)": "OTIC", "OPHTHALMIC": "OPHTHALMIC", "IRRIGATION": "IRRIGATION"}

# Dose classes accepted as catalog routes; any other class is replaced by
# the terminology's dose form group when there is one.
ACCEPTED_ROUTES = [
    "BUCCAL",
    "CHEWABLE",
    "DENTAL",
    "DISINTEGRATING ORAL",
    "DRUG IMPLANT",
    "GRANULE",
    "INHALANT",
    "INJECTABLE",
    "INTRAPERITONEAL",
    "INTRATRACHEAL",
    "IRRIGATION",
    "LOZENGE",
    "MEDICATED PAD OR TAPE",
    "MOUTHWASH",
    "MUCOSAL",
    "NASAL",
    "OPHTHALMIC",
    "ORAL",
    "ORAL CREAM",
    "ORAL FILM",
    "ORAL FOAM",
    "ORAL GEL",
    "ORAL LIQUID",
    "ORAL OINTMENT",
    "ORAL PASTE",
    "ORAL POWDER",
    "ORAL SPRAY",
    "OTIC",
    "PASTE",
    "PELLET",
    "PILL",
    "PYELOCALYCEAL",
    "RECTAL",
    "SHAMPOO",
    "SOAP",
    "SUBLINGUAL",
    "TOOTHPASTE",
    "TOPICAL",
    "TRANSDERMAL",
    "URETHRAL",
    "VAGINAL",
]

# Terminology dose forms too generic to show; the package container is
# shown instead.
GENERIC_INJECTION_FORMS = ["Injection", "Injectable Solution", "Injectable Suspension"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def simplify_form(form: Column | str) -> Column:
    """Any form containing ``INJECT`` becomes ``INJECTABLE``."""
    f = _c(form)
    return F.when(F.instr(f, "INJECT") > 0, F.lit("INJECTABLE")).otherwise(f)


def simplify_route(route: Column | str) -> Column:
    """The first listed injection route the route text contains, else the
    route text unchanged."""
    r = _c(route)
    expr = None
    for name in SIMPLIFIED_ROUTES:
        cond = F.instr(r, name) > 0
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(r)


def dosage_class(form: Column | str, route: Column | str, container: Column | str) -> Column:
    """Dose class from the simplified form and route and the package
    container; the first rule that applies wins."""
    f, r, c = _c(form), _c(route), _c(container)
    injectable = F.coalesce(r.isin(INJECTION_ROUTES), F.lit(False)) | F.coalesce(f == "INJECTION", F.lit(False)) | F.coalesce(
        c == "INJECTION", F.lit(False)
    )
    expr = F.when(injectable, F.lit("INJECTABLE")).when(F.coalesce(F.instr(r, "INHALATION") > 0, F.lit(False)), F.lit("INHALANT"))
    for route_name, cls in DROP_ROUTES.items():
        expr = expr.when(F.coalesce(r == route_name, F.lit(False)), F.lit(cls))
    return expr.otherwise(f)


def refine_route(dose_class: Column | str, dfg: Column | str) -> Column:
    """The form group replaces a class that is not an accepted route."""
    cls, g = _c(dose_class), _c(dfg)
    accepted = F.coalesce(cls.isin(ACCEPTED_ROUTES), F.lit(False))
    return F.when(g.isNotNull() & ~accepted, g).otherwise(cls)


def resolve_form(df: Column | str, container: Column | str) -> Column:
    """The displayed dosage form: the terminology dose form, or the
    title-cased container when the form is missing or a generic injection
    form."""
    d, c = _c(df), _c(container)
    generic = d.isNull() | F.coalesce(d.isin(GENERIC_INJECTION_FORMS), F.lit(False))
    return F.when(generic, title_case(c)).otherwise(d)
