"""RxNorm terminology operators.

The catalog needs three edge types (``dose_form_of`` drug -> dose form,
``inverse_isa`` form -> form group, ``tradename_of`` generic -> brand) and
four name types (``DF``, ``DFG``, ``SBD``, ``SCD``) from the RXNORM source.
"First" always means smallest source order.

Dose forms and form groups are a small, fixed vocabulary shared by all
drugs, while one form (oral tablet) is the far end of most drug edges. Form
attributes are therefore resolved per form first and joined to drugs
through a join that the planner may broadcast, which also removes the hot key from any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equicat.functions.ndc import normalize_ndc

SOURCE = "RXNORM"
EDGE_SLICES = ["dose_form_of", "inverse_isa", "tradename_of"]
NAME_SLICES = ["DF", "DFG", "SBD", "SCD"]


def terminology_slices(rel: DataFrame, conso: DataFrame) -> DataFrame:
    """The seven RXNORM slices as one long table
    ``(slice, rxcui1, rxcui2, name, src_order)``; edges have no name and
    names no ``rxcui2``. Repeats are kept and nothing is recased."""
    edges = rel.where((F.col("sab") == SOURCE) & F.col("rela").isin(EDGE_SLICES)).select(
        F.col("rela").alias("slice"),
        "rxcui1",
        "rxcui2",
        F.lit(None).cast("string").alias("name"),
        "src_order",
    )
    names = conso.where((F.col("sab") == SOURCE) & F.col("tty").isin(NAME_SLICES)).select(
        F.col("tty").alias("slice"),
        F.col("rxcui").alias("rxcui1"),
        F.lit(None).cast("string").alias("rxcui2"),
        F.col("str").alias("name"),
        "src_order",
    )
    return edges.unionByName(names)


def _first_target(slices: DataFrame, kind: str, value: str) -> DataFrame:
    """Per ``rxcui1`` of one slice, the ``value`` column of its first row."""
    return (
        slices.where(F.col("slice") == kind)
        .groupBy("rxcui1")
        .agg(F.min_by(F.col(value), F.struct("src_order", value)).alias(value))
    )


def linked_concepts(links: DataFrame) -> DataFrame:
    """Distinct non-null concepts of the NDC link table."""
    return links.select("rxcui").where(F.col("rxcui").isNotNull()).distinct()


def normalize_dfg(dfg) -> F.Column:
    """Form group display text: a group naming a `` Product`` loses its last
    eight characters, then the text is upper-cased."""
    return F.upper(F.when(F.instr(dfg, " Product") > 0, F.substring(dfg, F.lit(1), F.length(dfg) - 8)).otherwise(dfg))


def form_attributes(slices: DataFrame) -> DataFrame:
    """Per dose form: its first DF name and the first DFG name of its first
    ``inverse_isa`` edge, as ``(form, df, dfg)``. Small: one row per form."""
    df_name = _first_target(slices, "DF", "name").select(F.col("rxcui1").alias("form"), F.col("name").alias("df"))
    group = _first_target(slices, "inverse_isa", "rxcui2").select(
        F.col("rxcui1").alias("form"), F.col("rxcui2").alias("grp")
    )
    group_name = _first_target(slices, "DFG", "name").select(F.col("rxcui1").alias("grp"), F.col("name").alias("dfg_raw"))
    forms = df_name.select("form").unionByName(group.select("form")).distinct()
    return (
        forms.join(df_name, "form", "left")
        .join(group, "form", "left")
        .join(group_name, "grp", "left")
        .select("form", "df", normalize_dfg(F.col("dfg_raw")).alias("dfg"))
    )


def dose_forms(concepts: DataFrame, slices: DataFrame) -> DataFrame:
    """``(rxcui, df, dfg)`` for each concept, from its first ``dose_form_of``
    edge. The first edge decides even when its form has no names."""
    first_edge = (
        slices.where(F.col("slice") == "dose_form_of")
        .join(concepts.select(F.col("rxcui").alias("rxcui1")), "rxcui1", "left_semi")
        .groupBy("rxcui1")
        .agg(F.min_by("rxcui2", F.struct("src_order", "rxcui2")).alias("form"))
    )
    forms = form_attributes(slices)
    per_concept = first_edge.join(forms, "form", "left").select(F.col("rxcui1").alias("rxcui"), "df", "dfg")
    return concepts.join(per_concept, "rxcui", "left").select("rxcui", "df", "dfg")


def descriptions(concepts: DataFrame, slices: DataFrame) -> DataFrame:
    """``(rxcui, description)``: the branded name reached by the concept's
    first ``tradename_of`` edge, else its own first branded name, else its
    first generic name."""
    brand = (
        slices.where(F.col("slice") == "tradename_of")
        .join(concepts.select(F.col("rxcui").alias("rxcui1")), "rxcui1", "left_semi")
        .groupBy("rxcui1")
        .agg(F.min_by("rxcui2", F.struct("src_order", "rxcui2")).alias("brand"))
        .select(F.col("rxcui1").alias("rxcui"), "brand")
    )
    sbd = _first_target(slices, "SBD", "name")
    scd = _first_target(slices, "SCD", "name").select(F.col("rxcui1").alias("rxcui"), F.col("name").alias("scd"))
    return (
        concepts.join(brand, "rxcui", "left")
        .join(sbd.select(F.col("rxcui1").alias("brand"), F.col("name").alias("brand_sbd")), "brand", "left")
        .join(sbd.select(F.col("rxcui1").alias("rxcui"), F.col("name").alias("own_sbd")), "rxcui", "left")
        .join(scd, "rxcui", "left")
        .select("rxcui", F.coalesce("brand_sbd", "own_sbd", "scd").alias("description"))
    )


def concept_family(rxcui) -> F.Column:
    """A concept's family: its id without the last character (null for
    one-character ids)."""
    return F.when(F.length(rxcui) >= 2, F.substring(rxcui, F.lit(1), F.length(rxcui) - 1))


def normalized_links(links: DataFrame) -> DataFrame:
    """Distinct ``(ndc, rxcui)`` pairs of the link table with NDCs in 5-4-2
    form. Every source and suppression flag counts as a link."""
    return links.select(normalize_ndc("ndc").alias("ndc"), "rxcui").where(F.col("ndc").isNotNull()).distinct()


def concept_dimension(links: DataFrame, rel: DataFrame, conso: DataFrame) -> DataFrame:
    """One row per linked concept with family, dose form, form group,
    description and the number of distinct normalized NDCs linked to it."""
    slices = terminology_slices(rel, conso)
    concepts = linked_concepts(links)
    ndcs = normalized_links(links).where(F.col("rxcui").isNotNull()).groupBy("rxcui").agg(F.count(F.lit(1)).alias("ndcs"))
    return (
        concepts.join(dose_forms(concepts, slices), "rxcui", "left")
        .join(descriptions(concepts, slices), "rxcui", "left")
        .join(ndcs, "rxcui", "left")
        .select(
            "rxcui",
            concept_family(F.col("rxcui")).alias("family"),
            "df",
            "dfg",
            "description",
            F.coalesce("ndcs", F.lit(0)).cast("long").alias("ndcs"),
        )
    )


def brand_generic_pairs(rel: DataFrame, conso: DataFrame) -> DataFrame:
    """Distinct generic-to-brand edges with the generic's first SCD name and
    the brand's first SBD name."""
    slices = terminology_slices(rel, conso)
    pairs = (
        slices.where(F.col("slice") == "tradename_of")
        .select(F.col("rxcui1").alias("generic_rxcui"), F.col("rxcui2").alias("brand_rxcui"))
        .distinct()
    )
    scd = _first_target(slices, "SCD", "name").select(
        F.col("rxcui1").alias("generic_rxcui"), F.col("name").alias("generic_name")
    )
    sbd = _first_target(slices, "SBD", "name").select(
        F.col("rxcui1").alias("brand_rxcui"), F.col("name").alias("brand_name")
    )
    return pairs.join(scd, "generic_rxcui", "left").join(sbd, "brand_rxcui", "left").select(
        "generic_rxcui", "brand_rxcui", "generic_name", "brand_name"
    )


def unnamed_concepts(links: DataFrame, conso: DataFrame) -> DataFrame:
    """Linked concepts without an RXNORM branded or generic drug name, with
    their number of distinct linked NDCs."""
    named = conso.where((F.col("sab") == SOURCE) & F.col("tty").isin("SBD", "SCD")).select("rxcui")
    return (
        normalized_links(links)
        .where(F.col("rxcui").isNotNull())
        .join(named, "rxcui", "left_anti")
        .groupBy("rxcui")
        .agg(F.count(F.lit(1)).alias("ndcs"))
    )


def _numeric(rxcui) -> F.Column:
    return rxcui.try_cast("decimal(38,0)")


def top_linked_concepts(links: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` concepts linked to the most distinct NDCs, ranked by NDC
    count descending, then numeric id ascending. Only ``k`` rows per task
    reach the final ordering."""
    counts = normalized_links(links).groupBy("rxcui").agg(F.count(F.lit(1)).alias("ndcs"))
    top = counts.orderBy(F.desc("ndcs"), _numeric(F.col("rxcui")).asc(), F.col("rxcui").asc()).limit(k)
    w = F.row_number().over(Window.orderBy(F.desc("ndcs"), _numeric(F.col("rxcui")).asc(), F.col("rxcui").asc()))
    return top.select(w.cast("int").alias("rank"), "rxcui", "ndcs")


def concept_family_counts(links: DataFrame) -> DataFrame:
    """Concepts, NDCs and ids ending in 9 per concept family."""
    rows = links.where(F.col("rxcui").rlike("^[0-9]{2,}$")).select(
        concept_family(F.col("rxcui")).alias("family"), "rxcui", normalize_ndc("ndc").alias("ndc")
    )
    return rows.groupBy("family").agg(
        F.count_distinct("rxcui").alias("concepts"),
        F.count_distinct("ndc").alias("ndcs"),
        F.count_distinct(F.when(F.col("rxcui").endswith("9"), F.col("rxcui"))).alias("nine_ids"),
    )


def ambiguous_ndc_links(links: DataFrame) -> DataFrame:
    """NDCs linked to two or more distinct concepts, with the concepts in
    numeric order."""
    pairs = normalized_links(links).where(F.col("rxcui").isNotNull())
    grouped = pairs.groupBy("ndc").agg(
        F.count(F.lit(1)).alias("concepts"),
        F.array_sort(F.collect_list(F.struct(_numeric(F.col("rxcui")).alias("k"), F.col("rxcui")))).alias("ordered"),
    )
    return grouped.where(F.col("concepts") >= 2).select(
        "ndc", "concepts", F.transform("ordered", lambda x: x.getField("rxcui")).alias("rxcuis")
    )
