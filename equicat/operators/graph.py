"""Connected components by contracting edges, and clusters of ingredients.

In each round every node picks, among itself and its neighbours, the one with the
smallest hash, and the edges are rewritten to the picked nodes. Loops and repeated
edges drop out, so a star or a dense group is gone after one or two rounds and a
chain loses a constant share of its nodes. Rounds repeat until no edge is left; the
picks of all rounds then lead every node to its component. The hash changes from
round to round, so no order of ids makes this slow.

A node with very many edges is no bottleneck: its pick is a minimum that is combined
before the shuffle, and edges meet picks in joins whose other side has one row per
node, which adaptive execution can split. Each round is written to the checkpoint
folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equicat.session import stage


def _label(id_col: Column) -> Column:
    """Orderable label of a node id: numeric value first, then the text."""
    return F.struct(id_col.try_cast("decimal(38,0)").alias("num"), id_col.alias("id"))


def _contract(links: DataFrame, salt: int) -> tuple[DataFrame, DataFrame]:
    """One round: the pick of each node, and the edges between picks."""

    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(F.col(node), F.lit(salt)).alias("hash"), F.col(node).alias("id"))

    ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    nearest = ends.groupBy("node").agg(F.min(ranked("other")).alias("least"))
    picks = stage(nearest.select("node", F.least("least", ranked("node"))["id"].alias("pick")), "components-picks")
    for end in ("a", "b"):
        links = links.join(picks.select(F.col("node").alias(end), F.col("pick").alias(f"{end}_pick")), end)
    between = links.select(F.least("a_pick", "b_pick").alias("a"), F.greatest("a_pick", "b_pick").alias("b"))
    return picks, stage(between.where("a <> b").distinct(), "components-edges")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list; the
    component is named by its node with the smallest numeric id. Edges with a
    null end are ignored."""
    links = stage(
        edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct(),
        "components-edges",
    )
    rounds = []
    while not rounds or not links.isEmpty():
        picks, links = _contract(links, len(rounds))
        rounds.append(picks)
    roots = rounds.pop()
    while rounds:
        above = roots.select(F.col("node").alias("pick"), F.col("pick").alias("root"))
        roots = rounds.pop().join(above, "pick", "left").select("node", F.coalesce("root", "pick").alias("pick"))
    names = roots.groupBy("pick").agg(F.min(_label(F.col("node")))["id"].alias("component"))
    return roots.join(names, "pick").select("node", "component")


def ingredient_clusters(rel: DataFrame) -> DataFrame:
    """Per ingredient of the RXNORM ``has_ingredient`` edges: its cluster
    (smallest numeric ingredient id of its component) and the numbers of
    distinct drugs and ingredients in the component."""
    e = rel.where((F.col("sab") == "RXNORM") & (F.col("rela") == "has_ingredient")).select(
        F.col("rxcui1").alias("drug"), F.col("rxcui2").alias("ingredient")
    ).where(F.col("drug").isNotNull() & F.col("ingredient").isNotNull()).distinct()
    comp = connected_components(e, "drug", "ingredient")
    tagged = e.join(comp.withColumnRenamed("node", "drug"), "drug")
    stats = tagged.groupBy("component").agg(
        F.count_distinct("drug").alias("drugs"),
        F.count_distinct("ingredient").alias("ingredients"),
        F.min(_label(F.col("ingredient"))).getField("id").alias("cluster"),
    )
    ingredients = tagged.select(F.col("ingredient").alias("rxcui"), "component").distinct()
    return ingredients.join(stats, "component").select("rxcui", "cluster", "drugs", "ingredients")


def concept_ancestors(rel: DataFrame, relations: tuple[str, ...] = ("dose_form_of", "inverse_isa")) -> DataFrame:
    """``(rxcui, ancestor, distance)``: every concept that a chain of RXNORM edges of these
    relations leads to, with the length of the shortest chain.

    Most concepts lead straight to one of a few others, so the search runs between concepts
    that edges lead to, one step longer in each round; all others then take over what
    lies above their neighbours. A cycle ends where a concept is reached again, and no concept is its
    own ancestor."""
    edges = stage(
        rel.where((F.col("sab") == "RXNORM") & F.col("rela").isin(*relations))
        .select("rxcui1", "rxcui2").where("rxcui1 <> rxcui2").distinct(),
        "concept-edges",
    )
    upper = edges.select(F.col("rxcui2").alias("rxcui1")).distinct()
    steps = stage(edges.join(upper, "rxcui1", "left_semi").select(F.col("rxcui1").alias("at"), F.col("rxcui2").alias("next")), "concept-steps")
    newest = steps.select(F.col("at").alias("rxcui"), F.col("next").alias("ancestor"), F.lit(1).alias("distance"))
    found = newest
    while not newest.isEmpty():
        longer = newest.join(steps, F.col("ancestor") == F.col("at")).select("rxcui", F.col("next").alias("ancestor"), F.col("distance") + 1)
        longer = longer.toDF("rxcui", "ancestor", "distance").where("rxcui <> ancestor").distinct()
        newest = stage(longer.join(found, ["rxcui", "ancestor"], "left_anti"), "concept-paths")
        found = found.unionByName(newest)
    above = found.select(F.col("rxcui").alias("rxcui2"), F.col("ancestor"), F.col("distance") + 1)
    lower = edges.join(upper, "rxcui1", "left_anti")
    taken = lower.join(above.toDF("rxcui2", "ancestor", "distance"), "rxcui2").select(F.col("rxcui1").alias("rxcui"), "ancestor", "distance")
    direct = lower.select(F.col("rxcui1").alias("rxcui"), F.col("rxcui2").alias("ancestor"), F.lit(1).alias("distance"))
    return direct.unionByName(taken).groupBy("rxcui", "ancestor").agg(F.min("distance").alias("distance")).unionByName(found)
