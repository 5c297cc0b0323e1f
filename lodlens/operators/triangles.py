"""Triangles of the link graph: how tightly an entity's neighbours are linked among themselves.

Every edge is directed from the end with fewer neighbours to the one with more.  Then no
node has more than about the square root of twice the edges going out, a hub least of all,
so listing the pairs of a node's outgoing edges stays small where listing the pairs of all
its neighbours would not.  Each triangle is found once, at its lowest node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .common import BY
from .graph import link_edges


def link_triangles(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per entity with a neighbour: neighbours, triangles, and the share of neighbour pairs that are linked.

    Direction, repeated links and links to itself don't matter.  ``clustering`` is null for
    an entity with one neighbour.
    """
    keys = list(by)
    edges = cut_lineage(link_edges(t, keys).where("src != dst").select(
        *keys, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = cut_lineage(edges.select(*keys, F.explode(F.array("a", "b")).alias("iri"))
                          .groupBy(*keys, "iri").agg(F.count("*").alias("neighbours")))
    for end in "ab":
        edges = edges.join(degrees.select(*keys, F.col("iri").alias(end), F.col("neighbours").alias(f"n_{end}")), [*keys, end])
    upward = F.struct("n_a", "a") < F.struct(F.col("n_b").alias("n_a"), F.col("b").alias("a"))
    edges = cut_lineage(edges.select(*keys, "a", "b", F.when(upward, F.col("a")).otherwise(F.col("b")).alias("low"),
                                     F.when(upward, F.col("b")).otherwise(F.col("a")).alias("high")))
    out = edges.select(*keys, "low", F.col("high").alias("a"))
    corners = (out.join(out.withColumnRenamed("a", "b"), [*keys, "low"]).where("a < b")
               .join(edges.select(*keys, "a", "b"), [*keys, "a", "b"]))
    triangles = (corners.select(*keys, F.explode(F.array("low", "a", "b")).alias("iri"))
                 .groupBy(*keys, "iri").agg(F.count("*").alias("triangles")))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (degrees.join(triangles, [*keys, "iri"], "left").fillna(0, ["triangles"])
            .select(*keys, "iri", "neighbours", "triangles", F.when(pairs > 0, F.col("triangles") / pairs).alias("clustering")))
