"""Graph analytics over the link graph: components, sameAs clusters, PageRank.

Iterative DataFrame algorithms.  Each round is a join of the edge table with
the per-node state followed by an aggregation; hot nodes (a hub linked from
a third of the rows) are handled by partial aggregation and adaptive skew
joins.  State is checkpointed into the shared checkpoint folder every round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import vocab as V
from ..session import cut_lineage, partitioned_checkpoint, stored
from .structure import TRIPLE_KEY, normalized


def link_edges(t: DataFrame, by: Sequence[str] = ("dump_id",)) -> DataFrame:
    """IRI-to-IRI edges other than rdf:type, as distinct (src, dst) pairs."""
    return (t.where((F.col("s_kind") == "iri") & (F.col("o_kind") == "iri") & (F.col("p") != V.RDF_TYPE))
            .select(*by, F.col("s").alias("src"), F.col("o").alias("dst")).distinct())


def _hot_fanout(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Sources with more edges than one partition's fair share, and how many
    salt values to spread each one over.

    A node qualifies only with more than E / P edges (E edges, P shuffle
    partitions), so at most P nodes qualify: the table has a proven size
    bound and is broadcast.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A constant column stands in for the grouping when there is none, so the
    # one-row total still joins by key.
    group = keys or ["_all"]
    if not keys:
        edges = edges.withColumn("_all", F.lit(0))
    deg = edges.groupBy(*group, "src").agg(F.count(F.lit(1)).alias("out"))
    total = edges.groupBy(*group).agg(F.count(F.lit(1)).alias("e"))
    share = F.greatest(F.lit(1), F.ceil(F.col("e") / F.lit(parts)))
    return (deg.join(F.broadcast(total), group).where(F.col("out") > share)
            .select(*keys, "src", F.least(F.lit(parts), F.ceil(F.col("out") / share)).cast("int").alias("fan")))


def _salt_edges(edges: DataFrame, fan: DataFrame, keys: list[str]) -> DataFrame:
    """Give each edge a salt: 0, or a hash of its target for a hot source."""
    e = edges.join(F.broadcast(fan), keys + ["src"], "left")
    salt = F.when(F.col("fan").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("fan")))
    return e.select(*keys, "src", "dst", salt.cast("int").alias("salt"))


def _salt_nodes(nodes: DataFrame, fan: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Repeat each hot node's row once per salt value (others once, salt 0)."""
    n = nodes.join(F.broadcast(fan.withColumnRenamed("src", col)), keys + [col], "left")
    salts = F.when(F.col("fan").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("fan") - 1))
    return n.withColumn("salt", F.explode(salts)).drop("fan")


def component_labels(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Smallest node id of each node's connected component (edges undirected).

    Min-label propagation with pointer jumping: every round each node takes
    the smallest label among itself and its neighbours, then follows its
    label's own label, which shortens long chains geometrically.
    """
    keys = list(by)
    und = edges.select(*keys, "src", "dst").unionByName(
        edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct()
    # Partitioned once by (source, salt) and checkpointed with that layout, so
    # rounds move only per-node labels, never the edges; hot sources are
    # spread over several salts so no task holds a hub's whole neighbourhood.
    fan = cut_lineage(_hot_fanout(und, keys))
    und = partitioned_checkpoint(_salt_edges(und, fan, keys), *keys, "src", "salt")
    nodes = edges.select(*keys, F.col("src").alias("node")).union(
        edges.select(*keys, F.col("dst").alias("node"))).distinct()
    labels = cut_lineage(nodes.withColumn("label", F.col("node")))
    while True:
        pushed = (und.join(_salt_nodes(labels.withColumnRenamed("node", "src"), fan, keys, "src"),
                           keys + ["src", "salt"])
                  .groupBy(*keys, F.col("dst").alias("node")).agg(F.min("label").alias("nbr")))
        step = labels.join(pushed, keys + ["node"], "left").select(
            *keys, "node", F.col("label").alias("old"),
            F.least("label", F.coalesce("nbr", "label")).alias("label"))
        jump = step.join(
            step.select(*keys, F.col("node").alias("label"), F.col("label").alias("label2")),
            keys + ["label"], "left")
        final = F.least("label", F.coalesce("label2", "label"))
        # The state carries whether each label moved, so convergence is read
        # from the checkpoint without another shuffle.
        new = cut_lineage(jump.select(*keys, "node", final.alias("label"), (final != F.col("old")).alias("moved")))
        labels = new.select(*keys, "node", "label")
        if new.where(F.col("moved")).isEmpty():
            return labels


def sameas_clusters(t: DataFrame) -> DataFrame:
    """owl:sameAs components across all dumps; cluster is the smallest IRI."""
    e = (t.where((F.col("p") == V.OWL_SAMEAS) & (F.col("s_kind") == "iri") & (F.col("o_kind") == "iri"))
         .select(F.col("s").alias("src"), F.col("o").alias("dst")).distinct())
    labels = component_labels(e)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("iri"), F.col("label").alias("cluster"), "size")


def merge_linked(t: DataFrame) -> DataFrame:
    """All dumps as one graph in which IRIs linked by owl:sameAs share the smallest one's name.

    Blank labels get their dump's id, the links are left out, and ``dump_ids`` lists the
    dumps that state each fact.
    """
    link = (F.col("p") == V.OWL_SAMEAS) & (F.col("s_kind") == "iri") & (F.col("o_kind") == "iri")
    names = component_labels(t.where(link).select(F.col("s").alias("src"), F.col("o").alias("dst")).distinct())
    merged = normalized(t.where(~link))
    for c in ("s", "o"):
        own = names.where("node != label").select(F.lit("iri").alias(c + "_kind"), F.col("node").alias(c), "label")
        blank = F.concat(F.lit("_:"), "dump_id", F.lit("x"), F.substring(c, 3, 2**31 - 1))
        merged = (merged.join(own, [c + "_kind", c], "left")
                  .withColumn(c, F.when(F.col(c + "_kind") == "bnode", blank).otherwise(F.coalesce("label", c)))
                  .drop("label"))
    return merged.groupBy(TRIPLE_KEY[1:]).agg(F.sort_array(F.collect_set("dump_id")).alias("dump_ids"))


def link_components(t: DataFrame, by: Sequence[str] = ("dump_id",)) -> DataFrame:
    """Connected components of each dump's link graph: count, largest, nodes."""
    keys = list(by)
    labels = component_labels(link_edges(t, keys), keys)
    sizes = labels.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    per = sizes.groupBy(*keys).agg(F.count(F.lit(1)).alias("components"), F.max("n").alias("largest"),
                                   F.sum("n").alias("nodes"))
    dumps = t.select(*keys).distinct()
    return dumps.join(per, keys, "left").select(
        *keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("components", "largest", "nodes")])


def entity_pagerank(t: DataFrame, damping: float = 0.85, tol: float = 1e-7, max_iter: int = 1000,
                    by: Sequence[str] = ("dump_id",)) -> DataFrame:
    """PageRank of every IRI in each dump's link graph.

    Uniform teleport; nodes without outgoing edges spread their rank evenly
    over all nodes, so ranks sum to 1 per dump.  Every node gets the same share
    from both, so ranks are proportional to the weights that solve
    ``weight = 1 + damping * (sum of weight / out-degree over incoming edges)``.
    A node without outgoing edges passes no weight on: only the others take part
    in the rounds, and the rest get their weight once at the end.

    Iterates until the largest change of any weight is below ``tol``.  The mean
    weight is 1 or more, so the accuracy relative to the mean rank does not depend
    on the number of nodes.  Raises an error if ``max_iter`` rounds do not reach it.
    """
    keys = list(by)
    edges = stored(link_edges(t, keys), "links")
    sources = edges.groupBy(*keys, "src").agg(F.count(F.lit(1)).alias("out"))
    inner = stored(edges.join(sources.select(*keys, F.col("src").alias("dst")), keys + ["dst"], "left_semi"), "links")
    inner_fan = cut_lineage(_hot_fanout(inner, keys))
    inner = partitioned_checkpoint(_salt_edges(inner, inner_fan, keys), *keys, "src", "salt")

    def inflow(along: DataFrame, fan: DataFrame, weights: DataFrame) -> DataFrame:
        """What each node receives over the given salted edges."""
        share = weights.select(*keys, "src", (F.lit(damping) * F.col("weight") / F.col("out")).alias("share"))
        return (along.join(_salt_nodes(share, fan, keys, "src"), keys + ["src", "salt"])
                .groupBy(*keys, "dst").agg(F.sum("share").alias("inflow")))

    weights, delta = stored(sources.withColumn("weight", F.lit(1.0)), "weights"), None
    for _ in range(max_iter):
        received = inflow(inner, inner_fan, weights).withColumnRenamed("dst", "src")
        new = stored(weights.withColumnRenamed("weight", "old").join(received, keys + ["src"], "left").select(
            *keys, "src", "out", "old", (F.lit(1.0) + F.coalesce("inflow", F.lit(0.0))).alias("weight")), "weights")
        delta = new.agg(F.max(F.abs(F.col("weight") - F.col("old")))).first()[0]
        weights = new.drop("old")
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta:.3g} of the mean rank after {max_iter} rounds")
    fan = cut_lineage(_hot_fanout(edges, keys))
    # Each node once: those with outgoing edges may receive nothing.
    total = stored(
        inflow(_salt_edges(edges, fan, keys), fan, weights).withColumnRenamed("dst", "iri")
        .unionByName(weights.select(*keys, F.col("src").alias("iri"), F.lit(0.0).alias("inflow")))
        .groupBy(*keys, "iri").agg((F.lit(1.0) + F.sum("inflow")).alias("weight")), "weights")
    sums = total.groupBy(*keys).agg(F.sum("weight").alias("sum"))
    ranked = total.join(sums, keys) if keys else total.crossJoin(sums)
    return ranked.select(*keys, "iri", (F.col("weight") / F.col("sum")).alias("rank"))
