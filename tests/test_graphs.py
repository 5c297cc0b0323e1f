"""Hierarchy and link-graph algorithms against brute-force versions."""

import numpy as np
import pytest

from lodlens import vocab as V
from lodlens.operators import graph as G

from .conftest import data_dir
from .graphs import triples_from_rows


def _edges_graph(spark, edges, pred=V.RDFS_SUBCLASSOF, dump_id=1):
    return triples_from_rows(spark, [(a, "iri", pred, b, "iri", None, None) for a, b in edges], dump_id)


def test_linked_dumps_share_names(spark):
    same = "http://www.w3.org/2002/07/owl#sameAs"
    rows = [(1, "http://b", "iri", same, "http://a", "iri"), (2, "http://c", "iri", same, "http://b", "iri"),
            (1, "http://b", "iri", "http://p", "http://c", "iri"), (2, "http://a", "iri", "http://p", "http://a", "iri"),
            (7, "_:b1", "bnode", "http://p", "http://c", "literal")]
    t = spark.createDataFrame([(*r, None, None) for r in rows], "dump_id long, s string, s_kind string, p string, "
                              "o string, o_kind string, o_datatype string, o_lang string")
    from lodlens.operators.graph import merge_linked
    got = {(r.s, r.o, tuple(r.dump_ids)) for r in merge_linked(t).collect()}
    assert got == {("http://a", "http://a", (1, 2)), ("_:7xb1", "http://c", (7,))}


def _link_edges(spark, folder):
    t = spark.read.parquet(f"{folder}/triples.parquet")
    return t, [(r.dump_id, r.src, r.dst) for r in G.link_edges(t).collect()]


def test_components_equal_union_find(spark):
    folder = data_dir("sf0.001")
    t, edges = _link_edges(spark, folder)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for d, a, b in edges:
        ra, rb = find((d, a)), find((d, b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for node in list(parent):
        comps.setdefault(node[0], {}).setdefault(find(node), 0)
        comps[node[0]][find(node)] += 1
    got = {r.dump_id: (r.components, r.largest, r.nodes) for r in G.link_components(t).collect()}
    for d, c in comps.items():
        assert got[d] == (len(c), max(c.values()), sum(c.values()))


def test_pagerank_equals_power_iteration(spark):
    folder = data_dir("sf0.001")
    t, edges = _link_edges(spark, folder)
    got = {(r.dump_id, r.iri): r.rank for r in G.entity_pagerank(t).collect()}
    for d in {e[0] for e in edges}:
        es = [(a, b) for dd, a, b in edges if dd == d]
        nodes = sorted({x for e in es for x in e})
        ix = {n: i for i, n in enumerate(nodes)}
        n = len(nodes)
        out = np.zeros(n)
        for a, _ in es:
            out[ix[a]] += 1
        r = np.full(n, 1.0 / n)
        for _ in range(500):
            nxt = np.zeros(n)
            for a, b in es:
                nxt[ix[b]] += r[ix[a]] / out[ix[a]]
            nxt = 0.15 / n + 0.85 * (nxt + r[out == 0].sum() / n)
            r = nxt
        for node in nodes:
            assert got[(d, node)] == pytest.approx(r[ix[node]], abs=1e-8)
        assert sum(got[(d, x)] for x in nodes) == pytest.approx(1.0)


def test_nodes_without_links_need_no_rounds(spark):
    rows = [("hub", "iri", "p", f"n{i}", "iri", None, None) for i in range(50)]
    got = {r.iri: r.rank for r in G.entity_pagerank(triples_from_rows(spark, rows), max_iter=2).collect()}
    total = 51 + 0.85
    assert got == {"hub": pytest.approx(1 / total), **{f"n{i}": pytest.approx((1 + 0.85 / 50) / total) for i in range(50)}}


def test_sameas_clusters_take_smallest_iri(spark):
    rows = [(a, "iri", V.OWL_SAMEAS, b, "iri", None, None) for a, b in [("b", "a"), ("c", "b"), ("x", "y")]]
    got = {r.iri: (r.cluster, r.size) for r in G.sameas_clusters(triples_from_rows(spark, rows)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 2), "y": ("x", 2)}
