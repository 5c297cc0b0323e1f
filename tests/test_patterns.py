"""Graph patterns and triangles against brute force over small random graphs."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from lodlens import vocab as V
from lodlens.operators.patterns import search_graph, smallest_join
from lodlens.operators.triangles import link_triangles

SCHEMA = "dump_id long, s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    nodes, rows = [f"n{i}" for i in range(9)], []
    for dump in (1, 2):
        for _ in range(45):
            rows.append((dump, r.choice(nodes), "iri", r.choice(["p", "q", V.RDF_TYPE]), r.choice(nodes), "iri", None, None))
        rows += [(dump, "n1", "iri", "name", "x", "literal", None, lang) for lang in ("en", "EN", None)]
        rows += [(dump, "n2", "iri", "name", "x", "literal", None, "En"), (dump, "_:b", "bnode", "p", "n1", "iri", None, None)]
        rows += [(dump, "hub", "iri", "q", f"m{i}", "iri", None, None) for i in range(30)]
    return rows + rows[:5]


def _solutions(rows, patterns):
    """Try every combination of statements."""
    found = set()
    for dump in {r[0] for r in rows}:
        facts = {((r[2], r[1]), ("iri", r[3]), (r[5], r[4], r[6], (r[7] or "").lower()) if r[5] == "literal" else (r[5], r[4]))
                 for r in rows if r[0] == dump}
        fits = [[f for f in facts if all(c.startswith("?") or c == term[1] and term[0] != "literal" for c, term in zip(p, f))] for p in patterns]
        for choice in product(*fits):
            terms = {}
            if all(terms.setdefault(name, term) == term for p, f in zip(patterns, choice) for name, term in zip(p, f) if name.startswith("?")):
                found.add((dump, *[terms[n] for n in sorted(terms)]))
    return found


@pytest.mark.parametrize("patterns", [
    [("?a", "p", "?b"), ("?b", "q", "?c"), ("?c", "p", "?a")],
    [("?a", V.RDF_TYPE, "?b"), ("?a", "p", "?c"), ("?a", "q", "?d")],
    [("?a", "name", "?b"), ("?c", "name", "?b")],
    [("?a", "?b", "?a")], [("n1", "?b", "?c"), ("?c", "?b", "n1")], [("_:b", "p", "?a"), ("?c", "q", "n3")],
])
def test_search_equals_brute_force(spark, rows, patterns):
    want = _solutions(rows, patterns)
    t = spark.createDataFrame(rows, SCHEMA)
    for order in (patterns, patterns[::-1]):
        got = search_graph(t, order)
        names = sorted(c for c in got.columns if c != "dump_id")

        def term(v):
            return (v.kind, v.text, v.datatype, v.lang or "") if v.kind == "literal" else (v.kind, v.text)

        found = [(r.dump_id, *[term(r[n]) for n in names]) for r in got.collect()]
        assert set(found) == want and len(found) == len(want)


def test_instances_of_a_class_are_not_paired(spark):
    rows = [(1, f"n{i}", "iri", V.RDF_TYPE, "C", "iri", None, None) for i in range(300)]
    rows += [(1, f"n{i}", "iri", "p", f"n{i + k}", "iri", None, None) for i in range(200) for k in (1, 2)]
    t = spark.createDataFrame(rows, SCHEMA)
    types, links = t.where(t.p == V.RDF_TYPE), t.where("p = 'p'")
    a, b = (types.selectExpr("dump_id", f"s as `?{x}`", "o as `?c`") for x in "ab")
    # Pairing all instances gives 90,000 rows, following the links 400.
    assert smallest_join(a, [b, links.selectExpr("dump_id", "s as `?a`", "o as `?b`")]) == 1
    found = search_graph(t, [("?a", V.RDF_TYPE, "?c"), ("?b", V.RDF_TYPE, "?c"), ("?a", "p", "?b")])
    assert found.count() == 400


def test_triples_are_read_once(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "triples"))
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(s):
        read.add(1)
        return s

    t = spark.read.parquet(str(tmp_path / "triples")).withColumn("s", counted.asNondeterministic()("s"))
    patterns = [("?a", "p", "?b"), ("?b", "q", "?c"), ("?c", "p", "?a")]
    assert len(search_graph(t, patterns).collect()) == len(_solutions(rows, patterns))
    assert read.value == len(rows)


def test_missing_texts_and_no_matches(spark):
    rows = [(1, "a", "iri", "name", None, "literal", None, None), (1, "b", "iri", "name", None, "literal", None, None),
            (1, None, "iri", "name", "x", "literal", None, None), (1, "c", "iri", None, "x", "literal", None, None),
            (None, "d", "iri", "name", "y", "literal", None, None)]
    t = spark.createDataFrame(rows + rows, SCHEMA)
    found = search_graph(t, [("?x", "name", "?z"), ("?y", "name", "?z")]).collect()
    texts = [(r.dump_id, r.x.text, r.y.text, r.z.text) for r in found]
    want = {(1, x, y, None) for x in "ab" for y in "ab"} | {(1, None, None, "x"), (None, "d", "d", "y")}
    assert set(texts) == want and len(texts) == len(want)
    assert search_graph(t, [("?x", "other", "?z"), ("?x", "name", "?y")]).isEmpty()


def test_triangles_equal_brute_force(spark, rows):
    want = {}
    for dump in (1, 2):
        links = {frozenset((r[1], r[4])) for r in rows if r[0] == dump and r[2] == r[5] == "iri" and r[3] != V.RDF_TYPE and r[1] != r[4]}
        for node in set().union(*links):
            near = sorted({n for e in links if node in e for n in e} - {node})
            closed = sum(frozenset(pair) in links for pair in combinations(near, 2))
            pairs = len(near) * (len(near) - 1) / 2
            want[dump, node] = (len(near), closed, closed / pairs if pairs else None)
    got = link_triangles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.dump_id, r.iri): (r.neighbours, r.triangles, r.clustering) for r in got} == want and len(got) == len(want)
    assert sum(r.triangles for r in got) % 3 == 0
