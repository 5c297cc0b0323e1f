"""All 32 criteria on a 28-triple graph of edge cases, against hand-counted values."""

import datetime as dt

import pytest

from lodlens.operators import criteria as C
from lodlens.plans import profile as P
from lodlens.session import cut_lineage

from .graphs import PREFIXES, edge_triples

D, V_, X = PREFIXES["d:"], PREFIXES["v:"], PREFIXES["x:"]
RDF, RDFS, OWL, XSD = PREFIXES["rdf:"], PREFIXES["rdfs:"], PREFIXES["owl:"], PREFIXES["xsd:"]


@pytest.fixture(scope="module")
def t(spark):
    return cut_lineage(edge_triples(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def one(df, col):
    (r,) = df.collect()
    return r[col]


def test_parsed_graph(t):
    assert t.count() == 28
    texts = {r.o for r in t.where("o_kind = 'literal'").collect()}
    assert "\U0001F600" in texts and 'a\\n "q" . #' in texts and "Café" in texts
    assert {r.o_lang for r in t.where("o_lang is not null").collect()} == {"en-gb"}


def test_classes(t):
    assert rows(C.used_classes(t), "class") == sorted(
        [(V_ + "Author",), (V_ + "Person",), (OWL + "Class",), (RDFS + "Class",)])
    assert rows(C.class_usage_top(t), "class", "triples", "rank") == sorted([
        (V_ + "Author", 2, 1), (OWL + "Class", 2, 2), (V_ + "Person", 1, 3), (RDFS + "Class", 1, 4)])
    assert rows(C.classes_defined(t), "class") == [(V_ + "Agent",), (V_ + "Person",)]


def test_scalar_criteria(t):
    assert one(C.subclass_usage(t), "triples") == 5
    assert one(C.triple_count(t), "triples") == 28
    assert one(C.entities_mentioned(t), "mentions") == 69
    assert one(C.distinct_entities(t), "entities") == 21
    assert one(C.literal_count(t), "triples") == 11
    assert one(C.blank_subjects(t), "triples") == 2
    assert one(C.blank_objects(t), "triples") == 2
    assert one(C.typed_string_length(t), "average") == pytest.approx(6.5)
    assert one(C.untyped_string_length(t), "average") == pytest.approx(8.0)
    assert rows(C.typed_subjects(t), "triples", "subjects") == [(6, 5)]
    assert rows(C.labeled_subjects(t), "triples", "subjects") == [(3, 2)]
    assert one(C.same_as_count(t), "triples") == 1


def test_literal_criteria(t):
    assert rows(C.datatype_usage(t), "datatype", "triples") == sorted([
        (XSD + "integer", 2), (XSD + "string", 2), (XSD + "int", 1), (XSD + "date", 1), (XSD + "dateTime", 1)])
    assert rows(C.language_usage(t), "language", "triples") == [("en-gb", 2)]
    mx = {r.property: (r.max_number, r.max_time) for r in C.max_per_property(t).collect()}
    assert mx[V_ + "age"] == (10.0, None)
    assert mx[V_ + "seen"] == (None, dt.datetime(2020, 1, 2, 1, 0, 0))
    av = {r.property: (r.avg_number, r.avg_time) for r in C.avg_per_property(t).collect()}
    assert av[V_ + "age"] == (9.5, None)
    assert av[V_ + "seen"] == (None, dt.datetime(2020, 1, 2, 0, 30, 0))


def test_namespace_criteria(t):
    assert rows(C.namespace_links(t), "source_ns", "target_ns", "triples") == sorted([
        (D, V_, 3), (D, X, 1), (D, "urn:isbn:", 1), (V_, RDFS, 1), (V_, OWL, 1)])
    assert rows(C.subject_vocabularies(t), "namespace", "triples") == sorted([(D, 17), (V_, 9)])
    assert rows(C.predicate_vocabularies(t), "namespace", "triples") == sorted([
        (V_, 11), (RDFS, 10), (RDF, 6), (OWL, 1)])
    assert rows(C.object_vocabularies(t), "namespace", "triples") == sorted([
        (V_, 9), (OWL, 2), (D, 1), (X, 1), (RDFS, 1), ("urn:isbn:", 1)])


def test_stored_profile_equals_lazy_and_releases_passes(spark, t):
    t.count()  # the fixture's own cache is materialised before counting cached data
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    stored = P.profile_table(t)
    # Spark shares a cache entry between equal plans, so releasing the passes
    # may also drop passes an earlier lazy profile of the same table cached;
    # it never leaves new cached data behind.
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before

    def cells(df):
        return sorted((r.criterion, r.measure, r.key or "", r.key2 or "", r.n, r.number, str(r.time))
                      for r in df.collect())

    assert cells(stored) == cells(P.profile(t))
