"""Approximate jobs stay within their stated bounds of the exact answers."""

import duckdb
import pytest

from lodlens.plans import jobs

from .conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def con():
    c = duckdb.connect()
    c.execute(f"CREATE VIEW triples AS SELECT * FROM '{data_dir(FOLDER)}/triples.parquet'")
    return c


def test_distinct_entities(spark, con):
    exact = dict(con.execute("""SELECT dump_id, count(DISTINCT iri) FROM (
        SELECT dump_id, s iri FROM triples WHERE s_kind='iri' UNION ALL SELECT dump_id, p FROM triples
        UNION ALL SELECT dump_id, o FROM triples WHERE o_kind='iri') GROUP BY 1""").fetchall())
    got = {r.dump_id: r.entities for r in jobs.approx_distinct_entities(spark, data_dir(FOLDER)).collect()}
    assert got.keys() == exact.keys()
    for d, v in exact.items():
        assert abs(got[d] - v) <= 0.02 * v


def test_property_distinct_objects(spark, con):
    exact = {(d, p): n for d, p, n in con.execute(
        "SELECT dump_id, p, count(DISTINCT (o_kind, o, o_datatype, lower(o_lang))) FROM triples GROUP BY 1, 2"
    ).fetchall()}
    got = {(r.dump_id, r.property): r.objects
           for r in jobs.approx_property_distinct_objects(spark, data_dir(FOLDER)).collect()}
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert got[k] == v if v < 1000 else abs(got[k] - v) <= 0.05 * v


def test_heavy_subjects(spark, con):
    rows = con.execute("""SELECT dump_id, s, count(*) n, n / sum(count(*)) OVER (PARTITION BY dump_id) share,
                          sum(count(*)) OVER (PARTITION BY dump_id) total FROM triples GROUP BY 1, 2""").fetchall()
    got = {(r.dump_id, r.subject): r.triples for r in jobs.approx_heavy_subjects(spark, data_dir(FOLDER)).collect()}
    for d, s, n, share, total in rows:
        if share >= 0.01:
            assert abs(got[(d, s)] - n) <= 0.001 * total
        if share < 0.005:
            assert (d, s) not in got


def test_literal_length_quantiles(spark, con):
    got = {(r.dump_id, r.value_kind): (r.p50, r.p90, r.p99)
           for r in jobs.approx_literal_length_quantiles(spark, data_dir(FOLDER)).collect()}
    groups = con.execute("""SELECT dump_id, CASE WHEN o_datatype IS NOT NULL THEN o_datatype
        WHEN o_lang IS NOT NULL THEN '@' || lower(o_lang) ELSE 'plain' END k, list(length(o) ORDER BY length(o))
        FROM triples WHERE o_kind='literal' GROUP BY 1, 2""").fetchall()
    for d, k, lens in groups:
        n = len(lens)
        for q, v in zip((0.5, 0.9, 0.99), got[(d, k)]):
            lo = sum(1 for x in lens if x < v)
            hi = sum(1 for x in lens if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_near_one_percent(spark):
    a = jobs.sample_triples(spark, data_dir("sf0.1"))
    b = jobs.sample_triples(spark, data_dir("sf0.1"))
    total = spark.read.parquet(f"{data_dir('sf0.1')}/triples.parquet").count()
    n = a.count()
    assert abs(n - 0.01 * total) <= 0.1 * 0.01 * total
    assert a.exceptAll(b).count() == 0
