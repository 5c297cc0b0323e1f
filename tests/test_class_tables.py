"""Class tables against a plain Python grouping, and as tables of their own."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lodlens import vocab as V
from lodlens.operators.tables import class_table, instance_rows, table_cells, write_class_tables

SCHEMA = "dump_id long, s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"


def _row(dump, s, p, o, kind="literal", lang=None):
    return (dump, s, "bnode" if s.startswith("_:") else "iri", p, o, kind, None, lang)


ROWS = [
    _row(1, "a", V.RDF_TYPE, "http://x/Town", "iri"), _row(1, "a", V.RDF_TYPE, "http://x/Place", "iri"),
    _row(1, "_:b", V.RDF_TYPE, "http://x/Town", "iri"), _row(1, "c", V.RDF_TYPE, "http://x/Bare", "iri"),
    _row(2, "a", V.RDF_TYPE, "http://x/Town", "iri"), _row(2, "a", V.RDF_TYPE, "not a class"),
    _row(1, "a", "http://x/name", "Z"), _row(1, "a", "http://x/name", "é"), _row(1, "a", "http://x/name", "Z", lang="en"),
    _row(1, "a", "http://y#Name", ""), _row(1, "_:b", "http://x/s", "1"), _row(1, "_:b", "http://x/name__2", "2"),
    _row(1, "untyped", "http://x/name", "no"), _row(2, "a", "http://x/it's \\", "dot.ted `tick`"),
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables") / "out")
    write_class_tables(spark.createDataFrame(ROWS + ROWS[:9], SCHEMA), path)
    return path


def test_every_cell_is_in_its_table(spark, written):
    want = defaultdict(set)
    for dump, s, _, p, cls, kind, *_ in ROWS:
        if p == V.RDF_TYPE and kind == "iri":
            for d, s2, _, p2, o, *_ in ROWS:
                if (d, s2) == (dump, s) and p2 != V.RDF_TYPE:
                    want[dump, cls, s, p2].add(o)
    got = table_cells(spark, written).collect()
    assert {tuple(r[:4]): r["values"] for r in got} == {k: sorted(v) for k, v in want.items()} and len(got) == len(want)


def test_tables_have_a_column_per_property(spark, written):
    town = class_table(spark, written, 1, "http://x/Town")
    assert sorted(town.columns) == ["Name__2", "name__1", "name__2__1", "s", "s__1"]
    named = spark.read.parquet(written + "/catalog").where("dump_id = 1 and class = 'http://x/Town'").collect()
    assert {r.column: r.property for r in named} == {
        "name__1": "http://x/name", "Name__2": "http://y#Name", "s__1": "http://x/s", "name__2__1": "http://x/name__2"}
    assert {r.s: r["name__1"] for r in town.collect()} == {"a": ["Z", "é"], "_:b": None}
    assert [tuple(r) for r in class_table(spark, written, 1, "http://x/Bare").collect()] == [("c",)]
    with pytest.raises(ValueError):
        class_table(spark, written, 2, "http://x/Bare")


def test_no_classes(spark, tmp_path):
    path = str(tmp_path / "none")
    assert write_class_tables(spark.createDataFrame([ROWS[6]], SCHEMA), path).count() == 0
    assert table_cells(spark, path).count() == 0


def test_triples_are_read_once(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(str(tmp_path / "triples"))
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(s):
        read.add(1)
        return s

    t = spark.read.parquet(str(tmp_path / "triples"))
    write_class_tables(t.withColumn("s", counted.asNondeterministic()("s")), str(tmp_path / "out"))
    assert read.value == len(ROWS)


def test_missing_subjects_and_values(spark, tmp_path):
    rows = [_row(1, "a", V.RDF_TYPE, "C", "iri"), _row(1, "a", "p", None), _row(1, "a", None, "x", "iri"), _row(1, "b", "p", "x"),
            (1, None, "iri", V.RDF_TYPE, "C", "iri", None, None), (1, None, "iri", "p", "x", "literal", None, None)]
    t = spark.createDataFrame(rows + rows, SCHEMA)
    assert {(r["class"], r.s, str(r.cells)) for r in instance_rows(t).collect()} == {("C", "a", "{'p': []}"), ("C", None, "None")}
    write_class_tables(t, str(tmp_path / "out"))
    assert [tuple(r) for r in table_cells(spark, str(tmp_path / "out")).collect()] == [(1, "C", "a", "p", [])]
