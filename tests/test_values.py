"""Hand-counted values: grammar edges, mean times, value kinds, session zones and restarted streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodlens.functions.typed import mean_time, typed_values
from lodlens.operators import graph as G
from lodlens.operators.criteria import time_range_per_property
from lodlens.operators.predict import predict_types, subject_features, subject_labels
from lodlens.operators.structure import invalid_typed_literals, links_between_dumps, property_value_kinds
from lodlens.plans import jobs
from lodlens.sources.ntriples import parse_lines
from lodlens.sources.tables import read_table

from .conftest import data_dir

XSD = "http://www.w3.org/2001/XMLSchema#"
TRIPLE = "dump_id long, s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"


@pytest.mark.parametrize("line, valid", [
    ("<> <u:p> <u:o> .", False), ("<u:s> <> <u:o> .", False), ("<u:s> <u:p> <> .", False),
    ('<u:s> <u:p> "x"^^<> .', False), ('<u:s> <u:p> "" .', True), ("_:a:b <u:p> _::c .", True),
    ("_:² <u:p> <u:o> .", False), ("_:a· <u:p> <u:o> .", True), ("_:·a <u:p> <u:o> .", False),
    ("_:ÀÖ <u:p> <u:o> .", True), ("_:× <u:p> <u:o> .", False), ("_:ͽ <u:p> <u:o> .", True),
    ("_:; <u:p> <u:o> .", False), ("_:、 <u:p> <u:o> .", True), ("_:　 <u:p> <u:o> .", False),
    ("_:\U00010000 <u:p> <u:o> .", True), ("_:a.b <u:p> <u:o> .", True), ("_:-a <u:p> <u:o> .", False)])
def test_grammar_edges(spark, line, valid):
    row = parse_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.status == ("statement" if valid else "rejected")


def test_mean_of_equal_times_is_that_time(spark):
    for time in ("2001-02-03 03:04:05", "1931-02-03 03:04:05.999999"):
        got = spark.range(100_003).select(F.lit(time).cast("timestamp_ntz").alias("t")).agg(mean_time(F.col("t"))).first()[0]
        assert got == dt.datetime.fromisoformat(time).replace(microsecond=0)


def test_value_kinds_name_any_language_alike(spark):
    t = spark.createDataFrame([
        (1, "u:a", "iri", "u:p", "x", "literal", None, "en"), (1, "u:a", "iri", "u:p", "y", "literal", None, "DE"),
        (1, "u:a", "iri", "u:p", "1", "literal", XSD + "int", None), (1, "u:a", "iri", "u:p", "z", "literal", None, None),
        (1, "u:a", "iri", "u:p", "u:b", "iri", None, None)], TRIPLE)
    assert {(r.value_kind, r.triples) for r in property_value_kinds(t).collect()} == {
        ("@lang", 2), (XSD + "int", 1), ("plain", 1), ("iri", 1)}


def test_links_go_to_the_longest_base(spark):
    same = "http://www.w3.org/2002/07/owl#sameAs"
    dumps = spark.createDataFrame([(1, "u:a/"), (2, "u:b/"), (3, "u:b/c/"), (4, "u:b/c/")], "dump_id long, base_iri string")
    links = [(1, "u:a/1", "u:b/1"), (1, "u:a/1", "u:b/1"), (1, "u:a/1", "u:b/c/1"), (1, "u:a/1", "u:a/2"), (2, "u:b/1", "v:x")]
    t = spark.createDataFrame([(d, s, "iri", same, o, "iri", None, None) for d, s, o in links], TRIPLE)
    assert {tuple(r) for r in links_between_dumps(t, dumps).collect()} == {(1, 2, 2, 1), (1, 3, 1, 1)}


def test_unconverged_ranks_are_an_error(spark):
    t = spark.createDataFrame([(1, f"u:{i}", "iri", "u:p", f"u:{i + 1}", "iri", None, None) for i in range(5)], TRIPLE)
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        G.entity_pagerank(t, max_iter=2)


def test_class_specific_properties_beat_the_most_frequent_class(spark):
    rows = []
    for i in range(90):
        kind = "ABB"[i % 3] if i % 2 else "B"
        rows += [(1, f"u:{i}", "iri", "u:label", "x", "literal", None, None),
                 (1, f"u:{i}", "iri", f"u:only{kind}", "x", "literal", None, None)]
        if i < 60:
            rows.append((1, f"u:{i}", "iri", "http://www.w3.org/1999/02/22-rdf-syntax-ns#type", f"u:{kind}", "iri", None, None))
    t = spark.createDataFrame(rows, TRIPLE)
    features = subject_features(t)
    got = predict_types(features, subject_labels(t), features.where(F.substring("s", 3, 9).cast("int") >= 60)).collect()
    assert len(got) == 30 and {r.predicted_class for r in got} == {"u:A", "u:B"}
    assert all(r.predicted_class == f"u:{'ABB'[int(r.s[2:]) % 3] if int(r.s[2:]) % 2 else 'B'}" for r in got)


def test_every_profile_cell_holds_one_value(spark):
    table = jobs.profile_all_criteria(spark, data_dir("sf0.001"))
    assert table.where("int(n is not null) + int(number is not null) + int(time is not null) != 1").count() == 0


def test_streams_read_tables_of_many_files_and_resume(spark, tmp_path):
    source = data_dir("sf0.001")
    for name in ("nt_lines", "triples"):
        read_table(spark, source, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    changes = read_table(spark, source, "changesets")
    late = F.col("change_id") % 2 == 0
    changes.where(~late).repartition(2).write.parquet(f"{tmp_path}/changesets.parquet")
    root, want = f"{tmp_path}/root", jobs.apply_changesets(spark, source)
    jobs.stream_apply_changesets(spark, str(tmp_path), root).count()
    changes.where(late).repartition(2).write.mode("append").parquet(f"{tmp_path}/changesets.parquet")
    got = jobs.stream_apply_changesets(spark, str(tmp_path), root).select(want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    lines = jobs.stream_ingest_lines(spark, str(tmp_path), f"{tmp_path}/lines").count()
    assert lines == jobs.load_ntriples(spark, source).count()
    assert jobs.stream_ingest_lines(spark, str(tmp_path), f"{tmp_path}/lines").count() == lines


def test_hours_do_not_follow_the_session_zone(spark):
    want = {tuple(r) for r in jobs.changes_per_hour(spark, data_dir("sf0.001")).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {tuple(r) for r in jobs.changes_per_hour(spark, data_dir("sf0.001")).collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_invalid_typed_literals(spark):
    cases = {
        "date": {"2024-02-29": 1, "2023-02-29": 0, "-0004-02-29": 1, "12024-02-29": 1, "012024-01-01": 0, "2024-01-01+14:00": 1,
                 "2024-01-01+14:30": 0, "2024-01-01-13:59": 1, " 2024-01-01\n": 1, "2024-1-1": 0},
        "dateTime": {"2024-01-31T24:00:00Z": 1, "2024-01-31T24:00:01": 0, "2024-01-31T24:00:00.00": 1, "2024-04-31T00:00:00": 0,
                     "99999-12-31T23:59:59.9999999-00:30": 1, "2024-01-01T23:59:60": 0, "2024-01-01": 0},
        "integer": {"+01": 1, "1.0": 0, "": 0}, "byte": {"127": 1, "128": 0}, "boolean": {"true": 1, "TRUE": 0},
        "decimal": {".5": 1, "NaN": 0}, "double": {"1e400": 1, "INF": 1, "1d": 0}, "duration": {"x": 1}}
    rows = [(1, "s", "iri", f"p{i}", text, "literal", XSD + kind, None)
            for i, (kind, texts) in enumerate(cases.items()) for text in texts]
    got = {r.datatype[len(XSD):]: (r.invalid, r.checked) for r in invalid_typed_literals(spark.createDataFrame(rows, TRIPLE)).collect()}
    assert got == {kind: (list(texts.values()).count(0), len(texts)) for kind, texts in cases.items() if 0 in texts.values()}


def test_end_of_day_is_the_next_midnight(spark):
    rows = [(1, "s", "iri", "p", "2024-01-31T24:00:00+01:00", "literal", XSD + "dateTime", None)]
    assert typed_values(spark.createDataFrame(rows, TRIPLE)).first().o_time == dt.datetime(2024, 1, 31, 23)


def test_time_range_per_property(spark):
    def row(p, o, kind):
        return (1, "s", "iri", p, o, "literal", XSD + kind, None)
    rows = [row("a", "2024-01-02", "date"), row("a", "2024-01-01T12:00:00-14:00", "dateTime"), row("a", "never", "date"),
            row("a", "7", "integer"), row("a", "-2.5", "decimal"), row("b", "NaN", "double"), row("c", "3", "integer")]
    got = {r.property: tuple(r)[2:] for r in time_range_per_property(spark.createDataFrame(rows, TRIPLE)).collect()}
    assert got == {"a": (-2.5, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 2)), "c": (3.0, None, None)}
