"""N-Triples reading, rejecting, decoding and writing."""

import bz2
import os
import tempfile

import pytest

from lodlens.functions.terms import decode_terms
from lodlens.functions.typed import typed_values
from lodlens.sources.ntriples import parse_lines, parse_ntriples

from .conftest import data_dir

X = "<http://e.org/x>"
P = "<http://e.org/p>"

ACCEPT = {
    "": "blank", "   \t": "blank", "\r": "blank", "# a comment": "comment", "  # indented": "comment",
    f"{X} {P} {X} .": "statement",
    f"{X}\t{P}\t{X}.": "statement",
    f"{X}  {P}  \"\" . # trailing comment": "statement",
    f"{X} {P} \"a\\u00E9\\U0001F600\" .\r": "statement",
    f"<http://e.org/\\u0078> {P} _:b1 .": "statement",
    f"_:b.1 {P} \"x\"@en-GB .": "statement",
    f"{X} {P} \"5\"^^<http://www.w3.org/2001/XMLSchema#integer> .  ": "statement",
}
REJECT = [
    f"{X} {P} {X}",                      # missing final dot
    f"{X} {P} \"open .",                 # unclosed quote
    f"\"lit\" {P} {X} .",                # literal subject
    f"{X} _:p {X} .",                    # blank predicate
    f"<http://e.org/a b> {P} {X} .",     # space in IRI
    f"{X} {P} \"bad \\q\" .",            # unknown escape
    f"{X} {P} \"x\"@en^^<http://e.org/t> .",  # datatype and language
    f"<rel/ative> {P} {X} .",            # relative IRI
    f"{X} rdf:type {X} .",               # prefixed name
    f"{X} {P} <http://e.org/\\u0020> .",  # space after decoding
]


def _lines(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def test_accept_and_reject(spark):
    got = {r.line: r.status for r in parse_lines(_lines(spark, list(ACCEPT) + REJECT)).collect()}
    for line, status in ACCEPT.items():
        assert got[line] == status, line
    for line in REJECT:
        assert got[line] == "rejected", line


def test_decoding(spark):
    lines = [f"{X} {P} \"a\\u00E9\\U0001F600\\t\\\"q\\\"\\\\n\" .", f"<http://e.org/\\u0078> {P} \"x\"@EN-gb ."]
    rows = parse_ntriples(_lines(spark, lines), keep=["line_id"]).orderBy("line_id").collect()
    assert rows[0].o == 'a\u00e9\U0001F600\t"q"\\n'
    assert rows[1].s == "http://e.org/x" and rows[1].o_lang == "en-gb"


def test_decode_terms_on_a_table(spark):
    t = spark.createDataFrame(
        [("http://e.org/\\u0078", "http://e.org/p", "caf\\u00E9\\n", None, 1),
         ("http://e.org/plain", "http://e.org/p", "no escapes", "http://e.org/d\\u0074", 2),
         (None, "http://e.org/p", None, None, 3)],
        "s string, p string, o string, o_datatype string, n int")
    rows = decode_terms(t).orderBy("n").collect()
    assert [r.s for r in rows] == ["http://e.org/x", "http://e.org/plain", None]
    assert rows[0].o == "caf\u00e9\n" and rows[1].o == "no escapes" and rows[2].o is None
    assert rows[1].o_datatype == "http://e.org/dt"
    assert decode_terms(t).columns == t.columns


def test_long_literal(spark):
    body = "word " * 70000
    rows = parse_ntriples(_lines(spark, [f'{X} {P} "{body}" .'])).collect()
    assert len(rows[0].o) == len(body)


def test_raise_on_bad_lines(spark):
    with pytest.raises(Exception):
        parse_ntriples(_lines(spark, REJECT[:1])).collect()
    assert parse_ntriples(_lines(spark, REJECT + [f"{X} {P} {X} ."]), on_error="drop").count() == 1


def test_typed_values_are_zone_independent(spark):
    rows = [("2020-01-01T23:00:00-02:00", "http://www.w3.org/2001/XMLSchema#dateTime"),
            ("2004-02-30", "http://www.w3.org/2001/XMLSchema#date"),
            (" 12 ", "http://www.w3.org/2001/XMLSchema#integer"),
            ("1e400", "http://www.w3.org/2001/XMLSchema#double"),
            ("300", "http://www.w3.org/2001/XMLSchema#byte"),
            ("1d", "http://www.w3.org/2001/XMLSchema#double")]
    df = spark.createDataFrame([(o, "literal", d) for o, d in rows], "o string, o_kind string, o_datatype string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [(r.o_number, r.o_time) for r in typed_values(df).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    import datetime as dt
    assert got == [(None, dt.datetime(2020, 1, 2, 1, 0)), (None, None), (12.0, None),
                   (None, None), (None, None), (None, None)]


def test_load_lines_writes_table_and_quarantine(spark):
    from lodlens.operators.lines import load_lines, rejected_lines
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/nt_lines.parquet")
    root = tempfile.mkdtemp(prefix="lodlens-load-")
    counts = load_lines(lines, root + "/triples", root + "/quarantine", on_error="drop")
    assert sum(counts.values()) == lines.count()
    assert spark.read.parquet(root + "/triples").count() == counts["statement"]
    assert spark.read.parquet(root + "/quarantine").count() == rejected_lines(lines).count()
    with pytest.raises(Exception, match="already exists"):
        load_lines(lines, root + "/triples", root + "/quarantine", on_error="drop")
    with pytest.raises(RuntimeError, match="not valid N-Triples"):
        load_lines(lines, root + "/strict", root + "/strict-quarantine")
    assert spark.read.parquet(root + "/strict-quarantine").count() == counts["rejected"]


def test_escaped_terms_beside_their_text(spark):
    from lodlens.operators.lines import escaped_terms
    lines = [r'<http://e/\u0041> <http://e/p> "x" .', r'_:b <http://e/p> "a\\u0041\t"@EN .',
             r'_:b <http://e/p> "\u0042" .', r'_:b <http://e/p> "\u0042" . # again', '_:b <http://e/p> "plain" .']
    lines = spark.createDataFrame([(1, x) for x in lines], "dump_id long, line string")
    assert {tuple(r) for r in escaped_terms(lines).collect()} == {
        (1, r"<http://e/\u0041>", "iri", "http://e/A", 1), (1, r'"a\\u0041\t"@EN', "literal", "a\\u0041\t", 1),
        (1, r'"\u0042"', "literal", "B", 2)}


def test_loads_without_any_statement(spark, tmp_path):
    from lodlens.plans import jobs
    lines = spark.createDataFrame([(1, 7, "f.nt", 1, "# only a comment")], "line_id long, dump_id long, file_name string, line_no long, line string")
    lines.write.parquet(str(tmp_path / "nt_lines.parquet"))
    for job in (jobs.load_ntriples, jobs.stream_ingest_lines):
        assert job(spark, str(tmp_path)).count() == 0
