"""Violations of rules, listed by hand."""

import pytest

from lodlens import vocab as V
from lodlens.operators.validation import Rule, violations

SCHEMA = "dump_id long, s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"
RULES = [Rule("label", "name", "required"), Rule("code", "code", "required"), Rule("one code", "code", "single"), Rule("one name", "name", "single"),
         Rule("tags", "name", "language"), Rule("day", "on", "date"), Rule("known", "near", "described")]


def test_every_violation_is_listed(spark):
    def row(s, p, o, kind="literal", datatype=None, lang=None, dump=1):
        return (dump, s, "bnode" if s.startswith("_:") else "iri", p, o, kind, datatype, lang)

    rows = [row(s, V.RDF_TYPE, "C", "iri") for s in ("a", "_:b", "c")] + [
        row("a", "name", "A", lang="en"), row("a", "name", "B", lang="EN"), row("a", "name", "C"), row("a", "name", "D"), row("a", "code", "1"),
        row("_:b", "name", "B", lang="de"), row("_:b", "name", "B", lang="DE"), row("_:b", "code", "1"), row("_:b", "code", "1", datatype=V.XSD_STRING),
        row("c", "on", "2024-02-30", datatype=V.XSD_DATE), row("c", "on", " 2024-02-29", datatype=V.XSD_DATE), row("c", "on", "2024-02-28"),
        row("a", "near", "_:b", "bnode"), row("a", "near", "c", "iri"), row("a", "near", "c"), row("a", "near", "elsewhere", "iri"),
        row("untyped", "on", "never"), row("elsewhere", V.RDF_TYPE, "C", "iri", dump=2)]
    got = [tuple(r) for r in violations(spark.createDataFrame(rows + rows[:12], SCHEMA), RULES).collect()]
    assert sorted(got, key=str) == sorted([
        (1, "label", "c", None), (1, "code", "c", None), (2, "label", "elsewhere", None), (2, "code", "elsewhere", None),
        (1, "one code", "_:b", None), (1, "one name", "a", None), (1, "tags", "a", "en"),
        (1, "day", "c", "2024-02-30"), (1, "day", "c", "2024-02-28"), (1, "known", "a", "c"), (1, "known", "a", "elsewhere")], key=str)


def test_unknown_checks_are_refused():
    with pytest.raises(ValueError, match="unknown check"):
        Rule("x", "p", "absent")
