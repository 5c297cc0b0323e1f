"""Suggested links: known links are found again when left out, and no wrong partner takes their place."""

from pyspark.sql import functions as F

from lodlens import vocab as V
from lodlens.operators.linking import suggest_links
from tests.conftest import data_dir

CORE = "http://vocab.example.org/core#"
SCHEMA = "dump_id long, s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"


def _suggest(t):
    return [tuple(r) for r in suggest_links(t, [V.RDFS_LABEL], [CORE + "code"], [CORE + "date"]).collect()]


def _records(spark, facts, links=()):
    """Triples of made-up records: (dump, name, label, code, date), and links between names."""
    rows = []
    for dump, name, *values in facts:
        for p, o in zip((V.RDFS_LABEL, CORE + "code", CORE + "date"), values):
            if o is not None:
                rows.append((dump, name, "iri", p, o, "literal", None, None))
    rows += [(1, a, "iri", V.OWL_SAMEAS, b, "iri", None, None) for a, b in links]
    return spark.createDataFrame(rows + rows[:2], SCHEMA)


def test_left_out_links_are_found_again(spark):
    t = spark.read.parquet(data_dir("sf0.1") + "/curated_triples.parquet")
    dump = {r.s: r.dump_id for r in t.where("s_kind = 'iri'").select("s", "dump_id").distinct().collect()}
    links = sorted({tuple(sorted((r.s, r.o))) for r in t.where(F.col("p") == V.OWL_SAMEAS).select("s", "o").collect()})
    found = wrong = 0
    for part in range(5):
        left_out = [pair for i, pair in enumerate(links) if i * 7919 % len(links) % 5 == part]
        gone = spark.createDataFrame([(a, b) for a, b in left_out] + [(b, a) for a, b in left_out], "s string, o string").withColumn("p", F.lit(V.OWL_SAMEAS))
        got = _suggest(t.join(gone, ["s", "o", "p"], "left_anti").select(t.columns))
        partner = {}
        for dump_a, a, dump_b, b in got:
            assert dump_a < dump_b and (a, dump_b) not in partner and (b, dump_a) not in partner
            partner[a, dump_b], partner[b, dump_a] = b, a
        for a, b in left_out:
            own = {partner.get((a, dump[b])), partner.get((b, dump[a]))} - {None}
            found += own == {a, b}
            wrong += bool(own - {a, b})
    assert found >= 0.75 * len(links) and wrong <= 0.1 * len(links), (found, wrong, len(links))


def test_spelling_and_missing_values(spark):
    got = _suggest(_records(spark, [
        (1, "a1", "Red  Mill", "X-1", None), (2, "a2", None, "x 1", "1900-01-01"),
        (1, "b1", "Old Harbour Gate", None, "1950-05-05"), (3, "b3", "GATE harbor old", None, "1950-05-05Z"),
        (1, "c1", "Blue Door", "C1", None), (2, "c2", "Blue Door", "C2", None),
        (1, "d1", "Lone", None, None), (2, "d2", "Other", "D2", "1970-01-01")]))
    assert sorted(got) == [(1, "a1", 2, "a2"), (1, "b1", 3, "b3")]


def test_common_labels_pair_nobody_alone(spark):
    many = [(d, f"m{d}-{i}", "Main Office", None, f"19{i:02}-01-01" if i < 3 else None) for d in (1, 2) for i in range(40)]
    assert sorted(_suggest(_records(spark, many))) == [(1, f"m1-{i}", 2, f"m2-{i}") for i in range(3)]


def test_existing_partners_stay(spark):
    facts = [(1, "a1", "Tall Tower", "T1", None), (2, "a2", "Tall Tower", "T1", None), (2, "b2", "Tower", "T9", None), (3, "a3", "Tall Tower", None, None)]
    got = _suggest(_records(spark, facts, [("b2", "a1")]))
    assert all({a, b} != {"a1", "a2"} for _, a, _, b in got) and (1, "a1", 3, "a3") in got
