"""Keyword index and search against a plain Python index."""

import re
import unicodedata
from collections import Counter

import regex

from lodlens import vocab as V
from lodlens.operators.search import find_entities, read_search_index, search_index, write_search_index

SCHEMA = "dump_id long, s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"
ROWS = [
    (1, "a", "iri", "p", "The Café ﬁle, the FILE", "literal", None, "EN"),
    (1, "a", "iri", "p", "The Café ﬁle, the FILE", "literal", None, "en"),
    (1, "a", "iri", "q", "file", "literal", V.XSD_STRING, None),
    (1, "_:b", "bnode", "p", "CAFÉ 42 x_y ΑΣ", "literal", None, None),
    (1, "_:b", "bnode", "p", "42", "literal", V.XSD + "integer", None),
    (2, "a", "iri", "p", "file ²", "literal", None, None),
    (2, "a", "iri", "p", " ... ", "literal", None, None),
    (2, "a", "iri", "p", "http://file", "iri", None, None),
    (2, "c", "iri", "p", "word " * 20_000 + "file", "literal", None, None),
]


def _plain_index(rows):
    hits = Counter()
    for d, s, p, o, dt, lang in {(r[0], r[1], r[3], r[4], r[6], (r[7] or "").lower()) for r in rows if r[5] == "literal" and r[6] in (None, V.XSD_STRING)}:
        text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", o).lower())
        for w in set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)):
            hits[d, w, s] += 1
    return dict(hits)


def test_index_and_search(spark, tmp_path):
    path = str(tmp_path / "index")
    write_search_index(search_index(spark.createDataFrame(ROWS, SCHEMA)), path, shards=16)
    index = read_search_index(spark, path)
    assert {(r.dump_id, r.word, r.s): r.hits for r in index.collect()} == _plain_index(ROWS)
    assert index.count() == len(_plain_index(ROWS))

    def found(text, **options):
        return sorted(tuple(r) for r in find_entities(spark, path, text, shards=16, **options).collect())

    assert found("ﬁle") == [(1, "a", 2), (2, "a", 1), (2, "c", 1)]
    assert found("file CAFÉ") == [(1, "a", 3)]
    assert found("file", dumps=[2]) == [(2, "a", 1), (2, "c", 1)]
    assert found("absent") == found("file absent") == found(" - ") == []


def test_search_reads_only_the_folders_of_its_words(spark, tmp_path):
    path = str(tmp_path / "index")
    write_search_index(search_index(spark.createDataFrame(ROWS, SCHEMA)), path, shards=16)
    plan = find_entities(spark, path, "file", shards=16)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[.*shard", plan) and re.search(r"PushedFilters: \[.*word", plan)
