"""Small graphs built by the tests (all content is made up)."""

from pyspark.sql import functions as F

from lodlens.sources.ntriples import parse_ntriples

PREFIXES = {
    "d:": "http://example.org/data/",
    "v:": "http://example.org/vocab#",
    "x:": "http://other.example/id/",
    "rdf:": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs:": "http://www.w3.org/2000/01/rdf-schema#",
    "owl:": "http://www.w3.org/2002/07/owl#",
    "xsd:": "http://www.w3.org/2001/XMLSchema#",
}

# Edge cases: classes and a blank-node class, a subclass shortcut and
# self-loop, a subproperty cycle, repeated rows, mixed-case tags, an emoji,
# escaped text, a typed value that is not a number, a zoned dateTime, a
# literal that looks like an IRI and a URN object.
EDGE_GRAPH = """
v:Agent  rdf:type           owl:Class .
v:Person rdf:type           rdfs:Class .
_:c      rdf:type           owl:Class .
v:Person rdfs:subClassOf    v:Agent .
v:Author rdfs:subClassOf    v:Person .
v:Author rdfs:subClassOf    v:Agent .
v:Author rdfs:subClassOf    _:c .
v:Agent  rdfs:subClassOf    v:Agent .
v:knows  rdfs:subPropertyOf v:met .
v:met    rdfs:subPropertyOf v:knows .
d:a      rdf:type           v:Author .
d:a      rdf:type           v:Author .
d:b      rdf:type           v:Person .
d:a      rdfs:label         "Café"@en-GB .
d:a      rdfs:label         "\\U0001F600"@EN-gb .
d:b      rdfs:label         "Bo" .
d:b      v:code             "Bo"^^xsd:string .
d:b      v:code             "a\\\\n \\"q\\" . #"^^xsd:string .
d:a      v:age              "9"^^xsd:integer .
d:b      v:age              "10"^^xsd:int .
_:n      v:age              "old"^^xsd:integer .
d:a      v:seen             "2020-01-01T23:00:00-02:00"^^xsd:dateTime .
d:b      v:seen             "2020-01-02"^^xsd:date .
d:a      owl:sameAs         x:1 .
d:a      v:knows            _:n .
d:a      v:knows            d:b .
d:b      v:note             "http://example.org/data/b" .
d:b      v:book             <urn:isbn:123> .
"""


def expand(text: str) -> list[str]:
    """Turn the prefixed lines into N-Triples lines."""
    out = []
    for raw in text.strip().splitlines():
        toks = []
        in_lit = False
        for tok in raw.split():
            if tok.startswith('"') or in_lit:
                toks.append(tok)
                in_lit = not (tok.endswith('"') and (len(tok) > 1 or in_lit)) if not in_lit else \
                    not (tok.endswith('"') or '"^^' in tok or '"@' in tok)
                continue
            for pre, iri in PREFIXES.items():
                if tok.startswith(pre):
                    tok = "<" + iri + tok[len(pre):] + ">"
                    break
            toks.append(tok)
        out.append(" ".join(toks))
    return out


def edge_triples(spark, dump_id: int = 1):
    lines = [_datatypes(line) for line in expand(EDGE_GRAPH)]
    df = spark.createDataFrame([(i, dump_id, line) for i, line in enumerate(lines)],
                               "triple_id long, dump_id long, line string")
    return parse_ntriples(df, "line", "raise", ["triple_id", "dump_id"])


def _datatypes(line: str) -> str:
    xsd = PREFIXES["xsd:"]
    if "^^xsd:" in line:
        head, tail = line.rsplit("^^xsd:", 1)
        name, rest = tail.split(" ", 1)
        line = f"{head}^^<{xsd}{name}> {rest}"
    return line


def triples_from_rows(spark, rows, dump_id=1):
    """Triples DataFrame from (s, s_kind, p, o, o_kind, o_datatype, o_lang) tuples."""
    df = spark.createDataFrame(rows, "s string, s_kind string, p string, o string, o_kind string, "
                                     "o_datatype string, o_lang string")
    return df.select(F.monotonically_increasing_id().alias("triple_id"), F.lit(dump_id).cast("long")
                     .alias("dump_id"), "*")
