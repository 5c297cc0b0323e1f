"""DuckDB SQL stating the per-dump criteria over the ``triples`` view.

Used by the test suite as an independent statement of each result.
"""

_RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
_RDFS = "http://www.w3.org/2000/01/rdf-schema#"
_OWL = "http://www.w3.org/2002/07/owl#"
_XSD = "http://www.w3.org/2001/XMLSchema#"
# Namespace: through the last '#' or '/', else the last ':', else the IRI.
_NS = "regexp_extract({x}, '(?s)^(.*[#/]|.*:|.*)', 1)"


def _ns(x: str) -> str:
    return _NS.format(x=x)


def _scalar(expr: str, alias: str = "triples") -> str:
    return f"SELECT dump_id, CAST({expr} AS BIGINT) AS {alias} FROM triples GROUP BY dump_id"


USED_CLASSES_SQL = f"""
SELECT DISTINCT dump_id, o AS class FROM triples
WHERE p = '{_RDF}type' AND o_kind = 'iri'"""

CLASS_USAGE_TOP_SQL = f"""
SELECT dump_id, class, triples, CAST(rank AS INTEGER) AS rank FROM (
  SELECT dump_id, o AS class, count(*) AS triples,
         row_number() OVER (PARTITION BY dump_id ORDER BY count(*) DESC, o) AS rank
  FROM triples WHERE p = '{_RDF}type' AND o_kind = 'iri' GROUP BY dump_id, o)
WHERE rank <= 100"""

CLASSES_DEFINED_SQL = f"""
SELECT DISTINCT dump_id, s AS class FROM triples
WHERE p = '{_RDF}type' AND s_kind = 'iri' AND o_kind = 'iri'
  AND o IN ('{_RDFS}Class', '{_OWL}Class')"""

PROPERTY_USAGE_TOP_SQL = """
SELECT dump_id, property, triples, CAST(rank AS INTEGER) AS rank FROM (
  SELECT dump_id, p AS property, count(*) AS triples,
         row_number() OVER (PARTITION BY dump_id ORDER BY count(*) DESC, p) AS rank
  FROM triples GROUP BY dump_id, p)
WHERE rank <= 100"""

PROPERTY_DISTINCT_SUBJECTS_SQL = """
SELECT dump_id, p AS property, count(DISTINCT s) AS subjects FROM triples GROUP BY dump_id, p"""

PROPERTY_DISTINCT_OBJECTS_SQL = """
SELECT dump_id, p AS property, count(DISTINCT (o_kind, o, o_datatype, lower(o_lang))) AS objects
FROM triples GROUP BY dump_id, p"""

PROPERTIES_PER_SUBJECT_SQL = """
SELECT dump_id, avg(np) AS average FROM (
  SELECT dump_id, s, count(DISTINCT p) AS np FROM triples GROUP BY dump_id, s) GROUP BY dump_id"""

PROPERTIES_PER_OBJECT_SQL = """
SELECT dump_id, avg(np) AS average FROM (
  SELECT dump_id, count(DISTINCT p) AS np FROM triples
  GROUP BY dump_id, o_kind, o, o_datatype, lower(o_lang)) GROUP BY dump_id"""

OUT_DEGREE_SQL = """
SELECT dump_id, count(*) / count(DISTINCT s) AS average FROM triples GROUP BY dump_id"""

IN_DEGREE_SQL = """
SELECT dump_id, count(*) / count(DISTINCT (o_kind, o, o_datatype, lower(o_lang))) AS average
FROM triples GROUP BY dump_id"""

SUBCLASS_USAGE_SQL = _scalar(f"count(*) FILTER (WHERE p = '{_RDFS}subClassOf')")
TRIPLE_COUNT_SQL = _scalar("count(*)")
ENTITIES_MENTIONED_SQL = _scalar(
    "count(*) FILTER (WHERE s_kind = 'iri') + count(*) + count(*) FILTER (WHERE o_kind = 'iri')", "mentions")
LITERAL_COUNT_SQL = _scalar("count(*) FILTER (WHERE o_kind = 'literal')")
BLANK_SUBJECTS_SQL = _scalar("count(*) FILTER (WHERE s_kind = 'bnode')")
BLANK_OBJECTS_SQL = _scalar("count(*) FILTER (WHERE o_kind = 'bnode')")
SAME_AS_COUNT_SQL = _scalar(f"count(*) FILTER (WHERE p = '{_OWL}sameAs')")

DISTINCT_ENTITIES_SQL = """
SELECT d.dump_id, CAST(count(DISTINCT iri) AS BIGINT) AS entities FROM (SELECT DISTINCT dump_id FROM triples) d
LEFT JOIN (
  SELECT dump_id, s AS iri FROM triples WHERE s_kind = 'iri'
  UNION ALL SELECT dump_id, p FROM triples
  UNION ALL SELECT dump_id, o FROM triples WHERE o_kind = 'iri') i USING (dump_id)
GROUP BY d.dump_id"""

DATATYPE_USAGE_SQL = """
SELECT dump_id, o_datatype AS datatype, count(*) AS triples FROM triples
WHERE o_kind = 'literal' AND o_datatype IS NOT NULL GROUP BY dump_id, o_datatype"""

LANGUAGE_USAGE_SQL = """
SELECT dump_id, lower(o_lang) AS language, count(*) AS triples FROM triples
WHERE o_kind = 'literal' AND o_lang IS NOT NULL GROUP BY dump_id, lower(o_lang)"""

TYPED_STRING_LENGTH_SQL = f"""
SELECT dump_id, avg(length(o)) FILTER (WHERE o_kind = 'literal' AND o_datatype = '{_XSD}string') AS average
FROM triples GROUP BY dump_id"""

UNTYPED_STRING_LENGTH_SQL = """
SELECT dump_id, avg(length(o)) FILTER (WHERE o_kind = 'literal' AND o_datatype IS NULL) AS average
FROM triples GROUP BY dump_id"""

TYPED_SUBJECTS_SQL = f"""
SELECT dump_id, count(*) FILTER (WHERE p = '{_RDF}type') AS triples,
       count(DISTINCT s) FILTER (WHERE p = '{_RDF}type') AS subjects
FROM triples GROUP BY dump_id"""

LABELED_SUBJECTS_SQL = f"""
SELECT dump_id, count(*) FILTER (WHERE p = '{_RDFS}label') AS triples,
       count(DISTINCT s) FILTER (WHERE p = '{_RDFS}label') AS subjects
FROM triples GROUP BY dump_id"""

NAMESPACE_LINKS_SQL = f"""
SELECT dump_id, source_ns, target_ns, count(*) AS triples FROM (
  SELECT dump_id, {_ns('s')} AS source_ns, {_ns('o')} AS target_ns FROM triples
  WHERE s_kind = 'iri' AND o_kind = 'iri')
WHERE source_ns <> target_ns GROUP BY ALL"""

SUBJECT_VOCABULARIES_SQL = f"""
SELECT dump_id, {_ns('s')} AS namespace, count(*) AS triples FROM triples
WHERE s_kind = 'iri' GROUP BY ALL"""

PREDICATE_VOCABULARIES_SQL = f"""
SELECT dump_id, {_ns('p')} AS namespace, count(*) AS triples FROM triples GROUP BY ALL"""

OBJECT_VOCABULARIES_SQL = f"""
SELECT dump_id, {_ns('o')} AS namespace, count(*) AS triples FROM triples
WHERE o_kind = 'iri' GROUP BY ALL"""

CRITERIA_SQL = {
    "used_classes": USED_CLASSES_SQL,
    "class_usage_top": CLASS_USAGE_TOP_SQL,
    "classes_defined": CLASSES_DEFINED_SQL,
    "property_usage_top": PROPERTY_USAGE_TOP_SQL,
    "property_distinct_subjects": PROPERTY_DISTINCT_SUBJECTS_SQL,
    "property_distinct_objects": PROPERTY_DISTINCT_OBJECTS_SQL,
    "properties_per_subject": PROPERTIES_PER_SUBJECT_SQL,
    "properties_per_object": PROPERTIES_PER_OBJECT_SQL,
    "out_degree": OUT_DEGREE_SQL,
    "in_degree": IN_DEGREE_SQL,
    "subclass_usage": SUBCLASS_USAGE_SQL,
    "triple_count": TRIPLE_COUNT_SQL,
    "entities_mentioned": ENTITIES_MENTIONED_SQL,
    "distinct_entities": DISTINCT_ENTITIES_SQL,
    "literal_count": LITERAL_COUNT_SQL,
    "blank_subjects": BLANK_SUBJECTS_SQL,
    "blank_objects": BLANK_OBJECTS_SQL,
    "datatype_usage": DATATYPE_USAGE_SQL,
    "language_usage": LANGUAGE_USAGE_SQL,
    "typed_string_length": TYPED_STRING_LENGTH_SQL,
    "untyped_string_length": UNTYPED_STRING_LENGTH_SQL,
    "typed_subjects": TYPED_SUBJECTS_SQL,
    "labeled_subjects": LABELED_SUBJECTS_SQL,
    "same_as_count": SAME_AS_COUNT_SQL,
    "namespace_links": NAMESPACE_LINKS_SQL,
    "subject_vocabularies": SUBJECT_VOCABULARIES_SQL,
    "predicate_vocabularies": PREDICATE_VOCABULARIES_SQL,
    "object_vocabularies": OBJECT_VOCABULARIES_SQL,
}
