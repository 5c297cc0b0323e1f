"""DuckDB SQL stating the structure and quality reports over the catalog views."""

from .criteria_sql import _NS, _RDF, _RDFS

_OBJ = "o_kind, o, o_datatype, lower(o_lang)"


def _ns(x: str) -> str:
    return _NS.format(x=x)


OUT_DEGREE_HISTOGRAM_SQL = """
SELECT dump_id, degree, count(*) AS subjects FROM (
  SELECT dump_id, s, count(*) AS degree FROM triples GROUP BY dump_id, s) GROUP BY ALL"""

IN_DEGREE_HISTOGRAM_SQL = f"""
SELECT dump_id, degree, count(*) AS objects FROM (
  SELECT dump_id, count(*) AS degree FROM triples GROUP BY dump_id, {_OBJ}) GROUP BY ALL"""

TOP_SUBJECTS_SQL = """
SELECT dump_id, subject, triples, CAST(rank AS INTEGER) AS rank FROM (
  SELECT dump_id, s AS subject, count(*) AS triples,
         row_number() OVER (PARTITION BY dump_id ORDER BY count(*) DESC, s) AS rank
  FROM triples GROUP BY dump_id, s) WHERE rank <= 10"""

TOP_OBJECTS_SQL = """
SELECT dump_id, object, triples, CAST(rank AS INTEGER) AS rank FROM (
  SELECT dump_id, o AS object, count(*) AS triples,
         row_number() OVER (PARTITION BY dump_id ORDER BY count(*) DESC, o) AS rank
  FROM triples WHERE o_kind = 'iri' GROUP BY dump_id, o) WHERE rank <= 10"""

CHARACTERISTIC_SETS_SQL = """
SELECT dump_id, properties, count(*) AS subjects FROM (
  SELECT dump_id, s, list_sort(list(DISTINCT p)) AS properties FROM triples GROUP BY dump_id, s)
GROUP BY ALL"""

PROPERTY_CARDINALITY_SQL = f"""
SELECT dump_id, p AS property, count(*) AS subjects, max(v) AS max_values, avg(v) AS mean_values,
       max(v) = 1 AS single_valued
FROM (SELECT dump_id, p, s, count(DISTINCT ({_OBJ})) AS v FROM triples GROUP BY dump_id, p, s)
GROUP BY dump_id, p"""

PROPERTY_VALUE_KINDS_SQL = """
SELECT dump_id, p AS property,
       CASE WHEN o_kind <> 'literal' THEN o_kind
            WHEN o_lang IS NOT NULL THEN '@lang'
            WHEN o_datatype IS NOT NULL THEN o_datatype ELSE 'plain' END AS value_kind,
       count(*) AS triples
FROM triples GROUP BY ALL"""

UNTYPED_SUBJECTS_SQL = f"""
SELECT d.dump_id, CAST(coalesce(count(x.s), 0) AS BIGINT) AS subjects,
       CAST(coalesce(count(x.s) FILTER (WHERE NOT x.typed), 0) AS BIGINT) AS untyped
FROM (SELECT DISTINCT dump_id FROM triples) d
LEFT JOIN (SELECT dump_id, s, bool_or(p = '{_RDF}type') AS typed FROM triples
           WHERE s_kind = 'iri' GROUP BY dump_id, s) x USING (dump_id)
GROUP BY d.dump_id"""

_INSTANCES = f"SELECT DISTINCT dump_id, o AS class, s FROM triples WHERE p = '{_RDF}type' AND o_kind = 'iri'"

CLASS_PROPERTY_COVERAGE_SQL = f"""
WITH inst AS ({_INSTANCES}),
     n AS (SELECT dump_id, class, count(*) AS n FROM inst GROUP BY ALL),
     sp AS (SELECT DISTINCT dump_id, s, p FROM triples),
     used AS (SELECT i.dump_id, i.class, sp.p AS property, count(*) AS instances
              FROM inst i JOIN sp ON i.dump_id = sp.dump_id AND i.s = sp.s GROUP BY ALL)
SELECT used.dump_id, used.class, property, instances, instances / n AS coverage
FROM used JOIN n ON used.dump_id = n.dump_id AND used.class = n.class"""

LABEL_LANGUAGES_PER_CLASS_SQL = f"""
WITH inst AS ({_INSTANCES}),
     lab AS (SELECT DISTINCT dump_id, s, coalesce(lower(o_lang), '') AS language FROM triples
             WHERE p = '{_RDFS}label' AND o_kind = 'literal')
SELECT i.dump_id, i.class, l.language, count(*) AS instances
FROM inst i JOIN lab l ON i.dump_id = l.dump_id AND i.s = l.s GROUP BY ALL"""

LITERAL_LENGTH_BY_DATATYPE_SQL = """
SELECT dump_id,
       CASE WHEN o_datatype IS NOT NULL THEN o_datatype
            WHEN o_lang IS NOT NULL THEN '@' || lower(o_lang) ELSE 'plain' END AS value_kind,
       count(*) AS triples, CAST(min(length(o)) AS BIGINT) AS min_length,
       CAST(max(length(o)) AS BIGINT) AS max_length, avg(length(o)) AS avg_length
FROM triples WHERE o_kind = 'literal' GROUP BY ALL"""

LANGUAGE_TAG_VARIANTS_SQL = """
SELECT dump_id, lower(o_lang) AS language, count(DISTINCT o_lang) AS spellings, count(*) AS triples
FROM triples WHERE o_lang IS NOT NULL GROUP BY ALL HAVING count(DISTINCT o_lang) >= 2"""

LITERALS_LIKE_IRIS_SQL = """
SELECT dump_id, p AS property, count(*) AS triples FROM triples
WHERE o_kind = 'literal' AND o_datatype IS NULL AND o_lang IS NULL
  AND regexp_matches(trim(o, ' \t\n\r'), '^(?i)https?://') AND NOT contains(trim(o, ' \t\n\r'), ' ')
GROUP BY ALL"""

_OCC = f"""
SELECT dump_id, {_ns('iri')} AS namespace, count(*) AS occurrences FROM (
  SELECT dump_id, s AS iri FROM triples WHERE s_kind = 'iri'
  UNION ALL SELECT dump_id, p FROM triples
  UNION ALL SELECT dump_id, o FROM triples WHERE o_kind = 'iri') GROUP BY ALL"""

NAMESPACE_USAGE_WITH_PREFIXES_SQL = f"""
SELECT o.dump_id, o.namespace, n.prefix, o.occurrences FROM ({_OCC}) o
LEFT JOIN (SELECT namespace, min(prefix) AS prefix FROM namespaces GROUP BY namespace) n
  ON o.namespace = n.namespace"""

UNREGISTERED_NAMESPACES_SQL = f"""
SELECT dump_id, namespace, occurrences FROM ({_OCC}) o
WHERE namespace NOT IN (SELECT namespace FROM namespaces)"""

DANGLING_LINKS_SQL = """
SELECT t.dump_id, t.o AS iri, count(*) AS links FROM triples t JOIN dumps d ON t.dump_id = d.dump_id
WHERE t.o_kind = 'iri' AND starts_with(t.o, d.base_iri)
  AND NOT EXISTS (SELECT 1 FROM triples x WHERE x.dump_id = t.dump_id AND x.s = t.o)
GROUP BY ALL"""

MATCH_TRIPLES_SQL = f"""
SELECT * FROM triples WHERE p = '{_RDFS}label' AND lower(o_lang) = 'de'"""

TERM_NAMESPACES_SQL = f"""
SELECT triple_id, CASE WHEN s_kind = 'iri' THEN {_ns('s')} END AS s_ns, {_ns('p')} AS p_ns,
       CASE WHEN o_kind = 'iri' THEN {_ns('o')} END AS o_ns FROM triples"""

DISTINCT_TRIPLES_SQL = """
SELECT dump_id, s, s_kind, p, o, o_kind, o_datatype, lower(o_lang) AS o_lang, count(*) AS copies
FROM triples GROUP BY ALL"""

VOID_SUMMARY_SQL = f"""
SELECT dump_id, count(*) AS triples, count(DISTINCT s) FILTER (WHERE s_kind = 'iri') AS entities,
       count(DISTINCT o) FILTER (WHERE p = '{_RDF}type' AND o_kind = 'iri') AS classes,
       count(DISTINCT p) AS properties, count(DISTINCT s) AS distinct_subjects,
       count(DISTINCT ({_OBJ})) AS distinct_objects
FROM triples GROUP BY dump_id"""

VOID_CLASS_PARTITIONS_SQL = f"""
SELECT dump_id, o AS class, count(DISTINCT s) AS entities FROM triples
WHERE p = '{_RDF}type' AND o_kind = 'iri' GROUP BY ALL"""

VOID_CLASS_PROPERTY_PARTITIONS_SQL = f"""
WITH inst AS (SELECT DISTINCT dump_id, s, o AS class FROM triples
              WHERE p = '{_RDF}type' AND o_kind = 'iri'),
     sp AS (SELECT dump_id, s, p, count(*) AS n FROM triples GROUP BY ALL)
SELECT inst.dump_id, class, p AS property, sum(n) AS triples, count(*) AS distinct_subjects
FROM inst JOIN sp ON inst.dump_id = sp.dump_id AND inst.s = sp.s GROUP BY ALL"""

VOID_PROPERTY_PARTITIONS_SQL = f"""
SELECT dump_id, p AS property, count(*) AS triples, count(DISTINCT s) AS distinct_subjects,
       count(DISTINCT ({_OBJ})) AS distinct_objects FROM triples GROUP BY ALL"""

VOID_VOCABULARIES_SQL = f"""
SELECT DISTINCT dump_id, {_ns('p')} AS vocabulary FROM triples
UNION
SELECT DISTINCT dump_id, {_ns('o')} FROM triples WHERE p = '{_RDF}type' AND o_kind = 'iri'"""

VOID_LINKSETS_SQL = """
WITH hits AS (
  SELECT t.dump_id, t.p, t.o, d.dump_id AS target_dump_id,
         row_number() OVER (PARTITION BY t.triple_id ORDER BY length(d.base_iri) DESC) AS r
  FROM triples t JOIN dumps d ON starts_with(t.o, d.base_iri) WHERE t.o_kind = 'iri')
SELECT dump_id, target_dump_id, p AS property, count(*) AS triples FROM hits
WHERE r = 1 AND target_dump_id <> dump_id GROUP BY ALL"""

STRUCTURE_SQL = {
    "out_degree_histogram": OUT_DEGREE_HISTOGRAM_SQL,
    "in_degree_histogram": IN_DEGREE_HISTOGRAM_SQL,
    "top_subjects": TOP_SUBJECTS_SQL,
    "top_objects": TOP_OBJECTS_SQL,
    "characteristic_sets": CHARACTERISTIC_SETS_SQL,
    "property_cardinality": PROPERTY_CARDINALITY_SQL,
    "property_value_kinds": PROPERTY_VALUE_KINDS_SQL,
    "untyped_subjects": UNTYPED_SUBJECTS_SQL,
    "class_property_coverage": CLASS_PROPERTY_COVERAGE_SQL,
    "label_languages_per_class": LABEL_LANGUAGES_PER_CLASS_SQL,
    "literal_length_by_datatype": LITERAL_LENGTH_BY_DATATYPE_SQL,
    "language_tag_variants": LANGUAGE_TAG_VARIANTS_SQL,
    "literals_like_iris": LITERALS_LIKE_IRIS_SQL,
    "namespace_usage_with_prefixes": NAMESPACE_USAGE_WITH_PREFIXES_SQL,
    "unregistered_namespaces": UNREGISTERED_NAMESPACES_SQL,
    "dangling_links": DANGLING_LINKS_SQL,
    "match_triples": MATCH_TRIPLES_SQL,
    "term_namespaces": TERM_NAMESPACES_SQL,
    "distinct_triples": DISTINCT_TRIPLES_SQL,
    "void_summary": VOID_SUMMARY_SQL,
    "void_class_partitions": VOID_CLASS_PARTITIONS_SQL,
    "void_property_partitions": VOID_PROPERTY_PARTITIONS_SQL,
    "void_class_property_partitions": VOID_CLASS_PROPERTY_PARTITIONS_SQL,
    "void_vocabularies": VOID_VOCABULARIES_SQL,
    "void_linksets": VOID_LINKSETS_SQL,
}

DUPLICATE_LINES_SQL = """
SELECT file_name, line, count(*) AS copies, min(line_no) AS first_line_no FROM nt_lines
WHERE trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
GROUP BY file_name, line HAVING count(*) > 1"""

STRUCTURE_SQL["duplicate_lines"] = DUPLICATE_LINES_SQL
