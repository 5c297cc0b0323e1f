"""DuckDB SQL stating the nation and customer row mapping."""

_D = "http://example.org/data/"
_V = "http://example.org/vocab#"
_T = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
_DEC = "http://www.w3.org/2001/XMLSchema#decimal"

ROWS_TO_TRIPLES_SQL = f"""
WITH n AS (SELECT '{_D}nation/' || n_nationkey AS s, * FROM nation),
     c AS (SELECT '{_D}customer/' || c_custkey AS s, * FROM customer),
     cells AS (
  SELECT s, '{_T}' AS p, '{_V}Nation' AS o, 'iri' AS o_kind, NULL AS o_datatype FROM n
  UNION ALL SELECT s, '{_V}n_name', n_name, 'literal', NULL FROM n
  UNION ALL SELECT s, '{_V}n_regionkey', '{_D}region/' || n_regionkey, 'iri', NULL FROM n
  UNION ALL SELECT s, '{_T}', '{_V}Customer', 'iri', NULL FROM c
  UNION ALL SELECT s, '{_V}c_name', c_name, 'literal', NULL FROM c
  UNION ALL SELECT s, '{_V}c_nationkey', '{_D}nation/' || c_nationkey, 'iri', NULL FROM c
  UNION ALL SELECT s, '{_V}c_acctbal', CAST(CAST(c_acctbal AS DECIMAL(18,2)) AS VARCHAR), 'literal', '{_DEC}' FROM c
  UNION ALL SELECT s, '{_V}c_mktsegment', c_mktsegment, 'literal', NULL FROM c)
SELECT s, 'iri' AS s_kind, p, o, o_kind, CAST(o_datatype AS VARCHAR) AS o_datatype,
       CAST(NULL AS VARCHAR) AS o_lang
FROM cells WHERE o IS NOT NULL"""
