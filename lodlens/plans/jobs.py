"""Table-level jobs: each reads the catalog tables from a folder and returns
one result DataFrame.  These are the entry points a scheduler calls; the
logic lives in the operators they compose.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``{name}.parquet`` (see :mod:`lodlens.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import vocab as V
from ..operators import approx as A
from ..operators import changes as CH
from ..operators import criteria as C
from ..operators import graph as G
from ..operators import hierarchy as H
from ..operators import keys as K
from ..operators import lines as L
from ..operators import linking as LK
from ..operators import patterns as PT
from ..operators import search as SE
from ..operators import structure as S
from ..operators import tables as TB
from ..operators import triangles as TR
from ..operators import validation as VA
from ..session import cut_lineage, scratch_path
from ..sources import files as IO
from ..sources import mapping as M
from ..sources import tables as T
from . import incremental as IN
from . import profile as P
from . import void as VD


#: The vocabulary that all dumps of the catalog share.
CORE = "http://vocab.example.org/core#"


def _t(spark, folder):
    return T.triples(spark, folder)


# --- the 32 criteria ---------------------------------------------------------
def used_classes(spark: SparkSession, folder: str) -> DataFrame:
    return C.used_classes(_t(spark, folder))


def class_usage_top(spark, folder):
    return C.class_usage_top(_t(spark, folder))


def classes_defined(spark, folder):
    return C.classes_defined(_t(spark, folder))


def class_hierarchy_depth(spark, folder):
    return H.class_hierarchy_depth(_t(spark, folder))


def property_usage_top(spark, folder):
    return C.property_usage_top(_t(spark, folder))


def property_distinct_subjects(spark, folder):
    return C.property_distinct_subjects(_t(spark, folder))


def property_distinct_objects(spark, folder):
    return C.property_distinct_objects(_t(spark, folder))


def properties_per_subject(spark, folder):
    return C.properties_per_subject(_t(spark, folder))


def properties_per_object(spark, folder):
    return C.properties_per_object(_t(spark, folder))


def out_degree(spark, folder):
    return C.out_degree(_t(spark, folder))


def in_degree(spark, folder):
    return C.in_degree(_t(spark, folder))


def property_hierarchy_depth(spark, folder):
    return H.property_hierarchy_depth(_t(spark, folder))


def subclass_usage(spark, folder):
    return C.subclass_usage(_t(spark, folder))


def triple_count(spark, folder):
    return C.triple_count(_t(spark, folder))


def entities_mentioned(spark, folder):
    return C.entities_mentioned(_t(spark, folder))


def distinct_entities(spark, folder):
    return C.distinct_entities(_t(spark, folder))


def literal_count(spark, folder):
    return C.literal_count(_t(spark, folder))


def blank_subjects(spark, folder):
    return C.blank_subjects(_t(spark, folder))


def blank_objects(spark, folder):
    return C.blank_objects(_t(spark, folder))


def datatype_usage(spark, folder):
    return C.datatype_usage(_t(spark, folder))


def language_usage(spark, folder):
    return C.language_usage(_t(spark, folder))


def typed_string_length(spark, folder):
    return C.typed_string_length(_t(spark, folder))


def untyped_string_length(spark, folder):
    return C.untyped_string_length(_t(spark, folder))


def typed_subjects(spark, folder):
    return C.typed_subjects(_t(spark, folder))


def labeled_subjects(spark, folder):
    return C.labeled_subjects(_t(spark, folder))


def same_as_count(spark, folder):
    return C.same_as_count(_t(spark, folder))


def namespace_links(spark, folder):
    return C.namespace_links(_t(spark, folder))


def max_per_property(spark, folder):
    return C.max_per_property(_t(spark, folder))


def avg_per_property(spark, folder):
    return C.avg_per_property(_t(spark, folder))


def time_range_per_property(spark, folder):
    return C.time_range_per_property(_t(spark, folder))


def subject_vocabularies(spark, folder):
    return C.subject_vocabularies(_t(spark, folder))


def predicate_vocabularies(spark, folder):
    return C.predicate_vocabularies(_t(spark, folder))


def object_vocabularies(spark, folder):
    return C.object_vocabularies(_t(spark, folder))


# --- combined profile and VoID ------------------------------------------------
def profile_all_criteria(spark, folder):
    """All 32 criteria of every dump as one long table, written by dump and read back."""
    table, out = P.profile_table(_t(spark, folder)), scratch_path(spark, "profile")
    P.write_profile(table, out)
    return spark.read.schema(table.schema).parquet(out).select(table.columns)


def incremental_profile(spark, folder, root=None):
    """All 32 criteria of the dumps delivered as lines, from one stored summary per source file.

    With the ``root`` of an earlier run, only files that came since are read.
    """
    root = root or scratch_path(spark, "summaries")
    IN.summarize_files(T.nt_lines(spark, folder), root)
    return P.filled(IN.profile_from_summaries(spark, root))


def void_summary(spark, folder):
    return VD.void_summary(_t(spark, folder))


def void_class_partitions(spark, folder):
    return VD.void_class_partitions(_t(spark, folder))


def void_property_partitions(spark, folder):
    return VD.void_property_partitions(_t(spark, folder))


def void_class_property_partitions(spark, folder):
    return VD.void_class_property_partitions(_t(spark, folder))


def void_vocabularies(spark, folder):
    return VD.void_vocabularies(_t(spark, folder))


def void_linksets(spark, folder):
    return VD.void_linksets(_t(spark, folder), T.dumps(spark, folder))


DESCRIPTION_BASE = "http://example.org/void/"


def write_void(spark, folder):
    """Describe every loaded dump in VoID, write it, and read the files back."""
    dumps = T.dumps(spark, folder)
    t = _t(spark, folder)
    out = scratch_path(spark, "void")
    VD.write_void(VD.void_triples(t, dumps, DESCRIPTION_BASE), dumps, out)
    return IO.read_dump_files(spark, out)


def profile_dump_to_void(spark, folder):
    """The whole job for dumps delivered as raw lines.

    Parses every line once and writes the triples table (and the quarantine),
    then profiles the written columnar table and writes its VoID description.
    """
    dumps = T.dumps(spark, folder)
    root = scratch_path(spark, "void-lines")
    L.load_lines(T.nt_lines(spark, folder), root + "/triples", root + "/quarantine", on_error="drop")
    t = L.read_triples(spark, root + "/triples")
    VD.write_void(VD.void_triples(t, dumps, DESCRIPTION_BASE), dumps, root + "/void")
    return IO.read_dump_files(spark, root + "/void")


# --- loading raw lines --------------------------------------------------------
def load_ntriples(spark, folder, on_error="drop"):
    """Parse every raw line, write the triples table and the quarantine, read the table back."""
    root = scratch_path(spark, "load")
    L.load_lines(T.nt_lines(spark, folder), root + "/triples", root + "/quarantine", on_error=on_error)
    return L.read_triples(spark, root + "/triples")


def decode_terms(spark, folder):
    """Every escaped term of the raw lines beside its real text."""
    return L.escaped_terms(T.nt_lines(spark, folder))


def rejected_lines(spark, folder):
    return L.rejected_lines(T.nt_lines(spark, folder))


def file_line_summary(spark, folder):
    return L.file_line_summary(T.nt_lines(spark, folder))


def duplicate_lines(spark, folder):
    return L.duplicate_lines(T.nt_lines(spark, folder))


def raw_dump_summary(spark, folder):
    return L.raw_dump_summary(T.nt_lines(spark, folder))


def dataset_catalog(spark, folder):
    return L.dataset_catalog(T.dumps(spark, folder), T.nt_lines(spark, folder), _t(spark, folder))


def write_ntriples(spark, folder):
    """Write every dump as N-Triples text (one folder per dump); return the lines."""
    t = _t(spark, folder)
    IO.write_ntriples(t, scratch_path(spark, "ntriples"))
    return IO.ntriples_lines(t)


def rows_to_triples(spark, folder):
    return M.rows_to_triples(T.read_table(spark, folder, "nation"), T.read_table(spark, folder, "customer"))


# --- structure and quality ----------------------------------------------------
def out_degree_histogram(spark, folder):
    return S.out_degree_histogram(_t(spark, folder))


def in_degree_histogram(spark, folder):
    return S.in_degree_histogram(_t(spark, folder))


def top_subjects(spark, folder):
    return S.top_subjects(_t(spark, folder))


def top_objects(spark, folder):
    return S.top_objects(_t(spark, folder))


def characteristic_sets(spark, folder):
    return S.characteristic_sets(_t(spark, folder))


def property_cardinality(spark, folder):
    return S.property_cardinality(_t(spark, folder))


def property_value_kinds(spark, folder):
    return S.property_value_kinds(_t(spark, folder))


def untyped_subjects(spark, folder):
    return S.untyped_subjects(_t(spark, folder))


def class_property_coverage(spark, folder):
    return S.class_property_coverage(_t(spark, folder))


def label_languages_per_class(spark, folder):
    return S.label_languages_per_class(_t(spark, folder))


def literal_length_by_datatype(spark, folder):
    return S.literal_length_by_datatype(_t(spark, folder))


def language_tag_variants(spark, folder):
    return S.language_tag_variants(_t(spark, folder))


def literals_like_iris(spark, folder):
    return S.literals_like_iris(_t(spark, folder))


def invalid_typed_literals(spark, folder):
    return S.invalid_typed_literals(_t(spark, folder))


def namespace_usage_with_prefixes(spark, folder):
    return S.namespace_usage_with_prefixes(_t(spark, folder), T.namespaces(spark, folder))


def unregistered_namespaces(spark, folder):
    return S.unregistered_namespaces(_t(spark, folder), T.namespaces(spark, folder))


def dangling_links(spark, folder):
    return S.dangling_links(_t(spark, folder), T.dumps(spark, folder))


def match_triples(spark, folder):
    """German labels: rdfs:label rows whose language tag is 'de' in any case."""
    return S.match_triples(_t(spark, folder), p=V.RDFS_LABEL, lang="de")


def term_namespaces(spark, folder):
    return S.term_namespaces(_t(spark, folder))


def distinct_triples(spark, folder):
    return S.distinct_triples(_t(spark, folder))


def typed_literal_values(spark, folder):
    return S.typed_literal_values(_t(spark, folder))


# --- hierarchies and graphs ---------------------------------------------------
def class_levels(spark, folder):
    return H.class_levels(_t(spark, folder))


def hierarchy_cycles(spark, folder):
    return H.hierarchy_cycles(_t(spark, folder))


def class_closure_instances(spark, folder):
    return H.class_closure_instances(_t(spark, folder))


def property_closure_usage(spark, folder):
    return H.property_closure_usage(_t(spark, folder))


def sameas_clusters(spark, folder):
    return G.sameas_clusters(_t(spark, folder))


def link_components(spark, folder):
    return G.link_components(_t(spark, folder))


def link_triangles(spark, folder):
    return TR.link_triangles(_t(spark, folder))


#: Searches that join several statements, by name; each variable is a result column.
SEARCHES = {
    "star": [("?a", V.RDF_TYPE, "?b"), ("?a", CORE + "homepage", "?c"), ("?a", CORE + "address", "?d")],
    "class": [("?a", CORE + "related", "?b"), ("?a", V.RDF_TYPE, "?c"), ("?b", V.RDF_TYPE, "?c")],
    "parts": [("?c", CORE + "hasPart", "?a"), ("?c", CORE + "hasPart", "?b"), ("?a", CORE + "related", "?b")],
}


def search_graph(spark, folder):
    """The texts that answer each of ``SEARCHES``, over loaded and curated triples."""
    t, parts = _all_triples(spark, folder), []
    matches = PT.match_patterns(t, [p for patterns in SEARCHES.values() for p in patterns])
    for name, patterns in SEARCHES.items():
        found = PT.search_graph(t, patterns, matches)
        texts = [(F.col(c)["text"] if c in found.columns else F.lit(None)).cast("string").alias(c) for c in "abcd"]
        parts.append(found.select(F.lit(name).alias("search"), "dump_id", *texts).distinct())
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def entity_pagerank(spark, folder):
    return G.entity_pagerank(_t(spark, folder))


# --- approximate --------------------------------------------------------------
def approx_distinct_entities(spark, folder):
    return A.approx_distinct_entities(_t(spark, folder))


def approx_property_distinct_objects(spark, folder):
    return A.approx_property_distinct_objects(_t(spark, folder))


def approx_heavy_subjects(spark, folder):
    return A.approx_heavy_subjects(_t(spark, folder))


def approx_literal_length_quantiles(spark, folder):
    return A.approx_literal_length_quantiles(_t(spark, folder))


def sample_triples(spark, folder):
    return A.sample_triples(_t(spark, folder))


def approx_property_usage_from_sample(spark, folder):
    return A.approx_property_usage_from_sample(_t(spark, folder))


# --- change feed (batch) ------------------------------------------------------
def apply_changesets(spark, folder, root=None):
    """Current triples per dump after the change feed; ``root`` continues an earlier run."""
    return CH.update_current(_t(spark, folder), T.changesets(spark, folder), root or scratch_path(spark, "current-triples"))


def triple_history(spark, folder):
    """Every period in which a triple was present, written and read back, to restore past states."""
    history = CH.triple_history(_t(spark, folder), T.changesets(spark, folder))
    out = scratch_path(spark, "triple-history")
    history.write.partitionBy("dump_id").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(history.columns)


def merge_linked_dumps(spark, folder):
    """Loaded and curated triples as one graph, written and read back."""
    t = _t(spark, folder)
    merged = G.merge_linked(t.unionByName(T.read_table(spark, folder, "curated_triples").select(t.columns)))
    out = scratch_path(spark, "merged-graph")
    merged.write.parquet(out)
    return spark.read.parquet(out)


def _all_triples(spark, folder):
    """Loaded and curated triples, taken together."""
    t = _t(spark, folder)
    return t.unionByName(T.read_table(spark, folder, "curated_triples").select(t.columns))


def suggest_sameas_links(spark, folder):
    """Curated records of different dumps that seem to describe the same thing but aren't linked."""
    return LK.suggest_links(T.read_table(spark, folder, "curated_triples"),
                            labels=[V.RDFS_LABEL], codes=[CORE + "code"], dates=[CORE + "date"])


def entity_search_index(spark, folder):
    """Write the keyword index of all triples and read it back."""
    out = scratch_path(spark, "search-index")
    SE.write_search_index(SE.search_index(_all_triples(spark, folder)), out)
    return SE.read_search_index(spark, out).drop("shard")


def class_tables(spark, folder):
    """Write one table per class and dump of all triples; return their filled cells."""
    out = scratch_path(spark, "class-tables")
    TB.write_class_tables(_all_triples(spark, folder), out)
    return TB.table_cells(spark, out)


def discover_keys(spark, folder):
    """Minimal keys of every class in the loaded and curated triples."""
    return K.discover_keys(_all_triples(spark, folder))


#: What every publisher's instances should keep to.
RULES = [
    VA.Rule("required", V.RDFS_LABEL, "required"), VA.Rule("single", CORE + "code", "single"),
    VA.Rule("language", V.RDFS_LABEL, "language"), VA.Rule("date", CORE + "date", "date"),
    VA.Rule("described", CORE + "related", "described"),
]


def validate_dumps(spark, folder):
    """Every violation of ``RULES`` in the loaded and curated triples."""
    return VA.violations(_all_triples(spark, folder), RULES)


def release_diff(spark, folder):
    return CH.release_diff(_t(spark, folder), T.changesets(spark, folder))


def profile_after_changes(spark, folder):
    t = _t(spark, folder)
    return CH.current_profile(t, CH.apply_changes(t, T.changesets(spark, folder)))


def profile_diff_after_changes(spark, folder):
    """The 32 criteria of each dump's loaded triple set against its current state.

    Both sides are triple sets (a repeated row counts once), so every cell
    that differs was changed by the feed.
    """
    t = _t(spark, folder)
    # Both triple sets are stored once, so each profile pass scans a table
    # instead of re-running the change application.
    current = cut_lineage(CH.apply_changes(t, T.changesets(spark, folder)))
    loaded = cut_lineage(S.normalized(t).distinct())
    return P.profile_diff(P.profile_table(loaded), P.profile_table(current))


def changeset_lag(spark, folder):
    return CH.changeset_lag(T.changesets(spark, folder))


def late_changes(spark, folder):
    return CH.late_changes(T.changesets(spark, folder))


def duplicate_deliveries(spark, folder):
    return CH.duplicate_deliveries(T.changesets(spark, folder))


def rejected_changes(spark, folder):
    return CH.rejected_changes(T.changesets(spark, folder))


# --- streaming ----------------------------------------------------------------
def _stream_of(spark, folder, table, max_files=None):
    from ..streaming.feeds import file_stream
    schema = T.read_table(spark, folder, table).schema
    # As a pattern, the path may name one file as well as a folder of files.
    return file_stream(spark, f"{folder.rstrip('/')}/{table}.parque[t]", schema, None, max_files)


def stream_ingest_lines(spark, folder, root=None):
    """Ingest raw lines as a stream into a parsed triples table and read it back.

    With the ``root`` of an earlier run, only files that came since are read.
    """
    from ..streaming.feeds import ingest_lines
    root = root or scratch_path(spark, "ingest")
    ingest_lines(_stream_of(spark, folder, "nt_lines"), root + "/triples", root + "/quarantine",
                 root + "/checkpoint")
    return L.read_triples(spark, root + "/triples")


def stream_apply_changesets(spark, folder, root=None):
    """Current triples after the change feed, read as a stream; ``root`` resumes an earlier run."""
    from ..streaming.feeds import track_changes
    root = root or scratch_path(spark, "changes")
    track_changes(_stream_of(spark, folder, "changesets"), _t(spark, folder), root)
    return CH.current_triples(spark, root)


def stream_property_usage(spark, folder, root=None):
    """Triples per property after the change feed, as kept up to date by the stream."""
    from ..streaming.feeds import track_changes, tracked_property_usage
    root = root or scratch_path(spark, "changes")
    track_changes(_stream_of(spark, folder, "changesets"), _t(spark, folder), root)
    return tracked_property_usage(spark, root)


def changes_per_hour(spark, folder, root=None):
    """Adds and deletes per dump and publication hour, counted as a stream."""
    from ..streaming.feeds import hourly_changes, hourly_counts
    root = root or scratch_path(spark, "hourly")
    hourly_changes(_stream_of(spark, folder, "changesets"), root)
    return hourly_counts(spark, root)


def predict_missing_types(spark, folder):
    """A class for every untyped subject of the loaded and the curated triples, taken together."""
    from ..operators.predict import predict_missing_types as run
    t = _t(spark, folder)
    return run(t.unionByName(T.read_table(spark, folder, "curated_triples").select(t.columns)))


def sameas_links_between_dumps(spark, folder):
    """owl:sameAs links from each dump to each other one, over loaded triples and raw lines."""
    parsed = L.classify_lines(T.nt_lines(spark, folder)).where("status = 'statement'")
    columns = ["dump_id", *L.TRIPLE_COLUMNS]
    return S.links_between_dumps(_t(spark, folder).select(columns).unionByName(parsed.select(columns)),
                                 T.dumps(spark, folder))
