"""Structure and data-quality reports over triples, per dump."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import vocab as V
from ..functions.terms import lang_norm, literal_class, namespace_of, object_key, value_kind
from ..functions.typed import CHECKED_TYPES, lexical_ok, trimmed, typed_values
from .common import BY, count_if, top_k

def _TYPE():
    return F.col("p") == V.RDF_TYPE

def _LITERAL():
    return F.col("o_kind") == "literal"



def out_degree_histogram(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Number of subjects per out-degree."""
    per_s = t.groupBy(*by, "s").agg(F.count(F.lit(1)).alias("degree"))
    return per_s.groupBy(*by, "degree").agg(F.count(F.lit(1)).alias("subjects"))


def in_degree_histogram(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Number of objects (literals included) per in-degree."""
    per_o = t.groupBy(*by, object_key().alias("obj")).agg(F.count(F.lit(1)).alias("degree"))
    return per_o.groupBy(*by, "degree").agg(F.count(F.lit(1)).alias("objects"))


def top_subjects(t: DataFrame, top: int = 10, by: Sequence[str] = BY) -> DataFrame:
    counts = t.groupBy(*by, F.col("s").alias("subject")).agg(F.count(F.lit(1)).alias("triples"))
    return top_k(counts, by, "subject", "triples", top)


def top_objects(t: DataFrame, top: int = 10, by: Sequence[str] = BY) -> DataFrame:
    counts = (t.where(F.col("o_kind") == "iri").groupBy(*by, F.col("o").alias("object"))
              .agg(F.count(F.lit(1)).alias("triples")))
    return top_k(counts, by, "object", "triples", top)


def characteristic_sets(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct property sets of subjects and how many subjects share each.

    Distinct (subject, property) pairs are formed first, so a hot subject
    contributes one short list rather than all of its rows.
    """
    pairs = t.select(*by, "s", "p").distinct()
    sets = pairs.groupBy(*by, "s").agg(F.array_sort(F.collect_list("p")).alias("properties"))
    return sets.groupBy(*by, "properties").agg(F.count(F.lit(1)).alias("subjects"))


def property_cardinality(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Values per subject for each property: max, mean and single-valuedness."""
    per = (t.groupBy(*by, "p", "s").agg(F.count_distinct(object_key()).alias("values")))
    out = per.groupBy(*by, F.col("p").alias("property")).agg(
        F.count(F.lit(1)).alias("subjects"), F.max("values").alias("max_values"),
        F.avg("values").alias("mean_values"))
    return out.withColumn("single_valued", F.col("max_values") == 1)


def property_value_kinds(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return (t.groupBy(*by, F.col("p").alias("property"), value_kind().alias("value_kind"))
            .agg(F.count(F.lit(1)).alias("triples")))


def untyped_subjects(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct IRI subjects, and how many have no rdf:type statement."""
    per_s = (t.where(F.col("s_kind") == "iri").groupBy(*by, "s")
             .agg(F.max(_TYPE().cast("int")).alias("typed")))
    agg = per_s.groupBy(*by).agg(F.count(F.lit(1)).alias("subjects"),
                                 count_if(F.col("typed") == 0).alias("untyped"))
    dumps = t.select(*by).distinct()
    return dumps.join(agg, list(by), "left").select(
        *by, F.coalesce("subjects", F.lit(0)).alias("subjects"),
        F.coalesce("untyped", F.lit(0)).alias("untyped"))


def _instances(t: DataFrame, by: Sequence[str]) -> DataFrame:
    return (t.where(_TYPE() & (F.col("o_kind") == "iri"))
            .select(*by, F.col("o").alias("class"), "s").distinct())


def class_property_coverage(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Share of each class's instances that use each property."""
    keys = list(by)
    inst = _instances(t, keys)
    sizes = inst.groupBy(*keys, "class").agg(F.count(F.lit(1)).alias("n"))
    sp = t.select(*keys, "s", "p").distinct()
    used = (inst.join(sp, keys + ["s"]).groupBy(*keys, "class", F.col("p").alias("property"))
            .agg(F.count(F.lit(1)).alias("instances")))
    return (used.join(sizes, keys + ["class"])
            .select(*keys, "class", "property", "instances",
                    (F.col("instances") / F.col("n")).alias("coverage")))


def label_languages_per_class(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Instances of each class with at least one label in each language."""
    keys = list(by)
    labels = (t.where((F.col("p") == V.RDFS_LABEL) & _LITERAL())
              .select(*keys, "s", F.coalesce(lang_norm(), F.lit("")).alias("language")).distinct())
    return (_instances(t, keys).join(labels, keys + ["s"])
            .groupBy(*keys, "class", "language").agg(F.count(F.lit(1)).alias("instances")))


def literal_length_by_datatype(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    lit = t.where(_LITERAL()).select(*by, literal_class().alias("value_kind"), F.length("o").alias("len"))
    return lit.groupBy(*by, "value_kind").agg(
        F.count(F.lit(1)).alias("triples"), F.min("len").cast("long").alias("min_length"),
        F.max("len").cast("long").alias("max_length"), F.avg("len").alias("avg_length"))


def language_tag_variants(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    g = (t.where(F.col("o_lang").isNotNull()).groupBy(*by, lang_norm().alias("language"))
         .agg(F.count_distinct("o_lang").alias("spellings"), F.count(F.lit(1)).alias("triples")))
    return g.where(F.col("spellings") >= 2)


def literals_like_iris(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Plain literals whose trimmed text is an absolute http(s) address."""
    text = trimmed("o")
    cond = (_LITERAL() & F.col("o_datatype").isNull() & F.col("o_lang").isNull()
            & text.rlike(r"^(?i)https?://") & (F.instr(text, " ") == 0))
    return (t.where(cond).groupBy(*by, F.col("p").alias("property"))
            .agg(F.count(F.lit(1)).alias("triples")))


def invalid_typed_literals(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Ill-formed literals per property and checked datatype."""
    lit = t.where(_LITERAL() & F.col("o_datatype").isin(CHECKED_TYPES))
    ok = lexical_ok(trimmed("o"), F.col("o_datatype"))
    g = (lit.groupBy(*by, F.col("p").alias("property"), F.col("o_datatype").alias("datatype"))
         .agg(count_if(~ok).alias("invalid"), F.count(F.lit(1)).alias("checked")))
    return g.where(F.col("invalid") > 0)


def _iri_occurrences(t: DataFrame, by: Sequence[str]) -> DataFrame:
    return t.select(*by, F.explode(F.array(
        F.when(F.col("s_kind") == "iri", F.col("s")), F.col("p"),
        F.when(F.col("o_kind") == "iri", F.col("o")))).alias("iri")).where(F.col("iri").isNotNull())


def namespace_occurrences(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """IRI occurrences (s, p, o positions) per namespace; repeats count."""
    return (_iri_occurrences(t, by).groupBy(*by, namespace_of("iri").alias("namespace"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def namespace_usage_with_prefixes(t: DataFrame, namespaces: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    prefixes = namespaces.groupBy("namespace").agg(F.min("prefix").alias("prefix"))
    occ = namespace_occurrences(t, by)
    return occ.join(prefixes, "namespace", "left").select(*by, "namespace", "prefix", "occurrences")


def unregistered_namespaces(t: DataFrame, namespaces: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    known = namespaces.select("namespace").distinct()
    return (namespace_occurrences(t, by).join(known, "namespace", "left_anti")
            .select(*by, "namespace", "occurrences"))


def dangling_links(t: DataFrame, dumps: DataFrame) -> DataFrame:
    """IRIs in a dump's own namespace that are linked to but never described."""
    base = dumps.select("dump_id", "base_iri")
    links = (t.where(F.col("o_kind") == "iri").select("dump_id", "o")
             .join(base, "dump_id").where(F.startswith(F.col("o"), F.col("base_iri")))
             .groupBy("dump_id", F.col("o").alias("iri")).agg(F.count(F.lit(1)).alias("links")))
    described = t.select("dump_id", F.col("s").alias("iri")).distinct()
    return links.join(described, ["dump_id", "iri"], "left_anti")


def match_triples(t: DataFrame, s: str | None = None, p: str | None = None, o: str | None = None,
                  s_kind: str | None = None, o_kind: str | None = None,
                  datatype: str | None = None, lang: str | None = None) -> DataFrame:
    """Rows matching every given constant; the language ignores letter case."""
    cond = F.lit(True)
    for col, val in (("s", s), ("p", p), ("o", o), ("s_kind", s_kind), ("o_kind", o_kind),
                     ("o_datatype", datatype)):
        if val is not None:
            cond = cond & (F.col(col) == F.lit(val))
    if lang is not None:
        cond = cond & (F.lower(F.col("o_lang")) == F.lit(lang.lower()))
    return t.where(cond)


def term_namespaces(t: DataFrame) -> DataFrame:
    return t.select("triple_id",
                    F.when(F.col("s_kind") == "iri", namespace_of("s")).alias("s_ns"),
                    namespace_of("p").alias("p_ns"),
                    F.when(F.col("o_kind") == "iri", namespace_of("o")).alias("o_ns"))


TRIPLE_KEY = ["dump_id", "s", "s_kind", "p", "o", "o_kind", "o_datatype", "o_lang"]


def normalized(t: DataFrame) -> DataFrame:
    """Triple identity columns with the language tag lower-cased."""
    return t.select("dump_id", "s", "s_kind", "p", "o", "o_kind", "o_datatype",
                    lang_norm().alias("o_lang"))


def distinct_triples(t: DataFrame) -> DataFrame:
    """Every distinct triple once per dump, with how many rows loaded it."""
    return normalized(t).groupBy(*TRIPLE_KEY).agg(F.count(F.lit(1)).alias("copies"))


def typed_literal_values(t: DataFrame) -> DataFrame:
    return typed_values(t.where(_LITERAL())).select("triple_id", "o_number", "o_time")


def links_between_dumps(t: DataFrame, dumps: DataFrame, predicate: str = V.OWL_SAMEAS) -> DataFrame:
    """Links of one predicate per ordered pair of dumps: statements and distinct links.

    The target is the dump whose base IRI the object starts with; the longest one
    wins, then the smallest id.  Objects are cut to each length that a base IRI
    has, so the match is a join on equal text.
    """
    base = (dumps.where("base_iri is not null").groupBy("base_iri").agg(F.min("dump_id").alias("target_dump_id")))
    lengths = base.agg(F.array_sort(F.collect_set(F.length("base_iri"))).alias("v")).first()["v"]
    links = (t.where((F.col("p") == predicate) & (F.col("s_kind") == "iri") & (F.col("o_kind") == "iri"))
             .groupBy("dump_id", "s", "o").agg(F.count(F.lit(1)).alias("n")))
    cut = links.withColumn("size", F.explode(F.lit(lengths).cast("array<int>"))).withColumn(
        "base_iri", F.substring("o", F.lit(1), F.col("size")))
    best = cut.join(base, "base_iri").groupBy("dump_id", "s", "o", "n").agg(
        F.max_by("target_dump_id", F.length("base_iri")).alias("target_dump_id"))
    return (best.where("dump_id != target_dump_id").groupBy("dump_id", "target_dump_id")
            .agg(F.sum("n").alias("triples"), F.count(F.lit(1)).alias("links")))
