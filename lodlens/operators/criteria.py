"""The 32 dataset statistics, per dump.

Each statistic is a function ``f(t, by=("dump_id",)) -> DataFrame`` over a
triples DataFrame (columns s, s_kind, p, o, o_kind, o_datatype, o_lang plus
the grouping columns).  Repeated rows count each time.  Several statistics
are projections of one shared pass (per-dump scalars, per-subject,
per-object, per-property); when only some columns of a pass are selected,
Catalyst prunes the unused aggregates, so the standalone statistics cost no
more than a dedicated query while the combined profile computes each pass
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab as V
from ..functions.terms import lang_norm, namespace_of, object_key
from ..functions.typed import mean_time, typed_values
from .common import BY, count_if, top_k

def _TYPE():
    return F.col("p") == V.RDF_TYPE

def _O_IRI():
    return F.col("o_kind") == "iri"

def _S_IRI():
    return F.col("s_kind") == "iri"

def _LITERAL():
    return F.col("o_kind") == "literal"



# ---------------------------------------------------------------- shared passes

def triple_counts() -> dict[str, Column]:
    """Conditional counts per dump, by name."""
    return {
        "triples": F.count(F.lit(1)), "iri_subjects": count_if(_S_IRI()), "iri_objects": count_if(_O_IRI()),
        "literals": count_if(_LITERAL()), "blank_subjects": count_if(F.col("s_kind") == "bnode"),
        "blank_objects": count_if(F.col("o_kind") == "bnode"), "subclass_triples": count_if(F.col("p") == V.RDFS_SUBCLASSOF),
        "same_as_triples": count_if(F.col("p") == V.OWL_SAMEAS), "type_triples": count_if(_TYPE()),
        "label_triples": count_if(F.col("p") == V.RDFS_LABEL)}


def _dump_counts(t: DataFrame, by: Sequence[str]) -> DataFrame:
    """Conditional counts and means per dump; no distinct counts, so no row expansion."""
    return t.groupBy(*by).agg(
        *[count.alias(name) for name, count in triple_counts().items()],
        F.avg(F.when(_LITERAL() & (F.col("o_datatype") == V.XSD_STRING), F.length("o"))).alias("typed_string_length"),
        F.avg(F.when(_LITERAL() & F.col("o_datatype").isNull(), F.length("o"))).alias("untyped_string_length"),
    )


def _typed_and_labeled(t: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct subjects of rdf:type and of rdfs:label rows, from those rows only."""
    rows = t.where(F.col("p").isin(V.RDF_TYPE, V.RDFS_LABEL)).select(*by, "p", "s").distinct()
    return rows.groupBy(*by).agg(count_if(F.col("p") == V.RDF_TYPE).alias("typed_subjects"),
                                 count_if(F.col("p") == V.RDFS_LABEL).alias("labeled_subjects"))


def dump_scalars(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """One aggregate per dump feeding every scalar statistic.

    The two distinct-subject counts come from the type and label rows alone
    and are joined on; every other value is a conditional count or mean.
    """
    keys = list(by)
    return (_dump_counts(t, keys).join(_typed_and_labeled(t, keys), keys, "left")
            .fillna(0, ["typed_subjects", "labeled_subjects"]))


def _pair_rollup(t: DataFrame, by: Sequence[str], term: list, term_names: list[str]) -> DataFrame:
    """What the distinct (term, property) pairs tell per dump and per property.

    One shuffle forms the distinct pairs with their row counts; one
    grouping-sets pass then counts per term and per property together.  The
    per-term counts are summed up at once, so the result has one row per dump
    (``p`` null) and one per property, and never holds the terms themselves:
    ``terms`` and how many of them are ``iris``, ``triples``, and ``pairs``.
    """
    pairs = t.groupBy(*by, *term, "p").agg(F.count(F.lit(1)).alias("n"))
    keys = [*by, *term_names, "p"]
    counts = pairs.groupingSets([[*by, *term_names], [*by, "p"]], *keys).agg(
        F.sum("n").alias("triples"), F.count(F.lit(1)).alias("pairs"))
    iri = F.col("s_kind") == "iri" if "s_kind" in term_names else F.lit(False)
    return counts.groupBy(*by, "p").agg(
        F.count(F.lit(1)).alias("terms"), count_if(iri).alias("iris"),
        F.sum("triples").alias("triples"), F.sum("pairs").alias("pairs"))


def subject_rollup(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Subjects, triples and (subject, property) pairs per dump and per property."""
    return _pair_rollup(t, by, ["s", "s_kind"], ["s", "s_kind"])


def object_rollup(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Objects, triples and (object, property) pairs per dump and per property."""
    return _pair_rollup(t, by, [object_key().alias("obj")], ["obj"])


def subject_pass(t: DataFrame, by: Sequence[str] = BY, rollup: DataFrame | None = None) -> DataFrame:
    """Per dump: distinct subjects, mean triples and mean distinct properties per subject."""
    r = rollup if rollup is not None else subject_rollup(t, by)
    return r.where("p is null").select(
        *by, F.col("terms").alias("distinct_subjects"), F.col("iris").alias("iri_subjects"),
        (F.col("triples") / F.col("terms")).alias("out_degree"),
        (F.col("pairs") / F.col("terms")).alias("properties_per_subject"))


def object_pass(t: DataFrame, by: Sequence[str] = BY, rollup: DataFrame | None = None) -> DataFrame:
    """Per dump: distinct objects, mean triples and mean distinct properties per object."""
    r = rollup if rollup is not None else object_rollup(t, by)
    return r.where("p is null").select(
        *by, F.col("terms").alias("distinct_objects"),
        (F.col("triples") / F.col("terms")).alias("in_degree"),
        (F.col("pairs") / F.col("terms")).alias("properties_per_object"))


def property_subjects(t: DataFrame, by: Sequence[str] = BY, rollup: DataFrame | None = None) -> DataFrame:
    """Per (dump, property): triples and distinct subjects."""
    r = rollup if rollup is not None else subject_rollup(t, by)
    return r.where("p is not null").select(*by, F.col("p").alias("property"), "triples", F.col("pairs").alias("subjects"))


def property_objects(t: DataFrame, by: Sequence[str] = BY, rollup: DataFrame | None = None) -> DataFrame:
    """Per (dump, property): distinct objects."""
    r = rollup if rollup is not None else object_rollup(t, by)
    return r.where("p is not null").select(*by, F.col("p").alias("property"), F.col("pairs").alias("objects"))


def property_pass(t: DataFrame, by: Sequence[str] = BY, s_rollup: DataFrame | None = None,
                  o_rollup: DataFrame | None = None) -> DataFrame:
    """Per (dump, property): triples, distinct subjects and distinct objects."""
    return property_subjects(t, by, s_rollup).join(property_objects(t, by, o_rollup), [*by, "property"])


def property_values(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per (dump, property) with a numeric or time value: max, min and mean of each."""
    v = typed_values(t.where(_LITERAL() & F.col("o_datatype").isNotNull()))
    v = v.where(F.col("o_number").isNotNull() | F.col("o_time").isNotNull())
    return v.groupBy(*by, F.col("p").alias("property")).agg(
        F.max("o_number").alias("max_number"), F.min("o_number").alias("min_number"),
        F.avg("o_number").alias("avg_number"),
        F.max("o_time").alias("max_time"), F.min("o_time").alias("min_time"),
        mean_time(F.col("o_time")).alias("avg_time"))


def _scalar(t, by, name, alias="triples"):
    return _dump_counts(t, by).select(*by, F.col(name).alias(alias))


# ------------------------------------------------------------- class criteria

def used_classes(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct IRI objects of rdf:type."""
    return t.where(_TYPE() & _O_IRI()).select(*by, F.col("o").alias("class")).distinct()


def class_usage_top(t: DataFrame, top: int | None = 100, by: Sequence[str] = BY) -> DataFrame:
    """rdf:type triples per IRI class, the ``top`` most used first."""
    counts = (t.where(_TYPE() & _O_IRI()).groupBy(*by, F.col("o").alias("class"))
              .agg(F.count(F.lit(1)).alias("triples")))
    return top_k(counts, by, "class", "triples", top)


def classes_defined(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """IRI subjects typed rdfs:Class or owl:Class."""
    return (t.where(_TYPE() & _S_IRI() & _O_IRI() & F.col("o").isin(V.RDFS_CLASS, V.OWL_CLASS))
            .select(*by, F.col("s").alias("class")).distinct())


# ---------------------------------------------------------- property criteria

def property_usage_top(t: DataFrame, top: int | None = 100, by: Sequence[str] = BY) -> DataFrame:
    """Triples per predicate, the ``top`` most used first."""
    counts = t.groupBy(*by, F.col("p").alias("property")).agg(F.count(F.lit(1)).alias("triples"))
    return top_k(counts, by, "property", "triples", top)


def property_distinct_subjects(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return property_subjects(t, by).select(*by, "property", "subjects")


def property_distinct_objects(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return property_objects(t, by)


def properties_per_subject(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return subject_pass(t, by).select(*by, F.col("properties_per_subject").alias("average"))


def properties_per_object(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return object_pass(t, by).select(*by, F.col("properties_per_object").alias("average"))


def out_degree(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return subject_pass(t, by).select(*by, F.col("out_degree").alias("average"))


def in_degree(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return object_pass(t, by).select(*by, F.col("in_degree").alias("average"))


# ------------------------------------------------------------ scalar criteria

def subclass_usage(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _scalar(t, by, "subclass_triples")


def triple_count(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _scalar(t, by, "triples")


def entities_mentioned(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    s = _dump_counts(t, by)
    return s.select(*by, (F.col("iri_subjects") + F.col("triples") + F.col("iri_objects")).alias("mentions"))


def distinct_entities(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct IRIs over subject, predicate and object positions."""
    iris = t.select(*by, F.explode(F.array(
        F.when(_S_IRI(), F.col("s")), F.col("p"), F.when(_O_IRI(), F.col("o")))).alias("iri"))
    return iris.groupBy(*by).agg(F.count_distinct("iri").alias("entities"))


def literal_count(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _scalar(t, by, "literals")


def blank_subjects(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _scalar(t, by, "blank_subjects")


def blank_objects(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _scalar(t, by, "blank_objects")


def datatype_usage(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return (t.where(_LITERAL() & F.col("o_datatype").isNotNull())
            .groupBy(*by, F.col("o_datatype").alias("datatype"))
            .agg(F.count(F.lit(1)).alias("triples")))


def language_usage(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return (t.where(_LITERAL() & F.col("o_lang").isNotNull())
            .groupBy(*by, lang_norm().alias("language"))
            .agg(F.count(F.lit(1)).alias("triples")))


def typed_string_length(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _scalar(t, by, "typed_string_length", "average")


def untyped_string_length(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _scalar(t, by, "untyped_string_length", "average")


def typed_subjects(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return dump_scalars(t, by).select(*by, F.col("type_triples").alias("triples"),
                                      F.col("typed_subjects").alias("subjects"))


def labeled_subjects(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return dump_scalars(t, by).select(*by, F.col("label_triples").alias("triples"),
                                      F.col("labeled_subjects").alias("subjects"))


def same_as_count(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return _scalar(t, by, "same_as_triples")


# --------------------------------------------------------- namespace criteria

def namespace_links(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """IRI-to-IRI triples whose subject and object namespaces differ."""
    links = t.where(_S_IRI() & _O_IRI()).select(
        *by, namespace_of("s").alias("source_ns"), namespace_of("o").alias("target_ns"))
    return (links.where(F.col("source_ns") != F.col("target_ns"))
            .groupBy(*by, "source_ns", "target_ns").agg(F.count(F.lit(1)).alias("triples")))


def subject_vocabularies(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return (t.where(_S_IRI()).groupBy(*by, namespace_of("s").alias("namespace"))
            .agg(F.count(F.lit(1)).alias("triples")))


def predicate_vocabularies(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return (t.groupBy(*by, namespace_of("p").alias("namespace"))
            .agg(F.count(F.lit(1)).alias("triples")))


def object_vocabularies(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return (t.where(_O_IRI()).groupBy(*by, namespace_of("o").alias("namespace"))
            .agg(F.count(F.lit(1)).alias("triples")))


# ------------------------------------------------------------ value criteria

def max_per_property(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Largest numeric and latest time value per predicate."""
    return property_values(t, by).select(*by, "property", "max_number", "max_time")


def avg_per_property(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Mean numeric and mean time value (floored to the second) per predicate."""
    return property_values(t, by).select(*by, "property", "avg_number", "avg_time")


def time_range_per_property(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Smallest number and earliest/latest time per predicate."""
    return property_values(t, by).select(*by, "property", "min_number", "min_time", "max_time")
