"""All 32 criteria for every dump in one job, as one long table.

The criteria share six passes over the triples instead of 32 scans:

* per-dump scalars (one aggregate of conditional counts and means),
* a histogram pass: every row is exploded into the (criterion, key, key2)
  entries it contributes, and one group-by counts them all,
* two passes over (subject, property) and (object, property) pairs, and typed values per property,
* distinct IRIs, and one hierarchy loop over the subclass and subproperty
  edges together.

The small pass results are stored and every criterion is a projection
of one of them, melted into ``(criterion, measure, key, key2, n, number,
time)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab as V
from ..functions.terms import lang_norm, namespace_of
from ..operators import criteria as C
from ..operators.common import BY, top_k
from ..operators.hierarchy import hierarchy_depths
from ..session import cut_lineage

LONG_COLUMNS = ["criterion", "measure", "key", "key2", "n", "number", "time"]

CRITERIA = [
    "used_classes", "class_usage_top", "classes_defined", "class_hierarchy_depth",
    "property_usage_top", "property_distinct_subjects", "property_distinct_objects",
    "properties_per_subject", "properties_per_object", "out_degree", "in_degree",
    "property_hierarchy_depth", "subclass_usage", "triple_count", "entities_mentioned",
    "distinct_entities", "literal_count", "blank_subjects", "blank_objects", "datatype_usage",
    "language_usage", "typed_string_length", "untyped_string_length", "typed_subjects",
    "labeled_subjects", "same_as_count", "namespace_links", "max_per_property",
    "avg_per_property", "subject_vocabularies", "predicate_vocabularies", "object_vocabularies",
]

# Figures beyond the criteria that a dataset description needs; they come from the same passes.
PARTITIONS = ["dataset_totals", "property_partitions", "class_partitions"]


def _TYPE():
    return F.col("p") == V.RDF_TYPE

def _S_IRI():
    return F.col("s_kind") == "iri"

def _O_IRI():
    return F.col("o_kind") == "iri"

def _LIT():
    return F.col("o_kind") == "literal"



def _entry(name: str, cond: Column, key: Column, key2: Column | None = None) -> Column:
    return F.when(cond, F.struct(F.lit(name).alias("kind"), key.alias("key"),
                                 (key2 if key2 is not None else F.lit(None).cast("string")).alias("key2")))


def histogram_pass(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Counts of every keyed entry of the histogram criteria, in one group-by."""
    s_ns, o_ns = namespace_of("s"), namespace_of("o")
    entries = F.array(
        _entry("class", _TYPE() & _O_IRI(), F.col("o")),
        _entry("defined", _TYPE() & _S_IRI() & _O_IRI() & F.col("o").isin(V.RDFS_CLASS, V.OWL_CLASS), F.col("s")),
        _entry("datatype", _LIT() & F.col("o_datatype").isNotNull(), F.col("o_datatype")),
        _entry("language", _LIT() & F.col("o_lang").isNotNull(), lang_norm()),
        _entry("link", _S_IRI() & _O_IRI() & (s_ns != o_ns), s_ns, o_ns),
        _entry("s_ns", _S_IRI(), s_ns),
        _entry("p_ns", F.lit(True), namespace_of("p")),
        _entry("o_ns", _O_IRI(), o_ns),
    )
    rows = t.select(*by, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return (rows.groupBy(*by, F.col("e.kind").alias("kind"), F.col("e.key").alias("key"),
                         F.col("e.key2").alias("key2")).agg(F.count(F.lit(1)).alias("n")))


def class_instances(t: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Distinct instances of every class."""
    return (t.where(_TYPE() & _O_IRI()).groupBy(*by, F.col("o").alias("class"))
            .agg(F.count_distinct("s").alias("entities")))


def criteria_frames(t: DataFrame | None, by: Sequence[str] = BY, top: int | None = 100,
                    passes: dict[str, DataFrame] | None = None):
    """Builders of each criterion, in the shape of its standalone operator, from shared passes.

    ``passes`` that are known already, by name, aren't computed from ``t``.

    Returns the builders by name and ``prepare(names)``, which computes the
    passes those criteria read ahead of time.

    Builders are called only for the selected criteria, so an unselected
    hierarchy loop never runs.
    """
    keys = list(by)
    builders = {
        "srol": C.subject_rollup, "orol": C.object_rollup, "scal": C.dump_scalars,
        "prop": lambda t, k: C.property_pass(t, k, get("srol"), get("orol")),
        "vals": C.property_values, "hist": histogram_pass, "inst": class_instances, "ents": C.distinct_entities,
        "hdep": lambda t, k: hierarchy_depths(t, [V.RDFS_SUBCLASSOF, V.RDFS_SUBPROPERTYOF], k)}
    builders |= {name: lambda t, k, df=df: df for name, df in (passes or {}).items()}
    made: dict[str, DataFrame] = {}

    def build(name: str) -> DataFrame:
        return cut_lineage(builders[name](t, keys))

    def get(name: str) -> DataFrame:
        # Each pass is computed once, stored, and read by every criterion
        # derived from it.  Passes hold summaries per dump, property or
        # histogram key, never the subjects and objects themselves.
        if name not in made:
            made[name] = build(name)
        return made[name]

    def prepare(names: Sequence[str]) -> None:
        """Materialise the passes the named criteria read.

        They are separate Spark jobs without data dependence, so they are
        submitted from a few driver threads and their tasks run side by side.
        The per-property pass joins two others and follows them.
        """
        todo = sorted({p for n in names for p in _PASSES.get(n, ())} - set(made))
        if todo:
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                made.update(zip(todo, pool.map(build, todo)))
        if "srol" in made and "orol" in made:
            get("prop")

    class _Pass:
        def __init__(self, build):
            self.build = build

        def __getattr__(self, attr):
            return getattr(self.build(), attr)

    scal, vals, hist, hdep, prop = (_Pass(lambda n=n: get(n)) for n in ("scal", "vals", "hist", "hdep", "prop"))
    subj = _Pass(lambda: C.subject_pass(t, keys, get("srol")))
    obj = _Pass(lambda: C.object_pass(t, keys, get("orol")))

    def h(kind, key_name, measure="triples", key2_name=None):
        cols = [*keys, F.col("key").alias(key_name)]
        if key2_name:
            cols.append(F.col("key2").alias(key2_name))
        return hist.where(F.col("kind") == kind).select(*cols, F.col("n").alias(measure))

    def depth(predicate):
        return hdep.where(F.col("hierarchy") == predicate).select(*keys, "depth", "has_cycle")

    def s(col, alias="triples"):
        return scal.select(*keys, F.col(col).alias(alias))

    f = {
        "used_classes": lambda: h("class", "class").select(*keys, "class"),
        "class_usage_top": lambda: top_k(h("class", "class"), keys, "class", "triples", top),
        "classes_defined": lambda: h("defined", "class").select(*keys, "class"),
        "class_hierarchy_depth": lambda: depth(V.RDFS_SUBCLASSOF),
        "property_usage_top": lambda: top_k(prop.select(*keys, "property", "triples"), keys, "property", "triples", top),
        "property_distinct_subjects": lambda: prop.select(*keys, "property", "subjects"),
        "property_distinct_objects": lambda: prop.select(*keys, "property", "objects"),
        "properties_per_subject": lambda: subj.select(*keys, F.col("properties_per_subject").alias("average")),
        "properties_per_object": lambda: obj.select(*keys, F.col("properties_per_object").alias("average")),
        "out_degree": lambda: subj.select(*keys, F.col("out_degree").alias("average")),
        "in_degree": lambda: obj.select(*keys, F.col("in_degree").alias("average")),
        "property_hierarchy_depth": lambda: depth(V.RDFS_SUBPROPERTYOF),
        "subclass_usage": lambda: s("subclass_triples"),
        "triple_count": lambda: s("triples"),
        "entities_mentioned": lambda: scal.select(*keys, (F.col("iri_subjects") + F.col("triples")
                                                  + F.col("iri_objects")).alias("mentions")),
        "distinct_entities": lambda: get("ents"),
        "literal_count": lambda: s("literals"),
        "blank_subjects": lambda: s("blank_subjects"),
        "blank_objects": lambda: s("blank_objects"),
        "datatype_usage": lambda: h("datatype", "datatype"),
        "language_usage": lambda: h("language", "language"),
        "typed_string_length": lambda: s("typed_string_length", "average"),
        "untyped_string_length": lambda: s("untyped_string_length", "average"),
        "typed_subjects": lambda: scal.select(*keys, F.col("type_triples").alias("triples"),
                                      F.col("typed_subjects").alias("subjects")),
        "labeled_subjects": lambda: scal.select(*keys, F.col("label_triples").alias("triples"),
                                        F.col("labeled_subjects").alias("subjects")),
        "same_as_count": lambda: s("same_as_triples"),
        "namespace_links": lambda: h("link", "source_ns", key2_name="target_ns"),
        "max_per_property": lambda: vals.select(*keys, "property", "max_number", "max_time"),
        "avg_per_property": lambda: vals.select(*keys, "property", "avg_number", "avg_time"),
        "subject_vocabularies": lambda: h("s_ns", "namespace"),
        "predicate_vocabularies": lambda: h("p_ns", "namespace"),
        "object_vocabularies": lambda: h("o_ns", "namespace"),
        "dataset_totals": lambda: (
            subj.select(*keys, F.col("iri_subjects").alias("entities"), "distinct_subjects")
            .join(obj.select(*keys, "distinct_objects"), keys)
            .join(prop.groupBy(*keys).agg(F.count(F.lit(1)).alias("properties")), keys)
            .join(get("inst").groupBy(*keys).agg(F.count(F.lit(1)).alias("classes")), keys, "left").fillna(0, ["classes"])),
        "property_partitions": lambda: prop.select(*keys, "property", "triples"),
        "class_partitions": lambda: get("inst"),
    }
    return f, prepare


# Passes each criterion reads; criteria not listed are computed on their own.
_PASSES = {
    "distinct_entities": ("ents",),
    **{n: ("scal",) for n in (
        "subclass_usage", "triple_count", "entities_mentioned", "literal_count", "blank_subjects",
        "blank_objects", "typed_string_length", "untyped_string_length", "typed_subjects",
        "labeled_subjects", "same_as_count")},
    **{n: ("hist",) for n in (
        "used_classes", "class_usage_top", "classes_defined", "datatype_usage", "language_usage",
        "namespace_links", "subject_vocabularies", "predicate_vocabularies", "object_vocabularies")},
    **{n: ("srol",) for n in ("properties_per_subject", "out_degree")},
    **{n: ("orol",) for n in ("properties_per_object", "in_degree")},
    **{n: ("srol", "orol") for n in ("property_usage_top", "property_distinct_subjects",
                                     "property_distinct_objects", "property_partitions")},
    "dataset_totals": ("srol", "orol", "inst"), "class_partitions": ("inst",),
    **{n: ("vals",) for n in ("max_per_property", "avg_per_property")},
    **{n: ("hdep",) for n in ("class_hierarchy_depth", "property_hierarchy_depth")},
}


# Key columns (besides the grouping) of each criterion, in output order.
_KEYS = {
    "used_classes": ["class"], "class_usage_top": ["class"], "classes_defined": ["class"],
    "property_usage_top": ["property"], "property_distinct_subjects": ["property"],
    "property_distinct_objects": ["property"], "datatype_usage": ["datatype"],
    "language_usage": ["language"], "namespace_links": ["source_ns", "target_ns"],
    "max_per_property": ["property"], "avg_per_property": ["property"],
    "subject_vocabularies": ["namespace"], "predicate_vocabularies": ["namespace"],
    "object_vocabularies": ["namespace"],
    "property_partitions": ["property"], "class_partitions": ["class"],
}


def melt(name: str, df: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Long form of one criterion: one row per (key, measure)."""
    keys = _KEYS.get(name, [])
    measures = [c for c in df.columns if c not in list(by) + keys]
    key = F.col(keys[0]).cast("string") if keys else F.lit(None).cast("string")
    key2 = F.col(keys[1]).cast("string") if len(keys) > 1 else F.lit(None).cast("string")
    if not measures:
        items = [F.struct(F.lit(keys[0]).alias("measure"), F.lit(1).cast("long").alias("n"),
                          F.lit(None).cast("double").alias("number"),
                          F.lit(None).cast("timestamp_ntz").alias("time"))]
    else:
        items = []
        types = dict(df.dtypes)
        for m in measures:
            typ = types[m]
            n = F.col(m).cast("long") if typ in ("bigint", "int", "boolean") else F.lit(None).cast("long")
            num = F.col(m).cast("double") if typ == "double" else F.lit(None).cast("double")
            tm = F.col(m) if typ == "timestamp_ntz" else F.lit(None).cast("timestamp_ntz")
            items.append(F.struct(F.lit(m).alias("measure"), n.alias("n"), num.alias("number"), tm.alias("time")))
    return df.select(*by, F.lit(name).alias("criterion"), key.alias("key"), key2.alias("key2"),
                     F.inline(F.array(*items))).select(*by, *LONG_COLUMNS)


def profile(t: DataFrame | None, by: Sequence[str] = BY, criteria: Sequence[str] | None = None,
            top: int | None = 100, passes: dict[str, DataFrame] | None = None) -> DataFrame:
    """All (or the selected) criteria in one long table; known ``passes`` take the place of ``t``."""
    frames, prepare = criteria_frames(t, by, top, passes)
    names = list(criteria) if criteria is not None else CRITERIA
    prepare(names)
    return reduce(DataFrame.unionByName, [melt(n, frames[n](), by) for n in names])


def profile_table(t: DataFrame, by: Sequence[str] = BY, criteria: Sequence[str] | None = None,
                  top: int | None = 100) -> DataFrame:
    """The long profile written to a reliable checkpoint.

    For jobs that read the profile more than once: each one becomes a small
    stored table with a one-node plan.
    """
    return cut_lineage(profile(t, by, criteria, top))


def profile_diff(before: DataFrame, after: DataFrame, by: Sequence[str] = BY,
                 tolerance: float = 1e-9) -> DataFrame:
    """Profile cells that differ between two long profiles of the same dumps.

    Cells are matched on (grouping, criterion, measure, key, key2) with
    null-safe equality; a cell present on one side only has nulls on the
    other.  Means compare within a relative ``tolerance``, since the same
    value summed in another order may differ in the last bits.  Both sides
    are small (one row per profile cell), so the full outer join costs one
    shuffle of the profiles, never of the triples.
    """
    cell = [*by, "criterion", "measure", "key", "key2"]
    values = ["n", "number", "time"]
    b = before.select(*cell, *[F.col(v).alias(v + "_before") for v in values]).alias("b")
    a = after.select(*cell, *[F.col(v).alias(v + "_after") for v in values]).alias("a")
    cond = [F.col("b." + c).eqNullSafe(F.col("a." + c)) for c in cell]
    j = b.join(a, cond, "full")
    number_same = ((F.col("number_before").isNull() & F.col("number_after").isNull())
                   | (F.abs(F.col("number_before") - F.col("number_after"))
                      <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs("number_before"), F.abs("number_after"))))
    same = (F.col("n_before").eqNullSafe(F.col("n_after")) & F.coalesce(number_same, F.lit(False))
            & F.col("time_before").eqNullSafe(F.col("time_after")))
    in_b = F.col("b.criterion").isNotNull()
    return (j.where(~same)
            .select(*[F.when(in_b, F.col("b." + c)).otherwise(F.col("a." + c)).alias(c) for c in cell],
                    *[F.col(v + side) for v in values for side in ("_before", "_after")]))


def filled(profile_df: DataFrame) -> DataFrame:
    """Cells with a value; a mean or maximum of no values has none."""
    return profile_df.where("n is not null or number is not null or time is not null")


def write_profile(profile_df: DataFrame, path: str, overwrite: bool = False, by: Sequence[str] = BY) -> None:
    """Write the long profile table's filled cells, partitioned by the columns that it was grouped by."""
    (filled(profile_df).write.mode("overwrite" if overwrite else "errorifexists")
     .partitionBy(*by).parquet(path))
