"""Profile growing dumps without rereading them.

Each source file is read once and leaves a summary: exact counts, sums and extremes, its
schema's subclass and subproperty edges, and HyperLogLog sketches of its subjects and
objects.  Summaries of any files can be added up, so a dump's profile comes from its files'
summaries alone, in whatever order they arrived.

Only counts of distinct subjects, objects and entities, and means over them, are estimates.
A sketch of 2^14 registers has a standard error of 0.8 percent, one of 2^16 registers of
0.4 percent; small counts are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import vocab as V
from ..functions.terms import lang_norm
from ..functions.typed import epoch_micros, mean_from_micros, typed_values
from ..operators.common import count_if
from ..operators.criteria import triple_counts
from ..operators.hierarchy import hierarchy_depths
from ..operators.lines import classify_lines
from ..operators.runs import finish_run, finished_runs, new_run
from ..session import scratch_path
from ..sources.ntriples import TRIPLE_COLUMNS
from .profile import histogram_pass, profile

_FILE = ["dump_id", "file_name"]
_HIERARCHIES = (V.RDFS_SUBCLASSOF, V.RDFS_SUBPROPERTYOF)
_PROPERTY_REGISTERS, _DUMP_REGISTERS = 14, 16


def _object() -> Column:
    """An object's identity as one text; the separators stand in no valid IRI or tag."""
    return F.concat_ws("\n", "o_kind", F.coalesce("o_datatype", F.lit(" ")), F.coalesce(lang_norm(), F.lit(" ")), "o")


def _sketches(registers: int, **terms: Column) -> list[Column]:
    return [F.hll_sketch_agg(term, registers).alias(name) for name, term in terms.items()]


def _summaries(t: DataFrame) -> dict[str, DataFrame]:
    """The parts of a summary: tables with one row or a few per file."""
    is_type, is_label = F.col("p") == V.RDF_TYPE, F.col("p") == V.RDFS_LABEL
    literal, length = F.col("o_kind") == "literal", F.length("o").cast("long")
    typed, untyped = literal & (F.col("o_datatype") == V.XSD_STRING), literal & F.col("o_datatype").isNull()
    values = typed_values(t.where(literal & F.col("o_datatype").isNotNull())).where("o_number is not null or o_time is not null")
    iris = F.explode(F.array(F.when(F.col("s_kind") == "iri", F.col("s")), F.col("p"), F.when(F.col("o_kind") == "iri", F.col("o"))))
    return {
        "counts": t.groupBy(*_FILE).agg(
            *[count.alias(name) for name, count in triple_counts().items()],
            F.sum(F.when(typed, length)).alias("typed_length"), count_if(typed).alias("typed_strings"),
            F.sum(F.when(untyped, length)).alias("untyped_length"), count_if(untyped).alias("untyped_strings"),
            *_sketches(_DUMP_REGISTERS, subjects=F.col("s"), objects=_object(), subject_pairs=F.concat_ws("\n", "s", "p"),
                       object_pairs=F.concat_ws("\n", "p", _object()), typed_subjects=F.when(is_type, F.col("s")),
                       labeled_subjects=F.when(is_label, F.col("s")))),
        "entities": t.select(*_FILE, iris.alias("iri")).groupBy(*_FILE).agg(*_sketches(_DUMP_REGISTERS, entities=F.col("iri"))),
        "properties": t.groupBy(*_FILE, "p").agg(
            F.count("*").alias("triples"), *_sketches(_PROPERTY_REGISTERS, subjects=F.col("s"), objects=_object())),
        "values": values.groupBy(*_FILE, F.col("p").alias("property")).agg(
            F.max("o_number").alias("max_number"), F.min("o_number").alias("min_number"), F.sum("o_number").alias("sum_number"),
            F.count("o_number").alias("numbers"), F.max("o_time").alias("max_time"), F.min("o_time").alias("min_time"),
            F.sum(epoch_micros(F.col("o_time")).cast("decimal(20,0)")).alias("sum_micros"), F.count("o_time").alias("times")),
        "histogram": histogram_pass(t, _FILE),
        "edges": t.where(F.col("p").isin(*_HIERARCHIES)).select(*_FILE, "s", "s_kind", "p", "o", "o_kind").distinct(),
    }


def summarize_files(lines: DataFrame, root: str) -> int:
    """Summarise the source files of ``lines`` that have no summary under ``root`` yet; returns how many.

    ``lines`` has the columns dump_id, file_name and line.  A file is taken in once, so all
    of its lines must be there.  Lines that are no statements are left out.
    """
    spark, runs, folder = lines.sparkSession, finished_runs(lines.sparkSession, root), new_run(root)
    files = lines.select(*_FILE).distinct()
    if runs:
        files = files.join(_read(spark, runs, "files"), _FILE, "left_anti")
    names = sorted({r["file_name"] for r in files.collect()})
    if not names:
        return 0
    # The names reach the scan as a filter, so row groups of other files are skipped.
    new = lines.where(F.col("file_name").isin(names)).select(*_FILE, "line")
    path = scratch_path(spark, "statements")
    classify_lines(new).where("status = 'statement'").select(*_FILE, *TRIPLE_COLUMNS).write.parquet(path)
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in new.select(*_FILE).schema] + [f"{c} string" for c in TRIPLE_COLUMNS]
    parts = _summaries(spark.read.schema(", ".join(columns)).parquet(path))
    parts["files"] = new.select(*_FILE).distinct()
    with ThreadPoolExecutor(len(parts)) as pool:
        list(pool.map(lambda name: parts[name].write.parquet(f"{folder}/{name}"), parts))
    finish_run(spark, root, runs, folder)
    return len(names)


def _read(spark: SparkSession, runs: Sequence, part: str) -> DataFrame:
    return spark.read.parquet(*[f"{r['folder']}/{part}" for r in runs])


def _distinct(sketch: str) -> Column:
    """Estimated size of the union of sketches; 0 without any."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch)), F.lit(0))


def profile_from_summaries(spark: SparkSession, root: str, top: int | None = 100) -> DataFrame:
    """The long profile of every dump, from the summaries of its files."""
    runs, by = finished_runs(spark, root), ["dump_id"]
    sketched = ["subjects", "objects", "subject_pairs", "object_pairs", "typed_subjects", "labeled_subjects"]
    totals = _read(spark, runs, "counts").groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in [*triple_counts(), "typed_length", "typed_strings", "untyped_length", "untyped_strings"]],
        *[_distinct(c).alias(c) for c in sketched])
    properties = _read(spark, runs, "properties").groupBy(*by, "p").agg(
        F.sum("triples").alias("triples"), *[_distinct(c).alias(c) for c in ("subjects", "objects")])

    def rollup(terms: str, pairs: str) -> DataFrame:
        columns = [*by, "p", "terms", "iris", "triples", "pairs"]
        whole = totals.select(*by, F.lit(None).cast("string").alias("p"), F.col(terms).alias("terms"),
                              F.lit(0).alias("iris"), "triples", F.col(pairs).alias("pairs"))
        return whole.select(columns).unionByName(properties.select(
            *by, "p", F.lit(1).alias("terms"), F.lit(0).alias("iris"), "triples", F.col(terms).alias("pairs")).select(columns))

    def mean(total: str, count: str) -> Column:
        return F.when(F.col(count) > 0, F.col(total) / F.col(count))

    values = _read(spark, runs, "values").groupBy(*by, "property").agg(
        *[f(c).alias(c) for f, names in ((F.max, ("max_number", "max_time")), (F.min, ("min_number", "min_time")),
                                        (F.sum, ("sum_number", "numbers", "sum_micros", "times"))) for c in names])
    edges = _read(spark, runs, "edges").drop("file_name").distinct()
    # Every dump gets a depth, also without edges of its own.
    edges = edges.unionByName(totals.select(*by), allowMissingColumns=True)
    return profile(None, by, top=top, passes={
        "srol": rollup("subjects", "subject_pairs"), "orol": rollup("objects", "object_pairs"),
        "scal": totals.withColumns({"typed_string_length": mean("typed_length", "typed_strings"),
                                    "untyped_string_length": mean("untyped_length", "untyped_strings")}),
        "vals": values.withColumns({"avg_number": mean("sum_number", "numbers"), "avg_time": mean_from_micros(F.col("sum_micros"), F.col("times"))}),
        "hist": _read(spark, runs, "histogram").groupBy(*by, "kind", "key", "key2").agg(F.sum("n").alias("n")),
        "hdep": hierarchy_depths(edges, _HIERARCHIES, by),
        "ents": _read(spark, runs, "entities").groupBy(*by).agg(_distinct("entities").alias("entities"))})
