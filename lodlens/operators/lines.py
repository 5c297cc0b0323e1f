"""Reports over raw dump lines: load, quarantine, per-file and per-dump summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import unescape
from ..session import scratch_path
from ..sources.ntriples import BLANK_RE, TRIPLE_COLUMNS, parse_lines, written_terms
from . import criteria as C
from .common import count_if

LINE_KEYS = ["line_id", "dump_id", "file_name", "line_no"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with status ('statement', 'blank', 'comment', 'rejected'), reason and triple."""
    return parse_lines(lines, "line", [c for c in lines.columns if c != "line"])


def parsed_statements(lines: DataFrame) -> DataFrame:
    """Triples of the lines that are valid statements, keyed by line_id."""
    c = classify_lines(lines)
    return c.where(F.col("status") == "statement").select("line_id", "dump_id", *TRIPLE_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines)
    return c.where(F.col("status") == "rejected").select(*LINE_KEYS, "line", "reason")


def file_line_summary(lines: DataFrame) -> DataFrame:
    """Per source file: statements, blank, comment and rejected line counts."""
    c = lines.select("file_name", "dump_id", "line_no", "line")
    c = classify_lines(c)
    st = F.col("status")
    return c.groupBy("file_name").agg(
        F.min("dump_id").alias("dump_id"), F.count(F.lit(1)).alias("lines"),
        count_if(st == "blank").alias("blank"), count_if(st == "comment").alias("comments"),
        count_if(st == "statement").alias("statements"), count_if(st == "rejected").alias("rejected"),
        F.max("line_no").alias("max_line_no"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Exact repeats of a non-blank line within one file."""
    g = (lines.where(~F.col("line").rlike(BLANK_RE))
         .groupBy("file_name", "line")
         .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no")))
    return g.where(F.col("copies") > 1)


def dataset_totals(t: DataFrame, by=("dump_id",)) -> DataFrame:
    """Per dump: triples, IRI subjects, classes, properties, distinct subjects and objects.

    Built from the shared (term, property) rollups instead of one aggregate
    with five distinct counts, which Spark would run by expanding every
    input row six times before the shuffle.  Identical rollup exchanges in
    this plan are computed once and reused.
    """
    keys = list(by)
    s_roll = C.subject_rollup(t, keys)
    subj = C.subject_pass(t, keys, s_roll).select(*keys, "distinct_subjects", F.col("iri_subjects").alias("entities"))
    props = C.property_subjects(t, keys, s_roll).groupBy(*keys).agg(F.count(F.lit(1)).alias("properties"))
    objs = C.object_pass(t, keys).select(*keys, "distinct_objects")
    classes = C.used_classes(t, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("classes"))
    total = t.groupBy(*keys).agg(F.count(F.lit(1)).alias("triples"))
    j = total
    for part in (subj, classes, props, objs):
        j = j.join(part, keys, "left")
    return j.select(*keys, "triples", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                        ("entities", "classes", "properties", "distinct_subjects",
                                         "distinct_objects")])


def raw_dump_summary(lines: DataFrame) -> DataFrame:
    """Dataset totals of raw lines; the parse is checkpointed once and read by every total."""
    from ..session import cut_lineage
    return dataset_totals(cut_lineage(parsed_statements(lines)))


def dataset_catalog(dumps: DataFrame, lines: DataFrame, triples: DataFrame) -> DataFrame:
    """Registry metadata of every dump with its size as delivered."""
    c = classify_lines(lines.select("dump_id", "file_name", "line"))
    from_lines = c.groupBy("dump_id").agg(
        F.count_distinct("file_name").alias("files"),
        count_if(F.col("status") == "statement").alias("triples"),
        count_if(F.col("status") == "rejected").alias("rejected"),
        F.count_distinct(F.when(F.col("status") == "statement", F.col("s"))).alias("distinct_subjects"),
        F.count_distinct(F.when(F.col("status") == "statement", F.col("p"))).alias("properties"),
    ).withColumn("delivery", F.lit("lines"))
    from_triples = triples.groupBy("dump_id").agg(
        F.lit(None).cast("long").alias("files"),
        F.count(F.lit(1)).alias("triples"), F.lit(0).cast("long").alias("rejected"),
        F.count_distinct("s").alias("distinct_subjects"), F.count_distinct("p").alias("properties"),
    ).withColumn("delivery", F.lit("triples"))
    sizes = from_lines.unionByName(from_triples)
    d = dumps.select("dump_id", "name", "release", "delivery")
    j = d.join(sizes, ["dump_id", "delivery"], "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select("dump_id", "name", "release", "delivery",
                    F.when(F.col("delivery") == "lines", F.coalesce(F.col("files"), F.lit(0)))
                     .cast("long").alias("files"),
                    z("triples"), z("rejected"), z("distinct_subjects"), z("properties"))


def load_lines(lines: DataFrame, out: str, quarantine: str, overwrite: bool = False,
               on_error: str = "raise") -> dict:
    """Parse raw lines once; write parsed triples (partitioned by dump) and rejected
    lines (with position and reason).

    With ``on_error='raise'``, rejected lines fail the job once they are in the quarantine;
    ``'drop'`` goes on without them.  Returns the per-status counts and checks that
    statements + rejected + blank + comment lines equal the input lines.
    """
    if on_error not in ("raise", "drop"):
        raise ValueError("on_error must be 'raise' or 'drop'")
    spark, read = lines.sparkSession, Observation()
    parsed = classify_lines(lines.observe(read, F.count(F.lit(1)).alias("lines")))
    path = scratch_path(spark, "classified-lines")
    parsed.write.partitionBy("status").parquet(path)
    classified = spark.read.schema(parsed.schema).parquet(path)
    counts = {r["status"]: r["count"] for r in classified.groupBy("status").count().collect()}
    if sum(counts.values()) != read.get["lines"]:
        raise RuntimeError(f"line accounting failed: {counts} do not add up to {read.get['lines']} input lines")
    mode = "overwrite" if overwrite else "errorifexists"
    (classified.where(F.col("status") == "rejected").select(*LINE_KEYS, "line", "reason")
     .write.mode(mode).parquet(quarantine))
    if on_error == "raise" and counts.get("rejected"):
        raise RuntimeError(f"{counts['rejected']} lines are not valid N-Triples; see {quarantine}")
    (classified.where(F.col("status") == "statement").select("line_id", "dump_id", *TRIPLE_COLUMNS)
     .write.mode(mode).partitionBy("dump_id").parquet(out))
    return counts


def read_triples(spark: SparkSession, path: str) -> DataFrame:
    """The triples that a load wrote to ``path``; none if no line was a statement."""
    columns = ["line_id long", "dump_id long", *[f"{c} string" for c in TRIPLE_COLUMNS]]
    return spark.read.schema(", ".join(columns)).parquet(path).select("line_id", "dump_id", *TRIPLE_COLUMNS)


def escaped_terms(lines: DataFrame) -> DataFrame:
    """Distinct terms that hold character escapes, as written and decoded, and how often each occurs."""
    escaped = lines.select("dump_id", "line").where(F.contains("line", F.lit("\\")))
    terms = (classify_lines(escaped).where("status = 'statement'")
             .select("dump_id", F.explode(written_terms(F.col("line"))).alias("t")).select("dump_id", "t.*")
             .where(F.contains("raw", F.lit("\\"))))
    uses = terms.groupBy("dump_id", "raw", "kind", "body").agg(F.count(F.lit(1)).alias("uses"))
    return uses.select("dump_id", "raw", "kind", unescape(F.col("body")).alias("decoded"), "uses")
