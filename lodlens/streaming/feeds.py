"""Streaming ingestion of raw lines and of the change feed.

Design:

* Sources are file streams over a folder, optionally narrowed by a glob,
  so new files are picked up as they land; ``maxFilesPerTrigger`` bounds
  each micro-batch.
* Parsed statements and quarantined input go to Spark's file sink, which
  commits each micro-batch exactly once through its metadata log.
* Every micro-batch of the change feed brings stored tables up to date: the current
  triples with their counts per property, and the counts per hour.  Late, repeated and
  out-of-order changes give the same state as the batch job, and a batch that is repeated
  after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.typed import epoch_micros, from_epoch_seconds
from ..operators.changes import VALID_OPS, first_deliveries, op_norm, property_usage, update_current
from ..operators.runs import finish_run, finished_runs, new_run
from ..sources.ntriples import TRIPLE_COLUMNS, parse_lines


def file_stream(spark: SparkSession, folder: str, schema: StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` (matching ``glob``) read as a stream."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------ raw line ingest

def ingest_lines(lines: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Append parsed statements to ``out`` (partitioned by dump) and rejected
    lines to ``quarantine``; both sinks are exactly-once and resumable."""
    parsed = parse_lines(lines, "line", [c for c in lines.columns if c != "line"])
    good = parsed.where(F.col("status") == "statement").select("line_id", "dump_id", *TRIPLE_COLUMNS)
    bad = parsed.where(F.col("status") == "rejected").drop(*TRIPLE_COLUMNS, "status")
    _run(good.writeStream.format("parquet").partitionBy("dump_id").option("path", out),
         checkpoint + "/statements")
    _run(bad.writeStream.format("parquet").option("path", quarantine), checkpoint + "/quarantine")


# ------------------------------------------------------------- change feed

def track_changes(changes: DataFrame, base: DataFrame, root: str) -> None:
    """Keep the current triples and their counts per property up to date as changes stream in.

    Each micro-batch is a run of :func:`update_current`, which leaves out deliveries seen
    before, so a batch that is repeated after a stop changes nothing.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        update_current(base, batch, root, {"property_usage": property_usage})
    _run(changes.writeStream.foreachBatch(update), root + "/checkpoint")
    if not finished_runs(base.sparkSession, root):
        # No change came: the triples are current as loaded.
        update_current(base, changes_like(base.sparkSession), root, {"property_usage": property_usage})


def changes_like(spark: SparkSession) -> DataFrame:
    """An empty change feed."""
    return spark.createDataFrame([], "change_id long, dump_id long, seq long, op string, line string")


def tracked_property_usage(spark: SparkSession, root: str) -> DataFrame:
    """Counts per property as the last batch left them."""
    return (spark.read.schema("dump_id long, property string, triples long")
            .parquet(finished_runs(spark, root)[0]["folder"] + "/property_usage"))


# --------------------------------------------------------- hourly change counts

_OPEN = "dump_id long, seq long, change_id long, op string, window_start timestamp_ntz, in_time boolean"
_COUNTS = "dump_id long, window_start timestamp_ntz, adds long, deletes long"


def _hourly(deliveries: DataFrame) -> DataFrame:
    """Adds and deletes per dump and hour of the changes that count."""
    return deliveries.where("in_time").groupBy("dump_id", "window_start").agg(
        F.count(F.when(F.col("op") == "add", 1)).alias("adds"), F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"))


def hourly_changes(changes: DataFrame, root: str, grace_hours: int = 2) -> None:
    """Adds and deletes per dump and publication hour, kept under ``root`` as changes stream in.

    A change counts if its op is valid and it arrived at most ``grace_hours`` after the end of
    its hour.  Of several deliveries of a change the one with the smallest ``change_id``
    decides.  An hour stays open until a batch has been read whose arrivals lie beyond that
    time; then its counts are final, and its changes leave the state.  What comes for a
    closed hour later is late and dropped.
    """
    # Whole hours since 1970 in UTC, whatever the session's zone is.
    start = from_epoch_seconds(F.floor(epoch_micros(F.col("published_at")) / 3_600_000_000).cast("long") * 3600)

    def closes(window: Column) -> Column:
        return window + F.make_dt_interval(hours=F.lit(1 + grace_hours))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark, runs, folder = batch.sparkSession, finished_runs(batch.sparkSession, root), new_run(root)
        if runs and runs[0]["batch"] >= batch_id:
            return
        op, until = op_norm(), runs[0]["seen_until"] if runs else None
        new = batch.select("dump_id", "seq", "change_id", op.alias("op"), start.alias("window_start"), "arrived_at").select(
            "*", (F.col("op").isin(*VALID_OPS) & (F.col("arrived_at") <= closes(F.col("window_start")))).alias("in_time"))
        latest = new.agg(F.max("arrived_at")).first()[0]
        new = new.drop("arrived_at")
        if runs:
            new = new.where(closes(F.col("window_start")) >= F.lit(until)) if until else new
            new = new.unionByName(spark.read.schema(_OPEN).parquet(runs[0]["folder"] + "/open"))
        until = max(t for t in (until, latest) if t is not None) if until or latest else None
        first_deliveries(new).write.parquet(folder + "/state")
        state = spark.read.schema(_OPEN).parquet(folder + "/state")
        closed = closes(F.col("window_start")) < F.lit(until).cast("timestamp_ntz")
        state.where(~F.coalesce(closed, F.lit(False))).write.parquet(folder + "/open")
        _hourly(state.where(closed)).write.parquet(folder + "/closed")
        finish_run(spark, root, runs, folder, batch_id, until)

    _run(changes.writeStream.foreachBatch(update), root + "/checkpoint")


def hourly_counts(spark: SparkSession, root: str, closed_only: bool = False) -> DataFrame:
    """Counts of all hours with a counted change: the closed ones, and the open ones as they stand."""
    runs = finished_runs(spark, root)
    if not runs:
        return spark.createDataFrame([], _COUNTS)
    counts = spark.read.schema(_COUNTS).parquet(*[r["folder"] + "/closed" for r in runs])
    return counts if closed_only else counts.unionByName(_hourly(spark.read.schema(_OPEN).parquet(runs[0]["folder"] + "/open")))
