"""Change feeds: delivery checks and applying adds and deletes to dumps.

Every change sets a triple's membership outright (add -> present, delete ->
absent), so applying changes in ascending ``seq`` per dump leaves each
triple in the state given by its highest-``seq`` change, or as loaded when
no change touches it.  That turns a sequential replay into one keyed
aggregation: it runs in parallel, does not depend on arrival order, and
gives the same answer when rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import vocab as V
from ..functions.typed import epoch_micros
from ..sources.ntriples import parse_lines
from .common import count_if
from .runs import finish_run, finished_runs, new_run
from .structure import TRIPLE_KEY, normalized

VALID_OPS = ("add", "delete")
_LATE_SECONDS = 3600


def op_norm() -> F.Column:
    return F.lower(F.trim(F.col("op")))


def first_deliveries(changes: DataFrame) -> DataFrame:
    """One row per (dump_id, seq): the delivery with the smallest change_id.

    Aggregates with ``min_by`` so duplicates collapse map-side before the
    shuffle.
    """
    cols = [c for c in changes.columns if c not in ("dump_id", "seq")]
    first = changes.groupBy("dump_id", "seq").agg(
        F.min_by(F.struct(*cols), F.col("change_id")).alias("r"))
    return first.select("dump_id", "seq", *[F.col("r." + c).alias(c) for c in cols]).select(*changes.columns)


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse each change's line and normalize its op; adds ``usable`` and ``reason``."""
    parsed = parse_lines(changes.withColumn("op_norm", op_norm()), "line")
    bad_op = ~F.col("op_norm").isin(*VALID_OPS)
    bad_line = F.col("status") != "statement"
    reason = (F.when(bad_op & bad_line, F.concat(F.lit("unknown operation and "),
                                                 F.coalesce(F.col("reason"), F.lit("no statement"))))
              .when(bad_op, F.concat(F.lit("unknown operation '"), F.col("op"), F.lit("'")))
              .when(bad_line, F.coalesce(F.col("reason"), F.concat(F.lit("line is "), F.col("status")))))
    return parsed.withColumn("usable", ~(bad_op | bad_line)).withColumn("reject_reason", reason)


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Deliveries that cannot be applied, with a reason."""
    p = parse_changes(changes)
    return p.where(~F.col("usable")).select("change_id", "dump_id", "seq", "op", "line",
                                            F.col("reject_reason").alias("reason"))


def usable_changes(changes: DataFrame) -> DataFrame:
    """Deduplicated, parsed changes with a valid op: triple key, seq and op."""
    p = parse_changes(first_deliveries(changes)).where(F.col("usable"))
    return p.select(*TRIPLE_KEY, "seq", F.col("op_norm").alias("op"), "change_id")


def _loaded(base: DataFrame) -> DataFrame:
    """State of the triples as loaded, before any change."""
    return normalized(base).select(*TRIPLE_KEY, F.lit(True).alias("in_base"), F.lit(None).cast("long").alias("last"))


def _merged(state: DataFrame, usable: DataFrame) -> DataFrame:
    """State per triple key: whether it was loaded, and its last change.

    That change is one number, odd for an add, so the aggregation hashes and never sorts.
    Deleted triples stay in the state, so a change that comes late can't bring them back.
    """
    c = usable.select(*TRIPLE_KEY, F.lit(False).alias("in_base"),
                      (F.col("seq") * 2 + (F.col("op") == "add").cast("long")).alias("last"))
    return state.unionByName(c).groupBy(*TRIPLE_KEY).agg(F.max("in_base").alias("in_base"), F.max("last").alias("last"))


def _present() -> F.Column:
    return F.coalesce(F.pmod("last", F.lit(2)) == 1, F.col("in_base"))


def apply_usable(base: DataFrame, usable: DataFrame) -> DataFrame:
    """Current triple set per dump, given changes that are deduplicated and parsed."""
    return _merged(_loaded(base), usable).where(_present()).select(*TRIPLE_KEY)


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Current triple set per dump after applying the change feed."""
    return apply_usable(base, usable_changes(changes))


def triple_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per unbroken period in which a triple was present in its dump.

    ``from_seq`` and ``from_time`` tell the change that began it (null: loaded),
    ``to_seq`` and ``to_time`` the one that ended it (null: still present).
    """
    # Each delivery is shuffled whole to find the first ones, so only the columns used here go along.
    needed = changes.select("change_id", "dump_id", "seq", "published_at", "op", "line")
    applied = parse_changes(first_deliveries(needed)).where("usable").select(
        *TRIPLE_KEY, F.col("op_norm").alias("op"), "seq", F.col("published_at").alias("time"))
    loaded = normalized(base).distinct().select(
        *TRIPLE_KEY, F.lit("add").alias("op"), F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast(applied.schema["time"].dataType).alias("time"))
    order = Window.partitionBy(*TRIPLE_KEY).orderBy(F.col("seq").asc_nulls_first())
    turns = (loaded.unionByName(applied).withColumn("before", F.lag("op", 1, "delete").over(order))
             .where("op != before")
             .withColumns({"to_seq": F.lead("seq").over(order), "to_time": F.lead("time").over(order)}))
    return turns.where("op = 'add'").select(*TRIPLE_KEY, F.col("seq").alias("from_seq"), "to_seq",
                                            F.col("time").alias("from_time"), "to_time")


def release_diff(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Triples only in the loaded dump ('removed') or only in its current state ('added')."""
    m = _merged(_loaded(base), usable_changes(changes))
    present = _present()
    return (m.where(present != F.col("in_base"))
            .select(*TRIPLE_KEY, F.when(present, F.lit("added")).otherwise(F.lit("removed")).alias("change")))


def current_profile(base: DataFrame, current: DataFrame) -> DataFrame:
    """Triples, subjects, properties and classes of each dump's current state.

    Each distinct count is its own narrow distinct over one column, rather
    than one aggregate that would expand every row once per distinct count;
    the current state feeding them is one aggregation whose exchange the
    plan reuses.
    """
    def distinct_count(df, col, name):
        return df.select("dump_id", col).distinct().groupBy("dump_id").agg(F.count(F.lit(1)).alias(name))

    classes = current.where((F.col("p") == V.RDF_TYPE) & (F.col("o_kind") == "iri"))
    parts = [current.groupBy("dump_id").agg(F.count(F.lit(1)).alias("triples")),
             distinct_count(current, "s", "subjects"), distinct_count(current, "p", "properties"),
             distinct_count(classes, "o", "classes")]
    j = base.select("dump_id").distinct()
    for part in parts:
        j = j.join(part, "dump_id", "left")
    return j.select("dump_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ("triples", "subjects", "properties", "classes")])


def _delay_seconds(changes: DataFrame) -> F.Column:
    return (epoch_micros(F.col("arrived_at")) - epoch_micros(F.col("published_at"))) / F.lit(1e6)


def changeset_lag(changes: DataFrame) -> DataFrame:
    d = first_deliveries(changes).withColumn("delay", _delay_seconds(changes))
    return d.groupBy("dump_id").agg(
        F.count(F.lit(1)).alias("changes"), F.avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"), count_if(F.col("delay") > _LATE_SECONDS).alias("late"))


def late_changes(changes: DataFrame) -> DataFrame:
    micros = epoch_micros(F.col("arrived_at")) - epoch_micros(F.col("published_at"))
    d = first_deliveries(changes).withColumn("micros", micros)
    return d.where(F.col("micros") > _LATE_SECONDS * 1_000_000).select(
        "change_id", "dump_id", "seq", F.floor(F.col("micros") / F.lit(1_000_000)).cast("long").alias("delay_seconds"))


def duplicate_deliveries(changes: DataFrame) -> DataFrame:
    g = changes.groupBy("dump_id", "seq").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"), F.max("arrived_at").alias("last_arrival"),
        F.count_distinct(F.struct("published_at", "op", "line")).alias("versions"))
    return g.where(F.col("deliveries") >= 2).select(
        "dump_id", "seq", "deliveries", "first_arrival", "last_arrival",
        (F.col("versions") == 1).alias("same_content"))


_STATE = "s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string, in_base boolean, last long, dump_id long"
_DELIVERY = ("change_id long, dump_id long, seq long, op string, line string, op_norm string, usable boolean, reject_reason string, "
             "s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string")


def _as_usable(deliveries: DataFrame) -> DataFrame:
    return deliveries.where("usable").select(*TRIPLE_KEY, "seq", F.col("op_norm").alias("op"))


def update_current(base: DataFrame, changes: DataFrame, root: str,
                   reports: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> DataFrame:
    """Bring the stored current triples under ``root`` up to date and return them.

    The first run starts from ``base``, later ones from the last state.  Each run takes the
    deliveries that no run has seen yet, however late they come: the state knows each
    triple's last change, so an older one doesn't undo it.  If a delivery has a smaller
    ``change_id`` than the one that was applied for its ``seq``, it takes that one's place,
    and the state is worked out anew from all deliveries.

    A run writes the state (partitioned by dump), its deliveries and those that cannot be
    applied.  ``reports`` are tables made from the current triples and kept with them, by name.
    """
    spark = changes.sparkSession
    runs, folder = finished_runs(spark, root), new_run(root)
    if runs:
        seen = spark.read.schema(_DELIVERY).parquet(*[r["folder"] + "/deliveries" for r in runs])
        changes = changes.join(seen.select("dump_id", "seq", "change_id").distinct(), ["dump_id", "seq", "change_id"], "left_anti")
    columns = [c.split()[0] for c in _DELIVERY.split(", ")]
    parse_changes(changes).select(columns).write.parquet(folder + "/deliveries")
    new = spark.read.schema(_DELIVERY).parquet(folder + "/deliveries")
    if not runs:
        state = _merged(_loaded(base), _as_usable(first_deliveries(new)))
    elif new.isEmpty():
        return current_triples(spark, root)
    else:
        state = spark.read.schema(_STATE).parquet(runs[0]["folder"] + "/state")
        applied = seen.groupBy("dump_id", "seq").agg(F.min("change_id").alias("applied"))
        first = first_deliveries(new).join(applied, ["dump_id", "seq"], "left")
        if first.where("change_id < applied").isEmpty():
            state = _merged(state, _as_usable(first.where("applied is null")))
        else:
            state = _merged(state.where("in_base").withColumn("last", F.lit(None).cast("long")),
                            _as_usable(first_deliveries(seen.unionByName(new))))
    state.write.partitionBy("dump_id").parquet(folder + "/state")
    (new.where("not usable").select("change_id", "dump_id", "seq", "op", "line", F.col("reject_reason").alias("reason"))
     .write.parquet(folder + "/rejected"))
    for name, report in (reports or {}).items():
        report(_stored_triples(spark, folder)).write.parquet(f"{folder}/{name}")
    finish_run(spark, root, runs, folder)
    return _stored_triples(spark, folder)


def _stored_triples(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_STATE).parquet(folder + "/state").where(_present()).select(*TRIPLE_KEY)


def current_triples(spark: SparkSession, root: str) -> DataFrame:
    """The current triples as the last run left them."""
    return _stored_triples(spark, finished_runs(spark, root)[0]["folder"])


def property_usage(current: DataFrame) -> DataFrame:
    """Triples per property and dump of the current state."""
    return current.groupBy("dump_id", F.col("p").alias("property")).agg(F.count(F.lit(1)).alias("triples"))
