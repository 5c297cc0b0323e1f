"""Approximate statistics and sampling for dumps too large to count exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.terms import literal_class, object_key
from .common import BY


def bernoulli(key: Column, fraction: float | Column, seed: int) -> Column:
    """Keep a row with probability ``fraction``, decided by a hash of ``key``.

    The decision depends only on the row's key and the seed, not on
    partitioning or task order, so reruns and retried tasks keep the same rows.
    """
    u = (F.xxhash64(key, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return u < fraction


def sample_triples(t: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Uniform row sample; each row is kept independently."""
    return t.where(bernoulli(F.col("triple_id"), fraction, seed))


def approx_property_usage_from_sample(t: DataFrame, fraction: float = 0.01, seed: int = 42,
                                      by: Sequence[str] = BY) -> DataFrame:
    """Triples per property estimated from a sample, scaled by the inverse rate."""
    s = sample_triples(t, fraction, seed)
    return (s.groupBy(*by, F.col("p").alias("property"))
            .agg(F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("triples")))


def approx_distinct_entities(t: DataFrame, rsd: float = 0.004, by: Sequence[str] = BY) -> DataFrame:
    """HyperLogLog++ estimate of distinct IRIs per dump (mergeable, one pass)."""
    iris = t.select(*by, F.explode(F.array(
        F.when(F.col("s_kind") == "iri", F.col("s")), F.col("p"),
        F.when(F.col("o_kind") == "iri", F.col("o")))).alias("iri"))
    return iris.groupBy(*by).agg(F.approx_count_distinct("iri", rsd).alias("entities"))


def approx_property_distinct_objects(t: DataFrame, rsd: float = 0.01, exact_below: int = 1000,
                                     by: Sequence[str] = BY) -> DataFrame:
    """Distinct objects per property: a sketch, made exact for small properties.

    The sketch answers every property in one pass.  Properties whose estimate
    is under twice ``exact_below`` are recounted exactly; by definition they
    hold few distinct objects, so that second pass moves little data.
    """
    keys = list(by) + ["property"]
    obj = t.select(*by, F.col("p").alias("property"), object_key().alias("obj"))
    est = obj.groupBy(*keys).agg(F.approx_count_distinct(F.xxhash64("obj"), rsd).alias("estimate"))
    small = est.where(F.col("estimate") < 2 * exact_below).select(*keys)
    exact = (obj.join(small, keys, "left_semi").groupBy(*keys)
             .agg(F.count_distinct("obj").alias("exact")))
    return (est.join(exact, keys, "left")
            .select(*keys, F.coalesce("exact", "estimate").cast("long").alias("objects")))


def approx_literal_length_quantiles(t: DataFrame, accuracy: int = 10000,
                                    by: Sequence[str] = BY) -> DataFrame:
    """Median, 90th and 99th percentile of literal length per value class."""
    lit = t.where(F.col("o_kind") == "literal").select(*by, literal_class().alias("value_kind"),
                                                         F.length("o").alias("len"))
    q = lit.groupBy(*by, "value_kind").agg(
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(*by, "value_kind", *[F.col("q")[i].cast("long").alias(n)
                                         for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_subjects(t: DataFrame, min_share: float = 0.01, floor_share: float = 0.005,
                          buckets: int = 4096, by: Sequence[str] = BY) -> DataFrame:
    """Subjects holding at least ``min_share`` of their dump's rows, and none below ``floor_share``.

    Rows are first counted per hash bucket of the subject.  A subject above the
    midpoint of the two shares puts its bucket above it too, so subjects are
    counted, exactly, only in the few buckets that reach it.
    """
    keys = list(by)
    threshold = F.lit((min_share + floor_share) / 2)
    t = t.select(*keys, "s", F.pmod(F.xxhash64("s"), F.lit(buckets)).alias("bucket"))
    counts = t.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy(*keys).agg(F.sum("n").alias("rows"))
    heavy = counts.join(sizes, keys).where(F.col("n") >= threshold * F.col("rows")).select(*keys, "bucket", "rows")
    return (t.join(heavy, keys + ["bucket"]).groupBy(*keys, "s", "rows").agg(F.count(F.lit(1)).alias("triples"))
            .where(F.col("triples") >= threshold * F.col("rows"))
            .select(*keys, F.col("s").alias("subject"), "triples"))
