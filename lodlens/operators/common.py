"""Shared helpers for the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BY = ("dump_id",)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (0 when none)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def top_k(counts: DataFrame, by: Sequence[str], key: str, measure: str,
          k: int | None) -> DataFrame:
    """Rank rows per group by ``measure`` descending then ``key`` ascending.

    The ``row_number() <= k`` filter lets Spark insert a partial per-partition
    group limit before the shuffle, so only k rows per group and partition
    move, however many keys a group has.
    """
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k) if k is not None else ranked
