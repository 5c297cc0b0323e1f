"""Read the catalog tables (one Parquet dataset per table) from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def triples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "triples")


def nt_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "nt_lines")


def changesets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "changesets")


def dumps(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dumps")


def namespaces(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "namespaces")
