"""Map relational rows to triples so table data can be profiled like a dump."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab as V

TRIPLE_SCHEMA = "s string, s_kind string, p string, o string, o_kind string, o_datatype string, o_lang string"


@dataclass(frozen=True)
class Cell:
    """How one column becomes a triple: predicate and object term."""
    predicate: str
    value: Column
    kind: str = "literal"          # 'iri' or 'literal'
    datatype: str | None = None
    lang: str | None = None


def table_to_triples(df: DataFrame, subject: Column, rdf_type: str | None,
                     cells: Sequence[Cell]) -> DataFrame:
    """One triple per non-null cell, plus an optional rdf:type triple per row.

    Rows are turned into an array of term structs and exploded with
    ``inline``, a narrow transformation: no shuffle, no Python.
    """
    terms = []
    if rdf_type is not None:
        terms.append(F.struct(F.lit(V.RDF_TYPE).alias("p"), F.lit(rdf_type).alias("o"),
                              F.lit("iri").alias("o_kind"), F.lit(None).cast("string").alias("o_datatype"),
                              F.lit(None).cast("string").alias("o_lang")))
    for c in cells:
        terms.append(F.struct(F.lit(c.predicate).alias("p"), c.value.cast("string").alias("o"),
                              F.lit(c.kind).alias("o_kind"), F.lit(c.datatype).cast("string").alias("o_datatype"),
                              F.lit(c.lang).cast("string").alias("o_lang")))
    rows = df.select(subject.alias("s"), F.inline(F.array(*terms)))
    return rows.where(F.col("o").isNotNull()).select(
        "s", F.lit("iri").alias("s_kind"), "p", "o", "o_kind", "o_datatype", "o_lang")


def decimal_text(c: Column, scale: int = 2) -> Column:
    """Plain decimal text with exactly ``scale`` fraction digits."""
    return c.cast(f"decimal(38,{scale})").cast("string")


def id_iri(base: str, key: Column) -> Column:
    """IRI made of a base and a decimal key."""
    return F.concat(F.lit(base), key.cast("long").cast("string"))


DATA = "http://example.org/data/"
VOCAB = "http://example.org/vocab#"


def nation_triples(nation: DataFrame) -> DataFrame:
    """Nations as resources: name literal and a link to the region."""
    return table_to_triples(
        nation, id_iri(DATA + "nation/", F.col("n_nationkey")), VOCAB + "Nation",
        [Cell(VOCAB + "n_name", F.col("n_name")),
         Cell(VOCAB + "n_regionkey", F.when(F.col("n_regionkey").isNotNull(),
                                            id_iri(DATA + "region/", F.col("n_regionkey"))), "iri")])


def customer_triples(customer: DataFrame) -> DataFrame:
    """Customers as resources: name, nation link, balance and segment."""
    return table_to_triples(
        customer, id_iri(DATA + "customer/", F.col("c_custkey")), VOCAB + "Customer",
        [Cell(VOCAB + "c_name", F.col("c_name")),
         Cell(VOCAB + "c_nationkey", F.when(F.col("c_nationkey").isNotNull(),
                                            id_iri(DATA + "nation/", F.col("c_nationkey"))), "iri"),
         Cell(VOCAB + "c_acctbal", decimal_text(F.col("c_acctbal")), "literal", V.XSD_DECIMAL),
         Cell(VOCAB + "c_mktsegment", F.col("c_mktsegment"))])


def rows_to_triples(nation: DataFrame, customer: DataFrame) -> DataFrame:
    return nation_triples(nation).unionByName(customer_triples(customer))
