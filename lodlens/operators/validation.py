"""Check the instances of each dump against rules about their properties.

The triples of all rules' properties are gathered once.  Rules with the same check are
applied together, so the work doesn't grow with the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import vocab as V
from ..functions.typed import time_value, trimmed
from ..session import cut_lineage
from .structure import TRIPLE_KEY, normalized

CHECKS = ("required", "single", "language", "date", "described")


@dataclass(frozen=True)
class Rule:
    """A named check of one property, for every instance of any class.

    ``required``: it has a value.  ``single``: it has at most one.  ``language``: no two values
    have the same language tag.  ``date``: every value is a valid xsd:date.  ``described``:
    every value is an instance itself.
    """
    name: str
    property: str
    check: str

    def __post_init__(self):
        if self.check not in CHECKS:
            raise ValueError(f"unknown check '{self.check}'; known are {', '.join(CHECKS)}")


def violations(t: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(dump_id, rule, s, value): every instance that breaks a rule, with the wrong value if there is one.

    For ``language`` the value is the repeated tag.  Repeated statements don't matter.
    """
    spark, t = t.sparkSession, normalized(t)
    table = spark.createDataFrame([(r.name, r.property, r.check) for r in rules], "rule string, p string, check string")
    instances = cut_lineage(t.where((F.col("p") == V.RDF_TYPE) & (F.col("o_kind") == "iri")).select("dump_id", "s").distinct())
    values = cut_lineage(t.where(F.col("p").isin([r.property for r in rules])).distinct()
                         .join(instances, ["dump_id", "s"], "left_semi").select(*TRIPLE_KEY))

    def checked(check: str, rows: DataFrame) -> DataFrame:
        """Rows with the rules of one check on their property; the rules are as few as the caller wrote."""
        return rows.join(F.broadcast(table.where(F.col("check") == check).select("rule", "p")), "p")

    needed = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.property).alias("p")) for r in rules if r.check == "required"]
    found = []
    if needed:
        found.append(instances.select("dump_id", "s", F.inline(F.array(*needed)))
                     .join(values.select("dump_id", "s", "p"), ["dump_id", "s", "p"], "left_anti").withColumn("value", F.lit(None).cast("string")))
    several = values.groupBy("dump_id", "s", "p").agg(F.count("*").alias("n")).where("n > 1")
    found.append(checked("single", several).withColumn("value", F.lit(None).cast("string")))
    tags = values.where("o_lang is not null").groupBy("dump_id", "s", "p", F.col("o_lang").alias("value")).agg(F.count("*").alias("n"))
    found.append(checked("language", tags.where("n > 1")))
    date = ((F.col("o_kind") == "literal") & (F.col("o_datatype") == V.XSD_DATE)
            & time_value(trimmed("o"), F.col("o_datatype")).isNotNull())
    found.append(checked("date", values).where(~F.coalesce(date, F.lit(False))).withColumn("value", F.col("o")))
    known = instances.select("dump_id", F.col("s").alias("o"), F.lit(False).alias("is_text"))
    found.append(checked("described", values).withColumn("is_text", F.col("o_kind") == "literal")
                 .join(known, ["dump_id", "o", "is_text"], "left_anti").withColumn("value", F.col("o")))
    return reduce(DataFrame.unionByName, [f.select("dump_id", "rule", "s", "value") for f in found]).distinct()
