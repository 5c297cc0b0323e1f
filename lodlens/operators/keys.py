"""Find the properties that tell a class's instances apart, alone or together.

A set of properties is a key when no two instances agree on all of it.  So keys follow from
the sets on which two instances do agree, and of these only the largest ones matter: a key is
a set that is contained in none of them.  There are few such sets, while their subsets, which
are no keys either, grow exponentially with the number of properties.

Only values that several instances have can make them agree.  Instances with the same classes
and the same shared values form one profile, and profiles are compared where they have a value
in common, once for all of their classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab as V
from ..session import stored
from .structure import normalized


def _value() -> Column:
    """An object's identity: kind, text, datatype and language."""
    return F.md5(F.concat_ws("\n", "o_kind", F.coalesce("o_datatype", F.lit(" ")), F.coalesce("o_lang", F.lit(" ")), "o").cast("binary"))


def _numbered(df: DataFrame, name: str, label: str) -> DataFrame:
    """``df`` with a number for each row, stored so that the numbers stay the same."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), label)


def minimal_keys(agreed: list[frozenset], filled: list[tuple[list, int]]) -> list[tuple[list, int]]:
    """Minimal keys and how many instances have a value for all of their properties.

    ``agreed`` holds the sets on which two instances agree, ``filled`` the sets of properties
    that instances have, with the number of these instances.
    """
    names = sorted({p for has, _ in filled for p in has})
    place = {p: i for i, p in enumerate(names)}
    held, counts = np.zeros((len(names), len(filled)), dtype=bool), np.array([n for _, n in filled])
    for i, (has, _) in enumerate(filled):
        held[[place[p] for p in has], i] = True

    def instances(key: frozenset) -> int:
        return int(counts[held[[place[p] for p in key]].all(axis=0)].sum())

    largest: list[frozenset] = []
    for a in sorted({frozenset(), *agreed}, key=len, reverse=True):
        if not any(a <= b for b in largest):
            largest.append(a)
    keys = {frozenset(): int(counts.sum())}
    for a in largest:
        # Sets inside this one grow by a property outside it, unless another key is then inside them.
        inside = [k for k in keys if k <= a]
        keys = {k: n for k, n in keys.items() if not k <= a}
        by_property = {p: [k for k in keys if p in k] for p in names if p not in a}
        for k in inside:
            for p, others in by_property.items():
                larger = k | {p}
                if not any(o <= larger for o in others) and (n := instances(larger)) > 1:
                    keys[larger] = n
    return [(sorted(k), n) for k, n in keys.items()]


def discover_keys(t: DataFrame) -> DataFrame:
    """Minimal keys of every class: (dump_id, class, properties, instances).

    At least two instances have a value for every property of a key, and no two of them have
    a value in common in each.  ``instances`` counts those that have them all.
    """
    t = normalized(t)
    classes = (t.where((F.col("p") == V.RDF_TYPE) & (F.col("o_kind") == "iri"))
               .groupBy("dump_id", "s").agg(F.array_sort(F.collect_set("o")).alias("classes")))
    kinds = _numbered(classes.select("dump_id", "classes").distinct(), "kind", "class-sets")
    instances = stored(classes.join(kinds, ["dump_id", "classes"]).select("dump_id", "s", "kind"), "instances")
    cells = stored(t.where(F.col("p") != V.RDF_TYPE).select("dump_id", "s", "p", _value().alias("value")).distinct()
                   .join(instances, ["dump_id", "s"]), "values")
    # How many instances have which properties; far fewer rows than instances.
    filled = (cells.groupBy("kind", "dump_id", "s").agg(F.array_sort(F.collect_set("p")).alias("properties"))
              .groupBy("kind", "properties").agg(F.count("*").alias("n")).join(kinds, "kind")
              .select("dump_id", F.explode("classes").alias("class"), "properties", "n")
              .groupBy("dump_id", "class", "properties").agg(F.sum("n").alias("n")))

    shared = _numbered(cells.groupBy("dump_id", "p", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "cell", "shared-values")
    profiles = _numbered(
        cells.join(shared, ["dump_id", "p", "value"]).groupBy("kind", "dump_id", "s").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
        .groupBy("kind", "cells").agg((F.count("*") > 1).alias("several")), "profile", "profiles")
    a = stored(profiles.select("profile", "kind", "several", F.explode("cells").alias("cell")).join(shared.select("cell", "p"), "cell"), "profiles")
    b = a.select("cell", F.col("profile").alias("other"), F.col("kind").alias("other_kind"))
    agreed = (a.join(b, "cell").where("profile < other or (profile = other and several)")
              .groupBy("profile", "other", "kind", "other_kind").agg(F.array_sort(F.collect_set("p")).alias("properties"))
              .select("kind", "other_kind", "properties").distinct()
              .join(kinds, "kind").join(kinds.select(F.col("kind").alias("other_kind"), F.col("classes").alias("others")), "other_kind")
              .select("dump_id", F.explode(F.array_intersect("classes", "others")).alias("class"), "properties").distinct())

    def find(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = minimal_keys([frozenset(r["properties"]) for r in rows if r["n"] is None],
                            [(r["properties"], r["n"]) for r in rows if r["n"] is not None])
        return pa.table({"dump_id": pa.array([rows[0]["dump_id"]] * len(keys), pa.int64()),
                         "class": pa.array([rows[0]["class"]] * len(keys), pa.string()),
                         "properties": pa.array([k for k, _ in keys], pa.list_(pa.string())),
                         "instances": pa.array([n for _, n in keys], pa.int64())})

    return (filled.unionByName(agreed, allowMissingColumns=True).groupBy("dump_id", "class")
            .applyInArrow(find, "dump_id long, class string, properties array<string>, instances long"))
