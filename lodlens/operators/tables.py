"""Class tables: triples turned back into one table per class, for SQL users.

The triples are read once, however many classes there are: a subject's classes are gathered
together with its values per property.  The rows are stored class by class; each class's
table is then made from its own rows alone, with one column per property that they use.
Tables of different classes are written side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import vocab as V
from ..session import scratch_path

CATALOG = "dump_id long, class string, table string, property string, column string"


def instance_rows(t: DataFrame) -> DataFrame:
    """(dump_id, class, s, cells): every instance of every class with its values per property.

    ``cells`` maps a property to its distinct texts in code point order; it is null for an
    instance that has nothing but types.
    """
    is_type = F.col("p") == V.RDF_TYPE
    is_class, named = is_type & (F.col("o_kind") == "iri"), F.col("dump_id").isNotNull() & F.col("s").isNotNull()
    # The classes are the values of rdf:type, so one reading gives both; a missing subject has no values.
    values = (t.where(is_class | (~is_type & named)).select("dump_id", "s", "p", "o").distinct()
              .groupBy("dump_id", "s", "p").agg(F.array_sort(F.collect_list("o")).alias("values")))
    subjects = values.groupBy("dump_id", "s").agg(
        F.max(F.when(is_type, F.col("values"))).alias("classes"),
        F.map_from_entries(F.collect_list(F.when(~is_type, F.struct("p", "values")))).alias("cells"))
    return subjects.select("dump_id", F.explode("classes").alias("class"), "s", F.when(F.size("cells") > 0, F.col("cells")).alias("cells"))


def _with_columns(properties: DataFrame) -> DataFrame:
    """Name a column after each property's local name; names that would clash get a number.

    Only numbered names end in two underscores and a number, so they can't clash with others.
    """
    local = F.nullif(F.regexp_extract("property", r"([^#/:]*)[#/:]*$", 1), F.lit(""))
    name = F.regexp_replace(F.coalesce(local, F.lit("property")), r"[^\p{L}\p{N}_]", "_")
    same = Window.partitionBy("dump_id", "class", F.lower("name"))
    alone = (F.count("*").over(same) == 1) & (F.lower("name") != "s") & ~F.col("name").rlike(r"__\d+$")
    number = F.row_number().over(same.orderBy("property"))
    return (properties.withColumn("name", name)
            .withColumn("column", F.when(alone, F.col("name")).otherwise(F.concat("name", F.lit("__"), number)))
            .withColumn("column", F.when(F.col("property").isNotNull(), F.col("column"))).drop("name"))


def _text(value: str) -> str:
    """A string literal in SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_class_tables(t: DataFrame, path: str, at_once: int = 8) -> DataFrame:
    """Write one table per dump and class under ``path``; returns their catalog.

    A table has a row per instance: its subject ``s`` and a list column per property, null
    where the instance has no value.  The catalog, also written as ``path/catalog``, tells
    each table's folder and which property a column stands for; ``property`` is null for a
    class whose instances have only types.  ``at_once`` tables are written at a time.
    """
    spark = t.sparkSession
    stored = scratch_path(spark, "instances")
    rows = instance_rows(t).withColumn("table", F.concat(F.lit("dump="), "dump_id", F.lit("/"), F.md5(F.col("class").cast("binary"))))
    schema = rows.schema
    # Gathered by table, a task writes few files; Spark splits a large class by size, without a pass to sample the rows.
    rows.hint("rebalance", "table").write.partitionBy("table").parquet(stored)
    rows = spark.read.schema(schema).parquet(stored)
    used = (rows.select("dump_id", "class", "table", F.explode_outer(F.map_keys("cells")).alias("property"))
            .groupBy("dump_id", "class", "table").agg(F.collect_set("property").alias("properties")))
    # A class whose instances have only types has no properties and keeps one row.
    catalog = _with_columns(used.select("dump_id", "class", "table", F.explode_outer("properties").alias("property")))
    catalog.write.parquet(path + "/catalog")
    catalog = spark.read.schema(CATALOG).parquet(path + "/catalog")

    def write(entry) -> None:
        own = sorted((c["column"], c["property"]) for c in entry["columns"] if c["property"] is not None)
        columns = [f"cells[{_text(prop)}] AS `{name}`" for name, prop in own]
        rows.where(F.col("table") == entry["table"]).selectExpr("s", *columns).write.parquet(f"{path}/{entry['table']}")

    # One entry per table is needed on the driver, as each is written by a job of its own.
    entries = catalog.groupBy("table").agg(F.collect_list(F.struct("column", "property")).alias("columns"))
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(write, entries.toLocalIterator()))
    return catalog


def class_table(spark: SparkSession, path: str, dump_id: int, class_iri: str) -> DataFrame:
    """The table of one class of one dump."""
    catalog = spark.read.schema(CATALOG).parquet(path + "/catalog")
    entry = catalog.where((F.col("dump_id") == dump_id) & (F.col("class") == class_iri)).first()
    if entry is None:
        raise ValueError(f"dump {dump_id} has no instances of {class_iri}")
    return spark.read.parquet(f"{path}/{entry['table']}")


def table_cells(spark: SparkSession, path: str) -> DataFrame:
    """Every filled cell of all class tables: (dump_id, class, s, property, values)."""
    catalog = spark.read.schema(CATALOG).parquet(path + "/catalog")
    tables = catalog.where("property is not null").groupBy("dump_id", "class", "table").agg(
        F.collect_list(F.struct("column", "property")).alias("columns")).collect()
    parts = []
    for entry in tables:
        columns = {f"`{c['column']}`": _text(c["property"]) for c in entry["columns"]}
        cells = ", ".join(f"struct({prop} AS property, {column} AS values)" for column, prop in columns.items())
        schema = "s string, " + ", ".join(f"{column} array<string>" for column in columns)
        parts.append(spark.read.schema(schema).parquet(f"{path}/{entry['table']}").selectExpr(
            f"{entry['dump_id']}L AS dump_id", f"{_text(entry['class'])} AS class", "s", f"inline(array({cells}))"))
    if not parts:
        return spark.createDataFrame([], "dump_id long, class string, s string, property string, values array<string>")
    while len(parts) > 1:
        parts = [reduce(DataFrame.unionAll, parts[i:i + 2]) for i in range(0, len(parts), 2)]
    return parts[0].where("values is not null")
