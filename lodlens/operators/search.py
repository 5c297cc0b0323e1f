"""Keyword index over the text of a graph: which entity has which word, and how often.

The index is one table of (dump_id, word, s, hits), written for lookup by word.  Words are
dealt to a fixed number of folders by their checksum and sorted within them, so a search
opens the folders of its words alone and skips the row groups that can't hold them.  A word
that a large part of the entities has is spread over many files by its entities.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .. import vocab as V
from .structure import normalized

_WORD = r"[\p{L}\p{M}\p{Nd}]+"
INDEX_SCHEMA = "dump_id long, word string, s string, hits long, shard int"


def fold(text: str) -> str:
    """Text as it is compared: compatible characters as one, lower case."""
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).lower())


def words_of(text: str) -> list[str]:
    """Distinct words of a search text, folded as in the index."""
    return list(dict.fromkeys(regex.findall(_WORD, fold(text))))


@F.arrow_udf(StringType())
def _fold(texts: pa.Array) -> pa.Array:
    return pa.array([None if t is None else fold(t) for t in texts.to_pylist()], pa.string())


def folded(text: Column) -> Column:
    """Spark has no Unicode normalization, so texts beyond ASCII, and only those, go through Python."""
    plain = text.rlike(r"\A\p{ASCII}*+\z")
    return F.when(plain, F.lower(text)).otherwise(_fold(F.when(~plain, text)))


def search_index(t: DataFrame) -> DataFrame:
    """(dump_id, word, s, hits): distinct statements of each subject whose text has the word.

    Text is every literal without a datatype or of type xsd:string.  Repeated rows and
    words repeated within a text count once.
    """
    texts = normalized(t).where((F.col("o_kind") == "literal") & F.coalesce(F.col("o_datatype") == V.XSD_STRING, F.lit(True)))
    statements = texts.select("dump_id", "s", "p", "o", "o_datatype", "o_lang").distinct()
    words = F.array_distinct(F.regexp_extract_all(folded(F.col("o")), F.lit(f"({_WORD})"), 1))
    return (statements.select("dump_id", "s", F.explode(words).alias("word"))
            .groupBy("dump_id", "word", "s").agg(F.count("*").alias("hits")))


def write_search_index(index: DataFrame, path: str, shards: int = 64) -> None:
    """Write the index for lookup by word; readers need the same number of ``shards``."""
    order = ["shard", "word", "dump_id", "s"]
    (index.withColumn("shard", (F.crc32(F.col("word").cast("binary")) % shards).cast("int"))
     .repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path))


def read_search_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def find_entities(spark: SparkSession, path: str, text: str, dumps: Sequence[int] | None = None, shards: int = 64) -> DataFrame:
    """Entities that have every word of ``text``, with the hits of all words: (dump_id, s, hits).

    Reads only the folders of these words.  A text without a word finds nothing.
    """
    words = words_of(text)
    places = {zlib.crc32(w.encode()) % shards for w in words}
    rows = read_search_index(spark, path).where(F.col("shard").isin(*places) & F.col("word").isin(*words))
    if dumps is not None:
        rows = rows.where(F.col("dump_id").isin(*dumps))
    return (rows.groupBy("dump_id", "s").agg(F.count("*").alias("found"), F.sum("hits").alias("hits"))
            .where(F.col("found") == len(words)).select("dump_id", "s", "hits"))
