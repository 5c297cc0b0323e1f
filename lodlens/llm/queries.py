"""The text operators applied to whole tables of a catalog folder."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodlens.llm.exact_copies import find_exact_copies
from lodlens.llm.language import predict_languages
from lodlens.llm.line_templates import drop_template_lines
from lodlens.llm.ngram_join import ngram_components
from lodlens.llm.packing import pack_documents
from lodlens.llm.page_template import extract_main_text
from lodlens.llm.piece_lattice import decode_ids, encode_texts, piece_table
from lodlens.llm.quality_rules import judge_quality
from lodlens.llm.repeated_passages import remove_repeated_passages
from lodlens.llm.secret_scan import scan_secrets
from lodlens.llm.url_rules import judge_urls
from lodlens.llm.whitening import whiten_embeddings
from lodlens.sources.tables import read_table


def template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its boilerplate lines, and how many went."""
    return drop_template_lines(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenized and placed in sequences of 4096 tokens, with a checksum of each piece's ids."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def check(batches):
        for batch in batches:
            ids = batch["ids"]
            data = memoryview(ids.flatten().to_numpy().astype("<i4", copy=False)).cast("B")
            ends = (4 * np.cumsum(pa.compute.list_value_length(ids).to_numpy(), dtype=np.int64)).tolist()
            sums = [zlib.crc32(data[start:end]) for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sums, pa.int64()) if c == "ids_crc32" else batch[c] for c in columns], columns)

    return pack_documents(read_table(spark, folder, "documents")).mapInArrow(
        check, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document."""
    return scan_secrets(read_table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and component of every document, linked at 85 percent of common four-word shingles."""
    return ngram_components(read_table(spark, folder, "documents"), size=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 13 words that an earlier one holds, as a digest of the words left."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


#: Hosts and paths whose pages a crawl takes or leaves.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule that fits each page best."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return find_exact_copies(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = predict_languages(docs, docs.where(~held_out).select("doc_id", "text", "lang"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    pieces = piece_table(spark)
    return decode_ids(encode_texts(read_table(spark, folder, "documents"), pieces), pieces)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    found = extract_main_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest components of every embedding, whitened."""
    return whiten_embeddings(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
