"""Drop lines that follow a template which many documents share.

Lines printed by software, licences and page furniture recur with a few fields
changed: a date, a counter, a name.  Each line is parsed by a tree of fixed depth.
The first level is its number of tokens, the next ones its leading tokens, and
tokens with a digit count as one variable field.  Under a leaf, the remaining
tokens are read as two interleaved halves.  A field that varies spoils one half at
most, so a line follows a recurring template if either half recurs with its leaf.

A template recurs if many different documents hold it, however often each does.
Copies of a document share all their lines without these being furniture.  Exact copies
count once.  Near copies are told apart by a fingerprint, in which at least half of a
template's documents must differ.  It joins the smallest values of three hashes among
the words of the lines that follow no widely shared template, so furniture does not
decide it.  A document without such lines, for example a log, is told apart by all of
its words with their fields as they are written.

All of it is built-in column functions.

Defined cases: a null text stays null; blank lines are never dropped; rows with
the same id and text are treated alike, and each stays a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodlens.llm.common import stored

_SPACE = r"[\x20\x09-\x0D]+"


_MARKS = ["mark0", "mark1", "mark2"]
# Each value puts other hashes first.
_ORDERS = [0x1B873593CC9E2D51, -0x61C8864680B583EB, 0x5851F42D4C957F2D]


def template_keys(docs: DataFrame, depth: int) -> DataFrame:
    """Every line with up to two template keys: (doc_id, text_key, line_no, templates, mark0, ...).

    The marks are the smallest values of three hashes among the line's words.  In templates,
    a placeholder stands for each word with a digit.
    """
    lines = (
        docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select("doc_id", "text_key", "line_no", F.col("line").rlike("[0-9]").alias("fields"),
                F.array_remove(F.split("line", _SPACE), "").alias("words"))
        .where(F.size("words") > 0)
        .select("doc_id", "text_key", "line_no", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
                F.when(F.col("fields"), F.transform("words", lambda w: F.when(w.rlike("[0-9]"), "<*>").otherwise(w)))
                .otherwise(F.col("words")).alias("tokens")))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, depth))

    def half(rest: int):
        part = F.filter(F.slice("tokens", depth + 1, F.size("tokens")), lambda _, i: i % 2 == rest)
        return F.when((F.size("tokens") > depth + rest) | F.size("tokens").between(1, depth),
                      F.xxhash64(leaf, F.lit(rest), part))

    def mark(order: int):
        return F.array_min(F.transform("hashes", lambda h: h.bitwiseXOR(F.lit(order).cast("long"))))

    return lines.select("doc_id", "text_key", "line_no", F.array_compact(F.array(half(0), half(1))).alias("templates"),
                        *(mark(order).alias(name) for name, order in zip(_MARKS, _ORDERS)))


def _recurring(keys: DataFrame, min_documents: int) -> DataFrame:
    """Templates that ``min_documents`` or more different texts hold."""
    held = keys.select("text_key", F.explode("templates").alias("template")).distinct()
    wide = stored(held.groupBy("template").agg(F.count("*").alias("texts"))
                  .where(F.col("texts") >= min_documents).select("template"), "wide-templates")
    following = (keys.select("text_key", "line_no", F.explode("templates").alias("template"))
                 .join(wide, "template", "left_semi").select("text_key", "line_no").distinct()
                 .withColumn("follows", F.lit(True)))

    own = F.col("follows").isNull()
    fingerprints = (
        keys.select("text_key", "line_no", *_MARKS).distinct()
        .join(following, ["text_key", "line_no"], "left")
        .groupBy("text_key").agg(F.max(own).alias("own"), *(
            F.struct(F.min(F.when(own, F.col(m))).alias("own"), F.min(m).alias("all")).alias(m) for m in _MARKS))
        .select("text_key", F.when(F.col("own"), F.xxhash64(*(F.col(m).own for m in _MARKS)))
                .otherwise(F.xxhash64(*(F.col(m)["all"] for m in _MARKS))).alias("fingerprint")))
    return (
        held.join(wide, "template", "left_semi").join(fingerprints, "text_key")
        .groupBy("template", "fingerprint").agg(F.count("*").alias("texts"))
        .groupBy("template").agg(F.count("*").alias("different"), F.sum("texts").alias("texts"))
        .where((F.col("different") >= min_documents) & (2 * F.col("different") >= F.col("texts")))
        .select("template"))


def drop_template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_documents: int = 25, depth: int = 3) -> DataFrame:
    """``docs`` without the lines whose template occurs in ``min_documents`` or more different documents.

    Adds ``n_dropped_lines``; every other column and every row stays.
    """
    names = docs.columns
    keyed = docs.withColumns({
        "_id": F.col(doc_id), "_text_key": F.xxhash64(F.col(text))})
    keys = stored(template_keys(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                                            F.xxhash64(F.col(text)).alias("text_key")), depth), "line-templates")
    dropped = (
        keys.select("doc_id", "text_key", "line_no", F.explode("templates").alias("template"))
        .join(_recurring(keys, min_documents), "template", "left_semi")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"))
        .agg(F.collect_set("line_no").alias("_dropped")))
    rest = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    return (keyed.join(dropped, ["_id", "_text_key"], "left")
            .withColumn(text, F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(rest))
            .withColumn("n_dropped_lines", F.coalesce(F.size("_dropped"), F.lit(0)))
            .select(*names, "n_dropped_lines"))
