"""Document quality from repetition inside a text and from lines that a host repeats.

Each document gets a few counts of its own text.  Across documents, every line
is hashed with its white space collapsed, and the documents of a host that hold
it are counted.  A line of many otherwise different documents is boilerplate.  A
document that keeps too few words without such lines is depleted and rejected.

Copies of one document share all their lines without any of them being
boilerplate.  Documents are therefore told apart by their own text only: the lines
that resemble no line which many documents of the host hold.  A few prints, the
smallest hashes among a line's three-word windows, show the resemblance, so an edited
line of a widely copied document is not text of its own.  Documents with the same own
text count once for a line, and so do all documents without any.

Defined cases: a null or blank text has zero words and fails the base rule; a
null host is a host of its own; rows that repeat an id are judged one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodlens.llm import words as W
from lodlens.llm.common import stored

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_PRINTS = 6

_MEASURES = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, "
             "n_dup_lines long, n_repeat_words long, "
             "lines array<long>, line_words array<int>, prints array<long>")


def _count_in_rows(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero(flags[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], dtype=np.int64)


def _line_prints(windows: np.ndarray, lo: np.ndarray, hi: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``_PRINTS`` values for each line of words ``lo[i]:hi[i]``; lines of one or two words have only their hash."""
    prints = np.repeat(whole[:, None], _PRINTS, axis=1)
    some = np.flatnonzero(hi - lo >= 3)
    if len(some):
        ranges = np.stack([lo[some], hi[some] - 2], axis=1).ravel()
        for k in range(_PRINTS):
            mixed = W.mix(np.r_[windows, np.uint64(0)] ^ np.uint64(k + 1))
            prints[some, k] = np.minimum.reduceat(mixed, ranges)[::2]
    return prints


def _measure_texts(texts: pa.Array) -> dict[str, pa.Array]:
    words = W.split(texts)
    hashes = W.hashes(words)
    n = len(texts)
    in_word = np.zeros(len(words.data) + 1, dtype=np.int8)
    in_word[words.start] += 1
    in_word[words.end] -= 1
    letters = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & ((words.data & 0xC0) != 0x80)

    # Words inside three-word windows that the same text holds twice or more.
    row_key = W.mix(np.arange(1, n + 1, dtype=np.uint64))
    ok = np.flatnonzero(W.within_row(words, 3))
    windows = W.window_hashes(hashes, 3)
    again = ok[W.repeated(windows[ok] ^ row_key[words.row[ok]])]
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[again + k] = True

    lines = W.split(texts, lines=True)
    lo, hi = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    filled = np.flatnonzero(hi > lo)
    exact = W.hashes(lines)[filled] ^ row_key[lines.row[filled]]
    first = np.zeros(len(filled), dtype=bool)
    first[np.unique(exact, return_index=True)[1]] = True
    dup_lines = np.bincount(lines.row[filled][~first], minlength=n)

    # Each row's distinct normalised lines, with the number of words they cover there.
    norm = W.sequence_hashes(hashes, lo[filled], hi[filled])
    order = np.lexsort((norm, lines.row[filled]))
    row, norm, size = lines.row[filled][order], norm[order], (hi - lo)[filled][order]
    starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (norm[1:] != norm[:-1])]) if len(row) else np.zeros(0, np.int64)
    sizes = np.add.reduceat(size, starts) if len(starts) else size
    list_offsets = np.searchsorted(row[starts], np.arange(n + 1)).astype(np.int32)
    one = filled[order][starts]
    prints = _line_prints(windows, lo[one], hi[one], norm[starts])
    return {
        "n_words": pa.array(np.diff(words.bounds)),
        "word_chars": pa.array(_count_in_rows(letters, words.offsets)),
        "n_symbols": pa.array(_count_in_rows(_SYMBOL[words.data], words.offsets)),
        "n_dup_lines": pa.array(dup_lines.astype(np.int64)),
        "n_repeat_words": pa.array(words.per_row(covered)),
        "lines": pa.ListArray.from_arrays(pa.array(list_offsets), pa.array(norm[starts].view(np.int64))),
        "line_words": pa.ListArray.from_arrays(pa.array(list_offsets), pa.array(sizes.astype(np.int32))),
        "prints": pa.ListArray.from_arrays(pa.array(list_offsets * _PRINTS), pa.array(prints.ravel().view(np.int64))),
    }


def _measure(batches):
    for batch in batches:
        for at, size in W.slices(batch["text"]):
            part = batch.slice(at, size)
            columns = {"doc_id": part["doc_id"], "host": part["host"]} | _measure_texts(part["text"])
            yield pa.RecordBatch.from_pydict(columns)


def _tell_apart(batches):
    """Each document's lines that resemble widely shared ones, and a fingerprint of its other lines (0 without any)."""
    for batch in batches:
        own, lines, line_words = [], [], []
        for i in range(len(batch)):
            line, size, prints, wide = (batch[c][i].values.to_numpy(zero_copy_only=False)
                                        for c in ("lines", "line_words", "prints", "wide"))
            prints = prints.reshape(-1, _PRINTS)
            shared = np.isin(prints, wide).any(axis=1)
            own.append(0 if shared.all() else int(prints[~shared, 0].min()))
            lines.append(line[shared])
            line_words.append(size[shared])
        yield pa.RecordBatch.from_pydict({
            "row_id": batch["row_id"], "host": batch["host"], "own": pa.array(own, pa.int64()),
            "lines": pa.array(lines, pa.list_(pa.int64())), "line_words": pa.array(line_words, pa.list_(pa.int32()))})


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                  min_words: int = 50, max_repeat_percent: int = 50,
                  max_line_documents: int = 25, min_left_percent: int = 30) -> DataFrame:
    """Counts and verdict per row of ``docs``.

    ``base_failed`` holds if a text has fewer than ``min_words`` words or more
    than ``max_repeat_percent`` percent of them in repeated three-word windows.
    ``kept`` is false for those, and for documents with under
    ``min_left_percent`` percent of their words outside boilerplate lines, which
    are lines of more than ``max_line_documents`` different documents of a host.
    """
    measured = stored(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                    F.col(host).cast("string").alias("host"))
        .mapInArrow(_measure, _MEASURES)
        .withColumn("row_id", F.monotonically_increasing_id()), "line-measures")
    named = measured.withColumn("host", F.coalesce("host", F.lit("")))
    # A print and its host travel as one number; the same step takes the host out again.
    own_host = F.xxhash64("host")
    prints = named.select("row_id", own_host.alias("key"), F.explode(F.array_distinct("prints")).alias("print")).select(
        "row_id", F.col("print").bitwiseXOR(F.col("key")).alias("print"))
    widely_shared = prints.groupBy("print").agg(F.count("*").alias("documents")).where(
        F.col("documents") > max_line_documents)
    wide = (prints.join(widely_shared, "print", "left_semi")
            .groupBy("row_id").agg(F.collect_list("print").alias("wide")))
    shared = stored(
        named.select("row_id", "host", "lines", "line_words", "prints").join(wide, "row_id")
        .withColumn("wide", F.transform("wide", lambda p: p.bitwiseXOR(own_host)))
        .mapInArrow(_tell_apart, "row_id long, host string, own long, lines array<long>, line_words array<int>"),
        "shared-lines")
    lines = shared.select("row_id", "host", "own", F.explode(F.arrays_zip("lines", "line_words")).alias("line")).select(
        "row_id", "host", "own", F.col("line.lines").alias("line"), F.col("line.line_words").alias("line_words"))
    boilerplate = (
        lines.select("host", "line", "own").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("different"))
        .where(F.col("different") > max_line_documents).select("host", "line"))
    removed = (lines.join(boilerplate, ["host", "line"], "left_semi")
               .groupBy("row_id").agg(F.sum("line_words").alias("n_boilerplate_words")))
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (
        measured.drop("lines", "line_words", "prints", "host")
        .join(removed, "row_id", "left").fillna(0, ["n_boilerplate_words"])
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (100 * left >= min_left_percent * F.col("n_words")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "n_boilerplate_words"))
