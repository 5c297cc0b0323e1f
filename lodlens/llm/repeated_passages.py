"""Remove passages that an earlier document already holds, word by word.

A passage is any run of ``size`` consecutive words.  Documents are dealt into blocks of a
few megabytes by a hash of their id.  Three steps find all passages:

1. **Confirm.**  Every block sends each of its distinct passages once, as a hash with the
   smallest id that has it, to the task that owns this range of hashes.  That task tells
   the blocks which of their passages an earlier document of another block holds.  A
   passage that a third of all documents share counts once per block there.
2. **Compile.**  Each block joins its own passages with the reports.  Overlapping passages
   of a document join into longer ones, which make an Aho-Corasick automaton for the
   block.  A letter of the automaton stands for a word.
3. **Stream.**  All documents of the block run through the automaton, which locates every
   occurrence, also overlapping ones.

A null or blank text has no words.  Rows that repeat an id are documents of the same
age, so neither removes words from the other.  Rows without an id keep all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodlens.llm import words as W

_PASSAGES_PER_TASK = 1 << 20
_BLOCK_BYTES = 2 << 20
_NO_ID = -2**63
_LETTERS = 0x10F000 - 0xE000


def _planes(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second ones and so on: equal bytes compress away."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _letters(hashes: np.ndarray) -> str:
    """One character per word, from above the surrogates."""
    return ((hashes % np.uint64(_LETTERS)).astype("<u4") + np.uint32(0xE000)).tobytes().decode("utf-32-le")


def _first_ids(passages: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct passage, ascending, and the smallest id that it comes with."""
    if not len(passages):
        return passages, ids
    order = np.argsort(passages)
    passages, ids = passages[order], ids[order]
    new = np.flatnonzero(np.r_[True, passages[1:] != passages[:-1]])
    return passages[new], np.minimum.reduceat(ids, new)


def _own_passages(words: W.Words, hashes: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct passages of some documents with the smallest id of each; documents without an id have none."""
    windows = W.window_hashes(hashes, size)
    owner = ids[words.row[:len(windows)]]
    inside = W.within_row(words, size) & (owner != _NO_ID)
    return _first_ids(windows[inside], owner[inside])


def _locate(texts: pa.Array, ids: np.ndarray, passages: np.ndarray, firsts: np.ndarray, size: int) -> dict:
    """Results of a block's documents, given the passages that other blocks hold and the first document of each."""
    import ahocorasick

    words = W.split(texts)
    hashes = W.hashes(words)
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    own_passages, own_firsts = _own_passages(words, hashes, ids, size)
    passages, firsts = _first_ids(np.r_[own_passages, passages], np.r_[own_firsts, firsts])
    if len(passages):
        own = W.window_hashes(hashes, size)
        known = np.minimum(np.searchsorted(passages, own), len(passages) - 1)
        valid = W.within_row(words, size) & (passages[known] == own) & (firsts[known] < ids[words.row[:len(own)]])
        start = np.flatnonzero(valid & ~np.r_[False, valid[:-1]])
        end = np.flatnonzero(valid & ~np.r_[valid[1:], False]) + size
        whole = W.sequence_hashes(hashes, start, end)
        distinct = np.unique(whole, return_index=True)[1]
        letters, automaton = _letters(hashes), ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in distinct.tolist():
            automaton.add_word(letters[start[i]:end[i]], i)
        if len(automaton):
            automaton.make_automaton()
            # A passage counts where each of its parts is older than the document.
            newest = np.array([firsts[known[a:b - size + 1]].max() for a, b in zip(start[distinct], end[distinct])])
            newest = dict(zip(distinct.tolist(), newest.tolist()))
            found = [(last + 1 - (end[i] - start[i]), last + 1, i)
                     for row, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())) if b - a >= size
                     for last, i in automaton.iter(letters, a, b) if newest[i] < ids[row]]
            if found:
                a, b, i = np.array(found).T
                same = W.sequence_hashes(hashes, a, b) == whole[i]
                np.add.at(covered, a[same], 1)
                np.subtract.at(covered, b[same], 1)
    kept = np.cumsum(covered[:-1]) == 0

    # A removed word goes with the white space after it.
    following = np.r_[words.start[1:], len(words.data)]
    following = np.minimum(following, words.offsets[words.row + 1])
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[words.start[~kept]] += 1
    np.subtract.at(edge, following[~kept], 1)
    take = np.cumsum(edge[:-1], dtype=np.int8) == 0
    offsets = np.r_[0, np.cumsum(take)][words.offsets]
    left = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[take])]).cast(pa.string())
    return {"n_words": pa.array(np.diff(words.bounds)), "n_removed": pa.array(words.per_row(~kept)),
            "text": pc.if_else(texts.is_valid(), left, None)}


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and the text that is left.

    Removed is each word inside a run of ``size`` words that also occurs in a document
    with a smaller id, together with the white space after it.  A null text stays null.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    volume = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shift = np.uint64(64 - max(4, (volume // (6 * _PASSAGES_PER_TASK)).bit_length()))
    n_blocks = max(64, volume // _BLOCK_BYTES)
    # Both uses of the blocks have this exchange in common.  The length spreads rows without an id.
    blocks = (docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(n_blocks)))
              .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block"))

    def column(table: pa.Table, name: str):
        return table[name].combine_chunks() if table[name].num_chunks != 1 else table[name].chunk(0)

    def ids_of(table: pa.Table) -> np.ndarray:
        return np.asarray(column(table, "doc_id").fill_null(_NO_ID))

    def index(table: pa.Table) -> pa.Table:
        words = W.split(column(table, "text"))
        passages, ids = _own_passages(words, W.hashes(words), ids_of(table), size)
        owner = passages >> shift
        cuts = np.r_[0, np.flatnonzero(owner[1:] != owner[:-1]) + 1, len(owner)] if len(owner) else np.zeros(1, np.int64)
        parts = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
        return pa.table({
            "range": pa.array(owner[cuts[:-1]].astype(np.int64)),
            "block": pa.array([table["block"][0].as_py()] * len(parts), pa.int64()),
            "passages": pa.array([_planes(np.diff(passages[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
            "ids": pa.array([_planes(ids[a:b]) for a, b in parts], pa.binary())})

    def confirm(table: pa.Table) -> pa.Table:
        parts = [np.cumsum(_from_planes(x.as_py()), dtype=np.uint64) for x in table["passages"]]
        known, firsts = _first_ids(np.concatenate(parts), np.concatenate(
            [_from_planes(x.as_py()) for x in table["ids"]]).view(np.int64))
        out = []
        for block, passages, ids in zip(table["block"].to_pylist(), parts, table["ids"]):
            first = firsts[np.searchsorted(known, passages)]
            earlier = first < _from_planes(ids.as_py()).view(np.int64)
            if earlier.any():
                out.append((block, passages[earlier].tobytes(), first[earlier].tobytes()))
        return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(
            [("block", pa.int64()), ("passages", pa.binary()), ("firsts", pa.binary())])})

    def locate(table: pa.Table, reports: pa.Table) -> pa.Table:
        passages = np.frombuffer(b"".join(reports["passages"].to_pylist()), dtype=np.uint64)
        firsts = np.frombuffer(b"".join(reports["firsts"].to_pylist()), dtype=np.int64)
        return pa.table({"doc_id": column(table, "doc_id")}
                        | _locate(column(table, "text"), ids_of(table), passages, firsts, size))

    reports = (blocks.groupBy("block").applyInArrow(index, "range long, block long, passages binary, ids binary")
               .groupBy("range").applyInArrow(confirm, "block long, passages binary, firsts binary"))
    return (blocks.groupBy("block").cogroup(reports.groupBy("block"))
            .applyInArrow(locate, "doc_id long, n_words long, n_removed long, text string"))
