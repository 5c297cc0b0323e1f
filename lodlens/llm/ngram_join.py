"""Similarity join of texts on their word n-grams, exact for any Jaccard threshold.

A document's set holds the hashes of its distinct n-grams.  Two sets link when their
Jaccard similarity reaches the threshold.

**Routing.**  Linked sets differ in few elements.  Every set is dealt into a number of
buckets by hash, more than linked sets can differ in, so linked sets have a bucket in
common that is the same in both, element by element.  Documents that share such a
bucket meet; documents that only share a common line or passage do not, because a
bucket also holds elements from the rest of the text.  The number of buckets depends
on the size of the smaller set, so a document is also dealt for slightly smaller sizes.

**Join.**  Documents that met are compared in a prefix tree of their sets, whose
elements stand in one global order.  A search walks down the tree with the overlap
found so far, which all sets below share, and leaves a branch when the elements left
cannot reach the threshold.  Only sets not yet connected are searched for.

**Large groups.**  All that meet in a bucket form a group around their smallest id.  A
document of a large group of near copies is in one such group for each bucket it shares.
It is first compared only in the group with the smallest id of all, which connects most
copies.  A group whose members are then in one component has nothing left to find.  In
each other group, the members outside its main component are compared with all the rest.
Groups are split into blocks, and such a member visits every block, so no link between
two components is missed and copies are never expanded into all pairs.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodlens.llm import words as W
from lodlens.llm.common import stored
from lodlens.operators.graph import component_labels

_BITS = np.uint64(48)
_LOW = np.uint64(2**48 - 1)
_CLASS_RATIO = 1.5


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All rows' sets in one array, each ascending, and where each starts (one more entry than rows)."""
    words = W.split(texts, lower=True)
    hashes = W.hashes(words)
    ok = np.flatnonzero(W.within_row(words, size))
    grams, row = W.window_hashes(hashes, size)[ok], words.row[ok]
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = W.sequence_hashes(hashes, words.bounds[short], words.bounds[short + 1])
        grams, row = np.r_[grams, whole], np.r_[row, short]
    keys = np.sort((row.astype(np.uint64) << _BITS) | (grams & _LOW))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    starts = np.searchsorted(keys >> _BITS, np.arange(len(texts) + 1, dtype=np.uint64))
    return keys & _LOW, starts


def _class_bounds(most: int) -> np.ndarray:
    """Set sizes at which a new size class begins."""
    bounds = [1]
    while bounds[-1] <= most:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * _CLASS_RATIO)))
    return np.array(bounds)


def _seal(*parts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(parts[0]), dtype=np.uint64)
    for part in parts:
        out = W.mix(out + part.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    return out


def _bucket_keys(elements, row, sizes, own_class, bounds, percent) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every row's filled buckets for one size class per row; rows of class -1 take no part.

    With up to ``differ`` elements in which linked sets differ and ``spare`` more
    buckets, a set with at most ``spare`` empty buckets has a filled one in common with
    each linked set.  The few other sets also give their smallest elements as keys, of
    which linked sets share one.
    """
    takes = own_class >= 0
    differ = (bounds[own_class + 1] - 1) * (100 - percent) // percent
    spare = 2 + differ // 12
    number = np.where(takes, differ + 1 + spare, 0)
    first = np.r_[0, np.cumsum(number)]
    used = takes[row]
    e, r = elements[used], row[used]
    place = first[r] + (W.mix(e.copy()) % number[r].astype(np.uint64)).astype(np.int64)
    content = np.zeros(first[-1], dtype=np.uint64)
    np.add.at(content, place, W.mix(e ^ np.uint64(0x5DEECE66D)))
    filled = np.zeros(first[-1], dtype=bool)
    filled[place] = True
    at = np.flatnonzero(filled)
    owner = np.searchsorted(first, at, side="right") - 1
    keys = _seal(content[at], own_class[owner], at - first[owner])

    n_filled = np.bincount(owner, minlength=len(sizes))
    sparse = takes & (number - n_filled > spare)
    begin = np.r_[0, np.cumsum(sizes)]
    prefix = sizes - -(-percent * sizes // 100) + 1
    low = sparse[row] & (np.arange(len(row)) - begin[row] < prefix[row])
    return np.r_[keys, _seal(elements[low])], np.r_[owner, row[low]]


def routing_keys(texts: pa.Array, ids: np.ndarray, size: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(keys, rows, n): linked texts have a key in common, directly or through equal sets.

    The first n keys stand for whole sets.  Of equal sets only the one with the smallest id
    has keys for its buckets.
    """
    elements, starts = ngram_sets(texts, size)
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    some = np.flatnonzero(sizes)
    if not len(some):
        return np.zeros(0, np.uint64), some, 0
    whole = np.add.reduceat(W.mix(elements ^ np.uint64(0xABCDEF)), starts[some])
    by_id = np.argsort(ids[some], kind="stable")
    first = np.zeros(len(sizes), dtype=bool)
    first[some[by_id[np.unique(whole[by_id], return_index=True)[1]]]] = True
    bounds = _class_bounds(int(sizes.max()))
    highest = np.searchsorted(bounds, sizes, side="right") - 1
    lowest = np.searchsorted(bounds, np.maximum(1, -(-percent * sizes // 100)), side="right") - 1
    keys, rows = [_seal(whole)], [some]
    for back in range(int((highest - lowest).max()) + 1):
        own = np.where(first & (highest - back >= lowest), highest - back, -1)
        k, r = _bucket_keys(elements, row, sizes, own, bounds, percent)
        keys.append(k)
        rows.append(r)
    return np.concatenate(keys), np.concatenate(rows), len(some)


class PrefixTree:
    """Sets in ascending order of their elements; sets with a common beginning share its nodes.

    A node stands for a run of elements.  Its sets are neighbours in sorted order, and
    those that end with the node come first.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        ordered, lengths = [sets[i] for i in self.order], np.array([len(sets[i]) for i in self.order])
        ranges, runs, self.nodes, at = [(0, len(ordered), 0)], [], [], 0
        for low, high, depth in ranges:  # grows while it is read
            first, last = ordered[low], ordered[high - 1]
            n = min(len(first), len(last))
            differs = first[depth:n] != last[depth:n]
            end = depth + (int(differs.argmax()) if differs.any() else n - depth)
            below = low + int(np.count_nonzero(lengths[low:high] == end))
            heads = np.array([s[end] for s in ordered[below:high]])
            cuts = [below, *(below + 1 + np.flatnonzero(heads[1:] != heads[:-1])).tolist(), high] if below < high else [high]
            self.nodes.append((at, at + end - depth, end, self.order[low:below],
                               range(len(ranges), len(ranges) + len(cuts) - 1),
                               int(lengths[low:high].max()), int(lengths[low:high].min())))
            ranges += [(x, y, end) for x, y in zip(cuts[:-1], cuts[1:])]
            runs.append(first[depth:end])
            at += end - depth
        self.elements = np.concatenate(runs)

    def linked(self, wanted: list[np.ndarray], percent: int):
        """Pairs (i, k): set k of the tree has a Jaccard similarity of ``percent`` or more with ``wanted[i]``.

        All wanted sets go down the tree together.  Each keeps its overlap with the path so
        far and leaves where what is left of the longest set below cannot reach the threshold.
        """
        sizes = np.array([len(w) for w in wanted])
        known, number = np.unique(np.concatenate(wanted), return_inverse=True)
        # Which wanted sets hold an element; the last row is for elements that none holds.
        held = np.zeros((len(known) + 1, len(wanted)), dtype=np.uint8)
        held[number, np.repeat(np.arange(len(wanted)), sizes)] = 1
        place = np.searchsorted(known, self.elements)
        place[known[np.minimum(place, len(known) - 1)] != self.elements] = len(known)
        stack = [(0, np.arange(len(wanted)), np.zeros(len(wanted), dtype=np.int64))]
        while stack:
            node, active, overlap = stack.pop()
            begin, to, depth, ending, children, longest, shortest = self.nodes[node]
            overlap = overlap + held[place[begin:to]].sum(axis=0, dtype=np.int32)[active]
            size = sizes[active]
            if ending:
                for i in active[100 * overlap >= percent * (size + depth - overlap)].tolist():
                    yield from ((i, k) for k in ending)
            if children:
                best = np.minimum(overlap + longest - depth, size)
                go = 100 * best >= percent * (size + np.maximum(shortest, best) - best)
                if go.any():
                    stack += [(child, active[go], overlap[go]) for child in children]


def _batches(members: list[int], sets: list[np.ndarray], most: int = 1 << 26):
    """Members in batches whose table of elements by sets has at most ``most`` cells; a longer set stands alone."""
    batch, elements = [], 0
    for i in members:
        if batch and (len(batch) + 1) * (elements + len(sets[i])) > most:
            yield batch
            batch, elements = [], 0
        batch.append(i)
        elements += len(sets[i])
    if batch:
        yield batch


def connect(ids: list[int], sets: list[np.ndarray], percent: int, labels: list[int]) -> list[tuple[int, int]]:
    """Links that connect each component of the given sets; sets with the same label are connected already."""
    tree, first = PrefixTree(sets), {}
    order = sorted(range(len(ids)), key=ids.__getitem__)
    for i in order:
        first.setdefault(labels[i], i)
    top, links = [first[label] for label in labels], []

    def find(i: int) -> int:
        while top[i] != i:
            top[i] = top[top[i]]
            i = top[i]
        return i

    def search(batch: list[int]) -> None:
        for i, k in tree.linked([sets[i] for i in batch], percent):
            a, b = find(batch[i]), find(k)
            if a != b:
                top[max(a, b)] = min(a, b)
                links.append((ids[batch[i]], ids[k]))

    # A link between two components has an end outside the largest one known,
    # so sets inside it need no search of their own.
    centre = first[Counter(labels[i] for i in order).most_common(1)[0][0]]
    search([centre])
    for batch in _batches([i for i in order if find(i) != find(centre)], sets):
        search(batch)
    return links


def _grouped_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The n-gram sets of the given documents as (doc_id, grams), six bytes an element."""

    def pack(batches):
        for batch in batches:
            for at, n in W.slices(batch["text"]):
                elements, starts = ngram_sets(batch["text"].slice(at, n), size)
                six = np.ascontiguousarray(elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
                grams = pa.Array.from_buffers(pa.large_binary(), n, [
                    None, pa.py_buffer((starts * 6).astype(np.int64)), pa.py_buffer(six)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, n), grams], ["doc_id", "grams"])

    # The ids grow with the documents, so the join is a shuffle at every size.
    return docs.join(ids.hint("merge"), "doc_id", "left_semi").mapInArrow(pack, "doc_id long, grams binary")


def _compare(sets: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) among the documents of each cell (hub, block, doc_id, label)."""

    def join(table: pa.Table) -> pa.Table:
        sets = []
        for value in table["grams"]:
            six = np.frombuffer(value.as_py(), dtype=np.uint8).reshape(-1, 6)
            sets.append(np.pad(six, ((0, 0), (0, 2))).view("<u8").ravel())
        links = connect(table["doc_id"].to_pylist(), sets, percent, table["label"].to_pylist())
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()),
                         "dst": pa.array([b for _, b in links], pa.int64())})

    return (sets.join(cells.hint("merge"), "doc_id").select("hub", "block", "doc_id", "label", "grams")
            .groupBy("hub", "block").applyInArrow(join, "src long, dst long"))


def _component_labels(docs: DataFrame, size: int, percent: int, block: int = 500) -> DataFrame:
    """(node, label) of every document in ``docs`` (doc_id, text) that links with another: its component's smallest id."""

    def route(batches):
        for batch in batches:
            for at, n in W.slices(batch["text"]):
                ids = np.asarray(batch["doc_id"].slice(at, n))
                keys, rows, n_whole = routing_keys(batch["text"].slice(at, n), ids, size, percent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(((keys & ~np.uint64(1)) | (np.arange(len(keys)) < n_whole)).view(np.int64)), pa.array(ids[rows])],
                    ["key", "doc_id"])

    # One row per document with the smallest ids of the groups it is in.  Keys of whole sets are
    # odd and all others even, so rows are dealt and sorted by one number.
    meet = Window.partitionBy("key")
    met = stored(
        docs.where("doc_id is not null").mapInArrow(route, "key long, doc_id long")
        .withColumn("hub", F.min("doc_id").over(meet)).withColumn("whole", F.col("key") % 2 != 0)
        .where("whole or doc_id != hub").select("hub", "doc_id", "whole").distinct()
        .groupBy("doc_id").agg(F.collect_set(F.when(F.col("whole"), F.col("hub"))).alias("equal"),
                               F.collect_set(F.when(~F.col("whole"), F.col("hub"))).alias("hubs")), "ngram-groups")
    # Equal sets are linked as they are; the one with the smallest id stands for all of them.
    equal = met.select(F.explode("equal").alias("src"), F.col("doc_id").alias("dst")).where("src != dst")
    near = met.where("size(hubs) > 0 and array_max(equal) >= doc_id").select("doc_id", "hubs")
    ids = near.select(F.explode(F.array_append("hubs", F.col("doc_id"))).alias("doc_id")).distinct()
    sets = stored(_grouped_sets(docs, ids, size), "ngram-sets")

    def blocks_of(members):
        return F.ceil(members / block).cast("int")

    own_block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)

    nearest = near.select(F.array_min("hubs").alias("hub"), "doc_id")
    blocks = nearest.groupBy("hub").agg(blocks_of(F.count("*")).alias("blocks"))
    cells = (nearest.join(blocks, "hub").select("hub", own_block.alias("block"), "doc_id")
             .union(blocks.select("hub", F.explode(every_block), "hub")).withColumn("label", F.col("doc_id")))
    labels = component_labels(stored(_compare(sets, cells, percent).union(equal), "ngram-links"))

    named = labels.select(F.col("node").alias("doc_id"), "label")
    members = (near.join(named, "doc_id", "left")
               .select(F.explode("hubs").alias("hub"), "doc_id", F.coalesce("label", "doc_id").alias("label"),
                       F.array_min("hubs").alias("nearest")))
    hubs = (members.select(F.col("hub").alias("doc_id")).distinct().join(named, "doc_id", "left")
            .select(F.col("doc_id").alias("hub"), "doc_id", F.coalesce("label", "doc_id"), F.col("doc_id")))
    members = members.union(hubs)
    unfinished = (
        members.groupBy("hub").agg(
            F.max(F.when(F.col("doc_id") == F.col("hub"), F.col("label"))).alias("hub_label"),
            blocks_of(F.count("*")).alias("blocks"), F.max(F.col("nearest") != F.col("hub")).alias("more"),
            (F.min("label") != F.max("label")).alias("apart"))
        .where("apart and (more or blocks > 1)").select("hub", "hub_label", "blocks"))
    cells = members.join(unfinished, "hub").select(
        "hub", F.explode(F.when(F.col("label") != F.col("hub_label"), every_block).otherwise(F.array(own_block))).alias("block"),
        "doc_id", "label")
    links = stored(_compare(sets, cells, percent), "ngram-links")
    if not links.isEmpty():
        labels = component_labels(labels.select(F.col("label").alias("src"), F.col("node").alias("dst")).union(links))
    return labels.select("node", "label")


def ngram_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                     percent: int = 80, block: int = 500) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles (its set's size) and component_id.

    ``component_id`` is the smallest doc_id reachable over links of ``percent`` or more
    similarity on ``size``-word n-grams, with A-Z lower-cased.  A shorter text counts as
    one n-gram.  A null or blank text has an empty set and links with nothing.  Rows that
    repeat an id count as one document that has the links of each.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def measure(batches):
        for batch in batches:
            for at, n in W.slices(batch["text"]):
                _, starts = ngram_sets(batch["text"].slice(at, n), size)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, n), pa.array(np.diff(starts))],
                                                 ["doc_id", "n_shingles"])

    labels = _component_labels(docs, size, percent, block)
    return (docs.mapInArrow(measure, "doc_id long, n_shingles long")
            .join(labels.select(F.col("node").alias("doc_id"), "label"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gone = _component_labels(texts, size, percent).where("label != node").select(F.col("node").alias(doc_id)).distinct()
    return docs.join(gone, doc_id, "left_anti")
