"""Pack tokenized documents into training sequences of a fixed length.

Every document is tokenized whole and gets an end token; only those longer than a
sequence are cut.  How to combine the pieces is decided from the histogram of their
lengths, which is small however many pieces there are.  A configuration is a
multiset of lengths that fits one sequence.  The linear program "cover all pieces
with the fewest configurations" is solved by multiplicative weights: lengths that
are still poorly covered get a high price, and a knapsack dynamic program finds the
configuration of the highest total price.  The solution is rounded down to whole
sequences, and what is left over is filled longest piece first.

Spark then numbers the pieces of each length and looks their sequence up in that
plan.  Lengths are rounded up to a multiple of ``unit`` tokens for planning only.

A null text counts as empty and is packed as its end token alone.
"""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodlens.llm.common import stored
from lodlens.llm.words import slices

# Letters that normalizing leaves alone or only lower-cases, one by one, then perhaps ASCII marks.
_PLAIN = r"^(?P<word>[A-Za-zÀ-ÖØ-öø-įĲ-ňŊ-žЀ-џ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


class ChunkTokens(dict):
    """Token ids of strings without white space, as little-endian 32-bit values.

    The vocabulary never joins characters across white space, or letters with marks,
    so a text's ids are those of its chunks in order.  Each distinct chunk of a column
    is looked up once.  Plain words share an entry whatever their case and closing
    marks, and new ones go to the vocabulary's merges together; any other chunk takes
    the tokenizer's full path.  The cache starts anew once it holds more than ``most`` ids.
    """

    def __init__(self, tokenizer, most: int = 2_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer, self.most, self.held = tokenizer, most, 0
        self.merges = Tokenizer(tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary, suffix = tokenizer.get_vocab(), tokenizer.model.end_of_word_suffix
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def __missing__(self, chunk: str) -> bytes:
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        self.held += len(ids) + 1
        self[chunk] = np.array(ids, dtype="<u4").tobytes()
        return self[chunk]

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words; the last token of each word is marked as such."""
        lines = [" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)]
        found = self.merges.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([i for line in found for i in line.ids], dtype="<u4")
        ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
        if len(ends) != len(words):
            return [self[word] for word in words]
        self.held += len(ids)
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _look_up(self, words: list[str], others: list[str]) -> list[bytes]:
        if self.held > self.most:
            self.clear()
            self.held = 0
        new = [word for word in words if word not in self]
        self.update(zip(new, self._merge(new)))
        return list(map(self.__getitem__, words + others))

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's ids; a null text has none."""
        split = pa.compute.ascii_split_whitespace(texts.fill_null(""))
        chunks = split.flatten().dictionary_encode()
        parts = pa.compute.extract_regex(chunks.dictionary, _PLAIN)
        plain = np.asarray(parts.is_valid())
        words, marks = parts.drop_null().flatten()
        words, marks = pa.compute.utf8_lower(words).dictionary_encode(), marks.dictionary_encode()
        word_list, *others = (np.asarray(a).tolist() for a in (
            words.dictionary, marks.dictionary, chunks.dictionary.filter(parts.is_null())))
        units = _lists([*self._look_up(word_list, others[0] + others[1]), b""])

        # A plain chunk is its word and its marks; any other is itself and nothing.
        pairs = np.full((len(plain), 2), len(units) - 1)
        pairs[plain, 0] = words.indices
        pairs[plain, 1] = np.asarray(marks.indices) + len(word_list)
        pairs[~plain, 0] = np.arange(len(units) - 1 - len(others[1]), len(units) - 1)
        halves = units.take(pa.array(pairs.ravel()))
        ids = pa.ListArray.from_arrays(pa.array(np.asarray(halves.offsets)[::2]), halves.values).take(chunks.indices)
        return np.asarray(ids.values), np.asarray(ids.offsets)[np.asarray(split.offsets)]

    def encode(self, text: str) -> bytes:
        return self.encode_column(pa.array([text], pa.string()))[0].tobytes()


def _lists(ids: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))


@lru_cache(maxsize=1)
def _chunk_tokens(path: str) -> ChunkTokens:
    """One cache for all tasks that a Python worker runs."""
    from tokenizers import Tokenizer

    return ChunkTokens(Tokenizer.from_file(path))


def tokenize_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Pieces of at most ``length`` tokens: (doc_id, piece, start, length, ids)."""

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = _chunk_tokens(tokenizer)
        for batch in batches:
            for at, n in slices(batch["text"]):
                part = batch.slice(at, n)
                ids, bounds = tokens.encode_column(part["text"])
                ids = np.insert(ids, bounds[1:], end_id)
                totals = np.diff(bounds).astype(np.int64) + 1
                pieces = -(-totals // length)
                owners = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(length, totals[owners] - piece * length)
                offsets = pa.array(np.r_[0, np.cumsum(lengths)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(owners)), pa.array(piece, pa.int32()), pa.array(piece * length),
                     pa.array(lengths), pa.ListArray.from_arrays(offsets, pa.array(ids))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids array<int>")


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, counts: np.ndarray, capacity: int) -> dict[int, int]:
    """The affordable multiset of sizes with the highest total price, as {index: number}."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(int(sizes[0]), capacity + 1):
        n = fits[room]
        value = prices[:n] + best[room - sizes[:n]]
        k = int(value.argmax())
        best[room], taken[room] = value[k], k
    found: dict[int, int] = defaultdict(int)
    room = capacity
    while taken[room] >= 0:
        k = int(taken[room])
        if found[k] < counts[k]:
            found[k] += 1
        room -= int(sizes[k])
    return found


def plan_sequences(histogram: dict[int, int], capacity: int, step: float = 0.5, rounds: float = 1.0,
                   sharpness: float = 6.0) -> list[tuple[dict[int, int], int]]:
    """Configurations {size: number} with how many sequences take each; together they hold the histogram exactly."""
    plan = [({capacity: 1}, histogram[capacity])] if histogram.get(capacity) else []
    left = {size: n for size, n in histogram.items() if size < capacity and n}
    sizes = np.array(sorted(left), dtype=np.int64)
    if len(sizes):
        counts = np.array([left[s] for s in sizes], dtype=np.float64)
        covered, used = np.zeros(len(sizes)), defaultdict(float)
        while covered.min() < rounds:
            prices = sizes * np.exp(-sharpness * (covered - covered.min()))
            found = _best_configuration(sizes, prices, counts, capacity)
            index, number = np.array(list(found)), np.array(list(found.values()))
            amount = step * (counts[index] / number).min()
            covered[index] += amount * number / counts[index]
            used[tuple(sorted(found.items()))] += amount
        scale = 1 / covered.mean()
        for found, amount in sorted(used.items(), key=lambda x: -x[1]):
            many = min(int(amount * scale), *(left[sizes[k]] // n for k, n in found))
            if many:
                plan.append(({int(sizes[k]): n for k, n in found}, many))
                for k, n in found:
                    left[sizes[k]] -= n * many
    while any(left.values()):
        room, found = capacity, defaultdict(int)
        for size in sorted((s for s, n in left.items() if n), reverse=True):
            number = min(left[size], room // size)
            if number:
                found[int(size)] += int(number)
                room -= number * size
        many = min(left[s] // n for s, n in found.items())
        for s, n in found.items():
            left[s] -= n * many
        plan.append((dict(found), int(many)))
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each size: first rank of each run of places, the run's first sequence, and places per sequence."""
    runs, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for found, many in plan:
        for size, number in found.items():
            runs[size].append((ranks[size], sequence, number))
            ranks[size] += number * many
        sequence += many
    return {size: tuple(np.array(c, dtype=np.int64) for c in zip(*own)) for size, own in runs.items()}


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None,
                   length: int = 4096, end_id: int = 1, unit: int = 8) -> DataFrame:
    """One row per piece with its place: (doc_id, piece, start, length, ids, sequence_id, offset).

    A sequence is the ``ids`` of its pieces by ``offset``.

    ``tokenizer`` is a tokenizer file that every executor can open (default:
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``).  ``length`` is a multiple of ``unit``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(
        tokenize_pieces(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")),
                        tokenizer, length, end_id)
        .withColumns({"size": F.ceil(F.col("length") / unit).cast("int"),
                      "row_id": F.monotonically_increasing_id()}), "pieces")

    # Pieces of one size are numbered within blocks, so that a frequent size is no single task.
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = pieces.select("row_id", "doc_id", "piece", "length", "size",
                          F.pmod(F.xxhash64("row_id"), F.lit(blocks)).alias("block"))
    counts = sizes.groupBy("size", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("size", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    histogram = {r["size"]: r["n"] for r in sizes.groupBy("size").agg(F.count("*").alias("n")).collect()}
    slots = _slots(plan_sequences(histogram, length // unit))

    def place(batches):
        _chunk_tokens.cache_clear()  # all texts are tokenized by now, and the sorts that follow need the memory
        for batch in batches:
            size, rank = np.asarray(batch["size"]), np.asarray(batch["rank"])
            sequence = np.empty(len(size), dtype=np.int64)
            for s in np.unique(size):
                own = size == s
                first, start, number = slots[int(s)]
                run = np.searchsorted(first, rank[own], side="right") - 1
                sequence[own] = start[run] + (rank[own] - first[run]) // number[run]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("row_id", "doc_id", "piece", "length")), pa.array(sequence)],
                ["row_id", "doc_id", "piece", "length", "sequence_id"])

    ranked = (sizes.join(firsts, ["size", "block"])
              .withColumn("rank", F.col("first") - 1
                          + F.row_number().over(Window.partitionBy("size", "block").orderBy("row_id"))))
    placed = ranked.select("row_id", "doc_id", "piece", "length", "size", "rank").mapInArrow(
        place, "row_id long, doc_id long, piece int, length long, sequence_id long")
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "row_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    places = placed.select("row_id", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))
    # The places are found without the ids, which then move once.
    return (pieces.select("row_id", "doc_id", "piece", "start", "length", "ids").join(places, "row_id")
            .select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"))
