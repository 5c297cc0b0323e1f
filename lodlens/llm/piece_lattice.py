"""Encode and decode text with a SentencePiece model.

Pieces never reach across a word, so each word is segmented on its own:

1. Every substring up to the longest piece's length is looked up in the piece table.
   The hits are the edges of the word's lattice.
2. The edges are sorted by score.
3. A fold over them finds the path.  It starts from single characters and joins two
   neighbours whenever the next edge spans exactly these two.

The fold takes edges in order of score instead of adding scores up, as the best sum
does.  The model's merges are ranked that way, and only this order gives the ids that the
model was trained with.  A character without a piece becomes its UTF-8 bytes.

The piece table has the fixed size of the vocabulary, so every task holds it whole and
encodes its documents where they are.  Neither words nor ids are shuffled.  The different
words of a few megabytes of text are segmented together and then forgotten, so a task's
memory does not grow with the number of words that it meets.

Defined cases: a null text counts as empty and has no ids.  Runs of three or more spaces
have pieces of their own that do not follow the merge order.  They are filled from the
left, which decodes to the same text but may use other pieces than the library does.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodlens.llm.words import slices

_SPACE = "▁"


def piece_table(spark: SparkSession, model: str | None = None) -> DataFrame:
    """All pieces of a model file: (piece, id, score, hex); ``hex`` is what a piece stands for.

    Only ordinary pieces have a ``piece``.  The default is ``piece_bpe_32k.model`` in
    ``TOKENIZER_DIR``.
    """
    from sentencepiece import SentencePieceProcessor

    read = SentencePieceProcessor(model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = []
    for i in range(read.get_piece_size()):
        piece = read.id_to_piece(i)
        if read.is_byte(i):
            rows.append((None, i, 0.0, piece[3:5]))
        elif read.is_control(i) or read.is_unknown(i) or read.is_unused(i):
            rows.append((None, i, 0.0, ""))
        else:
            rows.append((piece, i, read.get_score(i), piece.replace(_SPACE, " ").encode().hex()))
    return spark.createDataFrame(rows, "piece string, id int, score double, hex string")


class Lattice:
    """Segments many words at once.

    The beginnings of pieces are numbered; 0 is the empty one.  A beginning and the
    character after it lead to a longer beginning, so all places of all words are looked
    up together, one length after the other.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], first_byte: int):
        numbers = {"": 0}
        for piece in pieces:
            for i in range(1, len(piece) + 1):
                numbers.setdefault(piece[:i], len(numbers))
        steps = sorted((numbers[part[:-1]] << 21 | ord(part[-1]), number) for part, number in numbers.items() if part)
        self.steps, self.longer = (np.array(x, dtype=np.int64) for x in zip(*steps))
        self.first_byte = first_byte
        self.ids = np.full(len(numbers), -1, dtype=np.int32)
        self.ranks = np.zeros(len(numbers), dtype=np.int64)
        ranks = {score: i for i, score in enumerate(sorted({score for _, score in pieces.values()}, reverse=True))}
        for piece, (i, score) in pieces.items():
            self.ids[numbers[piece]], self.ranks[numbers[piece]] = i, ranks[score]

    def _step(self, begun: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The beginning that each one becomes with the next character; 0 if no piece goes on so."""
        wanted = begun << 21 | chars
        at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
        return np.where(self.steps[at] == wanted, self.longer[at], 0)

    def _edges(self, chars: np.ndarray, begun: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of two or more characters: where each starts and ends, and its number.  By start, then end."""
        start, found = np.flatnonzero(begun), []
        part, size = begun[start], 1
        while len(start):
            part = self._step(part, chars[start + size])
            start, part, size = start[part > 0], part[part > 0], size + 1
            whole = self.ids[part] >= 0
            found.append((start[whole], start[whole] + size, part[whole]))
        start, end, part = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        order = np.argsort(start, kind="stable")
        return start[order], end[order], part[order]

    def segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each word has."""
        chars = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        chars[chars == 32] = ord(_SPACE)
        size = len(chars)
        bounds = np.zeros(len(words) + 1, dtype=np.int64)
        np.cumsum(pa.compute.utf8_length(words), out=bounds[1:])
        symbol = self._step(np.zeros(size, dtype=np.int64), chars)
        # No piece goes on into the next word: its first character counts as none there.
        inner = np.append(chars, 0x1FFFFF)
        inner[bounds] = 0x1FFFFF
        start, end, part = self._edges(inner, symbol)

        # Edges that share no inner place are independent.  Such groups are folded side by side.
        inside = np.cumsum(np.bincount(start + 1, minlength=size + 1) - np.bincount(end, minlength=size + 1))
        group = np.cumsum(inside == 0)[start]
        order = np.argsort(group * len(self.ranks) + self.ranks[part], kind="stable")
        start, end, part, group = start[order], end[order], part[order], group[order]
        # Where the symbol that begins at a place ends; 0 inside a symbol.
        until = np.append(np.arange(1, size + 1), 0)
        at = np.flatnonzero(np.diff(group, prepend=-1))
        last = np.append(at[1:], len(group))
        while len(at) > 30:
            i, j = start[at], end[at]
            middle = until[i]
            joins = (middle > 0) & (middle < j) & (until[middle] == j)
            i, j, middle = i[joins], j[joins], middle[joins]
            until[i], until[middle], symbol[i] = j, 0, part[at[joins]]
            at += 1
            at, last = at[at < last], last[at < last]
        for a, b in zip(at, last):
            for i, j, piece in zip(start[a:b].tolist(), end[a:b].tolist(), part[a:b].tolist()):
                middle = until[i]
                if 0 < middle < j and until[middle] == j:
                    until[i], until[middle], symbol[i] = j, 0, piece

        begins = np.flatnonzero(until)
        ids = self.ids[symbol[begins]]
        unknown = chars[begins[ids < 0]]
        counts = np.zeros(size + 1, dtype=np.int64)
        counts[begins + 1] = 1
        counts[begins[ids < 0] + 1] += (unknown > 0x7F).astype(np.int64) + (unknown > 0x7FF) + (unknown > 0xFFFF)
        ends = np.cumsum(counts)
        out = np.full(ends[-1], -1, dtype=np.int32)
        out[ends[begins[ids >= 0]]] = ids[ids >= 0]
        as_bytes = unknown.astype(np.uint32).tobytes().decode("utf-32-le").encode()
        out[out < 0] = np.frombuffer(as_bytes, dtype=np.uint8).astype(np.int32) + self.first_byte
        return out, np.diff(ends[bounds])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of a column, each with the spaces before it, and the first word of each row."""
    texts = pa.compute.replace_substring(texts.cast(pa.large_string()).fill_null(""), _SPACE, " ")
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pa.compute.if_else(pa.compute.equal(texts, empty), empty, pa.compute.binary_join_element_wise(space, texts, empty))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    spaces = np.frombuffer(data or b"", dtype=np.uint8)[:offsets[-1]] == 32
    first = spaces.copy()
    first[1:] &= ~spaces[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(first), offsets[-1])
    words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return words, np.searchsorted(starts, offsets)


def encode_texts(docs: DataFrame, pieces: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and ids."""
    table = pieces.collect()
    first_byte = next(r["id"] for r in table if r["piece"] is None and r["hex"] == "00")
    lattice = Lattice({r["piece"]: (r["id"], r["score"]) for r in table if r["piece"] is not None}, first_byte)

    def encode(batches):
        for batch in batches:
            for at, n in slices(batch["text"]):
                words, bounds = _split_words(batch["text"].slice(at, n))
                words = words.dictionary_encode()
                distinct = words.dictionary
                done = [lattice.segment(distinct.slice(*part)) for part in slices(distinct, 1 << 19)]
                ids, counts = (np.concatenate(x) for x in zip(*done)) if done else [np.zeros(0, np.int32)] * 2
                ends = np.cumsum([0, *counts])
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)).take(words.indices)
                rows = pa.ListArray.from_arrays(found.offsets.take(pa.array(bounds)), found.values)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, n), rows], ["doc_id", "ids"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of each row.

    The piece table has the fixed size of the vocabulary, so it is one constant that each
    task looks its ids up in.
    """
    known = {r["id"]: bytes.fromhex(r["hex"]) for r in pieces.select("id", "hex").collect()}
    table = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())

    def text_of(ids: pa.Array) -> pa.Array:
        parts = table.take(ids.flatten())
        ends = np.frombuffer(parts.buffers()[1], dtype=np.int64)[np.asarray(ids.offsets) - ids.offsets[0].as_py()]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), parts.buffers()[2]])
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that are no whole characters
            texts = pa.array([value.decode("utf-8", "replace") for value in texts.to_pylist()], pa.large_string())
        led = pa.compute.starts_with(texts, " ")
        return pa.compute.if_else(led, pa.compute.utf8_slice_codeunits(texts, 1), texts).cast(pa.string())

    def decode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], text_of(part["ids"])], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
