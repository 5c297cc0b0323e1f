"""Identify a text's language by how few phrases of each language it takes to write it.

For each language, a bounded sample of labelled text becomes a suffix automaton, which
knows every string that the sample contains.  A text is read once per language.  The
longest string known to the automaton is taken as a phrase, then the next one, and so on.
The language that needs the fewest phrases per character wins.

Many texts are read at once: they are cut into equal segments, and one NumPy step moves
all segments on by a character.

A null text, or one without a letter, is ``und`` with score 0.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodlens.llm.words import slices

_CODES = 64
_SPACE, _OTHER, _PAD = 0, 62, 63
_SEGMENT = 1024


@lru_cache(maxsize=2)
def _code_table(alphabet: str) -> np.ndarray:
    """Code of each character: its place in the alphabet, or whether it is another letter."""
    table = np.fromiter((_OTHER if chr(i).isalpha() else _SPACE for i in range(0x110000)), np.uint8, 0x110000)
    for i, letter in enumerate(alphabet, 1):
        table[ord(letter)] = i
    return table


def _codes(texts: list[str], alphabet: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in one array with runs of non-letters as one, and the length of each."""
    lower = [t.lower() for t in texts]
    lengths = np.array([len(t) for t in lower], dtype=np.int64)
    codes = _code_table(alphabet)[np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    ends = np.r_[0, np.cumsum(keep)][np.r_[0, np.cumsum(lengths)]]
    return codes[keep], np.diff(ends)


def suffix_automaton(codes: bytes) -> np.ndarray:
    """Transition table of the automaton of all substrings.

    Entry ``state * 64 + code`` holds twice the next state's first entry.  It is odd if the
    current string can't be extended and a new phrase begins with this character.
    """
    following, link, length = [{}], [-1], [0]
    last = 0
    for code in codes:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and code not in following[at]:
            following[at][code] = new
            at = link[at]
        if at != -1:
            to = following[at][code]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(following)
                following.append(dict(following[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at != -1 and following[at].get(code) == to:
                    following[at][code] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    table = np.ones((len(following), _CODES), dtype=np.int32)
    for code, to in following[0].items():
        table[:, code] = 2 * _CODES * to + 1
    for state, edges in enumerate(following):
        for code, to in edges.items():
            table[state, code] = 2 * _CODES * to
    table[:, _PAD] = 2 * _CODES * np.arange(len(following))
    return table.ravel()


def count_phrases(codes: np.ndarray, lengths: np.ndarray, automata: list[np.ndarray]) -> np.ndarray:
    """Phrases of each text (row) under each automaton (column)."""
    segments = -(-lengths // _SEGMENT)
    first = np.r_[0, np.cumsum(segments)]
    padded = np.full(first[-1] * _SEGMENT, _PAD, dtype=np.uint8)
    shift = first[:-1] * _SEGMENT - np.r_[0, np.cumsum(lengths)[:-1]]
    padded[np.arange(len(codes)) + np.repeat(shift, lengths)] = codes
    steps = np.ascontiguousarray(padded.reshape(-1, _SEGMENT).T)
    out = np.zeros((len(lengths), len(automata)), dtype=np.int64)
    filled = np.flatnonzero(segments)
    for k, table in enumerate(automata):
        state = np.zeros(first[-1], dtype=np.int32)
        phrases = np.ones(first[-1], dtype=np.int32)
        for step in steps:
            moved = table[state + step]
            phrases += moved & 1
            state = moved >> 1
        if len(filled):
            out[filled, k] = np.add.reduceat(phrases, first[:-1][filled])
    return out


def learn_languages(labelled: DataFrame, sample_documents: int = 24, sample_chars: int = 800) -> dict:
    """Automata of a labelled table (doc_id, text, lang).

    Each language is learned from ``sample_documents`` texts with letters, chosen by a hash
    of their id, and ``sample_chars`` characters from the middle of each.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "doc_id", F.greatest(F.lit(1), ((F.length("text") - sample_chars) / 2).cast("int")).alias("at"),
                      "text")
              .select("lang", "doc_id", F.expr(f"substring(text, at, {int(sample_chars)})").alias("text"))
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_documents)
              .select("lang", "n", "text").collect())
    samples: dict[str, str] = {}
    for row in sorted(chosen, key=lambda r: (r["lang"], r["n"])):
        samples[row["lang"]] = samples.get(row["lang"], "") + " " + row["text"]
    letters = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
    alphabet = "".join(c for c, _ in letters.most_common(_OTHER - 1))
    return {"alphabet": alphabet, "languages": list(samples),
            "automata": [suffix_automaton(_codes([text], alphabet)[0].tobytes()) for text in samples.values()]}


def identify(texts: list[str | None], model: dict) -> tuple[list[str], list[float]]:
    codes, lengths = _codes([t or "" for t in texts], model["alphabet"])
    letters = np.r_[0, np.cumsum(codes != _SPACE)][np.r_[0, np.cumsum(lengths)]]
    has_letter = np.diff(letters) > 0
    if not model["languages"]:
        return ["und"] * len(texts), [0.0] * len(texts)
    phrases = count_phrases(codes, lengths, model["automata"]) / np.maximum(lengths, 1)[:, None]
    best = phrases.argmin(axis=1)
    ordered = np.sort(np.c_[phrases, np.full(len(texts), np.inf)], axis=1)
    score = np.where(np.isinf(ordered[:, 1]), 1.0, 1 - ordered[:, 0] / np.where(ordered[:, 1] > 0, ordered[:, 1], 1))
    return ([model["languages"][b] if ok else "und" for b, ok in zip(best, has_letter)],
            np.where(has_letter, score, 0.0).tolist())


def predict_languages(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and score (0 to 1), learned from ``labelled``."""
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(labelled))

    def predict(batches):
        for batch in batches:
            for at, n in slices(batch["text"], most_bytes=4 << 20):
                names, scores = identify(batch["text"].slice(at, n).to_pylist(), model.value)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, n), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))
