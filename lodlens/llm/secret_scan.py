"""Find credentials in texts: known shapes, and random strings that a tokenizer packs badly.

Three shapes come from patterns: an assignment to a name such as ``password``,
a cloud access key, and a long hexadecimal string.  Other secrets have no fixed
shape, but they are random.  A byte-pair vocabulary learned from ordinary text
gives such a string a token for about every one or two characters, and words a
token for three or more.  So every long unbroken string with letters is tokenized,
and a low number of characters per token marks it as ``random``.  Known identifiers
(UUIDs and digests) and the spans of the three shapes are cut out first, and what is
left on either side is tested by itself.  A path or an assignment can hold a secret
among words, so where the whole is no secret, its long components are tested too.

A null or empty text has no spans.  Spans are in characters, end exclusive.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LEAST = 20
_UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % _LEAST)
_COMPONENT = re.compile(r"[^/=]{%d,}" % _LEAST)
_LETTER = re.compile("[A-Za-z]")
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
_DIGEST = re.compile(r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![A-Za-z0-9])")
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("text", pat_str=_SPLIT, special_tokens={},
                             mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pairs})


def _rests(text: str, start: int, end: int, spans: list[tuple[int, int]]):
    """The long parts of ``start`` to ``end`` outside of identifiers and of ``spans``."""
    cuts = [m.span() for m in _UUID.finditer(text, start, end)] + spans
    cuts += [m.span() for m in _DIGEST.finditer(text, start, end) if m.end() - m.start() in _DIGEST_LENGTHS]
    for a, b in [*sorted(cuts), (end, end)]:
        if a - start >= _LEAST:
            yield start, a
        start = max(start, b)


def find_secrets(text: str, encoding, max_chars_per_token: float) -> list[tuple[int, int, str]]:
    """All spans (start, kind number, end) of one text, by start and then kind."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    shapes: list[tuple[int, int]] = []  # the shapes' spans in order, joined where they overlap
    for start, _, end in sorted(found):
        if shapes and start < shapes[-1][1]:
            shapes[-1] = shapes[-1][0], max(end, shapes[-1][1])
        else:
            shapes.append((start, end))

    def is_random(start: int, end: int) -> bool:
        if not _LETTER.search(text, start, end):
            return False
        # The tokenizer's time grows with the square of an unbroken string, so long ones go in parts.
        tokens = sum(len(encoding.encode_ordinary(text[i:min(i + 4096, end)])) for i in range(start, end, 4096))
        return end - start <= max_chars_per_token * tokens

    at = 0
    for m in _UNBROKEN.finditer(text):
        while at < len(shapes) and shapes[at][1] <= m.start():
            at += 1
        to = at
        while to < len(shapes) and shapes[to][0] < m.end():
            to += 1
        for start, end in _rests(text, *m.span(), shapes[at:to]):
            if is_random(start, end):
                found.append((start, 3, end))
            else:
                found += [(c.start(), 3, c.end()) for c in _COMPONENT.finditer(text, start, end)
                          if c.end() - c.start() < end - start and is_random(*c.span())]
    return sorted(found)


def _joined(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _ranks(vocabulary: str | None) -> bytes:
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 vocabulary: str | None = None, max_chars_per_token: float = 2.2) -> DataFrame:
    """One row per row of ``docs``: counts of each shape, a digest of their spans, and all spans.

    ``vocabulary`` is a file of byte-pair ranks that every executor can open
    (default: ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``).
    """

    def scan(batches):
        encoding = _encoding(_ranks(vocabulary))
        for batch in batches:
            spans = [find_secrets(t.as_py() or "", encoding, max_chars_per_token) for t in batch["text"]]
            base = [[s for s in one if s[1] < 3] for one in spans]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                **{f"n_{kind}": pa.array([sum(s[1] == k for s in one) for one in spans], pa.int64())
                   for k, kind in enumerate(KINDS)},
                "base_sha256": pa.array([hashlib.sha256(_joined(one).encode()).hexdigest() for one in base]),
                "spans": pa.array([_joined(one) for one in spans], pa.string()),
            })

    found = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def redact_secrets(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
                   max_chars_per_token: float = 2.2, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mark``; a null text stays null."""

    def clean(batches):
        encoding = _encoding(_ranks(vocabulary))
        for batch in batches:
            out = []
            for value in batch[text]:
                value = value.as_py()
                kept, at = [], 0
                for start, _, end in find_secrets(value or "", encoding, max_chars_per_token):
                    if end > at:
                        kept += [value[at:max(start, at)], mark if start >= at else ""]
                        at = end
                out.append(value if value is None or not at else "".join(kept) + value[at:])
            i = batch.schema.get_field_index(text)
            yield batch.set_column(i, batch.schema.field(i), pa.array(out, batch.schema.field(i).type))

    return docs.mapInArrow(clean, docs.schema)
