"""Find exact copies when documents arrive in batches.

What is already stored is an immutable snapshot of digests, dealt into buckets.  Each
bucket has a static binary-fuse filter of about nine bits a digest.  A new batch is first
grouped by digest, so its own copies are found without the snapshot.  Its distinct digests
are then screened by the filters.  Only those that may be known are joined with the
snapshot's exact buckets, where the whole SHA-256 and the length in bytes decide.

Texts are equal if they are identical after every run of white space becomes one space.
A null text counts as empty.  Of equal texts the row with the smallest id stays; if an id
repeats, only one of its rows does.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodlens.llm.common import stored
from lodlens.llm.words import mix

_KEYS_PER_BUCKET = 1 << 17


class FuseFilter:
    """Static set of 64-bit keys: no false negatives, one false positive in 256."""

    def __init__(self, seed: int, segment: int, prints: np.ndarray):
        self.seed, self.segment, self.prints = seed, segment, prints

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Three places per key in neighbouring segments, and its fingerprint."""
        h = mix(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
        starts = np.uint64(size // segment - 2)
        first = ((h >> np.uint64(32)) * starts) >> np.uint64(32)
        inner = mix(h.copy())
        places = [((first + np.uint64(k)) * np.uint64(segment)
                   + ((inner >> np.uint64(20 * k)) & np.uint64(segment - 1))).astype(np.int64) for k in range(3)]
        return np.stack(places), (h & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        n = max(len(keys), 2)
        segment = min(1 << 18, 1 << int(math.log(n) / math.log(3.33) + 2.25))
        wanted = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        size = (max(1, math.ceil(wanted / segment)) + 2) * segment
        for seed in range(1, 1000):
            places, prints = cls._places(keys, seed, segment, size)
            count = np.bincount(places.ravel(), minlength=size)
            owners = np.zeros(size, dtype=np.int64)
            for row in places:
                np.add.at(owners, row, np.arange(len(keys)))
            peeled, left = [], len(keys)
            while left:
                alone = np.flatnonzero(count == 1)
                if not len(alone):
                    break
                own, at = np.unique(owners[alone], return_index=True)
                peeled.append((own, alone[at]))
                for row in places[:, own]:
                    np.subtract.at(count, row, 1)
                    np.subtract.at(owners, row, own)
                left -= len(own)
            if not left:
                table = np.zeros(size, dtype=np.uint8)
                for own, place in reversed(peeled):
                    a, b, c = table[places[:, own]]
                    table[place] = prints[own] ^ a ^ b ^ c
                return cls(seed, segment, table)
        raise RuntimeError("no seed places all keys")

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.prints))
        a, b, c = self.prints[places]
        return (a ^ b ^ c) == prints


def text_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, text_sha256, n_bytes and the 64-bit digest that filters use."""
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), plain.alias("plain"))
            .select("doc_id", F.sha2("plain", 256).alias("text_sha256"), F.octet_length("plain").alias("n_bytes"))
            .withColumn("digest", F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")))


def group_copies(digests: DataFrame) -> DataFrame:
    """One row per distinct text: how many rows have it, and which stays."""
    return (digests.groupBy("text_sha256", "n_bytes", "digest")
            .agg(F.count("*").alias("rows"), F.min(F.struct("doc_id", "row_id")).alias("stays")))


def build_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot's digests: (bucket, seed, segment, prints)."""

    def build(table: pa.Table) -> pa.Table:
        made = FuseFilter.build(np.asarray(table["digest"]).view(np.uint64))
        return pa.table({"bucket": table["bucket"][:1], "seed": pa.array([made.seed], pa.int32()),
                         "segment": pa.array([made.segment], pa.int32()), "prints": [made.prints.tobytes()]})

    return (snapshot.select(F.pmod("digest", F.lit(buckets)).cast("int").alias("bucket"), "digest")
            .groupBy("bucket").applyInArrow(build, "bucket int, seed int, segment int, prints binary"))


def screen(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``batch`` that the snapshot may hold."""

    def test(found: pa.Table, filters: pa.Table) -> pa.Table:
        digests = found.select(["digest"])
        if not len(filters) or not len(found):
            return digests.slice(0, 0)
        f = filters.to_pylist()[0]
        held = FuseFilter(f["seed"], f["segment"], np.frombuffer(f["prints"], dtype=np.uint8))
        return digests.filter(pa.array(held.may_hold(np.asarray(digests["digest"]).view(np.uint64))))

    keyed = batch.select(F.pmod("digest", F.lit(buckets)).cast("int").alias("bucket"), "digest").distinct()
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(test, "digest long")


def add_batch(snapshot: DataFrame, filters: DataFrame, batch: DataFrame, buckets: int) -> DataFrame:
    """Groups of the snapshot and a new batch together (both as ``group_copies`` returns them)."""
    exact = ["digest", "text_sha256", "n_bytes"]
    known = batch.join(screen(batch, filters, buckets), "digest", "left_semi")
    known = known.join(snapshot.select(*exact), exact, "left_semi")
    new = batch.join(known.select(*exact), exact, "left_anti")
    more = known.select(*exact, F.col("rows").alias("more"), F.col("stays").alias("other"))
    return (snapshot.join(more, exact, "left")
            .select("text_sha256", "n_bytes", "digest", (F.col("rows") + F.coalesce("more", F.lit(0))).alias("rows"),
                    F.least("stays", "other").alias("stays"))
            .unionByName(new))


def find_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    The older half of the ids is taken as the snapshot and the newer half as a batch that
    arrives later.
    """
    digests = stored(text_digests(docs, doc_id, text).withColumn("row_id", F.monotonically_increasing_id()), "digests")
    low, high, n = digests.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    middle = 0 if low is None else (low + high) // 2
    buckets = n // _KEYS_PER_BUCKET + 1
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    snapshot = group_copies(digests.where(older))
    groups = add_batch(snapshot, build_filters(snapshot, buckets), group_copies(digests.where(~older)), buckets)
    return (digests.join(groups.select("text_sha256", "rows", "stays"), "text_sha256")
            .select("doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("rows").alias("group_size"),
                    (F.col("row_id") == F.col("stays.row_id")).alias("kept"), "text_sha256"))
