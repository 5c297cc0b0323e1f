"""Whiten embeddings: uncorrelated components of equal variance, from exact sums.

Entries become whole numbers, so every sum is exact and does not depend on how Spark
deals the rows.  Covariances come from variances alone (polarisation): the variance of
the sum of two dimensions exceeds the sum of their variances by twice their covariance.
Tasks add up the squared centred value of every dimension and of every sum of two
dimensions; those totals, whose number depends on the vectors' length only, are all that
reaches the driver, where the matrix is put together for ``eigh``.

Vectors that are null or hold null or non-finite entries are left out, as are those of
another length than most.  Repeated rows count each time.  Without vectors the result is
empty.  A component without variance is whitened to 0.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodlens.llm.common import stored

SCHEMA = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")
_INTEGER = pa.decimal128(38, 0)


def _whole_numbers(vector: Column, scale: int, shift: int) -> Column:
    """Entries as whole numbers; null for a vector with a null or non-finite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + shift))


def _matrix(batch: pa.RecordBatch, size: int, centre: np.ndarray) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size) - centre


def _square_sums(y: np.ndarray) -> np.ndarray:
    """Sum over rows of the squared sum of every two dimensions, as Python integers."""
    if 4 * int(np.abs(y).max()) ** 2 * len(y) >= 2**63:
        y = y.astype(object)
    sums = [((y[:, i:] + y[:, i:i + 1]) ** 2).sum(axis=0) for i in range(y.shape[1])]
    return np.concatenate(sums).astype(object)


def covariance(vectors: DataFrame, size: int, n: int, centre: np.ndarray, rest: list[int]) -> np.ndarray:
    """Exact covariance matrix of the ``x`` arrays, rounded once to double.

    ``centre`` holds whole numbers near the means, ``rest`` the sums of what is left.
    """
    def total(batches):
        sums = 0
        for batch in batches:
            if len(batch):
                sums = sums + _square_sums(_matrix(batch, size, centre))
        if not isinstance(sums, int):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(sums)), pa.int32()), pa.array([Decimal(s) for s in sums], _INTEGER)], ["pair", "total"])

    found = vectors.select("x").mapInArrow(total, "pair int, total decimal(38,0)").groupBy("pair").agg(F.sum("total").alias("total"))
    squares = {r["pair"]: int(r["total"]) for r in found.collect()}
    pairs = {pair: k for k, pair in enumerate((i, j) for i in range(size) for j in range(i, size))}

    def variance(i: int, j: int) -> int:
        """n squared times the variance of dimension i plus dimension j."""
        return n * squares[pairs[i, j]] - (rest[i] + rest[j]) ** 2

    own = [variance(i, i) // 4 for i in range(size)]
    matrix = np.empty((size, size))
    for i, j in pairs:
        matrix[i, j] = matrix[j, i] = (variance(i, j) - own[i] - own[j]) / (2 * n * n)
    return matrix


def whiten_embeddings(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = 8,
                      scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """One row per vector and component, the strongest component first.

    ``deviation`` is the exact sum over dimensions of ``(n * x - S) ** 2``, where ``x`` is
    ``floor(scale * entry) + shift`` and ``S`` the dimension's sum; ``explained`` is the
    component's share of the variance; ``identity_error`` tells how far the whitened
    values' covariance is from the identity.
    """
    spark = vectors.sparkSession
    whole = stored(vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                                  _whole_numbers(F.col(embedding), scale, shift).alias("x")).where("size(x) > 0"), "vectors")
    lengths = whole.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], SCHEMA)
    size, n = common["size"], common["n"]
    whole = whole.where(F.size("x") == size)
    sums = whole.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("s")).collect()
    sums = [int(r["s"]) for r in sorted(sums, key=lambda r: r["pos"])]
    centre = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s - n * (s // n) for s in sums]

    matrix = covariance(whole, size, n, centre, rest)
    values, directions = np.linalg.eigh(matrix)
    strongest = np.argsort(-values, kind="stable")[:components]
    varied = values[strongest] > max(np.trace(matrix), 1.0) * size * np.finfo(float).eps
    weights = directions[:, strongest] * np.where(varied, 1 / np.sqrt(np.where(varied, values[strongest], 1)), 0)
    explained = np.where(varied, values[strongest], 0) / (np.trace(matrix) or 1.0)
    middle = np.array([r / n for r in rest])

    def products(batches):
        total = np.zeros((len(strongest), len(strongest)))
        for batch in batches:
            white = (_matrix(batch, size, centre) - middle) @ weights
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "total"])

    cells = whole.select("x").mapInArrow(products, "cell int, total double").groupBy("cell").agg(F.sum("total")).orderBy("cell")
    measured = np.array([r[1] for r in cells.collect()]).reshape(len(strongest), -1) / n
    error = float(np.abs(measured - np.diag(varied.astype(float))).max())

    def whiten(batches):
        for batch in batches:
            y = _matrix(batch, size, centre)
            apart = y * n - np.array(rest)
            if len(y) and int(np.abs(apart).max()) ** 2 * size >= 2**63:
                apart = apart.astype(object)
            deviation = [Decimal(int(d)) for d in (apart ** 2).sum(axis=1)]
            k, rows = len(strongest), len(y)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                 pa.array([d for d in deviation for _ in range(k)], _INTEGER),
                 pa.array(((y - middle) @ weights).ravel()), pa.array(np.tile(explained, rows)),
                 pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return whole.mapInArrow(whiten, SCHEMA)
