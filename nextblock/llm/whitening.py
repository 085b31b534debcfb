"""Whitened embeddings: uncorrelated components of unit variance.

Tasks add up one small matrix of products; everything as large as the corpus
stays distributed.  The eigenvectors come from a pivoted Cholesky factor of
that matrix, whose columns plane rotations make orthogonal.  Rotating the
factor instead of the matrix keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextblock.llm.store import Scratch

STEPS = 256  # per unit of an entry


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """L with L @ L.T == a, one column per step, the greatest remaining diagonal entry first.

    Ends when what remains is rounding noise, so L has as many columns as ``a`` has rank.
    """
    rest = np.array(a, float)
    noise = rest.diagonal().max(initial=0) * len(a) * np.finfo(float).eps
    columns = []
    for _ in range(len(a)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= noise:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).T.reshape(len(a), -1)


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision (one-sided Jacobi)."""
    u = factor.copy()
    tolerance = len(u) * np.finfo(float).eps
    for _ in range(sweeps):
        turned = False
        for i in range(u.shape[1] - 1):
            for j in range(i + 1, u.shape[1]):
                x, y = u[:, i], u[:, j]
                xx, yy, xy = x @ x, y @ y, x @ y
                if abs(xy) <= tolerance * np.sqrt(xx * yy):
                    continue
                turned = True
                zeta = (yy - xx) / (2 * xy)
                t = (1 if zeta >= 0 else -1) / (abs(zeta) + np.hypot(1, zeta))
                c = 1 / np.hypot(1, t)
                u[:, i], u[:, j] = c * (x - t * y), c * (t * x + y)
        if not turned:
            break
    return u


@dataclass
class Whitening:
    """What to subtract from a vector and what to multiply it with."""

    n: int  # vectors learned from
    sums: np.ndarray  # of each dimension
    components: np.ndarray  # one unit vector per column, by falling variance
    variances: np.ndarray
    total_variance: float

    def __call__(self, x: np.ndarray, k: int) -> np.ndarray:
        return (x - self.sums / self.n) @ (self.components[:, :k] / np.sqrt(self.variances[:k]))


def _solve(n: int, sums: np.ndarray, scatter: np.ndarray) -> Whitening:
    rotated = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.sqrt((rotated**2).sum(axis=0))
    order = np.argsort(-norms, kind="stable")
    return Whitening(n, sums, rotated[:, order] / norms[order], norms[order] ** 2 / n, float(np.trace(scatter)) / n)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums_of_products(vectors: DataFrame, width: int, transform) -> np.ndarray:
    """Sum of x_i * x_j over all rows of ``transform(vectors)``; each task sends one matrix, row by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = transform(_matrix(batch.column(0), width))
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_pydict({"i": list(range(len(total))), "row": total.tolist()})

    kind = "double" if np.asarray(transform(np.zeros((0, width), np.int64))).dtype.kind == "f" else "long"
    parts = vectors.select("x").mapInArrow(run, f"i long, row array<{kind}>")
    sums = parts.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    size = int(sums["i"].max()) + 1
    out = np.zeros((size, size), sums["v"].to_numpy().dtype)
    out[sums["i"], sums["j"]] = sums["v"]
    return out


def quantised(vector: Column) -> Column:
    """Entries in whole steps; NULL for vectors that are NULL or hold NULL, infinite or undefined entries."""
    usable = F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return F.when(usable, F.transform(vector, lambda e: F.floor(e.cast("double") * STEPS).cast("long")))


def learn_whitening(vectors: DataFrame) -> Whitening | None:
    """Learn from distinct ``vectors`` (column x, whole numbers, all of one length).  None without vectors.

    Products are taken of whole numbers centred on the rounded mean, so they
    add up exactly in any order; what the rounding left is taken off at the end.
    """
    width = vectors.select(F.size("x")).first()
    if width is None or not width[0]:
        return None
    sums = vectors.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(
        F.sum("v").alias("sum"), F.count("*").alias("n")).sort("i").toPandas()
    n, total = int(sums["n"][0]), sums["sum"].to_numpy(np.int64)
    centre = np.round(total / n).astype(np.int64)
    products = _sums_of_products(vectors, width[0], lambda x: x - centre)
    rest = [int(s) - n * int(c) for s, c in zip(total, centre)]
    scatter = np.array([[int(p) - a * b / n for p, b in zip(row, rest)] for row, a in zip(products, rest)])
    return _solve(n, total, scatter)


def commonest_length(rows: DataFrame) -> DataFrame:
    """Rows whose ``x`` has the commonest length, the greater one in a tie."""
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"))
    return rows.where(F.size("x") == lengths.select(F.max_by("size", F.struct("n", "size"))).scalar())


def whiten(embeddings: DataFrame, k: int = 4) -> DataFrame:
    """The first ``k`` whitened components of every usable embedding, one row each.

    Components are learned from each distinct quantised vector once, so copies
    carry no weight; all rows are transformed, repeated ones each.  Rows whose
    vector is NULL, holds NULL or non-finite entries, or has another length
    than most are left out.  Directions without variance are no components:
    equal vectors, like an empty table, give no rows.  Other columns are ignored.

    ``deviation`` is the squared distance from the mean, times n squared;
    ``explained`` the component's share of all variance; ``identity_error`` how
    far the covariance of the learned vectors' components is from the identity.
    """
    scratch = Scratch(embeddings.sparkSession, "whitening")
    usable = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    rows = scratch.keep(commonest_length(usable))
    distinct = scratch.keep(rows.select("x").distinct())
    found = learn_whitening(distinct)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if found is None or not len(found.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    width, k = len(found.sums), min(k, len(found.variances))
    # The means of whitened vectors are zero but for rounding, so products are covariances.
    error = float(np.abs(_sums_of_products(distinct, width, lambda x: found(x, k)) / found.n - np.eye(k)).max())
    explained = (found.variances / found.total_variance).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            m = len(x) * k
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), k)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(m, found.n)),
                pa.array(np.repeat(((found.n * x - found.sums) ** 2).sum(axis=1), k)),
                pa.array(found(x, k).reshape(-1)),
                pa.array(np.tile(explained[:k], len(x))),
                pa.array(np.full(m, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
