"""Whitening of embeddings: uncorrelated components of unit variance, by shifted Cholesky QR.

Entries are first put on a grid of ``1 / steps``, so that counts, sums and deviations are exact whole numbers on any
cluster.  Every different vector then counts once, however many rows repeat it, and the rows minus their mean form a
tall matrix ``A``.  Three passes over it make its columns orthonormal: each pass adds up ``A^T A`` in parallel, takes the
Cholesky factor ``R`` of the sum and replaces ``A`` by ``A R^-1`` through a triangular solve.  The first pass adds a
small shift to the diagonal, which lets nearly dependent columns through; the later ones remove its effect.  The product
of the factors is the ``R`` of a QR decomposition of ``A``, and its singular vectors are the components, without the
loss of digits that a covariance matrix brings.

Only matrices of ``dimension x dimension`` numbers reach the Spark driver.

Defined cases: vectors that are null or empty, or hold null or non-finite entries, are left out.  If vectors differ in length,
the most frequent length among different vectors counts (the longer one on a tie) and the others are left out.  A
component without variance has a null ``whitened``; a ``deviation`` beyond a long is null.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved

PASSES = 3
LEAST_SPREAD = 1e-10  # smaller singular values, against the largest, are rounding noise
LONG = 2 ** 63


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def on_grid(vector: Column, steps: int) -> Column:
    """The entries as whole numbers of grid steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


@dataclass(frozen=True)
class Centre:
    """Number of vectors and exact sum of each dimension."""

    count: int
    sums: tuple[int, ...]

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``count * x - sums`` without rounding, as Python integers where 64 bits don't hold it."""
        reach = self.count * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, self.sums))
        kind = np.int64 if reach < LONG else object
        return self.count * x.astype(kind) - np.array(self.sums, kind)

    def rows(self, x: np.ndarray) -> np.ndarray:
        """The vectors minus their mean."""
        return self.scaled(x).astype(float) / self.count


def _blocks(batch: pa.RecordBatch, dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A batch in pieces of bounded size, each with its column ``x`` as a matrix."""
    height = max(1, 2 ** 20 // dimension)
    for start in range(0, batch.num_rows, height):
        piece = batch.slice(start, height)
        yield piece, piece["x"].flatten().to_numpy().reshape(-1, dimension)


def _gram(vectors: DataFrame, centre: Centre, turned) -> np.ndarray:
    """``B^T B`` for ``B = turned(A)``, with ``A`` the vectors minus their mean."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, x in _blocks(batch, len(centre.sums)):
                rows = turned(centre.rows(x))
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                              pa.array(list(total), pa.list_(pa.float64()))], names=["line", "products"])

    width = turned(np.zeros((0, len(centre.sums)))).shape[1]
    lines = (vectors.select("x").mapInArrow(products, "line int, products array<double>").groupBy("line")
             .agg(F.array(*[F.sum(F.col("products")[i]) for i in range(width)]).alias("products")))
    return np.array([r["products"] for r in sorted(lines.collect(), key=lambda r: r["line"])])


def cholesky_factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular ``R`` with ``R^T R = gram``, shifted if asked for or needed."""
    size = len(gram)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    shift = 11 * size * (size + 1) * np.finfo(float).eps * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def triangular_factor(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """The ``R`` of a QR decomposition of the centred vectors."""
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows.T).T
        return rows

    result = np.eye(len(centre.sums))
    for step in range(PASSES):
        gram = _gram(vectors, centre, orthogonalised)
        if not gram.any():
            return np.zeros_like(gram)  # all vectors are the same
        factors.append(cholesky_factor(gram, shifted=step == 0))
        result = factors[-1] @ result
    return result


def components(factor: np.ndarray, count: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit columns, variances and shares of the whole variance of the first ``most`` components."""
    _, spreads, lines = np.linalg.svd(factor)
    variances = spreads ** 2 / count
    shares = variances / (variances.sum() or 1.0)
    lines = lines[:most] * np.sign(lines[np.arange(len(lines)), np.abs(lines).argmax(axis=1)])[:most, None]
    return lines.T, np.where(spreads > LEAST_SPREAD * spreads[0], variances, 0.0)[:most], shares[:most]


def whitened(embeddings: DataFrame, keep: list[str], vector: str = "embedding", most: int = 4,
             steps: int = 256) -> DataFrame:
    """The columns ``keep`` of every usable row, once per component.

    Adds ``component`` (from 1, most variance first), ``n`` (different vectors), ``deviation`` (squared distance from the
    mean, times ``n^2``, in grid steps), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity at most).
    """
    spark = embeddings.sparkSession
    names = [f"kept_{i}" for i in range(len(keep))]
    given = embeddings.where(usable(embeddings[vector])).select(
        *[embeddings[c].alias(n) for c, n in zip(keep, names)], on_grid(embeddings[vector], steps).alias("x"))
    vectors = saved(given.select("x").distinct(), "whitening")
    types = [f"{n} {given.schema[n].dataType.simpleString()}" for n in names]
    schema = ", ".join([*types, "deviation long, whitened array<double>"])
    length = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimension, count = length or (1, 0)
    of_length = F.size("x") == dimension
    vectors = vectors.where(of_length)
    sums = vectors.agg(*[F.sum(F.col("x")[i].cast("decimal(20,0)")) for i in range(dimension)]).first()
    centre = Centre(count, tuple(int(s or 0) for s in sums))
    turn, variances, shares = (components(triangular_factor(vectors, centre), count, most) if count
                               else (np.zeros((1, 1)), np.zeros(1), np.zeros(1)))
    live = np.flatnonzero(variances)
    turn = turn / np.sqrt(np.where(variances > 0, variances, np.nan))
    error = None
    if len(live):
        error = float(np.abs(_gram(vectors, centre, lambda rows: rows @ turn[:, live]) / count - np.eye(len(live))).max())

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, x in _blocks(batch, dimension):
                far = centre.scaled(x)
                if far.dtype == np.int64 and dimension * int(np.abs(far).max(initial=0)) ** 2 >= LONG:
                    far = far.astype(object)
                squares = [s if s < LONG else None for s in (far * far).sum(axis=1).tolist()]
                values = pa.array((far.astype(float) / count @ turn).ravel(), from_pandas=True)
                bounds = np.arange(0, len(values) + 1, turn.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:-1], pa.array(squares, pa.int64()), pa.ListArray.from_arrays(bounds, values)],
                    names=[*names, "deviation", "whitened"])

    shares_column = F.array(*[F.lit(float(s)) for s in shares])
    return (given.where(of_length).mapInArrow(projected, schema)
            .select(*names, "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(*[F.col(n).alias(c) for n, c in zip(names, keep)], (F.col("place") + 1).alias("component"),
                    F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                    shares_column[F.col("place")].alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
