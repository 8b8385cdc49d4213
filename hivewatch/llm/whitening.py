"""Whitening of vectors by their leading principal components.

The covariance matrix is never formed.  Each step multiplies it with a thin block of directions
in one pass over the centred vectors, and only such blocks reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hivewatch.llm.columns import cut

GUARD = 16              # directions carried besides those asked for, so that the last ones settle too
ACCURACY = 1e-13        # of a component's residual, as a share of the largest variance
ROUNDING = 1e-11        # residuals below this share end the search once they stop falling
SPREAD = 20.0           # logarithm of how much more one filter may lift one direction than another
MOST_DEGREE = 16
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know, and how good it is.

    ``components`` are unit columns by falling ``variances``; ``total_variance`` is over all
    dimensions.  ``identity_error`` is the largest absolute entry of the whitened vectors'
    covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``rows`` less their mean.  Whole numbers lose the whole part of it first, without rounding."""
        if self.sums.dtype != np.int64:
            return rows - self.sums / self.n
        return (rows - self.sums // self.n).astype(np.float64) - (self.sums % self.n) / self.n


def usable(vector: Column) -> Column:
    """Whether a vector is there, with neither null nor non-finite entries."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _fitted(vectors: DataFrame, embedding: str) -> tuple[DataFrame, int, int]:
    """The usable vectors of the most common length, how many they are, and that length."""
    given = vectors.select(F.col(f"`{embedding}`").alias("vector")).where(usable(F.col("vector")) & (F.size("vector") > 0))
    common = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    n, size = (common["count"], common["size"]) if common else (0, 0)
    return given.where(F.size("vector") == size), n, size


def _sums(vectors: DataFrame, size: int) -> np.ndarray:
    """The vectors' sum, exact for whole numbers."""
    whole = isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
    kind = np.int64 if whole else np.float64

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            total += _rows(batch.column(0)).sum(axis=0, dtype=kind)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "total"])

    found = vectors.mapInArrow(add, f"i long, total {'long' if whole else 'double'}")
    return np.array([total for _, total in sorted(found.groupBy("i").agg(F.sum("total")).collect())], kind)


def _covariance_product(blocks: DataFrame, n: int, size: int) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplies the covariance of the stored centred vectors with a block of columns."""
    def multiply(directions: np.ndarray) -> np.ndarray:
        width = directions.shape[1]
        names = ["i", *[f"c{j}" for j in range(width)]]

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width))
            for batch in batches:
                for block in batch.column(0):
                    rows = np.frombuffer(block.as_buffer(), np.float64).reshape(-1, size)
                    total += rows.T @ (rows @ directions)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *[pa.array(c) for c in total.T.copy()]], names)

        parts = blocks.mapInArrow(add, "i long, " + ", ".join(f"{c} double" for c in names[1:]))
        return np.array(sorted(parts.groupBy("i").agg(*[F.sum(c) for c in names[1:]]).collect()))[:, 1:] / n

    return multiply


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int
                         ) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors of a symmetric matrix without
    negative eigenvalues, which is known only by its products with blocks of columns.

    A block of directions is filtered by a Chebyshev polynomial of the matrix, which stays small
    where the unwanted eigenvalues lie and grows beyond.  Then the best eigenvectors within the block are
    taken, until the matrix leaves each wanted one's direction as it is.
    """
    width, last = min(size, wanted + GUARD), np.inf
    block = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    product = multiply(block)
    while True:
        inside = block.T @ product
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = values[0]
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max()
        if width == size or residual <= ACCURACY * top or residual <= ROUNDING * top and residual > last / 2:
            return values[:wanted], block[:, :wanted]
        last = residual
        # The unwanted eigenvalues lie between 0 and the smallest one seen in the block.
        half = max(values[-1], 1e-12 * top) / 2
        degree = int(np.clip(SPREAD / np.arccosh(max(top / half - 1, 1 + 1e-9)), 1, MOST_DEGREE))
        before, now = block, product / half - block
        for _ in range(degree - 1):
            before, now = now, 2 * (multiply(now) / half - now) - before
        block = np.linalg.qr(now)[0]
        product = multiply(block)


def fit_whitening(vectors: DataFrame, embedding: str = "embedding", components: int = 32) -> Whitening:
    """Finds what is needed to whiten ``vectors`` along their ``components`` leading components.

    Vectors that are null, empty, or hold null or non-finite entries take no part, nor do those of
    another length than the most common one.  Directions without variance are no components, so
    few or similar vectors give fewer.  Whole numbers are summed and centred without rounding;
    they and their sums must fit in 64 bits.
    """
    given, n, size = _fitted(vectors, embedding)
    if not n:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    fit = Whitening(n, _sums(given, size), np.zeros((size, 0)), np.zeros(0), 0.0, 0.0)
    step = max(_BLOCK_BYTES // (8 * size), 1)

    def centre(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = fit.centred(_rows(batch.column(0).slice(at, step)))
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary()), pa.array([(rows * rows).sum()])],
                                                 ["block", "squares"])

    blocks = cut(given.mapInArrow(centre, "block binary, squares double"))
    total = blocks.agg(F.sum("squares")).first()[0] / n
    if not total:
        return fit
    multiply = _covariance_product(blocks.select("block"), n, size)
    values, found = leading_eigenvectors(multiply, size, min(components, size))
    real = values > 1e-13 * values[0]
    values, found = values[real], found[:, real]
    scaled = found / np.sqrt(values)
    error = np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max()
    return Whitening(n, fit.sums, found, values, total, float(error))


def whiten(vectors: DataFrame, fit: Whitening, embedding: str = "embedding", whitened: str = "whitened") -> DataFrame:
    """``vectors`` with the column ``whitened``: uncorrelated parts of variance 1, one for each component.

    It is null for vectors that take no part in fitting.  A column of that name is replaced.
    """
    others = [c for c in vectors.columns if c != whitened]
    scaled = fit.components / np.sqrt(fit.variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(batch.num_columns - 1)
            there = given.is_valid().to_numpy(zero_copy_only=False)
            parts = fit.centred(_rows(given.drop_null())) @ scaled if there.any() else np.zeros((0, scaled.shape[1]))
            ends = pa.array(np.r_[0, np.cumsum(there * scaled.shape[1])], pa.int32(), mask=np.r_[~there, False])
            made = pa.ListArray.from_arrays(ends, pa.array(parts.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*others, whitened])

    vector = F.col(f"`{embedding}`")
    fitting = F.when(usable(vector) & (F.size(vector) == len(fit.components)) & F.lit(fit.n > 0), vector)
    given = vectors.select(*[f"`{c}`" for c in others], fitting.alias("_vector"))
    schema = vectors.select(*[f"`{c}`" for c in others], F.lit(None).cast("array<double>").alias(whitened)).schema
    return given.mapInArrow(project, schema)
