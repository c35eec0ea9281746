"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are read as whole numbers of 1/256, so that counts, sums and distances from the mean are
exact and equal vectors are found as such.  The covariance is taken over the distinct vectors.
Its factor comes from a Cholesky factorisation that takes the largest remaining variance first.
Rotations between pairs of the factor's columns (one-sided Jacobi) make the columns orthogonal:
their squared norms are the eigenvalues, and the columns at unit length are the components.
Spark sums over the rows; only tables of dimension x dimension numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.storage import stored

SCALE = 256
COMPONENTS = 4
#: Columns count as orthogonal when the cosine between them is smaller.
ORTHOGONAL = 1e-15
#: Variances below this share of the largest one are rounding errors.
LEAST_SHARE = 1e-13
#: Rows that are multiplied at a time.
BLOCK_ROWS = 4096


class Whitening(NamedTuple):
    """count and sums: number of distinct vectors and their sum in each dimension.

    axes: one component per row, by falling variance.  variances: theirs.  total: that of all dimensions.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened vectors, one per row."""
        return (vectors - self.sums / self.count) @ self.axes.T / np.sqrt(self.variances)


def pivoted_factor(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix``, for a symmetric matrix without negative eigenvalues.

    Each step takes the row with the largest remaining diagonal entry, and the first that is only
    a rounding error ends it, so ``L`` has as many columns as the matrix has independent rows.
    """
    left = np.diag(matrix).astype(float)
    factor = np.zeros((len(matrix), 0))
    limit = max(left.max(initial=0) * LEAST_SHARE, 0)
    while factor.shape[1] < len(matrix) and left.max() > limit:
        at = int(left.argmax())
        column = (matrix[:, at] - factor @ factor[at]) / np.sqrt(left[at])
        column[left == 0] = 0
        factor = np.column_stack([factor, column])
        left = np.maximum(left - column ** 2, 0)
        left[at] = 0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor`` rotated in pairs until all are orthogonal, by falling length.

    Each round rotates disjoint pairs at once; after all rounds every two columns have met.
    """
    columns = factor.copy()
    size = columns.shape[1] + columns.shape[1] % 2
    turning = True
    while turning:
        turning, order = False, np.arange(size)
        for _ in range(size - 1):
            p, q = order[:size // 2], order[:size // 2 - 1:-1]
            both = (p < columns.shape[1]) & (q < columns.shape[1])
            p, q = p[both], q[both]
            x, y = columns[:, p], columns[:, q]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(xy) > ORTHOGONAL * np.sqrt(xx * yy) * len(columns)
            if turn.any():
                turning = True
                p, q, x, y = p[turn], q[turn], x[:, turn], y[:, turn]
                slope = (yy[turn] - xx[turn]) / (2 * xy[turn])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
                cosine = 1 / np.hypot(1, tangent)
                columns[:, p], columns[:, q] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.r_[order[0], order[-1], order[1:-1]]
    return columns[:, np.argsort(-(columns ** 2).sum(axis=0), kind="stable")]


def matrix_of(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, table: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of what ``table`` makes of them: for a matrix of vectors, a table of numbers.

    Each task sums its own rows first, and the tables of the tasks are added by Spark.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = table(matrix_of(batch.column("vector").slice(at, BLOCK_ROWS)))
                total = part if total is None else total + part
        if total is not None:
            rows, columns = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(columns, pa.int32()), pa.array(total.ravel())],
                                             names=["row", "column", "value"])

    cells = (vectors.select("vector").mapInArrow(totals, f"row int, column int, value {kind}")
             .groupBy("row", "column").agg(F.sum("value").alias("value")).collect())
    out = np.zeros((1 + max(x["row"] for x in cells), 1 + max(x["column"] for x in cells)), np.int64 if kind == "bigint" else float)
    for cell in cells:
        out[cell["row"], cell["column"]] = cell["value"]
    return out


def whole_numbers(vector: str) -> Column:
    """The entries of a vector in whole numbers of 1/256, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def complete(vector: str) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """Fit to distinct vectors (``vector``, whole numbers, of one length); None if there are none or all are equal.

    Also returns how far the covariance of the whitened vectors is from the identity: the largest
    absolute entry of the difference, measured on the data.
    """
    count = vectors.count()
    if count < 2:
        return None
    sums = summed(vectors, lambda x: x.sum(axis=0, keepdims=True), "bigint")[0]
    centre = sums / count
    covariance = summed(vectors, lambda x: (x - centre).T @ (x - centre), "double") / count
    columns = orthogonal_columns(pivoted_factor(covariance))[:, :components]
    variances = (columns ** 2).sum(axis=0)
    model = Whitening(count, sums, (columns / np.sqrt(variances)).T, variances, float(np.trace(covariance)))

    def products(x: np.ndarray) -> np.ndarray:
        scores = model.scores(x)
        return scores.T @ scores

    return model, float(np.abs(summed(vectors, products, "double") / count - np.eye(len(variances))).max())


def distances(vectors: np.ndarray, model: Whitening) -> pa.Array:
    """Exact sums of (count * x - sum) ** 2 over the dimensions; null where they exceed a long."""
    apart = vectors * model.count - model.sums
    small = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
    return pa.array((apart * apart).sum(axis=1), pa.int64(), mask=~small)


def whitening_report(table: DataFrame, vector: str = "embedding", id: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Whitened embeddings: one row per embedding and component, the components numbered from 1.

    ``n``: distinct vectors.  ``deviation``: sum over the dimensions of (n * x - sum of x) ** 2, null
    if it exceeds a long.  ``whitened``: the distance from the mean along the component, in standard
    deviations.  ``explained``: the component's share of the variance.  ``identity_error``: see
    ``fit_whitening``.

    Vectors that are null or empty, or hold null or non-finite entries, are left out, and so are those
    whose length isn't the one that most distinct vectors have (of equally common lengths, the
    longest).  Repeated vectors count once in the fit and come back as often as they were given.
    There are no more components than directions in which vectors differ, so a table of equal vectors
    has no result rows.
    """
    kind = table.schema[id].dataType.simpleString()
    rows = table.filter(complete(vector)).select(F.col(id).alias("id"), whole_numbers(vector).alias("vector"))
    fit = stored(rows.select("vector").distinct(), "distinct-vectors")
    length = fit.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = length["length"] if length else 0
    found = fit_whitening(fit.filter(F.size("vector") == length), components)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, error = found
        size = len(model.variances)
        for batch in batches:
            vectors = matrix_of(batch.column("vector"))
            each = pa.array(np.repeat(np.arange(len(batch)), size))
            number = np.tile(np.arange(size), len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), pa.array(number + 1, pa.int32()), pa.array(np.full(len(each), model.count)),
                 distances(vectors, model).take(each), pa.array(model.scores(vectors).ravel()),
                 pa.array((model.variances / model.total)[number]), pa.array(np.full(len(each), error))],
                names=[id, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    out = f"`{id}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if found is None:
        return table.sparkSession.createDataFrame([], out)
    return rows.filter(F.size("vector") == length).mapInArrow(whitened, out)
