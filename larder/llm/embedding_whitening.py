"""Whitened embeddings: centred, projected on the principal components, with unit variance.

Embeddings are first placed on a grid of whole numbers, so that sums over any number of
tasks are exact and don't depend on their order.  The covariance is added up in a tree of
tasks; its eigenvectors are computed in single precision and then refined in extended
precision by the iteration of Ogita and Aishima, which only multiplies matrices.
Components whose variances lie too close together for it are separated by small
eigenproblems of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.vector_sums import VECTORS, tree_sum, vector_batch

COMPONENTS = 8
GRID = 1024
ORIGIN = 100_000


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix in extended precision."""
    scale = np.abs(matrix).max() if matrix.size else 0
    a = matrix.astype(np.longdouble) / (scale or 1)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one, last = np.eye(len(a), dtype=np.longdouble), np.inf
    for _ in range(rounds):
        loss = one - x.T @ x
        product = x.T @ a @ x
        values = np.diag(product) / (1 - np.diag(loss))
        rest = product - np.diag(values)
        close = 2 * (np.sqrt((rest**2).sum()) + np.sqrt((a**2).sum()) * np.sqrt((loss**2).sum()))
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= close
        # The first part mends lengths and right angles, the second turns the vectors.
        turn = product + (values[None, :] + values[:, None]) / 2 * loss
        turn = np.where(near, 0, (turn + turn.T) / 2 / np.where(near, 1, gaps))
        x = x + x @ (loss / 2 + turn)
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        ends = np.flatnonzero(np.append(values[:-1] - values[1:] > close, True)) + 1
        for first, end in zip(np.append(0, ends[:-1]), ends):
            if end - first > 1:
                x[:, first:end] = _separated(a, x[:, first:end])
        change = np.abs(turn).max() if turn.size else 0
        if change >= last / 2 and np.abs(loss).max(initial=0) < 1e-17:
            break
        last = change
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _separated(a: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Turn a basis of a cluster of eigenvectors so that it fits their small differences."""
    square = basis.T @ a @ basis
    square = (square + square.T) / 2
    square -= np.diag(square).mean() * np.eye(len(square), dtype=np.longdouble)
    size = np.abs(square).max()
    return basis @ np.linalg.eigh((square / size).astype(float))[1] if size else basis


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten one vector; the same for all rows."""

    rows: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """``rows`` times each point less the sums of all points: exact whole numbers."""
        large = max(np.abs(points).max(initial=0), np.abs(self.sums).max(initial=0) / self.rows) * self.rows
        exact = np.int64 if large < 2.0**61 else object
        whole = (lambda x: x.astype(np.int64)) if exact is np.int64 else np.vectorize(int, otypes=[object])
        return whole(points) * self.rows - whole(self.sums)

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Whitened coordinates; 0 along components without variance."""
        spread = np.sqrt(self.variances)
        turned = (self.deviations(points) / self.rows).astype(float) @ self.vectors
        return np.divide(turned, spread, out=np.zeros_like(turned), where=spread > 0)


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows (id, v) whose vectors are not null and hold only finite numbers (below 1e100)."""
    v = F.col("v")
    return (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(v.isNotNull() & F.forall(v, lambda c: F.coalesce(F.abs(c) < 1e100, F.lit(False)))))


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and grid points of batches (id, v) whose vectors are equally long."""
    for batch in batches:
        if len(batch):
            values = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
            yield batch.column(0), np.floor(values * GRID) + ORIGIN


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every length of vectors: their number, then the sum of their grid points."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = batch.column(1).value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            for _, points in _points([batch.filter(pa.array(lengths == length))]):
                totals[length] = totals.get(length, 0) + np.append(float(len(points)), points.sum(axis=0))
    yield vector_batch(totals.items())


def _products(centre: np.ndarray, turn=None):
    """Sums of the points less ``centre``, then of the products of their entries, row by row.

    ``turn`` maps the points first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre) + 1, len(centre)))
        for _, points in _points(batches):
            points = (turn(points) if turn else points) - centre
            total[0] += points.sum(axis=0)
            total[1:] += points.T @ points
        yield vector_batch(enumerate(total))

    return run


def _covariance(rows: DataFrame, count: int, centre: np.ndarray, turn=None) -> np.ndarray:
    """Covariance of all rows in extended precision, centred before multiplying."""
    parts = tree_sum(rows.mapInArrow(_products(centre, turn), VECTORS)).collect()  # one row per dimension
    total = np.array([sums for _, sums in sorted((row["slot"], row["sums"]) for row in parts)], np.longdouble) / count
    return total[1:] - np.outer(total[0], total[0])


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening] | None:
    """Learn from all ``usable`` rows; returns those with the most common vector length and the result.

    None if no row has a vector with at least one entry.
    """
    totals = tree_sum(rows.where(F.size("v") > 0).mapInArrow(_totals, VECTORS))
    common = totals.orderBy(F.desc(F.get("sums", F.lit(0))), "slot").first()
    if common is None:
        return None
    rows = rows.where(F.size("v") == common["slot"])
    count, sums = int(common["sums"][0]), np.array(common["sums"][1:])
    # A whole number next to the mean keeps every difference and product exact.
    covariance = _covariance(rows, count, np.rint(sums / count))
    variances, vectors = refined_eigenvectors(covariance)
    trace = np.trace(covariance)
    variances = np.where(variances > trace * 1e-15, variances, 0).astype(float)[:components]
    explained = variances / float(trace) if trace > 0 else np.zeros_like(variances)
    return rows, Whitening(count, sums, vectors.astype(float)[:, :components], variances, explained)


def whiten(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened embeddings (key, n, deviation, whitened, explained, identity_error), one row per usable vector.

    ``whitened`` and ``explained`` are arrays with one entry per component, by falling
    variance: the coordinate, and the component's share of the total variance.
    ``deviation`` is the exact squared length of n times the grid point less the sum of
    all n points (null if it exceeds a long).  ``identity_error`` tells how far the
    covariance of the whitened rows, measured over all of them, is from the identity.

    Null vectors and those with null or non-finite entries are left out, as are vectors
    that don't have the most common length.  Repeated rows count and return as often as
    they occur.  Components without variance have coordinate 0, which the error shows.
    """
    schema = (f"`{key}` long, n long, deviation long, whitened array<double>, explained array<double>, "
              "identity_error double")
    fitted = fit_whitening(usable(vectors, key, vector), components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, model = fitted
    width = len(model.variances)
    spread = _covariance(rows, model.rows, np.zeros(width), model.apply)
    error = float(np.abs(spread - np.eye(width)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _points(batches):
            whole = model.deviations(points)
            if whole.dtype != object and (np.abs(whole).max() > 2.0**31 * (2 / whole.shape[1]) ** 0.5):
                whole = whole.astype(object)  # squares may not fit
            squares = [int(x) if x < 2**63 else None for x in (whole * whole).sum(axis=1)]
            coordinates = model.apply(points)
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), width).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.full(len(ids), model.rows)), pa.array(squares, pa.int64()), lists(coordinates),
                 lists(np.tile(model.explained, (len(ids), 1))), pa.array(np.full(len(ids), error))],
                ["id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema.replace(f"`{key}`", "id")).withColumnRenamed("id", key)


def whitened_components(vectors: DataFrame, components: int = COMPONENTS, key: str = "vec_id",
                        vector: str = "embedding") -> DataFrame:
    """The same with one row per vector and component, numbered from 1."""
    rows = whiten(vectors, components, key, vector)
    return (rows.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value"))
            .select(key, (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value.whitened").alias("whitened"),
                    F.col("value.explained").alias("explained"), "identity_error"))


def run_whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their first eight whitened components."""
    return whitened_components(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
