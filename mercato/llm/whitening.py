"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Spark gathers the exact sums and the covariance of all vectors, which are as small
as one vector squared.  Their strongest eigenvectors come from contour integration:
counts of eigenvalues above a shift (the inertia of the shifted matrix) cut the
spectrum into short intervals, solves at complex shifts around an interval project
onto its eigenvectors, a Rayleigh-Ritz step tells these apart, and the counts show
that none is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.tasks import map_arrow

UNIT = 1024  # entries are rounded down to whole parts of 1 / UNIT, so that sums are exact in any order
SHIFT = 100_000  # added to every rounded entry
LARGEST = 2.0**32  # a vector with an entry of this size or more takes no part, as if it were not finite
SUMS = "size int, place int, n long, total long"
PRODUCTS = "size int, place int, total double"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """How to whiten the vectors of one length: ``directions`` holds a row per component."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def projection(self) -> np.ndarray:
        """Turns centred vectors into whitened ones."""
        return (self.directions / np.sqrt(self.variances)[:, None]).T

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole-numbered vectors less their mean, without rounding before the last step."""
        whole, rest = self.sums // self.count, self.sums % self.count
        return (x - whole.astype(np.int64)).astype(np.float64) - (rest / self.count).astype(np.float64)


def above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric tridiagonal matrix lie above ``shift``, by the signs of its pivots."""
    count, pivot = 0, 1.0
    tiny = np.finfo(float).eps * (np.abs(diagonal).max(initial=0) + np.abs(beside).max(initial=0)) + 1e-300
    for entry, square in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = entry - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        mirror, rest = a[i + 1:, i].copy(), a[i + 1:, i + 1:]
        length = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= length
        if norm := np.linalg.norm(mirror):
            mirror /= norm
            image = rest @ mirror
            image -= mirror * (mirror @ image)
            rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[i + 1, i] = length
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy()


def intervals(matrix: np.ndarray, wanted: int, most: int = 3) -> list[tuple[float, float, int]]:
    """Disjoint intervals that hold the ``wanted`` largest eigenvalues, highest first, with the number in each.

    An interval is halved until it has ``most`` eigenvalues or they are equal to rounding;
    the lowest one may hold more than are wanted.
    """
    bands = tridiagonal(matrix)
    top = float(np.abs(matrix).sum(1).max()) * (1 + 1e-9)
    found, open_, least = [], [(0.0, top, above(*bands, 0.0), 0)], top * 1e-13
    while open_ and sum(n for *_, n in found) < wanted:
        low, high, below, over = open_.pop()
        if below == over:
            continue
        if below - over <= most or high - low < least:
            found.append((low, high, below - over))
        else:
            middle = (low + high) / 2
            count = above(*bands, middle)
            open_ += [(low, middle, below, count), (middle, high, count, over)]
    return found


def eigenvectors(matrix: np.ndarray, low: float, high: float, count: int, points: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as rows."""
    size, scale = len(matrix), np.abs(matrix).max()
    # The circle is a little wider than the interval, so that eigenvalues at its ends are well inside.
    middle, radius = (low + high) / 2, max((high - low) / 2 * 1.1, scale * 1e-10)
    turns = np.exp(1j * np.pi * (np.arange(points) + 0.5) / points)
    solved = np.linalg.inv((middle + radius * turns)[:, None, None] * np.eye(size) - matrix)
    project = (turns[:, None, None] * solved).sum(0).real * radius / points
    basis = np.random.default_rng(size).normal(size=(size, min(size, 3 * count + 8)))
    for _ in range(60):
        basis = np.linalg.qr(project @ np.linalg.qr(basis)[0])[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        inside = np.argsort(np.abs(values - middle))[:count]
        wrong = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max()
        if wrong <= 1e-13 * scale * np.sqrt(size):
            break
    inside = inside[np.argsort(-values[inside])]
    slack = 1e-9 * scale
    if not np.all((values[inside] >= low - slack) & (values[inside] <= high + slack)):
        raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but not all were found")
    return values[inside], vectors[:, inside].T


def strongest(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their eigenvectors as rows; those of no variance are left out."""
    values, vectors = [np.zeros(0)], [np.zeros((0, len(matrix)))]
    if np.any(matrix):
        for part in intervals(matrix, wanted):
            found = eigenvectors(matrix, *part)
            values.append(found[0])
            vectors.append(found[1])
    values, vectors = np.concatenate(values)[:wanted], np.concatenate(vectors)[:wanted]
    real = values > 1e-12 * np.trace(matrix)
    return values[real], vectors[real]


def _whole(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a batch whose vectors have one length, and these vectors as whole numbers."""
    column = batch.column("vector")
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        yield rows, np.floor(UNIT * entries).astype(np.int64) + SHIFT


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, x in _whole(batch):
            size = x.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(size, size, np.int32)), pa.array(np.arange(size, dtype=np.int32)),
                 pa.array(np.full(size, len(rows))), pa.array(x.sum(0))], names=["size", "place", "n", "total"])


def _products(models: dict[int, Whitening], whitened: bool):
    """Make the function that sums the products of centred, or whitened, entries over the vectors of a task."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _whole(batch):
                model = models[x.shape[1]]
                values = model.centred(x)
                values = values @ model.projection if whitened else values
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + values.T @ values
        for size, total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, size, np.int32)), pa.array(np.arange(total.size, dtype=np.int32)),
                 pa.array(total.ravel())], names=["size", "place", "total"])
    return products


def _covariances(vectors: DataFrame, models: dict[int, Whitening], whitened: bool = False) -> dict[int, np.ndarray]:
    sums = map_arrow(vectors, _products(models, whitened), PRODUCTS).groupBy("size", "place").agg(F.sum("total").alias("total"))
    found = sums.orderBy("size", "place").toPandas()
    sides = {size: int(np.sqrt(len(part))) for size, part in found.groupby("size")}
    return {size: part["total"].to_numpy().reshape(sides[size], -1) / models[size].count for size, part in found.groupby("size")}


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (in double precision) of the rows whose vectors have finite entries only."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    return rows.where(F.coalesce(fine, F.lit(False))).select("vec_id", vector.alias("vector"))


def fit(vectors: DataFrame, components: int = 8) -> dict[int, Whitening]:
    """Learn the whitening of all ``vectors``, by vector length.

    What reaches the driver are sums per entry and per pair of entries, however many
    vectors there are.
    """
    sums = map_arrow(vectors, _sums, SUMS).groupBy("size", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    models = {}
    for size, part in sums.orderBy("size", "place").toPandas().groupby("size"):
        totals = np.array([int(total) for total in part["total"]], dtype=object)
        models[size] = Whitening(int(part["n"].iloc[0]), totals, np.zeros((0, size)), np.zeros(0), 0.0)
    for size, covariance in _covariances(vectors, models).items():
        values, directions = strongest(covariance, components)
        models[size] = replace(models[size], directions=directions, variances=values, total_variance=np.trace(covariance))
    for size, covariance in _covariances(vectors, models, whitened=True).items():
        models[size] = replace(models[size], identity_error=float(np.abs(covariance - np.eye(len(covariance))).max()))
    return models


def _apply(models: dict[int, Whitening]):
    """Make the function that gives a row for each vector and component."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _whole(batch):
                model = models[x.shape[1]]
                kept = len(model.variances)
                # Wrapping integers give the exact sum of squares whenever it fits a long.
                sums = np.array([int(s) % 2**64 for s in model.sums], np.uint64)
                apart = x.astype(np.uint64) * np.uint64(model.count) - sums
                centred = model.centred(x)
                fits = (centred**2).sum(1) * float(model.count) ** 2 < 2.0**63
                deviation = pa.array((apart * apart).sum(1).view(np.int64), mask=~fits)
                each = pa.array(np.repeat(np.arange(len(rows)), kept))
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), model.count)), deviation.take(each),
                    pa.array((centred @ model.projection).ravel()),
                    pa.array(np.tile(model.variances / (model.total_variance or 1.0), len(rows))),
                    pa.array(np.full(len(each), model.identity_error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return apply


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """The strongest whitened components of every vector.

    ``rows`` has vec_id and embedding.  Returns a row per vector and component:
    vec_id, component (from 1), n (vectors fitted), deviation (the exact squared distance
    from the mean times n squared, null if that does not fit a long), whitened,
    explained (the component's share of all variance) and identity_error (how far the
    covariance of the whitened values is from the identity).

    Vectors that are null or have null, non-finite or huge entries are left out.  Vectors of
    different lengths are whitened apart.  Components without variance do not
    exist, so equal vectors, a single vector and empty vectors give no rows.
    """
    vectors = usable(rows)
    return map_arrow(vectors, _apply(fit(vectors, components)), WHITENED)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
