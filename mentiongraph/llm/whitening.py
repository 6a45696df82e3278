"""Whitening of embeddings: their leading components, each scaled to variance 1.

Sums and covariances are added up in tasks and then in a tree of tasks, so the driver gets a few matrices as
wide as a vector is long, whatever the number of vectors. It finds the components by ``contour_eigen`` and
sends them back, and each task projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .contour_eigen import leading_eigenvectors

COMPONENTS = 32
#: Entries become whole numbers: this many steps to one, counted from ``ORIGIN``.
STEPS, ORIGIN = 64.0, 1_000_000
#: Entries beyond this count as not finite, because sums of their steps would not fit into 64 bits.
LARGEST = 2.0**36
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Fit:
    """The mean and the leading components of the vectors of one length."""

    def __init__(self, sums: np.ndarray) -> None:
        self.n = int(sums[-1])
        #: The mean is ``whole + part / n``, in whole numbers.
        self.whole, self.part = np.divmod(sums[:-1], self.n)

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.whole) - self.part / self.n

    def find_components(self, products: np.ndarray, most: int) -> None:
        covariance = products / self.n
        values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, most)
        self.scaled, self.explained = vectors / np.sqrt(values), values / np.trace(covariance)

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.scaled

    def measure_error(self, products: np.ndarray) -> None:
        self.error = float(np.abs(products / self.n - np.eye(len(products))).max(initial=0.0))

    def deviations(self, steps: np.ndarray) -> pa.Array:
        """n squared times the squared distance from the mean, exact; null where it needs more than 64 bits."""
        apart = (steps - self.whole) * self.n - self.part
        rough = ((self.centred(steps) * self.n) ** 2).sum(axis=1)
        return pa.array((apart * apart).sum(axis=1), mask=rough > 9.2e18)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null and holds finite values only."""
    return vectors.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST, F.lit(False))))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For the vectors of each length in ``batch``: the length, their rows, and their entries in steps."""
    column = batch.column("embedding")
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        flat = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield length, rows, np.floor(STEPS * flat).astype(np.int64).reshape(-1, length) + ORIGIN


def _add(left: dict[int, np.ndarray], right: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return left | {k: left[k] + v if k in left else v for k, v in right.items()}


def _total(vectors: DataFrame, measure: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of ``measure(length, steps)`` over all vectors, by their length."""

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            total = _add(total, {length: measure(length, steps) for length, _, steps in _by_length(batch)})
        for length, value in total.items():
            columns = [pa.array([length], pa.int32()), pa.array([value.dtype.str]), pa.array([value.shape[0]], pa.int32()), pa.array([value.tobytes()])]
            yield pa.record_batch(columns, names=["length", "kind", "height", "value"])

    sums = vectors.select("embedding").mapInArrow(of_task, "length int, kind string, height int, value binary")
    read = lambda total, r: _add(total, {r.length: np.frombuffer(r.value, r.kind).reshape(r.height, -1)})
    return sums.rdd.treeAggregate({}, read, _add)


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """A row for each of ``vectors`` (vec_id, embedding) and each of its ``most`` leading components.

    Vectors that are null or hold null or non-finite values are left out, as are components without variance:
    a single vector has none. ``whitened`` is the place on the component, ``explained`` the component's share of
    all variance, ``deviation`` the squared distance from the mean times ``n`` squared, and ``identity_error`` how
    far the covariance of all results is from the identity, at most. Repeated rows count each. Vectors of
    different lengths are fitted apart.
    """
    vectors = usable_vectors(vectors.select("vec_id", "embedding"))
    fits = {k: Fit(s[:, 0]) for k, s in _total(vectors, lambda _, x: np.append(x.sum(axis=0), len(x))[:, None]).items()}

    def products(rows: np.ndarray) -> np.ndarray:
        return rows.T @ rows

    for length, value in _total(vectors, lambda k, x: products(fits[k].centred(x))).items():
        fits[length].find_components(value, most)
    fits = {k: fit for k, fit in fits.items() if len(fit.explained)}
    if not fits:
        return vectors.sparkSession.createDataFrame([], _RESULT)
    for length, value in _total(vectors, lambda k, x: products(fits[k].whitened(x)) if k in fits else np.zeros((1, 1))).items():
        if length in fits:
            fits[length].measure_error(value)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, steps in _by_length(batch):
                if length not in fits:
                    continue
                fit, count = fits[length], len(fits[length].explained)
                each = pa.array(np.repeat(np.arange(len(rows)), count))
                columns = [
                    batch.column("vec_id").take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), fit.n)),
                    fit.deviations(steps).take(each),
                    pa.array(fit.whitened(steps).ravel()),
                    pa.array(np.tile(fit.explained, len(rows))),
                    pa.array(np.full(len(each), fit.error)),
                ]
                yield pa.record_batch(columns, names=[c.split()[0] for c in _RESULT.split(", ")])

    return vectors.mapInArrow(project, _RESULT)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading components of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
