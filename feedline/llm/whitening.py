"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the spectrum (eigenvalues and eigenvectors) of the rows it has
seen, centred at their mean.  New rows enter as rank-one updates: each solves the
secular equation for the new eigenvalues, after setting aside directions that the
update does not touch (deflation).  A batch with more rows than dimensions is
first turned into as many rows as dimensions with the same scatter.  Spectra of
tasks are combined by successive rank-one updates too, in a tree.  A last pass over
all rows measures their covariance along the eigenvectors found (Rayleigh-Ritz),
which removes the rounding errors of the updates.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.session import materialize

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAN_IN = 32  # states that one task combines at a time
STATE = "part long, rows long, mean array<double>, state array<double>"


def is_complete(vector: Column) -> Column:
    """Whether a vector is not null and holds finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def add_direction(values: np.ndarray, vectors: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of a matrix after adding the outer product of ``step`` with itself.

    ``values`` are its eigenvalues, rising, and the columns of ``vectors`` its eigenvectors.
    """
    values, vectors, along = values.copy(), vectors.copy(), step @ vectors
    total = float(along @ along)
    tiny = np.finfo(float).eps * max(float(values[-1]), total)
    # Deflation: of vectors with equal eigenvalues, turned within their space, one carries the whole step ...
    for group in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > tiny) + 1):
        size = np.linalg.norm(along[group])
        if len(group) > 1 and size > 0:
            mirror = along[group].copy()
            mirror[-1] += np.copysign(size, mirror[-1])
            vectors[:, group] -= np.outer(vectors[:, group] @ mirror, mirror) * (2 / (mirror @ mirror))
            along[group[-1]] = -np.copysign(size, along[group[-1]])
            along[group[:-1]] = 0
    # ... and vectors at right angles to the step stay as they are.
    moved = np.flatnonzero(np.abs(along) * np.sqrt(total) > tiny)
    if not len(moved):
        return values, vectors
    poles, weights = values[moved], along[moved] ** 2
    n = np.arange(len(moved))
    # Each new eigenvalue lies between two poles.  It is sought as a distance from the nearer one.
    half = np.diff(np.append(poles, poles[-1] + weights.sum())) / 2
    rising = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1) < 0  # it lies in the upper half
    upper = rising & (n < n[-1])
    origin = poles[n + upper]
    gaps = poles - origin[:, None]
    low = np.where(upper, -half, np.where(rising, half, 0.0))
    high = np.where(upper, 0.0, np.where(rising, 2 * half, half))
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 + (weights / (gaps - middle[:, None])).sum(axis=1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    middle = (low + high) / 2
    apart = gaps - middle[:, None]  # poles less new eigenvalues
    # The step for which these eigenvalues are exact gives eigenvectors at right angles.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1.0)
    exact = np.copysign(np.sqrt(np.abs(np.prod(-apart / between, axis=0))), along[moved])
    turned = exact / apart
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    vectors[:, moved] = vectors[:, moved] @ turned.T
    values[moved] = origin + middle
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Eigenvalues and eigenvectors of the scatter of ``rows`` vectors around their mean."""

    rows: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, rows: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """Take in ``rows`` vectors around ``mean`` whose scatter is that of ``directions``."""
        total = self.rows + rows
        shift = (mean - self.mean) * np.sqrt(self.rows * rows / total)
        for step in [shift, *directions]:
            if step.any():
                self.values, self.vectors = add_direction(self.values, self.vectors, step)
        self.mean = self.mean + (mean - self.mean) * (rows / total)
        self.rows = total


def spectrum_of(blocks, size: int) -> Spectrum:
    """Spectrum of all rows in ``blocks``, which are matrices with a vector per row."""
    spectrum = Spectrum.empty(size)
    for block in blocks:
        if len(block):
            mean = block.mean(axis=0)
            centred = block - mean
            spectrum.add(len(block), mean, np.linalg.qr(centred, mode="r") if len(block) > size else centred)
    return spectrum


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _combined(parts: DataFrame, merge: Callable) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Merge the states of all tasks, ``FAN_IN`` at a time; the last one has the size of one state."""
    parts = materialize(parts)
    left = (parts.agg(F.max("part")).first()[0] or 0) + 1

    def join(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda row: row["part"])
        count, mean, state = merge([(r["rows"], np.array(r["mean"]), np.array(r["state"])) for r in rows])
        return pa.table({"part": [rows[0]["part"] // FAN_IN], "rows": [count], "mean": [mean.tolist()], "state": [state.tolist()]})

    while True:
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(join, STATE)
        left = -(-left // FAN_IN)
        if left == 1:
            break
    row = parts.first()
    return row and (row["rows"], np.array(row["mean"]), np.array(row["state"]))


def _states(vectors: DataFrame, summarize: Callable) -> DataFrame:
    """One state per task: what ``summarize`` makes of the task's blocks of rows."""
    def run(batches):
        part = []

        def blocks():
            for batch in batches:
                if len(batch):
                    part.append(batch.column("part")[0].as_py())
                    yield _matrix(batch)

        rows, mean, state = summarize(blocks())
        if rows:
            yield pa.RecordBatch.from_pydict({"part": [part[0]], "rows": [rows], "mean": [mean.tolist()], "state": [state.tolist()]})

    return vectors.select("vector", F.spark_partition_id().cast("long").alias("part")).mapInArrow(run, STATE)


def covariance_along(vectors: DataFrame, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Covariance of the coordinates of all vectors along the columns of ``axes``, seen from ``centre``."""
    size = axes.shape[1]

    def merge(states):
        rows, mean, scatter = 0, np.zeros(size), np.zeros(size * size)
        for more, other, spread in states:
            total = rows + more
            shift = other - mean
            scatter = scatter + spread + np.outer(shift, shift).ravel() * (rows * more / total)
            rows, mean = total, mean + shift * (more / total)
        return rows, mean, scatter

    def summarize(blocks):
        def states():
            for block in blocks:
                found = (block - centre) @ axes
                mean = found.mean(axis=0)
                yield len(found), mean, ((found - mean).T @ (found - mean)).ravel()
        return merge(states())

    rows, _, scatter = _combined(_states(vectors, summarize), merge)
    return scatter.reshape(size, size) / rows


@dataclass(frozen=True)
class Whitening:
    """``mean`` of the vectors, ``axes`` (unit eigenvectors of their covariance in columns, by falling
    ``variances``) and the share of all variance that each one ``explained``."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def scaled(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)


def of_common_length(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """Complete vectors that are as long as most are (of equal numbers, the longest)."""
    complete = vectors.filter(is_complete(F.col(column)) & (F.size(column) > 0))
    sizes = complete.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size"))
    common = sizes.first()
    return complete.filter(F.size(column) == (common[0] if common else 0))


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit to all rows of ``vectors``, whose ``vector`` columns are complete and of one length.

    Directions without variance are left out; without rows nothing is left.
    """
    first = vectors.select(F.size("vector")).first()
    if first is None:
        return Whitening(np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0))
    size = first[0]
    rows = vectors.select(F.col("vector").cast("array<double>").alias("vector"))

    def state(spectrum: Spectrum):
        return spectrum.rows, spectrum.mean, np.concatenate([spectrum.values, spectrum.vectors.ravel()])

    def merge(states):
        joined = Spectrum.empty(size)
        for count, mean, found in states:
            values, axes = found[:size], found[size:].reshape(size, size)
            joined.add(count, mean, (axes * np.sqrt(np.maximum(values, 0))).T)
        return state(joined)

    _, mean, found = _combined(_states(rows, lambda blocks: state(spectrum_of(blocks, size))), merge)
    basis = np.linalg.qr(found[size:].reshape(size, size)[:, ::-1])[0]
    variances, turn = np.linalg.eigh(covariance_along(rows, mean, basis))
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    kept = np.flatnonzero(variances > size * np.finfo(float).eps * variances[0])[:components]
    return Whitening(mean, axes[:, kept], variances[kept], variances[kept] / variances.sum())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``: the coordinates of ``vector`` along the model's axes, each of variance one."""
    mean, scaled = model.mean, model.scaled

    def project(batches):
        for batch in batches:
            rows = (_matrix(batch) - mean) @ scaled if len(batch) else np.empty((0, 0))
            width = rows.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(rows.ravel()))
            kept = [name for name in batch.schema.names if name != "vector"]
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], lists], [*kept, "whitened"])

    kept = [c for c in vectors.columns if c != "whitened"]
    rows = vectors.select(F.struct(*kept).alias("row"), F.col("vector").cast("array<double>").alias("vector"))
    schema = T.StructType([rows.schema["row"], T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(project, schema).select("row.*", "whitened")


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors, measured over all of them, and the identity."""
    if not model.variances.size:
        return 0.0
    rows = vectors.select(F.col("vector").cast("array<double>").alias("vector"))
    return float(np.abs(covariance_along(rows, model.mean, model.scaled) - np.eye(len(model.variances))).max())
