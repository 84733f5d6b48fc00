"""Whitening of embeddings by an incremental eigendecomposition of their covariance.

Each task keeps the eigenvalues and eigenvectors of what it has read so far.  A new
vector, centred on the running mean, changes the covariance by a matrix of rank one,
and the new eigenvalues are the roots of a secular equation.  Directions that the
vector doesn't touch, and those that share an eigenvalue, are deflated: they need no
root.  Two tasks' spectra are combined by adding the eigenvectors of one to the other,
each again a change of rank one, and the distance of the two means.

Small errors add up over many updates.  So one more pass over the data projects the
exactly centred vectors on the basis found and solves the small eigenproblem that
remains (Rayleigh-Ritz), which makes the components right to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitygate.llm.integer_vectors import integer_vectors
from qualitygate.sources.tables import ensure_checkpoint_dir, load_table

COMPONENTS = 16
# Vectors that one task updates its spectrum with, one after the other.
TASK_ROWS = 4096
# Tasks' results that are combined in one task.
FAN_IN = 16
EPS = float(np.finfo(float).eps)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``poles[j] - root[i]`` for the roots of 1 + sum(weights / (poles - x)); poles ascend, weights are positive.

    One root lies above each pole and below the next.  Measuring it from the
    nearer of the two keeps its distance from them exact.
    """
    n = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    half = (upper - poles) / 2
    near = 1 + (weights / (poles - poles[:, None] - half[:, None])).sum(axis=1) > 0
    near[-1] = True
    origin = np.where(near, poles, upper)
    low, high = np.where(near, 0, -half), np.where(near, half, 0)
    high[-1] = 2 * half[-1]
    gaps, below = poles - origin[:, None], np.tri(n)
    x = (low + high) / 2
    own, following = gaps[np.arange(n), np.arange(n)], upper - origin
    for _ in range(60):
        away = gaps - x[:, None]
        terms = weights / away
        value, slopes = 1 + terms.sum(axis=1), terms / away
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # The sum on either side is replaced by one pole that has its slope.
        a, b = own - x, following - x
        left = (slopes * below).sum(axis=1)
        right = slopes.sum(axis=1) - left
        rest = value - a * left - b * right
        middle = (a + b) * value - a * b * (left + right)
        root = np.sqrt(np.maximum(middle**2 - 4 * a * b * value * rest, 0))
        # Where the step isn't a number or leaves the bracket, the bracket is halved.
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(middle <= 0, (middle - root) / (2 * rest), 2 * a * b * value / (middle + root))
            step[-1] = a[-1] + a[-1] ** 2 * left[-1] / rest[-1]
        after = x + step
        after = np.where((after >= low) & (after <= high) & (after != 0), after, (low + high) / 2)
        moved, x = np.abs(after - x), after
        # Steps shrink quadratically, so the next one would be lost in rounding.
        if (moved <= 1e-8 * np.abs(x)).all():
            break
    return gaps - x[:, None]


@dataclass
class Spectrum:
    """Number and sum of some vectors, with the eigenvalues (ascending) and eigenvectors (columns) of their scatter."""

    n: int
    total: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length, np.int64), np.zeros(length), np.eye(length))

    def change(self, direction: np.ndarray, weight: float) -> None:
        """Adds ``weight * direction * direction'`` to the scatter."""
        z = direction @ self.basis
        size = weight * float(z @ z)
        smallest = 8 * EPS * max(size, float(self.values[-1]))
        if size <= smallest:
            return
        touched = np.flatnonzero(weight * np.abs(z) * np.sqrt(size / weight) > smallest)
        for i, j in zip(touched[:-1], touched[1:]):
            if self.values[j] - self.values[i] <= smallest:
                length = np.hypot(z[i], z[j])
                turn = np.array([[z[j], z[i]], [-z[i], z[j]]]) / length
                self.basis[:, [i, j]] = self.basis[:, [i, j]] @ turn
                z[i], z[j] = 0, length
        touched = touched[z[touched] != 0]
        poles = self.values[touched]
        away = secular_roots(poles, weight * z[touched] ** 2)
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1)
        # The direction for which the computed roots are exact gives orthogonal eigenvectors.
        exact = np.copysign(np.sqrt(np.abs((-away / between).prod(axis=0))), z[touched])
        vectors = exact / away
        vectors /= np.sqrt((vectors**2).sum(axis=1))[:, None]
        self.values[touched] = poles - np.diag(away)
        self.basis[:, touched] = self.basis[:, touched] @ vectors.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]

    def add(self, vector: np.ndarray) -> None:
        if self.n:
            self.change(vector - self.total / self.n, self.n / (self.n + 1))
        self.n, self.total = self.n + 1, self.total + vector

    def combine(self, other: Spectrum) -> None:
        for value, direction in zip(other.values, other.basis.T):
            if value > 0:
                self.change(direction, float(value))
        self.change(self.total / self.n - other.total / other.n, self.n * other.n / (self.n + other.n))
        self.n, self.total = self.n + other.n, self.total + other.total


def _combined(parts: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    """The rows of ``parts`` (part, ...) merged in groups of FAN_IN until one is left, and that row."""
    parts = parts.checkpoint()
    while parts.count() > 1:
        parts = parts.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy("part").applyInPandas(merge, parts.schema).checkpoint()
    return parts.toPandas()


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(len(batch), -1)


def _spectrum(fit: DataFrame, length: int) -> Spectrum:
    """The spectrum of all vectors of ``fit`` (part, x)."""

    def row(part: int, s: Spectrum) -> dict:
        return {"part": part, "n": s.n, "total": s.total, "values": s.values, "basis": s.basis.ravel()}

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part = Spectrum.empty(length), 0
        for batch in batches:
            for vector in _matrix(batch, "x"):
                own.add(vector)
            part = batch.column("part")[0].as_py() if len(batch) else part
        if own.n:
            yield pa.RecordBatch.from_pylist([row(part, own)], pa.schema(fields))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        spectra = [Spectrum(r.n, r.total, np.array(r.values_), r.basis.reshape(length, length).copy()) for r in rows.rename(columns={"values": "values_"}).itertuples()]
        for other in spectra[1:]:
            spectra[0].combine(other)
        return pd.DataFrame([row(rows["part"].iloc[0], spectra[0])])

    fields = [("part", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64())), ("values", pa.list_(pa.float64())), ("basis", pa.list_(pa.float64()))]
    found = _combined(fit.mapInArrow(update, "part int, n long, total array<long>, values array<double>, basis array<double>"), merge).iloc[0]
    return Spectrum(int(found["n"]), np.array(found["total"]), np.array(found["values"]), np.array(found["basis"]).reshape(length, length))


def _scatter(fit: DataFrame, n: int, total: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """The covariance of the centred vectors of ``fit`` along ``axes`` (columns)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = np.zeros((axes.shape[1],) * 2), None
        for batch in batches:
            if len(batch):
                along = centred(_matrix(batch, "x"), n, total) @ axes
                found, part = found + along.T @ along, batch.column("part")[0].as_py()
        if part is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "scatter": found.ravel()}], pa.schema([("part", pa.int32()), ("scatter", pa.list_(pa.float64()))]))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"part": rows["part"].iloc[0], "scatter": np.sum(np.stack(rows["scatter"]), axis=0)}])

    found = _combined(fit.mapInArrow(add, "part int, scatter array<double>"), merge)
    return np.array(found["scatter"].iloc[0]).reshape(axes.shape[1], -1) / n


def centred(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """``x - total / n`` without rounding the mean: whole parts are subtracted as integers first."""
    whole, left = np.divmod(total, n)
    return (x - whole) - left / n


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """The exact sum of (n * x - total)^2 over every row; None beyond a long."""
    largest = float(np.abs(x - total / n).max(initial=0)) + 1
    if max(n * largest, n * float(np.abs(x).max(initial=0)), (n * largest) ** 2 * x.shape[1]) < 2**62:
        return ((n * x - total) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(axis=1)
    return [int(d) if d < 2**63 else None for d in exact]


def whiten(points: DataFrame, length: int, rows: int, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every row of ``points`` (vec_id, x).

    ``x`` is an array of ``length`` longs, and ``rows`` about their number.  The
    covariance is that of the ``n`` distinct vectors, so copies don't weigh more.
    Components are numbered from 1 by falling variance; those without variance are
    left out, so a table of one distinct vector gives an empty result, as does an
    empty one.  ``whitened`` is the centred vector along the component, with variance
    1 over the distinct vectors, and ``identity_error`` the largest entry by which
    the whitened covariance differs from the identity.  ``explained`` is the
    component's share of the variance, ``deviation`` the sum of (n * x - sum)^2,
    NULL if it exceeds a long.  ``points`` is read twice; rows may share an id.
    """
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    ensure_checkpoint_dir(points.sparkSession)
    points = points.select("vec_id", "x")
    tasks = max(1, -(-rows // TASK_ROWS))
    fit = points.select("x").distinct().repartition(tasks).select(F.spark_partition_id().alias("part"), "x").checkpoint()
    if fit.isEmpty():
        return points.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in schema.split(", ")]).limit(0)
    spectrum = _spectrum(fit, length)
    n, total = spectrum.n, spectrum.total
    basis = np.linalg.qr(spectrum.basis)[0]
    variances, turn = np.linalg.eigh(_scatter(fit, n, total, basis))
    variances, turn = variances[::-1], turn[:, ::-1]
    used = min(components, int((variances > length * EPS * variances[0]).sum()))
    axes = (basis @ turn)[:, :used] / np.sqrt(variances[:used])
    explained = variances[:used] / variances.sum()
    error = float(np.abs(_scatter(fit, n, total, axes) - np.eye(used)).max()) if used else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TASK_ROWS):
                part = batch.slice(start, TASK_ROWS)
                x = _matrix(part, "x")
                along = centred(x, n, total) @ axes
                row = np.repeat(np.arange(len(part)), used)
                columns = {
                    "component": pa.array(np.tile(np.arange(1, used + 1), len(part)), pa.int32()),
                    "n": pa.array(np.full(len(row), n)),
                    "deviation": pa.array(_deviations(x, n, total), pa.int64()).take(pa.array(row)),
                    "whitened": pa.array(along.ravel()),
                    "explained": pa.array(np.tile(explained, len(part))),
                    "identity_error": pa.array(np.full(len(row), error)),
                }
                yield pa.RecordBatch.from_arrays([part.column("vec_id").take(pa.array(row)), *columns.values()], ["vec_id", *columns])

    return points.mapInArrow(project, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, {schema}")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the 16 strongest components, in steps of 1/64."""
    points, length, rows = integer_vectors(load_table(spark, base_dir, "embeddings").select("vec_id", "embedding"), scale=64, shift=1_000_000)
    return whiten(points.withColumnRenamed("embedding", "x"), length, rows)
