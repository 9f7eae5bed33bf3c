"""Whitening of embeddings: projections on the strongest directions, scaled to variance one.

The eigenvectors of the covariance are built up incrementally. Every task keeps a ``Spectrum`` (count,
mean, eigenvalues and eigenvectors of the scatter) and adds its vectors as centred rank-one updates, each
of which solves a secular equation after deflation. A block of vectors is first reduced to the triangular
factor of its QR decomposition, which has the same scatter in at most as many rows as there are
dimensions. Spectra of tasks are joined in the same way: the directions of one are rank-one updates of the
other, and so is the step between their means. One distributed Rayleigh-Ritz step over all vectors then
corrects what rounding has left.

Entries become whole numbers first (``whole_numbers``), so counts and sums are exact. What passes through
the session's own process is one spectrum or one matrix of dimension x dimension, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.documents import table

COMPONENTS = 8
#: Steps for one unit of an entry, and what is added to make the numbers positive.
STEPS, SHIFT = 1024, 100_000
#: Vectors reduced at once, and parts joined by one task.
BLOCK, FAN = 4096, 32
#: Directions with less than this share of the whole variance are rounding errors and can't be scaled.
NOTHING = 1e-13


class Spectrum(NamedTuple):
    """Of ``count`` vectors: their exact sums, and eigenvalues (rising) and eigenvectors (columns) of their scatter."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one right of each pole, as nearest pole and distance to it.

    Poles rise strictly and weights are positive. Each interval is halved with its nearer pole as the
    origin, so that a root close to a pole keeps its digits.
    """
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    gaps = poles[None, :] - poles[:, None]
    half = (ends - poles) / 2
    right = 1 + (weights / (gaps - half[:, None])).sum(1) < 0
    right[-1] = False
    origin = np.arange(len(poles)) + right
    gaps = poles[None, :] - poles[origin][:, None]
    low, high = np.where(right, -half, 0.0), np.where(right, 0.0, half)
    high[-1] = ends[-1] - poles[-1]
    for _ in range(52):
        middle = (low + high) / 2
        below = 1 + (weights / (gaps - middle[:, None])).sum(1) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return origin, (low + high) / 2


def rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors after adding the outer product of ``change`` with itself."""
    part = change @ vectors
    scale = max(values[-1], part @ part)
    if scale == 0:
        return values, vectors
    vectors, slack = vectors.copy(), 1e-15 * scale
    # Deflation: of equal eigenvalues only one direction takes part, turned towards the change.
    for i in range(len(values) - 1):
        if values[i + 1] - values[i] <= slack and part[i]:
            length = np.hypot(part[i], part[i + 1])
            c, s = part[i + 1] / length, part[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            part[i], part[i + 1] = 0.0, length
    # Deflation: a direction that the change hardly touches keeps its eigenvalue.
    moved = np.flatnonzero(part**2 > slack * 1e-3)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    origin, step = secular_roots(poles, part[moved] ** 2)
    apart = (poles[origin][:, None] - poles[None, :]) + step[:, None]
    # The weights for which these roots are exact; they keep the new eigenvectors orthogonal.
    others = poles[:, None] - poles[None, :] + np.eye(len(poles))
    logs = np.log(np.abs(apart) + 1e-300).sum(0) - np.log(np.abs(others) + 1e-300).sum(0)
    weight = np.sign(part[moved]) * np.exp(logs / 2)
    turned = weight[:, None] / np.where(apart.T == 0, 1e-300, apart.T)
    vectors[:, moved] = vectors[:, moved] @ (turned / np.linalg.norm(turned, axis=0))
    values = values.copy()
    values[moved] = poles[origin] + step
    order = np.argsort(values, kind="stable")
    return np.maximum(values[order], 0), vectors[:, order]


def joined(one: Spectrum | None, other: Spectrum, directions: np.ndarray) -> Spectrum:
    """The spectrum of both sets of vectors; ``directions`` are rows with the scatter of ``other``."""
    width = len(other.sums)
    if one is None:
        one = Spectrum(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))
    values, vectors = one.values, one.vectors
    if one.count:
        apart = other.sums / other.count - one.sums / one.count
        directions = np.vstack([directions, apart * np.sqrt(one.count / (one.count + other.count) * other.count)])
    for change in directions:
        values, vectors = rank_one(values, vectors, change)
    return Spectrum(one.count + other.count, one.sums + other.sums, values, vectors)


def extended(spectrum: Spectrum | None, block: np.ndarray) -> Spectrum:
    """``spectrum`` with the vectors of ``block``, one in each row."""
    sums = block.sum(0)
    factor = np.linalg.qr(block - sums / len(block), mode="r")
    return joined(spectrum, Spectrum(len(block), sums, np.zeros(0), np.zeros((0, 0))), factor)


def whole_numbers(entries: Column | str) -> Column:
    """Each entry as floor(STEPS * entry) + SHIFT."""
    return F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)


def usable(embeddings: DataFrame) -> DataFrame:
    """Columns vec_id and ``x`` (whole numbers) of the rows whose vector has entries, none of them null or not finite."""
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) == float("inf")))
    return embeddings.where((F.size("embedding") > 0) & ~bad).select("vec_id", whole_numbers("embedding").alias("x"))


def matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ``BLOCK`` rows with their vectors as one matrix of whole numbers."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(at, BLOCK)
            yield rows, rows.column("x").flatten().to_numpy().reshape(rows.num_rows, -1)


PART = "part long, data binary"


def one_of_all(parts: DataFrame, merge: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray | None:
    """Join the arrays in ``data`` until one is left, ``FAN`` at a time, so no task gets many; None without rows."""

    def join(rows: pa.Table) -> pa.Table:
        data = merge([np.frombuffer(x) for x in rows.column("data").to_pylist()])
        return pa.table({"part": pa.array([rows.column("part")[0].as_py() // FAN]), "data": pa.array([data.tobytes()], pa.binary())})

    tasks = parts.rdd.getNumPartitions()
    while tasks > 1:
        parts, tasks = parts.groupBy(F.floor(F.col("part") / FAN)).applyInArrow(join, PART), -(-tasks // FAN)
    rows = parts.collect()
    return np.frombuffer(rows[0].data) if rows else None


def flat(spectrum: Spectrum) -> np.ndarray:
    """A spectrum as one array; counts and sums keep all their bits."""
    exact = np.concatenate([[spectrum.count], spectrum.sums]).astype(np.int64).view(np.float64)
    return np.concatenate([exact, spectrum.values, spectrum.vectors.ravel()])


def unflat(data: np.ndarray) -> Spectrum:
    width = int(np.sqrt(len(data))) - 1  # 1 + 2 * width + width**2 numbers
    exact = data[: width + 1].view(np.int64)
    return Spectrum(int(exact[0]), exact[1:], data[width + 1 : 2 * width + 1], data[2 * width + 1 :].reshape(width, width))


def spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all rows of ``vectors`` (column ``x``), None for an empty table."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = None, None
        for rows, block in matrices(batches):
            part = rows.column("part")[0].as_py()
            found = extended(found, block)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([flat(found).tobytes()], pa.binary())], ["part", "data"])

    def merge(parts: list[np.ndarray]) -> np.ndarray:
        found = None
        for other in map(unflat, parts):
            found = joined(found, other, np.sqrt(other.values)[:, None] * other.vectors.T) if found else other
        return flat(found)

    data = one_of_all(vectors.select(F.spark_partition_id().cast("long").alias("part"), "x").mapInArrow(gather, PART), merge)
    return None if data is None else unflat(data)


def scatter(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The scatter of all centred vectors in the coordinates of ``basis`` (columns)."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = np.zeros((basis.shape[1], basis.shape[1])), None
        for rows, block in matrices(batches):
            part = rows.column("part")[0].as_py()
            placed = (block - mean) @ basis
            found += placed.T @ placed
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([found.tobytes()], pa.binary())], ["part", "data"])

    parts = vectors.select(F.spark_partition_id().cast("long").alias("part"), "x").mapInArrow(gather, PART)
    return one_of_all(parts, lambda found: np.sum(found, 0)).reshape(basis.shape[1], -1)


class Whitening(NamedTuple):
    """Count and exact sums of the fitted vectors; directions (columns) with their variances, falling; the whole variance."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def scaled(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from all rows of ``vectors``; None for an empty table.

    There are fewer directions than ``components`` if the vectors vary in fewer.
    """
    found = spectrum(vectors)
    if found is None:
        return None
    basis = np.linalg.qr(found.vectors)[0]
    values, turn = np.linalg.eigh(scatter(vectors, found.sums / found.count, basis) / found.count)
    total = float(values.sum())
    strong = np.argsort(-values, kind="stable")[:components]
    strong = strong[values[strong] > NOTHING * max(total, 1e-300)]
    return Whitening(found.count, found.sums, basis @ turn[:, strong], values[strong], total)


def deviations(block: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Sum of (count * x - sums)**2 for each row, exact; too large a sum for 64 bits is an error."""
    if float(np.abs(block * float(count) - sums).max(initial=0)) ** 2 * block.shape[1] < 2**62:
        return ((block * count - sums) ** 2).sum(1)
    return np.array([sum((count * x - s) ** 2 for x, s in zip(row, sums.tolist())) for row in block.tolist()], np.int64)


OUTPUT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: how far it lies along that direction, in standard deviations.

    Columns: vec_id, component (from 1, by falling variance), n (vectors fitted), deviation (squared distance
    to the mean, times n squared, in whole steps), whitened, explained (share of the variance) and
    identity_error (largest difference between the covariance of ``whitened`` and the identity). Vectors that
    are null, empty or hold entries that are null or not finite are left out. Repeated rows count each time.
    Vectors of different lengths have no common directions and are an error.
    """
    vectors = usable(embeddings)
    kind = dict(vectors.dtypes)["vec_id"]
    model = fit(vectors, components)
    if model is None or not len(model.variances):
        return vectors.limit(0).selectExpr("vec_id", *(f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in OUTPUT.split(", ")))
    mean, scaled = model.sums / model.count, model.scaled
    error = float(np.abs(scatter(vectors, mean, scaled) / model.count - np.eye(len(model.variances))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.variances)
        for rows, block in matrices(batches):
            each = np.repeat(np.arange(len(block)), width)
            yield pa.RecordBatch.from_arrays([
                rows.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(block))),
                pa.array(np.full(len(each), model.count)), pa.array(deviations(block, model.count, model.sums)[each]),
                pa.array(((block - mean) @ scaled).ravel()), pa.array(np.tile(model.variances / model.total, len(block))), pa.array(np.full(len(each), error)),
            ], ["vec_id", *(c.split()[0] for c in OUTPUT.split(", "))])

    return vectors.mapInArrow(project, f"vec_id {kind}, {OUTPUT}")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened vectors of the embeddings table."""
    return whiten(table(spark, tables_dir, "embeddings"))
