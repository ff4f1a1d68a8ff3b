"""Whiten vectors by an incremental eigendecomposition of their covariance.

1. *Spectra.*  Every partition keeps the eigenvalues and eigenvectors of the
   scatter of the vectors it has seen.  A block of vectors is centred and turned
   into as many rows as it has dimensions, with the same scatter.  Each row is a
   rank-one update: equal or untouched eigenvalues are deflated, the others move
   to the roots of the secular equation.
2. *Combination.*  Two spectra become one by updating the larger set's with each
   eigenvector of the other and with the step between their means.  This goes on
   in groups of bounded size until one spectrum is left.
3. *Refinement.*  A pass over all vectors measures their covariance in the basis
   found (Rayleigh-Ritz).  Its small eigenproblem corrects the basis to double
   precision.

Vectors are integers here, so their sums are exact and every vector is centred
without rounding before anything is multiplied.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscreen.session import materialize

# Vectors that are centred and reduced together.
BLOCK = 8192

# Spectra that one task combines.
FAN_IN = 32

_SPECTRUM = "id long, n long, sums array<long>, values array<double>, basis binary"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) for distinct rising poles, and their distances poles[i] - root[j].

    Each root lies between its pole and the next; it is found as an offset from the
    nearer of the two.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    apart = poles[:, None] - poles[None, :]
    middle = 1 + (weights[:, None] / (apart - gaps / 2)).sum(axis=0)
    right = (middle < 0) & (np.arange(len(poles)) < len(poles) - 1)
    origin = np.arange(len(poles)) + right
    apart = poles[:, None] - poles[origin][None, :]
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, gaps / 2)
    last = len(poles) - 1
    low[last], high[last] = (gaps[last] / 2, gaps[last]) if middle[last] < 0 else (0.0, gaps[last] / 2)
    for _ in range(24):
        offset = (low + high) / 2
        below = 1 + (weights[:, None] / (apart - offset)).sum(axis=0) < 0
        low, high = np.where(below, offset, low), np.where(below, high, offset)
    # Newton's steps on the equation times the offset give even the smallest offsets to full relative precision.
    offset, own = (low + high) / 2, weights[origin]
    others = np.where(apart == 0, 0.0, weights[:, None])
    for _ in range(4):
        terms = others / (apart - offset)
        rest = 1 + terms.sum(axis=0)
        offset = offset - (offset * rest - own) / (rest + offset * (terms / (apart - offset)).sum(axis=0))
    return poles[origin] + offset, apart - offset


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of ``basis diag(values) basis' + vector vector'``."""
    turned = vector @ basis
    size = np.abs(turned).max(initial=0.0)
    if not size:
        return values, basis
    values, basis = values.copy(), basis.copy()
    small = 1e-15 * max(values[-1], float(turned @ turned))
    # Deflation: where two eigenvalues agree, turn their plane so that one of them isn't touched.
    near = np.flatnonzero(np.diff(values) <= small)
    for i in near:
        length = np.hypot(turned[i], turned[i + 1])
        if length:
            c, s = turned[i + 1] / length, turned[i] / length
            basis[:, [i, i + 1]] = basis[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            turned[i], turned[i + 1] = 0.0, length
    moved = np.flatnonzero(np.abs(turned) * np.linalg.norm(turned) > small)
    if not len(moved):
        return values, basis
    poles = values[moved]
    roots, apart = secular_roots(poles, turned[moved] ** 2)
    # The weights for which these roots are exact give orthogonal eigenvectors.
    between = poles[:, None] - poles[None, :]
    np.fill_diagonal(between, 1.0)
    ratios = -apart / np.where(np.eye(len(poles), dtype=bool), 1.0, between)
    np.fill_diagonal(ratios, -np.diagonal(apart))
    exact = np.sqrt(np.abs(np.prod(ratios, axis=1))) * np.sign(turned[moved])
    vectors = exact[:, None] / apart
    vectors /= np.linalg.norm(vectors, axis=0)
    values[moved] = roots
    basis[:, moved] = basis[:, moved] @ vectors
    order = np.argsort(values)
    return values[order], basis[:, order]


class Spectrum:
    """Count, exact sums, and eigenvalues and eigenvectors of the scatter of a set of integer vectors."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, basis: np.ndarray):
        self.n, self.sums, self.values, self.basis = n, sums, values, basis

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Take in the step to the mean of ``n`` further vectors, and count these."""
        if self.n and n:
            step = self.sums / self.n - sums / n
            self._update(step * np.sqrt(self.n * n / (self.n + n)))
        self.n += n
        self.sums = self.sums + sums

    def _update(self, vector: np.ndarray) -> None:
        self.values, self.basis = rank_one_update(self.values, self.basis, vector)

    def add(self, vectors: np.ndarray) -> None:
        sums = vectors.sum(axis=0)
        for row in np.linalg.qr(vectors - sums / len(vectors), mode="r"):
            self._update(row)
        self._shift(len(vectors), sums)

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                self._update(np.sqrt(value) * vector)
        self._shift(other.n, other.sums)

    def row(self) -> tuple:
        return uuid.uuid4().int % 2**62, self.n, self.sums.tolist(), self.values.tolist(), self.basis.tobytes()


def _matrix(vectors) -> np.ndarray:
    """The list column of a batch as a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _partition_spectra(size: int):
    def collect(batches):
        found, waiting, rows = Spectrum.empty(size), [], 0
        for batch in batches:
            waiting.append(_matrix(batch["x"]))
            rows += batch.num_rows
            if rows >= BLOCK:
                found.add(np.concatenate(waiting))
                waiting, rows = [], 0
        if rows:
            found.add(np.concatenate(waiting))
        if found.n:
            names = ["id", "n", "sums", "values", "basis"]
            yield pa.record_batch([pa.array([value]) for value in found.row()], names=names)

    return collect


def _combine(group: pd.DataFrame) -> pd.DataFrame:
    spectra = []
    for n, sums, values, basis in zip(*(group[c] for c in ("n", "sums", "values", "basis")), strict=True):
        spectra.append(Spectrum(n, np.array(sums), np.array(values), np.frombuffer(basis).reshape(len(values), -1)))
    largest, *others = sorted(spectra, key=lambda s: -s.n)
    for other in others:
        largest.merge(other)
    return pd.DataFrame([largest.row()], columns=["id", "n", "sums", "values", "basis"])


class Centred:
    """Turns integer vectors into their offsets from the mean."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.sums = n, np.array(sums, dtype=object)

    def scaled(self, vectors: np.ndarray) -> np.ndarray:
        """n times the vectors less their sums, exact."""
        largest = max(1, int(np.abs(vectors).max(initial=0)), max((abs(s) // self.n for s in self.sums), default=0))
        if largest * self.n < 2**61:
            return vectors * np.int64(self.n) - self.sums.astype(np.int64)
        return vectors.astype(object) * self.n - self.sums

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaled(vectors).astype(np.float64) / self.n

    def squared_deviation(self, vectors: np.ndarray) -> list[int]:
        """Sum of the squares of ``scaled``, exact."""
        scaled = self.scaled(vectors)
        largest = int(np.abs(scaled).max(initial=0))
        if largest**2 * vectors.shape[1] >= 2**62:
            scaled = scaled.astype(object)
        return (scaled * scaled).sum(axis=1).tolist()


def _covariance(vectors: DataFrame, centred: Centred, projection: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors after ``projection``, summed where the vectors are."""
    width = projection.shape[1]

    def gram(batches):
        total = np.zeros((width, width))
        for batch in batches:
            turned = centred.offsets(_matrix(batch["x"])) @ projection
            total += turned.T @ turned
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(gram, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = cells.orderBy("cell").toPandas()
    return cells["value"].to_numpy().reshape(width, width) / centred.n


def find_basis(vectors: DataFrame, size: int) -> tuple[Centred, np.ndarray, np.ndarray]:
    """Mean, eigenvalues (falling) and eigenvectors of the covariance of the column ``x``, which isn't empty."""
    spectra = materialize(vectors.select("x").mapInArrow(_partition_spectra(size), _SPECTRUM), "spectra")
    while (count := spectra.count()) > 1:
        group = F.pmod(F.xxhash64("id"), F.lit(1 + count // FAN_IN if count > FAN_IN else 1))
        spectra = materialize(spectra.groupBy(group.alias("part")).applyInPandas(_combine, _SPECTRUM), "spectra")
    found = spectra.first()
    centred = Centred(found["n"], found["sums"])
    basis = np.linalg.qr(np.frombuffer(found["basis"]).reshape(size, size))[0]
    values, turn = np.linalg.eigh(_covariance(vectors, centred, basis))
    return centred, values[::-1], (basis @ turn)[:, ::-1]


def whiten(vectors: DataFrame, key: str, components: int = 32) -> DataFrame:
    """One row per vector of the array<long> column ``x``: key, n, deviation, whitened, explained, identity_error.

    ``whitened`` holds the vector's offset from the mean along each of the first
    ``components`` eigenvectors, each over its standard deviation; ``explained``
    their shares of the whole variance.  ``deviation`` is the exact decimal sum of
    squares of n times the offset, and ``identity_error`` the largest entry by
    which the covariance of ``whitened``, measured over all rows, misses the
    identity.  A direction without variance has null values.  Vectors of another
    length than most (the longest, on ties) are left out, as are null and empty
    ones.  Rows that repeat a key are vectors each of their own.
    """
    kind = dict(vectors.dtypes)[key]
    vectors = vectors.filter("not exists(x, entry -> entry is null)")
    sizes = vectors.filter("size(x) > 0").groupBy(F.size("x").alias("size")).count()
    size = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    fields = f"{key} {kind}, deviation decimal(38, 0), whitened array<double>"
    if size is None:
        columns = f"{key} {kind}, n long, deviation decimal(38, 0), whitened array<double>, explained array<double>, identity_error double"
        return vectors.sparkSession.createDataFrame([], columns)
    size = size["size"]
    vectors = vectors.filter(F.size("x") == size).select(key, "x")
    centred, values, basis = find_basis(vectors, size)

    kept = min(components, size)
    # Below this, an eigenvalue is rounding error.
    varied = int((values[:kept] > max(values[0], 0.0) * size * 1e-15).sum())
    projection = basis[:, :varied] / np.sqrt(values[:varied])
    error = float(np.abs(_covariance(vectors, centred, projection) - np.eye(varied)).max()) if varied else None
    trace = float(values.sum())
    explained = F.array(*[F.lit(float(v) / trace if varied else None).cast("double") for v in values[:kept]])

    def project(batches):
        for batch in batches:
            x = _matrix(batch["x"])
            turned = np.full((len(x), kept), np.nan)
            turned[:, :varied] = centred.offsets(x) @ projection
            whole = pa.array(turned.ravel(), mask=np.isnan(turned.ravel()))
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * kept)
            deviation = pa.array(centred.squared_deviation(x)).cast(pa.decimal128(38, 0))
            yield pa.record_batch([batch[key], deviation, pa.ListArray.from_arrays(ends, whole)], names=[key, "deviation", "whitened"])

    return vectors.mapInArrow(project, fields).select(
        key, F.lit(centred.n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).cast("double").alias("identity_error")
    )
