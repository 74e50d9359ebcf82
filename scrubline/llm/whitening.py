"""Principal components of embeddings, and embeddings whitened by them.

The components are found while the vectors stream past. Every task keeps the
eigenvectors and eigenvalues of the scatter that it has seen and corrects them by
rank-one updates, for which the new eigenvalues are the roots of a secular
equation. The tasks' spectra are merged in the same way, a few at a time. One
more pass then measures the scatter along the components found and turns them by
the little that is left (a Rayleigh-Ritz step), which gives full precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.llm.storage import stored

BLOCK_ROWS = 1 << 13
"""Vectors that are folded together; also bounds what a task holds of its Arrow batch as doubles."""
FAN_IN = 16
"""Spectra that one task merges."""
EPS = np.finfo(np.float64).eps
PARTIAL = "place long, n long, sums array<double>, eigenvalues array<double>, eigenvectors array<double>"


class Spectrum:
    """Number and sums of some vectors, and the spectrum of their scatter around their mean."""

    def __init__(self, dimensions: int):
        self.n = 0
        self.sums = np.zeros(dimensions)
        self.eigenvalues = np.zeros(dimensions)
        self.eigenvectors = np.eye(dimensions)

    def add_block(self, vectors: np.ndarray) -> None:
        """Take in the rows of ``vectors``.

        Their triangular factor has the same scatter in no more rows than there
        are dimensions, so that the number of updates doesn't grow with the block.
        """
        sums = vectors.sum(axis=0)
        factor = np.linalg.qr(vectors - sums / len(vectors), mode="r")
        self._take_in(len(vectors), sums, factor)

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors behind another spectrum."""
        scaled = np.sqrt(np.maximum(other.eigenvalues, 0)) * other.eigenvectors
        self._take_in(other.n, other.sums, scaled.T)

    def _take_in(self, n: int, sums: np.ndarray, factor: np.ndarray) -> None:
        for row in factor:
            self._add_outer(row)
        if self.n:
            apart = sums / n - self.sums / self.n
            self._add_outer(apart * np.sqrt(self.n * n / (self.n + n)))
        self.n += n
        self.sums = self.sums + sums

    def _add_outer(self, row: np.ndarray) -> None:
        """Correct the spectrum for a scatter that grows by the outer product of ``row`` with itself."""
        d, vectors = self.eigenvalues, self.eigenvectors
        z = row @ vectors
        length = np.sqrt(z @ z)
        if not length:
            return
        tolerance = 4 * EPS * max(d[-1], length**2)
        # Deflation: an eigenvalue stays if the row has nothing along its eigenvector. Where two
        # eigenvalues are equal, their eigenvectors can be turned until one of them is such.
        last = -1
        for j in np.flatnonzero(np.abs(z) * length > tolerance):
            if last >= 0:
                radius = np.hypot(z[last], z[j])
                cosine, sine = z[j] / radius, z[last] / radius
                if (d[j] - d[last]) * abs(cosine * sine) <= tolerance:
                    vectors[:, [last, j]] = vectors[:, [last, j]] @ np.array([[cosine, sine], [-sine, cosine]])
                    d[last], d[j] = d[last] + (d[j] - d[last]) * sine**2, d[j] - (d[j] - d[last]) * sine**2
                    z[last], z[j] = 0.0, radius
            last = j
        active = np.flatnonzero(np.abs(z) * length > tolerance)
        if len(active):
            roots, turns = secular_spectrum(d[active], z[active])
            d[active] = roots
            vectors[:, active] = vectors[:, active] @ turns
        order = np.argsort(d, kind="stable")
        self.eigenvalues, self.eigenvectors = d[order], vectors[:, order]


def secular_spectrum(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + z zᵀ for rising, distinct d and z without zeros.

    The eigenvalues are the roots of 1 + sum(z² / (d - x)), one above each d.
    Each is searched for as a distance from the nearer of the two d around it, so
    that it is exact relative to this distance, however small.
    """
    squares = z * z
    gaps = np.append(d[1:] - d[:-1], squares.sum())
    value = lambda apart: 1 + (squares[:, None] / apart).sum(axis=0)
    n = np.arange(len(d))
    left = value(d[:, None] - d - gaps / 2) >= 0
    left[-1] = True
    origin = np.where(left, n, np.minimum(n + 1, len(d) - 1))
    apart = d[:, None] - d[origin]
    low = np.where(left, 0.0, -gaps / 2)
    high = np.where(left, gaps / 2, 0.0)
    high[-1] = gaps[-1]
    while True:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high) | (high - low <= EPS * np.abs(middle))).all():
            break
        with np.errstate(divide="ignore"):
            below = value(apart - middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    shift = np.where(left, high, low)  # never 0, where the equation has its poles
    away = apart - shift
    # The z for which these roots would be exact; with them the eigenvectors are orthogonal.
    between = d[:, None] - d
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(away / between, axis=1))) * np.sign(z)
    turns = exact[:, None] / away
    return d[origin] + shift, turns / np.linalg.norm(turns, axis=0)


class Components(NamedTuple):
    """Principal components of ``n`` vectors: ``directions`` has one unit vector a column, by falling ``variances``."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance that lies along each component."""
        return self.variances / (self.variances.sum() or 1)

    def distinct(self, most: int) -> int:
        """Number of components, ``most`` at most, along which the vectors differ by more than rounding."""
        return min(most, int((self.variances > len(self.variances) * EPS * self.variances.max(initial=0)).sum()))


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector can be used: not null or empty, without null, infinite or NaN entries, and as long as most.

    Of two lengths that are equally frequent, the greater counts.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = vectors.where(finite & (F.size(column) > 0))
    usual = whole.groupBy(F.size(column).alias("length")).count().agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return whole.where(F.size(column) == F.lit(usual))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def _merged(vectors: DataFrame, column: str, dimensions: int) -> Spectrum:
    """Spectrum of all vectors, merged in rounds of FAN_IN, so that no task or driver gets all tasks' spectra."""

    def row_of(place: int, s: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"place": [place], "n": [s.n], "sums": [s.sums], "eigenvalues": [s.eigenvalues], "eigenvectors": [s.eigenvectors.ravel()]})

    def spectrum_of(row) -> Spectrum:
        s = Spectrum(dimensions)
        s.n, s.sums, s.eigenvalues = row.n, np.array(row.sums), np.array(row.eigenvalues)
        s.eigenvectors = np.array(row.eigenvectors).reshape(dimensions, dimensions)
        return s

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Spectrum(dimensions)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                own.add_block(_matrix(batch["vector"][start : start + BLOCK_ROWS]))
        if own.n:
            yield row_of(TaskContext.get().partitionId(), own)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = map(spectrum_of, group.sort_values("place").itertuples())
        for other in others:
            first.merge(other)
        return row_of(int(group["place"].min()) // FAN_IN, first)

    spectra = stored(vectors.select(F.col(column).alias("vector")).mapInPandas(fold, PARTIAL), "spectra")
    while (spectra.agg(F.max("place")).first()[0] or 0) > 0:
        spectra = stored(spectra.groupBy(F.floor(F.col("place") / FAN_IN)).applyInPandas(merge, PARTIAL), "spectra")
    found = spectra.first()
    return spectrum_of(found) if found else Spectrum(dimensions)


def scatter_along(vectors: DataFrame, column: str, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Scatter of the vectors, centred by ``mean``, along the columns of ``directions``.

    Every task adds up its own part, and Spark adds the tasks' parts entry by entry.
    """
    size = directions.shape[1]
    upper = np.triu_indices(size)

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, sums, n = np.zeros((size, size)), np.zeros(size), 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                along = (_matrix(batch["vector"][start : start + BLOCK_ROWS]) - mean) @ directions
                total, sums, n = total + along.T @ along, sums + along.sum(axis=0), n + len(along)
        if n:
            yield pd.DataFrame({"i": np.append(upper[0], np.full(size, -1)), "j": np.append(upper[1], np.arange(size)), "value": np.append(total[upper], sums)})

    parts = vectors.select(F.col(column).alias("vector")).mapInPandas(part, "i int, j int, value double")
    scatter, sums, n = np.zeros((size, size)), np.zeros(size), vectors.count()
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).toLocalIterator():
        if i < 0:
            sums[j] = value
        else:
            scatter[i, j] = scatter[j, i] = value
    return scatter - np.outer(sums, sums) / max(n, 1)


def principal_components(vectors: DataFrame, column: str) -> Components:
    """All principal components of the vectors in ``column``, which are all ``usable`` and of one length.

    Repeated vectors count each time. Where variances are equal, any turned set
    of their components may be returned. An empty table has no components.
    """
    first = vectors.select(F.size(column)).first()
    dimensions = first[0] if first else 0
    if not dimensions:
        return Components(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    rough = _merged(vectors, column, dimensions)
    scatter = scatter_along(vectors, column, rough.sums / rough.n, rough.eigenvectors)
    values, turns = np.linalg.eigh(scatter / rough.n)
    return Components(rough.n, rough.sums, values[::-1].clip(0), (rough.eigenvectors @ turns)[:, ::-1])


def whiten(vectors: DataFrame, column: str, found: Components, keep: int) -> DataFrame:
    """``vectors`` with ``whitened``, their coordinates along the first ``keep`` components, each of variance 1.

    Components along which the vectors don't differ are left out, so there may be
    fewer. Another column named whitened is replaced, all others stay.
    """
    size = found.distinct(keep)
    scaled, mean = found.directions[:, :size] / np.sqrt(found.variances[:size]), found.mean

    @F.pandas_udf("array<double>")
    def along(column: pd.Series) -> pd.Series:
        blocks = [(_matrix(column[i : i + BLOCK_ROWS]) - mean) @ scaled for i in range(0, len(column), BLOCK_ROWS)]
        return pd.Series([row for block in blocks for row in block], dtype=object)

    return vectors.withColumn("whitened", along(column))
