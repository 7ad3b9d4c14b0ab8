"""Principal components of embeddings, and embeddings whitened with them.

The components come from Chebyshev-filtered subspace iteration.  Each step needs
only the covariance times a few columns, which is one pass over the stored rows:
every task centres its rows and adds up ``XᵀXQ``.  A Chebyshev polynomial of
these products damps all directions whose variance lies in the unwanted range
and blows up the others.  QR and a Rayleigh-Ritz step then give the components,
until their residual certifies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.vectors import as_matrix, summed, usable, whole
from cohortlens.session import ensure_checkpoint_dir

# Columns carried beside the wanted components; more need fewer passes.
SPARE_COLUMNS = 20
DEGREE = 12
# Residuals are relative to the largest variance.  A component is exact to double
# precision at the first limit; rounding alone may keep it from there.
EXACT, CLOSE = 4e-15, 1e-11
MOST_CYCLES = 100
# Variances below this share of the largest are rounding errors of zero.
NO_VARIANCE = 1e-12
BLOCK_ROWS = 4096
TASK_BYTES = 64 << 20


@dataclass(frozen=True)
class Components:
    """``n`` distinct vectors with the sums ``total`` per dimension; the unit
    columns of ``directions`` with their ``variances``, largest first; the
    variance over all dimensions, and how far the whitened vectors' covariance
    lies from the identity at most."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def fit_components(rows: DataFrame, count: int = 4, scale: int = 256, vector: str = "embedding") -> Components:
    """The ``count`` strongest components of the distinct vectors of ``rows``,
    as whole numbers ``floor(scale * v)``; the covariance is divided by their number.

    Vectors that are null or hold null or non-finite numbers are left out, and
    missing components of shorter vectors count as zero (such a vector still differs
    from one that spells out the zeros).  Directions without
    variance are no components, so there may be fewer than ``count``, and none
    for an empty table.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # Equal vectors collapse before the shuffle; every later pass reads packed blocks.
    fit = rows.filter(usable(vector)).select(whole(vector, scale).alias("x")).distinct().mapInArrow(
        _pack, "width int, cells binary").checkpoint()
    sums = summed(fit, _totals, np.int64)
    n, total = (int(sums[0, 0]), sums[0, 1:]) if sums.size else (0, np.zeros(0, dtype=np.int64))
    width = len(total)
    # Every pass starts all tasks anew, so they should have enough to do.
    fit = fit.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, n * width * 4 // TASK_BYTES))
    if not n or not width:
        return Components(n, total, np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    mean = total / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        return summed(fit, _centred_products(mean, q)) / n

    directions, variances = _strongest(covariance_times, width, min(count, width))
    spread = float(summed(fit, _squares(mean))[0, 0]) / n
    known = variances > NO_VARIANCE * max(spread, np.finfo(float).tiny)
    directions, variances = directions[:, known], variances[known]
    back = summed(fit, _whitened_products(mean, directions / np.sqrt(variances))) / n
    error = np.abs(back - np.eye(len(back))).max(initial=0.0)
    return Components(n, total, directions, variances, spread, float(error))


def whiten(rows: DataFrame, fitted: Components, scale: int = 256, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Every usable row's ``key``, its ``whitened`` vector with one number for
    each component, and ``deviation``, the exact sum over all dimensions of
    ``(n * x - total)**2`` (null where it needs more than 64 bits).

    Repeated rows and rows without a key stay.  Other columns are not returned.
    """
    n, total, width = fitted.n, fitted.total, len(fitted.total)
    mean, turn = total / max(n, 1), fitted.directions / np.sqrt(fitted.variances)

    def project(batches):
        for batch in batches:
            x = as_matrix(batch.column("x"), width).astype(np.int64)
            far = n * x - total
            if (np.abs(far.astype(float)) ** 2).sum(1).max(initial=0) < 2**62:
                deviation = (far * far).sum(1).tolist()
            else:
                exact = [sum((n * int(v) - int(t)) ** 2 for v, t in zip(row, total)) for row in x]
                deviation = [v if v < 2**63 else None for v in exact]
            z = (x - mean) @ turn
            offsets = np.arange(len(x) + 1, dtype=np.int32) * z.shape[1]
            yield pa.record_batch([batch.column("key"), pa.array(deviation, pa.int64()),
                                   pa.ListArray.from_arrays(offsets, z.ravel())], ["key", "deviation", "whitened"])

    narrow = rows.filter(usable(vector)).select(rows[key].alias("key"), whole(vector, scale).alias("x"))
    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(project, f"key {kind}, deviation long, whitened array<double>").withColumnRenamed("key", key)


def _strongest(times: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors (as columns) and eigenvalues of the covariance that ``times``
    multiplies with, the ``count`` largest in falling order."""
    size = min(width, count + SPARE_COLUMNS)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    z = times(q)
    # A subspace twice as large shows the range of the variances.
    wide = np.linalg.qr(np.hstack([q, z]))[0][:, :2 * size]
    q, _, values = _rayleigh_ritz(wide, times(wide))
    low = max(0.0, values[-1] - 0.02 * (values[0] - values[-1]))
    q, cut = q[:, :size], values[min(size, len(values) - 1)]
    last = np.inf
    for _ in range(MOST_CYCLES):
        if size < width:
            q = np.linalg.qr(_chebyshev(times, q, low, cut, values[0]))[0]
        q, z, values = _rayleigh_ritz(q, times(q))
        residual = np.linalg.norm(z - q * values, axis=0)[:count].max() / max(values[0], np.finfo(float).tiny)
        if residual <= EXACT or values[0] <= 0 or CLOSE >= residual > last / 2:
            return q[:, :count], values[:count]
        last, cut = residual, values[-1]
    raise ArithmeticError(f"components are not exact after {MOST_CYCLES} cycles: residual {residual:.1e}")


def _rayleigh_ritz(q: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turn the orthonormal columns ``q``, with ``z`` the covariance times ``q``,
    to the best eigenvectors in their span; values fall."""
    small = q.T @ z
    values, turn = np.linalg.eigh((small + small.T) / 2)
    return q @ turn[:, ::-1], z @ turn[:, ::-1], values[::-1]


def _chebyshev(times, q: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """``q`` times the Chebyshev polynomial that is small from ``low`` to ``cut``
    and, at ``top``, scaled to one."""
    half = max((cut - low) / 2, 1e-9 * top)
    centre = low + half
    ratio = first = half / max(top - centre, half * 1e-3)
    before, now = q, (times(q) - centre * q) * (ratio / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - ratio)
        before, now = now, (times(now) - centre * now) * (2 * following / half) - ratio * following * before
        ratio = following
    return now


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            x = as_matrix(batch.column("x").slice(at, BLOCK_ROWS))
            # Vectors without components still count: their block holds one zero column.
            x = x if x.shape[1] else np.zeros((len(x), 1), dtype=np.int32)
            yield pa.record_batch([pa.array([x.shape[1]], pa.int32()), pa.array([x.astype("<i4").tobytes()], pa.binary())],
                                  ["width", "cells"])


def _blocks(batches: Iterator[pa.RecordBatch], width: int | None = None) -> Iterator[np.ndarray]:
    for batch in batches:
        for columns, cells in zip(batch.column("width").to_pylist(), batch.column("cells")):
            x = np.frombuffer(cells.as_buffer(), dtype="<i4").reshape(-1, columns)
            yield x if width is None else np.pad(x, ((0, 0), (0, width - columns)))


def _totals(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """One row: the number of vectors, then the sum per dimension."""
    total = np.zeros((1, 1), dtype=np.int64)
    for x in _blocks(batches):
        total = np.pad(total, ((0, 0), (0, max(0, x.shape[1] + 1 - total.shape[1]))))
        total[0, 0] += len(x)
        total[0, 1:x.shape[1] + 1] += x.sum(0, dtype=np.int64)
    return total


def _centred_products(mean: np.ndarray, q: np.ndarray):
    def part(batches):
        total = np.zeros(q.shape)
        for x in _blocks(batches, len(mean)):
            centred = x - mean
            total += centred.T @ (centred @ q)
        return total

    return part


def _whitened_products(mean: np.ndarray, turn: np.ndarray):
    def part(batches):
        total = np.zeros((turn.shape[1],) * 2)
        for x in _blocks(batches, len(mean)):
            white = (x - mean) @ turn
            total += white.T @ white
        return total

    return part


def _squares(mean: np.ndarray):
    def part(batches):
        return np.array([[sum(((x - mean) ** 2).sum() for x in _blocks(batches, len(mean)))]], dtype=np.float64)

    return part
