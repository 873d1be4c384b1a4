"""Whitening embeddings: centred, projected on the strongest components of their
covariance and scaled to unit variance.

The eigenvectors come from contour integration. A filter built from solves with
complex shifts of the covariance keeps only the directions whose eigenvalues lie in
a wanted interval, and a Rayleigh-Ritz step takes the components from them. The
interval's ends come from inertia counts, which tell how many eigenvalues lie above
any number, so none can be missed. Only sums over all vectors are computed in tasks;
the covariance itself has as many rows as a vector has entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import Stages, map_batches

#: Whole steps that a unit of an embedding's entry has.
STEPS = 256
NODES = 16


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``bound``: by Sylvester's
    law as many as positive pivots in the elimination of the shifted matrix."""
    work = matrix - bound * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny)
    above = 0
    for i in range(len(work)):
        pivot = work[i, i] if abs(work[i, i]) > tiny else -tiny
        above += pivot > 0
        column = work[i + 1 :, i]
        work[i + 1 :, i + 1 :] -= np.outer(column, column / pivot)
    return int(above)


def _interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the ``wanted`` largest eigenvalues, and their number.
    Its lower end lies in the middle of the gap below them; if the next eigenvalue is as
    large, it is in the interval too."""
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)

    def edge(count: int) -> float:
        """The largest number, nearly, with at least ``count`` eigenvalues above it."""
        low, high = -top, top
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if eigenvalues_above(matrix, middle) >= count else (low, middle)
        return low

    last = edge(wanted)
    count = wanted
    while count < len(matrix):
        following = edge(count + 1)
        if last - following > 1e-10 * top:
            return (last + following) / 2, top, count
        count += 1
    return -top, top, count


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns."""
    size = len(matrix)
    if not matrix.any():
        return np.zeros(min(wanted, size)), np.eye(size)[:, :wanted]
    low, high, count = _interval(matrix, min(wanted, size))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    basis = np.random.default_rng(5).normal(size=(size, min(size, 2 * count + 4)))
    for _ in range(40):
        filtered = np.zeros_like(basis)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)
            filtered += weight / 2 * np.real(radius * turn * solved)
        orthogonal, _ = np.linalg.qr(filtered)
        values, vectors = np.linalg.eigh(orthogonal.T @ matrix @ orthogonal)
        values, basis = values[::-1], (orthogonal @ vectors)[:, ::-1]
        inside = values > low
        missed = np.abs(matrix @ basis - basis * values)[:, inside]
        if inside.sum() == count and missed.max(initial=0) <= 1e-13 * high:
            break
    else:
        raise ArithmeticError(f"found {inside.sum()} of {count} components")
    keep = min(wanted, size)
    return values[:keep], basis[:, :keep]


@dataclass
class Whitening:
    """``rows`` distinct vectors with sums ``sums`` per entry; ``values`` and ``vectors``
    are the components; ``explained`` is each one's share of all variance, and
    ``identity_error`` how far the whitened vectors are from unit covariance."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """``table`` with its vectors in whole steps, as ``steps``. Rows go whose vector is
    null or empty, or has null or non-finite entries."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    return table.where((F.size(vector) > 0) & F.forall(vector, finite)).withColumn("steps", steps)


def _matrix(column, width: int | None = None) -> np.ndarray:
    """The batch's vectors as rows."""
    width = width or len(column[0])
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _covariance(fit: DataFrame, rows: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors' projections on ``basis``. Each batch gives the sums for
    its rows, which Spark adds up per entry of the matrix."""
    width = basis.shape[1]
    first, second = np.triu_indices(width)

    def run(batch):
        if not batch.num_rows:
            return
        centred = (_matrix(batch.column("steps"), len(mean)) - mean) @ basis
        yield {"first": first, "second": second, "total": (centred.T @ centred)[first, second]}

    parts = map_batches(fit, run, "first int, second int, total double")
    found = np.zeros((width, width))
    for i, j, total in parts.groupBy("first", "second").agg(F.sum("total")).collect():
        found[i, j] = found[j, i] = total / rows
    return found


def fit_whitening(usable: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct vector of ``usable`` (see :func:`usable_vectors`) once, so that
    copies don't count. None if there are no vectors. There are fewer components if fewer
    directions vary. Vectors of different lengths are an error."""
    fit = Stages(usable.sparkSession, "whitening").keep(usable.select("steps").distinct())
    lengths = fit.agg(F.min(F.size("steps")), F.max(F.size("steps")), F.count(F.lit(1))).first()
    width, longest, rows = lengths
    if not rows:
        return None
    if width != longest:
        raise ValueError(f"vectors have {width} to {longest} entries")

    def run(batch):
        if batch.num_rows:
            yield {"entry": np.arange(width), "total": _matrix(batch.column("steps"), width).sum(axis=0)}

    parts = map_batches(fit, run, "entry int, total long")
    totals = parts.groupBy("entry").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    sums = np.array([int(r["total"]) for r in totals.orderBy("entry").collect()], object)
    mean = (sums / rows).astype(float)
    covariance = _covariance(fit, rows, mean, np.eye(width))
    all_variance = float(np.trace(covariance))
    values, vectors = largest_components(covariance, components)
    real = values > 1e-12 * all_variance
    values, vectors = values[real], vectors[:, real]
    error = _covariance(fit, rows, mean, vectors / np.sqrt(values)) - np.eye(len(values))
    return Whitening(
        rows, sums, values, vectors, values / (all_variance or 1), float(np.abs(error).max(initial=0))
    )


def _squares(steps: np.ndarray, rows: int, sums: np.ndarray) -> list[int | None]:
    """Exact squared distances from the mean, times the squared number of rows; null where
    64 bits don't hold it."""
    largest = rows * int(np.abs(steps).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if largest**2 * len(sums) < 1 << 63:
        return ((rows * steps - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((rows * steps.astype(object) - sums) ** 2).sum(axis=1)
    return [int(v) if v < 1 << 63 else None for v in exact]


def whiten(usable: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """Whiten every row of ``usable``. Returns ``key``, ``whitened`` (an entry for each
    component) and ``deviation``: the exact sum over entries of (rows * step - sum)^2, null
    where a long can't hold it."""
    mean = (fitted.sums / fitted.rows).astype(float)
    scaled = fitted.vectors / np.sqrt(fitted.values)

    def run(batch):
        if batch.num_rows:
            steps = _matrix(batch.column("steps"), len(mean))
            yield {
                "key": batch.column("key"),
                "whitened": list((steps - mean) @ scaled),
                "deviation": _squares(steps, fitted.rows, fitted.sums),
            }

    keyed = usable.select(F.col(key).cast("long").alias("key"), "steps")
    out = map_batches(keyed, run, "key long, whitened array<double>, deviation long")
    return out.withColumnRenamed("key", key)
