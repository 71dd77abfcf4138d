"""Whitening of vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix that stays where it lies. Every
pass over it adds up one small Gram matrix; its Cholesky factor orthogonalises the
rows, by triangular solves, for the next pass. The first factor is shifted, so that
nearly dependent dimensions can't break it. The product of all factors is the
matrix's own R, whose singular values and vectors give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

COMPONENTS = 8
PASSES = 6
"""Passes over the vectors at most; three do unless dimensions depend on each other."""

SLICE_VALUES = 1 << 20
NEGLIGIBLE = 1e-12
"""Share of the largest deviation below which a direction has no variance."""


@dataclass(frozen=True)
class Whitening:
    """``rows`` vectors with their ``sums`` by dimension, and the components found.

    ``axes`` has a unit vector per component, ``variances`` their variances and
    ``total`` the variance of all dimensions together.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)


def is_usable(vector: str) -> Column:
    """Whether a vector is not null and holds finite numbers only, one at least."""
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & sound, F.lit(False))


def _matrices(batch: pa.RecordBatch, vector: str) -> Iterator[tuple[int, np.ndarray]]:
    """The vectors of a batch as matrices of bounded size, with the first row's place."""
    lists = batch.column(vector)
    wide = len(lists[0]) if len(lists) else 1
    rows = max(1, SLICE_VALUES // wide)
    for at in range(0, len(lists), rows):
        part = lists.slice(at, rows)
        yield at, part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), wide)


def _summed(df: DataFrame, vector: str, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``work``, which turns some of them into an array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, matrix in _matrices(batch, vector):
                made = work(matrix).ravel()
                total = made if total is None else total + made
        if total is not None:
            cells = np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total)], ["cell", "value"])

    parts = df.select(vector).mapInArrow(run, f"cell int, value {kind}")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(cells)])


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The matrix Q with Q R = ``rows`` for the upper triangular ``factor`` R."""
    solved = np.empty(rows.shape)
    for at in range(len(factor)):
        solved[:, at] = (rows[:, at] - solved[:, :at] @ factor[:at, at]) / factor[at, at]
    return solved


def _factor(gram: np.ndarray, rows: int, shifted: bool) -> tuple[np.ndarray, bool]:
    """The Cholesky factor R of a Gram matrix, and whether it had to be shifted."""
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T, False
        except np.linalg.LinAlgError:
            pass
    wide = len(gram)
    shift = 11 * wide * (min(rows, SLICE_VALUES) + wide + 1) * np.finfo(float).eps / 2
    return np.linalg.cholesky(gram + shift * np.linalg.norm(gram, 2) * np.eye(wide)).T, True


def common_length(df: DataFrame, vector: str) -> tuple[int, int]:
    """The length that most usable vectors have (ties: the longer), and how many do."""
    sizes = df.where(is_usable(vector)).groupBy(F.size(vector).alias("size")).count()
    row = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return (row[0], row[1]) if row else (0, 0)


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows with a usable vector of the most common length."""
    return df.where(is_usable(vector) & (F.size(vector) == common_length(df, vector)[0]))


def fit(df: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """The ``components`` directions of most variance over all of ``df``.

    ``vector`` holds arrays of whole numbers, as many in each row and none null
    (:func:`usable_vectors` leaves such rows). Directions without variance are no
    components: equal vectors have none, and nor has an empty table.
    """
    rows = df.count()
    if not rows:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = _summed(df, vector, lambda part: part.sum(axis=0, dtype=np.int64), "bigint")
    mean, factors = sums / rows, []

    def gram(part: np.ndarray) -> np.ndarray:
        part = part - mean
        for factor in factors:
            part = solve(part, factor)
        return part.T @ part

    composed, settled = np.eye(len(sums)), 0
    while settled < 2 and len(factors) < PASSES:
        total = _summed(df, vector, gram, "double").reshape(len(sums), -1)
        if not total.any():
            break
        factor, shifted = _factor(total, rows, shifted=not factors)
        settled = 0 if shifted else settled + 1
        factors.append(factor)
        composed = factor @ composed
    if not factors:
        return Whitening(rows, sums, np.zeros((0, len(sums))), np.zeros(0), 0.0)
    _, deviations, axes = np.linalg.svd(composed)
    found = int((deviations > NEGLIGIBLE**0.5 * deviations[0]).sum())
    found = min(found, components, rows - 1)
    variances = deviations**2 / rows
    return Whitening(rows, sums, axes[:found], variances[:found], float(variances.sum()))


def _project(part: np.ndarray, fitted: Whitening) -> np.ndarray:
    return (part - fitted.mean) @ (fitted.axes.T / np.sqrt(fitted.variances))


def add_whitened(
    df: DataFrame, vector: str, fitted: Whitening, name: str = "whitened", deviation: str = "deviation"
) -> DataFrame:
    """``df`` with the whitened coordinates of each vector and its deviation.

    The deviation is the sum over dimensions of (rows * value - sum) squared, an
    exact whole number; null if it is too large for one. Columns of ``df`` with
    the names of new ones are replaced.
    """
    new = {name: ArrayType(DoubleType()), deviation: LongType()}
    kept = [f for f in df.schema.fields if f.name.lower() not in {n.lower() for n in new}]
    schema = StructType(kept + [StructField(n, kind) for n, kind in new.items()])
    wide = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in _matrices(batch, vector):
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * wide)
                lists = pa.ListArray.from_arrays(offsets, pa.array(_project(part, fitted).ravel()))
                far = part * fitted.rows - fitted.sums
                rough = part.astype(float) * fitted.rows - fitted.sums
                sums = pa.array((far * far).sum(axis=1), mask=(rough**2).sum(axis=1) > 2.0**62)
                columns = [batch.column(f.name).slice(at, len(part)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, lists, sums], schema.fieldNames())

    return df.mapInArrow(run, schema)


def identity_error(df: DataFrame, vector: str, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    wide = len(fitted.variances)
    if not wide:
        return 0.0

    def gram(part: np.ndarray) -> np.ndarray:
        part = np.column_stack([_project(part, fitted), np.ones(len(part))])
        return part.T @ part

    total = _summed(df, vector, gram, "double").reshape(wide + 1, -1) / fitted.rows
    centred = total[:wide, :wide] - np.outer(total[wide, :wide], total[wide, :wide])
    return float(np.abs(centred - np.eye(wide)).max())
