"""Whitening of embeddings: projections on their principal components, scaled to unit variance.

Entries are put on a grid of whole numbers, so that sums and products over any
number of rows are exact and do not depend on the order of tasks.  Spark adds up
the centred scatter of all distinct vectors.  Its pivoted Cholesky factor has one
row per dimension, and one-sided Jacobi rotations make the factor's columns
orthogonal: their squared norms are the eigenvalues of the covariance, and the
normalised columns its components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.checkpoints import materialize

COMPONENTS = 16
GRID_SCALE, GRID_SHIFT = 64, 1_000_000

# Doubles hold whole numbers up to here exactly; larger grid values have no exact cell.
_EXACT = 1 << 52
_ROWS_TOGETHER = 1 << 12
# A task sends one row per pair of dimensions, so it should have many more vectors than that to add up.
TASK_BYTES = 1 << 24
# A dimension that others determine up to this share of its variance adds no component of its own.
SMALLEST_SHARE = 1e-12


@dataclass(frozen=True)
class Grid:
    """Entry c becomes floor(scale * c) + shift; only vectors of ``dimensions`` entries are used."""

    dimensions: int
    scale: int = GRID_SCALE
    shift: int = GRID_SHIFT

    def rows(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the usable vectors, and their grid values as an int64 matrix."""
        fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), self.dimensions), False).to_numpy(zero_copy_only=False)
        at = np.flatnonzero(fits)
        flat = vectors.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        scaled = np.floor(flat.reshape(len(at), self.dimensions) * self.scale)
        good = (np.abs(scaled) < _EXACT).all(axis=1)
        return at[good], scaled[good].astype(np.int64) + self.shift


@dataclass(frozen=True)
class Whitening:
    """A fitted transform.

    ``rows`` and ``sums`` are the number of distinct vectors and their sum per dimension, ``directions`` the
    components over the root of their eigenvalue (one column each), ``explained`` each one's share of the variance.
    ``identity_error`` is how far the covariance of the whitened vectors, as measured, is from the identity.
    """

    grid: Grid
    rows: int
    sums: tuple[int, ...]
    directions: np.ndarray
    explained: tuple[float, ...]
    identity_error: float | None = None

    @property
    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as a whole number per dimension and a rest of less than one, times ``rows``."""
        pairs = [divmod(total, self.rows) for total in self.sums]
        return np.array([p[0] for p in pairs], dtype=np.int64), np.array([p[1] for p in pairs], dtype=object)

    def project(self, values: np.ndarray) -> np.ndarray:
        whole, rest = self.centre
        return (values - whole - (rest / self.rows).astype(np.float64)) @ self.directions

    def deviations(self, values: np.ndarray) -> list[int]:
        """Exact squared distance of each row from the mean, times ``rows`` squared."""
        whole, rest = self.centre
        values = values - whole
        widest = int(np.abs(values).max(initial=0))
        if values.shape[1] * widest * max(widest, self.rows) >= 1 << 63:
            values = values.astype(object)
        else:
            rest = rest.astype(np.int64)
        squares, mixed = (values * values).sum(axis=1).astype(object), (values * rest).sum(axis=1).astype(object)
        return (self.rows**2 * squares - 2 * self.rows * mixed + sum(int(r) ** 2 for r in rest)).tolist()


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns F with F @ F.T equal to a positive semi-definite matrix, as many as its numerical rank.

    Each step takes the largest remaining diagonal entry, so that in the order of the pivots F is lower triangular.
    """
    rest, scale = matrix.copy(), np.diag(matrix) * SMALLEST_SHARE
    open_, columns = np.ones(len(matrix), dtype=bool), []
    while (ready := open_ & (np.diag(rest) > scale)).any():
        pivot = int(np.argmax(np.where(ready, np.diag(rest), -1)))
        column = np.where(open_, rest[:, pivot], 0) / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        open_[pivot] = False
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), -1)


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns (one-sided Jacobi) until all are orthogonal; longest first.

    Pairs are dealt as in a round-robin tournament, so that one step rotates half as many disjoint pairs as there are columns.
    """
    size = factor.shape[1] + factor.shape[1] % 2
    columns = np.zeros((size, len(factor)))
    columns[: factor.shape[1]] = factor.T
    seats, limit, turning = np.arange(size), 4 * np.finfo(float).eps * np.sqrt(max(len(factor), 1)), True
    while turning:
        turning = False
        for _ in range(size - 1):
            i, j = seats[: size // 2], seats[size // 2 :][::-1]
            a, b = columns[i], columns[j]
            aa, bb, ab = (a * a).sum(axis=1), (b * b).sum(axis=1), (a * b).sum(axis=1)
            turn = np.abs(ab) > limit * np.sqrt(aa * bb)
            if turn.any():
                turning = True
                ratio = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                c, s = cosine[:, None], (cosine * tangent)[:, None]
                columns[i[turn]], columns[j[turn]] = c * a[turn] - s * b[turn], s * a[turn] + c * b[turn]
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
    order = np.argsort(-(columns**2).sum(axis=1), kind="stable")
    return columns[order[: factor.shape[1]]].T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, largest first, and the unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((columns**2).sum(axis=0))
    return norms**2, columns / norms


def _total(fit: DataFrame, dimensions: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum of ``measure`` (an array of fixed size for a matrix of rows) over all rows of ``fit``, flattened.

    Each task adds up its own rows; only one row per cell of the array reaches the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_TOGETHER):
                joined = b"".join(batch.column("vector").slice(start, _ROWS_TOGETHER).to_pylist())
                part = measure(np.frombuffer(joined, dtype=np.int64).reshape(-1, dimensions)).ravel()
                total = part if total is None else total + part
        if total is not None:
            values = pa.array(total.tolist(), pa.float64() if kind == "double" else pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), values], ["cell", "value"])

    cells = fit.mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    values = [row.value for row in cells.orderBy("cell").collect()]
    return values if kind == "double" else [int(value) for value in values]


def _column_sums(values: np.ndarray) -> np.ndarray:
    low = values & 0xFFFFFFFF
    return (values >> 32).sum(axis=0).astype(object) * (1 << 32) + low.sum(axis=0).astype(object)


def _scatter(values: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact sums of products of the centred entries."""
    values = values - centre
    # Products of small numbers stay exact in doubles, whose matrix product is much faster.
    if np.abs(values).max(initial=0) <= 1 << 20:
        values = values.astype(np.float64)
        return (values.T @ values).astype(np.int64).astype(object)
    return values.astype(object).T @ values.astype(object)


def _outer_products(values: np.ndarray, model: Whitening) -> np.ndarray:
    whitened = model.project(values)
    return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, scale: int = GRID_SCALE, shift: int = GRID_SHIFT) -> Whitening | None:
    """Fit a whitening on every distinct vector of ``vectors`` (vector) once.

    The most common vector length counts as the number of dimensions (ties: the smaller).  Vectors that are null, of
    another length, or hold null, infinite or unrepresentably large entries take no part.  Without any usable
    vector there is no model (None).  Components without variance do not exist, so there may be fewer than asked for.
    """
    sizes = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    if common is None:
        return None
    grid = Grid(common["size"], scale, shift)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = grid.rows(batch.column("vector"))
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in values], pa.binary())], ["vector"])

    fit = materialize(vectors.select("vector").mapInArrow(place, "vector binary").distinct())
    rows = fit.count()
    if not rows:
        return None
    size = grid.dimensions
    fit = fit.coalesce(1 + rows * size * 8 // TASK_BYTES)
    sums = _total(fit, size, _column_sums, "decimal(38,0)")
    centre = np.array([total // rows for total in sums], dtype=np.int64)
    products = np.array(_total(fit, size, partial(_scatter, centre=centre), "decimal(38,0)"), dtype=object).reshape(size, size)
    rest = np.array([total % rows for total in sums], dtype=object)
    # Whole numbers up to the last division, which rounds once.
    covariance = ((rows * products - np.outer(rest, rest)) / rows**2).astype(np.float64)
    values, vectors_ = principal_components(covariance)
    values, vectors_ = values[:components], vectors_[:, :components]
    model = Whitening(grid, rows, tuple(sums), vectors_ / np.sqrt(values), tuple((values / np.trace(covariance)).tolist()))
    if not len(values):
        return model
    measured = np.array(_total(fit, size, partial(_outer_products, model=model), "double")).reshape(len(values) + 1, -1) / rows
    error = np.abs(measured[:-1] - np.outer(measured[-1], measured[-1]) - np.eye(len(values))).max()
    return Whitening(grid, rows, tuple(sums), model.directions, model.explained, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of every usable row of ``vectors`` (vec_id, vector), repeated rows included.

    ``whitened`` has one entry per component.  ``deviation`` is the exact squared distance from the mean on the
    grid, times the squared number of fitted vectors; it is null where it exceeds 38 digits.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = model.grid.rows(batch.column("vector"))
            deviations = [d if d < 10**38 else None for d in model.deviations(values)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(at)),
                    pa.array(deviations, pa.decimal128(38, 0)),
                    pa.array(list(model.project(values)), pa.list_(pa.float64())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector")
    return rows.mapInArrow(project, "vec_id bigint, deviation decimal(38,0), whitened array<double>")
