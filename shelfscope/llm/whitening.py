"""Whiten embeddings: project them on their principal directions, each scaled to variance one.

Vectors are first put on a grid of whole numbers, so that sums and deviations are exact
whatever the order of the rows. Every different grid vector counts once in the fit:

* Each task reduces its centred rows, block by block, to a triangle with the same
  covariance (QR). Triangles are merged in two more steps in the same way, so the
  last task and Spark's driver see matrices of one size, however many rows there are.
* The last triangle goes to the qd solver in ``bidiagonal``. Working on the triangle
  instead of the covariance matrix keeps small variances accurate.

Vectors with null or non-finite entries, null and empty vectors, and those with another
length than most take no part. Further defined results for odd rows: repeated vectors
have the same values, rows may share an id or lack one, directions without variance are
left out (equal vectors give no rows), entries beyond 2**45 steps of the grid count as
lying there, and an empty table gives no rows. Other columns are neither read nor
returned, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.bidiagonal import right_singular_vectors
from shelfscope.llm.vectors import as_lists, as_matrix, usable_vectors
from shelfscope.workspace import checkpoint_root

COMPONENTS = 16
#: Grid steps for one unit, and the grid's number for zero.
STEPS = 64
ORIGIN = 1_000_000
LIMIT = 2.0**45
MERGE_TASKS = 64
#: Variances below this share of the largest are rounding errors.
_NOISE = 1e-24


@dataclass(frozen=True)
class Whitening:
    """What the fit found: how many vectors, their sums, and directions with their variances."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def shifted(self, grid: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly; as Python numbers where 64 bits could be too few for the sum of squares."""
        middle = [s // self.n for s in self.sums]
        near = grid - np.array(middle, np.int64)
        rest = [s - self.n * m for s, m in zip(self.sums, middle)]
        if (int(np.abs(near).max(initial=0)) + 1) * self.n >= 2**31 / len(middle) ** 0.5:
            near = near.astype(object)
        return near * self.n - np.array(rest, near.dtype)

    def project(self, shifted: np.ndarray) -> np.ndarray:
        return shifted.astype(np.float64) / self.n @ self.directions / np.sqrt(self.variances)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sums of a task's grid vectors."""
    n, sums = 0, None
    for batch in batches:
        if batch.num_rows:
            part = as_matrix(batch.column("grid")).sum(axis=0).tolist()
            sums = [a + b for a, b in zip(sums, part)] if sums else part
            n += batch.num_rows
    if n:
        numbers = pa.array([[Decimal(x) for x in [n, *sums]]], pa.list_(pa.decimal128(38, 0)))
        yield pa.RecordBatch.from_arrays([numbers], ["numbers"])


def _triangle(batches: Iterator[pa.RecordBatch], column: str, rows: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce all rows of a task to one triangle."""
    triangle = None
    for batch in batches:
        if batch.num_rows:
            block = rows(as_matrix(batch.column(column)))
            triangle = np.linalg.qr(block if triangle is None else np.vstack([triangle, block]), mode="r")
    if triangle is not None:
        square = np.zeros((triangle.shape[1],) * 2)
        square[: len(triangle)] = triangle
        yield pa.RecordBatch.from_arrays([as_lists(square.reshape(1, -1))], ["triangle"])


def _rows_of_triangles(flat: np.ndarray) -> np.ndarray:
    return flat.reshape(-1, round(flat.shape[1] ** 0.5))


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the different vectors in column ``grid``; None if there are none."""
    numbers = points.mapInArrow(_sums, "numbers array<decimal(38, 0)>").select(F.posexplode("numbers"))
    totals = [int(r.total) for r in numbers.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    if not totals:
        return None
    n, sums = totals[0], totals[1:]
    centre = Whitening(n, sums, np.zeros(0), np.zeros(0), 0.0)
    reduce = partial(_triangle, column="grid", rows=lambda grid: centre.shifted(grid).astype(np.float64) / n)
    merge = partial(_triangle, column="triangle", rows=_rows_of_triangles)
    schema = "triangle array<double>"
    triangles = points.mapInArrow(reduce, schema).repartition(MERGE_TASKS).mapInArrow(merge, schema)
    last = triangles.repartition(1).mapInArrow(merge, schema).first()
    values, directions = right_singular_vectors(_rows_of_triangles(np.array([last.triangle])), components)
    kept = int((values[:components] > _NOISE * values[0]).sum())
    return Whitening(n, sums, directions[:, :kept], values[:kept] / n, float(values.sum() / n))


def identity_error(points: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.variances),) * 2)
        for batch in batches:
            if batch.num_rows:
                projected = model.project(model.shifted(as_matrix(batch.column("grid"))))
                total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([as_lists(total.reshape(1, -1))], ["products"])

    entries = points.mapInArrow(products, "products array<double>").select(F.posexplode("products"))
    covariance = entries.groupBy("pos").agg((F.sum("col") / model.n).alias("entry"))
    identity = F.when(F.col("pos") % (len(model.variances) + 1) == 0, 1.0).otherwise(0.0)
    return covariance.agg(F.max(F.abs(F.col("entry") - identity))).first()[0]


def whiten(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = COMPONENTS,
    steps: float = STEPS,
    origin: int = ORIGIN,
) -> DataFrame:
    """``vec_id``, ``whitened`` (up to ``components`` numbers, the largest variance first) and more of every usable row.

    ``deviation`` is the squared distance from the mean, times n squared, and exact. ``n``,
    ``explained`` (each direction's share of all variance) and ``identity_error`` are the
    same in all rows.
    """
    checkpoint_root(rows.sparkSession)
    step = F.transform("vector", lambda x: F.greatest(F.least(x.cast("double") * steps, F.lit(LIMIT)), F.lit(-LIMIT)))
    grid = usable_vectors(rows, id_column, vector_column).select(
        "vec_id", F.transform(step, lambda x: F.floor(x).cast("long") + origin).alias("grid")
    )
    points = grid.select("grid").distinct().checkpoint()
    model = fit(points, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and model and len(model.variances):
                shifted = model.shifted(as_matrix(batch.column("grid")))
                squares = [Decimal(x) for x in (shifted * shifted).sum(axis=1).tolist()]
                columns = [batch.column("vec_id"), pa.array(squares, pa.decimal128(38, 0)), as_lists(model.project(shifted))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    found = grid.mapInArrow(project, "vec_id long, deviation decimal(38, 0), whitened array<double>")
    some = model is not None and len(model.variances) > 0
    explained = (model.variances / model.total_variance).tolist() if some else []
    return found.select(
        "*",
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(identity_error(points, model) if some else None).cast("double").alias("identity_error"),
    )


def whitened_components(rows: DataFrame) -> DataFrame:
    """A row for each vector and direction. A deviation that is too large for a long is null."""
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "value")
    return whiten(rows).select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "value.whitened",
        "value.explained",
        "identity_error",
    )
