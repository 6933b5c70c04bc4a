"""Embedding whitening: principal components of all distinct vectors, each scaled to unit variance.

Every task keeps the eigendecomposition of its vectors' scatter and adds one vector after another
to it, as a centred rank-one update. The spectra of the tasks are added in the same way, a few at a
time. What they give is a basis close to the components; one more pass over the vectors measures the
covariance in that basis and turns it into the exact components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.tables import WorkTables

#: Vectors are compared and summed as whole numbers: ``floor(SCALE * entry) + OFFSET``.
SCALE, OFFSET = 64, 1_000_000
#: Larger entries are no coordinates of an embedding; they count as non-finite.
LARGEST = 2.0**40

SPECTRUM = "part int, n long, sums array<long>, values array<double>, vectors array<double>"
#: Spectra are added in groups, so that no task and not the driver has to add all of them.
GROUPS = (512, 64, 8)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``gaps[i, j] = poles[j] - root[i]`` for the roots of ``1 + sum(weights / (poles - root)) = 0``.

    The poles ascend without ties and all weights are positive, so root ``i`` lies between pole
    ``i`` and the next, the last one at most the sum of the weights above the last pole. Each is
    sought as a distance from its nearer pole, which keeps small gaps exact. A step interpolates the
    sum by one term for each neighbouring pole; where it leaves the interval, the interval is halved.
    """
    size, index = len(poles), np.arange(len(poles))
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (ends - poles) / 2
    at_middle = 1 + (weights / ((poles - poles[:, None]) - middle[:, None])).sum(1)
    from_right = (at_middle < 0) & (index < size - 1)
    from_origin = poles - np.where(from_right, ends, poles)[:, None]
    low = np.where(from_right, -middle, np.where(at_middle < 0, middle, 0))
    high = np.where(from_right, 0, np.where(at_middle < 0, 2 * middle, middle))
    left_part = (index <= index[:, None]).astype(float)
    step = (low + high) / 2
    to_left = from_origin[index, index]
    to_right = to_left + 2 * middle
    for _ in range(100):
        inverse = 1 / (from_origin - step[:, None])
        value = 1 + inverse @ weights
        inverse *= inverse
        slope = inverse @ weights
        inverse *= left_part
        slope_left = inverse @ weights
        low, high = np.where(value < 0, step, low), np.where(value < 0, high, step)
        left, right = to_left - step, to_right - step
        a = (left + right) * value - left * right * slope
        b = left * right * value
        c = value - left * slope_left - right * (slope - slope_left)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            move = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        done = np.abs(move) <= 1e-9 * np.minimum(-left, right)  # a step doubles the number of right digits
        new = step + move
        step = np.where(done | (new > low) & (new < high), new, (low + high) / 2)
        if done.all():
            break
    return from_origin - step[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues, ascending, and eigenvectors of ``vectors @ diag(values) @ vectors.T + outer(new, new)``.

    Directions that the new vector doesn't touch keep their pair, and of equal eigenvalues all but
    one do after a rotation; only the rest needs the secular equation.
    """
    along = new @ vectors
    tiny = 1e-15 * max(values[-1], along @ along)
    if tiny == 0:
        return values, vectors
    moved = np.flatnonzero(along * along > tiny)
    ties = np.flatnonzero(np.diff(values[moved]) <= tiny)
    if len(ties):
        vectors, along = vectors.copy(), along.copy()
        for k in ties:
            i, j = moved[k], moved[k + 1]
            size = sqrt(along[i] ** 2 + along[j] ** 2)
            cos, sin = along[j] / size, along[i] / size
            vectors[:, [i, j]] = vectors[:, [i, j]] @ np.array([[cos, sin], [-sin, cos]])
            along[i], along[j] = 0, size
        moved = np.delete(moved, ties)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    gaps = secular_roots(poles, along[moved] ** 2)
    # The vector for which these roots are exact; with it, the eigenvectors are orthogonal.
    others = poles - poles[:, None]
    np.fill_diagonal(others, 1)
    exact = np.sqrt(np.abs(np.prod(gaps / np.where(others == 0, 1, others).T, axis=0)))
    turned = (np.copysign(exact, along[moved]) / gaps).T
    turned /= np.sqrt((turned * turned).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[moved] = poles - np.diagonal(gaps)
    vectors[:, moved] = vectors[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, exact sums and eigendecomposed scatter of some vectors of whole numbers."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Count ``n`` more vectors with these sums; what their mean differs by is one more direction of scatter."""
        if self.n:
            apart = (sums / n - self.sums / self.n) * sqrt(self.n * n / (self.n + n))
            self.values, self.vectors = add_rank_one(self.values, self.vectors, apart)
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, vector: np.ndarray) -> None:
        self._shift(1, vector)

    def merge(self, other: Spectrum) -> None:
        for value, direction in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = add_rank_one(self.values, self.vectors, direction * sqrt(value))
        self._shift(other.n, other.sums)

    def row(self, part: int) -> pd.DataFrame:
        return pd.DataFrame([(part, self.n, self.sums, self.values, self.vectors.ravel())], columns=["part", "n", "sums", "values", "vectors"])

    @classmethod
    def total(cls, rows: pd.DataFrame) -> Spectrum:
        parts = [cls(r.n, np.array(r.sums), np.array(r.values), np.array(r.vectors).reshape(len(r.sums), -1)) for r in rows.itertuples(index=False)]
        for other in parts[1:]:
            parts[0].merge(other)
        return parts[0]


@dataclass
class Whitening:
    """What ``fit_whitening`` learnt; the columns of ``components`` belong to ``variances``, largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_vector(embedding: Column | str) -> Column:
    """A vector as whole numbers; null if it is null or empty or has a null or non-finite entry."""
    own = F.col(embedding) if isinstance(embedding, str) else embedding
    good = F.forall(own, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))) & (F.size(own) > 0)
    return F.when(good, F.transform(own, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of ``vectors(x)`` in a basis, centred before multiplying."""
    size = basis.shape[1]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            placed = (_matrix(batch["x"]) - sums / n) @ basis
            total += placed.T @ placed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "total"])

    cells = vectors.mapInArrow(partial, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros(size * size)
    for row in cells.collect():  # one number for each pair of dimensions
        out[row.cell] = row.total
    return out.reshape(size, size) / n


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int = 16) -> Whitening | None:
    """The first ``components`` principal components of the distinct vectors in ``vectors(x)``; None without any.

    ``x`` is what ``grid_vector`` gives. Components along which the vectors don't differ are left out.
    """
    work = WorkTables(spark, "whitening")
    distinct = work.save(vectors.where("x is not null").distinct(), "distinct")

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            for vector in _matrix(batch["x"]) if batch.num_rows else ():
                own = own or Spectrum.empty(len(vector))
                own.add(vector)
        if own:
            yield pa.RecordBatch.from_pandas(own.row(TaskContext.get().partitionId()), schema=_SPECTRUM)

    parts = distinct.mapInArrow(spectra, SPECTRUM)
    for groups in GROUPS:
        parts = parts.groupBy((F.col("part") % groups).alias("part")).applyInPandas(lambda key, rows: Spectrum.total(rows).row(key[0]), SPECTRUM)
    rows = parts.toPandas()  # at most as many as the last number of groups
    if rows.empty:
        return None
    found = Spectrum.total(rows)

    basis, _ = np.linalg.qr(found.vectors)
    inside = _products(distinct, found.n, found.sums, basis)
    variances, turned = np.linalg.eigh((inside + inside.T) / 2)
    order = [k for k in np.argsort(-variances)[:components] if variances[k] > 1e-12 * variances.max()]
    axes, own = basis @ turned[:, order], variances[order]
    error = np.abs(_products(distinct, found.n, found.sums, axes / np.sqrt(own)) - np.eye(len(own))).max() if order else 0.0
    work.drop("distinct")
    return Whitening(found.n, found.sums, axes, own, own / variances.sum(), float(error))


_SPECTRUM = pa.schema(
    [
        ("part", pa.int32()),
        ("n", pa.int64()),
        ("sums", pa.list_(pa.int64())),
        ("values", pa.list_(pa.float64())),
        ("vectors", pa.list_(pa.float64())),
    ]
)

WHITENED = "n long, deviation long, component int, whitened double, explained double, identity_error double"


def whiten(spark: SparkSession, embeddings: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """One row for each vector and component: its whitened coordinate and what the component explains.

    ``deviation`` is the squared distance of the vector from the mean, times the square of the number
    ``n`` of distinct vectors: a whole number, null where it exceeds a long. ``identity_error`` says how far the
    coordinates' covariance is from the identity.

    Vectors that ``grid_vector`` rejects are left out, and so are those of another length than most
    (the smaller length, if as many have it). Equal vectors teach once but each has its rows. Other columns don't matter.
    An empty table, and one with a single distinct vector, has no components and gives no rows.
    """
    rows = embeddings.select(F.col(id_col).alias("id"), grid_vector(vector).alias("x")).where("x is not null")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kind = f"{embeddings.schema[id_col].dataType.simpleString()}"
    rows = rows.where(F.size("x") == (sizes["size"] if sizes else 0))
    fit = fit_whitening(spark, rows.select("x"), components)
    if fit is None or not len(fit.variances):
        return spark.createDataFrame([], f"`{id_col}` {kind}, {WHITENED}")
    shared = spark.sparkContext.broadcast(fit)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shared.value
        count = len(fit.variances)
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _matrix(batch["x"]) * fit.n - fit.sums
            size = (apart.astype(float) ** 2).sum(1)
            deviation = pa.array((apart * apart).sum(1), mask=size > 9.2e18)
            at = pa.array(np.repeat(np.arange(batch.num_rows), count))
            every = [pa.array(np.tile(v, batch.num_rows)) for v in (np.arange(1, count + 1, dtype=np.int32), fit.explained)]
            whitened = apart / fit.n @ (fit.components / np.sqrt(fit.variances))
            same = [pa.array(np.full(len(at), v)) for v in (fit.n, fit.identity_error)]
            columns = [batch["id"].take(at), same[0], deviation.take(at), every[0], pa.array(whitened.ravel()), every[1], same[1]]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n", "deviation", "component", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(placed, f"`{id_col}` {kind}, {WHITENED}")
