"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import materialise

#: Entries are rounded down to this fraction, and shifted to stay positive.
STEPS_PER_UNIT = 64
SHIFT = 1_000_000
#: Larger entries count as this one.
LARGEST_ENTRY = float(1 << 24)
COMPONENTS = 16
#: A direction carries nothing if its deviation is below this share of the largest.
TINY = 1e-9


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def whole_numbers(embedding: Column) -> Column:
    """Entries as whole numbers of ``1 / STEPS_PER_UNIT``, plus ``SHIFT``."""
    def entry(value: Column) -> Column:
        held = F.greatest(F.least(value.cast("double"), F.lit(LARGEST_ENTRY)), F.lit(-LARGEST_ENTRY))
        return F.floor(held * STEPS_PER_UNIT) + SHIFT

    return F.transform(embedding, entry)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` of rows whose embedding has only finite entries and the usual length."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) != float("inf")))
    rows = vectors.select("vec_id", "embedding").where((F.size("embedding") > 0) & finite)
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (common["size"] if common else 0)).select("vec_id", whole_numbers(F.col("embedding")).alias("x"))


@dataclass(frozen=True)
class Centre:
    """Number and exact sums of the distinct vectors."""

    count: int
    sums: np.ndarray

    def apart(self, x: np.ndarray) -> np.ndarray:
        """``x - sums / count``, subtracting whole numbers first so that no digit is lost."""
        base = self.sums // self.count
        return (x - base).astype(np.float64) - (self.sums - base * self.count) / self.count


@dataclass(frozen=True)
class Whitening:
    """Unit ``components`` in columns, their variances, and the mean to subtract."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centre.apart(x) @ self.components / np.sqrt(self.variances)


def _added_up(table: DataFrame, width: int, part, size: int, kind: type) -> np.ndarray:
    """The sum over all rows' matrices ``x`` of what ``part`` makes of them, ``size`` numbers."""
    type_name = "long" if kind is np.int64 else "double"

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch.column("x"), width, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    rows = table.select("x").mapInArrow(partial, f"place long, value {type_name}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size, kind)
    total[rows["place"].to_numpy()] = rows["value"].to_numpy()
    return total


def _without(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``vector`` less its parts along the orthonormal ``others``, twice to lose rounding errors."""
    if others:
        known = np.array(others)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
    return vector


def learn_whitening(distinct: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """The leading principal components of distinct vectors ``x``, or None if there are no rows.

    Each step multiplies all centred rows X with a direction v and the result u
    with the transposed rows, both in one pass over the table: a task holds u for its
    own rows only.  The new u and v are made orthogonal to all earlier ones.  As
    u always is X times some vector, keeping that vector does for u.  The norms
    that appear form a bidiagonal matrix; its small singular value decomposition
    turns the directions into components.

    It stops when the wanted components have settled and the variance outside the
    directions seen is too small to hide another one, after ``width`` passes at most.
    """
    count = distinct.count()
    if not count:
        return None
    centre = Centre(count, _added_up(distinct, width, lambda x: x.sum(axis=0), width, np.int64))
    total = _added_up(distinct, width, lambda x: np.array([(centre.apart(x) ** 2).sum()]), 1, np.float64)[0]

    def there_and_back(direction: np.ndarray) -> tuple[np.ndarray, float]:
        """``X'u`` and the length of ``u = X direction``."""
        def part(x: np.ndarray) -> np.ndarray:
            rows = centre.apart(x)
            u = rows @ direction
            return np.r_[u @ rows, u @ u]

        found = _added_up(distinct, width, part, width + 1, np.float64)
        return found[:-1], float(np.sqrt(found[-1]))

    draw = np.random.default_rng(0)
    right: list[np.ndarray] = []  # v
    left: list[np.ndarray] = []  # u as X times these
    back: list[np.ndarray] = []  # X'u
    bidiagonal = np.zeros((width, width))
    new = draw.normal(size=width)
    link = 0.0
    while total > 0 and len(right) < width:
        step = len(right)
        v = _without(new / np.linalg.norm(new), right)
        right.append(v / np.linalg.norm(v))
        direction = right[-1]
        for _ in range(2 if left else 0):
            direction = direction - np.array(left).T @ (np.array(back) @ direction)
        image, length = there_and_back(direction)
        if step:
            bidiagonal[step - 1, step] = link
        if length**2 <= TINY**2 * total:
            # Nothing varies along v; its u may be anything.
            left.append(np.zeros(width))
            back.append(np.zeros(width))
            new = _without(draw.normal(size=width), right)
            link = 0.0
            continue
        bidiagonal[step, step] = length
        left.append(direction / length)
        back.append(image / length)
        new = _without(back[-1], right)
        link = float(np.linalg.norm(new))
        if link <= TINY * np.sqrt(total):
            new, link = _without(draw.normal(size=width), right), 0.0
        u, deviations, _ = np.linalg.svd(bidiagonal[: step + 1, : step + 1])
        if step + 1 >= components:
            settled = (link * np.abs(u[-1, :components]) <= 1e-14 * deviations[0]).all()
            if settled and total - (deviations**2).sum() < 0.5 * deviations[components - 1] ** 2:
                break
    size = len(right)
    _, deviations, turn = np.linalg.svd(bidiagonal[:size, :size])
    kept = (deviations > TINY * max(deviations.max(initial=0), 1e-300)).nonzero()[0][:components]
    vectors = np.array(right).reshape(size, width).T @ turn.T[:, kept]
    return Whitening(centre, vectors, deviations[kept] ** 2 / count, total / count)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened coordinates along the leading principal components.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers.  Entries
    become whole numbers (:func:`whole_numbers`); mean and components come from the
    distinct vectors, so that copies don't count twice.

    Returns a row for each vector and component, from 1 by falling variance:
    ``vec_id, component, n`` (distinct vectors), ``deviation`` (squared distance
    from the mean times n squared, exact; null beyond a long), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the whitened covariance is from the identity at most).  Directions
    without variance give no component, so equal vectors alone give no rows.

    Rows are left out if the embedding is null or empty, has null or non-finite
    entries or another length than most (ties: the shorter).  Ids may be null or
    repeat.  Other input columns are ignored.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = usable_vectors(vectors)
    distinct = materialise(rows.select("x").distinct(), "distinct-vectors")
    first = distinct.first()
    model = learn_whitening(distinct, len(first["x"]), components) if first else None
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    width, kept = model.components.shape

    def products(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return (white.T @ white).ravel()

    covariance = _added_up(distinct, width, products, kept * kept, np.float64).reshape(kept, kept) / model.centre.count
    error = float(np.abs(covariance - np.eye(kept)).max())
    explained = model.variances / model.total_variance

    def coordinates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = model.centre.count, model.centre.sums
        for batch in batches:
            x = _matrix(batch.column("x"), width, np.int64)
            fits = (count * model.centre.apart(x)) ** 2 @ np.ones(width) < 2.0**63 * (1 - 1e-9)
            deviation = ((count * x - sums) ** 2).sum(axis=1)
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), kept))),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * kept, count)),
                    pa.array(np.repeat(deviation, kept), mask=np.repeat(~fits, kept)),
                    pa.array(model.whiten(x).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * kept, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(coordinates, schema)
