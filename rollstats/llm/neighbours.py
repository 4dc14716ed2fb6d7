"""Approximate nearest neighbours by learned partitions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the partitions are learned from; every row is indexed.
SAMPLE_ROWS = 8192
#: Partitions, a power of two; fewer if the sample gives each under 64 vectors.
PARTITIONS = 32
#: Share of the sample's near pairs that the partitions sent to must hold; it
#: decides how many partitions each query is sent to.
RECALL = 0.95
#: Neighbours of each sampled vector in the graph that is partitioned.
GRAPH_DEGREE = 10
#: Rows of a partition, or queries to it, that one task compares at once.
CELL_ROWS = 16_384


@dataclass(frozen=True)
class Router:
    """A softmax classifier from unit vectors to partitions, and how many of them to search."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int = 1

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        return np.argsort(-(_unit(vectors) @ self.weights + self.bias), axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows at length one; scaled by the largest component first, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _neighbour_graph(unit: np.ndarray) -> np.ndarray:
    """The nearest other rows of each row."""
    degree = min(GRAPH_DEGREE, len(unit) - 1)
    near = np.empty((len(unit), degree), np.int64)
    for start in range(0, len(unit), 512):
        closeness = unit[start : start + 512] @ unit.T
        closeness[np.arange(len(closeness)), np.arange(start, start + len(closeness))] = -np.inf
        near[start : start + 512] = np.argpartition(-closeness, degree - 1, axis=1)[:, :degree]
    return near


def _bisect(members: np.ndarray, near: np.ndarray, depth: int, draw: np.random.Generator) -> np.ndarray:
    """Halve the graph ``depth`` times, each time where few neighbours are parted.

    Values spread along the links until linked rows have similar ones; the cut
    is at their median, so that both halves are equally large.
    """
    if not depth:
        return np.zeros(len(members), np.int64)
    place = np.full(len(near), -1)
    place[members] = np.arange(len(members))
    to = place[near[members]]
    one, other = np.nonzero(to >= 0)[0], to[to >= 0]
    links = 1 + np.bincount(one, minlength=len(members)) + np.bincount(other, minlength=len(members))
    value = draw.standard_normal(len(members))
    for _ in range(60):
        value = value - (value * links).sum() / links.sum()
        value /= np.abs(value).max() or 1
        passed = np.bincount(one, value[other], len(members)) + np.bincount(other, value[one], len(members))
        value = (value + passed) / links
    upper = np.zeros(len(members), bool)
    upper[np.argsort(value, kind="stable")[len(members) // 2 :]] = True
    part = np.empty(len(members), np.int64)
    part[~upper] = _bisect(members[~upper], near, depth - 1, draw)
    part[upper] = _bisect(members[upper], near, depth - 1, draw) + (1 << depth - 1)
    return part


def learn_router(vectors: np.ndarray, partitions: int = PARTITIONS, recall: float = RECALL) -> Router:
    """Partition the neighbour graph of ``vectors`` and learn to predict the parts.

    As many parts are searched as hold ``recall`` of the graph's links.  The
    sample's neighbours are farther apart than those among all rows, so that
    more of the latter are found.
    """
    unit = np.unique(_unit(vectors), axis=0)
    depth = max(0, min(partitions, len(unit) // 64).bit_length() - 1)
    weights, bias = np.zeros((unit.shape[1], 1 << depth)), np.zeros(1 << depth)
    if not depth:
        return Router(weights, bias)
    draw = np.random.default_rng(7)
    near = _neighbour_graph(unit)
    wanted = np.eye(1 << depth)[_bisect(np.arange(len(unit)), near, depth, draw)]
    speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(300):
        score = unit @ weights + bias
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        miss = wanted - chance / chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed[0] + unit.T @ miss / len(unit), 0.9 * speed[1] + miss.mean(axis=0)
        weights, bias = weights + 4 * speed[0], bias + 4 * speed[1]
    ranked = Router(weights, bias).ranked(unit)
    place = np.argsort(ranked, axis=1)
    found = np.bincount(np.take_along_axis(place, ranked[near, 0], axis=1).ravel(), minlength=1 << depth)
    return Router(weights, bias, int(np.searchsorted(np.cumsum(found) / found.sum(), recall)) + 1)


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 1))


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components, not all of them zero."""
    number = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < number))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(count: int):
    def nearest(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The best rows of one cell for each of its queries."""
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not queries.num_rows or not rows.num_rows:
            return schema.empty_table()
        ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
        # Of equal vectors only the smallest ids can be among the nearest.
        order = np.lexsort((ids, np.unique(vectors, axis=0, return_inverse=True)[1].ravel()))
        ids, vectors = ids[order], vectors[order]
        alike = np.r_[False, (vectors[1:] == vectors[:-1]).all(axis=1)]
        first = np.maximum.accumulate(np.where(alike, 0, np.arange(len(ids))))
        few = np.arange(len(ids)) - first <= count
        ids, vectors = ids[few], vectors[few]
        asked, wanted = queries["vec_id"].to_numpy(), _matrix(queries["vector"])
        unit, found = _unit(vectors), []
        length = lambda v: np.sqrt((v * v).sum(axis=1))
        for start in range(0, len(asked), 256):
            close = _unit(wanted[start : start + 256]) @ unit.T
            close[asked[start : start + 256, None] == ids] = -np.inf
            kept = min(count, len(ids))
            # The product's rounding depends on the block, so near ties are measured again, pair by pair.
            least = np.partition(close, len(ids) - kept, axis=1)[:, len(ids) - kept, None] - 1e-9
            query, row = np.nonzero((close >= least) & (close > -np.inf))
            one, other = wanted[start + query], vectors[row]
            score = (one * other).sum(axis=1) / (length(one) * length(other))
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best = rank < count
            found.append((asked[start + query[best]], ids[row[best]], score[best]))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], schema=schema)

    return nearest


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    count: int = 5,
    sample_rows: int = SAMPLE_ROWS,
    partitions: int = PARTITIONS,
    recall: float = RECALL,
) -> DataFrame:
    """The ``count`` nearest other rows by cosine for the rows where ``is_query`` holds.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (an array of
    numbers).  A fixed pseudo-random sample of ``sample_rows`` vectors gives a
    neighbour graph, which is cut into equal parts; a classifier learns the
    parts, places every row, and sends each query to its most probable parts: as
    many as ``recall`` takes on the sample, and on until these hold enough rows.  Parts and the
    queries to them are compared in cells of bounded size, so one very common
    vector fills many cells, not one task.

    Returns ``query_id, rank, vec_id, score``, nearest first and ties to the
    smaller ``vec_id``.  Vectors take no part if null, zero, of another length
    than most, or with null or non-finite components, and neither do null ids.
    Rows that repeat an id count as one row, at its best score.  Other input
    columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector"), common["size"] if common else 0))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    router = learn_router(_matrix(sample["vector"]), partitions, recall)

    def home(batch: pa.Array) -> pa.Array:
        return pa.array(router.ranked(_matrix(batch))[:, 0].astype(np.int32))

    placed = rows.withColumn("part", F.arrow_udf(home, "int")("vector"))
    held = {row["part"]: row for row in placed.groupBy("part").agg(F.count("*").alias("rows")).collect()}
    parts = len(router.bias)
    filled = np.array([held[part]["rows"] if part in held else 0 for part in range(parts)])

    def routes(batch: pa.Array) -> pa.Array:
        ranked = router.ranked(_matrix(batch)).astype(np.int32)
        before = np.cumsum(filled[ranked], axis=1) - filled[ranked]
        sent = (np.arange(parts) < router.probes) | (before <= count)
        return pa.array([list(row[keep]) for row, keep in zip(ranked, sent, strict=True)], pa.list_(pa.int32()))

    queries = rows.where("asks").withColumn("part", F.explode(F.arrow_udf(routes, "array<int>")("vector")))
    asked = {row["part"]: row["rows"] for row in queries.groupBy("part").agg(F.count("*").alias("rows")).collect()}

    def cells(counts: list[int]) -> Column:
        """Into how many pieces a part's rows, or its queries, are cut."""
        return F.element_at(F.array(*(F.lit(max(1, -(-int(n) // CELL_ROWS))) for n in counts)), F.col("part") + 1)

    row_cells, query_cells = cells(filled), cells([asked.get(part, 0) for part in range(parts)])
    piece = lambda among: F.pmod(F.xxhash64("vec_id"), among).cast("int")
    every = lambda among: F.explode(F.sequence(F.lit(0), among - 1))
    row_side = placed.select("part", piece(row_cells).alias("row_cell"), every(query_cells).alias("query_cell"), "vec_id", "vector")
    query_side = queries.select("part", every(row_cells).alias("row_cell"), piece(query_cells).alias("query_cell"), "vec_id", "vector")
    cell = ["part", "row_cell", "query_cell"]
    found = (
        query_side.groupBy(*cell)
        .cogroup(row_side.groupBy(*cell))
        .applyInArrow(_nearest(count), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
