"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors get one more dimension that makes them equally long, so the largest
inner product is the smallest distance.  They are dealt to lists by the nearest
centroid, and a query probes the lists whose centroids are nearest to it.
Within a list the vectors are rotated at random and read in blocks of
dimensions: the distance over the dimensions read so far estimates the whole
one, and a candidate is given up as soon as a test says that it is, almost
surely, farther than the best ones found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aquasentry.llm.storage import written
from aquasentry.sources.tables import read_table

#: Share of the lists that a query probes, and the least number of lists.  Embeddings without tight clusters need
#: a large share: with 0.65, 95 % of the true neighbours were found on such data, with 0.3 only 75 %.
PROBED, LEAST_PROBED = 0.65, 32
#: Most vectors, and queries, that one call compares.
CELL = 4096
#: Vectors that the centroids are fitted on, at most.
SAMPLE = 32768
#: Dimensions read between tests, and the margin of a test in standard deviations: larger gives up fewer candidates.
STEP, EPSILON = 16, 1.5


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means over unit vectors; a centroid that loses all its vectors stays."""
    centroids = sample[np.random.default_rng(0).permutation(len(sample))[:lists]].copy()
    for _ in range(rounds):
        near = np.concatenate([(sample[i : i + 4096] @ centroids.T).argmax(axis=1) for i in range(0, len(sample), 4096)])
        order = np.argsort(near, kind="stable")
        found, first = np.unique(near[order], return_index=True)
        centroids[found] = np.add.reduceat(sample[order], first)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-30)
    return centroids


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _equally_long(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([scaled, rest])


def _directions(queries: np.ndarray) -> np.ndarray:
    """Queries as unit vectors in the same space; their length does not change an order."""
    return np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])


def _share(read: int, width: int) -> float:
    """The most that a near vector's distance over ``read`` random dimensions is, almost surely, of its whole distance."""
    return 1.0 if read >= width else read / width * (1 + EPSILON / np.sqrt(read)) ** 2


def adaptive_scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query, up to ``k`` nearest of the vectors other than its own row: query index, vector index, inner product."""
    width = vectors.shape[1] + 1
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((width, width)))[0]
    near, from_ = _equally_long(vectors, longest) @ turn, _directions(queries) @ turn
    starts = range(0, width, STEP)
    blocks = [np.ascontiguousarray(near[:, i : i + STEP]) for i in starts]
    found = [_scan(from_[i : i + 256], query_ids[i : i + 256], near, blocks, ids, k) for i in range(0, len(from_), 256)]
    q = np.concatenate([x + 256 * i for i, (x, _) in enumerate(found)])
    v = np.concatenate([x for _, x in found])
    score = (vectors[v] * queries[q]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], v[best], score[best]


def _scan(queries: np.ndarray, own: np.ndarray, near: np.ndarray, blocks: list[np.ndarray], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of query and candidate that pass the tests of all blocks."""
    width = near.shape[1]

    def distances(i: int) -> np.ndarray:
        part = queries[:, i * STEP : (i + 1) * STEP]
        return (part**2).sum(axis=1)[:, None] + (blocks[i] ** 2).sum(axis=1) - 2 * part @ blocks[i].T

    so_far = distances(0)
    so_far[own[:, None] == ids] = np.inf
    limit = np.full((len(queries), 1), np.inf)
    at = 1
    while True:
        if len(ids) > k:  # the k-th best of those that lead so far bounds the k-th best of all
            first = np.argpartition(so_far, k, axis=1)[:, : k + 1]
            whole = ((near[first] - queries[:, None]) ** 2).sum(axis=2)
            whole[np.isinf(np.take_along_axis(so_far, first, axis=1))] = np.inf
            limit = np.minimum(limit, np.sort(whole, axis=1)[:, k - 1 : k])
        left = so_far <= np.minimum(limit * _share(at * STEP, width) + 1e-9, 1e9)
        if at == len(blocks) or left.mean() < 0.05:
            break
        so_far += distances(at)  # while many are in question, a matrix product is cheapest
        at += 1
    q, v = np.nonzero(left)
    so_far = so_far[q, v]
    for i in range(at, len(blocks)):
        so_far = so_far + ((blocks[i][v] - queries[q, i * STEP : (i + 1) * STEP]) ** 2).sum(axis=1)
        kept = so_far <= limit[q, 0] * _share((i + 1) * STEP, width) + 1e-9
        q, v, so_far = q[kept], v[kept], so_far[kept]
    return q, v


def nearest(vectors: DataFrame, queries: Column, k: int = 20, probed: float = PROBED) -> DataFrame:
    """The ``k`` nearest other rows of each row that ``queries`` selects, by largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one dimension.  Rows
    whose vector is null, zero, or holds a null or non-finite component take
    no part.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id.  Every row is indexed; the centroids are fitted
    on a sample by hash of at most ``SAMPLE`` rows.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(queries, F.lit(False)).alias("asks"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = rows.agg(F.count("*"), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    lists = max(1, min(round(count**0.5 / 2), SAMPLE // 16))
    share = min(1.0, SAMPLE / count / 1.1)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").limit(SAMPLE)
    sample = np.array([r.embedding for r in drawn.collect()] or [rows.first().embedding])
    centroids = fit_centroids(_equally_long(sample, longest), lists)
    probes = max(LEAST_PROBED, int(np.ceil(probed * len(centroids))))

    def deal(batches):
        for batch in batches:
            points = _matrix(batch.column("embedding"))
            own = (_equally_long(points, longest) @ centroids.T).argmax(axis=1)
            to = [[]] * len(points)
            asks = np.flatnonzero(batch.column("asks").to_numpy(zero_copy_only=False))
            if len(asks):
                order = np.argsort(-(_directions(points[asks]) @ centroids.T), axis=1, kind="stable")[:, :probes]
                for i, x in zip(asks, order.tolist()):
                    to[i] = x
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(own, pa.int32()), pa.array(to, pa.list_(pa.int32()))], ["vec_id", "embedding", "list", "probes"])

    index = written(rows.mapInArrow(deal, "vec_id long, embedding array<double>, list int, probes array<int>"), "nearest_vectors")
    asked = index.where(F.size("probes") > 0).select("vec_id", "embedding", F.explode("probes").alias("list"))
    # A list with many vectors or queries is split both ways, and each part meets each.
    parts = index.groupBy("list").agg(F.ceil(F.count("*") / CELL).cast("int").alias("vector_parts"))
    parts = parts.join(asked.groupBy("list").agg(F.ceil(F.count("*") / CELL).cast("int").alias("query_parts")), "list")
    part = F.pmod(F.xxhash64("vec_id"), F.col("own_parts")).cast("int")

    def spread(side: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return side.join(parts, "list").withColumn("own_parts", F.col(own)).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.col("list").alias("list"), part.alias(own), every)

    def compare(asking: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(asking) or not len(candidates):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, ids = (t.column("id").to_numpy() for t in (asking, candidates))
        q, v, score = adaptive_scan(_matrix(asking.column("vector")), query_ids, _matrix(candidates.column("vector")), ids, longest, k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[v], "score": score})

    cell = ["list", "vector_parts", "query_parts"]
    left = spread(asked, "query_parts", "vector_parts").groupBy(*cell)
    right = spread(index, "vector_parts", "query_parts").groupBy(*cell)
    found = left.cogroup(right).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, to judge an embedding or to find related documents."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
