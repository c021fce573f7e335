"""Clusters of vectors around centroids, with most distances ruled out by pivots.

Ptolemy's inequality holds for any four points: for two pivots ``p`` and ``q``,
``|d(x,p) d(c,q) - d(x,q) d(c,p)| / d(p,q)`` is at most ``d(x,c)``.  The distances
of every vector to the pivots are computed once and kept; the pivots are the
first centroids.  In each round, fixed pairs of pivots bound the distance to
every centroid from below, and only centroids that may be nearest are measured.

Components are whole numbers, so distances and means are exact, whatever the
order in which executors deliver them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedine.sources.snapshots import cut_lineage

# Components are multiples of 1/SCALE, rounded down, and lie within +-LIMIT.
# Squared distances and the sums of a task's vectors then fit into 64 bits.
SCALE = 64
LIMIT = 1 << 20

# Share of the terms of a bound that rounding may have added to it, generously.
ROUNDING = 1e-13

LARGEST = (1 << 63) - 1


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows that stand beside each other."""
    apart = a.astype(np.int64) - b
    return (apart * apart).sum(axis=-1)


def pivot_pairs(pivots: np.ndarray) -> list[tuple[int, int]]:
    """For every pivot, the pair with the pivot furthest from it; pivots in one place make no pair."""
    apart = squared(pivots[:, None], pivots[None])
    pairs = {tuple(sorted((i, int(row.argmax())))) for i, row in enumerate(apart) if row.any()}
    return sorted(pairs)


def lower_bounds(to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances that no vector can be nearer to each centroid, a row per vector."""
    from_centroids = np.sqrt(squared(centroids[:, None], pivots[None]))
    best = np.zeros((len(to_pivots), len(centroids)))
    for p, q in pivot_pairs(pivots):
        left, right = np.outer(to_pivots[:, p], from_centroids[:, q]), np.outer(to_pivots[:, q], from_centroids[:, p])
        bound = (np.abs(left - right) - ROUNDING * (left + right)) / np.sqrt(squared(pivots[p], pivots[q]))
        np.maximum(best, bound, out=best)
    return best * best * (1 - ROUNDING)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equally near ones, and its squared distance."""
    bounds = lower_bounds(to_pivots, pivots, centroids)
    guess = bounds.argmin(axis=1)
    known = squared(vectors, centroids[guess])
    row, centroid = np.nonzero(bounds <= known[:, None])
    exact = np.full(bounds.shape, LARGEST)
    exact[row, centroid] = squared(vectors[row], centroids[centroid])
    found = exact.argmin(axis=1)
    return found, exact[np.arange(len(exact)), found]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _vectors(embeddings: DataFrame, size: int) -> DataFrame:
    whole = F.size("embedding") == size
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    within = lambda x: F.greatest(F.least(x.cast("double"), F.lit(float(LIMIT))), F.lit(-float(LIMIT)))
    values = F.transform("embedding", lambda x: F.floor(within(x) * SCALE).cast("int"))
    return embeddings.where(whole & finite).select("vec_id", values.alias("vector"))


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after some rounds of k-means.

    ``embeddings`` has ``vec_id`` and ``embedding``, an array of numbers; other
    columns are ignored.  Only vectors of ``size`` finite components are kept.
    Components are multiplied by ``SCALE`` and rounded down; what lies beyond
    ``LIMIT`` counts as ``LIMIT``.  The first centroids are the vectors whose
    ``vec_id`` has the smallest hash; there are fewer if there are fewer vectors.

    Returns ``vec_id, cluster, distance, centroid``, a row per kept vector, with
    the squared distance to the final centroid.  Repeated rows get equal results,
    a null ``vec_id`` stays null, and an empty table gives an empty result.

    Vectors are never shuffled.  Every task adds up the vectors of each cluster,
    so however many are alike, only one sum per cluster and task moves.
    """
    vectors = _vectors(embeddings, size)
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = vectors.orderBy(first, "vector").limit(clusters).select("vector").collect()
    centroids = pivots = np.array([r.vector for r in start], np.int64).reshape(len(start), size)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch["vector"], size)
            far = np.sqrt(np.stack([squared(values, p) for p in pivots], axis=1)) if len(values) else np.zeros((0, 0))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), max(1, len(pivots))).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["vec_id", "vector", "to_pivots"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    stored = cut_lineage(vectors.mapInArrow(measure, f"vec_id {kind}, vector array<int>, to_pivots array<double>"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = _matrix(batch["vector"], size)
        return values, *nearest(values, _matrix(batch["to_pivots"], len(pivots)), pivots, centroids)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), size + 1), np.int64)  # the last column counts
            for batch in batches:
                if len(batch):
                    values, found, _ = assigned(batch, centroids)
                    for cluster in np.unique(found):
                        inside = values[found == cluster]
                        sums[cluster] += np.append(inside.sum(axis=0, dtype=np.int64), len(inside))
            full = np.flatnonzero(sums[:, -1])
            yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(sums[full].tolist(), pa.list_(pa.int64()))], names=["cluster", "sums"])

        sums = (
            stored.select("vector", "to_pivots").mapInArrow(add_up, "cluster int, sums array<long>")
            .select("cluster", F.posexplode("sums").alias("place", "value"))
            .groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
            .groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("sums"))
        )
        centroids = centroids.copy()
        for row in sums.collect():  # one row per cluster
            *total, count = (int(x.value) for x in row.sums)
            centroids[row.cluster] = [x // count for x in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, found, distance = assigned(batch, centroids)
                columns = [batch["vec_id"], pa.array(found.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    final = stored.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")
    table = [(i, c) for i, c in enumerate(centroids.tolist())]
    named = embeddings.sparkSession.createDataFrame(table, "cluster int, centroid array<long>")
    return final.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "centroid")


def with_inertia(assigned: DataFrame) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``: distances added up over the cluster and over all.

    Sums beyond the largest long count as that.
    """
    assigned = cut_lineage(assigned)
    whole = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = assigned.groupBy("cluster").agg(whole.alias("own"))
    fits = lambda value: F.least(value, F.lit(LARGEST).cast("decimal(38,0)")).cast("long")
    sums = sums.select(
        "cluster",
        fits(F.col("own")).alias("cluster_inertia"),
        fits(F.sum("own").over(Window.partitionBy()).cast("decimal(38,0)")).alias("inertia"),
    )
    return assigned.join(F.broadcast(sums), "cluster")  # a row per cluster
