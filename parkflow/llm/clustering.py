"""K-means over integer vectors that computes few of the distances, with exact results.

Every vector remembers its nearest and second-nearest centroid and two bounds:
how far the nearest one is at most, and how near any other is at least. While
the centroids move less than the gap between the bounds, the vector keeps its
cluster without a distance being computed. Otherwise its search starts at the
closer of the two remembered centroids and visits that one's neighbours by their
distance from it. The ball that can still hold a better centroid shrinks with
every better one found, and what lies in it is compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.corpus import stored

# Components beyond it could overflow the sums and squares.
LARGEST = 1 << 26
# Far below the gap between the roots of two different whole numbers, far above rounding errors.
MARGIN = 1e-7
STATE = "cluster int, second int, upper double, lower double, distance long"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


class CentroidSearch:
    """Nearest centroids of many vectors at a time, given what each remembers."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        gaps = np.sqrt(np.square(centroids[:, None] - centroids[None]).sum(axis=2))
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        moves = np.zeros(len(centroids)) if before is None else np.sqrt(np.square(centroids - before).sum(axis=1))
        self.moves = moves
        self.other_moves = np.array([np.delete(moves, c).max(initial=0) for c in range(len(moves))])

    def squared(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        return np.square(points - self.centroids[clusters]).sum(axis=1)

    def update(self, points: np.ndarray, cluster: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the four arrays up to date; ties go to the smaller centroid number."""
        upper += self.moves[cluster]
        lower -= self.other_moves[cluster]
        unsure = np.flatnonzero(upper + MARGIN >= lower)
        if not len(unsure):
            return
        own = self.squared(points[unsure], cluster[unsure])
        upper[unsure] = np.sqrt(own)
        still = upper[unsure] + MARGIN >= lower[unsure]
        unsure, own = unsure[still], own[still]
        if len(unsure):
            cluster[unsure], second[unsure], d_near, d_other = self.search(points[unsure], cluster[unsure], own, second[unsure])
            upper[unsure], lower[unsure] = np.sqrt(d_near), np.sqrt(d_other)

    def search(self, points: np.ndarray, a: np.ndarray, d_a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        """The two nearest centroids and their squared distances, from two known ones."""
        d_b = self.squared(points, b)
        swap = (d_b < d_a) | ((d_b == d_a) & (b < a))
        near, other = np.where(swap, b, a), np.where(swap, a, b)
        d_near, d_other = np.where(swap, d_b, d_a), np.where(swap, d_a, d_b)
        start, radius = near.copy(), np.sqrt(d_near)
        for rank in range(1, len(self.centroids)):
            reachable = self.gaps[start, rank] <= radius + np.sqrt(d_other) + MARGIN
            if not reachable.any():
                break
            candidate = self.order[start, rank]
            rows = np.flatnonzero(reachable & (candidate != near) & (candidate != other))
            c, d = candidate[rows], self.squared(points[rows], candidate[rows])
            first = (d < d_near[rows]) | ((d == d_near[rows]) & (c < near[rows]))
            next_best = ~first & (d < d_other[rows])
            won, placed = rows[first], rows[next_best]
            other[won], d_other[won] = near[won], d_near[won]
            near[won], d_near[won] = c[first], d[first]
            other[placed], d_other[placed] = c[next_best], d[next_best]
        return near, other, d_near, d_other


def _assigned(vectors: DataFrame, search: CentroidSearch, first: bool, measure: bool) -> DataFrame:
    """``vectors`` with their state brought up to date; ``measure`` fills in the exact distances."""
    last = len(search.centroids) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = np.asarray(batch.column("point").flatten(), np.int64).reshape(n, -1)
            if first:
                state = [np.zeros(n, np.int32), np.full(n, min(1, last), np.int32), np.full(n, np.inf), np.zeros(n)]
            else:
                state = [np.array(batch.column(c)) for c in ("cluster", "second", "upper", "lower")]
            search.update(points, *state)
            distance = search.squared(points, state[0]) if measure else np.zeros(n, np.int64)
            columns = [batch.column("vec_id"), batch.column("point"), *map(pa.array, (*state, distance))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "point", "cluster", "second", "upper", "lower", "distance"])

    return vectors.mapInArrow(run, f"vec_id long, point array<int>, {STATE}")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, size: int = 64, scale: int = 64, rounds: int = 3, seed: str = "1") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids: one row per row of ``vec_id, embedding``.

    A component x becomes the whole number floor(``scale`` * x). Centroids start
    as the vectors whose ids, hashed with ``seed``, come first. After each of
    ``rounds`` assignments a centroid moves to the floored mean of its vectors;
    one without vectors stays where it is. Equal distances go to the smaller
    centroid number.

    Vectors of another length than ``size``, null ones and those that hold null,
    non-finite or, after scaling, larger components than 2**26 take no part.
    Repeated rows count each time; with fewer vectors than ``clusters`` each is a
    centroid. ``distance`` is squared; ``cluster_inertia`` and ``inertia`` sum it
    over the cluster and over all. ``centroid_sha256`` hashes the centroid's
    components joined by commas.
    """
    spark = vectors.sparkSession
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null components must not reach the casts, so they are told apart by the comparison alone.
    sound = F.forall("scaled", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("scaled")).where((F.size("scaled") == size) & sound)
    kept = stored(kept.select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("point")), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    drawn = kept.select("point", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "point").limit(clusters).collect()
    if not drawn:
        return spark.createDataFrame([], RESULT)
    centroids, before, state = np.array([r["point"] for r in drawn], np.int64), None, kept
    for turn in range(rounds + 1):
        state = stored(_assigned(state, CentroidSearch(centroids, before), turn == 0, turn == rounds), "assigned-vectors")
        if turn < rounds:
            before, centroids = centroids, centroids.copy()
            sums = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("point")[i]) for i in range(size)]).alias("sums"))
            for r in sums.collect():
                centroids[r["cluster"]] = [s // r["n"] for s in r["sums"]]
    digests = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids.tolist())]
    inertia = {r["cluster"]: r["n"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    facts = [(c, inertia[c], sum(inertia.values()), digest) for c, digest in digests if c in inertia]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid.
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(about), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])
