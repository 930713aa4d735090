"""Nearest vectors by inner product with multiprobe p-stable hashing.

Several tables each cut the space into cells: a vector's projections on a few
random directions, divided by a width and rounded down. For a query, the cells
of a table are visited in the order of their estimated success, the modelled
chance that a neighbour lies in the cell against the share of all vectors
expected there, until the visited cells are likely enough to hold it. What any
table finds is a candidate, and candidates are ranked by exact inner products.

Vectors are hashed in bands of similar norms. Those of a band are scaled by its
largest norm and completed to unit length with one more coordinate, so that the
nearest point is the largest inner product. A long vector is a neighbour at a
smaller cosine, so queries visit more cells of the bands of long vectors. Bands
with few rows are compared in full, as is a block in which a query finds too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm.corpus import stored

TABLES, DIRECTIONS, CELLS = 4, 6, 4
INDEX_BLOCK, QUERY_BLOCK = 4096, 1024
# Queries compared with all rows to learn how near neighbours lie in this table.
PROBES = 64
# Largest norm of a band against its smallest; rows in a block that are cheaper to compare than to look up.
BAND, FEW = 1.25, 256
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _phi(z: np.ndarray) -> np.ndarray:
    """Normal distribution function, to about four decimals."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * z + 0.070565 * z**3, -60, 60)))


class CellTables:
    """The hash tables and the model of where a query's neighbours lie."""

    def __init__(self, size: int, coverage: float, seed: int = 3):
        rng = np.random.default_rng(seed)
        m = min(DIRECTIONS, size + 1)
        self.planes = [np.linalg.qr(rng.normal(size=(size + 1, m)))[0] for _ in range(TABLES)]
        self.spread = 1 / sqrt(size)
        self.coverage = coverage
        inner = np.arange(1 - CELLS // 2, CELLS // 2) * 2 * self.spread
        self.edges = np.concatenate([[-np.inf], inner, [np.inf]])

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Cell number of each point in each table; the outermost cells are open."""
        weights = CELLS ** np.arange(self.planes[0].shape[1])
        return np.stack([np.clip(np.floor(points @ p / (2 * self.spread)) + CELLS // 2, 0, CELLS - 1).astype(np.int64) @ weights for p in self.planes], axis=1)

    def _success(self, t: int, queries: np.ndarray, expected: float) -> tuple[np.ndarray, np.ndarray]:
        """Per query and dimension, a neighbour's chance to lie in each interval, and that against the usual share."""
        usual = np.diff(_phi(np.nan_to_num(self.edges / self.spread, posinf=40, neginf=-40)))
        width = sqrt(1 - expected**2) * self.spread
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centre = expected * (unit @ self.planes[t][:-1])
        z = np.nan_to_num((self.edges - centre[:, :, None]) / width, posinf=40, neginf=-40)
        own = np.diff(_phi(z), axis=2)
        return own, own / usual

    @staticmethod
    def _over_cells(each: np.ndarray) -> np.ndarray:
        """Products over the dimensions, for every cell."""
        out = np.ones((len(each), 1))
        for j in range(each.shape[1]):
            out = (each[:, j, :, None] * out[:, None, :]).reshape(len(each), -1)
        return out

    def stops(self, queries: np.ndarray, expected: float) -> np.ndarray:
        """The estimated success down to which each query visits the cells of each table."""
        out = np.empty((len(queries), TABLES))
        for t in range(TABLES):
            chance, gain = map(self._over_cells, self._success(t, queries, expected))
            order = np.argsort(-gain, axis=1)
            reached = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
            last = np.minimum((reached < self.coverage).sum(axis=1), chance.shape[1] - 1)
            rows = np.arange(len(queries))
            out[:, t] = gain[rows, order[rows, last]] * (1 - 1e-9)
        return out

    def visited(self, queries: np.ndarray, stops: np.ndarray, expected: float) -> np.ndarray:
        """For each table, query and cell: whether the query visits the cell."""
        return np.stack([self._over_cells(self._success(t, queries, expected)[1]) >= stops[:, t : t + 1] for t in range(TABLES)])


class NormBands:
    """Bands of norms, each with the cosine at which its neighbours are looked for.

    ``bands`` holds the largest norm and the number of rows of each. In bands up
    to the median norm that cosine is ``expected``; in those above, it is smaller
    by as much as the vectors are longer. ``plans`` lists the cosines to plan
    visits for; a band whose rows are few in a block has the plan -1, all rows.
    """

    def __init__(self, bands: list[tuple[float, int]], blocks: int, expected: float):
        tops, counts = map(np.array, zip(*sorted(bands)))
        middle = tops[np.searchsorted(np.cumsum(counts), counts.sum() / 2)]
        cosines = expected * np.minimum(1, middle / tops)
        self.tops = tops
        self.plans = [c for c in np.unique(cosines).tolist() if counts[cosines == c].sum() > FEW * blocks]
        self.plan_of = np.array([self.plans.index(c) if c in self.plans else -1 for c in cosines.tolist()])

    def of(self, norms: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(self.tops, norms * (1 - 1e-9)), len(self.tops) - 1)


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _with_stops(tables: CellTables, bands: NormBands):
    """Plan each query's visits once, before it meets the blocks of the index."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = pa.Table.from_batches([batch.slice(at, 256)])
                queries = _matrix(part, "vector")
                planned = np.hstack([np.empty((len(queries), 0)), *(tables.stops(queries, c) for c in bands.plans)])
                stops = pa.array(planned.tolist(), pa.list_(pa.float64()))
                yield from part.append_column("stops", stops).combine_chunks().to_batches()

    return compute


def _search(tables: CellTables, bands: NormBands, k: int):
    """Compare one block of queries with one block of the index."""

    def compute(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return FOUND.empty_table()
        queries, vectors = _matrix(left, "vector"), _matrix(right, "vector")
        query_ids, ids = (np.asarray(t.column("vec_id").combine_chunks()) for t in (left, right))
        norms = np.linalg.norm(vectors, axis=1)
        band = bands.of(norms)
        scaled = vectors / bands.tops[band, None]
        rest = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1, keepdims=True)))
        cells, plan = tables.cells(np.hstack([scaled, rest])), bands.plan_of[band]
        candidates = np.repeat(plan[None] < 0, len(queries), axis=0)
        for p, expected in enumerate(bands.plans):
            rows = np.flatnonzero(plan == p)
            if len(rows):
                stops = _matrix(left, "stops")[:, p * TABLES : (p + 1) * TABLES]
                visited = tables.visited(queries, stops, expected)
                for i in range(len(queries)):
                    near = np.zeros(len(rows), bool)
                    for t in range(TABLES):
                        near |= visited[t, i, cells[rows, t]]
                    candidates[i, rows] = near
        found = []
        for i, own in enumerate(query_ids):
            others = ids != own
            at = np.flatnonzero(candidates[i] & others)
            if len(at) < k:
                at = np.flatnonzero(others)
            if len(at) > k:
                rough = vectors[at] @ queries[i]
                least = np.partition(rough, -k)[-k]
                at = at[rough >= least - 1e-9 * (1 + abs(least))]
            exact = (vectors[at] * queries[i]).sum(axis=1)
            best = np.lexsort((ids[at], -exact))[:k]
            found.append((np.full(len(best), own), ids[at][best], exact[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=FOUND)

    return compute


def neighbour_cosine(rows: DataFrame, k: int) -> float:
    """The mean cosine between ``PROBES`` queries, drawn by a hash of their ids, and their ``k`` nearest rows.

    The more rows a table has, the nearer they lie, so this is measured on all rows.
    """
    drawn = rows.where("asks").orderBy(F.xxhash64("vec_id"), "vec_id").select("vec_id", "vector").limit(PROBES).collect()
    own, queries = np.array([r["vec_id"] for r in drawn]), np.array([r["vector"] for r in drawn])
    lengths = np.linalg.norm(queries, axis=1)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, ids = _matrix(pa.Table.from_batches([batch]), "vector"), np.asarray(batch.column("vec_id"))
            scores = np.where(own[:, None] == ids, -np.inf, queries @ vectors.T)
            at = np.argsort(-scores, axis=1)[:, :k]
            top = np.take_along_axis(scores, at, axis=1)
            cosines = top / lengths[:, None] / np.linalg.norm(vectors, axis=1)[at]
            probe = np.repeat(np.arange(len(own)), at.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(probe), pa.array(top.ravel()), pa.array(cosines.ravel())], names=["probe", "score", "cosine"])

    found = rows.select("vec_id", "vector").mapInArrow(best, "probe long, score double, cosine double").where(F.col("score") > float("-inf"))
    order = Window.partitionBy("probe").orderBy(F.desc("score"))
    mean = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).agg(F.avg("cosine")).first()[0]
    return min(max(mean or 0.0, 0.0), 0.99)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, expected: float | None = None, coverage: float = 0.55) -> DataFrame:
    """The ``k`` nearest rows of every query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``. Vectors that are null, zero, of an
    unusual length or hold null or non-finite numbers take no part. Ties go to
    the smaller id. ``expected`` is the cosine at which neighbours are looked
    for, by default as measured on a sample of queries, and ``coverage`` the chance of success at which one table stops: higher
    values find more and read more. Queries and index rows meet in blocks of
    bounded size, so equal vectors, however many, spread over all tasks. Every
    query gets ``k`` rows, or all others if there are fewer.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("vector"), is_query.alias("asks")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    )
    usable = stored(usable, "vectors")
    square = F.greatest(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x), F.lit(1e-300))
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"),
        F.max(square).alias("square"),
    )
    usual = sizes.orderBy(F.desc("rows"), "size").first()
    if usual is None or not usual["queries"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, blocks = usable.where(F.size("vector") == usual["size"]), (ceil(usual["queries"] / QUERY_BLOCK), ceil(usual["rows"] / INDEX_BLOCK))

    def dealt(df: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        """Each row goes to its own block and meets every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        return df.select(block.alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]), *df.columns)

    band = F.floor((F.log(F.lit(usual["square"])) - F.log(square)) / (2 * log(BAND)))
    norms = rows.groupBy(band.alias("band")).agg(F.sqrt(F.max(square)).alias("top"), F.count(F.lit(1)).alias("rows")).collect()
    expected = neighbour_cosine(rows, k) if expected is None else expected
    bands, tables = NormBands([(r["top"], r["rows"]) for r in norms], blocks[1], expected), CellTables(usual["size"], coverage)
    planned = rows.where("asks").select("vec_id", "vector").mapInArrow(_with_stops(tables, bands), "vec_id long, vector array<double>, stops array<double>")
    asked = dealt(planned, blocks[0], blocks[1], ("query_block", "index_block"))
    index = dealt(rows.select("vec_id", "vector"), blocks[1], blocks[0], ("index_block", "query_block"))
    pair = ["query_block", "index_block"]
    found = asked.groupBy(*pair).cogroup(index.groupBy(*pair)).applyInArrow(_search(tables, bands, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
