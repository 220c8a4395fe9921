"""Nearest neighbours by an inverted multi-index.

Both halves of the vectors are quantised on their own, so ``codes`` centroids per half
make ``codes``² cells.  A query walks the cells by the sum of its distances to their
two centroids, taken from a heap, until the cells hold enough vectors; all vectors in
them are then ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CODES = 32
SAMPLE_ROWS = 20_000
SHARE = 0.5
BLOCK_ROWS = 2_048


def fit_codes(vectors: np.ndarray, codes: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Centroids of one half of the vectors by k-means; fewer if there are fewer distinct ones."""
    distinct = np.unique(vectors, axis=0)
    rng = np.random.default_rng(seed)
    centres = distinct[rng.choice(len(distinct), min(codes, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = distances(vectors, centres).argmin(axis=1)
        for i in np.unique(nearest):
            centres[i] = vectors[nearest == i].mean(axis=0)
    return centres


def distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all vectors to all centres."""
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centres.T + (centres**2).sum(axis=1)


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, reach: int) -> list[int]:
    """Cells in ascending order of summed distance until they hold ``reach`` vectors.

    ``first`` and ``second`` are one query's distances to the centroids of each half.
    Pair (i, j) of the sorted centroids enters the heap once its predecessor has left.
    """
    one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[one[0]] + second[two[0]], 0, 0)], [], 0
    while heap and held < reach:
        _, i, j = heapq.heappop(heap)
        cell = int(one[i] * len(two) + two[j])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(two):
            heapq.heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(one):
            heapq.heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
    return cells


def _usable(vectors: DataFrame, key: str, vector: str, length: int | None = None) -> DataFrame:
    """Rows (id, v) with finite vectors other than zero, all of ``length`` or else the most common length."""
    v = F.col("v")
    good = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
                   & F.exists(v, lambda x: x != 0)))
    if length is not None:
        return good.where(F.size("v") == length)
    common = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (common["n"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            codes: int = CODES, share: float = SHARE, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for every row of ``queries``, itself excluded.

    Returns (query_id, rank, vec_id, score) with Euclidean distances in double
    precision, nearest first, ties to the smaller id.  Null and zero vectors and those
    with null or non-finite components take no part.  The centroids are fitted on at
    most ``sample_rows`` vectors, every vector is indexed.  Cells are read
    until they hold ``share`` of all vectors; more of them find more of the true
    neighbours, and vectors without any structure need most of them.  Of equal vectors, only
    the ``k`` + 1 smallest ids can ever be among the nearest, so large groups of copies stay
    small.  Vectors of another than the most common length take no part; ids must be unique.
    """
    usable = _usable(vectors, key, vector)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toArrow()["v"].combine_chunks()
    empty = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], empty)
    sample = _matrix(sample)
    half = sample.shape[1] // 2
    books = [fit_codes(part, codes) for part in (sample[:, :half], sample[:, half:])]
    halves = lambda rows: (distances(rows[:, :half], books[0]), distances(rows[:, half:], books[1]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, two = halves(_matrix(batch.column(1)))
                cell = one.argmin(axis=1) * len(books[1]) + two.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["id", "v", "cell"])

    copies = Window.partitionBy("v").orderBy("id")
    entries = (usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("id", "v")
               .mapInArrow(assign, "id long, v array<double>, cell int"))
    sizes = np.zeros(len(books[0]) * len(books[1]), np.int64)
    for row in entries.groupBy("cell").count().collect():  # one row per cell at most
        sizes[row["cell"]] = row["count"]
    reach = int(np.ceil(share * sizes.sum()))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = [walk(one, two, sizes, reach) for one, two in zip(*halves(_matrix(batch.column(1))))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                                 ["query_id", "q", "cells"])

    probes = (_usable(queries, key, vector, sample.shape[1])
              .mapInArrow(probe, "query_id long, q array<double>, cells array<int>")
              .select("query_id", "q", F.explode("cells").alias("cell")))
    # Large cells and many queries meet in blocks, each small enough for one task.
    parts = F.create_map(*(F.lit(int(x)) for cell in np.flatnonzero(sizes > BLOCK_ROWS)
                           for x in (cell, -(-sizes[cell] // BLOCK_ROWS)))) if sizes.max() > BLOCK_ROWS else None
    blocks = F.lit(1) if parts is None else F.coalesce(F.try_element_at(parts, F.col("cell")), F.lit(1))
    asked = -(-probes.select("query_id").distinct().count() // BLOCK_ROWS) or 1
    near = (probes.withColumn("part", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("turn", F.pmod(F.hash("query_id"), F.lit(asked))).groupBy("cell", "part", "turn"))
    found = (entries.withColumn("part", F.pmod(F.hash("id"), blocks))
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(asked - 1)))).groupBy("cell", "part", "turn"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.cogroup(found).applyInArrow(_rank_block(k), "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _rank_block(k: int):
    """The ``k`` nearest entries of one block for each of its queries."""
    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [], [], []
        if len(asked) and len(held):
            ids, rows = held["id"].to_numpy(), _matrix(held["v"].combine_chunks())
            for query, vector in zip(asked["query_id"].to_pylist(), _matrix(asked["q"].combine_chunks())):
                score = np.sqrt(((rows - vector) ** 2).sum(axis=1))
                score[ids == query] = np.inf
                best = np.lexsort((ids, score))[:k]
                best = best[np.isfinite(score[best])]
                for column, values in zip(out, (np.full(len(best), query), ids[best], score[best])):
                    column.append(values)
        return pa.table([pa.array(np.concatenate([np.zeros(0, t), *c])) for c, t in zip(out, (int, int, float))],
                        ["query_id", "vec_id", "score"])

    return rank


def run_nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth vector id."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
