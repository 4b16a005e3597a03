"""Nearest vectors by inner product over an inverted multi-index.

Each vector is cut in two halves, and each half is assigned to the nearest of a
few centroids, so that a pair of centroids names one of many fine cells at the
cost of two coarse codebooks. A query visits the cells in order of the summed
distance of its halves to the two centroids, taken from a heap, until they hold a
given share of all vectors; what it finds there is ranked by the exact inner
product on the original vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hyetos.sources.tables import ship_package, stored

ENTRY_BLOCK = 16_384
QUERY_BLOCK = 512


@dataclass(frozen=True)
class Codebooks:
    """Centroids of the first and second halves."""

    halves: tuple[np.ndarray, np.ndarray]

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row of ``x``: the nearest centroid of either half."""
        cut = self.halves[0].shape[1]
        nearest = [nearest_centroid(part, c) for part, c in zip((x[:, :cut], x[:, cut:]), self.halves)]
        return nearest[0] * len(self.halves[1]) + nearest[1]

    def visit(self, query: np.ndarray, cell_sizes: np.ndarray, enough: float) -> list[int]:
        """Cells by summed distance until they hold ``enough`` vectors. Nearer means a larger inner product."""
        cut, k = self.halves[0].shape[1], len(self.halves[1])
        distance = [-(c @ part) for c, part in zip(self.halves, (query[:cut], query[cut:]))]
        order = [np.argsort(d, kind="stable").tolist() for d in distance]
        near = [d[o].tolist() for d, o in zip(distance, order)]
        heap, out, held = [(near[0][0] + near[1][0], 0, 0)], [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = order[0][i] * k + order[1][j]
            if cell_sizes[cell]:
                out.append(cell)
                held += int(cell_sizes[cell])
            if j + 1 < len(order[1]):
                heapq.heappush(heap, (near[0][i] + near[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heapq.heappush(heap, (near[0][i + 1] + near[1][0], i + 1, 0))
        return out


def nearest_centroid(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids * centroids).sum(axis=1) - 2 * x @ centroids.T).argmin(axis=1)


def fit_codebooks(sample: np.ndarray, size: int, rounds: int = 12) -> Codebooks:
    """K-means on both halves of ``sample``, started from distinct rows of it."""
    cut, halves = sample.shape[1] // 2, []
    for part in (sample[:, :cut], sample[:, cut:]):
        distinct = np.unique(part, axis=0)
        centroids = distinct[np.random.default_rng(1).permutation(len(distinct))[:size]]
        for _ in range(rounds):
            at = nearest_centroid(part, centroids)
            counts = np.bincount(at, minlength=len(centroids))
            sums = np.zeros_like(centroids)
            np.add.at(sums, at, part)
            centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
        halves.append(centroids)
    return Codebooks((halves[0], halves[1]))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can be searched.

    Null ids, null or zero vectors and those with a null or non-finite component
    take no part, nor do vectors of another length than most. Of rows that
    repeat an id, the one with the smallest vector counts.
    """
    x = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    # A sum of 0 * component is 0 unless a component is null, infinite or not a number.
    fine = F.aggregate("embedding", F.lit(0.0), lambda a, v: a + v * 0.0) == 0.0
    x = x.where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda v: v != 0.0))
    usual = x.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return x.where(F.size("embedding") == (usual["n"] if usual else 0)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_vectors(
    spark: SparkSession, vectors: DataFrame, is_query, k: int = 20, share: float = 0.6, centroids: int = 32, sample: int = 20_000,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding; further columns are ignored. The
    codebooks are fitted on the ``sample`` vectors whose ids have the smallest
    hashes; every vector is indexed. ``share`` is the part of all vectors that a
    query ranks: the recall depends on it, and 1.0 gives exact results.

    Returns query_id, rank (from 1), vec_id and score, nearest first and equal
    scores by vec_id. A query never finds itself. With fewer than ``k`` other
    rows it finds them all.
    """
    ship_package(spark)
    clean = stored(spark, usable_vectors(vectors), "vectors")
    rows = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    schema = "query_id long, vec_id long, score double"
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    books = fit_codebooks(np.array([r.embedding for r in rows]), centroids)
    n_cells = len(books.halves[0]) * len(books.halves[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = pa.array(books.cells(_matrix(batch["embedding"])), pa.int32())
                yield pa.record_batch([batch["vec_id"], batch["embedding"], cells], names=["vec_id", "embedding", "cell"])

    index = stored(spark, clean.mapInArrow(assign, "vec_id long, embedding array<double>, cell int"), "index")
    cell_sizes = np.zeros(n_cells, np.int64)
    for r in index.groupBy("cell").count().collect():  # at most centroids squared
        cell_sizes[r["cell"]] = r["count"]
    total = int(cell_sizes.sum())
    enough = total if total <= 50 * k else max(50 * k, share * total)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = []
            for q in _matrix(batch["embedding"]) if batch.num_rows else ():
                mask = np.zeros(n_cells, bool)
                mask[books.visit(q, cell_sizes, enough)] = True
                masks.append(np.packbits(mask).tobytes())
            yield pa.record_batch([batch["vec_id"], batch["embedding"], pa.array(masks, pa.binary())], names=["query_id", "query", "cells"])

    queries = stored(spark, index.where(is_query).select("vec_id", "embedding").mapInArrow(probe, "query_id long, query array<double>, cells binary"), "queries")
    n_entry, n_query = math.ceil(total / ENTRY_BLOCK), math.ceil(max(1, queries.count()) / QUERY_BLOCK)

    def rank_block(entries: pa.Table, asked: pa.Table) -> pa.Table:
        if not entries.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        entries = entries.sort_by("cell")
        e, q = _matrix(entries["embedding"]), _matrix(asked["query"])
        ids, query_ids, cells = (np.asarray(t) for t in (entries["vec_id"], asked["query_id"], entries["cell"]))
        visited = np.unpackbits(np.stack([np.frombuffer(m, np.uint8) for m in asked["cells"].to_pylist()]), axis=1)
        scores = np.full((len(q), len(e)), -np.inf)
        edges = [0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)]
        for a, b in zip(edges, edges[1:]):
            asking = np.flatnonzero(visited[:, cells[a]])
            if len(asking):
                scores[asking, a:b] = q[asking] @ e[a:b].T
        scores[query_ids[:, None] == ids[None, :]] = -np.inf
        # Everything that ties with the k-th best up to rounding stays for the exact score.
        bound = np.partition(scores, -min(k, len(e)), axis=1)[:, -min(k, len(e))]
        at, found = np.nonzero((scores >= (bound - 1e-9 * (1 + np.abs(np.where(np.isfinite(bound), bound, 0))))[:, None]) & np.isfinite(scores))
        exact = np.zeros(len(at))
        for d in range(e.shape[1]):  # the same order of additions everywhere, so that equal vectors tie
            exact += q[at, d] * e[found, d]
        order = np.lexsort((ids[found], -exact, at))
        at, found, exact = at[order], found[order], exact[order]
        keep = np.arange(len(at)) - np.searchsorted(at, at) < k
        return pa.table({"query_id": query_ids[at[keep]], "vec_id": ids[found[keep]], "score": exact[keep]})

    def spread(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    entries = index.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n_entry)).cast("int").alias("e")).select("*", spread(n_query).alias("q"))
    asked = queries.select("*", F.pmod(F.xxhash64("query_id"), F.lit(n_query)).cast("int").alias("q")).select("*", spread(n_entry).alias("e"))
    best = entries.groupBy("e", "q").cogroup(asked.groupBy("e", "q")).applyInArrow(rank_block, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
