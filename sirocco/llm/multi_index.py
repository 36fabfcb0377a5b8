"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors have their own centroids; a vector's cell is its
pair of nearest centroids. A query visits cells in the order of their summed
centroid distances, which a heap finds without listing all pairs, until the
cells hold enough vectors. Those are ranked by their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirocco.io import work_dir
from sirocco.llm.storage import stored

#: Vectors of a cell, or queries that visit it, in one task at most.
BLOCK = 8192


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1), 0)


def centroids(sample: np.ndarray, k: int, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """At most ``k`` centres of the rows of ``sample`` (Lloyd's algorithm)."""
    rows = np.unique(sample, axis=0)
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def visited_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
    """Cells with vectors, nearest first, until they hold ``enough``.

    ``first`` and ``second`` are a query's distances to the centroids of both halves, ``counts`` the vectors by cell.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        if counts[a[i], b[j]]:
            cells.append(int(a[i] * len(second) + b[j]))
            held += counts[a[i], b[j]]
        # Each pair is reached from one predecessor only: along a row, or down the first column.
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
    return cells


def usable(vectors: DataFrame, key: str, vector: str, width: int | None = None) -> DataFrame:
    """``(id, v)`` for vectors that have a direction: not null, empty or zero, and all components finite.

    Vectors whose length is not ``width``, by default the commonest one, take no part either.
    """
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    good = (vectors.select(F.col(key).cast("long").alias("id"), v.alias("v"))
            .where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0)))
    if width is None:
        widths = good.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n"))
        common = widths.orderBy(F.desc("n"), "width").first()
        width = common["width"] if common else 0
    return good.where(F.size("v") == width)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            n_centroids: int = 32, visit: float = 0.7, sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, id, score)``.

    ``score`` is the Euclidean distance; ties go to the smaller id, and a query does not find its own id. A query's
    cells hold the share ``visit`` of all vectors at least. The default finds nine tenths of the true neighbours even
    where vectors have hardly any structure; a small share does for well-clustered ones. The centroids are fitted on
    ``sample`` distinct vectors, all vectors are indexed. Of equal vectors only the ``k + 1`` with the smallest ids
    can be among the nearest.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "multi-index")
    copies = Window.partitionBy("v").orderBy("id")
    index = (usable(vectors, key, vector).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1))
    index = stored(index, folder + "/vectors")
    rows = index.where("copy = 1").orderBy(F.xxhash64("id"), "id").limit(sample).select("v").collect()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    fitted = np.array([r["v"] for r in rows])
    wanted = usable(queries, key, vector, fitted.shape[1])
    half = fitted.shape[1] // 2
    first, second = (centroids(x, n_centroids) for x in (fitted[:, :half], fitted[:, half:]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = np.array(batch.column("v").to_pylist())
            cell = (squared_distances(v[:, :half], first).argmin(axis=1) * len(second)
                    + squared_distances(v[:, half:], second).argmin(axis=1)) if len(v) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(cell, pa.int64())],
                                             ["id", "v", "cell"])

    types = "id long, v array<double>, cell long"
    index = stored(index.select("id", "v").mapInArrow(assign, types), folder + "/index")
    counts = np.zeros((len(first), len(second)), np.int64)
    for r in index.groupBy("cell").count().collect():
        counts[divmod(r["cell"], len(second))] = r["count"]
    enough = max(k + 1, int(visit * counts.sum()))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, v in zip(batch.column("id").to_pylist(), batch.column("v").to_pylist()):
                q = np.array(v)[None]
                near = squared_distances(q[:, :half], first)[0], squared_distances(q[:, half:], second)[0]
                cells = np.sort(visited_cells(*near, counts, enough))
                for a in np.unique(cells // len(second)):
                    rows.append((i, v, a, cells[cells // len(second) == a] % len(second)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "v", "line", "cells"])

    paths = stored(wanted.mapInArrow(visits, "id long, v array<double>, line long, cells array<long>"), folder + "/paths")
    asked = np.zeros(len(first), np.int64)
    for r in paths.groupBy("line").count().collect():
        asked[r["line"]] = r["count"]

    # Cells with the same first centroid are a line. Long lines are cut into blocks of vectors and of queries, and
    # every block of one meets every block of the other.
    blocks = lambda n: F.element_at(F.lit((-(-n // BLOCK)).clip(1).tolist()), (F.col("line") + 1).cast("int"))
    own = lambda n: F.pmod(F.xxhash64("id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (blocks(n) - 1).cast("int")))
    held = (index.select("id", "v", F.expr(f"cell div {len(second)}").alias("line"), (F.col("cell") % len(second)).alias("cell"))
            .withColumn("row_block", own(counts.sum(axis=1))).withColumn("query_block", every(asked)))
    asking = paths.withColumn("query_block", own(asked)).withColumn("row_block", every(counts.sum(axis=1)))

    def rank(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(rows) and len(queries):
            v, ids, cells = np.stack(rows["v"].to_numpy()), rows["id"].to_numpy(), rows["cell"].to_numpy()
            for query, q, visited in zip(queries["id"], queries["v"], queries["cells"]):
                mine = np.flatnonzero(np.isin(cells, visited) & (ids != query))
                score = np.sqrt(((v[mine] - q) ** 2).sum(axis=1))
                best = np.lexsort((ids[mine], score))[:k]
                found.append((np.full(len(best), query), ids[mine[best]], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*found)))))

    group = ["line", "row_block", "query_block"]
    found = (asking.groupBy(*group).cogroup(held.groupBy(*group))
             .applyInPandas(rank, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
