"""Exact search for the largest inner products with M-trees.

Each vector gets one more coordinate that makes all of them equally long. The
vectors nearest to a query are then those with the largest inner product, and
an index for distances serves.

The vectors are dealt to trees of bounded size, neighbours together. A tree
consists of pages of entries. An entry of an inner page names a page below it,
a vector as its centre, and a radius around it that covers all vectors below.
Every entry also keeps its distance from the centre of its own page. With a
query's distance from that centre, the triangle inequality bounds its distance
from the entry, and most are left out without computing it. Pages are visited
best first, until none can hold a better vector.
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
from sirocco.llm.storage import small_batches, stored
from sirocco.llm.vectors import finite_vectors, matrix_of

PAGE = 64
#: Numbers in the vectors of one tree, and in those of one block of queries, about.
TREE_NUMBERS = 1 << 18
QUERY_NUMBERS = 1 << 16
#: Vectors from which the regions and the first bounds are taken.
SAMPLE = 2048
REGIONS = 64


def distances(x: np.ndarray, heights: np.ndarray, y: np.ndarray, height: float) -> np.ndarray:
    """The distances of the rows of ``x`` from ``y``, all with their additional coordinate."""
    return np.sqrt(((x - y).astype(float) ** 2).sum(axis=1) + (heights - height) ** 2)


class MetricTree:
    """An M-tree over the rows of ``x``, whose additional coordinates are ``heights``.

    The arrays ``centre, radius, away, below`` hold all entries, ``starts`` the first of each page. ``below`` is the
    page under an entry, or -1 in a leaf. Page 0 is the root.
    """

    def __init__(self, x: np.ndarray, heights: np.ndarray):
        self.x, self.heights = x, heights
        pages: list = [None]
        waiting = [(0, 0, np.arange(len(x)))]
        while waiting:
            page, centre, rows = waiting.pop()
            away = self._from(centre, rows)
            if len(rows) <= PAGE:
                pages[page] = [(r, 0.0, d, -1) for r, d in zip(rows, away)]
                continue
            entries = []
            for own, part in self._divided(rows):
                entries.append((own, self._from(own, part).max(), float(self._from(centre, np.array([own]))[0]), len(pages)))
                waiting.append((len(pages), own, part))
                pages.append(None)
            pages[page] = entries
        self.starts = np.cumsum([0, *map(len, pages)])
        self.centre, self.radius, self.away, self.below = (
            np.array(c, t) for c, t in zip(zip(*(e for page in pages for e in page)), (np.int64, float, float, np.int64)))

    def _from(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return distances(self.x[rows], self.heights[rows], self.x[centre], self.heights[centre])

    def _divided(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The rows by the nearest of some of them; equal ones are cut into pages as they stand."""
        n = min(PAGE, -(-len(rows) // PAGE) + 1)
        centres = rows[np.linspace(0, len(rows) - 1, n).astype(int)]
        nearest = np.stack([self._from(c, rows) for c in centres]).argmin(axis=0)
        if (nearest == nearest[0]).all():
            nearest = np.arange(len(rows)) * n // len(rows)
        for i, c in enumerate(centres):
            part = rows[nearest == i]
            if len(part):
                yield int(c), part

    def search(self, ids: np.ndarray, query: np.ndarray, own: int, k: int, least: int) -> list[tuple[int, int]]:
        """The ``k`` largest ``(inner product, -id)`` not below ``least``, without the id ``own``."""
        best: list[tuple[int, int]] = []
        length, height = float((query.astype(float) ** 2).sum()), 0.0
        whole = length + float((self.x[0].astype(float) ** 2).sum()) + self.heights[0] ** 2
        slack = 1e-9 * whole ** 0.5
        reach = lambda score: max(0.0, whole - 2 * score) ** 0.5 + slack
        limit, pages = reach(least), [(0.0, 0, None)]
        while pages and pages[0][0] <= limit:
            _, page, from_centre = heapq.heappop(pages)
            entries = np.arange(self.starts[page], self.starts[page + 1])
            if from_centre is not None:
                entries = entries[np.abs(from_centre - self.away[entries]) - self.radius[entries] <= limit]
            if not len(entries):
                continue
            rows = self.centre[entries]
            if self.below[entries[0]] < 0:
                scores = self.x[rows] @ query
                for row, score in zip(rows[scores >= least], scores[scores >= least].tolist()):
                    if ids[row] != own:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -int(ids[row])))
                if len(best) == k and best[0][0] > least:
                    least, limit = best[0][0], reach(best[0][0])
            else:
                far = distances(self.x[rows], self.heights[rows], query, height)
                for entry, d in zip(entries, far):
                    if d - self.radius[entry] <= limit:
                        heapq.heappush(pages, (max(0.0, d - self.radius[entry]), int(self.below[entry]), d))
        return best


ARRAYS = {"starts": np.int64, "centre": np.int64, "radius": float, "away": float, "below": np.int64}
TREE = "ids binary, x binary, heights binary, " + ", ".join(f"{name} binary" for name in ARRAYS)


def _saved(ids: np.ndarray, tree: MetricTree) -> dict[str, bytes]:
    return {"ids": ids.tobytes(), "x": tree.x.tobytes(), "heights": tree.heights.tobytes(),
            **{name: getattr(tree, name).tobytes() for name in ARRAYS}}


def _loaded(row: dict[str, bytes], width: int) -> tuple[np.ndarray, MetricTree]:
    tree = MetricTree.__new__(MetricTree)
    tree.x, tree.heights = np.frombuffer(row["x"], np.int64).reshape(-1, width), np.frombuffer(row["heights"])
    for name, dtype in ARRAYS.items():
        setattr(tree, name, np.frombuffer(row[name], dtype))
    return np.frombuffer(row["ids"], np.int64), tree


def build(rows: DataFrame, sample: np.ndarray, longest: float, folder: str) -> DataFrame:
    """Trees over all ``rows (id, x)``, one in each row of the result.

    ``longest`` is the largest squared length. Vectors near the same one of the first of the ``sample`` are a region,
    and regions are cut into trees of bounded size.
    """
    pivots = sample[:REGIONS].astype(float)
    middle = np.sqrt(np.maximum(longest - (pivots ** 2).sum(axis=1), 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch.column("x"), float)
                heights = np.sqrt(np.maximum(longest - (x ** 2).sum(axis=1), 0))
                # Nearest pivot; all points are equally long, so it has the largest inner product.
                region = (x @ pivots.T + heights[:, None] * middle).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heights), pa.array(region, pa.int32())],
                                                 ["id", "x", "height", "region"])

    placed = stored(rows.mapInArrow(place, "id long, x array<long>, height double, region int"), folder + "/vectors")
    room, trees = max(PAGE, TREE_NUMBERS // sample.shape[1]), [1] * REGIONS
    for r in placed.groupBy("region").count().collect():
        trees[r["region"]] = -(-r["count"] // room)

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        tree = MetricTree(np.stack(group["x"].to_numpy()), group["height"].to_numpy())
        return pd.DataFrame([_saved(group["id"].to_numpy(), tree)])

    number = F.pmod(F.xxhash64("id"), F.get(F.lit(trees), F.col("region"))).alias("number")
    return stored(placed.groupBy("region", number).applyInPandas(grow, TREE), folder + "/trees")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding",
                     scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: ``(query_id, rank, id, score)``.

    Components c count as the whole numbers ``floor(scale * c)``, so scores are exact. Equal scores go by rising id,
    and a query does not find its own id. Vectors that are null, hold null or non-finite components or are not of the
    commonest width take no part, nor do queries of another width. Scores must fit into 64 bits.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "metric-tree")
    whole = F.transform("v", lambda c: F.floor(c * scale)).alias("x")
    rows = stored(finite_vectors(vectors, key, vector).select("id", whole), folder + "/all")
    length = F.aggregate("x", F.lit(0).cast("long"), lambda total, c: total + c * c)
    longest = rows.agg(F.max(length)).first()[0]
    if longest is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sample, sample_ids = np.array([r["x"] for r in drawn], np.int64), np.array([r["id"] for r in drawn], np.int64)
    width = sample.shape[1]
    trees = build(rows, sample, float(longest), folder)
    wanted = stored(finite_vectors(queries, key, vector).select("id", whole).where(F.size("x") == width), folder + "/asked")
    blocks = -(-wanted.count() * width // QUERY_NUMBERS)

    def bound(group: pd.DataFrame) -> pd.DataFrame:
        """A block of queries, with what its k-th best vector of the sample scores: the least that its hits must reach."""
        x, ids = np.stack(group["x"].to_numpy()), group["id"].to_numpy()
        scores = np.where(sample_ids == ids[:, None], np.iinfo(np.int64).min, x @ sample.T)
        least = np.partition(scores, -k, axis=1)[:, -k] if len(sample) > k else np.full(len(x), np.iinfo(np.int64).min)
        return pd.DataFrame([{"block": group["block"].iloc[0], "query_ids": ids.tobytes(), "asked": x.tobytes(),
                              "least": least.tobytes()}])

    grouped = wanted.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).cast("int")).groupBy("block")
    asking = stored(grouped.applyInPandas(bound, "block int, query_ids binary, asked binary, least binary"), folder + "/blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, tree = _loaded(row, width)
                found = [(query, -i, score) for query, x, least in zip(
                    np.frombuffer(row["query_ids"], np.int64).tolist(), np.frombuffer(row["asked"], np.int64).reshape(-1, width),
                    np.frombuffer(row["least"], np.int64).tolist()) for score, i in tree.search(ids, x, query, k, least)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "id", "score"])

    # Every tree meets every block of queries.
    meeting = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))).join(asking, "block")
    with small_batches(spark, 4):
        hits = stored(meeting.mapInArrow(search, "query_id long, id long, score long"), folder + "/hits")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
