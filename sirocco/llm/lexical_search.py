"""Ranked search for the words of a query, with the best position algorithm.

Documents are divided among tasks, which sort them into one list per query
term, highest impact first. A query reads its lists from the top. Each
document it meets is looked up in all other lists at once, and its position
there counts as seen too. In each list the best position is the end of the
unbroken run of seen positions from the top; no document that was not met can
score more than the impacts at these positions together. The search stops when
that sum lies below the score of the last hit, so ties are never lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirocco.io import work_dir
from sirocco.llm.storage import small_batches, stored

#: Terms consist of ASCII letters and digits, in lower case, and of all other characters beyond ASCII.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Query text in one pass over the documents at most; its terms go to every task.
QUERY_CHARS = 4_000_000
#: Terms of documents that a task sorts into lists at once.
POSTINGS = 2_000_000


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for a null text."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split() if text else []


class ImpactLists:
    """Some documents by term, in the order of their impact and, for direct access, of their number.

    ``rows`` are the documents' numbers, rising within each term, ``terms`` and ``impacts`` go with them.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        by_term = np.argsort(terms, kind="stable")
        self.ids, self.rows, self.impacts = ids, rows[by_term], impacts[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        self.order = np.lexsort((-self.impacts, terms[by_term]))
        self.place = np.empty(len(rows), np.int64)
        self.place[self.order] = np.arange(len(rows))

    def search(self, query: dict[int, int], found: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of ``found (scores, ids)`` and these documents for a query's terms and their repeats."""
        lists = [(self.starts[t], self.starts[t + 1], n) for t, n in query.items() if self.starts[t] < self.starts[t + 1]]
        seen, best = [np.zeros(end - start, bool) for start, end, _ in lists], [0] * len(lists)
        met, depth, step = np.zeros(len(self.ids), bool), 0, 32
        limit = sum(n * int(self.impacts[self.order[start]]) for start, _, n in lists)
        while limit > 0 and not (len(found[0]) == k and limit < found[0][-1]):
            read = [self.rows[self.order[min(start + depth, end):min(start + depth + step, end)]] for start, end, _ in lists]
            rows = np.unique(np.concatenate(read))
            rows = rows[~met[rows]]
            met[rows], depth, step = True, depth + step, depth + step
            scores, limit = np.zeros(len(rows), np.int64), 0
            for i, (start, end, n) in enumerate(lists):
                at = start + np.searchsorted(self.rows[start:end], rows)
                hit = np.flatnonzero(self.rows[np.minimum(at, end - 1)] == rows)
                scores[hit] += n * self.impacts[at[hit]]
                seen[i][self.place[at[hit]] - start] = True
                run = seen[i][best[i]:]
                best[i] += len(run) if run.all() else int(run.argmin())
                if best[i] < end - start:
                    limit += n * int(self.impacts[self.order[start + best[i] - 1]])
            high = scores >= (found[0][-1] if len(found[0]) == k else 1)
            rows, scores = rows[high], scores[high]
            scores, ids = np.r_[found[0], scores], np.r_[found[1], self.ids[rows]]
            order = np.lexsort((ids, -scores))[:k]
            found = scores[order], ids[order]
        return found


def _index(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(id, length, terms, counts)``: how many terms a document has, and those of the vocabulary with their counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, counts = [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                lengths.append(len(words))
                held = Counter(map(vocabulary.get, words))
                held.pop(None, None)
                counts.append(held)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()), pa.array([list(c) for c in counts], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int64()))], ["id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "id long, length long, terms array<int>, counts array<long>")


def _search_all(docs: DataFrame, items: dict[int, Counter], k: int, folder: str) -> DataFrame:
    """``(item, id, score)``: the best documents of each task for each item, the best of all among them."""
    vocabulary = {term: i for i, term in enumerate(sorted({term for query in items.values() for term in query}))}
    queries = {item: {vocabulary[term]: n for term, n in query.items()} for item, query in items.items()}
    with small_batches(docs.sparkSession):
        index = stored(_index(docs, vocabulary), folder)
    size = index.where("length > 0").agg(F.count("*").alias("n"), F.sum("length").alias("terms")).first()
    n_docs, n_terms = size["n"], size["terms"] or 1
    held = np.zeros(len(vocabulary), np.int64)
    for r in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in queries}

        def add(some: list[pa.RecordBatch]) -> None:
            column = lambda name: np.concatenate([b.column(name).to_numpy(zero_copy_only=False) for b in some])
            every = lambda name: np.concatenate([b.column(name).flatten().to_numpy() for b in some])
            each = np.concatenate([b.column("terms").value_lengths().to_numpy(zero_copy_only=False) for b in some])
            terms, counts = every("terms"), every("counts")
            rows = np.repeat(np.arange(len(each)), each)
            middle = (75 + 25 * column("length") * n_docs // n_terms)[rows]
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * middle))
            lists = ImpactLists(column("id"), rows, terms, impacts, len(weights))
            for item, query in queries.items():
                found[item] = lists.search(query, found[item], k)

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= POSTINGS:
                add(waiting)
                waiting, size = [], 0
        if size:
            add(waiting)
        for item, (scores, ids) in found.items():
            yield pa.RecordBatch.from_pydict({"item": np.full(len(ids), item), "id": ids, "score": scores})

    return index.where(F.size("terms") > 0).mapInArrow(search, "item long, id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
                     item_key: str = "item_id", item_text: str = "text", query_chars: int = QUERY_CHARS) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item's text: ``(item, rank, id, score)``.

    A term scores more the fewer documents hold it and the more often it stands in a document, less so in a long one.
    Terms repeated in an item count as often; equal scores go by rising id. All arithmetic but the terms' weights is
    in whole numbers, so results do not depend on how documents are divided. Rows without an id are left out; of
    items that repeat an id, the largest text counts. Queries of more than ``query_chars`` characters together are
    searched in several passes over the documents.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "lexical-search")
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    asked = (items.select(F.col(item_key).cast("long").alias("item"), F.col(item_text).alias("text"))
             .where("item is not null and text is not null").groupBy("item").agg(F.max("text").alias("text")))
    asked = stored(asked, folder + "/items")
    passes = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // query_chars)
    found = spark.createDataFrame([], "item long, id long, score long")
    for number in range(passes):
        some = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).collect()
        hits = _search_all(texts, {r["item"]: Counter(terms_of(r["text"])) for r in some}, k, f"{folder}/index-{number}")
        found = found.union(stored(hits, f"{folder}/hits-{number}"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "id", "score")
