"""Packing tokenized texts into sequences of a fixed length with little padding.

Texts are cut into full sequences and a rest. The rests' lengths, in classes
of a few tokens, form a histogram. Every short combination of classes that
fills a sequence is a pattern; non-negative least squares finds how often to
repeat each pattern so that together they use up the histogram. The counts are
rounded down, and what is left is packed greedily. The plan depends on the
histogram only and has the same size for any corpus; rests are then matched to
places in patterns by their rank within their class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirocco.io import work_dir
from sirocco.llm.storage import stored
from sirocco.llm.word_tokens import word_tokenizer

SEQUENCE = 2048
CLASSES = 128
UNIT = SEQUENCE // CLASSES
DEPTH = 3


def combinations(total: int, depth: int, most: int | None = None) -> Iterator[tuple[int, ...]]:
    """All ways to write ``total`` as a sum of at most ``depth`` positive numbers, largest first."""
    most = min(most or total, total)
    if total == 0:
        yield ()
    elif depth:
        for first in range(most, 0, -1):
            if first * depth < total:
                break
            for rest in combinations(total - first, depth - 1, first):
                yield first, *rest


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The non-negative x that minimises the length of ``a @ x - b`` (active-set method)."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    scale = max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= tolerance * scale:
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= tolerance * scale)
            if not low.any():
                x = trial
                break
            step = min(1.0, float((x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()))
            x += step * (trial - x)
            active &= x > tolerance * scale
            x[~active] = 0
            if not active.any():
                break
    return x


@dataclass(frozen=True)
class Plan:
    """Where the rests of each class go. Row i: ranks from ``start[i]`` on of class ``size[i]`` fill ``copies[i]``
    places, from ``slot[i]`` on, in each sequence from ``sequence[i]`` on. Rows are sorted by class and rank."""

    size: np.ndarray
    start: np.ndarray
    copies: np.ndarray
    slot: np.ndarray
    sequence: np.ndarray

    def place(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the slot in it of each rest, given its class and its rank there."""
        row = np.empty(len(size), np.int64)
        for c in np.unique(size):
            first, last = np.searchsorted(self.size, [c, c + 1])
            mine = size == c
            row[mine] = first + np.searchsorted(self.start[first:last], rank[mine], side="right") - 1
        within = rank - self.start[row]
        return self.sequence[row] + within // self.copies[row], self.slot[row] + within % self.copies[row]


def packing_plan(histogram: np.ndarray) -> Plan:
    """The plan for ``histogram[c]`` rests of each class c; class 0 is unused."""
    left = histogram.astype(np.int64).copy()
    patterns = list(combinations(CLASSES, DEPTH))
    use = np.zeros((CLASSES + 1, len(patterns)))
    for i, p in enumerate(patterns):
        np.add.at(use[:, i], list(p), 1)
    chosen: list[tuple[tuple[int, ...], int]] = []
    repeats = nonnegative_least_squares(use, left.astype(float))
    for i in np.argsort(-repeats):
        kinds, copies = np.unique(patterns[i], return_counts=True)
        times = min(int(repeats[i] + 1e-6), int((left[kinds] // copies).min()))
        if times > 0:
            chosen.append((patterns[i], times))
            left[kinds] -= times * copies
    while left.any():
        room, pattern = CLASSES, []
        for c in np.flatnonzero(left)[::-1]:
            copies = min(room // c, left[c])
            pattern += [int(c)] * int(copies)
            room -= copies * c
        kinds, copies = np.unique(pattern, return_counts=True)
        times = int((left[kinds] // copies).min())
        chosen.append((tuple(pattern), times))
        left[kinds] -= times * copies
    rows, used, sequence = [], np.zeros(CLASSES + 1, np.int64), 0
    for pattern, times in chosen:
        slot = 0
        for c, copies in zip(*np.unique(pattern, return_counts=True)):
            rows.append((c, used[c], copies, slot, sequence))
            used[c] += copies * times
            slot += copies
        sequence += times
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every text, end it with ``end_id`` and place it in sequences of at most 2048 tokens.

    Returns one row per piece of a text: the key, ``start`` and ``length`` in its text's tokens, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence (without gaps) and ``ids``, little-endian 16-bit numbers (32-bit for
    vocabularies beyond 65,536). A null text counts as empty. Rows that repeat a key are packed one by one.
    ``tokenizer`` is a file that every executor can read.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "packing")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = word_tokenizer(tokenizer, 300_000), TaskContext.get().partitionId()
        kind = id_type(words.tokenizer.get_vocab_size())
        end, ranks = np.array([end_id], "<u4").tobytes(), np.zeros(CLASSES + 1, np.int64)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = []
                for k, t in zip(*(c.to_pylist() for c in batch.slice(part, 1000).columns)):
                    ids = np.frombuffer(words.encode(t) + end, "<u4")
                    for start in range(0, len(ids), SEQUENCE):
                        piece = ids[start:start + SEQUENCE]
                        size = -(-len(piece) // UNIT)
                        rows.append((k, start, len(piece), len(ids), piece.astype(kind).tobytes(), task, size, ranks[size]))
                        ranks[size] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [
                    "key", "start", "length", "doc_tokens", "ids", "task", "size", "rank"])

    pieces = docs.select(F.col(key).cast("long").alias("key"), F.col(text)).mapInArrow(
        encode, "key long, start long, length long, doc_tokens long, ids binary, task long, size long, rank long")
    pieces = stored(pieces, folder + "/pieces")
    # A rest's rank in its class: its rank among those of its task, after those of earlier tasks.
    counts = pieces.groupBy("task", "size").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), folder + "/offsets")
    histogram = np.zeros(CLASSES + 1, np.int64)
    for row in offsets.groupBy("size").agg(F.sum("n").alias("n")).collect():
        histogram[row["size"]] = row["n"]
    plan = packing_plan(histogram)

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "slot"), plan.place(size.to_numpy(), rank.to_numpy()))))

    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(offsets.drop("n"), ["task", "size"])
            .withColumn("place", place("size", F.col("rank") + F.col("before"))).select("*", "place.*")
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select(F.col("key").alias(key), "start", "length", "doc_tokens", "sequence_id", "offset", "ids"))


def id_type(vocabulary: int) -> str:
    """The number type that holds the ids of a vocabulary."""
    return "<u2" if vocabulary <= 65536 else "<u4"


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the pieces of each sequence joined in order, without padding."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("pieces"))
            .select("sequence_id", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"]).alias("length"),
                    F.aggregate("pieces", F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids")))


def with_checksums(pieces: DataFrame, vocabulary_bits: int = 16) -> DataFrame:
    """Add ``ids_crc32``, the checksum of a piece's ids as little-endian 32-bit numbers."""
    kind = f"<u{vocabulary_bits // 8}"

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(i, kind).astype("<u4").tobytes()) for i in ids], dtype="int64")

    return pieces.withColumn("ids_crc32", checksum("ids"))
