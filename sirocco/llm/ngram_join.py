"""Exact similarity join of texts on the Jaccard similarity of their word n-grams.

N-grams have one global order, that of their hashes, and each text's set of
n-grams is cut at fixed points of that order into fragments. Similar texts
differ in few n-grams, so many of their finer fragments are equal; texts that
share too few with any other are left out. The others are compared where they
share a fragment: their overlaps are counted separately in each of some coarse
fragments and summed per pair.

Large groups of copies never become all their pairs. Texts with equal sets
are one representative. In each group that shares a fragment, all members are
compared with its centre, the one that has the fewest n-grams of its own. A
member that is not similar to the centre can only be similar to one that
differs from the centre in some of the same n-grams, and only such pairs are
compared then.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirocco.io import cut_lineage, work_dir
from sirocco.llm.components import connected_components
from sirocco.llm.storage import filtered_joins, small_batches, stored

MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
#: Fragments that two similar sets share at least, if all sets that can meet have over 32 n-grams; else it is one.
#: Texts that only have a passage in common rarely share so many.
SHARED = 4
#: Coarse fragments, a power of two, in which the overlaps of candidate pairs are counted.
FRAGMENTS = 32
BAND_GROWTH = 1.5


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX[0]
    return (h ^ (h >> np.uint64(29))) * MIX[1]


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are what ASCII white space separates, with A-Z in lower case. A text of fewer than ``n`` words has
    one n-gram, the whole sequence; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    grams = h[:len(h) - size + 1]
    for i in range(1, size):
        grams = _mixed(grams) + h[i:len(h) - size + 1 + i]
    return np.unique(_mixed(grams + np.uint64(size)))


@dataclass(frozen=True)
class Similarity:
    """Sets are similar when ``100 * intersection >= percent * union``."""

    percent: int

    @property
    def share(self) -> float:
        return self.percent / 100

    @functools.cache
    def band(self, number: int) -> tuple[int, int]:
        """For pairs whose smaller set lies in this band of sizes: the most n-grams that differ, and the fragments.

        There are enough fragments for one that is equal and not empty in nearly all sets.
        """
        low, high = self.start(number), self.start(number + 1) - 1
        differ = (100 - self.percent) * high // self.percent
        fragments = differ + 1
        while differ and (fragments - 2 * fragments * math.exp(-low / fragments) < differ + self.least(number)
                          and fragments < 2 * differ + 8):
            fragments += 1
        return differ, fragments

    def least(self, number: int) -> int:
        """How many fragments two similar sets of a band share at least."""
        return SHARED if self.start(number) > 32 else 1

    @functools.cache
    def start(self, number: int) -> int:
        """The smallest size in a band."""
        return 1 if number == 0 else max(self.start(number - 1) + 1, math.ceil(BAND_GROWTH ** number))

    def bands(self, size: int) -> range:
        """The bands in which a set of ``size`` can meet a smaller or equal, similar one, or a larger one."""
        smallest = -(-size * self.percent // 100)
        first = max(0, int(math.log(smallest, BAND_GROWTH)) - 2)
        while self.start(first + 1) <= smallest:
            first += 1
        last = first
        while self.start(last + 1) <= size:
            last += 1
        return range(first, last + 1)

    def signatures(self, grams: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """For each band of a set: its number, how many fragments a similar set has too at least, and their hashes.

        An n-gram that only one of two sets has spoils one fragment at most; all others that are not empty are equal.
        A set with so few of these that none might be left also gives its first n-grams in the global order, so many
        that a similar set that does so too has enough of them.
        """
        for number in self.bands(len(grams)) if len(grams) else ():
            differ, fragments = self.band(number)
            place = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            tag = np.uint64(2 * number + 1)
            found = _mixed(np.add.reduceat(_mixed(grams + tag), starts) + place[starts])
            equal = len(starts) - differ
            if equal < self.least(number):
                equal = self.least(number)
                first = len(grams) - -(-len(grams) * self.percent // 100) + equal
                found = np.concatenate([found, _mixed(grams[:first] ^ (tag << np.uint64(40)))])
            yield number, equal, found

    def to_share(self, grams: np.ndarray) -> tuple[np.ndarray, int]:
        """All signatures of a set, and how many of them a similar set has at least."""
        bands = list(self.signatures(grams))
        return (np.concatenate([found for _, _, found in bands]), min(equal for _, equal, _ in bands)) if bands else (grams, 1)


#: A text's number of n-grams, and how many of its hashes others must have too if it is similar to one of them.
FACTS = np.dtype([("size", np.int64), ("needed", np.int64)])
PARTS = pa.schema([("part", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary()),
                   ("sizes", pa.binary()), ("keys", pa.binary())])


def _dealt(ids: list[int], sets: list[np.ndarray], hashed: list[np.ndarray], needed: list[int], parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each part of the hash range: the ids that have hashes there, how many each, and the hashes.

    A text's facts and a hash of its set go with the part of its id.
    """
    ids, lengths = np.array(ids, np.int64), np.array([len(h) for h in hashed])
    every, owner = np.concatenate([*hashed, np.empty(0, np.uint64)]), np.repeat(np.arange(len(ids)), lengths)
    part = (((every >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    every, owner, cuts = every[order], owner[order], np.searchsorted(part[order], np.arange(parts + 1))
    sizes = np.array([(len(s), n) for s, n in zip(sets, needed)], FACTS)
    keys = np.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "S16")
    home = ids % parts
    rows = []
    for p in range(parts):
        mine, own = owner[cuts[p]:cuts[p + 1]], home == p
        starts = np.flatnonzero(np.r_[True, mine[1:] != mine[:-1]]) if len(mine) else np.empty(0, np.int64)
        if len(mine) or own.any():
            rows.append((p, np.r_[ids[mine[starts]], ids[own]].tobytes(),
                         np.diff(np.r_[starts, len(mine)]).astype(np.int32).tobytes(),
                         every[cuts[p]:cuts[p + 1]].tobytes(), sizes[own].tobytes(), keys[own].tobytes()))
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PARTS)], schema=PARTS)


def _joined(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """All rows of a part in one: the ids with counts, the counts, the hashes; the ids with facts, the facts, the keys."""
    found = [[np.empty(0, t)] for t in (np.int64, np.int32, np.uint64, np.int64, FACTS, "V16")]
    for batch in batches:
        for row in batch.to_pylist():
            counts, ids = np.frombuffer(row["counts"], np.int32), np.frombuffer(row["ids"], np.int64)
            for column, values in zip(found, (ids[:len(counts)], counts, np.frombuffer(row["hashes"], np.uint64),
                                              ids[len(counts):], np.frombuffer(row["sizes"], FACTS),
                                              np.frombuffer(row["keys"], "V16"))):
                column.append(values)
    return tuple(np.concatenate(column) for column in found)


def _shared(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """For each id, how many of its hashes in this part of the range another id has too, sent to the part of the id."""
    owners, counts, hashes, known, sizes, keys = _joined(batches)
    owners, order = np.repeat(owners, counts), np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    repeated = np.r_[same, False] | np.r_[False, same] if len(hashes) else np.empty(0, bool)
    ids, counts = np.unique(owners[order[repeated]], return_counts=True)
    rows = []
    for p in np.unique(np.r_[ids % parts, known % parts]):
        mine, own = ids % parts == p, known % parts == p
        rows.append((p, np.r_[ids[mine], known[own]].tobytes(), counts[mine].astype(np.int32).tobytes(), b"",
                     sizes[own].tobytes(), keys[own].tobytes()))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PARTS)], schema=PARTS)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each id. Of ids that come repeatedly, the largest set stays."""
    owners, counts, _, known, sizes, keys = _joined(batches)
    order = np.lexsort((keys.view("S16") if len(keys) else keys, sizes["size"], known))
    last = np.r_[known[order][1:] != known[order][:-1], True][:len(order)]
    known, sizes, keys = known[order][last], sizes[order][last], keys[order][last]
    shared = np.bincount(np.searchsorted(known, owners), counts, len(known)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(shared), *(pa.array(sizes[f].copy()) for f in FACTS.names),
                                      pa.array([k.tobytes() for k in keys], pa.binary())], ["id", "shared", *FACTS.names, "key"])


def shared_hashes(rows: DataFrame, sets_of, hashes_of) -> DataFrame:
    """``(id, shared, size, needed, key)`` for each row of ``rows (id, value)``.

    ``sets_of`` makes a value's set and ``hashes_of`` the hashes to look for and how many of them are ``needed``;
    ``shared`` counts those that another row has too. The hash range is cut into parts that tasks handle separately; each row's counts are then summed.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few batches together, so that each part gets few and long rows.
        while some := list(itertools.islice(batches, 4)):
            ids = [i for batch in some for i in batch.column(0).to_pylist()]
            sets = [sets_of(v) for batch in some for v in batch.column(1).to_pylist()]
            yield from _dealt(ids, sets, *zip(*(hashes_of(s) for s in sets)), parts)

    types = "part int, ids binary, counts binary, hashes binary, sizes binary, keys binary"
    return (rows.select("id", "value").mapInArrow(deal, types).repartition(parts, "part")
            .mapInArrow(functools.partial(_shared, parts=parts), types).repartition(parts, "part")
            .mapInArrow(_totals, "id long, shared long, size long, needed long, key binary"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to the pairs ``(a, b)`` the sizes of their sets, how many n-grams they share, and those that only one has.

    Overlaps are counted for each pair and fragment and then summed. Digests tell which fragments are equal, so only
    the n-grams of the others are moved. No pair has only equal fragments, as different sets have different ids here.
    """
    side = lambda k: sets.select(F.col("id").alias(k), F.col("size").alias(f"{k}_size"), F.col("digests").alias(f"{k}_digests"))
    unequal = F.filter(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1)), lambda p: F.get("a_digests", p) != F.get("b_digests", p))
    parts = (pairs.join(side("a"), "a").join(side("b"), "b")
             .select("a", "b", "a_size", "b_size", F.explode(unequal).alias("part")))
    grams = sets.select("id", F.posexplode("fragments").alias("part", "grams"))
    own = lambda k: grams.select(F.col("id").alias(k), "part", F.col("grams").alias(f"{k}_grams"))
    partial = parts.join(own("a"), ["a", "part"]).join(own("b"), ["b", "part"]).select(
        "a", "b", "a_size", "b_size", (F.size(F.array_intersect("a_grams", "b_grams")) - F.size("a_grams")).alias("lost"),
        F.concat(F.array_except("a_grams", "b_grams"), F.array_except("b_grams", "a_grams")).alias("apart"))
    return partial.groupBy("a", "b", "a_size", "b_size").agg((F.col("a_size") + F.sum("lost")).alias("common"),
                                                             F.flatten(F.collect_list("apart")).alias("apart"))


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``(key, n_grams, component)`` for every row of ``docs``; ``component`` is the smallest key it is linked with.

    Texts are linked when the Jaccard similarity of their sets of word ``n``-grams is at least ``percent`` per cent,
    directly or through others. A text without words is linked with nothing. Keys are integers; of rows that repeat a
    key, that with the most n-grams counts, and rows with a null key are left out.
    """
    with small_batches(docs.sparkSession):
        return _similar_texts(docs, key, text, n, percent)


def _similar_texts(docs: DataFrame, key: str, text: str, n: int, percent: int) -> DataFrame:
    spark, alike = docs.sparkSession, Similarity(percent)
    folder = work_dir(spark, "similar-texts")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("value")).where("id is not null")
    grams_of = functools.partial(ngram_set, n=n)
    known = stored(shared_hashes(rows, grams_of, alike.to_share), folder + "/texts")

    classes = stored(known.where("size > 0").groupBy("key", "size", "needed")
                     .agg(F.min("id").alias("class"), F.max("shared").alias("shared"), F.count("*").alias("copies")), folder + "/classes")
    near = classes.where("shared >= needed").select(F.col("class").alias("id"), "key")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                # Of rows that repeat a key, those with the set that counts.
                found = [(i, raw) for i, t, key in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns))
                         if xxhash.xxh3_128_digest(raw := grams_of(t).tobytes()) == key]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["id", "value"])

    with filtered_joins(spark):
        sets = stored(rows.join(near, "id").select("id", "value", "key").mapInArrow(gather, "id long, value binary"), folder + "/sets")
    from_bytes = functools.partial(np.frombuffer, dtype=np.uint64)
    every = lambda grams: (grams, -(-len(grams) * percent // 100))
    common = stored(shared_hashes(sets, from_bytes, every).where("shared >= needed").select("id", "size", "shared"), folder + "/common")

    def fragment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, size, raw in zip(*(c.to_pylist() for c in batch.columns)):
                grams = from_bytes(raw)
                cuts = np.searchsorted(grams >> np.uint64(65 - FRAGMENTS.bit_length()), np.arange(FRAGMENTS + 1))
                parts = [grams[a:b] for a, b in zip(cuts, cuts[1:])]
                digests = np.array([xxhash.xxh3_64_intdigest(p.tobytes()) for p in parts], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i]), pa.array([size]), pa.array([digests.view(np.int64)], pa.list_(pa.int64())),
                     pa.array([[p.view(np.int64) for p in parts]], pa.list_(pa.list_(pa.int64())))], ["id", "size", "digests", "fragments"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, size, shared, raw in zip(*(c.to_pylist() for c in batch.columns)):
                for band, needed, signs in alike.signatures(from_bytes(raw)):
                    yield pa.RecordBatch.from_pydict({
                        "sign": signs.view(np.int64), "id": [i] * len(signs), "own": [size - shared] * len(signs),
                        "band": pa.array([band] * len(signs), pa.int32()), "needed": pa.array([needed] * len(signs), pa.int32())})

    held = sets.join(common, "id")
    fragments = stored(held.select("id", "size", "value")
                        .mapInArrow(fragment, "id long, size long, digests array<long>, fragments array<array<long>>"), folder + "/fragments")
    signs = stored(held.select("id", "size", "shared", "value")
                    .mapInArrow(sign, "sign long, id long, own long, band int, needed int"), folder + "/signs")

    # Similar sets have so many signatures in common that one of these is left when each set gives up those that the
    # most others have, all but one of the number needed. That takes passages that many texts quote out of play.
    members = signs.groupBy("sign").agg(F.count("*").alias("members")).where("members > 1")
    commonest = Window.partitionBy("id", "band").orderBy(F.desc("members"), "sign")
    signs = (signs.join(members, "sign").withColumn("rank", F.row_number().over(commonest)).where("rank >= needed")
             .select("sign", "id", "own"))
    signs = stored(signs, folder + "/rare-signs")

    similar = lambda common, both: common * 100 >= (both - common) * percent
    centres = (signs.groupBy("sign").agg(F.min(F.struct("own", "id")).alias("c"),
                                         F.count("*").alias("members"))
               .where("members > 1").select("sign", F.col("c.id").alias("b")))
    pairs = signs.join(centres, "sign").where("id <> b").select(F.col("id").alias("a"), "b").distinct()
    pairs = stored(_compared(pairs, fragments), folder + "/pairs")
    links = pairs.where(similar(F.col("common"), F.col("a_size") + F.col("b_size"))).select("a", "b")

    # Members outside their centre's component against all others that differ from the centre in the same n-grams.
    # Two similar ones share so many of these that, rarest first, one stands early in both lists.
    joined = connected_components(links)
    part = lambda k: joined.select(F.col("node").alias(k), F.col("component").alias(f"{k}_part"))
    own = Window.partitionBy("b", "a")
    sided = (pairs.join(part("a"), "a", "left").join(part("b"), "b", "left")
             .select("a", "b", "a_size", F.coalesce("a_part", "a").alias("a_part"), F.coalesce("b_part", "b").alias("b_part"), "apart"))
    placed = (sided.join(sided.where("a_part <> b_part").select("b").distinct(), "b", "left_semi")
              .select("a", "b", "a_size", "a_part", "b_part", F.size("apart").alias("distance"), F.explode("apart").alias("gram"))
              .withColumn("holders", F.count("*").over(Window.partitionBy("b", "gram"))).where("holders > 1")
              .withColumn("left", F.count("*").over(own) - F.row_number().over(own.orderBy("holders", "gram")) + 1))
    placed = stored(placed.drop("holders"), folder + "/placed")
    both, distances = F.col("x.a_size") + F.col("y.a_size"), F.col("x.distance") + F.col("y.distance")
    needed = distances * (100 + percent) - both * (100 - percent) <= F.least("x.left", "y.left") * 2 * (100 + percent)
    rest = (placed.where("a_part <> b_part").alias("x").join(placed.alias("y"), ["b", "gram"])
            .where(F.col("x.a_part") != F.col("y.a_part")).where(needed)
            .select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b")).distinct())
    rest = _compared(rest, fragments).where(similar(F.col("common"), F.col("a_size") + F.col("b_size")))
    links = cut_lineage(links.union(rest.select("a", "b")))

    found = connected_components(links).withColumnRenamed("node", "class")
    member = (known.join(classes.where("copies > 1 or shared > 0").select("key", "size", "class"), ["key", "size"], "left")
              .join(found, "class", "left"))
    return member.select(F.col("id").alias(key), F.col("size").alias("n_grams"),
                         F.coalesce("component", "class", "id").alias("component"))
