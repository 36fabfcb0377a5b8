"""Document fingerprints that keep a fixed fraction of all shingle hashes, whatever the text's length.

A sketch holds every hash up to a fixed limit. So those of texts of very
unequal length can be merged and compared: the share of a short text that a
long one contains is that of the short one's hashes. All of it runs as built-in
column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"


def highest(one_in: int) -> int:
    """The signed 64-bit number up to which one in ``one_in`` hashes lies."""
    return -(1 << 63) + (1 << 64) // one_in - 1


def with_sketch(df: DataFrame, text: str, sketch: str, words: int = 3, one_in: int = 2) -> DataFrame:
    """Add the column ``sketch``: one in ``one_in`` of the different shingle hashes of ``text``, sorted.

    Shingles are runs of ``words`` words in lower case, the first and last ones filled up with empty words, so a text
    has more shingles than words and few short ones are left without a hash. A null text or one without words has none.
    """
    w, h = f"_{sketch}_words", f"_{sketch}_hashes"
    found = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), "")
    edge = F.array_repeat(F.lit(""), words - 1)
    shingle = lambda i: F.xxhash64(*[F.get(F.col(w), i + k) for k in range(words)])
    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - words), shingle)
    # In steps of their own, as Spark otherwise splits the text once for each use of its words.
    return (df.withColumn(w, found).withColumn(w, F.when(F.size(w) > 0, F.concat(edge, w, edge)))
            .withColumn(h, F.coalesce(hashes, F.array().cast("array<bigint>")))
            .withColumn(sketch, F.array_sort(F.array_distinct(F.filter(h, lambda x: x <= highest(one_in))))).drop(w, h))


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles together, from the sketches of both."""
    return F.array_sort(F.array_union(a, b))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller set of shingles that the larger one has.

    An empty sketch, of a text without words or a very short one, is like another empty one (1) and nothing else (0).
    """
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def fingerprint(sketch: Column) -> Column:
    """A sketch as hexadecimal numbers."""
    return F.array_join(F.transform(sketch, lambda x: F.hex(x)), "-")
