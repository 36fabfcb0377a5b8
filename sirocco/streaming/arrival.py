"""Arrival-order helpers for micro-batch jobs.

A stream's lateness rule is often stated per row: a row is late when its
event time trails the largest event time that arrived *before* it by more
than a delay. Spark's watermark only moves between micro-batches, so these
helpers compute the exact rule inside a batch, distributed:

1. rows are reduced to one row per arrival instant (a hash aggregate with
   map-side combine), so a burst of rows landing together costs one row;
2. the instants are cut into buckets at approximate quantiles computed
   once on the driver (``buckets - 1`` numbers), so the bucket of an
   instant is a plain expression: recomputing a lost partition gives the
   same bucket, and no two plan branches can disagree on it;
3. each bucket takes a running maximum in arrival order (a window per
   bucket) and adds the maxima of all earlier buckets (one row per bucket,
   a bounded broadcast);
4. the result is joined back to the rows on the arrival instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(col, cuts: list[float]):
    """Index of the quantile bucket of ``col``: the number of cut points below it."""
    return F.size(F.filter(F.lit([int(c) for c in cuts] or [2 ** 62]), lambda c: c < col))


def max_before(df: DataFrame, arrival: str, value: str, prior=None, out: str = "_max_before",
               buckets: int | None = None) -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows that arrived strictly before each row.

    ``arrival`` is a timestamp; rows arriving at the same instant do not see
    each other, and a row without an arrival time sees only ``prior``.
    ``prior`` is the largest value of earlier batches (None for the first).
    ``buckets`` defaults to the session's shuffle partition count.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = F.unix_micros(F.col(arrival))
    per = df.groupBy(t.alias("_t")).agg(F.max(value).alias("_v")).filter(F.col("_t").isNotNull())
    cuts = sorted(set(per.approxQuantile("_t", [i / n for i in range(1, n)], 1.0 / (4 * n)))) if n > 1 else []
    per = per.withColumn("_b", _bucket(F.col("_t"), cuts))
    w = Window.partitionBy("_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    within = per.select("_t", "_b", F.max("_v").over(w).alias("_within"))
    bucket_max = per.groupBy("_b").agg(F.max("_v").alias("_bm"))
    earlier = bucket_max.select("_b", F.max("_bm").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    cands = [F.col("_within"), F.col("_earlier")] + ([F.lit(prior)] if prior is not None else [])
    # One row per bucket: the broadcast is bounded by the bucket count, not by the data.
    before = within.join(F.broadcast(earlier), "_b", "left").select("_t", F.greatest(*cands).alias(out))
    joined = df.withColumn("_t", t).join(before, "_t", "left")
    if prior is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(prior)))
    return joined.drop("_t")
