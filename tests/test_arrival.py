"""The arrival-order running maximum against a brute-force definition."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from sirocco.streaming.arrival import max_before

SCHEMA = "id int, arrived timestamp, v timestamp"
T0 = dt.datetime(2024, 1, 1)


def _brute(rows, prior):
    out = {}
    for i, a, _ in rows:
        seen = [v for _, b, v in rows if a is not None and b is not None and b < a and v is not None]
        if prior is not None:
            seen.append(prior)
        out[i] = max(seen) if seen else None
    return out


def _rows(n, seed):
    # Made-up arrivals: bursts of equal instants, some null values, one null arrival.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a = T0 + dt.timedelta(seconds=rng.randrange(0, n // 3 + 1))
        v = None if rng.random() < 0.1 else T0 + dt.timedelta(hours=rng.randrange(-500, 500))
        rows.append((i, a, v))
    rows.append((n, None, T0 + dt.timedelta(days=900)))
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 16])
@pytest.mark.parametrize("prior", [None, T0 + dt.timedelta(hours=100)])
def test_max_before_matches_brute_force(spark, buckets, prior):
    rows = _rows(400, seed=buckets)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r._max_before for r in max_before(df, "arrived", "v", prior, buckets=buckets).collect()}
    assert got == _brute(rows, prior)


def test_max_before_is_stable_across_runs(spark):
    rows = _rows(300, seed=7)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    first = sorted(max_before(df, "arrived", "v", buckets=8).collect())
    second = sorted(max_before(df, "arrived", "v", buckets=8).collect())
    assert first == second


def test_max_before_on_empty_batch(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert max_before(df, "arrived", "v", T0).collect() == []
