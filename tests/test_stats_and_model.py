"""Statistics and the regression on small built inputs, with the examples the jobs are specified by."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from sirocco.operators import stats
from sirocco.schemas import DAILY_SCHEMA


def daily(spark, values, measure="temperature_air", start=dt.date(2024, 1, 1), site=("p", "v")):
    rows = []
    for i, v in enumerate(values):
        m = {c: 1.0 for c in DAILY_SCHEMA.names[3:]}
        m[measure] = v
        rows.append((start + dt.timedelta(days=i), site[0], site[1], *[m[c] for c in DAILY_SCHEMA.names[3:]]))
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_describe_numeric_interpolated_quartiles(spark):
    out = {r.measure: r for r in stats.describe_numeric(daily(spark, [4.0, 1.0, float("nan"), 3.0, None, 2.0])).collect()}
    r = out["temperature_air"]
    assert (r.n, r.q1, r.median, r.q3, r.min, r.max) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    assert math.isclose(r.std, 1.290994, rel_tol=1e-6)
    one = stats.describe_numeric(daily(spark, [5.0])).filter("measure = 'temperature_air'").first()
    assert one.std is None and one.n == 1


def test_histogram_edges(spark):
    h = stats.histogram(daily(spark, [0.0, 1.0, 5.0, 10.0]), cols=["temperature_air"], bins=5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 0, 1, 0, 1]  # the maximum falls in the last bin
    assert (h[0].bin_lo, h[0].bin_hi, h[4].bin_hi) == (0.0, 2.0, 10.0)
    flat = stats.histogram(daily(spark, [3.0, 3.0]), cols=["temperature_air"], bins=4).orderBy("bin").collect()
    assert [r["count"] for r in flat] == [2, 0, 0, 0]


def test_correlation_constant_and_symmetric(spark):
    df = daily(spark, [1.0, 2.0, 3.0, 5.0])
    df = df.withColumn("pression", F.col("temperature_air") * 2 + 1)
    out = {(r.a, r.b): r for r in stats.correlation_matrix(df, ["temperature_air", "pression", "vitesse_vent"]).collect()}
    assert len(out) == 9
    assert math.isclose(out[("temperature_air", "pression")].r, 1.0)
    assert out[("temperature_air", "pression")].r == out[("pression", "temperature_air")].r
    assert out[("vitesse_vent", "vitesse_vent")].r is None  # constant column
    assert out[("temperature_air", "temperature_air")].r == 1.0


def test_monthly_means_show_empty_months(spark):
    df = daily(spark, [1.0, 3.0], start=dt.date(2024, 1, 31)).union(daily(spark, [10.0], start=dt.date(2024, 4, 2)))
    out = stats.monthly_means(df).orderBy("month_end").collect()
    assert [r.month_end for r in out] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31),
                                          dt.date(2024, 4, 30)]
    assert [r.temperature_air for r in out] == [1.0, 3.0, None, 10.0]


def test_table_profile_of_empty_table(spark):
    out = stats.table_profile(daily(spark, []).limit(0)).collect()
    assert len(out) == 14 and all(r.n_rows == 0 and r.n_columns == 14 for r in out)
    assert out[0].type == "date" and out[3].type == "double"


def test_approx_quantiles_rank_error(spark):
    vals = list(range(1000))
    rows = [(i + 1, "v", "P", float(v)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "id long, ville string, pays string, temperature_air double")
    r = stats.approx_quantiles_by_site(df).first()
    assert r.pays == "p" and r.n == 1000
    for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
        assert abs(got - q * 1000) <= 10
