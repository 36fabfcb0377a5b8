"""Time keys, missing values, fill values, renaming and quarantine on small built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sirocco.operators import clean
from sirocco.schemas import LOAD_COLUMNS, RAW_CODES, RAW_HOURLY_SCHEMA

NAN = float("nan")


def raw_rows(spark, rows):
    """Rows of (date, ville, pays, T2M, RH2M, T2MWET); other measures 1.0, ingested_at fixed."""
    ts = dt.datetime(2024, 3, 1, 12, 0)
    full = []
    for d, v, p, t2m, rh, wet in rows:
        vals = {c: 1.0 for c in RAW_CODES}
        vals.update(T2M=t2m, RH2M=rh, T2MWET=wet)
        full.append((d, v, p, *[vals[c] for c in RAW_CODES], ts))
    return spark.createDataFrame(full, RAW_HOURLY_SCHEMA)


def test_split_date_hour_valid_and_invalid_keys(spark):
    df = raw_rows(spark, [("2024022923", "a", "x", 1.0, 50.0, 10.0), ("20240229", "a", "x", 1.0, 50.0, 10.0),
                          ("2024022924", "a", "x", 1.0, 50.0, 10.0), ("2023023012", "a", "x", 1.0, 50.0, 10.0),
                          ("20240229xx", "a", "x", 1.0, 50.0, 10.0), ("202402290", "a", "x", 1.0, 50.0, 10.0)])
    out = {r.time_key: r for r in clean.split_date_hour(df).collect()}
    good = out["2024022923"]
    assert good.date == dt.date(2024, 2, 29) and good.heure == "23:00:00"
    assert good.ts == dt.datetime(2024, 2, 29, 23, 0)
    for bad in ["20240229", "2024022924", "2023023012", "20240229xx", "202402290"]:
        assert out[bad].date is None and out[bad].heure is None and out[bad].ts is None
    assert clean.split_date_hour(df).columns[0] == "time_key"
    assert clean.split_date_hour(df).columns[-3:] == ["date", "heure", "ts"]


def test_drop_incomplete_treats_nan_as_missing_but_keeps_fill_values(spark):
    df = raw_rows(spark, [("2024010100", "a", "x", NAN, 50.0, 10.0), ("2024010101", "a", "x", None, 50.0, 10.0),
                          ("2024010102", "a", "x", -999.0, 50.0, 10.0)])
    kept = clean.drop_incomplete(df).collect()
    assert [r.date for r in kept] == ["2024010102"]
    assert clean.drop_incomplete(df, subset=["RH2M"]).count() == 3


def test_filter_valid_range_bounds(spark):
    df = raw_rows(spark, [("2024010100", "a", "x", 1.0, -30.0, -30.0), ("2024010101", "a", "x", 1.0, -30.01, 5.0),
                          ("2024010102", "a", "x", 1.0, NAN, 5.0), ("2024010103", "a", "x", 1.0, None, 5.0),
                          ("2024010104", "a", "x", -999.0, 40.0, 5.0)])
    assert sorted(r.date for r in clean.filter_valid_range(df).collect()) == ["2024010100", "2024010104"]
    assert clean.filter_valid_range(df, {"T2M": (-30.0, 60.0)}).count() == 1


def test_clean_observations_dedupes_exact_rows_only(spark):
    df = raw_rows(spark, [("2024010100", "a", "x", 1.0, 50.0, 10.0), ("2024010100", "a", "x", 1.0, 50.0, 10.0),
                          ("2024010100", "a", "x", 2.0, 50.0, 10.0), ("2024010100", "a", "X", 1.0, 50.0, 10.0),
                          ("20240101", "a", "x", 1.0, 50.0, 10.0), ("2024010101", "a", "x", -999.0, 50.0, 10.0)])
    out = clean.clean_observations(df)
    assert out.columns == LOAD_COLUMNS
    rows = out.collect()
    assert len(rows) == 4  # two readings of one site-hour, a case variant, a -999 air temperature
    assert any(r.temperature_air == -999.0 for r in rows)


def test_conform_schema_fails_naming_missing_column(spark):
    df = clean.rename_measures(clean.split_date_hour(raw_rows(spark, [("2024010100", "a", "x", 1.0, 1.0, 1.0)])))
    with pytest.raises(ValueError, match="pression"):
        clean.conform_schema(df.drop("pression"))
    assert clean.conform_schema(df).columns == LOAD_COLUMNS


def test_quarantine_first_failed_rule_and_totals(spark):
    sites = spark.createDataFrame([(1, "kazérô", "nalomi", 1.0, 2.0, None)],
                                  "site_id long, pays string, ville string, lat double, lon double, elevation_m double")
    df = raw_rows(spark, [("2024010100", "nalomi", "KAZÉRÔ", 1.0, 50.0, 10.0),
                          ("2024013200", "nowhere", "x", None, 50.0, 10.0),
                          ("2024010100", "nowhere", "x", None, 50.0, 10.0),
                          ("2024010100", "nalomi", "kazérô", None, -40.0, 10.0),
                          ("2024010100", "nalomi", "kazérô", 1.0, -40.0, 10.0)])
    tagged = clean.quarantine_rows(df, sites)
    codes = [r.error_code for r in tagged.collect()]
    assert sorted(codes, key=str) == sorted([None, "BAD_KEY", "UNKNOWN_SITE", "MISSING", "OUT_OF_RANGE"], key=str)
    assert tagged.count() == df.count()
    assert tagged.filter(F.col("error_code").isNull()).filter(F.col("error_message").isNotNull()).count() == 0


def test_revised_readings_counts_distinct_versions(spark):
    df = raw_rows(spark, [("2024010100", "a", "x", 1.0, 50.0, 10.0), ("2024010100", "a", "X", 1.0, 50.0, 10.0),
                          ("2024010100", "a", "x", 3.0, 52.0, 10.0), ("2024010101", "a", "x", 1.0, 50.0, 10.0)])
    out = clean.revised_readings(clean.clean_observations(df)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.pays, r.n_versions, r.t_min, r.t_max, r.rh_min, r.rh_max) == ("x", 2, 1.0, 3.0, 50.0, 52.0)
    assert not math.isnan(r.t_min)
