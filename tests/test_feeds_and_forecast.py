"""One temperature from many feeds, and short forecasts, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from sirocco.io import read_table
from sirocco.operators.forecast import temperature_forecast
from sirocco.operators.series import first_available_hours

UTC = dt.timezone.utc


def test_first_feed_with_a_reading_wins(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 5, 1, hour, minute, tzinfo=UTC)
    feed = lambda rows: spark.createDataFrame(rows, "site_id long, at timestamp, temp_c double")
    first = feed([(1, at(0), 10.0), (1, at(0), 10.0), (1, at(1), -999.0), (1, at(2), math.nan), (None, at(0), 3.0), (1, None, 3.0)])
    second = feed([(1, at(0, 30), 12.0), (1, at(0, 59), 13.0), (1, at(0, 59), 13.0), (1, at(1, 5), 7.0), (2, at(1), None)])
    found = {(r.site_id, r.hour.astimezone(UTC).hour): tuple(r)[2:] for r in first_available_hours({"a": first, "b": second}).collect()}
    assert found == {(1, 0): (10.0, "a", 2, 2.5), (1, 1): (7.0, "b", 1, 0.0)}
    assert first_available_hours({"a": first.limit(0), "b": second.limit(0)}).isEmpty()


DAYS = "pays string, ville string, date date, temperature_air double"


def test_forecast_days_and_odd_sites(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [("a", "x", day(n), 10.0 + n % 3) for n in range(30) if n != 28] + [("a", "x", day(0), 10.0), ("a", "x", day(31), None)]
    rows += [("a", "short", day(n), 5.0) for n in range(3)] + [("a", "gap", day(0), 4.0), ("a", "gap", day(40), 6.0)]
    rows += [("a", "none", day(1), math.nan)]
    found = defaultdict(dict)
    for r in temperature_forecast(spark.createDataFrame(rows, DAYS)).collect():
        found[r.ville][r.date] = (r.kind, r.actual, r.forecast)
    assert set(found) == {"x", "gap"}
    assert [(d, *v[:2]) for d, v in sorted(found["x"].items())] == [
        (day(27), "test", 10.0), (day(28), "test", None), (day(29), "test", 12.0), *[(day(n), "future", None) for n in (30, 31, 32)]]
    assert [v for _, v in sorted(found["gap"].items())] == [
        ("test", None, 4.0), ("test", None, 4.0), ("test", 6.0, 4.0), *[("future", None, 6.0)] * 3]
    assert temperature_forecast(spark.createDataFrame([], DAYS)).isEmpty()


def test_test_forecasts_see_earlier_days_only(spark):
    rows = [("a", "x", dt.date(2024, 1, 1) + dt.timedelta(n), 10.0 + n * 7 % 5) for n in range(40)]
    changed = [(*r[:3], r[3] + (50 if n >= 37 else 0)) for n, r in enumerate(rows)]
    first, second = ([r.forecast for r in temperature_forecast(spark.createDataFrame(x, DAYS)).where("kind = 'test'").orderBy("date").collect()]
                     for x in (rows, changed))
    assert first == second


def test_forecasts_beat_repeating_the_latest_day(spark, data_dir):
    days = read_table(spark, os.path.join(data_dir, "sf0.1"), "daily_series")
    known = defaultdict(dict)
    for r in days.where("temperature_air is not null and not isnan(temperature_air)").groupBy("pays", "ville", "date").avg("temperature_air").collect():
        known[r.pays, r.ville][r.date] = r[3]
    tests = [r for r in temperature_forecast(days).collect() if r.kind == "test" and r.actual is not None]
    start = {site: max(own) - dt.timedelta(2) for site, own in known.items()}
    latest = {site: own[max(d for d in own if d < start[site])] for site, own in known.items() if min(own) < start[site]}
    error = sum(abs(r.forecast - r.actual) for r in tests)
    assert error < 0.95 * sum(abs(latest[r.pays, r.ville] - r.actual) for r in tests)
