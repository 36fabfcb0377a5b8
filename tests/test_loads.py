"""Laws of the jobs that fetch, reload, merge and extend tables, on rows made up here and on the small tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from sirocco.io import read_table, work_dir
from sirocco.operators import clean, series, stats, tables
from sirocco.plans import jobs, runs
from sirocco.schemas import MEASURES, RAW_CODES, RAW_HOURLY_SCHEMA, STORED_SCHEMA
from sirocco.sources import power

SITES = "site_id long, pays string, ville string, lat double, lon double, elevation_m double"


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


def answer(hours, **changed):
    """A made-up service answer with the value 5.5 everywhere but in ``changed`` parameters."""
    parameters = {c: dict.fromkeys(hours, 5.5) for c in RAW_CODES} | changed
    return json.dumps({"properties": {"parameter": {c: v for c, v in parameters.items() if v is not None}}})


def test_daily_run_lands_failures_and_adds_each_site_hour_once(spark):
    sites = spark.createDataFrame([(i, "Pays", f"v{i}", float(i), 0.0, None) for i in range(1, 6)], SITES)
    requests = power.request_plan(sites, dt.date(2024, 3, 6), "https://host.invalid")
    hours = [f"20240229{h:02d}" for h in range(24)]
    bodies = {1: answer(hours, PRECTOTCORR=None, PRECTOT=dict.fromkeys(hours, 7.0)), 2: answer(hours)[:-9],
              3: answer(hours, PS={**dict.fromkeys(hours, 1), hours[0]: "1", hours[1]: None, hours[2]: True}, QV2M=[1])}

    def fetcher(url):
        site = int(float(url.split("latitude=")[1].split("&")[0]))
        if site == 5:
            raise TimeoutError("no answer")
        return (503, "try later", None) if site == 4 else (200, bodies[site], None)

    out, stored = work_dir(spark, "test-pull"), spark.createDataFrame([], STORED_SCHEMA)
    added = jobs.hourly_pull_load(spark, requests, stored, out, fetcher)
    # The third site lacks a measure, so all its rows are incomplete.
    assert [(r.id, r.ville, r.pays, r.heure, r.precipitations_corrigees) for r in added.orderBy("id").collect()] == [
        (h + 1, "v1", "Pays", f"{h:02d}:00:00", 7.0) for h in range(24)]
    landed = {r.site_id: r for r in spark.read.json(out + "/answers").collect()}
    assert landed[5].error == "TimeoutError: no answer" and landed[4].error == "HTTP status 503" and landed[4].body == "try later"
    assert {i for i, r in landed.items() if r.ok} == {1, 2, 3} and landed[2].body == bodies[2]
    assert jobs.hourly_pull_load(spark, requests, stored, out, fetcher).count() == 0
    failing = jobs.hourly_pull_load(spark, requests, stored, out + "-2", lambda url: (500, None, None))
    assert failing.count() == 0 and failing.columns == STORED_SCHEMA.names
    payloads = power.payloads_from_answers(spark.read.schema(power.FETCH_SCHEMA).json(out + "/answers").where("site_id = 3"))
    rows = {r.date: r for r in power.hourly_from_payloads(payloads).collect()}
    assert [rows[h].PS for h in hours[:4]] == [None, None, None, 1.0] and rows[hours[0]].QV2M is None


def test_recorded_answers_prefer_a_readable_one(spark):
    requests = spark.createDataFrame([(i, "a", "b") for i in (1, 2, 3)], "site_id long, start_date string, end_date string")
    answers = [(1, 1, "a", "b", 404, "{}"), (2, 1, "a", "b", 200, "{"), (3, 1, "a", "b", 200, "{}"), (4, 1, "a", "b", 200, '{"x":1}'),
               (5, 2, "a", "b", 429, None), (6, 2, "a", "b", 404, "{}")]
    answers = spark.createDataFrame(answers, "response_id long, site_id long, start_date string, end_date string, http_status int, body string")
    found = {r.site_id: (r.answer_status, r.answer_body) for r in power.with_recorded_answers(requests, answers).collect()}
    assert found == {1: (200, "{}"), 2: (429, None), 3: (None, None)}
    with pytest.raises(LookupError):
        power.replay(None, None)


def test_reload_replaces_the_table_and_empties_it(spark, base):
    database = "test_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_dir(spark, 'test-reload')}'")
    raw, sites, name = read_table(spark, base, "hourly_raw"), read_table(spark, base, "weather_sites"), database + ".meteo_data"
    first = sorted(map(tuple, jobs.hourly_table_reload(raw, sites, name).collect()))
    assert first and [r[0] for r in first] == list(range(1, len(first) + 1))
    assert sorted(map(tuple, jobs.hourly_table_reload(raw.repartition(7), sites, name).collect())) == first
    empty = jobs.hourly_table_reload(spark.createDataFrame([], RAW_HOURLY_SCHEMA), sites, name)
    assert empty.count() == 0 and empty.columns == STORED_SCHEMA.names


def reading(temperature, site="v", hour="00:00:00", **columns):
    return {"ville": site, "pays": "P", **dict.fromkeys(MEASURES, 1.0), "temperature_air": temperature,
            "date": dt.date(2024, 1, 1), "heure": hour, **columns}


@pytest.mark.parametrize(("update", "insert", "expected", "counts"), [
    (tables.REPAIR_FILLS, None, {1: 20.0, 2: 3.0, 3: -999.0, 4: 8.0, 5: -999.0}, (1, 0)),
    (None, "delivered.temperature_air > 0", {1: -999.0, 2: 3.0, 3: -999.0, 4: 8.0, 5: -999.0, 6: 30.0}, (0, 1)),
    ("stored.pression > delivered.pression", "true", {1: -999.0, 2: 3.0, 3: -999.0, 4: 9.0, 5: -999.0, 6: -5.0, 7: 30.0}, (1, 2)),
    (None, None, {1: -999.0, 2: 3.0, 3: -999.0, 4: 8.0, 5: -999.0}, (0, 0)),
])
def test_merge_branches_have_their_own_conditions(spark, update, insert, expected, counts):
    old = [reading(-999.0, "a"), reading(3.0, "a", pays="p"), reading(-999.0, "b"), reading(8.0, "c", pression=2.0), reading(-999.0, "d")]
    new = [reading(20.0, "a"), reading(-999.0, "b"), reading(9.0, "c"), reading(None, "d", pression=None),
           reading(-5.0, "e"), reading(30.0, "f")]
    stored = spark.createDataFrame([{"id": i, **r} for i, r in enumerate(old, 1)], STORED_SCHEMA)
    delivered = tables.with_site_hour_key(spark.createDataFrame(new, STORED_SCHEMA).drop("id"))
    merged, found = tables.write_merged(tables.merge(stored, delivered, update, insert), work_dir(spark, "test-merge"))
    assert {r.id: r.temperature_air for r in merged.collect()} == expected
    assert (found["updated"], found["inserted"]) == counts


def test_star_grows_by_new_observations_only(spark, base):
    stored, out = read_table(spark, base, "meteo_data"), work_dir(spark, "test-star-append")
    jobs.conformed_star(spark, stored, out)
    rows = clean.clean_observations(read_table(spark, base, "hourly_raw"))
    new = jobs.append_missing(spark, stored, rows, out + "/meteo_data")
    before = spark.read.parquet(out + "/dim_temps").count()
    added = jobs.star_append(spark, new, out)
    assert added.count() == new.count() > 0 and spark.read.parquet(out + "/dim_temps").count() > before
    assert jobs.star_append(spark, new, out).count() == 0
    assert all(r.violations == 0 for r in spark.read.parquet(out + "/_integrity").collect())
    parts = [spark.read.parquet(f"{out}/{n}") for n in ("meteo_fait", "dim_location", "dim_temps", "dim_temperature_humide")]
    direct = stats.climate_by_city_month(stored.unionByName(new.select(stored.columns)))
    rounded = lambda df: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rounded(stats.climate_from_star(*parts)) == rounded(direct)


def test_refill_plan_with_repeats_and_days_without_rows(spark):
    hours = [f"{h:02d}:00:00" for h in range(24)]
    day = lambda d, n: [{"id": 0, **reading(1.0, hour=h, date=dt.date(2024, 1, d), pays=p)} for h in hours[:n] for p in ("P", "p")]
    stored = spark.createDataFrame(day(1, 24) + day(2, 20) + day(5, 24) + day(6, 23), STORED_SCHEMA)
    sites = spark.createDataFrame([(7, "p", "v", 0.0, 0.0, None), (8, "p", "none", 0.0, 0.0, None)], SITES)
    assert sorted(map(tuple, series.gap_refill_plan(sites, stored).collect())) == [
        (7, "p", "v", "20240102", "20240104", 3, 52), (7, "p", "v", "20240106", "20240106", 1, 1)]


def test_union_of_no_batches_is_empty(spark):
    empty = spark.createDataFrame([], RAW_HOURLY_SCHEMA)
    assert tables.union_batches([], empty).collect() == [] and tables.union_batches([], empty).schema == RAW_HOURLY_SCHEMA


def test_backfill_requests_cover_the_window_month_by_month(spark, base):
    sites = read_table(spark, base, "weather_sites").count()
    found = runs.request_plan_backfill(spark, base).groupBy("start_date", "end_date").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, found.collect())) == [(a, b, sites) for a, b in (
        ("20241009", "20241031"), ("20241101", "20241130"), ("20241201", "20241223"))]


def test_hourly_series_fills_short_gaps_in_one_pass_over_a_site(spark):
    start, rnd = dt.datetime(2024, 2, 27), random.Random(5)
    hours = [0, *[h for h in range(1, 400) if rnd.random() < 0.5 and not 100 < h < 140]]
    reading = lambda: rnd.choice([None, float("nan"), -999.0, *[round(rnd.uniform(-5, 30), 1) for _ in range(3)]])
    held = {h: [reading() for _ in series.SERIES_MEASURES] for h in hours}
    rows = [("p", "v", (start + dt.timedelta(hours=h)).date(), f"{(h % 24):02d}:00:00", *v) for h, v in held.items()]
    columns = "pays string, ville string, date date, heure string, " + ", ".join(f"{m} double" for m in series.SERIES_MEASURES)
    found = series.complete_hourly_series(spark.createDataFrame(rows, columns))
    expected = []
    for h in range(hours[-1] + 1):
        values, filled = [], 0
        for m in range(len(series.SERIES_MEASURES)):
            known = {k: v[m] for k, v in held.items() if v[m] is not None and v[m] == v[m] and v[m] != -999}
            value = known.get(h)
            a, b = max((k for k in known if k < h), default=None), min((k for k in known if k > h), default=None)
            if value is None and None not in (a, b) and b - a - 1 <= 6:
                value, filled = known[a] + (known[b] - known[a]) * (h - a) / (b - a), filled + 1
            values.append(value)
        at = start + dt.timedelta(hours=h)
        expected.append(("p", "v", at.date(), f"{at:%H}:00:00", *values, h in held, filled))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[2:4]) == expected
    # A frame that ends with the site's last row is computed anew for every row, in time quadratic in a site's hours.
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower().replace(" ", "").replace("$", "")
