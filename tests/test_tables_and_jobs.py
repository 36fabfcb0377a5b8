"""Ids, inserts, merges, the star, the load jobs and their laws, over the small and odd tables."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirocco.io import read_table, work_dir
from sirocco.operators import clean, star, stats, tables
from sirocco.plans import jobs, runs
from sirocco.plans.runs import new_database
from sirocco.plans.sql import EXACT_SITE_HOURS_SQL
from sirocco.schemas import DAILY_SCHEMA, MEASURES, STORED_COLUMNS
from tests.compare import assert_same_rows, duckdb_views


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_assign_ids_consecutive_and_partition_independent(spark, base):
    rows = clean.clean_observations(read_table(spark, base, "hourly_raw"))
    order = ["date", "heure", "pays", "ville", *MEASURES]
    a = tables.assign_ids(rows, order, start=100, step=2)
    b = tables.assign_ids(rows.repartition(5), order, start=100, step=2)
    ids = sorted(r.id for r in a.collect())
    assert ids == list(range(100, 100 + 2 * len(ids), 2))
    key = ["id", *rows.columns]
    assert sorted(tuple(r) for r in a.select(*key).collect()) == sorted(tuple(r) for r in b.select(*key).collect())
    first = a.orderBy("id").first()
    smallest = rows.orderBy(*order).first()
    assert (first.date, first.heure, first.pays, first.ville) == (smallest.date, smallest.heure, smallest.pays,
                                                                 smallest.ville)


def test_scheduled_load_rerun_inserts_nothing(spark, base):
    out = work_dir(spark, "test-load")
    pay, sites, stored = (read_table(spark, base, n) for n in ("power_payloads", "weather_sites", "meteo_data"))
    first = jobs.scheduled_hourly_load(spark, pay, sites, stored, out)
    n1 = first.count()
    keys = first.select(F.lower("pays"), "ville", "date", "heure")
    assert keys.distinct().count() == n1
    if n1:
        mx = stored.agg(F.max("id")).first()[0] or 0
        assert sorted(r.id for r in first.collect()) == list(range(mx + 1, mx + 1 + n1))
        catalogue = {r.pays for r in sites.collect()}
        assert {r.pays for r in first.collect()} <= catalogue
    again = jobs.scheduled_hourly_load(spark, pay, sites, stored, out)
    assert again.count() == 0
    assert spark.read.parquet(out + "/quarantine").filter(F.col("error_code").isNull()).count() == 0


def test_stopped_load_ends_as_an_undisturbed_one(spark, base, monkeypatch):
    pay, sites, stored = (read_table(spark, base, n) for n in ("power_payloads", "weather_sites", "meteo_data"))
    middle = pay.approxQuantile("payload_id", [0.5], 0.0)[0]
    early = pay.filter(F.col("payload_id") <= middle)
    clear, stopped = work_dir(spark, "test-load"), work_dir(spark, "test-load")

    def fail(*_):
        raise RuntimeError("stopped for the test")

    for out in (clear, stopped):
        if out == stopped:
            with monkeypatch.context() as m:
                m.setattr(tables, "insert_missing", fail)
                with pytest.raises(RuntimeError, match="stopped for the test"):
                    jobs.scheduled_hourly_load(spark, early, sites, stored, out)
        jobs.scheduled_hourly_load(spark, pay if out == stopped else early, sites, stored, out)
        jobs.scheduled_hourly_load(spark, pay, sites, stored, out)
        assert jobs.scheduled_hourly_load(spark, pay, sites, stored, out).count() == 0
    for table in ("meteo_data", "quarantine", "audit"):
        one, other = (sorted(map(repr, spark.read.parquet(f"{out}/{table}").collect())) for out in (clear, stopped))
        assert one == other, table


def test_appending_the_same_rows_again_adds_nothing(spark, base):
    stored, rows = read_table(spark, base, "meteo_data"), clean.clean_observations(read_table(spark, base, "hourly_raw"))
    store = work_dir(spark, "test-append") + "/meteo_data"
    first = jobs.append_missing(spark, stored, rows, store).count()
    assert first > 0
    assert jobs.append_missing(spark, stored, rows, store).count() == 0
    assert spark.read.parquet(store).count() == first


def test_star_integrity_and_conformed_aggregates(spark, base):
    obs = read_table(spark, base, "meteo_data")
    written = jobs.star_load(spark, obs, new_database(spark, "test-star"))
    assert written["meteo_fait"].count() == obs.count()
    assert all(r.violations == 0 for r in written["_integrity"].collect())
    direct = stats.climate_by_city_month(obs)
    via_star = stats.climate_from_star(written["meteo_fait"], written["dim_location"], written["dim_temps"],
                                       written["dim_temperature_humide"])
    a, b = sorted(map(tuple, direct.collect())), sorted(map(tuple, via_star.collect()))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5] and np.allclose(x[5:], y[5:])
    conformed = jobs.conformed_star(spark, obs, work_dir(spark, "test-conformed"))
    assert all(r.violations == 0 for r in conformed["_integrity"].collect())
    assert conformed["meteo_fait"].count() == obs.count()
    assert conformed["dim_location"].count() == obs.select(F.lower("pays"), "ville").distinct().count()


def test_fact_looks_up_stored_dimensions_without_a_shuffle(spark, data_dir):
    obs, database = read_table(spark, os.path.join(data_dir, "sf0.001"), "meteo_data"), new_database(spark, "test-lookup")
    first = {name: table.count() for name, table in jobs.star_load(spark, obs, database, buckets=4).items()}
    again = jobs.star_load(spark, obs, database, buckets=4)
    assert {name: table.count() for name, table in again.items()} == first
    obs.repartition(4, "id").write.bucketBy(4, "id").sortBy("id").saveAsTable(f"{database}.observations")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.fact_lookup_join(spark.table(f"{database}.observations"), again)
        assert "Exchange" not in fact._jdf.queryExecution().executedPlan().toString()
        assert fact.exceptAll(again["meteo_fait"]).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    least = obs.agg(F.min("id")).first()[0]
    lacking = {**again, "dim_temps": again["dim_temps"].where(F.col("id") != least)}
    assert star.fact_lookup_join(obs, lacking).count() == obs.count() - 1


def test_integrity_check_finds_orphans_and_duplicates(spark):
    dims = {"dim_location": spark.createDataFrame([(1, "p", "v"), (1, "p", "w")], "id long, pays string, ville string"),
            "dim_temps": spark.createDataFrame([(1, None)], "id long, date_key int"),
            "dim_temperature_humide": spark.createDataFrame([(1, 2.0)], "id long, temperature_humide double")}
    fact = spark.createDataFrame([(1, 1, 1), (2, None, 1)], "temps_id long, temperature_humide_id long, location_id long")
    out = {(r.check, r.table, r.column): r.violations for r in star.integrity_check(dims, fact).collect()}
    assert out[("pk_duplicates", "dim_location", "id")] == 1
    assert out[("not_null", "dim_temps", "date_key")] == 1
    assert out[("orphans", "meteo_fait", "temps_id")] == 1
    assert out[("orphans", "meteo_fait", "temperature_humide_id")] == 0


def test_merge_updates_and_inserts(spark, base):
    stored = read_table(spark, base, "meteo_data")
    latest = tables.latest_per_site_hour(clean.clean_with_arrival(read_table(spark, base, "hourly_raw")))
    merged, counts = tables.write_merged(tables.merge(stored, latest), work_dir(spark, "test-merge"))
    assert merged.count() == stored.count() + counts["inserted"]
    assert merged.select("id").distinct().count() == merged.count()
    assert merged.columns == STORED_COLUMNS


def test_delete_by_key_removes_whole_site_days(spark, base):
    stored = read_table(spark, base, "meteo_data")
    keys = tables.fill_value_days(stored)
    kept = tables.delete_by_key(stored, keys.union(keys))
    assert kept.filter(F.col("temperature_air") == -999).count() == 0
    assert kept.count() + stored.join(keys.withColumnRenamed("pays", "_p"),
                                      (F.lower(stored.pays) == F.lower(F.col("_p"))) & (stored.ville == keys.ville)
                                      & (stored.date == keys.date), "left_semi").count() == stored.count()


def test_backfill_round_trip_equals_direct_cleaning(spark, base):
    raw = read_table(spark, base, "hourly_raw")
    as_of = dt.date(2024, 6, 30)
    got = jobs.hourly_backfill_csv(spark, raw, work_dir(spark, "test-backfill") + "/csv", as_of)
    end = as_of - dt.timedelta(days=8)
    day = F.try_to_date(F.substring("date", 1, 8), "yyyyMMdd")
    direct = clean.clean_observations(raw.filter(day.between(F.lit(end - dt.timedelta(days=75)), F.lit(end))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))


def test_daily_csv_load_keeps_values_and_nulls(spark, base, tmp_path):
    daily = read_table(spark, base, "daily_series")
    csv = str(tmp_path / "daily_csv")
    daily.write.option("header", True).csv(csv)
    table = jobs.daily_csv_load(spark, csv, str(tmp_path / "db"))
    assert sorted(r.id for r in table.collect()) == list(range(1, daily.count() + 1))
    cols = DAILY_SCHEMA.names

    def canon(rows):
        return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in rows), key=repr)

    assert canon(table.select(*cols).collect()) == canon(daily.select(*cols).collect())
    docs = spark.read.json(str(tmp_path / "db" / "documents"))
    assert docs.count() == daily.count()


def test_humidity_regression_job_laws(spark, data_dir):
    daily = read_table(spark, os.path.join(data_dir, "sf0.01"), "daily_series")
    out = jobs.humidity_regression_job(spark, daily, work_dir(spark, "test-regression")).first()
    nan_free = daily.filter(~F.exists(F.array(*[F.isnan(c) for c in DAILY_SCHEMA.names[3:]]), lambda x: x)).dropna()
    kept = nan_free.count()
    assert out.n_train + out.n_test == kept
    assert 0.15 <= out.n_test / kept <= 0.25
    assert np.isclose(out.rmse, np.sqrt(out.mse))


def test_approx_site_hours_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.pays: r for r in runs.approx_site_hours(spark, folder).collect()}
    exact = {r[0]: r for r in duckdb_views(folder).sql(EXACT_SITE_HOURS_SQL).fetchall()}
    assert set(got) == set(exact)
    for p, (_, n_rows, n_exact) in exact.items():
        assert got[p].n_rows == n_rows
        if n_exact < 1000:
            assert got[p].n_site_hours == n_exact
        assert abs(got[p].n_site_hours - n_exact) <= 0.05 * n_exact


def test_load_audit_stages_sum_to_read(spark, base):
    out = {r.stage: r.n for r in jobs.load_audit(read_table(spark, base, "hourly_raw"),
                                                 read_table(spark, base, "weather_sites"),
                                                 read_table(spark, base, "meteo_data")).collect()}
    assert out["read"] == sum(v for k, v in out.items() if k != "read")
    assert out["inserted"] == runs.insert_missing(spark, base).count()


def test_unknown_countries_are_reported(spark, base):
    sites = read_table(spark, base, "weather_sites")
    country = sites.first().pays
    chosen, unknown = tables.select_sites(sites, [f" {country.upper()} ", country, "Atlantis"])
    assert chosen.count() == sites.filter(F.lower("pays") == country.lower()).count()
    assert [r.requested for r in unknown.collect()] == ["Atlantis"]
    assert tables.select_sites(sites, [])[0].count() == 0


def test_preview_and_filter_into(spark, base):
    obs = read_table(spark, base, "meteo_data")
    assert stats.preview(obs, n=3).count() == min(3, obs.count())
    target = work_dir(spark, "test-filter")
    picked = tables.filter_any(obs)
    picked.write.mode("append").parquet(target)
    picked.write.mode("append").parquet(target)
    assert spark.read.parquet(target).count() == 2 * picked.count()
