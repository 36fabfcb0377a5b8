"""Payload, snapshot, archive, text-feed and XML parsing on small built rows."""

from __future__ import annotations

import datetime as dt
import json


from sirocco.sources import archive, power, snapshots, station_text

PAYLOAD_SCHEMA = ("payload_id long, pays string, ville string, grain string, start_date string, end_date string, "
                  "request_url string, fetched_at timestamp, http_status int, error string, "
                  "properties struct<parameter: map<string, map<string, double>>>")


def payloads(spark):
    t = dt.datetime(2024, 1, 10, 6, 0)
    p1 = {"parameter": {"T2M": {"2024010100": 20.0, "2024010101": -999.0},
                        "RH2M": {"2024010100": 50.0, "2024010199": 1.0},
                        "PRECTOT": {"2024010100": 0.5, "2024010101": 0.25}}}
    p2 = {"parameter": {"RH2M": {"2024010100": 50.0}}}
    p3 = {"parameter": {"T2M": {"20240101": 21.0, "20240230": 1.0, "2024010100": 3.0},
                        "PRECTOTCORR": {"20240101": 1.5}, "PRECTOT": {"20240101": 9.0}}}
    rows = [(1, "x", "a", "hourly", "20240101", "20240101", "u1", t, 200, None, p1),
            (2, "x", "a", "hourly", "20240101", "20240101", "u2", t, 200, None, p2),
            (3, "x", "a", "daily", "20240101", "20240101", "u3", t, 200, None, p3),
            (4, "x", "a", "hourly", "20240101", "20240101", "u4", t, 500, "Server Error", None)]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_hourly_flatten_keys_of_t2m_define_rows(spark):
    out = {r.date: r for r in power.power_hourly_flatten(payloads(spark)).collect()}
    assert set(out) == {"2024010100", "2024010101"}  # 2024010199 only in RH2M is lost; no T2M gives no rows
    assert out["2024010100"].RH2M == 50.0 and out["2024010101"].RH2M is None
    assert out["2024010101"].T2M == -999.0
    assert out["2024010100"].PRECTOTCORR == 0.5  # PRECTOT stands in for a missing PRECTOTCORR map
    assert out["2024010100"].WS10M is None


def test_daily_flatten_parses_eight_digit_keys_and_prefers_prectotcorr(spark):
    out = power.power_daily_flatten(payloads(spark)).collect()
    assert [(r.day, r.T2M, r.PRECTOTCORR) for r in out] == [(dt.date(2024, 1, 1), 21.0, 1.5)]


def test_landing_round_trip_and_rewrite(spark, tmp_path):
    landing = str(tmp_path / "landing")
    pay = payloads(spark)
    power.land_raw_payloads(pay, landing)
    power.land_raw_payloads(pay, landing)
    back = power.read_landed_payloads(spark, landing)
    assert back.count() == 4
    row = back.filter("payload_id = 1").first()
    assert json.loads(row.body)["parameter"]["T2M"]["2024010101"] == -999.0
    assert row.provider == "power" and row.fetch_date == dt.date(2024, 1, 10)
    assert back.filter("payload_id = 4").first().body is None


def test_request_plan_window_and_url(spark):
    sites = spark.createDataFrame([(7, "togake", "lofa", 12.0547, -1.6306, None)],
                                  "site_id long, pays string, ville string, lat double, lon double, elevation_m double")
    r = power.request_plan(sites, dt.date(2024, 3, 1), "https://host.invalid").first()
    assert (r.start_date, r.end_date) == ("20240224", "20240225")
    assert "parameters=T2M,RH2M,T2MWET,PRECTOT,WS10M,WD10M,T2MDEW,V10M,PS,QV2M,U10M" in r.url
    assert "longitude=-1.6306" in r.url and "latitude=12.0547" in r.url and "format=json" in r.url
    b = power.request_plan(sites, dt.date(2024, 3, 1), "https://host.invalid", lag_days=8, span_days=75).first()
    assert (dt.datetime.strptime(b.end_date, "%Y%m%d") - dt.datetime.strptime(b.start_date, "%Y%m%d")).days == 75


def test_fetch_payloads_keeps_failures(spark):
    sites = spark.createDataFrame([(1, "p", "a", 1.0, 2.0, None), (2, "p", "b", 3.0, 4.0, None)],
                                  "site_id long, pays string, ville string, lat double, lon double, elevation_m double")
    plan = power.request_plan(sites, dt.date(2024, 3, 1), "https://host.invalid")

    def fetcher(url):
        if "latitude=1.0" in url:
            raise TimeoutError("no answer")
        return 200, '{"parameter": {}}', None

    out = {r.site_id: r for r in power.fetch_payloads(plan, fetcher, concurrency=2).collect()}
    assert out[1].http_status is None and "TimeoutError" in out[1].error
    assert out[2].http_status == 200 and out[2].body


def test_current_weather_flatten_odd_bodies(spark):
    good = json.dumps({"coord": {"lon": 1.5, "lat": 2.5}, "weather": [], "main": {"temp": 273.15, "humidity": 80},
                       "dt": 1700000000, "id": 42, "name": "Nalomi", "sys": {"country": "KZ"}})
    # Made-up message bodies for the test: a truncated one and one with two conditions.
    truncated = good[:40]
    two = json.dumps({"weather": [{"id": 800, "main": "Clear"}, {"id": 500, "main": "Rain"}], "id": 7})
    rows = [(1, "nalomi", dt.datetime(2024, 1, 1), good), (2, "x", dt.datetime(2024, 1, 1), truncated),
            (3, "y", dt.datetime(2024, 1, 1), two)]
    df = spark.createDataFrame(rows, "snapshot_id long, query_city string, received_at timestamp, body string")
    out = {r.snapshot_id: r for r in snapshots.current_weather_flatten(df).collect()}
    assert out[1].body_ok and out[1].temp_c == 0.0 and out[1].condition is None and out[1].city_id == 42
    assert out[1].observed_at == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert not out[2].body_ok and out[2].lon is None and out[2].city_id is None
    assert out[3].condition == "Clear" and out[3].temp_c is None


def test_archive_flatten_null_and_short_lists(spark):
    schema = ("request_id long, pays string, ville string, latitude double, longitude double, "
              "daily struct<time: array<string>, temperature_2m_max: array<double>, temperature_2m_min: array<double>, "
              "precipitation_sum: array<double>, windspeed_10m_max: array<double>, windgusts_10m_max: array<double>, "
              "winddirection_10m_dominant: array<double>, weathercode: array<int>, shortwave_radiation_sum: array<double>, "
              "et0_fao_evapotranspiration: array<double>, cloudcover_max: array<double>>")
    d = {"time": ["2024-01-01", "2024-01-02", "bad"], "temperature_2m_max": [1.0], "temperature_2m_min": None,
         "precipitation_sum": [0.0, None, 2.0], "windspeed_10m_max": None, "windgusts_10m_max": None,
         "winddirection_10m_dominant": None, "weathercode": [3, 99, None], "shortwave_radiation_sum": None,
         "et0_fao_evapotranspiration": None, "cloudcover_max": None}
    df = spark.createDataFrame([(1, "p", "a", 1.0, 2.0, d), (2, "p", "a", 1.0, 2.0, None)], schema)
    out = archive.archive_daily_flatten(df).orderBy("pos").collect()
    assert [(r.pos, r.day, r.temperature_2m_max, r.precipitation_sum, r.weathercode) for r in out] == [
        (1, dt.date(2024, 1, 1), 1.0, 0.0, 3), (2, dt.date(2024, 1, 2), None, None, 99), (3, None, None, 2.0, None)]
    codes = spark.createDataFrame([(3, "overcast", "couvert"), (None, "not reported", None)],
                                  "code int, label_en string, label_fr string")
    rec = {r.pos: r.label for r in archive.recode_weather_codes(archive.archive_daily_flatten(df), codes, "fr").collect()}
    assert rec == {1: "couvert", 2: "unknown", 3: None}


def test_derive_periods_whole_months_clip_to_month_end(spark):
    rows = [(1, dt.date(2024, 1, 31), dt.date(2024, 2, 29)), (2, dt.date(2024, 1, 31), dt.date(2024, 2, 28)),
            (3, dt.date(2024, 3, 15), dt.date(2024, 1, 20)), (4, dt.date(2024, 1, 1), dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "request_id long, start_date date, end_date date")
    out = {r.request_id: r for r in archive.derive_periods(df).collect()}
    assert (out[1].whole_months, out[1].months_crossed, out[1].n_days) == (1, 1, 30)
    assert out[2].whole_months == 0
    assert (out[3].whole_months, out[3].in_order, out[3].n_days, out[3].months_crossed) == (-1, False, -54, -2)
    assert (out[4].start_month, out[4].end_month_last, out[4].n_days) == (dt.date(2024, 1, 1), dt.date(2024, 1, 31), 1)


def test_cast_station_text(spark):
    rows = [(1, "30,51", "1 008,70", "123", "Oui", "[a,b]"), (2, "25.4 °C", "1,007.20", "0", "N", "[]"),
            (3, "x", "n/d", "-", "maybe", "a,b"), (4, None, "1008.1", None, None, None), (5, "-999", "-999", "-999", "1", "[c]")]
    df = spark.createDataFrame(rows, "line_id long, temp_text string, pressure_text string, precip_text string, "
                                     "manual_flag string, tags string")
    out = {r.line_id: r for r in station_text.cast_station_text(df).collect()}
    assert (out[1].temp_c, out[1].pressure_hpa, out[1].precip_mm, out[1].manual, out[1].tags) == (
        30.51, 1008.7, 1.23, True, ["a", "b"])
    assert (out[2].temp_c, out[2].pressure_hpa, out[2].manual, out[2].tags, out[2].bad_columns) == (
        25.4, 1007.2, False, [], [])
    assert out[3].bad_columns == ["temp_c", "pressure_hpa", "precip_mm", "manual", "tags"]
    assert out[4].bad_columns == [] and out[4].temp_c is None
    assert (out[5].temp_c, out[5].pressure_hpa, out[5].precip_mm) == (-999.0, -999.0, -9.99)


def test_normalize_timestamps_formats_and_zones(spark):
    rows = [(1, "2024-03-01 10:00:00", "+01:00"), (2, "01/03/2024 10:00", "-0100"), (3, "2024030110", None),
            (4, "1709287200", "+05:00"), (5, "2024-03-01T10:00:00+02:00", "UTC"), (6, "1 mars 2024 10h30", "GMT"),
            (7, " 29 février 2023 10h00", None), (8, "31/13/2023 10:00", "UTC"), (9, "hier", None),
            (10, "2023023012", None)]
    df = spark.createDataFrame(rows, "line_id long, observed_text string, zone string")
    out = {r.line_id: r.observed_at for r in station_text.normalize_timestamps(df).collect()}
    assert out[1] == dt.datetime(2024, 3, 1, 9, 0)
    assert out[2] == dt.datetime(2024, 3, 1, 11, 0)
    assert out[3] == dt.datetime(2024, 3, 1, 10, 0)
    assert out[4] == dt.datetime(2024, 3, 1, 10, 0)
    assert out[5] == dt.datetime(2024, 3, 1, 8, 0)
    assert out[6] == dt.datetime(2024, 3, 1, 10, 30)
    assert out[7] is None and out[8] is None and out[9] is None and out[10] is None


def test_station_names_match_unique_sites_only(spark):
    sites = spark.createDataFrame([(1, "kazérô", "zéko-rô", 0.0, 0.0, None), (2, "togake", "lofa", 0.0, 0.0, None),
                                   (3, "gadio", "lofa", 0.0, 0.0, None)],
                                  "site_id long, pays string, ville string, lat double, lon double, elevation_m double")
    # Made-up spellings of the same station: upper case, a decomposed accent, a tab and a no-break space.
    feed = spark.createDataFrame([(1, "  ZÉKO RÔ\t"), (2, "zéko rô"), (3, "Lofa"), (4, "nowhere")],
                                 "line_id long, station string")
    out = {r.station: r for r in station_text.normalize_station_names(feed, sites).collect()}
    assert out["  ZÉKO RÔ\t"].station_key == "zeko ro" and out["  ZÉKO RÔ\t"].site_id == 1
    assert out["zéko rô"].site_id == 1
    assert (out["Lofa"].n_candidates, out["Lofa"].site_id) == (2, None)
    assert (out["nowhere"].n_candidates, out["nowhere"].site_id) == (0, None)


def test_snapshot_site_match_ignores_case_accents_and_spacing(spark):
    sites = spark.createDataFrame([(9, "degouta", "tomitoko-de", 0.0, 0.0, None)],
                                  "site_id long, pays string, ville string, lat double, lon double, elevation_m double")
    snaps = spark.createDataFrame([(1, "Tomitoko De", dt.datetime(2024, 1, 1), "{}"),
                                   (2, "elsewhere", dt.datetime(2024, 1, 1), "{}")],
                                  "snapshot_id long, query_city string, received_at timestamp, body string")
    out = {r.snapshot_id: r for r in snapshots.snapshot_site_match(snaps, sites).collect()}
    assert (out[1].site_id, out[1].n_candidates) == (9, 1)
    assert (out[2].site_id, out[2].n_candidates) == (None, 0)
