"""Wind roses, hot spells, table aggregation and snapshot parsing on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sirocco.operators import stats, tables
from sirocco.sources.snapshots import current_weather_flatten

DAY = dt.date(2024, 1, 30)


def test_wind_rose_sectors_and_repeated_hours(spark):
    rows = [(1, "A", "x", DAY, "00:00:00", 348.75, 2.0), (2, "a", "x", DAY, "00:00:00", 90.0, 9.0),
            (3, "A", "x", DAY, "01:00:00", 11.24, 4.0), (4, "A", "x", DAY, "02:00:00", 11.25, 1.0),
            (5, "A", "x", DAY, "03:00:00", 361.0, 1.0), (6, "A", "x", DAY, "04:00:00", 5.0, float("nan"))]
    obs = spark.createDataFrame(rows, "id long, pays string, ville string, date date, heure string, direction_vent double, "
                                      "intensite_vent double")
    found = {r.sector: (r.n_hours, r.share, r.speed_mean, r.speed_max) for r in stats.wind_rose(obs).collect()}
    assert found == {0: (2, 2 / 3, 3.0, 4.0), 1: (1, 1 / 3, 1.0, 1.0)}


def test_heat_spells_cross_months_and_end_at_gaps(spark):
    days = [(0, 31.0), (1, 30.0), (1, 35.0), (2, 35.0), (2, float("nan")), (4, 40.0), (5, 40.0), (6, 29.9), (7, None)]
    daily = spark.createDataFrame([("A", "x", DAY + dt.timedelta(d), t) for d, t in days],
                                  "pays string, ville string, date date, temperature_air double")
    (spell,) = stats.heat_spells(daily).collect()
    assert tuple(spell) == ("A", "x", DAY, dt.date(2024, 2, 1), 3, 35.0, dt.date(2024, 1, 31))


def test_tables_are_appended_or_overwritten(spark, tmp_path):
    rows = spark.createDataFrame([(DAY, "x", -999.0, 1.0, 2.0), (DAY, "y", 4.0, 3.0, float("nan"))],
                                 "date date, ville string, temperature_air double, intensite_vent double, "
                                 "precipitations_corrigees double")
    for mode, n in (("overwrite", 1), ("append", 2), ("overwrite", 1)):
        table = stats.aggregate_into(rows, f"{tmp_path}/a", mode=mode)
        assert [tuple(r) for r in table.collect()] == [(DAY, 2, 2, 4.0, 3.0, 2.0)] * n
        assert tables.filter_into(rows, f"{tmp_path}/f", ["intensite_vent > 2"], mode).count() == n
    with pytest.raises(ValueError, match="mode"):
        tables.write_table(rows, f"{tmp_path}/x", "replace")


def test_each_field_of_a_message_is_read_on_its_own(spark):
    bodies = ['{"cod":"404","main":{"pressure":1013.2,"humidity":"x"}}', "[1]", '{"a":', None, "{}"]
    frame = spark.createDataFrame([(i, "c", dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
                                  "snapshot_id long, query_city string, received_at timestamp, body string")
    found = current_weather_flatten(frame).orderBy("snapshot_id").select("body_ok", "pressure", "humidity").collect()
    assert [tuple(r) for r in found] == [(True, 1013, None), *[(False, None, None)] * 3, (True, None, None)]
