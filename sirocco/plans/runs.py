"""Runnable queries: each reads the weather tables under a folder and returns a DataFrame.

Every function takes ``(spark, base)`` where ``base`` is the folder holding
the tables as ``<name>.parquet``. Jobs that write tables write them into a
fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.io import read_table, work_dir
from sirocco.operators import clean, forecast, ml, series, star, stats, tables
from sirocco.plans import jobs
from sirocco.schemas import MEASURES, RAW_CODES
from sirocco.sources import archive, json_documents, power, snapshots, station_text, station_xml

DEFAULT_HOST = "https://power.example.invalid"


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# --- jobs -----------------------------------------------------------------------------------

def scheduled_hourly_load(spark, base):
    """Inserted rows of one scheduled hourly load over every landed payload."""
    return jobs.scheduled_hourly_load(spark, _t(spark, base, "power_payloads"), _t(spark, base, "weather_sites"),
                                      _t(spark, base, "meteo_data"), work_dir(spark, "hourly-load"))


def hourly_backfill_csv(spark, base):
    """Backfill window exported to CSV, read back and cleaned."""
    return jobs.hourly_backfill_csv(spark, _t(spark, base, "hourly_raw"), work_dir(spark, "backfill") + "/csv")


def star_load(spark, base):
    """The fact table of the per-observation star (dimensions written beside it)."""
    return jobs.star_load(spark, _t(spark, base, "meteo_data"), new_database(spark, "star"))["meteo_fait"]


def daily_analysis_report(spark, base):
    """Sections of the daily-series exploration with their sizes."""
    return jobs.daily_analysis_report(spark, _t(spark, base, "daily_series"), work_dir(spark, "report"))


def humidity_regression_job(spark, base):
    """Hold-out errors of the tuned humidity regression."""
    return jobs.humidity_regression_job(spark, _t(spark, base, "daily_series"), work_dir(spark, "regression"))


def _recorded(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled requests of 2024-12-31 with the answers that the service gave to them."""
    return power.with_recorded_answers(request_plan(spark, base), _t(spark, base, "power_responses"))


def fetch_payloads(spark, base):
    """Every planned request with its answer or its failure, as landed."""
    return jobs.land_answers(_recorded(spark, base), work_dir(spark, "fetch"), power.replay, arguments=power.REPLAYED)


def hourly_pull_load(spark, base):
    """Rows that one daily run adds to the hourly table, from recorded answers."""
    return jobs.hourly_pull_load(spark, _recorded(spark, base), _t(spark, base, "meteo_data"), work_dir(spark, "pull"),
                                 power.replay, arguments=power.REPLAYED)


def new_database(spark: SparkSession, job: str) -> str:
    """A database of its own in Spark's catalogue, with its tables in a new working folder."""
    folder = work_dir(spark, job)
    name = folder.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}'")
    return name


def hourly_table_reload(spark, base):
    """The hourly table after a full refresh from all landed rows."""
    return jobs.hourly_table_reload(_t(spark, base, "hourly_raw"), _t(spark, base, "weather_sites"),
                                    new_database(spark, "reload") + ".meteo_data")


def archive_daily_load(spark, base):
    return jobs.archive_daily_load(spark, _t(spark, base, "archive_requests"), _t(spark, base, "weather_sites"),
                                   _t(spark, base, "weather_codes"), work_dir(spark, "archive-load"))


def star_append(spark, base):
    """Fact rows that the new site-hours add to the conformed star of the stored ones."""
    out, stored = work_dir(spark, "star-append"), _t(spark, base, "meteo_data")
    jobs.conformed_star(spark, stored, out)
    new = jobs.append_missing(spark, stored, clean.clean_observations(_t(spark, base, "hourly_raw")), out + "/meteo_data")
    return jobs.star_append(spark, new, out)


# --- sources --------------------------------------------------------------------------------

def request_plan(spark, base):
    """Scheduled-run requests (lag 5 days, span 1) for every catalogue site."""
    return power.request_plan(_t(spark, base, "weather_sites"), dt.date(2024, 12, 31), DEFAULT_HOST)


def power_hourly_flatten(spark, base):
    return power.power_hourly_flatten(_t(spark, base, "power_payloads"))


def power_daily_flatten(spark, base):
    return power.power_daily_flatten(_t(spark, base, "power_payloads"))


def current_weather_flatten(spark, base):
    return snapshots.current_weather_flatten(_t(spark, base, "current_snapshots"))


def archive_daily_flatten(spark, base):
    return archive.archive_daily_flatten(_t(spark, base, "archive_requests"))


def json_document_scan(spark, base):
    """The service's stored answers by the shape that they should have; unreadable ones as text."""
    shape = {"longitude": ("$.geometry.coordinates[0]", "number"), "latitude": ("$.geometry.coordinates[1]", "number"),
             "n_parameters": ("$.properties.parameter", "entries"), "n_hours": ("$.properties.parameter.T2M", "entries"),
             "message": ("$.message", "text")}
    answers = _t(spark, base, "power_responses").select("response_id", "body")
    return json_documents.read_documents(answers, "body", shape).drop("body")


def raw_payload_landing(spark, base):
    """Payloads landed as raw JSON documents."""
    landing = work_dir(spark, "landing")
    pay = _t(spark, base, "power_payloads")
    power.land_raw_payloads(pay, landing)
    return spark.read.schema(power.LANDING_SCHEMA).json(landing).select(
        "payload_id", "provider", "fetch_date", "pays", "ville", "grain", "http_status", "error", "body")


def select_sites(spark, base):
    """Sites of every catalogue country, requested in upper case with stray spaces.

    A country that the catalogue lacks is requested too; the report of unknown ones is written beside the result.
    """
    sites = _t(spark, base, "weather_sites")
    requested = [f"  {r[0].upper()} " for r in sites.select("pays").distinct().collect()]
    chosen, unknown = tables.select_sites(sites, [*requested, "Atlantis"])
    unknown.write.parquet(work_dir(spark, "select-sites") + "/unknown_countries")
    return chosen


def union_observation_sources(spark, base):
    raw = _t(spark, base, "hourly_raw").withColumn("source", F.lit("hourly_raw"))
    pay = _t(spark, base, "power_payloads")
    flat = power.power_hourly_flatten(pay, "fetched_at").withColumnRenamed("fetched_at", "ingested_at")
    flat = flat.withColumn("source", F.lit("power_payloads"))
    return tables.union_batches([raw, flat]).select("source", "date", "ville", "pays", *RAW_CODES, "ingested_at")


# --- cleaning -------------------------------------------------------------------------------

def split_date_hour(spark, base):
    return clean.split_date_hour(_t(spark, base, "hourly_raw"))


def drop_incomplete(spark, base):
    return clean.drop_incomplete(_t(spark, base, "hourly_raw"))


def filter_valid_range(spark, base):
    return clean.filter_valid_range(_t(spark, base, "hourly_raw"))


def clean_observations(spark, base):
    return clean.clean_observations(_t(spark, base, "hourly_raw"))


def quarantine_rows(spark, base):
    """Raw rows tagged with their first failed rule; accepted and rejected rows written apart."""
    tagged = clean.quarantine_rows(_t(spark, base, "hourly_raw"), _t(spark, base, "weather_sites"))
    out = work_dir(spark, "quarantine")
    tagged.write.mode("overwrite").partitionBy("error_code").parquet(out + "/rows")
    back = spark.read.schema(tagged.schema).parquet(out + "/rows")
    back.groupBy("error_code").count().write.mode("overwrite").parquet(out + "/counts")
    return back.select(*tagged.columns)


def revised_readings(spark, base):
    return clean.revised_readings(clean.clean_observations(_t(spark, base, "hourly_raw")))


def drop_duplicates(spark, base):
    return clean.drop_stored_duplicates(_t(spark, base, "meteo_data"))


def conform_schema(spark, base):
    split = clean.split_date_hour(_t(spark, base, "hourly_raw"))
    return clean.conform_schema(clean.rename_measures(split))


def normalize_station_names(spark, base):
    return station_text.normalize_station_names(_t(spark, base, "station_text_feed"), _t(spark, base, "weather_sites"))


def cast_station_text(spark, base):
    return station_text.cast_station_text(_t(spark, base, "station_text_feed"))


def normalize_timestamps(spark, base):
    return station_text.normalize_timestamps(_t(spark, base, "station_text_feed"))


def station_text_load(spark, base):
    """Accepted station readings; rejected lines and counts written beside them.

    Lines are parsed once into a staging table partitioned by outcome; the
    accepted and rejected tables are its two partitions.
    """
    out = work_dir(spark, "station-text")
    tagged = station_text.tag_station_lines(_t(spark, base, "station_text_feed"), _t(spark, base, "weather_sites"))
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
    tagged = tagged.withColumn("outcome", outcome).drop("accepted")
    tagged.write.mode("overwrite").partitionBy("outcome").parquet(
        out + "/lines")
    lines = spark.read.schema(tagged.schema).parquet(out + "/lines")
    lines.filter(F.col("outcome") == "rejected").select(*station_text.REJECT_COLUMNS).write.mode(
        "overwrite").parquet(out + "/rejected")
    lines.groupBy("outcome").count().write.mode("overwrite").parquet(out + "/counts")
    return lines.filter(F.col("outcome") == "accepted").select(*station_text.ACCEPTED_COLUMNS)


def xml_flatten(spark, base):
    """Observation rows of the well-formed reports; malformed documents written aside and counted."""
    rows, rejects = station_xml.xml_flatten(_t(spark, base, "station_xml"))
    out = work_dir(spark, "xml")
    rejects.write.mode("overwrite").parquet(out + "/rejects")
    spark.read.parquet(out + "/rejects").agg(F.count(F.lit(1)).alias("malformed")) \
        .write.mode("overwrite").parquet(out + "/counts")
    return rows


def recode_weather_codes(spark, base):
    days = archive.archive_daily_flatten(_t(spark, base, "archive_requests"))
    return archive.recode_weather_codes(days, _t(spark, base, "weather_codes"))


def derive_periods(spark, base):
    return archive.derive_periods(_t(spark, base, "archive_requests"))


def snapshot_site_match(spark, base):
    return snapshots.snapshot_site_match(_t(spark, base, "current_snapshots"), _t(spark, base, "weather_sites"))


# --- star and stored table ------------------------------------------------------------------

def dim_time(spark, base):
    return star.dim_time(_t(spark, base, "meteo_data"))


def conformed_star(spark, base):
    return jobs.conformed_star(spark, _t(spark, base, "meteo_data"), work_dir(spark, "conformed"))["meteo_fait"]


def integrity_check(spark, base):
    return jobs.star_load(spark, _t(spark, base, "meteo_data"), new_database(spark, "star"))["_integrity"]


def unique_match_lookup(spark, base):
    rows = clean.split_date_hour(_t(spark, base, "hourly_raw"))
    return tables.unique_match_lookup(rows, _t(spark, base, "meteo_data"))


def insert_missing(spark, base):
    """Rows appended to a store of the hourly table."""
    return jobs.append_missing(spark, _t(spark, base, "meteo_data"), clean.clean_observations(_t(spark, base, "hourly_raw")),
                               work_dir(spark, "insert") + "/meteo_data")


def delete_by_key(spark, base):
    """The hourly table without the site-days that hold a -999 air temperature."""
    stored = _t(spark, base, "meteo_data")
    out = work_dir(spark, "delete") + "/meteo_data"
    tables.delete_by_key(stored, tables.fill_value_days(stored)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merge_upsert(spark, base):
    """The hourly table after merging the latest delivered reading of every site-hour."""
    return _merged(spark, base, "true", "true")


def merge_conditional(spark, base):
    """The hourly table after repairing stored fill temperatures by readings delivered later."""
    return _merged(spark, base, tables.REPAIR_FILLS, None)


def _merged(spark: SparkSession, base: str, update: str | None, insert: str | None) -> DataFrame:
    latest = tables.latest_per_site_hour(clean.clean_with_arrival(_t(spark, base, "hourly_raw")))
    merged = tables.merge(_t(spark, base, "meteo_data"), latest, update, insert)
    out = work_dir(spark, "merge")
    table, counts = tables.write_merged(merged, out + "/meteo_data")
    spark.createDataFrame([counts], "updated long, inserted long").write.parquet(out + "/counts")
    return table


def assign_ids(spark, base):
    stored = _t(spark, base, "meteo_data")
    rows = clean.clean_observations(_t(spark, base, "hourly_raw"))
    return tables.assign_ids(rows, ["date", "heure", "pays", "ville", *MEASURES], start=tables.next_id(stored))


def daily_from_hourly(spark, base):
    out = work_dir(spark, "daily") + "/meteo_daily_summary"
    stats.daily_from_hourly(_t(spark, base, "meteo_data")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def filter_into_table(spark, base):
    return tables.filter_into(_t(spark, base, "meteo_data"), work_dir(spark, "filter") + "/extremes")


def aggregate_into_table(spark, base):
    return stats.aggregate_into(_t(spark, base, "meteo_data"), work_dir(spark, "aggregate") + "/daily")


def wind_rose(spark, base):
    return stats.wind_rose(_t(spark, base, "meteo_data"))


def heat_spells(spark, base):
    return stats.heat_spells(_t(spark, base, "daily_series"))


def request_plan_backfill(spark, base):
    """Requests for 76 days ending 8 days before the run date, one per site and calendar month."""
    return power.request_plan_by_month(_t(spark, base, "weather_sites"), dt.date(2024, 12, 31), DEFAULT_HOST)


def preview(spark, base):
    return stats.preview(_t(spark, base, "meteo_data"))


def load_audit(spark, base):
    return jobs.load_audit(_t(spark, base, "hourly_raw"), _t(spark, base, "weather_sites"),
                           _t(spark, base, "meteo_data"))


# --- statistics -----------------------------------------------------------------------------

def climate_by_city_month(spark, base):
    return stats.climate_by_city_month(_t(spark, base, "meteo_data"))


def climate_cube(spark, base):
    return stats.climate_cube(_t(spark, base, "meteo_data"))


def table_profile(spark, base):
    return stats.table_profile(_t(spark, base, "daily_series"))


def null_counts(spark, base):
    return stats.null_counts(_t(spark, base, "daily_series"))


def describe_numeric(spark, base):
    return stats.describe_numeric(_t(spark, base, "daily_series"))


def describe_categorical(spark, base):
    return stats.describe_categorical(_t(spark, base, "hourly_raw"))


def histogram(spark, base):
    return stats.histogram(_t(spark, base, "daily_series"))


def correlation_matrix(spark, base):
    return stats.correlation_matrix(_t(spark, base, "daily_series"))


def monthly_means(spark, base):
    return stats.monthly_means(_t(spark, base, "daily_series"))


def joint_density(spark, base):
    return stats.joint_density(_t(spark, base, "daily_series"))


def approx_quantiles_by_site(spark, base):
    return stats.approx_quantiles_by_site(_t(spark, base, "meteo_data"))


def approx_site_hours(spark, base):
    return stats.approx_site_hours(_t(spark, base, "hourly_raw"))


def gap_refill_plan(spark, base):
    return series.gap_refill_plan(_t(spark, base, "weather_sites"), _t(spark, base, "meteo_data"))


def archive_agreement(spark, base):
    return series.archive_agreement(_t(spark, base, "archive_requests"), _t(spark, base, "meteo_data"))


def complete_hourly_series(spark, base):
    """Unbroken hourly series of every catalogue site with landed rows."""
    rows = clean.clean_with_arrival(_t(spark, base, "hourly_raw"))
    return series.complete_hourly_series(series.latest_catalogue_hours(rows, _t(spark, base, "weather_sites"), MEASURES))


def unified_temperatures(spark, base):
    """One temperature per site and hour from the hourly table, live messages, XML reports and manual stations."""
    feeds = ("meteo_data", "current_snapshots", "station_xml", "station_text_feed", "weather_sites")
    return jobs.unified_temperatures(*[_t(spark, base, name) for name in feeds])


def temperature_forecast(spark, base):
    """Each site's next three days, and its last three known days as a test."""
    return forecast.temperature_forecast(_t(spark, base, "daily_series"))


def missing_hours_by_site_day(spark, base):
    return stats.missing_hours_by_site_day(_t(spark, base, "meteo_data"))


def ingestion_lag_by_site(spark, base):
    return stats.ingestion_lag_by_site(_t(spark, base, "hourly_raw"), _t(spark, base, "weather_sites"))


def sites_without_readings(spark, base):
    return stats.sites_without_readings(_t(spark, base, "weather_sites"), _t(spark, base, "hourly_raw"))


def fetch_failures_by_site(spark, base):
    return stats.fetch_failures_by_site(_t(spark, base, "power_payloads"))


# --- model ----------------------------------------------------------------------------------

def humidity_features(spark, base):
    return ml.humidity_features(_t(spark, base, "daily_series"))


def standardize(spark, base):
    return ml.standardize(ml.humidity_features(_t(spark, base, "daily_series")))


def label_encode(spark, base):
    return ml.label_encode(_t(spark, base, "daily_series"))


def train_test_split(spark, base):
    return ml.train_test_split(ml.humidity_features(_t(spark, base, "daily_series")))


def linear_regression(spark, base):
    return ml.linear_regression(ml.humidity_features(_t(spark, base, "daily_series")))


def tune_regression(spark, base):
    feats = ml.train_test_split(ml.humidity_features(_t(spark, base, "daily_series")))
    train = feats.filter(~F.col("is_test")).drop("is_test")
    return ml.tune_regression(ml.standardize(train, ml.KEPT_MEASURES))[1]


def predict_humidity(spark, base):
    return ml.predict_humidity(ml.humidity_features(_t(spark, base, "daily_series")))


def regression_metrics(spark, base):
    return ml.regression_metrics(ml.predict_humidity(ml.humidity_features(_t(spark, base, "daily_series"))))


def classify_climates(spark, base):
    return ml.classify_climates(_t(spark, base, "meteo_data"))
