"""End-to-end jobs: the hourly load, the backfill, the star load, the daily
load, the analysis report and the regression job.

Jobs take DataFrames and output locations; they write with Spark's file
commit protocol (a write either commits whole or not at all) and return the
written result read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.functions.timekeys import stored_hour_ts
from sirocco.io import cut_lineage
from sirocco.operators import clean, ml, series, star, stats, tables
from sirocco.schemas import DAILY_MEASURES, DAILY_SCHEMA, MEASURES, RAW_CODES, STORED_COLUMNS
from sirocco.sources import archive, power, snapshots, station_text, station_xml


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_store(spark: SparkSession, stored: DataFrame, appended: str) -> DataFrame:
    """The hourly table as stored plus the rows this store has appended."""
    if path_exists(spark, appended):
        return stored.unionByName(spark.read.schema(stored.schema).parquet(appended).select(*stored.columns))
    return stored


def written_once(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` unless an earlier write there was completed; returns what the folder holds.

    Spark marks a completed write with a ``_SUCCESS`` file, and files of an unfinished one are not read.
    """
    if not path_exists(df.sparkSession, f"{folder}/_SUCCESS"):
        df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def append_missing(spark: SparkSession, stored: DataFrame, rows: DataFrame, appended: str) -> DataFrame:
    """Append the site-hours of cleaned ``rows`` that the hourly table lacks to the store ``appended``.

    The table is ``stored`` with all that was appended before, so the same rows add nothing a second time.
    Returns the rows that this call appended.
    """
    return written_once(tables.insert_missing(read_store(spark, stored, appended), rows),
                        f"{appended}/run={uuid.uuid4().hex}")


def star_load(spark: SparkSession, obs: DataFrame, database: str, locale: str = "en",
              buckets: int | None = None) -> dict[str, DataFrame]:
    """Write the per-observation star as tables of ``database`` in Spark's catalogue, and check it.

    Each table is written anew from the columns it needs, in ``buckets`` (by default as many as the session's shuffle
    partitions) by the observation's id, so that joins and checks on the id need no shuffle. The fact comes last and
    looks its rows up in the stored dimensions, so a reader never sees a fact without its dimensions.
    Returns the tables, the integrity report and the row counts.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(df: DataFrame, name: str, key: str) -> DataFrame:
        df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}")

    obs = obs.repartition(buckets, "id")
    dims = {"dim_location": star.dim_location(obs), "dim_temps": star.dim_time(obs, locale),
            "dim_temperature_humide": star.dim_wet_bulb(obs)}
    dims = {name: write(df, name, "id") for name, df in dims.items()}
    written = {**dims, "meteo_fait": write(star.fact_lookup_join(obs, dims), "meteo_fait", "temps_id")}
    counts = None
    for n, df in written.items():
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    for name, report in {"_integrity": star.integrity_check(dims, written["meteo_fait"]), "_counts": counts}.items():
        report.write.mode("overwrite").saveAsTable(f"{database}.star{name}")
        written[name] = spark.table(f"{database}.star{name}")
    return written


def conformed_star(spark: SparkSession, obs: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the conformed star (deduplicated dimensions, then the fact) and check it."""
    dims = star.conformed_dimensions(obs)
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    written = {n: spark.read.parquet(f"{out}/{n}") for n in dims}
    star.conformed_fact(obs, written).write.mode("overwrite").parquet(f"{out}/meteo_fait")
    written["meteo_fait"] = spark.read.parquet(f"{out}/meteo_fait")
    report = star.integrity_check({n: written[n] for n in dims}, written["meteo_fait"])
    report.write.mode("overwrite").parquet(f"{out}/_integrity")
    written["_integrity"] = spark.read.parquet(f"{out}/_integrity")
    return written


def load_audit(raw: DataFrame, sites: DataFrame, stored: DataFrame) -> DataFrame:
    """Row counts of one hourly load, by stage; ``read`` equals the sum of the others.

    One scan reduces the raw rows to a count per rejection rule and per accepted site-hour; everything else is
    counted from these.
    """
    tagged = clean.rename_measures(clean.split_date_hour(clean.quarantine_rows(raw, sites), keep_key_as=None, with_ts=False))
    accepted = F.col("error_code").isNull()
    keys = [F.when(accepted, F.col(c)).alias(c) for c in tables.SITE_HOUR]
    counts = tables.with_site_hour_key(tagged).select("error_code", *keys).groupBy("error_code", *tables.SITE_HOUR).count()
    known = tables.stored_site_hours(stored).withColumn("_stored", F.lit(True))
    found = (counts.join(known, tables.SITE_HOUR, "left").groupBy("error_code")
             .agg(F.sum("count").alias("n"), F.count("*").alias("keys"), F.count("_stored").alias("stored")))
    by_code = {r.error_code: r for r in found.collect()}
    loaded = by_code.pop(None, None)
    n, keys, held = (loaded.n, loaded["keys"], loaded.stored) if loaded else (0, 0, 0)
    rows = [("read", n + sum(r.n for r in by_code.values()))]
    rows += [(c, by_code[c].n if c in by_code else 0) for c in clean.REJECT_RULES]
    rows += [("duplicate", n - keys), ("already_stored", held), ("inserted", keys - held)]
    return raw.sparkSession.createDataFrame(rows, "stage string, n long")


def _planned_run(chosen: DataFrame, out: str) -> int | None:
    """The number of the run to do: an unfinished one first, else a new one for payloads that no run has taken.

    A run's payload ids are written before its work and its audit after it. None when all payloads are loaded.
    """
    spark, plans = chosen.sparkSession, f"{out}/runs"
    run = 0
    if path_exists(spark, plans):
        taken = spark.read.schema("payload_id long, run int").parquet(plans)
        run = taken.agg(F.max("run")).first()[0] or 0
        if run and not path_exists(spark, f"{out}/audit/run={run}/_SUCCESS"):
            return run
        chosen = chosen.join(taken, "payload_id", "left_anti")
    fresh = chosen.select("payload_id").where("payload_id is not null").distinct()
    if fresh.isEmpty():
        return None
    written_once(fresh, f"{plans}/run={run + 1}")
    return run + 1


def scheduled_hourly_load(spark: SparkSession, payloads: DataFrame, sites: DataFrame, stored: DataFrame,
                          out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The scheduled hourly load.

    Takes the successful hourly payloads fetched before ``as_of`` that no
    earlier run has taken, lands them as raw JSON, parses the landed copy, ties
    rows to catalogue sites (storing the catalogue's spelling), quarantines
    rejected rows, cleans the rest, and appends the site-hours not stored yet
    with continuing ids to ``out/meteo_data``.

    Every table has one folder per run. A run that was stopped is finished by
    the next call: it keeps the folders that are complete and writes the
    others, so table, quarantine and audit end as after an undisturbed run.
    Calls on one ``out`` must not overlap. Returns the rows this call's run appended.
    """
    landing, appended = f"{out}/landing", f"{out}/meteo_data"
    chosen = payloads.filter((F.col("grain") == "hourly") & (F.col("http_status") == 200))
    due = chosen if as_of is None else chosen.filter(F.col("fetched_at") < F.lit(as_of))
    run = _planned_run(due, out)
    if run is None:
        return stored.select(*STORED_COLUMNS).limit(0)
    chosen = chosen.join(spark.read.schema("payload_id long").parquet(f"{out}/runs/run={run}"), "payload_id", "left_semi")
    power.land_raw_payloads(chosen, landing)
    # Joining on the partition columns too lets dynamic partition pruning read only this run's fetch dates.
    keys = power.landing_rows(chosen).select("provider", "fetch_date", "payload_id")
    landed = power.read_landed_payloads(spark, landing)
    landed = landed.join(keys, ["provider", "fetch_date", "payload_id"], "left_semi")
    rows = power.hourly_from_payloads(landed, None).drop("payload_id")
    # Parse and tag once; every later step reads the staged rows instead of re-parsing the payloads.
    tagged = written_once(clean.quarantine_rows(rows, sites), f"{out}/staged/run={run}")
    written_once(tagged.filter(F.col("error_code").isNotNull()), f"{out}/quarantine/run={run}")
    named = tables.catalogue_names(tagged.filter(F.col("error_code").isNull()), sites)
    current = read_store(spark, stored, appended)
    inserted = written_once(tables.insert_missing(current, clean.clean_observations(named)), f"{appended}/run={run}")
    counts = tagged.groupBy("error_code").agg(F.count(F.lit(1)).alias("n"))
    total = inserted.agg(F.count(F.lit(1)).alias("n")).select(F.lit("INSERTED").alias("error_code"), "n")
    written_once(counts.unionByName(total), f"{out}/audit/run={run}")
    return inserted.select(*STORED_COLUMNS)


def land_answers(requests: DataFrame, out: str, fetcher, **options) -> DataFrame:
    """Fetch all requests and keep every answer, failures included, as raw JSON lines under ``out``; returns them.

    The service is asked while the files are written, so once. ``options`` go to :func:`power.fetch_payloads`.
    """
    folder = f"{out}/run={uuid.uuid4().hex}"
    fetched = power.fetch_payloads(requests, fetcher, **options)
    fetched.write.json(folder)
    return requests.sparkSession.read.schema(fetched.schema).json(folder)


def hourly_pull_load(spark: SparkSession, requests: DataFrame, stored: DataFrame, out: str, fetcher, **options) -> DataFrame:
    """The daily run as one chain: fetch, land, flatten, clean, and add the site-hours that the hourly table lacks.

    Answers are landed in ``out/answers`` before they are parsed, failed requests among them as error rows, and new
    rows are appended in ``out/meteo_data``. Returns the rows added: none if the table has all site-hours already or
    no request succeeded.
    """
    answers = land_answers(requests, f"{out}/answers", fetcher, **options)
    rows = power.hourly_from_payloads(power.payloads_from_answers(answers)).drop("payload_id")
    return append_missing(spark, stored, clean.clean_observations(rows), f"{out}/meteo_data").select(*STORED_COLUMNS)


def hourly_table_reload(raw: DataFrame, sites: DataFrame, table: str) -> DataFrame:
    """Empty the catalogue table ``table``, or create it, and load it anew from all landed hourly rows.

    One row per catalogue site-hour, the latest to arrive, with ids from 1 in order of date, heure, pays, ville.
    Returns the table.
    """
    rows = series.latest_catalogue_hours(clean.clean_with_arrival(raw), sites, MEASURES)
    loaded = tables.assign_ids(rows, ["date", "heure", "pays", "ville"])
    return tables.reload_table(loaded.select(*STORED_COLUMNS), table)


def archive_daily_load(spark: SparkSession, requests: DataFrame, sites: DataFrame, codes: DataFrame, out: str) -> DataFrame:
    """Load the archive's overlapping daily responses into ``out/archive_daily``, one row per catalogue site and day.

    Rows without a catalogue site are put aside in ``out/unknown_sites``. A rerun replaces both. Returns the table.
    """
    days = archive.archive_daily_flatten(requests).where("day is not null").withColumn("_pl", F.lower("pays"))
    known = tables.catalogue_keys(sites)
    unknown = days.join(known, ["_pl", "ville"], "left_anti").drop("_pl")
    unknown.write.mode("overwrite").parquet(f"{out}/unknown_sites")
    return tables.write_table(archive.daily_by_site(days.join(known, ["_pl", "ville"]), codes), f"{out}/archive_daily", "overwrite")


def unified_temperatures(stored: DataFrame, messages: DataFrame, reports: DataFrame, lines: DataFrame, sites: DataFrame) -> DataFrame:
    """One temperature per catalogue site and hour from all feeds, the hourly service first.

    Where the stored hours lag or hold no reading, live messages, XML station reports and manual-station lines follow,
    in this order.
    """
    known = tables.catalogue_keys(sites).select("_pl", "ville", "site_id")

    def of_site(rows: DataFrame, country: str, city: str) -> DataFrame:
        return rows.join(known, (F.lower(country) == known["_pl"]) & (F.col(city) == known["ville"])).select("site_id", "at", "temp_c")

    hourly = stored.select("pays", F.col("ville").alias("_city"), stored_hour_ts("date", "heure").alias("at"),
                           F.col("temperature_air").alias("temp_c"))
    cities = station_text.normalize_station_names(messages.select(F.col("query_city").alias("station")), sites)
    live = snapshots.current_weather_flatten(messages).join(cities, F.col("query_city") == cities["station"])
    observed = station_xml.xml_flatten(reports)[0].where("param = 'T2M'")
    manual = station_text.station_text_load(lines, sites)[0]
    return series.first_available_hours({
        "hourly": of_site(hourly, "pays", "_city"),
        "live": live.select("site_id", F.col("observed_at").alias("at"), "temp_c"),
        "xml": of_site(observed.select("country", "station", F.col("obs_time").alias("at"), F.col("value").alias("temp_c")),
                       "country", "station"),
        "text": manual.select("site_id", F.col("observed_at").alias("at"), "temp_c")})


def star_append(spark: SparkSession, new: DataFrame, out: str) -> DataFrame:
    """Extend the conformed star under ``out`` with observations that it lacks by ``id``; returns the added fact rows.

    Known dimension members keep their ids and unknown ones are added first, so readers never see a fact row without
    its members; what a stopped call added is found and not added again. The keys are checked afterwards.
    """
    read = lambda: {n: spark.read.parquet(f"{out}/{n}") for n in ("dim_location", "dim_temps", "dim_temperature_humide")}
    held = spark.read.parquet(f"{out}/meteo_fait").select(F.col("source_id").alias("id"))
    fresh = cut_lineage(new.join(held, "id", "left_anti"))
    for name, members in star.conformed_dimensions(fresh, known=read()).items():
        members.write.mode("append").parquet(f"{out}/{name}")
    dims = read()
    added = cut_lineage(star.conformed_fact(fresh, dims))
    added.write.mode("append").parquet(f"{out}/meteo_fait")
    report = star.integrity_check(dims, spark.read.parquet(f"{out}/meteo_fait"))
    report.write.mode("overwrite").parquet(f"{out}/_integrity")
    return added


def hourly_backfill_csv(spark: SparkSession, raw: DataFrame, csv_dir: str,
                        as_of: dt.date = dt.date(2024, 6, 30), lag_days: int = 8, span_days: int = 75) -> DataFrame:
    """Backfill: export a window of raw hourly rows as CSV, read it back, clean it.

    The window ends ``lag_days`` before ``as_of`` and starts ``span_days``
    earlier, both included, by the day of the time key. The file keeps nulls
    (empty fields) and NaN; the key may come back as an integer and is then
    read as its decimal text.
    """
    end = as_of - dt.timedelta(days=lag_days)
    start = end - dt.timedelta(days=span_days)
    day = F.try_to_date(F.substring(F.col("date"), 1, 8), "yyyyMMdd")
    window = raw.filter(day.between(F.lit(start), F.lit(end))).select("date", "ville", "pays", *RAW_CODES)
    window.write.mode("overwrite").option("header", True).csv(csv_dir)
    back = spark.read.option("header", True).option("inferSchema", True).csv(csv_dir)
    back = back.select(F.col("date").cast("string").alias("date"), F.col("ville").cast("string"),
                       F.col("pays").cast("string"), *[F.col(c).cast("double").alias(c) for c in RAW_CODES])
    return clean.clean_observations(back)


def daily_csv_load(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """Load a cleaned daily CSV into ``out/meteo_daily`` by column name, with serial ids.

    ids follow date, pays, ville, then the measures (nulls first). Also writes
    one JSON document per row with null values kept. Returns the table.
    """
    rows = spark.read.option("header", True).csv(csv_path)
    missing = [f.name for f in DAILY_SCHEMA.fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"the daily CSV lacks the columns {', '.join(missing)}")
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in DAILY_SCHEMA.fields])
    ids = tables.assign_ids(rows, ["date", "pays", "ville", *DAILY_MEASURES], start=1)
    ids.select("id", "date", "pays", "ville", *DAILY_MEASURES).write.mode("overwrite").parquet(f"{out}/meteo_daily")
    table = spark.read.parquet(f"{out}/meteo_daily")
    table.write.mode("overwrite").option("ignoreNullFields", False).json(f"{out}/documents")
    return table


def daily_analysis_report(spark: SparkSession, daily: DataFrame, out: str) -> DataFrame:
    """The exploration of the daily series as one job; each section is written under ``out``.

    Returns one row per section with its row count and location.
    """
    sections = {
        "profile": stats.table_profile(daily),
        "missing": stats.null_counts(daily),
        "summary": stats.describe_numeric(daily),
        "histograms": stats.histogram(daily),
        "correlations": stats.correlation_matrix(daily),
        "monthly_means": stats.monthly_means(daily),
        "scatter": stats.joint_density(daily),
    }
    rows = []
    for name, df in sections.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        n = spark.read.parquet(f"{out}/{name}").count()
        rows.append((name, n, f"{out}/{name}"))
    return spark.createDataFrame(rows, "section string, n_rows long, path string")


def humidity_regression_job(spark: SparkSession, daily: DataFrame, out: str, test_size: float = 0.2,
                            seed: int = 42, folds: int = 5) -> DataFrame:
    """Prepare, split, tune, fit and evaluate the humidity regression.

    The scaler is fitted on training rows only and applied to both sides; the
    label stays in %. The fitted model and the scaler are saved under ``out``.
    """
    feats = ml.train_test_split(ml.humidity_features(daily), test_size, seed)
    feats = feats.persist()
    train = feats.filter(~F.col("is_test")).drop("is_test")
    test = feats.filter(F.col("is_test")).drop("is_test")
    scaler = ml.fit_scaler(train, ml.KEPT_MEASURES)
    scaler.write.mode("overwrite").parquet(f"{out}/scaler")
    scaler = spark.read.parquet(f"{out}/scaler")
    train_s = ml.apply_scaler(train, scaler, ml.KEPT_MEASURES)
    test_s = ml.apply_scaler(test, scaler, ml.KEPT_MEASURES)
    model, candidates = ml.tune_regression(train_s, folds, seed)
    model.table(spark).write.mode("overwrite").parquet(f"{out}/model")
    candidates.write.mode("overwrite").parquet(f"{out}/candidates")
    metrics = ml.regression_metrics(ml.predict(test_s, model.coefficients()))
    fit_intercept = model.fit_intercept
    n_train, n_test = train.count(), test.count()
    feats.unpersist()
    return metrics.select(F.lit(fit_intercept).alias("fit_intercept"), F.lit(n_train).cast("long").alias("n_train"),
                          F.lit(n_test).cast("long").alias("n_test"), "mae", "mse", "rmse", "r2")
