"""Hourly and daily payloads of the solar/meteorological point API.

A payload's ``properties.parameter`` maps each parameter code to a map of
time key -> value. Flattening turns each payload into wide rows, one per
key of its T2M map, entirely inside the payload's row: no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.functions.timekeys import daily_key_date, utc_date
from sirocco.io import cut_lineage
from sirocco.schemas import RAW_CODES, REQUEST_CODES
from sirocco.sources.json_documents import entries, json_object, number


def request_plan(sites: DataFrame, as_of: dt.date, host: str, lag_days: int = 5,
                 span_days: int = 1, grain: str = "hourly") -> DataFrame:
    """One download request per catalogue site.

    end = as_of - lag_days, start = end - span_days, both included and written
    ``yyyyMMdd``; the URL asks for the eleven parameters at the site's point.
    The scheduled run uses lag 5 and span 1, a backfill lag 8 and span 75.
    """
    end = F.date_sub(F.lit(as_of), lag_days)
    return _requests(sites, F.date_sub(end, span_days), end, host, grain)


def request_plan_by_month(sites: DataFrame, as_of: dt.date, host: str, lag_days: int = 8, span_days: int = 75,
                          grain: str = "hourly") -> DataFrame:
    """The plan of a long window with one request per site and calendar month that the window touches."""
    end = F.date_sub(F.lit(as_of), lag_days)
    start = F.date_sub(end, span_days)
    months = F.sequence(F.trunc(start, "month"), end, F.expr("interval 1 month"))
    months = sites.withColumn("_month", F.explode(months))
    return _requests(months, F.greatest(start, "_month"), F.least(end, F.last_day("_month")), host, grain)


def _requests(sites: DataFrame, start, end, host: str, grain: str) -> DataFrame:
    """One request per row of ``sites``, from ``start`` to ``end``."""
    s, e = F.date_format(start, "yyyyMMdd"), F.date_format(end, "yyyyMMdd")
    url = F.format_string(
        f"{host.rstrip('/')}/api/temporal/{grain}/point?parameters={','.join(REQUEST_CODES)}"
        "&community=AG&longitude=%s&latitude=%s&start=%s&end=%s&format=json",
        F.col("lon").cast("string"), F.col("lat").cast("string"), s, e)
    return sites.select("site_id", "pays", "ville", s.alias("start_date"), e.alias("end_date"),
                        url.alias("url"))


FETCH_SCHEMA = ("site_id long, pays string, ville string, start_date string, end_date string, url string, "
                "http_status int, ok boolean, body string, error string, fetched_at timestamp")


def fetch_payloads(requests: DataFrame, fetcher: Callable[..., tuple[int | None, str | None, str | None]],
                   concurrency: int = 10, arguments: Sequence[str] = ("url",)) -> DataFrame:
    """Fetch every request with ``fetcher(url) -> (status, body, error)``, or with other ``arguments`` of its row.

    Requests are spread over ``concurrency`` tasks, which bounds the load on
    the service. A failing request becomes an error row; the others go on.
    Fetching is a side effect: land the result once and parse the landed copy.
    """
    named = ["site_id", "pays", "ville", "start_date", "end_date", "url"]

    def run(batches):
        for pdf in batches:
            out = []
            for request, given in zip(pdf[named].itertuples(index=False), pdf[list(arguments)].itertuples(index=False)):
                try:
                    status, body, error = fetcher(*given)
                except Exception as exc:
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                if error is None and status != 200:
                    error = f"HTTP status {status}"
                out.append((*request, status, error is None, body, error, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(out, columns=[*named, "http_status", "ok", "body", "error", "fetched_at"])

    return (requests.select(*dict.fromkeys([*named, *arguments])).repartition(concurrency)
            .mapInPandas(run, FETCH_SCHEMA))


REPLAYED = ("answer_status", "answer_body")


def with_recorded_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Add what the service answered to the same site and window before, for :func:`replay`.

    Of several answers the first readable one with status 200 counts, as for a client that asks again after a
    failure; if there is none, the first.
    """
    usable = (F.col("http_status") == 200) & json_object("body").isNotNull()
    order = F.struct((~F.coalesce(usable, F.lit(False))).alias("failed"), "response_id")
    first = (answers.groupBy("site_id", "start_date", "end_date")
             .agg(F.min_by(F.struct("http_status", "body"), order).alias("a"))
             .select("site_id", "start_date", "end_date", *[F.col(f"a.{c}").alias(n) for c, n in
                                                            zip(("http_status", "body"), REPLAYED)]))
    return requests.join(first, ["site_id", "start_date", "end_date"], "left")


def replay(status: float | None, body: str | None) -> tuple[int | None, str | None, str | None]:
    """A fetcher that gives a request's recorded answer, without a network."""
    if pd.isna(status):
        raise LookupError("no recorded answer")
    return int(status), body, None


def payloads_from_answers(answers: DataFrame) -> DataFrame:
    """Landed answers as hourly payloads, their texts parsed to maps of numbers.

    Each parameter is read on its own: one that is no object is absent, and values that are no numbers are null.
    """
    def values(code: str):
        return F.transform_values(entries(F.col("_document"), f"$.properties.parameter.{code}"), lambda _, x: number(x))

    maps = F.create_map(*[c for code in [*RAW_CODES, "PRECTOT"] for c in (F.lit(code), values(code))])
    parsed = answers.where("ok").withColumn("_document", json_object("body"))
    return (parsed.where(F.col("_document").isNotNull())
            .select(F.lit(None).cast("long").alias("payload_id"), "pays", "ville", F.lit("hourly").alias("grain"),
                    "http_status", "fetched_at", F.struct(maps.alias("parameter")).alias("properties")))


def _values(params, code: str, keys):
    """The values of a parameter for ``keys``, in their order; null where it lacks the key.

    Parameters of a payload nearly always have the same keys in the same order, so their values are taken as they
    stand; only others are searched key by key.
    """
    m = F.coalesce(params[code], params["PRECTOT"]) if code == "PRECTOTCORR" else params[code]
    return (F.when(F.map_keys(m) == keys, F.map_values(m))
            .otherwise(F.transform(keys, lambda k: F.try_element_at(m, k))).alias(code))


def _flatten(payloads: DataFrame, grain: str, *extra: str) -> DataFrame:
    """One row per payload and key of its T2M map (``_k``), with columns ``extra`` of the payload."""
    ok = payloads.filter((F.col("grain") == grain) & F.col("properties").isNotNull())
    params = F.col("properties.parameter")
    keys = F.map_keys(params["T2M"])
    columns = ok.select("payload_id", "ville", "pays", *extra, keys.alias("_k"), *[_values(params, c, keys) for c in RAW_CODES])
    return columns.select("payload_id", "ville", "pays", *extra, F.inline(F.arrays_zip("_k", *RAW_CODES)))


def power_hourly_flatten(payloads: DataFrame, *extra: str) -> DataFrame:
    """One wide row per hourly payload and key of its T2M map; ``date`` is the key text.

    ``extra`` names further payload columns to carry along.
    """
    return _flatten(payloads, "hourly", *extra).withColumnRenamed("_k", "date").select(
        "payload_id", "date", "ville", "pays", *RAW_CODES, *extra)


def power_daily_flatten(payloads: DataFrame) -> DataFrame:
    """One wide row per daily payload and valid ``yyyyMMdd`` key; ``day`` is the parsed date."""
    flat = _flatten(payloads, "daily").withColumn("day", daily_key_date(F.col("_k")))
    return flat.filter(F.col("day").isNotNull()).select("payload_id", "day", "ville", "pays", *RAW_CODES)


def landing_rows(payloads: DataFrame, provider: str = "power") -> DataFrame:
    """Payload rows as raw landing documents: the parameter maps kept as JSON text."""
    return payloads.select(
        "payload_id", F.lit(provider).alias("provider"), utc_date("fetched_at").alias("fetch_date"),
        "pays", "ville", "grain", "start_date", "end_date", "request_url", "fetched_at",
        "http_status", "error",
        F.when(F.col("properties").isNotNull(), F.to_json("properties")).alias("body"))


def land_raw_payloads(payloads: DataFrame, landing: str, provider: str = "power") -> None:
    """Write payloads as UTF-8 JSON documents under ``provider=/fetch_date=`` folders.

    Only the partitions being written are replaced (dynamic partition
    overwrite) and each written partition holds the union of what it held
    and the new payloads, one document per payload id, so landing the same
    payloads again never duplicates a document.
    """
    spark = payloads.sparkSession
    rows = landing_rows(payloads, provider)
    try:
        existing = spark.read.schema(LANDING_SCHEMA).json(landing)
        touched = rows.select("provider", "fetch_date").distinct()
        rows = existing.join(touched, ["provider", "fetch_date"], "left_semi").unionByName(rows)
        rows = rows.dropDuplicates(["provider", "payload_id"])
        rows = cut_lineage(rows)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    # Range partitioning keeps a quiet day in one file written by one task and splits a busy day
    # across several tasks, so no task writes every folder and no day lands on a single task.
    rows = rows.repartitionByRange("provider", "fetch_date", "payload_id")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("provider", "fetch_date").json(landing))


LANDING_SCHEMA = ("payload_id long, pays string, ville string, grain string, start_date string, "
                  "end_date string, request_url string, fetched_at timestamp, http_status int, "
                  "error string, body string, provider string, fetch_date date")

PROPERTIES_SCHEMA = "struct<parameter: map<string, map<string, double>>>"


def read_landed_payloads(spark, landing: str) -> DataFrame:
    """Read landed documents back, with ``properties`` parsed from the JSON text."""
    df = spark.read.schema(LANDING_SCHEMA).json(landing)
    return df.withColumn("properties", F.from_json("body", PROPERTIES_SCHEMA))


def hourly_from_payloads(payloads: DataFrame, before: dt.datetime | None = None,
                         codes: Sequence[str] = RAW_CODES) -> DataFrame:
    """Successful hourly payloads fetched before ``before``, flattened to raw hourly rows."""
    ok = payloads.filter((F.col("http_status") == 200) & (F.col("grain") == "hourly"))
    if before is not None:
        ok = ok.filter(F.col("fetched_at") < F.lit(before))
    flat = _flatten(ok, "hourly")
    return flat.select(F.col("_k").alias("date"), "ville", "pays", *codes,
                       "payload_id")
