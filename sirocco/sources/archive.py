"""Daily archive responses: parallel lists of daily variables per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_VARIABLES = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum",
                     "windspeed_10m_max", "windgusts_10m_max", "winddirection_10m_dominant",
                     "shortwave_radiation_sum", "et0_fao_evapotranspiration", "cloudcover_max"]


def archive_daily_flatten(requests: DataFrame) -> DataFrame:
    """One row per request and position of ``daily.time``.

    Each variable is read at the same position; a null, short or missing
    list gives null for that variable only (``arrays_zip`` would null the
    whole row when one list is null).
    """
    exploded = requests.select("request_id", "pays", "ville", "latitude", "longitude", "daily",
                               F.posexplode(F.col("daily.time")).alias("_i", "_t"))
    return exploded.select(
        "request_id", (F.col("_i") + 1).cast("int").alias("pos"), "pays", "ville", "latitude", "longitude",
        F.try_to_date(F.col("_t"), "yyyy-MM-dd").alias("day"),
        *[F.get(F.col("daily")[v], F.col("_i")).cast("double").alias(v) for v in ARCHIVE_VARIABLES],
        F.get(F.col("daily.weathercode"), F.col("_i")).cast("int").alias("weathercode"))


def with_weather_label(days: DataFrame, codes: DataFrame, label: str, locale: str = "en",
                       default_label: str = "unknown") -> DataFrame:
    """Add the column ``label``: the text for each row's ``weathercode`` in ``locale``, or ``default_label``.

    A null code matches the label row whose code is null; a matched null label
    stays null. The code table holds one row per code; Spark broadcasts it
    when its measured size allows and shuffles both sides otherwise.
    """
    if locale not in ("en", "fr"):
        raise ValueError("locale must be 'en' or 'fr'")
    lab = (codes.dropDuplicates(["code"])
           .select(F.col("code").cast("int").alias("_code"), F.col(f"label_{locale}").alias("_label"),
                   F.lit(True).alias("_hit")))
    j = days.join(lab, days["weathercode"].eqNullSafe(lab["_code"]), "left")
    text = F.when(F.col("_hit"), F.col("_label")).otherwise(F.lit(default_label))
    return j.withColumn(label, text).drop("_code", "_label", "_hit")


def recode_weather_codes(days: DataFrame, codes: DataFrame, locale: str = "en",
                         default_label: str = "unknown") -> DataFrame:
    """Label each site-day's weather code; see :func:`with_weather_label`."""
    return with_weather_label(days, codes, "label", locale, default_label).select(
        "request_id", "pos", "day", "weathercode", "label")


def daily_by_site(days: DataFrame, codes: DataFrame) -> DataFrame:
    """Merge flattened archive days that have a ``site_id`` into one row per site and day.

    Requests overlap, and a later one can lack what an earlier one had. So each variable takes its value from the
    latest request that has one, there from the first position. The weather code is also given in words.
    """
    order = F.struct("request_id", -F.col("pos"))
    latest = lambda v, valid: F.max_by(v, F.when(valid, order)).alias(v)
    values = [latest(v, F.col(v).isNotNull() & ~F.isnan(v)) for v in ARCHIVE_VARIABLES]
    merged = (days.where("day is not null").groupBy("site_id", "day")
              .agg(*values, latest("weathercode", F.col("weathercode").isNotNull()),
                   F.count_distinct("request_id").alias("n_requests")))
    return with_weather_label(merged, codes, "weather_label").select(
        "site_id", "day", *ARCHIVE_VARIABLES, "weathercode", "weather_label", "n_requests")


def _whole_months(s, e):
    crossed = (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))
    return crossed - F.when(F.add_months(s, crossed) > e, 1).otherwise(0)


def derive_periods(requests: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Month bounds, day count, order, month boundaries crossed and whole months of each window."""
    s, e = F.col(start), F.col(end)
    crossed = (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))
    whole = F.when(s <= e, _whole_months(s, e)).otherwise(-_whole_months(e, s))
    return requests.select(
        "request_id", F.trunc(s, "month").alias("start_month"), F.last_day(e).alias("end_month_last"),
        (F.datediff(e, s) + 1).cast("int").alias("n_days"), (s <= e).alias("in_order"),
        crossed.cast("int").alias("months_crossed"), whole.cast("int").alias("whole_months"))
