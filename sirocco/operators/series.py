"""Hourly series per site: which hours are missing, how to fetch or fill them, and how far providers agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirocco.functions.timekeys import stored_hour_ts
from sirocco.operators.tables import catalogue_keys, union_batches

FULL_HOUR = r"^([01][0-9]|2[0-3]):00:00$"


def _present(c: str) -> Column:
    """True for a reading that is neither null, NaN nor the fill value."""
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) != -999)


def gap_refill_plan(sites: DataFrame, stored: DataFrame) -> DataFrame:
    """One download per stretch of consecutive days on which a catalogue site lacks stored hours.

    Days count from the site's first to its last stored date. Stretches are as long as possible, so they never touch,
    and each names its first and last day as ``yyyyMMdd``, its days and its missing hours. Stored rows are reduced to
    one row per site and day before anything else is done with them.
    """
    hour = F.when(F.col("heure").rlike(FULL_HOUR), F.col("heure"))
    days = (stored.groupBy(F.lower("pays").alias("_pl"), "ville", "date")
            .agg(F.count_distinct(hour).alias("hours")))
    spans = days.groupBy("_pl", "ville").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    every = spans.select("_pl", "ville", F.explode(F.sequence("first", "last")).alias("date"))
    short = (every.join(days, ["_pl", "ville", "date"], "left")
             .withColumn("missing", 24 - F.coalesce("hours", F.lit(0))).where("missing > 0"))
    # Consecutive days have the same distance between their date and their rank.
    rank = F.row_number().over(Window.partitionBy("_pl", "ville").orderBy("date"))
    stretches = (short.withColumn("_run", F.date_sub("date", rank)).groupBy("_pl", "ville", "_run")
                 .agg(F.min("date").alias("first"), F.max("date").alias("last"), F.count("*").cast("int").alias("n_days"),
                      F.sum("missing").cast("long").alias("missing_hours")))
    named = sites.select("site_id", "pays", "ville", F.lower("pays").alias("_pl"))
    text = lambda c: F.date_format(c, "yyyyMMdd")
    return named.join(stretches, ["_pl", "ville"]).select(
        "site_id", "pays", "ville", text("first").alias("start_date"), text("last").alias("end_date"), "n_days", "missing_hours")


def archive_agreement(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """How far the archive's daily temperature extremes lie from those of the stored hours, per site.

    The archive's values for a day are those of the latest request that has both. Only days on which all 24 stored
    hours have a reading are compared. ``bias`` is the mean of archive minus hours, ``mae`` that of its size.
    """
    site = [F.lower("pays").alias("pays"), "ville"]
    at = lambda name: F.get(F.col(f"daily.{name}"), F.col("_i"))
    values = (requests.select("request_id", *site, "daily", F.posexplode("daily.time").alias("_i", "_t"))
              .where(F.array_position("daily.time", F.col("_t")) == F.col("_i") + 1)
              .select("request_id", "pays", "ville", F.try_to_date("_t", "yyyy-MM-dd").alias("date"),
                      at("temperature_2m_max").alias("high"), at("temperature_2m_min").alias("low"))
              .where("date is not null and high is not null and low is not null and not isnan(high) and not isnan(low)"))
    archive = values.groupBy("pays", "ville", "date").agg(F.max(F.struct("request_id", "high", "low")).alias("a"))
    hours = (stored.where(_present("temperature_air") & F.col("heure").rlike(FULL_HOUR)).groupBy(*site, "date")
             .agg(F.count_distinct("heure").alias("n"), F.max("temperature_air").alias("high"),
                  F.min("temperature_air").alias("low")).where("n = 24"))
    both = archive.join(hours, ["pays", "ville", "date"])
    high, low = F.col("a.high") - F.col("high"), F.col("a.low") - F.col("low")
    return both.groupBy("pays", "ville").agg(
        F.count("*").alias("n_days"), F.avg(high).alias("max_bias"), F.avg(F.abs(high)).alias("max_mae"),
        F.avg(low).alias("min_bias"), F.avg(F.abs(low)).alias("min_mae"))


SERIES_MEASURES = ("temperature_air", "humidite_relative", "temperature_humide")


def complete_hourly_series(rows: DataFrame, measures: tuple[str, ...] = SERIES_MEASURES, max_gap: int = 6) -> DataFrame:
    """An unbroken hourly series per site from rows with one reading per site-hour.

    Each measure's runs of at most ``max_gap`` hours without a value, between two present values, take values on the
    straight line between them; longer runs and those at the ends stay null. ``stored`` tells hours that ``rows``
    has, ``n_filled`` counts a row's calculated values.
    """
    hour = F.unix_seconds(stored_hour_ts("date", "heure")) / 3600
    held = rows.select("pays", "ville", hour.cast("long").alias("_h"), *measures)
    held = held.withColumns({m: F.when(_present(m), F.struct(F.col("_h").alias("h"), F.col(m).alias("v"))) for m in measures})
    # The present values on either side are looked up among the rows that exist, in one pass over a site's rows. Each row
    # then brings the hours up to the next one, so the site's hours are made where its rows already are.
    site = Window.partitionBy("pays", "ville").orderBy("_h")
    until_now = site.rowsBetween(Window.unboundedPreceding, 0)
    lines = {"_next": F.coalesce(F.lead("_h").over(site), F.col("_h") + 1)}
    for m in measures:
        following = F.expr(f"lead(`{m}`) IGNORE NULLS OVER (PARTITION BY pays, ville ORDER BY _h)")
        lines |= {f"_a_{m}": F.last(m, True).over(until_now), f"_b_{m}": following}
    every = held.withColumns(lines).select("*", F.explode(F.sequence("_h", F.col("_next") - 1)).alias("_at"))
    own = F.col("_at") == F.col("_h")
    value = {m: F.when(own, F.col(m)["v"]) for m in measures}

    def filled(m: str) -> Column:
        a, b = F.col(f"_a_{m}"), F.col(f"_b_{m}")
        line = a["v"] + (b["v"] - a["v"]) * (F.col("_at") - a["h"]) / (b["h"] - a["h"])
        return F.when(value[m].isNull() & (b["h"] - a["h"] - 1 <= max_gap), line)

    n_filled = sum((filled(m).isNotNull().cast("int") for m in measures), F.lit(0))
    return every.select(
        "pays", "ville", F.date_from_unix_date(F.floor(F.col("_at") / 24).cast("int")).alias("date"),
        F.format_string("%02d:00:00", F.pmod("_at", F.lit(24))).alias("heure"),
        *[F.coalesce(value[m], filled(m)).alias(m) for m in measures], own.alias("stored"), n_filled.cast("int").alias("n_filled"))


def first_available_hours(feeds: dict[str, DataFrame]) -> DataFrame:
    """One temperature per site and UTC hour, from the first of ``feeds`` that has one.

    Each feed holds ``(site_id, at, temp_c)``; the order of the names is that of precedence. A feed's value for an
    hour is the mean of its distinct readings, so repeated deliveries don't matter. Rows without a site, a time or a
    reading are left out. ``spread`` is how far the feeds lie apart.

    Rows meet once, by site and hour, and all later steps work where they are then.
    """
    rows = [feed.where(F.col("site_id").isNotNull() & F.col("at").isNotNull() & _present("temp_c"))
            .select("site_id", F.timestamp_seconds(F.floor(F.unix_seconds("at") / 3600) * 3600).alias("hour"),
                    F.lit(rank).alias("_rank"), "at", "temp_c") for rank, feed in enumerate(feeds.values())]
    distinct = union_batches(rows).repartition("site_id", "hour").distinct()
    values = distinct.groupBy("site_id", "hour", "_rank").agg(F.avg("temp_c").alias("temp_c"))
    hours = values.groupBy("site_id", "hour").agg(
        F.min(F.struct("_rank", "temp_c")).alias("_first"), F.count("*").cast("int").alias("n_sources"),
        F.round(F.max("temp_c") - F.min("temp_c"), 6).alias("spread"))
    names = F.array(*[F.lit(name) for name in feeds])
    return hours.select("site_id", "hour", "_first.temp_c", names[F.col("_first._rank")].alias("source"), "n_sources", "spread")


def latest_catalogue_hours(rows: DataFrame, sites: DataFrame, measures: list[str]) -> DataFrame:
    """One row per catalogue site-hour of cleaned ``rows``: the latest to arrive, of several the smallest by ``measures``.

    ``pays`` is spelled as in the catalogue; rows of other sites are left out.
    """
    order = F.struct((-F.unix_micros("ingested_at")).alias("_t"), *measures)
    latest = (rows.groupBy(F.lower("pays").alias("_pl"), "ville", "date", "heure")
              .agg(F.min(order).alias("_b")))
    return (latest.join(catalogue_keys(sites), ["_pl", "ville"])
            .select("ville", F.col("site_pays").alias("pays"), *[F.col(f"_b.{m}").alias(m) for m in measures], "date", "heure"))
