"""Summaries and statistics over the stored hourly rows and the daily series.

Every statistic is one or two aggregation passes with map-side combine; only
aggregated rows (a few per group, measure or bin) are ever shuffled, so a hot
site or a long series costs scan time, not a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirocco.operators.crossproducts import CrossProducts, cross_products
from sirocco.functions.timekeys import hourly_key_parts, hours_between
from sirocco.operators.tables import write_table
from sirocco.schemas import DAILY_MEASURES, FILL_GUARD

CLIMATE_MEASURES = ["temperature_air", "humidite_relative", "temperature_humide"]


def _valid(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x)


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def without_fill_values(obs: DataFrame, cols: Sequence[str] = CLIMATE_MEASURES) -> DataFrame:
    """Drop stored rows in which any of ``cols`` is below the -30 fill-value guard."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) >= FILL_GUARD)
    return obs.filter(cond)


def climate_by_city_month(obs: DataFrame) -> DataFrame:
    """Row count and mean air temperature, humidity and wet-bulb temperature per site and month.

    pays is compared and returned in lower case; every stored row counts.
    """
    rows = without_fill_values(obs)
    return (rows.groupBy(F.lower("pays").alias("pays"), F.col("ville"),
                         F.year("date").alias("annee"), F.month("date").alias("mois"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("temperature_air").alias("temperature_air_moy"),
                 F.avg("humidite_relative").alias("humidite_relative_moy"),
                 F.avg("temperature_humide").alias("temperature_humide_moy")))


def climate_from_star(fact: DataFrame, dim_location: DataFrame, dim_temps: DataFrame,
                      dim_wet_bulb: DataFrame) -> DataFrame:
    """The same monthly summary computed from a stored per-observation star."""
    f = fact.select("temps_id", "location_id", "temperature_humide_id",
                    "temperature_air", "humidite_relative")
    j = (f.join(dim_location.select(F.col("id").alias("location_id"), "pays", "ville"), "location_id")
         .join(dim_temps.select(F.col("id").alias("temps_id"), "annee", "mois"), "temps_id")
         .join(dim_wet_bulb.select(F.col("id").alias("temperature_humide_id"), "temperature_humide"),
               "temperature_humide_id"))
    j = without_fill_values(j)
    return (j.groupBy(F.lower("pays").alias("pays"), "ville", "annee", "mois")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("temperature_air").alias("temperature_air_moy"),
                 F.avg("humidite_relative").alias("humidite_relative_moy"),
                 F.avg("temperature_humide").alias("temperature_humide_moy")))


def climate_cube(obs: DataFrame) -> DataFrame:
    """Counts and means with subtotals: rollup(pays, ville) x rollup(annee, mois, jours, heure).

    The rows are first reduced to sums and counts per site-hour, the finest
    grain of the cube; the fifteen grouping sets then expand that much smaller
    table instead of the raw rows.
    """
    rows = without_fill_values(obs)
    fine = (rows.groupBy(F.lower("pays").alias("pays"), F.col("ville"),
                         F.year("date").alias("annee"), F.month("date").alias("mois"),
                         F.dayofmonth("date").alias("jours"), F.col("heure"))
            .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias("_s_" + c) for c in CLIMATE_MEASURES]))
    place = [[], ["pays"], ["pays", "ville"]]
    time = [[], ["annee"], ["annee", "mois"], ["annee", "mois", "jours"],
            ["annee", "mois", "jours", "heure"]]
    sets = [[F.col(c) for c in p + t] for p in place for t in time]
    cols = ["pays", "ville", "annee", "mois", "jours", "heure"]
    agg = fine.groupingSets(sets, *cols).agg(
        F.sum("_n").alias("n"), *[F.sum("_s_" + c).alias("_s_" + c) for c in CLIMATE_MEASURES],
        F.grouping("pays").alias("_gp"), F.grouping("ville").alias("_gv"),
        F.grouping("annee").alias("_ga"), F.grouping("mois").alias("_gm"),
        F.grouping("jours").alias("_gj"), F.grouping("heure").alias("_gh"))
    level_place = (2 - F.col("_gp") - F.col("_gv")).cast("int")
    level_time = (4 - F.col("_ga") - F.col("_gm") - F.col("_gj") - F.col("_gh")).cast("int")
    return agg.select(level_place.alias("level_place"), level_time.alias("level_time"), *cols,
                      F.col("n").cast("long").alias("n"),
                      *[(F.col("_s_" + c) / F.col("n")).alias(c + "_moy") for c in CLIMATE_MEASURES])


def daily_from_hourly(obs: DataFrame) -> DataFrame:
    """One summary row per site (lower-case pays, ville) and day of the stored hourly rows."""
    rows = without_fill_values(obs)
    return (rows.groupBy(F.lower("pays").alias("pays"), "ville", "date")
            .agg(F.count_distinct("heure").alias("n_hours"), F.count(F.lit(1)).alias("n_rows"),
                 F.min("temperature_air").alias("t_min"), F.max("temperature_air").alias("t_max"),
                 F.avg("temperature_air").alias("t_mean"), F.avg("humidite_relative").alias("rh_mean"),
                 F.sum("precipitations_corrigees").alias("precip_total"),
                 F.max("intensite_vent").alias("wind_max")))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, row count and column count."""
    fields = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                       F.lit(f.dataType.simpleString()).alias("type"))
              for i, f in enumerate(df.schema.fields)]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return (counted.select(F.inline(F.array(*fields)), "n_rows")
            .select("position", "column", "type", "n_rows",
                    F.lit(len(df.columns)).alias("n_columns")))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing for floating columns)."""
    doubles = set(_double_columns(df))
    aggs = []
    for c in df.columns:
        miss = F.col(c).isNull()
        if c in doubles:
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(f"_m{len(aggs)}"))
    one = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("n_missing"))
                      for i, c in enumerate(df.columns)])
    return (one.select(F.inline(pairs), "n_rows")
            .select("column", "n_missing", "n_rows",
                    F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("share")))


def _long_measures(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.select(*ids, *[F.col(c).cast("double") for c in cols]).unpivot(
        list(ids), list(cols), "measure", "value")


def describe_numeric(df: DataFrame, cols: Sequence[str] = DAILY_MEASURES,
                     by: Sequence[str] = ("pays", "ville"), exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group and measure.

    Null and NaN values are skipped. ``exact`` uses Spark's exact percentile,
    which interpolates between order statistics at p·(n−1); for very large
    groups ``exact=False`` switches to ``percentile_approx``.
    """
    long = _long_measures(df, by, cols)
    v = F.when(_valid("value"), F.col("value"))
    q = (F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))) if exact
         else F.percentile_approx(v, [0.25, 0.5, 0.75], 10000).cast("array<double>"))
    out = (long.groupBy(*by, "measure")
           .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max")))
    return out.select(*by, "measure", "n", "mean",
                      F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                      F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"), "max")


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and its frequency.

    Values are first counted per (column, value), a map-side combined
    aggregate, so a dominant value never gathers its rows in one task.
    """
    cols = list(cols) if cols else [f.name for f in df.schema.fields
                                    if isinstance(f.dataType, T.StringType)]
    long = (df.select(*cols).unpivot([], cols, "column", "value")
            .filter(F.col("value").isNotNull()))
    freq = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))
    summary = freq.groupBy("column").agg(
        F.sum("cnt").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct(F.col("value"), F.col("cnt")),
                 F.struct((-F.col("cnt")).alias("k"), F.col("value").cast("binary").alias("v"))).alias("_top"))
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (present.join(summary, "column", "left")
            .select("column", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
                    F.col("_top.value").alias("top"), F.col("_top.cnt").alias("freq")))


def _bin_index(x: Column, lo: Column, width: Column, bins: int) -> Column:
    raw = F.when(width > 0, F.floor((x - lo) / width) + 1).otherwise(F.lit(1))
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).cast("int")


def histogram(df: DataFrame, cols: Sequence[str] = DAILY_MEASURES, bins: int = 50) -> DataFrame:
    """Equal-width histograms from each measure's minimum to maximum, empty bins included.

    The extremes are one aggregate (a row per measure, broadcast back); bin
    counts are a second, map-side combined aggregate.
    """
    long = _long_measures(df, [], cols).filter(_valid("value"))
    rng = (long.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
           .withColumn("width", (F.col("hi") - F.col("lo")) / bins))
    counts = (long.join(F.broadcast(rng), "measure")
              .groupBy("measure", _bin_index(F.col("value"), F.col("lo"), F.col("width"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("measure", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width") + F.col("width")).alias("bin_hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = DAILY_MEASURES) -> DataFrame:
    """Pearson r for every ordered pair of measures, from the sums of their cross products.

    Pairs skip rows where either value is null or NaN. r is null when fewer than two
    rows remain or a column is constant over them.
    """
    cols = list(cols)
    means = df.agg(*[F.avg(F.when(_valid(c), F.col(c))).alias(c) for c in cols]).first()
    none = CrossProducts(*np.zeros((4, len(cols), len(cols))))
    s = cross_products(df, cols, [means[c] or 0.0 for c in cols]).get(0, none)
    n = np.maximum(s.n, 1)
    spread = s.xx - s.x ** 2 / n
    # What rounding leaves of the spread of a constant is no spread.
    varies = spread > 1e-12 * s.xx
    defined = (s.n >= 2) & varies & varies.T
    r = (s.xy - s.x * s.x.T / n) / np.sqrt(np.where(defined, spread * spread.T, 1.0))
    np.fill_diagonal(r, 1.0)
    rows = [(a, b, int(s.n[i, j]), float(np.clip(r[i, j], -1, 1)) if defined[i, j] else None)
            for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "a string, b string, n long, r double")


MONTHLY_MEASURES = ["temperature_humide", "temperature_air", "humidite_specifique",
                    "temperature_point_rosee", "humidite_relative"]


def monthly_means(df: DataFrame, cols: Sequence[str] = MONTHLY_MEASURES,
                  by: Sequence[str] = ("pays", "ville")) -> DataFrame:
    """Means per site and calendar month labelled by the month's last day; empty months shown."""
    by = list(by)
    means = (df.groupBy(*by, F.last_day("date").alias("month_end"))
             .agg(*[F.avg(F.when(_valid(c), F.col(c))).alias(c) for c in cols]))
    span = df.groupBy(*by).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    months = span.select(*by, F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"),
                                                   F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    months = months.select(*by, F.last_day("_m").alias("month_end"))
    return months.join(means, [*by, "month_end"], "left").select(*by, "month_end", *cols)


def joint_density(df: DataFrame, x: str = "temperature_air", y: str = "humidite_relative",
                  bins: int = 50) -> DataFrame:
    """Counts on a bins x bins grid of ``x`` against ``y`` (non-empty cells only)."""
    rows = df.select(F.col(x).alias("x"), F.col(y).alias("y")).filter(_valid("x") & _valid("y"))
    rng = rows.agg(F.min("x").alias("xlo"), F.max("x").alias("xhi"),
                   F.min("y").alias("ylo"), F.max("y").alias("yhi"))
    rng = (rng.withColumn("xw", (F.col("xhi") - F.col("xlo")) / bins)
           .withColumn("yw", (F.col("yhi") - F.col("ylo")) / bins))
    cells = (rows.crossJoin(F.broadcast(rng))
             .groupBy(_bin_index(F.col("x"), F.col("xlo"), F.col("xw"), bins).alias("x_bin"),
                      _bin_index(F.col("y"), F.col("ylo"), F.col("yw"), bins).alias("y_bin"))
             .agg(F.count(F.lit(1)).alias("count")))
    return (cells.crossJoin(F.broadcast(rng))
            .select("x_bin", "y_bin",
                    (F.col("xlo") + (F.col("x_bin") - 1) * F.col("xw")).alias("x_lo"),
                    (F.col("xlo") + (F.col("x_bin") - 1) * F.col("xw") + F.col("xw")).alias("x_hi"),
                    (F.col("ylo") + (F.col("y_bin") - 1) * F.col("yw")).alias("y_lo"),
                    (F.col("ylo") + (F.col("y_bin") - 1) * F.col("yw") + F.col("yw")).alias("y_hi"),
                    F.col("count").cast("long").alias("count")))


def approx_quantiles_by_site(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of air temperature per site.

    ``percentile_approx`` keeps a bounded sketch per group (rank error
    1/accuracy), merged across partitions, so a hot site costs no more memory.
    """
    rows = obs.filter(F.col("temperature_air") >= FILL_GUARD)
    q = F.percentile_approx("temperature_air", [0.05, 0.5, 0.95], accuracy)
    return (rows.groupBy(F.lower("pays").alias("pays"), "ville")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("pays", "ville", "n", F.col("_q")[0].cast("double").alias("p05"),
                    F.col("_q")[1].cast("double").alias("p50"), F.col("_q")[2].cast("double").alias("p95")))


def approx_site_hours(raw: DataFrame, key: str = "date") -> DataFrame:
    """Rows and approximate distinct site-hours per country (lower-case pays).

    One pass with a theta sketch of up to 2**14 hashes per country: exact for
    fewer distinct site-hours than that holds, within about 1% beyond.
    """
    date, _, _ = hourly_key_parts(F.col(key))
    rows = (raw.filter(date.isNotNull())
            .select(F.lower("pays").alias("pays"), F.concat_ws("\n", "ville", F.col(key)).alias("_k")))
    return rows.groupBy("pays").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg("_k", 14)).cast("long").alias("n_site_hours"))


def missing_hours_by_site_day(obs: DataFrame) -> DataFrame:
    """For each site and every day of its stored range: hours present, hours missing, rows."""
    keyed = obs.select(F.lower("pays").alias("pays"), "ville", "date", "heure")
    per_day = keyed.groupBy("pays", "ville", "date").agg(
        F.count_distinct("heure").alias("n_hours"), F.count(F.lit(1)).alias("n_rows"))
    span = per_day.groupBy("pays", "ville").agg(F.min("date").alias("_a"), F.max("date").alias("_b"))
    days = span.select("pays", "ville", F.explode(F.sequence("_a", "_b")).alias("date"))
    return (days.join(per_day, ["pays", "ville", "date"], "left")
            .select("pays", "ville", "date", F.coalesce("n_hours", F.lit(0)).cast("long").alias("n_hours"),
                    (24 - F.coalesce("n_hours", F.lit(0))).cast("long").alias("n_missing"),
                    F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def ingestion_lag_by_site(raw: DataFrame, sites: DataFrame, key: str = "date",
                          late_after_days: float = 7.0) -> DataFrame:
    """Rows, late rows, largest lag (hours), last observation and last arrival per site.

    Raw rows are first reduced per (lower(pays), ville), where all five
    measures combine map-side; only those few rows meet the catalogue.
    """
    _, _, ts = hourly_key_parts(F.col(key))
    lag = hours_between(F.col("ingested_at"), F.col("_ts"))
    per_key = (raw.select(F.lower("pays").alias("_p"), "ville", ts.alias("_ts"), "ingested_at")
               .filter(F.col("_ts").isNotNull())
               .groupBy("_p", "ville")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(lag > late_after_days * 24).alias("n_late"),
                    F.max(lag).alias("max_lag_hours"), F.max("_ts").alias("last_observed"),
                    F.max("ingested_at").alias("last_ingested")))
    cat = sites.select("site_id", F.lower("pays").alias("_p"), "ville")
    j = cat.join(per_key, ["_p", "ville"], "inner")
    return (j.groupBy("site_id").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"),
                                      F.max("max_lag_hours").alias("max_lag_hours"),
                                      F.max("last_observed").alias("last_observed"),
                                      F.max("last_ingested").alias("last_ingested"))
            .select("site_id", F.col("n_rows").cast("long"), F.col("n_late").cast("long"),
                    "max_lag_hours", "last_observed", "last_ingested"))


def sites_without_readings(sites: DataFrame, raw: DataFrame) -> DataFrame:
    """Catalogue sites with no raw hourly row of equal ville and pays ignoring case."""
    seen = raw.select(F.lower("pays").alias("_p"), "ville").distinct()
    cat = sites.select("site_id", "pays", "ville", F.lower("pays").alias("_p"))
    return cat.join(seen, ["_p", "ville"], "left_anti").select("site_id", "pays", "ville")


def fetch_failures_by_site(payloads: DataFrame) -> DataFrame:
    """Per requested site with a failure: fetches, failures and the latest failure's details."""
    failed = (F.col("http_status") != 200) | F.col("http_status").isNull() | F.col("properties").isNull()
    order = F.when(failed, F.struct("fetched_at", "payload_id"))
    last = F.max_by(F.when(failed, F.struct("fetched_at", "http_status", "error")), order)
    out = (payloads.groupBy(F.lower("pays").alias("pays"), "ville")
           .agg(F.count(F.lit(1)).alias("n_fetches"), F.count_if(failed).alias("n_failed"),
                last.alias("_last")))
    return out.filter(F.col("n_failed") > 0).select(
        "pays", "ville", "n_fetches", "n_failed", F.col("_last.fetched_at").alias("last_failed_at"),
        F.col("_last.http_status").alias("last_status"), F.col("_last.error").alias("last_error"))


def preview(df: DataFrame, order_by: Sequence[str] = ("date", "heure", "pays", "ville", "id"),
            n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)



DAILY_TOTALS = {
    "n_rows": "count(*)", "n_cities": "count(distinct ville)",
    "t_mean": "avg(nanvl(nullif(temperature_air, -999D), null))",
    "wind_max": "max(nanvl(intensite_vent, null))", "rain_max": "max(nanvl(precipitations_corrigees, null))",
}


def aggregate_into(df: DataFrame, target: str, keys: Sequence[str] = ("date",), aggregates: dict[str, str] = DAILY_TOTALS,
                   mode: str = "overwrite") -> DataFrame:
    """Group ``df`` by ``keys``, compute ``aggregates`` (output name: SQL expression) and write them to ``target``."""
    totals = df.groupBy(*keys).agg(*[F.expr(e).alias(name) for name, e in aggregates.items()])
    return write_table(totals, target, mode)


def wind_rose(obs: DataFrame, sectors: int = 16) -> DataFrame:
    """Hours, their share, and mean and largest wind speed per site and compass sector, clockwise from north.

    Each site-hour counts by its row with the smallest id, among rows whose direction and speed are possible.
    """
    speed, towards = F.col("intensite_vent"), F.col("direction_vent")
    valid = obs.filter(towards.between(0, 360) & (speed >= 0) & ~F.isnan(speed))
    hours = (valid.groupBy(F.lower("pays").alias("pays"), "ville", "date", "heure")
             .agg(F.min_by(F.struct(towards.alias("d"), speed.alias("s")), F.col("id")).alias("w")))
    sector = (F.floor(F.col("w.d") * sectors / 360 + 0.5) % sectors).cast("int")
    rose = (hours.groupBy("pays", "ville", sector.alias("sector"))
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("w.s").alias("speed_mean"), F.max("w.s").alias("speed_max")))
    share = F.col("n_hours") / F.sum("n_hours").over(Window.partitionBy("pays", "ville"))
    return rose.select("pays", "ville", "sector", "n_hours", share.alias("share"), "speed_mean", "speed_max")


def heat_spells(daily: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Longest runs of at least ``min_days`` consecutive days whose largest air temperature reaches ``threshold``."""
    t = F.col("temperature_air")
    hot = (daily.filter(~F.isnan(t)).groupBy("pays", "ville", "date").agg(F.max(t).alias("t")).filter(F.col("t") >= threshold))
    # Days of one run have the same distance between their date and their rank.
    rank = F.row_number().over(Window.partitionBy("pays", "ville").orderBy("date"))
    runs = hot.withColumn("_run", F.date_sub("date", rank))
    return (runs.groupBy("pays", "ville", "_run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("n_days"), F.max("t").alias("t_peak"),
                 F.min_by("date", F.struct(-F.col("t"), "date")).alias("peak_date"))
            .filter(F.col("n_days") >= min_days).drop("_run"))
