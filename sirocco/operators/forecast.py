"""Short forecasts of a site's daily air temperature, with their own test on the last known days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SITE = ("pays", "ville")
#: Days over which a site's level is taken.
LEVEL_DAYS = 21
#: How many observed pairs the starting guess of one half counts as.
PRIOR_PAIRS = 10


def temperature_forecast(days: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecasts for the ``horizon`` days after each site's last temperature, and the same for its last known days.

    A forecast is the site's recent level plus the part of the latest day's distance from it that usually remains.
    That part is learned from the site's own past. ``kind`` is ``test`` for the last known days, which are forecast
    from the days before them only, else ``future``. A site without an earlier temperature gives no rows.

    A site's days are brought together once, after repeated rows of a day are averaged.
    """
    known = F.col("temperature_air").isNotNull() & ~F.isnan("temperature_air")
    daily = days.where(known).groupBy(*SITE, F.unix_date("date").alias("_d")).agg(F.avg("temperature_air").alias("_t"))
    by_day = Window.partitionBy(*SITE).orderBy("_d")
    daily = (daily.withColumn("_level", F.avg("_t").over(by_day.rangeBetween(1 - LEVEL_DAYS, 0)))
             .withColumn("_later", F.avg("_t").over(by_day.rangeBetween(1, horizon)) - F.col("_level"))
             .withColumn("_off", F.col("_t") - F.col("_level"))
             .withColumn("_last", F.max("_d").over(Window.partitionBy(*SITE))))

    def seen_until(cut: Column, name: str) -> list[Column]:
        """The latest day up to ``cut`` and the sums that tell how much of a distance remains."""
        pair = (F.col("_d") + horizon <= cut) & F.col("_later").isNotNull()
        return [F.max(F.when(F.col("_d") <= cut, F.struct("_d", "_t", "_level"))).alias(f"_{name}"),
                F.sum(F.when(pair, F.col("_off") * F.col("_later"))).alias(f"_{name}_xy"),
                F.sum(F.when(pair, F.col("_off") * F.col("_off"))).alias(f"_{name}_xx"),
                F.count(F.when(pair, 1)).alias(f"_{name}_n")]

    def forecast(name: str) -> Column:
        own = F.try_divide(F.col(f"_{name}_xy"), F.col(f"_{name}_xx"))
        own = F.least(F.greatest(F.coalesce(own, F.lit(0.5)), F.lit(0.0)), F.lit(1.0))
        n = F.col(f"_{name}_n")
        part = (own * n + 0.5 * PRIOR_PAIRS) / (n + PRIOR_PAIRS)
        latest = F.col(f"_{name}")
        return F.nanvl(latest["_level"] + part * (latest["_t"] - latest["_level"]), latest["_t"])

    last = F.col("_last")
    recent = F.map_from_entries(F.collect_list(F.when(F.col("_d") > last - horizon, F.struct("_d", "_t"))))
    sites = (daily.groupBy(*SITE, "_last")
             .agg(recent.alias("_recent"), *seen_until(last - horizon, "test"), *seen_until(last, "future"))
             .where("_test is not null"))
    kinds = F.array(*[F.struct(F.lit(name).alias("kind"), cut.alias("cut"), forecast(name).alias("forecast"))
                      for name, cut in (("test", last - horizon), ("future", last))])
    return (sites.select(*SITE, "_recent", F.explode(kinds).alias("_k"))
            .select(*SITE, "_recent", "_k", F.explode(F.sequence(F.col("_k.cut") + 1, F.col("_k.cut") + horizon)).alias("_d"))
            .select(*SITE, F.date_from_unix_date("_d").alias("date"), "_k.kind",
                    F.try_element_at("_recent", F.col("_d")).alias("actual"), "_k.forecast"))
