"""Star schema of the stored hourly rows.

Two forms:

* the per-observation star: three dimensions and the fact, one row each per
  stored row, all keyed by the row's id (the load jobs' form);
* the conformed star: one dimension row per distinct member with dense ids,
  and a fact row per stored row pointing at its members.

Dimensions of the per-observation star are as long as the fact. Stored in
buckets by id, they can be looked up without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.operators.tables import assign_ids, next_id

# Month and weekday names for the time dimension, January..December and Monday..Sunday.
MONTH_NAMES = {
    "en": ["January", "February", "March", "April", "May", "June", "July", "August",
           "September", "October", "November", "December"],
    "fr": ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
           "septembre", "octobre", "novembre", "décembre"],
}
DAY_NAMES = {
    "en": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
    "fr": ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"],
}


def _names(locale: str) -> tuple[list[str], list[str]]:
    if locale not in MONTH_NAMES:
        raise ValueError(f"unsupported locale {locale!r}; use 'en' or 'fr'")
    return MONTH_NAMES[locale], DAY_NAMES[locale]


def time_attributes(date: Column, locale: str = "en") -> dict[str, Column]:
    """Calendar parts and names of a date; weekdays numbered Monday 1 to Sunday 7."""
    months, days = _names(locale)
    weekday = F.weekday(date) + 1
    return {
        "date_key": (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int"),
        "annee": F.year(date),
        "mois": F.month(date),
        "nom_mois": F.element_at(F.array(*[F.lit(m) for m in months]), F.month(date)),
        "jours": F.dayofmonth(date),
        "jours_semaine": weekday.cast("int"),
        "nom_jours": F.element_at(F.array(*[F.lit(d) for d in days]), weekday),
    }


def dim_location(obs: DataFrame) -> DataFrame:
    """(id, pays, ville), one row per stored row."""
    return obs.select("id", "pays", "ville")


def dim_time(obs: DataFrame, locale: str = "en") -> DataFrame:
    """Time dimension: one row per stored row with its calendar parts and names."""
    a = time_attributes(F.col("date"), locale)
    return obs.select("id", a["date_key"].alias("date_key"), "heure", a["annee"].alias("annee"),
                      a["mois"].alias("mois"), a["nom_mois"].alias("nom_mois"),
                      a["jours"].alias("jours"), a["jours_semaine"].alias("jours_semaine"),
                      a["nom_jours"].alias("nom_jours"))


def dim_wet_bulb(obs: DataFrame) -> DataFrame:
    """(id, temperature_humide), one row per stored row."""
    return obs.select("id", "temperature_humide")


def fact_lookup_join(obs: DataFrame, dims: Mapping[str, DataFrame],
                     air_column: str = "temperature_air") -> DataFrame:
    """The fact of the per-observation star: every foreign key is the row's id.

    A row whose id a dimension lacks is dropped; none is multiplied. Inputs with the same buckets or partitions by id
    are joined without an exchange. ``air_column`` chooses the air-temperature measure; the wet-bulb column
    reproduces the load jobs' historical mapping.
    """
    for name in ("dim_temps", "dim_temperature_humide", "dim_location"):
        obs = obs.join(dims[name].select("id"), "id", "left_semi")
    return obs.select(F.col("id").alias("temps_id"), F.col("id").alias("temperature_humide_id"),
                      F.col("id").alias("location_id"), "humidite_relative",
                      F.col(air_column).alias("temperature_air"))


def conformed_dimensions(obs: DataFrame, locale: str = "en", known: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Distinct members of the three dimensions with dense ids in natural-key order.

    With ``known`` dimensions, only the members that they lack, with ids that continue after theirs.
    """
    members = {
        "dim_location": obs.select(F.lower("pays").alias("pays"), "ville"),
        "dim_temps": obs.select(time_attributes(F.col("date"), locale)["date_key"].alias("date_key"), "heure"),
        "dim_temperature_humide": obs.select("temperature_humide")}
    found = {}
    for name, rows in members.items():
        keys, start = rows.columns, 1
        rows = rows.distinct()
        if known:
            held = known[name].select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            rows, start = rows.join(held, same, "left_anti"), next_id(known[name])
        found[name] = assign_ids(rows, keys, start=start)
    attributes = time_attributes(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), locale)
    found["dim_temps"] = found["dim_temps"].select("id", "date_key", "heure", *[
        attributes[k].alias(k) for k in ("annee", "mois", "nom_mois", "jours", "jours_semaine", "nom_jours")])
    return found


def conformed_fact(obs: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows pointing at conformed dimension members.

    Each dimension holds one row per distinct member, far fewer than the
    observations; the joins are left to the optimizer, which broadcasts a
    dimension when its measured size is below the broadcast threshold and
    shuffles otherwise.
    """
    loc = dims["dim_location"].select(F.col("id").alias("location_id"),
                                      F.col("pays").alias("_pl"), F.col("ville").alias("_vl"))
    tim = dims["dim_temps"].select(F.col("id").alias("temps_id"), F.col("date_key").alias("_dk"),
                                   F.col("heure").alias("_hr"))
    wet = dims["dim_temperature_humide"].select(F.col("id").alias("temperature_humide_id"),
                                                F.col("temperature_humide").alias("_wb"))
    a = time_attributes(F.col("date"))
    base = obs.select(F.col("id").alias("source_id"), F.lower("pays").alias("_p"), "ville",
                      a["date_key"].alias("_d"), "heure", "temperature_humide",
                      "humidite_relative", "temperature_air")
    fact = (base.join(loc, (base["_p"] == loc["_pl"]) & (base["ville"] == loc["_vl"]), "inner")
            .join(tim, (F.col("_d") == tim["_dk"]) & (F.col("heure") == tim["_hr"]), "inner")
            .join(wet, F.col("temperature_humide").eqNullSafe(wet["_wb"]), "inner"))
    return fact.select("source_id", "temps_id", "temperature_humide_id", "location_id",
                       "humidite_relative", "temperature_air")


def integrity_check(dims: Mapping[str, DataFrame], fact: DataFrame,
                    fact_keys: Mapping[str, str] | None = None) -> DataFrame:
    """One row per check: repeated primary keys, null required columns, orphan keys.

    Each dimension gets ``pk_duplicates`` (id values held more than once) and
    ``not_null`` (rows with a null id, or a null date_key in dim_temps); each
    fact foreign key gets ``orphans`` (non-null keys absent from its dimension,
    found with a left anti join).
    """
    spark = fact.sparkSession
    fact_keys = fact_keys or {"temps_id": "dim_temps", "temperature_humide_id": "dim_temperature_humide",
                              "location_id": "dim_location"}
    parts = []
    for name, dim in dims.items():
        dup = (dim.filter(F.col("id").isNotNull()).groupBy("id").count().filter("count > 1")
               .agg(F.count(F.lit(1)).alias("violations")))
        parts.append(dup.select(F.lit("pk_duplicates").alias("check"), F.lit(name).alias("table"),
                                F.lit("id").alias("column"), "violations"))
        required = ["id"] + (["date_key"] if name == "dim_temps" else [])
        for c in required:
            nn = dim.agg(F.count_if(F.col(c).isNull()).alias("violations"))
            parts.append(nn.select(F.lit("not_null").alias("check"), F.lit(name).alias("table"),
                                   F.lit(c).alias("column"), "violations"))
    for key, dim_name in fact_keys.items():
        # One row per key before the shuffle; the fact has many rows for each member.
        keys = fact.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("_n"))
        orphans = keys.join(dims[dim_name].select(F.col("id").alias("_k")), "_k", "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
                     .select(F.lit("orphans").alias("check"), F.lit("meteo_fait").alias("table"),
                             F.lit(key).alias("column"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("long"))
