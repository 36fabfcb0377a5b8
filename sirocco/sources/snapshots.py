"""Live current-weather messages: one JSON document per site and instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.functions.text import with_match_key

#: Fields of a message by path; a name without a dot is a top-level field.
FIELDS = {
    "coord": {"lon": "double", "lat": "double"},
    "main": {"temp": "double", "feels_like": "double", "temp_min": "double", "temp_max": "double", "pressure": "int",
             "humidity": "int"},
    "wind": {"speed": "double", "deg": "int"}, "clouds": {"all": "int"},
    "sys": {"country": "string", "sunrise": "bigint", "sunset": "bigint"},
    "visibility": "int", "dt": "bigint", "timezone": "int", "id": "bigint", "name": "string",
}
CONDITION = {"id": "int", "main": "string", "description": "string"}

KELVIN = 273.15


def parse_snapshot(body) -> tuple:
    """(parsed struct, body_ok) for a message body column.

    ``body_ok`` says that the body is a JSON object. Each field is read on its own: one that is absent or of
    another type is null and leaves the others alone.
    """
    message = F.try_parse_json(body)

    def field(path: str, kind: str):
        number = kind in ("int", "bigint")
        value = F.try_variant_get(message, path, "double" if number else kind)
        return value.try_cast(kind) if number else value

    def fields(at: str, kinds: dict):
        return F.struct(*[(fields(f"{at}.{n}", k) if isinstance(k, dict) else field(f"{at}.{n}", k)).alias(n)
                          for n, k in kinds.items()])

    first = F.when(F.try_variant_get(message, "$.weather[0]", "variant").isNotNull(),
                   F.array(fields("$.weather[0]", CONDITION)))
    parsed = fields("$", FIELDS).withField("weather", first)
    return parsed, F.coalesce(F.schema_of_variant(message).startswith("OBJECT"), F.lit(False))


def current_weather_flatten(snapshots: DataFrame) -> DataFrame:
    """One typed row per message; every parsed column is null when the body doesn't parse."""
    j, ok = parse_snapshot(F.col("body"))
    staged = snapshots.select("snapshot_id", "query_city", "received_at", j.alias("_j"), ok.alias("body_ok"))
    g = F.col("_j")

    def v(c, name):
        return F.when(F.col("body_ok"), c).alias(name)

    first = F.try_element_at(g["weather"], F.lit(1))
    return staged.select(
        "snapshot_id", "query_city", "received_at", "body_ok",
        v(g["id"], "city_id"), v(g["name"], "name"), v(g["sys"]["country"], "country"),
        v(g["coord"]["lon"], "lon"), v(g["coord"]["lat"], "lat"),
        v(F.timestamp_seconds(g["dt"]), "observed_at"),
        v(first["id"], "condition_id"), v(first["main"], "condition"), v(first["description"], "description"),
        v(g["main"]["temp"] - KELVIN, "temp_c"), v(g["main"]["feels_like"] - KELVIN, "feels_like_c"),
        v(g["main"]["temp_min"] - KELVIN, "temp_min_c"), v(g["main"]["temp_max"] - KELVIN, "temp_max_c"),
        v(g["main"]["pressure"], "pressure"), v(g["main"]["humidity"], "humidity"),
        v(g["visibility"], "visibility"), v(g["wind"]["speed"], "wind_speed"), v(g["wind"]["deg"], "wind_deg"),
        v(g["clouds"]["all"], "clouds"), v(F.timestamp_seconds(g["sys"]["sunrise"]), "sunrise"),
        v(F.timestamp_seconds(g["sys"]["sunset"]), "sunset"), v(g["timezone"], "tz_offset_s"))


def site_keys(sites: DataFrame) -> DataFrame:
    """Catalogue sites by normalised city key: candidates per key and the site when unique."""
    return (with_match_key(sites.select("ville", "site_id"), "ville", "_key")
            .groupBy("_key").agg(F.count(F.lit(1)).cast("int").alias("n_candidates"),
                                 F.min("site_id").alias("_sid"))
            .select("_key", "n_candidates",
                    F.when(F.col("n_candidates") == 1, F.col("_sid")).alias("site_id")))


def snapshot_site_match(snapshots: DataFrame, sites: DataFrame) -> DataFrame:
    """Match each message to the one catalogue site whose city has the same normalised name."""
    keyed = with_match_key(snapshots.select("snapshot_id", "query_city"), "query_city", "query_key")
    j = keyed.join(site_keys(sites), keyed["query_key"] == F.col("_key"), "left")
    return j.select("snapshot_id", "query_key",
                    F.coalesce(F.col("n_candidates"), F.lit(0)).cast("int").alias("n_candidates"),
                    "site_id")
