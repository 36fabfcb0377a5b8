"""Manual-station text feed: free-text names, mixed time formats, numbers as text.

Everything here is built-in string, regex and date expressions, evaluated
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.functions.text import match_key
from sirocco.sources.snapshots import site_keys

# French month names, January..December, as written in the feed's long dates.
FRENCH_MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin", "juillet", "août",
                 "septembre", "octobre", "novembre", "décembre"]


def normalize_station_names(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per distinct station text: its key and the unique catalogue site with that key."""
    st = feed.select("station").distinct().withColumn("station_key", match_key(F.col("station")))
    j = st.join(site_keys(sites), st["station_key"] == F.col("_key"), "left")
    return j.select("station", "station_key",
                    F.coalesce(F.col("n_candidates"), F.lit(0)).cast("int").alias("n_candidates"),
                    "site_id")


def _num(text: Column) -> Column:
    return text.try_cast("double")


def parse_temperature(t: Column) -> Column:
    """Decimal with point or comma, optional space and °C or C suffix."""
    m = r"^\s*(-?[0-9]+(?:[.,][0-9]+)?)\s*(?:°C|°c|C|c)?\s*$"
    return F.when(t.rlike(m), _num(F.replace(F.regexp_extract(t, m, 1), F.lit(","), F.lit("."))))


def parse_pressure(t: Column) -> Column:
    """Decimal with ',' thousands and '.' decimals, or ' ' thousands and ',' decimals, or plain."""
    s = F.btrim(t)
    comma_thousands = r"^-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"
    space_thousands = r"^-?[0-9]{1,3}( [0-9]{3})+(,[0-9]+)?$"
    plain = r"^-?[0-9]+([.,][0-9]+)?$"
    return (F.when(s.rlike(comma_thousands), _num(F.replace(s, F.lit(","), F.lit(""))))
            .when(s.rlike(space_thousands),
                  _num(F.replace(F.replace(s, F.lit(" "), F.lit("")), F.lit(","), F.lit("."))))
            .when(s.rlike(plain), _num(F.replace(s, F.lit(","), F.lit(".")))))


def parse_implied_decimals(t: Column, places: int = 2) -> Column:
    """Digits with implied decimals: ``123`` -> 1.23."""
    s = F.btrim(t)
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast("long") / (10 ** places))


def parse_flag(t: Column) -> Column:
    """true/y/1/oui -> true, false/n/0/non -> false, case ignored."""
    s = F.lower(F.btrim(t))
    return (F.when(s.isin("true", "y", "1", "oui"), F.lit(True))
            .when(s.isin("false", "n", "0", "non"), F.lit(False)))


def parse_list(t: Column) -> Column:
    """``[a,b]`` -> array of items; ``[]`` -> empty array."""
    s = F.btrim(t)
    inner = F.regexp_extract(s, r"^\[(.*)\]$", 1)
    return (F.when(s == "[]", F.array().cast("array<string>"))
            .when(s.rlike(r"^\[.*\]$"), F.split(inner, ",")))


CAST_COLUMNS = [("temp_c", "temp_text", parse_temperature), ("pressure_hpa", "pressure_text", parse_pressure),
                ("precip_mm", "precip_text", parse_implied_decimals), ("manual", "manual_flag", parse_flag),
                ("tags", "tags", parse_list)]


def cast_station_text(feed: DataFrame) -> DataFrame:
    """Typed values of the number, flag and list texts, with the columns that failed to parse."""
    typed = [fn(F.col(src)).alias(name) for name, src, fn in CAST_COLUMNS]
    bad = [F.when(F.col(src).isNotNull() & fn(F.col(src)).isNull(), F.lit(name))
           for name, src, fn in CAST_COLUMNS]
    return feed.select("line_id", *typed, F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_columns"))


def _offset_seconds(z: Column) -> Column:
    """``UTC``/``GMT``/null -> 0; ``±HH:MM`` or ``±HHMM`` -> signed seconds; other text -> null."""
    s = F.upper(F.btrim(z))
    m = r"^([+-])([0-9]{2}):?([0-9]{2})$"
    secs = (F.regexp_extract(s, m, 2).cast("int") * 3600 + F.regexp_extract(s, m, 3).cast("int") * 60)
    signed = F.when(F.regexp_extract(s, m, 1) == "-", -secs).otherwise(secs)
    return (F.when(z.isNull() | s.isin("UTC", "GMT", "Z"), F.lit(0))
            .when(s.rlike(m), signed))


def _instant(y, mo, d, h, mi, sec, offset) -> Column:
    """UTC instant of wall-clock fields at ``offset`` seconds east of UTC (null if impossible)."""
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", y, mo, d), "yyyy-MM-dd")
    ok = date.isNotNull() & (h < 24) & (mi < 60) & (sec < 60)
    secs = F.unix_date(date).cast("long") * 86400 + h * 3600 + mi * 60 + sec - offset
    return F.when(ok, F.timestamp_seconds(secs))


def parse_observed_text(text: Column, zone: Column) -> Column:
    """One UTC instant from the feed's mixed time formats, null when none applies.

    Digits alone are epoch seconds, except ten digits from 19 or 20 on (``yyyyMMddHH``) and eight that form a
    calendar date, which lack an hour.
    """
    t = F.btrim(F.regexp_replace(text, r"[\s ]+", " "))
    off = _offset_seconds(zone)

    def g(pattern, i):
        return F.regexp_extract(t, pattern, i).try_cast("int")

    iso_local = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    slash = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
    key = r"^(19[0-9]{2}|20[0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})$"
    epoch, last_second = t.try_cast("long"), 253_402_300_799
    day_only = t.rlike(r"^[0-9]{8}$") & F.try_to_date(t, "yyyyMMdd").isNotNull()
    iso_off = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})$"
    french = r"^([0-9]{1,2}) (\p{L}+) ([0-9]{4}) ([0-9]{1,2})h([0-9]{2})$"
    month_fr = F.array_position(F.array(*[F.lit(m) for m in FRENCH_MONTHS]),
                                F.lower(F.regexp_extract(t, french, 2))).cast("int")
    own_off = _offset_seconds(F.regexp_extract(t, iso_off, 7))
    return (F.when(t.rlike(iso_local), _instant(g(iso_local, 1), g(iso_local, 2), g(iso_local, 3),
                                                  g(iso_local, 4), g(iso_local, 5), g(iso_local, 6), off))
            .when(t.rlike(slash), _instant(g(slash, 3), g(slash, 2), g(slash, 1), g(slash, 4), g(slash, 5),
                                           F.lit(0), off))
            .when(t.rlike(key), _instant(g(key, 1), g(key, 2), g(key, 3), g(key, 4), F.lit(0), F.lit(0), off))
            .when(t.rlike(r"^[0-9]+$"), F.when(~day_only & (epoch <= last_second), F.timestamp_seconds(epoch)))
            .when(t.rlike(iso_off), _instant(g(iso_off, 1), g(iso_off, 2), g(iso_off, 3), g(iso_off, 4),
                                             g(iso_off, 5), g(iso_off, 6), own_off))
            .when(t.rlike(french) & (month_fr > 0),
                  _instant(g(french, 3), month_fr, g(french, 1), g(french, 4), g(french, 5), F.lit(0), off)))


def normalize_timestamps(feed: DataFrame, text: str = "observed_text", zone: str = "zone") -> DataFrame:
    """One UTC ``observed_at`` per line, with ``ok`` false where the text doesn't parse."""
    ts = parse_observed_text(F.col(text), F.col(zone))
    return feed.select("line_id", ts.alias("observed_at")).withColumn("ok", F.col("observed_at").isNotNull())


ACCEPTED_COLUMNS = ["line_id", "site_id", "observed_at", "temp_c", "pressure_hpa", "precip_mm", "manual",
                    "tags", "remark"]
REJECT_COLUMNS = ["line_id", "station", "observed_text", "failed_check", "bad_columns"]


def tag_station_lines(feed: DataFrame, sites: DataFrame) -> DataFrame:
    """Every line parsed and matched, with its first failed check (SITE, TIME or a column) and a flag.

    Station names are matched once per distinct name (a small table joined
    back); times and numbers are parsed in the same projection.
    """
    names = normalize_station_names(feed, sites).select("station", "site_id")
    ts = parse_observed_text(F.col("observed_text"), F.col("zone"))
    typed = [fn(F.col(src)).alias(name) for name, src, fn in CAST_COLUMNS]
    bad = [F.when(F.col(src).isNotNull() & fn(F.col(src)).isNull(), F.lit(name))
           for name, src, fn in CAST_COLUMNS]
    rows = feed.join(names, "station", "left").select(
        "line_id", "site_id", ts.alias("observed_at"), *typed,
        F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_columns"), "remark",
        "station", "observed_text")
    check = (F.when(F.col("site_id").isNull(), F.lit("SITE"))
             .when(F.col("observed_at").isNull(), F.lit("TIME"))
             .when(F.size("bad_columns") > 0, F.col("bad_columns")[0]))
    return rows.withColumn("failed_check", check).withColumn("accepted", F.col("failed_check").isNull())


def station_text_load(feed: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed readings tied to catalogue sites, rejected lines with their first failed check)."""
    tagged = tag_station_lines(feed, sites)
    return (tagged.filter("accepted").select(*ACCEPTED_COLUMNS),
            tagged.filter(~F.col("accepted")).select(*REJECT_COLUMNS))
