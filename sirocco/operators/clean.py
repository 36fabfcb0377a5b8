"""Cleaning of raw hourly rows: time keys, missing values, duplicates, fill values.

The chain mirrors the hourly load: split the time key, drop incomplete rows,
drop exact repeats, drop fill values, rename the API codes to stored names.
Every step is a narrow projection or filter except the distinct, which is a
single hash aggregate with map-side combine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirocco.functions.timekeys import hourly_key_parts
from sirocco.schemas import FILL_GUARD, LOAD_COLUMNS, RAW_CODES, STORED_NAMES

NUMERIC_TYPES = (T.DoubleType, T.FloatType)


def split_date_hour(df: DataFrame, key: str = "date", keep_key_as: str | None = "time_key",
                    with_ts: bool = True) -> DataFrame:
    """Split a ``yyyyMMddHH`` key into ``date``, ``heure`` (``HH:00:00``) and ``ts``.

    Invalid keys (daily keys, hour 24, impossible dates, other text) give nulls.
    The key column is kept under ``keep_key_as`` (dropped when None); the new
    columns go last and replace columns of the same name.
    """
    out = df
    if keep_key_as and keep_key_as != key:
        out = out.withColumnRenamed(key, keep_key_as)
        key = keep_key_as
    date, heure, ts = hourly_key_parts(F.col(key))
    parts = {"date": date, "heure": heure, **({"ts": ts} if with_ts else {})}
    keep = [c for c in out.columns if c not in parts and (keep_key_as or c != key)]
    return out.select(*keep, *[v.alias(k) for k, v in parts.items()])


def missing_any(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when any of ``subset`` (default all columns) is null, or NaN for floats."""
    cols = list(subset) if subset else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for c in cols:
        cond = F.col(c).isNull()
        if isinstance(types[c], NUMERIC_TYPES):
            cond = cond | F.isnan(F.col(c))
        conds.append(cond)
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return out


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows in which no column of ``subset`` (default all) is null or NaN."""
    return df.filter(~missing_any(df, subset))


DEFAULT_BOUNDS: dict[str, tuple[float, float | None]] = {
    "T2MWET": (FILL_GUARD, None), "RH2M": (FILL_GUARD, None)}


def in_bounds(bounds: Mapping[str, tuple[float, float | None]]) -> Column:
    """True when every bounded column is a number within its bounds (null/NaN fail)."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        x = F.col(c)
        ok = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(lo))
        if hi is not None:
            ok = ok & (x <= F.lit(hi))
        cond = cond & ok
    return cond


def filter_valid_range(df: DataFrame,
                       bounds: Mapping[str, tuple[float, float | None]] | None = None) -> DataFrame:
    """Keep rows whose wet-bulb temperature and relative humidity are at least -30.

    ``bounds`` adds further columns with a lower and optional upper bound.
    ``NaN >= -30`` is true in Spark, so NaN is rejected explicitly.
    """
    merged = dict(DEFAULT_BOUNDS)
    merged.update(bounds or {})
    return df.filter(in_bounds(merged))


def rename_measures(df: DataFrame, mapping: Mapping[str, str] = STORED_NAMES) -> DataFrame:
    """Rename API codes to stored measure names; absent codes are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def conform_schema(df: DataFrame, columns: Sequence[str] = LOAD_COLUMNS) -> DataFrame:
    """Select exactly ``columns`` by name and in order; fail naming a missing one."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"load column(s) missing from input: {', '.join(missing)}")
    return df.select(*columns)


def clean_observations(raw: DataFrame, key: str = "date",
                       bounds: Mapping[str, tuple[float, float | None]] | None = None) -> DataFrame:
    """The hourly cleaning chain; returns the 15 load columns.

    Split the key (invalid keys dropped), drop rows with any null or NaN,
    keep one copy of identical rows, keep rows within the fill-value guard,
    rename the codes to stored names.
    """
    codes = [c for c in RAW_CODES if c in raw.columns]
    base = raw.select(key, "ville", "pays", *codes)
    split = split_date_hour(base, key=key, keep_key_as=None, with_ts=False)
    complete = drop_incomplete(split)
    distinct = complete.dropDuplicates()
    in_range = filter_valid_range(distinct, bounds)
    return conform_schema(rename_measures(in_range))


def clean_with_arrival(raw: DataFrame) -> DataFrame:
    """Rows that meet the rules of :func:`clean_observations`, repeats included, with their arrival time."""
    split = split_date_hour(raw.select("date", "ville", "pays", *RAW_CODES, "ingested_at"), keep_key_as=None, with_ts=False)
    return rename_measures(filter_valid_range(drop_incomplete(split)))


REJECT_RULES = ["BAD_KEY", "UNKNOWN_SITE", "MISSING", "OUT_OF_RANGE"]


def quarantine_rows(raw: DataFrame, sites: DataFrame, key: str = "date") -> DataFrame:
    """Tag each raw hourly row with the first rule it fails (null when accepted).

    Rules in order: BAD_KEY, UNKNOWN_SITE (no catalogue site of equal ville and
    pays equal ignoring case), MISSING (a measure null or NaN), OUT_OF_RANGE
    (T2MWET or RH2M below -30). The site check is a left join against the
    distinct catalogue keys, which are unique per (lower(pays), ville), so no
    row multiplies. Spark broadcasts the catalogue keys when their measured
    size allows and shuffles both sides otherwise.
    """
    site_keys = (sites.select(F.lower("pays").alias("_pays_l"), F.col("ville").alias("_ville"))
                 .distinct().withColumn("_known", F.lit(True)))
    joined = raw.join(site_keys,
                      (F.lower(raw["pays"]) == site_keys["_pays_l"]) & (raw["ville"] == site_keys["_ville"]),
                      "left")
    date, _, _ = hourly_key_parts(F.col(key))
    codes = [c for c in RAW_CODES if c in raw.columns]
    missing = missing_any(raw, codes)
    code = (F.when(date.isNull(), "BAD_KEY")
            .when(F.col("_known").isNull(), "UNKNOWN_SITE")
            .when(missing, "MISSING")
            .when(~in_bounds(DEFAULT_BOUNDS), "OUT_OF_RANGE"))
    message = (F.when(code == "BAD_KEY", F.concat(F.lit("invalid time key: "), F.coalesce(F.col(key), F.lit("null"))))
               .when(code == "UNKNOWN_SITE", F.concat(F.lit("no catalogue site for "),
                                                      F.coalesce(F.col("pays"), F.lit("null")), F.lit("/"),
                                                      F.coalesce(F.col("ville"), F.lit("null"))))
               .when(code == "MISSING", F.lit("a measure is null or NaN"))
               .when(code == "OUT_OF_RANGE", F.lit("T2MWET or RH2M below -30")))
    return joined.select(*raw.columns, code.alias("error_code"), message.alias("error_message"))


def revised_readings(clean: DataFrame) -> DataFrame:
    """Site-hours delivered with two or more distinct sets of readings.

    ``clean`` is cleaned hourly rows; pays is compared in lower case. Rows are
    made distinct on the lower-cased key first, then grouped by site-hour.
    """
    keyed = clean.withColumn("pays", F.lower("pays")).dropDuplicates()
    return (keyed.groupBy("pays", "ville", "date", "heure")
            .agg(F.count(F.lit(1)).alias("n_versions"),
                 F.min("temperature_air").alias("t_min"), F.max("temperature_air").alias("t_max"),
                 F.min("humidite_relative").alias("rh_min"), F.max("humidite_relative").alias("rh_max"))
            .filter(F.col("n_versions") >= 2))


def drop_stored_duplicates(stored: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep one of each set of stored rows equal in all columns but the id: the smallest id."""
    others = [c for c in stored.columns if c != id_col]
    return stored.groupBy(*others).agg(F.min(id_col).alias(id_col)).select(*stored.columns)
