"""Table maintenance for the stored hourly table: ids, inserts, merges, deletes.

Parquet has no row-level writes, so every operation is expressed as a
DataFrame (rows to append, or the whole table after a change) that the
caller writes to a new location or appends. Keys compare pays ignoring case.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirocco.io import cut_lineage
from sirocco.schemas import LOAD_COLUMNS, MEASURES, RAW_CODES, STORED_COLUMNS

SITE_HOUR = ["_pl", "ville", "date", "heure"]


def with_site_hour_key(df: DataFrame) -> DataFrame:
    """Add ``_pl`` = lower(pays), the case-free part of the site-hour key."""
    return df.withColumn("_pl", F.lower("pays"))


def catalogue_names(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Raw hourly rows of catalogue sites, with ``pays`` as the catalogue spells it."""
    cat = sites.select(F.lower("pays").alias("_pl"), F.col("ville").alias("_v"),
                       F.col("pays").alias("_cat_pays")).dropDuplicates(["_pl", "_v"])
    return (rows.join(cat, (F.lower(rows["pays"]) == cat["_pl"]) & (rows["ville"] == cat["_v"]))
            .select("date", "ville", F.col("_cat_pays").alias("pays"), *RAW_CODES))


def catalogue_keys(sites: DataFrame) -> DataFrame:
    """``(_pl, ville, site_id, site_pays)``: one catalogue site per lower-case pays and ville, the smallest id."""
    return (sites.groupBy(F.lower("pays").alias("_pl"), "ville").agg(F.min(F.struct("site_id", "pays")).alias("s"))
            .select("_pl", "ville", F.col("s.site_id").alias("site_id"), F.col("s.pays").alias("site_pays")))


def next_id(stored: DataFrame, id_col: str = "id") -> int:
    """Largest stored id + 1 (1 for an empty table)."""
    mx = stored.agg(F.max(id_col)).first()[0]
    return int(mx or 0) + 1


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], start: int = 1, step: int = 1,
               id_col: str = "id") -> DataFrame:
    """Consecutive ids ``start, start+step, ...`` following a stated order.

    A global sort range-partitions the rows; each row's position is the row
    count of the earlier partitions plus its place within its own partition.
    The sorted, tagged rows are checkpointed so the partition counts and the
    final numbering see the same partitioning; only one count per partition
    reaches the driver. Rows equal in the order take consecutive ids in any
    order; the ids never depend on how the input was split.
    """
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    tagged = (df.orderBy(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    pos = F.col("_off") + within
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(id_col, (F.lit(start) + F.lit(step) * pos).cast("long"))
    return out.select(id_col, *[c for c in df.columns if c != id_col])


def smallest_per_site_hour(rows: DataFrame) -> DataFrame:
    """One row per site-hour (lower(pays), ville, date, heure): the smallest by the 11 measures."""
    keyed = with_site_hour_key(rows)
    best = keyed.groupBy(*SITE_HOUR).agg(F.min(F.struct(*MEASURES, "pays")).alias("_b"))
    return best.select(*SITE_HOUR, *[F.col("_b." + c).alias(c) for c in [*MEASURES, "pays"]])


def _date_window(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Restrict ``stored`` to the date span of ``rows`` so a date-partitioned table is pruned."""
    lo, hi = rows.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return stored.limit(0)
    return stored.filter(F.col("date").between(F.lit(lo), F.lit(hi)))


def stored_site_hours(stored: DataFrame) -> DataFrame:
    """Distinct site-hour keys of the stored table."""
    return with_site_hour_key(stored).select(*SITE_HOUR).distinct()


def insert_missing(stored: DataFrame, clean: DataFrame, start: int | None = None) -> DataFrame:
    """Rows to append: cleaned site-hours the stored table lacks, with continuing ids.

    Per new site-hour the candidate smallest by the measures is kept; ids begin at ``start``, by default
    after the largest stored id, in order of date, heure, pays, ville.
    """
    # The reduced source feeds the date window, the anti join and the numbering; keep it once.
    best = smallest_per_site_hour(clean).persist()
    existing = stored_site_hours(_date_window(best, stored))
    new = best.join(existing, SITE_HOUR, "left_anti")
    ordered = assign_ids(new.select(*LOAD_COLUMNS), ["date", "heure", "pays", "ville"],
                         start=next_id(stored) if start is None else start)
    best.unpersist()  # the numbered rows are checkpointed
    return ordered.select(*STORED_COLUMNS)


def latest_per_site_hour(rows: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """One row per site-hour: the latest by ``arrival``, ties to the smallest measures."""
    keyed = with_site_hour_key(rows)
    order = F.struct((-F.unix_micros(F.col(arrival))).alias("_t"), *MEASURES)
    best = keyed.groupBy(*SITE_HOUR).agg(F.min_by(F.struct(*MEASURES, "pays"), order).alias("_b"))
    return best.select(*SITE_HOUR, *[F.col("_b." + c).alias(c) for c in [*MEASURES, "pays"]])


#: Repair of stored fill values by readings delivered later.
REPAIR_FILLS = "stored.temperature_air = -999 and delivered.temperature_air <> -999"


def merge(stored: DataFrame, delivered: DataFrame, update: str | None = "true", insert: str | None = "true") -> DataFrame:
    """The stored table after merging ``delivered``, one reading per site-hour, with a column ``change``.

    ``update`` and ``insert`` are SQL conditions on the rows ``stored`` and ``delivered``, or None to leave that
    branch out; a comparison with null is not met. A stored row of a delivered site-hour that meets ``update`` takes
    all measures and keeps its other columns (``change`` is ``updated``). Delivered rows without a stored site-hour
    that meet ``insert``, which sees only ``delivered``, are added (``inserted``) with ids after the largest stored
    one, in order of date, heure, pays, ville. Every other stored row stays as it is.
    """
    delivered = cut_lineage(delivered)
    merged = stored.select(*STORED_COLUMNS, F.lit(None).cast("string").alias("change"))
    if update is not None:
        old, new = with_site_hour_key(stored).alias("stored"), delivered.withColumn("_found", F.lit(True)).alias("delivered")
        same = [F.col(f"stored.{c}") == F.col(f"delivered.{c}") for c in SITE_HOUR]
        met = F.coalesce(F.col("delivered._found") & F.expr(update), F.lit(False))
        joined = old.join(new, same, "left").withColumn("_met", met)
        merged = joined.select(
            *[F.when(F.col("_met"), F.col(f"delivered.{c}")).otherwise(F.col(f"stored.{c}")).alias(c) if c in MEASURES
              else F.col(f"stored.{c}") for c in STORED_COLUMNS], F.when(F.col("_met"), "updated").alias("change"))
    if insert is not None:
        absent = delivered.join(stored_site_hours(_date_window(delivered, stored)), SITE_HOUR, "left_anti")
        fresh = absent.alias("delivered").where(F.expr(insert)).select(*LOAD_COLUMNS)
        fresh = assign_ids(fresh, ["date", "heure", "pays", "ville"], start=next_id(stored))
        merged = merged.unionByName(fresh.withColumn("change", F.lit("inserted")))
    return merged


def write_merged(merged: DataFrame, target: str) -> tuple[DataFrame, dict[str, int]]:
    """Write a merged table to the new folder ``target``; returns it and the rows updated and inserted.

    The rows are counted while they are written, so the merge runs once.
    """
    seen = Observation()
    counts = [F.count_if(F.col("change") == c).alias(c) for c in ("updated", "inserted")]
    merged.observe(seen, *counts).drop("change").write.parquet(target)
    return merged.sparkSession.read.parquet(target), seen.get


def ensure_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create the table ``name`` of Spark's catalogue, and its database, if absent."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rpartition('.')[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")


def reload_table(rows: DataFrame, name: str) -> DataFrame:
    """Replace all that the table ``name`` holds by ``rows``, which must not be read from it; returns the table.

    The table is created if absent and stays, empty, when there are no rows.
    """
    spark = rows.sparkSession
    ensure_table(spark, name, rows.schema)
    rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    return spark.table(name)


def delete_by_key(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The stored table without rows whose (pays ignoring case, ville, date) is in ``keys``."""
    k = keys.select(F.lower("pays").alias("_pl"), "ville", "date").distinct()
    return with_site_hour_key(stored).join(k, ["_pl", "ville", "date"], "left_anti").select(*stored.columns)


def fill_value_days(stored: DataFrame, column: str = "temperature_air", fill: float = -999.0) -> DataFrame:
    """Site-days holding a fill value in ``column``: the default keys to withdraw."""
    return stored.filter(F.col(column) == fill).select("pays", "ville", "date").distinct()


DEFAULT_PREDICATES = ["temperature_air >= 40", "precipitations_corrigees >= 50"]


def filter_any(df: DataFrame, predicates: Iterable[str] = DEFAULT_PREDICATES) -> DataFrame:
    """Rows meeting at least one SQL predicate; a null comparison is not a match."""
    cond = F.lit(False)
    for p in predicates:
        cond = cond | F.coalesce(F.expr(p), F.lit(False))
    return df.filter(cond)


def write_table(df: DataFrame, target: str, mode: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``target``, or overwrite it; returns the table."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")
    df.write.mode(mode).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def filter_into(df: DataFrame, target: str, predicates: Iterable[str] = DEFAULT_PREDICATES,
                mode: str = "overwrite") -> DataFrame:
    """Write the rows meeting at least one predicate to ``target``; returns that table."""
    return write_table(filter_any(df, predicates), target, mode)


def unique_match_lookup(rows: DataFrame, stored: DataFrame, mode: str = "unique") -> DataFrame:
    """Attach at most one stored row per site-hour (``unique``: largest id, ``first``: smallest).

    ``all`` attaches every match. The stored side is reduced to one row per
    key before the join in the first two modes, so rows never multiply.
    """
    lk = with_site_hour_key(stored).select(*SITE_HOUR, "id", "temperature_air")
    if mode in ("unique", "first"):
        pick = F.max_by if mode == "unique" else F.min_by
        lk = lk.groupBy(*SITE_HOUR).agg(pick(F.struct("id", "temperature_air"), F.col("id")).alias("_m"))
        lk = lk.select(*SITE_HOUR, F.col("_m.id").alias("stored_id"),
                       F.col("_m.temperature_air").alias("stored_temperature_air"))
    elif mode == "all":
        lk = lk.select(*SITE_HOUR, F.col("id").alias("stored_id"),
                       F.col("temperature_air").alias("stored_temperature_air"))
    else:
        raise ValueError(f"mode must be unique, first or all, not {mode!r}")
    left = rows.withColumn("_pl", F.lower("pays"))
    cond = [left[c] == lk[c] for c in SITE_HOUR]
    j = left.join(lk, cond, "left")
    return j.select(left["time_key"], left["ville"], left["pays"], left["date"], left["heure"],
                    left["T2M"], left["ingested_at"], "stored_id", "stored_temperature_air")


def select_sites(sites: DataFrame, countries: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Catalogue sites of the requested countries (case and surrounding space ignored).

    Returns (sites, unknown requested countries). The request list comes from
    the caller and is small; the catalogue is joined against it.
    """
    spark = sites.sparkSession
    req = spark.createDataFrame([(c,) for c in countries], "requested string")
    req = req.select("requested", F.lower(F.btrim("requested")).alias("_k"))
    cat = sites.withColumn("_k", F.lower(F.btrim("pays")))
    chosen = cat.join(req.select("_k").distinct(), "_k", "left_semi").select(
        "site_id", "pays", "ville", "lat", "lon")
    unknown = req.join(cat.select("_k").distinct(), "_k", "left_anti").select("requested").distinct()
    return chosen, unknown


def union_batches(frames: Sequence[DataFrame], empty: DataFrame | None = None) -> DataFrame:
    """UNION ALL by column name; a column one side lacks becomes null. Without frames, the table ``empty``."""
    if not frames:
        if empty is None:
            raise ValueError("without frames, union_batches needs the table to return")
        return empty
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
