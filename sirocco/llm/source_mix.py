"""Mixing text sources to target weights, by drawing fixed-length blocks of words.

The texts of a source, one after the other, are cut into blocks of equal
length. Each output shard draws how many blocks it takes from each source. The
slots that a source gets are numbered through all shards and mapped to its
blocks by a pseudorandom permutation of their numbers, a new one whenever all
blocks are used up, so no block comes again before all others have come.
Everything depends on keys and a seed only, so runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirocco.io import work_dir
from sirocco.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024
CELLS = 4096
SLOTS_PER_SHARD = 4096
PERMUTATION_ROUNDS = 8


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``number`` and ``target`` to ``sizes (source, source_size)``, one row per source.

    Sources in the order of their names, null last, have the repeating ``weights`` and share ``share`` times the
    sum of all sizes. None gets over ``most`` times its own size; the others share the rest by weight.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    level = F.col("most") / F.col("weight")
    before = Window.orderBy(level, "number").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(level, "number").rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    return (sizes.withColumn("number", number)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("number") % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * most)
            # What a unit of weight gets if the sources before this one are full; the largest such level is the true one.
            .withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .drop("weight", "most", "level"))


def permuted(index: str, size: str, *keys: Column) -> Column:
    """The place of the number ``index`` in a pseudorandom permutation of [0, size) that ``keys`` choose.

    In each round a number and its mirror image about a random centre change places or stay, as a hash of the
    pair says. That permutes ranges of any size.
    """
    def swapped(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.xxhash64(i, *keys) - x, F.col(size))
        return F.when(F.xxhash64(F.greatest(x, mirror), i, *keys) > 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), F.col(index), swapped)


def drawn_blocks(sources: DataFrame, block: int, seed: int) -> DataFrame:
    """``(number, block, times)``: how often the mix takes each block of each source.

    ``sources`` has ``number``, ``source_size`` and ``target``.
    """
    blocks = F.ceil(F.col("source_size") / block)
    quotas = (sources.where("source_size > 0").withColumn("blocks", blocks)
              .withColumn("quota", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
              .withColumn("high", F.sum("quota").over(Window.orderBy("number")))
              .withColumn("low", F.col("high") - F.col("quota")).where("quota > 0")
              .select("number", "blocks", "quota", "low", "high"))
    total = quotas.agg(F.coalesce(F.max("high"), F.lit(0))).first()[0]
    width = max(1, -(-total // CELLS))
    # A draw is a number below the sum of all quotas; the source that owns it is found by the cell it lies in.
    owners = quotas.withColumn("cell", F.explode(F.sequence(F.expr(f"low div {width}"), F.expr(f"(high - 1) div {width}"))))
    draws = (quotas.sparkSession.range(total)
             .select(F.expr(f"id div {SLOTS_PER_SHARD}").alias("shard"),
                     F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max(1, total))).alias("draw"))
             .withColumn("cell", F.expr(f"draw div {width}")))
    counts = (draws.join(owners, "cell").where("draw >= low and draw < high")
              .groupBy("number", "blocks", "quota", "shard").agg(F.count("*").alias("drawn")))
    # Slots of a source are numbered through the shards. Draws beyond its quota lapse, and a last shard makes up
    # for too few draws, so that every source keeps to its target.
    through = F.coalesce(F.sum("drawn").over(Window.partitionBy("number").orderBy("shard")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = (counts.withColumn("first", through)
              .select("number", "blocks", "first", F.least(F.col("first") + F.col("drawn"), "quota").alias("end")))
    missing = (quotas.join(counts.groupBy("number").agg(F.sum("drawn").alias("drawn")), "number", "left")
               .select("number", "blocks", F.coalesce("drawn", F.lit(0)).alias("first"), F.col("quota").alias("end")))
    # Numbering the shards brought each source's to one task; their slots are made in many.
    parts = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (inside.unionByName(missing).where("first < end").repartition(parts, "number", "first")
             .select("number", "blocks", F.explode(F.sequence("first", F.col("end") - 1)).alias("slot"))
             .select("number", "blocks", F.expr("slot div blocks").alias("pass"), F.expr("slot % blocks").alias("block")))
    return (slots.withColumn("block", permuted("block", "blocks", F.col("number"), F.col("pass"), F.lit(seed)))
            .groupBy("number", "block").agg(F.count("*").alias("times")))


def mixed_pieces(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                 weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, block: int = 64,
                 seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The texts' sizes and what the mix takes of them.

    Returns ``(id, size, source_size, target)`` for each text, and ``(id, size, first, words, times)`` for each
    stretch of a text inside one block that the mix takes, ``times`` times over. Sizes count words; a null text has
    none. Of rows that repeat a key, that with the most words counts; rows with a null key are left out.
    """
    folder = work_dir(docs.sparkSession, "source-mix")
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    texts = (docs.select(F.col(key).alias("id"), F.struct(size.alias("size"), F.col(source).alias("source")).alias("text"))
             .where("id is not null").groupBy("id").agg(F.max("text").alias("text")).select("id", "text.*"))
    texts = stored(texts.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS))), folder + "/texts")
    parts = texts.groupBy("source", "bucket").agg(F.sum("size").alias("part"))
    sources = stored(source_targets(parts.groupBy("source").agg(F.sum("part").alias("source_size")), weights, share, most),
                     folder + "/sources")
    same = lambda other: texts["source"].eqNullSafe(other["source"])
    # A text's place in its source: what earlier buckets hold, and what earlier texts of its bucket hold.
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.withColumn("offset", F.coalesce(F.sum("part").over(earlier), F.lit(0)))
               .withColumnsRenamed({"source": "_source", "bucket": "_bucket"}))
    inside = Window.partitionBy("source", "bucket").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (texts.where("size > 0").withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
              .withColumn("start", F.col("start") + F.col("offset"))
              .join(sources.select(F.col("source").alias("_name"), "number"), F.col("source").eqNullSafe(F.col("_name"))))
    pieces = (placed.select("id", "size", "number", "start", (F.col("start") + F.col("size")).alias("end"),
                            F.explode(F.sequence(F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}")))
                            .alias("block"))
              .withColumn("from", F.greatest("start", F.col("block") * block))
              .withColumn("words", F.least("end", (F.col("block") + 1) * block) - F.col("from")))
    taken = (pieces.join(drawn_blocks(sources, block, seed), ["number", "block"])
             .select("id", "size", (F.col("from") - F.col("start")).alias("first"), "words", "times"))
    accounts = texts.join(sources, same(sources)).select("id", "size", "source_size", "target")
    return accounts, taken


def mixed_texts(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", length: str = "n_chars",
                block: int = 2048, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: one row for each time that a stretch of a text is taken.

    Blocks are long, so most texts stay whole. ``length`` is the new text's number of characters. Texts without
    words are not taken; rows that repeat a key are all taken as often as the longest of them.
    """
    _, taken = mixed_pieces(docs, key, source, text, block=block, **options)
    taken = taken.select(*[F.col(c).alias(f"_mix_{c}") for c in taken.columns])
    words = F.regexp_extract_all(F.col(text), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    stretch = F.array_join(F.slice(words, (F.col("_mix_first") + 1).cast("int"), F.col("_mix_words").cast("int")), "")
    cut = F.when(F.col("_mix_words") == F.col("_mix_size"), F.col(text)).otherwise(stretch)
    return (docs.join(taken, F.col(key) == F.col("_mix_id")).withColumn(text, cut)
            .withColumn(length, F.length(text).cast("long"))
            .withColumn("_mix_times", F.explode(F.sequence(F.lit(1), F.col("_mix_times")))).select(*docs.columns))
