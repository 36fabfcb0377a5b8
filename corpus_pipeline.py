"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the
folder of the tables, and returns a DataFrame. :func:`run` writes each result
as Parquet and reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.io import read_table, work_dir
from sirocco.llm import language_id, ngram_join, sequence_packing, source_mix
from sirocco.llm.queries import tokenizer_file
from sirocco.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be found, and fill in missing languages.

    Without labelled texts no language can be learned. Then only documents without letters are dropped, and the
    others stay without a language.
    """
    model = language_id.train(language_id.training_sample(docs, "text", "lang", "doc_id"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.language_of(model, "text"))
    return (found.where(F.col("_found.lang_pred") != language_id.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_found.lang_pred")).drop("_found"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Where ids are missing or repeated, each row gets a number of its own first, in the order of the ids, missing ones
    last. That is stored, as it could differ when computed again.
    """
    folder = work_dir(spark, "duplicates")
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        rows = docs.withColumn("_row", F.col("doc_id").cast("long"))
    else:
        # The place in the table breaks ties, so that a frequent id is sorted by many tasks.
        ordered = docs.withColumn("_row", F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), "_row")
        rows = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), folder + "/rows")
    # A group is named by its smallest number.
    extra = ngram_join.similar_texts(rows, key="_row").where("_row <> component").select("_row")
    return rows.join(stored(extra, folder + "/extra"), "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's texts in proportion to its weight, whole or in long stretches, some of them twice."""
    return source_mix.mixed_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into training sequences."""
    return sequence_packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
