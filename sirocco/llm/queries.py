"""Runnable jobs over the tables of a folder: documents, embeddings, pages and conversations.

Each function takes a session and the folder, works on the whole table and
returns its result. Tokenizer files lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.io import read_table, work_dir
from sirocco.llm import (language_id, lexical_search, license_scan, license_texts, metric_tree, multi_index, ngram_join,
                         sequence_packing, source_mix, token_blocks, web_archive, whitening)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest other vectors found for every hundredth vector."""
    vectors = read_table(spark, base, "embeddings")
    found = multi_index.nearest(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place, length and checksum in compressed token files, read back from the files."""
    files = token_blocks.write_tokens(read_table(spark, base, "documents"), work_dir(spark, "tokens"),
                                      tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_blocks.read_documents(files).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled four fifths that are not held out."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(language_id.training_sample(docs.where(~held_out), "text", "lang", "doc_id"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are similar to 85 per cent or more."""
    found = ngram_join.similar_texts(read_table(spark, base, "documents"), n=4, percent=85)
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("component").alias("component_id"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 5, 2, 1 and one and a half times the size."""
    accounts, taken = source_mix.mixed_pieces(read_table(spark, base, "documents"))
    words = taken.groupBy("id").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return (accounts.join(words, "id", "left")
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 2048, with a checksum for each piece."""
    pieces = sequence_packing.pack_texts(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return sequence_packing.with_checksums(pieces).drop("ids")


def document_licenses(spark: SparkSession, base: str, texts: str = "/usr/share/common-licenses") -> DataFrame:
    """The licences whose notice, or whose whole text in the folder ``texts``, stands in a document.

    The default is where Debian and its kin keep the texts. Only the program that starts the job reads them.
    """
    templates = [*license_texts.TEMPLATES, *license_scan.texts_in(texts)]
    return license_scan.find_licenses(read_table(spark, base, "documents"), templates=templates)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page's record in web archives, read back from their packages; repeated pages refer to the first."""
    packages = web_archive.write_archives(read_table(spark, base, "pages"), work_dir(spark, "archives"))
    return web_archive.read_archives(packages, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector's coordinates along the 16 leading components of all, each with variance one."""
    return whitening.whitened_vectors(read_table(spark, base, "embeddings")).withColumnRenamed("id", "vec_id")


def documents_for_passages(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match the words of each benchmark passage best."""
    found = lexical_search.ranked_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def largest_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten other vectors with the largest inner product for every hundredth vector."""
    vectors = read_table(spark, base, "embeddings")
    found = metric_tree.largest_products(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
