"""Stages of the corpus pipeline on rows made up here."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "A clean text.", None), (2, "Ein sauberer Text.", None), (3, "12 34 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted(rows[:2])


def test_one_of_similar_documents_stays_with_missing_and_repeated_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(None, a), (None, a), (7, b), (7, b), (7, c + " more"), (9, c), (3, b), (None, c), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (3, b), (7, c + " more"), (5, "")], key=str)


def test_mix_takes_stretches_of_texts_at_most_twice(spark):
    texts = {i: " ".join(f"{i}-{j}" for j in range(37 * i % 400)) for i in range(1, 91)}
    rows = [(i, ("a", "b", None)[i % 3], t, len(t)) for i, t in texts.items()] + [(None, "a", "lost words", 10), (91, "a", None, None), (92, None, " ", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text) and r.source == ("a", "b", None)[r.doc_id % 3]
        taken.update(r.text.split())
    assert taken and max(taken.values()) <= 2
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_packed_pieces_hold_the_tokens_of_their_texts(spark):
    texts = [(1, "Two short words."), (2, None), (3, ""), (4, " ".join(f"word {i}" for i in range(4000))), (5, "Ünïcödé 你好 🙂\n\ttab")]
    pieces = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    words = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for key, text in texts:
        own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u2").tolist() == words.encode(text or "", add_special_tokens=False).ids + [1]
    for number in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= 2048
