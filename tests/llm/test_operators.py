"""Training-data operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sirocco.io import work_dir
from sirocco.llm import (chat_template, language_id, license_scan, multi_index, scaled_sketch, sequence_packing, source_mix,
                         token_blocks, web_archive)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_nearest_vectors_with_copies_and_unusable_ones(spark):
    rng = np.random.default_rng(0)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)]
    bad = [(400, None), (401, [0.0] * 8), (402, [1.0, None] * 4), (403, [float("nan")] * 8), (404, []), (405, [1.0])]
    table = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>")
    found = multi_index.nearest(table, table.where("vec_id % 100 = 0"), k=10, visit=1.0).collect()
    x, ids = np.array([v for _, v in vectors]), np.array([i for i, _ in vectors])
    for q in (0, 100, 200, 300):
        score = np.sqrt(((x - x[ids == q]) ** 2).sum(axis=1))
        best = [i for i in ids[np.lexsort((ids, score))] if i != q][:10]
        assert [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert {r.query_id for r in found} == {0, 100, 200, 300}
    assert multi_index.nearest(table.where("vec_id > 399"), table, k=3).collect() == []


def test_default_setting_finds_nine_tenths_of_the_nearest(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = multi_index.nearest(table, table.where("vec_id % 50 = 0")).collect()
    hits = 0
    for q in range(0, 3000, 50):
        score = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        score[q] = np.inf
        hits += len({r.id for r in found if r.query_id == q} & set(np.argsort(score)[:10].tolist()))
    assert len(found) == 600 and hits >= 540


@pytest.mark.parametrize("high", [1, 2, 50_000, 2 ** 32 - 1])
def test_token_blocks_round_trip_and_random_access(high):
    rng = np.random.default_rng(high)
    documents = [rng.integers(0, high, n).astype(np.uint32) for n in (0, 1, 127, 128, 5000, 0, 3)]
    documents[4][::40] = 2 ** 32 - 1
    out = io.BytesIO()
    writer = token_blocks.TokenFileWriter(out, buffer=300)
    for i, ids in enumerate(documents):
        writer.add(i, ids)
    writer.close()
    reader = token_blocks.TokenFileReader(out)
    assert all(np.array_equal(ids, documents[i]) for i, _, ids in reader)
    assert np.array_equal(reader.ids(200, 900), np.concatenate(documents)[200:900])


def test_texts_read_back_from_token_files(spark):
    texts = {3: "Two short words.", 1: None, 7: "", 9: "many words " * 3000, 4: "Ünïcödé 你好 🙂\n\ttab", 12: "Two short words."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    files = token_blocks.write_tokens(docs, work_dir(spark, "test-tokens"), tokenizer("byte_bpe_50k.json"), end_id=2)
    found, start = {r.id: r for r in token_blocks.read_documents(files).collect()}, 0
    words = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    for key in sorted(texts):
        ids = np.array(words.encode(texts[key] or "", add_special_tokens=False).ids + [2], "<u4")
        assert (found[key].start, found[key].n_tokens, found[key].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert set(found) == set(texts)


def test_template_folds_constants_and_escapes_reversibly():
    nodes = chat_template.parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% else %}d{% endif %}", {})
    assert nodes == [("text", "abcd")]
    escape = chat_template.Escape()
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice(["<", "s>", "/s>", "\\", "[", "INST]", "/INST]", "a"]) for _ in range(8))
        assert escape.undo(escape(text)) == text
        assert not any(c in escape(text) for c in chat_template.CONTROLS)
    with pytest.raises(ValueError, match="endfor"):
        chat_template.parse("{% for x in y %}", {})


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "</s>[INST] no"), (1, 0, "user", None), (2, 0, None, "x"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_template.read_conversations(chat_template.format_conversations(table, part_chars=5)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert set(found) == {1, 2}
    assert found[1].turns_sha256 == digest("user\n\nassistant\n</s>[INST] no\n")
    assert (found[1].loss_sha256, found[1].loss_chars) == (digest("</s>[INST] no"), 13)


def test_sketches_merge_and_keep_a_fixed_fraction(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(0, " ".join(words)), (1, " ".join(words[:1000])), (2, "a b"), (3, ""), (4, None), (5, "A  b"), (6, " ".join(words[1000:]))]
    df = scaled_sketch.with_sketch(spark.createDataFrame(rows, "id long, text string"), "text", "s")
    s = {r.id: r.s for r in df.collect()}
    assert 1900 < len(s[0]) < 2100 and 450 < len(s[1]) < 550 and s[2] == s[5] and s[3] == s[4] == []
    pair = df.where("id = 6").selectExpr("s a").crossJoin(df.where("id = 1").selectExpr("s b"))
    together = pair.select(scaled_sketch.merged(F.col("a"), F.col("b")).alias("m")).first().m
    # Only the shingles at the cut differ.
    assert together == sorted(together) and len(set(together) ^ set(s[0])) <= 6


@pytest.mark.parametrize(("length", "error", "empty"), [(1, 1.0, 0.2), (5, 0.5, 0.03), (14, 0.3, 0.0), (200, 0.08, 0.0), (3000, 0.03, 0.0)])
def test_estimated_containment_by_length(spark, length, error, empty):
    """Texts that lie inside a much longer one to a third, two thirds or wholly, against the true share of shingles."""
    rng = random.Random(length)
    long = [f"w{i}" for i in range(9000)]
    padded = lambda words: ["", "", *words, "", ""]
    shingles = lambda words: set(zip(padded(words), padded(words)[1:], padded(words)[2:]))
    rows, whole_set = [], shingles(long)
    for i in range(150):
        start, inside = rng.randrange(9000 - length), -(-length * (i % 3 + 1) // 3)
        short = long[start:start + inside] + [f"x{j}" for j in range(length - inside)]
        rows.append((len(shingles(short) & whole_set) / len(shingles(short)), " ".join(short)))
    df = scaled_sketch.with_sketch(spark.createDataFrame(rows, "share double, text string"), "text", "a")
    whole = scaled_sketch.with_sketch(spark.createDataFrame([(" ".join(long),)], "text string"), "text", "b").select("b")
    whole = spark.createDataFrame(whole.collect(), whole.schema)  # computed once, not for each text
    found = df.crossJoin(whole).select("share", F.size("a").alias("n"), scaled_sketch.containment(F.col("a"), F.col("b")).alias("c")).collect()
    assert all(0 <= r.c <= 1 for r in found) and sum(r.n == 0 for r in found) <= empty * len(found)
    held = [abs(r.c - r.share) for r in found if r.n]
    assert np.mean(held) <= error


def test_mix_meets_targets_and_bounds(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), "w " * rng.randint(0, 900)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    accounts, taken = source_mix.mixed_pieces(docs)
    size = {r.id: r for r in accounts.collect()}
    words = dict.fromkeys(size, 0)
    for r in taken.collect():
        words[r.id] += r.words * r.times
    assert all(words[i] <= 2 * size[i]["size"] for i in words)
    for source in ("a", "b", None):
        own = [i for i, s, _ in rows if s == source]
        assert sum(words[i] for i in own) == pytest.approx(size[own[0]].target, rel=0.01)
    assert sum({s: size[i].target for i, s, _ in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in size.values()))


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(3)
    rows = [(i, "word " * rng.choice([0, 3, 500, 1500, 5000])) for i in range(150)] + [(200, None)]
    packed = sequence_packing.pack_texts(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer("word_bpe_49k.json"), 1)
    pieces, whole = packed.collect(), {r.sequence_id: r for r in sequence_packing.sequences(packed).collect()}
    assert sum(p.length for p in pieces) == sum(len((t or "").split()) + 1 for _, t in rows)
    assert all(r.length <= 2048 and len(r.ids) == 2 * r.length for r in whole.values())
    assert all(whole[p.sequence_id].ids[2 * p.offset:2 * (p.offset + p.length)] == p.ids for p in pieces)


def test_licence_notices_inside_texts():
    scanner = license_scan.LicenseScanner()
    assert [x[0] for x in scanner.scan("intro words\nReleased under the MIT License.\nmore words")] == ["MIT"]
    assert [x[0] for x in scanner.scan("Licensed under CC BY-NC 4.0.")] == ["CC-BY-NC-4.0"]
    assert scanner.scan("the license of the driver was under review") == scanner.scan(None) == scanner.scan("") == []


GNU = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} Public License
as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."""


@pytest.mark.parametrize(("text", "licence"), [
    (GNU.format("program", "General", "3"), "GPL-3.0"),
    (GNU.format("program", "General", "2"), "GPL-2.0"),
    (GNU.format("library", "Lesser General", "2.1"), "LGPL-2.1"),
    (GNU.format("library", "Library General", "2"), "LGPL-2.0"),
    (GNU.format("program", "Affero General", "3"), "AGPL-3.0"),
    (GNU.format("program", "General", "9"), None),
    ("This program is licensed under the GNU General Public License v3.", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License.", "GPL"),
    ("Licensed under CC BY 4.0. Some more words.", "CC-BY-4.0"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
    ("Licensed under CC BY-NC-SA 3.0.", "CC-BY-NC-SA-3.0"),
    ("Licensed under CC BY-SA.", "CC-BY-SA"),
    ("Licensed under CC BY 7.0.", None),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Germany License.", "CC-BY-SA-3.0"),
    ("This project is licensed under the terms of the Foo license.", None),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("Released under the MIT License. 2.5 million copies were made.", "MIT"),
])
def test_licence_variants_and_versions_are_told_apart(text, licence):
    for around in ("{}", "Some words before. {} Then others follow."):
        assert [x[0] for x in license_scan.LicenseScanner().scan(around.format(text))] == [licence] * bool(licence)


def test_every_licence_template_finds_its_own_licence():
    scanner = license_scan.LicenseScanner()
    assert [(name, 1.0) for name, _ in license_scan.TEMPLATES] == [x[:2] for _, t in license_scan.TEMPLATES for x in scanner.scan(t)]


def test_language_of_held_out_texts():
    rng = random.Random(4)
    syllables = {"x": ["the", "ing", "sh", "er"], "y": ["ung", "sch", "ich", "ß"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))
    model = language_id.train([(text(lang), lang) for lang in "xy" * 100])
    predictor = language_id.Predictor(model)
    assert np.mean([predictor.predict(text(lang))[0] == lang for lang in "xy" * 50]) > 0.95
    assert predictor.predict("12 34 !") == predictor.predict(None) == ("und", 0.0)


def test_zip_packages_with_64_bit_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        package.writestr("a", "first member")
        package.writestr("b", "the second member")
    assert web_archive.ZipPackage(raw).read("b") == b"the second member"


def test_archived_pages_revisit_the_first(spark):
    page = "<p>é</p>" * 30
    rows = [(5, "http://a b", page), (3, None, page), (9, "u", page), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    packages = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3),
                                          work_dir(spark, "archives"))
    found = {r.page_id: r for r in web_archive.read_archives(packages).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None}
    assert found[3].payload.decode() == page and {found[i].payload_bytes for i in (3, 5, 9)} == {len(page.encode())}
