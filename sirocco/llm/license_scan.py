"""Licences in texts: passages compared to licence templates by the Dice coefficient of their word bigrams.

Texts are normalised to lower-case words without punctuation. A passage is a
run of as many words as a template has, anywhere in the text; runs are only
tried where their bigrams can reach the required likeness, and templates that
are too long for a text are left out from the start.

Notices of different licences can differ in one word. So a passage must also
name the same licence, conditions and version as the template, counting what
directly follows the passage.

Whole licence texts, as opposed to notices, are compared with runs of a few
lengths, moved along the text one bigram in common at a time. They differ in
far more than one word, so the most like of them wins and no words must match.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.llm.license_texts import TEMPLATES

WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
VERSION = re.compile(r"(v?)([0-9])(\.[0-9])?(?:\.0)*")
NAMES = frozenset(["mit", "isc", "bsd", "apache", "mozilla", "general", "cc", "creative"])
VARIANTS = {"lesser": "lesser", "affero": "affero", "sharealike": "sa", "noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd"}
#: Pairs of words of which the second names a variant.
VARIANT_PAIRS = {("by", "sa"): "sa", ("nc", "sa"): "sa", ("by", "nc"): "nc", ("by", "nd"): "nd", ("nc", "nd"): "nd",
                 ("share", "alike"): "sa", ("non", "commercial"): "nc", ("no", "derivative"): "nd",
                 ("no", "derivatives"): "nd", ("library", "general"): "library"}
#: Words that can stand between a licence's name and its conditions or version.
LINKS = frozenset(["version", "v", "license", "licence", "share", "non", "no", "works"])


#: Templates with more bigrams than this are whole licence texts.
NOTICE_BIGRAMS = 150


def texts_in(folder: str) -> list[tuple[str, str]]:
    """The licence texts in the files of a folder, named like their files; ``GPL-2`` becomes ``GPL-2.0``.

    A folder that doesn't exist has none, and links to other files are left out.
    """
    files = sorted(f for f in Path(folder).glob("*") if f.is_file() and not f.is_symlink())
    return [(re.sub(r"-([0-9]+)$", r"-\1.0", f.name), f.read_text("utf-8", "replace")) for f in files]


def marks(words: list[str]) -> dict[int, set[tuple[str, str]]]:
    """By place, the words that name a licence, a variant of it or a version.

    Versions have one decimal place. A single digit is one only after ``version`` or ``v``.
    """
    found = defaultdict(set)
    for i, (before, word) in enumerate(zip(["", *words], words)):
        if word in NAMES:
            found[i].add(("name", word))
        if variant := VARIANTS.get(word) or VARIANT_PAIRS.get((before, word)):
            found[i].add(("variant", variant))
        if (v := VERSION.fullmatch(word)) and (v[1] or v[3] or before in ("version", "v")):
            found[i].add(("version", v[2] + (v[3] or ".0")))
    return dict(found)


class LicenseScanner:
    """Finds the best passage for each template with a Dice coefficient of at least ``least``."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.85):
        self.least = least
        self.templates = [(name, Counter(zip(w, w[1:])), len(w) - 1) for name, t in templates
                          if len(w := WORD.findall(t.lower())) > 1]
        self.owners = defaultdict(list)
        self.whole = [template for template in self.templates if template[2] > NOTICE_BIGRAMS]
        for i, (_, grams, size) in enumerate(self.templates):
            for gram in grams if size <= NOTICE_BIGRAMS else ():
                self.owners[gram].append(i)
        self.starts = {first for first, _ in self.owners}
        self.marks = [set().union(*marks(w).values()) for _, t in templates if len(w := WORD.findall(t.lower())) > 1]
        # A notice without a version is one of its own only where others of the same licence have one.
        versioned = {re.sub(r"-[0-9.]+$", "", name) for (name, _, _), own in zip(self.templates, self.marks)
                     if any(kind == "version" for kind, _ in own)}
        self.exact = [{"variant", "version"} if name in versioned or any(kind == "version" for kind, _ in own) else {"variant"}
                      for (name, _, _), own in zip(self.templates, self.marks)]

    def scan(self, text: str | None) -> list[tuple[str, float, int]]:
        """``(licence, Dice coefficient, first word of the passage)`` for each licence found, best passage only."""
        words = WORD.findall(text.lower()) if text else []
        hits: dict[int, list[int]] = defaultdict(list)
        for at, gram in enumerate(zip(words, words[1:])):
            if gram[0] in self.starts:
                for i in self.owners.get(gram, ()):
                    hits[i].append(at)
        found, marked = [], None
        for i, places in hits.items():
            name, grams, size = self.templates[i]
            # A text of fewer bigrams than this cannot be like the template, nor can one with fewer in common.
            if min(len(words) - 1, len(places)) >= size * self.least / (2 - self.least):
                if marked is None:
                    marked = marks(words)
                    everywhere = set().union(*marked.values())
                if self.marks[i] <= everywhere:
                    found += [(-score, at, end, name) for score, at, end in self._passages(words, grams, size, places)
                              if score >= self.least and self._names_same(i, words, marked, at, end + 2)]
        found += self._whole_texts(words)
        # Licences share phrases: a passage counts for the licence that it is most like.
        best: list[tuple[float, int, int, str]] = []
        for passage in sorted(found):
            if not any(passage[3] == other[3] or passage[1] <= other[2] and other[1] <= passage[2] for other in best):
                best.append(passage)
        return sorted((name, -score, at) for score, at, _, name in best)

    def _names_same(self, i: int, words: list[str], marked: dict[int, set[tuple[str, str]]], start: int, end: int) -> bool:
        """Whether ``words[start:end]``, with the variants and versions that directly follow, name the template's licence."""
        last = end
        while last < len(words) and (words[last] in LINKS or any(kind != "name" for kind, _ in marked.get(last, ()))):
            last += 1
        found = {mark for at in range(start, last) for mark in marked.get(at, ()) if at < end or mark[0] != "name"}
        return self.marks[i] <= found and not any(kind in self.exact[i] for kind, _ in found - self.marks[i])

    def _whole_texts(self, words: list[str]) -> Iterator[tuple[float, int, int, str]]:
        """The best passage for each whole licence text: minus its Dice coefficient, its ends and the licence."""
        text, distinct = [], set()
        for name, grams, size in self.whole:
            need = size * self.least / (2 - self.least)
            if len(words) - 1 < need:
                continue
            if not text:
                text = list(zip(words, words[1:]))
                distinct = set(text)
            # Each bigram of the template that the text lacks is one less in common.
            if len(grams.keys() & distinct) < len(grams) - (size - need):
                continue
            places = [at for at, gram in enumerate(text) if gram in grams]
            score, start, end = max((self._best_run(text, grams, size, places, int(length))
                                     for length in (need, (need + size) / 2, size, (size + size * size / need) / 2, size * size / need)),
                                    key=lambda run: (run[0], -run[1]))
            if score >= self.least:
                yield -score, start, end, name

    @staticmethod
    def _best_run(text: list[tuple[str, str]], grams: Counter, size: int, places: list[int], length: int) -> tuple[float, int, int]:
        """The best Dice coefficient of runs of at most ``length`` bigrams, one ending at each place, and the run's ends."""
        best, held, common, first = (0.0, 0, 0), Counter(), 0, 0
        for end in places:
            held[text[end]] += 1
            common += held[text[end]] <= grams[text[end]]
            while places[first] <= end - length:
                gone = text[places[first]]
                common -= held[gone] <= grams[gone]
                held[gone] -= 1
                first += 1
            score = 2 * common / (size + end - places[first] + 1)
            if score > best[0]:
                best = score, places[first], end
        return best

    def _passages(self, words: list[str], grams: Counter, size: int, places: list[int]) -> Iterator[tuple[float, int, int]]:
        """The Dice coefficient and the ends of each run of bigrams from one in common to another, within the bounds of size."""
        most, need = size * (2 - self.least) / self.least, size * self.least / (2 - self.least)
        for k, start in enumerate(places):
            left, common = grams.copy(), 0
            for j in range(k, len(places)):
                end = places[j]
                if end - start + 1 > most:
                    break
                gram = words[end], words[end + 1]
                if left[gram] > 0:
                    left[gram] -= 1
                    common += 1
                    if end - start + 1 >= need:
                        yield 2 * common / (size + end - start + 1), start, end


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.85,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(key, license, score, first_word)`` for each licence whose text or notice stands in a document.

    ``score`` is the Dice coefficient of the best passage, the first of equals. Documents without one have no row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, least)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = [(k, *found) for k, t in zip(*(c.to_pylist() for c in part.columns)) for found in scanner.scan(t)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "license", "score", "first_word"])

    return (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
            .mapInArrow(scan, "key long, license string, score double, first_word long").withColumnRenamed("key", key))
