"""Language identification by a small convolutional network over bytes.

Filters of three widths slide over the bytes of fixed-length windows, each
filter keeps its largest response in a window, and a softmax layer turns those
into language probabilities. A text's probabilities are the mean over all of
its windows. The network is trained with numpy on a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@dataclass
class LanguageModel:
    """Filter weights by width (offset, byte, filter), the softmax layer, and the language of each output."""

    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    languages: list[str]


def windows(text: str) -> np.ndarray:
    """All bytes of ``text``, lower-cased in ASCII, as rows of a fixed length; the last is filled with spaces."""
    raw = text.encode("utf-8", "replace").translate(LOWER)
    raw += b" " * (-len(raw) % WINDOW)
    return np.frombuffer(raw, np.uint8).reshape(-1, WINDOW)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _responses(filters: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Each filter's response at each position of each window."""
    width = len(filters)
    return sum(filters[i][x[:, i:x.shape[1] - width + 1 + i]] for i in range(width))


def train(sample: list[tuple[str, str]], n_filters: int = 16, epochs: int = 8, batch: int = 128,
          rate: float = 0.01, seed: int = 0) -> LanguageModel:
    """Fit a model to (text, language) pairs; each text adds its windows. Adam, cross-entropy, equal class weights."""
    languages = sorted({lang for _, lang in sample})
    cut = [(windows(text), languages.index(lang)) for text, lang in sample if text]
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, 256, n_filters)) for w in WIDTHS]
    params = [*filters, rng.normal(0, 0.1, (len(WIDTHS) * n_filters, len(languages))), np.zeros(len(languages))]
    if not cut or len(languages) < 2:
        return LanguageModel([f.astype(np.float32) for f in filters], params[-2], params[-1], languages)
    x = np.concatenate([w for w, _ in cut])
    y = np.repeat([k for _, k in cut], [len(w) for w, _ in cut])
    weight = (len(y) / len(languages) / np.maximum(np.bincount(y, minlength=len(languages)), 1))[y]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for rows in np.split(order, range(batch, len(order), batch)):
            xb, n, step = x[rows], len(rows), step + 1
            responses = [_responses(f, xb) for f in filters]
            at = [r.argmax(axis=1) for r in responses]
            hidden = np.concatenate([r.max(axis=1) for r in responses], axis=1)
            kept = np.maximum(hidden, 0)
            p = _softmax(kept @ params[-2] + params[-1])
            p[np.arange(n), y[rows]] -= 1
            p *= weight[rows, None] / n
            back = (p @ params[-2].T) * (hidden > 0)
            grads = [np.zeros_like(f) for f in filters]
            for k, w in enumerate(WIDTHS):
                g = back[:, k * n_filters:(k + 1) * n_filters]
                for i in range(w):
                    seen = np.take_along_axis(xb, at[k] + i, axis=1)
                    np.add.at(grads[k][i], (seen, np.arange(n_filters)), g)
            for q, g, m, v in zip(params, [*grads, kept.T @ p, p.sum(axis=0)], first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                q -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel([f.astype(np.float32) for f in filters], params[-2], params[-1], languages)


class Predictor:
    """Applies a model to windows, with responses to pairs of bytes looked up at once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        two, three, four = model.filters
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(65536, -1)
        self.two, self.three, self.last = pair(*two), pair(*three[:2]), three[2]
        self.four, self.four_end = pair(*four[:2]), pair(*four[2:])

    def probabilities(self, x: np.ndarray, block: int = 64) -> np.ndarray:
        hidden = []
        for start in range(0, len(x), block):
            b = x[start:start + block]
            pairs = b[:, :-1].astype(np.intp) * 256 + b[:, 1:]
            three = self.three.take(pairs[:, :-1], axis=0)
            three += self.last.take(b[:, 2:], axis=0)
            four = self.four.take(pairs[:, :-2], axis=0)
            four += self.four_end.take(pairs[:, 2:], axis=0)
            hidden.append(np.concatenate([self.two.take(pairs, axis=0).max(axis=1), three.max(axis=1),
                                          four.max(axis=1)], axis=1))
        return _softmax(np.maximum(np.concatenate(hidden), 0) @ self.model.dense + self.model.bias)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its mean probability; ``und`` and 0 without letters or without a trained language."""
        if not text or not self.model.languages or not LETTER.search(text):
            return UNDETERMINED, 0.0
        x, total = windows(text), np.zeros(len(self.model.languages))
        for start in range(0, len(x), 4096):
            total += self.probabilities(x[start:start + 4096]).sum(axis=0)
        return self.model.languages[int(total.argmax())], min(1.0, float(total.max() / len(x)))


def training_sample(docs: DataFrame, text: str, language: str, key: str, per_language: int = 1000,
                    lengths: tuple[int, ...] = (WINDOW, WINDOW, 48)) -> list[tuple[str, str]]:
    """Stretches of ``lengths`` of at most ``per_language`` texts of each language, from repeatable places in the text.

    The bound keeps the sample on the driver small whatever the size of the table. Rows without text or language
    are no examples.
    """
    draw = F.xxhash64(F.col(key), F.col(text))
    place = lambda i, n: F.pmod(F.xxhash64("draw", F.lit(i)), F.greatest(F.length("text") - n, F.lit(0)) + 1) + 1
    places = [F.substring("text", place(i, n).cast("int"), F.lit(n)) for i, n in enumerate(lengths)]
    cut = (docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
           .select(F.col(language).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
           .select("lang", "draw", F.array_distinct(F.array(*places)).alias("parts")))
    # Frequent languages are thinned where their texts are; the lowest draws are among those that stay.
    most = 4 * per_language
    frequent = (docs.where(F.col(language).isNotNull()).groupBy(F.col(language).alias("lang")).count()
                .where(F.col("count") > most).orderBy(F.desc("count")).limit(1000).collect())
    if frequent:
        shares = F.create_map(*[F.lit(x) for r in frequent for x in (r["lang"], most / r["count"])])
        cut = cut.where(F.col("draw") / 2.0 ** 64 + 0.5 <= F.coalesce(F.try_element_at(shares, "lang"), F.lit(1.0)))
    ranked = (cut.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
              .where(F.col("rank") <= per_language))
    rows = ranked.select("lang", "parts").collect()
    return sorted((part, r["lang"]) for r in rows for part in r["parts"] if LETTER.search(part))


def language_of(model: LanguageModel, text: Column | str) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text; see :meth:`Predictor.predict`."""

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        predictor = Predictor(model)
        for texts in batches:
            yield pd.DataFrame([predictor.predict(t) for t in texts], columns=["lang_pred", "score"])

    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    # Declared nondeterministic, as Spark otherwise applies it once for each use of its result.
    return F.pandas_udf(apply, "lang_pred string, score double").asNondeterministic()(text)
