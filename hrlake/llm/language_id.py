"""Language identification by averaged subword embeddings.

Every run of two to four bytes of a text is hashed to a slot with an embedding
of its own. A text is the average of its embeddings, and a linear softmax turns
that average into a language. Stochastic gradient descent fits both on a
bounded sample of labelled rows.

The softmax only tells the taught languages apart; a text in another one often
gets a high confidence too. So the model also keeps how often each slot is hit
in each language, and measures how usual the subwords of a text are for the
language that it seems to be in. Sample rows that the fit hasn't seen set the
level under which a text is rejected: with their own language left out, they
are texts in a language that the model doesn't know.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.text import ship_package

SLOTS = 1 << 14
UNKNOWN = "und"
#: How many accepted foreign texts weigh as much as one rejected text in a taught language.
REJECTED_WEIGHT = 50
_letter = regex.compile(r"\p{L}").search
#: ASCII letters as they are, every other ASCII character as a space.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def subwords(text: str) -> np.ndarray:
    """How often each slot is hit by the runs of 2, 3 and 4 bytes of a text."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace").translate(_LETTERS), np.uint8).astype(np.uint32)
    counts = np.zeros(SLOTS, np.int64)
    key = b[:-1] << np.uint32(8) | b[1:]
    for more in (2, 3, 4):
        slots = (key * np.uint32(2654435761 + 2 * more)) >> np.uint32(18)
        counts += np.bincount(slots, minlength=SLOTS)
        key = key[:-1] << np.uint32(8) | b[more:]
    return counts


@dataclass(frozen=True)
class Usualness:
    """How usual the subwords of a text are for a language, as a deviation from its texts."""

    table: np.ndarray  # slots x languages: log-probability of a hit
    mean: np.ndarray  # by language, over its texts
    spread: tuple[float, float]  # variance for each hit, and between long texts
    level: float = -np.inf  # under which a text is rejected

    def deviation(self, table: np.ndarray, hits: np.ndarray, language: int) -> float:
        """``table``: the rows of the slots with ``hits``."""
        n = max(1, hits.sum())
        return float((hits @ table[:, language] / n - self.mean[language]) / np.sqrt(self.spread[0] / n + self.spread[1]))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots x languages: embeddings times softmax weights
    bias: np.ndarray
    temperature: float = 1.0
    usual: Usualness | None = None

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.weights / max(1, counts.sum()) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text is accepted.

        A null text or one without a letter is ``und``, with confidence 0, and
        rejected; so is every text if the model knows no language.
        """
        if not text or not self.languages or not _letter(text):
            return UNKNOWN, 0.0, False
        counts = subwords(text)
        p = _softmax(self.logits(counts) / self.temperature)
        best = int(p.argmax())
        slots = np.flatnonzero(counts)
        known = self.usual is None or self.usual.deviation(self.usual.table[slots], counts[slots], best) >= self.usual.level
        return self.languages[best], float(p[best]), known


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(counts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dim: int = 16, epochs: int = 12) -> LanguageModel:
    """Fit a model on texts given as (slots hit, hits) and their languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros(0))
    rng = np.random.default_rng(7)
    truth = np.array([languages.index(label) for label in labels])
    order = rng.permutation(len(labels))
    held, seen = np.split(order, [len(order) // 5])

    def averages(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), SLOTS), np.float32)
        for i, row in enumerate(rows):
            slots, hits = counts[row]
            x[i, slots] = hits / hits.sum()
        return x

    embeddings = rng.normal(0, 0.1, (SLOTS, dim)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dim, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        rate = np.float32(1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(seen), max(1, len(seen) // 32)):
            x = averages(rows)
            hidden = x @ embeddings
            error = _softmax(hidden @ softmax + bias)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= max(1, len(rows))
            back = error @ softmax.T
            softmax -= rate * (hidden.T @ error)
            bias -= rate * error.sum(0)
            embeddings -= rate * 100 * (x.T @ back)  # each slot is a small part of an average
    weights = embeddings.astype(np.float64) @ softmax
    model = LanguageModel(languages, weights, bias.astype(np.float64))
    if not len(held):
        return model
    logits = np.concatenate([averages(rows) @ weights for rows in np.array_split(held, len(held) // 64 + 1)]) + bias
    right = np.arange(len(held)), truth[held]

    def loss(temperature: float) -> float:
        return float(-np.log(_softmax(logits / temperature)[right] + 1e-12).mean())

    temperature = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0), key=loss)
    usual = _usualness([counts[row] for row in seen], truth[seen], [counts[row] for row in held], truth[held], logits)
    return LanguageModel(languages, weights, model.bias, temperature, usual)


def _usualness(
    seen: list[tuple[np.ndarray, np.ndarray]], taught: np.ndarray,
    held: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, logits: np.ndarray,
) -> Usualness:
    """Learn the tables from the texts ``seen`` and the level from those ``held`` back."""
    hit = np.full((SLOTS, logits.shape[1]), 0.5)
    for (slots, hits), language in zip(seen, taught):
        hit[slots, language] += hits
    table = np.log(hit / hit.sum(0))
    size = np.array([hits.sum() for _, hits in held], float)
    found = np.array([hits @ table[slots] / hits.sum() for slots, hits in held])
    own = found[np.arange(len(held)), truth]
    mean = np.array([np.average(own[truth == k], weights=size[truth == k]) if (truth == k).any() else own.mean() for k in range(table.shape[1])])
    off = (own - mean[truth]) ** 2
    # Short texts vary more: the variance is a share for each hit and a constant.
    by_hit, constant = np.linalg.lstsq(np.stack([1 / size, np.ones(len(size))], 1), off, rcond=None)[0]
    usual = Usualness(table, mean, (max(float(by_hit), 1e-6), max(float(constant), 1e-4)))

    def deviations(languages: np.ndarray) -> np.ndarray:
        return np.array([usual.deviation(table[slots], hits, k) for (slots, hits), k in zip(held, languages)])

    known = deviations(truth)
    if table.shape[1] == 1:
        return replace(usual, level=float(known.min()) - 1)
    others = logits.copy()
    others[np.arange(len(held)), truth] = -np.inf
    foreign = deviations(others.argmax(1))
    # A little below each known text, and far below all of them.
    levels = np.unique(np.concatenate([known - 1, [known.min() - 5]]))
    cost = [REJECTED_WEIGHT * (known < level).sum() + (foreign >= level).sum() for level in levels]
    return replace(usual, level=float(levels[int(np.argmin(cost))]))


def train_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 600
) -> LanguageModel:
    """Fit a model on about ``per_language`` distinct texts of each language, chosen
    by a hash of the text, however many there are and however often each is
    repeated. Texts count whole. Rows without a language or a letter teach
    nothing. Only hits by slot reach the driver.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text rlike '\\\\p{L}'"
    )
    known = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()
    if not known:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for lang, n in known for x in (lang, min(1.0, per_language / n))])
    chosen = rows.where(
        (F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)) < F.element_at(share, F.col("lang"))
    ).distinct()

    def hit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [subwords(text) for text in batch["text"]]
            slots = [np.flatnonzero(c) for c in counts]
            yield pd.DataFrame(
                {
                    "lang": batch["lang"],
                    "slots": [s.astype("<i4").tobytes() for s in slots],
                    "hits": [c[s].astype("<i4").tobytes() for c, s in zip(counts, slots)],
                }
            )

    sample = sorted(chosen.mapInPandas(hit, "lang string, slots binary, hits binary").collect())
    return fit(
        [(np.frombuffer(s, "<i4"), np.frombuffer(h, "<i4")) for _, s, h in sample], [lang for lang, _, _ in sample]
    )


def language_predictor(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function giving ``lang``, ``score`` and ``accepted`` of whole texts."""
    ship_package()

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score", "accepted"])

    return predict
