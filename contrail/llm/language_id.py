"""Language identification: sparse multinomial logistic regression on TF-IDF of character n-grams.

Document frequencies are counted over all labelled documents. The model is
trained on a sample of at most ``per_language`` documents of each language with
follow-the-regularised-leader updates, whose elastic-net penalty keeps most
weights at zero; part of the sample is set aside to fit the temperature that
calibrates the probabilities. Every text is then scored whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.ngrams import SLOTS, character_ngrams

UNDETERMINED = "und"


@dataclass(frozen=True)
class Training:
    """The largest sample of a language, passes over it, learning rate (alpha, beta) and penalties (l1, l2)."""

    per_language: int = 400
    passes: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1e-3
    l2: float = 1e-4
    seed: int = 11


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Slots and unit-length TF-IDF values, with a sublinear term frequency."""
        slots, counts = character_ngrams(text)
        values = (1 + np.log(counts)) * self.idf[slots]
        return slots, values / (np.linalg.norm(values) or 1.0)

    def probabilities(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        scores = values @ self.weights[slots] / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()


def _ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: int, how: Training) -> np.ndarray:
    """Weights by slot and language. z and n hold the sums of adjusted and of squared gradients of each weight."""
    z, n = np.zeros((SLOTS, languages)), np.zeros((SLOTS, languages))

    def weights(zs: np.ndarray, ns: np.ndarray) -> np.ndarray:
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - how.l1, 0)
        return -shrunk / ((how.beta + np.sqrt(ns)) / how.alpha + how.l2)

    order = np.random.Generator(np.random.PCG64(how.seed))
    for _ in range(how.passes):
        for i in order.permutation(len(examples)):
            slots, values, label = examples[i]
            w = weights(z[slots], n[slots])
            scores = values @ w
            p = np.exp(scores - scores.max())
            p /= p.sum()
            p[label] -= 1
            g = values[:, None] * p
            z[slots] += g - (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / how.alpha * w
            n[slots] += g * g
    return weights(z, n)


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss, by golden-section search on a log scale."""

    def loss(log_t: float) -> float:
        s = scores / math.exp(log_t)
        s = s - s.max(1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(1)) - s[np.arange(len(s)), labels]))

    low, high, ratio = math.log(0.02), math.log(20), (math.sqrt(5) - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return math.exp((low + high) / 2)


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[character_ngrams(text.as_py())[0]] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    table = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(SLOTS)
    out[table["slot"].to_numpy(np.int64)] = table["n"]
    return out


def fit_languages(labelled: DataFrame, how: Training = Training(), text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a text and a language; without any, every text is undetermined."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(SLOTS), np.zeros((SLOTS, 0)))
    languages = sorted(sizes)
    idf = np.log((1 + sum(sizes.values())) / (1 + _document_frequencies(rows.select("text")))) + 1
    plain = LanguageModel(languages, idf, np.zeros((SLOTS, len(languages))))
    sample = rows.sampleBy("lang", {k: min(1.0, 0.9 * how.per_language / n) for k, n in sizes.items()}, how.seed)
    examples, taken = [], dict.fromkeys(languages, 0)
    for r in sample.toLocalIterator():
        if taken[r["lang"]] < how.per_language:
            taken[r["lang"]] += 1
            examples.append((*plain.features(r["text"]), languages.index(r["lang"])))
    aside = examples[::5] if len(examples) >= 50 else examples
    weights = _ftrl([x for i, x in enumerate(examples) if i % 5 or len(examples) < 50], len(languages), how)
    scores = np.array([v @ weights[s] for s, v, _ in aside]).reshape(len(aside), len(languages))
    return LanguageModel(languages, idf, weights, _temperature(scores, np.array([y for *_, y in aside])) if aside else 1.0)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "language") -> DataFrame:
    """Add ``name``: a struct of ``lang`` and ``score``, its probability; ``und`` and 0 for a text that is NULL or has no letter."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = sent.value
        for texts in batches:
            names, scores = [], []
            for value in texts:
                t, name, score = value.as_py() or "", UNDETERMINED, 0.0
                if known.languages and any(map(str.isalpha, t)):
                    p = known.probabilities(*known.features(t))
                    name, score = known.languages[int(p.argmax())], float(p.max())
                names.append(name)
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return docs.withColumn(name, predict(text))
