"""Quality classifier learnt from heuristics instead of labels.

Overlapping heuristics vote on every document, or abstain. The documents of
each pattern of votes are counted, and expectation-maximisation estimates how
accurate each heuristic is and how likely each pattern means good text. These
probabilities are the targets of a linear scorer on hashed character n-grams,
trained on a bounded sample. It then scores every text whole, so it also judges
texts on which the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.ngrams import SLOTS, character_ngrams
from contrail.llm.spans import let
from contrail.llm.weak_labels import LabelModel, fit_labels

HEURISTICS = ("symbols", "capitals", "table", "sentences", "word_length", "repetition", "digits")


def heuristic_votes(text: Column) -> Column:
    """Struct of the heuristics' votes on a text that isn't NULL: 1 good, 0 bad, NULL abstains."""
    count = lambda t, pattern: F.length(t) - F.length(F.regexp_replace(t, pattern, ""))
    vote = lambda good, bad: F.when(bad, 0).when(good, 1)

    def votes(m: Column) -> Column:
        share = lambda part: m[part] / F.greatest(m["n"], F.lit(1))
        lines = m["lines"]
        return F.struct(
            vote(share("symbols") < 0.005, share("symbols") > 0.03).alias("symbols"),
            vote(share("capitals") < 0.08, share("capitals") > 0.3).alias("capitals"),
            vote(m["bars"] == 0, share("bars") > 0.03).alias("table"),
            vote((share("stops") > 0.004) & (share("stops") < 0.05), (share("stops") < 0.001) | (share("shouts") > 0.03)).alias("sentences"),
            vote(m["n"] / (m["gaps"] + 1) < 9, m["n"] / (m["gaps"] + 1) > 12).alias("word_length"),
            F.when((F.size(lines) > 3) & (2 * F.size(F.array_distinct(lines)) < F.size(lines)), 0).alias("repetition"),
            F.when(share("digits") > 0.2, 0).alias("digits"))

    measures = let(text, lambda t: F.struct(
        F.length(t).alias("n"), count(t, "[#*$%&<>{}~^]").alias("symbols"), count(t, r"\p{Lu}").alias("capitals"), count(t, "[|]").alias("bars"),
        count(t, r"[.?!](?=\s|$)").alias("stops"), count(t, "!!").alias("shouts"), count(t, r"\s").alias("gaps"), count(t, "[0-9]").alias("digits"),
        F.filter(F.split(t, "\n", -1), lambda x: F.btrim(x) != "").alias("lines")))
    return let(measures, votes)


@dataclass(frozen=True)
class Scorer:
    """A logistic model on the relative frequency of character n-grams."""

    weights: np.ndarray
    bias: float
    labels: LabelModel

    @staticmethod
    def features(text: str) -> tuple[np.ndarray, np.ndarray]:
        slots, counts = character_ngrams(text)
        values = np.sqrt(counts)
        return slots, values / (np.linalg.norm(values) or 1.0)

    def score(self, text: str) -> float:
        slots, values = self.features(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + values @ self.weights[slots], -50, 50))))


def fit_quality(docs: DataFrame, text: str = "text", sample: int = 3000, passes: int = 5, rate: float = 2.0, seed: int = 5) -> Scorer:
    """Estimate the heuristics' accuracies on all of ``docs`` and train the scorer on about ``sample`` of its texts."""
    voted = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("votes", heuristic_votes(F.col("text")))
    counts = {tuple(r["votes"]): float(r["count"]) for r in voted.groupBy("votes").count().collect()}
    labels = fit_labels(counts, prior=0.8)
    share = min(1.0, sample / max(1.0, sum(counts.values())))
    examples = []
    for r in voted.sample(share, seed).toLocalIterator():
        examples.append((*Scorer.features(r["text"]), labels.posterior(tuple(r["votes"]))))
    weights, squares, bias = np.zeros(SLOTS), np.full(SLOTS, 1e-2), 0.0
    order = np.random.Generator(np.random.PCG64(seed))
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            slots, values, target = examples[i]
            error = 1 / (1 + np.exp(-np.clip(bias + values @ weights[slots], -50, 50))) - target
            slope = error * values
            squares[slots] += slope * slope
            weights[slots] -= rate * 0.1 * slope / np.sqrt(squares[slots])
            bias -= 0.05 * error
    return Scorer(weights, bias, labels)


def score_quality(docs: DataFrame, scorer: Scorer, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Add ``name``, the probability that a text is good. NULL and empty texts score 0. Rows stay."""
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([sent.value.score(t) if (t := x.as_py()) else 0.0 for x in texts], pa.float64())

    return docs.withColumn(name, score(text))
