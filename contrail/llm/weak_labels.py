"""Combining the votes of unreliable labellers by expectation-maximisation.

Labellers vote 1, 0 or abstain (NULL). Rows with the same votes are alike, so
Spark counts the rows of each vote pattern and only those counts, at most 3 to
the power of the number of labellers, are needed here.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

Votes = tuple[int | None, ...]


@dataclass(frozen=True)
class LabelModel:
    """The share of positive rows and, by labeller, how often it votes 1, 0 or abstains on rows of each class."""

    prior: float
    emissions: tuple[dict[tuple[int, int | None], float], ...]

    def posterior(self, votes: Votes) -> float:
        """Probability that a row with these votes is positive."""
        odds = math.log(self.prior / (1 - self.prior))
        for table, vote in zip(self.emissions, votes, strict=True):
            odds += math.log(table[1, vote] / table[0, vote])
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

    def accuracy(self, labeller: int) -> float:
        """Estimated share of right votes among those the labeller casts."""
        e, p = self.emissions[labeller], self.prior
        right = p * e[1, 1] + (1 - p) * e[0, 0]
        return right / (right + p * e[1, 0] + (1 - p) * e[0, 1])


def fit_labels(counts: dict[Votes, float], prior: float = 0.5, rounds: int = 200, smoothing: float = 1.0) -> LabelModel:
    """Estimate reliabilities from the number of rows of each vote pattern.

    Starts from the majority of the votes cast. Without any row the model keeps
    the prior and trusts no labeller.
    """
    n = len(next(iter(counts), ()))
    share = {v: (1 + sum(x == 1 for x in v)) / (2 + sum(x is not None for x in v)) for v in counts}
    model = LabelModel(prior, tuple({(y, v): 1 / 3 for y in (0, 1) for v in (0, 1, None)} for _ in range(n)))
    for _ in range(rounds if counts else 0):
        total = sum(counts.values())
        positive = sum(c * share[v] for v, c in counts.items())
        tables = []
        for k in range(n):
            table = {(y, v): smoothing for y in (0, 1) for v in (0, 1, None)}
            for votes, c in counts.items():
                table[1, votes[k]] += c * share[votes]
                table[0, votes[k]] += c * (1 - share[votes])
            sums = [sum(table[y, v] for v in (0, 1, None)) for y in (0, 1)]
            tables.append({key: x / sums[key[0]] for key, x in table.items()})
        model = LabelModel((positive + smoothing) / (total + 2 * smoothing), tuple(tables))
        after = {v: model.posterior(v) for v in counts}
        change = max(abs(after[v] - share[v]) for v in counts)
        share = after
        if change < 1e-6:
            break
    return model
