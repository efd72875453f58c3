"""Weak supervision: learn how far to trust labelling rules from how they vote together.

A rule votes 1 (for), -1 (against) or 0 (abstains).  Expectation-maximisation finds, without any
labelled row, how often each rule casts each vote on true and on false cases.  It works on counts
of vote patterns, so the driver holds at most 3^rules rows at any size of the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learn_reliabilities(
    votes: DataFrame,
    start: dict[str, tuple[tuple[float, float, float], tuple[float, float, float]]],
    share: float,
    weight: float = 1.0,
    steps: int = 100,
) -> tuple[float, dict[str, tuple[float, float, float]]]:
    """Log-odds for the true class: a bias, and per rule what a vote of -1, 0 or 1 adds.

    ``votes`` has one integer column per rule.  ``start`` gives each rule's assumed chances of
    voting (-1, 0, 1) on a false and on a true case, and ``share`` the assumed share of true
    cases; they count ``weight`` times as much as all rows, and alone decide when ``votes`` is empty.  A rule can thus learn that it is wrong about a large kind of true cases, as long as the others
    don't agree with it there.
    """
    rules = list(start)
    rows = votes.groupBy(*rules).count().collect()
    seen = np.array([[r[x] for x in rules] for r in rows], int).reshape(-1, len(rules)) + 1
    count = np.array([r["count"] for r in rows], float)
    weight = max(weight * count.sum(), 1.0)
    prior = np.array([start[r] for r in rules]).transpose(1, 0, 2)
    chance, true = prior, share
    for _ in range(steps):
        odds = np.log(true / (1 - true)) + _evidence(chance, seen)
        belief = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        mass = np.stack([count * (1 - belief), count * belief])
        cast = np.stack([(mass @ (seen == v)) for v in range(3)], axis=2)
        chance = (cast + weight * prior) / (mass.sum(axis=1) + weight)[:, None, None]
        true = (mass[1].sum() + weight * share) / (count.sum() + weight)
    gain = np.log(chance[1] / chance[0])
    return float(np.log(true / (1 - true))), {r: tuple(map(float, gain[i])) for i, r in enumerate(rules)}


def _evidence(chance: np.ndarray, seen: np.ndarray) -> np.ndarray:
    gain = np.log(chance[1] / chance[0])
    return gain[np.arange(seen.shape[1]), seen].sum(axis=1)


def probability(model: tuple[float, dict[str, tuple[float, float, float]]], vote: dict[str, Column]) -> Column:
    """The posterior probability of the true class for columns of votes."""
    bias, gain = model
    odds = F.lit(bias)
    for rule, (against, abstain, agree) in gain.items():
        odds = odds + F.when(vote[rule] < 0, against).when(vote[rule] > 0, agree).otherwise(abstain)
    return 1 / (1 + F.exp(-odds))


def train_classifier(examples: DataFrame, features: list[str], strength: float = 1.0) -> list[float]:
    """Weights (bias first) of a logistic regression on 0/1 ``features`` for soft labels ``belief``.

    Rows are counted per combination of features before they reach the driver: 2^features at most.
    """
    rows = examples.groupBy(*features).agg(F.count("*").alias("n"), F.sum("belief").alias("true")).collect()
    x = np.array([[1.0, *(r[f] for f in features)] for r in rows]).reshape(-1, len(features) + 1)
    n = np.array([r["n"] for r in rows], float)
    true = np.array([r["true"] for r in rows], float)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (true - n * chance) - strength * weights
        curve = (x * (n * chance * (1 - chance))[:, None]).T @ x + strength * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights.tolist()


def classified(weights: list[float], features: list[Column]) -> Column:
    """The probability that the trained classifier gives to columns of 0/1 features."""
    odds = F.lit(weights[0])
    for weight, value in zip(weights[1:], features):
        odds = odds + F.lit(weight) * value
    return 1 / (1 + F.exp(-odds))
