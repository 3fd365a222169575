"""Brute-force, row-by-row reference implementation, independent of Spark and whytable."""

import hashlib
import math
from collections import defaultdict
from itertools import combinations

import numpy as np


def divergence(n, p, q):
    if {p, q} == {0, 1}:
        return n
    return n * sum(
        a * (math.log2(a / b) if b else 9) for a, b in ((p, q), (1 - p, 1 - q)) if a
    )


def entropy(outcomes):
    """Return the total log loss of predicting every outcome with the mean outcome."""
    n = len(outcomes)
    return -sum(k * math.log2(k / n) for k in (sum(outcomes), n - sum(outcomes)) if k)


def draw(seed, row_id):
    return int(hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()[:8], 16) / 2**32


def ancestors(values, max_constants=None):
    non_null_indices = [i for i, value in enumerate(values) if value is not None]
    for size in range(
        (len(non_null_indices) if max_constants is None else max_constants) + 1
    ):
        for constant_indices in combinations(non_null_indices, size):
            yield tuple(
                value if i in constant_indices else None
                for i, value in enumerate(values)
            )


class BruteForceDataset:
    """In-memory dataset built from dicts containing ``id``, the features and ``p``.

    A model is a list of [pattern, multiplier] pairs.
    """

    def __init__(self, rows, features):
        self.features = list(features)
        self.ids = [row["id"] for row in rows]
        self.values = [self.pattern_of(row) for row in rows]
        self.p = np.array([row["p"] for row in rows], dtype=float)
        self.root = (None,) * len(self.features)
        self._covers = {}

    def pattern_of(self, row):
        return tuple(row[name] for name in self.features)

    def model_of(self, pattern_rows):
        sorted_rows = sorted(pattern_rows, key=lambda row: row["pattern_id"])
        return [[self.pattern_of(row), row["multiplier"]] for row in sorted_rows]

    def cover(self, pattern):
        if pattern not in self._covers:
            constants = [
                (i, value) for i, value in enumerate(pattern) if value is not None
            ]
            if len(constants) > 1:
                subpatterns = [
                    tuple(v if j == i else None for j in range(len(pattern)))
                    for i, v in constants
                ]
                return np.logical_and.reduce(
                    [self.cover(subpattern) for subpattern in subpatterns]
                )
            mask = [
                all(row[i] == value for i, value in constants) for row in self.values
            ]
            self._covers[pattern] = np.array(mask, dtype=bool)
        return self._covers[pattern]

    def estimates(self, model):
        log_odds = sum(
            (self.cover(pattern) * weight for pattern, weight in model), 0 * self.p
        )
        with np.errstate(over="ignore"):
            return 1 / (1 + 2.0**-log_odds)

    def rates(self, pattern, q):
        mask = self.cover(pattern)
        if not mask.any():
            return 0, None, None
        return int(mask.sum()), float(self.p[mask].mean()), float(q[mask].mean())

    def misfit(self, pattern, q):
        rates = self.rates(pattern, q)
        return divergence(*rates) if rates[0] else 0

    def loss(self, model):
        q = self.estimates(model)
        likelihoods = np.where(self.p == 1, q, 1 - q)
        return float(
            sum(
                -math.log2(likelihood) if likelihood else 9
                for likelihood in likelihoods
            )
        )

    def fit(self, model):
        """Fit the model in place by iterative scaling and return the update count per pattern."""
        update_counts = [0] * len(model)
        while True:
            q = self.estimates(model)
            divergences = [self.misfit(pattern, q) for pattern, _ in model]
            if max(divergences, default=0) <= 1:
                return update_counts
            worst_index = max(
                range(len(model)), key=lambda i: (round(divergences[i], 6), -i)
            )
            _, p, q = self.rates(model[worst_index][0], q)
            if p in (0, 1) or q in (0, 1):
                model[worst_index][1] += 9 if p > q else -9
            else:
                model[worst_index][1] += (
                    math.log2(p) - math.log2(q) + math.log2((1 - q) / (1 - p))
                )
            update_counts[worst_index] += 1

    def sample(self, model, size=100, seed=0, prefer="low"):
        sign = 1 if prefer == "low" else -1
        residuals = abs(self.p - self.estimates(model))
        keys = [
            (sign * r / (1 - draw(seed, i)), i) for r, i in zip(residuals, self.ids)
        ]
        order = sorted(
            range(len(keys)),
            key=lambda i: (keys[i], _wildcards_last_key(self.values[i])),
        )
        return [self.values[i] for i in order[:size]]

    def all_gains(self, model, max_constants=None):
        sums = defaultdict(lambda: [0, 0.0, 0.0])
        for values, p, q in zip(
            self.values, self.p.tolist(), self.estimates(model).tolist()
        ):
            for pattern in ancestors(values, max_constants):
                total = sums[pattern]
                total[:] = total[0] + 1, total[1] + p, total[2] + q
        return {
            pattern: divergence(n, p / n, q / n) for pattern, (n, p, q) in sums.items()
        }

    def best_new(self, model, exhaustive=False, **sample_kwargs):
        if exhaustive:
            gains = self.all_gains(model)
        else:
            q = self.estimates(model)
            candidates = {
                a
                for values in self.sample(model, **sample_kwargs)
                for a in ancestors(values)
            }
            gains = {pattern: self.misfit(pattern, q) for pattern in candidates}
        return min(
            set(gains) - {pattern for pattern, _ in model},
            key=lambda c: (
                -round(gains[c], 6),
                len(c) - c.count(None),
                _wildcards_last_key(c),
            ),
            default=None,
        )

    def learn(self, additions=9, start=None, **search_kwargs):
        """Greedily learn the pattern table and return its rows, numbered from 0."""
        model = [[self.root, 0.0]] if start is None else start
        self.fit(model)
        history = [(0.0, self.loss(model))] * len(model)
        for _ in range(additions):
            if (pattern := self.best_new(model, **search_kwargs)) is None:
                break
            n, p, q = self.rates(pattern, self.estimates(model))
            model.append(
                [
                    pattern,
                    0 if p == q else -9 if not p else math.log2(p / q) if q else 9,
                ]
            )
            self.fit(model)
            history.append((float(divergence(n, p, q)), self.loss(model)))
        return [
            {"pattern_id": i, **self.line(model, i), "gain": gain, "kl": kl}
            for i, (gain, kl) in enumerate(history)
        ]

    def line(self, model, index):
        pattern, multiplier = model[index]
        support, observation, _ = self.rates(pattern, self.p)
        metrics = {
            "support": support,
            "observation": observation,
            "multiplier": float(multiplier),
        }
        return dict(zip(self.features, pattern)) | metrics


def _wildcards_last_key(pattern):
    return [(value is None, value) for value in pattern]
