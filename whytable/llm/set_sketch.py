"""SetSketch (Ertl, 2021): small registers that merge like HyperLogLog and compare like MinHash.

Register ``i`` of a set is ``floor(1 - log_b(min h_i(x)))``, truncated to 16 bits, where ``h_i`` is
an exponentially distributed hash. The sketch of a union is the element-wise maximum of the input
sketches. With a base this close to 1, the probability that two sets match in a register
approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from whytable.llm.arrays import mix64, lengths_to_offsets

REGISTER_DTYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0

_BISECTION_STEPS = 12


def compute_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of registers per run of 64-bit elements. Empty sets get all zeros."""
    # Multiplying by an odd number permutes the odd 32-bit numbers: one cheap hash per register.
    odd_hashes = (mix64(elements) >> np.uint64(32)).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_registers + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    set_starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    hash_buffer = np.empty_like(odd_hashes)
    min_hashes = [
        np.minimum.reduceat(np.multiply(odd_hashes, m, out=hash_buffer), set_starts)
        for m in multipliers
    ]
    exponential = -np.log1p(-(np.transpose(min_hashes) / 2**32)) / RATE
    registers = np.zeros((len(sizes), n_registers), REGISTER_DTYPE)
    levels = np.floor(1 - np.log(exponential) / np.log(BASE))
    registers[sizes > 0] = levels.clip(0, np.iinfo(REGISTER_DTYPE).max)
    return registers


class JointLikelihood:
    """Likelihood of sketch pairs as a function of Jaccard similarity, given the set cardinalities.

    It counts which side has the greater register as well as how many are equal, so it is more
    accurate than the MinHash estimator when the cardinalities differ.
    """

    def __init__(
        self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
    ):
        n_greater = np.count_nonzero(a > b, axis=1)
        n_smaller = np.count_nonzero(a < b, axis=1)
        self._counts = np.stack(
            [n_greater, n_smaller, a.shape[1] - n_greater - n_smaller]
        )
        self._shares = np.stack([size_a, size_b]) / (size_a + size_b)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        return np.sum(self._counts * np.log(self._probabilities(similarity)), axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity.

        The log-likelihood is concave, so bisection on its slope finds the maximum.
        """
        step = self._shares.min(axis=0) / self._shares.max(axis=0) / 2
        similarity = step
        for _ in range(_BISECTION_STEPS):
            ratios = self._counts / self._probabilities(similarity)
            gradient_weights = self._shares[::-1] / self._unclaimed(similarity)
            slope = np.sum(gradient_weights * (ratios[2] - ratios[:2]), axis=0)
            step = step / 2
            similarity = similarity + step * np.sign(slope)
        return similarity

    def _unclaimed(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = self._shares - self._shares[::-1] * similarity
        return 1 - exclusive_fractions * (BASE - 1) / BASE

    def _probabilities(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the probabilities that a register is greater in ``a``, greater in ``b``, or equal."""
        unequal_probs = -np.log(self._unclaimed(similarity)) / np.log(BASE)
        return np.maximum([*unequal_probs, 1 - unequal_probs.sum(axis=0)], 1e-12)
