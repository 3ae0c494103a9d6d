"""Small gradient-boosted trees for a yes-or-no decision."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Trees of two levels: a split, a split under each side, four leaves."""

    prior: float
    features: np.ndarray  # (trees, 3)
    limits: np.ndarray  # (trees, 3): the right side is above the limit
    leaves: np.ndarray  # (trees, 4)

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        raw = np.full(len(x), self.prior)
        for (f, left, right), (t, low, high), leaf in zip(self.features, self.limits, self.leaves):
            side = x[:, f] > t
            raw += leaf[2 * side + np.where(side, x[:, right] > high, x[:, left] > low)]
        return 1 / (1 + np.exp(-raw))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, rate: float = 0.2, bins: int = 32) -> Trees:
    """Boost on the logistic loss with second-order leaf values."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(cut, c, "left") for cut, c in zip(cuts, x.T)], axis=1)
    prior = float(np.log(y.mean() / (1 - y.mean())))
    raw, features, limits, leaves = np.full(len(y), prior), [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-raw))
        slope, curve = y - p, p * (1 - p)

        def split(rows: np.ndarray) -> tuple[int, float, np.ndarray]:
            best = (-1.0, 0, np.inf)
            for f, cut in enumerate(cuts):
                g, h = (np.bincount(binned[rows, f], v[rows], len(cut) + 1).cumsum() for v in (slope, curve))
                gain = (g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1))[:-1]
                if gain.max() > best[0]:
                    best = (gain.max(), f, cut[gain.argmax()])
            return best[1], best[2], x[:, best[1]] > best[2]

        everyone = np.arange(len(y))
        f, t, side = split(everyone)
        below = [split(np.flatnonzero(side == s)) for s in (False, True)]
        leaf_of = 2 * side + np.where(side, below[1][2], below[0][2])
        leaf = rate * np.bincount(leaf_of, slope, 4) / (np.bincount(leaf_of, curve, 4) + 1)
        raw = raw + leaf[leaf_of]
        features.append([f, below[0][0], below[1][0]])
        limits.append([t, below[0][1], below[1][1]])
        leaves.append(leaf)
    return Trees(prior, np.array(features), np.array(limits, float), np.array(leaves))
