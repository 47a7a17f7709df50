"""Gradient-boosted regression trees for yes-or-no answers.

A tree grows level by level from sums over the examples: slope, bend and number
for every value of every feature.  Sums of parts add up, so the examples may lie
anywhere; only the sums come together.  They are added exactly, whatever the order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Boosted:
    """A sum of trees; each is a list of nodes (feature, threshold, left, right, value)."""
    start: float = 0.0
    trees: list[np.ndarray] = field(default_factory=list)

    def chance(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for nodes in self.trees:
            total += nodes[_reached(nodes, x), 4]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _reached(nodes: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The node of one tree where each row ends."""
    at = np.zeros(len(x), np.int64)
    while len(inner := np.flatnonzero(nodes[at, 0] >= 0)):
        node = nodes[at[inner]]
        at[inner] = np.where(x[inner, node[:, 0].astype(int)] <= node[:, 1], node[:, 2], node[:, 3]).astype(int)
    return at


def sums(model: Boosted, ends: list[int], x: np.ndarray, y: np.ndarray, count: np.ndarray, weight: np.ndarray,
         values: int) -> np.ndarray:
    """Slope, bend and number of the examples at the ``ends`` of the last tree, by end, feature and value.

    ``x`` holds whole numbers below ``values``.  A row stands for ``count`` equal
    examples that weigh ``weight`` together.
    """
    chance = Boosted(model.start, model.trees[:-1]).chance(x)
    place = np.full(len(model.trees[-1]), -1)
    place[ends] = np.arange(len(ends))
    place = place[_reached(model.trees[-1], x)]
    inside = place >= 0
    features = x.shape[1]
    cell = ((place[inside, None] * features + np.arange(features)) * values + x[inside]).ravel()
    # multiples of a power of two add up without rounding
    facts = (np.round(weight * (y - chance) * 2**20) / 2**20, np.round(weight * chance * (1 - chance) * 2**20) / 2**20, count)
    return np.stack([np.bincount(cell, np.repeat(f[inside], features), len(ends) * features * values) for f in facts], 1).reshape(
        len(ends), features, values, 3)


def _split(tree: np.ndarray, ends: list[int], found: np.ndarray, rate: float, least: int) -> tuple[np.ndarray, list[int]]:
    """Split the ends of a tree where that gains most; the tree and its new ends."""
    nodes, fresh = tree.tolist(), []
    for end, own in zip(ends, found, strict=False):
        low = own.cumsum(axis=1)
        whole = low[0, -1]
        high = whole - low
        nodes[end][4] = rate * whole[0] / (whole[1] + 1)
        gain = sum(side[..., 0] ** 2 / (side[..., 1] + 1) for side in (low, high)) - whole[0] ** 2 / (whole[1] + 1)
        gain[(own[..., 2] == 0) | (low[..., 2] < least) | (high[..., 2] < least)] = 0
        feature, value = np.unravel_index(gain.argmax(), gain.shape)
        if gain[feature, value] > 1e-6:
            nodes[end][:4] = [feature, value, len(nodes), len(nodes) + 1]
            fresh += nodes[end][2:4]
            nodes += [[-1, 0, 0, 0, rate * side[feature, value, 0] / (side[feature, value, 1] + 1)] for side in (low, high)]
    return np.array(nodes, float), fresh


def boost(starts: list[float], tally: Callable[[list[Boosted], list[list[int]]], list[np.ndarray]],
          rounds: int = 40, depth: int = 3, rate: float = 0.3, least: int = 5) -> list[Boosted]:
    """Boost trees on the logistic loss, for several questions at once.

    ``tally`` gets the models and the ends of their last trees, and returns for
    each model what ``sums`` makes of all its examples.
    """
    models = [Boosted(start) for start in starts]
    for _ in range(rounds):
        for model in models:
            model.trees.append(np.array([[-1.0, 0, 0, 0, 0]]))
        ends = [[0] for _ in models]
        for _ in range(depth):
            found = tally(models, ends)
            for i, model in enumerate(models):
                model.trees[-1], ends[i] = _split(model.trees[-1], ends[i], found[i], rate, least)
            if not any(ends):
                break
    return models


def fit(x: np.ndarray, y: np.ndarray) -> Boosted:
    """Boost trees on a table in memory; every value of a feature is a possible threshold."""
    share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    if not 0 < y.sum() < len(y):
        return Boosted(start)
    known = [np.unique(column) for column in x.T]
    ranks = np.stack([np.searchsorted(own, column) for own, column in zip(known, x.T, strict=True)], 1)
    one = np.ones(len(y))
    model, = boost([start], lambda models, ends: [sums(models[0], ends[0], ranks, y, one, one, max(map(len, known)))])
    for tree in model.trees:
        for node in tree[tree[:, 0] >= 0]:
            own, rank = known[int(node[0])], int(node[1])
            tree[(tree[:, 2] == node[2]) & (tree[:, 0] >= 0), 1] = (own[rank] + own[rank + 1]) / 2
    return model
