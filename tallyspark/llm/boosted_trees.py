"""Histogram gradient-boosted trees for a binary label, on numpy arrays.

Features are cut into at most 64 quantile bins; every tree is grown level by level to
a fixed depth from histograms of gradients, and stored in flat arrays in which the
children of node i are 2i+1 and 2i+2. Scoring moves all rows down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold``: [tree, inner node]; ``value``: [tree, leaf]."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def _best_splits(codes: np.ndarray, node: np.ndarray, n_nodes: int, grad: np.ndarray, hess: np.ndarray, l2: float, least: float):
    """The best (feature, bin) for each node of a level; bin ``BINS`` sends all rows left."""
    best_gain = np.full(n_nodes, 1e-9)
    best = np.zeros(n_nodes, dtype=np.int64), np.full(n_nodes, BINS, dtype=np.int64)
    for f in range(codes.shape[1]):
        cell = node * BINS + codes[:, f]
        left_g = np.bincount(cell, grad, n_nodes * BINS).reshape(n_nodes, BINS).cumsum(axis=1)
        left_h = np.bincount(cell, hess, n_nodes * BINS).reshape(n_nodes, BINS).cumsum(axis=1)
        g, h = left_g[:, -1:], left_h[:, -1:]
        right_g, right_h = g - left_g, h - left_h
        gain = left_g**2 / (left_h + l2) + right_g**2 / (right_h + l2) - g**2 / (h + l2)
        gain[(left_h < least) | (right_h < least)] = 0
        cut = gain.argmax(axis=1)
        top = gain[np.arange(n_nodes), cut]
        better = top > best_gain
        best_gain[better], best[0][better], best[1][better] = top[better], f, cut[better]
    return best


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, l2: float = 1.0, least: float = 1.0) -> Forest:
    """Trees for labels 0 and 1. Without rows, or with one label only, a constant."""
    inner = 2**depth - 1
    # One made-up row of each label keeps the starting odds finite.
    base = float(np.log((np.sum(y == 1) + 1) / (np.sum(y == 0) + 1)))
    if len(np.unique(y)) < 2:
        trees = 0
    shape = (trees, inner)
    forest = Forest(np.zeros(shape, dtype=np.int64), np.full(shape, np.inf), np.zeros((trees, inner + 1)), base)
    if not trees:
        return forest
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0)
    codes = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])], axis=1)
    total = np.full(len(x), base)
    rows = np.arange(len(x))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first = 2**level - 1
            feature, cut = _best_splits(codes, node, first + 1, grad, hess, l2, least)
            at = slice(first, 2 * first + 1)
            forest.feature[t, at] = feature
            split = cut < BINS - 1
            forest.threshold[t, at][split] = edges[cut[split], feature[split]]
            node = 2 * node + (codes[rows, feature[node]] > cut[node])
        g, h = (np.bincount(node, w, inner + 1) for w in (grad, hess))
        forest.value[t] = rate * g / (h + l2)
        total += forest.value[t][node]
    return forest
