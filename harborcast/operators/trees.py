"""Randomised and boosted trees, grown level by level with one or two passes over all rows.

A tree of depth ``d`` is complete: node ``i`` sends a row to ``2i + 2`` if its
feature is above the threshold, else to ``2i + 1``; a node that isn't split has
an infinite threshold.  The last level holds the leaves' values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from harborcast.operators.fitted import FittedModel
from harborcast.operators.rowblocks import RowBlocks, Rows

BINS = 32  # thresholds tried for each feature by boosted trees, at most
SAMPLE = 20_000  # rows whose quantiles give these thresholds


def leaves(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches at a depth of one tree, counted from 0 within that level."""
    node, row = np.zeros(len(x), np.int64), np.arange(len(x))
    for _ in range(depth):
        node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
    return node - (2**depth - 1)


class TreeModel(FittedModel):
    """Scores are ``link(offset + sum of the trees' values)``."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray, offset: np.ndarray, logistic: np.ndarray):
        self.feature, self.threshold, self.value = feature.astype(np.int64), threshold, value
        self.offset, self.logistic = np.atleast_1d(offset), np.atleast_1d(logistic)

    def arrays(self) -> dict[str, np.ndarray]:
        return {"feature": self.feature, "threshold": self.threshold, "value": self.value, "offset": self.offset, "logistic": self.logistic}

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), float(self.offset[0]))
        depth = int(np.log2(self.value.shape[1])) if len(self.value) else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            total += value[leaves(x, feature, threshold, depth)]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = self.margins(x)
        return 0.5 * (1 + np.tanh(total / 2)) if self.logistic[0] else np.clip(total, 0.0, 1.0)


def _share(features: int, share: float) -> int:
    return max(1, int(share * features))


def _node_features(seed: int, tree: int, node: int, width: int, tried: int) -> np.ndarray:
    return np.random.default_rng([seed, tree, node]).permutation(width)[:tried]


def fit_random_thresholds(train: DataFrame, seed: int, trees: int = 200, depth: int = 3, share: float = 0.1) -> TreeModel:
    """Extremely randomised trees: all trees grow together, each on all rows.

    A node tries ``share`` of the features, each with one threshold drawn evenly
    between the smallest and the largest value that the node's rows have, and
    takes the split with the lowest weighted Gini impurity.  A level takes two
    passes: one for the ranges, one for the weights on each side.
    """
    with RowBlocks(train) as blocks:
        inner, width = 2**depth - 1, blocks.width
        tried = _share(width, share)
        feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        value = np.zeros((trees, 1))
        for level in range(depth):
            nodes = 2**level
            first = nodes - 1
            options = np.array([[_node_features(seed, t, first + i, width, tried) for i in range(nodes)] for t in range(trees)])

            def ranges(rows: Rows) -> np.ndarray:
                out = np.full((2, trees, nodes, tried), np.inf)
                for t in range(trees):
                    at = leaves(rows.x, feature[t], threshold[t], level)
                    for i in range(nodes):
                        own = rows.x[at == i][:, options[t, i]]
                        if len(own):
                            out[0, t, i], out[1, t, i] = own.min(axis=0), -own.max(axis=0)
                return out.ravel()

            low, high = blocks.combine(ranges, np.minimum).reshape(2, trees, nodes, tried) * np.array([1, -1]).reshape(2, 1, 1, 1)
            drawn = np.random.default_rng([seed, level]).random(low.shape)
            possible = low < high
            cut = np.where(possible, np.where(possible, low, 0) + drawn * np.where(possible, high - np.where(possible, low, 0), 0), np.inf)

            def sides(rows: Rows) -> np.ndarray:
                out = np.zeros((trees, nodes, tried + 1, 2))  # weight and positive weight at or below each threshold; last: of all rows
                both = np.stack([rows.weight, rows.weight * rows.label])
                for t in range(trees):
                    at = leaves(rows.x, feature[t], threshold[t], level)
                    for i in range(nodes):
                        own = np.flatnonzero(at == i)
                        out[t, i, :tried] = (both[:, own] @ (rows.x[np.ix_(own, options[t, i])] <= cut[t, i])).T
                        out[t, i, tried] = both[:, own].sum(axis=1)
                return out.ravel()

            sums = blocks.combine(sides).reshape(trees, nodes, tried + 1, 2)
            left, total = sums[:, :, :tried], sums[:, :, tried:]
            purity = lambda s: np.divide(s[..., 1] ** 2 + (s[..., 0] - s[..., 1]) ** 2, s[..., 0], out=np.zeros(s.shape[:-1]), where=s[..., 0] > 0)
            gain = np.where(possible, purity(left) + purity(total - left), -np.inf)
            best = gain.argmax(axis=2)[..., None]
            pick = lambda a: np.take_along_axis(a, best, axis=2)[..., 0]
            split = pick(gain) > -np.inf
            feature[:, first : first + nodes] = np.where(split, pick(options), 0)
            threshold[:, first : first + nodes] = np.where(split, pick(cut), np.inf)
            chosen = np.where(split[..., None], np.take_along_axis(left, best[..., None], axis=2)[:, :, 0], total[:, :, 0])
            children = np.stack([chosen, total[:, :, 0] - chosen], axis=2).reshape(trees, 2 * nodes, 2)
            # Children without rows keep the share of the node above.
            value = np.divide(children[..., 1], children[..., 0], out=np.repeat(value, 2, axis=1), where=children[..., 0] > 0)
    return TreeModel(feature, threshold, value / trees, np.zeros(1), np.zeros(1))


def shrunk(gradient: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)


def leaf_value(gradient: np.ndarray, curvature: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """The value that lowers the penalised second-order loss of a leaf most."""
    return -shrunk(gradient, l1) / (curvature + l2)


def fit_boosted(train: DataFrame, seed: int, rounds: int = 100, depth: int = 2, rate: float = 0.05, rows_share: float = 0.5, features_share: float = 0.1, l1: float = 50.0, l2: float = 50.0, least_curvature: float = 1.0) -> TreeModel:
    """Second-order boosting of the weighted logistic loss with penalised leaves.

    Each round draws a share of rows (by their keys) and one share of features
    for the whole tree.  One pass for each level sums gradients and curvatures
    per node, feature and bin; bins end at quantiles of a bounded sample, while
    the sums cover all drawn rows.  A split must leave ``least_curvature`` on both sides.
    """
    with RowBlocks(train) as blocks:
        width, inner = blocks.width, 2**depth - 1
        quantiles = np.quantile(blocks.sample(SAMPLE), np.arange(1, BINS) / BINS, axis=0, method="lower") if width else np.zeros((BINS - 1, 0))
        totals = blocks.combine(lambda rows: np.array([rows.weight.sum(), (rows.weight * rows.label).sum()]))
        prior = np.clip(totals[1] / totals[0] if totals[0] else 0.5, 1e-6, 1 - 1e-6)
        model = TreeModel(np.zeros((0, inner)), np.zeros((0, inner)), np.zeros((0, 2**depth)), np.log(prior / (1 - prior)), np.ones(1))
        cut_key = np.uint64(min(int(rows_share * 2**64), 2**64 - 1))
        for turn in range(rounds):
            tried = np.sort(_node_features(seed, turn, 0, width, _share(width, features_share)))
            salt = np.uint64(2 * int(np.random.default_rng([seed, turn, 1]).integers(2**63)) + 1)
            feature, threshold, value = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(1)
            for level in range(depth):
                nodes = 2**level

                def histogram(rows: Rows) -> np.ndarray:
                    # Multiplying by an odd number and folding gives each row a new place in every round.
                    drawn = (rows.key ^ (rows.key >> np.uint64(31))) * salt <= cut_key
                    x = rows.x[drawn]
                    p = model.scores(x)
                    g, h = rows.weight[drawn] * (p - rows.label[drawn]), rows.weight[drawn] * p * (1 - p)
                    at = leaves(x, feature, threshold, level)
                    out = np.zeros((2, len(tried), nodes * BINS))
                    for i, f in enumerate(tried):
                        cell = at * BINS + np.searchsorted(quantiles[:, f], x[:, f], side="left")
                        out[0, i], out[1, i] = (np.bincount(cell, v, minlength=nodes * BINS) for v in (g, h))
                    return out.ravel()

                sums = blocks.combine(histogram).reshape(2, len(tried), nodes, BINS)
                total = sums[:, :1].sum(axis=3, keepdims=True)
                left = np.cumsum(sums, axis=3)[..., :-1]
                right = total - left
                worth = lambda s: shrunk(s[0], l1) ** 2 / (s[1] + l2)
                gain = worth(left) + worth(right) - worth(total)
                gain[(left[1] < least_curvature) | (right[1] < least_curvature)] = 0
                flat = gain.transpose(1, 0, 2).reshape(nodes, -1)
                best, children = flat.argmax(axis=1), []
                for i in range(nodes):
                    f, b = divmod(int(best[i]), BINS - 1)
                    own = total[:, 0, i, 0]
                    if flat[i, best[i]] > 1e-12:
                        feature[nodes - 1 + i], threshold[nodes - 1 + i] = tried[f], quantiles[b, tried[f]]
                        children += [left[:, f, i, b], right[:, f, i, b]]
                    else:
                        children += [own, own]
                value = leaf_value(*np.array(children).T, l1, l2)
            model = TreeModel(np.vstack([model.feature, feature]), np.vstack([model.threshold, threshold]), np.vstack([model.value, rate * value]), model.offset, model.logistic)
    return model
