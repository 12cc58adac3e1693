"""Logistic regressions and small neural networks fitted by full gradients over all rows.

The optimiser runs on the driver and holds arrays of the size of the models.
Every pass over the rows serves all fits that are still under way, so many
regressions (folds, subsets of features) take as many passes as the slowest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborcast.operators.fitted import FittedModel
from harborcast.operators.rowblocks import RowBlocks, Rows

MEMORY = 10  # steps that each search remembers
Evaluate = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class _Search:
    """A limited-memory BFGS search that asks for one point at a time."""

    def __init__(self, start: np.ndarray, first_step: float, tolerance: float):
        self.at, self.loss, self.slope = start, None, None
        self.step, self.tolerance, self.past, self.done = first_step, tolerance, [], False
        self.direction = np.zeros_like(start)

    def point(self) -> np.ndarray:
        return self.at + self.step * self.direction if self.loss is not None else self.at

    def tell(self, loss: float, slope: np.ndarray) -> None:
        if self.loss is not None:
            if not loss <= self.loss + 1e-4 * self.step * (self.slope @ self.direction):
                self.step /= 2
                self.done = self.step < 1e-10
                return
            moved, bent = self.step * self.direction, slope - self.slope
            if moved @ bent > 1e-12 * (bent @ bent):
                self.past = [*self.past[1 - MEMORY :], (moved, bent)]
            small = self.loss - loss <= self.tolerance * max(1.0, abs(loss)) and np.abs(slope).max() <= self.tolerance**0.5
            self.at, self.step = self.at + moved, 1.0
            self.done = bool(small)
        self.loss, self.slope = loss, slope
        self.done |= bool(np.abs(slope).max(initial=0.0) <= self.tolerance)
        self.direction = -self._scaled(slope)

    def _scaled(self, slope: np.ndarray) -> np.ndarray:
        kept = []
        for moved, bent in reversed(self.past):
            share = (moved @ slope) / (moved @ bent)
            slope = slope - share * bent
            kept.append(share)
        if self.past:
            moved, bent = self.past[-1]
            slope = slope * (moved @ bent) / (bent @ bent)
        for (moved, bent), share in zip(self.past, reversed(kept)):
            slope = slope + (share - (bent @ slope) / (moved @ bent)) * moved
        return slope


def minimise(evaluate: Evaluate, start: np.ndarray, passes: int, tolerance: float = 1e-9, first_step: float = 1.0) -> np.ndarray:
    """The lowest point found from each row of ``start``.

    ``evaluate(points, which)`` gives losses and gradients of the fits
    ``which``; it is called at most ``passes`` times.
    """
    searches = [_Search(row, first_step, tolerance) for row in start]
    for _ in range(passes):
        which = np.array([i for i, s in enumerate(searches) if not s.done], np.int64)
        if not len(which):
            break
        losses, slopes = evaluate(np.stack([searches[i].point() for i in which]), which)
        for i, loss, slope in zip(which, losses, slopes):
            searches[i].tell(float(loss), slope)
    return np.stack([s.at for s in searches])


def logistic_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    return np.maximum(margin, 0) - label * margin + np.log1p(np.exp(-np.abs(margin)))


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))


def fit_logistics(blocks: RowBlocks, years: np.ndarray, label_weights: np.ndarray, used: np.ndarray, c: float = 0.001, passes: int = 1000, tolerance: float = 1e-9) -> np.ndarray:
    """Coefficients and intercept (last) of several L2-penalised logistic regressions.

    Fit ``i`` learns from rows up to the year ``years[i]``, multiplies a row's
    weight by ``label_weights[i, label]`` and sees the features for which ``used[i]`` is
    true.  ``c`` is the inverse penalty against the weighted sum of losses.
    """

    def weights(rows: Rows, which: np.ndarray) -> np.ndarray:
        return np.where(rows.year[:, None] <= years[which], rows.weight[:, None] * label_weights[which].T[rows.label.astype(int)], 0.0)

    every = np.arange(len(years))
    total = np.maximum(blocks.combine(lambda rows: weights(rows, every).sum(axis=0)), 1e-300)

    def evaluate(points: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slope = np.where(used[which], points[:, :-1], 0.0)

        def sums(rows: Rows) -> np.ndarray:
            margin, weight = rows.x @ slope.T + points[:, -1], weights(rows, which)
            off = weight * (sigmoid(margin) - rows.label[:, None])
            losses = (weight * logistic_loss(margin, rows.label[:, None])).sum(axis=0)
            return np.column_stack([off.T @ rows.x, off.sum(axis=0), losses]).ravel()

        found = blocks.combine(sums).reshape(len(which), -1)
        found[:, :-2] = np.where(used[which], found[:, :-2] + slope / c, 0.0)
        found[:, -1] += (slope**2).sum(axis=1) / (2 * c)
        found /= total[which, None]
        return found[:, -1], found[:, :-1]

    return minimise(evaluate, np.zeros((len(years), blocks.width + 1)), passes, tolerance)


class LogisticModel(FittedModel):
    """One logistic regression: coefficients and the intercept (last)."""

    def __init__(self, coefficients: np.ndarray):
        self.coefficients = coefficients

    def arrays(self) -> dict[str, np.ndarray]:
        return {"coefficients": self.coefficients}

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(x @ self.coefficients[:-1] + self.coefficients[-1])


def fit_logistic(train: DataFrame, c: float, passes: int, tolerance: float) -> LogisticModel:
    with RowBlocks(train) as blocks:
        found = fit_logistics(blocks, np.array([np.inf]), np.ones((1, 2)), np.ones((1, blocks.width), bool), c, passes, tolerance)
    return LogisticModel(found[0])


def score_all(rows: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Adds ``scores``: the probability that each of the regressions gives a row."""

    @F.pandas_udf("array<double>")
    def scored(features: pd.Series) -> pd.Series:
        return pd.Series(list(sigmoid(np.stack(features.to_numpy()) @ coefficients[:, :-1].T + coefficients[:, -1])) if len(features) else [])

    return rows.withColumn("scores", scored("features"))


def _layers(flat: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    out, at = [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        out.append((flat[at : at + a * b].reshape(a, b), flat[at + a * b : at + a * b + b]))
        at += a * b + b
    return out


def network_margin(flat: np.ndarray, sizes: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The output before the logistic function, and every layer's input."""
    layers, inputs = _layers(flat, sizes), [x]
    for weight, bias in layers[:-1]:
        inputs.append(np.tanh(inputs[-1] @ weight + bias))
    return (inputs[-1] @ layers[-1][0] + layers[-1][1])[:, 0], inputs


def network_sums(flat: np.ndarray, sizes: np.ndarray, x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gradient of the weighted sum of losses, and that sum (last)."""
    margin, inputs = network_margin(flat, sizes, x)
    back, parts = (weight * (sigmoid(margin) - label))[:, None], []
    for (matrix, _), given in zip(reversed(_layers(flat, sizes)), reversed(inputs)):
        parts = [(given.T @ back).ravel(), back.sum(axis=0), *parts]
        back = (back @ matrix.T) * (1 - given**2)
    return np.concatenate([*parts, [(weight * logistic_loss(margin, label)).sum()]])


class NetworkModel(FittedModel):
    """A fully connected network with a logistic output."""

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        self.flat, self.sizes = flat, sizes.astype(np.int64)

    def arrays(self) -> dict[str, np.ndarray]:
        return {"flat": self.flat, "sizes": self.sizes}

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(network_margin(self.flat, self.sizes, x)[0])


def fit_networks(blocks: RowBlocks, years: np.ndarray, label_weights: np.ndarray, seed: int, hidden: tuple[int, ...] = (16, 8), penalty: float = 5.0, first_step: float = 1e-4, passes: int = 500, tolerance: float = 1e-6) -> list[NetworkModel]:
    """Networks that minimise the weighted logistic loss plus ``penalty / 2`` times the squared weights (not the biases).

    As in :func:`fit_logistics`, network ``i`` learns from rows up to the year ``years[i]`` and
    multiplies a row's weight by ``label_weights[i, label]``.
    """
    sizes = np.array([blocks.width, *hidden, 1])
    rng, start, punished = np.random.default_rng(seed), [], []
    for a, b in zip(sizes[:-1], sizes[1:]):
        reach = (6 / (a + b)) ** 0.5
        start += [rng.uniform(-reach, reach, a * b), np.zeros(b)]
        punished += [np.ones(a * b), np.zeros(b)]
    start, punished = np.concatenate(start), np.concatenate(punished)

    def seen(rows: Rows, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = slice(None) if rows.year.max() <= years[i] else rows.year <= years[i]
        return rows.x[own], rows.label[own], rows.weight[own] * label_weights[i, rows.label[own].astype(int)]

    every = range(len(years))
    total = np.maximum(blocks.combine(lambda rows: np.array([seen(rows, i)[2].sum() for i in every])), 1e-300)

    def evaluate(points: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = blocks.combine(lambda rows: np.concatenate([network_sums(flat, sizes, *seen(rows, i)) for flat, i in zip(points, which)]))
        found = found.reshape(len(which), -1)
        losses = found[:, -1] + penalty / 2 * (punished * points**2).sum(axis=1)
        return losses / total[which], (found[:, :-1] + penalty * punished * points) / total[which, None]

    found = minimise(evaluate, np.tile(start, (len(years), 1)), passes, tolerance, first_step)
    return [NetworkModel(flat, sizes) for flat in found]


def fit_network(train: DataFrame, seed: int, **options) -> NetworkModel:
    """One network that learns from all rows; ``options`` are those of :func:`fit_networks`."""
    with RowBlocks(train) as blocks:
        return fit_networks(blocks, np.array([np.inf]), np.ones((1, 2)), seed, **options)[0]
