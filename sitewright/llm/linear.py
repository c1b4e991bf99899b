"""Logistic regression on hashed word and character n-grams, fitted on a bounded sample."""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BUCKETS = 1 << 18
GRAM = 5  # bytes of a character n-gram; a space stands before the first word and after the last


def hashed_features(text: bytes, words: list[bytes] | None = None) -> np.ndarray:
    """Sorted buckets of the text's distinct words and character n-grams."""
    signs = np.frombuffer(b" " + text + b" " * GRAM, np.uint8).astype(np.uint64)
    codes = np.zeros(len(signs) - GRAM, np.uint64)
    for place in range(GRAM):
        codes = (codes << np.uint64(8)) | signs[place:place + len(codes)]
    grams = ((codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)).astype(np.int64)
    distinct = {zlib.crc32(word) for word in set(text.split() if words is None else words)}
    hit = np.zeros(BUCKETS, bool)
    hit[grams] = True
    hit[np.fromiter(distinct, np.int64, len(distinct)) % BUCKETS] = True
    return np.flatnonzero(hit)


class LinearModel(NamedTuple):
    """Weights over hashed features, with the calibration that turns scores into probabilities."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        """Every text has the same length as a vector, however many n-grams it holds."""
        return float(self.weights[features].sum() / max(1.0, len(features)) ** 0.5 + self.bias)

    def probability(self, features: np.ndarray) -> float:
        return float(sigmoid(self.slope * self.margin(features) + self.shift))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, steps: int = 200, decay: float = 1e-5,
        rate: float = 2.0) -> LinearModel:
    """Fit on ``rows`` of buckets and ``labels`` from 0 to 1, by accelerated gradient descent;
    both classes weigh the same."""
    labels = np.asarray(labels, float)
    if not len(rows):
        return LinearModel(np.zeros(BUCKETS), 0.0)
    columns = np.concatenate(rows)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = np.repeat([1 / max(1, len(r)) ** 0.5 for r in rows], [len(r) for r in rows])
    positive = max(labels.sum(), 1e-9)
    weight = labels / positive + (1 - labels) / max(len(labels) - positive, 1e-9)
    weight /= weight.sum()
    weights, bias = np.zeros(BUCKETS), 0.0
    ahead, bias_ahead = weights, bias
    for step in range(steps):
        margin = np.bincount(owner, value * ahead[columns], len(rows)) + bias_ahead
        error = weight * (sigmoid(margin) - labels)
        slope = np.bincount(columns, value * error[owner], BUCKETS) + decay * ahead
        last, last_bias = weights, bias
        weights, bias = ahead - rate * slope, bias_ahead - rate * error.sum()
        push = step / (step + 3)
        ahead, bias_ahead = weights + push * (weights - last), bias + push * (bias - last_bias)
    return LinearModel(weights, bias)


def calibrated(model: LinearModel, rows: list[np.ndarray], labels: np.ndarray,
               share: float = 0.5, steps: int = 50) -> LinearModel:
    """``model`` with slope and shift fitted (Newton's method) on rows it was not trained on.

    ``share`` is the part of all texts that belongs to class 1, however many ``rows`` have of it.

    The labels are drawn slightly to the middle, so that classes which the scores separate
    completely still give finite values.
    """
    labels = np.asarray(labels, float)
    positive, negative = labels.sum(), (1 - labels).sum()
    if not positive or not negative:
        return model
    goal = np.where(labels > 0.5, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([[model.margin(r) for r in rows], np.ones(len(rows))], 1)
    weight = np.where(labels > 0.5, share / positive, (1 - share) / negative)
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(x @ line)
        slope = x.T @ (weight * (p - goal)) + 1e-4 * (line - [1, 0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return model._replace(slope=max(float(line[0]), 1e-3), shift=float(line[1]))
