"""Multinomial logistic regression on raw features, many fits at once.

The objective is the summed log loss plus ``1 / C`` times the penalty: the sum
of squared weights (l2), of absolute weights (l1), or both shares (elasticnet).
Intercepts are not penalised.
"""

from __future__ import annotations

import numpy as np
from pyspark import RDD

from cultivar.models.blocks import Block, BlockClassifier, Fit, class_counts, softmax
from cultivar.models.newton import minimise


def with_ones(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


class LogisticRegression(BlockClassifier):
    family = "logistic_regression"

    def __init__(self, labels, weights: np.ndarray, params: dict | None = None):
        super().__init__(labels, params=params)
        self.weights = weights  # per class: one per feature, then the intercept; minus infinity for a class without rows

    @classmethod
    def fit_many(cls, blocks: RDD, labels: list[int], fits: list[Fit]) -> list["LogisticRegression"]:
        """Parameters: C (1), penalty (l2, l1 or elasticnet), l1_ratio (0.5), max_iter (1000)."""
        k, d = len(labels), blocks.first().x.shape[1] + 1
        folds = [f.fold for f in fits]
        counts = class_counts(blocks, k)[folds]
        absent = np.where(counts > 0, 0.0, -np.inf)

        def curves(b: Block, w: np.ndarray) -> tuple:
            grad, hess = np.zeros(w.shape), np.zeros((len(w), k, d, k, d))
            for i, fold in enumerate(folds):
                m = b.member[:, fold]
                z = with_ones(b.x[m])
                p = softmax(z @ w[i].reshape(k, d).T + absent[i])
                grad[i] = ((p - np.eye(k)[b.y[m]]).T @ z).ravel()
                for a in range(k):
                    for c in range(k):
                        hess[i, a, :, c, :] = (z * (p[:, a] * ((a == c) - p[:, c]))[:, None]).T @ z
            return grad, hess.reshape(len(w), k * d, k * d)

        def losses(b: Block, trials: np.ndarray) -> np.ndarray:
            out = np.zeros(trials.shape[:2])
            for i, fold in enumerate(folds):
                m = b.member[:, fold]
                z, y = with_ones(b.x[m]), b.y[m]
                for t in range(len(trials)):
                    s = z @ trials[t, i].reshape(k, d).T + absent[i]
                    top = s.max(axis=1)
                    out[t, i] = (top + np.log(np.exp(s - top[:, None]).sum(axis=1)) - s[np.arange(len(y)), y]).sum()
            return out

        weight = np.tile(np.append(np.ones(d - 1), 0.0), k)
        share = {"l2": lambda p: 0.0, "l1": lambda p: 1.0, "elasticnet": lambda p: float(p.get("l1_ratio", 0.5))}
        l1_share = np.array([share[f.params.get("penalty", "l2")](f.params) for f in fits])[:, None]
        cost = np.array([1.0 / f.params.get("C", 1.0) for f in fits])[:, None] * weight
        start = np.zeros((len(fits), k * d))
        w = minimise(blocks, curves, losses, start, l1_share * cost, (1 - l1_share) * cost, np.full(start.shape, 1e-6),
                     max_iter=max(int(f.params.get("max_iter", 1000)) for f in fits))
        w = w.reshape(len(fits), k, d)
        w[..., -1] += absent
        return [cls(labels, w[i], dict(f.params)) for i, f in enumerate(fits)]

    def class_probabilities(self, x: np.ndarray) -> np.ndarray:
        return softmax(with_ones(x) @ self.weights.T)

    def state(self) -> dict:
        return {"weights": self.weights.tolist()}

    @classmethod
    def from_state(cls, labels: list[int], state: dict) -> "LogisticRegression":
        return cls(labels, np.array(state["weights"]))
