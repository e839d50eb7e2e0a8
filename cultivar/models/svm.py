"""Support vector classifiers: linear one-vs-one, and RBF by random Fourier features.

Each pair of classes gets a hinge-loss machine and a sigmoid fitted to its
margins. The machines of all pairs and fits are solved together. The corner of
the hinge is rounded off (``h log(1 + exp(x / h))``), which makes Newton's method
apply; the rounding ``h`` shrinks from solution to solution, to 0.01 in the last.

Prediction is the class with most votes (smallest label on ties). Probabilities
blend the vote shares with the averaged pairwise probabilities; if another class
comes out ahead of the voted one, the two swap.

The RBF machine maps rows through ``sqrt(2/D) cos(W x + b)`` with
``W ~ N(0, 2 gamma)`` and ``b ~ U(0, 2 pi)`` (Rahimi and Recht, 2007), which
approximates ``exp(-gamma |x - y|^2)``, and then fits the linear machine.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import RDD

from cultivar.models.blocks import Block, BlockClassifier, Fit, add_up, class_counts
from cultivar.models.logistic import with_ones
from cultivar.models.newton import minimise

ROUNDING = (1.0, 0.3, 0.1, 0.03, 0.01)


class LinearSVM(BlockClassifier):
    """``pairs`` holds two class positions per machine, ``weights`` its weights
    and intercept, ``sigmoids`` slope and offset of its probability."""

    family = "svm_linear"

    def __init__(self, labels, pairs: np.ndarray, weights: np.ndarray, sigmoids: np.ndarray, waves: np.ndarray | None = None,
                 params: dict | None = None):
        super().__init__(labels, params=params)
        self.pairs, self.weights, self.sigmoids, self.waves = pairs, weights, sigmoids, waves

    @classmethod
    def feature_waves(cls, blocks: RDD, fits: list[Fit]) -> list[np.ndarray | None]:
        """Random directions and phases per fit; none for the linear machine."""
        return [None] * len(fits)

    @classmethod
    def fit_many(cls, blocks: RDD, labels: list[int], fits: list[Fit]) -> list["LinearSVM"]:
        """Parameter: C (1)."""
        counts = class_counts(blocks, len(labels))
        waves = cls.feature_waves(blocks, fits)
        problems = []
        for i, f in enumerate(fits):
            present = np.flatnonzero(counts[f.fold])
            problems += [(i, a, b) for a in present for b in present if a < b]
        if not problems:  # a single class: no machine, all votes are its own
            return [cls(labels, np.zeros((0, 2), int), np.zeros((0, 1)), np.zeros((0, 2)), w, dict(f.params)) for f, w in zip(fits, waves)]
        weight = np.array([f.params.get("C", 1.0) for f in fits])

        def sides(b: Block):
            """Per problem: its number, its rows' features and +1 for the second class, -1 for the first."""
            last, z = None, None
            for t, (i, first, second) in enumerate(problems):
                if i != last:
                    last, z = i, expand(b.x, waves[i])
                rows = np.flatnonzero(b.member[:, fits[i].fold] & ((b.y == first) | (b.y == second)))
                yield t, i, z[rows], np.where(b.y[rows] == second, 1.0, -1.0)

        def hinge(h: float):
            def curves(b: Block, w: np.ndarray) -> tuple:
                grad, hess = np.zeros(w.shape), np.zeros((*w.shape, w.shape[1]))
                for t, i, z, s in sides(b):
                    p = logistic((1 - s * (z @ w[t])) / h)
                    grad[t] = -weight[i] * (s * p) @ z
                    hess[t] = weight[i] / h * (z * (p * (1 - p))[:, None]).T @ z
                return grad, hess

            def losses(b: Block, trials: np.ndarray) -> np.ndarray:
                out = np.zeros(trials.shape[:2])
                for t, i, z, s in sides(b):
                    short = 1 - s[:, None] * (z @ trials[:, t].T)
                    out[:, t] = weight[i] * h * np.logaddexp(0, short / h).sum(axis=0)
                return out

            return curves, losses

        n_rows = np.array([counts[fits[i].fold][[a, b]].sum() for i, a, b in problems])
        d = blocks.map(lambda b: b.x.shape[1]).treeReduce(max) + 1 if waves[0] is None else waves[0].shape[0] + 1
        w = np.zeros((len(problems), d))
        ridge = np.append(np.full(d - 1, 0.5), 0.0) * np.ones_like(w)
        straight = np.zeros_like(w)
        straight[:, -1] = 1e-6 * n_rows * weight[[i for i, _, _ in problems]]
        for h in ROUNDING:
            w = minimise(blocks, *hinge(h), w, np.zeros_like(w), ridge, straight, tol=1e-3 if h > ROUNDING[-1] else 1e-6)

        # Soft targets keep the sigmoid finite where the classes separate.
        high = np.array([(counts[fits[i].fold][b] + 1) / (counts[fits[i].fold][b] + 2) for i, _, b in problems])
        low = np.array([1 / (counts[fits[i].fold][a] + 2) for i, a, _ in problems])

        def sigmoid_curves(b: Block, v: np.ndarray) -> tuple:
            grad, hess = np.zeros(v.shape), np.zeros((*v.shape, 2))
            for t, _, z, s in sides(b):
                m = with_ones((z @ w[t])[:, None])
                p = logistic(m @ v[t])
                grad[t] = (p - np.where(s > 0, high[t], low[t])) @ m
                hess[t] = (m * (p * (1 - p))[:, None]).T @ m
            return grad, hess

        def sigmoid_losses(b: Block, trials: np.ndarray) -> np.ndarray:
            out = np.zeros(trials.shape[:2])
            for t, _, z, s in sides(b):
                u = with_ones((z @ w[t])[:, None]) @ trials[:, t].T
                out[:, t] = (np.logaddexp(0, u) - np.where(s > 0, high[t], low[t])[:, None] * u).sum(axis=0)
            return out

        none = np.zeros((len(problems), 2))
        v = minimise(blocks, sigmoid_curves, sigmoid_losses, none, none, none, none + 1e-9, tol=1e-7)
        out = []
        for i, f in enumerate(fits):
            own = [t for t, p in enumerate(problems) if p[0] == i]
            pairs = np.array([problems[t][1:] for t in own], dtype=int).reshape(-1, 2)
            out.append(cls(labels, pairs, w[own], v[own], waves[i], dict(f.params)))
        return out

    def class_probabilities(self, x: np.ndarray) -> np.ndarray:
        n, k = len(x), len(self.labels)
        votes, mass = np.zeros((n, k)), np.zeros((n, k))
        if not len(self.pairs):
            votes[:, 0] = 1.0
            return votes
        margins = expand(x, self.waves) @ self.weights.T
        for (a, b), m, (slope, offset) in zip(self.pairs, margins.T, self.sigmoids):
            p = logistic(slope * m + offset)
            votes[:, b] += m > 0
            votes[:, a] += m <= 0
            mass[:, b] += p
            mass[:, a] += 1 - p
        blend = (votes + mass) / (2 * len(self.pairs))
        rows, voted, top = np.arange(n), votes.argmax(axis=1), blend.argmax(axis=1)
        blend[rows, voted], blend[rows, top] = blend[rows, top], blend[rows, voted]
        # An exact tie with an earlier class would hide the voted one.
        tied = blend.argmax(axis=1) != voted
        blend[rows[tied], voted[tied]] += 1e-12
        return blend / blend.sum(axis=1, keepdims=True)

    def state(self) -> dict:
        names = ("pairs", "weights", "sigmoids", "waves")
        return {n: None if getattr(self, n) is None else getattr(self, n).tolist() for n in names}

    @classmethod
    def from_state(cls, labels: list[int], state: dict) -> "LinearSVM":
        waves = None if state["waves"] is None else np.array(state["waves"])
        return cls(labels, np.array(state["pairs"], dtype=int).reshape(-1, 2), np.array(state["weights"]), np.array(state["sigmoids"]), waves)


def logistic(u: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -u))


def expand(x: np.ndarray, waves: np.ndarray | None) -> np.ndarray:
    """The machine's inputs, with a last column of ones."""
    if waves is None:
        return with_ones(x)
    return with_ones(math.sqrt(2.0 / len(waves)) * np.cos(with_ones(x) @ waves.T))


class RbfSVM(LinearSVM):
    family = "svm_rbf"

    @classmethod
    def feature_waves(cls, blocks: RDD, fits: list[Fit]) -> list[np.ndarray]:
        """Parameters: gamma ('scale': one over features times the variance of all
        train cells; 'auto': one over features; or a number), seed (42) and, the
        same for all fits, n_components (100)."""
        def moments(b: Block) -> tuple:
            cells = [b.x[m] for m in b.member.T]
            return (np.array([[c.size, c.sum(), (c * c).sum()] for c in cells]),)

        size, total, squares = add_up(blocks, moments)[0].T
        variance = squares / np.maximum(size, 1) - (total / np.maximum(size, 1)) ** 2
        d = blocks.map(lambda b: b.x.shape[1]).treeReduce(max)
        out = []
        for f in fits:
            gamma = f.params.get("gamma", "scale")
            if gamma == "scale":
                gamma = 1 / (d * variance[f.fold]) if variance[f.fold] > 0 else 1.0
            elif gamma == "auto":
                gamma = 1 / d
            rng, n = np.random.default_rng(f.params.get("seed", 42)), f.params.get("n_components", 100)
            out.append(np.hstack([rng.normal(0, math.sqrt(2 * gamma), (n, d)), rng.uniform(0, 2 * math.pi, (n, 1))]))
        return out
