"""Newton's method for many small convex problems over the same rows.

Each problem is a sum of row losses plus ``l1 |w| + l2 w^2`` per weight. One
pass over the data gives gradients and curvatures of all problems, a second one
compares step lengths; the steps themselves are model-sized work. Problems stop
when no step lowers their objective any more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import RDD

from cultivar.models.blocks import Block, add_up

STEPS = 0.5 ** np.arange(0, 20, 1.0)
# Absolute weights are rounded off within this distance of 0.
CORNER = 1e-3


def minimise(blocks: RDD, curves: Callable[[Block, np.ndarray], tuple], losses: Callable[[Block, np.ndarray], np.ndarray],
             start: np.ndarray, l1: np.ndarray, l2: np.ndarray, damping: np.ndarray, max_iter: int = 1000, tol: float = 1e-8) -> np.ndarray:
    """Weights of every problem, one row each.

    ``curves(block, w)`` returns gradients and Hessians of the summed losses;
    ``losses(block, trials)`` the losses for several weights per problem,
    shaped (steps, problems). ``damping`` is added to the curvature of each
    weight, for directions in which the losses are straight.
    """
    w = start.copy()

    def penalty(w: np.ndarray) -> np.ndarray:
        return (l1 * np.sqrt(w * w + CORNER * CORNER) + l2 * w * w).sum(axis=-1)

    for _ in range(max_iter):
        grad, hess = add_up(blocks, lambda b, w=w: curves(b, w))
        hess = hess + np.eye(w.shape[1]) * damping[:, None, :]
        trials = w + STEPS[:, None, None] * _directions(w, grad, hess, l1, l2)
        trials = np.concatenate([w[None], trials])
        value = add_up(blocks, lambda b, t=trials: (losses(b, t),))[0] + penalty(trials)
        best = value.argmin(axis=0)
        gain = value[0] - value.min(axis=0)
        w = trials[best, np.arange(len(w))]
        if (gain <= tol * np.abs(value[0])).all():
            break
    return w


def _directions(w: np.ndarray, grad: np.ndarray, hess: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Steps to the minimum of a quadratic model that touches the objective at ``w``."""
    size = np.sqrt(w * w + CORNER * CORNER)
    full = hess + np.eye(w.shape[1]) * (2 * l2 + l1 / size)[:, None, :]
    return np.linalg.solve(full, -(grad + 2 * l2 * w + l1 * w / size)[..., None])[..., 0]
