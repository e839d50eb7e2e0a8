"""Multinomial gradient boosting, all classes and folds together.

Each stage adds one regression tree per class and fit, grown level by level on
the residuals of the softmax. One pass over the data gives the histograms of a
whole level for all trees at once, so the number of Spark jobs is stages times
depth, however many folds are fitted. The histograms are added up and the splits
chosen in tasks; the driver gets one split per node.

Rows at hand in one task are kept in the order of each feature instead, and only
dealt to the children at each level: histograms of deep trees are mostly empty.
A run with fewer stages is the start of a longer one, so a search makes only the
longest run of each setting and reads the shorter ones off it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import RDD, StorageLevel

from cultivar.models.blocks import Block, BlockClassifier, Fit, RowsAtHand, class_counts, conclusion, softmax, split_points

# Each stage's scores are worked out from those of the stage before and, after this
# many stages, from the last ones that were: a table that goes back through hundreds
# of others is slow to plan.
STAGES_PER_BASE = 10
MAX_BINS = 4096


def tree_nodes(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int) -> np.ndarray:
    """Position within level ``depth`` that each row of ``x`` reaches."""
    node = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    for level in range(depth):
        at = node + (1 << level) - 1
        node = 2 * node + (x[rows, feature[at]] > threshold[at])
    return node


def stages_at_hand(x: np.ndarray, y: np.ndarray, edges: list[np.ndarray], n_labels: int, params: dict) -> Iterator[tuple]:
    """Features, thresholds and leaf values of all classes' trees, stage after stage, from the train rows."""
    depth, rate = int(params.get("max_depth", 3)), params.get("learning_rate", 0.1)
    least_leaf, least_split = max(int(params.get("min_samples_leaf", 1)), 1), int(params.get("min_samples_split", 2))
    n, k = len(y), n_labels
    bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)
    bins = [np.tile(b, k) for b in bins.T]  # one copy of the rows per class
    orders = [np.argsort(np.arange(n * k) // n * (len(e) + 1) + b, kind="stable") for e, b in zip(edges, bins)]
    counts = np.bincount(y, minlength=k)
    present = max(int((counts > 0).sum()), 1)
    with np.errstate(divide="ignore"):
        scores = np.tile(np.log(counts / max(n, 1)), (n, 1))
    while True:
        p = softmax(scores)
        r = ((y[:, None] == np.arange(k)) - p).T.ravel()
        feature, threshold = np.zeros((k, (1 << depth) - 1), np.int64), np.full((k, (1 << depth) - 1), np.inf)
        node, sorted_by = np.repeat(np.arange(k), n), orders
        for level in range(depth):
            width = k << level
            total, size = np.bincount(node, r, width), np.bincount(node, minlength=width)
            begin = np.cumsum(size) - size
            best, at, cut = np.full(width, 1e-12), np.zeros(width, np.int64), np.full(width, -1)
            splittable = size >= max(least_split, 2 * least_leaf)
            for f, order in enumerate(sorted_by):
                owner, value = node[order], bins[f][order]
                ends = np.flatnonzero((value[1:] != value[:-1]) & (owner[1:] == owner[:-1]) & splittable[owner[:-1]])
                if not len(ends):
                    continue
                of = owner[ends]
                below = np.concatenate([[0.0], np.cumsum(r[order])])
                a, s = ends + 1 - begin[of], below[ends + 1] - below[begin[of]]
                b, t = size[of] - a, total[of] - s
                gain = np.where(np.minimum(a, b) >= least_leaf, (b * s - a * t) ** 2 / (a * b * (a + b)), 0.0)
                first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
                top = np.maximum.reduceat(gain, first)
                hit = np.flatnonzero(gain == np.repeat(top, np.diff(np.append(first, len(of)))))
                hit = hit[np.concatenate([[True], of[hit[1:]] != of[hit[:-1]]])]
                here = top > best[of[first]] + 1e-12
                nodes = of[first][here]
                best[nodes], at[nodes], cut[nodes] = top[here], f, value[ends[hit[here]]]
            place = slice((1 << level) - 1, (1 << (level + 1)) - 1)
            feature[:, place] = at.reshape(k, -1)
            limits = np.array([edges[f][c] if c >= 0 else np.inf for f, c in zip(at, cut)])
            threshold[:, place] = limits.reshape(k, -1)
            right = np.zeros(len(node), bool)
            for f in range(len(bins)):
                right |= (at[node] == f) & (cut[node] >= 0) & (bins[f] > cut[node])
            node = 2 * node + right
            if level + 1 < depth:
                small = node.astype(np.uint16) if 2 * width <= 1 << 16 else node
                sorted_by = [order[np.argsort(small[order], kind="stable")] for order in sorted_by]
        width = k << depth
        curve = np.bincount(node, np.abs(r) * (1 - np.abs(r)), width)
        leaf = np.where(curve > 1e-150, np.bincount(node, r, width) / np.maximum(curve, 1e-150), 0.0) * rate * (present - 1) / present
        scores += leaf[node].reshape(k, n).T
        yield feature, threshold, leaf.reshape(k, -1)


class GradientBoosting(BlockClassifier):
    """``trees[stage][class]`` holds features and thresholds in heap order, then leaf values."""

    family = "gradient_boosting"

    def __init__(self, labels, start: np.ndarray, feature: np.ndarray, threshold: np.ndarray, leaf: np.ndarray, params: dict | None = None):
        super().__init__(labels, params=params)
        self.start, self.feature, self.threshold, self.leaf = start, feature, threshold, leaf

    @classmethod
    def fit_many(cls, blocks: RDD, labels: list[int], fits: list[Fit]) -> list["GradientBoosting"]:
        """Parameters: n_estimators (100), learning_rate (0.1), max_depth (3),
        min_samples_leaf (1), min_samples_split (2) and, the same for all fits,
        max_bins (4096), the most split thresholds of a feature."""
        if isinstance(blocks, RowsAtHand):
            return [cls._fit_at_hand(blocks, labels, f) for f in fits]

        def setting(name: str, default: float) -> np.ndarray:
            return np.array([f.params.get(name, default) for f in fits])

        stages, depths = setting("n_estimators", 100), setting("max_depth", 3)
        rate, least_leaf, least_split = setting("learning_rate", 0.1), setting("min_samples_leaf", 1), setting("min_samples_split", 2)
        folds = [f.fold for f in fits]
        n_fits, k, depth = len(fits), len(labels), int(depths.max())
        edges = split_points(blocks, int(setting("max_bins", MAX_BINS).max()))
        offsets = np.cumsum([0] + [len(e) + 1 for e in edges])
        counts = class_counts(blocks, k)[folds]
        with np.errstate(divide="ignore"):
            start = np.log(counts / counts.sum(axis=1, keepdims=True))
        shrink = (np.maximum((counts > 0).sum(axis=1), 1) - 1) / np.maximum((counts > 0).sum(axis=1), 1)

        def add_trees(b: Block, scores: np.ndarray, trees: list[tuple]) -> np.ndarray:
            scores = scores.copy()
            for feature, threshold, leaf in trees:
                for f in range(n_fits):
                    for c in range(k):
                        scores[:, f, c] += leaf[f, c][tree_nodes(b.x, feature[f, c], threshold[f, c], depth)]
            return scores

        def begin(b: Block) -> tuple:
            bins = np.stack([np.searchsorted(e, c) for e, c in zip(edges, b.x.T)], axis=1) + offsets[:-1]
            return b, bins, np.broadcast_to(start, (len(b.y), n_fits, k))

        def histograms(feature: np.ndarray, threshold: np.ndarray, level: int):
            """Rows and residuals by bin and, on the last level, the curvature for the leaves."""
            width, measures = (1 << level) * offsets[-1], 3 if level == depth - 1 else 2

            def measure(state: tuple) -> tuple:
                b, bins, scores = state
                p = softmax(scores)
                out = np.zeros((measures, n_fits, k, width))
                for f in range(n_fits):
                    rows = np.flatnonzero(b.member[:, folds[f]])
                    x, own = b.x[rows], bins[rows]
                    for c in range(k):
                        r = (b.y[rows] == c) - p[rows, f, c]
                        node = tree_nodes(x, feature[f, c], threshold[f, c], level)
                        key = (node[:, None] * offsets[-1] + own).ravel()
                        for i, w in enumerate((None, r, np.abs(r) * (1 - np.abs(r)))[:measures]):
                            out[i, f, c] = np.bincount(key, None if w is None else np.repeat(w, own.shape[1]), width)
                return (out,)

            return measure

        state = blocks.map(begin).persist(StorageLevel.MEMORY_AND_DISK)
        base, stale, done, recent = state, [], [], []
        for stage in range(int(stages.max())):
            feature = np.zeros((n_fits, k, (1 << depth) - 1), dtype=np.int64)
            threshold = np.full(feature.shape, np.inf)
            for level in range(depth):
                may_split = (level < depths)[:, None, None]

                def splits(hist: np.ndarray, level=level, may_split=may_split) -> tuple:
                    return _best_splits(hist.reshape(-1, n_fits, k, 1 << level, offsets[-1]), offsets, least_leaf, least_split, may_split)

                at, cut, left, total = conclusion(state, histograms(feature, threshold, level), splits)
                while stale:
                    stale.pop().unpersist()
                here = slice((1 << level) - 1, (1 << (level + 1)) - 1)
                feature[:, :, here] = at
                limits = np.concatenate([np.append(e, np.inf) for e in edges])
                threshold[:, :, here] = np.where(cut < 0, np.inf, limits[cut])
            sums = np.stack([left, total - left], axis=-1).reshape(3, n_fits, k, 1 << depth)
            leaf = np.where(sums[2] > 1e-150, sums[1] / np.maximum(sums[2], 1e-150), 0.0)
            leaf *= (rate * shrink * (stage < stages))[:, None, None]
            done.append((feature, threshold, leaf))
            recent.append(done[-1])
            whole = len(recent) == STAGES_PER_BASE
            source, new = (base, recent) if whole else (state, recent[-1:])
            later = source.map(lambda s, new=new: (s[0], s[1], add_trees(s[0], s[2], new))).persist(StorageLevel.MEMORY_AND_DISK)
            stale = [old for old in {id(state): state, id(base): base}.values() if whole or old is not base]
            state = later
            if whole:
                base, recent = later, []
        for old in (*stale, base, state):
            old.unpersist()
        feature, threshold, leaf = (np.stack([t[i] for t in done]) for i in range(3))
        return [cls(labels, start[f], feature[:stages[f], f], threshold[:stages[f], f], leaf[:stages[f], f], dict(fits[f].params))
                for f in range(n_fits)]

    @classmethod
    def _stages(cls, rows: RowsAtHand, labels: list[int], fit: Fit) -> tuple[np.ndarray, Iterator[tuple]]:
        """Start scores and stages of a fit on rows at hand."""
        x, y = (np.concatenate([getattr(b, part)[b.member[:, fit.fold]] for b in rows]) for part in ("x", "y"))
        with np.errstate(divide="ignore"):
            start = np.log(np.bincount(y, minlength=len(labels)) / max(len(y), 1))
        return start, stages_at_hand(x, y, split_points(rows, int(fit.params.get("max_bins", MAX_BINS))), len(labels), fit.params)

    @classmethod
    def _fit_at_hand(cls, rows: RowsAtHand, labels: list[int], fit: Fit) -> "GradientBoosting":
        start, stages = cls._stages(rows, labels, fit)
        done = [stage for stage, _ in zip(stages, range(int(fit.params.get("n_estimators", 100))))]
        return cls(labels, start, *(np.stack(part) for part in zip(*done)), dict(fit.params))

    @classmethod
    def sharing(cls, candidates: list[dict]) -> list[list[int]]:
        groups: dict[tuple, list[int]] = {}
        for i, c in enumerate(candidates):
            groups.setdefault(tuple(sorted((k, v) for k, v in c.items() if k != "n_estimators")), []).append(i)
        return sorted(groups.values(), key=lambda g: -candidates[g[0]].get("max_depth", 3))

    @classmethod
    def held_out_hits(cls, rows: RowsAtHand, labels: list[int], fold: int, candidates: list[dict]) -> list[int]:
        """Candidates differ in their number of stages only: all are read off the longest run."""
        sizes = [int(c.get("n_estimators", 100)) for c in candidates]
        x, y = (np.concatenate([getattr(b, part)[~b.member[:, fold]] for b in rows]) for part in ("x", "y"))
        start, stages = cls._stages(rows, labels, Fit(fold, candidates[0]))
        scores, out = np.tile(start, (len(x), 1)), [0] * len(sizes)
        for done, (feature, threshold, leaf) in zip(range(1, max(sizes) + 1), stages):
            depth = int(np.log2(leaf.shape[-1]))
            for c in range(len(labels)):
                scores[:, c] += leaf[c][tree_nodes(x, feature[c], threshold[c], depth)]
            for i in np.flatnonzero(np.array(sizes) == done):
                out[i] = int((scores.argmax(axis=1) == y).sum())
        return out

    def class_probabilities(self, x: np.ndarray) -> np.ndarray:
        scores = np.tile(self.start, (len(x), 1))
        depth = int(np.log2(self.leaf.shape[-1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            for c in range(len(self.labels)):
                scores[:, c] += leaf[c][tree_nodes(x, feature[c], threshold[c], depth)]
        return softmax(scores)

    def state(self) -> dict:
        return {n: getattr(self, n).tolist() for n in ("start", "feature", "threshold", "leaf")}

    @classmethod
    def from_state(cls, labels: list[int], state: dict) -> "GradientBoosting":
        return cls(labels, *[np.array(state[n]) for n in ("start", "feature", "threshold", "leaf")])


def _best_splits(hist: np.ndarray, offsets: np.ndarray, least_leaf: np.ndarray, least_split: np.ndarray, may_split: np.ndarray):
    """The split of each node that separates the mean residuals best.

    ``hist`` holds count, residual sum and curvature sum by fit, class, node
    and bin. Returns feature, bin (-1: no split, all rows go left), the sums of
    the left side and those of the node.
    """
    total = hist[..., offsets[0]:offsets[1]].sum(axis=-1)
    best = np.zeros(total.shape[1:])
    at, cut, left = np.zeros(best.shape, dtype=np.int64), np.full(best.shape, -1), total.copy()
    splittable = may_split & (total[0] >= least_split[:, None, None])
    for j in range(len(offsets) - 1):
        below = np.cumsum(hist[..., offsets[j]:offsets[j + 1]], axis=-1)
        n, s = below[0], below[1]
        m, t = total[0][..., None] - n, total[1][..., None] - s
        ok = (np.minimum(n, m) >= np.maximum(least_leaf, 1)[:, None, None, None]) & splittable[..., None]
        gain = np.where(ok, (m * s - n * t) ** 2 / np.maximum(n * m * (n + m), 1), 0.0)
        where = gain.argmax(axis=-1)
        top = np.take_along_axis(gain, where[..., None], -1)[..., 0]
        better = top > best + 1e-12
        best = np.where(better, top, best)
        at, cut = np.where(better, j, at), np.where(better, where + offsets[j], cut)
        left = np.where(better, np.take_along_axis(below, where[None, ..., None], -1)[..., 0], left)
    return at, cut, left, total
