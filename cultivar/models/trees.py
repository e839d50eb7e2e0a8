"""Decision trees and random forests, any number of them grown together.

Candidates of a search share their trees. A tree with a depth limit is the top of
the unlimited one, a tree that leaves small nodes unsplit is a pruned one, and a
small forest is the start of a larger one. So a tree is grown once per fold, leaf
size and criterion, and each candidate reads it with its own limits.

Rows travel as blocks. A node with more than LOCAL_ROWS rows is split by
histograms that the blocks add up. Once nodes are smaller, they are packed into
groups of about equal size, their rows are sent there, and each task grows its
nodes to the leaves. Both ways weigh the same thresholds, so where the change
happens makes no difference to the trees.

Bootstrap weights and the features tried at a node come from hashes of the seed,
the tree and the row or node, so a fit doesn't depend on partitions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultivar.functions.hashing import mixed
from cultivar.models.base import Signature, active_session
from cultivar.models.blocks import Block, BlockClassifier, Fit, class_counts, conclusion, row_blocks, split_points

MAX_BINS = 4096  # thresholds of a feature; with more distinct values, evenly spread ones
LOCAL_ROWS = 500_000
GROUP_ROWS = 200_000
WIDE_ROWS = 5_000_000  # drawn by all trees of a forest; one that draws more stays distributed
DENSE_ROWS = 1  # rows per node and value from which histograms are quicker than sorting
NODES_TOGETHER = 200  # whose histograms are added up in one pass
# Chances that a row is drawn 0, 1, 2, ... times for a bootstrap sample.
DRAWN = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))


class Plan(NamedTuple):
    """How a tree is grown; equal plans give equal trees."""

    fold: int
    criterion: str
    min_leaf: int
    features: int  # tried at a node
    seed: int
    bootstrap: bool


class Nodes(NamedTuple):
    """Nodes of one or more trees. A row goes left if its feature is at most cut; the right child follows the left one."""

    feature: np.ndarray  # -1 for a leaf
    cut: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    counts: np.ndarray  # train rows per class

    def reach(self, x: np.ndarray, root: int = 0) -> np.ndarray:
        """The leaf of each row."""
        node, open_ = np.full(len(x), root), np.arange(len(x))
        while True:
            at = node[open_]
            feature = self.feature[at]
            inner = feature >= 0
            open_, at, feature = open_[inner], at[inner], feature[inner]
            if not len(open_):
                return node
            node[open_] = self.left[at] + (x[open_, feature] > self.cut[at])


def row_weights(block: Block, plan: Plan, tree: int) -> np.ndarray:
    """How often each row of the block is in the tree's sample."""
    inside = block.member[:, plan.fold].astype(np.int64)
    if not plan.bootstrap:
        return inside
    draw = mixed(block.key ^ mixed(np.uint64(plan.seed) * np.uint64(1 << 20) + np.uint64(tree)))
    return inside * np.searchsorted(DRAWN, (draw >> np.uint64(11)) * 2.0**-53, side="right")


def purity(left: np.ndarray, right: np.ndarray, criterion: np.ndarray) -> np.ndarray:
    """Higher for better splits, from counts per class (last axis) on either side; criterion is true for entropy."""
    def side(counts: np.ndarray) -> np.ndarray:
        n = np.maximum(counts.sum(axis=-1), 1)
        gini = (counts * counts).sum(axis=-1) / n
        if not criterion.any():
            return gini
        entropy = (counts * np.log(np.maximum(counts, 1))).sum(axis=-1) - n * np.log(n)
        return np.where(criterion, entropy, gini)

    return side(left) + side(right)


def choose(gains: np.ndarray, names: np.ndarray, tried: np.ndarray) -> np.ndarray:
    """The feature of each node: the best of the first few that can be split, in an order drawn for the node; -1 for none.

    gains holds minus infinity where a feature can't be split. Where all features
    are tried, the first of equally good ones in table order is taken.
    """
    n_features = gains.shape[1]
    order = np.argsort(mixed(names[:, None] + np.arange(1, n_features + 1, dtype=np.uint64)), axis=1)
    order = np.where((tried < n_features)[:, None], order, np.arange(n_features))
    sorted_gains = np.take_along_axis(gains, order, axis=1)
    possible = sorted_gains > -np.inf
    allowed = possible & (np.cumsum(possible, axis=1) <= tried[:, None])
    best = np.round(np.where(allowed, sorted_gains, -np.inf), 9).argmax(axis=1)
    return np.where(allowed.any(axis=1), np.take_along_axis(order, best[:, None], axis=1)[:, 0], -1)


def child_names(names: np.ndarray) -> np.ndarray:
    """Hashes that name both children of each node."""
    return mixed(np.repeat(names, 2) * np.uint64(2) + np.tile(np.array([1, 2], np.uint64), len(names)))


def dense_splits(node: np.ndarray, values: np.ndarray, y: np.ndarray, weight: np.ndarray, width: int, counts: np.ndarray, least: np.ndarray, entropy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best gain on a feature and its cut, from histograms: no sorting while nodes are few and large."""
    n_labels = counts.shape[1]
    left = np.bincount((node * width + values) * n_labels + y, weight, len(counts) * width * n_labels).reshape(-1, width, n_labels).cumsum(axis=1)
    right = counts[:, None] - left
    fair = np.minimum(left.sum(axis=-1), right.sum(axis=-1)) >= np.maximum(least, 1)[:, None]
    gain = np.where(fair, purity(left, right, entropy[:, None]), -np.inf)
    return gain.max(axis=1), np.round(gain, 9).argmax(axis=1)


def grow(root: np.ndarray, bins: np.ndarray, y: np.ndarray, weight: np.ndarray, names: np.ndarray, plans: list[Plan], n_labels: int, deepest: np.ndarray) -> list[Nodes]:
    """Grow several roots to the leaves, level by level. root says which one each row belongs to."""
    min_leaf = np.array([p.min_leaf for p in plans])
    tried = np.array([p.features for p in plans])
    entropy = np.array([p.criterion == "entropy" for p in plans])
    owner, node, levels, depth = np.arange(len(plans)), root, [], 0
    while len(owner):
        counts = np.bincount(node * n_labels + y, weight, len(owner) * n_labels).reshape(-1, n_labels)
        total = counts.sum(axis=1)
        may = (total >= 2 * min_leaf[owner]) & (counts.max(axis=1) < total) & (depth < deepest[owner])
        gains, cuts = np.full((len(owner), bins.shape[1]), -np.inf), np.zeros((len(owner), bins.shape[1]), np.int64)
        rows = np.flatnonzero(may[node])
        node, bins, y, weight = node[rows], bins.take(rows, axis=0), y[rows], weight[rows]
        onehot = None
        for f in range(bins.shape[1] if len(node) else 0):
            width = int(bins[:, f].max()) + 1
            if len(owner) * width * DENSE_ROWS <= len(node):
                gains[:, f], cuts[:, f] = dense_splits(node, bins[:, f], y, weight, width, counts, min_leaf[owner], entropy[owner])
                continue
            if onehot is None:
                onehot = np.zeros((len(y), n_labels))
                onehot[np.arange(len(y)), y] = weight
            key = node * (MAX_BINS + 1) + bins[:, f]
            order = np.argsort(key)
            key = key[order]
            last = np.flatnonzero(np.diff(key))  # last row of each value but the very last
            inner = last[key[last] // (MAX_BINS + 1) == key[last + 1] // (MAX_BINS + 1)]
            if not len(inner):
                continue
            running = np.cumsum(onehot[order], axis=0)
            at = key[inner] // (MAX_BINS + 1)
            begin = np.searchsorted(key, at * (MAX_BINS + 1))
            left = running[inner] - np.where((begin > 0)[:, None], running[begin - 1], 0)
            right = counts[at] - left
            least = min_leaf[owner[at]]
            gain = np.where((left.sum(axis=1) >= least) & (right.sum(axis=1) >= least), purity(left, right, entropy[owner[at]]), -np.inf)
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            top = np.maximum.reduceat(gain, first)
            hit = np.flatnonzero(np.round(gain, 9) == np.repeat(np.round(top, 9), np.diff(np.append(first, len(at)))))
            hit = hit[np.unique(at[hit], return_index=True)[1]]
            gains[at[first], f], cuts[at[hit], f] = top, key[inner[hit]] % (MAX_BINS + 1)
        feature = np.where(may, choose(gains, names, tried[owner]), -1)
        split = feature >= 0
        cut = np.where(split, np.take_along_axis(cuts, np.maximum(feature, 0)[:, None], axis=1)[:, 0], 0)
        levels.append((owner, feature, cut, split, counts))
        new = np.cumsum(split) * 2 - 2
        rows = np.flatnonzero(split[node])
        node, bins, y, weight = node[rows], bins.take(rows, axis=0), y[rows], weight[rows]
        node = new[node] + (bins[np.arange(len(node)), feature[node]] > cut[node])
        owner, names, depth = np.repeat(owner[split], 2), child_names(names[split]), depth + 1
    return unpacked(levels, len(plans))


def unpacked(levels: list[tuple], n_roots: int) -> list[Nodes]:
    """Levels of all roots together as the nodes of each root, parents first."""
    sizes = np.stack([np.bincount(owner, minlength=n_roots) for owner, *_ in levels])
    before = np.cumsum(sizes, axis=0) - sizes
    parts = []
    for depth, (owner, feature, cut, split, counts) in enumerate(levels):
        left = np.zeros(len(owner), np.int64)
        if split.any():
            place = np.cumsum(sizes[depth + 1]) - sizes[depth + 1]  # children lie in the order of their roots
            left[split] = before[depth + 1][owner[split]] + 2 * (np.cumsum(split)[split] - 1) - place[owner[split]]
        parts.append((owner, feature, cut.astype(np.float64), left, np.full(len(owner), depth), counts))
    owner, *fields = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner, minlength=n_roots))
    return [Nodes(*(f[order[a:b]] for f in fields)) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]


def grown_parts(blocks: RDD, edges: list[np.ndarray], trees: list[tuple[Plan, int]], sizes: np.ndarray, n_labels: int, deepest: list[int],
                local_rows: int = LOCAL_ROWS) -> tuple[list[Nodes], list[list[tuple[int, int]]], RDD]:
    """The upper part of each tree, groups of its open leaves (tree and node), and by
    group what grew at them. Cuts are bins; sizes holds the train rows of the trees."""
    def binned(b: Block) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(edges, b.x.T)], axis=1)

    # The upper part of each tree, with bins as cuts, as lists that grow; leaves still to grow are listed in open_.
    tops = [[[-1], [0.0], [0], [0], [np.zeros(n_labels)]] for _ in trees]
    names = [[mixed(np.array([p.seed * 1_000_003 + i], np.uint64))[0]] for p, i in trees]
    open_ = {(t, 0): int(n) for t, n in enumerate(sizes)}

    def top(t: int) -> Nodes:
        return Nodes(*(np.array(f) for f in tops[t]))

    while big := [key for key, n in open_.items() if n > local_rows][:NODES_TOGETHER]:
        wanted = {t: (top(t), [n for u, n in big if u == t]) for t, _ in big}

        order = [(t, n) for t, (_, some) in wanted.items() for n in some]
        widest = max(len(e) for e in edges) + 1

        def histograms(b: Block, wanted=wanted) -> tuple:
            x, out = binned(b), []
            for t, (nodes, some) in wanted.items():
                weight = row_weights(b, *trees[t])
                drawn = np.flatnonzero(weight)
                at = nodes.reach(x[drawn])
                for node in some:
                    rows = drawn[at == node]
                    out.append([np.bincount(x[rows, f] * n_labels + b.y[rows], weight[rows], widest * n_labels) for f in range(x.shape[1])])
            return (np.array(out).reshape(len(big), x.shape[1], widest, n_labels),)

        def splits(hist: np.ndarray, order=order) -> list[tuple]:
            """Per node: its counts, and each feature's best gain, its cut and the counts left of it."""
            out = []
            for (t, _), per_feature in zip(order, hist):
                plan, counts = trees[t][0], per_feature[0].sum(axis=0)
                left = np.cumsum(per_feature, axis=1)
                right = counts - left
                fair = np.minimum(left.sum(axis=-1), right.sum(axis=-1)) >= max(plan.min_leaf, 1)
                gain = np.where(fair, purity(left, right, np.array(plan.criterion == "entropy")), -np.inf)
                cuts = np.round(gain, 9).argmax(axis=1)
                out.append((counts, gain.max(axis=1), cuts, left[np.arange(len(cuts)), cuts]))
            return out

        for (t, node), (counts, gains, cuts, lefts) in zip(order, conclusion(blocks, histograms, splits)):
            plan = trees[t][0]
            name = np.array([names[t][node]])
            feature = -1
            if counts.max() < counts.sum() and tops[t][3][node] < deepest[t]:
                feature = int(choose(gains[None], name, np.array([plan.features]))[0])
            tops[t][4][node] = counts
            del open_[t, node]
            if feature >= 0:
                cut, left = int(cuts[feature]), lefts[feature]
                tops[t][0][node], tops[t][1][node], tops[t][2][node] = feature, float(cut), len(names[t])
                for side, child in zip((left, counts - left), child_names(name)):
                    open_[t, len(names[t])] = int(side.sum())
                    for values, value in zip(tops[t], (-1, 0.0, 0, tops[t][3][node] + 1, side)):
                        values.append(value)
                    names[t].append(child)

    # Pack what is left into groups of about GROUP_ROWS rows.
    groups, held = [[]], 0
    for key, n in open_.items():
        if held and held + n > GROUP_ROWS:
            groups.append([])
            held = 0
        groups[-1].append(key)
        held += n
    partial = {t: top(t) for t in {t for t, _ in open_}}

    def sent(b: Block) -> Iterator[tuple]:
        x = binned(b).astype(np.uint16)
        for g, group in enumerate(groups):
            parts = []
            for i, (t, node) in enumerate(group):
                weight = row_weights(b, *trees[t])
                rows = np.flatnonzero(weight if len(partial[t].left) == 1 else weight * (partial[t].reach(x) == node))
                parts.append((np.full(len(rows), i), x[rows], b.y[rows].astype(np.uint8), weight[rows].astype(np.uint8)))
            yield g, tuple(np.concatenate(p) for p in zip(*parts))

    def finished(item: tuple) -> tuple:
        g, parts = item
        root, bins, y, weight = (np.concatenate(p) for p in zip(*parts))
        group = groups[g]
        found = grow(root, bins.astype(np.int32), y.astype(np.int64), weight.astype(np.float64), np.array([names[t][n] for t, n in group]), [trees[t][0] for t, _ in group],
                     n_labels, np.array([deepest[t] - partial[t].depth[n] for t, n in group]))
        return g, found

    return [top(t) for t in range(len(trees))], groups, blocks.flatMap(sent).groupByKey(len(groups)).map(finished)


def grown_trees(blocks: RDD, edges: list[np.ndarray], trees: list[tuple[Plan, int]], sizes: np.ndarray, n_labels: int, deepest: list[int],
                local_rows: int = LOCAL_ROWS) -> list[Nodes]:
    """All trees whole, given as plan and number."""
    tops, groups, parts = grown_parts(blocks, edges, trees, sizes, n_labels, deepest, local_rows)
    under, out = {}, {t: [top] for t, top in enumerate(tops)}
    for g, found in parts.toLocalIterator(prefetchPartitions=True):
        under.update(zip(groups[g], found))
    for (t, node), nodes in under.items():
        out[t].append((node, nodes))
    return [joined(parts[0], parts[1:], edges) for parts in out.values()]


def joined(top: Nodes, below: list[tuple[int, Nodes]], edges: list[np.ndarray]) -> Nodes:
    """A tree from its upper part and the parts grown at its open leaves, with thresholds as cuts."""
    fields, size = [f.copy() for f in top], len(top.left)
    added = []
    for node, nodes in below:
        # The part's root takes the place of the leaf; its other nodes follow at the end.
        moved = nodes._replace(left=np.where(nodes.feature >= 0, nodes.left + size - 1, 0), depth=nodes.depth + top.depth[node])
        for field, values in zip(fields, moved):
            field[node] = values[0]
        added.append([values[1:] for values in moved])
        size += len(nodes.left) - 1
    tree = Nodes(*(np.concatenate(x) for x in zip(fields, *added)))
    cut = tree.cut.copy()
    for f, e in enumerate(edges):
        inner = tree.feature == f
        cut[inner] = e[tree.cut[inner].astype(np.int64)]
    return tree._replace(cut=cut)


class Trees(BlockClassifier):
    """Trees whose class shares are averaged, read with a depth limit and a least size of split nodes."""

    forest = True
    joint_candidates = None

    def __init__(self, labels, trees: list[Nodes], params: dict | None = None):
        super().__init__(labels, params=params)
        self.trees = trees

    @classmethod
    def plan(cls, fit: Fit) -> tuple[Plan, int, int]:
        """The fit's plan, its number of trees and its depth limit."""
        p = fit.params
        depth = p.get("max_depth")
        n_features = len(Signature().features)
        tried = {"sqrt": round(n_features**0.5), "auto": round(n_features**0.5), "log2": round(np.log2(n_features)), None: n_features}
        features = tried[p.get("max_features", "sqrt")] if cls.forest else n_features
        plan = Plan(fit.fold, p.get("criterion", "gini"), int(p.get("min_samples_leaf", 1)), int(features), int(p.get("seed", 42)), cls.forest)
        return plan, int(p.get("n_estimators", 100)) if cls.forest else 1, 1 << 30 if depth is None else int(depth)

    @classmethod
    def fit_many(cls, blocks: RDD, labels: list[int], fits: list[Fit], local_rows: int = LOCAL_ROWS) -> list["Trees"]:
        """Parameters: max_depth (none), min_samples_leaf (1), min_samples_split (2), criterion
        (gini), seed (42) and, for forests, n_estimators (100) and max_features (sqrt)."""
        plans = [cls.plan(f) for f in fits]
        wanted: dict[Plan, list[int]] = {}
        for plan, n_trees, depth in plans:
            known = wanted.setdefault(plan, [0, 0])
            known[:] = max(known[0], n_trees), max(known[1], depth)
        trees = [(plan, i) for plan, (n, _) in wanted.items() for i in range(n)]
        sizes = class_counts(blocks, len(labels)).sum(axis=1)[[p.fold for p, _ in trees]]
        grown = iter(grown_trees(blocks, split_points(blocks, MAX_BINS), trees, sizes, len(labels), [wanted[p][1] for p, _ in trees], local_rows))
        by_plan = {plan: [next(grown) for _ in range(n)] for plan, (n, _) in wanted.items()}
        return [cls(labels, by_plan[plan], dict(f.params)) for f, (plan, _, _) in zip(fits, plans)]

    @classmethod
    def fit_all(cls, blocks: RDD, labels: list[int], fits: list[Fit]) -> list["Trees"]:
        return cls.fit_many(blocks, labels, fits)

    @property
    def limits(self) -> tuple[int, int]:
        depth = self.params.get("max_depth")
        return 1 << 30 if depth is None else int(depth), int(self.params.get("min_samples_split", 2))

    @property
    def size(self) -> int:
        return int(self.params.get("n_estimators", 100)) if self.forest else 1

    @classmethod
    def votes(cls, models: list["Trees"], x: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Position and class probabilities of each model; the models share their trees, so every row goes down each tree once."""
        limits = sorted({m.limits for m in models})
        ends: dict[int, list[int]] = {}
        for i, m in enumerate(models):
            ends.setdefault(m.size, []).append(i)
        total = np.zeros((len(limits), len(x), len(models[0].labels)))
        for done, tree in enumerate(models[0].trees[: max(ends)], 1):
            leaf, shares = tree.reach(x), tree.counts / tree.counts.sum(axis=1, keepdims=True)
            for i, limit in enumerate(limits):
                total[i] += shares[stopping_nodes(tree, *limit)[leaf]]
            for i in ends.get(done, []):
                yield i, total[limits.index(models[i].limits)] / done

    @classmethod
    def predict_many(cls, models: list["Trees"], rows: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
        shared: dict[tuple, list[int]] = {}
        for i, (m, r) in enumerate(zip(models, rows)):
            shared.setdefault((id(m.trees), id(r)), []).append(i)
        out = [np.zeros(0, np.int64)] * len(models)
        for some in shared.values():
            for i, p in cls.votes([models[i] for i in some], x[rows[some[0]]]):
                out[some[i]] = p.argmax(axis=1)
        return out

    def class_probabilities(self, x: np.ndarray) -> np.ndarray:
        return next(self.votes([self], x))[1]

    def _save_state(self, path: str) -> None:
        """One row per tree, with the fields of its nodes as arrays."""
        rows = [(i, *(f.tolist() for f in tree)) for i, tree in enumerate(self.trees[: self.size])]
        schema = "tree int, feature array<int>, cut array<double>, left array<int>, depth array<int>, counts array<array<double>>"
        active_session().createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/trees")

    @classmethod
    def load_state(cls, path: str, meta: dict) -> "Trees":
        rows: DataFrame = active_session().read.parquet(f"{path}/trees").orderBy("tree")
        model = cls(meta["labels"], [Nodes(*map(np.array, r[1:])) for r in rows.collect()], meta["params"])
        model.signature = Signature.from_json(meta["signature"])
        return model


def stopping_nodes(tree: Nodes, max_depth: int, min_split: int) -> np.ndarray:
    """For each node, the one on its path from the root at which the limits stop."""
    stop = np.arange(len(tree.left))
    if max_depth >= tree.depth.max() and min_split <= 2:
        return stop
    halted = (tree.depth >= max_depth) | (tree.counts.sum(axis=1) < min_split)
    for depth in range(int(tree.depth.max())):
        parent = np.flatnonzero((tree.depth == depth) & (tree.feature >= 0))
        for child in (tree.left[parent], tree.left[parent] + 1):
            ended = halted[parent]
            stop[child[ended]] = stop[parent[ended]]
            halted[child[ended]] = True
    return stop


class RandomForest(Trees):
    family = "random_forest"

    @classmethod
    def fit(cls, train: DataFrame, labels, **params) -> BlockClassifier:
        """A forest that draws more than WIDE_ROWS rows stays distributed."""
        blocks = row_blocks(train.drop("train_in"), labels)
        wide = blocks.map(lambda b: len(b.y)).sum() * cls.plan(Fit(0, params))[1] > WIDE_ROWS
        model = (WideForest if wide else cls).fit_all(blocks, sorted(labels), [Fit(0, params)])[0]
        blocks.unpersist()
        return model


class WideForest(BlockClassifier):
    """A forest of any size: its parts stay in the tasks' storage, and rows to score are sent to them.

    The trees and their votes are those of RandomForest.
    """

    family = "wide_forest"

    def __init__(self, labels, tops: list[Nodes], groups: list[list[tuple[int, int]]], edges: list[np.ndarray], parts: RDD, params: dict | None = None):
        super().__init__(labels, params=params)
        self.tops, self.groups, self.edges, self.parts = tops, groups, edges, parts

    @classmethod
    def fit_all(cls, blocks: RDD, labels: list[int], fits: list[Fit], local_rows: int = LOCAL_ROWS) -> list["WideForest"]:
        edges = split_points(blocks, MAX_BINS)
        return [cls._grown(blocks, labels, fit, edges, local_rows) for fit in fits]

    @classmethod
    def _grown(cls, blocks: RDD, labels: list[int], fit: Fit, edges: list[np.ndarray], local_rows: int) -> "WideForest":
        plan, n_trees, depth = RandomForest.plan(fit)
        least = int(fit.params.get("min_samples_split", 2))
        size = class_counts(blocks, len(labels)).sum(axis=1)[fit.fold]
        tops, groups, parts = grown_parts(blocks, edges, [(plan, i) for i in range(n_trees)], np.full(n_trees, size), len(labels), [depth] * n_trees, local_rows)

        def small(nodes: Nodes) -> Nodes:
            feature = np.where(nodes.counts.sum(axis=1) < least, -1, nodes.feature)
            return Nodes(feature.astype(np.int16), nodes.cut.astype(np.uint16), nodes.left.astype(np.int32), np.zeros(0, np.int32), nodes.counts.astype(np.uint32))

        parts = parts.mapValues(lambda found: [small(nodes) for nodes in found]).persist(StorageLevel.MEMORY_AND_DISK)
        parts.count()
        return cls(labels, tops, groups, edges, parts, dict(fit.params))

    def transform(self, df: DataFrame) -> DataFrame:
        """Rows that are equal in all features are scored once."""
        tops, groups, edges, k = self.tops, self.groups, self.edges, len(self.labels)
        open_ = {(t, node) for group in groups for t, node in group}
        keys = [f"_{f}" for f in self.features]
        keep = [c for c in df.columns if c not in ("prediction", "probabilities")]

        def filled(column: str) -> Column:
            """NaN for missing values: it equals itself in a join."""
            return F.coalesce(F.col(column).cast("double"), F.lit(float("nan")))

        rows = df.select(*keep, *[filled(f).alias(key) for f, key in zip(self.features, keys)])

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield from (pd.DataFrame({"x": [b.to_numpy(np.float64).tobytes()]}) for b in batches if len(b))

        blocks = rows.select(*keys).distinct().mapInPandas(pack, "x binary").rdd.map(lambda r: np.frombuffer(r.x).reshape(-1, len(edges))).zipWithUniqueId().persist(StorageLevel.MEMORY_AND_DISK)

        def ends(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
            bins = np.stack([np.where(np.isnan(c), 0, np.searchsorted(e, c)) for e, c in zip(edges, x.T)], axis=1).astype(np.uint16)
            return bins, [top.reach(bins) for top in tops]

        def sent(item: tuple) -> Iterator[tuple]:
            (x, block), (bins, at) = item, ends(item[0])
            for g, group in enumerate(groups):
                for i, (t, node) in enumerate(group):
                    some = np.flatnonzero(at[t] == node).astype(np.int32)
                    if len(some):
                        yield g, (block, i, some, bins[some])

        def ended(item: tuple) -> Iterator[tuple]:
            """Votes of the leaves in the upper parts."""
            for t, at in enumerate(ends(item[0])[1]):
                for node in np.unique(at):
                    if (t, int(node)) not in open_:
                        counts, some = tops[t].counts[node], np.flatnonzero(at == node)
                        yield item[1], (t, some, np.tile(counts / counts.sum(), (len(some), 1)))

        def vote(item: tuple) -> Iterator[tuple]:
            g, (found, arrived) = item
            found = next(iter(found))
            for block, i, some, bins in arrived:
                counts = found[i].counts[found[i].reach(bins)]
                yield block, (groups[g][i][0], some, counts / counts.sum(axis=1, keepdims=True))

        def mean(item: tuple) -> tuple:
            x = next(iter(item[1][0]))
            total = np.zeros((len(x), k))
            for _, some, shares in sorted(item[1][1], key=lambda v: v[0]):
                total[some] += shares
            return x.tobytes(), (total / len(tops)).tobytes()

        def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                for x, p in zip(b["x"], b["p"]):
                    yield pd.DataFrame(np.frombuffer(x).reshape(-1, len(keys)), columns=keys).assign(_p=list(np.frombuffer(p).reshape(-1, k)))

        votes = self.parts.cogroup(blocks.flatMap(sent), len(groups)).flatMap(vote).union(blocks.flatMap(ended))
        means = blocks.map(lambda item: (item[1], item[0])).cogroup(votes, max(blocks.getNumPartitions(), blocks.context.defaultParallelism)).map(mean)
        scored = df.sparkSession.createDataFrame(means, "x binary, p binary").mapInPandas(unpack, ", ".join(f"{key} double" for key in keys) + ", _p array<double>")
        scored = scored.select(*[filled(key).alias(key) for key in keys], "_p")
        return self.labelled(rows.join(scored, keys).select(*keep, "_p"))

    def _save_state(self, path: str) -> None:
        """The upper parts as JSON and a row for each part below them."""
        spark = active_session()
        rows = self.parts.flatMap(lambda item: [(item[0], i, *(bytearray(f.tobytes()) for f in nodes)) for i, nodes in enumerate(item[1])])
        spark.createDataFrame(rows, "grp int, part int, feature binary, cut binary, left binary, depth binary, counts binary").write.mode("overwrite").parquet(f"{path}/parts")
        state = {"groups": self.groups, "edges": [e.tolist() for e in self.edges], "tops": [[f.tolist() for f in top] for top in self.tops]}
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").text(f"{path}/state")

    @classmethod
    def load_state(cls, path: str, meta: dict) -> "WideForest":
        spark, k = active_session(), len(meta["labels"])
        state = json.loads(spark.read.text(f"{path}/state").first()[0])
        groups = [[tuple(leaf) for leaf in group] for group in state["groups"]]

        def nodes(r) -> tuple:
            fields = [np.frombuffer(r[i + 2], t) for i, t in enumerate((np.int16, np.uint16, np.int32, np.int32, np.uint32))]
            return r.grp, (r.part, Nodes(*fields[:4], fields[4].reshape(-1, k)))

        parts = spark.read.parquet(f"{path}/parts").rdd.map(nodes).groupByKey(len(groups)).mapValues(lambda found: [n for _, n in sorted(found, key=lambda v: v[0])])
        model = cls(meta["labels"], [Nodes(*map(np.array, top)) for top in state["tops"]], groups, [np.array(e) for e in state["edges"]], parts, meta["params"])
        model.signature = Signature.from_json(meta["signature"])
        return model


class DecisionTree(Trees):
    family = "decision_tree"
    forest = False
