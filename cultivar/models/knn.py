"""Exact k-nearest-neighbour classification without an all-pairs join.

Space is cut into cells of about CELL_ROWS train rows, at the medians of a sample.
The cuts decide where rows are compared, not which neighbours are found:

1. Every query is compared with the train rows of its own cell. Its k-th distance
   there bounds how far away its neighbours can be.
2. Only a query whose bound reaches into other cells is sent there too, and the k
   nearest of all its finds are kept by (distance, row_id).

A row is sent to its cell once per step, whatever the size of the table, and a task
holds the train rows of one cell. Of train rows that are equal in all features, only
those with the smallest ids can be among the nearest, so a cell keeps no more of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cultivar.models.base import Classifier, Signature, active_session
from cultivar.sources.tables import FEATURES

CELL_ROWS = 1000
SAMPLE_ROWS = 100_000  # from which the cuts are worked out
PAIRS_TOGETHER = 30_000  # distances worked out at once
FOUND = T.ArrayType(T.StructType([T.StructField("distance", T.DoubleType()), T.StructField("id", T.LongType()), T.StructField("label", T.IntegerType())]))


def metric_p(metric: str, p: float = 2) -> float:
    return {"euclidean": 2.0, "manhattan": 1.0}.get(metric, float(p))


def length(differences: list[np.ndarray], p: float) -> np.ndarray:
    """Distance from the differences per feature."""
    if p == 2:
        return np.sqrt(sum(d * d for d in differences))
    if p == 1:
        return sum(np.abs(d) for d in differences)
    return sum(np.abs(d) ** p for d in differences) ** (1.0 / p)


class Cells(NamedTuple):
    """Cuts in heap order; a row goes right if its feature on the axis is above the cut."""

    axis: np.ndarray
    cut: np.ndarray

    @property
    def levels(self) -> int:
        return len(self.axis).bit_length()

    def of(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row."""
        node = np.zeros(len(x), np.int64)
        for _ in range(self.levels):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def within(self, x: np.ndarray, reach: np.ndarray, p: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cells, for all cells that are no further from a row than its reach."""
        row, node, gap = np.arange(len(x)), np.zeros(len(x), np.int64), np.zeros_like(x)
        for _ in range(self.levels):
            axis = self.axis[node]
            above = x[row, axis] - self.cut[node]
            row, node, gap = np.tile(row, 2), np.concatenate([2 * node + 1, 2 * node + 2]), np.tile(gap, (2, 1))
            at = np.arange(len(row)), np.tile(axis, 2)
            gap[at] = np.maximum(gap[at], np.concatenate([above, -above]))
            near = length(list(gap.T), p) <= reach[row]
            row, node, gap = row[near], node[near], gap[near]
        return row, node - len(self.axis)


def fit_cells(rows: DataFrame, features: list[str] = FEATURES, cell_rows: int = CELL_ROWS) -> Cells:
    """Cells that each hold about ``cell_rows`` of the rows."""
    n = rows.count()
    levels = max(0, int(np.ceil(np.log2(max(n, 1) / cell_rows))))
    axis, cut = np.zeros((1 << levels) - 1, np.int64), np.full((1 << levels) - 1, np.inf)
    if levels:
        sample = rows.select(*features).sample(min(1.0, SAMPLE_ROWS / n), 42).toPandas().to_numpy(np.float64)
        parts = {0: sample}
        for node in range(len(axis)):
            part = parts.pop(node)
            if len(part) > 1:
                axis[node] = part.std(axis=0).argmax()
                cut[node] = np.median(part[:, axis[node]])
            right = part[:, axis[node]] > cut[node]
            parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]
    return Cells(axis, cut)


class Points(NamedTuple):
    x: np.ndarray
    id: np.ndarray
    label: np.ndarray


def thinned(points: list[Points], copies: int) -> Points:
    """The points together; of equal ones, those with the smallest ids."""
    x, ids, label = (np.concatenate(part) for part in zip(*points))
    order = np.lexsort((ids, *x.T))
    first = np.concatenate([[True], (x[order[1:]] != x[order[:-1]]).any(axis=1)])
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    kept = order[place < copies]
    return Points(x[kept], ids[kept], label[kept])


def nearest(points: Points, x: np.ndarray, own: np.ndarray, reach: np.ndarray, k: int, p: float) -> tuple[np.ndarray, ...]:
    """Row, distance, id and label of each row's k nearest points within its reach, nearest first; none has the id in ``own``."""
    out = []
    step = max(1, PAIRS_TOGETHER // len(points.id))
    for i in range(0, len(x), step):
        some = slice(i, i + step)
        distance = length([q[:, None] - t for q, t in zip(x[some].T, points.x.T)], p)
        distance[own[some, None] == points.id] = np.inf
        limit = reach[some]
        if k < distance.shape[1]:
            limit = np.minimum(limit, np.partition(distance, k - 1, axis=1)[:, k - 1])
        row, at = np.nonzero((distance <= limit[:, None]) & (distance < np.inf))
        found = distance[row, at]
        order = np.lexsort((points.id[at], found, row))
        row, at, found = row[order], at[order], found[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((row[kept] + i, found[kept], points.id[at[kept]], points.label[at[kept]]))
    return tuple(np.concatenate(part) for part in zip(*out))


def lists(row: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """One list per row from values in the order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32)), values)


def nearest_neighbors(cells: Cells, train: DataFrame, queries: DataFrame, k: int, p: float = 2.0, features: list[str] = FEATURES,
                      id_col: str = "row_id", part_col: str | None = None, skip_own: bool = False) -> DataFrame:
    """The k nearest train rows of every query: ``q_id`` and ``found``, an array of
    distance, id and label by (distance, id).

    ``train`` has ``row_id``, ``label`` and the features, ``queries`` has ``id_col`` and the
    features. ``part_col`` restricts candidates to train rows with the same value (the
    fold a copy of a train row serves); ``skip_own`` leaves out the train row with the
    query's own id. Queries with equal ids are taken as copies.
    """
    id_type = queries.schema[id_col].dataType

    @F.pandas_udf("int")
    def cell_of(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(cells.of(rows.to_numpy(np.float64)))

    def side(rows: DataFrame, query: bool, cell: Column, q_id: Column, own: Column, label: Column, reach: Column) -> DataFrame:
        part = F.col(part_col) if part_col in rows.columns else F.lit(0)
        return rows.select(part.cast("long").alias("part"), cell.cast("int").alias("cell"), F.lit(query).alias("query"), q_id.cast(id_type).alias("q_id"),
                           own.cast("long").alias("own"), label.cast("int").alias("label"), reach.cast("double").alias("reach"), *features)

    none, own_cell = F.lit(None), cell_of(F.struct(*features)) if cells.levels else F.lit(0)

    def compared(rows: DataFrame, first: bool) -> DataFrame:
        """Queries with what they find in their cell and, after the first step, the other cells within reach."""
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            here, held = None, []
            for batch in batches:
                keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "cell", "query")], axis=1)
                cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                    if a == b:
                        continue
                    some = batch.slice(a, b - a)
                    x = np.stack([some.column(f).to_numpy(zero_copy_only=False) for f in features], axis=1)
                    if here != tuple(keys[a, :2]):
                        here, held = tuple(keys[a, :2]), []
                    own = some.column("own").fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
                    if not keys[a, 2]:
                        held.append(Points(x, own, some.column("label").to_numpy(zero_copy_only=False)))
                        if len(held) > 20:
                            held = [thinned(held, k + 1)]
                        continue
                    reach = some.column("reach").fill_null(np.inf).to_numpy(zero_copy_only=False)
                    row, *found = np.zeros(0, int), np.zeros(0), np.zeros(0, int), np.zeros(0, int)
                    if held:
                        held = [thinned(held, k + 1)]
                        row, *found = nearest(held[0], x, own, reach, k, p)
                    others, other_row = np.zeros(0, int), np.zeros(0, int)
                    if first and cells.levels:
                        full = np.searchsorted(row, np.arange(len(x)), side="right")
                        enough = full - np.searchsorted(row, np.arange(len(x))) == k
                        # A little more than the k-th distance, so that rounding leaves out no cell.
                        reach = np.where(enough, found[0][full - 1] * (1 + 1e-9) if len(row) else np.inf, np.inf)
                        other_row, others = cells.within(x, reach, p)
                        away = others != keys[a, 1]
                        order = np.argsort(other_row[away], kind="stable")
                        other_row, others = other_row[away][order], others[away][order]
                    finds = pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1].astype(np.int64)), pa.array(found[2].astype(np.int32))],
                                                       ["distance", "id", "label"])
                    yield pa.RecordBatch.from_arrays(
                        [some.column(c) for c in ("part", "q_id", "own", *features)]
                        + [pa.array(reach), lists(row, finds, len(x)), lists(other_row, pa.array(others.astype(np.int32)), len(x))],
                        ["part", "q_id", "own", *features, "reach", "found", "others"],
                    )

        schema = T.StructType([T.StructField("part", T.LongType()), T.StructField("q_id", id_type), T.StructField("own", T.LongType()),
                               *[T.StructField(f, T.DoubleType()) for f in features], T.StructField("reach", T.DoubleType()),
                               T.StructField("found", FOUND), T.StructField("others", T.ArrayType(T.IntegerType()))])
        return rows.repartition("part", "cell").sortWithinPartitions("part", "cell", "query").mapInArrow(compare, schema)

    points = side(train, False, own_cell, none, F.col("row_id"), F.col("label"), none)
    asked = side(queries, True, own_cell, F.col(id_col), F.col(id_col) if skip_own else none, none, none)
    found = compared(points.unionByName(asked), True)
    if cells.levels:
        found = found.cache()
        far = found.where(F.size("others") > 0)
        sent = far.select("*", F.explode("others").alias("cell")).withColumnRenamed("part", part_col or "part")
        more = compared(points.unionByName(side(sent, True, F.col("cell"), F.col("q_id"), F.col("own"), none, F.col("reach"))), False)
        both = far.select("q_id", "found").unionByName(more.where(F.size("found") > 0).select("q_id", "found"))
        best = both.groupBy("q_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
        found = found.where(F.size("others") == 0).select("q_id", "found").unionByName(best)
    return found.select("q_id", "found").where(F.size("found") > 0)


def votes(found: Column, labels: list[int], weights: str = "uniform", k: int | None = None) -> Column:
    """Votes per label of the (first k) neighbours. Distance weights are 1/distance,
    and neighbours at distance 0 take all the weight."""
    def weight(near: Column) -> Column:
        if weights != "distance":
            return F.lit(1.0)
        at_zero = F.when(near["distance"] == 0, 1.0).otherwise(0.0)
        return F.when(found[0]["distance"] == 0, at_zero).otherwise(1.0 / near["distance"])

    some = found if k is None else F.slice(found, 1, k)
    return F.array(*[F.aggregate(some, F.lit(0.0), lambda total, near: total + F.when(near["label"] == label, weight(near)).otherwise(0.0)) for label in labels])


def most_votes(found: Column, labels: list[int]) -> Column:
    """The label with the largest vote, the smallest label on ties."""
    return F.element_at(F.array(*[F.lit(int(label)) for label in labels]), F.array_position(found, F.array_max(found)).cast("int")).cast("int")


def vote_hits(distance: np.ndarray, label: np.ndarray, actual: np.ndarray, choices: list[tuple[int, str]], n_labels: int) -> np.ndarray:
    """Which rows (second axis) each choice of k and weights (first axis) predicts as labelled.

    A row's neighbours stand nearest first, with infinity after the last; labels are
    positions. Votes and ties count as in ``votes`` and ``most_votes``.
    """
    out, rows = np.zeros((len(choices), len(actual)), bool), np.arange(len(actual))
    for weights in {w for _, w in choices}:
        there = distance < np.inf
        weight = there.astype(np.float64)
        if weights == "distance":
            with np.errstate(divide="ignore"):
                weight = np.where(distance[:, :1] == 0, distance == 0, 1.0 / distance)
        total = np.zeros((len(actual), n_labels))
        for k in range(1, max(k for k, w in choices if w == weights) + 1):
            if k <= distance.shape[1]:
                total[rows, label[:, k - 1]] += weight[:, k - 1]
            for i in (i for i, choice in enumerate(choices) if choice == (k, weights)):
                out[i] = total.argmax(axis=1) == actual
    return out


def count_hits(found: DataFrame, labels: list[int], choices: list[tuple[int, str]]) -> DataFrame:
    """``fold``, ``choice`` (its position), ``hits`` and ``n`` from neighbours whose ``q_id`` holds fold and label."""
    known, most = np.array(sorted(labels)), max(k for k, _ in choices)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("found")
            size = near.value_lengths().to_numpy(zero_copy_only=False)
            row, values = np.repeat(np.arange(len(size)), size), near.flatten()
            at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            distance, label = np.full((len(size), most), np.inf), np.zeros((len(size), most), np.int64)
            distance[row, at] = values.field("distance").to_numpy(zero_copy_only=False)
            label[row, at] = np.searchsorted(known, values.field("label").to_numpy(zero_copy_only=False))
            fold, actual = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("fold", "label"))
            hits = vote_hits(distance, label, np.searchsorted(known, actual), choices, len(known))
            for f in np.unique(fold):
                n = len(choices)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, f, np.int32)), pa.array(np.arange(n, dtype=np.int32)), pa.array(hits[:, fold == f].sum(axis=1)), pa.array(np.full(n, (fold == f).sum()))],
                                                 ["fold", "choice", "hits", "n"])

    counts = found.select(F.col("q_id.fold").cast("int").alias("fold"), F.col("q_id.label").cast("int").alias("label"), "found").mapInArrow(count, "fold int, choice int, hits long, n long")
    return counts.groupBy("fold", "choice").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n"))


class KNN(Classifier):
    """Lazy model: the train rows themselves, saved as a table."""

    family = "knn"

    def __init__(self, labels, train: DataFrame, k=5, weights="uniform", metric="euclidean", p=2, signature=None, params=None):
        super().__init__(labels, signature, params or dict(k=k, weights=weights, metric=metric, p=p))
        self.train = train.select("row_id", "label", *FEATURES)
        self.k, self.weights, self.metric, self.p = int(k), weights, metric, p

    @classmethod
    def fit(cls, train: DataFrame, labels, k=5, n_neighbors=None, weights="uniform", metric="euclidean", p=2, **_) -> "KNN":
        return cls(labels, train, int(n_neighbors or k), weights, metric, p)

    def transform(self, df: DataFrame) -> DataFrame:
        queries = df.select("row_id", *FEATURES).dropDuplicates(["row_id"])
        found = nearest_neighbors(fit_cells(self.train), self.train, queries, self.k, metric_p(self.metric, self.p))
        voted = found.select(F.col("q_id").alias("row_id"), votes(F.col("found"), self.labels, self.weights).alias("_votes"))
        total = F.aggregate("_votes", F.lit(0.0), lambda a, b: a + b)
        voted = voted.select("row_id", most_votes(F.col("_votes"), self.labels).alias("prediction"), F.transform("_votes", lambda v: v / total).alias("probabilities"))
        keep = [c for c in df.columns if c not in ("prediction", "probabilities")]
        return df.select(*keep).join(voted, "row_id", "left")

    def _save_state(self, path: str) -> None:
        self.train.write.mode("overwrite").parquet(f"{path}/train")

    @classmethod
    def load_state(cls, path: str, meta: dict) -> "KNN":
        spark = active_session()
        pr = meta["params"]
        return cls(meta["labels"], spark.read.parquet(f"{path}/train"), pr["k"], pr["weights"], pr["metric"], pr["p"],
                   Signature.from_json(meta["signature"]), pr)
