"""Labelled rows as numpy blocks, for solvers that pass over the data many times.

A solver fits many models at once: every row says in which folds it trains,
each fit names its fold, and one pass measures all fits. A pass sends the
current models out and adds up what the blocks return, so its result has the
size of the models and never of the data.

A table of up to ROWS_AT_HAND rows would be one block in one task. There every
task gets a copy of it instead and fits models of its own, with the same code.
"""

from __future__ import annotations

import functools
import json
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultivar.models.base import ROWS_PER_PARTITION, Classifier, Signature, active_session, argmax_label
from cultivar.sources.tables import FEATURES

ROWS_AT_HAND = ROWS_PER_PARTITION


class Block(NamedTuple):
    x: np.ndarray  # features, one row per specimen
    y: np.ndarray  # position of the label among all labels
    member: np.ndarray  # per fold: does the row train in it?
    key: np.ndarray  # hash of the row's id, for draws


class Fit(NamedTuple):
    """One model to fit: the fold whose rows it trains on, and its parameters."""

    fold: int
    params: dict


class RowsAtHand(list):
    """Blocks in one process, with the methods of an RDD that solvers call."""

    def map(self, f: Callable) -> "RowsAtHand":
        return RowsAtHand(f(b) for b in self)

    def treeReduce(self, f: Callable) -> object:
        return functools.reduce(f, self)

    def first(self) -> Block:
        return self[0]

    def persist(self, level: StorageLevel) -> "RowsAtHand":
        return self

    def unpersist(self) -> None:
        pass


def row_blocks(rows: DataFrame, labels: list[int]) -> RDD:
    """Blocks of ``rows``, kept in memory or on disk until ``unpersist()``.

    ``rows`` holds the features, ``label`` and optionally ``train_in``, an
    array with one boolean per fold; without it, all rows train in fold 0.
    """
    key = F.xxhash64("row_id" if "row_id" in rows.columns else F.struct(*FEATURES))
    member = F.col("train_in") if "train_in" in rows.columns else F.array(F.lit(True))
    known = np.array(sorted(labels))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                x = b[FEATURES].to_numpy(dtype=np.float64)
                y = np.searchsorted(known, b["label"].to_numpy())
                m = np.stack(b["member"].to_numpy()).astype(np.uint8)
                yield pd.DataFrame({"n": [len(b)], "x": [x.tobytes()], "y": [y.astype(np.int64).tobytes()], "m": [m.tobytes()], "k": [b["key"].to_numpy(np.int64).tobytes()]})

    def unpack(packed: Iterator) -> Iterator[Block]:
        parts = [Block(np.frombuffer(r.x).reshape(r.n, -1), np.frombuffer(r.y, np.int64), np.frombuffer(r.m, np.uint8).reshape(r.n, -1) > 0, np.frombuffer(r.k, np.uint64)) for r in packed]
        if parts:
            yield Block(*(np.concatenate(p) for p in zip(*parts)))

    frame = rows.select(*FEATURES, "label", member.alias("member"), key.alias("key"))
    n = frame.count()
    # A table too large to be at hand in every task is dealt to all cores.
    cores = frame.sparkSession.sparkContext.defaultParallelism
    frame = frame.coalesce(1) if n <= ROWS_AT_HAND else frame.repartition(max(cores, -(-n // ROWS_PER_PARTITION)))
    return frame.mapInPandas(pack, "n long, x binary, y binary, m binary, k binary").rdd.mapPartitions(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def add_up(blocks: RDD, measure: Callable[[Block], tuple]) -> tuple:
    """Sum of the arrays that ``measure`` returns for each block."""
    return blocks.map(measure).treeReduce(lambda a, b: tuple(p + q for p, q in zip(a, b)))


def conclusion(blocks: RDD, measure: Callable[[Block], tuple], conclude: Callable) -> object:
    """What ``conclude`` makes of the summed arrays that ``measure`` returns for each block.

    The arrays are added up in tasks, so large ones never reach the driver.
    """
    def add(a: tuple, b: tuple) -> tuple:
        return tuple(p + q for p, q in zip(a, b))

    sums, n = blocks.map(measure), blocks.getNumPartitions()
    if n > 1:
        groups = math.ceil(math.sqrt(n)) if n > 20 else 1
        sums = sums.mapPartitionsWithIndex(lambda i, found: ((i % groups, s) for s in found)).reduceByKey(add, groups)
        if groups > 1:
            sums = sums.map(lambda item: (0, item[1])).reduceByKey(add, 1)
        sums = sums.values()
    return sums.map(lambda s: conclude(*s)).first()


def spread(blocks: RDD) -> RDD:
    """The blocks in smaller pieces over all cores, for work that is heavy per row.

    Blocks that lie on all cores already are cut only to bound the work arrays:
    some models have work to do once per piece.
    """
    cores = blocks.context.defaultParallelism
    dealt = blocks.getNumPartitions() >= cores
    rows = 20_000 if dealt else 1000
    pieces = blocks.flatMap(lambda b: [Block(*(v[i:i + rows] for v in b)) for i in range(0, len(b.y), rows)])
    return pieces if dealt else pieces.repartition(cores)


def each_apart(blocks: RDD, work: list, do: Callable[[RowsAtHand, object], object]) -> list | None:
    """``do(rows, item)`` for each item of the work, every one in a task of its own
    with a copy of all rows; None for tables too large for that."""
    if blocks.map(lambda b: len(b.y)).sum() > ROWS_AT_HAND:
        return None
    rows = blocks.context.broadcast(blocks.collect())
    out = blocks.context.parallelize(list(enumerate(work)), len(work)).map(lambda item: (item[0], do(RowsAtHand(rows.value), item[1]))).collect()
    rows.unpersist()
    return [found for _, found in sorted(out, key=lambda item: item[0])]


def class_counts(blocks: RDD, n_labels: int) -> np.ndarray:
    """Train rows per fold and class."""
    def count(b: Block) -> tuple:
        return (np.stack([np.bincount(b.y[m], minlength=n_labels) for m in b.member.T]),)

    return add_up(blocks, count)[0]


def split_points(blocks: RDD, max_bins: int) -> list[np.ndarray]:
    """Per feature, the thresholds a tree may use: midway between neighbouring
    distinct values, or ``max_bins`` evenly spread ones where more are distinct.

    Distinct values are thinned by rank wherever a merged list grows past 16
    times ``max_bins``, which keeps each list bounded.
    """
    bound = 16 * max_bins

    def thin(values: np.ndarray, size: int) -> np.ndarray:
        return values if len(values) <= size else values[np.linspace(0, len(values) - 1, size).round().astype(int)]

    def merge(a: list[np.ndarray], b: list[np.ndarray]) -> list[np.ndarray]:
        return [thin(np.union1d(p, q), bound) for p, q in zip(a, b)]

    values = blocks.map(lambda b: [np.unique(c) for c in b.x.T]).treeReduce(merge)
    return [(v[1:] + v[:-1]) / 2 for v in (thin(v, max_bins + 1) for v in values)]


class BlockClassifier(Classifier):
    """A model that scores numpy arrays; subclasses fit many at once."""

    # Candidates of a search that are fitted together, to bound the work arrays of a pass; None for all.
    joint_candidates: int | None = 5

    @classmethod
    def fit_many(cls, blocks: RDD, labels: list[int], fits: list[Fit]) -> list["BlockClassifier"]:
        raise NotImplementedError

    @classmethod
    def fit_all(cls, blocks: RDD, labels: list[int], fits: list[Fit]) -> list["BlockClassifier"]:
        """``fit_many``, or for a small table every fit in a task of its own."""
        return each_apart(blocks, fits, lambda rows, fit: cls.fit_many(rows, labels, [fit])[0]) or cls.fit_many(blocks, labels, fits)

    @classmethod
    def held_out_hits(cls, rows: RowsAtHand, labels: list[int], fold: int, candidates: list[dict]) -> list[int]:
        """How many rows outside the fold's train rows each candidate predicts as labelled."""
        models = [cls.fit_many(rows, labels, [Fit(fold, c)])[0] for c in candidates]
        return [sum(int((m.class_probabilities(b.x[out]).argmax(axis=1) == b.y[out]).sum()) for b in rows if (out := ~b.member[:, fold]).any()) for m in models]

    @classmethod
    def sharing(cls, candidates: list[dict]) -> list[list[int]]:
        """Candidates in groups that share their fit; here each stands alone."""
        return [[i] for i in range(len(candidates))]

    @classmethod
    def fit(cls, train: DataFrame, labels, **params) -> "BlockClassifier":
        blocks = row_blocks(train.drop("train_in"), labels)
        model = cls.fit_all(blocks, sorted(labels), [Fit(0, params)])[0]
        blocks.unpersist()
        return model

    def class_probabilities(self, x: np.ndarray) -> np.ndarray:
        """One row of probabilities per row of ``x``, the largest at the predicted class."""
        raise NotImplementedError

    @classmethod
    def predict_many(cls, models: list["BlockClassifier"], rows: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
        """Positions of the labels that each model predicts for its rows of ``x``."""
        return [m.class_probabilities(x[r]).argmax(axis=1) if len(r) else r for m, r in zip(models, rows)]

    def transform(self, df: DataFrame) -> DataFrame:
        model, features = self, self.features

        @F.pandas_udf("array<double>")
        def score(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(list(model.class_probabilities(rows[features].to_numpy(dtype=np.float64))))

        keep = [c for c in df.columns if c not in ("prediction", "probabilities")]
        return self.labelled(df.select(*keep, score(F.struct(*features)).alias("_p")))

    def labelled(self, scored: DataFrame) -> DataFrame:
        """Prediction and probabilities by label from ``_p``, the probabilities by position."""
        keep = [c for c in scored.columns if c != "_p"]
        by_label = F.array(*[F.coalesce(F.get("_p", F.lit(self.labels.index(i))), F.lit(0.0)) if i in self.labels else F.lit(0.0)
                             for i in range(max(self.labels) + 1)])
        return scored.select(*keep, argmax_label(F.col("_p"), self.labels).alias("prediction"), by_label.alias("probabilities"))

    def state(self) -> dict:
        """The fitted values, as JSON can hold them."""
        raise NotImplementedError

    @classmethod
    def from_state(cls, labels: list[int], state: dict) -> "BlockClassifier":
        raise NotImplementedError

    def _save_state(self, path: str) -> None:
        text = json.dumps(self.state())
        active_session().createDataFrame([(text,)], "state string").coalesce(1).write.mode("overwrite").text(f"{path}/state")

    @classmethod
    def load_state(cls, path: str, meta: dict) -> "BlockClassifier":
        model = cls.from_state(meta["labels"], json.loads(active_session().read.text(f"{path}/state").first()[0]))
        model.signature, model.params = Signature.from_json(meta["signature"]), meta["params"]
        return model


def softmax(scores: np.ndarray) -> np.ndarray:
    """Over the last axis; a class at minus infinity gets 0."""
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)
