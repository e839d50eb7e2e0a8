"""Sums by key over a whole corpus, for every piece of it that holds the key.

There are too many different keys for one task, and to send each occurrence costs
more than the texts themselves. So a piece sends each of its keys once to the task
that adds it up. It gets back the sums alone, in the order in which its keys went out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD

# Tasks that add up keys, for each partition of the corpus.
SHARDS_PER_PARTITION = 4


def packed(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes before all second ones, compressed: small numbers take little room."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def rounded(values: np.ndarray) -> np.ndarray:
    """Values to one part in 2^16: the last byte of each is zero and takes no room."""
    return ((values.astype(np.float32).view(np.uint32) + np.uint32(1 << 7)) & np.uint32(0xFFFFFF00)).view(np.float32)


def unpacked(data: bytes, kind: type, *shape: int) -> np.ndarray:
    size, width = int(np.prod(shape)), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).reshape(shape)


def with_key_sums(pieces: RDD, n_values: int, measure: Callable[[object], tuple[np.ndarray, np.ndarray]]) -> RDD:
    """Pairs of a piece and the sums of its keys over all pieces.

    ``measure`` returns a piece's different 64-bit hashes in ascending order and
    ``n_values`` rows with a value for each. Sums are whole numbers, whose parts need
    not be. ``pieces`` must hold the same when they are read again.
    """
    n_partitions = pieces.getNumPartitions()
    shards = min(n_partitions * SHARDS_PER_PARTITION, 60_000)

    def send(partition: int, found: Iterator) -> Iterator[tuple]:
        for i, piece in enumerate(found):
            keys, values = measure(piece)
            place = (keys >> np.uint64(16)) * np.uint64(shards)  # the shard in the upper 16 bits
            ends = np.searchsorted(place >> np.uint64(48), np.arange(shards + 1, dtype=np.uint64))
            low = (place >> np.uint64(18)).astype(np.uint32) & np.uint32((1 << 30) - 1)
            for shard, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                if b > a or not shard:  # a piece without keys gets an answer too
                    yield shard, (partition, i, int(b - a), packed(np.diff(low[a:b], prepend=np.uint32(0))), packed(rounded(values[:, a:b])))

    def add_up(item: tuple) -> Iterator[tuple]:
        shard, sent = item[0], list(item[1])
        keys = np.concatenate([np.cumsum(unpacked(steps, np.uint32, n), dtype=np.uint32) for _, _, n, steps, _ in sent])
        values = np.concatenate([unpacked(v, np.float32, n_values, n) for _, _, n, _, v in sent], axis=1)
        at = np.unique(keys, return_inverse=True)[1]
        sums = np.stack([np.rint(np.bincount(at, v))[at] for v in values]).astype(np.uint64)
        begin = 0
        for partition, i, n, _, _ in sent:
            yield partition, (i, shard, n, packed(sums[:, begin : begin + n]))
            begin += n

    def in_order(answers: Iterator[tuple]) -> Iterator[np.ndarray]:
        found = sorted(answer for _, answer in answers)
        for _, parts in groupby(found, key=lambda answer: answer[0]):
            yield np.concatenate([unpacked(sums, np.uint64, n_values, n) for _, _, n, sums in parts], axis=1)

    sums = pieces.mapPartitionsWithIndex(send).groupByKey(shards).flatMap(add_up).partitionBy(n_partitions, int).mapPartitions(in_order)
    more = sums.getNumPartitions() - n_partitions
    if more:  # a shuffle may have more partitions than it was asked for
        pieces = pieces.union(pieces.context.parallelize([], more))
    return pieces.zip(sums)
