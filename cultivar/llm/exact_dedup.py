"""Exact duplicates, looked up in a minimal perfect hash over known digests.

The history is a table with one row per distinct digest: the document that
stays and how many share the text. It is cut into shards by digest, each small
enough for one task. In a shard, a minimal perfect hash gives every digest a
slot of its own, and the slot holds the whole digest and the winner's id. A
document is looked up by its digest; only if the slot's bytes are the same is
it a repeat. Documents whose text is not in the history are grouped among
themselves.

Only ids and digests are shuffled, never texts. A shard that many rows ask for
is copied to several tasks, so a text that a third of all documents share is
split like any other work.

Defined cases: a null text counts as empty; texts are equal when they are
identical after each run of white space became one space; a null id is larger
than any other; rows that repeat an id count each, and share one verdict; an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.llm.id_marks import without_ids
from cultivar.llm.storage import stored
from cultivar.llm.textblock import BYTE_VALUES, mix

BLANKS = r"[\x20\x09-\x0D]+"
SHARD_DIGESTS = 250_000
SHARD_LOOKUPS = 1_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ").cast("binary"), 256))


def digest_groups(digests: DataFrame) -> DataFrame:
    """Rows (doc_id, digest) as one row per digest: keep_id, the smallest id, and group_size."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys.

    At each level the keys left are dealt over twice as many cells. A key alone
    in its cell stays there, the others go on to the next level. A key's slot is
    the number of taken cells before its own, over all levels.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.places = np.zeros(len(keys), np.int64)
        left, taken = np.arange(len(keys)), 0
        while len(left):
            cells = self._cells(keys[left], len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(cells, minlength=2 * len(left) + 1) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + taken, -1)
            self.levels.append(slots)
            self.places[left] = slots[cells]
            left, taken = left[slots[cells] < 0], taken + int(alone.sum())

    @staticmethod
    def _cells(keys: np.ndarray, level: int, n: int) -> np.ndarray:
        return (mix(keys ^ BYTE_VALUES[level]) % np.uint64(n)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; some slot or -1 for keys that were never put in."""
        out = np.full(len(keys), -1, np.int64)
        for level, slots in enumerate(self.levels):
            open_ = np.flatnonzero(out < 0)
            out[open_] = slots[self._cells(keys[open_], level, len(slots))]
        return out


def digest_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Digests of 32 bytes as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def look_up(history: pa.Table, asked: pa.Table) -> pa.Table:
    """keep_id and group_size of the asked digests from one shard; null where the slot's bytes differ."""
    known, wanted = digest_matrix(history["digest"]), digest_matrix(asked["digest"])
    at = np.full(len(wanted), -1, np.int64)
    if len(known) and len(wanted):
        hashed = PerfectHash(known[:, 0] ^ mix(known[:, 1]))
        by_slot = np.empty(len(known), np.int64)
        by_slot[hashed.places] = np.arange(len(known))
        slots = hashed.slots(wanted[:, 0] ^ mix(wanted[:, 1]))
        at = np.where(slots >= 0, by_slot[slots], -1)
        at = np.where((known[at] == wanted).all(axis=1), at, -1)
    rows = pa.array(at, mask=at < 0)
    return pa.table({"doc_id": asked["doc_id"], "digest": asked["digest"], "keep_id": history["keep_id"].take(rows), "group_size": history["group_size"].take(rows)})


def match_history(digests: DataFrame, history: DataFrame) -> DataFrame:
    """Rows (doc_id, digest) with keep_id and group_size from a stored history; null for unknown digests."""
    n_shards = max(1, history.count() // SHARD_DIGESTS)
    shard = F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")
    # One row per shard: how many tasks its lookups are dealt to.
    copies = digests.groupBy(shard.alias("shard")).agg(F.ceil(F.count(F.lit(1)) / F.lit(SHARD_LOOKUPS)).cast("int").alias("copies"))
    copies = F.broadcast(copies)
    asked = digests.withColumn("shard", shard).join(copies, "shard").withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("copies")).cast("int"))
    known = history.withColumn("shard", shard).join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    columns = ["shard", "copy", "digest"]
    pairs = known.select(*columns, "keep_id", "group_size").groupBy("shard", "copy").cogroup(asked.select(*columns, "doc_id").groupBy("shard", "copy"))
    return pairs.applyInArrow(look_up, f"doc_id {dict(digests.dtypes)['doc_id']}, digest binary, keep_id {dict(history.dtypes)['keep_id']}, group_size long")


def find_repeats(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, group_size, kept.

    history holds the digest_groups of earlier deliveries; without it, the
    documents are their own history. A document that the history knows is kept
    only if it is the winner named there.
    """
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    history = stored(digest_groups(digests) if history is None else history, "digest-history")
    matched = match_history(digests, history)
    fresh = digest_groups(digests.join(history, "digest", "left_anti")).select("digest", F.col("keep_id").alias("fresh_id"), F.col("group_size").alias("fresh_size"))
    out = matched.join(fresh, "digest", "left").select("doc_id", "digest", F.coalesce("keep_id", "fresh_id").alias("keep_id"), F.coalesce("group_size", "fresh_size").alias("group_size"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_repeats(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The documents whose text no other document with a smaller id has, with all their columns."""
    gone = find_repeats(docs, history).where(~F.col("kept")).select("doc_id")
    return without_ids(docs, "doc_id", stored(gone, "gone"))


def exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of them stays."""
    found = find_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
