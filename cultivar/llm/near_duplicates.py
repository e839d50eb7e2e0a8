"""Documents whose word shingles overlap by three quarters or more, and the groups they link up to.

Candidates have to pass filters under many global orders of all shingles. In the
first order the rarest come first: two sets with a similarity of 0.75 share a
shingle among the first quarter of each, whatever the order, while text that many
pages have in common comes after it. How common a shingle is, is read from a table
of POPULARITY_SLOTS counters over all documents. Of long sets a longer prefix is
taken and thinned out by hash, which leaves about PREFIX_SAMPLE * PREFIX_SHARE
shingles. The other orders are given by hashes; a bit of the first shingle under
each of them must agree as often as it does for similar sets.

A pair of equal size is missed with a chance below 1e-10, one of a text with a third
more text added below 1e-6.

Candidates that hang together are then compared exactly, shingle set against
shingle set. Within a group a document leaves the list of those still to be
compared as soon as it is linked, so a group of copies takes one pass and not all
pairs. Documents with equal sets are compared once for all.

A group with more text than one task should hold stays spread over all tasks. In
rounds, some of its documents are compared with every other one. The group is
done when all that were not compared in this way are linked with each other, so
no pair is left that could still change the result.

Defined cases: a document with fewer than five words has one shingle, all its
words; one without words has none and is linked with nothing; a null id is larger
than any other; rows that repeat an id are linked with each other and share one
result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.llm.components import connected_components
from cultivar.llm.id_marks import marked, without_ids
from cultivar.llm.storage import stored
from cultivar.llm.textblock import BASE, TextBlock, mix, slices, span_hashes, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)
ORDERS = 128
LEAST_EQUAL_BITS = 83
POPULARITY_SLOTS = 1 << 20
# From sets of up to SURE_SIZE shingles no similar pair is missed. Of larger ones, this share
# comes first, of which as many are kept as if the whole set were thinned out to PREFIX_SAMPLE.
PREFIX_SAMPLE, PREFIX_SHARE = 213, 0.35
SURE_SIZE = int(0.75 * PREFIX_SAMPLE)
FACTORS = mix(np.arange(1, ORDERS + 1, dtype=np.uint64) * BASE) | np.uint64(1)
BIT = np.uint64(13)
LAST_ID = (1 << 63) - 1
# Bytes of text up to which a group is compared in one task.
GROUP_BYTES = 32 << 20
# Documents, and bytes of their text, that a round compares with all others of their large groups.
ROUND_DOCS, ROUND_BYTES = 1000, 8 << 20


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, in order within each, and how many each has."""
    block = block.lower_ascii()
    first, last, n_words = block.words()
    words = span_hashes(block.data, first, last)
    begins = np.concatenate([[0], np.cumsum(n_words)])
    row = np.repeat(np.arange(len(block)), np.maximum(n_words - SHINGLE_WORDS + 1, 0))
    at = np.flatnonzero(np.arange(len(words)) + SHINGLE_WORDS <= np.repeat(begins[1:], n_words))
    shingles = window_hashes(words, SHINGLE_WORDS)[at]
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    if len(short):
        own = np.array([window_hashes(words[begins[i] : begins[i + 1]], int(n_words[i]))[0] + np.uint64(n_words[i]) for i in short], np.uint64)
        row, shingles = np.concatenate([row, short]), np.concatenate([shingles, own])
    order = np.argsort(shingles)
    order = order[np.argsort(row[order].astype(np.uint16 if len(block) < 1 << 16 else np.int64), kind="stable")]
    row, shingles = row[order], shingles[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.bincount(row[new], minlength=len(block))


def popularity(texts: DataFrame) -> np.ndarray:
    """How many sets have a shingle in each slot, over all documents."""
    parts = 64

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(POPULARITY_SLOTS, np.uint32)
        for batch in batches:
            for _, block in slices(batch, "text"):
                total += np.bincount(popularity_slots(shingle_sets(block)[0]), minlength=POPULARITY_SLOTS).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([p.tobytes() for p in np.split(total, parts)])], ["part", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["part", "counts"])

    rows = texts.select("text").mapInArrow(counted, "part int, counts binary").repartition("part").mapInArrow(added, "part int, counts binary").collect()
    found = {r.part: np.frombuffer(r.counts, np.uint64) for r in rows}
    return np.concatenate([found.get(p, np.zeros(POPULARITY_SLOTS // parts, np.uint64)) for p in range(parts)])


def popularity_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def rare_prefixes(shingles: np.ndarray, count: np.ndarray, popular: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept shingles of each set's rarest-first prefix, and how many each set has."""
    row, size = np.repeat(np.arange(len(count)), count), np.repeat(count, count)
    spread = mix(shingles)
    order = np.argsort(np.minimum(popular[popularity_slots(shingles)], (1 << 24) - 1) << np.uint64(40) | spread >> np.uint64(24))
    order = order[np.argsort(row[order].astype(np.uint16 if len(count) < 1 << 16 else np.int64), kind="stable")]
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    part, whole = SIMILARITY
    length = np.where(size <= SURE_SIZE, size - -(-size * part // whole) + 1, np.ceil(size * PREFIX_SHARE))
    kept = order[place < length]
    thin = mix(spread[kept]) >> np.uint64(11)
    kept = kept[thin * 2.0**-53 * size[kept] < PREFIX_SAMPLE]
    return shingles[kept], np.bincount(row[kept], minlength=len(count))


def sign(texts: DataFrame, popular: np.ndarray) -> DataFrame:
    """doc, n_bytes, n_shingles, two hashes of the whole set, the shingles of its prefix and two words of bits."""
    shared = texts.sparkSession.sparkContext.broadcast(popular)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in slices(batch, "text"):
                shingles, count = shingle_sets(block)
                full = np.flatnonzero(count)
                begins = (np.cumsum(count) - count)[full]
                whole, bits = np.zeros((2, len(block)), np.uint64), np.zeros((2, len(block)), np.uint64)
                if len(full):
                    whole[0, full], whole[1, full] = np.add.reduceat(shingles, begins), np.add.reduceat(mix(shingles), begins)
                    for i, factor in enumerate(FACTORS):
                        lowest = np.minimum.reduceat(shingles * factor, begins)
                        bits[i // 64, full] |= (lowest >> BIT & np.uint64(1)) << np.uint64(i % 64)
                keys, n_keys = rare_prefixes(shingles, count, shared.value)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_keys)]).astype(np.int32)), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc"], pa.array(np.diff(block.starts)), pa.array(count), *(pa.array(w.view(np.int64)) for w in whole), lists, *(pa.array(b.view(np.int64)) for b in bits)],
                    ["doc", "n_bytes", "n_shingles", "set_a", "set_b", "keys", "bits_a", "bits_b"],
                )

    return texts.mapInArrow(signed, "doc long, n_bytes long, n_shingles long, set_a long, set_b long, keys array<long>, bits_a long, bits_b long")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of at least least_rows that never cut a group of equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < least_rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def begin_alike(bits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of rows that hang together by their bits: the first row and the others."""
    left = np.arange(len(bits))
    while len(left):
        root, queue, found = left[0], [left[0]], []
        left = left[1:]
        while queue and len(left):
            equal = 64 * bits.shape[1] - np.bitwise_count(bits[left] ^ bits[queue.pop()]).sum(axis=1, dtype=np.int64)
            near = equal >= LEAST_EQUAL_BITS
            queue.extend(left[near])
            found.append(left[near])
            left = left[~near]
        if found:
            yield root, np.concatenate(found)


def candidate_edges(signed: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all documents that may be similar."""

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 100_000):
            key, doc = table["key"].to_numpy(), table["doc"].to_numpy()
            bits = np.stack([table[c].to_numpy() for c in ("bits_a", "bits_b")], axis=1).view(np.uint64)
            begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            size = np.diff(np.append(begins, len(key)))
            two = begins[size == 2]
            two = two[ORDERS - np.bitwise_count(bits[two] ^ bits[two + 1]).sum(axis=1, dtype=np.int64) >= LEAST_EQUAL_BITS]
            edges = [np.stack([doc[two + 1], doc[two]])]
            for begin, n in zip(begins[size > 2], size[size > 2]):
                edges += [np.stack([doc[begin + others], np.full(len(others), doc[begin + root])]) for root, others in begin_alike(bits[begin : begin + n])]
            edges = np.unique(np.concatenate(edges, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["a", "b"])

    rows = signed.select(F.explode("keys").alias("key"), "doc", "bits_a", "bits_b")
    return rows.repartition("key").sortWithinPartitions("key", "doc").mapInArrow(paired, "a long, b long").distinct()


def link(shingles: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each set, the first one that it is linked to, directly or through others."""
    part, whole = SIMILARITY
    _, token, df = np.unique(shingles, return_inverse=True, return_counts=True)
    begins = np.concatenate([[0], np.cumsum(count)])
    shared = np.add.reduceat(df[token], begins[:-1])
    out, left = np.arange(len(count)), np.argsort(-shared, kind="stable")  # those that share most come first
    marked = np.zeros(len(df), bool)
    while len(left):
        group, queue, left = [left[0]], [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            own = token[begins[at] : begins[at + 1]]
            marked[own] = True
            fits = left[(whole * count[left] >= part * count[at]) & (whole * count[at] >= part * count[left])]
            near = np.zeros(len(out), bool)
            for some in np.array_split(fits, len(fits) // 2000 + 1):
                if len(some):
                    ends = np.cumsum(count[some])
                    index = np.repeat(begins[some] - (ends - count[some]), count[some]) + np.arange(ends[-1])
                    common = np.add.reduceat(marked[token[index]].astype(np.int64), ends - count[some])
                    near[some[whole * common >= part * (count[some] + count[at] - common)]] = True
            marked[own] = False
            found = left[near[left]]
            group.extend(found)
            queue.extend(found)
            left = left[~near[left]]
        out[group] = min(group)
    return out


def texts_of(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """doc, component and text of the documents in groups (node, component)."""
    texts = marked(texts, "doc", groups.select("node")).where("may_match")
    return texts.join(groups.withColumnRenamed("node", "doc"), "doc").select("doc", "component", "text")


def compare_groups(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """doc and component of the documents in groups (node, component), by exact comparison."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "component", 1000):
            sets = [shingle_sets(block) for batch in table.combine_chunks().to_batches() for _, block in slices(batch, "text")]
            shingles, count = (np.concatenate(x) for x in zip(*sets))
            doc, component = table["doc"].to_numpy(), table["component"].to_numpy()
            begins = np.append(np.flatnonzero(np.concatenate([[True], component[1:] != component[:-1]])), len(doc))
            at = np.concatenate([[0], np.cumsum(count)])
            first = np.concatenate([a + link(shingles[at[a] : at[b]], count[a:b]) for a, b in zip(begins, begins[1:])])
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(doc[first])], ["doc", "component"])

    return texts_of(texts, groups).repartition("component").sortWithinPartitions("component", "doc").mapInArrow(compared, "doc long, component long")


def links_with(chosen: pa.Table, members: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all similar documents of which one is chosen; both tables have doc, component and text."""
    shared = members.sparkSession.sparkContext.broadcast(chosen)

    def sets_by_group(rows: pa.Table | pa.RecordBatch, block: TextBlock) -> dict[int, tuple[np.ndarray, list[np.ndarray]]]:
        shingles, count = shingle_sets(block)
        sets = np.split(shingles, np.cumsum(count)[:-1])
        doc, component = (rows[c].to_numpy() for c in ("doc", "component"))
        own = {c: np.flatnonzero((component == c) & (count > 0)) for c in np.unique(component)}
        return {c: (doc[at], [sets[i] for i in at]) for c, at in own.items() if len(at)}

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sets_by_group(shared.value, TextBlock.of(shared.value["text"]))
        for batch in batches:
            for rows, block in slices(batch, "text", ROUND_BYTES):
                for component, (doc, sets) in sets_by_group(rows, block).items():
                    if component not in known:
                        continue
                    doc, sets = np.concatenate([known[component][0], doc]), known[component][1] + sets
                    first = doc[link(np.concatenate(sets), np.array([len(s) for s in sets]))]
                    new = doc != first
                    yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(first[new])], ["a", "b"])

    return members.mapInArrow(compared, "a long, b long").distinct()


def compare_large_groups(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The same as compare_groups, for groups of any size: no task holds more than a part of one."""
    members = stored(texts_of(texts, groups), "large-groups")
    ids = stored(members.groupBy("doc", "component").agg(F.sum(F.octet_length("text")).alias("n_bytes")), "large-group-ids")
    state, edges, done = ids.withColumn("root", F.col("doc")), None, ids.select("doc").limit(0)
    while True:
        largest = state.groupBy("component", "root").count().groupBy("component").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
        left = state.join(largest, "component").where("root != largest").join(done, "doc", "left_anti")
        some = left.select("doc", "n_bytes").orderBy(F.xxhash64("doc"), "doc").limit(ROUND_DOCS).collect()
        if not some:
            return state.select("doc", F.col("root").alias("component"))
        fits = max(1, int(np.searchsorted(np.cumsum([r.n_bytes for r in some]), ROUND_BYTES, side="right")))
        chosen = [r.doc for r in some[:fits]]
        found = stored(links_with(members.where(F.col("doc").isin(chosen)).toArrow(), members), "links")
        edges = found if edges is None else edges.unionByName(found)
        done = done.unionByName(stored(ids.where(F.col("doc").isin(chosen)).select("doc"), "compared"))
        roots = connected_components(edges).select(F.col("node").alias("doc"), F.col("component").alias("root"))
        state = stored(ids.join(roots, "doc", "left").withColumn("root", F.coalesce("root", "doc")), "linked")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links lead to, of each document."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), F.col("text").cast("string").alias("text"))
    signed = stored(sign(texts, popularity(texts)), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    equal = stored(signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc").alias("first")), "equal-sets")
    firsts = signed.join(equal.select(F.col("first").alias("doc")), "doc", "left_semi").where("n_shingles > 0")
    groups = connected_components(candidate_edges(firsts))
    size = groups.join(firsts.select(F.col("doc").alias("node"), "n_bytes"), "node").groupBy("component").agg(F.sum("n_bytes").alias("size"))
    large = stored(size.where(F.col("size") > GROUP_BYTES).select("component"), "large")
    found = compare_groups(texts, groups.join(large, "component", "left_anti").select("node", "component"))
    if not large.isEmpty():
        found = found.unionByName(compare_large_groups(texts, groups.join(large, "component", "left_semi").select("node", "component")))
    named = equal.join(found.distinct().withColumnRenamed("doc", "first"), "first", "left").select(*same_set, F.coalesce("component", "first").alias("component"))
    out = signed.select("doc", *same_set).join(named, same_set, "left")
    as_id = lambda c: F.when(c != LAST_ID, c)
    return out.select(as_id(F.col("doc")).alias("doc_id"), "n_shingles", as_id(F.coalesce("component", "doc")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest id, with all its columns."""
    gone = group_near_duplicates(docs).where("not doc_id <=> component_id").select("doc_id")
    return without_ids(docs, "doc_id", stored(gone, "gone"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
