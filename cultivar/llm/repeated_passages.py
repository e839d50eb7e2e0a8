"""Remove text that an earlier document, or the same one, already holds.

A byte goes if it lies in a string of 100 bytes that also starts earlier. Equal
strings lie side by side among the sorted suffixes of all texts. Sorting every
suffix would take many times the corpus in memory and on disk, so only those at
cover positions are sorted, one bucket of equal beginnings at a time, and all
others are placed by them.

Cover positions are chosen by content: of the 32-byte strings in a window of 100
bytes, the one with the smallest hash. As with a difference cover, any two equal
windows have a cover position at the same distance from their start; but only
about 3 of 100 positions are in it. Then:

1. Neighbouring windows with the same cover position form a run. Runs go to
   buckets by the 32 bytes at that position. Of runs that are equal throughout,
   all but the first are repeated as a whole.
2. Buckets that still hold different runs are split by the text beside the cover
   string: a window has at least 34 bytes before or after it, and equal windows
   have the same ones. So a phrase that many texts hold in different surroundings
   is dealt to many buckets. These are sorted: the suffixes at the cover
   positions, and the texts before them read backwards. The ranks settle every
   window: two are equal if they lie equally far before their cover positions,
   agree up to there, and share a class of suffixes from there on.
3. The repeated spans of each document are merged and cut out of its text.

Equal runs are told by 128 bits of hash; runs that differ are compared byte by
byte. Tasks see sorted rows as a stream and keep one bucket at a time.

Defined cases: a null text counts as empty; a null id is larger than any other;
rows that repeat an id are one document, whose rows don't remove each other;
texts under 100 bytes stay as they are; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cultivar.llm.storage import stored
from cultivar.llm.textblock import BYTE_VALUES, TextBlock, mix, row_sums, slices, window_hashes

LENGTH = 100
COVER_LENGTH = 32
REACH = LENGTH - COVER_LENGTH + 1  # cover positions that a window can have
POSITION = np.uint64((1 << 28) - 1)  # bits of a window hash that make room for its position
SIDE = (LENGTH - COVER_LENGTH) // 2  # bytes that every window has on one side of its cover string
BLOCK_RUNS = 50_000
LAST_ID = (1 << 63) - 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of width values: of a block's end and the next one's beginning."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    to_here = np.minimum.accumulate(blocks, axis=1).ravel()
    from_here = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_here[:n], to_here[width - 1 : width - 1 + n])


def find_runs(block: TextBlock) -> dict[str, np.ndarray]:
    """Runs of windows with one cover position.

    row and first window, number of windows, the cover position's distance from the
    first, and hashes of the cover string and of the whole run.
    """
    if len(block.data) < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("row", "first", "windows", "cover", "bucket", "run")}
    hashes = window_hashes(BYTE_VALUES[block.data], COVER_LENGTH)
    smallest = sliding_minimum(hashes & ~POSITION | np.arange(len(hashes), dtype=np.uint64) & POSITION, REACH)
    whole = np.zeros(len(smallest) + 1, bool)
    for start, end in zip(block.starts[:-1], block.starts[1:]):
        whole[start : max(start, end - LENGTH + 1)] = True
    changes = np.ones(len(smallest) + 1, bool)
    changes[1:-1] = smallest[1:] != smallest[:-1]
    begins = whole.copy()
    begins[1:] &= changes[1:] | ~whole[:-1]
    first = np.flatnonzero(begins)
    last = np.flatnonzero(whole[:-1] & (changes[1:] | ~whole[1:]))
    position = (smallest[first] & POSITION).astype(np.int64) + (first & ~int(POSITION))
    run = (last - first).astype(np.uint64)
    end = last + LENGTH - COVER_LENGTH
    for step in range(0, 2 * LENGTH - COVER_LENGTH, COVER_LENGTH):
        run = mix(run + BYTE_VALUES[step % 251]) ^ hashes[np.minimum(first + step, end)]
    row = np.searchsorted(block.starts, first, side="right") - 1
    return {"row": row, "first": first - block.starts[row], "windows": last - first + 1, "cover": position - first, "bucket": hashes[position].view(np.int64), "run": run.view(np.int64)}


def pack_place(first: np.ndarray, windows: np.ndarray, cover: np.ndarray) -> np.ndarray:
    return first << 16 | windows << 8 | cover


def unpack_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return place >> 16, place >> 8 & 0xFF, place & 0xFF


def list_runs(texts: DataFrame) -> DataFrame:
    """All runs of rows (doc, text): bucket, run, doc, place."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in slices(batch, "text"):
                found = find_runs(block)
                doc = rows["doc"].to_numpy()[found["row"]]
                place = pack_place(found["first"], found["windows"], found["cover"])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found["bucket"], found["run"], doc, place)], ["bucket", "run", "doc", "place"])

    return texts.mapInArrow(listed, "bucket long, run long, doc long, place long")


def compare_runs(runs: DataFrame) -> DataFrame:
    """Runs equal to an earlier one (open false), and the first ones that share a bucket with others (open true)."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((4, 0), np.int64)  # the distinct runs of the last bucket so far
        for batch in chain_end(batches):
            rows = kept if batch is None else np.concatenate([kept, np.array([c.to_numpy() for c in batch.columns])], axis=1)
            if not rows.shape[1]:
                continue
            bucket, run, doc, place = rows
            leads = np.ones(len(bucket), bool)
            leads[1:] = (bucket[1:] != bucket[:-1]) | (run[1:] != run[:-1])
            leader = np.flatnonzero(leads)[np.cumsum(leads) - 1]
            repeats = ~leads & ((doc != doc[leader]) | (place != place[leader]))
            done = leads & (batch is None or bucket != bucket[-1])
            _, group, size = np.unique(bucket[done], return_inverse=True, return_counts=True)
            open_ = np.flatnonzero(done)[size[group] > 1]
            out = np.concatenate([np.flatnonzero(repeats), open_])
            yield pa.RecordBatch.from_arrays([pa.array(bucket[out]), pa.array(doc[out]), pa.array(place[out]), pa.array(np.isin(out, open_))], ["bucket", "doc", "place", "open"])
            kept = rows[:, leads & ~done]

    ordered = runs.repartition("bucket").sortWithinPartitions("bucket", "run", "doc", "place")
    return ordered.mapInArrow(compared, "bucket long, doc long, place long, open boolean")


def chain_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, and None after the last."""
    yield from batches
    yield None


def split_by_side(data: np.ndarray, begins: np.ndarray, bucket: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parts of runs whose windows have enough text before their cover string, and those that have it after.

    begins says where each run lies in data. Returns the run of each part, its
    bucket (told by cover string and neighbouring text), its place and where it begins.
    """
    first, windows, cover = unpack_place(place)
    n_before = np.clip(cover - SIDE, 0, windows)
    run = np.concatenate([np.flatnonzero(n_before), np.flatnonzero(windows > n_before)])
    after = np.arange(len(run)) >= np.count_nonzero(n_before)
    skipped = np.where(after, n_before[run], 0)
    sides = window_hashes(BYTE_VALUES[data], SIDE)
    beside = sides[begins[run] + cover[run] + np.where(after, COVER_LENGTH, -SIDE)]
    found = mix(mix(bucket[run].view(np.uint64) + after.astype(np.uint64)) ^ beside).view(np.int64)
    part = pack_place(first[run] + skipped, np.where(after, windows[run] - skipped, n_before[run]), cover[run] - skipped)
    return run, found, part, begins[run] + skipped


def read_open_runs(texts: DataFrame, marked: DataFrame) -> DataFrame:
    """The bytes of the open runs, in parts: bucket, doc, place, content."""
    wanted = marked.where("open").groupBy("doc").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("place").alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in slices(batch, "text"):
                places = rows["places"].flatten().to_numpy()
                count = rows["places"].value_lengths().to_numpy()
                doc, until = np.repeat(rows["doc"].to_numpy(), count), np.repeat(block.starts[1:], count)
                run, bucket, places, begins = split_by_side(block.data, (places >> 16) + np.repeat(block.starts[:-1], count), rows["buckets"].flatten().to_numpy(), places)
                ends = np.minimum(begins + unpack_place(places)[1] - 1 + LENGTH, until[run])
                data = block.data.tobytes()
                content = pa.array([data[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(doc[run]), pa.array(places), content], ["bucket", "doc", "place", "content"])

    return texts.join(wanted, "doc").select("doc", "text", "buckets", "places").mapInArrow(read, "bucket long, doc long, place long, content binary")


def common_lengths(bucket: np.ndarray, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of symbols within their buckets: the order, and how long each row's beginning equals that of the one before."""
    keyed = np.concatenate([(bucket.astype(np.uint64) ^ np.uint64(1 << 63)).astype(">u8").view(np.uint8).reshape(-1, 8), symbols], axis=1)
    order = np.argsort(np.ascontiguousarray(keyed).view(f"S{keyed.shape[1]}").ravel(), kind="stable")
    above, here = order[:-1], order[1:]
    differ = symbols[above] != symbols[here]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), symbols.shape[1])
    common = np.minimum(common, np.minimum(lengths[above], lengths[here]))
    return order, np.concatenate([[-1], np.where(bucket[above] == bucket[here], common, -1)])


def repeated_windows(bucket: np.ndarray, doc: np.ndarray, place: np.ndarray, content: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (row, start, end) of windows that also start earlier, in runs sorted by bucket, doc and place."""
    first, windows, cover = unpack_place(place)
    size = np.array([len(c) for c in content])
    begins = np.cumsum(size) - size
    data = np.frombuffer(b"".join(content), np.uint8) + np.uint8(1)  # UTF-8 has no byte 255; 0 stands after the end
    data = np.append(data, np.uint8(0))
    after, before = np.arange(LENGTH), np.arange(REACH - 1)
    suffix = data[np.where(after < (size - cover)[:, None], (begins + cover)[:, None] + after, -1)]
    prefix = data[np.where(before < cover[:, None], (begins + cover - 1)[:, None] - before, -1)]
    suffix_order, suffix_common = common_lengths(bucket, suffix, size - cover)
    prefix_order, prefix_common = common_lengths(bucket, prefix, cover)
    suffix_class, prefix_class = np.empty(len(bucket), np.int64), np.empty(len(bucket), np.int64)
    repeated = np.zeros((len(bucket), REACH + 1), bool)
    for distance in range(REACH):  # of the cover position from the window's start
        has = np.flatnonzero((distance <= cover) & (distance > cover - windows))
        suffix_class[suffix_order] = np.cumsum(suffix_common < LENGTH - distance)
        prefix_class[prefix_order] = np.cumsum(prefix_common < distance)
        _, earliest, same = np.unique(suffix_class[has] * (len(bucket) + 1) + prefix_class[has], return_index=True, return_inverse=True)
        earliest = has[earliest[same]]
        later = (doc[earliest] != doc[has]) | (first[earliest] + cover[earliest] != first[has] + cover[has])
        repeated[has[later], (cover[has] - distance)[later]] = True
    edges = np.diff(np.concatenate([np.zeros((len(bucket), 1), np.int8), repeated.astype(np.int8)], axis=1), axis=1)
    row, start = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    return row, first[row] + start, first[row] + end - 1 + LENGTH


def sort_buckets(runs: DataFrame) -> DataFrame:
    """Repeated spans (doc, start, end) within the open runs."""

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain_end(batches):
            if batch is not None:
                held.append(batch)
                if sum(b.num_rows for b in held) < BLOCK_RUNS:
                    continue
            if not held:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            bucket = rows["bucket"].to_numpy()
            n = len(bucket) if batch is None else int(np.searchsorted(bucket, bucket[-1]))
            held = rows.slice(n).to_batches()
            if n:
                doc = rows["doc"].to_numpy()[:n]
                row, start, end = repeated_windows(bucket[:n], doc, rows["place"].to_numpy()[:n], rows["content"].slice(0, n).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(start), pa.array(end)], ["doc", "start", "end"])

    ordered = runs.repartition("bucket").sortWithinPartitions("bucket", "doc", "place")
    return ordered.mapInArrow(settled, "doc long, start long, end long")


def cut_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """doc, n_bytes, n_removed, n_spans, kept (the text that is left, as bytes) and its SHA-256."""
    spans = spans.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in slices(batch, "text"):
                depth = np.zeros(len(block.data) + 1, np.int64)
                n_bytes = np.diff(block.starts)
                for name, change in (("starts", 1), ("ends", -1)):
                    count = rows[name].value_lengths().fill_null(0).to_numpy()
                    places = np.minimum(rows[name].flatten().to_numpy(), np.repeat(n_bytes, count)) + np.repeat(block.starts[:-1], count)
                    depth += change * np.bincount(places, minlength=len(depth))
                gone = np.cumsum(depth[:-1]) > 0
                edge = gone.copy()
                edge[1:] &= ~gone[:-1]
                begins = block.starts[:-1][n_bytes > 0]
                edge[begins] = gone[begins]
                left = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.starts[:-1], block.starts[1:])]
                columns = [pa.array(n_bytes), pa.array(row_sums(gone, block.starts)), pa.array(row_sums(edge, block.starts)), pa.array(left, pa.binary()), pa.array([hashlib.sha256(x).hexdigest() for x in left])]
                yield pa.RecordBatch.from_arrays([rows["doc"], *columns], ["doc", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    joined = texts.join(spans, "doc", "left").select("doc", "text", "starts", "ends")
    return joined.mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept and kept_sha256 of each document."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), F.col("text").cast("string").alias("text"))
    marked = stored(compare_runs(list_runs(texts)), "repeated-runs")
    partly = sort_buckets(read_open_runs(texts, marked))
    first = F.shiftright("place", 16)
    wholly = marked.where("not open").select("doc", first.alias("start"), (first + F.shiftright("place", 8).bitwiseAND(F.lit(0xFF)) - 1 + LENGTH).alias("end"))
    found = cut_spans(texts, wholly.unionByName(partly))
    return found.select(F.when(F.col("doc") != LAST_ID, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and what is left of it."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
