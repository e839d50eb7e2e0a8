"""Cut documents in three and move the middle to the end, to train models that fill gaps.

A document with n characters is cut at two places drawn from a hash of its id into
prefix, middle and suffix. Its form is drawn too: ``psm`` writes prefix, suffix,
middle; ``spm`` writes suffix, prefix, middle, each part behind its marker; and
``plain`` leaves the text as it is.

No task joins a text. Each part travels in pieces of at most PIECE_CHARS
characters, keyed by document and place in the output. One shuffle brings a
document's pieces to one partition, sorted by place (a secondary sort), and from
there they stream through: ``output_texts`` joins them for writing, and
``check_restoration`` digests them piece by piece, takes the markers out again,
sorts the pieces back into the order of the original inside the same partition
and digests that. So memory follows the piece, however long the text.

Defined cases: a null text counts as empty; empty texts and texts that hold a
marker stay plain; a null id is drawn like the word null; rows with equal id and
text give equal rows, one each; rows with equal ids and different texts are
documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL_ORDER = (PREFIX, MIDDLE, SUFFIX)
PIECE_CHARS = 1 << 16
BATCH_CHARS = 1 << 20
LAST_PLACE = (1 << 63) - 1


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits from the SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("null"))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def planned(docs: DataFrame, transformed_percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Documents with text_hash, n, form, prefix_chars and middle_chars (the last two null if plain)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    h1, h2, h3, h4 = draws(F.col("doc_id"), seed)
    marked = F.lit(False)
    for marker in ORIGINAL_ORDER:
        marked = marked | F.contains("text", F.lit(marker))
    plain = (F.col("n") == 0) | marked | (h3 % 100 >= transformed_percent)
    a, b = h1 % (F.col("n") + 1), h2 % (F.col("n") + 1)
    rows = docs.select("doc_id", text.alias("text")).withColumn("n", F.length("text").cast("long"))
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", "n", form.alias("form"), F.least(a, b).alias("prefix_chars"), F.abs(a - b).alias("middle_chars"))
    cut = F.col("form") != "plain"
    return rows.withColumns({c: F.when(cut, F.col(c)) for c in ("prefix_chars", "middle_chars")})


KEY = ["doc_id", "text_hash"]
FACTS = ["n", "form", "prefix_chars", "middle_chars"]


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size_of: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about BATCH_CHARS."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + size_of(row)
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def arrow_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def output_pieces(docs: DataFrame, piece_chars: int = PIECE_CHARS, **shares: int) -> DataFrame:
    """The output of every document in pieces, each document's in one partition and in order.

    doc_id, text_hash, place, n, form, prefix_chars, middle_chars, piece.
    """
    plan = planned(docs, **shares).select(*KEY, *FACTS, "text")
    id_type = dict(docs.dtypes)["doc_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            if schema is None:
                schema = pa.schema([("doc_id", batch["doc_id"].type), ("text_hash", pa.int64()), ("place", pa.int64()), *[batch.schema.field(c) for c in FACTS], ("piece", pa.string())])

            def pieces(batch: pa.RecordBatch = batch) -> Iterator[tuple]:
                for doc_id, text_hash, n, form, prefix, middle, text in arrow_rows([batch]):
                    if form == "plain":
                        parts = [("", 0, n)]
                    else:
                        spans = {PREFIX: (0, prefix), MIDDLE: (prefix, prefix + middle), SUFFIX: (prefix + middle, n)}
                        parts = [(marker, *spans[marker]) for marker in ORDERS[form]]
                    place = 0
                    for marker, start, end in parts:
                        for at in range(start, max(end, start + 1), piece_chars):
                            yield doc_id, text_hash, place, n, form, prefix, middle, marker + text[at : min(at + piece_chars, end)]
                            marker, place = "", place + 1

            yield from in_batches(pieces(), schema, lambda row: len(row[-1]))

    pieces = plan.mapInArrow(cut, f"doc_id {id_type}, text_hash long, place long, n long, form string, prefix_chars long, middle_chars long, piece string")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "place")


def once_per_place(rows: Iterator[tuple], place: int = 2) -> Iterator[tuple[int, tuple]]:
    """Sorted pieces of one key, each place once, with the number of equal documents."""
    for _, same in groupby(rows, itemgetter(place)):
        first = next(same)
        yield 1 + sum(1 for _ in same), first


def output_texts(pieces: DataFrame) -> DataFrame:
    """doc_id, form and the whole output text of each document, for texts that fit a row."""
    id_type = dict(pieces.dtypes)["doc_id"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("doc_id", first["doc_id"].type), ("form", pa.string()), ("text", pa.string())])

        def texts() -> Iterator[tuple]:
            for (doc_id, _), rows in groupby(arrow_rows(chain_first(first, batches)), itemgetter(0, 1)):
                found = [(copies, row[4], row[7]) for copies, row in once_per_place(rows)]
                text = "".join(piece for _, _, piece in found)
                for _ in range(found[0][0]):
                    yield doc_id, found[0][1], text

        yield from in_batches(texts(), schema, lambda row: len(row[-1]))

    return pieces.mapInArrow(joined, f"doc_id {id_type}, form string, text string")


def chain_first(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def check_restoration(pieces: DataFrame) -> DataFrame:
    """Digest every output, rebuild the original from it and digest that too.

    Takes output_pieces. Returns doc_id, n, form, prefix_chars, middle_chars,
    output_sha256 and restored_sha256.
    """
    types = dict(pieces.dtypes)

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces without markers, placed as in the original, and after them a row with the output's digest."""
        first = next(batches, None)
        if first is None:
            return
        schema = first.schema.append(pa.field("output_sha256", pa.string()))

        def moved() -> Iterator[tuple]:
            for key, rows in groupby(arrow_rows(chain_first(first, batches)), itemgetter(0, 1)):
                digest, part = hashlib.sha256(), 0
                for copies, (*_, place, n, form, prefix, middle, piece) in once_per_place(rows):
                    digest.update(piece.encode())
                    if form != "plain" and piece.startswith(ORIGINAL_ORDER):
                        part, piece = ORIGINAL_ORDER.index(piece[:3]), piece[3:]
                    yield *key, (part << 60) + place, None, None, None, None, piece, None
                for _ in range(copies):
                    yield *key, LAST_PLACE, n, form, prefix, middle, None, digest.hexdigest()

        yield from in_batches(moved(), schema, lambda row: len(row[7] or ""))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("doc_id", first["doc_id"].type), *[first.schema.field(c) for c in FACTS], ("output_sha256", pa.string()), ("restored_sha256", pa.string())])

        def results() -> Iterator[tuple]:
            for (doc_id, _), rows in groupby(arrow_rows(chain_first(first, batches)), itemgetter(0, 1)):
                digest = hashlib.sha256()
                for *_, place, n, form, prefix, middle, piece, output in rows:
                    if place < LAST_PLACE:
                        digest.update(piece.encode())
                    else:
                        yield doc_id, n, form, prefix, middle, output, digest.hexdigest()

        yield from in_batches(results(), schema, lambda row: 128)

    facts = ", ".join(f"{c} {types[c]}" for c in FACTS)
    back = pieces.mapInArrow(restored, f"doc_id {types['doc_id']}, text_hash long, place long, {facts}, piece string, output_sha256 string")
    back = back.sortWithinPartitions(*KEY, "place")
    return back.mapInArrow(digested, f"doc_id {types['doc_id']}, {facts}, output_sha256 string, restored_sha256 string")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and ordered, with digests of the output and of the text rebuilt from it."""
    return check_restoration(output_pieces(spark.read.parquet(f"{folder}/documents.parquet")))
