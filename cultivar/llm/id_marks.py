"""Find the rows for some ids without shuffling the rows of all others.

The wanted ids are hashed to 2^26 bits. That table has at most 8 MB whatever the
number of ids, so it goes to every task and sorts out nearly all rows that cannot
match; an ordinary join then settles the rest. With very many wanted ids more rows
pass, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def marked(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """rows with a column may_match: false only where key is not among the ids (one column)."""
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS)) + 1
    (name,) = ids.columns
    bits = ids.groupBy(F.bitmap_bucket_number(slot(F.col(name))).alias("mark_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot(F.col(name)))).alias("mark_bits"))
    at = F.bitmap_bit_position(slot(F.col(key)))
    byte = F.conv(F.hex(F.substring("mark_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.expr("shiftright(mark_byte, mark_shift) & 1") == 1
    joined = rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot(F.col(key))) == F.col("mark_bucket"), "left")
    joined = joined.withColumn("mark_byte", byte).withColumn("mark_shift", (at % 8).cast("int")).withColumn("may_match", F.coalesce(bit, F.lit(False)))
    return joined.drop("mark_bucket", "mark_bits", "mark_byte", "mark_shift")


def without_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose key is not among the ids; null is an id like any other."""
    packed = marked(rows.select(F.struct("*").alias("row"), F.col(key).alias("row_key")), "row_key", ids)
    gone = ids.select(F.col(ids.columns[0]).alias("gone_key")).distinct()
    rest = packed.where("may_match").join(gone, F.col("row_key").eqNullSafe(F.col("gone_key")), "left_anti")
    return packed.where("not may_match").unionByName(rest).select("row.*")
