"""Running totals over sorted values, worked out in pieces.

A piece is a range of values fixed by a function of the value alone. Totals inside
a piece come from a window over that piece, totals of the pieces before it from a
window over one row per piece. So no task sorts a whole group, and since a piece
doesn't depend on a sample of the data, a lost task comes out the same again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECES = 1 << 16


def value_piece(value: Column) -> Column:
    """A number that never falls as the value rises, from -PIECES to PIECES."""
    near = F.floor(value / (1 + F.abs(value)) * PIECES)
    return F.when(value == float("inf"), PIECES).when(value == float("-inf"), -PIECES).otherwise(near).cast("long")


def running_totals(rows: DataFrame, by: list[str], value: str, sums: list[str], piece: Column | None = None) -> DataFrame:
    """Rows with ``before_<s>`` for each column of sums: its total over the rows of
    the same group with a smaller value. Values must be distinct within a group;
    ``piece`` may replace the ranges and must not fall as the value rises.
    """
    staged = rows.withColumn("_piece", value_piece(F.col(value)) if piece is None else piece)
    keys = [*by, "_piece"]
    earlier = Window.partitionBy(*by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    per_piece = staged.groupBy(*keys).agg(*[F.sum(s).alias(f"_{s}") for s in sums])
    offsets = per_piece.select(*keys, *[F.coalesce(F.sum(f"_{s}").over(earlier), F.lit(0)).alias(f"_{s}") for s in sums])
    within = staged.select("*", *[F.coalesce(F.sum(s).over(inside), F.lit(0)).alias(f"before_{s}") for s in sums])
    out = within.join(offsets, keys)
    return out.withColumns({f"before_{s}": F.col(f"before_{s}") + F.col(f"_{s}") for s in sums}).drop("_piece", *[f"_{s}" for s in sums])
