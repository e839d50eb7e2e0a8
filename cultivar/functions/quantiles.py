"""Exact, linearly interpolated quantiles without gathering a group in one task.

Equal values are counted first. Running totals of the counts then tell which
positions of the sorted group each distinct value takes, and the values at the
wanted positions are picked in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultivar.functions.running import running_totals


def exact_quantiles(df: DataFrame, by: list[str], value: str, qs: list[float]) -> DataFrame:
    """One row per group and q: ``q``, ``quantile`` and ``count`` of non-NULL values.

    Quantile q is the value at position q*(m-1) of the sorted values,
    interpolated between neighbours; a group with no values gives no row.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*by).agg(F.sum("_n").alias("count"))
    placed = running_totals(counts, by, "_v", ["_n"]).join(sizes, by)
    picks = []
    for q in qs:
        at = F.lit(float(q)) * (F.col("count") - 1)
        low = F.floor(at)
        holds = lambda place: (F.col("before__n") <= place) & (place < F.col("before__n") + F.col("_n"))
        picks.append(F.struct(
            F.lit(float(q)).alias("q"), F.max(at - low).alias("part"), F.max(F.when(holds(low), F.col("_v"))).alias("low"),
            F.max(F.when(holds(F.least(low + 1, F.col("count") - 1)), F.col("_v"))).alias("high"),
        ))
    found = placed.groupBy(*by, "count").agg(F.array(*picks).alias("_q")).select(*by, "count", F.explode("_q").alias("_q"))
    return found.select(*by, "_q.q", (F.col("_q.low") + F.col("_q.part") * (F.col("_q.high") - F.col("_q.low"))).alias("quantile"), "count")
