"""Calibrated confidence: how often predictions of a given confidence are right.

The calibration of a model version is the non-decreasing step function of
confidence closest to its outcomes. It comes from pooling neighbouring steps for
as long as a lower one is right more often. Pooled steps of neighbouring ranges
can be pooled again with the same end result. So the log is sorted in many ranges,
each range is pooled by itself, and only the few steps left of a version meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultivar.functions.joins import lookup

VERSION = ["model_name", "model_version"]
STEP = ["confidence_from", "confidence_to", "n_rows", "n_correct"]
STEPS_SCHEMA = "model_name string, model_version string, confidence_from double, confidence_to double, n_rows bigint, n_correct bigint"
# Equal parts of the range 0 to 1 by which rows find their step.
CELLS = 1024


def add_step(steps: list[list], step: tuple) -> None:
    """Put a step on top of those below it, pooled with each that is right as often or more."""
    low, high, n, correct = step
    while steps and steps[-1][3] * n >= correct * steps[-1][2]:
        below = steps.pop()
        low, n, correct = below[0], n + below[2], correct + below[3]
    steps.append([low, high, n, correct])


def pool_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pool steps that arrive sorted by version and confidence."""
    version, steps = None, []
    table = lambda: pd.DataFrame([[*version, *s] for s in steps], columns=[*VERSION, *STEP])
    for batch in batches:
        for name, own, *step in batch[[*VERSION, *STEP]].itertuples(index=False, name=None):
            if (name, own) != version:
                if steps:
                    yield table()
                version, steps = (name, own), []
            add_step(steps, tuple(step[:2]) + (int(step[2]), int(step[3])))
    if steps:
        yield table()


def confidence(probabilities: Column) -> Column:
    """The largest probability that is a number."""
    return F.array_max(F.filter(probabilities, lambda p: p.isNotNull() & ~F.isnan(p)))


def calibration(scored: DataFrame) -> DataFrame:
    """The steps of each model version, from distinct rows with a column confidence."""
    labelled = scored.filter("confidence is not null and prediction is not null and actual is not null")
    counts = labelled.groupBy(*VERSION, "confidence").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("prediction") == F.col("actual")).alias("n_correct"))
    values = counts.select(*VERSION, F.col("confidence").alias("confidence_from"), F.col("confidence").alias("confidence_to"), "n_rows", "n_correct")
    order = [*VERSION, "confidence_from"]
    ranges = values.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pool_sorted, STEPS_SCHEMA)
    steps = ranges.repartition(*VERSION).sortWithinPartitions(*order).mapInPandas(pool_sorted, STEPS_SCHEMA)
    return steps.withColumn("calibrated", F.col("n_correct") / F.col("n_rows"))


def calibrate(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Rows with a column calibrated_confidence.

    Between two steps it rises in a straight line; below the first and above the
    last it stays level; a version without steps gets NULL.
    """
    cell = lambda value: F.floor(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * CELLS)
    per_version = "partition by model_name, model_version order by confidence_from"
    spans = steps.select(
        F.col("model_name").alias("_model"), F.col("model_version").alias("_version"), F.col("confidence_to").alias("_to"), F.col("calibrated").alias("_value"),
        F.expr(f"if(row_number() over ({per_version}) = 1, double('-infinity'), confidence_from)").alias("_from"),
        F.expr(f"lead(confidence_from) over ({per_version})").alias("_next"), F.expr(f"lead(calibrated) over ({per_version})").alias("_next_value"),
    )
    spans = spans.withColumn("_cell", F.explode(F.sequence(cell(F.col("_from")), cell(F.coalesce("_next", F.lit(1.0))))))
    value = F.col("confidence")
    here = (F.col("model_name") == F.col("_model")) & (F.col("model_version") == F.col("_version")) & (cell(value) == F.col("_cell"))
    here &= (value >= F.col("_from")) & (F.col("_next").isNull() | (value < F.col("_next")))
    part = (value - F.col("_to")) / (F.col("_next") - F.col("_to"))
    risen = F.when((value > F.col("_to")) & F.col("_next").isNotNull(), F.col("_value") + part * (F.col("_next_value") - F.col("_value"))).otherwise(F.col("_value"))
    return scored.join(lookup(spans), here, "left").select(*[scored[c] for c in scored.columns], risen.alias("calibrated_confidence"))
