"""Whole distributions compared: areas under ROC curves, drift of feature values and drops in accuracy.

Equal values are counted before anything is sorted, and the sorted counts are added
up in pieces, so every value counts and no task holds a model's log or a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultivar.functions.running import running_totals
from cultivar.operators.monitoring import AS_OF
from cultivar.sources.tables import FEATURES

VERSION = ["model_name", "model_version"]


def roc_auc(scored_rows: DataFrame) -> DataFrame:
    """One-vs-rest area under the ROC curve per model version and class: the share of
    pairs of a positive and a negative row in which the positive scores higher, ties
    counting one half."""
    rows = scored_rows.filter(F.col("actual").isNotNull() & F.col("probabilities").isNotNull())
    rows = rows.select("score_id", *VERSION, "actual", "probabilities").dropDuplicates(["score_id"])
    scores = rows.select(*VERSION, "actual", F.posexplode("probabilities").alias("label", "score")).filter("score is not null and not isnan(score)")
    positive = F.col("actual") == F.col("label")
    counts = scores.groupBy(*VERSION, "label", "score").agg(F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg"))
    keys = [*VERSION, "label"]
    wins = F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") / 2))
    out = running_totals(counts, keys, "score", ["neg"]).groupBy(*keys).agg(F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"), wins.alias("_wins"))
    out = out.filter("n_positive > 0 and n_negative > 0")
    return out.select(*keys, "n_positive", "n_negative", (F.col("_wins") / F.col("n_positive") / F.col("n_negative")).alias("roc_auc"))


def value_counts(rows: DataFrame, by: list[str], weight: str | None = None) -> DataFrame:
    """Rows per group, feature and present value."""
    long = rows.unpivot([*by, *([weight] if weight else [])], FEATURES, "feature", "value").filter("value is not null and not isnan(value)")
    return long.groupBy(*by, "feature", "value").agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n"))


def input_drift(scored_rows: DataFrame, specimens: DataFrame, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """How far the feature values each model scored in the last days have moved from
    those of the labelled specimens collected before.

    Per model and feature: sizes and means of both sides, and ks, the largest
    distance between their cumulative shares. Between two scored values that
    distance is largest at one end, so it is taken at and just below each of them.
    """
    end = F.to_timestamp(F.lit(as_of))
    start = end - F.make_dt_interval(F.lit(days))
    scored = scored_rows.filter(F.col("scored_at").between(start, end)).select("score_id", "model_name", "row_id").dropDuplicates(["score_id"])
    uses = scored.groupBy("model_name", "row_id").agg(F.count(F.lit(1)).alias("uses"))
    specimens = specimens.select("row_id", "collected_at", "label", *FEATURES).dropDuplicates(["row_id"])
    current = value_counts(uses.join(specimens, "row_id"), ["model_name"], "uses")
    known = specimens.filter(F.col("label").isNotNull() & (F.col("collected_at") < start))
    baseline = value_counts(known.select(*FEATURES), [])

    total = lambda rows, by, side: rows.groupBy(*by).agg(F.sum("n").alias(f"n_{side}"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias(f"mean_{side}"))
    sides = total(current, ["model_name", "feature"], "current"), total(baseline, ["feature"], "baseline")
    every = baseline.unionByName(current.select("feature", "value", F.lit(0).cast("long").alias("n")))
    steps = running_totals(every.groupBy("feature", "value").agg(F.sum("n").alias("base")), ["feature"], "value", ["base"])
    at = running_totals(current, ["model_name", "feature"], "value", ["n"]).join(steps, ["feature", "value"]).join(sides[0], ["model_name", "feature"]).join(sides[1], "feature")
    gap = lambda base, cur: F.abs(base / F.col("n_baseline") - cur / F.col("n_current"))
    below = gap(F.col("before_base"), F.col("before_n"))
    upto = gap(F.col("before_base") + F.col("base"), F.col("before_n") + F.col("n"))
    ks = at.groupBy("model_name", "feature").agg(F.max(F.greatest(below, upto)).alias("ks"))

    out = uses.select("model_name").distinct().select("model_name", F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    out = out.join(sides[1], "feature", "left").join(sides[0], ["model_name", "feature"], "left").join(ks, ["model_name", "feature"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return out.select("model_name", "feature", count("n_baseline"), count("n_current"), "mean_baseline", "mean_current", "ks")


def degradation_onset(scored_rows: DataFrame) -> DataFrame:
    """Per model, the moment since when its predictions have been worse.

    Every moment at which the model scored splits its labelled rows in two. The
    onset is where accuracy drops most, weighed by how many rows lie on both sides;
    the earliest such moment on ties, and NULL where accuracy never drops.
    """
    rows = scored_rows.filter(F.col("prediction").isNotNull() & F.col("actual").isNotNull())
    rows = rows.select("score_id", "model_name", "scored_at", (F.col("prediction") == F.col("actual")).alias("hit")).dropDuplicates(["score_id"])
    counts = rows.groupBy("model_name", "scored_at").agg(F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("hits"))
    totals = counts.groupBy("model_name").agg(F.sum("n").alias("n_rows"), F.sum("hits").alias("all_hits"))
    hour = F.floor(F.unix_seconds("scored_at") / 3600)
    at = running_totals(counts, ["model_name"], "scored_at", ["n", "hits"], hour).filter("before_n > 0").join(totals, "model_name")
    at = at.select("model_name", F.col("scored_at").alias("onset"), F.col("before_n").alias("n_before"), (F.col("n_rows") - F.col("before_n")).alias("n_after"),
                   (F.col("before_hits") / F.col("before_n")).alias("accuracy_before"), ((F.col("all_hits") - F.col("before_hits")) / (F.col("n_rows") - F.col("before_n"))).alias("accuracy_after"))
    at = at.withColumn("drop", F.col("accuracy_before") - F.col("accuracy_after"))
    weight = F.sqrt(F.col("n_before").cast("double") * F.col("n_after") / (F.col("n_before") + F.col("n_after")))
    at = at.withColumn("score", F.col("drop") * weight).filter(F.round("score", 9) > 0)
    split = F.struct(*[c for c in at.columns if c != "model_name"])
    best = at.groupBy("model_name").agg(F.max_by(split, F.struct(F.round("score", 9), -F.unix_micros("onset"))).alias("best"))
    return totals.join(best, "model_name", "left").select("model_name", "n_rows", "best.*")
