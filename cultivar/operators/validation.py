"""Champion/challenger validation: paired metrics, McNemar's test, a recommendation.

Both versions' rows are paired on (batch_id, row_id). The pairs collapse to a
table of at most classes^3 cells ``(actual, champion, challenger, n)``, which
feeds both metric sets, the 2x2 test and the decision without a second pass.
Cells may be those of many comparisons, told apart by the columns ``by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cultivar.functions.stats import chi2_sf_1df
from cultivar.operators.evaluation import class_stats_from_confusion, weighted_from_class_stats
from cultivar.sources.tables import distinct_scores

AB_METRICS = ["accuracy", "precision_weighted", "recall_weighted", "f1_weighted"]


def paired_cells(scored_rows: DataFrame, model_name: str, champion_version: str, challenger_version: str) -> DataFrame:
    """Counts per (actual, champion prediction, challenger prediction) over the pairs."""
    # Repeated rows are equal, so rows of other models can go before the repeats do.
    rows = distinct_scores(scored_rows.filter(
        (F.col("model_name") == model_name)
        & F.col("model_version").isin(champion_version, challenger_version)
        & F.col("prediction").isNotNull()
        & F.col("actual").isNotNull()
    ).select("score_id", "model_version", "batch_id", "row_id", "prediction", "actual"))
    # The smallest score_id of a version per (batch_id, row_id) counts.
    first = rows.groupBy("model_version", "batch_id", "row_id").agg(
        F.min(F.struct("score_id", "prediction", "actual")).alias("s")
    )
    champ = first.filter(F.col("model_version") == champion_version).select(
        "batch_id", "row_id", F.col("s.prediction").alias("champion"), F.col("s.actual").alias("actual")
    )
    chall = first.filter(F.col("model_version") == challenger_version).select(
        "batch_id", "row_id", F.col("s.prediction").alias("challenger"), F.col("s.actual").alias("actual_c")
    )
    pairs = champ.join(chall, ["batch_id", "row_id"], "inner")
    return pairs.groupBy("actual", "champion", "challenger").agg(F.count(F.lit(1)).alias("n"))


def _side_metrics(cells: DataFrame, side: str, by: list[str]) -> DataFrame:
    keys = [*by, "side"]
    conf = cells.groupBy(*by, F.lit(side).alias("side"), "actual", F.col(side).alias("predicted")).agg(F.sum("n").alias("n"))
    return weighted_from_class_stats(class_stats_from_confusion(conf, keys), keys)


def _winner(ch: Column, cl: Column) -> Column:
    a, b = F.round(ch, 9), F.round(cl, 9)
    return F.when(b > a, "Challenger").when(b < a, "Champion").otherwise("Tie")


def ab_compare_from_cells(cells: DataFrame, by: list[str] = ()) -> DataFrame:
    both = _side_metrics(cells, "champion", by).unionByName(_side_metrics(cells, "challenger", by))
    long = both.unpivot([*by, "side"], AB_METRICS, "metric", "value")
    wide = long.groupBy(*by, "metric").pivot("side", ["champion", "challenger"]).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(m) for m in AB_METRICS]), F.col("metric"))
    diff = F.col("challenger") - F.col("champion")
    return wide.select(
        *by, "metric", "champion", "challenger", diff.alias("difference"),
        F.when(F.col("champion") == 0, F.lit(0.0)).otherwise(100.0 * diff / F.col("champion")).alias("pct_change"),
        _winner(F.col("champion"), F.col("challenger")).alias("winner"),
    ).orderBy(*by, order)


def ab_compare(scored_rows: DataFrame, model_name: str, champion_version: str, challenger_version: str) -> DataFrame:
    return ab_compare_from_cells(paired_cells(scored_rows, model_name, champion_version, challenger_version))


def mcnemar_from_cells(cells: DataFrame, confidence: float = 0.95, by: list[str] = ()) -> DataFrame:
    ok_a = F.col("champion") == F.col("actual")
    ok_b = F.col("challenger") == F.col("actual")
    t = cells.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_pairs"),
        F.coalesce(F.sum(F.when(ok_a & ok_b, F.col("n"))), F.lit(0)).alias("both_right"),
        F.coalesce(F.sum(F.when(ok_a & ~ok_b, F.col("n"))), F.lit(0)).alias("b"),
        F.coalesce(F.sum(F.when(~ok_a & ok_b, F.col("n"))), F.lit(0)).alias("c"),
        F.coalesce(F.sum(F.when(~ok_a & ~ok_b, F.col("n"))), F.lit(0)).alias("both_wrong"),
    )
    bc = F.col("b") + F.col("c")
    chi2 = F.when(bc == 0, F.lit(0.0)).otherwise(F.pow(F.abs(F.col("b") - F.col("c")) - 1, 2) / bc)
    t = t.withColumn("chi2", chi2)
    p = F.when(bc == 0, F.lit(1.0)).otherwise(chi2_sf_1df(F.col("chi2")))
    t = t.withColumn("p_value", p)
    return t.select(
        *by, *[F.col(c).cast("long").alias(c) for c in ["n_pairs", "both_right", "b", "c", "both_wrong"]],
        "chi2", "p_value", (F.col("p_value") < F.lit(1.0 - confidence)).alias("significant"),
    )


def mcnemar_test(
    scored_rows: DataFrame, model_name: str, champion_version: str, challenger_version: str, confidence: float = 0.95
) -> DataFrame:
    return mcnemar_from_cells(paired_cells(scored_rows, model_name, champion_version, challenger_version), confidence)


def decision_from(compare: DataFrame, test: DataFrame, by: list[str] = ()) -> DataFrame:
    """One row per comparison, combining the four-metric comparison and the test.

    Both inputs are stacked by column name and folded in one aggregate, so no
    join is needed: test fields come from the test row, accuracies and wins
    from the comparison rows.
    """
    stacked = test.unionByName(compare, allowMissingColumns=True)
    have = set(stacked.columns)

    def col(name: str, kind: str) -> Column:
        return F.col(name) if name in have else F.lit(None).cast(kind)

    is_acc = F.col("metric") == "accuracy"
    won = stacked.groupBy(*by).agg(
        *[F.max(col(c, "long")).alias(c) for c in ["n_pairs", "both_right", "b", "c", "both_wrong"]],
        *[F.max(col(c, "double")).alias(c) for c in ["chi2", "p_value"]],
        F.coalesce(F.max("significant"), F.lit(False)).alias("significant"),
        F.max(F.when(is_acc, col("champion", "double"))).alias("champion_accuracy"),
        F.max(F.when(is_acc, col("challenger", "double"))).alias("challenger_accuracy"),
        F.count_if(F.col("winner") == "Challenger").cast("int").alias("metrics_won"),
        F.lit(len(AB_METRICS)).cast("int").alias("metrics_total"),
        F.coalesce(F.max(F.when(is_acc, F.col("winner") == "Challenger")), F.lit(False)).alias("accuracy_rose"),
    )
    share = F.col("metrics_won") / F.col("metrics_total")
    rec = (
        F.when(~F.col("significant"), "no_clear_winner")
        .when((share >= 0.75) & F.col("accuracy_rose"), "promote")
        .when(share >= 0.5, "consider")
        .otherwise("keep_champion")
    )
    return won.withColumn("recommendation", rec).withColumn("promote", F.col("recommendation") == "promote")


def recommendation_from(compare: DataFrame, test: DataFrame) -> DataFrame:
    return decision_from(compare, test).select(
        "metrics_won", "metrics_total", "accuracy_rose", "significant", "recommendation", "promote"
    )


def ab_recommendation(
    scored_rows: DataFrame, model_name: str, champion_version: str, challenger_version: str, confidence: float = 0.95
) -> DataFrame:
    cells = paired_cells(scored_rows, model_name, champion_version, challenger_version).cache()
    return recommendation_from(ab_compare_from_cells(cells), mcnemar_from_cells(cells, confidence))


def shadow_pair(scored_rows: DataFrame) -> tuple[str, str, str] | None:
    """A (model, older version, newer version) that scored the same batches, for
    examples and jobs; the pair with the most shared (batch_id, row_id) wins."""
    rows = scored_rows.filter(F.col("prediction").isNotNull() & F.col("actual").isNotNull())
    versions = rows.groupBy("model_name", "batch_id", "row_id").agg(F.array_sort(F.collect_set("model_version")).alias("v")).filter(F.size("v") > 1)
    # Few versions score one row of a batch, so few pairs come of each.
    pair = F.flatten(F.transform("v", lambda a, i: F.transform(F.slice("v", i + 2, F.size("v")), lambda b: F.struct(a.alias("v1"), b.alias("v2")))))
    pairs = versions.select("model_name", F.explode(pair).alias("p")).groupBy("model_name", "p.v1", "p.v2").agg(F.count(F.lit(1)).alias("n"))
    top = pairs.orderBy(F.desc("n"), "model_name", "v1", "v2").first()
    return None if top is None else (top["model_name"], top["v1"], top["v2"])


def by_age(a: str, b: str) -> tuple[str, str]:
    """Two versions, the numerically smaller first and stage names last."""
    return tuple(sorted((a, b), key=lambda v: (0, int(v), v) if v.isdigit() else (1, 0, v)))
