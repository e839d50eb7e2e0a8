"""Classification metrics from one confusion aggregate.

All metrics of a group derive from its confusion counts ``(actual, predicted,
n)``: one shuffle of at most classes^2 rows per group feeds the per-class,
macro and weighted metrics and the report, so the scored rows are scanned once
however many metrics are asked for. A group's classes are the union of its
actual and predicted values; a zero denominator gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cultivar.functions.joins import lookup
from cultivar.sources.tables import distinct_scores

MODEL_KEYS = ["model_name", "model_version"]


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def labelled_scores(scored_rows: DataFrame) -> DataFrame:
    """Distinct score_ids with both a prediction and an actual."""
    return distinct_scores(scored_rows).filter(F.col("prediction").isNotNull() & F.col("actual").isNotNull())


def confusion_counts(df: DataFrame, by: list[str], actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """Observed cells ``(by, actual, predicted, n)``; partial counts combine map-side."""
    return (
        df.filter(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
        .groupBy(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_stats_from_confusion(conf: DataFrame, by: list[str]) -> DataFrame:
    """Per group and class of K: support, tp, fp, fn, precision, recall, f1."""
    sides = conf.select(
        *by,
        F.explode(
            F.array(
                F.struct(
                    F.col("actual").alias("label"),
                    F.col("n").alias("sup"),
                    F.lit(0).cast("long").alias("pred"),
                    F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).cast("long").alias("tp"),
                ),
                F.struct(
                    F.col("predicted").alias("label"),
                    F.lit(0).cast("long").alias("sup"),
                    F.col("n").alias("pred"),
                    F.lit(0).cast("long").alias("tp"),
                ),
            )
        ).alias("s"),
    ).select(*by, "s.*")
    per = sides.groupBy(*by, "label").agg(
        F.sum("sup").alias("support"), F.sum("pred").alias("_pred"), F.sum("tp").alias("tp")
    )
    per = per.withColumn("fp", F.col("_pred") - F.col("tp")).withColumn("fn", F.col("support") - F.col("tp"))
    return per.select(
        *by,
        "label",
        "support",
        "tp",
        "fp",
        "fn",
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )


def summary_from_class_stats(stats: DataFrame, by: list[str]) -> DataFrame:
    """One aggregate per group: n, accuracy, class count, macro and weighted metrics."""
    n = F.sum("support")
    return stats.groupBy(*by).agg(
        n.alias("n"),
        (F.sum("tp") / n).alias("accuracy"),
        F.count(F.lit(1)).cast("int").alias("n_classes"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("precision") * F.col("support")) / n).alias("precision_weighted"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("recall_weighted"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("f1_weighted"),
    )


def macro_from_class_stats(stats: DataFrame, by: list[str]) -> DataFrame:
    return summary_from_class_stats(stats, by).select(*by, "n_classes", "precision_macro", "recall_macro", "f1_macro")


def weighted_from_class_stats(stats: DataFrame, by: list[str]) -> DataFrame:
    return summary_from_class_stats(stats, by).select(*by, "n", "accuracy", "precision_weighted", "recall_weighted", "f1_weighted")


def evaluate(df: DataFrame, by: list[str], actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """One row per group: n, accuracy, macro and weighted precision, recall and F1."""
    keys = list(by) or ["_all"]
    src = df if by else df.withColumn("_all", F.lit(0))
    stats = class_stats_from_confusion(confusion_counts(src, keys, actual, predicted), keys)
    out = summary_from_class_stats(stats, keys)
    return out if by else out.drop("_all")


# ---------------------------------------------------------------- prediction-log queries


def confusion_matrix(scored_rows: DataFrame) -> DataFrame:
    """Counts of actual against predicted per model version, zero cells included."""
    by = MODEL_KEYS
    conf = confusion_counts(labelled_scores(scored_rows), by)
    classes = conf.select(*by, F.explode(F.array("actual", "predicted")).alias("k")).distinct()
    grid = classes.alias("a").join(classes.alias("p"), by, "inner").select(
        *by, F.col("a.k").alias("actual"), F.col("p.k").alias("predicted")
    )
    out = grid.join(conf, by + ["actual", "predicted"], "left")
    return out.select(*by, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def accuracy_by_model(scored_rows: DataFrame) -> DataFrame:
    df = labelled_scores(scored_rows)
    out = df.groupBy(*MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("actual")).alias("n_correct")
    )
    return out.withColumn("accuracy", F.col("n_correct") / F.col("n"))


def metrics_per_class(scored_rows: DataFrame) -> DataFrame:
    conf = confusion_counts(labelled_scores(scored_rows), MODEL_KEYS)
    return class_stats_from_confusion(conf, MODEL_KEYS)


def metrics_macro(scored_rows: DataFrame) -> DataFrame:
    return macro_from_class_stats(metrics_per_class(scored_rows), MODEL_KEYS)


def metrics_weighted(scored_rows: DataFrame) -> DataFrame:
    return weighted_from_class_stats(metrics_per_class(scored_rows), MODEL_KEYS)


def classification_report_from_stats(stats: DataFrame, by: list[str], class_names: DataFrame) -> DataFrame:
    """Class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows per group.

    Group totals come from a window over the (tiny) per-class table, and each
    group's first class row also emits the three summary rows, so the scored
    rows are aggregated once for the whole report.
    """
    names = lookup(class_names.select("label", "class_name").dropDuplicates(["label"]))
    w = Window.partitionBy(*by)
    n = F.sum("support").over(w)
    tot = stats.select(
        *by, "label", "precision", "recall", "f1", "support",
        n.alias("_n"),
        (F.sum("tp").over(w) / n).alias("_acc"),
        F.avg("precision").over(w).alias("_pm"), F.avg("recall").over(w).alias("_rm"), F.avg("f1").over(w).alias("_fm"),
        (F.sum(F.col("precision") * F.col("support")).over(w) / n).alias("_pw"),
        (F.sum(F.col("recall") * F.col("support")).over(w) / n).alias("_rw"),
        (F.sum(F.col("f1") * F.col("support")).over(w) / n).alias("_fw"),
        F.row_number().over(w.orderBy("label")).alias("_rn"),
    ).join(names, "label", "left")

    def row(name, p, r, f, sup):
        return F.struct(name.alias("row"), p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                        f.cast("double").alias("f1"), sup.cast("long").alias("support"))

    own = row(F.coalesce("class_name", F.col("label").cast("string")), F.col("precision"), F.col("recall"), F.col("f1"), F.col("support"))
    summary = F.array(
        row(F.lit("accuracy"), F.lit(None), F.lit(None), F.col("_acc"), F.col("_n")),
        row(F.lit("macro avg"), F.col("_pm"), F.col("_rm"), F.col("_fm"), F.col("_n")),
        row(F.lit("weighted avg"), F.col("_pw"), F.col("_rw"), F.col("_fw"), F.col("_n")),
    )
    rows = F.when(F.col("_rn") == 1, F.concat(F.array(own), summary)).otherwise(F.array(own))
    return tot.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def classification_report(scored_rows: DataFrame, class_names: DataFrame) -> DataFrame:
    return classification_report_from_stats(metrics_per_class(scored_rows), MODEL_KEYS, class_names)


def prediction_distribution(scored_rows: DataFrame) -> DataFrame:
    """Count and percent per predicted class within each scored batch."""
    keys = MODEL_KEYS + ["batch_id"]
    df = distinct_scores(scored_rows).filter(F.col("prediction").isNotNull())
    per = df.groupBy(*keys, "prediction").agg(F.count(F.lit(1)).alias("n"))
    size = per.groupBy(*keys).agg(F.sum("n").alias("batch_size"))
    out = per.join(size, keys, "inner")
    return out.withColumn("pct", 100.0 * F.col("n") / F.col("batch_size")).select(
        *keys, "prediction", "n", "batch_size", "pct"
    )


def _has_probabilities() -> Column:
    return F.col("probabilities").isNotNull() & (F.size("probabilities") > 0)


def confidence_summary(scored_rows: DataFrame) -> DataFrame:
    df = distinct_scores(scored_rows).filter(_has_probabilities())
    return df.groupBy(*MODEL_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.array_max("probabilities")).alias("mean_confidence")
    )


def top_label(probabilities: Column) -> Column:
    """0-based index of the largest probability, the smallest index on ties."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def score_proba(scored_rows: DataFrame, class_names: DataFrame) -> DataFrame:
    df = distinct_scores(scored_rows).filter(_has_probabilities())
    df = df.select(
        "score_id", "model_name", top_label(F.col("probabilities")).alias("top_label"),
        F.array_max("probabilities").alias("confidence"),
    )
    names = lookup(class_names.select(F.col("label").alias("top_label"), F.col("class_name").alias("predicted_class")))
    return df.join(names, "top_label", "left").select("score_id", "model_name", "top_label", "predicted_class", "confidence")


def decode_labels(scored_rows: DataFrame, class_names: DataFrame) -> DataFrame:
    df = distinct_scores(scored_rows).select("score_id", "prediction", "actual")
    names = class_names.select("label", "class_name")
    pred = lookup(names.select(F.col("label").alias("prediction"), F.col("class_name").alias("predicted_class")))
    act = lookup(names.select(F.col("label").alias("actual"), F.col("class_name").alias("actual_class")))
    out = df.join(pred, "prediction", "left").join(act, "actual", "left")
    return out.select("score_id", "prediction", "predicted_class", "actual", "actual_class")


def attach_labels(scored_rows: DataFrame, specimens: DataFrame) -> DataFrame:
    """Pair each logged prediction with its specimen's label, joined on row_id."""
    df = distinct_scores(scored_rows).select("score_id", "row_id", "prediction")
    labels = specimens.dropDuplicates(["row_id"]).select("row_id", "label")
    out = df.join(labels, "row_id", "left")
    return out.select("score_id", "row_id", "prediction", "label", (F.col("prediction") == F.col("label")).alias("correct"))
