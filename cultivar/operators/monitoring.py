"""Monitoring: batches into log rows, look-back history, trends and degradation.

Log rows are keyed by model. They are ranked within a day first, and days are put
together from a few rows or sums each, so a busy model's log is never in one task.
Time is an explicit ``as_of`` instead of the wall clock, so reruns give the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultivar.sources.tables import distinct_scores

AS_OF = "2026-07-01 00:00:00"
METRICS = ("accuracy", "precision", "recall", "f1_score")
BATCH_KEYS = ["model_name", "model_version", "batch_id"]


def batch_cells(scored_rows: DataFrame) -> DataFrame:
    """Counts per batch and (actual, prediction) cell, NULLs included, with the
    batch's latest score time: the one aggregate every monitoring row needs."""
    rows = distinct_scores(scored_rows)
    return rows.groupBy(*BATCH_KEYS, "actual", "prediction").agg(
        F.count(F.lit(1)).alias("n"), F.max("scored_at").alias("last_scored_at")
    )


def rows_from_cells(cells: DataFrame) -> DataFrame:
    """Monitoring rows from batch cells in one linear chain of aggregates.

    Every cell carries its batch's size and latest time (a window over the
    small cell table); labelled cells split into per-class contributions,
    unlabelled cells into one class-less row so their batch is kept; per-class
    sums then give the support-weighted metrics of each batch.
    """
    wb = Window.partitionBy(*BATCH_KEYS)
    c = cells.select(
        *BATCH_KEYS, "actual", "prediction", "n",
        F.sum("n").over(wb).alias("_size"), F.max("last_scored_at").over(wb).alias("_last"),
    )
    labelled = F.col("actual").isNotNull() & F.col("prediction").isNotNull()
    zero = F.lit(0).cast("long")
    parts = F.when(
        labelled,
        F.array(
            F.struct(F.col("actual").alias("k"), F.col("n").alias("sup"), zero.alias("pred"),
                     F.when(F.col("actual") == F.col("prediction"), F.col("n")).otherwise(zero).alias("tp")),
            F.struct(F.col("prediction").alias("k"), zero.alias("sup"), F.col("n").alias("pred"), zero.alias("tp")),
        ),
    ).otherwise(F.array(F.struct(F.lit(None).cast("int").alias("k"), zero.alias("sup"), zero.alias("pred"), zero.alias("tp"))))
    ex = c.select(*BATCH_KEYS, "_size", "_last", F.explode(parts).alias("p")).select(*BATCH_KEYS, "_size", "_last", "p.*")
    per = ex.groupBy(*BATCH_KEYS, "k").agg(
        F.max("_size").alias("_size"), F.max("_last").alias("_last"),
        F.sum("sup").alias("support"), F.sum("pred").alias("_pred"), F.sum("tp").alias("tp"),
    )
    tp, fp, fn = F.col("tp"), F.col("_pred") - F.col("tp"), F.col("support") - F.col("tp")

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    per = per.select(
        *BATCH_KEYS, "k", "_size", "_last", "support", "tp",
        ratio(tp, tp + fp).alias("p"), ratio(tp, tp + fn).alias("r"), ratio(2 * tp, 2 * tp + fp + fn).alias("f"),
    )
    is_class = F.col("k").isNotNull()
    n = F.sum(F.when(is_class, F.col("support")))
    out = per.groupBy(*BATCH_KEYS).agg(
        F.max("_last").alias("logged_at"), F.max("_size").alias("batch_size"),
        F.count_if(is_class).alias("_k"), n.alias("_n"),
        (F.sum(F.when(is_class, F.col("tp"))) / n).alias("accuracy"),
        (F.sum(F.when(is_class, F.col("p") * F.col("support"))) / n).alias("precision"),
        (F.sum(F.when(is_class, F.col("r") * F.col("support"))) / n).alias("recall"),
        (F.sum(F.when(is_class, F.col("f") * F.col("support"))) / n).alias("f1_score"),
    )
    has = F.col("_k") > 0
    return out.select(
        "logged_at", "model_name", F.col("model_version").alias("version"), "batch_id",
        F.col("batch_size").cast("long"), has.alias("has_labels"),
        *[F.when(has, F.col(m)).alias(m) for m in METRICS],
    )


def track_batches(scored_rows: DataFrame) -> DataFrame:
    """One monitoring row per (model_name, model_version, batch_id)."""
    return rows_from_cells(batch_cells(scored_rows))


def append_monitor_log(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bag union by column name; columns absent on one side become NULL."""
    return log.unionByName(new_rows, allowMissingColumns=True)


def in_window(log: DataFrame, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    end = F.to_timestamp(F.lit(as_of))
    start = end - F.make_dt_interval(F.lit(days))
    return log.filter((F.col("logged_at") >= start) & (F.col("logged_at") <= end))


def performance_history(
    monitor_log: DataFrame, model_name: str, version: str | None = None, as_of: str = AS_OF, days: int = 30
) -> DataFrame:
    log = monitor_log.filter(F.col("model_name") == model_name)
    if version is not None:
        log = log.filter(F.col("version") == version)
    return in_window(log.distinct(), as_of, days).orderBy("logged_at")


def _ends(rows: DataFrame, keys: list[str], w: int) -> DataFrame:
    """Rows with ``_a`` and ``_d``, their ranks by time from either end, as far as one of them is at most w."""
    ranks = {name: F.row_number().over(Window.partitionBy(*keys).orderBy(order)) for name, order in (("_a", F.asc("logged_at")), ("_d", F.desc("logged_at")))}
    return rows.withColumns(ranks).filter((F.col("_a") <= w) | (F.col("_d") <= w))


def degradation_from_log(
    window_log: DataFrame, metric: str = "accuracy", threshold: float = 0.05, w: int = 5, by: list[str] = ("model_name",)
) -> DataFrame:
    """Per model: mean of the first and last w labelled rows, drop and verdict."""
    labelled = F.col(metric).isNotNull()
    days = window_log.filter(labelled).select(*by, "logged_at", F.col(metric).alias("_m"), F.to_date("logged_at").alias("_day"))
    ranked = _ends(_ends(days, [*by, "_day"], w), by, w)
    means = ranked.groupBy(*by).agg(F.avg(F.when(F.col("_a") <= w, F.col("_m"))).alias("_base"), F.avg(F.when(F.col("_d") <= w, F.col("_m"))).alias("_cur"))
    sizes = window_log.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(labelled).alias("n_labelled"))
    j = sizes.join(means, list(by), "left")
    enough = (F.col("n_rows") >= 2 * w) & (F.col("n_labelled") >= 2 * w)
    base = F.when(enough, F.col("_base"))
    cur = F.when(enough, F.col("_cur"))
    drop = base - cur
    reason = (
        F.when(F.col("n_rows") < 2 * w, "insufficient_data")
        .when(F.col("n_labelled") < 2 * w, "insufficient_labelled_data")
        .when(drop > threshold, "degraded")
        .otherwise("stable")
    )
    return j.select(
        *by,
        F.col("n_rows").cast("long").alias("n_rows"),
        "n_labelled",
        base.alias("baseline"),
        cur.alias("current"),
        drop.alias("drop"),
        F.when(enough, F.when(base == 0, F.lit(0.0)).otherwise(100.0 * drop / base)).alias("pct_drop"),
        F.when(enough, drop > threshold).otherwise(F.lit(False)).alias("degraded"),
        reason.alias("reason"),
    )


def detect_degradation(
    monitor_log: DataFrame, as_of: str = AS_OF, days: int = 30, metric: str = "accuracy",
    threshold: float = 0.05, w: int = 5, version: str | None = None,
) -> DataFrame:
    log = monitor_log.distinct()
    if version is not None:
        log = log.filter(F.col("version") == version)
    return degradation_from_log(in_window(log, as_of, days), metric, threshold, w)


def performance_trend(monitor_log: DataFrame, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Least-squares line per model and metric against labelled batch index.

    A row's index is its rank within the day plus the rows of earlier days, so the
    line follows from sums per day.
    """
    keys = ["model_name", "metric"]
    log = in_window(monitor_log.distinct(), as_of, days)
    long = log.unpivot(["model_name", "logged_at"], list(METRICS), "metric", "value").filter(F.col("value").isNotNull())
    long = long.withColumn("_day", F.to_date("logged_at"))
    rank = F.row_number().over(Window.partitionBy(*keys, "_day").orderBy("logged_at")) - 1
    per_day = long.withColumn("_i", rank).groupBy(*keys, "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_v"), F.sum(F.col("_i") * F.col("value")).alias("_iv")
    )
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumns({"_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)), "n": F.sum("_n").over(Window.partitionBy(*keys))})
    middle = (F.col("n") - 1) / 2
    out = per_day.groupBy(*keys, "n").agg((F.sum("_v") / F.col("n")).alias("_mean"), F.sum(F.col("_iv") + (F.col("_before") - middle) * F.col("_v")).alias("_cov"))
    slope = F.when(F.col("n") > 1, 12 * F.col("_cov") / (F.col("n").cast("double") * (F.col("n").cast("double") * F.col("n") - 1)))
    return out.select(*keys, "n", slope.alias("slope"), (F.col("_mean") - F.coalesce(slope, F.lit(0.0)) * middle).alias("intercept"))


def window_statistics(window_log: DataFrame, metrics: dict[str, str], by: list[str]) -> DataFrame:
    """Batch and prediction totals, and mean, deviation, least and largest value of each metric (given with the name it gets)."""
    stats = []
    for metric, name in metrics.items():
        value = F.when(~F.isnan(metric), F.col(metric))
        stats += [f(value).alias(f"{name}_{end}") for end, f in (("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max))]
    return window_log.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_batches"), F.count_if("has_labels").alias("labelled_batches"), F.sum("batch_size").alias("total_predictions"),
        F.coalesce(F.sum(F.when(F.col("has_labels"), F.col("batch_size"))), F.lit(0)).alias("labelled_predictions"), *stats,
    )


def report_from_window(window_log: DataFrame, verdict: DataFrame) -> DataFrame:
    stats = window_statistics(window_log, {"accuracy": "accuracy", "f1_score": "f1"}, ["model_name"])
    return stats.join(verdict.select("model_name", "degraded", "reason"), "model_name", "left")


def version_report(monitor_log: DataFrame, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """The monitoring report per model version, with all four metrics; versions are compared as text."""
    by, win = ["model_name", "version"], in_window(monitor_log.distinct(), as_of, days)
    verdict = degradation_from_log(win, by=by)
    return window_statistics(win, {m: m for m in METRICS}, by).join(verdict.select(*by, "degraded", "reason"), by)


def monitoring_report(
    monitor_log: DataFrame, as_of: str = AS_OF, days: int = 30, metric: str = "accuracy",
    threshold: float = 0.05, w: int = 5,
) -> DataFrame:
    win = in_window(monitor_log.distinct(), as_of, days)
    return report_from_window(win, degradation_from_log(win, metric, threshold, w))
