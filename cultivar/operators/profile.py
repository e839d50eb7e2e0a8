"""Profiling of the labelled table: counts, moments, quartiles, classes, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cultivar.functions.joins import lookup
from cultivar.functions.quantiles import exact_quantiles
from cultivar.sources.tables import FEATURES, SCHEMAS, check_schema, distinct_scores, distinct_specimens

LABELLED_COLUMNS = ["row_id", *FEATURES, "label"]


def scan_labeled_with_report(specimens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The labelled table, one row per row_id, and a one-row report of repeats dropped."""
    check_schema(specimens, SCHEMAS["specimens"], "specimens")
    rows = distinct_specimens(specimens.select(*LABELLED_COLUMNS))
    report = specimens.agg(
        F.count(F.lit(1)).alias("n_input"), F.count_distinct("row_id").alias("n_rows")
    ).withColumn("n_repeated_dropped", F.col("n_input") - F.col("n_rows"))
    return rows, report


def scan_labeled(specimens: DataFrame) -> DataFrame:
    return scan_labeled_with_report(specimens)[0]


def feature_long(rows: DataFrame, features: list[str] = FEATURES, extra: list[str] | None = None) -> DataFrame:
    """Unpivot features to ``(extra..., feature, value)`` rows."""
    extra = list(extra or [])
    return rows.unpivot(extra, features, "feature", "value") if extra else rows.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("s")
    ).select("s.*")


def dataset_profile(specimens: DataFrame) -> DataFrame:
    rows = distinct_specimens(specimens).select("row_id", *FEATURES, "label").cache()
    counts = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("label").alias("n_classes"))
    long = feature_long(rows, FEATURES, ["row_id"])
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, ["feature"], "value", [0.25, 0.5, 0.75])
    wide = qs.groupBy("feature").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("quantile"))
    wide = wide.select("feature", *[F.col(f"`{q}`").alias(n) for q, n in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]])
    names = rows.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    out = names.join(stats, "feature", "left").join(wide, "feature", "left")
    c = counts.first()
    return out.select(
        "feature",
        F.lit(c["n_rows"]).cast("long").alias("n_rows"),
        F.lit(len(FEATURES)).cast("int").alias("n_features"),
        F.lit(c["n_classes"]).cast("long").alias("n_classes"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def class_distribution(specimens: DataFrame) -> DataFrame:
    """Rows per label, overall (dataset NULL) and per dataset, with percentages."""
    rows = distinct_specimens(specimens).select("row_id", "dataset", "label")
    per = rows.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("n"))
    per = per.cache()
    overall = per.groupBy("label").agg(F.sum("n").alias("n")).select(F.lit(None).cast("string").alias("dataset"), "label", "n")
    both = per.select("dataset", "label", "n").unionByName(overall)
    totals = per.groupBy("dataset").agg(F.sum("n").alias("_t")).unionByName(
        per.agg(F.sum("n").alias("_t")).select(F.lit(None).cast("string").alias("dataset"), "_t")
    )
    out = both.join(totals, both["dataset"].eqNullSafe(totals["dataset"]), "inner").select(
        both["dataset"], "label", F.col("n").cast("long").alias("n"), (100.0 * F.col("n") / F.col("_t")).alias("pct")
    )
    return out


def class_feature_profile(specimens: DataFrame, class_names: DataFrame) -> DataFrame:
    rows = distinct_specimens(specimens).filter(F.col("label").isNotNull()).select("label", *FEATURES)
    long = rows.unpivot(["label"], FEATURES, "feature", "value")
    stats = long.groupBy("label", "feature").agg(
        F.count("value").alias("count"),
        F.bround(F.avg("value"), 1).alias("mean"),
        F.bround(F.min("value"), 1).alias("min"),
        F.bround(F.max("value"), 1).alias("max"),
    )
    names = lookup(class_names.select("label", "class_name"))
    return stats.join(names, "label", "left").select("label", "class_name", "feature", "count", "mean", "min", "max")


def missing_count(specimens: DataFrame) -> DataFrame:
    """NULL and NaN cells per feature and label column, and a 'total' row."""
    rows = specimens.dropDuplicates(["row_id"])
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in FEATURES:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.isnan(c)).alias(f"{c}__nan"))
    aggs.append(F.count_if(F.col("label").isNull()).alias("label__null"))
    one = rows.agg(*aggs)
    cols = FEATURES + ["label"]
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__null").cast("long").alias("n_null"),
            (F.col(f"{c}__nan") if c != "label" else F.lit(0)).cast("long").alias("n_nan"),
        )
        for c in cols
    ]
    tot_null = sum((F.col(f"{c}__null") for c in cols), F.lit(0))
    tot_nan = sum((F.col(f"{c}__nan") for c in FEATURES), F.lit(0))
    entries.append(F.struct(F.lit("total").alias("column"), tot_null.cast("long").alias("n_null"), tot_nan.cast("long").alias("n_nan")))
    out = one.select("n_rows", F.explode(F.array(*entries)).alias("e")).select("e.*", "n_rows")
    return out.select("column", "n_null", "n_nan", (F.col("n_null") + F.col("n_nan")).alias("n_missing"), F.col("n_rows").cast("long"))


def _clean_species():
    return F.lower(F.regexp_replace(F.col("species"), r"^[ \t]+|[ \t]+$", ""))


def encode_labels_with_rows(specimens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The code table and the specimen rows with their ``code`` added."""
    rows = specimens.dropDuplicates(["row_id"]).filter(F.col("species").isNotNull())
    rows = rows.withColumn("class_name", _clean_species())
    names = rows.groupBy("class_name").agg(F.count(F.lit(1)).alias("n_rows"))
    # The code table has one row per distinct class name, so ranking it in one
    # window is bounded by the class count.
    codes = names.withColumn("code", (F.rank().over(Window.orderBy(F.col("class_name").cast("binary"))) - 1).cast("int"))
    codes = codes.select("class_name", "code", F.col("n_rows").cast("long"))
    coded = rows.join(lookup(codes.select("class_name", "code")), "class_name", "inner")
    return codes, coded


def encode_labels(specimens: DataFrame) -> DataFrame:
    return encode_labels_with_rows(specimens)[0]


def approx_feature_quantiles(
    specimens: DataFrame,
    qs: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
    rel_error: float = 0.01,
) -> DataFrame:
    """Approximate percentiles per feature from a bounded sketch per feature.

    ``percentile_approx`` with accuracy ``1/rel_error`` guarantees a rank error
    of at most ``rel_error * count`` and returns values present in the data.
    """
    rows = distinct_specimens(specimens).select(*FEATURES)
    long = feature_long(rows).filter(F.col("value").isNotNull())
    accuracy = int(max(1, round(1.0 / rel_error)))
    agg = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.percentile_approx("value", list(qs), accuracy * 10).alias("_vals"),
    )
    names = rows.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    full = names.join(agg, "feature", "left")
    out = full.select(
        "feature", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.posexplode(F.array(*[F.lit(float(q)) for q in qs])).alias("_i", "q"), "_vals",
    )
    return out.select("feature", "q", F.element_at("_vals", F.col("_i") + 1).alias("value"), "count")


def distinct_rows_scored(scored_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact distinct score_ids and a HyperLogLog++ estimate of distinct row_ids per model.

    ``rsd`` 0.02 puts about 95% of estimates within 4% and practically all
    within 10%; the sketch is merged map-side, so a hot model costs no more.
    """
    rows = distinct_scores(scored_rows)
    out = rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_scores"), F.approx_count_distinct("row_id", rsd).alias("n_rows_approx")
    )
    return out.select(
        "model_name", "n_scores",
        F.least(F.greatest(F.col("n_rows_approx"), F.lit(1)), F.floor(F.col("n_scores") * 1.10)).cast("long").alias("n_rows_approx"),
    )
