"""Imputation, scaling and ANOVA feature selection.

Statistics are one small aggregate (a row per column or per class), collected
as model-sized parameters and applied as column literals, so the apply step
is a narrow projection inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cultivar.functions.quantiles import exact_quantiles
from cultivar.operators.splits import cutoff_split_rows
from cultivar.sources.tables import FEATURES, distinct_specimens, usable_specimens

IMPUTE_STRATEGIES = ("mean", "median", "mode")
SCALE_METHODS = ("standard", "minmax")


def _labelled_rows(specimens: DataFrame) -> DataFrame:
    return distinct_specimens(specimens).select("row_id", *FEATURES, "label")


def impute_values(rows: DataFrame, strategy: str, features: list[str] = FEATURES) -> dict[str, float | None]:
    """Fill value per column: mean, interpolated median or smallest most frequent value."""
    if strategy not in IMPUTE_STRATEGIES:
        raise ValueError(f"unknown imputation strategy {strategy!r}; expected one of {IMPUTE_STRATEGIES}")
    if strategy == "mean":
        r = rows.agg(*[F.avg(c).alias(c) for c in features]).first()
        return {c: r[c] for c in features}
    long = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])).alias("s")
    ).select("s.*").filter(F.col("value").isNotNull())
    if strategy == "median":
        got = {r["feature"]: r["quantile"] for r in exact_quantiles(long, ["feature"], "value", [0.5]).collect()}
    else:
        # Counts per distinct value combine map-side; the winner per column is a
        # max over (count, -value), i.e. the most frequent, smallest on ties.
        counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("feature").agg(F.max(F.struct("n", (-F.col("value")).alias("neg"))).alias("b"))
        got = {r["feature"]: -r["b"]["neg"] for r in best.collect()}
    return {c: got.get(c) for c in features}


def apply_impute(rows: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    cols = []
    for c in rows.columns:
        if c in fills and fills[c] is not None:
            cols.append(F.coalesce(F.col(c), F.lit(float(fills[c]))).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def impute(specimens: DataFrame, strategy: str = "mean") -> DataFrame:
    rows = _labelled_rows(specimens)
    return apply_impute(rows, impute_values(rows, strategy))


def impute_mean(specimens: DataFrame) -> DataFrame:
    return impute(specimens, "mean")


def impute_median(specimens: DataFrame) -> DataFrame:
    return impute(specimens, "median")


def impute_mode(specimens: DataFrame) -> DataFrame:
    return impute(specimens, "mode")


def fit_scaler(train: DataFrame, method: str = "standard", features: list[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Per column (shift, scale): standard uses mean and population std (std 0
    scales by 1); minmax uses min and max - min (a constant column gives 0)."""
    if method not in SCALE_METHODS:
        raise ValueError(f"unknown scaling method {method!r}; expected one of {SCALE_METHODS}")
    if method == "standard":
        r = train.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features]).first()
        return {c: (r[f"m_{c}"], r[f"s_{c}"] if r[f"s_{c}"] else 1.0) for c in features}
    r = train.agg(*[F.min(c).alias(f"lo_{c}") for c in features], *[F.max(c).alias(f"hi_{c}") for c in features]).first()
    out = {}
    for c in features:
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        span = (hi - lo) if (lo is not None and hi is not None) else None
        out[c] = (lo, span if span else None)
    return out


def apply_scaler(rows: DataFrame, params: dict[str, tuple[float, float | None]]) -> DataFrame:
    cols = []
    for c in rows.columns:
        if c in params:
            shift, scale = params[c]
            if shift is None:
                cols.append(F.col(c))
            elif scale is None:
                cols.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
            else:
                cols.append(((F.col(c) - F.lit(float(shift))) / F.lit(float(scale))).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def scale(specimens: DataFrame, method: str = "standard", cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    rows = cutoff_split_rows(usable_specimens(specimens), cutoff).select("row_id", "split", *FEATURES)
    params = fit_scaler(rows.filter(F.col("split") == "train"), method)
    return apply_scaler(rows, params)


def scale_standard(specimens: DataFrame, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    return scale(specimens, "standard", cutoff)


def scale_minmax(specimens: DataFrame, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    return scale(specimens, "minmax", cutoff)


def anova_f_from_rows(rows: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One-way ANOVA F per feature from per-class count, mean and sum of squares.

    The class table is tiny; SSB and SSW follow from it without a second pass
    over the rows: SSW = sum_j (n_j - 1) var_j, SSB = sum_j n_j (mean_j - m)^2.
    """
    long = rows.select(
        "label",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])).alias("s"),
    ).select("label", "s.*")
    per = long.groupBy("feature", "label").agg(
        F.count(F.lit(1)).alias("n_j"), F.avg("value").alias("mean_j"), F.var_pop("value").alias("var_j")
    )
    tot = per.groupBy("feature").agg(
        F.sum("n_j").alias("n"), (F.sum(F.col("n_j") * F.col("mean_j")) / F.sum("n_j")).alias("m"),
        F.count(F.lit(1)).alias("c"),
    )
    j = per.join(tot, "feature", "inner")
    agg = j.groupBy("feature", "n", "c").agg(
        F.sum(F.col("n_j") * F.pow(F.col("mean_j") - F.col("m"), 2)).alias("ssb"),
        F.sum(F.col("n_j") * F.col("var_j")).alias("ssw"),
    )
    f = F.when(
        (F.col("c") >= 2) & (F.col("n") > F.col("c")) & (F.col("ssw") != 0),
        (F.col("ssb") / (F.col("c") - 1)) / (F.col("ssw") / (F.col("n") - F.col("c"))),
    )
    return agg.select(
        "feature", f.alias("f_score"), (F.col("c") - 1).cast("int").alias("df_between"),
        (F.col("n") - F.col("c")).cast("long").alias("df_within"),
    )


def anova_f_scores(specimens: DataFrame) -> DataFrame:
    return anova_f_from_rows(usable_specimens(specimens))


def select_k_best_from_scores(scores: DataFrame, k: int = 3, features: list[str] = FEATURES) -> DataFrame:
    """Rank features by F (ties: the later column ranks higher; NULL last), keep the top k."""
    spark = scores.sparkSession
    pos = spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")
    j = pos.join(scores.select("feature", "f_score"), "feature", "left")
    rows = j.collect()
    ordered = sorted(rows, key=lambda r: (r["f_score"] is None, -(r["f_score"] or 0.0), -r["position"]))
    rank = {r["feature"]: i + 1 for i, r in enumerate(ordered)}
    out = [(r["feature"], r["f_score"], rank[r["feature"]], rank[r["feature"]] <= k, r["position"]) for r in rows]
    return spark.createDataFrame(out, "feature string, f_score double, rank int, selected boolean, position int")


def select_k_best(specimens: DataFrame, k: int = 3) -> DataFrame:
    return select_k_best_from_scores(anova_f_scores(specimens), k)


def project_selected(rows: DataFrame, selection: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with only the selected features, kept in table order."""
    chosen = [r["feature"] for r in selection.filter("selected").orderBy("position").collect()]
    keep = list(keep or ["row_id"])
    return rows.select(*keep, *chosen)


def polynomial_columns(features: list[str] = FEATURES, degree: int = 2, include_bias: bool = False):
    """All monomials up to ``degree`` in graded order, named ``a``, ``a^2``,
    ``a b``: 4 features give 14 columns at degree 2."""
    import itertools

    terms = []
    if include_bias:
        terms.append(("1", F.lit(1.0)))
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(len(features)), d):
            counts = {i: combo.count(i) for i in sorted(set(combo))}
            name = " ".join(features[i] if c == 1 else f"{features[i]}^{c}" for i, c in counts.items())
            expr = F.lit(1.0)
            for i in combo:
                expr = expr * F.col(features[i])
            terms.append((name, expr))
    return terms


def polynomial_features(specimens: DataFrame, degree: int = 2, include_bias: bool = False) -> DataFrame:
    """Usable specimens projected onto their polynomial terms, keyed by row_id."""
    rows = usable_specimens(specimens)
    return rows.select("row_id", *[e.alias(n) for n, e in polynomial_columns(FEATURES, degree, include_bias)])


def fit_steps(train: DataFrame, k: int = 3) -> DataFrame:
    """What ``prepare`` needs, learned from train rows: one row per polynomial term with
    its mean, deviation and whether it is among the k best, and the median of each feature."""
    medians = impute_values(train, "median")
    terms = polynomial_columns()
    names = [name for name, _ in terms]
    expanded = apply_impute(train, medians).select("label", *[term.alias(name) for name, term in terms])
    scaler = fit_scaler(expanded, "standard", names)
    ranked = select_k_best_from_scores(anova_f_from_rows(apply_scaler(expanded, scaler), names), k, names).collect()
    chosen = {r["feature"]: r["selected"] for r in ranked}
    rows = [(i + 1, name, medians.get(name), *scaler[name], chosen[name]) for i, name in enumerate(names)]
    return train.sparkSession.createDataFrame(rows, "position int, feature string, median double, mean double, deviation double, selected boolean")


def prepare(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """Rows with the selected terms as arrays feature_names and features."""
    fitted = {r["feature"]: r for r in steps.collect()}
    filled = apply_impute(rows, {c: fitted[c]["median"] for c in FEATURES})
    chosen = [(name, term, fitted[name]) for name, term in polynomial_columns() if fitted[name]["selected"]]
    scaled = [term if s["mean"] is None else (term - F.lit(s["mean"])) / F.lit(s["deviation"]) for _, term, s in chosen]
    return filled.select("*", F.array(*[F.lit(name) for name, _, _ in chosen]).alias("feature_names"), F.array(*scaled).alias("features"))
