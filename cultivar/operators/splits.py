"""Seeded samples, holdout splits and cross-validation folds with exact sizes.

Every draw orders rows by the portable hash ``h = row_hash(row_id, seed)``
(ties by row_id), so results are the same whatever the partitioning or row
order. Exact positions in that order are computed without a global window:
rows are spread over ``n_buckets`` buckets by the top bits of ``h`` (uniform,
so no bucket is hot), each bucket is ranked on its own, and the cumulative
bucket counts, a table of at most ``n_buckets`` rows per class, are joined
back by broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import Bucketizer

from cultivar.functions.hashing import HASH_BITS, row_hash
from cultivar.sources.tables import FEATURES, distinct_specimens, usable_specimens

DEFAULT_BUCKETS = 4096


def hash_positions(
    df: DataFrame,
    seed: int | str = 42,
    by: list[str] | None = None,
    key: str = "row_id",
    n_buckets: int = DEFAULT_BUCKETS,
    pos_col: str = "pos",
) -> DataFrame:
    """Add ``pos``: the 0-based rank of each row by ``(h, key)`` within ``by`` groups."""
    by = list(by or [])
    bits = max(1, int(math.log2(n_buckets)))
    with_h = df.withColumn("_h", row_hash(key, seed)).withColumn(
        "_bucket", F.shiftright(F.col("_h"), HASH_BITS - bits)
    )
    return _positions(with_h, by, ["_h", key], pos_col).drop("_h", "_group_n")


def ordered_positions(
    df: DataFrame,
    order_col: str,
    by: list[str] | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
    pos_col: str = "pos",
    relative_error: float = 0.001,
) -> DataFrame:
    """Add ``pos``: the 0-based rank of each row by a numeric column within ``by`` groups.

    Buckets are ranges of ``order_col`` cut at approximate quantiles, so they
    hold similar row counts whatever the value distribution.
    """
    by = list(by or [])
    qs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.select(F.col(order_col).cast("double").alias("_v")).approxQuantile("_v", qs, relative_error)
    splits = [-float("inf")] + sorted(set(c for c in cuts if c is not None)) + [float("inf")]
    staged = df.withColumn("_v", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_bucketd").transform(staged)
    bucketed = bucketed.withColumn("_bucket", F.col("_bucketd").cast("long")).drop("_bucketd", "_v")
    return _positions(bucketed, by, [order_col], pos_col).drop("_group_n")


def _positions(df: DataFrame, by: list[str], order: list[str], pos_col: str) -> DataFrame:
    keys = by + ["_bucket"]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*by).orderBy("_bucket") if by else Window.orderBy("_bucket")
    w_all = Window.partitionBy(*by) if by else Window.partitionBy()
    # The bucket-count table also gives each group's size, so callers need no
    # separate count over the rows.
    offsets = counts.withColumn("_offset", F.sum("_n").over(w_cum) - F.col("_n")).withColumn(
        "_group_n", F.sum("_n").over(w_all)
    ).drop("_n")
    w_in = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w_in) - 1)
    out = ranked.join(F.broadcast(offsets), keys, "inner")
    return out.withColumn(pos_col, (F.col("_offset") + F.col("_rank")).cast("long")).drop(
        "_offset", "_rank", "_bucket"
    )


def _n_test(n: int, test_size: float) -> int:
    return int(math.ceil(round(test_size * n, 9)))


def sample_n(specimens: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct specimens drawn without replacement.

    The n rows with the smallest ``(h, row_id)`` are taken; a top-n of a uniform
    hash is a uniform draw. Spark plans this as a partial top-n per partition.
    """
    rows = distinct_specimens(specimens)
    drawn = rows.withColumn("_h", row_hash("row_id", seed)).orderBy("_h", "row_id").limit(n)
    return drawn.select("row_id", *FEATURES)


def split_holdout_rows(usable: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(test_size * n) rows are 'test'."""
    bits = int(math.log2(DEFAULT_BUCKETS))
    with_h = usable.withColumn("_h", row_hash("row_id", seed)).withColumn("_bucket", F.shiftright(F.col("_h"), HASH_BITS - bits))
    pos = _positions(with_h, [], ["_h", "row_id"], "pos").drop("_h")
    n_test = F.ceil(F.round(F.lit(float(test_size)) * F.col("_group_n"), 9))
    return pos.withColumn("split", F.when(F.col("pos") < n_test, "test").otherwise("train")).drop("pos", "_group_n")


def split_holdout(specimens: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    out = split_holdout_rows(usable_specimens(specimens), test_size, seed)
    return out.select("row_id", "label", "split")


def stratified_quotas(class_counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test rows per class: floor shares plus one more for the largest remainders."""
    n = sum(class_counts.values())
    total = _n_test(n, test_size)
    base = {c: int(math.floor(round(test_size * m, 9))) for c, m in class_counts.items()}
    rema = sorted(class_counts, key=lambda c: (-(test_size * class_counts[c] - base[c]), c))
    extra = total - sum(base.values())
    for c in rema[: max(0, extra)]:
        base[c] += 1
    return base


def split_stratified_rows(usable: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` keeping class shares; quotas are a class-sized table."""
    counts = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratified_quotas(counts, test_size)
    spark = usable.sparkSession
    quota_df = spark.createDataFrame([(int(k), int(v)) for k, v in quotas.items()], "label int, _quota long")
    pos = hash_positions(usable, seed, by=["label"])
    out = pos.join(F.broadcast(quota_df), "label", "inner")
    return out.withColumn("split", F.when(F.col("pos") < F.col("_quota"), "test").otherwise("train")).drop(
        "pos", "_quota"
    )


def split_stratified(specimens: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    out = split_stratified_rows(usable_specimens(specimens), test_size, seed)
    return out.select("row_id", "label", "split")


def kfold_rows(usable: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 1..k; folds 1..(n mod k) hold one row more."""
    pos = hash_positions(usable, seed)
    return pos.withColumn("fold", (F.col("pos") % k + 1).cast("int")).drop("pos")


def folds_kfold(specimens: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    return kfold_rows(usable_specimens(specimens), k, seed).select("row_id", "label", "fold")


def stratified_fold_rows(usable: DataFrame, k: int = 5, shuffle: bool = True, seed: int = 42) -> DataFrame:
    """Add ``fold`` 1..k so each class's fold counts differ by at most one.

    Shuffled: class c's rows in hash order are dealt round-robin starting at a
    class offset, which also keeps overall fold sizes level. Unshuffled: the
    class's rows in row_id order fill fold 1, then 2, ..., as contiguous runs.
    """
    if shuffle:
        pos = hash_positions(usable, seed, by=["label"])
        offsets = usable.groupBy("label").agg(F.count(F.lit(1)).alias("_m"))
        w = Window.orderBy("label")
        offsets = offsets.withColumn("_off", (F.sum("_m").over(w) - F.col("_m")) % k).drop("_m")
        out = pos.join(F.broadcast(offsets), "label", "inner")
        return out.withColumn("fold", ((F.col("_off") + F.col("pos")) % k + 1).cast("int")).drop("pos", "_off")
    pos = ordered_positions(usable, "row_id", by=["label"])
    sizes = usable.groupBy("label").agg(F.count(F.lit(1)).alias("_m"))
    out = pos.join(F.broadcast(sizes), "label", "inner")
    q = F.floor(F.col("_m") / k)
    r = F.col("_m") % k
    big = (q + 1) * r
    fold0 = F.when(F.col("pos") < big, F.floor(F.col("pos") / (q + 1))).otherwise(
        r + F.floor((F.col("pos") - big) / F.greatest(q, F.lit(1)))
    )
    return out.withColumn("fold", (fold0 + 1).cast("int")).drop("pos", "_m")


def folds_stratified(specimens: DataFrame, k: int = 5, shuffle: bool = True, seed: int = 42) -> DataFrame:
    return stratified_fold_rows(usable_specimens(specimens), k, shuffle, seed).select("row_id", "label", "fold")


def shuffle_split_rows(usable: DataFrame, k: int = 5, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """k independent holdouts: repeat r ranks rows by the hash salted with r."""
    reps = usable.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(int(k)))))
    salted = F.concat(F.lit(str(seed)), F.lit("/"), F.col("repeat").cast("string"))
    with_h = reps.withColumn("_h", row_hash("row_id", salted))
    bits = int(math.log2(DEFAULT_BUCKETS))
    with_h = with_h.withColumn("_bucket", F.shiftright(F.col("_h"), HASH_BITS - bits))
    pos = _positions(with_h, ["repeat"], ["_h", "row_id"], "pos").drop("_h")
    n_test = F.ceil(F.round(F.lit(float(test_size)) * F.col("_group_n"), 9))
    return pos.withColumn("split", F.when(F.col("pos") < n_test, "test").otherwise("train")).drop("pos", "_group_n")


def folds_shuffle_split(specimens: DataFrame, k: int = 5, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    out = shuffle_split_rows(usable_specimens(specimens), k, test_size, seed)
    return out.select("repeat", "row_id", "label", "split")


def cutoff_split_rows(usable: DataFrame, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """Add ``split``: rows collected before the cutoff train, the rest test."""
    return usable.withColumn(
        "split", F.when(F.col("collected_at") < F.to_timestamp(F.lit(cutoff)), "train").otherwise("test")
    )
