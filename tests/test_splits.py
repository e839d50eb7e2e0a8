"""Split and fold laws: exact sizes, class shares, disjointness, independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cultivar.operators import splits
from cultivar.sources.tables import read_table, usable_specimens


def _counts(df, *cols):
    return {tuple(r[c] for c in cols): r["count"] for r in df.groupBy(*cols).count().collect()}


def test_holdout_exact_and_partition_independent(spark, sf001):
    sp = read_table(spark, sf001, "specimens")
    n = usable_specimens(sp).count()
    a = splits.split_holdout(sp, 0.3)
    assert a.filter("split = 'test'").count() == math.ceil(0.3 * n)
    b = splits.split_holdout(sp.repartition(13).orderBy(F.rand(1)), 0.3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_stratified_quotas(spark, sf001):
    sp = read_table(spark, sf001, "specimens")
    out = splits.split_stratified(sp, 0.2)
    per = _counts(out, "label", "split")
    n = sum(per.values())
    assert sum(v for (l, s), v in per.items() if s == "test") == math.ceil(0.2 * n)
    for label in {l for l, _ in per}:
        nc = per.get((label, "test"), 0) + per.get((label, "train"), 0)
        assert math.floor(0.2 * nc) <= per.get((label, "test"), 0) <= math.floor(0.2 * nc) + 1


def test_stratified_quota_rule():
    q = splits.stratified_quotas({0: 10, 1: 10, 2: 10}, 0.2)
    assert q == {0: 2, 1: 2, 2: 2}
    q = splits.stratified_quotas({0: 7, 1: 5, 2: 3}, 0.5)
    assert sum(q.values()) == 8 and all(abs(q[c] - 0.5 * n) < 1 for c, n in {0: 7, 1: 5, 2: 3}.items())


def test_kfold_sizes(spark, sf001):
    out = splits.folds_kfold(read_table(spark, sf001, "specimens"), 5)
    sizes = [v for _, v in sorted(_counts(out, "fold").items())]
    n = sum(sizes)
    assert sizes == [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]


def test_stratified_folds_balanced(spark, sf001):
    sp = read_table(spark, sf001, "specimens")
    for shuffle in (True, False):
        per = _counts(splits.folds_stratified(sp, 5, shuffle), "label", "fold")
        for label in {l for l, _ in per}:
            c = [per.get((label, f), 0) for f in range(1, 6)]
            assert max(c) - min(c) <= 1


def test_unshuffled_folds_are_contiguous(spark, sf001):
    out = splits.folds_stratified(read_table(spark, sf001, "specimens"), 5, shuffle=False).collect()
    by_label = {}
    for r in sorted(out, key=lambda r: r["row_id"]):
        by_label.setdefault(r["label"], []).append(r["fold"])
    for folds in by_label.values():
        assert folds == sorted(folds)


def test_shuffle_split_repeats(spark, sf001):
    out = splits.folds_shuffle_split(read_table(spark, sf001, "specimens"), 3, 0.2)
    per = _counts(out.filter("split = 'test'"), "repeat")
    n = out.filter("repeat = 1").count()
    assert set(per.values()) == {math.ceil(0.2 * n)}


def test_sample_n_small_table(spark, sf0001):
    sp = read_table(spark, sf0001, "specimens")
    n = sp.select("row_id").distinct().count()
    assert splits.sample_n(sp, n + 10).count() == n
