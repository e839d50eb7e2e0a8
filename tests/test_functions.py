"""Unit tests of the column helpers: row hash, chi-square tail, tag maps, quantiles."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cultivar.functions.hashing import row_hash
from cultivar.functions.quantiles import exact_quantiles
from cultivar.functions.running import running_totals
from cultivar.functions.stats import chi2_sf_1df, erfc_py
from cultivar.operators.registry import parse_tags


def test_row_hash_known_value(spark):
    assert spark.range(1).select(row_hash(F.lit(7), 42)).first()[0] == 378345120718761312


@pytest.mark.parametrize("x", [0.0, 0.1, 0.5, 1.0, 1.7, 2.5, 4.0])
def test_erfc_approximation(x):
    assert abs(erfc_py(x) - math.erfc(x)) < 2e-7


@pytest.mark.parametrize("chi2,p", [(5.785714, 0.016157), (0.166667, 0.683091)])
def test_chi2_tail(spark, chi2, p):
    got = spark.range(1).select(chi2_sf_1df(F.lit(chi2))).first()[0]
    assert abs(got - p) < 1e-6


def test_parse_tags(spark):
    # Tag text made up for the test: spaces, a pair without '=', an empty key, a repeat.
    df = spark.createDataFrame([(" team = a , bad, =x, env=dev, team=b, url=a=b ",), (None,)], "tags string")
    got = [r[0] for r in df.select(parse_tags(F.col("tags"))).collect()]
    assert got[0] == {"team": "b", "env": "dev", "url": "a=b"}
    assert got[1] == {}


def test_exact_quantiles_match_interpolation(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, None]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", 7.0)], "g string, v double")
    out = {(r["g"], r["q"]): r["quantile"] for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    xs = sorted(v for v in vals if v is not None)

    def interp(q):
        t = q * (len(xs) - 1)
        lo = math.floor(t)
        hi = min(lo + 1, len(xs) - 1)
        return xs[lo] + (t - lo) * (xs[hi] - xs[lo])

    for q in (0.25, 0.5, 0.75):
        assert out[("a", q)] == pytest.approx(interp(q))
        assert out[("b", q)] == 7.0


def test_running_totals_over_odd_values(spark):
    draw = random.Random(2)
    values = [-math.inf, -1e300, -5.0, -1e-300, 0.0, 1e-9, 2.0, 2.0000001, 1e17, 1e18, math.inf] + [draw.gauss(0, 3) for _ in range(200)]
    rows = [(g, v, draw.randint(0, 5)) for g in "ab" for v in set(values)]
    found = running_totals(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], "v", ["n"]).collect()
    assert len(found) == len(rows)
    assert all(r.before_n == sum(n for g, v, n in rows if g == r.g and v < r.v) for r in found)
