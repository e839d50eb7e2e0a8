"""Statistical column expressions that Spark SQL does not ship."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abramowitz and Stegun 7.1.26 coefficients for erf(x) = 1 - t*poly(t)*exp(-x^2),
# t = 1/(1 + p*x); absolute error at most 1.5e-7.
AS_P = 0.3275911
AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def erfc_expr(x: Column) -> Column:
    """erfc(x) for x >= 0 as a column expression (Abramowitz and Stegun 7.1.26)."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(AS_P) * x)
    poly = F.lit(AS_A[4])
    for a in reversed(AS_A[:4]):
        poly = poly * t + F.lit(a)
    return poly * t * F.exp(-(x * x))


def erfc_py(x: float) -> float:
    """The same approximation in Python, to test the column expression."""
    t = 1.0 / (1.0 + AS_P * x)
    poly = AS_A[4]
    for a in reversed(AS_A[:4]):
        poly = poly * t + a
    return poly * t * math.exp(-x * x)


def chi2_sf_1df(chi2: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return erfc_expr(F.sqrt(chi2 / F.lit(2.0)))
