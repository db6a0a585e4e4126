"""Two-sided p-values computed on the executors through Apache Commons Math.

Spark ships commons-math3, so `try_reflect` can call its special functions from a
Column. Tail probabilities are taken directly (never as 1 - cdf), so they stay
accurate far below 1e-40.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def student_t_two_sided(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with `df` degrees of freedom."""
    x = (df / (df + t * t)).cast("double")
    p = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, (df / 2.0).cast("double"), F.lit(0.5).cast("double"))
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), p.cast("double"))


def normal_two_sided(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    arg = (F.abs(z) / F.lit(2.0 ** 0.5)).cast("double")
    return F.when(z.isNotNull(), F.try_reflect(F.lit(_ERF), F.lit("erfc"), arg).cast("double"))
