"""Two-sample tests built from Spark aggregates.

Each test runs for every combination of the `by` columns at once (experiments,
metrics, replicates), so a whole study is one job. Arms are identified by the
values of an arm column; the control arm comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.pvalues import normal_two_sided, student_t_two_sided
from feedlens.operators.sizing import attach_scalars

WELCH_COLUMNS = ["n1", "n2", "mean1", "mean2", "t_statistic", "df", "p_value", "reject"]
MANN_WHITNEY_COLUMNS = ["n1", "n2", "u_statistic", "z", "p_value", "reject"]


def welch_from_moments(df: DataFrame, by: list[str], alpha: float = 0.05) -> DataFrame:
    """Welch's test from columns n1, mean1, var1, n2, mean2, var2 (sample variances).

    t is control minus treatment; t, df and p_value are NULL when an arm has
    fewer than two values or both variances are 0.
    """
    a1, a2 = F.try_divide("var1", "n1"), F.try_divide("var2", "n2")
    se2 = a1 + a2
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2) & (se2 > 0)
    t = F.when(ok, (F.col("mean1") - F.col("mean2")) / F.sqrt(se2))
    dof = F.when(ok, se2 * se2 / (a1 * a1 / (F.col("n1") - 1) + a2 * a2 / (F.col("n2") - 1)))
    out = df.select(*by, F.col("n1").cast("long").alias("n1"), F.col("n2").cast("long").alias("n2"),
                    F.col("mean1").cast("double").alias("mean1"), F.col("mean2").cast("double").alias("mean2"),
                    t.alias("t_statistic"), dof.alias("df"))
    out = out.withColumn("p_value", student_t_two_sided(F.col("t_statistic"), F.col("df")))
    return out.withColumn("reject", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def welch_ttest(values: DataFrame, value: str, arm: str, control, treatment,
                by: list[str] | tuple[str, ...] = (), alpha: float = 0.05) -> DataFrame:
    """Welch's unequal-variance t-test of `value` between two arms, per `by` group."""
    by = list(by)
    v = values.where(F.col(value).isNotNull() & F.col(arm).isin(control, treatment))
    is1, is2 = F.col(arm) == F.lit(control), F.col(arm) == F.lit(treatment)
    x = F.col(value).cast("double")
    moments = v.groupBy(*by).agg(
        F.count_if(is1).alias("n1"), F.avg(F.when(is1, x)).alias("mean1"), F.var_samp(F.when(is1, x)).alias("var1"),
        F.count_if(is2).alias("n2"), F.avg(F.when(is2, x)).alias("mean2"), F.var_samp(F.when(is2, x)).alias("var2"))
    return welch_from_moments(moments, by, alpha)


def welch_from_weighted_sums(sums: DataFrame, by: list[str], alpha: float = 0.05) -> DataFrame:
    """Welch's test from weighted sums w, w*x and w*x^2 per arm (columns w1, s1, ss1, w2, s2, ss2).

    Used when each row stands for `w` identical copies of a value, as in
    resampling, so copies never need to be materialised.
    """
    def moments(w: str, s: str, ss: str):
        n = F.col(w).cast("double")
        mean = F.try_divide(F.col(s), n)
        var = F.when(n > 1, (F.col(ss) - F.col(s) * F.col(s) / n) / (n - 1))
        return n, mean, F.greatest(var, F.lit(0.0))

    n1, m1, v1 = moments("w1", "s1", "ss1")
    n2, m2, v2 = moments("w2", "s2", "ss2")
    df = sums.select(*by, F.coalesce(n1, F.lit(0.0)).alias("n1"), m1.alias("mean1"), v1.alias("var1"),
                     F.coalesce(n2, F.lit(0.0)).alias("n2"), m2.alias("mean2"), v2.alias("var2"))
    return welch_from_moments(df, by, alpha)


def mann_whitney(values: DataFrame, value: str, arm: str, control, treatment,
                 by: list[str] | tuple[str, ...] = (), alpha: float = 0.05, ranges: int = 64) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity corrections (normal approximation).

    Ranks come from distinct values, not rows. The distinct values of each test
    are split into about `ranges` value ranges at approximate quantiles; each
    range computes running counts on its own and adds the broadcast total of
    the ranges below it, so no single task sorts all values of a test.
    """
    by = list(by)
    keys = by if by else ["_test"]
    v = values.where(F.col(value).isNotNull() & F.col(arm).isin(control, treatment))
    if not by:
        v = v.withColumn("_test", F.lit(0))
    x = F.col(value).cast("double")
    counts = (v.groupBy(*keys, x.alias("_x"))
              .agg(F.count_if(F.col(arm) == F.lit(control)).alias("c1"),
                   F.count_if(F.col(arm) == F.lit(treatment)).alias("c2"))
              .withColumn("t", F.col("c1") + F.col("c2")))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        splits = counts.groupBy(*keys).agg(F.percentile_approx("_x", probs, 10000).alias("_splits"))
        with_splits = (counts.join(splits, keys, "inner") if by
                       else attach_scalars(counts, splits.drop(*keys)))
        ranged = (with_splits.withColumn("_r", F.size(F.filter("_splits", lambda s: s < F.col("_x"))))
                  .drop("_splits"))
    else:
        ranged = counts.withColumn("_r", F.lit(0))
    per_range = ranged.groupBy(*keys, "_r").agg(F.sum("t").alias("_rt"))
    wr = Window.partitionBy(*keys).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*keys, "_r", F.coalesce(F.sum("_rt").over(wr), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*keys, "_r").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.join(offsets, [*keys, "_r"], "inner")
              .withColumn("_hi", F.col("_off") + F.sum("t").over(within))
              .withColumn("_mid", F.col("_hi").cast("double") - (F.col("t") - 1) / 2.0))
    tt = F.col("t").cast("double")
    # A single test has a row even when no value is left.
    none = F.lit(0).cast("long")
    agg = (ranked.groupBy(*keys) if by else ranked).agg(
        F.sum(F.col("c1") * F.col("_mid")).alias("r1"),
        F.coalesce(F.sum("c1").cast("long"), none).alias("n1"), F.coalesce(F.sum("c2").cast("long"), none).alias("n2"),
        F.sum(tt * tt * tt - tt).alias("ties"))
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    var = n1 * n2 / 12.0 * ((big_n + 1) - F.try_divide(F.col("ties"), big_n * (big_n - 1)))
    ok = (F.col("n1") > 0) & (F.col("n2") > 0) & (var > 0)
    z = F.when(ok, F.greatest(F.abs(u - n1 * n2 / 2.0) - 0.5, F.lit(0.0)) / F.sqrt(var))
    out = agg.select(*by, "n1", "n2", F.when((F.col("n1") > 0) & (F.col("n2") > 0), u).alias("u_statistic"),
                     z.alias("z"))
    out = out.withColumn("p_value", normal_two_sided(F.col("z")))
    out = out.withColumn("reject", F.coalesce(F.col("p_value") < alpha, F.lit(False)))
    return out
