"""A/B test analysis: the per-user unit table and every method run on it.

An experiment compares the users of a control exp_group (arm 1) with those of a
treatment exp_group (arm 2) over an inclusive date range. All operators accept
several experiments at once, keyed by experiment_id, so one job analyses every
finished experiment.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import hash_bucket, ratio
from feedlens.functions.pvalues import normal_two_sided
from feedlens.operators import hypothesis
from feedlens.operators.sizing import attach_scalars, spread, within_dates
from feedlens.session import storage_root
from feedlens.sources.logs import CLEAN_LOGS_SQL

REPORT_COLUMNS = ["method", "n1", "n2", "control_mean", "treatment_mean", "statistic", "p_value", "reject"]


def finished_experiments(experiments: DataFrame, metric: str = "ctr",
                         experiment_ids: list[int] | None = None) -> DataFrame:
    """Experiments on `metric` that have an end date (optionally only the given ids)."""
    out = experiments.where((F.col("metric") == metric) & F.col("end_date").isNotNull())
    if experiment_ids is not None:
        out = out.where(F.col("experiment_id").isin(*experiment_ids))
    return out


def arm_days(experiments: DataFrame) -> DataFrame:
    """(experiment_id, exp_group, arm, event_date) for every day of every arm; arm 1 is control."""
    arms = experiments.select(
        "experiment_id", "start_date", "end_date",
        F.explode(F.array(F.struct(F.lit(1).alias("arm"), F.col("control_group").alias("exp_group")),
                          F.struct(F.lit(2).alias("arm"), F.col("treatment_group").alias("exp_group")))).alias("a"))
    return arms.select("experiment_id", F.col("a.exp_group").alias("exp_group"), F.col("a.arm").alias("arm"),
                       F.explode(F.sequence("start_date", "end_date")).alias("event_date"))


UNKNOWN_SEGMENT = "unknown"


def user_ctr(clean_feed: DataFrame, experiments: DataFrame, segment: str | None = None) -> DataFrame:
    """The unit table: likes, views and CTR per experiment, arm and user.

    The arm-day table has one row per experiment arm and day and is matched on
    (exp_group, event_date), so the feed is scanned once for all experiments, and
    only over their dates.

    With `segment` (e.g. "os"), each unit also carries that attribute from
    the user's earliest row inside the experiment (ties go to a known value,
    then the smallest; "unknown" when no row has one). It is a partial
    aggregate like the counts, so a user with many rows reduces map-side.
    """
    days = arm_days(experiments)
    clean_feed = within_dates(clean_feed, experiments)
    cols = ["exp_group", "event_date", "user_id", "action"] + (["ts", segment] if segment else [])
    rows = clean_feed.where(F.col("exp_group").isNotNull()).select(*cols)
    joined = rows.join(days, ["exp_group", "event_date"], "inner")
    aggs = [F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views")]
    if segment:
        aggs.append(F.min(F.struct(F.col("ts"), F.col(segment).isNull().alias("missing"),
                                   F.col(segment).alias("value"))).alias("first_row"))
    units = joined.groupBy("experiment_id", "arm", "exp_group", "user_id").agg(*aggs)
    if segment:
        units = units.withColumn(segment, F.coalesce(F.col("first_row.value"), F.lit(UNKNOWN_SEGMENT))).drop("first_row")
    return units.withColumn("ctr", ratio("likes", "views"))


def group_summary(units: DataFrame, by: tuple[str, ...] = ("exp_group",)) -> DataFrame:
    return units.groupBy(*by).agg(
        F.count(F.lit(1)).alias("users"), F.count("ctr").alias("users_with_ctr"),
        F.avg("ctr").alias("mean_ctr"), F.var_pop("ctr").alias("var_pop"), F.var_samp("ctr").alias("var_samp"))


def global_ctr(units: DataFrame, by: tuple[str, ...] = ("exp_group",)) -> DataFrame:
    """Ratio of summed likes to summed views per arm (users with 0 views included)."""
    out = units.groupBy(*by).agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"))
    return out.withColumn("global_ctr", ratio("likes", "views"))


def smoothed_ctr(units: DataFrame, alpha: float = 5.0, by: tuple[str, ...] = ("exp_group",),
                 prior: DataFrame | None = None) -> DataFrame:
    """(likes + alpha * g) / (views + alpha) with g the global CTR of the user's own arm.

    `prior` may give other per-arm g values (columns `by` and global_ctr). The
    per-arm table has one row per arm, so it is broadcast.
    """
    g = (prior if prior is not None else global_ctr(units, by)).select(*by, "global_ctr")
    joined = units.join(F.broadcast(g), list(by), "inner")
    return joined.withColumn(
        "smoothed_ctr", (F.col("likes") + F.lit(alpha) * F.col("global_ctr")) / (F.col("views") + F.lit(alpha))
    ).drop("global_ctr")


def metric_histogram(units: DataFrame, value: str = "ctr", bins: int = 100,
                     by: tuple[str, ...] = ("exp_group",)) -> DataFrame:
    """Counts in `bins` equal-width bins over the shared range of all arms; the last bin is closed."""
    vals = units.where(F.col(value).isNotNull())
    rng = vals.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    tagged = attach_scalars(vals, rng)
    counts = tagged.groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    arms = attach_scalars(units.select(*by).distinct(), rng)
    grid = arms.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    low = F.col("lo") + (F.col("bin") - 1) * w
    return out.select(*by, "bin", low.alias("bin_low"), (low + w).alias("bin_high"),
                      F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def metric_density(units: DataFrame, value: str = "ctr", points: int = 200,
                   by: tuple[str, ...] = ("exp_group",)) -> DataFrame:
    """Gaussian kernel density per arm on a shared grid (bandwidth s * n^(-1/5)).

    Values are first reduced to distinct (arm, value) counts; each distinct
    value then contributes to every grid point inside a partial aggregate, so
    the grid expansion never crosses a shuffle.
    """
    vals = units.where(F.col(value).isNotNull())
    rng = vals.agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    arm_stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(value).alias("s"))
    params = (attach_scalars(arm_stats, rng)
              .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    distinct_vals = vals.groupBy(*by, F.col(value).alias("_c")).agg(F.count(F.lit(1)).alias("_k"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    contrib = (distinct_vals.join(F.broadcast(params), list(by), "inner")
               .where(F.col("h") > 0)
               .select(*by, "_c", "_k", "h", "lo", "hi",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
               .withColumn("x", F.col("lo") + F.col("point") * step)
               .withColumn("_phi", F.col("_k") * F.exp(-0.5 * F.pow((F.col("x") - F.col("_c")) / F.col("h"), 2))))
    sums = contrib.groupBy(*by, "point").agg(F.sum("_phi").alias("_sum"))
    grid = params.select(*by, "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(sums, [*by, "point"], "left")
    inv = F.lit(1.0 / math.sqrt(2 * math.pi))
    density = F.when(F.col("h") > 0, F.coalesce("_sum", F.lit(0.0)) * inv / (F.col("n") * F.col("h")))
    return out.select(*by, F.col("point").cast("int"), (F.col("lo") + F.col("point") * step).alias("x"),
                      density.alias("density"))


def bucket_metrics(units: DataFrame, buckets: int = 50, q: float = 0.9,
                   by: tuple[str, ...] = ("exp_group",)) -> DataFrame:
    """Per arm and hash bucket: users, ratio-of-sums CTR and the exact q-quantile of user CTR.

    The quantile is the element at 0-based index floor(q*n) of the sorted
    non-null CTRs. It is found from distinct-value counts and a running sum, so
    ties collapse before any sort and no bucket's values are collected in one list.
    """
    b = units.withColumn("bucket", hash_bucket("user_id", buckets))
    keys = [*by, "bucket"]
    base = b.groupBy(*keys).agg(F.count(F.lit(1)).alias("users"),
                                ratio(F.sum("likes"), F.sum("views")).alias("bucket_ctr"),
                                F.count("ctr").alias("_n"))
    vc = b.where(F.col("ctr").isNotNull()).groupBy(*keys, "ctr").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(*keys).orderBy("ctr")
    cum = vc.withColumn("_cum", F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    picked = (cum.join(base.select(*keys, "_n"), keys, "inner")
              .withColumn("_target", F.floor(F.lit(q) * F.col("_n")))
              .where((F.col("_cum") - F.col("_k") <= F.col("_target")) & (F.col("_target") < F.col("_cum")))
              .select(*keys, F.col("ctr").alias("ctr_q90")))
    out = base.join(picked, keys, "left")
    return out.select(*keys, "users", "bucket_ctr", "ctr_q90")


def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 20240,
                      num: str = "likes", den: str = "views",
                      by: tuple[str, ...] = ("exp_group",)) -> DataFrame:
    """Poisson(1)-weighted bootstrap of each arm's ratio of sums.

    Users with the same counts are interchangeable, and a sum of Poisson(1)
    weights is Poisson with their number as mean, so weights are drawn once per
    distinct (arm, likes, views) and replicate: the work does not grow with the
    number of users. Draws are seeded by those values, so a seed gives the same
    rows on any partitioning.
    """
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(n) for c, n in ((num, "_num"), (den, "_den"))]
    equal = units.groupBy(*by, *counts).agg(
        F.count(F.lit(1)).alias("_users"))
    equal = equal.withColumn("_seed", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by, "_num", "_den"), 1))

    def draw(batches):
        sums = {}
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                key = tuple(row[:len(by)])
                weights = np.random.default_rng(row[-1]).poisson(row[-2], replicates)
                pair = sums.setdefault(key, np.zeros((2, replicates)))
                pair += weights * np.array([[row[-4]], [row[-3]]])
        for key, (likes, views) in sums.items():
            out = pd.DataFrame({"replicate": np.arange(1, replicates + 1, dtype="int32"), "_num": likes, "_den": views})
            for name, value in zip(by, key):
                out[name] = value
            yield out[["replicate", *by, "_num", "_den"]]

    types = dict(units.dtypes)
    schema = ", ".join(["replicate int", *(f"`{c}` {types[c]}" for c in by), "_num double", "_den double"])
    sums = spread(equal, "_seed").mapInPandas(draw, schema).groupBy("replicate", *by).agg(
        F.sum("_num").alias("_num"), F.sum("_den").alias("_den"))
    return sums.select("replicate", *by, ratio("_num", "_den").alias("ctr"))


def bootstrap_difference(boot: DataFrame, control=1, treatment=2, arm: str = "exp_group",
                         by: tuple[str, ...] = (), level: float = 0.95) -> DataFrame:
    """Treatment minus control per replicate: mean, central interval and share above zero."""
    pair = boot.groupBy(*by, "replicate").agg(
        F.max(F.when(F.col(arm) == control, F.col("ctr"))).alias("c1"),
        F.max(F.when(F.col(arm) == treatment, F.col("ctr"))).alias("c2"))
    diffs = pair.where(F.col("c1").isNotNull() & F.col("c2").isNotNull()).withColumn("diff", F.col("c2") - F.col("c1"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    return diffs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("replicates"), F.avg("diff").alias("mean_diff"),
        F.percentile("diff", lo).alias("ci_low"), F.percentile("diff", hi).alias("ci_high"),
        F.avg((F.col("diff") > 0).cast("double")).alias("share_above_zero"))


def _report_rows(welch: DataFrame, method: str, by: list[str]) -> DataFrame:
    return welch.select(*by, F.lit(method).alias("method"), "n1", "n2", F.col("mean1").alias("control_mean"),
                        F.col("mean2").alias("treatment_mean"), F.col("t_statistic").alias("statistic"),
                        "p_value", "reject")


def _rank_rows(values: DataFrame, value: str, arm: str, method: str, by: list[str]) -> DataFrame:
    mw = hypothesis.mann_whitney(values, value, arm, 1, 2, by=by)
    means = values.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.avg(F.when(F.col(arm) == 1, F.col(value))).alias("control_mean"),
        F.avg(F.when(F.col(arm) == 2, F.col(value))).alias("treatment_mean"))
    joined = mw.join(means, by, "left") if by else attach_scalars(mw, means)
    return joined.select(*by, F.lit(method).alias("method"), "n1", "n2", "control_mean", "treatment_mean",
                         F.col("u_statistic").alias("statistic"), "p_value", "reject")


def experiment_report(units: DataFrame, by: tuple[str, ...] = ("experiment_id",), alpha: float = 5.0,
                      buckets: int = 50) -> DataFrame:
    """One row per test method (and `by` group): counts, arm means, statistic, p-value, verdict.

    `units` must carry an `arm` column (1 control, 2 treatment). The unit table
    should be persisted or written by the caller, since every method reads it.
    """
    by = list(by)
    rows = []
    rows.append(_report_rows(hypothesis.welch_ttest(units, "ctr", "arm", 1, 2, by=by), "welch_ctr", by))
    rows.append(_rank_rows(units, "ctr", "arm", "mann_whitney_ctr", by))
    smooth = smoothed_ctr(units, alpha, by=(*by, "arm"))
    rows.append(_report_rows(hypothesis.welch_ttest(smooth, "smoothed_ctr", "arm", 1, 2, by=by),
                             "welch_smoothed_ctr", by))
    # The bucket table (arms x buckets rows) feeds three tests; computing it once
    # keeps its hashing, windows and joins out of the other two plans.
    storage_root(units.sparkSession)
    bm = bucket_metrics(units, buckets, by=(*by, "arm")).checkpoint(eager=True)
    rows.append(_report_rows(hypothesis.welch_ttest(bm, "bucket_ctr", "arm", 1, 2, by=by), "welch_bucket_ctr", by))
    rows.append(_rank_rows(bm, "bucket_ctr", "arm", "mann_whitney_bucket_ctr", by))
    rows.append(_rank_rows(bm, "ctr_q90", "arm", "mann_whitney_bucket_q90", by))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(*by, *REPORT_COLUMNS)


def split_check(valid_feed: DataFrame, experiments: DataFrame, last_date: str, alpha: float = 0.05) -> DataFrame:
    """Whether each experiment's users were split evenly, and how many were seen in both arms.

    Running experiments count up to `last_date`. The arms are planned to be equal,
    which a chi-square test with one degree of freedom checks.
    """
    spans = experiments.withColumn("end_date", F.coalesce("end_date", F.lit(last_date).cast("date")))
    days = arm_days(spans.where("start_date <= end_date"))
    rows = within_dates(valid_feed, spans).select("exp_group", "event_date", "user_id")
    in_arm = lambda arm: F.max((F.col("arm") == arm).cast("int"))
    users = rows.join(days, ["exp_group", "event_date"]).groupBy("experiment_id", "user_id").agg(
        in_arm(1).alias("control"), in_arm(2).alias("treatment"))
    counts = users.groupBy("experiment_id").agg(
        F.sum("control").alias("control_users"), F.sum("treatment").alias("treatment_users"),
        F.sum(F.col("control") * F.col("treatment")).alias("users_in_both"))
    out = experiments.select("experiment_id").join(counts, "experiment_id", "left").na.fill(0)
    c, t = F.col("control_users").cast("double"), F.col("treatment_users").cast("double")
    out = out.withColumn("chi2", F.try_divide((c - t) * (c - t), c + t))
    # The square root of such a chi-square value is a standard normal deviation.
    out = out.withColumn("p_value", normal_two_sided(F.sqrt("chi2")))
    return out.withColumn("uneven", F.col("p_value") < alpha)


def cuped_report(clean_feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Welch's test per experiment on CTR adjusted for each user's CTR in as many days before it.

    A user without views then counts with the mean earlier CTR. The adjustment
    removes the part of the variance that the earlier CTR explains.
    """
    storage_root(clean_feed.sparkSession)
    units = user_ctr(clean_feed, experiments).where("ctr is not null").select("experiment_id", "arm", "user_id", "ctr")
    before = experiments.where("start_date <= end_date").select(
        "experiment_id", F.expr("date_sub(start_date, datediff(end_date, start_date) + 1)").alias("start_date"),
        F.date_sub("start_date", 1).alias("end_date"))
    days = before.select("experiment_id", F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
    earlier = within_dates(clean_feed, before).select("event_date", "user_id", "action").join(days, "event_date")
    earlier = earlier.groupBy("experiment_id", "user_id").agg(
        ratio(F.count_if(F.col("action") == "like"), F.count_if(F.col("action") == "view")).alias("x"))
    units = units.join(earlier, ["experiment_id", "user_id"], "left").checkpoint()

    by = ["experiment_id"]
    means = units.groupBy(*by).agg(F.count("x").alias("matched"), F.avg("x").alias("mean_x"))
    filled = units.join(means, by).withColumn("x", F.coalesce("x", "mean_x"))
    slopes = filled.groupBy(*by).agg(
        F.coalesce(F.try_divide(F.covar_pop("x", "ctr"), F.var_pop("x")), F.lit(0.0)).alias("theta"))
    shift = F.col("theta") * (F.col("x") - F.col("mean_x"))
    adjusted = filled.join(slopes, by).withColumn("adjusted", F.col("ctr") - F.coalesce(shift, F.lit(0.0)))
    kept = F.try_divide(F.var_pop("adjusted"), F.var_pop("ctr"))
    spread = adjusted.groupBy(*by).agg(F.least(kept, F.when(kept.isNotNull(), 1.0)).alias("variance_ratio"))
    tests = hypothesis.welch_ttest(adjusted, "adjusted", "arm", 1, 2, by=by)
    out = experiments.select(*by)
    for part in (means.drop("mean_x"), slopes, spread, tests):
        out = out.join(part, by, "left")
    return out.na.fill(0, ["matched", "theta", "n1", "n2"]).na.fill(False, ["reject"]).select(
        *by, "matched", "theta", "variance_ratio", *hypothesis.WELCH_COLUMNS)


# --- the same results in SQL, to check the jobs with DuckDB ---

_UNITS_CTE = CLEAN_LOGS_SQL + """,
units AS (
  SELECT exp_group, user_id, CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
  FROM clean_feed
  WHERE event_date BETWEEN DATE '2025-12-08' AND DATE '2025-12-14' AND exp_group IN (1, 2)
  GROUP BY exp_group, user_id
),
g AS (SELECT exp_group, sum(likes) AS likes, sum(views) AS views,
             sum(likes) / nullif(sum(views), 0) AS global_ctr FROM units GROUP BY exp_group)
"""

USER_CTR_SQL = _UNITS_CTE + "SELECT * FROM units"

GROUP_SUMMARY_SQL = _UNITS_CTE + """
SELECT exp_group, CAST(count(*) AS BIGINT) AS users, CAST(count(ctr) AS BIGINT) AS users_with_ctr,
       avg(ctr) AS mean_ctr, var_pop(ctr) AS var_pop, var_samp(ctr) AS var_samp
FROM units GROUP BY exp_group
"""

GLOBAL_CTR_SQL = _UNITS_CTE + """
SELECT exp_group, CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views, global_ctr FROM g
"""

SMOOTHED_CTR_SQL = _UNITS_CTE + """
SELECT u.exp_group, u.user_id, u.likes, u.views, (u.likes + 5 * g.global_ctr) / (u.views + 5) AS smoothed_ctr
FROM units u JOIN g USING (exp_group)
"""

METRIC_HISTOGRAM_SQL = _UNITS_CTE + """,
r AS (SELECT min(ctr) AS lo, max(ctr) AS hi FROM units WHERE ctr IS NOT NULL),
b AS (SELECT exp_group, CASE WHEN r.hi = r.lo THEN 1
             ELSE least(CAST(floor((ctr - r.lo) / ((r.hi - r.lo) / 100)) AS INTEGER) + 1, 100) END AS bin
      FROM units, r WHERE ctr IS NOT NULL),
grid AS (SELECT a.exp_group, CAST(s.bin AS INTEGER) AS bin, r.lo, r.hi
         FROM (SELECT DISTINCT exp_group FROM units WHERE ctr IS NOT NULL) a, r,
              (SELECT unnest(range(1, 101)) AS bin) s)
SELECT grid.exp_group, grid.bin, grid.lo + (grid.bin - 1) * ((grid.hi - grid.lo) / 100) AS bin_low,
       grid.lo + (grid.bin - 1) * ((grid.hi - grid.lo) / 100) + (grid.hi - grid.lo) / 100 AS bin_high,
       CAST(count(b.bin) AS BIGINT) AS users
FROM grid LEFT JOIN b ON grid.exp_group = b.exp_group AND grid.bin = b.bin
GROUP BY 1, 2, 3, 4
"""

METRIC_DENSITY_SQL = _UNITS_CTE + """,
r AS (SELECT min(ctr) AS lo, max(ctr) AS hi FROM units WHERE ctr IS NOT NULL),
p AS (SELECT exp_group, count(*) AS n, stddev_samp(ctr) * pow(count(*), -0.2) AS h
      FROM units WHERE ctr IS NOT NULL GROUP BY exp_group),
grid AS (SELECT p.exp_group, p.n, p.h, CAST(i.point AS INTEGER) AS point, r.lo + i.point * (r.hi - r.lo) / 199 AS x
         FROM p, r, (SELECT unnest(range(0, 200)) AS point) i)
SELECT grid.exp_group, grid.point, grid.x,
       CASE WHEN grid.h > 0 THEN sum(exp(-0.5 * pow((grid.x - u.ctr) / grid.h, 2))) / sqrt(2 * pi()) / (grid.n * grid.h)
       END AS density
FROM grid JOIN units u ON u.exp_group = grid.exp_group AND u.ctr IS NOT NULL
GROUP BY 1, 2, 3, grid.h, grid.n
"""
