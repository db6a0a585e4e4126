"""Sample size and power by resampling observed users.

Simulated experiments draw two arms of observed users with replacement: each
user gets, per replicate and arm, Poisson(size / N) copies, so an arm holds
`size` users in expectation. Welch's test on likes then runs once per
replicate. Copies are never materialised for the test: each (replicate, arm,
user) row contributes w, w*x and w*x^2 to a partial aggregate.

All random draws are hashes of (seed, purpose, replicate, arm, user, copy), so
results do not depend on partitioning or retries.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import floor_digits, hash_uniform, poisson_draw
from feedlens.operators import hypothesis
from feedlens.operators.sizing import attach_scalars, spread
from feedlens.sources.logs import CLEAN_LOGS_SQL

ARMS = ("A", "B")
# Purpose codes that keep the independent random streams apart.
_COPIES, _REACH, _EXTRA, _LIKE1, _LIKE2 = 1, 2, 3, 4, 5


def period_units(clean_feed: DataFrame, start: str, end: str) -> DataFrame:
    """Per user with any row in [start, end]: views and likes."""
    rows = clean_feed.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy("user_id").agg(F.count_if(F.col("action") == "view").alias("views"),
                                       F.count_if(F.col("action") == "like").alias("likes"))


def views_distribution(units: DataFrame) -> DataFrame:
    """Number and share of users at each view count."""
    counts = units.groupBy("views").agg(F.count(F.lit(1)).alias("users"))
    total = units.agg(F.count(F.lit(1)).alias("_total"))
    return attach_scalars(counts, total).select("views", "users", (F.col("users") / F.col("_total")).alias("p"))


def ctr_distribution(clean_feed: DataFrame, start: str, end: str, digits: int = 2) -> DataFrame:
    """Number and share of user-days at each CTR floored to `digits` decimals (0 views left out)."""
    rows = clean_feed.where(F.col("event_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    ud = rows.groupBy("event_date", "user_id").agg(F.count_if(F.col("action") == "view").alias("v"),
                                                   F.count_if(F.col("action") == "like").alias("l"))
    vals = ud.where(F.col("v") > 0).select(floor_digits(F.col("l") / F.col("v"), digits).alias("value"))
    counts = vals.groupBy("value").agg(F.count(F.lit(1)).alias("users"))
    total = vals.agg(F.count(F.lit(1)).alias("_total"))
    return attach_scalars(counts, total).select("value", "users", (F.col("users") / F.col("_total")).alias("p"))


def available_sample_size(clean_feed: DataFrame, periods: list[tuple[str, str, str]], arms: int = 2) -> DataFrame:
    """Distinct users per named period and the users per arm, rounded down."""
    spec = F.array(*[F.struct(F.lit(n).alias("period"), F.lit(s).cast("date").alias("start_date"),
                              F.lit(e).cast("date").alias("end_date")) for n, s, e in periods])
    lo = min(s for _, s, _ in periods)
    hi = max(e for _, _, e in periods)
    rows = (clean_feed.where(F.col("event_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
            .select("user_id", "event_date").distinct())
    tagged = rows.select("user_id", "event_date", F.explode(spec).alias("p")).where(
        F.col("event_date").between(F.col("p.start_date"), F.col("p.end_date")))
    out = tagged.groupBy(F.col("p.period").alias("period"), F.col("p.start_date").alias("start_date"),
                         F.col("p.end_date").alias("end_date")).agg(F.count_distinct("user_id").alias("users"))
    return out.withColumn("per_arm", F.floor(F.col("users") / arms).cast("long"))


def _spread(units: DataFrame) -> DataFrame:
    parts = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(parts, "user_id")


def _replicate_arms(units: DataFrame, replicates: int, arms: tuple[str, ...]) -> DataFrame:
    """Units x replicates x arms, generated inside each task of the spread unit table."""
    return _spread(units).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"),
    ).select("*", F.explode(F.array(*[F.lit(a) for a in arms])).alias("arm"))


def _arm_code(arm: F.Column) -> F.Column:
    return F.when(arm == "A", F.lit(0)).otherwise(F.lit(1)).cast("long")


def resample_users(units: DataFrame, size: int, n_units: int, replicates: int = 1000, seed: int = 7,
                   arms: tuple[str, ...] = ARMS) -> DataFrame:
    """Per replicate and arm, the users drawn with their number of copies (rows with 0 omitted)."""
    lam = size / n_units
    rows = _replicate_arms(units, replicates, arms)
    u = hash_uniform(seed, F.lit(_COPIES).cast("long"), F.col("replicate").cast("long"), _arm_code(F.col("arm")),
                     F.col("user_id"))
    drawn = rows.withColumn("copies", poisson_draw(u, lam).cast("int")).where(F.col("copies") >= 1)
    return drawn.select(F.col("replicate").cast("int"), "arm", "user_id", "copies", "views", "likes")


def _uplift_columns(seed: int, threshold: int, reach: float) -> dict[str, F.Column]:
    """Extra views and likes of one copy (columns replicate, user_id, copy, views, likes)."""
    ids = [F.col("replicate").cast("long"), F.col("user_id"), F.col("copy").cast("long")]
    eligible = F.col("views") >= F.lit(threshold)
    gains = hash_uniform(seed, F.lit(_REACH).cast("long"), *ids) < F.lit(reach)
    amount = F.when(hash_uniform(seed, F.lit(_EXTRA).cast("long"), *ids) < 0.5, F.lit(1)).otherwise(F.lit(2))
    extra_views = F.when(eligible & gains, amount).otherwise(F.lit(0))
    p_like = F.least(F.lit(1.0), F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))
    p_like = F.coalesce(p_like, F.lit(0.0))
    like1 = (hash_uniform(seed, F.lit(_LIKE1).cast("long"), *ids) < p_like).cast("int")
    like2 = (hash_uniform(seed, F.lit(_LIKE2).cast("long"), *ids) < p_like).cast("int")
    extra_likes = F.when(extra_views >= 1, like1).otherwise(0) + F.when(extra_views >= 2, like2).otherwise(0)
    return {"extra_views": extra_views.cast("int"), "extra_likes": extra_likes.cast("int")}


def inject_uplift(drawn: DataFrame, threshold: int = 30, reach: float = 0.9, seed: int = 11) -> DataFrame:
    """One row per drawn copy with the extra views and likes the planned treatment adds."""
    copies = drawn.select("replicate", "user_id", "views", "likes",
                          F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    cols = _uplift_columns(seed, threshold, reach)
    return copies.select(F.col("replicate").cast("int"), "user_id", F.col("copy").cast("int"), "views", "likes",
                         cols["extra_views"].alias("extra_views"), cols["extra_likes"].alias("extra_likes"))


def simulated_tests(units: DataFrame, n_units: int, scenarios: list[dict], replicates: int,
                    seed: int = 7, uplift_seed: int = 11, reach: float = 0.9, alpha: float = 0.05) -> DataFrame:
    """Welch test on likes per scenario and replicate of a resampled experiment.

    Each scenario is a dict with name, size, threshold (None for an A/A test)
    and triggered. Arm A is control; arm B gets the uplift when a threshold is
    set. With `triggered`, both arms keep only copies whose original views
    reach the threshold. Returns (scenario, replicate, p_value, reject).

    Users with the same views and likes are interchangeable: their copies are drawn
    together, Poisson with their number times size / n_units as mean. Copies that get
    the uplift are split by the probability of 0, 1 and 2 extra likes, which are
    independent Poisson draws again. So the work depends on the distinct pairs of
    views and likes, not on the number of users.
    """
    pairs = units.groupBy("views", "likes").agg(F.count(F.lit(1)).alias("users"))

    def simulate(batches):
        sums = np.zeros((len(scenarios), 6, replicates))
        for pdf in batches:
            for views, likes, users in pdf[["views", "likes", "users"]].itertuples(index=False):
                for i, s in enumerate(scenarios):
                    threshold = s.get("threshold")
                    if s.get("triggered") and views < threshold:
                        continue
                    mean = users * s["size"] / n_units
                    rng = np.random.default_rng([seed, uplift_seed, i, views, likes])
                    add_copies(sums[i, :3], rng.poisson(mean, replicates), likes)
                    treated = threshold is not None and views >= threshold
                    for extra, share in enumerate(extra_like_shares(views, likes, reach) if treated else [1.0]):
                        add_copies(sums[i, 3:], rng.poisson(mean * share, replicates), likes + extra)
        for s, columns in zip(scenarios, sums):
            named = dict(zip(("w1", "s1", "ss1", "w2", "s2", "ss2"), columns))
            yield pd.DataFrame({"scenario": s["name"], "replicate": np.arange(1, replicates + 1), **named})

    schema = "scenario string, replicate long, w1 double, s1 double, ss1 double, w2 double, s2 double, ss2 double"
    sums = spread(pairs, "views", "likes").mapInPandas(simulate, schema).groupBy("scenario", "replicate").agg(
        *[F.sum(c).alias(c) for c in ("w1", "s1", "ss1", "w2", "s2", "ss2")])
    tests = hypothesis.welch_from_weighted_sums(sums, ["scenario", "replicate"], alpha)
    return tests.select("scenario", F.col("replicate").cast("int"), "p_value", "reject")


def add_copies(sums: np.ndarray, copies: np.ndarray, value: int) -> None:
    """Adds w, w*x and w*x^2 of each replicate's copies of a value to three rows of sums."""
    sums += copies * np.array([[1.0], [value], [value * value]])


def extra_like_shares(views: int, likes: int, reach: float) -> tuple[float, float, float]:
    """Probabilities of 0, 1 and 2 extra likes: one or two extra views with probability `reach`, each liked at the user's CTR."""
    p = min(1.0, likes / views) if views else 0.0
    one, two = reach * (p / 2 + p * (1 - p)), reach * p * p / 2
    return 1 - one - two, one, two


def rejection_rate(tests: DataFrame) -> DataFrame:
    """Share of replicates that reject, per scenario."""
    return tests.groupBy("scenario").agg(F.count(F.lit(1)).alias("replicates"),
                                         F.avg(F.col("reject").cast("double")).alias("rate"))


def _needed_effect(power: float, alpha: float) -> float:
    """Standard errors that a true difference must have to be detected with this power."""
    normal = NormalDist()
    return normal.inv_cdf(power) + normal.inv_cdf(1 - alpha / 2)


def size_by_moments(units: DataFrame, scenario: dict, target: float = 0.8, reach: float = 0.9,
                    alpha: float = 0.05) -> float | None:
    """Users per arm at which the uplift is detected with `target` power if mean likes are normal; None if it adds none."""
    p = F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")), F.lit(0.0)))
    treated = F.when(F.col("views") >= scenario["threshold"], F.lit(reach)).otherwise(F.lit(0.0))
    one, two = treated * (p / 2 + p * (1 - p)), treated * p * p / 2
    x, extra, extra2 = F.col("likes").cast("double"), one + 2 * two, one + 4 * two
    kept = F.col("views") >= scenario["threshold"] if scenario["triggered"] else F.lit(True)
    mean = lambda value, name: F.avg(F.when(kept, value)).alias(name)
    m = units.agg(mean(x, "x"), mean(x * x, "xx"), mean(extra, "e"), mean(x * extra, "xe"), mean(extra2, "ee"),
                  F.avg(kept.cast("double")).alias("share")).first()
    if not m.e:
        return None
    variances = m.xx - m.x ** 2 + m.xx + 2 * m.xe + m.ee - (m.x + m.e) ** 2
    return _needed_effect(target, alpha) ** 2 * variances / m.e ** 2 / m.share


def required_sizes(units: DataFrame, n_units: int, scenarios: list[dict], target: float = 0.8, replicates: int = 20_000,
                   reach: float = 0.9, alpha: float = 0.05, rounds: int = 4) -> dict[str, int | None]:
    """The smallest expected users per arm, before triggering, at which each scenario reaches `target` power.

    The search starts from the size that normal means would need. Each round simulates
    all scenarios at their sizes and corrects these by the power found.
    """
    sizes = {s["name"]: size_by_moments(units, s, target, reach, alpha) for s in scenarios}
    open_ones = [s for s in scenarios if sizes[s["name"]]]
    for _ in range(rounds if open_ones else 0):
        tests = simulated_tests(units, n_units, [s | {"size": sizes[s["name"]]} for s in open_ones], replicates,
                                reach=reach, alpha=alpha)
        for row in rejection_rate(tests).collect():
            found = _needed_effect(min(max(row.rate, 0.1), 0.99), alpha)
            sizes[row.scenario] *= (_needed_effect(target, alpha) / found) ** 2
    return {name: size and math.ceil(size) for name, size in sizes.items()}


# --- the same results in SQL, to check the jobs with DuckDB ---

VIEWS_DISTRIBUTION_SQL = CLEAN_LOGS_SQL + """,
u AS (SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views FROM clean_feed
      WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-07' GROUP BY user_id)
SELECT CAST(views AS BIGINT) AS views, CAST(count(*) AS BIGINT) AS users,
       count(*) / (SELECT count(*) FROM u) AS p
FROM u GROUP BY views
"""

CTR_DISTRIBUTION_SQL = CLEAN_LOGS_SQL + """,
ud AS (SELECT event_date, user_id, count(*) FILTER (WHERE action = 'view') AS v,
              count(*) FILTER (WHERE action = 'like') AS l
       FROM clean_feed WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-07' GROUP BY 1, 2),
vals AS (SELECT floor(CAST(l AS DOUBLE) / v * 100) / 100 AS value FROM ud WHERE v > 0)
SELECT value, CAST(count(*) AS BIGINT) AS users, count(*) / (SELECT count(*) FROM vals) AS p
FROM vals GROUP BY value
"""

AVAILABLE_SAMPLE_SIZE_SQL = CLEAN_LOGS_SQL + """
SELECT 'one_week' AS period, DATE '2025-12-01' AS start_date, DATE '2025-12-07' AS end_date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT user_id) // 2 AS BIGINT) AS per_arm
FROM clean_feed WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-07'
UNION ALL
SELECT 'two_weeks', DATE '2025-12-01', DATE '2025-12-14',
       CAST(count(DISTINCT user_id) AS BIGINT), CAST(count(DISTINCT user_id) // 2 AS BIGINT)
FROM clean_feed WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-14'
"""
