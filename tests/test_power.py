"""Resampling, uplift injection and simulated test rates on unit tables built here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import hypothesis, power


def _units(spark, n=400, seed=3, heavy_share=0.5):
    rnd = random.Random(seed)
    rows = []
    for uid in range(1, n + 1):
        views = rnd.randint(30, 60) if rnd.random() < heavy_share else rnd.randint(1, 20)
        likes = sum(rnd.random() < 0.2 for _ in range(views))
        rows.append((uid, views, likes))
    return spark.createDataFrame(rows, "user_id long, views long, likes long")


def test_resampled_arms_have_the_expected_size(spark):
    units = _units(spark)
    drawn = power.resample_users(units, size=200, n_units=400, replicates=300)
    per = drawn.groupBy("replicate", "arm").agg(F.sum("copies").alias("c"))
    mean = per.agg(F.avg("c")).first()[0]
    assert abs(mean - 200) <= 0.01 * 200
    assert drawn.where("copies < 1").count() == 0


def test_uplift_rules(spark):
    units = _units(spark, n=2000)
    drawn = power.resample_users(units, size=2000, n_units=2000, replicates=20).where("arm = 'B'")
    up = power.inject_uplift(drawn, threshold=30)
    eligible = up.where("views >= 30")
    stats = eligible.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("extra_views") > 0).cast("double")).alias("share"),
                         F.avg(F.when(F.col("extra_views") > 0, F.col("extra_views"))).alias("mean")).first()
    assert stats.n >= 10_000
    assert stats.share == pytest.approx(0.9, abs=0.01)
    assert stats.mean == pytest.approx(1.5, abs=0.02)
    assert up.where("extra_likes > extra_views").count() == 0
    assert up.where("views < 30 AND extra_views > 0").count() == 0


def test_weighted_welch_equals_welch_on_materialised_copies(spark):
    drawn = power.resample_users(_units(spark, n=150), size=75, n_units=150, replicates=5)
    w, x = F.col("copies").cast("double"), F.col("likes")
    sums = drawn.groupBy("replicate").agg(*[
        F.sum(F.when(F.col("arm") == arm, w * factor).otherwise(0.0)).alias(f"{name}{i}")
        for i, arm in ((1, "A"), (2, "B")) for name, factor in (("w", F.lit(1)), ("s", x), ("ss", x * x))])
    fast = {r.replicate: r.p_value for r in hypothesis.welch_from_weighted_sums(sums, ["replicate"]).collect()}
    copies = drawn.select("replicate", "arm", "likes", F.explode(F.sequence(F.lit(1), "copies")))
    slow = hypothesis.welch_ttest(copies, "likes", "arm", "A", "B", by=["replicate"]).collect()
    assert len(slow) == len(fast) == 5
    for r in slow:
        assert fast[r.replicate] == pytest.approx(r.p_value, rel=1e-9)


def test_simulation_draws_the_uplift_of_single_copies(spark):
    users = spark.range(40000).select(F.col("id").alias("user_id"), F.lit(1).alias("replicate"), F.lit(1).alias("copies"),
                                      F.lit(40).alias("views"), F.lit(10).alias("likes"))
    seen = dict(power.inject_uplift(users, threshold=30).groupBy("extra_likes").count().collect())
    for extra, share in enumerate(power.extra_like_shares(40, 10, 0.9)):
        assert seen[extra] / 40000 == pytest.approx(share, abs=0.01)


def test_simulated_tests_without_uplift_reject_at_their_level(spark):
    scenario = {"name": "aa", "size": 400, "threshold": None, "triggered": False}
    tests = power.simulated_tests(_units(spark), 400, [scenario], 4000)
    assert power.rejection_rate(tests).first().rate == pytest.approx(0.05, abs=0.012)


def test_aa_rate_is_near_alpha_and_uplift_raises_power(spark):
    units = _units(spark, n=600, heavy_share=0.3)
    scenarios = [{"name": "aa", "size": 300, "threshold": None},
                 {"name": "uplift", "size": 300, "threshold": 30, "triggered": False},
                 {"name": "triggered", "size": 300, "threshold": 30, "triggered": True}]
    rates = {r.scenario: r.rate for r in power.rejection_rate(power.simulated_tests(units, 600, scenarios, 2000)).collect()}
    assert rates["aa"] == pytest.approx(0.05, abs=0.015)
    assert rates["uplift"] >= rates["aa"] - 0.01
    assert rates["triggered"] >= rates["uplift"] - 0.01


def test_simulation_is_partition_independent(spark):
    units = _units(spark, n=120)
    sc = [{"name": "u", "size": 60, "threshold": 30, "triggered": False}]
    a = sorted(map(tuple, power.simulated_tests(units.repartition(1), 120, sc, 50).collect()))
    b = sorted(map(tuple, power.simulated_tests(units.repartition(5), 120, sc, 50).collect()))
    assert a == b


def test_uplift_is_detected_when_users_are_alike(spark):
    # Every user has 40 views and 20 likes, so arm A has no variance and any uplift shows.
    units = spark.createDataFrame([(u, 40, 20) for u in range(1, 301)], "user_id long, views long, likes long")
    sc = [{"name": "aa", "size": 150, "threshold": None},
          {"name": "uplift", "size": 150, "threshold": 30, "triggered": False},
          {"name": "high", "size": 150, "threshold": 50, "triggered": False}]
    rates = {r.scenario: r.rate for r in power.rejection_rate(power.simulated_tests(units, 300, sc, 300)).collect()}
    assert rates["uplift"] > 0.95
    assert rates["aa"] == 0.0 and rates["high"] == 0.0
