"""Hypothesis tests, hashing and random draws on small tables built here."""

from __future__ import annotations

import itertools
import math
import random
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.functions.columns import floor_digits, hash_bucket, hash_uniform, poisson_draw
from feedlens.functions.pvalues import normal_two_sided, student_t_two_sided
from feedlens.operators import experiments, hypothesis


def _values(spark, a, b, name="x"):
    rows = [(1, float(v)) for v in a] + [(2, float(v)) for v in b]
    return spark.createDataFrame(rows, f"arm int, {name} double")


def test_welch_known_values(spark):
    r = hypothesis.welch_ttest(_values(spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10]), "x", "arm", 1, 2).first()
    assert r.t_statistic == pytest.approx(-1.897367, abs=1e-6)
    assert r.df == pytest.approx(5.882353, abs=1e-6)
    assert r.p_value == pytest.approx(0.107531, abs=1e-6)
    assert r.reject is False


def test_welch_degenerate_cases(spark):
    one = hypothesis.welch_ttest(_values(spark, [1], [2, 3]), "x", "arm", 1, 2).first()
    assert one.t_statistic is None and one.p_value is None and one.reject is False
    flat = hypothesis.welch_ttest(_values(spark, [3, 3, 3], [3, 3]), "x", "arm", 1, 2).first()
    assert flat.t_statistic is None and flat.df is None


def test_welch_ignores_null_values(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, None), (2, 5.0), (2, 7.0), (2, None)], "arm int, x double")
    r = hypothesis.welch_ttest(df, "x", "arm", 1, 2).first()
    assert (r.n1, r.n2) == (2, 2)


def test_mann_whitney_with_ties(spark):
    r = hypothesis.mann_whitney(_values(spark, [1, 2, 2, 3], [2, 3, 4, 5]), "x", "arm", 1, 2).first()
    assert r.u_statistic == pytest.approx(2.5)
    var = 4 * 4 / 12 * ((8 + 1) - (2 ** 3 - 2 + 3 ** 3 - 3 + 2 ** 3 - 2 - 6 - 0) / (8 * 7))
    assert var == pytest.approx(11.285714, abs=1e-6)
    assert r.p_value == pytest.approx(0.136658, abs=1e-6)


def _brute_u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in itertools.product(a, b))


@pytest.mark.parametrize("ranges", [1, 4, 64])
def test_mann_whitney_matches_pair_count(spark, ranges):
    rnd = random.Random(5)
    a = [rnd.choice(range(40)) / 7 for _ in range(150)]
    b = [rnd.choice(range(45)) / 7 for _ in range(120)]
    r = hypothesis.mann_whitney(_values(spark, a, b), "x", "arm", 1, 2, ranges=ranges).first()
    assert r.u_statistic == pytest.approx(_brute_u(a, b))
    assert (r.n1, r.n2) == (150, 120)


def test_mann_whitney_per_group(spark):
    rows = [(g, 1, float(v)) for g in (1, 2) for v in range(5)] + [(g, 2, float(v + g)) for g in (1, 2) for v in range(5)]
    df = spark.createDataFrame(rows, "g int, arm int, x double")
    out = {r.g: r.u_statistic for r in hypothesis.mann_whitney(df, "x", "arm", 1, 2, by=["g"]).collect()}
    assert out[1] == pytest.approx(_brute_u(range(5), [v + 1 for v in range(5)]))
    assert out[2] == pytest.approx(_brute_u(range(5), [v + 2 for v in range(5)]))


def test_normal_tail_is_accurate_far_out(spark):
    p = spark.range(1).select(normal_two_sided(F.lit(14.0)).alias("p")).first().p
    assert p == pytest.approx(math.erfc(14.0 / math.sqrt(2)), rel=1e-9)
    assert p < 1e-40


def test_student_tail_critical_value(spark):
    p = spark.range(1).select(student_t_two_sided(F.lit(2.228138852), F.lit(10.0)).alias("p")).first().p
    assert p == pytest.approx(0.05, abs=1e-9)


def test_hash_bucket_matches_xxhash_seed_zero(spark):
    ids = [0, 1, 7, 123456789, 5000000001, 100000001, 2 ** 40 + 3]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long").select("user_id", hash_bucket("user_id", 50).alias("b"))
    got = {r.user_id: r.b for r in df.collect()}
    for i in ids:
        assert got[i] == xxhash.xxh64_intdigest(struct.pack("<q", i), seed=0) % 50


def test_floor_digits_uses_double_arithmetic(spark):
    v = spark.range(1).select(floor_digits(F.lit(29) / F.lit(100)).alias("v")).first().v
    assert v == pytest.approx(0.28)


def test_hash_uniform_and_poisson_draws(spark):
    df = spark.range(200_000).select(hash_uniform(3, F.col("id")).alias("u"))
    stats = df.select(F.avg("u").alias("m"), F.min("u").alias("lo"), F.max("u").alias("hi"),
                      F.avg(poisson_draw(F.col("u"), 1.0)).alias("pm"),
                      F.var_samp(poisson_draw(F.col("u"), 1.0)).alias("pv"),
                      F.avg(poisson_draw(F.col("u"), 0.4)).alias("qm")).first()
    assert 0.0 <= stats.lo and stats.hi < 1.0
    assert stats.m == pytest.approx(0.5, abs=0.005)
    assert stats.pm == pytest.approx(1.0, abs=0.01) and stats.pv == pytest.approx(1.0, abs=0.02)
    assert stats.qm == pytest.approx(0.4, abs=0.01)


def _units(spark, rows):
    df = spark.createDataFrame(rows, "arm int, exp_group int, user_id long, likes long, views long")
    return df.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))


def test_smoothed_ctr_formula(spark):
    units = _units(spark, [(1, 1, 1, 1, 3), (1, 1, 2, 0, 0)])
    prior = spark.createDataFrame([(1, 0.2)], "exp_group int, global_ctr double")
    got = {r.user_id: r.smoothed_ctr for r in experiments.smoothed_ctr(units, 5.0, prior=prior).collect()}
    assert got[1] == pytest.approx(0.25)
    assert got[2] == pytest.approx(0.2)


def test_exact_bucket_quantile(spark):
    # Ten users with CTR 0.1 .. 1.0 placed in one bucket: the 0.9 quantile is the largest.
    rows = [(1, 1, uid, k, 10) for k, uid in zip(range(1, 11), range(1, 11))]
    units = _units(spark, rows).withColumn("bucket_all", F.lit(0))
    out = experiments.bucket_metrics(units, buckets=1, by=("exp_group",)).first()
    assert out.ctr_q90 == pytest.approx(1.0)
    assert out.users == 10


def test_zero_view_users_are_excluded_from_tests_but_kept_in_global_ctr(spark):
    units = _units(spark, [(1, 1, 1, 1, 0), (1, 1, 2, 1, 4), (1, 1, 3, 2, 4), (2, 2, 4, 1, 2), (2, 2, 5, 0, 3)])
    g = {r.exp_group: (r.likes, r.views) for r in experiments.global_ctr(units).collect()}
    assert g[1] == (4, 8)
    w = hypothesis.welch_ttest(units, "ctr", "arm", 1, 2).first()
    assert (w.n1, w.n2) == (2, 2)


def test_bootstrap_is_partition_independent_and_centred(spark):
    rnd = random.Random(1)
    rows = [(1 + (i % 2), 1 + (i % 2), i, rnd.randint(0, 5), rnd.randint(5, 20)) for i in range(400)]
    units = _units(spark, rows)
    a = experiments.poisson_bootstrap(units.repartition(1), replicates=300, seed=9)
    b = experiments.poisson_bootstrap(units.repartition(7), replicates=300, seed=9)
    ra = {(r.replicate, r.exp_group): r.ctr for r in a.collect()}
    rb = {(r.replicate, r.exp_group): r.ctr for r in b.collect()}
    assert ra == pytest.approx(rb)
    for g in (1, 2):
        likes = sum(r[3] for r in rows if r[1] == g)
        views = sum(r[4] for r in rows if r[1] == g)
        se = math.sqrt(sum((r[3] - likes / views * r[4]) ** 2 for r in rows if r[1] == g)) / views
        reps = [v for (rep, grp), v in ra.items() if grp == g]
        mean = sum(reps) / len(reps)
        sd = math.sqrt(sum((v - mean) ** 2 for v in reps) / (len(reps) - 1))
        assert abs(mean - likes / views) <= 0.2 * se
        assert abs(sd - se) <= 0.2 * se


def test_histogram_bins_close_the_last_bin(spark):
    units = _units(spark, [(1, 1, 1, 0, 4), (1, 1, 2, 2, 4), (2, 2, 3, 4, 4), (2, 2, 4, 1, 4)])
    out = experiments.metric_histogram(units, bins=4).collect()
    counts = {(r.exp_group, r.bin): r.users for r in out}
    assert len(out) == 8
    assert counts[(2, 4)] == 1 and counts[(1, 1)] == 1 and counts[(1, 3)] == 1 and counts[(2, 2)] == 1
    assert sum(v for (g, _), v in counts.items() if g == 1) == 2
