"""Laws the named queries promise, checked on the sample folders."""

from __future__ import annotations

import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.operators import forecast
from feedlens.plans import queries as q
from feedlens.sources import logs


def _rows(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=str)


def test_all_experiments_report_matches_single_report(spark, sf01):
    allrep = q.experiments_all_report(spark, sf01)
    assert allrep.select("experiment_id").distinct().count() == 4
    one = q.ab_experiment_report(spark, sf01)
    mine = allrep.where("experiment_id = 12").drop("experiment_id")
    assert _rows(mine) == _rows(one)
    assert one.count() == 6


def test_platform_report_is_the_report_of_each_platform(spark, sf01):
    from feedlens.operators import experiments
    seg = q.experiment_segment_report(spark, sf01)
    exps = experiments.finished_experiments(logs.read_experiments(spark, sf01))
    units = experiments.user_ctr(logs.load_clean_feed(spark, sf01), exps, segment="os").checkpoint(eager=True)
    for (v,) in seg.select("os").distinct().collect():
        one = experiments.experiment_report(units.where(F.col("os") == v))
        assert _rows(seg.where(F.col("os") == v), drop=("os",)) == _rows(one)
    whole = q.experiments_all_report(spark, sf01).where("method = 'welch_ctr'")
    split = seg.where("method = 'welch_ctr'").groupBy("experiment_id").agg(F.sum("n1").alias("n1"),
                                                                          F.sum("n2").alias("n2"))
    assert _rows(split) == _rows(whole.select("experiment_id", "n1", "n2"))


def test_bucket_assignment_matches_python_xxhash(spark, sf01):
    units = q.user_ctr(spark, sf01).toPandas()
    units["bucket"] = [xxhash.xxh64_intdigest(struct.pack("<q", int(u)), seed=0) % 50 for u in units["user_id"]]
    want = units.groupby(["exp_group", "bucket"]).agg(users=("user_id", "size"), likes=("likes", "sum"),
                                                      views=("views", "sum")).reset_index()
    got = q.bucket_metrics(spark, sf01).toPandas().sort_values(["exp_group", "bucket"]).reset_index(drop=True)
    want = want.sort_values(["exp_group", "bucket"]).reset_index(drop=True)
    assert list(got["bucket"]) == list(want["bucket"])
    assert list(got["users"]) == list(want["users"])
    ratio = want["likes"] / want["views"].replace(0, np.nan)
    np.testing.assert_allclose(got["bucket_ctr"].astype(float), ratio.astype(float), equal_nan=True)
    for (g, b), grp in units.groupby(["exp_group", "bucket"]):
        vals = sorted(v for v in grp["ctr"] if v == v and v is not None)
        row = got[(got.exp_group == g) & (got.bucket == b)].iloc[0]
        expected = vals[int(np.floor(0.9 * len(vals)))] if vals else None
        assert (row.ctr_q90 is None or row.ctr_q90 != row.ctr_q90) if expected is None else row.ctr_q90 == expected


def test_approximate_daily_users_error_bound(spark, sf01):
    exact = q.daily_feed_kpis(spark, sf01).select("event_date", "dau")
    approx = q.approx_daily_users(spark, sf01)
    j = exact.join(approx, "event_date").withColumn("err", F.abs(F.col("dau_approx") - F.col("dau")) / F.col("dau"))
    stats = j.agg(F.max("err").alias("mx"), F.avg("err").alias("avg"), F.count(F.lit(1)).alias("n")).first()
    assert stats.n == exact.count()
    assert stats.mx <= 0.10 and stats.avg <= 0.04


def test_regression_is_the_best_nonnegative_fit(spark, sf01):
    series = q.daily_activity(spark, sf01).orderBy("event_date").toPandas()
    coef = {r.term: r.coefficient for r in q.regression_coefficients(spark, sf01).collect()}
    t = np.arange(len(series), dtype=float)
    x = np.column_stack([np.ones(len(t)), t, series["dau"], series["campaign"]]).astype(float)
    y = series["total_activity"].to_numpy(float)
    b = np.array([coef[k] for k in ("intercept", "t", "dau", "campaign")])
    sse = float(np.sum((y - x @ b) ** 2))
    assert coef["dau"] >= 0 and coef["campaign"] >= 0
    for cols in ([0, 1], [0, 1, 2], [0, 1, 3], [0, 1, 2, 3]):
        sub, *_ = np.linalg.lstsq(x[:, cols], y, rcond=None)
        if np.all(sub[2:] >= 0):
            assert sse <= float(np.sum((y - x[:, cols] @ sub) ** 2)) + 1e-6 * sse
    comp = q.forecast_components(spark, sf01).agg(F.sum("residual")).first()[0]
    assert abs(comp) < 1e-6 * y.sum()


def test_segment_backtest_of_one_country_stands_alone(spark, sf01):
    scores = q.segment_backtest_scores(spark, sf01).where("country = 'Estonia'").drop("country")
    feed = logs.load_clean_feed(spark, sf01).where("country = 'Estonia'")
    msgs = logs.load_clean_messages(spark, sf01).where("country = 'Estonia'")
    s = forecast.segment_activity(feed, msgs, "country", "2025-10-27", "2026-02-15").drop("country")
    sp = forecast.backtest_splits(s)
    alone = forecast.backtest_scores(forecast.backtest_predict(sp, s), sp, s)
    a = {(r.window, r.model, r.metric): r.value for r in scores.collect()}
    b = {(r.window, r.model, r.metric): r.value for r in alone.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k])


def test_resampled_size_tolerance(spark, sf01):
    drawn = q.resample_users(spark, sf01)
    size = q.available_sample_size(spark, sf01).where("period = 'one_week'").first().per_arm
    mean = drawn.groupBy("replicate", "arm").agg(F.sum("copies").alias("c")).agg(F.avg("c")).first()[0]
    assert abs(mean - size) <= 0.01 * size
