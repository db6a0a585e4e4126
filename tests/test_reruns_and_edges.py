"""Reruns that follow changed logs, date filters that reach the scan, and edge cases of tests and backtests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions.columns import hash_uniform, poisson_draw
from feedlens.operators import experiments, forecast, hypothesis
from feedlens.plans import jobs
from feedlens.plans import queries as q
from feedlens.sources import logs
from tests.rawtables import feed_row, ts


@pytest.mark.parametrize("mean", [0.5, 25.0, 250.0, 2000.0])
def test_poisson_draws_keep_mean_and_variance(spark, mean):
    draws = spark.range(20000).select(poisson_draw(hash_uniform(3, F.col("id")), mean).alias("k"))
    got = draws.agg(F.avg("k"), F.variance("k")).first()
    assert got[0] == pytest.approx(mean, rel=0.03)
    assert got[1] == pytest.approx(mean, rel=0.06)


def test_bootstrap_of_many_equal_users_centres_on_their_ctr(spark):
    units = spark.range(3000).select(F.col("id").alias("user_id"), F.lit(1).alias("exp_group"),
                                     (F.col("id") % 2).alias("likes"), F.lit(4).cast("long").alias("views"))
    boot = experiments.poisson_bootstrap(units, replicates=400)
    got = boot.agg(F.count("*"), F.avg("ctr"), F.stddev("ctr")).first()
    assert got[0] == 400
    assert got[1] == pytest.approx(0.125, abs=0.002)
    # Standard error of a mean of 3000 values 0 or 1/4.
    assert got[2] == pytest.approx(0.125 / 3000 ** 0.5, rel=0.2)


def test_experiment_dates_reach_the_scan(spark, sf001, capsys):
    q.user_ctr(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    ends = {str(r.end_date) for r in experiments.finished_experiments(logs.read_experiments(spark, sf001)).collect()}
    filters = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(str(dt.date.fromisoformat(e) + dt.timedelta(days=1)) in f or e in f for e in ends for f in filters)


def test_short_series_have_no_incomplete_fold(spark):
    def folds(n):
        days = [(dt.date(2026, 1, 1) + dt.timedelta(days=i),) for i in range(n)]
        return forecast.backtest_splits(spark.createDataFrame(days, "event_date date"))
    assert folds(13).count() == 0
    assert folds(14).where("role = 'test'").groupBy("window").count().collect()[0]["count"] == 7


def test_mann_whitney_without_values_gives_one_row(spark):
    rows = spark.createDataFrame([(1, None), (2, None)], "arm int, x double")
    got = hypothesis.mann_whitney(rows, "x", "arm", 1, 2).collect()
    assert [(r.n1, r.n2, r.p_value, r.reject) for r in got] == [(0, 0, None, False)]


def test_information_criterion_counts_varying_regressors(spark, sf01):
    got = {r.model: r.k for r in q.model_information_criterion(spark, sf01).collect()}
    assert got["regression"] == 4


def test_rewritten_logs_lose_days_that_are_gone(spark, scratch):
    def write(days):
        rows = spark.createDataFrame(
            [feed_row(u, when=ts(d)) for d, u in days], schemas.FEED_SCHEMA)
        jobs.write_clean_logs(rows, "feed", f"{scratch}/clean", f"{scratch}/rejected")
        return sorted((r.event_date.day, r.user_id) for r in spark.read.parquet(f"{scratch}/clean").collect())
    assert write([(5, 1), (6, 1)]) == [(5, 1), (6, 1)]
    assert write([(6, 2)]) == [(6, 2)]


def test_backfill_follows_changed_logs(spark, scratch):
    def slices(rows):
        feed = logs.clean_feed(spark.createDataFrame(rows, schemas.FEED_SCHEMA))
        messages = logs.clean_messages(spark.createDataFrame([], schemas.MESSAGE_SCHEMA))
        out = jobs.backfill(spark, feed, messages, f"{scratch}/slices", f"{scratch}/progress")
        return {r.event_date.day: r.views for r in out.where("dimension = 'os'").collect()}
    assert slices([feed_row(1, when=ts(5)), feed_row(1, when=ts(6))]) == {5: 1, 6: 1}
    assert slices([feed_row(1, when=ts(6)), feed_row(1, when=ts(6, 13))]) == {6: 2}
