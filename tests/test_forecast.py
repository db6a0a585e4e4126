"""Trend fits, backtest folds, error metrics and the damped local-trend model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import damped_trend, forecast


def _series(spark, n, f):
    d0 = dt.date(2025, 1, 1)
    rows = [(d0 + dt.timedelta(days=i), int(100 + i), 0, 0, float(f(i)), 0) for i in range(n)]
    return spark.createDataFrame(rows, "event_date date, dau long, actions long, messages long, "
                                       "total_activity double, campaign int")


def test_linear_trend_is_recovered_exactly(spark):
    fit = {r.trend: r for r in forecast.trend_fit(_series(spark, 30, lambda t: 3 + 2 * t)).collect()}
    assert fit["linear"].intercept == pytest.approx(3.0)
    assert fit["linear"].slope == pytest.approx(2.0)
    assert fit["linear"].sse == pytest.approx(0.0, abs=1e-12)


def test_backtest_folds_for_76_days(spark):
    s = _series(spark, 76, lambda t: t)
    splits = forecast.backtest_splits(s)
    folds = splits.where("window = 'expanding'").select("fold").distinct().count()
    assert folds == 9
    last = splits.where("fold = 9 AND role = 'test' AND window = 'expanding'").agg(
        F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    assert last.lo == dt.date(2025, 1, 1) + dt.timedelta(days=63)
    assert last.hi == dt.date(2025, 1, 1) + dt.timedelta(days=69)
    rolling = splits.where("window = 'rolling' AND role = 'train'").groupBy("fold").count().collect()
    assert {r["count"] for r in rolling} == {7}


def test_training_dates_precede_test_dates(spark):
    splits = forecast.backtest_splits(_series(spark, 40, lambda t: t))
    agg = splits.groupBy("window", "fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("event_date"))).alias("train_max"),
        F.min(F.when(F.col("role") == "test", F.col("event_date"))).alias("test_min")).collect()
    assert all(r.train_max < r.test_min for r in agg)


def test_perfect_trend_has_zero_backtest_error(spark):
    s = _series(spark, 40, lambda t: 3 + 2 * t)
    sp = forecast.backtest_splits(s)
    scores = forecast.backtest_scores(forecast.backtest_predict(sp, s), sp, s)
    linear = {r.metric: r.value for r in scores.where("model = 'linear'").collect()}
    for m in ("mae", "mse", "rmse", "smape", "wmape", "mape"):
        assert linear[m] == pytest.approx(0.0, abs=1e-9)


def test_best_model_breaks_ties_by_name(spark):
    scores = spark.createDataFrame([("expanding", "b", "mae", 1.0), ("expanding", "a", "mae", 1.0),
                                    ("expanding", "c", "mae", None)], "window string, model string, metric string, value double")
    r = forecast.best_model(scores).first()
    assert (r.model, r.value) == ("a", 1.0)


def test_nonnegative_regression_drops_constant_and_negative_regressors():
    t = np.arange(20, dtype=float)
    dau = np.sin(t) * 10 + 50
    y = 5 + 2 * t - 3 * dau
    base = np.column_stack([np.ones(20), t])
    regs = np.column_stack([dau, np.zeros(20)])
    (b0, b1), coef = damped_trend.nonnegative_lstsq(base, regs, y)
    assert coef[0] == 0.0 and coef[1] == 0.0


def test_damped_model_follows_a_linear_series():
    t = np.arange(60, dtype=float)
    p = damped_trend.fit(t, 10 + 3 * t, np.zeros((60, 0)), "linear")
    mean, sd = damped_trend.predict(p, np.array([60.0, 61.0]), np.zeros((2, 0)), np.array([1, 2]), "linear")
    assert mean == pytest.approx([190.0, 193.0], abs=1e-6)
    assert np.all(np.isfinite(sd))


def test_damped_fit_is_repeatable_across_runs(spark):
    s = _series(spark, 50, lambda t: 100 + 5 * t + (t % 7) * 3)
    a = forecast.damped_trend_fit(s).orderBy("model").collect()
    b = forecast.damped_trend_fit(s.repartition(3)).orderBy("model").collect()
    assert a == b
    assert len(a) == 6
