"""Charts of alerts, checks of experiment splits, adjusted experiment results and the likes-per-post forecast."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from feedlens import schemas
from feedlens.operators import experiments, forecast
from feedlens.plans import queries as q
from feedlens.sources import logs
from tests.rawtables import feed_row, ts, write_tables

FIRST_DAY, LAST_DAY = dt.date(2025, 12, 8), dt.date(2025, 12, 9)


def _experiment(end_date=LAST_DAY):
    return (1, "made-up test", 1, 2, FIRST_DAY, end_date, "ctr")


def test_alert_charts_end_at_their_alert(spark, sf01):
    alerts = {(r.service, r.metric): r for r in q.alert_check(spark, sf01).collect()}
    q.alert_charts(spark, sf01).count()
    rows = q.alert_charts(spark, sf01).collect()
    assert len({(r.service, r.metric, r.ts) for r in rows}) == len(rows)
    assert {(r.service, r.metric) for r in rows} == set(alerts)
    for (service, metric), alert in alerts.items():
        last = max((r for r in rows if (r.service, r.metric) == (service, metric)), key=lambda r: r.ts)
        assert (last.ts, last.alert_ts, last.value, last.up, last.low) == (
            alert.ts, alert.ts, alert.value, alert.up, alert.low)
        assert min(r.ts for r in rows) >= dt.datetime(2026, 1, 19)


def test_uneven_split_is_found(spark, scratch):
    feed = [feed_row(u, when=ts(8), exp_group=1 if u < 520 else 2) for u in range(1000)]
    feed += [feed_row(0, when=ts(9), exp_group=2), feed_row(2000, when=ts(20), exp_group=2)]
    late = (2, "not started", 1, 2, dt.date(2026, 3, 1), None, "ctr")
    write_tables(spark, scratch, feed, experiments=[_experiment(), late])
    rows = {r.experiment_id: r for r in q.experiment_split_check(spark, scratch).collect()}
    got = rows[1]
    assert (got.control_users, got.treatment_users, got.users_in_both) == (520, 481, 1)
    chi2 = 39**2 / 1001
    assert got.chi2 == pytest.approx(chi2)
    assert got.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
    assert not got.uneven
    assert tuple(rows[2])[1:] == (0, 0, 0, None, None, None)


def test_adjustment_by_earlier_ctr(spark, scratch):
    """Against the same figures worked out in numpy; user 7 has no earlier views."""
    rnd = np.random.default_rng(3)
    feed, x, y = [], {}, {}
    for user in range(8):
        arm = 1 + user % 2
        before, during = rnd.integers(0, 9), rnd.integers(0, 9)
        for day, likes in ((6, before), (8, during)):
            if day == 6 and user == 7:
                continue
            feed += [feed_row(user, "view", ts(day, 10, m), exp_group=arm) for m in range(10)]
            feed += [feed_row(user, "like", ts(day, 11, m), exp_group=arm) for m in range(likes)]
        x[user], y[user] = None if user == 7 else before / 10, during / 10
    write_tables(spark, scratch, feed, experiments=[_experiment()])
    got = q.experiments_cuped_report(spark, scratch).collect()
    assert len(got) == 1
    mean = np.mean([v for v in x.values() if v is not None])
    xs = np.array([mean if v is None else v for v in x.values()])
    ys = np.array(list(y.values()))
    theta = np.cov(xs, ys, ddof=0)[0, 1] / xs.var()
    adjusted = ys - theta * (xs - mean)
    assert got[0].matched == 7
    assert got[0].theta == pytest.approx(theta)
    assert got[0].variance_ratio == pytest.approx(adjusted.var() / ys.var())
    assert (got[0].mean1, got[0].mean2) == pytest.approx((adjusted[::2].mean(), adjusted[1::2].mean()))


def test_experiment_without_rows_keeps_its_row(spark):
    none = spark.createDataFrame([], schemas.FEED_SCHEMA)
    exps = spark.createDataFrame([_experiment()], schemas.EXPERIMENTS_SCHEMA)
    row = experiments.cuped_report(logs.clean_feed(none), exps).first()
    assert (row.matched, row.theta, row.variance_ratio, row.n1, row.p_value) == (0, 0.0, None, 0, None)


def test_holdout_predictions_ignore_held_out_days(spark):
    start = dt.date(2025, 11, 1)
    rows = [(start + dt.timedelta(i), 1.0 + i % 7 / 10) for i in range(70)]
    changed = [(d, v if i < 40 else 9.0 * i) for i, (d, v) in enumerate(rows)]
    found = []
    for data in (rows, changed, rows[:50]):
        out = forecast.forecast_with_holdout(spark.createDataFrame(data, "event_date date, y double"), "y").collect()
        found.append({r.event_date: r.prediction for r in out if r.part == "holdout"})
    assert found[0] == found[1] and len(found[0]) == 30
    assert found[2] == {}
