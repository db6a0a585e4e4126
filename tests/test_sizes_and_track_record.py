"""The sample-size search, fair backtests, and jobs whose results follow from simpler ones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators import experiments, forecast, power
from feedlens.operators.sizing import spread
from feedlens.plans import queries


def _units(spark, likes=True):
    rnd = random.Random(3)
    views = [rnd.choice([5, 10, 20, 40, 60]) for _ in range(300)]
    rows = [(i, v, sum(rnd.random() < 0.2 for _ in range(v)) * likes) for i, v in enumerate(views)]
    return spark.createDataFrame(rows, "user_id long, views long, likes long")


def test_the_size_found_has_the_power_asked_for(spark):
    units = _units(spark)
    scenarios = [{"name": "all", "threshold": 30, "triggered": False}, {"name": "some", "threshold": 30, "triggered": True}]
    sizes = power.required_sizes(units, 300, scenarios, replicates=5000)
    assert sizes["some"] < sizes["all"]
    for share, low, high in ((1.0, 0.785, 0.83), (0.95, 0.75, 0.81)):
        tried = [s | {"size": share * sizes[s["name"]]} for s in scenarios]
        rates = power.rejection_rate(power.simulated_tests(units, 300, tried, 20_000, seed=99)).collect()
        assert len(rates) == 2 and all(low <= r.rate <= high for r in rates), rates


def test_no_size_detects_an_uplift_without_likes(spark):
    scenario = {"name": "t", "threshold": 30, "triggered": False}
    assert power.required_sizes(_units(spark, likes=False), 300, [scenario]) == {"t": None}


def test_heavy_rows_are_spread_over_tasks(spark):
    rows = _units(spark).coalesce(1)
    assert spread(rows, "user_id").select(F.spark_partition_id()).distinct().count() > 1


def _series(spark, changed_from=None):
    """A made-up daily series; from day `changed_from` on, its figures are others."""
    rnd, rows = random.Random(5), []
    for day in range(84):
        dau = 100 + day + rnd.randint(-9, 9)
        if changed_from is not None and day >= changed_from:
            dau *= 3
        rows.append((dt.date(2025, 11, 3) + dt.timedelta(days=day), dau, 4 * dau + rnd.randint(-20, 20), int(day % 30 > 24)))
    return spark.createDataFrame(rows, "event_date date, dau long, total_activity long, campaign int")


def test_a_forecast_never_knows_its_own_week_or_later(spark):
    """Fold 9 tests days 63 to 69; changing everything from day 63 on must leave folds 8 and 9 as they were."""
    key = lambda r: (r.fold, r.event_date)
    plain, changed = (
        {key(r): r for r in forecast.track_record(_series(spark, day)).collect()} for day in (None, 63))
    early = [k for k in plain if k[0] <= 9]
    assert len(plain) == 28 and len(early) == 14
    for k in early:
        for column in ("prediction_5", "prediction", "prediction_95", "days_ahead"):
            assert changed[k][column] == pytest.approx(plain[k][column])
    assert any(changed[k].prediction != pytest.approx(plain[k].prediction) for k in plain if k[0] > 9)
    assert all(r.prediction_5 <= r.prediction <= r.prediction_95 for r in plain.values())


def test_backtest_of_a_model_with_active_users_forecasts_them(spark):
    splits = forecast.backtest_splits(_series(spark)).where("fold = 9")
    predictions = [
        {(r.window, r.event_date): r.prediction for r in forecast.damped_backtest_predict(
            splits, _series(spark, day), models=("dlt_linear_dau",)).collect()} for day in (None, 63)]
    assert predictions[0] == pytest.approx(predictions[1])


def test_chained_forecast_uses_the_forecast_of_active_users(spark):
    rows = forecast.forecast_chained(_series(spark), periods=5).orderBy("horizon").collect()
    assert [r.horizon for r in rows] == [1, 2, 3, 4, 5]
    assert all(abs(r.prediction - 4 * r.dau_forecast) < 0.1 * r.prediction for r in rows)


def test_bootstrap_difference_summarises_replicates(spark):
    control, treatment = [0.1 * i for i in range(41)], [0.1 * i + (1 if i else -1) for i in range(41)]
    rows = [(i, arm, ctr) for arm, ctrs in ((1, control), (2, treatment)) for i, ctr in enumerate(ctrs)]
    r = experiments.bootstrap_difference(spark.createDataFrame(rows, "replicate int, exp_group int, ctr double")).first()
    assert r.replicates == 41 and r.mean_diff == pytest.approx(39 / 41) and r.share_above_zero == pytest.approx(40 / 41)
    assert r.ci_low == pytest.approx(1.0) and r.ci_high == pytest.approx(1.0)


def test_sql_text_and_digest_read_the_validated_logs(spark, sf001):
    views = queries.sql_query(spark, sf001, "SELECT count(*) AS n FROM {feed} WHERE action = 'view'").first().n
    assert views == queries._feed(spark, sf001).where("action = 'view'").count()
    overlap = queries.service_overlap(spark, sf001).first()
    text = queries.audience_digest(spark, sf001).first().text
    assert text == (f"Audience: {overlap.total_users} users in total, {overlap.feed_only} use only the feed, "
                    f"{overlap.messenger_only} only the messenger, {overlap.both} both")
