"""Options and building blocks: receivers kept, gaps filled, digests, alert texts, z-score round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import anomaly, etl
from feedlens.plans import queries as q
from feedlens.sources import logs
from tests.rawtables import feed_row, message_row, ts


def test_keep_receivers_adds_receive_only_users(spark):
    day = ts(3)
    rows = [message_row(1, 2, day), message_row(1, 2, day + dt.timedelta(minutes=1)), message_row(3, 2, day),
            message_row(2, 1, day), message_row(1, 4, day)]
    m = logs.clean_messages(spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA))
    out = {r.user_id: r for r in etl.user_daily_messages(etl.user_daily_sent(m), etl.user_daily_received(m),
                                                         keep_receivers=True).collect()}
    assert out[4].messages_sent == 0 and out[4].messages_received == 1 and out[4].os is None
    assert out[2].messages_received == 3 and out[2].users_received == 2


def test_fill_gaps_adds_zero_buckets(spark):
    rows = [feed_row(1, when=ts(1, 10, 0)), feed_row(2, when=ts(1, 10, 50))]
    f = logs.clean_feed(spark.createDataFrame(rows, schemas.FEED_SCHEMA))
    out = anomaly.feed_bucket_metrics(f, fill_gaps=True).orderBy("ts").collect()
    assert [r.hm for r in out] == ["10:00", "10:15", "10:30", "10:45"]
    assert [r.views for r in out] == [1, 0, 0, 1]
    assert out[1].ctr is None


def test_zscore_forecast_converts_back_to_the_plain_forecast(spark, sf001):
    back = {(r.trend, r.event_date): r for r in q.destandardize(spark, sf001).collect()}
    plain = {(r.trend, r.event_date): r for r in q.trend_forecast(spark, sf001).collect()}
    assert back.keys() == plain.keys()
    for k, r in plain.items():
        assert back[k].prediction == pytest.approx(r.prediction, rel=1e-6)
        assert back[k].prediction_95 == pytest.approx(r.prediction_95, rel=1e-6)


def test_digest_and_chart_describe_the_latest_day(spark, sf001):
    d = q.feed_digest(spark, sf001).first()
    k = q.daily_feed_kpis(spark, sf001).where(F.col("event_date") == d.event_date).first()
    assert f"{k.dau} active users" in d.text and f"{k.views} views" in d.text
    chart = q.chart_series(spark, sf001)
    assert {r.metric for r in chart.select("metric").distinct().collect()} == {"dau", "views", "likes", "ctr_pct"}


def test_alert_texts_cover_every_anomaly(spark, sf001):
    flags = q.detect_anomalies(spark, sf001).where("is_anomaly").count()
    texts = q.anomaly_alerts(spark, sf001)
    assert texts.count() == flags
    assert texts.where(F.col("text").startswith("Anomaly in ")).count() == flags


def test_forecast_predict_covers_six_models(spark, sf001):
    out = q.forecast_predict(spark, sf001)
    assert out.select("model").distinct().count() == 6
    assert out.count() == 6 * 30
    assert out.where("prediction_5 > prediction OR prediction > prediction_95").count() == 0


def test_repeats_are_looked_for_only_after_the_shuffle(spark):
    """Before it, a task's hash table would hold nearly every row of its input split."""
    raw = spark.createDataFrame([feed_row(1), feed_row(1), feed_row(2)], schemas.FEED_SCHEMA)
    clean = logs.clean_feed(raw)
    before_shuffle = clean._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "Aggregate" not in before_shuffle
    assert clean.count() == 2


def test_rows_around_anomalies_come_from_two_buckets(spark):
    raw = spark.createDataFrame([feed_row(i, when=ts(1, minute=15 * i)) for i in range(4)], schemas.FEED_SCHEMA)
    anomalies = spark.createDataFrame([("feed", "views", ts(1, minute=30), ts(1, minute=15)),
                                       ("messenger", "users", ts(1), None)],
                                      "service string, metric string, ts timestamp_ntz, previous_ts timestamp_ntz")
    rows = anomaly.rows_around_anomalies(raw, anomalies, "feed")
    assert rows.columns == raw.columns and sorted(r.user_id for r in rows.collect()) == [1, 2]
