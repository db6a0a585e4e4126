"""Validation, per-user daily tables, slices, idempotent loads and restartable backfill."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import etl
from feedlens.plans import jobs
from feedlens.sources import logs, sinks
from tests.rawtables import feed_row, message_row, ts, write_tables


def test_schema_check_rejects_wrong_types(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "user_id string, action string")
    bad.write.parquet(f"{scratch}/feed_actions.parquet")
    with pytest.raises(logs.SchemaMismatch):
        logs.read_feed(spark, scratch)


def test_rejections_keep_one_reason_in_order(spark):
    rows = [feed_row(None, when=ts(1)), feed_row(None, when=dt.datetime(1970, 1, 1)),
            feed_row(2, when=dt.datetime(2031, 1, 1), action="junk"), feed_row(3, action=" share "),
            feed_row(4, action=None), feed_row(5, action=" VIEW ")]
    raw = spark.createDataFrame(rows, schemas.FEED_SCHEMA)
    reasons = [(r.user_id, r.reason) for r in logs.feed_quarantine(raw).collect()]
    assert sorted(reasons, key=str) == sorted([(None, "null_user"), (None, "null_user"), (2, "ts_out_of_period"),
                                               (3, "bad_action"), (4, "bad_action")], key=str)
    clean = logs.clean_feed(raw).collect()
    assert [(r.user_id, r.action) for r in clean] == [(5, "view")]


def test_normalisation_and_repeats(spark):
    rows = [feed_row(1, os="ios "), feed_row(1, os="ios "), feed_row(1, os="IOS"), feed_row(2, os="Symbian"),
            feed_row(3, source=" Organic", city="Tartu  ", age=117, gender=7)]
    clean = logs.clean_feed(spark.createDataFrame(rows, schemas.FEED_SCHEMA))
    got = sorted((r.user_id, r.os, r.source, r.city, r.age, r.gender) for r in clean.collect())
    assert got == [(1, "iOS", "ads", "Moscow", 30, 0), (1, "iOS", "ads", "Moscow", 30, 0),
                   (2, None, "ads", "Moscow", 30, 0), (3, "Android", "organic", "Tartu", None, None)]


def _clean_messages(spark, rows):
    return logs.clean_messages(spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA))


def test_sent_and_received_counts(spark):
    day = ts(3)
    rows = [message_row(1, 2, day), message_row(1, 2, day + dt.timedelta(minutes=1)), message_row(3, 2, day),
            message_row(2, 1, day), message_row(1, 4, day)]
    m = _clean_messages(spark, rows)
    received = {r.user_id: (r.messages_received, r.users_received) for r in etl.user_daily_received(m).collect()}
    assert received[2] == (3, 2)
    sent = {r.user_id: (r.messages_sent, r.users_sent) for r in etl.user_daily_sent(m).collect()}
    assert sent[1] == (3, 2)
    joined = {r.user_id for r in etl.user_daily_messages(etl.user_daily_sent(m), etl.user_daily_received(m)).collect()}
    assert 4 not in joined and joined == {1, 2, 3}


def test_activity_zero_fills_and_matches_null_keys(spark):
    feed = logs.clean_feed(spark.createDataFrame([feed_row(1, os=None), feed_row(2)], schemas.FEED_SCHEMA))
    msgs = _clean_messages(spark, [message_row(1, 5, os=None), message_row(3, 5)])
    act = {r.user_id: r for r in etl.activity_from_logs(feed, msgs).collect()}
    assert act[1].views == 1 and act[1].messages_sent == 1 and act[1].os is None
    assert act[2].messages_sent == 0 and act[3].views == 0
    assert len(act) == 3


def test_slices_reconcile_and_keep_gender_values(spark, sf001):
    act = etl.activity_from_logs(logs.load_clean_feed(spark, sf001), logs.load_clean_messages(spark, sf001))
    slices = etl.dimension_slices(act)
    totals = slices.groupBy("event_date", "dimension").agg(*[F.sum(m).alias(m) for m in schemas.MEASURES])
    per_day = totals.groupBy("event_date").agg(*[F.countDistinct(m).alias(m) for m in schemas.MEASURES])
    assert all(all(r[m] == 1 for m in schemas.MEASURES) for r in per_day.collect())
    genders = {r.dimension_value for r in slices.where("dimension = 'gender'").collect()}
    assert {"0", "1"} <= genders


def test_daily_load_twice_changes_nothing(spark, sf001, scratch):
    feed, msgs = logs.load_clean_feed(spark, sf001), logs.load_clean_messages(spark, sf001)
    target = f"{scratch}/slices"
    first = sorted(map(tuple, jobs.daily_etl(spark, feed, msgs, "2026-02-16", target).collect()), key=str)
    second = sorted(map(tuple, jobs.daily_etl(spark, feed, msgs, "2026-02-16", target).collect()), key=str)
    assert first == second and first
    assert sinks.read_partitioned(spark, target, schemas.SLICE_SCHEMA).count() == len(first)


def test_backfill_restart_after_a_stop(spark, sf001, scratch):
    feed, msgs = logs.load_clean_feed(spark, sf001), logs.load_clean_messages(spark, sf001)
    target, progress = f"{scratch}/slices", f"{scratch}/progress"
    full = jobs.backfill(spark, feed, msgs, f"{scratch}/expected", f"{scratch}/expected_progress")
    expected = sorted(map(tuple, full.collect()), key=str)
    # A stopped run: one chunk finished and recorded, a second chunk written but not recorded.
    sinks.create_table_if_absent(spark, target, schemas.SLICE_SCHEMA)
    first_days = jobs.daily_slices(feed, msgs, "2025-10-27", "2025-11-05")
    sinks.overwrite_partitions(first_days, target)
    days = [r.event_date for r in first_days.select("event_date").distinct().collect()]
    spark.createDataFrame([(d,) for d in days], "event_date date").write.parquet(progress)
    sinks.overwrite_partitions(jobs.daily_slices(feed, msgs, "2025-11-06", "2025-11-20"), target)
    resumed = jobs.backfill(spark, feed, msgs, target, progress, days_per_run=20)
    assert sorted(map(tuple, resumed.collect()), key=str) == expected
