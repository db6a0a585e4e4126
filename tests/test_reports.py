"""Report figures, digests and the once-per-run outbox."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import audience, reports
from feedlens.plans import jobs
from feedlens.sources import logs
from tests.rawtables import feed_row, message_row, ts


def test_ctr_percentage_rounds_half_even(spark):
    df = spark.createDataFrame([(149577, 686573)], "likes long, views long")
    v = df.select(F.bround(F.col("likes") / F.col("views") * 100, 2).alias("v")).first().v
    assert v == 21.79


def test_overlap_counts(spark):
    feed = logs.clean_feed(spark.createDataFrame([feed_row(u) for u in (1, 2, 3)], schemas.FEED_SCHEMA))
    msgs = logs.clean_messages(spark.createDataFrame([message_row(3, 9), message_row(4, 1)], schemas.MESSAGE_SCHEMA))
    r = reports.service_overlap(feed, msgs).first()
    assert (r.feed_only, r.messenger_only, r.both, r.feed_users, r.total_users) == (2, 1, 1, 3, 4)
    s = audience.service_shares(reports.service_overlap(feed, msgs)).first()
    assert s.feed_only_share == 0.5 and s.messenger_share == 0.5


def test_mau_keeps_years_apart(spark):
    p = __import__("feedlens.config", fromlist=["LogPeriod"]).LogPeriod("2024-01-01 00:00:00", "2026-01-01 00:00:00")
    rows = [feed_row(1, when=dt.datetime(2024, 1, 5)), feed_row(1, when=dt.datetime(2025, 1, 5))]
    feed = logs.clean_feed(spark.createDataFrame(rows, schemas.FEED_SCHEMA), p)
    msgs = logs.clean_messages(spark.createDataFrame([], schemas.MESSAGE_SCHEMA), p)
    assert reports.mau_by_service(feed, msgs).count() == 2


def test_lifecycle_statuses(spark):
    weeks = [dt.date(2025, 11, 3), dt.date(2025, 11, 10), dt.date(2025, 11, 24)]
    days = spark.createDataFrame([(1, d) for d in weeks] + [(2, dt.date(2025, 11, 24))], "user_id long, event_date date")
    got = {(r.week_start, r.status): r.users for r in audience.weekly_lifecycle(days).collect()}
    assert got[(weeks[0], "new")] == 1
    assert got[(weeks[1], "retained")] == 1
    assert got[(dt.date(2025, 11, 17), "gone")] == 1
    assert got[(weeks[2], "returned")] == 1 and got[(weeks[2], "new")] == 1
    assert len(got) == 4 * 4


def test_retention_by_segment_uses_first_row_and_zero_fills(spark):
    t = dt.datetime
    rows = [
        # user 1: two rows at the same first instant; the smaller platform wins the tie
        (1, t(2025, 11, 3, 8), "iOS", "ads"), (1, t(2025, 11, 3, 8), "Android", "ads"),
        (1, t(2025, 11, 5, 9), "iOS", "organic"),
        # user 2: first row has no platform, a later row that day has one; the known value is not borrowed
        (2, t(2025, 11, 3, 7), None, "organic"), (2, t(2025, 11, 3, 9), "iOS", "organic"),
        # user 3: many rows on one day, back on day 1
        *[(3, t(2025, 11, 3, 10, m), "Android", "ads") for m in range(50)],
        (3, t(2025, 11, 4, 10), "Android", "ads"),
    ]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, os string, source string")
    df = df.withColumn("event_date", F.to_date("ts"))
    got = {(r.os, r.source, r.day_number): (r.cohort_size, r.users)
           for r in audience.retention_by_segment(audience.segment_cohort_days(df)).collect()}
    assert got[("Android", "ads", 0)] == (2, 2)
    assert got[("Android", "ads", 1)] == (2, 1)
    assert got[("Android", "ads", 2)] == (2, 1)
    assert got[(None, "organic", 0)] == (1, 1) and got[(None, "organic", 2)] == (1, 0)
    assert len(got) == 2 * 3


def test_conversion_funnel_respects_step_order(spark):
    t = dt.datetime
    feed = [
        (1, "like", t(2025, 11, 3, 7)), (1, "view", t(2025, 11, 3, 8)),   # like before the first view only
        (2, "view", t(2025, 11, 3, 8)), (2, "like", t(2025, 11, 3, 9)),   # message before the like only
        (3, "view", t(2025, 11, 3, 8)), (3, "like", t(2025, 11, 3, 9)),   # message at the like's instant
        (4, "view", t(2025, 11, 3, 8)), (4, "like", t(2025, 11, 3, 8)),   # no message at all
        *[(5, "like", t(2025, 11, 3, 10, m)) for m in range(40)], (5, "view", t(2025, 11, 3, 9)),
    ]
    msgs = [(2, t(2025, 11, 3, 8, 30)), (3, t(2025, 11, 3, 9)), (5, t(2025, 11, 3, 10, 20))]
    f = spark.createDataFrame(feed, "user_id long, action string, ts timestamp_ntz").withColumn("event_date", F.to_date("ts"))
    m = spark.createDataFrame(msgs, "user_id long, ts timestamp_ntz").withColumn("event_date", F.to_date("ts"))
    r = audience.conversion_funnel(f, m).collect()
    assert len(r) == 1
    assert (r[0].viewers, r[0].likers, r[0].messagers) == (5, 4, 2)
    assert r[0].message_rate == 0.5 and r[0].conversion == 0.4


def test_feed_report_sends_once_per_run_date(spark, sf001, scratch):
    feed = logs.load_clean_feed(spark, sf001)
    for _ in range(2):
        rows = jobs.feed_report(spark, feed, "2026-02-16", f"{scratch}/outbox", f"{scratch}/charts").collect()
    assert len(rows) == 7
    outbox = spark.read.parquet(f"{scratch}/outbox").collect()
    assert len(outbox) == 1 and outbox[0].key == "feed_report/2026-02-16"
    charts = spark.read.parquet(f"{scratch}/charts")
    assert charts.count() == 7 * 4


def test_alert_check_sends_each_alert_once(spark, sf001, scratch):
    feed, msgs = logs.load_clean_feed(spark, sf001), logs.load_clean_messages(spark, sf001)
    a = jobs.alert_check(spark, feed, msgs, "2026-01-20 20:22:00", f"{scratch}/outbox", f"{scratch}/charts").count()
    b = jobs.alert_check(spark, feed, msgs, "2026-01-20 20:22:00", f"{scratch}/outbox", f"{scratch}/charts").count()
    assert a == b
    import os
    if os.path.exists(f"{scratch}/outbox"):
        assert spark.read.parquet(f"{scratch}/outbox").count() == a
