"""Streaming jobs fed by several files, one micro-batch each, compared with the batch results."""

from __future__ import annotations

import datetime as dt

import os

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import anomaly
from feedlens.plans import jobs
from feedlens.sources import logs
from feedlens.streaming import alerts, buckets, corrections
from feedlens.streaming import etl as stream_etl
from tests.rawtables import feed_row, message_row


def _split(spark, raw, folder, parts, seed=1):
    """Writes `raw` as `parts` files in random order; some repeated rows land in different files."""
    os.makedirs(folder, exist_ok=True)
    tagged = raw.withColumn("_p", F.floor(F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        tagged.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(f"{folder}/part{p:02d}")
    return folder


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_etl_equals_batch_and_survives_a_restart(spark, sf001, scratch):
    feed_raw, msg_raw = logs.read_feed(spark, sf001), logs.read_messages(spark, sf001)
    feed_dir = _split(spark, feed_raw, f"{scratch}/in/feed", 3)
    msg_dir = _split(spark, msg_raw, f"{scratch}/in/msg", 3)
    target, state = f"{scratch}/slices", f"{scratch}/state"
    first = stream_etl.run_stream_daily_etl(spark, f"{feed_dir}/*", f"{msg_dir}/*", target, state,
                                            max_files_per_trigger=1)
    batch = jobs.backfill(spark, logs.clean_feed(feed_raw), logs.clean_messages(msg_raw), f"{scratch}/b",
                          f"{scratch}/bp")
    assert _sorted(first) == _sorted(batch)
    # Late rows for an old day, plus repeats of rows already seen, arrive after a restart.
    late = feed_raw.where(F.to_date("ts") == F.lit("2025-11-03").cast("date")).limit(20)
    late.coalesce(1).write.parquet(f"{feed_dir}/part99")
    again = stream_etl.run_stream_daily_etl(spark, f"{feed_dir}/*", f"{msg_dir}/*", target, state,
                                            max_files_per_trigger=1)
    assert _sorted(again) == _sorted(batch)
    extra = late.withColumn("ts", F.col("ts") + F.expr("INTERVAL 1 SECOND"))
    extra.coalesce(1).write.parquet(f"{feed_dir}/part98")
    moved = stream_etl.run_stream_daily_etl(spark, f"{feed_dir}/*", f"{msg_dir}/*", target, state)
    all_raw = feed_raw.unionByName(extra)
    batch2 = jobs.backfill(spark, logs.clean_feed(all_raw), logs.clean_messages(msg_raw), f"{scratch}/b2",
                           f"{scratch}/bp2")
    assert _sorted(moved) == _sorted(batch2)
    q = spark.read.parquet(f"{state}/quarantine/feed").count()
    arrived = feed_raw.unionByName(late).unionByName(extra)
    assert q == logs.feed_quarantine(arrived).count()


def test_late_row_recomputes_only_its_own_group_of_users(spark, scratch):
    day = dt.datetime(2025, 12, 1, 9)
    feed = [feed_row(user, when=day) for user in range(40)]
    sent = [message_row(user, (user + 1) % 40, day) for user in range(40)]
    spark.createDataFrame(feed, schemas.FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/a")
    spark.createDataFrame(sent, schemas.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/messages/a")
    run = lambda groups=4: stream_etl.run_stream_daily_etl(
        spark, f"{scratch}/feed/*", f"{scratch}/messages/*", f"{scratch}/slices", f"{scratch}/state", groups=groups)

    def files():
        found = {}
        for folder, _, names in os.walk(f"{scratch}/state/parts"):
            if "user_group=" in folder:
                found[folder] = {n for n in names if n.endswith(".parquet")}
        return found

    before_total, before = run().where("dimension = 'os'").first(), files()
    assert len(before) == 4
    late = [feed_row(7, "like", when=day + dt.timedelta(hours=1)), feed_row(7, when=day)]  # the second is a repeat
    spark.createDataFrame(late, schemas.FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/b")
    after_total, after = run().where("dimension = 'os'").first(), files()
    assert sum(before[f] != after[f] for f in before) == 1
    assert (before_total.views, before_total.likes, before_total.messages_received) == (40, 0, 40)
    assert (after_total.views, after_total.likes, after_total.messages_received) == (40, 1, 40)
    with pytest.raises(ValueError):
        run(groups=5)


def test_stream_buckets_are_final_windows_of_the_batch_buckets(spark, sf001, scratch):
    feed_raw = logs.read_feed(spark, sf001)
    feed_dir = _split(spark, feed_raw.orderBy("ts"), f"{scratch}/in/feed", 1)
    out = buckets.run_feed_buckets(spark, f"{feed_dir}/*", f"{scratch}/b", f"{scratch}/ck")
    batch = anomaly.feed_bucket_metrics(logs.clean_feed(feed_raw)).select("ts", "users", "views", "likes")
    j = out.join(batch.withColumnsRenamed({"users": "bu", "views": "bv", "likes": "bl"}), "ts", "left")
    assert j.where("bu IS NULL").count() == 0
    assert j.where("users > bu OR views > bv OR likes > bl").count() == 0
    emitted = out.agg(F.sum(F.col("views") + F.col("likes"))).first()[0]
    total = batch.agg(F.sum(F.col("views") + F.col("likes"))).first()[0]
    assert emitted >= 0.97 * total
    again = buckets.run_feed_buckets(spark, f"{feed_dir}/*", f"{scratch}/b", f"{scratch}/ck")
    assert again.count() == out.count()


def test_corrections_bring_back_rows_that_the_bucket_stream_dropped(spark, scratch):
    """The second file holds late rows, a repeat, and rows of a window that was still open."""
    start = dt.datetime(2025, 12, 1)
    at = lambda minute: start + dt.timedelta(minutes=minute)
    files = [
        [feed_row(user, when=at(minute)) for minute in (1, 20, 50, 70) for user in (1, 2)],
        [feed_row(3, "like", at(2)), feed_row(1, when=at(1)), feed_row(3, when=at(73)), feed_row(1, when=at(36))],
        [feed_row(1, when=at(200)), feed_row(4, when=at(21))],
        [feed_row(1, when=at(260))],
    ]
    for number, rows in enumerate(files):
        spark.createDataFrame(rows, schemas.FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/{number}")
    emitted = buckets.run_feed_buckets(spark, f"{scratch}/feed/*", f"{scratch}/b", f"{scratch}/ck", max_files_per_trigger=1)
    run = lambda: corrections.run_feed_corrections(spark, f"{scratch}/feed/*", emitted, f"{scratch}/state",
                                                   max_files_per_trigger=1)
    everything = spark.createDataFrame([r for rows in files for r in rows], schemas.FEED_SCHEMA)
    batch = anomaly.feed_bucket_metrics(logs.clean_feed(everything)).select("ts", "users", "views", "likes", "ctr")
    want = _sorted(batch.where(F.col("ts") < F.lit(at(225)).cast("timestamp_ntz")))
    assert len(want) == 6 and _sorted(emitted) != want
    assert _sorted(run()) == want
    assert _sorted(run()) == want


def test_stream_alerts_send_each_alert_once(spark, sf001, scratch):
    feed_dir = _split(spark, logs.read_feed(spark, sf001), f"{scratch}/in/feed", 2)
    msg_dir = _split(spark, logs.read_messages(spark, sf001), f"{scratch}/in/msg", 2)
    state = f"{scratch}/alerts"
    first = alerts.run_stream_alerts(spark, f"{feed_dir}/*", f"{msg_dir}/*", state, max_files_per_trigger=1)
    n = first.count()
    again = alerts.run_stream_alerts(spark, f"{feed_dir}/*", f"{msg_dir}/*", state, max_files_per_trigger=1)
    assert again.count() == n
    if n:
        outbox = spark.read.parquet(f"{state}/outbox")
        assert outbox.count() == outbox.select("key").distinct().count() == n


def test_spike_in_a_stream_of_files_sends_one_alert(spark, scratch):
    """Three users view steadily for a day; in one bucket the same users view ten times as much."""
    start, spike = dt.datetime(2025, 12, 1), 60
    rows = []
    for bucket in range(96):
        for i in range(30 if bucket == spike else 3):
            when = start + dt.timedelta(minutes=15 * bucket, seconds=10 * i)
            rows.append(feed_row(i % 3, when=when, post_id=i))
    for part in range(0, len(rows), 80):
        spark.createDataFrame(rows[part:part + 80], schemas.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{scratch}/feed")
    # Windows close only when both logs have passed them.
    sent = [message_row(1, 2, start + dt.timedelta(days=day)) for day in (0, 1)]
    spark.createDataFrame(sent, schemas.MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{scratch}/messages")
    state = f"{scratch}/alerts"
    found = alerts.run_stream_alerts(spark, f"{scratch}/feed/*.parquet", f"{scratch}/messages/*.parquet", state,
                                     max_files_per_trigger=1).collect()
    assert [(r.metric, r.ts, r.value) for r in found] == [("views", start + dt.timedelta(minutes=15 * spike), 30.0)]
    assert spark.read.parquet(f"{state}/outbox").count() == 1
    for place in (0, 1):
        assert spark.read.parquet(f"{state}/recent/{place}").where("service = 'feed'").count() <= 7


def test_streams_keep_only_the_rows_of_open_windows(spark, scratch):
    """A day of views, one every five minutes: the last two windows are still open after it."""
    start = dt.datetime(2025, 12, 1)
    times = [start + dt.timedelta(minutes=minute) for minute in range(0, 1440, 5)]
    spark.createDataFrame([feed_row(1, when=t) for t in times], schemas.FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/a")
    spark.createDataFrame([message_row(1, 2, t) for t in times], schemas.MESSAGE_SCHEMA).coalesce(1).write.parquet(
        f"{scratch}/messages/a")
    out = buckets.run_feed_buckets(spark, f"{scratch}/feed/*", f"{scratch}/b", f"{scratch}/ck")
    assert out.count() == 94
    assert spark.read.parquet(f"{scratch}/ck/windows/open/0").count() == 6
    alerts.run_stream_alerts(spark, f"{scratch}/feed/*", f"{scratch}/messages/*", f"{scratch}/alerts")
    assert spark.read.parquet(f"{scratch}/alerts/windows/open/0").count() == 12
    assert not os.path.exists(f"{scratch}/ck/query/state") and not os.path.exists(f"{scratch}/alerts/checkpoint/state")


def test_staged_rows_of_a_user_lie_side_by_side(spark, scratch):
    day = dt.datetime(2025, 12, 1)
    feed = [feed_row(i % 7, when=day + dt.timedelta(minutes=i)) for i in range(70)]
    spark.createDataFrame(feed, schemas.FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/a")
    spark.createDataFrame([], schemas.MESSAGE_SCHEMA).write.parquet(f"{scratch}/messages/a")
    stream_etl.run_stream_daily_etl(spark, f"{scratch}/feed/*", f"{scratch}/messages/*", f"{scratch}/slices",
                                    f"{scratch}/state", groups=1)
    users = [r.user_id for r in spark.read.parquet(f"{scratch}/state/staging").coalesce(1).collect()]
    assert users == sorted(users) and len(users) == 70
