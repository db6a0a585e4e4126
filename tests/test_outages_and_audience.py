"""Outage alerts over streams of several files, and the rolling audience kept day by day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import audience
from feedlens.plans import jobs, queries
from feedlens.sources import logs
from feedlens.streaming import outages
from tests.conftest import duck
from tests.frames import assert_same_rows
from tests.rawtables import feed_row, message_row, ts, write_tables

START = dt.datetime(2025, 12, 1)


def _at(*quarters):
    return [START + dt.timedelta(minutes=15 * q, seconds=30) for q in quarters]


def _arrive(spark, folder, name, schema, rows):
    """Adds one file of made-up rows to a streamed log."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _feed(spark, folder, *quarters):
    _arrive(spark, folder, "feed", schemas.FEED_SCHEMA, [feed_row(1, when=w) for w in _at(*quarters)])


def _messages(spark, folder, *quarters):
    _arrive(spark, folder, "messages", schemas.MESSAGE_SCHEMA, [message_row(1, 2, when=w) for w in _at(*quarters)])


def test_each_silence_sends_one_alert(spark, scratch):
    def run():
        found = outages.run_outage_alerts(spark, f"{scratch}/feed/*.parquet", f"{scratch}/messages/*.parquet", f"{scratch}/s")
        quarter = lambda when: None if when is None else round((when - START) / dt.timedelta(minutes=15))
        return sorted((r.service, quarter(r.silent_from), quarter(r.silent_until), r.buckets) for r in found.collect())

    def alerts():
        return sorted(spark.read.parquet(f"{scratch}/s/outbox").select("key").toPandas()["key"])

    _feed(spark, scratch, 0, 1, 2)
    _messages(spark, scratch, 0, 1, 2, 3)
    assert run() == []
    _messages(spark, scratch, 4, 5)  # the feed has stopped, the messenger goes on
    assert run() == [("feed", 3, None, 2)]
    first = ["outage/feed/2025-12-01T00:45"]
    assert alerts() == first
    _messages(spark, scratch, 6, 7, 8)
    assert run() == [("feed", 3, None, 5)] and alerts() == first
    _feed(spark, scratch, 5, 8)  # a late row splits the silence, which was alerted already, and rows resume
    assert run() == [("feed", 3, 5, 2), ("feed", 6, 8, 2)] and alerts() == first
    _feed(spark, scratch, 20)
    assert run() == [("feed", 3, 5, 2), ("feed", 6, 8, 2), ("feed", 9, 20, 11), ("messenger", 9, None, 11)]
    assert alerts() == first + ["outage/feed/2025-12-01T02:15", "outage/messenger/2025-12-01T02:15"]
    assert len(run()) == 4 and len(alerts()) == 3  # a restart sends nothing


def test_outages_do_not_depend_on_the_order_of_files(spark, sf001, scratch):
    want = duck(sf001).execute(outages.OUTAGES_SQL).df()
    assert_same_rows(queries.outage_alerts(spark, sf001).toPandas(), want)
    for name, raw in (("feed", logs.read_feed(spark, sf001)), ("messages", logs.read_messages(spark, sf001))):
        parts = raw.union(raw.limit(50)).withColumn("part", F.floor(F.rand(3) * 3))
        for part in range(3):
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    found = outages.run_outage_alerts(spark, f"{scratch}/feed/*.parquet", f"{scratch}/messages/*.parquet", f"{scratch}/s",
                                      max_files_per_trigger=1)
    assert_same_rows(found.toPandas(), want)


def test_stored_days_give_the_rolling_audience(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        want = duck(folder).execute(audience.ROLLING_AUDIENCE_SQL).df()
        assert_same_rows(queries.rolling_audience(spark, folder).toPandas(), want)


def test_a_stored_day_is_added_alone_and_replaced(spark, scratch):
    feed = [feed_row(1, when=ts(1)), feed_row(2, when=ts(1)), feed_row(1, when=ts(9)), feed_row(3, when=ts(9))]
    data = write_tables(spark, scratch, feed, [message_row(1, 5, when=ts(1)), message_row(4, 5, when=ts(9))])
    clean = [logs.valid_feed(logs.read_feed(spark, data)), logs.valid_messages(logs.read_messages(spark, data))]
    target = f"{scratch}/days"
    jobs.store_audience_days(spark, *clean, target, "2025-12-01", "2025-12-01")
    files = set(os.listdir(f"{target}/event_date=2025-12-01"))
    days = jobs.store_audience_days(spark, *clean, target, "2025-12-09", "2025-12-09")
    assert set(os.listdir(f"{target}/event_date=2025-12-01")) == files
    rows = {(r.service, r.event_date.day): (r.dau, r.wau, r.mau) for r in audience.rolling_audience(days).collect()}
    assert rows["feed", 9] == (2, 2, 3) and rows["messenger", 9] == (1, 1, 2) and rows["app", 9] == (3, 3, 4)
    assert rows["app", 8] == (0, 0, 2) and rows["app", 7] == (0, 2, 2) and len(rows) == 27
    nobody = [frame.limit(0) for frame in clean]
    days = jobs.store_audience_days(spark, *nobody, target, "2025-12-09", "2025-12-09")
    assert days.select("event_date").distinct().collect() == [(dt.date(2025, 12, 1),)]


def test_a_day_that_lost_its_rows_has_no_slices(spark, scratch):
    data = write_tables(spark, scratch, [feed_row(1, when=ts(1)), feed_row(1, when=ts(2))], [message_row(1, 2, when=ts(2))])
    clean = [logs.load_clean_feed(spark, data), logs.load_clean_messages(spark, data)]
    target = f"{scratch}/slices"
    assert jobs.daily_etl(spark, *clean, "2025-12-02", target).count() == 3
    assert jobs.daily_etl(spark, *clean, "2025-12-03", target).count() == 3
    left = [frame.where("event_date < '2025-12-02'") for frame in clean]
    assert jobs.daily_etl(spark, *left, "2025-12-03", target).count() == 0
    assert jobs.daily_etl(spark, *left, "2025-12-02", target).count() == 3
