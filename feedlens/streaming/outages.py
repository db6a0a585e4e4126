"""Alerts when a service's log falls silent, from both logs as they stream in.

A stopped log has no buckets, so checks of bucket metrics never see it stop. Here every
micro-batch adds the 15-minute buckets in which a service has rows to a small table and
finds the runs of buckets without any. The newest row of either log is the clock: while
one log stops, the other goes on. A silence is alerted as soon as one of its buckets has
closed, and once, however long it lasts; a late row can shorten or split it later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens import config
from feedlens.functions.columns import bucket_start
from feedlens.sources import logs, sinks
from feedlens.sources.logs import CLEAN_LOGS_SQL
from feedlens.streaming.sources import feed_stream, message_stream

BUCKETS = "service string, ts timestamp_ntz"
SILENCES = "service string, silent_from timestamp_ntz, silent_until timestamp_ntz, buckets bigint"


def active_buckets(feed: DataFrame, messages: DataFrame, minutes: int = 15,
                   period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    """(service, ts) of every valid raw row, ts being the start of its bucket."""
    start = bucket_start("ts", minutes).cast("timestamp_ntz").alias("ts")
    return feed.where(logs.feed_is_valid(period)).select(F.lit("feed").alias("service"), start).unionByName(
        messages.where(logs.message_is_valid(period)).select(F.lit("messenger").alias("service"), start))


def silences(buckets: DataFrame, minutes: int = 15) -> DataFrame:
    """Unbroken runs of buckets without rows, per service, from a small table of distinct active buckets.

    A service is looked at from its first bucket to the one before the newest of any
    service. `silent_until` is the bucket in which rows resume, null if none do yet.
    """
    width = F.expr(f"INTERVAL '{minutes}' MINUTE")
    newest = buckets.agg(F.max("ts").alias("newest")).scalar()
    resumes = F.lead("ts").over(Window.partitionBy("service").orderBy("ts"))
    runs = buckets.select("service", (F.col("ts") + width).alias("silent_from"), resumes.alias("silent_until"))
    seconds = F.timestamp_diff("SECOND", "silent_from", F.coalesce("silent_until", newest))
    return runs.withColumn("buckets", F.floor(seconds / (60 * minutes)).cast("long")).where("buckets > 0")


def new_silences(buckets: DataFrame, before: DataFrame, minutes: int = 15) -> DataFrame:
    """The silences of which no part was known `before`, an earlier state of the same buckets.

    All closed buckets between a service's first one and the newest of that state were
    either active or alerted then.
    """
    newest = before.agg(F.max("ts").alias("newest")).scalar()
    known = before.groupBy("service").agg(F.min("ts").alias("first")).withColumn("newest", newest)
    overlaps = (F.col("silent_from") < F.col("newest")) & (
        F.coalesce(F.col("silent_until") > F.col("first"), F.lit(True)))
    found = silences(buckets, minutes).join(known, "service", "left")
    return found.where(~F.coalesce(overlaps, F.lit(False))).drop("first", "newest")


class OutageWatcher:
    """The foreachBatch handler. Two places take turns to hold the buckets, so a replayed batch finds its input."""

    def __init__(self, state: str, minutes: int = 15) -> None:
        self.state, self.minutes = state, minutes

    def place(self, batch_id: int) -> str:
        return f"{self.state}/buckets/{batch_id % 2}"

    def known(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if not sinks.table_exists(spark, self.place(batch_id)):
            return spark.createDataFrame([], BUCKETS)
        return spark.read.schema(BUCKETS).parquet(self.place(batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.known(spark, batch_id - 1)
        sinks.replace_table(before.union(batch).distinct().coalesce(1), self.place(batch_id))
        found = new_silences(self.known(spark, batch_id), before, self.minutes)
        text = F.format_string("No rows from the %s since %s", "service", F.date_format("silent_from", "yyyy-MM-dd HH:mm"))
        key = F.concat_ws("/", F.lit("outage"), "service", F.date_format("silent_from", "yyyy-MM-dd'T'HH:mm"))
        messages = found.select(F.lit("alerts").alias("channel"), F.lit("outage").alias("kind"), key.alias("key"),
                                F.col("silent_from").alias("ts"), text.alias("text"))
        sinks.send_to_outbox(spark, messages, f"{self.state}/outbox")


def run_outage_alerts(spark: SparkSession, feed_location: str, message_location: str, state: str, minutes: int = 15,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Runs the outage check over both streams; returns the silences as all rows so far show them.

    `state` holds the checkpoint, the table of active buckets and the outbox. A restart
    goes on from the checkpoint and sends nothing twice.
    """
    buckets = active_buckets(feed_stream(spark, feed_location, max_files_per_trigger),
                             message_stream(spark, message_location, max_files_per_trigger), minutes)
    watcher = OutageWatcher(state, minutes)
    writer = buckets.writeStream.foreachBatch(watcher).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    # Buckets only ever join the table, so both places together are its newest state.
    return silences(watcher.known(spark, 0).union(watcher.known(spark, 1)).distinct(), minutes)


# --- the same result in SQL, to check the job with DuckDB ---

OUTAGES_SQL = CLEAN_LOGS_SQL + """,
b AS (SELECT DISTINCT 'feed' AS service, time_bucket(INTERVAL 15 MINUTE, ts) AS ts FROM clean_feed
      UNION SELECT DISTINCT 'messenger', time_bucket(INTERVAL 15 MINUTE, ts) FROM clean_messages),
r AS (SELECT service, ts + INTERVAL 15 MINUTE AS silent_from, lead(ts) OVER (PARTITION BY service ORDER BY ts) AS silent_until
      FROM b),
n AS (SELECT *, CAST(date_diff('minute', silent_from, coalesce(silent_until, (SELECT max(ts) FROM b))) // 15 AS BIGINT) AS buckets
      FROM r)
SELECT service, silent_from, silent_until, buckets FROM n WHERE buckets > 0
"""
