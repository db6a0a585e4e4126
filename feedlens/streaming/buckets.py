"""Feed and messenger metrics per closed 15-minute window, computed as the logs stream in.

Rows are validated as in batch. A window closes when event time has passed its end by
the allowed lateness; it is then counted once, from all its rows, with exact repeats
counted once. Rows of windows that are already closed are dropped.

Between batches, only the rows of windows that are still open are kept, in a small table
under the state folder. A batch of any size, such as the whole history on a first run, is
counted by ordinary aggregations, so neither memory nor state grows with the log.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import config, schemas
from feedlens.functions.columns import bucket_start
from feedlens.operators import anomaly
from feedlens.sources import logs, sinks
from feedlens.streaming.sources import feed_stream

BUCKETS = "ts timestamp_ntz, users long, views long, likes long, ctr double, batch_id long"
CLOCK = "service string, ts timestamp_ntz"
# Rows of both logs share the table of open windows; a column that a log lacks is null.
EVENT_SCHEMA = T.StructType([T.StructField("service", T.StringType()), *schemas.FEED_SCHEMA.fields,
                             T.StructField("receiver_id", T.LongType())])


def valid_feed_events(raw: DataFrame, period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    """Valid raw feed rows, marked with their service."""
    return raw.where(logs.feed_is_valid(period)).select(
        F.lit("feed").alias("service"), *schemas.FEED_SCHEMA.names, F.lit(None).cast("long").alias("receiver_id"))


def valid_message_events(raw: DataFrame, period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    """Valid raw message rows, marked with their service."""
    valid = raw.where(logs.message_is_valid(period)).withColumn("service", F.lit("messenger"))
    return valid.select(*[F.col(f.name) if f.name in valid.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in EVENT_SCHEMA.fields])


def feed_window_metrics(events: DataFrame, minutes: int = 15) -> DataFrame:
    """Per window: users, views, likes and CTR (ts is the window start)."""
    raw = events.where(F.col("service") == "feed").select(*schemas.FEED_SCHEMA.names)
    return anomaly.feed_bucket_metrics(logs.clean_feed(raw), minutes).select("ts", "users", "views", "likes", "ctr")


def service_window_metrics(events: DataFrame, minutes: int = 15) -> DataFrame:
    """Long rows (service, ts, users, views, likes, messages) per window of either log."""
    none = F.lit(0).cast("long")
    raw = events.where(F.col("service") == "messenger").select(*schemas.MESSAGE_SCHEMA.names)
    messages = anomaly.message_bucket_metrics(logs.clean_messages(raw), minutes)
    return feed_window_metrics(events, minutes).select(
        F.lit("feed").alias("service"), "ts", "users", "views", "likes", none.alias("messages")).unionByName(
        messages.select(F.lit("messenger").alias("service"), "ts", "users", none.alias("views"), none.alias("likes"),
                        "messages"))


class WindowCloser:
    """The foreachBatch handler: gives the rows of each window to `emit` once, when the window has closed.

    A window closes when every one of the `services` has rows that are newer than its end by
    `lateness`. Two places take turns to hold the open rows and the newest event times, so a
    replayed batch finds its input and gives the same rows to `emit` again.
    """

    def __init__(self, state: str, services: int, emit: Callable[[DataFrame, int], None], lateness: str,
                 minutes: int) -> None:
        self.state, self.services, self.emit, self.minutes = state, services, emit, minutes
        self.lateness = F.expr(f"INTERVAL {lateness}")

    def _place(self, name: str, batch_id: int) -> str:
        return f"{self.state}/{name}/{batch_id % 2}"

    def _stored(self, spark: SparkSession, name: str, schema: T.StructType | str, batch_id: int) -> DataFrame:
        place = self._place(name, batch_id)
        if not sinks.table_exists(spark, place):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(place)

    def _closed(self, clock: DataFrame) -> Column:
        """Whether a row's window has closed at the newest event times in `clock`."""
        newest = clock.agg(F.when(F.count(F.lit(1)) == self.services, F.min("ts")).alias("ts"))
        first_open = newest.select(bucket_start(F.col("ts") - self.lateness, self.minutes).alias("ts")).scalar()
        return F.coalesce(F.col("ts") < first_open, F.lit(False))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self._stored(spark, "clock", CLOCK, batch_id - 1)
        newest = before.union(batch.select("service", "ts")).groupBy("service").agg(F.max("ts").alias("ts"))
        sinks.replace_table(newest, self._place("clock", batch_id))
        closed = self._closed(self._stored(spark, "clock", CLOCK, batch_id))
        in_time = batch.where(~self._closed(before))
        rows = self._stored(spark, "open", EVENT_SCHEMA, batch_id - 1).unionByName(in_time)
        sinks.replace_table(rows.where(~closed).hint("rebalance"), self._place("open", batch_id))
        self.emit(rows.where(closed), batch_id)


def run_feed_buckets(spark: SparkSession, feed_location: str, output: str, checkpoint: str,
                     lateness: str = "15 minutes", minutes: int = 15, max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> DataFrame:
    """Runs the closed-window feed metrics stream into a Parquet bucket table.

    Each batch writes its windows to a partition of its own, so every window lands
    exactly once; a restart resumes from the checkpoint without re-emitting windows.
    With `available_now`, the call processes what has arrived and returns the
    table; otherwise it returns the running query's table as it grows.
    """
    def write(closed: DataFrame, batch_id: int) -> None:
        metrics = feed_window_metrics(closed, minutes).withColumn("batch_id", F.lit(batch_id).cast("long"))
        sinks.overwrite_partitions(metrics.hint("rebalance"), output, "batch_id")

    sinks.create_table_if_absent(spark, output, spark.createDataFrame([], BUCKETS).schema, "batch_id")
    events = valid_feed_events(feed_stream(spark, feed_location, max_files_per_trigger))
    closer = WindowCloser(f"{checkpoint}/windows", 1, write, lateness, minutes)
    writer = events.writeStream.foreachBatch(closer).option("checkpointLocation", f"{checkpoint}/query")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return spark.read.schema(BUCKETS).parquet(output).drop("batch_id")
