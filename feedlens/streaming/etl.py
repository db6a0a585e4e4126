"""The slice table kept current while both logs stream in.

Users are dealt into a fixed number of groups. Each micro-batch:
  1. writes its invalid rows to the quarantine, in a partition per batch, so a
     retried batch replaces rather than repeats them;
  2. appends its valid raw rows to a staging table partitioned by event_date and
     sorted by group of users and user; a message lies with its sender and with its receiver;
  3. recomputes the slices of every date and group that the batch touched from
     the rows staged there (exact repeats, also across batches and retries, count once);
  4. adds up the groups of each touched date and overwrites only those
     partitions of the slice table.

A late row of any age therefore changes its own day's slices, and costs one group
of that day's users instead of the whole day. The checkpoint records which input
files were processed, so a restart resumes without loss, and all steps are
idempotent, so a replayed batch leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import config, schemas
from feedlens.operators import etl
from feedlens.sources import logs, sinks
from feedlens.streaming.sources import feed_stream, message_stream, raw_columns

_KIND = "_kind"
CELL = ["event_date", "user_group"]
# Rows of both logs share the staging table; `side` tells what a row is to its group of users.
STAGING_SCHEMA = T.StructType(
    schemas.FEED_SCHEMA.fields + [T.StructField("receiver_id", T.LongType()), T.StructField("user_group", T.IntegerType()),
                                  T.StructField("side", T.StringType()), T.StructField("event_date", T.DateType())])
PART_SCHEMA = T.StructType(schemas.SLICE_SCHEMA.fields + [T.StructField("user_group", T.IntegerType())])


def _tagged_union(feed_raw: DataFrame, message_raw: DataFrame) -> DataFrame:
    """Both raw logs as one stream: the union of their columns plus a kind tag."""
    f = feed_raw.withColumn(_KIND, F.lit("feed"))
    m = message_raw.withColumn(_KIND, F.lit("messages"))
    return f.unionByName(m, allowMissingColumns=True)


def _one_of(expression: str, numbers: set[int]) -> Column:
    return F.expr(f"{expression} IN ({', '.join(map(str, sorted(numbers)))})")


class SliceUpdater:
    """The foreachBatch handler: quarantine, stage, recompute the touched groups of users, add them up."""

    def __init__(self, target: str, state: str, groups: int, period: config.LogPeriod = config.DEFAULT_PERIOD) -> None:
        self.target = target
        self.staging = f"{state}/staging"
        self.parts = f"{state}/parts"
        self.quarantine = f"{state}/quarantine"
        self.groups = groups
        self.period = period

    def _group(self, user: str) -> Column:
        return F.pmod(F.xxhash64(user), F.lit(self.groups)).cast("int")

    def _valid(self, batch: DataFrame, kind: str, batch_id: int) -> DataFrame:
        """The batch's valid rows of one log; invalid ones go to the quarantine."""
        cols = raw_columns(config.FEED if kind == "feed" else config.MESSAGES)
        raw = batch.where(F.col(_KIND) == kind).select(*cols)
        reject = logs.feed_rejection(self.period) if kind == "feed" else logs.message_rejection(self.period)
        tagged = raw.withColumn("reason", reject)
        rejected = tagged.where(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id))
        sinks.overwrite_partitions(rejected, f"{self.quarantine}/{kind}", "batch_id")
        return tagged.where(F.col("reason").isNull()).select(F.lit(kind).alias(_KIND), *cols, F.to_date("ts").alias("event_date"))

    def _placed(self, valid: DataFrame) -> DataFrame:
        """The rows beside each user they belong to: a message lies with its sender and with its receiver."""
        place = lambda side, user: F.struct(F.lit(side).alias("side"), self._group(user).alias("user_group"))
        places = F.when(F.col(_KIND) == "feed", F.array(place("feed", "user_id"))).otherwise(
            F.array(place("sent", "user_id"), place("received", "receiver_id")))
        return valid.select("*", F.inline(places)).drop(_KIND)

    def _stage(self, batch: DataFrame, batch_id: int) -> list[tuple[int, int]]:
        """Stores the batch's valid rows of both logs; returns the dates and groups of users they belong to."""
        valid = self._valid(batch, "feed", batch_id).unionByName(self._valid(batch, "messages", batch_id),
                                                                 allowMissingColumns=True)
        # Large days are split by size. Sorted files let a reader skip the pages of other sides and groups, and
        # a user's rows, alike in most columns, take little space side by side, here and when they are shuffled.
        (self._placed(valid.hint("rebalance", "event_date")).sortWithinPartitions("event_date", "side", "user_group", "user_id", "ts")
         .write.mode("append").partitionBy("event_date").parquet(self.staging))
        return [tuple(r) for r in
                self._placed(valid).select(F.unix_date("event_date"), "user_group").distinct().collect()]

    def _staged(self, spark: SparkSession, cells: list[tuple[int, int]]) -> DataFrame:
        """Staged rows of the given dates and groups; only their folders and pages are read."""
        days, groups = ({cell[i] for cell in cells} for i in (0, 1))
        rows = (spark.read.schema(STAGING_SCHEMA).parquet(self.staging)
                .where(_one_of("unix_date(event_date)", days)).where(_one_of("user_group", groups)))
        if len(cells) == len(days) * len(groups):
            return rows
        return rows.where(_one_of(f"unix_date(event_date) * {self.groups} + user_group",
                                  {day * self.groups + group for day, group in cells}))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is re-read by each step rather than cached: a file-sourced
        # micro-batch is cheap to scan, and caching would build the whole batch
        # inside the tasks that read it.
        cells = self._stage(batch, batch_id)
        if not cells:
            return
        staged = self._staged(spark, cells)
        feed = logs.clean_feed(staged.where("side = 'feed'").select(*schemas.FEED_SCHEMA.names), self.period)
        sent, received = (
            logs.clean_messages(staged.where(F.col("side") == side).select(*schemas.MESSAGE_SCHEMA.names), self.period)
            for side in ("sent", "received"))
        messages = etl.user_daily_messages(etl.user_daily_sent(sent), etl.user_daily_received(received))
        activity = etl.user_daily_activity(etl.user_daily_feed(feed), messages)
        parts = etl.dimension_slices(activity.withColumn("user_group", self._group("user_id")), by=tuple(CELL))
        sinks.overwrite_partitions(parts, self.parts, CELL, compact=True)
        days = {day for day, _ in cells}
        stored = spark.read.schema(PART_SCHEMA).parquet(self.parts).where(_one_of("unix_date(event_date)", days))
        sinks.overwrite_partitions(etl.total_slices(stored), self.target, compact=True)


def run_stream_daily_etl(spark: SparkSession, feed_location: str, message_location: str, target: str,
                         state: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True, groups: int = 4) -> DataFrame:
    """Runs the streaming slice ETL; returns the slice table.

    `state` is a folder for the checkpoint, the staging tables, the groups' slices and
    the quarantine. `groups` is the number of groups of users; choose it so that one
    group's rows of a day suit a few tasks. A state folder keeps the number it began
    with, and another one is refused.
    """
    settings = f"{state}/settings"
    if sinks.table_exists(spark, settings):
        begun = spark.read.schema("groups int").parquet(settings).first()
        if begun and begun.groups != groups:
            raise ValueError(f"{state} was begun with {begun.groups} groups of users, not {groups}")
    else:
        sinks.replace_table(spark.createDataFrame([(groups,)], "groups int"), settings)
    sinks.create_table_if_absent(spark, target, schemas.SLICE_SCHEMA)
    both = _tagged_union(feed_stream(spark, feed_location, max_files_per_trigger),
                         message_stream(spark, message_location, max_files_per_trigger))
    handler = SliceUpdater(target, state, groups)
    writer = both.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return sinks.read_partitioned(spark, target, schemas.SLICE_SCHEMA)
