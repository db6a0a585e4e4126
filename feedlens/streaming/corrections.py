"""Corrections of emitted feed windows, for rows that arrive after their window closed.

The bucket stream emits each 15-minute window once and drops later rows. This
second stream over the same log stores the valid rows by date. When a batch brings
rows for windows that began longer ago than the allowed lateness, it computes those
windows again from all their stored rows. A corrected window takes the place of the
emitted one, so the corrected table equals the batch result for every closed window.
Rows that arrive on time cost only their storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import config, schemas
from feedlens.functions.columns import bucket_start
from feedlens.operators import anomaly
from feedlens.session import storage_root
from feedlens.sources import logs, sinks
from feedlens.streaming.sources import feed_stream

METRICS = ["ts", "users", "views", "likes", "ctr"]
CORRECTIONS = "ts timestamp_ntz, users long, views long, likes long, ctr double, batch_id long"
STAGING_SCHEMA = T.StructType(schemas.FEED_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


class WindowCorrector:
    """The foreachBatch handler: store the rows, then compute the closed windows among them again."""

    def __init__(self, state: str, lateness: str, minutes: int, period: config.LogPeriod = config.DEFAULT_PERIOD) -> None:
        self.state, self.minutes, self.period = state, minutes, period
        self.lateness = F.expr(f"INTERVAL {lateness}")

    def newest(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The newest event time up to a batch, in one row. Two places take turns, so a replayed batch finds its input."""
        place = f"{self.state}/newest/{batch_id % 2}"
        if not sinks.table_exists(spark, place):
            return spark.createDataFrame([], "ts timestamp_ntz")
        return spark.read.schema("ts timestamp_ntz").parquet(place)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = batch.where(logs.feed_is_valid(self.period)).withColumn("event_date", F.to_date("ts"))
        (valid.hint("rebalance", "event_date").sortWithinPartitions("event_date", "user_id", "ts")
         .write.mode("append").partitionBy("event_date").parquet(f"{self.state}/staging"))
        newest = self.newest(spark, batch_id - 1).union(valid.select("ts")).agg(F.max("ts").alias("ts"))
        sinks.replace_table(newest, f"{self.state}/newest/{batch_id % 2}")
        closed = F.col("window_start") <= self.newest(spark, batch_id).select("ts").scalar() - self.lateness
        late = (valid.select("event_date", bucket_start("ts", self.minutes).alias("window_start")).distinct()
                .where(closed).checkpoint())
        days = [r.event_date for r in late.select("event_date").distinct().collect()]
        if not days:
            return
        stored = spark.read.schema(STAGING_SCHEMA).parquet(f"{self.state}/staging").where(F.col("event_date").isin(days))
        again = stored.withColumn("window_start", bucket_start("ts", self.minutes)).join(
            F.broadcast(late.select("window_start")), "window_start", "left_semi")  # at most one row for each window
        clean = logs.clean_feed(again.select(*schemas.FEED_SCHEMA.names), self.period)
        metrics = anomaly.feed_bucket_metrics(clean, self.minutes).select(*METRICS, F.lit(batch_id).alias("batch_id"))
        sinks.overwrite_partitions(metrics.hint("rebalance"), f"{self.state}/corrections", "batch_id")


def corrected_buckets(emitted: DataFrame, corrections: DataFrame, closed_before: Column, minutes: int = 15) -> DataFrame:
    """Emitted windows with their latest corrections, for windows that ended by `closed_before`."""
    latest = corrections.groupBy("ts").agg(F.max_by(F.struct(*METRICS[1:]), "batch_id").alias("m")).select("ts", "m.*")
    rows = emitted.select(*METRICS).join(latest, "ts", "left_anti").unionByName(latest)
    return rows.where(F.col("ts") + F.expr(f"INTERVAL {minutes} MINUTES") <= closed_before)


def run_feed_corrections(spark: SparkSession, feed_location: str, emitted: DataFrame, state: str,
                         lateness: str = "15 minutes", minutes: int = 15, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> DataFrame:
    """Runs the corrections over the feed log; returns the corrected table of closed windows.

    `emitted` is the bucket stream's table, made with the same `lateness` and `minutes`.
    `state` holds the checkpoint, the stored rows and the corrections. The two streams
    may cut the log into different batches; every row that the first one dropped as
    late is corrected here, provided that both have read the same files.
    """
    storage_root(spark)
    corrector = WindowCorrector(state, lateness, minutes)
    writer = feed_stream(spark, feed_location, max_files_per_trigger).writeStream.foreachBatch(corrector).option(
        "checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    sinks.create_table_if_absent(spark, f"{state}/corrections", spark.createDataFrame([], CORRECTIONS).schema, "batch_id")
    corrections = spark.read.schema(CORRECTIONS).parquet(f"{state}/corrections")
    # Event times only rise from one batch to the next, so the greater of both places is the newest.
    newest = corrector.newest(spark, 0).union(corrector.newest(spark, 1)).agg(F.max("ts")).scalar()
    return corrected_buckets(emitted, corrections, newest - corrector.lateness, minutes)


# --- the same result in SQL, to check the job with DuckDB ---

CORRECTED_BUCKETS_SQL = logs.CLEAN_LOGS_SQL + f""",
buckets AS ({anomaly.FEED_BUCKET_METRICS_SQL})
SELECT ts, users, views, likes, ctr FROM buckets WHERE ts + INTERVAL 30 MINUTE <= (SELECT max(ts) FROM clean_feed)
"""
