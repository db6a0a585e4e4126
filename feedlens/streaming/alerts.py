"""Anomaly alerts checked once per newly closed bucket, as the logs stream in.

Windowed metrics of both logs are computed once per closed 15-minute window.
Each micro-batch reads the last few buckets before the new ones (the short
history a band needs), computes the bands each new bucket had when it was the
newest (live smoothing), sends one alert per anomaly through the outbox and
leaves the last few buckets to the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import anomaly
from feedlens.sources import sinks
from feedlens.streaming.buckets import WindowCloser, service_window_metrics, valid_feed_events, valid_message_events
from feedlens.streaming.sources import feed_stream, message_stream

ALERT_SCHEMA = ("service string, metric string, ts timestamp_ntz, value double, previous double, up double, "
                "low double, deviation double")


class AlertChecker:
    def __init__(self, history: str, alerts: str, outbox: str, a: float = 3.0, n: int = 5) -> None:
        self.history, self.alerts, self.outbox, self.a, self.n = history, alerts, outbox, a, n

    @staticmethod
    def _series(buckets: DataFrame) -> DataFrame:
        feed = buckets.where(F.col("service") == "feed").withColumn(
            "ctr", F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")))
        msg = buckets.where(F.col("service") == "messenger")
        f = (feed.select("ts", *[F.col(m).cast("double") for m in anomaly.FEED_METRICS])
             .unpivot(["ts"], list(anomaly.FEED_METRICS), "metric", "value")
             .select(F.lit("feed").alias("service"), "metric", "ts", "value"))
        m = (msg.select("ts", *[F.col(c).cast("double") for c in anomaly.MESSAGE_METRICS])
             .unpivot(["ts"], list(anomaly.MESSAGE_METRICS), "metric", "value")
             .select(F.lit("messenger").alias("service"), "metric", "ts", "value"))
        return f.unionByName(m)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._check(batch, batch_id)
        finally:
            batch.unpersist()

    @staticmethod
    def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
        """Writes the rows of one micro-batch; a replayed batch replaces its own rows."""
        (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))

    def _recent(self, batch_id: int) -> str:
        """Where a micro-batch leaves the recent buckets. Two places take turns, so a replayed one finds its input."""
        return f"{self.history}/{batch_id % 2}"

    def _check(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        columns = ["service", "ts", "users", "views", "likes", "messages"]
        new = batch.select(*columns)
        buckets = new
        if sinks.table_exists(spark, self._recent(batch_id - 1)):
            buckets = spark.read.parquet(self._recent(batch_id - 1)).select(*columns).unionByName(new)
        newest = Window.partitionBy("service").orderBy(F.desc("ts"))
        recent = buckets.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= self.n + 2).drop("_r")
        sinks.replace_table(recent.coalesce(1), self._recent(batch_id))
        if new.isEmpty():
            return
        series, series_new = self._series(buckets), self._series(new)
        flags = anomaly.detect_anomalies(anomaly.iqr_bands(series, a=self.a, n=self.n, mode="live"))
        found = flags.join(series_new.select("service", "metric", "ts"), ["service", "metric", "ts"], "left_semi")
        found = found.where(F.col("is_anomaly")).select("service", "metric", "ts", "value", "previous", "up", "low",
                                                         "deviation")
        found = found.checkpoint(eager=True)
        message = found.select(
            F.lit("alerts").alias("channel"), F.lit("anomaly").alias("kind"),
            F.concat_ws("/", F.lit("alert"), "service", "metric", F.date_format("ts", "yyyy-MM-dd'T'HH:mm")).alias("key"),
            "ts", anomaly.alert_text().alias("text"))
        sinks.send_to_outbox(spark, message, self.outbox)
        self._write_batch(found, self.alerts, batch_id)


def run_stream_alerts(spark: SparkSession, feed_location: str, message_location: str, state: str,
                      lateness: str = "15 minutes", minutes: int = 15, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> DataFrame:
    """Runs the streaming alert check; returns the alerts sent so far."""
    events = valid_feed_events(feed_stream(spark, feed_location, max_files_per_trigger)).unionByName(
        valid_message_events(message_stream(spark, message_location, max_files_per_trigger)))
    checker = AlertChecker(f"{state}/recent", f"{state}/alerts", f"{state}/outbox")
    closer = WindowCloser(f"{state}/windows", 2,
                          lambda closed, batch_id: checker(service_window_metrics(closed, minutes), batch_id),
                          lateness, minutes)
    writer = events.writeStream.foreachBatch(closer).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    if not sinks.table_exists(spark, f"{state}/alerts"):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{state}/alerts").drop("batch_id")
