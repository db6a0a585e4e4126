"""Scheduled jobs: log validation, the daily slice ETL and its backfill, reports and alerts.

Each job reads the raw logs through validation, writes idempotently (partition
overwrite or keyed outbox) and returns what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import config, schemas
from feedlens.operators import anomaly, audience, etl, reports
from feedlens.sources import logs, sinks
from feedlens.session import storage_root



def write_clean_logs(raw: DataFrame, kind: str, clean_path: str, quarantine_path: str,
                     period: config.LogPeriod = config.DEFAULT_PERIOD) -> None:
    """Writes validated rows partitioned by event_date and rejected rows with their reason.

    Both writes replace the whole table of an earlier run, so days and reasons
    that no longer occur in the logs go too. Rows are rebalanced by size: a hot day
    is split over tasks, and small ones share files.
    """
    if kind == "feed":
        clean, rejected = logs.clean_feed(raw, period), logs.feed_quarantine(raw, period)
    else:
        clean, rejected = logs.clean_messages(raw, period), logs.message_quarantine(raw, period)
    sinks.replace_table(clean.hint("rebalance", "event_date"), clean_path, "event_date")
    sinks.replace_table(rejected.hint("rebalance", "reason"), quarantine_path, "reason")


def read_clean(spark: SparkSession, clean_path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(clean_path).select(*columns)


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def daily_slices(clean_feed: DataFrame, clean_messages: DataFrame, first: str | dt.date,
                 last: str | dt.date) -> DataFrame:
    """Slice rows for the event dates first..last (inclusive); the date filter reaches the scans."""
    lo, hi = F.lit(_as_date(first)), F.lit(_as_date(last))
    f = clean_feed.where(F.col("event_date").between(lo, hi))
    m = clean_messages.where(F.col("event_date").between(lo, hi))
    return etl.dimension_slices(etl.activity_from_logs(f, m))


def daily_etl(spark: SparkSession, clean_feed: DataFrame, clean_messages: DataFrame, as_of: str | dt.date,
              target: str) -> DataFrame:
    """The scheduled daily job: yesterday's slices, loaded into the slice table.

    Creates the table when absent and overwrites only yesterday's partition, so
    a rerun for the same as_of leaves the table unchanged.
    """
    day = _as_date(as_of) - dt.timedelta(days=1)
    sinks.create_table_if_absent(spark, target, schemas.SLICE_SCHEMA)
    rows = daily_slices(clean_feed, clean_messages, day, day)
    sinks.overwrite_partitions(rows, target, compact=True, days=spark.createDataFrame([(day,)], "event_date date"))
    out = sinks.read_partitioned(spark, target, schemas.SLICE_SCHEMA)
    return out.where(F.col("event_date") == F.lit(day))


def backfill(spark: SparkSession, clean_feed: DataFrame, clean_messages: DataFrame, target: str,
             progress: str, days_per_run: int = 31, days: DataFrame | None = None) -> DataFrame:
    """Builds the slice table for every day of the logs, restartably.

    Days are processed in chunks of `days_per_run` (`days`, a one-column
    event_date table, lists them; by default every date of the inputs). Each chunk overwrites its
    own partitions, then records its dates in the progress table; a restart
    skips recorded dates and redoes the rest. A chunk stopped half-way is
    redone whole, and overwriting makes that safe, so every day ends up in the
    table exactly once. A finished run clears the progress table, so the next
    one builds every day of the logs anew, and days that they no longer hold go.
    """
    day_schema = "event_date date"
    sinks.create_table_if_absent(spark, progress, spark.createDataFrame([], day_schema).schema, partition_by=None)
    # The dates to build. Repeated rows never change the set of dates, so a caller
    # can pass them from the validated rows without the full-row de-duplication.
    all_days = days if days is not None else (
        clean_feed.select("event_date").union(clean_messages.select("event_date")).distinct())
    done = spark.read.schema(day_schema).parquet(progress)
    if done.isEmpty():
        sinks.replace_table(spark.createDataFrame([], schemas.SLICE_SCHEMA), target, "event_date")
    todo = sorted(r.event_date for r in all_days.join(done, "event_date", "left_anti").collect())
    for i in range(0, len(todo), days_per_run):
        chunk = todo[i:i + days_per_run]
        rows = daily_slices(clean_feed, clean_messages, chunk[0], chunk[-1])
        rows = rows.where(F.col("event_date").isin(*chunk))
        sinks.overwrite_partitions(rows, target, compact=True)
        spark.createDataFrame([(d,) for d in chunk], day_schema).write.mode("append").parquet(progress)
    sinks.replace_table(spark.createDataFrame([], day_schema), progress)
    return sinks.read_partitioned(spark, target, schemas.SLICE_SCHEMA)


def store_audience_days(spark: SparkSession, feed: DataFrame, messages: DataFrame, target: str, first: str | dt.date,
                        last: str | dt.date) -> DataFrame:
    """Stores who was active on each date from `first` to `last`, and returns the table of all stored dates.

    `feed` and `messages` are validated rows, repeats allowed; only those dates of them are
    read. A daily run stores one date; a rerun replaces what was stored for its dates.
    """
    first, last = _as_date(first), _as_date(last)
    sinks.create_table_if_absent(spark, target, schemas.AUDIENCE_SCHEMA)
    asked = F.col("event_date").between(F.lit(first), F.lit(last))
    days = spark.createDataFrame([(first + dt.timedelta(days=i),) for i in range((last - first).days + 1)], "event_date date")
    users = audience.daily_users(feed.where(asked), messages.where(asked))
    # Sorted ids take little space and let a file hold a day.
    sinks.overwrite_partitions(users.hint("rebalance", "event_date").sortWithinPartitions("event_date", "user_id"), target, days=days)
    return sinks.read_partitioned(spark, target, schemas.AUDIENCE_SCHEMA)


def feed_digest(kpis: DataFrame) -> DataFrame:
    """Text summary of the latest day in a KPI table (one row: event_date, text)."""
    last = kpis.agg(F.max_by(F.struct("event_date", "dau", "views", "likes", "ctr_pct"), "event_date").alias("r"))
    r = F.col("r")
    text = F.format_string("Feed on %s: %d active users, %d views, %d likes, CTR %.2f%%",
                           F.date_format(r["event_date"], "yyyy-MM-dd"), r["dau"], r["views"], r["likes"],
                           F.coalesce(r["ctr_pct"], F.lit(float("nan"))))
    return last.select(r["event_date"].alias("event_date"), text.alias("text"))


def feed_report(spark: SparkSession, clean_feed: DataFrame, as_of: str | dt.date, outbox: str, charts: str,
                days: int = 7) -> DataFrame:
    """The daily feed report: KPI rows of the last `days` days, the digest and chart rows.

    The digest goes to the outbox keyed by (report, as_of); chart rows replace
    the as_of partition of the chart table. A rerun sends nothing twice.
    """
    storage_root(spark)
    as_of = _as_date(as_of)
    kpis = reports.last_days(reports.daily_feed_kpis(clean_feed), as_of, days).checkpoint(eager=True)
    digest = feed_digest(kpis)
    message = digest.select(F.lit("feed").alias("channel"), F.lit("feed_report").alias("kind"),
                            F.lit(f"feed_report/{as_of.isoformat()}").alias("key"),
                            F.lit(as_of).cast("timestamp_ntz").alias("ts"), "text")
    sinks.send_to_outbox(spark, message, outbox)
    chart = reports.chart_rows(kpis, "event_date", ["dau", "views", "likes", "ctr_pct"])
    chart = chart.withColumn("report", F.lit("feed_report")).withColumn("as_of", F.lit(as_of))
    chart.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report", "as_of") \
        .parquet(charts)
    return kpis


def audience_digest(overlap: DataFrame) -> DataFrame:
    text = F.format_string(
        "Audience: %d users in total, %d use only the feed, %d only the messenger, %d both",
        F.col("total_users"), F.col("feed_only"), F.col("messenger_only"), F.col("both"))
    return overlap.select(text.alias("text"))


def app_report(spark: SparkSession, clean_feed: DataFrame, clean_messages: DataFrame, as_of: str | dt.date,
               outbox: str, charts: str, days: int = 7) -> DataFrame:
    """The daily app report as one long table, with its digest and chart rows written once per as_of."""
    storage_root(spark)
    as_of = _as_date(as_of)
    overlap = reports.service_overlap(clean_feed, clean_messages).checkpoint(eager=True)
    mau = reports.mau_by_service(clean_feed, clean_messages)
    conv_os = reports.conversion_by(clean_feed, clean_messages, "os", as_of, days)
    conv_src = reports.conversion_by(clean_feed, clean_messages, "source", as_of, days)
    rows = reports.app_report_rows(overlap, mau, conv_os, conv_src).checkpoint(eager=True)
    message = audience_digest(overlap).select(
        F.lit("app").alias("channel"), F.lit("app_report").alias("kind"),
        F.lit(f"app_report/{as_of.isoformat()}").alias("key"), F.lit(as_of).cast("timestamp_ntz").alias("ts"), "text")
    sinks.send_to_outbox(spark, message, outbox)
    chart = (rows.where(F.col("section") != "overlap")
             .withColumn("report", F.lit("app_report")).withColumn("as_of", F.lit(as_of)))
    chart.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report", "as_of") \
        .parquet(charts)
    return rows


ALERT_COLUMNS = ["service", "metric", "ts", "value", "previous", "up", "low", "deviation"]


def alert_flags(clean_feed: DataFrame, clean_messages: DataFrame, now: str, minutes: int = 15,
                a: float = 3.0, n: int = 5, keys: tuple[str, ...] = ()) -> DataFrame:
    """Flags of every bucket in the closed history before `now` (bands from that history only)."""
    f = anomaly.closed_history(clean_feed, now, minutes)
    m = anomaly.closed_history(clean_messages, now, minutes)
    series = anomaly.bucket_series(anomaly.feed_bucket_metrics(f, minutes, keys),
                                   anomaly.message_bucket_metrics(m, minutes, keys), keys)
    return anomaly.detect_anomalies(anomaly.iqr_bands(series, keys, a, n), keys)


def write_alert_charts(flags: DataFrame, alerts: DataFrame, charts: str) -> None:
    """Stores each alerting series with its bands under the alert's key; a rerun replaces the alert's rows."""
    keys = ["service", "metric"]
    rows = flags.join(alerts.select(*keys, F.col("ts").alias("alert_ts")), keys).where(F.col("ts") <= F.col("alert_ts"))
    sinks.create_table_if_absent(rows.sparkSession, charts, schemas.ALERT_CHART_SCHEMA, [*keys, "alert_ts"])
    (rows.select(*schemas.ALERT_CHART_SCHEMA.names).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*keys, "alert_ts").parquet(charts))


def alert_charts(spark: SparkSession, alerts: DataFrame, charts: str) -> DataFrame:
    """The stored chart rows of the given alerts."""
    keys = alerts.select("service", "metric", F.col("ts").alias("alert_ts"))
    stored = sinks.read_partitioned(spark, charts, schemas.ALERT_CHART_SCHEMA)
    return stored.join(keys, ["service", "metric", "alert_ts"], "left_semi")


def alert_check(spark: SparkSession, clean_feed: DataFrame, clean_messages: DataFrame, now: str, outbox: str,
                charts: str, minutes: int = 15) -> DataFrame:
    """The 15-minute alert run: newest closed bucket of each metric against its band.

    One alert per anomalous series goes to the outbox, keyed by (service,
    metric, ts), and the series with its bands to the chart table; a rerun for
    the same `now` sends and stores nothing twice.
    """
    storage_root(spark)
    flags = alert_flags(clean_feed, clean_messages, now, minutes).checkpoint(eager=True)
    latest = anomaly.latest_per_series(flags).where(F.col("is_anomaly"))
    alerts = latest.select(*ALERT_COLUMNS).checkpoint(eager=True)
    message = alerts.select(
        F.lit("alerts").alias("channel"), F.lit("anomaly").alias("kind"),
        F.concat_ws("/", F.lit("alert"), "service", "metric", F.date_format("ts", "yyyy-MM-dd'T'HH:mm")).alias("key"),
        F.col("ts"), anomaly.alert_text().alias("text"))
    sinks.send_to_outbox(spark, message, outbox)
    write_alert_charts(flags, alerts, charts)
    return alerts
