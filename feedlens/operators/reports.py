"""Report tables: feed KPIs, audience overlap, monthly users and conversion.

The report jobs in `feedlens.plans.jobs` turn these tables into digest texts and
chart rows; the tables themselves stay plain DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import ratio
from feedlens.sources.logs import CLEAN_LOGS_SQL


def _date(value: str | dt.date) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def last_days(df: DataFrame, as_of: str | dt.date, days: int = 7, col: str = "event_date") -> DataFrame:
    """Rows of the `days` complete days before `as_of` (as_of - days .. as_of - 1)."""
    d = _date(as_of)
    return df.where(F.col(col).between(F.date_sub(d, days), F.date_sub(d, 1)))


def daily_feed_kpis(clean_feed: DataFrame) -> DataFrame:
    """Per day: distinct users, views, likes and CTR in percent (two decimals, half to even)."""
    agg = clean_feed.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )
    return agg.withColumn("ctr_pct", F.bround(ratio("likes", "views") * 100.0, 2))


def user_service_flags(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """One row per user with flags for using the feed and for sending messages.

    Each side is reduced to distinct users before the union, so a heavy user's
    events are combined map-side instead of multiplying through a join.
    """
    feed_users = clean_feed.select("user_id").distinct().select(
        "user_id", F.lit(1).alias("in_feed"), F.lit(0).alias("in_messenger"))
    senders = clean_messages.select("user_id").distinct().select(
        "user_id", F.lit(0).alias("in_feed"), F.lit(1).alias("in_messenger"))
    return (feed_users.unionByName(senders).groupBy("user_id")
            .agg(F.max("in_feed").alias("in_feed"), F.max("in_messenger").alias("in_messenger")))


def service_overlap(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """All-time counts of feed-only, messenger-only and both-service users."""
    flags = user_service_flags(clean_feed, clean_messages)
    return flags.agg(
        F.count_if((F.col("in_feed") == 1) & (F.col("in_messenger") == 0)).alias("feed_only"),
        F.count_if((F.col("in_feed") == 0) & (F.col("in_messenger") == 1)).alias("messenger_only"),
        F.count_if((F.col("in_feed") == 1) & (F.col("in_messenger") == 1)).alias("both"),
        F.count_if(F.col("in_feed") == 1).alias("feed_users"),
        F.count(F.lit(1)).alias("total_users"),
    )


def mau_by_service(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """Distinct feed users and senders per calendar month (months that have feed rows)."""
    feed = (clean_feed.groupBy(F.trunc("event_date", "month").alias("month"))
            .agg(F.count_distinct("user_id").alias("feed_users")))
    msgs = (clean_messages.groupBy(F.trunc("event_date", "month").alias("month"))
            .agg(F.count_distinct("user_id").alias("messenger_users")))
    return (feed.join(msgs, "month", "left")
            .select("month", "feed_users",
                    F.coalesce("messenger_users", F.lit(0)).cast("long").alias("messenger_users")))


def conversion_by(clean_feed: DataFrame, clean_messages: DataFrame, dim: str,
                  as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Per day and value of `dim`: views, likes, messages, likes/views and messages/likes.

    Both sides are aggregated before the join, so the join sees one row per
    (day, value) on each side.
    """
    feed = (last_days(clean_feed, as_of, days).where(F.col(dim).isNotNull())
            .groupBy("event_date", dim)
            .agg(F.count_if(F.col("action") == "view").alias("views"),
                 F.count_if(F.col("action") == "like").alias("likes")))
    msgs = (last_days(clean_messages, as_of, days).where(F.col(dim).isNotNull())
            .groupBy("event_date", dim).agg(F.count(F.lit(1)).alias("messages")))
    out = feed.join(msgs, ["event_date", dim], "inner")
    return out.select("event_date", dim, "views", "likes", "messages",
                      ratio("likes", "views").alias("ctr"), ratio("messages", "likes").alias("cr"))


def chart_rows(df: DataFrame, x: str, metrics: list[str], series: str | None = None) -> DataFrame:
    """The plotted points of a chart as long rows (metric, x, [series,] value)."""
    ids = [x] + ([series] if series else [])
    return df.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ids, metrics, "metric", "value").select("metric", *ids, "value")


def app_report_rows(overlap: DataFrame, mau: DataFrame, conv_os: DataFrame, conv_source: DataFrame) -> DataFrame:
    """The app report as one long table (section, period, segment, metric, value)."""
    overlap_cols = ["feed_only", "messenger_only", "both", "feed_users", "total_users"]
    part_overlap = (overlap.select(*[F.col(c).cast("double") for c in overlap_cols])
                    .unpivot([], overlap_cols, "metric", "value")
                    .select(F.lit("overlap").alias("section"), F.lit("all").alias("period"),
                            F.lit("").alias("segment"), "metric", "value"))
    part_mau = (mau.select(F.date_format("month", "yyyy-MM").alias("period"),
                           F.col("feed_users").cast("double").alias("feed"),
                           F.col("messenger_users").cast("double").alias("messenger"))
                .unpivot(["period"], ["feed", "messenger"], "segment", "value")
                .select(F.lit("mau").alias("section"), "period", "segment", F.lit("users").alias("metric"), "value"))
    conv_metrics = ["views", "likes", "messages", "ctr", "cr"]

    def conv(df: DataFrame, dim: str, section: str) -> DataFrame:
        return (df.select(F.date_format("event_date", "yyyy-MM-dd").alias("period"),
                          F.col(dim).alias("segment"), *[F.col(m).cast("double") for m in conv_metrics])
                .unpivot(["period", "segment"], conv_metrics, "metric", "value")
                .select(F.lit(section).alias("section"), "period", "segment", "metric", "value"))

    return (part_overlap.unionByName(part_mau)
            .unionByName(conv(conv_os, "os", "conversion_os"))
            .unionByName(conv(conv_source, "source", "conversion_source")))


# --- the same results in SQL, to check the jobs with DuckDB ---

_KPIS_CTE = """,
kpis AS (
  SELECT event_date, CAST(count(DISTINCT user_id) AS BIGINT) AS dau,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
  FROM clean_feed GROUP BY event_date
)
"""
_KPI_SELECT = """SELECT event_date, dau, views, likes,
  round_even(CAST(likes AS DOUBLE) / nullif(views, 0) * 100, 2) AS ctr_pct FROM kpis"""

DAILY_FEED_KPIS_SQL = CLEAN_LOGS_SQL + _KPIS_CTE + _KPI_SELECT
FEED_REPORT_SQL = CLEAN_LOGS_SQL + _KPIS_CTE + _KPI_SELECT + (
    " WHERE event_date BETWEEN DATE '2026-02-09' AND DATE '2026-02-15'")

_OVERLAP_CTE = """,
f AS (SELECT DISTINCT user_id FROM clean_feed),
m AS (SELECT DISTINCT user_id FROM clean_messages),
overlap AS (
  SELECT CAST((SELECT count(*) FROM f WHERE user_id NOT IN (SELECT user_id FROM m)) AS BIGINT) AS feed_only,
         CAST((SELECT count(*) FROM m WHERE user_id NOT IN (SELECT user_id FROM f)) AS BIGINT) AS messenger_only,
         CAST((SELECT count(*) FROM f WHERE user_id IN (SELECT user_id FROM m)) AS BIGINT) AS "both",
         CAST((SELECT count(*) FROM f) AS BIGINT) AS feed_users,
         CAST((SELECT count(*) FROM (SELECT user_id FROM f UNION SELECT user_id FROM m)) AS BIGINT) AS total_users
)
"""
SERVICE_OVERLAP_SQL = CLEAN_LOGS_SQL + _OVERLAP_CTE + "SELECT * FROM overlap"

_MAU_CTE = """,
mau AS (
  SELECT f.month, f.feed_users, CAST(coalesce(m.messenger_users, 0) AS BIGINT) AS messenger_users
  FROM (SELECT date_trunc('month', event_date)::DATE AS month, CAST(count(DISTINCT user_id) AS BIGINT) AS feed_users
        FROM clean_feed GROUP BY 1) f
  LEFT JOIN (SELECT date_trunc('month', event_date)::DATE AS month,
                    CAST(count(DISTINCT user_id) AS BIGINT) AS messenger_users
             FROM clean_messages GROUP BY 1) m ON f.month = m.month
)
"""
MAU_BY_SERVICE_SQL = CLEAN_LOGS_SQL + _MAU_CTE + "SELECT * FROM mau"


def _conversion_cte(dim: str) -> str:
    return f""",
conv_{dim} AS (
  SELECT f.event_date, f.{dim}, f.views, f.likes, m.messages,
         CAST(f.likes AS DOUBLE) / nullif(f.views, 0) AS ctr,
         CAST(m.messages AS DOUBLE) / nullif(f.likes, 0) AS cr
  FROM (SELECT event_date, {dim},
               CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
               CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
        FROM clean_feed WHERE event_date BETWEEN DATE '2026-02-09' AND DATE '2026-02-15' AND {dim} IS NOT NULL
        GROUP BY ALL) f
  JOIN (SELECT event_date, {dim}, CAST(count(*) AS BIGINT) AS messages
        FROM clean_messages WHERE event_date BETWEEN DATE '2026-02-09' AND DATE '2026-02-15' AND {dim} IS NOT NULL
        GROUP BY ALL) m ON f.event_date = m.event_date AND f.{dim} = m.{dim}
)
"""


CONVERSION_BY_OS_SQL = CLEAN_LOGS_SQL + _conversion_cte("os") + "SELECT * FROM conv_os"
CONVERSION_BY_SOURCE_SQL = CLEAN_LOGS_SQL + _conversion_cte("source") + "SELECT * FROM conv_source"

APP_REPORT_SQL = CLEAN_LOGS_SQL + _OVERLAP_CTE + _MAU_CTE + _conversion_cte("os") + _conversion_cte("source") + """
SELECT 'overlap' AS section, 'all' AS period, '' AS segment, metric, value FROM (
  SELECT 'feed_only' AS metric, CAST(feed_only AS DOUBLE) AS value FROM overlap
  UNION ALL SELECT 'messenger_only', CAST(messenger_only AS DOUBLE) FROM overlap
  UNION ALL SELECT 'both', CAST("both" AS DOUBLE) FROM overlap
  UNION ALL SELECT 'feed_users', CAST(feed_users AS DOUBLE) FROM overlap
  UNION ALL SELECT 'total_users', CAST(total_users AS DOUBLE) FROM overlap)
UNION ALL
SELECT 'mau', strftime(month, '%Y-%m'), 'feed', 'users', CAST(feed_users AS DOUBLE) FROM mau
UNION ALL
SELECT 'mau', strftime(month, '%Y-%m'), 'messenger', 'users', CAST(messenger_users AS DOUBLE) FROM mau
UNION ALL
SELECT 'conversion_os', strftime(event_date, '%Y-%m-%d'), os, metric, value FROM conv_os
  UNPIVOT INCLUDE NULLS (value FOR metric IN (views, likes, messages, ctr, cr))
UNION ALL
SELECT 'conversion_source', strftime(event_date, '%Y-%m-%d'), source, metric, value FROM conv_source
  UNPIVOT INCLUDE NULLS (value FOR metric IN (views, likes, messages, ctr, cr))
"""
