"""Per-user tables over both logs: settled profiles and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import bucket_start
from feedlens.sources.logs import CLEAN_LOGS_SQL

ATTRIBUTES = ("gender", "age", "country", "city", "os", "source", "exp_group")
SESSION_GAP_MINUTES = 30


def _actions(clean_feed: DataFrame, clean_messages: DataFrame, *columns: str) -> DataFrame:
    """Rows of both logs under their acting user, with a 0/1 column for views, likes and messages."""
    is_action = lambda name: (F.col("action") == name).cast("int")
    feed = clean_feed.select("user_id", *columns, is_action("view").alias("views"), is_action("like").alias("likes"),
                             F.lit(0).alias("messages"))
    sent = clean_messages.select("user_id", *columns, F.lit(0).alias("views"), F.lit(0).alias("likes"),
                                 F.lit(1).alias("messages"))
    return feed.unionByName(sent)


def user_profiles(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """One row per acting user: each attribute's most frequent value over both logs, with activity totals.

    Ties go to the smallest value. Users who only receive messages have no
    attributes of their own and get no row.
    """
    rows = _actions(clean_feed, clean_messages, "event_date", *ATTRIBUTES)
    users = rows.groupBy("user_id").agg(
        *[F.mode(a, deterministic=True).alias(a) for a in ATTRIBUTES],
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
        # A set of dates is bounded by the calendar, however active the user.
        F.size(F.collect_set("event_date")).cast("long").alias("active_days"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"), F.sum("messages").alias("messages_sent"))
    received = clean_messages.groupBy(F.col("receiver_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("messages_received"))
    return users.join(received, "user_id", "left").withColumn(
        "messages_received", F.coalesce("messages_received", F.lit(0).cast("long")))


def user_sessions(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """Visits to the app: a user's actions in both logs, split where more than 30 minutes pass without one.

    Actions in the same half hour of the clock always belong together, so they
    are added up first. What a user's window then sorts is bounded by the
    calendar, not by the number of actions.
    """
    rows = _actions(clean_feed, clean_messages, "ts")
    slots = rows.groupBy("user_id", bucket_start("ts", SESSION_GAP_MINUTES).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"),
        *[F.sum(c).alias(c) for c in ("views", "likes", "messages")])
    in_order = Window.partitionBy("user_id").orderBy("slot")
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + gap, F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("views", "likes", "messages")]).drop("session")


# --- the same results in SQL, to check the jobs with DuckDB ---

_SETTLED = ", ".join(
    f"(SELECT {a} FROM attrs b WHERE b.user_id = u.user_id AND {a} IS NOT NULL GROUP BY {a} "
    f"ORDER BY count(*) DESC, {a} LIMIT 1) AS {a}" for a in ATTRIBUTES)

USER_PROFILES_SQL = CLEAN_LOGS_SQL + f""",
attrs AS (
  SELECT user_id, event_date, {", ".join(ATTRIBUTES)}, action FROM clean_feed
  UNION ALL SELECT user_id, event_date, {", ".join(ATTRIBUTES)}, 'message' FROM clean_messages
),
u AS (
  SELECT user_id, min(event_date) AS first_date, max(event_date) AS last_date,
         count(DISTINCT event_date) AS active_days, count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'message') AS messages_sent
  FROM attrs GROUP BY user_id
),
r AS (SELECT receiver_id, count(*) AS n FROM clean_messages GROUP BY receiver_id)
SELECT u.user_id, {_SETTLED}, first_date, last_date, active_days, views, likes, messages_sent,
       coalesce(r.n, 0) AS messages_received
FROM u LEFT JOIN r ON r.receiver_id = u.user_id
"""

USER_SESSIONS_SQL = CLEAN_LOGS_SQL + """,
a AS (
  SELECT user_id, ts, action FROM clean_feed UNION ALL SELECT user_id, ts, 'message' FROM clean_messages
),
s AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'message') AS messages
FROM n GROUP BY user_id, session
"""
