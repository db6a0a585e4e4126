"""Daily ETL: per-user activity per day and the long dimension-slice table.

"User keys" are (event_date, user_id, os, gender, age). A NULL attribute is a
value of its own, so a user whose rows disagree on an attribute gets one row per
attribute combination that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.schemas import MEASURES
from feedlens.sources.logs import CLEAN_LOGS_SQL

USER_KEYS = ["event_date", "user_id", "os", "gender", "age"]
SLICE_DIMENSIONS = ("os", "gender", "age")


def user_daily_feed(clean_feed: DataFrame) -> DataFrame:
    """Views and likes per user keys."""
    return clean_feed.groupBy(*USER_KEYS).agg(
        F.count_if(F.col("action") == "view").alias("views"),
        F.count_if(F.col("action") == "like").alias("likes"),
    )


def user_daily_sent(clean_messages: DataFrame) -> DataFrame:
    """Messages sent and distinct recipients per sender keys."""
    return clean_messages.groupBy(*USER_KEYS).agg(
        F.count(F.lit(1)).alias("messages_sent"),
        F.count_distinct("receiver_id").alias("users_sent"),
    )


def user_daily_received(clean_messages: DataFrame) -> DataFrame:
    """Messages received and distinct senders per receiver and day.

    The distinct count is planned as a partial aggregate on (day, receiver,
    sender) first, so a receiver of a large share of all messages (a support
    account) is combined map-side and does not overload one task.
    """
    return (clean_messages.groupBy("event_date", "receiver_id")
            .agg(F.count(F.lit(1)).alias("messages_received"),
                 F.count_distinct("user_id").alias("users_received"))
            .withColumnRenamed("receiver_id", "user_id"))


def user_daily_messages(sent: DataFrame, received: DataFrame, keep_receivers: bool = False) -> DataFrame:
    """Every sender row with the figures it received that day (0 when none).

    With `keep_receivers`, users who only received messages that day are kept
    too, with NULL attributes and 0 sent.
    """
    out = sent.join(received, ["event_date", "user_id"], "full_outer" if keep_receivers else "left")
    if keep_receivers:
        out = out.withColumns({"messages_sent": F.coalesce("messages_sent", F.lit(0)).cast("long"),
                               "users_sent": F.coalesce("users_sent", F.lit(0)).cast("long")})
    return out.select(*USER_KEYS, "messages_sent", "users_sent",
                      F.coalesce("messages_received", F.lit(0)).cast("long").alias("messages_received"),
                      F.coalesce("users_received", F.lit(0)).cast("long").alias("users_received"))


def user_daily_activity(feed_daily: DataFrame, message_daily: DataFrame) -> DataFrame:
    """Full outer match of the feed and message sides on the user keys, zero-filled.

    Both inputs are unique on the user keys, so the match is a union followed by
    one sum per key. Grouping treats NULL keys as equal, which is the null-safe
    match, and it costs one shuffle instead of a full outer join.
    """
    zero = F.lit(0).cast("long")
    feed_side = feed_daily.select(*USER_KEYS, "views", "likes",
                                  *[zero.alias(m) for m in MEASURES[2:]])
    msg_side = message_daily.select(*USER_KEYS, zero.alias("views"), zero.alias("likes"),
                                    *[F.col(m) for m in MEASURES[2:]])
    return (feed_side.unionByName(msg_side).groupBy(*USER_KEYS)
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES]))


def activity_from_logs(clean_feed: DataFrame, clean_messages: DataFrame) -> DataFrame:
    sent = user_daily_sent(clean_messages)
    received = user_daily_received(clean_messages)
    return user_daily_activity(user_daily_feed(clean_feed), user_daily_messages(sent, received))


def total_slices(parts: DataFrame) -> DataFrame:
    """Adds up slices computed for separate groups of users.

    Every measure of a slice is a sum over users, so the sum over groups is exact.
    """
    return (parts.groupBy("event_date", "dimension", "dimension_value")
            .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES]))


def dimension_slices(activity: DataFrame, dims: tuple[str, ...] = SLICE_DIMENSIONS,
                     by: tuple[str, ...] = ("event_date",)) -> DataFrame:
    """The six measures summed per `by` columns and value of each dimension, in long format.

    One grouping-sets aggregate covers all dimensions in a single pass; the
    grouping() flag names the dimension, so a NULL attribute value stays
    distinguishable from the rolled-up column.
    """
    sets = [[*by, d] for d in dims]
    agg = activity.groupingSets(sets, *by, *dims).agg(
        *[F.sum(m).cast("long").alias(m) for m in MEASURES],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    dimension = None
    value = None
    for d in dims:
        is_d = F.col(f"_g_{d}") == 0
        dimension = F.when(is_d, F.lit(d)) if dimension is None else dimension.when(is_d, F.lit(d))
        value = (F.when(is_d, F.col(d).cast("string")) if value is None
                 else value.when(is_d, F.col(d).cast("string")))
    return agg.select(*by, dimension.alias("dimension"), value.alias("dimension_value"), *MEASURES)


# --- the same results in SQL, to check the jobs with DuckDB ---

_USER_TABLES_SQL = CLEAN_LOGS_SQL + """,
user_daily_feed AS (
  SELECT event_date, user_id, os, gender, age,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
  FROM clean_feed GROUP BY ALL
),
user_daily_sent AS (
  SELECT event_date, user_id, os, gender, age,
         CAST(count(*) AS BIGINT) AS messages_sent,
         CAST(count(DISTINCT receiver_id) AS BIGINT) AS users_sent
  FROM clean_messages GROUP BY ALL
),
user_daily_received AS (
  SELECT event_date, receiver_id AS user_id,
         CAST(count(*) AS BIGINT) AS messages_received,
         CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
  FROM clean_messages GROUP BY event_date, receiver_id
),
user_daily_messages AS (
  SELECT s.event_date, s.user_id, s.os, s.gender, s.age, s.messages_sent, s.users_sent,
         CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
         CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received
  FROM user_daily_sent s LEFT JOIN user_daily_received r
    ON s.event_date = r.event_date AND s.user_id = r.user_id
),
user_daily_activity AS (
  SELECT coalesce(f.event_date, m.event_date) AS event_date,
         coalesce(f.user_id, m.user_id) AS user_id,
         CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE m.os END AS os,
         CASE WHEN f.user_id IS NOT NULL THEN f.gender ELSE m.gender END AS gender,
         CASE WHEN f.user_id IS NOT NULL THEN f.age ELSE m.age END AS age,
         CAST(coalesce(f.views, 0) AS BIGINT) AS views,
         CAST(coalesce(f.likes, 0) AS BIGINT) AS likes,
         CAST(coalesce(m.messages_received, 0) AS BIGINT) AS messages_received,
         CAST(coalesce(m.messages_sent, 0) AS BIGINT) AS messages_sent,
         CAST(coalesce(m.users_received, 0) AS BIGINT) AS users_received,
         CAST(coalesce(m.users_sent, 0) AS BIGINT) AS users_sent
  FROM user_daily_feed f FULL OUTER JOIN user_daily_messages m
    ON f.event_date = m.event_date AND f.user_id = m.user_id
   AND f.os IS NOT DISTINCT FROM m.os AND f.gender IS NOT DISTINCT FROM m.gender
   AND f.age IS NOT DISTINCT FROM m.age
),
slices AS (
  SELECT event_date, 'os' AS dimension, os AS dimension_value,
         sum(views) AS views, sum(likes) AS likes, sum(messages_received) AS messages_received,
         sum(messages_sent) AS messages_sent, sum(users_received) AS users_received, sum(users_sent) AS users_sent
  FROM user_daily_activity GROUP BY event_date, os
  UNION ALL
  SELECT event_date, 'gender', CAST(gender AS VARCHAR),
         sum(views), sum(likes), sum(messages_received), sum(messages_sent), sum(users_received), sum(users_sent)
  FROM user_daily_activity GROUP BY event_date, gender
  UNION ALL
  SELECT event_date, 'age', CAST(age AS VARCHAR),
         sum(views), sum(likes), sum(messages_received), sum(messages_sent), sum(users_received), sum(users_sent)
  FROM user_daily_activity GROUP BY event_date, age
)
"""

_SLICE_COLUMNS = """event_date, dimension, dimension_value,
  CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
  CAST(messages_received AS BIGINT) AS messages_received, CAST(messages_sent AS BIGINT) AS messages_sent,
  CAST(users_received AS BIGINT) AS users_received, CAST(users_sent AS BIGINT) AS users_sent"""

USER_DAILY_FEED_SQL = _USER_TABLES_SQL + "SELECT * FROM user_daily_feed"
USER_DAILY_SENT_SQL = _USER_TABLES_SQL + "SELECT * FROM user_daily_sent"
USER_DAILY_RECEIVED_SQL = _USER_TABLES_SQL + "SELECT * FROM user_daily_received"
USER_DAILY_MESSAGES_SQL = _USER_TABLES_SQL + "SELECT * FROM user_daily_messages"
USER_DAILY_ACTIVITY_SQL = _USER_TABLES_SQL + "SELECT * FROM user_daily_activity"
DAILY_SLICES_ONE_DAY_SQL = _USER_TABLES_SQL + (
    f"SELECT {_SLICE_COLUMNS} FROM slices WHERE event_date = DATE '2026-02-15'")
DAILY_SLICES_ALL_DAYS_SQL = _USER_TABLES_SQL + f"SELECT {_SLICE_COLUMNS} FROM slices"
