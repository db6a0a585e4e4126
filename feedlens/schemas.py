"""Declared schemas of the raw tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
])

POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("created_ts", T.TimestampNTZType()),
    T.StructField("topic", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
])

CAMPAIGNS_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("country", T.StringType()),
])

EXPERIMENTS_SCHEMA = T.StructType([
    T.StructField("experiment_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("metric", T.StringType()),
])

CLEAN_FEED_COLUMNS = ["user_id", "post_id", "action", "ts", "event_date", "gender", "age",
                      "country", "city", "os", "source", "exp_group"]

CLEAN_MESSAGE_COLUMNS = ["user_id", "receiver_id", "ts", "event_date", "source", "exp_group",
                         "gender", "age", "country", "city", "os"]

MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]

SLICE_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType()),
     T.StructField("dimension", T.StringType()),
     T.StructField("dimension_value", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
)

OUTBOX_SCHEMA = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

# The points of an alerting metric and its bands, stored under the alert's key.
ALERT_CHART_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("alert_ts", T.TimestampNTZType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("up", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
])

# Who used which service on a date: one row per date and user.
AUDIENCE_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("feed", T.BooleanType()),
    T.StructField("messenger", T.BooleanType()),
])
