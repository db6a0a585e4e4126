"""Writers of small raw tables with the declared schemas, for tests that build their own logs."""

from __future__ import annotations

import datetime as dt

from feedlens import schemas


def ts(day: int, hour: int = 12, minute: int = 0, month: int = 12, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute)


def feed_row(user_id, action="view", when=None, post_id=1, os="Android", gender=0, age=30, country="Russia",
             city="Moscow", source="ads", exp_group=1):
    return (user_id, post_id, action, when or ts(1), gender, age, country, city, os, source, exp_group)


def message_row(user_id, receiver_id, when=None, os="Android", gender=0, age=30, country="Russia", city="Moscow",
                source="ads", exp_group=1):
    return (user_id, receiver_id, when or ts(1), source, exp_group, gender, age, country, city, os)


def write_tables(spark, folder: str, feed=(), messages=(), posts=(), campaigns=(), experiments=()) -> str:
    for name, schema, rows in (("feed_actions", schemas.FEED_SCHEMA, feed),
                               ("message_actions", schemas.MESSAGE_SCHEMA, messages),
                               ("posts", schemas.POSTS_SCHEMA, posts),
                               ("campaigns", schemas.CAMPAIGNS_SCHEMA, campaigns),
                               ("experiments", schemas.EXPERIMENTS_SCHEMA, experiments)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder
