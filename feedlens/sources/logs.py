"""Reading the raw logs with their declared schemas, validation and normalisation.

Raw rows are checked in a fixed order and every rejected row keeps exactly one
reason. Valid rows count once when equal in all raw columns, and their spellings
are normalised (action, platform, traffic source, city, age and gender).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import config, schemas
from feedlens.functions.columns import ntz


class SchemaMismatch(ValueError):
    """The stored table does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a data folder (one Parquet table per name)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, name: str = "table") -> None:
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet",
               options: dict | None = None, name: str | None = None) -> DataFrame:
    """Reads a table and checks its stored schema against the declared one.

    The check reads only metadata. The result has exactly the declared columns,
    in declared order, so later projections prune the scan.
    """
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    check_schema(df.schema, declared, name or path)
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, config.FEED), schemas.FEED_SCHEMA, name=config.FEED)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, config.MESSAGES), schemas.MESSAGE_SCHEMA, name=config.MESSAGES)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, config.POSTS), schemas.POSTS_SCHEMA, name=config.POSTS)


def read_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, config.CAMPAIGNS), schemas.CAMPAIGNS_SCHEMA, name=config.CAMPAIGNS)


def read_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, config.EXPERIMENTS), schemas.EXPERIMENTS_SCHEMA,
                      name=config.EXPERIMENTS)


# --- normalisation -----------------------------------------------------------

def _canonical(c: Column, spellings: dict[str, str]) -> Column:
    """Trims and matches ignoring case against canonical spellings; else NULL."""
    key = F.lower(F.trim(c))
    out = None
    for lower, canonical in spellings.items():
        out = (F.when(key == lower, F.lit(canonical)) if out is None
               else out.when(key == lower, F.lit(canonical)))
    return out


# Canonical spellings of the platform and traffic-source values.
OS_VALUES = {"android": "Android", "ios": "iOS"}
SOURCE_VALUES = {"ads": "ads", "organic": "organic"}
FEED_ACTIONS = ("view", "like")
AGE_RANGE = (10, 100)
GENDERS = (0, 1)


def _in_period(ts: Column, period: config.LogPeriod) -> Column:
    return ts.isNotNull() & (ts >= ntz(period.start)) & (ts < ntz(period.end))


def _normalised_attributes() -> dict[str, Column]:
    return {
        "event_date": F.to_date("ts"),
        "gender": F.when(F.col("gender").isin(*GENDERS), F.col("gender")),
        "age": F.when(F.col("age").between(*AGE_RANGE), F.col("age")),
        "city": F.trim("city"),
        "os": _canonical(F.col("os"), OS_VALUES),
        "source": _canonical(F.col("source"), SOURCE_VALUES),
    }


def feed_rejection(period: config.LogPeriod = config.DEFAULT_PERIOD) -> Column:
    """Reason a raw feed row is invalid, checked in order; NULL for a valid row."""
    action = F.lower(F.trim("action"))
    return (F.when(F.col("user_id").isNull(), F.lit("null_user"))
            .when(~_in_period(F.col("ts"), period), F.lit("ts_out_of_period"))
            .when(~F.coalesce(action.isin(*FEED_ACTIONS), F.lit(False)), F.lit("bad_action")))


def message_rejection(period: config.LogPeriod = config.DEFAULT_PERIOD) -> Column:
    """Reason a raw message row is invalid, checked in order; NULL for a valid row."""
    return (F.when(F.col("user_id").isNull(), F.lit("null_user"))
            .when(F.col("receiver_id").isNull(), F.lit("null_receiver"))
            .when(~_in_period(F.col("ts"), period), F.lit("ts_out_of_period")))


def normalise_feed(valid_raw: DataFrame) -> DataFrame:
    """Normalised spellings of valid raw feed rows, in the clean column order."""
    norm = _normalised_attributes()
    norm["action"] = F.lower(F.trim("action"))
    return valid_raw.select(*[norm.get(c, F.col(c)).alias(c) for c in schemas.CLEAN_FEED_COLUMNS])


def normalise_messages(valid_raw: DataFrame) -> DataFrame:
    norm = _normalised_attributes()
    return valid_raw.select(*[norm.get(c, F.col(c)).alias(c) for c in schemas.CLEAN_MESSAGE_COLUMNS])


def feed_is_valid(period: config.LogPeriod = config.DEFAULT_PERIOD) -> Column:
    """The same test as `feed_rejection(...) IS NULL`, written as plain conjuncts.

    Null checks and the ts range reach the Parquet scan as pushed filters, so
    row groups outside the period (or outside a later date filter) are skipped.
    """
    action = F.lower(F.trim("action"))
    return (F.col("user_id").isNotNull() & _in_period(F.col("ts"), period)
            & F.coalesce(action.isin(*FEED_ACTIONS), F.lit(False)))


def message_is_valid(period: config.LogPeriod = config.DEFAULT_PERIOD) -> Column:
    return F.col("user_id").isNotNull() & F.col("receiver_id").isNotNull() & _in_period(F.col("ts"), period)


def _distinct_rows(valid: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows, compared after a shuffle that brings each user's rows of a day together.

    Few rows are repeated. To look for them before the shuffle as well would put nearly
    every row of an input split into one task's hash table, some thirty times its size on
    disk. As a user's day lies in one task, later counts per user start from few rows.
    """
    dated = valid.select(*columns, F.to_date("ts").alias("event_date"))
    return dated.repartition("user_id", "event_date").dropDuplicates([*columns, "event_date"])


def clean_feed(raw: DataFrame, period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    """Clean feed rows: valid, counted once per distinct raw row, normalised.

    Filters applied later on event_date or ts pass through the de-duplication
    to the scan.
    """
    return normalise_feed(_distinct_rows(raw.where(feed_is_valid(period)), schemas.FEED_SCHEMA.names))


def clean_messages(raw: DataFrame, period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    return normalise_messages(_distinct_rows(raw.where(message_is_valid(period)), schemas.MESSAGE_SCHEMA.names))


def event_dates(raw_feed: DataFrame, raw_messages: DataFrame,
                period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    """Distinct event dates of the valid rows of both logs (one column, event_date).

    Only ts and the validity columns are read, and repeats do not need removing
    for a set of dates, so this is a cheap scan with a map-side distinct.
    """
    f = raw_feed.where(feed_is_valid(period)).select(F.to_date("ts").alias("event_date"))
    m = raw_messages.where(message_is_valid(period)).select(F.to_date("ts").alias("event_date"))
    return f.union(m).distinct()


def valid_feed(raw: DataFrame, period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    """Valid, normalised feed rows with repeats kept.

    For jobs that use only sets (distinct users, dates or segments), whose
    result repeats cannot change: it equals the clean rows for them and skips
    the full-row de-duplication, a shuffle of the whole log.
    """
    return normalise_feed(raw.where(feed_is_valid(period)))


def valid_messages(raw: DataFrame, period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    """Valid, normalised message rows with repeats kept (see `valid_feed`)."""
    return normalise_messages(raw.where(message_is_valid(period)))


def feed_quarantine(raw: DataFrame, period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    """Every invalid raw feed row with its single reason."""
    return raw.withColumn("reason", feed_rejection(period)).where(F.col("reason").isNotNull())


def message_quarantine(raw: DataFrame, period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    return raw.withColumn("reason", message_rejection(period)).where(F.col("reason").isNotNull())


def load_clean_feed(spark: SparkSession, data_dir: str,
                    period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    return clean_feed(read_feed(spark, data_dir), period)


def load_clean_messages(spark: SparkSession, data_dir: str,
                        period: config.LogPeriod = config.DEFAULT_PERIOD) -> DataFrame:
    return clean_messages(read_messages(spark, data_dir), period)


# --- the same validation in SQL, used to check the jobs against DuckDB -------

CLEAN_LOGS_SQL = """
WITH clean_feed AS (
  SELECT user_id, post_id, lower(trim(action)) AS action, ts, CAST(ts AS DATE) AS event_date,
         CASE WHEN gender IN (0, 1) THEN gender END AS gender,
         CASE WHEN age BETWEEN 10 AND 100 THEN age END AS age,
         country, trim(city) AS city,
         CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' END AS os,
         CASE lower(trim(source)) WHEN 'ads' THEN 'ads' WHEN 'organic' THEN 'organic' END AS source,
         exp_group
  FROM (SELECT DISTINCT * FROM feed_actions
        WHERE user_id IS NOT NULL
          AND ts >= TIMESTAMP '2025-10-27 00:00:00' AND ts < TIMESTAMP '2026-02-16 00:00:00'
          AND lower(trim(action)) IN ('view', 'like'))
),
clean_messages AS (
  SELECT user_id, receiver_id, ts, CAST(ts AS DATE) AS event_date,
         CASE lower(trim(source)) WHEN 'ads' THEN 'ads' WHEN 'organic' THEN 'organic' END AS source,
         exp_group,
         CASE WHEN gender IN (0, 1) THEN gender END AS gender,
         CASE WHEN age BETWEEN 10 AND 100 THEN age END AS age,
         country, trim(city) AS city,
         CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' END AS os
  FROM (SELECT DISTINCT * FROM message_actions
        WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL
          AND ts >= TIMESTAMP '2025-10-27 00:00:00' AND ts < TIMESTAMP '2026-02-16 00:00:00')
)
"""

CLEAN_FEED_ACTIONS_SQL = CLEAN_LOGS_SQL + "SELECT * FROM clean_feed"
CLEAN_MESSAGE_ACTIONS_SQL = CLEAN_LOGS_SQL + "SELECT * FROM clean_messages"
