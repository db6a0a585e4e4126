"""Streaming readers of the raw logs with the declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens import config, schemas


def stream_path(location: str) -> str:
    """A streaming source path. A single Parquet file is matched through a one-file
    glob, because a file stream source watches a folder or a pattern."""
    if location.endswith(".parquet") and os.path.isfile(location):
        head, tail = os.path.split(location)
        stem = tail[: -len(".parquet")]
        return f"{head}/{stem}[.]parquet"
    return location


def read_stream(spark: SparkSession, location: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(location))


def feed_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, location, schemas.FEED_SCHEMA, max_files_per_trigger)


def message_stream(spark: SparkSession, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, location, schemas.MESSAGE_SCHEMA, max_files_per_trigger)


def raw_columns(kind: str) -> list[str]:
    schema = schemas.FEED_SCHEMA if kind == config.FEED else schemas.MESSAGE_SCHEMA
    return [f.name for f in schema.fields]
