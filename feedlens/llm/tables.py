"""Readers and small column helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(text: Column) -> Column:
    """The text as valid UTF-8, with null as empty."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def id_remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key written as text, modulo `divisor`: splits rows the same way everywhere."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % divisor
