"""Writing tables: partition overwrites, create-if-absent and the message outbox.

Every write is idempotent. Partitioned tables are replaced one event_date at a
time (dynamic partition overwrite), and the outbox stores a message only if its
key is new, so rerunning a job for the same date sends nothing twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas
from feedlens.session import storage_root


# Tasks that write the partitions of a small table; opening the files takes longer than filling them.
COMPACT_TASKS = 32


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType,
                           partition_by: str | list[str] | None = "event_date") -> None:
    """Creates an empty Parquet table with `schema` unless one is there."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str | list[str] = "event_date",
                         compact: bool = False, days: DataFrame | None = None) -> None:
    """Replaces exactly the `partition_by` partitions present in `df`, and those in the one-column table `days`.

    Other partitions stay untouched; a rerun of the same rows leaves the table
    as it was. Each of the `days` gets one row without values, which
    `read_partitioned` leaves out, so that a day without rows replaces what the
    table held for it. With `compact`, each partition is written as one file: meant
    for small aggregated outputs such as slice tables, where one file per
    task and partition value would leave many tiny files.
    """
    keys = [partition_by] if isinstance(partition_by, str) else partition_by
    if days is not None:
        df = df.unionByName(days, allowMissingColumns=True)
    if compact:
        df = df.repartition(COMPACT_TASKS, *keys)
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*keys)
       .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_by: str = "event_date") -> DataFrame:
    """Reads a table written by `overwrite_partitions`, columns in schema order."""
    values = [F.col(f.name).isNotNull() for f in schema.fields if f.name != partition_by]
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields]).where(reduce(or_, values))


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replaces the whole table, with every partition that it had."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def send_to_outbox(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Stores messages whose key is not yet in the outbox; returns those stored.

    `messages` has the outbox columns (channel, kind, key, ts, text). A delivery
    worker reads the table and sends each row once.
    """
    messages = messages.select(*[F.col(f.name).cast(f.dataType) for f in schemas.OUTBOX_SCHEMA.fields])
    create_table_if_absent(spark, path, schemas.OUTBOX_SCHEMA, partition_by=None)
    existing = spark.read.schema(schemas.OUTBOX_SCHEMA).parquet(path).select("key")
    fresh = messages.dropDuplicates(["key"]).join(existing, "key", "left_anti") \
        .select(*[f.name for f in schemas.OUTBOX_SCHEMA.fields])
    # Pin the new messages in the shared checkpoint folder before appending, so the
    # anti join is not re-evaluated against the rows this call adds.
    storage_root(spark)
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh
