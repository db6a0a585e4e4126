"""Content-addressed archive of web records: payload bytes once, record headers apart.

An archive is a folder with three Parquet tables:

  copies    payloads that several records share: digest, record that holds it, number of records
  payloads  every distinct payload once, under its SHA-256 digest
  records   the exact header bytes of every WARC record, with the digest of its payload

Reading joins headers and payloads and checks every payload against its digest. A record
whose payload an other one holds is a revisit, which in a WARC file has no payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
# Digits of base 32 as `conv` writes them, and the alphabet that WARC digests use.
DIGITS, ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# A payload that more than one record in this many shares is spread over tasks; there are fewer such payloads than this.
HOT_SHARE = 1000
COPIES_PER_TASK = 10_000


def base32_sha1(content: Column) -> Column:
    """SHA-1 of binary content in upper-case base 32, as WARC headers state it."""
    digest = F.sha1(content)
    # 10 hexadecimal digits are 8 digits of base 32.
    parts = (F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10))
    return F.translate(F.concat(*parts), DIGITS, ALPHABET)


def _lines(*lines: Column | str | None) -> Column:
    """Header lines with their ends; a line that is null is left out."""
    columns = (F.lit(line) if isinstance(line, str) else line for line in lines)
    return F.concat(*(F.coalesce(F.concat(line, F.lit(END)), F.lit("")) for line in columns))


def write_archive(pages: DataFrame, folder: str, captured: str, key: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Archives every row as a WARC record with an HTTP response, in the new folder `folder`.

    `captured` is the time for the records' WARC-Date, such as 2026-01-31T00:00:00Z. Of
    the rows with equal bodies, that with the largest key holds the payload, and the
    others revisit it; rows that repeat the largest key are all responses. A null body is
    an empty payload, an empty one counts like any other. A missing url leaves its line
    out, and a row without a key revisits a row that has one. Other columns are not kept.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Counted by key first, so that the records of a common payload are spread.
    by_key = rows.groupBy("digest", "key").agg(F.count("*").alias("n"))
    holder = F.max(F.struct("key", "n"))
    groups = by_key.groupBy("digest").agg(F.sum("n").alias("copies"), holder.alias("holder"))
    groups = groups.select("digest", "copies", F.col("holder.key").alias("held_by"), F.col("holder.n").alias("held_times"))
    groups.filter("copies > 1").write.parquet(f"{folder}/copies")

    copies = pages.sparkSession.read.parquet(f"{folder}/copies")
    total = rows.agg(F.count("*").alias("total"))
    hot_limit = total.first()["total"] / HOT_SHARE
    hot = F.col("copies") > hot_limit
    common = copies.filter(hot).select("digest", F.struct("copies", "held_by", "held_times").alias("common"))
    shared = copies.filter(~hot).select("digest", F.lit(0).alias("spread"), F.struct("copies", "held_by", "held_times").alias("shared"))
    found = (
        rows.join(F.broadcast(common), "digest", "left")
        # Records that are matched already are spread over the tasks of the second join.
        .withColumn("spread", F.when(F.col("common").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("key", "url"), F.lit(HOT_SHARE))).cast("int"))
        .join(shared, ["digest", "spread"], "left")
        .withColumn("group", F.coalesce("common", "shared"))
        .withColumn("copies", F.coalesce("group.copies", F.lit(1)))
        .withColumn("holds", F.col("group").isNull() | F.col("key").eqNullSafe(F.col("group.held_by")))
    )
    held = found.filter("holds").select("digest", "copies", "payload", F.coalesce("group.held_times", F.lit(1)).alias("times"))
    once = held.filter("times = 1").drop("times")
    repeated = held.filter("times > 1").drop("times").dropDuplicates(["digest"])
    once.union(repeated).write.parquet(f"{folder}/payloads")

    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.format_string("Content-Length: %d", F.octet_length("payload")), "")
    block = F.octet_length("http") + F.when(F.col("holds"), F.octet_length("payload")).otherwise(0)
    record_id = lambda value: F.concat(F.lit("<urn:record:"), F.coalesce(value.cast("string"), F.lit("none")), F.lit(">"))
    refers_to = F.when(~F.col("holds"), record_id(F.col("group.held_by")))
    profile = F.when(~F.col("holds"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    header = _lines(
        "WARC/1.1",
        F.concat(F.lit("WARC-Type: "), F.when(F.col("holds"), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("key"))),
        F.concat(F.lit("WARC-Date: "), F.lit(captured)),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload"))),
        profile,
        F.concat(F.lit("WARC-Refers-To: "), refers_to),
        "Content-Type: application/http; msgtype=response",
        F.format_string("Content-Length: %d", block),
        "",
    )
    records = found.withColumn("http", http).select(
        "key", "digest", "copies", F.concat(header, F.col("http")).cast("binary").alias("header")
    )
    records.write.parquet(f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(key, header, payload) of every record; `payload` is the full one, for revisits too.

    A payload that is missing or does not fit its digest stops the job.
    """
    # A common payload is repeated for every so many of its records, and they are dealt among the repetitions.
    parts = F.ceil(F.col("copies") / COPIES_PER_TASK)
    records = spark.read.parquet(f"{folder}/records").withColumn("part", F.pmod(F.xxhash64("header"), parts))
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    )
    joined = records.join(payloads, ["digest", "part"], "left")
    sound = F.coalesce(F.sha2("payload", 256) == F.col("digest"), F.lit(False))
    error = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")
    return joined.select("key", "header", F.when(sound, F.col("payload")).otherwise(error).alias("payload"))


def header_field(header: Column, name: str) -> Column:
    """The value of a named field of a record header, null if it has none."""
    lines = F.split(header.cast("string"), END)
    found = F.filter(lines, lambda line: F.startswith(F.lower(line), F.lit(f"{name.lower()}: ")))
    return F.substring(F.get(found, F.lit(0)), len(name) + 3, 1 << 30)


def export_warc(records: DataFrame, folder: str) -> None:
    """Writes records as gzipped WARC files, one a task, into the new folder `folder`.

    Revisits are written without payload, as the format wants it.
    """
    revisit = header_field(F.col("header"), "WARC-Type") == "revisit"
    # A record ends with two line ends, which the writer puts after each row.
    content = F.concat(F.col("header"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))).cast("string")
    records.select(content).write.option("lineSep", END + END).option("compression", "gzip").text(folder)
