"""Removal of lines that repeat across many sites, by the distinct-site spread of each line."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_LOG_SIZE = 10
# Three standard errors of a sketch of 2**10 registers.
SKETCH_ERROR = 0.1


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _filled_lines(text: Column) -> Column:
    """Index, hash and length of every line that is not blank."""
    lines = F.transform(
        _lines(text),
        lambda line, i: F.struct(
            i.alias("index"), F.xxhash64(F.trim(line)).alias("line"), F.char_length(F.trim(line)).alias("chars")
        ),
    )
    return F.filter(lines, lambda line: line["chars"] > 0)


def widespread_lines(documents: DataFrame, text: str, site: str, key: str, thresholds: list[int]) -> DataFrame:
    """Lines of any length on at least as many sites as the least threshold: (line, first_key, n_sites).

    A HyperLogLog sketch per line hash estimates the sites; lines whose estimate is
    within its error of a threshold get an exact count. `first_key` is the smallest key
    of a document with the line.
    """
    lines = documents.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.explode(F.array_distinct(_filled_lines(F.col(text))["line"])).alias("line"),
    )
    estimate = F.col("estimate")
    spread = (
        lines.groupBy("line")
        .agg(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE)).alias("sketch"), F.min("key").alias("first_key"))
        .select("line", "first_key", F.hll_sketch_estimate("sketch").alias("estimate"))
        .filter(estimate >= min(thresholds) * (1 - SKETCH_ERROR))
        .checkpoint()
    )
    near = reduce(or_, (F.abs(estimate - n) <= n * SKETCH_ERROR for n in thresholds))
    exact = (
        lines.join(spread.filter(near).select("line"), "line", "left_semi")
        .groupBy("line", "site")
        .agg(F.lit(1).alias("one"))
        .groupBy("line")
        .agg(F.count("*").alias("exact"))
    )
    counted = spread.join(exact, "line", "left").withColumn("n_sites", F.coalesce("exact", "estimate"))
    return counted.filter(F.col("n_sites") >= min(thresholds)).select("line", "first_key", "n_sites")


def remove_widespread_lines(
    documents: DataFrame,
    text: str = "text",
    site: str = "source",
    key: str = "doc_id",
    sites: int = 5,
    least_chars: int = 20,
    short_sites: int = 15,
    removed: str = "lines_removed",
) -> DataFrame:
    """The documents without the lines that `sites` or more sites share; adds the column `removed`, their number.

    Clean texts share lines of fewer than `least_chars` characters by chance. Such a
    line goes only where it stands beside another widespread line, as in a menu, or if
    `short_sites` sites share it; it stays where it is the whole document.

    The document with the smallest key keeps a widespread line, so nothing is lost
    from the corpus. White space around a line does not count, and blank lines stay.
    A missing site counts as a site of its own. A null text stays null, and a document
    without a key keeps its text. Every row and every other column is returned; one that
    is named like `removed` is replaced.
    """
    widespread = widespread_lines(documents, text, site, key, [sites, short_sites])
    document = ["found_key", "found_text"]  # rows that share a key can differ in text
    beside = Window.partitionBy(*document).orderBy("place").rangeBetween(-1, 1)
    found = (
        documents.filter(F.col(key).isNotNull())
        .select(F.col(key).alias("found_key"), F.xxhash64(text).alias("found_text"), _filled_lines(F.col(text)).alias("all"))
        .select(*document, "all", (F.size("all") == 1).alias("alone"))
        .select(*document, "alone", F.posexplode("all").alias("place", "found"))
        .select(*document, "alone", F.col("place").cast("long").alias("place"), "found.*")
        .join(widespread, "line")
        .withColumn("in_company", F.max("place").over(beside) > F.min("place").over(beside))
        .filter(
            (F.col("chars") >= least_chars)
            | F.col("in_company")
            | ((F.col("n_sites") >= short_sites) & ~F.col("alone"))
        )
        .filter(F.col("found_key") != F.col("first_key"))
        .groupBy(*document)
        .agg(F.collect_set("index").alias("found_lines"))
    )
    lines = _lines(F.col(f"row.{text}"))
    kept = F.filter(lines, lambda line, i: ~F.array_contains(found["found_lines"], i))
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    same = (F.col(f"row.{key}") == found["found_key"]) & (F.xxhash64(f"row.{text}") == found["found_text"])
    joined = rows.join(found, same, "left")
    has_some = found["found_lines"].isNotNull()
    cleaned = {
        text: F.when(has_some, F.array_join(kept, "\n")).otherwise(F.col(f"row.{text}")),
        removed: F.when(has_some, F.size(lines) - F.size(kept)).otherwise(0).cast("long"),
    }
    columns = {c: F.col(f"row.{c}") for c in documents.columns} | cleaned
    return joined.select(*(value.alias(name) for name, value in columns.items()))
