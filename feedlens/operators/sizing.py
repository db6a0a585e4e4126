"""Small tables next to large logs: date ranges as filters, and one-row tables as scalars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_dates(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose event_date lies in one of the (start_date, end_date) ranges.

    The ranges come from a small planning table and enter as literals, so the
    filter reaches the scan and nothing outside them is read or de-duplicated.
    """
    found = ranges.select("start_date", "end_date").where("start_date <= end_date").distinct().collect()
    inside = F.lit(False)
    for start, end in merged(sorted(map(tuple, found))):
        inside = inside | F.col("event_date").between(F.lit(start), F.lit(end))
    return rows.where(inside)


def merged(ranges: list[tuple]) -> list[tuple]:
    """Sorted ranges with overlapping ones joined."""
    out: list[tuple] = []
    for start, end in ranges:
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def attach_scalars(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds every column of a one-row DataFrame to `rows` as a scalar subquery.

    Each value is computed once by its own small job and inlined into the
    projection, so no join (and no nested-loop join) is planned.
    """
    return rows.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def spread(rows: DataFrame, *columns: str, most: int = 32) -> DataFrame:
    """Deals the rows of a small table over several tasks, for work that is heavy per row.

    Such a table would otherwise be merged into one task, as it has few bytes.
    """
    tasks = min(most, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *columns)
