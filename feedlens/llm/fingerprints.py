"""SimHash fingerprints of texts, and the search for all fingerprints within a Hamming radius.

A text's terms are its words and its pairs of neighbouring words. Each distinct term
votes on every bit of the fingerprint with its hash; pairs, which say more about a
text than single words, weigh more. Everything runs in Spark SQL functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
WORD_WEIGHT, PAIR_WEIGHT = 1, 3
HALF = 0x0000000100000001  # a bit in the lower and one in the upper half of a long


def terms(text: Column) -> Column:
    """Array of (weight, hashes): the distinct words, and the distinct pairs, of a text in lower case.

    An empty text has one, empty word.
    """
    words = F.transform(F.split(F.trim(F.lower(text)), r"\s+"), lambda w: F.xxhash64(w))
    pairs = F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, 2, F.size(words)),
        lambda a, b: F.xxhash64(a, b),
    )
    weighted = ((WORD_WEIGHT, words), (PAIR_WEIGHT, pairs))
    return F.array(*(F.struct(F.lit(w).alias("weight"), F.array_distinct(h).alias("hashes")) for w, h in weighted))


def fingerprints(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """`keys` and `fingerprint` (long), one row for each distinct `keys`; equal texts get equal fingerprints.

    Two bits share one sum: their weights add up in the halves of a long. A bit is
    set if more than half of the weight is for it.
    """
    kinds = texts.select(*keys, F.explode(terms(F.coalesce(F.col(text), F.lit("")))).alias("voters"))
    votes = kinds.select(*keys, "voters.weight", F.explode("voters.hashes").alias("term"))
    sums = [F.sum(F.col("weight") * F.shiftrightunsigned("term", i).bitwiseAND(F.lit(HALF))).alias(f"v{i}") for i in range(BITS // 2)]
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("votes"), *sums)

    def bit(i: int) -> Column:
        count = F.shiftrightunsigned(f"v{i % 32}", i // 32 * 32).bitwiseAND(F.lit(0xFFFFFFFF))
        return F.shiftleft((2 * count > F.col("votes")).cast("long"), i)

    value = bit(0)
    for i in range(1, BITS):
        value = value.bitwiseOR(bit(i))
    return counted.select(*keys, value.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def within_radius(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All (query, found) pairs of fingerprints that differ in at most `radius` bits.

    Both frames have a column `fingerprint`; nulls are left out and repeats count
    once. The bits are cut into `blocks` blocks, more than `radius`. Two such
    fingerprints agree on at least `blocks - radius` of them, so one table for each
    choice of that many blocks, keyed by their bits, holds every pair. More blocks
    mean more tables with longer keys, for larger inputs.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    tables = [sum(c) for c in combinations(masks, blocks - radius)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in tables]

    def keyed(frame: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        keys = [F.struct(F.lit(i).alias("table"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]
        return (
            frame.select("fingerprint").filter(value.isNotNull()).distinct()
            .select(value.alias(name), F.explode(F.array(*keys)).alias("key"))
        )

    close = F.bit_count(F.col("query").bitwiseXOR(F.col("found"))) <= radius
    a, b = keyed(queries, "query"), keyed(table, "found")
    return a.join(b, (a["key"] == b["key"]) & close).select("query", "found").distinct()


def count_near(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """(query, n_near): for each queried fingerprint, the rows of `table` within `radius` bits, those equal to it included.

    Frames are as in `within_radius`, but repeated rows of `table` all count.
    """
    copies = table.filter("fingerprint is not null").groupBy("fingerprint").agg(F.count("*").alias("copies"))
    pairs = within_radius(queries, copies, radius, blocks)
    return pairs.join(copies, F.col("found") == F.col("fingerprint")).groupBy("query").agg(F.sum("copies").alias("n_near"))


def with_next_text(documents: DataFrame, key: str, text: str, ranges: int) -> DataFrame:
    """(key, text, next_text): the text of the next row by descending key, and for the last row that of the first.

    Rows without a key come last, equal keys in the order of their texts; null texts
    count as empty. The keys are cut into about `ranges` ranges of equal size, and
    each range also gets the first row of the one after it, so that no task sorts
    more than one range.
    """
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts, most, nulls = rows.agg(
        F.percentile_approx("key", shares, 100 * ranges), F.max("key"), F.count_if(F.col("key").isNull())
    ).first()
    cuts = sorted(set(cuts or []), reverse=True)
    # Every cut is a key, so only the ranges above the first cut and of missing keys can be empty.
    used = [0] * bool(cuts and most > cuts[0]) + list(range(1, len(cuts) + 1)) + [len(cuts) + 1] * bool(nulls)
    before = dict(zip(used, [used[-1], *used[:-1]])) if used else {}

    def cuts_from(values: Column) -> Column:
        return F.size(F.filter(values, lambda c: c >= F.col("key")))

    # The number of cuts at or above the key: first among every stride-th one, then among the few after it.
    stride = max(1, int(len(cuts) ** 0.5))
    as_array = lambda values: F.array(*map(F.lit, values)).cast("array<long>")
    passed = cuts_from(as_array(cuts[stride - 1 :: stride])) * stride
    passed = passed + cuts_from(F.slice(as_array(cuts), passed + 1, F.lit(stride)))
    rows = rows.withColumn("range", F.when(F.col("key").isNull(), len(cuts) + 1).otherwise(passed))
    first = F.min(F.struct(F.col("key").isNull(), F.bitwise_not("key").alias("down"), "text"))
    heads = (
        rows.groupBy("range").agg(first.alias("head"))
        .select(
            F.bitwise_not("head.down").alias("key"),
            "head.text",
            F.get(as_array([before.get(i, 0) for i in range(len(cuts) + 2)]), F.col("range")).cast("int").alias("range"),
            F.lit(True).alias("is_head"),
        )
    )
    order = Window.partitionBy("range").orderBy("is_head", F.desc_nulls_last("key"), "text")
    return (
        rows.withColumn("is_head", F.lit(False)).unionByName(heads)
        .withColumn("next_text", F.lead("text").over(order))
        .filter(~F.col("is_head"))
        .select("key", "text", "next_text")
    )


def replace_last_third(text: Column, other: Column) -> Column:
    """The text with its last floor(n/3) characters replaced by as many (or all) from the start of `other`."""
    length = F.char_length(text)
    part = F.floor(length / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), length - part), F.substring(other, F.lit(1), part))
