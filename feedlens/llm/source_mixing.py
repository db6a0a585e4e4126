"""Interleaves sources so that every prefix of the mix is close to the target weights.

Each source's documents fill blocks of equal size. The ideal mix fills every slot
with all remaining sources at once, in proportion to their weights. As in Pfair
scheduling, a block may go from the slot in which the ideal mix begins it, is due in
the slot in which the ideal mix ends it, and the earliest due among the released
blocks goes next. That keeps each source within one block of the ideal mix at every
slot, however long the mix is.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice
from math import ceil, floor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = 10_000  # slots handed to Spark at a time
STRETCH = 100_000  # slots that a task deals, at least
ROUNDING = 1e-6  # slots by which a computed time may miss a whole number


class IdealMix:
    """The mix of sources with `blocks` blocks each, by `weights`; a source that ends leaves its part to the others.

    A source of weight w ends its j-th block when j / w rounds have passed. Slots per
    round are the weights of the remaining sources together.
    """

    def __init__(self, blocks: list[int], weights: list[float]):
        self.blocks = blocks
        self.weights = [w or 1e-9 * max(weights) for w in weights]  # weight 0 comes last
        ends = sorted((n / w, w) for n, w in zip(blocks, self.weights))
        self.rounds, self.slots, self.rates = [0.0], [0.0], [0.0]
        for _, w in reversed(ends):
            self.rates.append(self.rates[-1] + w)
        self.rates.reverse()
        for end, _ in ends:
            passed = (end - self.rounds[-1]) * self.rates[len(self.rounds) - 1]
            self.rounds.append(end)
            self.slots.append(self.slots[-1] + passed)

    def time(self, source: int, block: int) -> float:
        """Slots that have passed when the ideal mix begins that block."""
        rounds = block / self.weights[source]
        i = bisect_right(self.rounds, rounds) - 1
        return self.slots[i] + (rounds - self.rounds[i]) * self.rates[i]

    def deal(self, done: list[int], first: int, last: int) -> Iterator[tuple[int, int]]:
        """Source and block of each slot from `first` to before `last`; `done` counts the blocks before, and is kept up."""

        def window(source: int) -> tuple[int, int, int]:
            begin, end = (self.time(source, done[source] + i) for i in (0, 1))
            return floor(begin + ROUNDING), ceil(end - ROUNDING), source

        waiting = [window(s) for s, n in enumerate(self.blocks) if done[s] < n]
        heapq.heapify(waiting)
        ready: list[tuple[int, int]] = []
        for slot in range(first, last):
            while waiting and (waiting[0][0] <= slot or not ready):
                heapq.heappush(ready, heapq.heappop(waiting)[1:])
            _, source = heapq.heappop(ready)
            yield source, done[source]
            done[source] += 1
            if done[source] < self.blocks[source]:
                heapq.heappush(waiting, window(source))


def one_period(weights: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source in a mix that has as many blocks of it as its weight."""
    names, parts = list(weights), list(weights.values())
    slots: dict[str, list[int]] = {s: [] for s in names}
    for slot, (source, _) in enumerate(IdealMix(parts, parts).deal([0] * len(parts), 0, sum(parts))):
        slots[names[source]].append(slot)
    return slots


def stretches(mix: IdealMix, length: int) -> list[tuple[int, int, list[int]]]:
    """First slot, end, and blocks dealt before, of each stretch of `length` slots."""
    total, done, found = sum(mix.blocks), [0] * len(mix.blocks), []
    for first in range(0, total, length):
        last = min(first + length, total)
        found.append((first, last, done.copy()))
        if last < total:
            for _ in mix.deal(done, first, last):
                pass
    return found


def schedule(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float], length: int = STRETCH) -> DataFrame:
    """The slot of every block: (mix_source, mix_block, mix_slot).

    The driver only counts the blocks before each stretch; tasks make the rows. Stretches
    grow with the number of sources, so that these counts stay fewer than the blocks.
    """
    names = sorted(blocks)
    mix = IdealMix([blocks[s] for s in names], [weights[s] for s in names])
    shared = spark.sparkContext.broadcast((names, mix))
    starts = stretches(mix, max(length, 20 * len(names)))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, mix = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                first, last, done = row["first"], row["last"], row["done"]
                dealt = mix.deal(done, first, last)
                for start in range(first, last, BATCH):
                    part = list(islice(dealt, BATCH))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "mix_source": pa.array([names[s] for s, _ in part], pa.string()),
                            "mix_block": pa.array([b for _, b in part], pa.int64()),
                            "mix_slot": pa.array(range(start, start + len(part)), pa.int64()),
                        }
                    )

    rows = spark.createDataFrame(starts, "first long, last long, done array<long>").repartition(len(starts))
    return rows.mapInArrow(slots, "mix_source string, mix_block long, mix_slot long")


def mix_sources(
    spark: SparkSession,
    documents: DataFrame,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    weights: dict[str, float] | None = None,
    block_chars: int = 20_000,
) -> DataFrame:
    """Adds `mix_slot` and `mix_offset` (long), by which the documents are to be ordered.

    `weights` gives each source's share of the characters; sources it leaves out get
    the least weight in it. Without weights, a source counts with the square root of
    its size, which damps large sources. Documents of a source come in the order of
    a hash of their key. Each fills its characters (at least one) from `mix_offset`
    on, and lies in the block where it starts. A missing source counts as an empty
    name, a null text as empty; every row is returned,
    with every column whose name does not start with `mix_`.
    """
    kept = [c for c in documents.columns if not c.startswith("mix_")]
    rows = documents.select(
        *kept,
        F.coalesce(F.col(source).cast("string"), F.lit("")).alias("mix_source"),
        F.greatest(F.lit(1), F.coalesce(F.char_length(text), F.lit(1))).cast("long").alias("mix_size"),
        F.xxhash64(key).alias("mix_draw"),
    )
    sizes = dict(rows.groupBy("mix_source").agg(F.sum("mix_size")).collect())
    if not sizes:
        return documents.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_offset": F.lit(0).cast("long")})
    if weights is None:
        weights = {s: n**0.5 for s, n in sizes.items()}
    shares = {s: weights.get(s, min(weights.values())) for s in sizes}
    slots = schedule(spark, {s: -(-n // block_chars) for s, n in sizes.items()}, shares)

    # A source's running size comes from chunks of it, so that no task holds a large source.
    n_chunks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = sum(sizes.values())
    chunks = spark.createDataFrame([(s, -(-n * n_chunks // total)) for s, n in sizes.items()], "mix_source string, mix_chunks long")
    rows = rows.join(F.broadcast(chunks), "mix_source").withColumn("mix_chunk", F.pmod("mix_draw", "mix_chunks"))
    before = Window.partitionBy("mix_source").orderBy("mix_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (  # one row for each chunk
        rows.groupBy("mix_source", "mix_chunk")
        .agg(F.sum("mix_size").alias("mix_chunk_size"))
        .select("mix_source", "mix_chunk", F.coalesce(F.sum("mix_chunk_size").over(before), F.lit(0)).alias("mix_chunk_start"))
    )
    inside = (
        Window.partitionBy("mix_source", "mix_chunk").orderBy("mix_draw", key).rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = (
        rows.withColumn("mix_offset", F.coalesce(F.sum("mix_size").over(inside), F.lit(0)))
        .join(F.broadcast(offsets), ["mix_source", "mix_chunk"])
        .withColumn("mix_offset", F.col("mix_offset") + F.col("mix_chunk_start"))
        .withColumn("mix_block", F.floor(F.col("mix_offset") / block_chars))
        .join(slots, ["mix_source", "mix_block"])
    )
    return placed.select(*kept, "mix_slot", "mix_offset")
