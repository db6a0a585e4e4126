"""Exact top-k search by inner product over sparse integer rows, one term at a time.

Candidates and queries are dealt into blocks of bounded size, and every query
block meets every candidate block once. Inside a pair of blocks the candidates'
weights lie in postings by term; each non-zero weight of a query scatters its
term's weighted postings into a dense array of scores. A partition selection
takes each block's best rows, and the blocks' best merge into the final ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024


def entries(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, and (row, term, weight) of every non-zero weight, by term."""
    ids = rows.field("id").to_numpy(zero_copy_only=False)
    lists = rows.field("weights")
    lengths = np.diff(lists.offsets.to_numpy())
    weight = lists.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    row = np.repeat(place, lengths)
    term = np.arange(len(weight)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = np.flatnonzero(weight)
    used = used[np.lexsort((row[used], term[used]))]
    return ids[order], row[used], term[used], weight[used]


def best_of_block(queries: pa.Array, candidates: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best candidates other than itself: (query ids, candidate ids, scores), ties to smaller ids."""
    ids, row, term, weight = entries(candidates)
    query_ids, q_row, q_term, q_weight = entries(queries)
    n = len(ids)
    terms, starts = np.unique(term, return_index=True)
    postings = {}
    widest = int(np.abs(weight).max(initial=0)) * int(np.bincount(q_row, np.abs(q_weight), 1).max(initial=0))
    kind = np.int32 if widest < 2**31 else np.int64
    for t, a, b in zip(terms.tolist(), starts.tolist(), [*starts[1:].tolist(), len(term)]):
        # A posting list of every row needs no row numbers.
        postings[t] = (slice(None) if b - a == n else row[a:b], weight[a:b].astype(kind))
    by_query = np.argsort(q_row, kind="stable")
    bounds = np.searchsorted(q_row[by_query], np.arange(len(query_ids) + 1))
    found = []
    for q, query_id in enumerate(query_ids.tolist()):
        scores = np.zeros(n, kind)
        own = by_query[bounds[q] : bounds[q + 1]]
        for t, w in zip(q_term[own].tolist(), q_weight[own].tolist()):
            if t in postings:
                rows, weights = postings[t]
                scores[rows] += weights * kind(w)
        at = np.searchsorted(ids, query_id)
        others = np.delete(np.arange(n), at) if at < n and ids[at] == query_id else np.arange(n)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            above, ties = others[scores[others] > least], others[scores[others] == least]
            others = np.concatenate([above, ties[: k - len(above)]])
        found.append((np.full(len(others), query_id), ids[others], scores[others].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*found))


def top_k(rows: DataFrame, row_id: str, weights: Column, is_query: Column, k: int = 20) -> DataFrame:
    """The k rows with the highest inner product for every query row: query_id, rank, <row_id>, score.

    `weights` is an array of long, read as a sparse row (missing and zero entries
    count nothing); the products must fit 64 bits. A row whose id or weights are
    null, or hold a null, takes no part. A query is never its own answer. Rows that
    share an id count as one, with the smallest weights. Ties go to the smaller id.
    """
    whole = F.col("id").isNotNull() & F.col("weights").isNotNull() & ~F.exists("weights", lambda w: w.isNull())
    rows = (
        rows.select(F.col(row_id).alias("id"), weights.alias("weights"), is_query.alias("is_query"))
        .filter(whole)
        .groupBy("id")
        .agg(F.min("weights").alias("weights"), F.max("is_query").alias("is_query"))
        .checkpoint()
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()

    def blocks(part: DataFrame, n: int, size: int, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n // size))))
        return part.groupBy(block.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "weights")).alias(name))

    candidates = blocks(rows, n_rows, CANDIDATES_PER_BLOCK, "candidates")
    queries = blocks(rows.filter("is_query"), n_queries, QUERIES_PER_BLOCK, "queries")
    every_block = F.sequence(F.lit(0), F.lit(max(0, -(-n_rows // CANDIDATES_PER_BLOCK) - 1)))
    pairs = queries.withColumn("candidates_block", F.explode(every_block.cast("array<long>"))).join(
        candidates, "candidates_block"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q, c, s = best_of_block(batch["queries"][i].values, batch["candidates"][i].values, k)
                yield pa.RecordBatch.from_pydict({"query_id": q, "found_id": c, "score": s})

    # Few bytes stand for much work here, so the pairs are spread by number, not by size.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(tasks, "candidates_block", "queries_block")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    return (
        pairs.select("queries", "candidates")
        .mapInArrow(search, "query_id long, found_id long, score long")
        .withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found_id").alias(row_id), "score")
    )
