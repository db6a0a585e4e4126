"""Exact similarity join of documents on the Jaccard similarity of their word shingles, by groups.

Similar documents are gathered into groups, each group keeps the union of its
members' shingles in a token-group matrix, and a document is compared only with the
members of groups whose union shares enough of its shingles.

On the cluster this takes three steps. First, documents that could be similar are
brought together: a document's shingles are dealt into more parts than two similar
documents can differ in, so such documents agree on a whole part, even on one of their
rarer parts. Documents that share such a part form a family; a passage that many
documents have brings none together, as its parts are the common ones. Second, families are cut into blocks of bounded size,
and every two blocks of a family meet in one task, which applies the matrix. Third,
the links found are joined into components. No similar pair is missed in any step.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.components import components
from feedlens.llm.tables import whole_text

BLOCK = 512  # documents of a family that one side of a task holds, fewer if they are long
LONG = 2000  # shingles that count like a document of their own
GROUP = 32  # documents that share one union of shingles
TOKENS_AT_ONCE = 1 << 16  # shingles of the documents compared at a time
SPARE_PARTS = 1.3  # parts of a set for each one that has to be compared
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words; A-Z count as a-z and only ASCII white space splits.

    A text with fewer words has one shingle, the whole of it; one without words has none.
    """
    split = text.encode().lower().split()
    if len(split) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(split))] * bool(split), np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    runs = np.zeros(len(split) - words + 1, np.uint64)
    for i in range(words):
        runs = _mix(runs + hashes[i : len(runs) + i])
    return np.unique(runs)


def _class_base(percent: int) -> float:
    """Ratio of size classes: similar sets are in the same or in neighbouring classes."""
    return 100.1 / percent


def part_hashes(shingles: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(size class, hashes of parts of the set, how many of them are spare) for each class in which the set meets others.

    Sets are dealt into more parts than similar ones can differ in, so such sets agree on
    some even if each leaves out its spare parts: those that most sets have. Empty parts
    count as the most common ones and appear only if a set has too few others. Sets that
    must be equal to be similar have no parts.
    """
    own = floor(log(len(shingles)) / log(_class_base(percent))) if len(shingles) else -1
    for size_class in (own, own + 1) if own >= 0 else ():
        differing = floor(2 * _class_base(percent) ** (size_class + 1) * (100 - percent) / (100 + percent))
        if not differing:
            continue
        n = ceil(SPARE_PARTS * (differing + 1))
        part = ((shingles >> np.uint64(11)) % np.uint64(n)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        used, starts = np.unique(part[order], return_index=True)
        sums = np.zeros(n, np.uint64)
        sums[used] = np.add.reduceat(_mix(shingles[order]), starts)
        spare = len(used) - differing - 1
        which = used if spare >= 0 else np.append(used, np.setdiff1d(np.arange(n), used)[:-spare])
        hashes = _mix(_mix(sums[which] + which.astype(np.uint64) * MIX) + np.uint64(size_class))
        yield size_class, hashes, max(0, spare)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def overlaps(query: np.ndarray, token: np.ndarray, starts: np.ndarray, columns: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Matrix of how many tokens of each query each column has; `starts` and `columns` list a token's columns."""
    n = starts[token + 1] - starts[token]
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    cell = np.repeat(query * shape[1], n) + columns[np.repeat(starts[token], n) + inside]
    return np.bincount(cell, minlength=shape[0] * shape[1]).reshape(shape)


def _columns_of(token: np.ndarray, column: np.ndarray, n_tokens: int, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    cells = np.unique(token * n_columns + column)
    return np.searchsorted(cells // n_columns, np.arange(n_tokens + 1)), cells % n_columns


def similar_pairs(
    sets: list[np.ndarray], family: np.ndarray, percent: int, side: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs, each once, of sets of one family with at least `percent` similarity.

    With `side`, only pairs of different sides count.
    """
    sizes = np.array([len(s) for s in sets])
    # Similar sets mostly share their least shingle, so this order puts them into the same groups.
    order = np.lexsort(([s[0] for s in sets], family))
    new = np.append(True, family[order][1:] != family[order][:-1])
    in_family = np.arange(len(sets)) - np.maximum.accumulate(np.where(new, np.arange(len(sets)), 0))
    group = np.cumsum(new | (in_family % GROUP == 0)) - 1
    first_of = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(sets))
    _, token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes[order])
    ends = np.append(0, np.cumsum(sizes[order]))
    n_tokens, n_groups = int(token.max()) + 1, int(group[-1]) + 1
    matrix = _columns_of(token, group[row], n_tokens, n_groups)
    members = _columns_of(token, row, n_tokens, len(sets))
    found = []
    start = 0
    while start < len(sets):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + TOKENS_AT_ONCE, "right")) - 1)
        part = slice(ends[start], ends[stop])
        bound = overlaps(row[part] - start, token[part], *matrix, (stop - start, n_groups))
        enough = 100 * bound >= percent * sizes[order[start:stop], None]
        for g in np.flatnonzero(enough.any(axis=0)):
            a, b = first_of[g], first_of[g + 1]
            asking = start + np.flatnonzero(enough[:, g])
            asking = asking[asking < b - 1]
            if not len(asking):
                continue
            own = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in asking])
            # Only this group's members among the sets that have a token.
            lists = token[ends[a] : ends[b]]
            local, place = np.unique(lists, return_inverse=True)
            at = np.searchsorted(local, token[own]).clip(max=len(local) - 1)
            hit = local[at] == token[own]
            index = _columns_of(place, row[ends[a] : ends[b]] - a, len(local), b - a)
            asker = np.repeat(np.arange(len(asking)), sizes[order[asking]])
            both = overlaps(asker[hit], at[hit], *index, (len(asking), b - a))
            union = sizes[order[asking], None] + sizes[order[a:b]][None] - both
            i, j = np.nonzero((100 * both >= percent * union) & (asking[:, None] < np.arange(a, b)[None]))
            found.append(np.stack([order[asking[i]], order[a + j]]))
        start = stop
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    kept = family[i] == family[j]
    if side is not None:
        kept &= side[i] != side[j]
    return i[kept], j[kept]


def _spanning(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, a node of its component, the same for all of it."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def link_documents(
    documents: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: <key>, n_shingles, component_id and n_links (long).

    Documents link when the intersection of their shingle sets is at least `percent`
    hundredths of the union. `component_id` is the smallest key reachable by links,
    `n_links` the number of documents linked with it. A null or empty text has no
    shingles and no links, and keeps its own key. Rows that share a key count as one
    document for the links; a row without a key links like any other, and its
    component is named by the keys that there are.
    """
    rows = documents.select(F.col(key).alias("key"), whole_text(F.col(text)).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch["text"]]
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
            n = np.array([len(s) for s in sets], np.int64)
            yield pa.RecordBatch.from_pydict({"key": batch["key"], "n": n, "h1": digests[:, 0].copy(), "h2": digests[:, 1].copy()})

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a task give the same hashes
        for batch in batches:
            found = []
            for t in batch["text"]:
                shingles = shingle_set(t.as_py(), words)
                node = int(np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)[0])
                if node not in seen:
                    seen.add(node)
                    for size_class, hashes, spare in part_hashes(shingles, percent):
                        # The last bit tells the two size classes of a set apart.
                        role = np.full(len(hashes), node & ~1 | size_class & 1, np.int64)
                        found.append((role, _signed(hashes), np.full(len(hashes), spare, np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["node", "part", "spare"])

    def shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_signed(shingle_set(t.as_py(), words)) for t in batch["text"]]
            names = [n for n in batch.schema.names if n != "text"]
            columns = {n: batch[n] for n in names} | {"shingles": pa.array(sets, pa.list_(pa.int64()))}
            yield pa.RecordBatch.from_pydict(columns)

    def link(table: pa.Table) -> pa.Table:
        sets = [s.values.to_numpy().view(np.uint64) for s in table["shingles"]]
        keys, copies = table["key"].to_numpy(), table["copies"].to_numpy()
        side = table["side"].to_numpy() if (table["side"][0] != table["other"][0]) else None
        i, j = similar_pairs(sets, table["family"].to_numpy(), percent, side)
        links = np.bincount(i, copies[j], len(sets)) + np.bincount(j, copies[i], len(sets))
        linked = np.flatnonzero(links)
        label = _spanning(len(sets), i, j)
        return pa.table({"a": keys[linked], "b": keys[label[linked]], "links": links[linked].astype(np.int64)})

    key_type = documents.select(F.col(key).cast("long").alias("key")).schema["key"].dataType.simpleString()
    described = rows.mapInArrow(describe, f"key {key_type}, n long, h1 long, h2 long").checkpoint()
    classes = described.filter("n > 0").groupBy("h1", "h2")
    classes = classes.agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.max("n").alias("n"))

    found_parts = rows.select("text").mapInArrow(parts, "node long, part long, spare int")
    shared = found_parts.withColumn("sets", F.count("*").over(Window.partitionBy("part"))).filter("sets > 1").distinct()
    commonest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("sets"), F.desc("part")))
    needed = shared.withColumn("nth", commonest).filter("nth > spare")
    needed = needed.select(F.col("node").bitwiseAND(F.lit(~1)).alias("node"), "part").checkpoint()
    least = needed.groupBy("part").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    families = components(needed.join(least, "part").select(F.col("node").alias("a"), F.col("least").alias("b")))

    members = classes.join(families, classes["h1"].bitwiseAND(F.lit(~1)) == families["node"]).filter("key is not null")
    members = members.select("key", "copies", "n", F.col("component").alias("family")).checkpoint()
    sizes = members.groupBy("family").agg(F.sum(1 + F.floor(F.col("n") / LONG)).alias("size"))
    small = sizes.filter(F.col("size") <= BLOCK).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Small families share tasks; a large one has a task for every two of its blocks.
    n_blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("key"), n_blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1))
    bin_of = F.pmod(F.xxhash64("family"), F.lit(-(-small // BLOCK) or 1))
    placed = (
        members.join(sizes, "family")
        .join(rows.filter("key is not null"), "key")
        .select("key", "copies", "family", "size", "text")
        .mapInArrow(shingles_of, f"key {key_type}, copies long, family long, size long, shingles array<long>")
        .select("*", block.alias("side"), other.alias("other"))
        .withColumn("home", F.when(F.col("size") > BLOCK, F.col("family")).otherwise(bin_of))
    )
    task = [F.col("size") > BLOCK, F.col("home"), F.least("side", "other"), F.greatest("side", "other")]
    links = (
        placed.withColumn("task", F.struct(*(c.alias(f"t{i}") for i, c in enumerate(task))))
        .groupBy("task")
        .applyInArrow(link, f"a {key_type}, b {key_type}, links long")
        .checkpoint()
    )
    found = components(links.select("a", "b"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    named = (
        classes.join(found, classes["key"] == found["node"], "left")
        .join(counts, classes["key"] == counts["a"], "left")
        .select(
            "h1",
            "h2",
            F.coalesce("component", "key").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return described.join(named, ["h1", "h2"], "left").select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
