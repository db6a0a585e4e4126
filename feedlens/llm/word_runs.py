"""Periodic runs of words in a text, from the maximal pairs of its LCP-interval tree.

A run is a stretch of words that repeats with some period at least twice and cannot be
extended by a neighbouring word. Its start and the place one period later begin the
same words, up to the run's end, and differ in the words before and after them: they
are a maximal pair whose distance is at most the number of words they share. The
reverse holds too, so the maximal pairs within that distance are exactly the runs.

The pairs are found bottom-up in the tree of intervals of the sorted suffixes. Each
interval lists its places by the word to their left, and where two intervals meet, the
places of the smaller one look for partners under the other left words of the larger.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.tables import whole_text

RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def repeats_itself(words: np.ndarray, length: int) -> bool:
    """Whether any `length` words in a row, by their hashes, occur twice."""
    n = len(words) - length + 1
    if n < 2:
        return False
    rows = np.zeros(n, np.uint64)
    for i in range(length):
        rows = (rows ^ (rows >> np.uint64(29)) ^ words[i : n + i]) * MIX
    rows.sort()
    return bool((rows[1:] == rows[:-1]).any())


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts of the suffixes in order, rank of each start, words that neighbours in that order share).

    The order is by doubling: ranks by the first 2**k words give those by twice as many.
    """
    n = len(words)
    kind = np.int32 if n < 1 << 31 else np.int64
    levels = [np.append(np.unique(words, return_inverse=True)[1] + 1, 0).astype(kind)]
    width = 1
    while levels[-1].max() < n:
        both = levels[-1][:n] * np.int64(n + 1)
        both[: max(0, n - width)] += levels[-1][width:n]
        levels.append(np.append(np.unique(both, return_inverse=True)[1] + 1, 0).astype(kind))
        width *= 2
    rank = levels[-1][:n] - 1
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = (levels[k][a] == levels[k][b]) & (a < n) & (b < n)
        step = same * (1 << k)
        a, b, shared = np.minimum(a + step, n), np.minimum(b + step, n), shared + step
    return order, rank, shared


class _Interval:
    """Places whose suffixes share `depth` words: ranks first..last, listed by the word to their left."""

    __slots__ = ("depth", "first", "last", "size", "by_left")

    def __init__(self, depth: int, rank: int, place: int, left: int) -> None:
        self.depth, self.first, self.last, self.size = depth, rank, rank, 1
        self.by_left = {left: [place]}


def word_runs(words: np.ndarray, least: int = 12) -> list[tuple[int, int, int]]:
    """Every run of at least `least` words, (start, length, smallest period), by start and period.

    `words` holds a 64-bit hash per word.
    """
    # A run's period is at most the words that its pair shares, so these are half its length or more.
    shallow = -(-least // 2)
    if len(words) < least or not repeats_itself(words, shallow):
        return []
    order, rank, shared = sorted_suffixes(words)
    _, left = np.unique(words, return_inverse=True)
    left = np.append(-1, left[:-1])
    found: dict[tuple[int, int], int] = {}

    def pair(a: int, b: int, depth: int) -> None:
        period = abs(a - b)
        if period + depth >= least:
            run = (min(a, b), period + depth)
            found[run] = min(found.get(run, period), period)

    def meet(a: _Interval, b: _Interval, depth: int) -> _Interval:
        """Reports the maximal pairs between two neighbouring intervals and joins them."""
        small, large = (a, b) if a.size < b.size else (b, a)
        for own, places in small.by_left.items():
            if len(large.by_left) > depth:  # fewer places are near than there are left words
                for i in places:
                    near = np.arange(max(0, i - depth), min(len(rank), i + depth + 1))
                    inside = (rank[near] >= large.first) & (rank[near] <= large.last) & (left[near] != own)
                    for j in near[inside].tolist():
                        pair(i, j, depth)
                continue
            for other, partners in large.by_left.items():
                if other != own:
                    for i in places:
                        at = bisect_left(partners, i - depth)
                        while at < len(partners) and partners[at] <= i + depth:
                            pair(i, partners[at], depth)
                            at += 1
        for own, places in small.by_left.items():
            listed = large.by_left.setdefault(own, [])
            if len(places) == 1:
                insort(listed, places[0])
            else:
                listed.extend(places)
                listed.sort()
        large.first, large.last = min(a.first, b.first), max(a.last, b.last)
        large.size += small.size
        large.depth = depth
        return large

    deep = np.flatnonzero(np.append(shared >= shallow, False) | np.append(False, shared >= shallow))
    after = np.append(shared, 0)[deep].tolist()
    stack: list[_Interval] = []
    for r, place, own, depth in zip(deep.tolist(), order[deep].tolist(), left[order[deep]].tolist(), after):
        interval = _Interval(depth, r, place, own)
        while stack and stack[-1].depth >= depth:
            # The open interval ends here, or takes in one more child of the same depth.
            above = stack.pop()
            if above.depth < shallow:
                break
            interval = meet(above, interval, above.depth)
        interval.depth = depth
        if depth >= shallow:
            stack.append(interval)
        else:
            stack.clear()
    runs = [(start, length, period) for (start, length), period in found.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run, its first period stays."""
    if not runs:
        return words
    inside = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        inside[start + period] += 1
        inside[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
    return [words[i] for i in kept.tolist()]


def _runs_of(least: int):
    @F.arrow_udf(RUNS)
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                words = text.as_py().encode().split()
                runs = word_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), least)
                listed = [dict(zip(("start", "length", "period"), run)) for run in runs]
                rows.append({"runs": listed, "collapsed": b" ".join(collapse(words, runs)).decode()})
            yield pa.array(rows, describe_type)

    return describe


_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
describe_type = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def periodic_runs(text: Column, least: int = 12) -> Column:
    """(runs, collapsed) of a text: its runs of `least` words or more, and its words without their repetitions.

    Words are separated by ASCII white space and counted from 0. A run is (start,
    length, period) with its smallest period, at most half its length. The collapsed
    text keeps the first period of each run and joins its words by one space. A null or
    empty text has no runs and an empty collapsed text. A text is handled by one task in
    memory of about 100 bytes a word; texts do not meet each other.
    """
    return _runs_of(least)(whole_text(text))
