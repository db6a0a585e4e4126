"""Byte-level byte-pair encoding and decoding of text columns.

Each piece of the split pattern is encoded on its own. A segment tree over the
piece's byte positions holds, for every live symbol, the rank of the pair it
forms with its right neighbour, and yields the leftmost pair of least rank at
its root; a merge updates only the pairs next to it, in logarithmic time, so a
very long piece (a run of one letter, say) does not turn quadratic.

Words are short and many, so their trees lie side by side in one array and take
each merge together; a long piece has a tree of its own.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from feedlens.llm.tables import whole_text

# The split pattern the public byte-level rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces a worker remembers; natural text repeats its words.
PIECES_REMEMBERED = 1 << 19
# Texts whose new pieces are encoded together.
TEXTS_AT_ONCE = 256
SHORT_PIECE = 62  # bytes; with a stop on either side it fills a tree of 64 leaves
TREE_CELLS = 1 << 16  # leaves of all trees that lie side by side; they fit the cache
NO_PAIR = 1 << 62  # above every rank * leaves + position


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes -> id, from a rank file's lines of `base64 id`."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def encode_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the pair of least rank, leftmost first, merges until none is left."""
    rank = ranks.get(piece)
    if rank is not None:
        return [rank]
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    end = list(range(1, n + 1))  # where the symbol starting at i ends
    before = list(range(-1, n - 1))  # where the symbol left of i starts
    # A node's value is rank * leaves + position, so the least one is also the leftmost.
    tree = [NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank * leaves + i
    for i in range(leaves - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left < right else right
    while tree[1] != NO_PAIR:
        i = tree[1] % leaves
        gone = end[i]
        last = end[i] = end[gone]
        if last < n:
            before[last] = i
        for start in (gone, i, before[i]):
            if start < 0:
                continue
            value = NO_PAIR
            if start != gone and end[start] < n:
                rank = ranks.get(piece[start : end[end[start]]])
                if rank is not None:
                    value = rank * leaves + start
            node = leaves + start
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                beside = tree[node ^ 1]
                if beside < value:
                    value = beside
                node >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Vocabulary:
    """The ranks of one file, the pairs of tokens that merge, and the pieces encoded lately."""

    def __init__(self, data: bytes):
        self.ranks = ranks = parse_ranks(data)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.stop = max(self.tokens) + 1  # stands where a piece has no symbol
        self.byte_ids = np.array([ranks.get(bytes([b]), self.stop) for b in range(256)])
        merges = sorted(
            (ranks[token[:i]] * self.stop + ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs, self.merged = np.array([*merges, (NO_PAIR, 0)]).T.copy()
        self.forget()

    def forget(self) -> None:
        """Starts with no encoded pieces: a piece's number leads to its ids, a stretch of `ids`."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.starts = self.sizes = np.array([], np.int64)
        self.ids = np.array([], np.int32)

    def pair_values(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, leaves: int) -> np.ndarray:
        """rank * leaves + position of each pair of symbols, or NO_PAIR where they do not merge."""
        pair = np.where((left < self.stop) & (right < self.stop), left * self.stop + right, -1)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at] * leaves + position, NO_PAIR)

    def encode_short(self, pieces: list[bytes], leaves: int) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of pieces of at most `leaves` - 2 bytes, one segment tree a row, and each piece's number of them."""
        rows = np.arange(len(pieces))
        sizes = np.fromiter(map(len, pieces), int, len(pieces))
        places = np.arange(leaves)
        symbols = np.full((len(pieces), leaves), self.stop)
        filled = (places > 0) & (places <= sizes[:, None])
        symbols[filled] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(places + 1, (len(pieces), 1))
        before = np.tile(places - 1, (len(pieces), 1))
        tree = np.full((len(pieces), 2 * leaves), NO_PAIR)
        tree[:, leaves:-1] = self.pair_values(symbols[:, :-1], symbols[:, 1:], places[:-1], leaves)
        for first in (leaves >> level for level in range(1, leaves.bit_length())):
            tree[:, first : 2 * first] = tree[:, 2 * first : 4 * first].reshape(len(pieces), first, 2).min(axis=2)
        while len(rows := rows[tree[rows, 1] != NO_PAIR]):
            rank, i = np.divmod(tree[rows, 1], leaves)
            gone = after[rows, i]
            right, left = after[rows, gone], before[rows, i]
            symbols[rows, i], symbols[rows, gone] = rank, self.stop
            after[rows, i], before[rows, right] = right, i
            tree[rows, leaves + gone] = NO_PAIR
            tree[rows, leaves + i] = self.pair_values(rank, symbols[rows, right], i, leaves)
            tree[rows, leaves + left] = self.pair_values(symbols[rows, left], rank, left, leaves)
            nodes = leaves + np.stack([gone, i, left])
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        live = symbols < self.stop
        return symbols[live], live.sum(axis=1)

    def learn(self, pieces: list[str]) -> None:
        """Encodes new pieces, in the order of their numbers."""
        found: list[tuple[list[int], np.ndarray, list[int]]] = []  # places among the pieces, ids, number of ids
        by_leaves: dict[int, list[tuple[int, bytes]]] = {}
        for place, data in enumerate(map(str.encode, pieces)):
            if data in self.ranks or len(data) > SHORT_PIECE:
                ids = encode_piece(data, self.ranks)
                found.append(([place], ids, [len(ids)]))
            else:
                by_leaves.setdefault(1 << (len(data) + 1).bit_length(), []).append((place, data))
        for leaves, group in by_leaves.items():
            step = TREE_CELLS // leaves
            for start in range(0, len(group), step):
                places, data = zip(*group[start : start + step])
                found.append((places, *self.encode_short(data, leaves)))
        places, ids, sizes = (np.concatenate(part) for part in zip(*found))
        by_place = np.argsort(places)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.starts = np.append(self.starts, starts[by_place])
        self.sizes = np.append(self.sizes, sizes[by_place])
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def encode(self, texts: list[list[str]]) -> pa.ListArray:
        """Token ids of texts that are given as their pieces."""
        if len(self.numbers) > PIECES_REMEMBERED:
            self.forget()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        if len(self.numbers) > known:
            self.learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        sizes = self.sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.starts[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        text_ends = ends[np.cumsum([0, *map(len, texts)])]
        return pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), pa.array(ids))


@lru_cache(1)
def vocabulary(data: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, kept by a worker from one task to the next."""
    return Vocabulary(data)


class ByteBpe:
    """Encodes and decodes text columns with the ranks of one file.

    `rank_file` is read on the driver and sent to the executors; it holds one
    vocabulary, so its size does not depend on the data.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as f:
            self._data = spark.sparkContext.broadcast(f.read())
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of the whole text; null counts as empty and gives an empty array."""
        data, pattern = self._data, self._pattern

        @F.arrow_udf(ArrayType(IntegerType()))
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode, pieces = vocabulary(data.value).encode, regex.compile(pattern).findall
            for batch in batches:
                found = []
                for start in range(0, len(batch), TEXTS_AT_ONCE):
                    texts = batch.slice(start, TEXTS_AT_ONCE).to_pylist()
                    found.append(encode(list(map(pieces, texts))))
                yield pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

        return ids(whole_text(text))

    def decode(self, ids: Column) -> Column:
        """The bytes (binary) that token ids stand for; null gives no bytes, an unknown id is an error."""
        data = self._data

        @F.arrow_udf(BinaryType())
        def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = vocabulary(data.value).tokens.__getitem__
            for batch in batches:
                ids = batch.fill_null([])
                ends = ids.offsets.to_pylist()
                flat = ids.values.to_numpy(zero_copy_only=False)
                yield pa.array(
                    [b"".join(map(token, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.binary()
                )

        return text(ids)
