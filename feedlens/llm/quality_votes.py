"""Text quality by nearest-neighbour voting among labelled latent-semantic vectors.

A text is described by its words, by the shapes of its character triples (letter
case, digits, white space, kinds of punctuation) and by how often a word repeats the
one before it. Words tell advertising in plain sentences from prose; the shapes hold
for languages and words that no labelled text has. A truncated singular
value decomposition of the labelled texts gives the latent space. Every document
is compared with every labelled vector, in blocks, and the nearest vote with
their cosine similarity as weight.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from operator import eq
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedlens.llm.tables import whole_text

# Kinds of characters told apart; every other character is of the last kind.
KINDS = ["lower", "upper", "digit", " \t", "\n\r", ".", ",", "!", "?", "'\"-", ":;()", "|", "#$%&*@", "/\\_=+<>[]{}"]
N_KINDS = 16
N_SHAPES = N_KINDS**3
N_WORDS = 4096  # words are hashed to this many terms
N_TERMS = N_SHAPES + 1 + N_WORDS  # the term after the shapes counts repeated words
WORD_PART = 0.5  # length of the words' part of a vector, where that of the shapes is 1
PIECE = 1 << 20  # characters handled at a time
BLOCK = 256  # documents whose similarities are computed together


@cache
def _kinds() -> np.ndarray:
    """The kind of each code point."""
    kind = np.full(0x110000, N_KINDS - 1, np.int64)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            kind[i] = 1 if c.isupper() else 0
        elif c.isdigit():
            kind[i] = 2
    for k, characters in enumerate(KINDS[3:], 3):
        kind[[ord(c) for c in characters]] = k
    return kind


def term_weights(text: str) -> np.ndarray:
    """Damped counts of the text's terms, with unit length; all zero for an empty text."""
    counts = np.zeros(N_TERMS, np.float32)
    for start in range(0, len(text), PIECE):
        kind = _kinds()[np.frombuffer(f" {text[start : start + PIECE]} ".encode("utf-32-le"), np.uint32)]
        shapes = (kind[:-2] * N_KINDS + kind[1:-1]) * N_KINDS + kind[2:]
        counts[:N_SHAPES] += np.bincount(shapes, minlength=N_SHAPES)
    words = text.split()
    counts[N_SHAPES] = 4 * sum(map(eq, words, words[1:]))
    for word, n in Counter(words).items():
        if bare := word.strip(punctuation).lower():
            counts[N_SHAPES + 1 + crc32(bare.encode()) % N_WORDS] += n
    counts = np.sqrt(counts)
    for part, length in ((counts[: N_SHAPES + 1], 1), (counts[N_SHAPES + 1 :], WORD_PART)):
        part *= length / max(np.linalg.norm(part), 1e-9)
    return counts / max(np.linalg.norm(counts), 1e-9)


@dataclass
class LabelledVectors:
    centre: np.ndarray  # mean term weights of the labelled texts
    axes: np.ndarray  # terms x latent dimensions
    vectors: np.ndarray  # labelled texts in the latent space, unit length
    labels: np.ndarray  # 1.0 or 0.0
    neighbours: int

    def scores(self, texts: list[str]) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest labelled texts.

        A text without characters, or without any similar neighbour, gets the
        share of label 1 among all labelled texts.
        """
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(texts), prior)
        if not len(self.labels):
            return out
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(texts), BLOCK):
            block = texts[start : start + BLOCK]
            cosine = unit_rows((np.stack([term_weights(t) for t in block]) - self.centre) @ self.axes) @ self.vectors.T
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.clip(np.take_along_axis(cosine, nearest, axis=1), 0, None).astype(float)
            total = weight.sum(axis=1)
            voted = (total > 0) & np.array([bool(t) for t in block])
            vote = (weight * self.labels[nearest]).sum(axis=1)
            out[start : start + BLOCK][voted] = np.clip(vote[voted] / total[voted], 0, 1)
        return out


def unit_rows(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 1e-9)


def pack_weights(weights: np.ndarray) -> tuple[bytes, bytes]:
    """The terms that a text has, and their weights: a small part of all terms."""
    terms = np.flatnonzero(weights)
    return terms.astype(np.uint16).tobytes(), weights[terms].tobytes()


def unpack_weights(terms: pa.Array | pa.ChunkedArray, weights: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed texts as rows of the weights of all terms."""
    rows = np.zeros((len(terms), N_TERMS), np.float32)
    for row, term, weight in zip(rows, terms, weights):
        row[np.frombuffer(term.as_py(), np.uint16)] = np.frombuffer(weight.as_py(), np.float32)
    return rows


def _weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = [pack_weights(term_weights(t.as_py())) for t in batch["text"]]
        terms, weights = (pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1))
        yield pa.RecordBatch.from_pydict({"label": batch["label"], "terms": terms, "weights": weights})


def vote_model(terms: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int) -> LabelledVectors:
    """Places labelled texts, given as rows of term weights, in their latent space.

    The rows are centred in place, as a copy of them would be the largest thing in memory.
    """
    centre = terms.mean(axis=0)
    terms -= centre
    # Right singular vectors through the small matrix of the texts' inner products.
    value, vector = np.linalg.eigh(terms @ terms.T)
    kept = np.argsort(-value)[:dimensions]
    kept = kept[value[kept] > 1e-6]
    axes = terms.T @ (vector[:, kept] / np.sqrt(value[kept]))
    return LabelledVectors(centre, axes, unit_rows(terms @ axes), labels, neighbours)


def fit_votes(
    examples: DataFrame,
    text: str,
    labels: DataFrame,
    label: str,
    key: str,
    labelled_rows: int = 2000,
    dimensions: int = 24,
    neighbours: int = 15,
) -> LabelledVectors:
    """Learns from at most `labelled_rows` labelled keys, chosen by a hash of the key.

    `labels` holds 0 or 1 by `key`; null labels are left out and a key labelled both
    ways takes the commoner label, 1 on a tie. Only that bounded sample reaches the
    driver, as the weights of the terms that each text has.
    """
    chosen = (
        labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg((F.avg(label) >= 0.5).cast("double").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(labelled_rows)
    )
    rows = (
        examples.select(F.col(key).alias("key"), whole_text(F.col(text)).alias("text"))
        .join(F.broadcast(chosen), "key")  # at most labelled_rows rows
        .dropDuplicates(["key"])
        .mapInArrow(_weights, "label double, terms binary, weights binary")
        .toArrow()
    )
    if not rows.num_rows:
        empty = np.zeros((0, dimensions), np.float32)
        return LabelledVectors(np.zeros(N_TERMS, np.float32), empty, empty, np.zeros(0), neighbours)
    return vote_model(unpack_weights(rows["terms"], rows["weights"]), rows["label"].to_numpy(), dimensions, neighbours)


def quality_score(spark: SparkSession, text: Column, model: LabelledVectors) -> Column:
    """Score from 0 to 1 for the whole text, higher when label 1 is likelier; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.scores(batch.to_pylist()), pa.float64())

    return score(whole_text(text))
