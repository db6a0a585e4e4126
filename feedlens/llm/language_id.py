"""Language identification with bit-sliced Bloom filters of character trigrams.

One Bloom filter per language, stored position by position: each position holds
one bit for every language, so a trigram's few positions, combined with AND,
give all languages that contain it at once. A text's language is the one whose
filter knows most of its trigrams, after the hits that the filter's own
false-positive rate explains are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from feedlens.llm.tables import whole_text

UNKNOWN = "und"
FILTER_BITS = 20  # each filter has 2**20 positions
# Odd multipliers that spread a trigram over the positions, one for each hash.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
LANGUAGES_PER_SLICE = 63  # bits of a signed 64-bit mask
PIECE = 1 << 20  # characters handled at a time
# A trigram belongs to a language that uses it at least this often, relative to the language that uses it most.
LEAST_SHARE = 0.3

PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Lower-case letter trigrams as 63-bit numbers, piece by piece; anything between words counts as one gap."""
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(f" {text[start : start + PIECE]} ".lower().encode("utf-32-le"), np.uint32)
        codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
        codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
        if len(codes) > 2:
            yield codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]


def positions(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint64(h)) >> np.uint64(64 - FILTER_BITS) for h in HASHES]


@dataclass
class LanguageFilters:
    languages: list[str]
    slices: np.ndarray  # (slices, positions) masks, one bit for each language of a slice

    def __post_init__(self) -> None:
        fill = [np.mean(self._bits(self.slices[i // LANGUAGES_PER_SLICE], i)) for i in range(len(self.languages))]
        self.false_rate = np.minimum(np.array(fill) ** len(HASHES), 0.99)

    @staticmethod
    def _bits(masks: np.ndarray, language: int) -> np.ndarray:
        return (masks >> np.int64(language % LANGUAGES_PER_SLICE)) & 1

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its share of the evidence; `und` and 0 for a text without letters."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in trigrams(text):
            total += len(grams)
            where = positions(grams)
            masks = [np.bitwise_and.reduce([s[w] for w in where]) for s in self.slices]
            hits += [self._bits(masks[i // LANGUAGES_PER_SLICE], i).sum() for i in range(len(hits))]
        if not total or not len(hits):
            return UNKNOWN, 0.0
        known = np.clip((hits - total * self.false_rate) / (1 - self.false_rate), 0, None)
        best = int(known.argmax())
        return self.languages[best], float(known[best] / known.sum()) if known[best] else 0.0


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[int, list[np.ndarray]] = {}
        for text, language in zip(batch["text"], batch["language"].to_pylist()):
            texts.setdefault(language, []).extend(trigrams(text.as_py()))
        for language, grams in texts.items():
            if grams:
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"language": np.full(len(gram), language, np.int32), "gram": gram.astype(np.int64), "n": n}
                )


def _place_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        language = batch["language"].to_numpy()
        mask = np.int64(1) << (language % LANGUAGES_PER_SLICE).astype(np.int64)
        for place in positions(batch["gram"].to_numpy().astype(np.uint64)):
            yield pa.RecordBatch.from_pydict(
                {
                    "slice": (language // LANGUAGES_PER_SLICE).astype(np.int32),
                    "place": place.astype(np.int32),
                    "mask": mask,
                }
            )


def fit_filters(
    spark: SparkSession, examples: DataFrame, text: str, language: str, row_id: str, texts_per_language: int = 3000
) -> LanguageFilters:
    """Learns the filters from `examples`; rows without a language are left out.

    About `texts_per_language` whole texts of each language are read, chosen by a
    hash of `row_id`; a language with fewer gives all it has. Trigrams are counted
    and the filters put together on the cluster; what comes back has a fixed size.
    """
    examples = examples.filter(F.col(language).isNotNull())
    sizes = dict(examples.groupBy(F.col(language)).count().collect())
    languages = sorted(sizes)
    slices = np.zeros((-(-len(languages) // LANGUAGES_PER_SLICE), 1 << FILTER_BITS), np.int64)
    if not languages:
        return LanguageFilters([], slices)
    share = F.create_map(*(F.lit(v) for k in languages for v in (k, min(1.0, texts_per_language / sizes[k]))))
    number = F.create_map(*(F.lit(v) for i, k in enumerate(languages) for v in (k, i)))
    draw = F.pmod(F.xxhash64(F.col(row_id)), F.lit(1_000_000)) / 1e6
    sample = examples.filter(draw < share[F.col(language)]).select(
        number[F.col(language)].alias("language"), whole_text(F.col(text)).alias("text")
    )
    counts = (
        sample.mapInArrow(_count_trigrams, "language int, gram long, n long")
        .groupBy("gram", "language")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = dict(counts.groupBy("language").agg(F.sum("n")).collect())
    if not totals:
        return LanguageFilters(languages, slices)
    rate = F.col("n") / F.create_map(*(F.lit(v) for k in totals for v in (k, float(totals[k]))))[F.col("language")]
    members = (
        counts.groupBy("gram")
        .agg(F.collect_list(F.struct("language", rate.alias("rate"))).alias("used"), F.max(rate).alias("most"))
        .select("gram", F.explode(F.filter("used", lambda u: u["rate"] >= LEAST_SHARE * F.col("most"))).alias("u"))
    )
    masks = (
        members.select("gram", "u.language")
        .mapInArrow(_place_bits, "slice int, place int, mask long")
        .groupBy("slice", "place")
        .agg(F.bit_or("mask").alias("mask"))
        .toArrow()
    )
    slices[masks["slice"].to_numpy(), masks["place"].to_numpy()] = masks["mask"].to_numpy()
    return LanguageFilters(languages, slices)


def predict_language(spark: SparkSession, text: Column, filters: LanguageFilters) -> Column:
    """Struct (lang, score) for the whole text; `und` with score 0 where it is null or has no letter."""
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["lang", "score"],
            )

    return predict(whole_text(text))
