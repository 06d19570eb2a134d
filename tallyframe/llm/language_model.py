"""Bigram language model whose counts live in log-frequency Bloom filters.

Training counts all tokens and token pairs.  A pair's count is kept only as a
level on a scale of half powers of two: the pair is entered in a Bloom filter
once for each level up to its own, and read back by asking for level after
level until one is missing.  A level stands for the lowest count it covers, so
no probability is above one.  Filters never forget, and seldom invent, a
count; levels above the first are asked for twice as often, and a pair never
counts more often than its second token.

With Dirichlet smoothing the probability of a token after another is

    (count(previous, token) + STRENGTH * base(token)) / (count(previous) + STRENGTH)

where ``base`` is the add-one unigram probability.  The tokens are divided
into parts by their hash.  A part holds the exact counts of its tokens and the
filter of the pairs that end in them; numerator and denominator are looked up
in the parts of their own tokens, so a text's logarithm is a sum over parts.
Each part has a bounded size and is broadcast on its own: a larger corpus has
more parts, never larger ones.

Tokens are words (see ``words``) and one end per text, which also stands
before the first word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.stored import stored
from tallyframe.llm.words import mix, text_slices, word_hashes
from tallyframe.session import ship_package

#: Weight of the unigram probability, in observations of the previous token.
STRENGTH = 2000.0
#: Bits per entry and probes per question of the filters: about one false answer in 120.
BITS_PER_ENTRY, PROBES = 10, 7
#: Bytes of exact counts plus filter in one part, about.
PART_BYTES = 128_000_000
_SEGMENT_BITS = 1 << 20
#: The bits of a token's hash that choose its part; counted pairs carry only these of their second token.
_PART_BITS = 0xFFFF
_END = np.uint64(0x5EED0FE17D0C0FFE)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class LanguageModel(NamedTuple):
    """Tables of a trained model in the shared folder, and its totals."""

    tokens: DataFrame  # part, token, n
    segments: DataFrame  # part, segment, bits
    parts: int
    part_segments: int
    train_tokens: int
    vocabulary: int


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes with an end before and after each text, and where each text's first end stands."""
    words, bounds = word_hashes(data, offsets)
    texts = len(offsets) - 1
    out = np.full(len(words) + texts + 1, _END, dtype=np.uint64)
    out[np.arange(len(words)) + np.repeat(np.arange(1, texts + 1), np.diff(bounds))] = words
    return out, bounds + np.arange(texts + 1)


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each two neighbouring tokens."""
    return mix(tokens[:-1] * _STEP + mix(tokens[1:]))


#: The lowest count of each level: 1, 2, 3, 4, 6, 8, 12, ...; level 0 is a pair that was never seen.
_LOWEST = np.concatenate([[0, 1], np.stack([2 << np.arange(60), 3 << np.arange(60)], axis=1).ravel()])


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LOWEST, counts, side="right") - 1


def _seeds(pairs: np.ndarray, level: int) -> np.ndarray:
    return mix(pairs + np.uint64(level * int(_STEP) % (1 << 64)))


def _positions(seeds: np.ndarray, probe: int) -> np.ndarray:
    """Bit positions within a segment that one probe sets or asks for."""
    return ((seeds & np.uint64(0xFFFFFFFF)) + np.uint64(probe) * ((seeds >> np.uint64(32)) | np.uint64(1))) % np.uint64(_SEGMENT_BITS)


def _probes(level: int) -> range:
    return range(PROBES if level == 1 else 2 * PROBES)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def count_tokens_and_pairs(df: DataFrame, text: str = "text") -> DataFrame:
    """Counts over all texts: ``token`` (of a pair, the second token's _PART_BITS), ``pair`` (null for the token itself) and ``n``."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                tokens, _ = _tokens(data, offsets)
                single, n = np.unique(tokens[1:], return_counts=True)
                yield pa.RecordBatch.from_arrays([_signed(single), pa.nulls(len(n), pa.int64()), pa.array(n)], names=["token", "pair", "n"])
                pairs, first, n = np.unique(_pairs(tokens), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([_signed(tokens[1:][first] & np.uint64(_PART_BITS)), _signed(pairs), pa.array(n)], names=["token", "pair", "n"])

    counted = df.select(text).mapInArrow(count, "token long, pair long, n long")
    return counted.groupBy("token", "pair").agg(F.sum("n").alias("n"))


def train(df: DataFrame, text: str = "text", part_bytes: int = PART_BYTES) -> LanguageModel:
    """Train on every text of ``df``; null texts count as empty, repeated rows count each time."""
    counts = stored(count_tokens_and_pairs(df, text), "counts")
    # About as many entries as levels: two to each doubling.
    room = 1 + 2 * F.floor(F.log2("n"))
    sums = counts.agg(
        F.count_if(F.col("pair").isNull()).alias("vocabulary"),
        F.coalesce(F.sum(F.when(F.col("pair").isNull(), F.col("n"))), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("pair").isNotNull(), room)), F.lit(0)).alias("entries"),
    ).first()
    filter_bits = sums["entries"] * BITS_PER_ENTRY
    parts = max(1, math.ceil((sums["vocabulary"] * 16 + filter_bits / 8) / part_bytes))
    part_segments = max(1, math.ceil(filter_bits / parts / _SEGMENT_BITS))
    part = F.pmod(F.col("token").bitwiseAND(F.lit(_PART_BITS)), F.lit(parts)).cast("int").alias("part")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            place = batch.column(0).to_numpy().astype(np.int64) * part_segments + batch.column(1).to_numpy()
            pairs, levels = batch.column(2).to_numpy().view(np.uint64), _levels(batch.column(3).to_numpy())
            order = np.argsort(place, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(place[order])) + 1):
                if len(rows):
                    own = bits.setdefault(divmod(int(place[rows[0]]), part_segments), np.zeros(_SEGMENT_BITS, dtype=bool))
                    for at in range(1, int(levels[rows].max()) + 1):
                        seeds = _seeds(pairs[rows[levels[rows] >= at]], at)
                        for probe in _probes(at):
                            own[_positions(seeds, probe)] = True
        for (number, segment), own in bits.items():
            packed = pa.array([np.packbits(own, bitorder="little").tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([segment], pa.int32()), packed], names=["part", "segment", "bits"])

    segment = F.pmod("pair", F.lit(part_segments)).cast("int").alias("segment")
    pairs = counts.where(F.col("pair").isNotNull()).select(part, segment, "pair", "n").repartition("part", "segment")
    segments = stored(pairs.mapInArrow(fill, "part int, segment int, bits binary"), "filters")
    tokens = counts.where(F.col("pair").isNull()).select(part, "token", "n")
    return LanguageModel(tokens, segments, parts, part_segments, sums["tokens"], sums["vocabulary"])


class _Part(NamedTuple):
    """One part of the model as the workers see it."""

    number: int
    tokens: np.ndarray
    counts: np.ndarray
    bits: np.ndarray
    segments: int

    def token_counts(self, tokens: np.ndarray) -> np.ndarray:
        if not len(self.tokens):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[at] == tokens, self.counts[at], 0)

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """About how often each pair was seen: ask for one level after another until one is missing."""
        levels = np.zeros(len(pairs), dtype=np.int64)
        first_byte = np.mod(pairs.view(np.int64), self.segments) * (_SEGMENT_BITS // 8)
        asked, level = np.arange(len(pairs)), 1
        while len(asked):
            seeds = _seeds(pairs[asked], level)
            for probe in _probes(level):
                # Most pairs that are missing fail one of the first probes.
                at = _positions(seeds, probe).astype(np.int64)
                there = (self.bits[first_byte[asked] + (at >> 3)] >> (at & 7).astype(np.uint8)) & 1 == 1
                asked, seeds = asked[there], seeds[there]
            levels[asked] = level
            level += 1
        return _LOWEST[levels]


def _load_part(model: LanguageModel, number: int) -> _Part:
    table = model.tokens.where(F.col("part") == number).select("token", "n").toArrow()
    tokens, counts = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    order = np.argsort(tokens)
    bits = np.zeros(model.part_segments * _SEGMENT_BITS // 8, dtype=np.uint8)
    for segment, content in model.segments.where(F.col("part") == number).select("segment", "bits").toLocalIterator():
        bits[segment * len(content) : (segment + 1) * len(content)] = np.frombuffer(content, np.uint8)
    return _Part(number, tokens[order], counts[order], bits, model.part_segments)


_ROW = "language model row"
_SUMS = ("n_tokens", "n_known", "base_score", "score")


def _add_part(df: DataFrame, model: LanguageModel, number: int, text: str) -> DataFrame:
    """Replace ``text`` by what one part of the model adds to each of _SUMS."""
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(_load_part(model, number))
    kept = [c for c in df.columns if c != text]
    kinds = [T.StructField(c, T.LongType() if c.startswith("n_") else T.DoubleType()) for c in _SUMS]
    schema = T.StructType([*(df.schema[c] for c in kept), *kinds])
    parts, mass = model.parts, model.train_tokens + model.vocabulary + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.columns[-1]):
                tokens, bounds = _tokens(data, offsets)
                distinct, which = np.unique(tokens, return_inverse=True)
                counts = part.token_counts(distinct)[which]
                own = np.mod((tokens & np.uint64(_PART_BITS)).view(np.int64), parts) == part.number
                base = (counts + 1) / mass
                distinct, which = np.unique(_pairs(tokens), return_inverse=True)
                seen = np.minimum(part.pair_counts(distinct)[which], counts[1:])
                above = np.where(own[1:], np.log10(seen + STRENGTH * base[1:]), 0)
                below = np.where(own[:-1], np.log10(counts[:-1] + STRENGTH), 0)
                terms = (own[1:], own[1:] & (counts[1:] > 0), np.where(own[1:], np.log10(base[1:]), 0), above - below)
                sums = [np.add.reduceat(term, bounds[:-1], dtype=np.int64 if k < 2 else np.float64) for k, term in enumerate(terms)]
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *map(pa.array, sums)], names=[*kept, *_SUMS])

    return df.select(*(F.col(f"`{c}`") for c in kept), F.col(text)).mapInArrow(add, schema)


def score(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Replace ``text`` by its token count, known tokens, and log10 probabilities by unigrams and by the model.

    Adds ``n_tokens``, ``n_known``, ``base_score`` and ``score``; input columns
    of these names are replaced.  A null or empty text is one end token.
    Rows are never dropped or merged.
    """
    df = df.drop(*_SUMS)
    if model.parts == 1:
        return _add_part(df, model, 0, text).withColumn("score", F.least("score", F.lit(0.0)))
    rows = stored(df.withColumn(_ROW, F.monotonically_increasing_id()), "texts")
    passes = [stored(_add_part(rows, model, number, text), "scores") for number in range(model.parts)]
    sums = [F.sum(c).alias(c) for c in _SUMS[:-1]] + [F.least(F.sum("score"), F.lit(0.0)).alias("score")]
    others = [F.any_value(f"`{c}`").alias(c) for c in df.columns if c != text]
    return reduce(DataFrame.unionByName, passes).groupBy(_ROW).agg(*others, *sums).drop(_ROW)
