"""Text quality classifier trained without hand-made labels.

Several rough heuristics vote on every document: good, poor or no opinion.
Expectation-maximisation over the counts of vote patterns estimates how often
each heuristic is right, which gives every pattern a probability of being
good.  With those as labels a logistic regression over hashed words and word
forms is trained on a bounded sample, and scores every document.

Null texts count as empty.  A text without words gets no votes and has no
features; it takes the share of good texts as its score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.words import text_slices, word_hashes, word_starts
from tallyframe.session import ship_package

#: Frequent short words of English, French, German and Spanish.
COMMON_WORDS = (
    "the and of to in is that for it was with on as be by at this are "
    "le la les de des et du est une que dans pour pas sur "
    "der die das und ist von mit für den nicht ein "
    "el los las en y por con una para es"
).split()
#: About how many documents the regression is trained on, at most.
MOST_TRAINING_ROWS = 8_000
FEATURES = 1024
#: The share of good texts counts as much as the evidence of so many words.
PRIOR_WORDS = 20
GOOD, POOR, NONE = 1, 0, -1

#: Marks of a word: what it is made of, and whether it repeats the word before it.
_LETTER, _DIGIT, _MARK, _SIGN, _MARKS, _REPEATED = (1 << k for k in range(6))
_FORMS = 64
_BYTE_FORM = np.full(256, _SIGN, dtype=np.uint8)
_BYTE_FORM[[b for b in range(256) if b >= 128 or chr(b).isalpha()]] = _LETTER
_BYTE_FORM[[ord(c) for c in "0123456789"]] = _DIGIT
_BYTE_FORM[[ord(c) for c in ".,;:!?'\"()-"]] = _MARK
_BYTE_FORM[[0x20, *range(0x09, 0x0E)]] = 0
_IS_END = np.isin(np.arange(256), [ord(c) for c in ".!?"])


class _Words(NamedTuple):
    """Words of a run of texts: hashes, each text's first word, forms, and whether a sentence ends in them."""

    hashes: np.ndarray
    bounds: np.ndarray
    forms: np.ndarray
    ends: np.ndarray

    def share(self, of: np.ndarray) -> np.ndarray:
        """Per text the share of its words for which ``of`` holds; 0 without words."""
        total = np.concatenate([[0], np.cumsum(of)])[self.bounds]
        return np.diff(total) / np.maximum(1, np.diff(self.bounds))


def _read_words(data: np.ndarray, offsets: np.ndarray) -> _Words:
    hashes, bounds = word_hashes(data, offsets)
    if not len(hashes):
        return _Words(hashes, bounds, np.zeros(0, np.uint8), np.zeros(0, bool))
    starts, forms = word_starts(data, offsets), _BYTE_FORM[data]
    made_of = np.bitwise_or.reduceat(forms, starts)
    pairs = np.zeros(len(data), dtype=bool)
    pairs[:-1] = (forms[:-1] == _MARK) & (forms[1:] == _MARK) & (data[:-1] == data[1:])
    made_of[np.logical_or.reduceat(pairs, starts)] |= _MARKS
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[bounds[:-1][bounds[:-1] < len(hashes)]] = False
    made_of[again] |= _REPEATED
    return _Words(hashes, bounds, made_of, np.logical_or.reduceat(_IS_END[data], starts))


def _votes(words: _Words, common: np.ndarray) -> np.ndarray:
    """One row per text, one column per heuristic."""
    n = np.diff(words.bounds)
    signs = words.share(words.forms & _SIGN > 0)
    loud = words.share(words.forms & _MARKS > 0)
    repeated = words.share(words.forms & _REPEATED > 0)
    plain = words.share(np.isin(words.forms, [_LETTER, _DIGIT, _LETTER | _MARK, _DIGIT | _MARK]))
    usual = words.share(np.isin(words.hashes, common))
    span = 1 / np.maximum(words.share(words.ends), 1e-9)
    columns = [
        (signs < 0.05, signs > 0.2),
        (loud < 0.02, loud > 0.15),
        (repeated < 0.05, (repeated > 0.3) & (n >= 10)),
        (plain > 0.85, plain < 0.6),
        (usual > 0.12, (usual < 0.04) & (n >= 20)),
        ((span >= 3) & (span <= 40), ((span > 80) & (n > 80)) | ((span < 2) & (n >= 10))),
    ]
    out = np.stack([np.where(poor, POOR, np.where(good, GOOD, NONE)) for good, poor in columns], axis=1)
    out[n == 0] = NONE
    return out


def fit_votes(patterns: Iterable[tuple[tuple[int, ...], int]], steps: int = 200) -> dict[tuple[int, ...], float]:
    """The probability of being good for each vote pattern, given how often each occurs.

    Heuristics are taken to err independently within good and within poor
    texts.  It starts from the belief that each is right four times in five.
    """
    patterns = list(patterns)
    if not patterns:
        return {}
    size, total = len(patterns[0][0]), sum(count for _, count in patterns)
    share = 0.8
    says = [{good: {GOOD: 0.8 if good else 0.2, POOR: 0.2 if good else 0.8, NONE: 1.0} for good in (0, 1)} for _ in range(size)]
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        before = belief
        belief = {}
        for pattern, _ in patterns:
            log = math.log(share / (1 - share)) + sum(math.log(s[1][v] / s[0][v]) for s, v in zip(says, pattern))
            belief[pattern] = 1 / (1 + math.exp(-max(-500.0, min(500.0, log))))
        share = min(0.99, max(0.01, sum(belief[p] * c for p, c in patterns) / total))
        for k in range(size):
            for good in (0, 1):
                mass = {v: 0.5 for v in (GOOD, POOR, NONE)}
                for pattern, count in patterns:
                    mass[pattern[k]] += count * (belief[pattern] if good else 1 - belief[pattern])
                says[k][good] = {v: m / sum(mass.values()) for v, m in mass.items()}
        if before and max(abs(belief[p] - before[p]) for p in belief) < 1e-6:
            break
    return belief


def _features(words: _Words) -> tuple[np.ndarray, np.ndarray]:
    """Two features per word: its form, and the bucket of its hash."""
    return words.forms.astype(np.int64), _FORMS + (words.hashes % np.uint64(FEATURES - _FORMS)).astype(np.int64)


class QualityModel(NamedTuple):
    """A linear scorer.

    A text's log odds of being good are ``base`` plus the mean weight of its
    words, drawn towards ``prior``, the log odds of all texts, if it is short.
    """

    weights: np.ndarray
    base: float
    prior: float


def train(df: DataFrame, text: str = "text", most_rows: int = MOST_TRAINING_ROWS) -> QualityModel | None:
    """Fit the classifier to a text column; None if there are no rows.

    Votes are counted over all rows.  The regression takes the rows whose text
    hash falls into the share that gives about ``most_rows``.
    """
    ship_package(df.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.sort(np.concatenate([_read_words(d, o).hashes for _, _, d, o in text_slices(pa.array(COMMON_WORDS))]))
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                words = _read_words(data, offsets)
                columns = [pa.array(list(_votes(words, common)), pa.list_(pa.int32()))]
                if batch.num_columns > 1:
                    values = np.zeros((end - first, FEATURES))
                    row = np.repeat(np.arange(end - first), np.diff(words.bounds))
                    for feature in _features(words):
                        np.add.at(values, (row, feature), 1)
                    values /= np.maximum(1, np.diff(words.bounds))[:, None]
                    columns.append(pa.array(list(values), pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays(columns, names=["votes", "features"][: len(columns)])

    counted = df.select(text).mapInArrow(vote, "votes array<int>").groupBy("votes").count().collect()  # at most 3 ** 6 rows
    if not counted:
        return None
    belief = fit_votes((tuple(row["votes"]), row["count"]) for row in counted)
    rows = sum(row["count"] for row in counted)
    good = sum(row["count"] * belief[tuple(row["votes"])] for row in counted)
    prior = math.log((good + 1) / (rows - good + 1))
    if len({b >= 0.5 for b in belief.values()}) < 2:
        return QualityModel(np.zeros(FEATURES), prior, prior)
    buckets = 1_000_000
    share = math.ceil(buckets * min(1.0, most_rows / rows))
    sample = df.select(text, F.lit(True)).where(F.pmod(F.xxhash64(text), F.lit(buckets)) < share)
    table = df.sparkSession.createDataFrame([(list(p), b) for p, b in belief.items()], "votes array<int>, good double")
    examples = sample.mapInArrow(vote, "votes array<int>, features array<double>").join(F.broadcast(table), "votes")
    labelled = examples.select(
        array_to_vector("features").alias("features"),
        F.when(F.col("good") >= 0.5, 1.0).otherwise(0.0).alias("label"),
        F.abs(2 * F.col("good") - 1).alias("weight"),
    )
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=40).fit(labelled)
    return QualityModel(fitted.coefficients.toArray(), float(fitted.intercept), prior)


def score(df: DataFrame, model: QualityModel | None, text: str = "text", into: str = "quality") -> DataFrame:
    """Add ``into``, the probability that the text is good; an input column of that name is replaced."""
    df = df.drop(into)
    if model is None:
        return df.withColumn(into, F.lit(None).cast("double"))
    ship_package(df.sparkSession)
    columns = df.columns
    schema = T.StructType([*df.schema.fields, T.StructField(into, T.DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, end, data, offsets in text_slices(batch.column(columns.index(text))):
                words = _read_words(data, offsets)
                odds = model.base + words.share(sum(model.weights[f] for f in _features(words)))
                n = np.diff(words.bounds)
                odds = (odds * n + model.prior * PRIOR_WORDS) / (n + PRIOR_WORDS)
                scores[first:end] = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*columns, into])

    return df.mapInArrow(judge, schema)
