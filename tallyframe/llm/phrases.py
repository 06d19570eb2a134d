"""Phrases of two to four words whose words keep company more often than chance, per language.

Every phrase is seen as a prefix and its next word.  A prefix keys a stripe, a
counter of the words that follow it; stripes are merged by adding equal
entries.  One table of stripes gives each phrase's frequency (its entry), the
frequency of its parts (entries of shorter prefixes) and the most frequent
longer phrase around it.  Stripes are kept as rows of (prefix, next word,
count), so the stripe of a very frequent word is spread over many tasks.

A phrase can only be frequent if all its words and word pairs are.  So words
are counted first, then pairs of frequent words, then longer phrases of
frequent pairs, and stripes are made of what is left.  What is frequent is looked up in bit arrays of
a fixed size: with more phrases than fit, some infrequent ones are counted too
and dropped afterwards, so results do not depend on that size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.stored import stored
from tallyframe.llm.words import mix, text_slices, word_hashes, word_starts
from tallyframe.session import ship_package

MOST_WORDS = 4
#: Bits of the array that marks frequent words or pairs: 32 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 28
#: Phrases are first counted by so many bits of their id.  Rare ones that share them only make some extra work.
COUNTED_BITS = (1 << 40) - 1
NO_LANGUAGE = "und"

_BREAKS = b".,;:!?\n\v\f\r"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TO_GAPS = _LOWER.copy()
_TO_GAPS[list(_BREAKS)] = 0x20
_ENDS_PIECE = np.isin(np.arange(256), list(_BREAKS))


def _language_seeds(langs: pa.Array) -> np.ndarray:
    """A 64-bit seed per row that keeps the words of its language apart from those of others."""
    coded = langs.dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(seeds, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _extend(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Ids of phrases made of a shorter phrase and one more word."""
    return mix(prefix * np.uint64(0x9E3779B97F4A7C15) + following)


class _Words:
    """Word ids of a slice of texts, and which neighbours lie in one piece of text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> None:
        self.data = _TO_GAPS[data]
        hashes, bounds = word_hashes(self.data, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        self.ids = mix(hashes + seeds[self.row])
        self.starts = word_starts(self.data, offsets) if len(hashes) else np.zeros(0, np.int64)
        piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int64)[self.starts] if len(hashes) else self.starts
        self.joined = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])

    def phrases(self, is_pair: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Size, ids, prefixes and last words of all phrases in which every two neighbours are a frequent pair."""
        at = np.flatnonzero(self.joined)
        prefix = self.ids[at]
        known = is_pair(_extend(prefix, self.ids[at + 1]))
        at, prefix = at[known], prefix[known]
        begins_pair = np.zeros(len(self.ids) + MOST_WORDS, dtype=bool)
        begins_pair[at] = True
        for size in range(2, MOST_WORDS + 1):
            following = self.ids[at + size - 1]
            phrase = _extend(prefix, following)
            yield size, phrase, prefix, following
            longer = begins_pair[at + size - 1]
            at, prefix = at[longer], phrase[longer]

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words at the given positions as strings."""
        gaps = np.append(np.flatnonzero((self.data == 0x20) | (self.data == 0x09)), len(self.data))
        starts = self.starts[at]
        ends = gaps[np.searchsorted(gaps, starts)]
        after = np.append(self.starts, len(self.data))[at + 1]  # a text may end without a gap
        sizes = np.minimum(ends, after) - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(self.data[taken])]
        return pa.Array.from_buffers(pa.large_string(), len(at), buffers).cast(pa.string())


def _read(df: DataFrame, lang: str, text: str, found: Callable[[_Words, pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``found`` to slices of all texts."""
    ship_package(df.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            seeds = _language_seeds(langs) if len(langs) else np.zeros(0, np.uint64)
            for first, end, data, offsets in text_slices(batch.column(1)):
                yield found(_Words(data, offsets, seeds[first:end]), langs.slice(first, end - first))

    texts = df.select(F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(f"`{text}`").alias("text"))
    return texts.mapInArrow(read, schema)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _count_words(words: _Words, langs: pa.Array) -> pa.RecordBatch:
    _, at, counts = np.unique(words.ids, return_index=True, return_counts=True)
    columns = [langs.take(pa.array(words.row[at])), words.texts(at), pa.array(counts)]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])


def _with_ids(words: DataFrame) -> DataFrame:
    """Counted words with their ids, which are not moved while counting."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                for first, end, data, offsets in text_slices(batch.column(1)):
                    ids = mix(word_hashes(data, offsets)[0] + _language_seeds(batch.column(0).slice(first, end - first)))
                    yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, _longs(ids)], names=["lang", "word", "n", "id"])

    return words.select("lang", "word", "n").mapInArrow(read, "lang string, word string, n long, id long")


def _frequent_bits(ids: DataFrame) -> np.ndarray:
    """A bit array in which the bits of all ``id`` are set; at most FILTER_BITS / 64 rows reach the driver."""
    slot, bit = F.expr(f"(id & {FILTER_BITS - 1}L) >> 6"), F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    rows = ids.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return out


def _is_set(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slots = ((ids & np.uint64(FILTER_BITS - 1)) >> np.uint64(6)).astype(np.int64)
    return (bits[slots] >> (ids & np.uint64(63))) & np.uint64(1) == 1


def phrase_counts(df: DataFrame, least: int, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Frequencies of all words and phrases seen at least ``least`` times, and the words of each language.

    The first table has ``lang``, ``words`` (how many), ``phrase`` and ``a``
    (how often); the second ``lang`` and ``n``, all its word occurrences.
    """
    counted = _read(df, lang, text, _count_words, "lang string, word string, n long")
    words = stored(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = stored(_with_ids(words.where(F.col("n") >= least)), "frequent-words")

    def share(ids: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
        """A test, for use in tasks, whether ids are among ``ids``; some others pass, too."""
        bits = df.sparkSession.sparkContext.broadcast(_frequent_bits(ids))
        return lambda asked: _is_set(bits.value, asked)

    def count(ids: np.ndarray) -> pa.RecordBatch:
        chosen, counts = np.unique(ids & np.uint64(COUNTED_BITS), return_counts=True)
        return pa.RecordBatch.from_arrays([_longs(chosen), pa.array(counts)], names=["id", "n"])

    def frequent_ids(found: Callable[[_Words, pa.Array], pa.RecordBatch]) -> DataFrame:
        counted = _read(df, lang, text, found, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
        return counted.where(F.col("n") >= least).select("id")

    is_word = share(frequent)

    def count_pairs(found: _Words, _: pa.Array) -> pa.RecordBatch:
        known = is_word(found.ids)
        at = np.flatnonzero(found.joined & known[1:] & known[:-1])
        return count(_extend(found.ids[at], found.ids[at + 1]))

    is_pair = share(frequent_ids(count_pairs))

    def count_longer(found: _Words, _: pa.Array) -> pa.RecordBatch:
        return count(np.concatenate([phrase for size, phrase, _, _ in found.phrases(is_pair) if size > 2]))

    is_longer = share(frequent_ids(count_longer))

    def make_stripes(found: _Words, _: pa.Array) -> pa.RecordBatch:
        parts = []
        for size, phrase, prefix, following in found.phrases(is_pair):
            if size > 2:
                known = is_longer(phrase)
                phrase, prefix, following = phrase[known], prefix[known], following[known]
            _, first, counts = np.unique(phrase, return_index=True, return_counts=True)
            parts.append((prefix[first], following[first], counts))
        prefixes, following, counts = (np.concatenate(p) for p in zip(*parts))
        return pa.RecordBatch.from_arrays([_longs(prefixes), _longs(following), pa.array(counts)], names=["prefix", "next", "a"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix, following = (np.asarray(batch.column(k)).view(np.uint64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, _longs(_extend(prefix, following))], names=["prefix", "next", "a", "id"])

    entries = _read(df, lang, text, make_stripes, "prefix long, next long, a long")
    merged = entries.groupBy("prefix", "next").agg(F.sum("a").alias("a")).where(F.col("a") >= least)
    stripes = stored(merged.mapInArrow(name, "prefix long, next long, a long, id long"), "stripes")

    single = frequent.select("lang", F.lit(1).alias("words"), F.col("word").alias("phrase"), F.col("n").alias("a"), "id")
    following = single.select(F.col("id").alias("next"), F.col("phrase").alias("last"))
    found = shorter = single
    for size in range(2, MOST_WORDS + 1):
        entry = stripes.select("*", F.lit(size).alias("words")).join(following, "next")
        entry = entry.join(shorter.select("lang", "phrase", F.col("id").alias("prefix")), "prefix")
        shorter = entry.select("lang", "words", F.concat_ws(" ", "phrase", "last").alias("phrase"), "a", "id")
        found = found.unionByName(shorter)
    return stored(found.drop("id"), "phrases"), totals


def _part(first: str, size: str) -> str:
    return f"array_join(slice(split(phrase, ' '), {first}, {size}), ' ')"


def collocations(
    df: DataFrame, least: int = 30, covered: int = 80, most: int = 2000, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``most`` strongest phrases of each language, strongest first.

    ASCII capitals count as small letters.  Texts are cut at ``. , ; : ! ?``
    and line breaks, and phrases of two to four words are counted within the
    pieces, overlaps included.  Phrases seen at least ``least`` times are
    candidates.  Cut in two, a phrase seen ``a`` times scores
    ``floor(2000000 * a / (l + r))``, with ``l`` and ``r`` the frequencies of
    the two parts; the weakest cut counts, of equal ones that after the fewest
    words.  Candidates inside a longer one that is seen at least ``covered``
    percent as often are left out.  Equal scores are ordered by ``a``,
    descending, then by phrase in byte order.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    word occurrences of the language) and ``score``.  Texts without a language
    count as ``und``.  Null and empty texts have no words, repeated rows count
    each time, and an empty table gives no rows.  Other columns are not read.
    """
    counts, totals = phrase_counts(df, least, lang, text)
    candidates = counts.where("words > 1")
    # Every shorter phrase inside a longer one, with the longer one's frequency.
    inner = candidates.where("words > 2").select(
        "lang", "phrase", F.col("a").alias("around"), F.explode(F.expr("sequence(2, words - 1)")).alias("size"), "words"
    )
    inner = inner.select("lang", "phrase", "around", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("at"))
    inner = inner.select("lang", F.expr(_part("at", "size")).alias("phrase"), "around")
    widest = inner.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = candidates.join(widest, ["lang", "phrase"], "left")
    kept = kept.where(f"around IS NULL OR 100 * around < {covered} * a").select("lang", "phrase", "a", "words")

    cuts = kept.select("*", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr(_part("1", "k")).alias("left"), F.expr(_part("k + 1", "words - k")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)").alias("score")
    weakest = cuts.select("lang", "phrase", "a", "k", "l", "r", score).groupBy("lang", "phrase", "a")
    scored = weakest.agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = "score DESC, a DESC, phrase"
    ranked = scored.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang ORDER BY {order})")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long")
    )
