"""Finds benchmark items inside documents.

Texts are compared as lower-case words without ASCII signs, so that quoting,
capitals and punctuation hide nothing.

Every stretch of a document that is as long as a benchmark item gets a SimHash
fingerprint of its words.  An index over 8-bit blocks of the items'
fingerprints gives all items within RADIUS bits: when two fingerprints differ
in at most 23 of 64 bits, one of their 8 blocks differs in at most two bits.
Candidates without a shingle in common are dropped, the rest compared exactly: similarity is the sum of the smaller
over the sum of the larger counts of five-word shingles.

Stretches that hold too few shingles of the benchmark to reach the similarity
with any item of their length are left out before fingerprints are made.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.columns import unused_name
from tallyframe.llm.words import mix, shingle_hashes, text_slices, without_signs, word_hashes
from tallyframe.session import ship_package

SHINGLE = 5
LEAST_SIMILARITY = 0.8
RADIUS = 23
#: Benchmark text sent to the workers at a time; a longer benchmark takes more passes over the documents.
MOST_BENCHMARK_BYTES = 32_000_000
#: Pairs of a window and an item that are looked at together, to bound memory.
MOST_PAIRS = 2_000_000
_BLOCKS = 8


def fingerprints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each of ``starts`` on: bit by bit, the majority of the words."""
    parts = []
    for first in range(0, len(starts), MOST_PAIRS // 64):
        at = starts[first : first + MOST_PAIRS // 64]
        ones = np.zeros((len(at), 64), dtype=np.int32)
        for k in range(size):
            ones += np.unpackbits(words[at + k].view(np.uint8).reshape(-1, 8), axis=1)
        parts.append(np.packbits(ones * 2 > size, axis=1))
    return np.concatenate(parts)


class _SameLength:
    """All items of one length and the index over their fingerprints' blocks.

    For each block and each of its 256 values the index holds, as a row of
    bits, the items whose own block differs in at most two bits.
    """

    def __init__(self, items: list[int], words: list[np.ndarray], counts: list[Counter]):
        self.items, self.counts, size = np.array(items), counts, len(words[0])
        self.prints = fingerprints(np.concatenate(words), np.arange(len(items)) * size, size)
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= 2
        self.near = [np.packbits(apart[:, self.prints[:, block]], axis=1) for block in range(_BLOCKS)]
        own = [np.fromiter(c, np.uint64, len(c)) for c in counts]
        self.known = np.sort(_item_keys(np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])))

    def candidates(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items whose fingerprints are within RADIUS bits."""
        some = self.near[0][prints[:, 0]]
        for block in range(1, _BLOCKS):
            some |= self.near[block][prints[:, block]]
        windows, items = np.nonzero(np.unpackbits(some, axis=1, count=len(self.items)))
        apart = np.bitwise_count(prints.view(np.uint64).ravel()[windows] ^ self.prints.view(np.uint64).ravel()[items])
        return windows[apart <= RADIUS], items[apart <= RADIUS]

    def holds(self, items: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Whether each item has the shingle beside it."""
        keys = _item_keys(shingles, items)
        return self.known[np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)] == keys


def _item_keys(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
    return mix(shingles ^ mix(items.astype(np.uint64) + np.uint64(1)))


class BenchmarkIndex:
    """Benchmark texts of at least SHINGLE words, ready to be looked for."""

    def __init__(self, texts: pa.Array, least: float):
        self.least = least
        by_length: dict[int, list[tuple[int, np.ndarray, Counter]]] = {}
        for first, end, data, offsets in text_slices(pc.utf8_lower(texts)):
            words, bounds = word_hashes(without_signs(data), offsets)
            shingles, firsts = shingle_hashes(words, bounds, SHINGLE)
            for k in range(end - first):
                own = words[bounds[k] : bounds[k + 1]]
                if len(own) >= SHINGLE:
                    counted = Counter(shingles[firsts[k] : firsts[k + 1]].tolist())
                    by_length.setdefault(len(own), []).append((first + k, own, counted))
        self.lengths = {n: _SameLength(*map(list, zip(*items))) for n, items in sorted(by_length.items())}
        self.shingles = np.unique(np.array([s for x in self.lengths.values() for c in x.counts for s in c], dtype=np.uint64))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Per (text, item) found: similarity, first word and number of words of the most similar stretch."""
        words, bounds = word_hashes(without_signs(data), offsets)
        shingles, firsts = shingle_hashes(words, bounds, SHINGLE)
        if not len(shingles) or not len(self.shingles):
            return {}
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        known = np.concatenate([[0], np.cumsum(self.shingles[at] == shingles)])
        found: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text in np.flatnonzero(known[firsts[1:]] > known[firsts[:-1]]):
            own, own_known = words[bounds[text] : bounds[text + 1]], known[firsts[text] : firsts[text + 1] + 1]
            for length, items in self.lengths.items():
                size = min(length, len(own))
                runs, need = size - SHINGLE + 1, self.least * (length - SHINGLE + 1) - 1e-9
                if runs < need:
                    break
                starts = np.flatnonzero(own_known[runs:] - own_known[:-runs] >= need)
                if not len(starts):
                    continue
                own_shingles = shingles[firsts[text] : firsts[text + 1]]
                for window, item in self._likely(items, own, own_shingles, starts, size, length):
                    here = Counter(own_shingles[window : window + runs].tolist())
                    there = items.counts[item]
                    shared = (here & there).total()
                    similarity = shared / (here.total() + there.total() - shared)
                    key = (int(text), int(items.items[item]))
                    if similarity >= self.least and (key not in found or similarity > found[key][0]):
                        found[key] = (similarity, window, size)
        return found

    def _likely(
        self, items: _SameLength, words: np.ndarray, shingles: np.ndarray, starts: np.ndarray, size: int, length: int
    ) -> Iterator[tuple[int, int]]:
        """First words of windows, and items, with near fingerprints and any shingle in common where they need one.

        Works through a bounded number of pairs at a time.
        """
        runs, wanted = size - SHINGLE + 1, length - SHINGLE + 1
        # A similar item lacks at most so many of a window's shingles; of one more, it has at least one.
        spare = int(runs - self.least / (1 + self.least) * (runs + wanted) + 1e-9)
        step = max(1, MOST_PAIRS // len(items.items))
        for first in range(0, len(starts), step):
            at = starts[first : first + step]
            windows, near = items.candidates(fingerprints(words, at, size))
            common = np.zeros(len(windows), dtype=bool)
            for k in range(min(spare + 1, runs)):
                left = np.flatnonzero(~common)
                common[left] = items.holds(near[left], shingles[at[windows[left]] + k])
            yield from zip(at[windows[common]].tolist(), near[common].tolist())


def mark_leaks(
    df: DataFrame, benchmark: DataFrame, least: float = LEAST_SIMILARITY, text: str = "text", item_id: str = "item_id", into: str = "leaks"
) -> DataFrame:
    """Add ``into``: the benchmark items in each row's whole text, as structs of item, similarity, first word, words.

    ``benchmark`` has ``item_id`` and ``text``.  An item counts once per
    document, at its most similar, then first stretch; repeated items count
    each.  Null and empty texts hold nothing; items of fewer than five words
    are too short to be looked for.  All other columns and all rows stay; an
    input column named ``into`` is replaced.
    """
    ship_package(df.sparkSession)
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // MOST_BENCHMARK_BYTES) or 1
    found = T._parse_datatype_string("array<struct<item_id:bigint,similarity:double,first_word:int,words:int>>")
    df = df.drop(into)
    marked = df.withColumn(into, F.lit(None).cast(found))
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        shared = df.sparkSession.sparkContext.broadcast((block.column(0).to_pylist(), block.column(1).combine_chunks()))
        marked = _marked(marked, shared, least, text, into, found)
    return marked.withColumn(into, F.coalesce(into, F.array().cast(found)))


def _marked(df: DataFrame, shared, least: float, text: str, into: str, kind: T.DataType) -> DataFrame:
    columns, new = df.columns, unused_name(df, "_found")
    schema = T.StructType([*df.schema.fields, T.StructField(new, kind)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = shared.value
        index = BenchmarkIndex(texts, least)
        arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32()), ("words", pa.int32())]))
        for batch in batches:
            rows: list[list[dict] | None] = [None] * batch.num_rows
            for first, _, data, offsets in text_slices(pc.utf8_lower(batch.column(columns.index(text)))):
                for (row, item), (similarity, start, size) in sorted(index.find(data, offsets).items()):
                    leak = {"item_id": ids[item], "similarity": similarity, "first_word": start, "words": size}
                    rows[first + row] = [*(rows[first + row] or []), leak]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, arrow)], names=[*columns, new])

    both = F.when(F.col(into).isNull(), F.col(new)).when(F.col(new).isNull(), F.col(into))
    return df.mapInArrow(scan, schema).withColumn(into, both.otherwise(F.concat(into, new))).drop(new)
