"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pieces by the pattern below; every distinct piece of a
block of texts is encoded once, and all of a block's pieces together: an
inverted index from merge ranks to the positions where such a pair of tokens
stands lets merges be applied to the whole block in rank order, touching only
the neighbours of merged tokens.

The rank file (one base64 token and its rank per line) is read on the driver
and broadcast; its size is that of a vocabulary, not of the data.

* ``encode`` adds the token ids of a text column; null and empty texts give an
  empty list, texts of any length are encoded whole, repeated rows stay.
* ``decode`` adds the bytes of a column of token ids; null gives empty bytes.
* An output column that the input already has is replaced.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.words import power_table, mix, text_slices
from tallyframe.session import ship_package

#: Contractions; letters, digits or other signs, each with one leading space; white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Merges are applied together in spans of so many ranks.
RANK_SPAN = 1024
#: Pieces of more bytes are encoded one by one.
LONG_PIECE = 64
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_CODES = 0x110000
_UP = 0x9E3779B97F4A7C15


def read_ranks(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """Tokens and their ranks; the folder defaults to the TOKENIZER_DIR environment variable."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Class and hash value of every code point.

    Classes depend on the Unicode version, so they are those that tiktoken's patterns see.
    """
    points = np.array([p for p in range(_CODES) if not 0xD800 <= p < 0xE000], dtype="<u4")
    text = points.tobytes().decode("utf-32-le")
    classes = np.full(_CODES, _OTHER, dtype=np.uint8)
    single = {bytes([b]): b for b in range(256)}
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+")):
        # With one token per byte, the ids of a text are the bytes of all that the pattern matches.
        matched = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(text)
        classes[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), dtype="<u4")] = kind
    return classes, mix(np.arange(1, _CODES + 1, dtype=np.uint64) * np.uint64(_UP))


def split_pieces(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Start positions of the pieces that SPLIT_PATTERN finds in texts given as code points.

    ``firsts`` holds the position of each non-empty text's first code point.
    """
    kinds = code_point_tables()[0][points]
    starts = np.ones(len(points), dtype=bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    starts[firsts] = True
    text_start = np.zeros(len(points) + 3, dtype=bool)
    text_start[firsts] = True
    text_start[len(points) :] = True

    # The last white space before a word is a piece of its own, or joins the word if it is a plain space.
    after_space = np.flatnonzero(starts[1:] & (kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE)) + 1
    after_space = after_space[~text_start[after_space]]
    starts[after_space - 1] = True
    starts[after_space[points[after_space - 1] == 0x20]] = False

    quotes = np.flatnonzero((points == 0x27) & starts)
    if len(quotes):
        padded = np.concatenate([points, np.zeros(3, points.dtype)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        inside_one = ~text_start[quotes + 1]
        inside_two = inside_one & ~text_start[quotes + 2]
        short = inside_one & np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= inside_two & (one == ord(a)) & (two == ord(b))
        found = quotes[short | long]
        starts[found + 1] = False
        end = found + np.where(short, 2, 3)[short | long]
        end = end[~text_start[end]]
        starts[end[kinds[end] == _LETTER]] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Encodes byte strings by merge ranks, many at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        tokens = [b""] * self.size
        merges = []
        for token, rank in ranks.items():
            tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges.append((left * (self.size + 1) + right, rank))
        self.tokens = pa.array(tokens, pa.large_binary())
        self.pairs, self.merged = np.array(sorted(merges), dtype=np.int64).reshape(-1, 2).T.copy()

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens merges into; ``size`` where it does not merge or one is a gap."""
        if not len(self.pairs):
            return np.full(len(left), self.size)
        right = np.where(right < 0, self.size, right)
        wanted = left * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], self.size)

    def _replay(self, symbols: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Apply all merges to pieces of at most LONG_PIECE symbols that stand in a row, with a gap (-1) around each.

        ``index`` leads from a span of ranks to the places of the pairs that
        merge in it.  Spans come in rising order.  Pieces do not touch, so within
        a span each takes its own next merge at the same time as the others: the
        lowest rank, and of equal ones the leftmost.  Merged-away symbols
        become -1.
        """
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        begins = np.flatnonzero(np.diff(piece, prepend=-1))
        ranks = np.append(self._merges(symbols[:-1], symbols[1:]), self.size)
        index: list[list[np.ndarray]] = [[] for _ in range(self.size // RANK_SPAN + 1)]

        def add(places: np.ndarray, least: int) -> None:
            places = places[ranks[places] < self.size]
            spans = np.maximum(ranks[places] // RANK_SPAN, least).astype(np.int16)
            order = np.argsort(spans, kind="stable")
            cuts = np.flatnonzero(np.diff(spans[order], prepend=-1))
            for span, found in zip(spans[order[cuts]].tolist(), np.split(places[order], cuts[1:])):
                index[span].append(found)

        add(np.arange(len(symbols)), 0)
        for span, found in enumerate(index):
            while found:
                places = np.concatenate(found)
                found.clear()
                places = places[ranks[places] < (span + 1) * RANK_SPAN]
                places = places[ranks[places] < self.size]
                if not len(places):
                    break
                own = piece[places]
                keys = np.sort((own * self.size + ranks[places]) * (LONG_PIECE + 2) + places - begins[own])
                own, offset = keys // (LONG_PIECE + 2) // self.size, keys % (LONG_PIECE + 2)
                places = begins[own] + offset
                first = np.diff(own, prepend=-1) != 0
                at = places[first]
                if not first.all():
                    found.append(places[~first])
                rank, gone, previous = ranks[at], after[at], before[at]
                follow = after[gone]
                symbols[at], symbols[gone], ranks[gone] = rank, -1, self.size
                after[at], before[follow] = follow, at
                ranks[previous], ranks[at] = self._merges(symbols[previous], rank), self._merges(rank, symbols[follow])
                add(np.concatenate([previous, at]), span)
        return symbols

    def _encode_long(self, piece: bytes) -> list[int]:
        """Token ids of one piece of any length: the pair to merge next comes from a heap of ranks and places."""
        symbols = [-1, *self.single[list(piece)].tolist(), -1]
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        ends, ranks = list(range(len(symbols))), self.ranks
        queue = [(ranks[piece[k : k + 2]], k + 1, k + 2) for k in range(len(piece) - 1) if piece[k : k + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            rank, at, end = heapq.heappop(queue)
            gone = after[at]
            if symbols[at] < 0 or symbols[gone] < 0 or ends[gone] != end:
                continue
            follow, previous = after[gone], before[at]
            symbols[at], symbols[gone], ends[at] = rank, -1, end
            after[at], before[follow] = follow, at
            for left, right in ((previous, at), (at, follow)):
                if symbols[left] >= 0 and symbols[right] >= 0:
                    new = ranks.get(piece[left - 1 : ends[right]])
                    if new is not None:
                        heapq.heappush(queue, (new, left, ends[right]))
        return [symbol for symbol in symbols if symbol >= 0]

    def encode_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids in a row of the pieces that lie between ``starts`` and ``ends`` in ``data``, and their number for each."""
        raw, ranks = data.tobytes(), self.ranks
        whole = np.array([ranks.get(raw[a:b], -1) for a, b in zip(starts.tolist(), ends.tolist())], dtype=np.int64)
        sizes = ends - starts
        counts = np.ones(len(starts), dtype=np.int64)
        short = np.flatnonzero((whole < 0) & (sizes <= LONG_PIECE))
        long = {k: self._encode_long(raw[starts[k] : ends[k]]) for k in np.flatnonzero((whole < 0) & (sizes > LONG_PIECE)).tolist()}

        # Each short piece follows a gap; one more gap ends the row.
        room = sizes[short] + 1
        piece = np.append(np.repeat(np.arange(len(short)), room), len(short))
        from_gap = np.arange(len(piece) - 1) - np.repeat(np.cumsum(room) - room, room)
        symbols = np.full(len(piece), -1, dtype=np.int64)
        inside = np.flatnonzero(from_gap)
        symbols[inside] = self.single[data[np.repeat(starts[short], sizes[short]) + from_gap[inside] - 1]]
        symbols = self._replay(symbols, piece)
        left = symbols >= 0
        counts[short] = np.bincount(piece[left], minlength=len(short))
        counts[list(long)] = [len(ids) for ids in long.values()]

        firsts = np.cumsum(counts) - counts
        out = np.repeat(whole, counts)
        out[np.repeat(np.isin(np.arange(len(starts)), short), counts)] = symbols[left]
        for k, ids in long.items():
            out[firsts[k] : firsts[k] + len(ids)] = ids
        return out.astype(np.int32), counts

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in ``data`` in a row, and each text's first one (one more at the end)."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype="<u4")
        point_at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        text_at = np.searchsorted(point_at, offsets)
        starts = split_pieces(points, text_at[:-1][np.diff(text_at) > 0])
        values = code_point_tables()[1][points]
        values *= power_table("up", _UP, len(points))[: len(points)]
        hashes = np.add.reduceat(values, starts)
        hashes *= power_table("down", pow(_UP, -1, 1 << 64), len(points))[starts]
        _, where, which = np.unique(hashes, return_index=True, return_inverse=True)

        bounds = point_at[np.append(starts, len(points))]
        flat, lengths = self.encode_pieces(data, bounds[where], bounds[where + 1])
        begins = np.cumsum(lengths) - lengths
        counts = lengths[which]
        ends = np.cumsum(counts)
        take = np.arange(ends[-1]) + np.repeat(begins[which] - (ends - counts), counts)
        first_piece = np.searchsorted(starts, text_at)
        return flat[take], np.concatenate([[0], ends])[first_piece]


_encoders: dict[int, PieceEncoder] = {}


def share_ranks(spark: SparkSession, ranks: dict[bytes, int]) -> Callable[[], PieceEncoder]:
    """Broadcast ``ranks``; the result gives a Python worker its encoder, kept between tasks."""
    ship_package(spark)
    shared, key = spark.sparkContext.broadcast(ranks), hash(frozenset(ranks.items()))

    def encoder() -> PieceEncoder:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = PieceEncoder(shared.value)
        return _encoders[key]

    return encoder


def token_lists(texts: pa.Array, encoder: PieceEncoder) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Encode a text column in bounded runs of rows: (first row, end row, ids, first id of each row)."""
    for first, end, data, offsets in text_slices(texts):
        yield first, end, *encoder.encode_block(data, offsets)


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into``, the token ids of the whole of ``text``, without special tokens."""
    worker_encoder = share_ranks(df.sparkSession, ranks)
    kept = [c for c in df.columns if c != into]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(into, T.ArrayType(T.IntegerType(), False))])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder()
        for batch in batches:
            texts = batch.column(kept.index(text))
            for first, end, ids, bounds in token_lists(texts, encoder):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], names=[*kept, into])

    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(blocks, schema)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the bytes that the token ids in ``ids`` stand for."""
    worker_encoder = share_ranks(df.sparkSession, ranks)
    kept = [c for c in df.columns if c != into]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(into, T.BinaryType())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_encoder().tokens
        for batch in batches:
            lists = batch.column(kept.index(ids))
            counts = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
            found = tokens.take(lists.flatten())
            starts = np.frombuffer(found.buffers()[1], dtype=np.int64)[np.concatenate([[0], np.cumsum(counts)])]
            texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(starts), found.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.binary())], names=[*kept, into])

    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(blocks, schema)
