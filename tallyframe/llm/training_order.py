"""Token sequences written in training order as fixed-stride binary shards.

Documents are tokenised, each closed by an end-of-text id, and packed into
sequences of equal length.  A keyed Feistel permutation of ``0 .. n - 1``
gives every sequence its global slot without shuffling a list of all of them:
values that leave the range are permuted again until they fall into it.
Sequences then move to the shard that owns their range of slots.

A record is ``length`` little-endian ids of ``width`` bytes and one newline
byte, so slot ``s`` lies in shard ``s // per_shard`` at byte
``s % per_shard * stride``: training reads shards from front to back and can
resume at any slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.stored import stored
from tallyframe.llm.tokens import share_encoding
from tallyframe.llm.words import mix

_ROUNDS = 4


class ShardLayout(NamedTuple):
    """How written shards are laid out."""

    sequences: int
    length: int
    per_shard: int
    width: int

    @property
    def stride(self) -> int:
        return self.length * self.width + 1


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of ``index`` under the keyed permutation of ``0 .. size - 1``."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % (1 << 64)))
    out = index.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        left, right = out[outside] >> np.uint64(half), out[outside] & low
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & low)
        out[outside] = (left << np.uint64(half)) | right
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def pack_sequences(df: DataFrame, ranks: dict[bytes, int], length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Packed sequences: ``part`` and ``at`` (their place), ``tokens`` as compressed bytes, ``n_tokens``, ``doc_ids``.

    Each input split is packed on its own; only its last sequence is filled up
    with end-of-text ids, and ``n_tokens`` is the count before that.  Null and
    empty texts give one end-of-text id.
    """
    encoding = share_encoding(df.sparkSession, ranks)
    end, kind = max(ranks.values()) + 1, "<u2" if max(ranks.values()) + 1 < 1 << 16 else "<u4"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, at = TaskContext.get().partitionId(), 0
        ids: list[int] = []
        begun: list[tuple[int, int]] = []  # where each open document starts in ids

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal at, ids, begun
            full = len(ids) // length + (last and len(ids) % length > 0)
            counts = [min(length, len(ids) - k * length) for k in range(full)]
            block = np.full(full * length, end, dtype=kind)
            used = min(len(ids), full * length)
            block[:used] = ids[:used]
            starts = np.array([start for start, _ in begun], dtype=np.int64)
            owners = []
            for k in range(full):
                first = max(0, int(np.searchsorted(starts, k * length, side="right")) - 1)
                owners.append([doc for _, doc in begun[first : int(np.searchsorted(starts, (k + 1) * length))]])
            rows = pa.RecordBatch.from_arrays(
                [
                    pa.array([part] * full, pa.int32()),
                    pa.array(range(at, at + full), pa.int64()),
                    pa.array([pa.compress(row.tobytes(), codec="zstd", asbytes=True) for row in block.reshape(full, length)], pa.binary()),
                    pa.array(counts, pa.int32()),
                    pa.array(owners, pa.list_(pa.int64())),
                ],
                names=["part", "at", "tokens", "n_tokens", "doc_ids"],
            )
            at += full
            ids = ids[used:]
            still = max(0, int(np.searchsorted(starts, used, side="right")) - 1) if ids else len(begun)
            begun = [(max(0, start - used), doc) for start, doc in begun[still:]]
            return rows

        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                begun.append((len(ids), doc))
                ids.extend(encoding().encode_ordinary(value.as_py() or ""))
                ids.append(end)
                if len(ids) >= 1 << 20:
                    yield flush(last=False)
        yield flush(last=True)

    rows = df.select(F.col(doc_id).cast("long"), F.col(text))
    return rows.mapInArrow(pack, "part int, at long, tokens binary, n_tokens int, doc_ids array<long>")


def write_training_order(
    df: DataFrame, ranks: dict[bytes, int], path: str, key: int, length: int = 1024, per_shard: int = 8192
) -> tuple[DataFrame, ShardLayout]:
    """Write all of ``df`` to shards under ``path`` (which must be new); give the manifest and the layout.

    The manifest has one row per sequence: ``slot``, ``shard``, ``byte_offset``,
    ``n_tokens`` and ``doc_ids``, the documents it holds parts of.
    """
    spark = df.sparkSession
    packed = stored(pack_sequences(df, ranks, length), "sequences")
    parts = packed.groupBy("part").count().orderBy("part").collect()  # one row per input split
    total = sum(row["count"] for row in parts)
    layout = ShardLayout(total, length, per_shard, 2 if max(ranks.values()) + 1 < 1 << 16 else 4)
    offsets = np.zeros(max([row["part"] for row in parts], default=0) + 1, dtype=np.int64)
    for row, before in zip(parts, np.cumsum([0] + [row["count"] for row in parts]).tolist()):
        offsets[row["part"]] = before
    shared = spark.sparkContext.broadcast(offsets)

    def number(rows: DataFrame, *columns: str) -> DataFrame:
        def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                index = shared.value[batch.column(0).to_numpy()] + batch.column(1).to_numpy()
                slot = pa.array(permuted(index, total, key))
                yield pa.RecordBatch.from_arrays([slot, *batch.columns[2:]], names=["slot", *columns])

        rows = rows.select("part", "at", *columns)
        kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in columns)
        return rows.mapInArrow(slots, f"slot long, {kinds}").withColumn("shard", F.expr(f"slot div {per_shard}"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = length * layout.width
        for batch in batches:
            tokens = [pa.decompress(t.as_buffer(), size, codec="zstd", asbytes=True) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.binary()), batch.column(1)], names=["tokens", "shard"])

    # Sequences stay compressed until they are written, on disk and between tasks.
    shards = max(1, -(-total // per_shard))
    ordered = number(packed, "tokens").repartitionByRange(shards, "shard").sortWithinPartitions("shard", "slot")
    ordered = ordered.select("tokens", "shard").mapInArrow(unpack, "tokens binary, shard long")
    ordered.select(F.col("tokens").cast("string"), "shard").write.partitionBy("shard").text(path)
    offset = F.expr(f"slot % {per_shard}") * layout.stride
    manifest = number(packed, "n_tokens", "doc_ids").select("slot", "shard", offset.alias("byte_offset"), "n_tokens", "doc_ids")
    return manifest, layout


def read_slots(spark: SparkSession, path: str, layout: ShardLayout, first: int, last: int) -> DataFrame:
    """Slots ``first`` to ``last`` (inclusive) of written shards: ``slot`` and ``token_ids``; reads only their shards."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    wanted = files.where(F.col("shard").between(first // layout.per_shard, last // layout.per_shard))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, layout.stride)[:, :-1]
                slot = shard * layout.per_shard + np.arange(len(data))
                take = (slot >= first) & (slot <= last)
                ids = np.ascontiguousarray(data[take]).view(f"<u{layout.width}").astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(slot[take]), pa.array(list(ids))], names=["slot", "token_ids"])

    return wanted.select("shard", "content").mapInArrow(rows, "slot long, token_ids array<int>")
