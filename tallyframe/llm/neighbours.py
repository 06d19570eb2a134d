"""Nearest vectors by cosine, found through randomly rotated one-bit codes.

Every vector is scaled to length one, rotated at random and stored as the
signs of its components, one bit each, with a correction scalar: its inner
product with its own sign vector.  From bits and scalar a search estimates the
cosine with a query and bounds the error of the estimate; only vectors whose
upper bound reaches the query's current k-th best are scored exactly, in
double precision on the original vectors.

Vectors that are null, empty, zero, of another dimension than most, or that
hold null or non-finite components take no part.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import ship_package

#: Width of the error bound in standard deviations of the estimate.
BOUND_WIDTH = 3.0
#: Queries sent to the workers at a time; more queries mean more passes over the codes.
QUERY_BLOCK = 4096
_CHUNK = 2048


@functools.cache
def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows with a finite, non-zero vector of the most common dimension (the smaller one on a tie)."""
    parts = F.col(vector)
    fine = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    fine = df.where(parts.isNotNull() & (F.size(parts) > 0)).where(fine & F.exists(parts, lambda x: x != 0))
    top = fine.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return fine.where(F.size(vector) == (top["n"] if top else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one batch as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def encode_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The index: ``key``, ``vector``, its one-bit ``code`` and its ``correction`` scalar, for every usable row."""
    ship_package(df.sparkSession)
    rows = usable(df.select(F.col(key).cast("long"), F.col(vector).cast("array<double>")).where(F.col(key).isNotNull()), vector)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                turned = _unit(x) @ rotation(x.shape[1])
                bits = np.packbits(turned > 0, axis=1)
                scalar = np.abs(turned).sum(axis=1) / math.sqrt(x.shape[1])
                added = [pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(scalar)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[key, vector, "code", "correction"])

    return rows.mapInArrow(codes, f"`{key}` long, `{vector}` array<double>, code binary, correction double")


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best distinct ids: highest score first, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    q, i = query[order], ids[order]
    same = np.zeros(len(order), dtype=bool)
    same[1:] = (q[1:] == q[:-1]) & (i[1:] == i[:-1]) & (scores[order][1:] == scores[order][:-1])
    order, q = order[~same], q[~same]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


class _Search:
    """The queries of one block and their best vectors so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.unit = _unit(vectors)
        self.turned = (self.unit @ rotation(vectors.shape[1])).astype(np.float32)
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        # The queries are rows of the table too: their own k-th best bounds what can still matter.
        self.floor = np.full(len(ids), -np.inf)
        distinct = np.unique(ids, return_index=True)[1]
        if len(distinct) > k:
            for at in range(0, len(ids), _CHUNK):
                near = self.unit[at : at + _CHUNK] @ self.unit[distinct].T
                near[self.ids[at : at + _CHUNK, None] == ids[distinct][None, :]] = -np.inf
                self.floor[at : at + _CHUNK] = np.partition(near, -k, axis=1)[:, -k] - 1e-9

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, correction: np.ndarray) -> None:
        dimension = vectors.shape[1]
        signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
        guess = (self.turned @ signs.T) / (math.sqrt(dimension) * correction).astype(np.float32)
        spread = np.sqrt(np.maximum(0, 1 - correction**2)) / correction / math.sqrt(max(1, dimension - 1))
        wanted = guess + (BOUND_WIDTH * spread + 1e-5).astype(np.float32) >= self.floor[:, None]
        wanted &= self.ids[:, None] != ids[None, :]
        q, v = np.nonzero(wanted)
        unit = _unit(vectors)
        for at in range(0, len(q), 1 << 16):
            a, b = q[at : at + (1 << 16)], v[at : at + (1 << 16)]
            scores = (self.unit[a] * unit[b]).sum(axis=1)
            keep = scores >= self.floor[a]
            parts = (a[keep], ids[b[keep]], scores[keep])
            query, near, score = (np.concatenate(x) for x in zip(self.found, parts))
            best = _best(query, near, score, self.k)
            self.found = query[best], near[best], score[best]
            full = np.flatnonzero(np.bincount(self.found[0], minlength=len(self.ids)) >= self.k)
            last = np.searchsorted(self.found[0], full, side="right") - 1
            self.floor[full] = np.maximum(self.floor[full], self.found[2][last] - 1e-9)


def nearest(index: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest rows of ``index``: ``query_id``, ``rank`` from 1, ``key`` and cosine ``score``.

    ``queries`` are rows of ``index``.  A query is not its own neighbour; ties
    go to the smaller key; with fewer other rows, all are returned.  Of rows
    that share a key the nearest counts, and a repeated query key asks once,
    with its smallest vector.  The queries go to the workers in blocks of
    about QUERY_BLOCK, each compared with all codes where they lie.
    """
    spark = index.sparkSession
    asked = queries.groupBy(key).agg(F.min(vector).alias(vector))
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toArrow()
        if not rows.num_rows:
            continue
        block_ids, vectors = rows.column(0).to_numpy(), _matrix(rows.column(1).combine_chunks())
        shared = spark.sparkContext.broadcast((block_ids, vectors))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            state = _Search(*shared.value, k)
            for batch in batches:
                for at in range(0, batch.num_rows, _CHUNK):
                    part = batch.slice(at, _CHUNK)
                    codes = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint8).reshape(part.num_rows, -1)
                    state.add(part.column(0).to_numpy(), _matrix(part.column(1)), codes, part.column(3).to_numpy())
            query, near, score = state.found
            yield pa.RecordBatch.from_arrays(
                [pa.array(state.ids[query]), pa.array(near), pa.array(score)], names=["query_id", key, "score"]
            )

        part = index.select(key, vector, "code", "correction").mapInArrow(search, f"query_id long, `{key}` long, score double")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score double")
    best = found.groupBy("query_id", key).agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
