"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

All shingles have one order, from rare to common.  Two sets that are similar
enough miss so few of each other's shingles that the first one they share
stands near the beginning of both (prefix filtering).  So each set is looked up
by its first shingles only, and every similar pair still meets.

1. Sets that share one of these shingles are joined into loose groups, if
   their sizes, the shingle's places in both and a few parities allow them to
   be similar.  That is seen where they meet, so other pairs are never stored.
   Where few sets meet, larger parities are compared, too; where many do, only
   as many pairs are formed as it takes to connect them.
2. Each loose group is cut into tiles of bounded size.  Every pair of tiles is
   one task, which compares parities first and shingle sets last, and returns
   only as many links as it takes to connect what is similar.
3. Links are joined into components.

Which shingles count as common is read off a sample and changes the work, not
the result: texts that hold a widespread passage meet in it only if they hold
little else.

Texts with equal shingle sets are one node throughout, so exact copies cost
nothing after the first step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.llm.components import connected_components
from tallyframe.llm.stored import stored
from tallyframe.llm.words import distinct_per_text, mix, shingle_hashes, text_slices, word_hashes
from tallyframe.session import ship_package

#: Sizes in a band reach from one power of this to the next, and on to what can still be similar.
BAND_STEP = 1.5
#: Shingles in one tile, about.
TILE_SHINGLES = 500_000
#: Key tables up to this many rows are broadcast; larger ones are joined by a shuffle.
MOST_BROADCAST_ROWS = 1_000_000
#: Shingles that several of one in so many texts hold count as common; the most frequent ones if there are very many.
COMMON_SAMPLE, COMMON_IN, MOST_COMMON = 8, 2, 2_000_000
#: Of up to this many sets that share a shingle, each pair is looked at on its own.
FEW_TEXTS = 100
#: More sets than this that share a shingle are taken together without comparing them.
MOST_TEXTS = 20_000


def _small(keys: DataFrame) -> DataFrame:
    """``keys``, marked for broadcast if its checked size allows it."""
    return F.broadcast(keys) if keys.count() <= MOST_BROADCAST_ROWS else keys


def _bands(sizes: np.ndarray, least: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's size bands, one after another: band and number of blocks; 0 blocks where there is none."""
    top = np.floor(np.log(np.maximum(sizes, 1)) / math.log(BAND_STEP) + 1e-9).astype(np.int64)
    for lower in range(2 + math.ceil(math.log(1 / least) / math.log(BAND_STEP))):
        band = top - lower
        end = BAND_STEP ** (band + 1.0)
        # A pair in the band differs in at most (1 - least) / least * end shingles.
        blocks = np.floor(float((1 - least) / least) * end + 1e-6).astype(np.int64) + 1
        inside = (band >= 0) & (sizes > 0) & (sizes <= end / float(least) + 1e-6)
        yield band, np.where(inside, blocks, 0)


def _parities(hashes: np.ndarray, firsts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Parity blocks of each text's rising ``hashes`` in a row."""
    begins = np.cumsum(blocks) - blocks
    counts = np.diff(firsts)
    own = np.repeat(blocks, counts)
    at = np.repeat(begins, counts) + (((hashes >> np.uint64(32)) * own.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    used = own > 0
    at, bits = at[used], np.uint64(1) << (hashes[used] & np.uint64(63))
    out = np.zeros(int(blocks.sum()), np.uint64)
    if len(at):
        new = np.flatnonzero(np.diff(at, prepend=-1))
        out[at[new]] = np.bitwise_xor.reduceat(bits, new)
    return out


def _first_shingles(hashes: np.ndarray, firsts: np.ndarray, least: Fraction, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each set, in order, and each set's first one: as many as it may lack in a similar set, and one."""
    counts = np.diff(firsts)
    wanted = np.where(counts > 0, counts - -(-counts * least.numerator // least.denominator) + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    known, often = common
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    weight = np.where(known[place] == hashes, often[place], 0) if len(known) else np.zeros(len(hashes), np.int64)
    # Hashes rise within a set, and a stable sort keeps that order among equally common ones.
    order = np.argsort((row << 32) + weight, kind="stable")
    chosen = np.arange(len(hashes)) - np.repeat(firsts[:-1], counts) < np.repeat(wanted, counts)
    return hashes[order[chosen]], np.concatenate([[0], np.cumsum(wanted)])


def common_shingles(df: DataFrame, size: int, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Rising hashes of shingles that at least COMMON_IN different texts of the sample share, and in how many each is."""
    ship_package(df.sparkSession)
    sample = df.select(text).where(F.pmod(F.xxhash64(text), F.lit(COMMON_SAMPLE)) == 0)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                hashes, firsts, nodes = _shingle_sets(data, offsets, size)
                new = np.isin(np.arange(len(nodes)), np.unique(nodes, return_index=True)[1])
                yield pa.RecordBatch.from_arrays([pa.array(hashes[np.repeat(new, np.diff(firsts))].view(np.int64))], names=["shingle"])

    counted = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_IN)
    counted = stored(counted, "common")
    top = counted.orderBy(F.desc("count")).limit(MOST_COMMON) if counted.count() > MOST_COMMON else counted
    found = top.toArrow()
    hashes, often = found.column("shingle").to_numpy().view(np.uint64), found.column("count").to_numpy()
    order = np.argsort(hashes)
    return hashes[order], np.minimum(often[order], (1 << 32) - 1)


def _sketch(hashes: np.ndarray) -> bytes:
    """Parity bits of one set, about as many as it has shingles, rounded up to a power of two."""
    width = max(128, 1 << int(len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _may_be_similar(sizes: tuple[int, int], sketches: tuple[bytes, bytes], least: Fraction) -> bool:
    """Whether sizes and parities of two sets allow a similarity of ``least``; the longer sketch is folded to the shorter."""
    if min(sizes) * least.denominator < max(sizes) * least.numerator:
        return False
    a, b = (np.frombuffer(x, np.uint8) for x in sorted(sketches, key=len))
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    apart, both = int(np.bitwise_count(a ^ b).sum()), sum(sizes)
    return apart * (least.numerator + least.denominator) <= both * (least.denominator - least.numerator)


def _shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, each text's first one, and a hash of each whole set."""
    hashes, _, firsts = distinct_per_text(*shingle_hashes(*word_hashes(data, offsets), size))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return hashes, firsts, mix(np.diff(total[firsts]) + np.diff(firsts).astype(np.uint64))


def add_shingle_set(
    df: DataFrame, size: int, text: str = "text", keys_for: Fraction | None = None, names: tuple[str, str] = ("n_shingles", "node")
) -> DataFrame:
    """Add the number of distinct shingles and a hash of their set (null if empty), called ``names``.

    With ``keys_for``, a least similarity, ``text`` is replaced by ``keys``:
    the rarest shingles of the set, in order, and ``sketch``, parities of the
    whole set; both are given once per input split for each set.
    """
    ship_package(df.sparkSession)
    shared = None if keys_for is None else df.sparkSession.sparkContext.broadcast(common_shingles(df, size, text))
    kept = [c for c in df.columns if c not in (*names, *(("keys", "sketch") if keys_for is not None else ())) and (c != text or keys_for is None)]
    added = [T.StructField(name, T.LongType()) for name in names]
    if keys_for is not None:
        added += [T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())]
    schema = T.StructType([*(df.schema[c] for c in kept), *added])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.columns[-1]):
                hashes, firsts, nodes = _shingle_sets(data, offsets, size)
                counts = np.diff(firsts)
                columns = [*batch.slice(first, end - first).columns[:-1], pa.array(counts), pa.array(nodes.view(np.int64), mask=counts == 0)]
                if keys_for is not None:
                    new = np.zeros(end - first, dtype=bool)
                    new[np.unique(nodes, return_index=True)[1]] = True
                    new &= ~np.isin(nodes, np.fromiter(seen, np.uint64, len(seen)))
                    seen.update(nodes[new].tolist())
                    chosen = np.repeat(new, counts)
                    own_firsts = np.concatenate([[0], np.cumsum(np.where(new, counts, 0))])
                    keys, bounds = _first_shingles(hashes[chosen], own_firsts, keys_for, shared.value)
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int64))))
                    columns.append(pa.array([_sketch(hashes[firsts[r] : firsts[r + 1]]) if counts[r] and new[r] else None for r in range(end - first)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias("_text")).mapInArrow(read, schema)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key of each set: key, node, the set's size with the key's place in it, and 128 parities."""
    for batch in batches:
        if not len(batch):
            continue
        nodes, sizes = (batch.column(k).to_numpy() for k in (0, 1))
        keys, counts = batch.column(2).flatten().to_numpy(), batch.column(2).value_lengths().to_numpy()
        parities = np.array([np.bitwise_xor.reduce(np.frombuffer(s, np.int64).reshape(-1, 2)) for s in batch.column(3).to_pylist()])
        place = np.arange(len(keys)) - np.repeat(np.cumsum(counts) - counts, counts)
        columns = [keys, np.repeat(nodes, counts), (np.repeat(sizes, counts) << 32) + place, *np.repeat(parities, counts, axis=0).T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "node", "place", "odd", "odder"])


def _may_link(a: np.ndarray, b: np.ndarray, least: Fraction) -> np.ndarray:
    """Whether sets that meet at the first shingle they share may be similar, from rows as ``_key_rows`` makes them.

    Neither set has the other's shingles before that one, and of those after
    it the larger rest has some that the smaller lacks.
    """
    size_a, size_b, at_a, at_b = a[2] >> 32, b[2] >> 32, a[2] & 0xFFFFFFFF, b[2] & 0xFFFFFFFF
    apart = at_a + at_b + np.abs(size_a - at_a - size_b + at_b)
    odd = sum(np.bitwise_count((a[k] ^ b[k]).view(np.uint64)).astype(np.int64) for k in (3, 4))
    apart = np.maximum(apart, odd)
    return apart * (least.numerator + least.denominator) <= (size_a + size_b) * (least.denominator - least.numerator)


def _ties(rows: np.ndarray, least: Fraction) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes of pairs that may be similar, enough of them to connect all that are."""
    left, reached = np.arange(rows.shape[1]), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        at = reached.pop()
        near = _may_link(rows[:, at], rows[:, left], least)
        new, left = left[near], left[~near]
        reached.extend(new.tolist())
        yield np.full(len(new), rows[1, at]), rows[1, new]


def _meetings(batches: Iterator[pa.RecordBatch], least: Fraction) -> Iterator[pa.RecordBatch]:
    """Nodes that share a key and may be similar, from rows of ``_key_rows`` in order of key and node.

    Up to FEW_TEXTS nodes give all such pairs; of more, there are as many as
    connect them, marked ``crowded``.  Of more than MOST_TEXTS each gives a
    pair with the smallest, marked so, too.
    """
    held = np.zeros((5, 0), np.int64)
    flood: np.ndarray | None = None  # the first row of a key with more than MOST_TEXTS nodes, while it goes on
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.concatenate([[True], (np.diff(rows[:2]) != 0).any(axis=0)])]  # a set may come from several splits
        low, high = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if flood is not None:
            more = int(np.searchsorted(rows[0], flood[0], side="right"))
            low.append(np.full(more, flood[1]))
            high.append(rows[1, :more])
            rows = rows[:, more:]
        starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1)) if rows.shape[1] else np.zeros(0, np.int64)
        if len(starts):
            flood = None
            if batch is not None:  # the last key may go on
                held, rows, starts = rows[:, starts[-1] :], rows[:, : starts[-1]], starts[:-1]
                if held.shape[1] > MOST_TEXTS:
                    flood = held[:, 0]
                    low.append(np.full(held.shape[1] - 1, flood[1]))
                    high.append(held[1, 1:])
                    held = held[:, :0]
        else:
            held = rows
        sizes = np.diff(np.append(starts, rows.shape[1]))
        for start, size in zip(starts[sizes > FEW_TEXTS].tolist(), sizes[sizes > FEW_TEXTS].tolist()):
            for a, b in _ties(rows[:, start : start + size], least):
                low.append(a)
                high.append(b)
        crowded = sum(map(len, low))
        rows = rows[:, np.repeat((sizes > 1) & (sizes <= FEW_TEXTS), sizes)]
        for apart in range(1, min(FEW_TEXTS, rows.shape[1])):
            at = np.flatnonzero(rows[0, apart:] == rows[0, :-apart])
            if not len(at):
                break
            at = at[_may_link(rows[:, at], rows[:, at + apart], least)]
            low.append(rows[1, at])
            high.append(rows[1, at + apart])
        lows, highs = np.concatenate(low), np.concatenate(high)
        yield pa.RecordBatch.from_arrays([pa.array(lows), pa.array(highs), pa.array(np.arange(len(lows)) < crowded)], names=["low", "high", "crowded"])


def _loose_groups(sets: DataFrame, least: Fraction) -> DataFrame:
    """``node`` and ``component`` of all nodes that may be similar to another, over any number of steps."""
    keys = sets.where(F.size("keys") > 0).select("node", "n_shingles", "keys", "sketch")
    keys = keys.mapInArrow(_key_rows, "key long, node long, place long, odd long, odder long")
    met = keys.repartition("key").sortWithinPartitions("key", "node")
    met = met.mapInArrow(lambda batches: _meetings(batches, least), "low long, high long, crowded boolean")
    met = stored(met.distinct(), "meetings")
    pairs = met.where("NOT crowded").select("low", "high")

    sketches = sets.where("sketch IS NOT NULL").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    both = pairs.join(sketches.toDF("low", "n_low", "sketch_low"), "low").join(sketches.toDF("high", "n_high", "sketch_high"), "high")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(k).to_pylist() for k in range(2, 6)))
            yield batch.select([0, 1]).filter(pa.array([_may_be_similar((a, b), (x, y), least) for a, b, x, y in rows], pa.bool_()))

    likely = both.select("low", "high", "n_low", "n_high", "sketch_low", "sketch_high").mapInArrow(near, "low long, high long")
    return connected_components(likely.unionByName(met.where("crowded").select("low", "high")), "low", "high")


def _links(sets: list[np.ndarray], sides: np.ndarray, least: Fraction) -> Iterator[tuple[int, int]]:
    """Positions of pairs of similar sets, enough of them to connect all that are similar.

    With two sides only pairs across them are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    across = len(np.unique(sides)) > 1
    for band in np.unique(np.concatenate([b[n > 0] for b, n in _bands(sizes, least)])):
        blocks = np.zeros(len(sets), dtype=np.int64)
        for own, count in _bands(sizes, least):
            blocks = np.where((own == band) & (count > 0), count, blocks)
        rows = np.flatnonzero(blocks)
        width = int(blocks[rows[0]])
        if width == 1 or len(rows) == 1:
            continue  # only equal sets could be similar
        firsts = np.concatenate([[0], np.cumsum(sizes[rows])])
        parity = _parities(np.concatenate([sets[r] for r in rows]), firsts, blocks[rows]).reshape(len(rows), width)
        for k, row in enumerate(rows[:-1]):
            others = rows[k + 1 :]
            open_ = label[others] != label[row]
            if across:
                open_ &= sides[others] != sides[row]
            at = np.flatnonzero(open_)
            if not len(at):
                continue
            apart = np.bitwise_count(parity[k + 1 + at] ^ parity[k]).sum(axis=1)
            both = sizes[others[at]] + sizes[row]
            # similar: shared >= least * (both - shared), and apart <= both - 2 * shared
            near = apart * (least.numerator + least.denominator) <= both * (least.denominator - least.numerator)
            for other in others[at[near]][np.argsort(apart[near], kind="stable")].tolist():
                if label[other] != label[row]:
                    shared = len(np.intersect1d(sets[row], sets[other], assume_unique=True))
                    if shared * least.denominator >= (sizes[row] + sizes[other] - shared) * least.numerator:
                        label[label == label[other]] = label[row]
                        yield int(row), other


def similar_groups(df: DataFrame, size: int, least: Fraction, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` and ``component`` of every row of ``df``.

    ``component`` is the same for all texts that links connect; two texts link
    when their distinct ``size``-word shingles have a Jaccard similarity of at
    least ``least``.  A text with fewer words has one shingle, all of them.
    Texts without words, and null ones, have a null node and component and
    link with nothing.  Repeated rows stay.
    """
    texts = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sets = stored(add_shingle_set(texts, size, keys_for=least), "sets")
    loose = stored(_loose_groups(sets, least), "groups")

    # Of equal sets one text is read again.
    nodes = sets.where("node IS NOT NULL").groupBy("node").agg(F.first("n_shingles").alias("n"), F.min(F.xxhash64("doc_id")).alias("id"))
    members = nodes.join(_small(loose), "node")
    weight = members.groupBy("component").agg(F.ceil(F.sum("n") / TILE_SHINGLES).cast("int").alias("tiles"), F.sum("n").alias("all"))
    bins = max(1, math.ceil((weight.where("tiles = 1").agg(F.sum("all")).first()[0] or 0) / TILE_SHINGLES))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")

    def place(other: Column) -> Column:
        task = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(bins)))
        task = task.otherwise(F.xxhash64("component", F.least(own, other), F.greatest(own, other)))
        return F.struct((own > other).cast("int").alias("side"), task.alias("task"))

    places = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), place).alias("places")
    wanted = stored(members.join(weight, "component").select("id", "node", "component", places), "tiles")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(0)):
                hashes, firsts, found = _shingle_sets(data, offsets, size)
                rows = batch.slice(first, end - first)
                content = pa.array([hashes[a:b].tobytes() for a, b in pairwise(firsts.tolist())], pa.binary())
                # Ids may repeat with other texts.
                same = pa.array(found.view(np.int64) == rows.column(1).to_numpy())
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], content], names=["node", "component", "places", "shingles"]).filter(same)

    def compare(table: pa.Table) -> pa.Table:
        groups, nodes_, sides = (table.column(c).to_numpy() for c in ("component", "node", "side"))
        content = table.column("shingles")
        order = np.lexsort((sides, nodes_, groups))
        order = order[np.concatenate([[True], np.diff(nodes_[order]) != 0])]  # a set may come from several splits
        low, high = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            own_sets = [np.frombuffer(content[int(r)].as_buffer(), np.uint64) for r in rows]
            for a, b in _links(own_sets, sides[rows], least):
                low.append(nodes_[rows[a]])
                high.append(nodes_[rows[b]])
        return pa.table({"low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())})

    marked = texts.select(F.xxhash64("doc_id").alias("id"), "text").join(_small(wanted), "id").select("text", "node", "component", "places")
    kinds = T.StructType([*marked.schema.fields[1:], T.StructField("shingles", T.BinaryType())])
    rows = marked.mapInArrow(pick, kinds).select("node", "component", "shingles", F.inline("places"))
    links = stored(rows.groupBy("task").applyInArrow(compare, "low long, high long"), "links")
    found = connected_components(links, "low", "high")
    return sets.join(_small(found), "node", "left").select(
        "doc_id", "n_shingles", "node", F.coalesce("component", "node").alias("component")
    )


def drop_near_duplicates(df: DataFrame, size: int, least: Fraction, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each component of similar texts (see ``similar_groups``): the one with the smallest id.

    Of equal rows one stays.  Rows without words stay.  All columns are kept.
    """
    grouped = stored(similar_groups(df, size, least, doc_id, text).where("node IS NOT NULL"), "components")
    row = F.struct("doc_id", "node")
    chosen = grouped.groupBy("component").agg(F.min(row).alias("chosen"), F.count("*").alias("n")).where("n > 1")
    key = F.xxhash64("doc_id", "node").alias("_row")
    crowded = grouped.join(chosen.select("component", F.xxhash64("chosen.doc_id", "chosen.node").alias("_chosen")), "component")
    keys = stored(crowded.groupBy(key).agg(F.max(F.col("_chosen") == key).alias("stays"), F.count("*").alias("n")), "rows")
    names = ("_n_shingles", "_node")
    rows = add_shingle_set(df, size, text, names=names)
    rows = rows.withColumn("_row", F.xxhash64(doc_id, "_node"))
    rows = rows.join(_small(keys.where("NOT stays").select("_row")), "_row", "left_anti")
    repeated = keys.where("stays AND n > 1").select("_row")
    once = rows.join(_small(repeated), "_row", "left_anti")
    return once.unionByName(rows.join(_small(repeated), "_row", "left_semi").dropDuplicates(["_row"])).select(df.columns)
