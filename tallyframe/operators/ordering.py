"""Exact positions and first-row selection that hold up under skew.

A window ``row_number()`` partitioned by a hot group runs that whole group in
one task, and an unpartitioned one runs the whole table in one task.  The
position here is computed the way ``zipWithIndex`` does it, in DataFrame
operations: range-sort by (group, order), count each group's rows in every
sorted partition, turn the counts into offsets on that small table, and add
each row's place inside its partition.  Every step is distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def ordinal_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    name: str = "ord",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group.

    ``order_cols`` must order the rows of a group totally (end with a unique
    key), so the numbering is repeatable under any partitioning.  Pass an
    empty ``group_cols`` for one position over the whole table.
    """
    group_cols = list(group_cols)
    keys = _cols(group_cols) + _cols(order_cols)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = (
        ranged.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = tagged.groupBy(*group_cols, "_pid").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    if not group_cols:
        # One row per sorted partition: a bounded table, safe to broadcast.
        offsets = F.broadcast(offsets)
    t, o = tagged.alias("_t"), offsets.alias("_o")
    cond = F.col("_t._pid") == F.col("_o._pid")
    for g in group_cols:
        cond = cond & F.col(f"_t.{g}").eqNullSafe(F.col(f"_o.{g}"))
    joined = t.join(o, cond).select("_t.*", F.col("_o._first").alias("_first"), F.col("_o._offset").alias("_offset"))
    return joined.withColumn(name, F.col("_mid") - F.col("_first") + F.col("_offset") + 1).drop(
        "_pid", "_mid", "_first", "_offset"
    )


def first_row(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str | Column], value_cols: Sequence[str]) -> DataFrame:
    """The whole first row of each key in the given order, as an aggregate.

    ``min_by`` over a struct is a partial aggregate, so a hot key is reduced
    on the map side before the shuffle.
    """
    order = F.struct(*_cols(order_cols))
    row = F.struct(*[F.col(c) for c in value_cols])
    picked = df.groupBy(*key_cols).agg(F.min_by(row, order).alias("_row"))
    return picked.select(*key_cols, *[F.col("_row")[c].alias(c) for c in value_cols])


def first_non_null(value: Column, order: Column) -> Column:
    """Aggregate: the value of the first row (by ``order``) where ``value`` is not null."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def top_k(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group.

    A ranking window filtered by a constant limit is planned with a partial
    group limit before the shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def stacked(sections: Sequence[DataFrame]) -> DataFrame:
    """All sections as one table; columns that a section lacks are null in it."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections)
