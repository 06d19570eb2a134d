"""Feature preparation: imputation, scaling, category codes and schema fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.operators.ordering import ordinal_within


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Fixed columns in a fixed order: absent ones as typed nulls, extras dropped."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def with_column_stat(df: DataFrame, stat: Column, name: str) -> DataFrame:
    """Attach a statistic of the whole table to every row.

    The statistic is a global aggregate used as a scalar subquery: it is
    computed once and reaches every task as a single value, whatever the
    table size.
    """
    return df.withColumn(name, df.agg(stat.alias(name)).scalar())


def impute_mean(df: DataFrame, column: str, out: str) -> DataFrame:
    """Fill nulls of ``column`` with its mean over the table (nulls stay if there is none)."""
    with_mean = with_column_stat(df, F.avg(column), "_mean")
    return with_mean.withColumn(out, F.coalesce(F.col(column).cast("double"), F.col("_mean"))).drop("_mean")


def exact_median(df: DataFrame, column: str, key: str) -> DataFrame:
    """One row, ``_median``: the exact median of the non-null values of ``column``.

    The middle value, or the mean of the two middle values for an even
    count.  Values are numbered by a range sort on (value, ``key``), so the
    work is spread over the cluster and even a value shared by a large part
    of the rows is split across partitions; only the one or two middle rows
    reach the final average.  ``key`` must be unique per row.  (Spark's
    built-in exact median merges a map of every distinct value in one task.)
    """
    values = df.select(F.col(column).cast("double").alias("_v"), F.col(key)).filter(F.col("_v").isNotNull())
    placed = ordinal_within(values, [], ["_v", key], name="_pos")
    n = placed.agg(F.count(F.lit(1)).alias("_n")).scalar()
    lo, hi = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    middle = placed.filter((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return middle.agg(F.avg("_v").alias("_median"))


def impute_median(df: DataFrame, column: str, out: str, key: str) -> DataFrame:
    """Fill nulls of ``column`` with its exact interpolated median; ``key`` is a unique row key."""
    median = exact_median(df, column, key).scalar()
    return df.withColumn(out, F.coalesce(F.col(column).cast("double"), median))


def standardize_arrays(df: DataFrame, vector: str, out: str) -> DataFrame:
    """Z-score each position of an array column with the population deviation.

    Position statistics come from one aggregate over the exploded arrays and
    are gathered into one array (one entry per dimension) that reaches the
    rows as a scalar subquery; a constant position gives 0.
    """
    elems = df.select(F.posexplode(vector).alias("i", "x"))
    stats = elems.groupBy("i").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
    packed = stats.agg(F.array_sort(F.collect_list(F.struct("i", "m", "s"))).alias("_st"))
    joined = df.withColumn("_st", packed.scalar())
    z = F.transform(
        F.col(vector),
        lambda x, i: F.when(F.col("_st")[i]["s"] > 0, (x - F.col("_st")[i]["m"]) / F.col("_st")[i]["s"]).otherwise(
            F.when(x.isNotNull(), F.lit(0.0))
        ),
    )
    return joined.withColumn(out, z).drop("_st")


def category_codes(df: DataFrame, column: str, out: str, missing_label: str = "nan", missing: Sequence[str] = ("N/A",)) -> DataFrame:
    """Code a text column 0..n-1 in code-point order; missing becomes ``missing_label``.

    Codes are positions in a range sort of the distinct values (one row per
    category), numbered without gathering the categories into one task, then
    joined back to the rows.
    """
    c = F.col(column)
    label = F.when(c.isNull() | c.isin(*missing), F.lit(missing_label)).otherwise(c)
    labelled = df.withColumn("_label", label)
    cats = labelled.select("_label").distinct()
    codes = ordinal_within(cats, [], ["_label"], name="_pos").select("_label", (F.col("_pos") - 1).cast("int").alias(out))
    return labelled.join(codes, "_label").drop("_label")


def one_hot(df: DataFrame, key: str, column: str, missing: Sequence[str] = ("N/A",)) -> DataFrame:
    """Long form of a drop-first one-hot encoding: one (key, category, flag) per row and category.

    Categories are the distinct non-missing values in code-point order
    without the first.  The category list is gathered into one array, bounded
    by the number of categories, and attached to the rows as a scalar subquery.
    """
    c = F.col(column)
    value = F.when(~(c.isNull() | c.isin(*missing)), c)
    cats = df.select(value.alias("_cat")).filter(F.col("_cat").isNotNull()).distinct()
    packed = cats.agg(F.array_sort(F.collect_list("_cat")).alias("_cats"))
    joined = df.select(key, value.alias("_value")).withColumn("_cats", packed.scalar())
    kept = F.slice(F.col("_cats"), 2, F.greatest(F.size("_cats") - 1, F.lit(0)))
    out = joined.select(key, "_value", F.explode(kept).alias("category"))
    return out.select(key, "category", F.coalesce(F.col("_value") == F.col("category"), F.lit(False)).alias("flag"))
