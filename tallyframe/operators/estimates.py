"""Estimates a positive amount for every entity from rows where it is known, never from the entity's own.

Known entities are dealt into folds.  Each fold gets a forest of its own,
fitted on the other folds' rows only, so an estimate shows what the model
knows about an entity it has not seen.  The forest learns logarithms, since
amounts spread over several orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordering import ordinal_within
from tallyframe.session import cut_lineage

#: A category's mean counts as much as so many rows of the overall mean.
_PRIOR_ROWS = 20.0


def deal_folds(df: DataFrame, entity: str, known: str, folds: int, seed: int = 42) -> DataFrame:
    """Add ``_fold``: known entities are dealt out evenly, so two of them never share all folds; others get any."""
    entities = df.where(f"`{known}` > 0").select(F.col(entity).alias("_entity")).distinct()
    dealt = ordinal_within(entities.withColumn("_h", F.xxhash64(F.lit(seed), "_entity")), [], ["_h", "_entity"], name="_at")
    dealt = dealt.select("_entity", F.pmod("_at", F.lit(folds)).cast("int").alias("_dealt"))
    joined = df.join(dealt, df[entity] == dealt["_entity"], "left")
    return joined.withColumn("_fold", F.coalesce("_dealt", F.pmod(F.xxhash64(entity), F.lit(folds)).cast("int"))).drop("_dealt", "_entity")


def estimate_amounts(
    df: DataFrame,
    keys: Sequence[str],
    entity: str,
    known: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    folds: int = 5,
    trees: int = 60,
    min_leaf: int = 40,
    seed: int = 42,
) -> DataFrame:
    """``keys`` and ``estimate`` for every row of ``df``, learned from rows whose ``known`` is positive.

    No estimate comes from a fit that saw a row of the same ``entity``.
    Missing numbers take a value of their own below all others; a category
    counts by the mean of its training rows, drawn towards the overall mean
    where they are few.  Without two known entities all estimates are null.
    Rows are placed by key before fitting, so equal input gives equal output.
    """
    keys = list(keys)
    target = F.when(F.col(known) > 0, F.log(known)).alias("_target")
    numeric = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(-1e6)).alias(f"_n{i}") for i, c in enumerate(numbers)]
    texts = [F.coalesce(c, F.lit("")).alias(f"_c{i}") for i, c in enumerate(categories)]
    rows = deal_folds(df, entity, known, folds, seed).select(*keys, "_fold", target, *numeric, *texts)
    rows = cut_lineage(rows.repartition(*keys).sortWithinPartitions(*keys))

    enough = df.where(F.col(known) > 0).select(entity).distinct().limit(2).count() == 2
    if not enough:
        return rows.select(*keys, F.lit(None).cast("double").alias("estimate"))
    done = None
    for fold in range(folds):
        train, asked = rows.where(f"_fold <> {fold} AND _target IS NOT NULL"), rows.where(f"_fold = {fold}")
        mean = train.agg(F.avg("_target")).first()[0]
        inputs = [f"_n{i}" for i in range(len(numbers))]
        for i in range(len(categories)):
            weight = (F.sum("_target") + _PRIOR_ROWS * mean) / (F.count("*") + _PRIOR_ROWS)
            means = train.groupBy(f"_c{i}").agg(weight.alias(f"_m{i}"))
            train, asked = (side.join(means, f"_c{i}", "left").fillna(mean, [f"_m{i}"]) for side in (train, asked))
            inputs.append(f"_m{i}")
        assemble = VectorAssembler(inputCols=inputs, outputCol="_features")
        forest = RandomForestRegressor(
            featuresCol="_features", labelCol="_target", predictionCol="_log", numTrees=trees, maxDepth=5,
            minInstancesPerNode=min_leaf, featureSubsetStrategy="onethird", seed=seed, maxMemoryInMB=512,
        )
        placed = assemble.transform(train.repartition(*keys).sortWithinPartitions(*keys)).select("_features", "_target")
        estimated = forest.fit(placed).transform(assemble.transform(asked)).select(*keys, F.exp("_log").alias("estimate"))
        done = estimated if done is None else done.unionByName(estimated)
    return done


def estimate_error(df: DataFrame, known: str, estimate: str = "estimate") -> DataFrame:
    """One row: known rows, the mean squared error of the estimates' logarithms, and that of guessing the mean."""
    both = df.where(F.col(known) > 0).select(F.log(known).alias("actual"), F.log(estimate).alias("guess"))
    return both.agg(
        F.count("guess").alias("n"),
        F.avg((F.col("guess") - F.col("actual")) ** 2).alias("squared_error"),
        F.var_pop("actual").alias("constant_error"),
    )
