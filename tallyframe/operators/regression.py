"""Value model: repeatable split, training-only encodings, a random forest and its reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.features import with_column_stat
from tallyframe.operators.features import exact_median
from tallyframe.operators.ordering import ordinal_within
from tallyframe.session import checkpoint_dir


def split_train_test(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: exactly ceil(fraction × n) rows, chosen by a seeded hash of ``key``.

    Rows are ranked by (hash, key), which depends only on the key and the
    seed, so the split is the same under any partitioning.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = ordinal_within(hashed, [], ["_h", key], name="_pos")
    counted = with_column_stat(ranked, F.count(F.lit(1)), "_n")
    cut = F.ceil(F.col("_n") * F.lit(test_fraction))
    return counted.withColumn("is_test", F.col("_pos") <= cut).drop("_h", "_pos", "_n")


def training_codes(train: DataFrame, rows: DataFrame, column: str, out: str) -> DataFrame:
    """Code ``column`` 0..n-1 by sorted text over training rows; unseen values get n.

    The category table has one row per training category; it is joined to
    the rows and its size is attached as a scalar subquery.
    """
    cats = train.select(F.col(column).alias("_v")).distinct()
    codes = ordinal_within(cats, [], ["_v"], name="_pos").select("_v", (F.col("_pos") - 1).cast("int").alias(out))
    n = cats.agg(F.count(F.lit(1)).cast("int").alias("_n_cats"))
    joined = rows.join(codes, rows[column].eqNullSafe(codes["_v"]), "left").drop("_v")
    joined = joined.withColumn("_n_cats", n.scalar())
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("_n_cats"))).drop("_n_cats")


@dataclass
class ForestFit:
    """A fitted forest with its held-out predictions."""

    model: RandomForestRegressionModel
    features: list[str]
    predictions: DataFrame  # key, actual, predicted on test rows
    train: DataFrame


def fit_forest(
    df: DataFrame,
    key: str,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    seed: int = 42,
    num_trees: int = 100,
    max_depth: int = 5,
    min_leaf: int = 50,
    max_bins: int = 128,
    max_memory_mb: int = 256,
) -> ForestFit:
    """Fit a regression forest on the training rows and predict the test rows.

    Numeric features take the training median where missing; categorical
    features are coded from training rows only, so no statistic sees a test
    row.  Codes are used as ordered numbers; each training category has a bin of
    its own.  Shallow trees with large leaves keep the forest from learning
    single rows of a noisy label.
    """
    checkpoint_dir(df.sparkSession)
    split = split_train_test(df, key, seed=seed).persist()
    train = split.filter(~F.col("is_test"))
    rows = split
    for c in numeric:
        median = exact_median(train, c, key).scalar()
        rows = rows.withColumn(c, F.coalesce(F.col(c).cast("double"), median))
    features = list(numeric)
    for c in categorical:
        rows = training_codes(train, rows, c, f"{c}_code")
        features.append(f"{c}_code")
    assembled = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep").transform(
        rows.select(key, label, "is_test", *[F.col(f).cast("double").alias(f) for f in features])
    ).persist()
    widest = train.agg(*(F.countDistinct(c).alias(c) for c in categorical)).first() if categorical else [0]
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol=label,
        predictionCol="predicted",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="all",
        maxBins=max(max_bins, *(n + 2 for n in widest)),
        seed=seed,
        # A larger node-statistics budget grows more nodes per pass over the data.
        maxMemoryInMB=max_memory_mb,
        cacheNodeIds=True,
        # Deep trees keep node ids across many passes; checkpoint them every ten.
        checkpointInterval=10,
    )
    model = forest.fit(assembled.filter(~F.col("is_test")))
    preds = model.transform(assembled.filter(F.col("is_test"))).select(key, F.col(label).alias("actual"), "predicted")
    return ForestFit(model=model, features=features, predictions=preds, train=assembled.filter(~F.col("is_test")))


def feature_importance(fit: ForestFit, names: Sequence[str] | None = None) -> DataFrame:
    """Impurity importances of the fitted forest, rank 1 the highest, ties by name."""
    spark = fit.predictions.sparkSession
    names = list(names or fit.features)
    values = fit.model.featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def regression_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """One row: pair count, mean squared error and R² (null when the actual values are constant)."""
    err = F.pow(F.col(actual) - F.col(predicted), 2)
    agg = pairs.agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(err).alias("mse"), F.var_pop(actual).alias("_var")
    )
    r2 = F.when(F.col("_var") != 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return agg.select("n", "mse", r2.alias("r2"))


def actual_vs_predicted(pairs: DataFrame, key: str, actual: str = "actual", predicted: str = "predicted", unit: float = 1e6) -> DataFrame:
    """Data of a fit chart: both values in ``unit`` and the range of the actual values."""
    scaled = pairs.select(
        key, (F.col(actual) / F.lit(unit)).alias("actual_m"), (F.col(predicted) / F.lit(unit)).alias("predicted_m")
    )
    rng = scaled.agg(F.struct(F.min("actual_m").alias("lo"), F.max("actual_m").alias("hi")).alias("_r")).scalar()
    return scaled.withColumn("lo", rng["lo"]).withColumn("hi", rng["hi"])

