"""Jobs over the flat valuation table (``player_values``): parsing, features and the value model.

``player_values`` holds one text row per player entry: name, nation ('eng
ENG'), team, position ('FW,MF'), age ('27-045') and a market value
('€12.5M').  These jobs parse it, prepare model features, and fit and report
a random-forest value model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import age_years as age_years_col
from tallyframe.functions.numbers import parse_decimal, parse_money
from tallyframe.functions.text import country_code as country_code_col
from tallyframe.functions.text import null_tokens, trim_ws
from tallyframe.operators import audit, features, ranking, regression
from tallyframe.operators.ordering import stacked
from tallyframe.plans import sqlparts as Q
from tallyframe.session import cut_lineage
from tallyframe.sources.tables import read_table

TEXT_COLUMNS = ("player", "nation", "team", "position", "age", "value")


def _values(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_values")


def read_player_values(spark: SparkSession, root: str) -> DataFrame:
    """The valuation input with 'N/A', 'N/a' and '' as nulls; other text unchanged."""
    df = _values(spark, root)
    return df.select("row_no", *[null_tokens(F.col(c)).alias(c) for c in TEXT_COLUMNS])


def age_years(spark: SparkSession, root: str) -> DataFrame:
    """Whole years of each raw age ('27-045' gives 27)."""
    return _values(spark, root).select("row_no", age_years_col(F.col("age")).alias("age_years"))


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Every non-identity text column as a number; sentinels and junk become null."""
    df = _values(spark, root)
    return df.select("row_no", parse_decimal(F.col("age")).alias("age_num"), parse_decimal(F.col("value")).alias("value_num"))


def country_code(spark: SparkSession, root: str) -> DataFrame:
    """The upper-case country code of each raw nation ('eng ENG' gives 'ENG')."""
    return _values(spark, root).select("row_no", country_code_col(F.col("nation")).alias("code"))


def value_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many raw values are missing, plain numbers or other text."""
    return audit.value_kind_counts(_values(spark, root), "value")


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a parsed money value and a non-blank player name."""
    df = _values(spark, root).select("row_no", "player", parse_money(F.col("value")).alias("value_num"))
    player = trim_ws(F.col("player"))
    return df.filter(F.col("value_num").isNotNull() & player.isNotNull() & (player != "")).select("row_no", "value_num")


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ten raw values by row number."""
    head = ranking.preview(_values(spark, root), "row_no", ["value"], 10)
    return head.select("rank", "row_no", "value")


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Positions coded 0..n-1 in code-point order, missing as the category 'nan'."""
    df = features.category_codes(_values(spark, root).select("row_no", "position"), "position", "position_code")
    return df.select("row_no", "position_code")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Drop-first one-hot flags of the position, in long form."""
    return features.one_hot(_values(spark, root), "row_no", "position")


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Ages in whole years with missing ones filled by the table's mean age."""
    df = _values(spark, root).select("row_no", age_years_col(F.col("age")).alias("age_years"))
    return features.impute_mean(df, "age_years", "age").select("row_no", "age")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Parsed values with missing ones filled by the exact median."""
    df = _values(spark, root).select("row_no", parse_money(F.col("value")).alias("value_num"))
    return features.impute_median(df, "value_num", "value", "row_no").select("row_no", "value")


def best_per_group(spark: SparkSession, root: str) -> DataFrame:
    """The top-valued player of each team, missing values last, ties by row number."""
    df = _values(spark, root).select("team", "row_no", "player", parse_money(F.col("value")).alias("value_num"))
    return ranking.best_per_group(df, "team", "value_num", "row_no", ["row_no", "player", "value_num"])


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each position within each team, most frequent first."""
    df = _values(spark, root).select("team", "position").filter(F.col("position").isNotNull() & (F.col("position") != "N/A"))
    return ranking.category_counts(df, "team", "position").select("team", "position", F.col("n").cast("long"), "rank")


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable split with exactly ceil(0.2 n) test rows."""
    df = regression.split_train_test(_values(spark, root).select("row_no"), "row_no", 0.2, 42)
    return df.select("row_no", "is_test")


def age_rule_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(row_no, actual, predicted): parsed value against the rule 1,000,000 × age years.

    A fixed rule stands in for a model so that the metric and chart jobs can
    be checked exactly.
    """
    df = _values(spark, root).select(
        "row_no",
        parse_money(F.col("value")).alias("actual"),
        (age_years_col(F.col("age")).cast("double") * F.lit(1_000_000.0)).alias("predicted"),
    )
    return df.filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared error and R² of the age rule against parsed values."""
    return regression.regression_metrics(age_rule_pairs(spark, root))


def actual_vs_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted values in millions with the actual range, for the age rule."""
    return regression.actual_vs_predicted(age_rule_pairs(spark, root), "row_no")


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valuation rows with a parsed target: age in years and the raw category texts."""
    df = _values(spark, root).select(
        "row_no",
        parse_money(F.col("value")).alias("actual"),
        age_years_col(F.col("age")).cast("double").alias("age"),
        "nation",
        "team",
        "position",
    )
    return df.filter(F.col("actual").isNotNull())


def fit_value_model(spark: SparkSession, root: str) -> regression.ForestFit:
    """The 100-tree forest on age, nation, team and position, a fifth held out."""
    return regression.fit_forest(model_rows(spark, root), "row_no", "actual", ["age"], ["nation", "team", "position"])


def value_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows with their actual and predicted market value."""
    fit = fit_value_model(spark, root)
    return fit.predictions.select("row_no", "actual", "predicted")


def value_model_report(spark: SparkSession, root: str) -> DataFrame:
    """One fitted value forest in five sections.

    ``prediction`` has actual and predicted values of the test rows and
    ``range`` the lowest and highest actual one, in millions; ``metric`` their
    mean squared error and R² in full units; ``importance`` the features by
    rank, and ``kind`` how many raw values are missing, numeric or text.
    """
    fit = fit_value_model(spark, root)
    predicted = cut_lineage(fit.predictions)
    metrics = regression.regression_metrics(predicted)
    pairs = regression.actual_vs_predicted(predicted, "row_no")
    ends = pairs.agg(F.min("actual_m").alias("lowest"), F.max("actual_m").alias("highest"))
    importance = regression.feature_importance(fit, ["age", "nation", "team", "position"])
    kinds = audit.value_kind_counts(_values(spark, root), "value")

    def section(df: DataFrame, name: str, item: str, **columns: str) -> DataFrame:
        return df.select(F.lit(name).alias("section"), F.col(item).cast("string").alias("item"), *(F.col(c).alias(n) for n, c in columns.items()))

    def turned(df: DataFrame, *names: str) -> DataFrame:
        return df.unpivot([], list(names), "item", "value")

    sections = [
        section(pairs, "prediction", "row_no", actual="actual_m", predicted="predicted_m"),
        section(turned(ends, "lowest", "highest"), "range", "item", value="value"),
        section(turned(metrics, "mse", "r2"), "metric", "item", value="value"),
        section(importance, "importance", "feature", value="importance", rank="rank"),
        section(kinds.withColumn("n", F.col("n").cast("double")), "kind", "kind", value="n"),
    ]
    return stacked(sections).select("section", "item", "actual", "predicted", "value", "rank")


def forest_predict(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the value forest on the held-out rows."""
    return fit_value_model(spark, root).predictions.select("row_no", "predicted")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The value forest's impurity importances, highest first."""
    return regression.feature_importance(fit_value_model(spark, root), ["age", "nation", "team", "position"])



# --- the same results restated in DuckDB SQL, for tests ---------------------------------

READ_PLAYER_VALUES_SQL = "SELECT row_no, " + ", ".join(
    f"CASE WHEN {c} IN ('N/A', 'N/a', '') THEN NULL ELSE {c} END AS {c}" for c in TEXT_COLUMNS
) + " FROM player_values"

AGE_YEARS_SQL = f"SELECT row_no, {Q.age('age')} AS age_years FROM player_values"

COERCE_NUMERIC_SQL = f"SELECT row_no, {Q.dec('age')} AS age_num, {Q.dec('value')} AS value_num FROM player_values"

COUNTRY_CODE_SQL = (
    "SELECT row_no, CASE WHEN nation IS NULL OR nation = 'N/A' OR regexp_replace(nation, '[^\\p{Lu}]', '', 'g') = '' "
    "THEN NULL ELSE regexp_replace(nation, '[^\\p{Lu}]', '', 'g') END AS code FROM player_values"
)

VALUE_KIND_COUNTS_SQL = f"""
WITH k AS (
  SELECT CASE WHEN value IS NULL OR value = 'N/A' THEN 'missing'
              WHEN regexp_full_match({Q.trim('value')}, '{Q.DECIMAL}') THEN 'numeric' ELSE 'text' END AS kind
  FROM player_values)
SELECT kinds.kind, CAST(count(k.kind) AS BIGINT) AS n
FROM (VALUES ('missing'), ('numeric'), ('text')) kinds(kind) LEFT JOIN k ON k.kind = kinds.kind
GROUP BY kinds.kind
"""

DROP_MISSING_SQL = f"""
SELECT row_no, {Q.money('value')} AS value_num FROM player_values
WHERE {Q.money('value')} IS NOT NULL AND player IS NOT NULL AND {Q.trim('player')} <> ''
"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_no) AS INTEGER) AS rank, row_no, value
FROM (SELECT row_no, value FROM player_values ORDER BY row_no LIMIT 10)
"""

LABEL_ENCODE_SQL = """
WITH l AS (SELECT row_no, CASE WHEN position IS NULL OR position = 'N/A' THEN 'nan' ELSE position END AS lab FROM player_values),
c AS (SELECT lab, CAST(row_number() OVER (ORDER BY lab) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT lab FROM l))
SELECT row_no, code AS position_code FROM l JOIN c USING (lab)
"""

ONE_HOT_SQL = """
WITH v AS (SELECT row_no, CASE WHEN position IS NULL OR position = 'N/A' THEN NULL ELSE position END AS p FROM player_values),
c AS (SELECT p AS category FROM (SELECT DISTINCT p FROM v WHERE p IS NOT NULL) ORDER BY p OFFSET 1)
SELECT row_no, category, coalesce(p = category, FALSE) AS flag FROM v, c
"""

IMPUTE_MEAN_SQL = f"""
WITH a AS (SELECT row_no, {Q.age('age')} AS y FROM player_values)
SELECT row_no, coalesce(CAST(y AS DOUBLE), (SELECT avg(y) FROM a)) AS age FROM a
"""

IMPUTE_MEDIAN_SQL = f"""
WITH a AS (SELECT row_no, {Q.money('value')} AS v FROM player_values)
SELECT row_no, coalesce(v, (SELECT median(v) FROM a)) AS value FROM a
"""

BEST_PER_GROUP_SQL = f"""
WITH a AS (SELECT team, row_no, player, {Q.money('value')} AS value_num FROM player_values)
SELECT team, row_no, player, value_num FROM (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY value_num DESC NULLS LAST, row_no) AS r FROM a)
WHERE r = 1
"""

CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT team, position, count(*) AS n FROM player_values
           WHERE position IS NOT NULL AND position <> 'N/A' GROUP BY team, position)
SELECT team, position, CAST(n AS BIGINT) AS n,
       CAST(row_number() OVER (PARTITION BY team ORDER BY n DESC, position) AS INTEGER) AS rank FROM c
"""

_AGE_RULE_PAIRS = f"""
pairs AS (SELECT row_no, {Q.money('value')} AS actual, CAST({Q.age('age')} AS DOUBLE) * 1000000.0 AS predicted
          FROM player_values WHERE {Q.money('value')} IS NOT NULL AND {Q.age('age')} IS NOT NULL)
"""

REGRESSION_METRICS_SQL = f"""
WITH {_AGE_RULE_PAIRS}
SELECT CAST(count(*) AS BIGINT) AS n, avg((actual - predicted) ^ 2) AS mse,
       CASE WHEN var_pop(actual) <> 0 THEN 1 - avg((actual - predicted) ^ 2) / var_pop(actual) END AS r2
FROM pairs
"""

ACTUAL_VS_PREDICTED_SQL = f"""
WITH {_AGE_RULE_PAIRS}
SELECT row_no, actual / 1000000.0 AS actual_m, predicted / 1000000.0 AS predicted_m,
       (SELECT min(actual) FROM pairs) / 1000000.0 AS lo, (SELECT max(actual) FROM pairs) / 1000000.0 AS hi
FROM pairs
"""
