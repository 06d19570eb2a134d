"""Input that must not lose rows or stop a job: deep markup, oversized numbers, rows without a vector."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.numbers import age_years, parse_grouped_number, parse_integer, parse_money
from tallyframe.operators import regression
from tallyframe.plans import valuation
from tallyframe.session import checkpoint_dir

PAGE = "page_id long, competition_id int, source string, http_status int, html string"
TABLE = '<table id="stats_misc_9"><tr><th>A</th></tr><tr><td>x</td><td>y</td></tr></table>'


def test_a_cluster_needs_a_shared_checkpoint_folder():
    unset = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(unset)


@pytest.mark.parametrize(
    "parse, text, expected",
    [
        (age_years, "99999999999", None),
        (age_years, "27-045", 27),
        (parse_integer, "1e30", None),
        (parse_integer, "2,238", 2238),
        (parse_money, "1e305M", None),
        (parse_money, "€12.5M", 12_500_000.0),
        (parse_grouped_number, "1,5", 15.0),
    ],
)
def test_numbers_out_of_range_are_null(spark, parse, text, expected):
    assert spark.range(1).select(parse(F.lit(text)).alias("v")).first().v == expected


def test_value_model_beats_the_training_mean(spark, sf001):
    fit = valuation.fit_value_model(spark, sf001)
    mean = fit.train.agg(F.avg("actual")).first()[0]
    errors = fit.predictions.agg(F.avg((F.col("actual") - F.col("predicted")) ** 2), F.avg((F.col("actual") - mean) ** 2)).first()
    assert errors[0] < errors[1]
    assert regression.feature_importance(fit).count() == 4
