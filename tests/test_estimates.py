"""Value estimates: better than the mean, never learned from the player's own rows, repeatable."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyframe.operators.estimates import deal_folds, estimate_amounts, estimate_error

SCHEMA = "season int, player_id string, worth double, age double, team string"


def rows(seed, players=400):
    rnd = random.Random(seed)
    out = []
    for k in range(players):
        team, age = rnd.choice("ABCD"), rnd.randrange(18, 36)
        worth = 2.0 ** (ord(team) - 60 + age / 9 + rnd.random())
        for season in range(rnd.randrange(1, 4)):
            known = rnd.random() < 0.8
            out.append((season, f"p{k}", worth if known else rnd.choice([None, 0.0, -1.0]), rnd.choice([float(age), float(age), None]), team))
    return out


def estimate(df):
    return estimate_amounts(df, ["season", "player_id"], "player_id", "worth", ["age"], ["team"], trees=20, min_leaf=5)


def test_every_row_gets_a_better_estimate_than_the_mean(spark):
    df = spark.createDataFrame(rows(1), SCHEMA)
    found = estimate(df)
    assert found.where("estimate > 0").count() == df.count()
    error = estimate_error(df.join(found, ["season", "player_id"]), "worth").first()
    assert error.squared_error < 0.5 * error.constant_error
    assert sorted(found.collect()) == sorted(estimate(df).collect())


def test_a_players_own_value_does_not_change_their_estimate(spark):
    given = rows(2, 60)
    changed = [(s, p, w * 1e6 if p == "p7" and w else w, a, t) for s, p, w, a, t in given]
    first, second = (
        {tuple(r[:2]): r.estimate for r in estimate(spark.createDataFrame(x, SCHEMA)).where("player_id = 'p7'").collect()} for x in (given, changed)
    )
    assert first and first == second


def test_few_known_players(spark):
    two = [(1, "a", 5.0, None, None), (2, "a", 7.0, 1.0, "x"), (1, "b", 9.0, 2.0, "x"), (1, "c", None, 2.0, None)]
    df = spark.createDataFrame(two, SCHEMA)
    assert deal_folds(df, "player_id", "worth", 5).where("worth > 0").select("player_id", "_fold").distinct().count() == 2
    assert estimate(df).where("estimate > 0").count() == 4
    only = estimate(df.withColumn("worth", F.when(F.col("player_id") == "b", 1.0)))
    assert (only.count(), only.where("estimate IS NOT NULL").count()) == (4, 0)
