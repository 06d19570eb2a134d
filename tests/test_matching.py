"""The blocked fuzzy join equals scoring every pair; exact lookups keep unmatched rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyframe.functions.similarity import key_lcs
from tallyframe.functions.text import token_sort_key
from tallyframe.operators import matching


def names(seed, n):
    rnd = random.Random(seed)
    syll = ["ka", "lo", "mé", "ri", "zho", "ta", "vla", "ou", "ni", "be"]
    out = []
    for _ in range(n):
        out.append(" ".join("".join(rnd.choice(syll) for _ in range(rnd.randint(1, 4))).title() for _ in range(rnd.randint(1, 3))))
    return out


def variants(base, seed):
    rnd = random.Random(seed)
    out = []
    for name in base:
        v = name
        r = rnd.random()
        if r < 0.3:
            v = " ".join(reversed(v.split()))
        elif r < 0.5:
            v = v[:-1]
        elif r < 0.6:
            v = v.upper() + "  "
        elif r < 0.7:
            v = v.replace("é", "e")
        elif r < 0.8:
            v = v[:2] + "x" + v[3:]
        out.append(v)
    return out


def brute_force_best_match(left: DataFrame, left_id: str, left_name: str, right: DataFrame, right_id: str, right_name: str, threshold: int = 90) -> DataFrame:
    """Scores every pair of a small input; the blocked join must agree with it."""
    lk = left.select(left_id, token_sort_key(F.col(left_name)).alias("_lkey"))
    rk = right.filter(F.col(right_name).isNotNull()).select(F.col(right_id).alias("_rid"), token_sort_key(F.col(right_name)).alias("_rkey"))
    pairs = lk.filter(F.col("_lkey").isNotNull()).join(rk, how="cross")
    total = F.length("_lkey") + F.length("_rkey")
    scored = pairs.withColumn("_lcs", key_lcs(F.col("_lkey"), F.col("_rkey"))).filter(total > 0)
    scored = scored.filter(F.lit(200) * F.col("_lcs") >= F.lit(threshold) * total).withColumn("score", F.lit(200.0) * F.col("_lcs") / total)
    best = scored.groupBy(left_id).agg(F.min_by(F.struct("_rid", "score"), F.struct(-F.col("score"), F.col("_rid"))).alias("_b"))
    out = lk.join(best, left_id, "left")
    return out.select(left_id, F.col("_b._rid").alias(right_id), F.col("_b.score").alias("score"))


def test_blocked_join_equals_brute_force(spark):
    base = names(5, 300)
    left = spark.createDataFrame([(i, n) for i, n in enumerate(base)] + [(900, None), (901, ""), (902, "  ")], "row_no long, player string")
    right_names = variants(base, 6) + names(7, 100)
    right = spark.createDataFrame([(i, n) for i, n in enumerate(right_names)] + [(2000, None), (2001, "")], "listing_id long, name string")
    fast = matching.fuzzy_best_match(left, "row_no", "player", right, "listing_id", "name", 90)
    slow = brute_force_best_match(left, "row_no", "player", right, "listing_id", "name", 90)
    a = sorted(map(tuple, fast.collect()), key=repr)
    b = sorted(map(tuple, slow.collect()), key=repr)
    assert a == b
    assert sum(1 for r in a if r[1] is not None) > 200


def test_threshold_boundary_and_ties(spark):
    left = spark.createDataFrame([(1, "Tomás Vera"), (2, "João Sá"), (3, "Ana Lopez")], "row_no long, player string")
    right = spark.createDataFrame([(10, "tomas vera"), (11, "joao sa"), (12, "lopez ana"), (9, "LOPEZ  ANA")], "listing_id long, name string")
    out = {r.row_no: (r.listing_id, r.score) for r in matching.fuzzy_best_match(left, "row_no", "player", right, "listing_id", "name").collect()}
    assert out[1] == (10, 90.0)
    assert out[2] == (None, None)
    assert out[3] == (9, 100.0)


def test_lookup_value_keeps_unmatched(spark):
    left = spark.createDataFrame([(1, "Ana  Lopez"), (2, "Nobody")], "row_no long, player string")
    right = spark.createDataFrame([(5, "ana lopez", None), (3, "ANA LOPEZ", "€1M")], "listing_id long, name string, value string")
    out = {r.row_no: (r.listing_id, r.value) for r in matching.lookup_value(left, "row_no", "player", right, "listing_id", "name", "value").collect()}
    assert out == {1: (3, "€1M"), 2: (None, None)}


def test_a_very_common_first_name_is_split_and_still_matched(spark):
    rnd = random.Random(12)
    full = ["Maximilian " + "".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(4, 7))) for _ in range(460)]
    right_names = full[:400]
    left_names = variants(right_names[:150], 13) + full[400:]
    left = spark.createDataFrame(list(enumerate(left_names)), "row_no long, player string")
    right = spark.createDataFrame(list(enumerate(right_names)), "listing_id long, name string")
    args = (left, "row_no", "player", right, "listing_id", "name", 90)
    found = sorted(matching.fuzzy_best_match(*args, keys_per_part=50).collect())
    assert found == sorted(brute_force_best_match(*args).collect())
    assert sum(r.listing_id is not None for r in found) > 100


def test_letter_bits_never_exceed_the_edits(spark):
    pairs = list(zip(names(21, 300), variants(names(21, 300), 22))) + [("", "aa"), ("aaa", "a"), ("ab", "ba")]
    df = matching.letter_bits(matching.letter_bits(spark.createDataFrame(pairs, "a string, b string"), "a", "x"), "b", "y")
    apart = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    edits = F.length("a") + F.length("b") - 2 * key_lcs(F.col("a"), F.col("b"))
    assert df.where(apart > edits).count() == 0


def test_probes_are_few_and_never_broadcast(spark):
    left = spark.createDataFrame([(i, n) for i, n in enumerate(names(31, 200))], "row_no long, player string")
    keys = left.select(token_sort_key(F.col("player")).alias("k"), F.length("player").alias("n")).where("n BETWEEN 15 AND 25").distinct()
    assert matching.left_probes(keys, "k", 90).count() < 100 * keys.count()
    out = matching.fuzzy_best_match(left, "row_no", "player", left.toDF("listing_id", "name"), "listing_id", "name")
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "segment" in line and "part" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
