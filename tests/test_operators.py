"""Roll-ups, ranks and features on rows the tests build, with a regression test per fixed defect."""

from __future__ import annotations

import random
import re

import numpy as np

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators import features, lines, ordering, regression, rollup

LINE_SCHEMA = (
    "line_id bigint, competition_id int, season string, source string, row_ord int, href string, "
    "headers array<string>, cells array<string>"
)
STATS_HEADERS = ["Rk", "Player", "Nation", "Pos", "Squad", "Age", "Min", "Gls", "Gls", "xG", "xG", "Save%"]


def stats_line(line_id, pid, squad, minutes, rate, source="stats", row_ord=0, nation="eng ENG", copies=1):
    cells = [str(line_id), f"Player {pid}", nation, "MF", squad, "27-045", minutes, "1", rate, "0.5", "0.1", "N/a"]
    row = (line_id, 9, "2020-2021", source, row_ord, f"/en/players/{pid}/Player-{pid}", STATS_HEADERS, cells)
    return [row] * copies


def test_cell_by_occurrence(spark):
    df = spark.createDataFrame(stats_line(1, "a1", "Reds", "50", "1.8"), LINE_SCHEMA)
    r = df.select(lines.cell("Gls").alias("g1"), lines.cell("Gls", 2).alias("g2"), lines.cell("Nope").alias("n")).first()
    assert (r.g1, r.g2, r.n) == ("1", "1.8", None)


def test_number_headers(spark):
    df = spark.createDataFrame([(1, ["Gls", "Ast", "Gls", "Gls", "", ""])], "line_id bigint, headers array<string>")
    assert df.select(lines.numbered_headers("headers")).first()[0] == ["Gls", "Ast", "Gls_2", "Gls_3", "", "_2"]


def test_short_and_other_numbers_are_read_alike(spark):
    texts = ["12", "0.34", "007", "1,234.5", " 8 ", "-3", "5.", ".5", "1e3", "1" * 16, "1" * 400, "12d", "NaN", "", "12\n", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    found = [r[0] for r in df.select(rollup.number(F.col("t"))).collect()]
    assert found == [12, 0.34, 7, 1234.5, 8, -3, 5, 0.5, 1000, float("1" * 16), None, None, None, None, 12, None]


def test_consolidate_sums_and_unweighted_means_with_teams_in_order(spark):
    rows = stats_line(1, "a1", "Reds", "50", "1.8", row_ord=0) + stats_line(2, "a1", "Blues", "45", "0", row_ord=1)
    rows += stats_line(3, "a1", "Reds", "5", "N/a", row_ord=2)
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    season = rollup.season_table(df, 90).first()
    assert season.teams == "Reds, Blues"
    assert season.minutes == 100
    assert season.stats["stats:Gls#2"] == 1.8  # summed: the rule keys on the header name
    assert season.stats["stats:Save%"] is None  # a mean over no readable value is null
    assert season.stats["stats:Min"] == 100.0


def test_copies_count_once_and_sources_roll_up_before_combining(spark):
    rows = stats_line(1, "a1", "Reds", "30", "1", copies=2) + stats_line(2, "a1", "Reds", "30", "1", source="keepers")
    rows += stats_line(3, "a1", "Reds", "30", "1", source="keepers", row_ord=1)
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    assert rollup.season_table(df, 0).first().minutes == 30
    # Two 30-minute stints in another source never multiply the general minutes.
    assert rollup.season_table(df, 90).count() == 0


def test_first_non_null_takes_each_field_independently(spark):
    rows = stats_line(1, "a1", "Reds", "50", "1", nation="", row_ord=0) + stats_line(2, "a1", "Reds", "50", "1", nation="brBRA", row_ord=1)
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    r = rollup.season_table(df, 0).first()
    assert r.nation == "BRA"


def test_merge_first_source_takes_whole_column_not_per_row(spark):
    headers = ["Player", "Int"]

    def line(i, source, name, value):
        return (i, 1, "s", source, i, None, headers, [name, value])

    rows = [line(1, "stats", "A", "x"), line(2, "stats", "B", "x"), line(3, "defense", "A", "1"), line(4, "misc", "A", "7"), line(5, "misc", "B", "8")]
    df = spark.createDataFrame(rows, LINE_SCHEMA)
    out = {r.name: (r.int_value, r.int_source) for r in rollup.merge_first_source(df, ("Int", 1), ("defense", "misc")).collect()}
    assert out == {"A": (1.0, "defense"), "B": (None, "defense")}


def test_ordinal_within_equals_row_number(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(data, "g string, v int, id int").repartition(7)
    got = ordering.ordinal_within(df, ["g"], ["v", "id"], "pos").select("id", "pos")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")).alias("pos"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    whole = ordering.ordinal_within(df, [], ["v", "id"], "pos").select("id", "pos")
    want = df.select("id", F.row_number().over(Window.orderBy("v", "id")).alias("pos"))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, want.collect()))


def test_impute_median_and_standardize(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "k int, v double")
    out = dict(features.impute_median(df, "v", "f", "k").select("k", "f").collect())
    assert out[5] == 2.5
    arr = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "k int, a array<double>")
    z = dict(features.standardize_arrays(arr, "a", "z").select("k", "z").collect())
    assert [round(z[k][0], 6) for k in (1, 2, 3)] == [-1.224745, 0.0, 1.224745]
    assert [z[k][1] for k in (1, 2, 3)] == [0.0, 0.0, 0.0]


def test_label_codes_put_missing_after_upper_case(spark):
    df = spark.createDataFrame([(1, "MF"), (2, "DF"), (3, None), (4, "FW")], "k int, p string")
    out = dict(features.category_codes(df, "p", "c").select("k", "c").collect())
    assert out == {1: 2, 2: 0, 3: 3, 4: 1}


def test_split_is_exact_and_repeatable(spark):
    df = spark.range(11).withColumnRenamed("id", "row_no")
    a = regression.split_train_test(df, "row_no")
    b = regression.split_train_test(df.repartition(5), "row_no")
    assert a.filter("is_test").count() == 3
    assert sorted(a.collect()) == sorted(b.collect())


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "actual double, predicted double")
    r = regression.regression_metrics(df).first()
    assert r.n == 3 and abs(r.mse - 1 / 3) < 1e-12 and abs(r.r2 - 0.5) < 1e-12


def test_forest_beats_the_mean_on_a_planted_signal(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        age = rnd.randint(18, 38)
        team = rnd.choice(["A", "B", "C"])
        rows.append((i, age * 1e6 + (5e6 if team == "A" else 0) + rnd.gauss(0, 1e5), float(age), "x", team, "MF"))
    df = spark.createDataFrame(rows, "row_no long, actual double, age double, nation string, team string, position string")
    fit = regression.fit_forest(df, "row_no", "actual", ["age"], ["nation", "team", "position"], num_trees=20)
    r2 = regression.regression_metrics(fit.predictions).first().r2
    assert r2 > 0.5
    imp = regression.feature_importance(fit, ["age", "nation", "team", "position"]).orderBy("rank").first()
    assert imp.feature == "age"


def test_exact_median_matches_numpy_with_a_hot_value(spark):
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 300, 301):
        # A third of the values repeat one number; some rows are missing.
        values = [7.0 if i % 3 == 0 else float(rng.integers(-50, 50)) for i in range(n)]
        rows = [(i, v) for i, v in enumerate(values)] + [(n + 1, None), (n + 2, None)]
        df = spark.createDataFrame(rows, "k long, v double").repartition(4)
        got = features.exact_median(df, "v", "k").first()["_median"]
        assert got == float(np.median(values))
    empty = spark.createDataFrame([(1, None)], "k long, v double")
    assert features.exact_median(empty, "v", "k").first()["_median"] is None


def test_season_players_equal_the_season_table_identity(spark, data_root):
    import os

    from tallyframe.sources.tables import read_table

    cols = ["competition_id", "season", "player_id", "player", "nation", "position", "age", "minutes"]
    for folder in ("sf0.01", "odd"):
        raw = read_table(spark, os.path.join(data_root, folder), "stat_lines")
        want = rollup.season_table(raw, 90).select(*cols)
        got = rollup.season_players(raw, 90)
        assert got.columns == cols
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def _attach_by_position_brute(rows):
    """Plain Python: per table, the n-th named full row gets the n-th linked id."""
    import re

    seen, tables = set(), {}
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        tables.setdefault((r[1], r[2], r[3]), []).append(r)
    out = set()
    for lines_of in tables.values():
        lines_of.sort(key=lambda r: (r[4], r[0]))
        named = []
        for r in lines_of:
            headers, cells = r[6], r[7]
            if len(headers) != len(cells) or "Player" not in headers:
                continue
            name = cells[headers.index("Player")]
            name = name.strip() if name is not None else None
            if name not in (None, "", "Player"):
                named.append(r[0])
        ids = []
        for r in lines_of:
            m = re.search(r"/players/(\w+)/", r[5] or "")
            if m and m.group(1):
                ids.append(m.group(1))
        if len(named) == len(ids):
            out.update(zip(named, ids))
    return out


def test_spread_only_splits_narrow_inputs(spark, tmp_path):
    from tallyframe.session import spread

    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "pages")
    spark.range(40).withColumnRenamed("id", "page_id").coalesce(1).write.parquet(path)
    narrow = spark.read.parquet(path)
    assert narrow.rdd.getNumPartitions() < cores
    spread_out = spread(narrow, "page_id")
    assert spread_out.rdd.getNumPartitions() == cores
    assert sorted(r.page_id for r in spread_out.collect()) == list(range(40))
    wide = spark.range(0, 40, numPartitions=cores * 2)
    assert spread(wide, "id") is wide


def test_season_table_shuffles_raw_lines_once_and_nothing_else(spark, tmp_path):
    path = str(tmp_path / "lines")
    rows = [r for i in range(60) for r in stats_line(i, f"p{i % 20}", "Reds", "500", "0.5", source=("stats", "misc")[i % 2], copies=2)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(path)
    table = rollup.season_table(spark.read.parquet(path))
    assert len(table.collect()) == 10
    plan = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = set(re.findall(r"Exchange (hashpartitioning.*)", plan))
    assert len(shuffles) == 1 and "REPARTITION_BY_COL" in shuffles.pop()
