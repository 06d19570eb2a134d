"""Reports that combine several results, and jobs that write files, on the small stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from tallyframe.operators.ordering import stacked
from tallyframe.plans import  season, valuation


def by_section(df, column="section"):
    out = {}
    for row in df.collect():
        out.setdefault(row[column], []).append(row)
    return out


def test_segment_report_describes_every_cluster(spark, sf0001):
    found = by_section(season.segment_players_report(spark, sf0001))
    stats = {(r.competition_id, r.season, r.player_id): r.stats for r in season.season_table(spark, sf0001).collect()}
    members = {}
    for r in found["player"]:
        members.setdefault((r.competition_id, r.season, r.cluster), []).append(r.item)
    assert len(found["player"]) == len(stats)
    assert len(found["cluster"]) == len(members)
    for r in found["cluster"]:
        own = sorted(members[r.competition_id, r.season, r.cluster])
        own_stats = {p: stats[r.competition_id, r.season, p] for p in own}
        assert (r.size, r.first_members) == (len(own), own[:3])
        goals = {p: s.get("stats:Gls") for p, s in own_stats.items()}
        assert r.top_scorer == min(own, key=lambda p: (goals[p] is None, -(goals[p] or 0), p))
        for name, mean in r.profile.items():
            values = [s[name] for s in own_stats.values() if s.get(name) is not None]
            assert mean == (pytest.approx(sum(values) / len(values)) if values else None)
    for r in found.get("sweep", []):
        assert r.silhouette is not None and r.k >= 2


def test_value_report_describes_one_fit(spark, sf001):
    found = by_section(valuation.value_model_report(spark, sf001))
    pairs = [(r.actual, r.predicted) for r in found["prediction"]]
    values = {(r.section, r.item): r.value for rows in found.values() for r in rows}
    mse = sum((a - p) ** 2 for a, p in pairs) / len(pairs) * 1e12
    assert values["metric", "mse"] == pytest.approx(mse)
    assert (values["range", "lowest"], values["range", "highest"]) == (min(a for a, _ in pairs), max(a for a, _ in pairs))
    assert sum(r.value for r in found["importance"]) == pytest.approx(1)
    ranked = sorted(found["importance"], key=lambda r: r["rank"])
    assert [r.value for r in ranked] == sorted((r.value for r in ranked), reverse=True)
    assert sum(r.value for r in found["kind"]) == valuation.read_player_values(spark, sf001).count()


def test_written_tables_come_back(spark, sf0001, tmp_path):
    table = season.season_table_to_parquet(spark, sf0001, str(tmp_path / "season"))
    assert table.count() == season.season_table(spark, sf0001).count()
    assert any(p.name.startswith("season=") for p in (tmp_path / "season").glob("competition_id=*/*"))
    lines = [r[0] for r in season.write_season_csv(spark, sf0001, str(tmp_path / "csv")).collect()]
    heads = [line for line in lines if "Player_ID" in line]
    files = [p for p in Path(tmp_path / "csv").glob("part-*") if p.stat().st_size]
    assert heads and len(heads) == len(files) and len(lines) - len(heads) == table.count()
    assert all(p.read_bytes().startswith(b"\xef\xbb\xbf") for p in files)


def test_sections_fill_missing_columns_with_null(spark):
    a, b = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([("z",)], "y string")
    assert sorted(map(tuple, stacked([a, b]).collect()), key=str) == [(1, None), (None, "z")]
