"""Order-free comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def diff(spark_df, root: str, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    cols, expected = duckdb_rows(root, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if got == want:
        return None
    gs, ws = set(got), set(want)
    return (
        f"rows spark={len(got)} sql={len(want)}; only spark: {sorted(gs - ws, key=repr)[:limit]}; "
        f"only sql: {sorted(ws - gs, key=repr)[:limit]}"
    )
