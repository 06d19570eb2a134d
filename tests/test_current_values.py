"""The stream of current values equals the stored table's, with late and repeated listings and a restart."""

from __future__ import annotations

import datetime as dt
import random

from tallyframe.streaming.current_values import LISTING_SCHEMA, current_values
from tallyframe.streaming.updates import current_state, start_updates


def listings():
    rnd = random.Random(4)
    day = dt.datetime(2024, 1, 1)
    rows = []
    for k in range(400):
        name = rnd.choice(["Ann Lee", " ann  LEE", "Bo", "Cé", "", None, "Dee"])
        value = rnd.choice(["€1M", "£900K", "€2.5M", "N/A", "€5m", None, f"€{k}K"])
        rows.append((k, name, value, rnd.choice(["X", "Y", None]), day + dt.timedelta(days=k // 4)))
    # Some arrive up to 50 days late, some twice.
    late = sorted(rows, key=lambda r: r[4] + dt.timedelta(days=50 * (rnd.random() < 0.2) * rnd.random()))
    return rows, [x for r in late for x in ([r, r] if r[0] % 9 == 0 else [r])]


def plain(rows):
    out = {}
    for listing_id, name, value, club, at in sorted(rows, key=lambda r: (r[4], r[0])):
        text = (value or "").replace("€", "").replace("£", "")
        unit = {"M": 1e6, "K": 1e3}.get(text[-1:])
        key = " ".join((name or "").lower().split())
        if key and unit:
            amount = float(text[:-1]) * unit
            old = out.get(key, (0, 0, 0, 0, 0.0, 0))
            out[key] = (listing_id, at, club, amount, max(old[4], amount), old[5] + 1)
    return out


def test_stream_with_restart_equals_a_plain_pass(spark, tmp_path):
    rows, arriving = listings()
    for part in range(6):
        own = arriving[part * len(arriving) // 6 : (part + 1) * len(arriving) // 6]
        spark.createDataFrame(own, LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        if part % 3 == 2:  # stops and starts again from its checkpoint
            args = (spark, str(tmp_path / "in"), LISTING_SCHEMA, current_values, str(tmp_path / "out"), str(tmp_path / "state"))
            start_updates(*args).awaitTermination()
    found = {r[0]: tuple(r[1:]) for r in current_state(spark, str(tmp_path / "out"), ["name"]).collect()}
    assert found == plain(rows)
    assert {r[0]: tuple(r[1:]) for r in current_values(spark.createDataFrame(arriving, LISTING_SCHEMA)).collect()} == plain(rows)
