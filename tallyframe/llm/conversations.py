"""Repairs conversations by the cheapest edits that put their turns in order.

A conversation is in order when an optional system turn is followed by pairs
of user and assistant turns, and no turn is blank, repeated or cut off.  The
edits are found by iterative-deepening A*: a depth-first search tries edits in
alphabetical order under a cost bound that rises to the least cost not yet
ruled out.  States that failed are remembered with the cost they need at
least, across bounds.  So the first path that ends in order is the cheapest,
and of equally cheap ones the first in alphabetical order.

The search sees only each turn's role initial and fault, one letter a turn.
Conversations with equal letters are searched once per worker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.session import ship_package

DELETE, INSERT, KEEP, RENAME = "DIKR"
DELETE_COST, INSERT_COST, RENAME_COST, CUT_OFF_COST = 2, 5, 1, 5
ROLES = {"u": "user", "a": "assistant"}

_SPACES = " \t\n\v\f\r"
_MUST_GO = "-"
#: Roles that may follow nothing, a system turn, a user turn and an assistant turn.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}

TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _edits(letters: str, at: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """Possible edits in alphabetical order: edit, cost, next turn, role initial it leaves last."""
    needed = _FOLLOWS[last][-1]
    if at < len(letters):
        yield DELETE, DELETE_COST, at + 1, last
    yield INSERT, INSERT_COST, at, needed
    if at < len(letters) and letters[at] != _MUST_GO:
        extra, initial = CUT_OFF_COST * letters[at].isupper(), letters[at].lower()
        if initial in _FOLLOWS[last]:
            yield KEEP, extra, at + 1, initial
        yield RENAME, RENAME_COST + extra, at + 1, needed


@lru_cache(maxsize=100_000)
def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and edits for turns given as letters.

    A letter is the role's initial, ``x`` for other roles, a capital if the
    turn is cut off; ``-`` is a turn that must go.
    """
    least = [0] * (len(letters) + 1)
    for at in reversed(range(len(letters))):
        flawed = letters[at] == _MUST_GO or letters[at].isupper()
        least[at] = least[at + 1] + flawed * min(DELETE_COST, CUT_OFF_COST)
    failed: dict[tuple[int, str], int] = {}  # states with the cost they are known to need
    while True:
        bound = failed.get((0, ""), least[0])
        path: list[str] = []
        # One entry per edit taken: turn, last role, cost left, edits not tried yet, cost of the edit, cost needed.
        open_ = [[0, "", bound, _edits(letters, 0, ""), 0, math.inf]]
        while open_:
            at, last, left, untried, spent, _ = now = open_[-1]
            if at == len(letters) and last in ("", "a"):
                return bound, "".join(path)
            for edit, cost, then, role in untried:
                needs = failed.get((then, role), least[then])
                if needs <= left - cost:
                    path.append(edit)
                    open_.append([then, role, left - cost, _edits(letters, then, role), cost, math.inf])
                    break
                now[5] = min(now[5], cost + needs)
            else:
                failed[at, last] = now[5]
                open_.pop()
                if open_:
                    path.pop()
                    open_[-1][5] = min(open_[-1][5], spent + now[5])


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns (role, text) after ``edits``."""
    out, rest, last = [], iter(turns), ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        last = role[:1] if edit == KEEP else _FOLLOWS[last][-1]
        out.append((role if edit == KEEP else ROLES[last], text))
    return out


def examine(turns: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """One letter per turn for ``cheapest_edits``, and how many turns have which fault first."""
    letters, seen = [], set()
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    for role, text in turns:
        said = text.rstrip(_SPACES)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if fault:
            found[fault] += 1
            letter = letter.upper() if fault == "truncated" else _MUST_GO
        letters.append(letter)
    initials = [role[:1] for role, _ in turns]
    found["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return "".join(letters), found


def repair_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: what was wrong, the cheapest edits and the repaired turns.

    Turns are taken by number, those without one first, equal ones by role and
    text.  The columns are the conversation's id, ``gaps`` (numbers missing
    between the first and the last), how many turns are ``blank``,
    ``duplicate`` (role and text seen before) and ``truncated`` (no ``.``,
    ``!`` or ``?`` at the end), each turn counted by its first fault;
    ``illegal`` neighbours; ``cost`` and ``audit``, the initials of the edits
    Delete, Insert, Keep and Rename; and ``turns``, the repaired ones.

    Null roles and texts count as one space.  A null id is a conversation of
    its own.  No rows give no conversations; other columns are not read.  A
    conversation is handled by one task, which holds its texts.
    """
    ship_package(df.sparkSession)
    own = F.struct(F.col(f"`{turn}`").cast("long").alias("turn"), *(F.coalesce(f"`{c}`", F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).alias("gaps")
    grouped = df.groupBy(F.col(f"`{conversation}`").alias("id")).agg(F.array_sort(F.collect_list(own)).alias("turns"))
    grouped = grouped.select("id", gaps, "turns")
    id_type = df.schema[conversation].dataType
    schema = T.StructType(
        [T.StructField(conversation, id_type), *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("audit", T.StringType()), T.StructField("turns", TURNS)]
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows = []
                for given in part.column(2).to_pylist():
                    turns = [(t["role"], t["text"]) for t in given]
                    letters, found = examine(turns)
                    cost, audit = cheapest_edits(letters)
                    repaired = [{"role": r, "text": x} for r, x in apply_edits(turns, audit)]
                    rows.append({**found, "cost": cost, "audit": audit, "turns": repaired})
                columns = [pa.array([r[f] for r in rows], pa.int64()) for f in COUNTS[1:]]
                columns.append(pa.array([r["audit"] for r in rows], pa.string()))
                pair = pa.struct([("role", pa.string()), ("text", pa.string())])
                columns.append(pa.array([r["turns"] for r in rows], pa.list_(pair)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names=schema.names)

    return grouped.mapInArrow(repair, schema)
