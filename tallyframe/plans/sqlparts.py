"""DuckDB SQL fragments that restate the column rules of the jobs.

Each job module keeps, beside its code, a SQL statement computing the same
result over the stored tables (registered as views under their names).  The
tests run both and compare; the SQL is a second, independent statement of
the rules, not the way the jobs run.  DuckDB's regular expressions are RE2,
whose classes are ASCII, so white space is spelled out in full.
"""

from __future__ import annotations

# Unicode white space plus the ASCII separator controls U+001C..U+001F.
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
NON_WS = r"[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DECIMAL = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def dec(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def grouped(x: str) -> str:
    return dec(f"replace({x}, ',', '')")


def whole(x: str) -> str:
    return f"CAST(trunc({grouped(x)}) AS BIGINT)"


def money(x: str) -> str:
    b = f"replace(replace({x}, '€', ''), '£', '')"
    return (
        f"(CASE WHEN strpos({b}, 'M') > 0 THEN {dec(f"replace({b}, 'M', '')")} * 1000000.0 "
        f"WHEN strpos({b}, 'K') > 0 THEN {dec(f"replace({b}, 'K', '')")} * 1000.0 "
        f"ELSE {dec(b)} END)"
    )


def age(x: str) -> str:
    return f"CAST(trunc({dec(f"split_part({x}, '-', 1)")}) AS INTEGER)"


def norm(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), '{WS}+', ' ', 'g'))"


def cell(h: str, k: int = 1) -> str:
    if k == 1:
        return f"cells[list_position(headers, '{h}')]"
    pos = (
        f"list_filter(list_transform(generate_series(1, len(headers)), lambda i: CASE WHEN headers[i] = '{h}' THEN i END), "
        f"lambda p: p IS NOT NULL)[{k}]"
    )
    return f"cells[{pos}]"


PLAYER_ID = r"nullif(regexp_extract(href, '/players/(\w+)/', 1), '')"
LINKED = r"regexp_matches(coalesce(href, ''), '/players/\w+/')"
FULL = "len(cells) = len(headers)"


def lines(where: str = "TRUE") -> str:
    """Distinct stat lines passing ``where`` (copies share their line id)."""
    return f"(SELECT DISTINCT ON (line_id) * FROM stat_lines WHERE {where})"


def data_lines(source: str | None = "stats") -> str:
    cond = f"{FULL} AND {LINKED}" + (f" AND source = '{source}'" if source else "")
    return f"(SELECT *, {PLAYER_ID} AS player_id FROM {lines(cond)})"
