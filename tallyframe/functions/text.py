"""Text cleaning expressions for names, countries and sentinels.

Java regular expressions treat ``\\w`` and ``\\s`` as ASCII unless the
``(?U)`` flag is set, so every pattern here spells out the Unicode classes it
means.  White space is Unicode white space (the no-break space included) plus
the four ASCII separator controls U+001C to U+001F, which Python also treats
as white space.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode white-space character, as a Java regex class.
WS = r"[\s\x{1c}-\x{1f}]"
# One character that is not white space.
NON_WS = r"[^\s\x{1c}-\x{1f}]"

# The same white space as single characters, for trimming without a regex:
# tab to carriage return, the four separators, space, next line, no-break
# space, ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value sentinels written by the crawler and by spreadsheet tools.
MISSING_TOKENS = ("N/A", "N/a", "")


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (a character-set trim, no regex)."""
    return F.btrim(c, F.lit(WS_CHARS))


def null_tokens(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null where the text is exactly one of ``tokens``; other text unchanged."""
    return F.when(~c.isin(*list(tokens)), c)


def clean_name(c: Column) -> Column:
    """Trim, then keep only Unicode letters, decimal digits, '_' and white space.

    Accents and inner spaces stay; hyphens and apostrophes go; null gives ''.
    """
    trimmed = trim_ws(c)
    return F.coalesce(F.regexp_replace(trimmed, r"(?U)[^\p{L}\p{Nd}_\s\x{1c}-\x{1f}]", ""), F.lit(""))


def first_token(c: Column, default: Column | str | None = None) -> Column:
    """First maximal run of non-white-space characters.

    A blank text gives ``default`` when one is given, else the text itself;
    null stays null.
    """
    token = F.regexp_extract(c, rf"(?U){NON_WS}+", 0)
    fallback = c if default is None else (F.lit(default) if isinstance(default, str) else default)
    return F.when(c.isNull(), F.lit(None).cast("string") if default is None else fallback).when(
        token == "", fallback
    ).otherwise(token)


def normalize_name(c: Column) -> Column:
    """Lower-case, turn each run of white space into one space, and trim.

    Accents and punctuation stay; null stays null; idempotent.
    """
    return F.btrim(F.regexp_replace(F.lower(c), rf"(?U){WS}+", " "), F.lit(" "))


def token_sort_key(c: Column) -> Column:
    """Normalised name with its space-separated tokens sorted by code point.

    UTF-8 byte order equals code-point order, so Spark's binary string sort
    gives the code-point order.
    """
    norm = normalize_name(c)
    return F.when(norm == "", norm).otherwise(F.array_join(F.array_sort(F.split(norm, " ")), " "))


def country_code(c: Column) -> Column:
    """Keep only upper-case letters: 'eng ENG' gives 'ENG', 'brBRA' gives 'BRA'.

    Null, the sentinel 'N/A' and text without upper-case letters give null.
    """
    code = F.regexp_replace(c, r"\P{Lu}", "")
    return F.when(c.isNull() | (c == "N/A") | (code == ""), F.lit(None).cast("string")).otherwise(code)
