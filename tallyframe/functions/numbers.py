"""Number parsing for raw cell text: counts, ages, decimals and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.text import trim_ws

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  No infinity, NaN, grouping or units.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# What most cells hold; such text needs no cleaning and no check of its range.
_SHORT_NUMBER = r"^[0-9]{1,15}([.][0-9]{1,15})?$"

_DOUBLE_MAX = 1.7976931348623157e308


def parse_decimal(c: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal, else null."""
    t = trim_ws(c)
    value = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL) & value.between(-_DOUBLE_MAX, _DOUBLE_MAX), value)


def parse_grouped_number(c: Column, default: float | None = None) -> Column:
    """A number written with thousands commas ('2,238'); failures give ``default``."""
    value = F.when(c.rlike(_SHORT_NUMBER), c.try_cast("double")).otherwise(parse_decimal(F.translate(c, ",", "")))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def parse_integer(c: Column, default: int | None = None) -> Column:
    """A comma-grouped count truncated to a whole number; failures give ``default``."""
    value = parse_grouped_number(c).try_cast("long")
    return value if default is None else F.coalesce(value, F.lit(int(default)).cast("long"))


def age_years(c: Column) -> Column:
    """Whole years of a raw age: '27-045', '27' and '27.0' give 27; junk gives null."""
    return parse_decimal(F.substring_index(c, "-", 1)).try_cast("int")


def parse_money(c: Column) -> Column:
    """Market value text to a number.

    '€' and '£' are dropped with no conversion.  An upper-case 'M' anywhere
    means millions, else an upper-case 'K' means thousands; the rest must be a
    plain decimal within the range of a double.  '€12.5M' gives 12500000; '€5m', '$5M', '1,200' and 'N/A'
    give null.
    """
    bare = F.translate(c, "€£", "")
    has_m = F.instr(bare, "M") > 0
    has_k = F.instr(bare, "K") > 0
    value = (
        F.when(has_m, parse_decimal(F.translate(bare, "M", "")) * F.lit(1_000_000.0))
        .when(has_k, parse_decimal(F.translate(bare, "K", "")) * F.lit(1_000.0))
        .otherwise(parse_decimal(bare))
    )
    return F.when(value.between(-_DOUBLE_MAX, _DOUBLE_MAX), value)


def sum_features(*cols: Column) -> Column:
    """Derived feature as the sum of others (goals plus assists); null if any is null."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total
