"""Token-sort similarity of names on a 0 to 100 scale.

The score sorts each side's tokens, joins them with single spaces and
compares the results by their longest common subsequence (LCS):
``200 × LCS / (len a + len b)``, which counts insertions and deletions only.
Sorting and normalising run as Spark expressions; only the LCS length runs
in a vectorised (Arrow batch) UDF, using the bit-parallel LCS recurrence so
each pair costs one big-integer step per character.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType

from tallyframe.functions.text import token_sort_key


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings (code points).

    Bit-parallel form: bit i of ``v`` is cleared once position i of ``a``
    is used; each character of ``b`` updates all positions at once.
    """
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio_of_keys(a: str | None, b: str | None) -> float | None:
    """Score of two already token-sorted keys; 0 when both are empty."""
    if a is None or b is None:
        return None
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a, b) / total


@pandas_udf(DoubleType())
def key_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised score of token-sorted key pairs."""
    return pd.Series([ratio_of_keys(x, y) for x, y in zip(a.tolist(), b.tolist())], dtype="float64")


@pandas_udf(IntegerType())
def key_lcs(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised LCS length of key pairs."""
    return pd.Series([lcs_length(x or "", y or "") for x, y in zip(a.tolist(), b.tolist())], dtype="int32")


def token_sort_ratio(a: Column, b: Column) -> Column:
    """Token-sort similarity of two raw names; case and extra white space never matter.

    Call ``tallyframe.session.ship_package`` once per application before
    evaluating it on a cluster whose workers lack the package.
    """
    return key_ratio(token_sort_key(a), token_sort_key(b))
