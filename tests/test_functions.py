"""Column functions on small hand-made cases, including odd and missing values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import numbers, text
from tallyframe.functions.similarity import lcs_length, ratio_of_keys


def col_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_clean_name(spark):
    assert col_values(spark, [" Zoë O'Neil-Łoś ", None, " Ana  Li "], text.clean_name) == [
        "Zoë ONeilŁoś",
        "",
        "Ana  Li",
    ]


def test_country_code(spark):
    assert col_values(spark, ["eng ENG", "brBRA", "abc", None, "N/A"], text.country_code) == ["ENG", "BRA", None, None, None]


def test_age_years(spark):
    assert col_values(spark, ["27-045", "27", "27.0", "N/a", None, " 31-002 "], numbers.age_years) == [27, 27, 27, None, None, 31]


def test_grouped_number_with_default(spark):
    def fn(c):
        return numbers.parse_grouped_number(c, default=0.0)

    assert col_values(spark, ["1,234", "N/a", None, "Min", " 90 "], fn) == [1234.0, 0.0, 0.0, 0.0, 90.0]


def test_parse_decimal_rejects_junk(spark):
    got = col_values(spark, ["7", "1.5", "N/a", "32-219", "1d", "NaN", "", "1e3", "Infinity"], numbers.parse_decimal)
    assert got == [7.0, 1.5, None, None, None, None, None, 1000.0, None]


def test_parse_money(spark):
    got = col_values(spark, ["€12.5M", "£800K", "950", "€5m", "$5M", "1,200", "N/A", "-", None], numbers.parse_money)
    assert got == [12_500_000.0, 800_000.0, 950.0, None, None, None, None, None, None]


def test_first_token(spark):
    def fn(c):
        return text.first_token(c, "Unknown")

    assert col_values(spark, ["Ana Li", "  ", None, " Bo X"], fn) == ["Ana", "Unknown", "Unknown", "Bo"]
    assert col_values(spark, ["Ana Li", "  ", None], text.first_token) == ["Ana", "  ", None]


def test_normalize_name_is_idempotent(spark):
    once = col_values(spark, ["  ANA  Li ", "Zoë  O'Neil", None], text.normalize_name)
    assert once == ["ana li", "zoë o'neil", None]
    assert col_values(spark, once, text.normalize_name) == once


def test_token_sort_key(spark):
    assert col_values(spark, ["Lopez  Ana", "ana lopez"], text.token_sort_key) == ["ana lopez", "ana lopez"]


@pytest.mark.parametrize(
    "a,b,score",
    [("ana lopez", "ana lopez", 100.0), ("tomas vera", "tomás vera", 90.0), ("joao sa", "joão sá", 71.42857142857143)],
)
def test_ratio_of_sorted_keys(a, b, score):
    assert ratio_of_keys(a, b) == pytest.approx(score)


def test_ratio_of_empty_keys_is_zero():
    assert ratio_of_keys("", "") == 0.0


def _lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, dh in enumerate(b):
            cur.append(prev[j] + 1 if ch == dh else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_bit_parallel_lcs_equals_dynamic_programming():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet="abcé ", max_size=30), st.text(alphabet="abcé ", max_size=30))
    def check(a, b):
        assert lcs_length(a, b) == _lcs_dp(a, b)

    check()
