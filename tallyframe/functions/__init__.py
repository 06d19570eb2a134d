"""Column expressions: each takes and returns a ``pyspark.sql.Column``.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; only the name similarity score needs a vectorised UDF.
"""

from tallyframe.functions.numbers import (
    age_years,
    parse_decimal,
    parse_grouped_number,
    parse_integer,
    parse_money,
    sum_features,
)
from tallyframe.functions.text import (
    clean_name,
    country_code,
    first_token,
    normalize_name,
    null_tokens,
    token_sort_key,
    trim_ws,
)

__all__ = [
    "age_years",
    "clean_name",
    "country_code",
    "first_token",
    "normalize_name",
    "null_tokens",
    "parse_decimal",
    "parse_grouped_number",
    "parse_integer",
    "parse_money",
    "sum_features",
    "token_sort_key",
    "trim_ws",
]
