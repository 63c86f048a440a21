"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from rxledger.functions.text import (
    file_month_key,
    normalise_code,
    strip_space_only,
    strip_white,
)
from rxledger.functions.parse import (
    is_amount_text,
    is_integer_text,
    is_numeric_text,
    month_key_of,
    parse_amount,
    parse_iso_date,
    parse_optional_amount,
    parse_units,
)
from rxledger.functions.ratios import safe_ratio, to_double

__all__ = [
    "file_month_key",
    "normalise_code",
    "strip_space_only",
    "strip_white",
    "is_amount_text",
    "is_integer_text",
    "is_numeric_text",
    "month_key_of",
    "parse_amount",
    "parse_iso_date",
    "parse_optional_amount",
    "parse_units",
    "safe_ratio",
    "to_double",
]
