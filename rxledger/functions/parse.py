"""Parsing of extract text into typed values.

Extract columns arrive as text.  Every parse is a ``try_`` form guarded by a
pattern, so a malformed value becomes null instead of failing the job (ANSI
mode raises on a bad cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxledger.functions.text import _col, strip_white

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
INTEGER = r"^-?\d+$"
AMOUNT = r"^-?\d+(\.\d{1,2})?$"
# Optional sign, digits, optional decimal point and digits.
NUMERIC = r"^[+-]?\d+(\.\d+)?$"


def _stripped(c: str | Column, strip: bool) -> Column:
    return strip_white(c) if strip else _col(c)


def parse_iso_date(c: str | Column, strip: bool = True) -> Column:
    """A real ``YYYY-MM-DD`` date after stripping, else null (``2025-02-30`` is null)."""
    s = _stripped(c, strip)
    return F.when(s.rlike(ISO_DATE), s.try_cast("date"))


def month_key_of(d: str | Column) -> Column:
    """``year * 100 + month`` of a date; null for a null date."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def is_integer_text(c: str | Column) -> Column:
    """True when the stripped text is an optional minus and digits that fit an int."""
    s = strip_white(c)
    return F.coalesce(s.rlike(INTEGER) & s.try_cast("int").isNotNull(), F.lit(False))


def parse_units(c: str | Column, strip: bool = True) -> Column:
    """Whole units (returns negative); null unless an optional minus and digits fitting an int."""
    s = _stripped(c, strip)
    return F.when(s.rlike(INTEGER), s.try_cast("int"))


def is_amount_text(c: str | Column, precision: int = 12) -> Column:
    """True when the stripped text is a signed amount with at most two decimals."""
    s = strip_white(c)
    return F.coalesce(
        s.rlike(AMOUNT) & s.try_cast(f"decimal({precision},2)").isNotNull(), F.lit(False)
    )


def parse_amount(c: str | Column, precision: int = 12, strip: bool = True) -> Column:
    """A signed amount with at most two decimals, else null."""
    s = _stripped(c, strip)
    return F.when(s.rlike(AMOUNT), s.try_cast(f"decimal({precision},2)"))


def _blank(c: str | Column, strip: bool = True) -> Column:
    return _col(c).isNull() | (_stripped(c, strip) == "")


def parse_optional_amount(c: str | Column, precision: int = 12, strip: bool = True) -> Column:
    """Discounts and rebates: blank or null means 0."""
    return F.when(_blank(c, strip), F.lit(0).cast(f"decimal({precision},2)")).otherwise(
        parse_amount(c, precision, strip)
    )


def is_optional_amount_text(c: str | Column, precision: int = 12) -> Column:
    return _blank(c) | is_amount_text(c, precision)


def is_numeric_text(c: str | Column) -> Column:
    """Loose number test used by the import gate: ``12.5`` and `` 7`` pass, ``1O`` fails."""
    s = strip_white(c)
    return F.coalesce(s.rlike(NUMERIC), F.lit(False))


def is_blank(c: str | Column) -> Column:
    return _blank(c)
