"""Text clean-up expressions for codes and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters stripped from both ends of codes and values: ASCII
# tab, line feed, vertical tab, form feed, carriage return, the file, group,
# record and unit separators, space, next line, no-break space, Ogham space
# mark, en quad through hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, Unicode spaces).

    A character-set trim takes long, and nearly all values begin and end with a
    visible ASCII character: those stay as they are.
    """
    c = _col(c)
    plain = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(plain, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def strip_space_only(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_col(c))


def normalise_code(c: str | Column) -> Column:
    """Product and customer codes as the masters hold them: stripped, upper case."""
    return F.upper(strip_white(c))


def file_month_key(source_file: str | Column) -> Column:
    """The ``YYYYMM`` month an extract file reports, from its ``..._YYYY_MM.csv`` name."""
    m = F.regexp_extract(_col(source_file), r"(\d{4})_(\d{2})\.csv$", 0)
    digits = F.regexp_replace(m, r"[^0-9]", "")
    return F.when(m != "", digits.cast("int"))
