"""Column expressions for text as typed into spreadsheets and web pages.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip removes (Unicode white space), so text
# typed into a spreadsheet is stripped the same way; btrim with a character
# set is a plain scan, much cheaper than a Unicode regular expression.
WHITE_SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
# An optional minus sign and ASCII digits: the only text read as an integer.
_INTEGER = r"^-?[0-9]+$"
# A bucketed sales figure such as '1,500+'.
BUCKETED_SALES = r"^[0-9,]+\+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove white space at both ends, tabs and non-breaking spaces included."""
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def fold_key(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(col(c)))


def parse_integer(c: str | Column, dtype: str = "bigint") -> Column:
    """Strip the text; an optional minus and ASCII digits give the integer.

    Anything else, and numbers out of range, give null instead of failing.
    """
    s = strip(c)
    return F.when(s.rlike(_INTEGER), s.try_cast(dtype))


def _without(c: Column, text: str) -> Column:
    return F.replace(c, F.lit(text), F.lit(""))


def parse_price(c: str | Column) -> Column:
    """'KRW85,000' and 'KRW 85,000' give 85000; '-', '85000.0' and '₩85,000' give null."""
    return parse_integer(_without(_without(col(c), "KRW"), ","))


def parse_sales(c: str | Column) -> Column:
    """'1,500+' gives 1500; ',+' gives null."""
    return parse_integer(_without(_without(col(c), ","), "+"))


def is_bucketed_sales(c: str | Column) -> Column:
    """Whether the stripped text is digits or commas followed by '+'; null is false."""
    return F.coalesce(strip(c).rlike(BUCKETED_SALES), F.lit(False))


def first_capture(c: str | Column, pattern: str) -> Column:
    """First capture group of ``pattern`` in the text, null when it does not match."""
    return F.nullif(F.regexp_extract(col(c), pattern, 1), F.lit(""))


def is_filled(c: str | Column) -> Column:
    """Neither null nor the empty string."""
    return F.coalesce(col(c) != F.lit(""), F.lit(False))
