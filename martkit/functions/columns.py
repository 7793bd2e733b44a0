"""Scalar column expressions.

All of these build Catalyst expressions from built-in functions, so they run
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period text accepted as a month key: digits, optionally '.' and one or two digits.
PERIOD_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Comparable month number ``year * 100 + month`` (2021, 3 -> 202103)."""
    return _col(year).cast("bigint") * 100 + _col(month)


def period_key(text: str | Column) -> Column:
    """Read period text as a decimal number times 100, as an int month key.

    ``2021.03`` -> 202103, ``2021.1`` -> 202110, ``2021`` -> 202100.  Any other
    text (blanks, ``2021-03``, empty) and NULL give NULL, so such a bound never
    matches a month.
    """
    t = _col(text)
    scaled = F.try_multiply(t.try_cast("decimal(38,2)"), F.lit(100)).try_cast("int")
    return F.when(t.rlike(PERIOD_PATTERN), scaled)


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals is HALF_UP)."""
    return F.round(_col(c), digits)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(num), _col(den))


def rescale(c: str | Column, precision: int, scale: int) -> Column:
    """Narrow a decimal before dividing, so the quotient keeps enough scale."""
    return _col(c).cast(f"decimal({precision},{scale})")


def append_path(path: str | Column, name: str | Column, sep: str) -> Column:
    """``path || sep || name``; NULL when either part is NULL (unlike concat_ws)."""
    return F.concat(_col(path), F.lit(sep), _col(name))


def truncate_chars(c: str | Column, width: int) -> Column:
    """First ``width`` characters (code points) of a text; NULL stays NULL."""
    return F.substring(_col(c), 1, width)


def key_text(cols: Iterable[str | Column], sep: str = "|", null_text: str = "NULL") -> Column:
    """Key columns as decimal text joined by ``sep``, NULL shown as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null_text)) for c in cols])
