"""Number parsing with the semantics of a lenient CSV reader.

Text is trimmed and read as a decimal or scientific number (12, 12.0, 1e3, -4).
Anything else (abc, 12d, 1,250.00, $310.50, inf) is not a number.  Text is cast
straight to the scale it is needed at, so it is rounded once; decimals also
avoid the double parser accepting 12d.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payforge.functions.sql_text import NUMBER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Trimmed text as decimal(38,6); null when it is not a number."""
    return F.trim(_col(c)).try_cast("decimal(38,6)")


def is_bad_number(c: Column | str) -> Column:
    """True for a non-null cell that does not read as a number."""
    c = _col(c)
    return c.isNotNull() & parse_decimal(c).isNull() & ~F.trim(c).rlike(NUMBER)


def to_int(c: Column | str, type_: str = "int") -> Column:
    """Number rounded half away from zero to an integer; null when not a number or out of range."""
    return F.trim(_col(c)).try_cast("decimal(38,0)").try_cast(type_)


def to_measure(c: Column | str) -> Column:
    """Number rounded half up to two decimals as decimal(10,2); null when not a number or too large."""
    return F.trim(_col(c)).try_cast("decimal(10,2)")


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator * 100 as a double; null when the divisor is zero or null."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d * 100.0)
