"""Start-date parsing and fiscal-calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payforge.schemas import DATE_FORMATS, FISCAL_FIRST_MONTH


def parse_start_date(c: Column | str, formats=DATE_FORMATS) -> Column:
    """Trimmed text parsed by the first matching layout; the time part is dropped.

    Impossible dates (2/30/2019) and other text give null.
    """
    c = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def fiscal_year_of(d: Column | str, first_month: int = FISCAL_FIRST_MONTH) -> Column:
    """Fiscal year of a date: months before `first_month` belong to the previous year."""
    d = F.col(d) if isinstance(d, str) else d
    return F.when(F.month(d) < first_month, F.year(d) - 1).otherwise(F.year(d))
