"""Column-level functions: all built from pyspark.sql.functions, no UDFs."""

from payforge.functions.dates import fiscal_year_of, parse_start_date
from payforge.functions.keys import content_digest, content_key
from payforge.functions.numbers import parse_decimal, to_int, to_measure, is_bad_number, percentage
from payforge.functions.text import na_to_null, sql_initcap, title_case, truncate

__all__ = [
    "content_digest",
    "content_key",
    "fiscal_year_of",
    "is_bad_number",
    "na_to_null",
    "parse_decimal",
    "parse_start_date",
    "percentage",
    "sql_initcap",
    "title_case",
    "to_int",
    "to_measure",
    "truncate",
]
