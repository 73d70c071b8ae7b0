"""The column rules as Spark SQL expression text.

Jobs that apply the same rule to many columns build one SQL expression per
output column and hand it to Spark with `F.expr`, which costs one call into
the JVM per column instead of one per sub-expression.  The Column functions in
this package follow the same rules and are tested to agree with these.
"""

from __future__ import annotations

from payforge.schemas import DATE_FORMATS, NA_TOKENS


def quote(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


#: Decimal and scientific notation.
NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_TOKENS = ", ".join(quote(t) for t in NA_TOKENS)


def na(x: str) -> str:
    """Null when the cell equals a missing-value token exactly."""
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def num(x: str) -> str:
    """Trimmed text as decimal(38,6); null when it is not a number."""
    return f"TRY_CAST(TRIM({x}) AS DECIMAL(38,6))"


def bad_number(x: str) -> str:
    """Text that does not read as a number; numbers too large for any column are numbers all the same."""
    return f"({x} IS NOT NULL AND {num(x)} IS NULL AND NOT TRIM({x}) RLIKE {quote(NUMBER)})"


def integer(x: str, type_: str = "INT") -> str:
    """Number rounded half away from zero to an integer; null when not a number or out of range."""
    return f"TRY_CAST(TRY_CAST(TRIM({x}) AS DECIMAL(38,0)) AS {type_})"


def measure(x: str) -> str:
    """Number rounded half up to two decimals; null when not a number or too large."""
    return f"TRY_CAST(TRIM({x}) AS DECIMAL(10,2))"


def _runs(x: str, word: str, other: str) -> str:
    pattern = quote(f"({word}+|{other}+)")
    return f"array_join(transform(regexp_extract_all({x}, {pattern}, 1), w -> initcap(w)), '')"


def title(x: str) -> str:
    """Capitalize each maximal run of letters."""
    return _runs(x, r"\p{L}", r"\P{L}")


def initcap_runs(x: str) -> str:
    """Capitalize each maximal run of letters and digits."""
    return _runs(x, r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]")


def start_date(x: str, formats=DATE_FORMATS) -> str:
    """Trimmed text parsed by the first matching layout; null otherwise."""
    return "COALESCE(" + ", ".join(f"try_to_date(TRIM({x}), {quote(f)})" for f in formats) + ")"
