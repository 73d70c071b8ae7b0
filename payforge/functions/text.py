"""Text cleaning: missing-value tokens, letter-run title case, SQL initcap, width cuts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payforge.schemas import NA_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str, tokens=NA_TOKENS) -> Column:
    """Null when the cell equals a missing-value token exactly; otherwise the cell as written."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def _capitalize_runs(c: Column, word: str, other: str) -> Column:
    # Split into maximal runs of word characters and of the rest, upper-case the
    # first character of each run and lower-case the others, then re-join.
    # Other runs hold no word characters, so initcap leaves them as they are.
    runs = F.regexp_extract_all(c, F.lit(f"({word}+|{other}+)"), 1)
    return F.when(c.isNotNull(), F.array_join(F.transform(runs, lambda w: F.initcap(w)), ""))


def title_case(c: Column | str) -> Column:
    """Capitalize each maximal run of Unicode letters: O'NEIL -> O'Neil, 3RD -> 3Rd.

    Digits, spaces and punctuation are left as they are; null stays null.
    """
    return _capitalize_runs(_col(c), r"\p{L}", r"\P{L}")


def sql_initcap(c: Column | str) -> Column:
    """Capitalize each maximal run of letters and digits: 3RD -> 3rd, CHILDREN'S -> Children'S."""
    return _capitalize_runs(_col(c), r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]")


def truncate(c: Column | str, width: int) -> Column:
    """First `width` characters (code points), as a VARCHAR(width) column stores them."""
    return F.substring(_col(c), 1, width)
