"""Missing-value tests and time parsing for text columns.

A raw log delivers every field as text, and tabular tools treat a fixed list
of tokens as "no value".  A field is missing when it is null or exactly equals
one of these tokens; ``?`` and a lone blank are ordinary categories.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard missing-value tokens of CSV readers (exact, case-sensitive text).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# An integer time: optional blanks, optional sign, decimal digits, optional blanks.
INTEGER_TIME_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# A decimal number, with an exponent or without; no type suffixes and no hexadecimal forms.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_missing(col: str | Column) -> Column:
    """True when the text value is null or a missing-value token."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(MISSING_TOKENS)


def is_missing_value(col: str, data_type: str) -> Column:
    """Missing test that only applies the token list to text columns."""
    if data_type == "string":
        return is_missing(col)
    return F.col(col).isNull()


def any_missing(cols: list[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | is_missing(c)
    return out


def integer_time(col: str | Column = "time") -> Column:
    """Parsed integer seconds, or null when the text is not a trimmed optional sign plus digits.

    Values beyond the 64-bit range are null too, so they are rejected rather
    than wrapped.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_TIME_PATTERN), F.trim(c).try_cast("bigint"))


def finite_time(col: str | Column = "time") -> Column:
    """Parsed decimal seconds, or null when the trimmed text is not a finite decimal number."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))
    return F.when(~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)

