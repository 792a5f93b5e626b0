"""Column expressions for checking raw feed text.

Every feed value arrives as text.  These helpers decide whether a value is
missing, made of letters or digits, a well-formed e-mail address or a
negative number, and turn readable numbers into decimals.  All of them are
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing, besides null and the empty string: the
# default not-a-value tokens of the pandas CSV reader the feeds were designed
# for.  White space alone is a present value.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Letters only (any script) and decimal digits only, over the whole value.
LETTERS_PATTERN = r"\A\p{L}+\z"
DIGITS_PATTERN = r"\A\p{Nd}+\z"

# Accepted e-mail form: two or more of a-z/0-9 with at most one '.' or '_'
# between two of them, '@', one or more word characters, '.', then two or
# three word characters.  Word characters are Unicode letters, digits and '_'.
EMAIL_PATTERN = r"\A[a-z0-9]+[._]?[a-z0-9]+@[\p{L}\p{Nd}_]+\.[\p{L}\p{Nd}_]{2,3}\z"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A whole number, for bet indexes.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the value is null, empty or a missing-value token; never null."""
    c = _col(c)
    return F.coalesce(c.isNull() | (c == "") | c.isin(*MISSING_TOKENS), F.lit(True))


def present_or_null(c) -> Column:
    """The value itself, or null when it counts as missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def only_letters(c) -> Column:
    """True when the value is one or more Unicode letters; false for null."""
    return F.coalesce(_col(c).rlike(LETTERS_PATTERN), F.lit(False))


def only_digits(c) -> Column:
    """True when the value is one or more decimal digits; false for null."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))


def valid_email(c, pattern: str = EMAIL_PATTERN) -> Column:
    """True when the untrimmed value matches the e-mail form; false for null."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def read_decimal(c, scale: int = 18) -> Column:
    """Parse a trimmed decimal number (exponent allowed) or give null."""
    s = strip(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(f"decimal(38,{scale})"))


def is_negative(c) -> Column:
    """True when the trimmed value reads as a number below zero.

    The sign test runs on a double so that tiny negatives such as
    ``-0.00001`` count; missing and unreadable values pass (false).
    """
    s = strip(c)
    return F.coalesce(s.rlike(NUMBER_PATTERN) & (s.try_cast("double") < 0), F.lit(False))


def read_integer(c) -> Column:
    """Parse a trimmed whole number into a long, or give null."""
    s = strip(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def to_money(c, divisor: int = 1) -> Column:
    """Read a money value, divide it and round half up to four places.

    Amounts too large for the column are null, as unreadable ones are.
    """
    value = read_decimal(c)
    if divisor != 1:
        value = value / F.lit(divisor)
    return F.round(value, 4).try_cast("decimal(18,4)")


def concat_key(*cols) -> Column:
    """Join key parts without a separator; null when any part is missing."""
    parts = [_col(c) for c in cols]
    any_missing = None
    for p in parts:
        m = is_missing(p)
        any_missing = m if any_missing is None else (any_missing | m)
    return F.when(~any_missing, F.concat(*parts))
