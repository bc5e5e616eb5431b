"""Reading numbers from landed text, as JVM-side Column expressions.

Spark's own string-to-double cast also accepts forms such as ``1.5d`` or hex
floats, so every reader first checks the text against an explicit decimal
grammar and only then casts.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent; or NaN / Inf / Infinity in any case.
DECIMAL_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
# An integer: optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Unicode white space at either end of a text.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
POS_INF = float("inf")
NEG_INF = float("-inf")


def _decimal_digit_tables() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent.

    Built from the Unicode database (category Nd) so that ``translate`` can map
    full-width and other script digits to 0-9 inside the JVM.
    """
    source, target = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_tables()


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Trim Unicode white space from both ends (Spark's ``trim`` only trims spaces)."""
    return F.regexp_replace(col_of(c), EDGE_SPACE_PATTERN, "")


def is_finite(d: Column) -> Column:
    """True for finite doubles; NaN sorts above infinity in Spark, so one comparison suffices."""
    return F.abs(d) < F.lit(POS_INF)


def decimal_value(c: Column | str) -> Column:
    """The double a decimal text denotes, NaN and infinities included; null if not a number.

    Spark's cast reads every grammatical text except a signed NaN, which is the
    only case the fallback to NaN covers.
    """
    text = col_of(c)
    return F.when(text.rlike(DECIMAL_PATTERN), F.coalesce(text.try_cast("double"), F.lit(float("nan"))))


def finite_value(d: Column) -> Column:
    """A parsed double when finite, else null."""
    return F.when(is_finite(d), d)


def finite_decimal(c: Column | str) -> Column:
    """The value of a decimal text when it is a finite number, else null."""
    return finite_value(decimal_value(c))


def integral_of(d: Column) -> Column:
    """An INT from a parsed double that is a whole number in INT range, else null."""
    return F.when(
        is_finite(d) & (d == F.floor(d)) & (d >= F.lit(INT_MIN)) & (d <= F.lit(INT_MAX)),
        d.cast("int"),
    )


def integral_value(c: Column | str) -> Column:
    """An INT from a decimal text whose value is a whole number in INT range ('145.0' is 145)."""
    return integral_of(decimal_value(c))


def integer_text_value(c: Column | str) -> Column:
    """A BIGINT from a plain integer text (sign and ASCII digits); null otherwise or on overflow."""
    text = col_of(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def unicode_digits_to_ascii(c: Column | str) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit."""
    return F.translate(col_of(c), UNICODE_DIGITS, ASCII_DIGITS)
