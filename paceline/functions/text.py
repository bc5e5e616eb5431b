"""Display texts: dates, clock times and rounded numbers.

``format_number`` with a ``0.0`` pattern rounds the exact binary value half to
even, the same rule as Python's ``'%.1f'``, so display values agree with the
command-line tool's output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.functions.numbers import col_of


def one_decimal(x: Column | str) -> Column:
    """To one decimal, half to even on the binary value, without grouping separators."""
    return F.call_function("format_number", col_of(x), F.lit("0.0"))


def whole_number(x: Column | str) -> Column:
    """Rounded to an integer, half to even on the binary value (62.5 gives '62')."""
    return F.call_function("format_number", col_of(x), F.lit("0"))


def weekday_date(d: Column | str) -> Column:
    """English weekday and MM/DD/YY, as 'Saturday 06/07/25'."""
    return F.date_format(col_of(d), "EEEE MM/dd/yy")


def weekday_date_time(ts: Column | str) -> Column:
    """Weekday, MM/DD/YY and 12-hour clock time, as 'Saturday 06/07/25 07:00 AM'."""
    return F.date_format(col_of(ts), "EEEE MM/dd/yy hh:mm a")


def short_date(d: Column | str) -> Column:
    return F.date_format(col_of(d), "MM/dd/yy")
