"""Durations: typed ``HH:MM:SS`` texts and landed second counts, to whole seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.functions.numbers import col_of, decimal_value, unicode_digits_to_ascii

SECONDS_PER_DAY = 86400

# A typed clock text after white space around its parts is removed and every
# Unicode digit is mapped to ASCII: three signed integer parts.
_CLOCK_PATTERN = r"^[+-]?[0-9]+:[+-]?[0-9]+:[+-]?[0-9]+$"


def clock_parts(text: Column | str) -> Column:
    """The three integer parts of an ``H:M:S`` text, or null when it is not three signed integers.

    White space around each part is ignored and digits of any script count
    (full-width digits too), as Python's ``int`` reads them.
    """
    tight = F.regexp_replace(F.regexp_replace(col_of(text), r"(?U)\s*:\s*", ":"), r"(?U)^\s+|\s+$", "")
    ascii_text = unicode_digits_to_ascii(tight)
    return F.when(
        ascii_text.rlike(_CLOCK_PATTERN),
        F.transform(F.split(ascii_text, ":"), lambda x: x.try_cast("int")),
    )


def seconds_of_clock_parts(parts: Column) -> Column:
    """Seconds from clock parts with hours 0-23 and minutes and seconds 0-59, else null."""
    h, m, s = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    ok = h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(ok, h * 3600 + m * 60 + s).cast("int")


def clean_durations(text: Column | str) -> Column:
    """Seconds from an ``H:M:S`` text; null unless exactly three valid parts.

    Hours must be 0-23 and minutes and seconds 0-59, so the result is
    0-86399. ``'0:5:7'`` gives 307; ``'30:15'``, ``'24:00:00'`` and
    ``'00:01:1.5'`` give null.
    """
    return seconds_of_clock_parts(clock_parts(text))


def whole_seconds_of(d: Column) -> Column:
    """Floor of a parsed second count in [0, 86400), else null (NaN sorts above every number)."""
    return F.when((d >= 0) & (d < SECONDS_PER_DAY), F.floor(d).cast("int"))


def whole_seconds(text: Column | str) -> Column:
    """Floor of a landed second count in [0, 86400); null when not such a number.

    ``'1815.9'`` gives 1815 and ``'0.5'`` gives 0; negatives, NaN, infinities
    and 86400 or more give null.
    """
    return whole_seconds_of(decimal_value(text))


def hms_text(seconds: Column | str) -> Column:
    """Zero-padded ``HH:MM:SS`` of a second count."""
    s = col_of(seconds)
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)


def mmss_text(seconds: Column | str) -> Column:
    """Zero-padded ``MM:SS`` of a second count below an hour."""
    s = col_of(seconds)
    return F.format_string("%02d:%02d", F.floor(s / 60) % 60, s % 60)


def unpadded_hms_text(seconds: Column | str) -> Column:
    """``H:MM:SS`` with unpadded hours, as ``0:09:45``."""
    s = col_of(seconds)
    return F.format_string("%d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)
