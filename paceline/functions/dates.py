"""Dates and times: typed entry dates, landed ISO times and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.functions.numbers import col_of

# Typed dates: month/day/two-digit year, or four-digit year-month-day.
SLASH_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
DASH_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Two-digit years from this value up are 19xx, below it 20xx.
TWO_DIGIT_YEAR_PIVOT = 69

# Landed ISO local time: date, optional 'T' or space and HH:MM[:SS], optional
# fraction, optional 'Z' or an offset written +HH:MM or +HHMM. After a time the offset
# may be hours alone; after a date alone, such a text is a date cut short.
ISO_LOCAL_PATTERN = (
    r"^(?![0-9-]{10}(?:\.[0-9]+)?[+-][0-9]{2}\z)"
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?"
    r"(?:\.[0-9]+)?"
    r"(?:(Z)|([+-])([0-9]{2})(?::?([0-9]{2}))?)?\z"
)


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def _int_group(text: Column, pattern: str, idx: int) -> Column:
    return F.nullif(_group(text, pattern, idx), F.lit("")).cast("int")


def whole_second_ntz(ts: Column | str) -> Column:
    """A TIMESTAMP_NTZ cut to whole seconds, independent of the session zone."""
    t = col_of(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t))


def _checked_timestamp(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    """A timestamp from parts, or null when any part is out of range."""
    ok = (y >= 1) & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def entry_date_parts(text: Column | str) -> Column:
    """[year, month, day] of a typed entry date, or null when the text has neither accepted form.

    Text with a '/' must be ``M/D/YY`` (69-99 are 19xx, 00-68 are 20xx);
    otherwise text with a '-' must be ``YYYY-M-D``. One regular-expression
    replacement reorders the groups to year, month, day.
    """
    t = col_of(text)

    def as_ints(pattern: str, replacement: str) -> Column:
        return F.transform(F.split(F.regexp_replace(t, pattern, replacement), ","), lambda x: x.cast("int"))

    slash = F.transform(
        as_ints(SLASH_DATE_PATTERN, "$3,$1,$2"),
        lambda x, i: F.when(i > 0, x).when(x >= TWO_DIGIT_YEAR_PIVOT, x + 1900).otherwise(x + 2000),
    )
    return (
        F.when(t.contains("/"), F.when(t.rlike(SLASH_DATE_PATTERN), slash))
        .when(t.contains("-"), F.when(t.rlike(DASH_DATE_PATTERN), as_ints(DASH_DATE_PATTERN, "$1,$2,$3")))
    )


def timestamp_of_date_parts(parts: Column) -> Column:
    """Midnight of [year, month, day], or null for an impossible date."""
    zero = F.lit(0)
    return _checked_timestamp(F.get(parts, 0), F.get(parts, 1), F.get(parts, 2), zero, zero, zero)


def entry_timestamp(text: Column | str, parts: Column, received_at: Column | str) -> Column:
    """The entry's time: arrival time (whole seconds) for a blank date, else the parsed date."""
    t = col_of(text)
    return F.when(t.isNull() | (t == ""), whole_second_ntz(received_at)).otherwise(timestamp_of_date_parts(parts))


def clean_dates(text: Column | str, received_at: Column | str) -> Column:
    """Timestamp of a typed entry date, at midnight.

    Null or empty text means the arrival time cut to whole seconds. Text with a
    '/' must be ``M/D/YY`` (69-99 are 19xx, 00-68 are 20xx); otherwise text with
    a '-' must be ``YYYY-M-D``. Everything else, white space included, and
    impossible dates give null.
    """
    return entry_timestamp(text, entry_date_parts(text), received_at)


def iso_parts(text: Column | str) -> Column:
    """The groups of a landed ISO time as an array of texts, or null when the text does not match.

    One regular-expression replacement extracts every group at once:
    [year, month, day, hour, minute, second, offset sign, offset hours, offset minutes];
    absent groups are empty texts.
    """
    t = col_of(text)
    p = ISO_LOCAL_PATTERN
    return F.when(t.rlike(p), F.split(F.regexp_replace(t, p, "$1,$2,$3,$4,$5,$6,$8,$9,$10"), ","))


def _part(parts: Column, idx: int) -> Column:
    return F.nullif(F.get(parts, idx), F.lit("")).cast("int")


def timestamp_of_parts(parts: Column) -> Column:
    """Local wall-clock time from ISO parts, whole seconds; null for an impossible date or time."""
    zero = F.lit(0)
    return _checked_timestamp(
        _part(parts, 0),
        _part(parts, 1),
        _part(parts, 2),
        F.coalesce(_part(parts, 3), zero),
        F.coalesce(_part(parts, 4), zero),
        F.coalesce(_part(parts, 5), zero),
    )


def offset_of_parts(parts: Column) -> Column:
    """Written offset in minutes from ISO parts: 0 for 'Z' or none."""
    sign = F.when(F.get(parts, 6) == "-", F.lit(-1)).otherwise(F.lit(1))
    return (sign * (F.coalesce(_part(parts, 7), F.lit(0)) * 60 + F.coalesce(_part(parts, 8), F.lit(0)))).cast("int")


def local_timestamp(text: Column | str) -> Column:
    """Local wall-clock time written in an ISO text, whole seconds, offset not applied."""
    return timestamp_of_parts(iso_parts(text))


def utc_offset_minutes(text: Column | str) -> Column:
    """The offset written in an ISO text in minutes: 0 for 'Z' or none; null if the text is not a valid time."""
    parts = iso_parts(text)
    return F.when(timestamp_of_parts(parts).isNotNull(), offset_of_parts(parts))


def minus_minutes(ts: Column | str, minutes: Column | str) -> Column:
    """A TIMESTAMP_NTZ moved back by a number of minutes."""
    return col_of(ts) - F.make_dt_interval(F.lit(0), F.lit(0), col_of(minutes))


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock TIMESTAMP_NTZ read as UTC."""
    t = col_of(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    d = col_of(d)
    return F.date_sub(d, F.weekday(d))


def month_start(d: Column | str) -> Column:
    return F.trunc(col_of(d), "month")


def year_start(d: Column | str) -> Column:
    return F.trunc(col_of(d), "year")


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01, for range frames over calendar dates."""
    return F.unix_date(col_of(d))


def date_of(as_of: str) -> Column:
    return F.to_date(F.lit(as_of).cast("timestamp_ntz"))


def ts_literal(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def epoch_micros_ntz(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock TIMESTAMP_NTZ, fraction kept."""
    t = col_of(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), t)
    return (
        days * 86_400_000_000
        + F.hour(t).cast("bigint") * 3_600_000_000
        + F.minute(t).cast("bigint") * 60_000_000
        + (seconds * 1_000_000).cast("bigint")
    )
