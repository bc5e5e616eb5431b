"""Column expressions used by the jobs: parsing, pace and display formatting."""

from paceline.functions.dates import clean_dates, local_timestamp, utc_offset_minutes
from paceline.functions.durations import clean_durations, hms_text, mmss_text, whole_seconds
from paceline.functions.numbers import decimal_value, finite_decimal, integral_value
from paceline.functions.pace import derive_pace, distance_to_miles

__all__ = [
    "decimal_value",
    "derive_pace",
    "distance_to_miles",
    "finite_decimal",
    "hms_text",
    "integral_value",
    "local_timestamp",
    "mmss_text",
    "utc_offset_minutes",
    "whole_seconds",
]
