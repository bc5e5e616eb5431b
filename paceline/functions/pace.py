"""Pace and distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.functions.numbers import col_of, decimal_value, is_finite

# Miles per kilometre, as used by the feed conversion.
MILES_PER_KM = 0.621371
# Landed distances strictly above this are metres, others kilometres.
METRE_THRESHOLD = 1000
# A pace of an hour per mile or more does not fit a clock time and is rejected.
MAX_PACE_S = 3600


def pace_quotient(duration_s: Column | str, distance_miles: Column | str) -> Column:
    """Seconds per mile as a double; null unless the distance is positive and finite."""
    dist = col_of(distance_miles)
    return F.when(
        col_of(duration_s).isNotNull() & (dist > 0) & is_finite(dist),
        F.try_divide(col_of(duration_s).cast("double"), dist),
    )


def derive_pace(duration_s: Column | str, distance_miles: Column | str) -> Column:
    """Whole seconds per mile, truncated double division: 1980 s over 1.1 mi is 1799."""
    return F.floor(pace_quotient(duration_s, distance_miles)).try_cast("int")


def miles_of(d: Column) -> Column:
    """Miles from a parsed landed distance: above 1000 it is metres, otherwise kilometres."""
    scale = F.when(d > METRE_THRESHOLD, F.lit(1000.0)).otherwise(F.lit(1.0))
    return F.when(is_finite(d), d / scale * MILES_PER_KM)


def distance_to_miles(text: Column | str) -> Column:
    """Miles from a landed distance text; null unless a finite number."""
    return miles_of(decimal_value(text))
