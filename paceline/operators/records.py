"""Record selection and the run report aggregate.

Records are chosen with ``max_by`` over a struct ordering key, so one
``groupBy`` computes totals, means and every record in a single pass with
partial aggregation; a hot athlete costs one row per map partition in the
shuffle, not all of its runs. Ties go to the latest ``ts`` and then the highest
``activity_id``, which is the order of the key's trailing fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields kept for each record run.
RECORD_FIELDS = ["activity_id", "distance_miles", "pace_s", "cadence_avg", "activity_date", "ts"]


def _record(key: Column) -> Column:
    return F.max_by(F.struct(*RECORD_FIELDS), F.struct(key.alias("k"), F.col("ts"), F.col("activity_id")))


def fastest_run() -> Column:
    """The run with the lowest pace (newest on ties)."""
    return _record(-F.col("pace_s"))


def longest_run() -> Column:
    """The run with the greatest distance (newest on ties)."""
    return _record(F.col("distance_miles"))


def highest_cadence_run() -> Column:
    """The run with the highest cadence, null counting as 0 (newest on ties)."""
    return _record(F.coalesce(F.col("cadence_avg"), F.lit(0)))


def run_report_aggregates() -> list[Column]:
    """Totals, means and the three record runs of a set of validated runs with pace."""
    return [
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("distance_miles").alias("total_miles"),
        F.avg("pace_s").alias("avg_pace_s"),
        F.coalesce(F.avg("heart_rate_avg"), F.lit(0.0)).alias("avg_heart_rate"),
        F.coalesce(F.avg("cadence_avg"), F.lit(0.0)).alias("avg_cadence"),
        fastest_run().alias("fastest"),
        longest_run().alias("longest"),
        highest_cadence_run().alias("highest_cadence"),
    ]


def cadence_record_id() -> Column:
    """The highest-cadence run's id, or null when its cadence is null or 0."""
    return F.when(F.col("highest_cadence.cadence_avg") > 0, F.col("highest_cadence.activity_id"))


REPORT_COLUMNS = ["total_runs", "total_miles", "avg_pace_s", "avg_heart_rate", "avg_cadence"]


def report_id_columns() -> list[Column]:
    return [
        F.col("fastest.activity_id").alias("fastest_activity_id"),
        F.col("longest.activity_id").alias("longest_activity_id"),
        cadence_record_id().alias("highest_cadence_activity_id"),
    ]
