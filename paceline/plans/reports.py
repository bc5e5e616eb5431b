"""Run reports: the weekly report, its full weekly history, all-time records and report lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline.functions.dates import month_start, week_start
from paceline.functions.durations import mmss_text, unpadded_hms_text
from paceline.functions.pace import derive_pace
from paceline.functions.text import one_decimal, short_date, whole_number
from paceline.operators.records import (
    REPORT_COLUMNS,
    cadence_record_id,
    fastest_run,
    highest_cadence_run,
    longest_run,
    report_id_columns,
    run_report_aggregates,
)
from paceline.operators.validate import VALID_RUNS_SQL, positive_pushups, valid_runs
from paceline.plans.params import DEFAULT_AS_OF, REPORT_DAYS, as_of_date
from paceline.sources.store import output_dir, table_folder, write_table
from paceline.sources.tables import read_pushups, read_runs, with_derived_pace


def in_day_folders(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Skip the folders of days outside the range, if the table is stored in folders by year, month and day."""
    if {"year", "month", "day"} <= set(df.columns):
        folder = F.make_date(*[F.col(c).cast("int") for c in ("year", "month", "day")])
        df = df.where(folder >= F.lit(start)) if start else df
        df = df.where(folder <= F.lit(end)) if end else df
    return df


def trailing_days(df: DataFrame, as_of: str, days: int, column: str = "activity_date") -> DataFrame:
    """Rows whose date lies from date(as_of) - days to date(as_of), inclusive (days + 1 dates).

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    end = as_of_date(as_of)
    start = end - dt.timedelta(days=days)
    return in_day_folders(df, start, end).where(F.col(column).between(F.lit(start), F.lit(end)))


def filter_date_range(df: DataFrame, start_date: str | None, end_date: str | None, column: str = "activity_date") -> DataFrame:
    """Inclusive calendar-date range; either bound may be absent."""
    start, end = (dt.date.fromisoformat(d) if d is not None else None for d in (start_date, end_date))
    df = in_day_folders(df, start, end)
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


def report_rows(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """The report aggregate per group of validated runs, records kept as structs."""
    paced = valid_runs(runs).withColumn("pace_s", derive_pace("duration_s", "distance_miles"))
    return paced.groupBy(*by).agg(*run_report_aggregates())


def weekly_report(runs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS, by: Sequence[str] = ("athlete_id",)) -> DataFrame:
    """Totals, means and record runs of the trailing days, one row per group with a run.

    With no grouping columns the report covers the whole log; without runs there is no row.
    """
    rows = report_rows(trailing_days(runs, as_of, days), by).where("total_runs > 0")
    return rows.select(*by, *REPORT_COLUMNS, *report_id_columns())


def weekly_report_history(runs: DataFrame) -> DataFrame:
    """The weekly report for every athlete and calendar week (Monday start) of the whole history."""
    weekly = runs.withColumn("week_start", week_start("activity_date"))
    rows = report_rows(weekly, ["athlete_id", "week_start"])
    return rows.select("athlete_id", "week_start", *REPORT_COLUMNS, *report_id_columns())


def all_time_records(runs: DataFrame) -> DataFrame:
    """Each athlete's fastest, longest and highest-cadence runs over the whole history."""
    paced = with_derived_pace(valid_runs(runs))
    rows = paced.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("run_count"),
        fastest_run().alias("fastest"),
        longest_run().alias("longest"),
        highest_cadence_run().alias("highest_cadence"),
    )
    cadence_id = cadence_record_id()
    return rows.select(
        "athlete_id",
        "run_count",
        F.col("fastest.activity_id").alias("fastest_activity_id"),
        F.col("fastest.pace_s").alias("fastest_pace_s"),
        F.col("longest.activity_id").alias("longest_activity_id"),
        F.col("longest.distance_miles").alias("longest_distance_miles"),
        cadence_id.alias("highest_cadence_activity_id"),
        F.when(cadence_id.isNotNull(), F.col("highest_cadence.cadence_avg")).alias("highest_cadence"),
    )


#: A run's value for each record; the greater is the better one.
RECORD_SCORES = {
    "fastest": "-cast(pace_s AS double)",
    "longest": "distance_miles",
    "highest_cadence": "CASE WHEN cadence_avg > 0 THEN cast(cadence_avg AS double) END",
}


def record_progression(runs: DataFrame) -> DataFrame:
    """Every run that set or equalled one of its athlete's records at its time.

    Records are found in two passes, so that the history of a large shared account is
    spread over tasks: the best values of each month first, which carry the record into
    the next months, and then the runs of each month against that and each other.
    """
    scores = F.struct(*[F.expr(score).alias(kind) for kind, score in RECORD_SCORES.items()])
    scored = with_derived_pace(valid_runs(runs)).select("athlete_id", "activity_id", "ts", month_start("ts").alias("month"), scores.alias("score"))
    best = scored.groupBy("athlete_id", "month").agg(*[F.max(f"score.{kind}").alias(kind) for kind in RECORD_SCORES])
    months_before = Window.partitionBy("athlete_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = best.select("athlete_id", "month", F.struct(*[F.max(kind).over(months_before).alias(kind) for kind in RECORD_SCORES]).alias("carried"))
    runs_before = Window.partitionBy("athlete_id", "month").orderBy("ts", "activity_id").rowsBetween(Window.unboundedPreceding, -1)
    kinds = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"score.{kind}").alias("value"),
            F.greatest(F.max(f"score.{kind}").over(runs_before), F.col(f"carried.{kind}")).alias("previous_value"),
        )
        for kind in RECORD_SCORES
    ]
    rows = scored.join(carried, ["athlete_id", "month"]).select("athlete_id", "activity_id", "ts", F.array(*kinds).alias("kinds"))
    rows = rows.select("athlete_id", "activity_id", "ts", F.inline("kinds")).where("value >= previous_value or (value is not null and previous_value is null)")
    return rows.select("athlete_id", "kind", "activity_id", "ts", *[F.abs(c).alias(c) for c in ("value", "previous_value")])


def weekly_pushup_report(pushups: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS) -> DataFrame:
    """Pushup totals, mean per entry and best day of the trailing days for every athlete with an entry in them."""
    daily = positive_pushups(trailing_days(pushups, as_of, days)).groupBy("athlete_id", "activity_date").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("reps").alias("reps")
    )
    rows = daily.groupBy("athlete_id").agg(
        F.sum("entries").alias("entries"), F.sum("reps").alias("total_reps"), F.max(F.struct("reps", "activity_date")).alias("best")
    )
    return rows.select(
        "athlete_id",
        "entries",
        "total_reps",
        (F.col("total_reps") / F.col("entries")).alias("avg_reps"),
        F.col("best.activity_date").alias("best_day"),
        F.col("best.reps").alias("best_day_reps"),
    )


def format_report(runs: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS) -> DataFrame:
    """Display lines of the weekly report: statistics and up to three record sentences per athlete."""
    rows = report_rows(trailing_days(runs, as_of, days), ["athlete_id"])
    f, lg, hc = F.col("fastest"), F.col("longest"), F.col("highest_cadence")
    lines = [
        (1, "Total Runs", F.col("total_runs").cast("string")),
        (2, "Total Miles", one_decimal("total_miles")),
        (3, "Average Pace", unpadded_hms_text(F.floor("avg_pace_s"))),
        (4, "Average HR", F.when(F.col("avg_heart_rate") > 0, F.concat(whole_number("avg_heart_rate"), F.lit(" bpm")))),
        (5, "Average Cadence", F.when(F.col("avg_cadence") > 0, F.concat(whole_number("avg_cadence"), F.lit(" spm")))),
        (
            6,
            "Fastest Run",
            F.concat(
                one_decimal(f["distance_miles"]), F.lit("mi at "), mmss_text(f["pace_s"]), F.lit("/mi on "), short_date(f["activity_date"])
            ),
        ),
        (7, "Longest Run", F.concat(one_decimal(lg["distance_miles"]), F.lit("mi on "), short_date(lg["activity_date"]))),
        (
            8,
            "Highest Cadence",
            F.when(
                hc["cadence_avg"] > 0,
                F.concat(hc["cadence_avg"].cast("string"), F.lit(" spm on "), short_date(hc["activity_date"])),
            ),
        ),
    ]
    packed = F.array(
        *[F.struct(F.lit(no).alias("line_no"), F.lit(label).alias("label"), value.alias("value")) for no, label, value in lines]
    )
    return (
        rows.select("athlete_id", F.inline(packed))
        .where(F.col("value").isNotNull())
        .select("athlete_id", F.col("line_no").cast("int"), "label", "value")
    )


def weekly_report_job(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS, out_dir: str | None = None
) -> DataFrame:
    """Weekly report for every athlete from the stored runs; its display lines are written to ``lines``."""
    runs = read_runs(spark, data_dir)
    write_table(format_report(runs, as_of, days), table_folder(output_dir(spark, "weekly_report", out_dir), "lines"))
    return weekly_report(runs, as_of, days)


def weekly_report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly reports for every athlete and calendar week of the stored runs."""
    return weekly_report_history(read_runs(spark, data_dir))


def all_time_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time personal records for every athlete."""
    return all_time_records(read_runs(spark, data_dir))


def record_progression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every athlete's records developed."""
    return record_progression(read_runs(spark, data_dir))


def weekly_pushup_report_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS) -> DataFrame:
    """The pushup side of the weekly report for every athlete."""
    return weekly_pushup_report(read_pushups(spark, data_dir), as_of, days)


def format_report_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = REPORT_DAYS) -> DataFrame:
    """Display lines of the weekly report for every athlete."""
    return format_report(read_runs(spark, data_dir), as_of, days)


# Reference SQL (DuckDB): the weekly report as of 2025-06-28 12:00:00 over 7 days.
WEEKLY_REPORT_SQL = """
WITH v AS (
  SELECT *, CAST(floor(duration_s / distance_miles) AS INTEGER) AS pace FROM (""" + VALID_RUNS_SQL + """)
  WHERE activity_date BETWEEN DATE '2025-06-21' AND DATE '2025-06-28'),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY athlete_id ORDER BY pace, ts DESC, activity_id DESC) AS f,
    row_number() OVER (PARTITION BY athlete_id ORDER BY distance_miles DESC, ts DESC, activity_id DESC) AS l,
    row_number() OVER (PARTITION BY athlete_id ORDER BY coalesce(cadence_avg, 0) DESC, ts DESC, activity_id DESC) AS c
  FROM v)
SELECT athlete_id, count(*) AS total_runs, sum(distance_miles) AS total_miles, avg(pace) AS avg_pace_s,
  coalesce(avg(heart_rate_avg), 0) AS avg_heart_rate, coalesce(avg(cadence_avg), 0) AS avg_cadence,
  max(CASE WHEN f = 1 THEN activity_id END) AS fastest_activity_id,
  max(CASE WHEN l = 1 THEN activity_id END) AS longest_activity_id,
  max(CASE WHEN c = 1 AND cadence_avg > 0 THEN activity_id END) AS highest_cadence_activity_id
FROM ranked GROUP BY athlete_id
"""

# Reference SQL (DuckDB): all-time records per athlete.
ALL_TIME_RECORDS_SQL = """
WITH v AS (SELECT *, CAST(floor(duration_s / distance_miles) AS INTEGER) AS pace FROM (""" + VALID_RUNS_SQL + """)),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY athlete_id ORDER BY pace, ts DESC, activity_id DESC) AS f,
    row_number() OVER (PARTITION BY athlete_id ORDER BY distance_miles DESC, ts DESC, activity_id DESC) AS l,
    row_number() OVER (PARTITION BY athlete_id ORDER BY coalesce(cadence_avg, 0) DESC, ts DESC, activity_id DESC) AS c
  FROM v)
SELECT athlete_id, count(*) AS run_count,
  max(CASE WHEN f = 1 THEN activity_id END) AS fastest_activity_id,
  max(CASE WHEN f = 1 THEN pace END) AS fastest_pace_s,
  max(CASE WHEN l = 1 THEN activity_id END) AS longest_activity_id,
  max(CASE WHEN l = 1 THEN distance_miles END) AS longest_distance_miles,
  max(CASE WHEN c = 1 AND cadence_avg > 0 THEN activity_id END) AS highest_cadence_activity_id,
  max(CASE WHEN c = 1 AND cadence_avg > 0 THEN cadence_avg END) AS highest_cadence
FROM ranked GROUP BY athlete_id
"""

# Reference SQL (DuckDB): every run that set or equalled a record of its athlete.
RECORD_PROGRESSION_SQL = """
WITH v AS (SELECT *, floor(duration_s / distance_miles) AS pace FROM (""" + VALID_RUNS_SQL + """)),
k AS (
  SELECT athlete_id, activity_id, ts, 'fastest' AS kind, -pace AS score FROM v
  UNION ALL SELECT athlete_id, activity_id, ts, 'longest', distance_miles FROM v
  UNION ALL SELECT athlete_id, activity_id, ts, 'highest_cadence', cadence_avg FROM v WHERE cadence_avg > 0),
b AS (SELECT *, max(score) OVER (PARTITION BY athlete_id, kind ORDER BY ts, activity_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM k)
SELECT athlete_id, kind, activity_id, ts, abs(score) AS value, abs(best) AS previous_value FROM b WHERE best IS NULL OR score >= best
"""

# Reference SQL (DuckDB): the pushup report as of 2025-06-28 12:00:00 over 7 days.
WEEKLY_PUSHUP_REPORT_SQL = """
WITH d AS (SELECT athlete_id, activity_date, count(*) AS n, sum(reps) AS reps FROM pushups
           WHERE reps > 0 AND activity_date BETWEEN DATE '2025-06-21' AND DATE '2025-06-28' GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY reps DESC, activity_date DESC) AS place FROM d)
SELECT athlete_id, CAST(sum(n) AS BIGINT) AS entries, CAST(sum(reps) AS BIGINT) AS total_reps, sum(reps) / sum(n) AS avg_reps,
  max(CASE WHEN place = 1 THEN activity_date END) AS best_day, CAST(max(reps) AS BIGINT) AS best_day_reps
FROM t GROUP BY athlete_id
"""
