"""How runs came to be as they are: versions from the feed, late corrections and typed duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline import schemas
from paceline.functions.dates import week_start
from paceline.operators.entries import accepted, ingest_run_entries
from paceline.operators.feed import accepted_runs, normalize_feed
from paceline.operators.validate import valid_runs
from paceline.plans.reports import all_time_records
from paceline.plans.store import upsert_runs_job
from paceline.sources.tables import read_feed, read_run_entries, read_runs, with_derived_pace

# Days after a week's end on which its report goes out.
PUBLISH_DELAY_DAYS = 2
# How much two records of one run may differ.
DURATION_TOL_S = 60
DISTANCE_TOL_MILES = 0.1
# Width of a cell of the grid on which duplicates are looked up, in tolerances.
CELL = 8


def run_version_history(feed: DataFrame) -> DataFrame:
    """What the feed said about each run over time, one row per version with the period it held.

    A version is a stretch of accepted records of one activity, in arrival order, that
    agree in every run column; rejected records do not count. All steps group by activity,
    so records are shuffled once, and an activity has no more records than landings.
    """
    records = accepted_runs(normalize_feed(feed, keep_columns=("landed_at",)))
    by_arrival = Window.partitionBy("activity_id").orderBy("ingest_seq")
    run = F.struct(*[c for c in schemas.RUN_COLUMNS if c != "activity_id"])
    new = ~run.eqNullSafe(F.lag(run).over(by_arrival))
    numbered = records.withColumn("_new", new).withColumn("version_no", F.count_if("_new").over(by_arrival).cast("int"))
    versions = numbered.groupBy("activity_id", "version_no").agg(
        F.min(F.struct("ingest_seq", "landed_at", run.alias("run"))).alias("first"), F.count(F.lit(1)).alias("records")
    )
    following = F.lead("first.landed_at").over(Window.partitionBy("activity_id").orderBy("version_no"))
    return versions.select(
        "activity_id",
        "version_no",
        F.col("first.landed_at").alias("valid_from"),
        following.alias("valid_to"),
        F.col("first.ingest_seq").alias("first_ingest_seq"),
        "records",
        "first.run.*",
    )


def report_corrections(feed: DataFrame, publish_delay_days: int = PUBLISH_DELAY_DAYS) -> DataFrame:
    """Weekly totals per athlete that changed after the week's report went out.

    A report knows the records that landed before it was published. An activity belongs to
    the athlete and week of its latest known record, so a correction can take a run from
    one week to another. Which record is the latest differs from week to week: each record
    stands for its week only until the activity's next record is known there, which a
    window over the activity's few records tells without joining weeks and records.
    """
    records = accepted_runs(normalize_feed(feed, keep_columns=("landed_at",))).withColumn("week_start", week_start("activity_date"))
    latest = F.row_number().over(Window.partitionBy("activity_id").orderBy(F.desc("ingest_seq"))) == 1
    published_at = F.col("week_start").cast("timestamp_ntz") + F.make_dt_interval(F.lit(7 + publish_delay_days))
    # When the first of the records behind this one landed; from then on this one no longer counts.
    later = Window.partitionBy("activity_id").orderBy("ingest_seq").rowsBetween(1, Window.unboundedFollowing)
    superseded = F.min("landed_at").over(later)
    known = (F.col("landed_at") < published_at) & F.coalesce(superseded >= published_at, F.lit(True))
    states = records.select("athlete_id", "week_start", "distance_miles", "duration_s", latest.alias("current"), known.alias("published"))
    states = states.where("current or published")

    def totals(state: str):
        here = F.col(state)
        return [
            F.count_if(here).alias(f"{state}_runs"),
            F.coalesce(F.sum(F.when(here, F.col("distance_miles"))), F.lit(0.0)).alias(f"{state}_miles"),
            F.coalesce(F.sum(F.when(here, F.col("duration_s"))), F.lit(0)).cast("bigint").alias(f"{state}_duration_s"),
        ]

    weeks = states.groupBy("athlete_id", "week_start").agg(*totals("published"), *totals("current"))
    changed = (
        (F.col("published_runs") != F.col("current_runs"))
        | (F.col("published_duration_s") != F.col("current_duration_s"))
        | (F.abs(F.col("published_miles") - F.col("current_miles")) > 0.000001)
    )
    values = [f"{state}_{value}" for value in ("runs", "miles", "duration_s") for state in ("published", "current")]
    return weeks.where(changed).select("athlete_id", "week_start", *values)


def _cell(value: Column, tolerance: float) -> Column:
    return F.floor(value / (CELL * tolerance))


def with_reached_cells(rows: DataFrame, column: str, tolerance: float, cell: str) -> DataFrame:
    """One row for each cell, of CELL tolerances, that holds values within the tolerance of a column."""
    cells = F.sequence(_cell(F.col(column) - tolerance, tolerance), _cell(F.col(column) + tolerance, tolerance))
    return rows.select("*", F.explode(cells).alias(cell))


def duplicate_runs(
    entries: DataFrame, runs: DataFrame, duration_tol_s: int = DURATION_TOL_S, distance_tol_miles: float = DISTANCE_TOL_MILES
) -> DataFrame:
    """Typed entries and stored runs of the same athlete and day that differ by no more than both tolerances.

    entries are accepted run entries. Durations and distances are laid on a grid, and an
    entry looks only into the cells that its tolerances reach. This keeps an account that
    many people share from comparing all its runs of a day. Cells are CELL tolerances wide,
    so most entries reach a single one and are not multiplied.
    """
    # A little wider than the tolerance, so that rounding cannot leave a match out.
    far, long = distance_tol_miles * 1.01 + 1e-9, max(duration_tol_s, 1)

    typed = entries.select("entry_id", "athlete_id", "activity_date", F.col("duration_s").alias("_duration"), F.col("distance_miles").alias("_distance"))
    typed = with_reached_cells(with_reached_cells(typed, "_duration", long, "_row"), "_distance", far, "_column")
    stored = valid_runs(runs).select(
        "activity_id", "athlete_id", "activity_date", "duration_s", "distance_miles",
        _cell(F.col("duration_s"), long).alias("_row"), _cell(F.col("distance_miles"), far).alias("_column"),
    )
    pairs = typed.join(stored, ["athlete_id", "activity_date", "_row", "_column"]).select(
        "entry_id",
        "activity_id",
        "athlete_id",
        "activity_date",
        (F.col("_duration") - F.col("duration_s")).alias("duration_diff_s"),
        (F.col("_distance") - F.col("distance_miles")).alias("distance_diff_miles"),
    )
    return pairs.where((F.abs("duration_diff_s") <= duration_tol_s) & (F.abs("distance_diff_miles") <= distance_tol_miles))


def outlier_runs(runs: DataFrame, k: float = 5, min_runs: int = 10) -> DataFrame:
    """Runs whose pace lies more than k median deviations from the athlete's median pace.

    Athletes with fewer than min_runs valid runs have no row. holds_record tells whether
    the run is its athlete's fastest or longest. Both medians are exact and count whole
    seconds, of which there are few, so a shared account stays small in its task.
    """
    paced = with_derived_pace(valid_runs(runs)).select("activity_id", "athlete_id", "ts", "duration_s", "distance_miles", "pace_s")
    records = all_time_records(runs).where(F.col("run_count") >= min_runs).select("athlete_id", "fastest_activity_id", "longest_activity_id")
    usual = paced.groupBy("athlete_id").agg(F.median("pace_s").alias("median_pace_s"))
    apart = paced.join(usual.join(records, "athlete_id"), "athlete_id").withColumn("_apart", F.abs(F.col("pace_s") - F.col("median_pace_s")))
    spread = apart.groupBy("athlete_id").agg(F.median("_apart").alias("mad_s"))
    held = F.col("activity_id").isin(F.col("fastest_activity_id"), F.col("longest_activity_id"))
    return apart.join(spread, "athlete_id").where(F.col("_apart") > k * F.col("mad_s")).select(*paced.columns, "median_pace_s", "mad_s", held.alias("holds_record"))


def outlier_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs far from the athlete's usual pace, after the latest feed records are in."""
    return outlier_runs(upsert_runs_job(spark, data_dir))


def run_version_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every feed run with the period it held."""
    return run_version_history(read_feed(spark, data_dir))


def report_corrections_job(spark: SparkSession, data_dir: str, publish_delay_days: int = PUBLISH_DELAY_DAYS) -> DataFrame:
    """Weekly totals that changed after publication."""
    return report_corrections(read_feed(spark, data_dir), publish_delay_days)


def duplicate_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted run entries whose run is already stored."""
    return duplicate_runs(accepted(ingest_run_entries(read_run_entries(spark, data_dir))), read_runs(spark, data_dir))
