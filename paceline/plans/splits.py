"""Per-mile split analysis: reading splits in order, stale and fastest splits, fastest
multi-mile segments and pacing profiles.

Splits meet their run through an equi-join on ``activity_id``; per-run work is
then keyed by run (a run has at most a few hundred miles), and per-athlete
records are aggregates with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paceline import schemas
from paceline.functions.numbers import is_finite
from paceline.operators.validate import VALID_RUNS_SQL, valid_runs, valid_splits
from paceline.sources.tables import read_runs, read_splits

# Consecutive miles in a segment.
SEGMENT_MILES = 3


def scan_splits(splits: DataFrame, runs: DataFrame) -> DataFrame:
    """Splits of stored runs in mile order, with each split's 1-based position within its run."""
    owned = splits.join(runs.select("activity_id"), "activity_id", "left_semi")
    position = F.row_number().over(Window.partitionBy("activity_id").orderBy("mile_number"))
    return owned.withColumn("position", position.cast("int")).orderBy("activity_id", "mile_number")


def stale_splits(splits: DataFrame, runs: DataFrame) -> DataFrame:
    """Stored splits past their run's distance (beyond the smallest whole mile not below it)."""
    lengths = runs.where((F.col("distance_miles") > 0) & is_finite(F.col("distance_miles"))).select(
        "activity_id", "distance_miles"
    )
    return (
        splits.join(lengths, "activity_id")
        .where(F.col("mile_number") > F.ceil("distance_miles"))
        .select(*schemas.SPLIT_COLUMNS, "distance_miles")
    )


def splits_of_valid_runs(splits: DataFrame, runs: DataFrame) -> DataFrame:
    """Valid splits whose run is stored and valid, with the run's athlete, time and date."""
    owners = valid_runs(runs).select("activity_id", "athlete_id", "ts", F.col("activity_date").alias("run_date"))
    return valid_splits(splits).join(owners, "activity_id")


def fastest_split(splits: DataFrame, runs: DataFrame) -> DataFrame:
    """Each athlete's fastest mile: lowest pace, then the newest run, highest id, lowest mile."""
    joined = splits_of_valid_runs(splits, runs)
    order = F.struct(-F.col("pace_s"), F.col("ts"), F.col("activity_id"), -F.col("mile_number"))
    best = joined.groupBy("athlete_id").agg(
        F.max_by(F.struct("activity_id", "mile_number", "pace_s", "run_date"), order).alias("b")
    )
    return best.select("athlete_id", "b.activity_id", "b.mile_number", "b.pace_s", "b.run_date")


def fastest_segment(splits: DataFrame, runs: DataFrame, k: int = SEGMENT_MILES) -> DataFrame:
    """For each run, its fastest stretch of ``k`` consecutive miles by summed pace (ties: lowest start).

    Each split contributes to the ``k`` segments that contain it; a segment is
    complete when all ``k`` contributions arrive. Grouping by (run, start mile)
    aggregates partially and needs no window or self-join.
    """
    joined = splits_of_valid_runs(splits, runs)
    starts = F.sequence(F.greatest(F.col("mile_number") - (k - 1), F.lit(1)), F.col("mile_number"))
    contributions = joined.select("activity_id", "athlete_id", "pace_s", F.explode(starts).alias("start_mile"))
    segments = (
        contributions.groupBy("activity_id", "athlete_id", "start_mile")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("pace_s").alias("segment_s"))
        .where(F.col("n") == k)
    )
    best = segments.groupBy("activity_id", "athlete_id").agg(
        F.min(F.struct("segment_s", "start_mile")).alias("b")
    )
    return best.select(
        "activity_id",
        "athlete_id",
        F.col("b.start_mile").cast("int").alias("start_mile"),
        F.col("b.segment_s").cast("bigint").alias("segment_s"),
    )


def split_pacing_profile(splits: DataFrame, runs: DataFrame) -> DataFrame:
    """First- and second-half mean pace, negative-split flag and pace spread of runs with 2+ valid splits."""
    joined = splits_of_valid_runs(splits, runs)
    per_run = Window.partitionBy("activity_id")
    ranked = joined.select(
        "activity_id",
        "athlete_id",
        "pace_s",
        F.count(F.lit(1)).over(per_run).alias("n"),
        F.row_number().over(per_run.orderBy("mile_number")).alias("rank"),
    )
    half = F.floor(F.col("n") / 2)
    profile = (
        ranked.where(F.col("n") >= 2)
        .groupBy("activity_id", "athlete_id")
        .agg(
            F.first("n").alias("splits_count"),
            F.avg(F.when(F.col("rank") <= half, F.col("pace_s"))).alias("first_half_pace"),
            F.avg(F.when(F.col("rank") > F.col("n") - half, F.col("pace_s"))).alias("second_half_pace"),
            (F.max("pace_s") - F.min("pace_s")).alias("pace_spread"),
        )
    )
    return profile.select(
        "activity_id",
        "athlete_id",
        F.col("splits_count").cast("int").alias("splits_count"),
        "first_half_pace",
        "second_half_pace",
        (F.col("second_half_pace") < F.col("first_half_pace")).alias("negative_split"),
        F.col("pace_spread").cast("int").alias("pace_spread"),
    )


def scan_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits of stored runs in mile order."""
    return scan_splits(read_splits(spark, data_dir), read_runs(spark, data_dir))


def stale_splits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits left over beyond their run's distance."""
    return stale_splits(read_splits(spark, data_dir), read_runs(spark, data_dir))


def fastest_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each athlete's fastest mile split."""
    return fastest_split(read_splits(spark, data_dir), read_runs(spark, data_dir))


def fastest_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's fastest three consecutive miles."""
    return fastest_segment(read_splits(spark, data_dir), read_runs(spark, data_dir))


def split_pacing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pacing profile of each run from its splits."""
    return split_pacing_profile(read_splits(spark, data_dir), read_runs(spark, data_dir))


# Reference SQL (DuckDB): splits past their run's distance.
STALE_SPLITS_SQL = """
SELECT s.*, r.distance_miles FROM splits s JOIN runs r USING (activity_id)
WHERE r.distance_miles > 0 AND isfinite(r.distance_miles) AND s.mile_number > ceil(r.distance_miles)
"""

# Reference SQL (DuckDB): each athlete's fastest valid split of a valid run.
FASTEST_SPLIT_SQL = """
WITH j AS (
  SELECT r.athlete_id, s.activity_id, s.mile_number, s.pace_s, r.activity_date AS run_date,
    row_number() OVER (PARTITION BY r.athlete_id ORDER BY s.pace_s, r.ts DESC, s.activity_id DESC, s.mile_number) AS k
  FROM splits s JOIN (""" + VALID_RUNS_SQL + """) r USING (activity_id)
  WHERE s.mile_number > 0 AND s.duration_s BETWEEN 0 AND 3599 AND s.pace_s BETWEEN 0 AND 3599)
SELECT athlete_id, activity_id, mile_number, pace_s, run_date FROM j WHERE k = 1
"""
