"""paceline: exercise-log analytics on Apache Spark.

The library cleans and validates manually typed and third-party feed activity
records, keeps tables of runs, per-mile splits and pushup sessions up to date
through batch and streaming imports, and computes histories, daily views,
trailing-window statistics and personal records for every athlete in one job.

Everything is expressed with DataFrame and Spark SQL operators so that Catalyst
can push filters into the Parquet scan, prune columns and plan partial
aggregation; Python runs inside tasks only where a recurrence has no built-in
operator (see ``paceline.plans.history.daily_mileage_ewma``).

Layout:

* ``paceline.functions``  column expressions: number, duration, date and time
  parsing, pace and text formatting.
* ``paceline.sources``    fixed-schema readers and writers for the stored tables,
  the landed feed, JSON and CSV exchange, and the table catalog.
* ``paceline.operators``  reusable table operators: validation, feed
  normalization, entry parsing, upserts, record selection.
* ``paceline.plans``      the jobs: reports, status, history, feed quality,
  splits analysis, imports and exports.
* ``paceline.streaming``  Structured Streaming forms of the imports and totals.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
