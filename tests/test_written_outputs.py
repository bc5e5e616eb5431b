"""Tables that jobs write beside the one that they return."""

from __future__ import annotations

import os

from paceline.plans import reports, status, store
from paceline.sources.tables import read_feed, read_feed_details, read_pushups, read_runs, read_splits


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_and_status_lines(spark, small_dir, scratch):
    runs, pushups = read_runs(spark, small_dir), read_pushups(spark, small_dir)
    reports.weekly_report_job(spark, small_dir, out_dir=os.path.join(scratch, "report"))
    lines = spark.read.parquet(os.path.join(scratch, "report", "lines"))
    assert lines.count() and _rows(lines) == _rows(reports.format_report(runs))
    status.status_view_job(spark, small_dir, out_dir=os.path.join(scratch, "status"))
    for name, expected in zip(("daily_lines", "stats_lines"), status.status_screen(runs, pushups)):
        lines = spark.read.parquet(os.path.join(scratch, "status", name))
        assert lines.count() and _rows(lines) == _rows(expected)


def test_imports_equal_the_unwritten_plan(spark, small_dir, scratch):
    tables = [read(spark, small_dir) for read in (read_feed, read_feed_details, read_runs, read_splits)]
    expected = store.feed_import_tables(*tables)
    written = store.feed_import(*tables, os.path.join(scratch, "import"))
    splits = _rows(expected["splits"])
    assert _rows(written["runs"]) == _rows(expected["runs"])
    assert _rows(written["splits"]) == splits
    assert _rows(store.upsert_splits_job(spark, small_dir, os.path.join(scratch, "upsert"))) == splits
