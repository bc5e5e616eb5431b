"""The migrated store: every row accounted for, and date windows that open only their days."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql.utils import AnalysisException

from paceline import schemas
from paceline.plans import migration, reports


@pytest.fixture(scope="module")
def tables(spark):
    """Made up for the test: runs on 60 days with one invalid run, an orphan split and repeated pushup rows."""
    days = [dt.datetime(2025, 5, 1, 7) + dt.timedelta(days=k) for k in range(60)]
    runs = [(k, k % 3, t, t.date(), 1800, -1.0 if k == 5 else 3.0, 999, *[None] * 10) for k, t in enumerate(days)]
    splits = [(k, m, 600, 600, None, None) for k in range(60) for m in (1, 2)] + [(7, 0, 600, 600, None, None), (777, 1, 600, 600, None, None)]
    pushups = [(1, days[3], days[3].date(), 20)] * 3 + [(1, days[3], days[3].date(), 0)]
    return [spark.createDataFrame(rows, schema) for rows, schema in ((runs, schemas.RUNS), (splits, schemas.SPLITS), (pushups, schemas.PUSHUPS))]


def test_rows_are_migrated_or_quarantined(spark, tables, scratch, capsys):
    manifest = {(r.table_name, r.activity_date): tuple(r)[2:] for r in migration.migrate_store(*tables, f"{scratch}/store").collect()}
    assert Counter(name for name, _ in manifest) == {"runs": 60, "splits": 61, "pushups": 1}
    assert manifest["runs", dt.date(2025, 5, 6)] == (1, 0, 1) and manifest["splits", dt.date(2025, 5, 6)] == (2, 0, 2)
    assert manifest["splits", dt.date(2025, 5, 8)] == (3, 2, 1) and manifest["splits", None] == (1, 0, 1)
    assert manifest["pushups", dt.date(2025, 5, 4)] == (4, 3, 1)
    assert os.path.isdir(f"{scratch}/store/runs/year=2025/month=05/day=07")
    stored = migration.read_day_table(spark, f"{scratch}/store", "runs").drop(*migration.DAY_FOLDERS)
    assert sorted(map(tuple, stored.collect())) == sorted(tuple(r) for r in tables[0].collect() if r.activity_id != 5)

    runs = migration.read_day_table(spark, f"{scratch}/store", "runs")
    week = reports.trailing_days(runs, "2025-06-20 12:00:00", 7)
    week.explain()
    assert re.search(r"PartitionFilters: \[[^]]*make_date", capsys.readouterr().out)
    assert sorted(map(tuple, reports.weekly_report(runs, "2025-06-20 12:00:00").collect())) == sorted(map(tuple, reports.weekly_report(tables[0], "2025-06-20 12:00:00").collect()))


def test_a_store_that_lost_rows_is_not_published(spark, tables, scratch, monkeypatch):
    whole = migration._open
    monkeypatch.setattr(migration, "_open", lambda spark, store, name: whole(spark, store, name).where("activity_id != 9") if name == "runs" else whole(spark, store, name))
    with pytest.raises(RuntimeError, match="runs on 2025-05-10"):
        migration.migrate_store(*tables, f"{scratch}/store")
    with pytest.raises(AnalysisException):
        migration.read_day_table(spark, f"{scratch}/store", "runs")
