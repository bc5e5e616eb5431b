"""Erased athletes: every trace of them goes, and nothing else changes."""

from __future__ import annotations

from collections import Counter

import pytest

from paceline.plans.erasure import erase_athletes, erase_athletes_job, without_athletes
from paceline.schemas import TABLE_SCHEMAS
from paceline.sources.tables import read_table


def test_splits_go_with_their_run_or_feed_record(spark):
    # Made up for the test: athlete 1 is erased, athlete 2 stays.
    landed = spark.createDataFrame([(1, "10"), (1, "30"), (1, "40"), (1, "20"), (1, "no id"), (2, "50"), (None, "60")], "athlete_id long, activityId string")
    people = spark.createDataFrame([(1,), (1,), (2,), (2,), (None,)], "athlete_id long")
    tables = {
        "runs": spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "activity_id long, athlete_id long"),
        "splits": spark.createDataFrame([(a, 1) for a in (10, 11, 20, 20, 30, 40, 50, 60, 70, None)], "activity_id long, mile_number int"),
        "feed_activities": landed.where("activityId != '30'"), "feed_details": landed.where("activityId = '30'"),
        **{name: people for name in ("athletes", "pushups", "run_entries", "pushup_entries")},
    }
    kept = without_athletes(tables, [1, 1, 999])
    assert Counter(r.activity_id for r in kept["splits"].collect()) == Counter([20, 20, 50, 60, 70, None])
    assert [r.activity_id for r in kept["runs"].collect()] == [20]
    assert Counter(r.athlete_id for r in kept["pushups"].collect()) == {2: 2, None: 1}
    assert Counter(r.athlete_id for r in kept["feed_activities"].collect()) == {2: 1, None: 1}
    assert {name: rows.count() for name, rows in without_athletes(tables, []).items()} == {name: rows.count() for name, rows in tables.items()}


def test_erasing_again_removes_nothing(spark, small_dir, scratch):
    tables = {name: read_table(spark, small_dir, name) for name in TABLE_SCHEMAS}
    chosen = [r.athlete_id for r in tables["runs"].groupBy("athlete_id").count().orderBy("count", ascending=False).limit(2).collect()]
    report = {r.table_name: r for r in erase_athletes(tables, chosen, f"{scratch}/once").collect()}
    assert set(report) == set(TABLE_SCHEMAS) and report["runs"].removed_rows > 0 and report["splits"].removed_rows > 0
    for name, rows in tables.items():
        assert report[name].removed_rows + report[name].kept_rows == rows.count()
    again = erase_athletes_job(spark, f"{scratch}/once", reversed(chosen), f"{scratch}/twice").collect()
    assert {(r.table_name, r.removed_rows, r.kept_rows) for r in again} == {(name, 0, r.kept_rows) for name, r in report.items()}


@pytest.mark.parametrize("name", ["pushups", "runs"])
def test_other_rows_stay_as_they_were(spark, small_dir, name):
    tables = {table: read_table(spark, small_dir, table) for table in TABLE_SCHEMAS}
    someone = tables[name].first().athlete_id
    kept = without_athletes(tables, [someone])[name]
    assert Counter(map(repr, kept.collect())) == Counter(repr(r) for r in tables[name].collect() if r.athlete_id != someone)
