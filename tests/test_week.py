"""One athlete's week, built by hand: statistics, report, records, daily view and display texts."""

from __future__ import annotations

import datetime as dt

import pytest

from paceline import schemas
from paceline.plans import reports, status

AS_OF = "2025-06-07 12:00:00"


def _run(activity_id, ts, duration_s, miles, hr, cadence):
    t = dt.datetime.fromisoformat(ts)
    return (activity_id, 7, t, t.date(), duration_s, miles, None, hr, None, None, cadence, None, None, None, None, None, None)


@pytest.fixture(scope="module")
def week(spark):
    runs = spark.createDataFrame(
        [
            _run(1, "2025-05-30 23:59:59", 1800, 3.0, 140, 170),
            _run(2, "2025-05-31 06:00:00", 1815, 3.2, None, None),
            _run(3, "2025-06-03 07:00:00", 1803, 3.0, None, None),
            _run(4, "2025-06-06 07:00:00", 1530, 2.5, 145, 180),
            _run(5, "2025-06-06 18:00:00", 1530, 2.8, 140, 180),
            _run(6, "2025-06-07 18:00:00", 1920, 3.2, None, 0),
            # made up for the test: an invalid run (negative distance) that every job must skip
            _run(9, "2025-06-05 08:00:00", 1500, -1.0, 150, 190),
        ],
        schemas.RUNS,
    )
    pushups = spark.createDataFrame(
        [
            (7, dt.datetime(2025, 6, 1, 10, 30), dt.date(2025, 6, 1), 75),
            (7, dt.datetime(2025, 6, 6, 20, 0), dt.date(2025, 6, 6), 25),
            (7, dt.datetime(2025, 6, 7, 0, 0), dt.date(2025, 6, 7), 100),
            (7, dt.datetime(2025, 6, 7, 9, 0), dt.date(2025, 6, 7), 50),
            (7, dt.datetime(2025, 6, 7, 9, 30), dt.date(2025, 6, 7), 0),
        ],
        schemas.PUSHUPS,
    )
    athletes = spark.createDataFrame([(7, "x", 0, "km", True, dt.date(2020, 1, 1)), (8, None, 0, "m", False, dt.date(2020, 1, 1))], schemas.ATHLETES)
    return athletes, runs, pushups


def test_status_statistics(week):
    athletes, runs, pushups = week
    rows = {r.athlete_id: r for r in status.activity_status(athletes, runs, pushups, AS_OF, 7).collect()}
    a = rows[7]
    assert (a.runs_total, a.pushups_total, a.pushups_total_count) == (5, 4, 250)
    assert a.runs_total_distance == pytest.approx(14.7) and a.runs_avg_distance == pytest.approx(2.94)
    assert a.pushups_avg_count == 62.5
    assert a.period_start == dt.datetime(2025, 5, 31, 12) and a.period_end == dt.datetime(2025, 6, 7, 12)
    idle = rows[8]
    assert (idle.runs_total, idle.runs_total_distance, idle.pushups_total, idle.pushups_avg_count) == (0, 0.0, 0, 0.0)
    stats = {r.activity: r for r in status.format_stats(status.activity_status(athletes, runs, pushups, AS_OF, 7)).where("athlete_id = 7").collect()}
    assert stats["Pushups"].average == "62 pushups/day" and stats["Running"].total == "14.7 miles"


def test_weekly_report_and_records(week):
    _, runs, _ = week
    r = reports.weekly_report(runs, AS_OF, 7).collect()[0]
    assert r.total_runs == 5 and r.total_miles == pytest.approx(14.7)
    assert r.avg_pace_s == pytest.approx(585.2) and r.avg_heart_rate == 142.5 and r.avg_cadence == 120.0
    assert (r.fastest_activity_id, r.longest_activity_id, r.highest_cadence_activity_id) == (5, 6, 5)
    lines = {x.line_no: x.value for x in reports.format_report(runs, AS_OF, 7).collect()}
    assert lines == {
        1: "5",
        2: "14.7",
        3: "0:09:45",
        4: "142 bpm",
        5: "120 spm",
        6: "2.8mi at 09:06/mi on 06/06/25",
        7: "3.2mi on 06/07/25",
        8: "180 spm on 06/06/25",
    }


def test_daily_view(week):
    _, runs, pushups = week
    got = sorted(
        (r.activity_date, r.distance_miles, r.duration_s, r.pace_s, r.reps)
        for r in status.daily_activity(runs, pushups, AS_OF, 7).collect()
    )
    assert got == [
        (dt.date(2025, 6, 1), 0.0, None, None, 75),
        (dt.date(2025, 6, 3), 3.0, 1803, 601, 0),
        (dt.date(2025, 6, 6), 2.5, 1530, 612, 25),
        (dt.date(2025, 6, 7), 0.0, None, None, 100),
    ]
    texts = status.format_daily_activity(status.daily_activity(runs, pushups, AS_OF, 7)).collect()
    assert [t.activity_date for t in texts] == sorted([t.activity_date for t in texts], reverse=True)
    first = texts[0]
    assert (first.date_text, first.distance_text, first.duration_text, first.pace_text, first.pushups_text) == (
        "Saturday 06/07/25", "-", "-", "-", "100"
    )


def test_status_view_keeps_stats_only_athletes(week):
    _, runs, pushups = week
    rows = status.status_view(runs, pushups, AS_OF, view_days=1, stats_days=30).collect()
    assert {r.activity_date for r in rows} == {dt.date(2025, 6, 6), dt.date(2025, 6, 7)}
    assert all(r.runs_total == 6 for r in rows)


def test_grouped_equals_single_athlete(week):
    _, runs, _ = week
    other = runs.withColumn("athlete_id", runs.athlete_id + 1).withColumn("activity_id", runs.activity_id + 100)
    both = reports.weekly_report(runs.unionByName(other), AS_OF, 7).where("athlete_id = 7").drop("athlete_id").collect()
    alone = reports.weekly_report(runs, AS_OF, 7).drop("athlete_id").collect()
    assert both == alone


def test_report_over_the_whole_log(week):
    _, runs, _ = week
    whole = reports.weekly_report(runs, AS_OF, 7, by=()).collect()
    assert whole == reports.weekly_report(runs, AS_OF, 7).drop("athlete_id").collect()
    assert reports.weekly_report(runs, "2001-01-01 00:00:00", 7, by=()).collect() == []
