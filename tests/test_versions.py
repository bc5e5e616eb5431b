"""Versions, corrections and duplicates against plain Python over made-up feed records and entries."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paceline import schemas
from paceline.plans.history import latest_entries, runs_with_splits
from paceline.plans.store import feed_import_tables, insert_runs_with_splits
from paceline.plans.versions import duplicate_runs, outlier_runs, report_corrections, run_version_history, with_reached_cells
from paceline.sources.exchange import import_pushup_documents

MONDAY = dt.datetime(2025, 6, 2)


def landing(seq, activity, landed, start=MONDAY, duration="1800", distance="5", athlete=1, **fields):
    values = dict.fromkeys(schemas.FEED_FIELDS) | fields
    values |= {"activityId": activity, "startDateTimeLocal": start.isoformat(), "duration": duration, "distance": distance}
    return (seq, landed, athlete, *values.values())


@pytest.fixture(scope="module")
def landings():
    """Activities that land several times with few different values, so that versions come back."""
    rng = random.Random(4)
    rows = []
    for seq in range(400):
        day = MONDAY + dt.timedelta(days=rng.choice([0, 6, 7]))
        landed = MONDAY + dt.timedelta(days=rng.choice([1, 8, 9, 15, 16, 40]), seconds=seq)
        fields = {"heartRateAverage": rng.choice(["145", "145.0", None]), "weatherType": rng.choice(["Sun", "sun"])}
        rows.append(landing(seq, str(rng.randrange(1, 60)), landed, day, rng.choice(["1800", "1800.7", "0"]), athlete=rng.choice([1, 1, 1, 2]), **fields))
    return rows


def good_records(landings):
    """Accepted records per activity in arrival order: (seq, landed, the values that count)."""
    found = defaultdict(list)
    for row in landings:
        seq, landed, athlete, record = *row[:3], dict(zip(schemas.FEED_FIELDS, row[3:]))
        if record["duration"] != "0":
            heart = record["heartRateAverage"] and 145
            found[int(record["activityId"])].append((seq, landed, (athlete, record["startDateTimeLocal"], heart, record["weatherType"])))
    return found


def test_version_history(spark, landings):
    feed = spark.createDataFrame(landings, schemas.FEED_ACTIVITIES).repartition(4)
    expected = {}
    for activity, records in good_records(landings).items():
        versions = []
        for seq, landed, values in records:
            if not versions or versions[-1][2] != values:
                versions.append([seq, landed, values, 0])
            versions[-1][3] += 1
        for k, (seq, landed, values, n) in enumerate(versions):
            expected[activity, k + 1] = (landed, versions[k + 1][1] if k + 1 < len(versions) else None, seq, n, *values[:1], *values[2:])
    found = run_version_history(feed).collect()
    assert {(r.activity_id, r.version_no): (r.valid_from, r.valid_to, r.first_ingest_seq, r.records, r.athlete_id, r.heart_rate_avg, r.weather_type) for r in found} == expected
    assert len(found) == len(expected) > 100

    last = {r.activity_id: tuple(r[c] for c in schemas.RUN_COLUMNS) for r in sorted(found, key=lambda r: r.version_no)}
    nothing = (spark.createDataFrame([], s) for s in (schemas.FEED_DETAILS, schemas.RUNS, schemas.SPLITS))
    assert last == {r.activity_id: tuple(r) for r in feed_import_tables(feed, *nothing)["runs"].collect()}


def test_report_corrections(spark, landings):
    def week(start):
        day = dt.datetime.fromisoformat(start)
        return day - dt.timedelta(days=day.weekday())

    records, weeks = good_records(landings), {MONDAY, MONDAY + dt.timedelta(days=7)}
    totals = defaultdict(lambda: [0, 0])
    for rows in records.values():
        for state, known in ((0, {w: [r for r in rows if r[1] < w + dt.timedelta(days=9)] for w in weeks}), (1, dict.fromkeys(weeks, rows))):
            for w, some in known.items():
                if some and week(some[-1][2][1]) == w:
                    totals[some[-1][2][0], w.date()][state] += 1
    found = report_corrections(spark.createDataFrame(landings, schemas.FEED_ACTIVITIES)).collect()
    assert {(r.athlete_id, r.week_start): [r.published_runs, r.current_runs] for r in found} == {k: v for k, v in totals.items() if v[0] != v[1]}
    assert found and all(r.current_duration_s == 1800 * r.current_runs and abs(r.published_miles - r.published_runs * 5 * 0.621371) < 1e-9 for r in found)


def test_duplicate_runs_equal_comparing_all(spark):
    rng, day = random.Random(9), MONDAY.date()
    runs = [(a, rng.randrange(2), MONDAY, day, 1800 + rng.randrange(-150, 150), round(3 + rng.randrange(-4, 5) / 20, 2), *[None] * 11) for a in range(300)]
    entries = [(e, rng.randrange(2), day, 1800 + rng.randrange(-150, 150), round(3 + rng.randrange(-4, 5) / 20, 2)) for e in range(200)]
    typed = spark.createDataFrame(entries, "entry_id long, athlete_id long, activity_date date, duration_s int, distance_miles double")
    for seconds, miles in ((60, 0.1), (0, 0.0)):
        found = duplicate_runs(typed, spark.createDataFrame(runs, schemas.RUNS), seconds, miles).collect()
        expected = {
            (e[0], r[0]): (e[3] - r[4], e[4] - r[5]) for e in entries for r in runs if e[1] == r[1] and abs(e[3] - r[4]) <= seconds and abs(e[4] - r[5]) <= miles
        }
        assert {(r.entry_id, r.activity_id): (r.duration_diff_s, r.distance_diff_miles) for r in found} == expected
        assert len(found) == len(expected) > 0


def test_outlier_runs(spark):
    rng, rows = random.Random(3), []
    for a in range(60):
        pace = rng.choice([590, 600, 601, 610, 640, 1200, 300])
        rows.append((a, a % 2 if a < 50 else 7 + a % 5, MONDAY + dt.timedelta(hours=a), MONDAY.date(), pace * 3, 3.0, *[None] * 11))
    expected = {}
    for athlete in (0, 1):
        own = {r[0]: r[4] / 3 for r in rows if r[1] == athlete}
        middle = statistics.median(own.values())
        spread = statistics.median(abs(p - middle) for p in own.values())
        fastest, longest = max(own, key=lambda a: (-own[a], a)), max(own)
        expected |= {a: (middle, spread, a in (fastest, longest)) for a, p in own.items() if abs(p - middle) > 5 * spread}
    found = outlier_runs(spark.createDataFrame(rows, schemas.RUNS)).collect()
    assert {r.activity_id: (r.median_pace_s, r.mad_s, r.holds_record) for r in found} == expected and expected


def test_latest_entries_in_order(spark):
    runs = [(a, a % 3, MONDAY + dt.timedelta(hours=a // 2), MONDAY.date(), 1800, 3.0 if a != 9 else -1.0, *[None] * 11) for a in range(10)]
    splits = [(7, 2, 600, 600, None, None), (7, 1, 590, 590, None, None), (99, 1, 600, 600, None, None)]
    pushups = [(1, MONDAY, MONDAY.date(), 20)] * 2 + [(2, MONDAY, MONDAY.date(), 20), (5, MONDAY, MONDAY.date(), 30), (5, MONDAY + dt.timedelta(1), MONDAY.date(), 0)]
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((runs, schemas.RUNS), (splits, schemas.SPLITS), (pushups, schemas.PUSHUPS))]
    found = latest_entries(*tables, limit=3).collect()
    assert [(r.kind, r.position, r.activity_id, r.athlete_id, r.reps) for r in found] == [
        ("run", 1, 8, 2, None), ("run", 2, 7, 1, None), ("run", 3, 6, 0, None), ("pushup", 1, None, 5, 30), ("pushup", 2, None, 2, 20), ("pushup", 3, None, 1, 20),
    ]
    assert [s.mile_number for s in found[1].splits] == [1, 2] and found[0].splits == [] and found[3].splits is None
    nested = {r.activity_id: len(r.splits) for r in runs_with_splits(*tables[:2]).collect()}
    assert nested == {a: 2 * (a == 7) for a in range(10)}
    with pytest.raises(ValueError):
        latest_entries(*tables, limit=0)


def test_inserted_runs_bring_their_splits(spark, scratch):
    feed = spark.createDataFrame([landing(1, "50", MONDAY), landing(2, "50", MONDAY), landing(3, "60", MONDAY)], schemas.FEED_ACTIVITIES)
    miles = [{"duration": "500", "pace": "500", "heartRate": None, "cadence": None}] * 2
    details = spark.createDataFrame([(k, MONDAY, 1, a, miles) for k, a in enumerate(("50", "60"))], schemas.FEED_DETAILS)
    runs = spark.createDataFrame([(60, 1, MONDAY, MONDAY.date(), 1800, 3.0, *[None] * 11)], schemas.RUNS)
    splits = spark.createDataFrame([(50, 2, 611, 611, None, None), (60, 1, 622, 622, None, None)], schemas.SPLITS)
    tables = insert_runs_with_splits(feed, details, runs, splits, f"{scratch}/a")
    assert sorted((r.activity_id, r.mile_number, r.pace_s) for r in tables["splits"].collect()) == [(50, 1, 500), (50, 2, 611), (60, 1, 622)]
    assert [(r.activity_id, r.mile_number, r.reject_reason) for r in tables["refused_splits"].collect()] == [(50, 2, "duplicate_key")]
    assert sorted(r.ingest_seq for r in tables["quarantine"].collect()) == [2, 3]
    again = insert_runs_with_splits(feed, details, tables["runs"], tables["splits"], f"{scratch}/b")
    for name in ("runs", "splits"):
        assert sorted(map(tuple, again[name].collect()), key=repr) == sorted(map(tuple, tables[name].collect()), key=repr)


def test_pushup_documents_are_loaded_or_quarantined(spark):
    line = '{"kind":"pushup","athlete_id":3,"activity_id":null,"doc":{"date":%s,"count":%s}}'
    good = line % ('"2025-06-07T07:00:00"', 20)
    # Made up for the test: every reason for which a document is refused.
    bad = {
        line % ('"2025-06-07T07:00:00"', '"many"'): "unreadable", line % ('"2025-06-07T07:00:00"', 2.5): "unreadable", '{"kind":"pushup",': "unreadable",
        line % ("null", 20): "missing_field", line % ('"2025-06-31T07:00:00"', 20): "bad_date", line % ('"2025-06-07"', 20): "bad_date", line % ('"2025-06-07T07:00:00"', 0): "bad_count",
    }
    texts = spark.createDataFrame([(t,) for t in [good, good, *bad, '{"kind":"run","doc":{}}', ""]], "value string")
    tables = import_pushup_documents(texts)
    assert [tuple(r) for r in tables["pushups"].collect()] == [(3, dt.datetime(2025, 6, 7, 7), dt.date(2025, 6, 7), 20)] * 2
    assert {r.document: r.reject_reason for r in tables["quarantine"].collect()} == bad


def test_looking_for_duplicates_hardly_multiplies_entries(spark):
    entries = spark.range(2000).selectExpr("cast(id * 7 as int) as duration_s", "id * 0.013 as distance_miles")
    reached = with_reached_cells(with_reached_cells(entries, "duration_s", 60, "row"), "distance_miles", 0.1, "column")
    assert 2000 <= reached.count() < 2 * 2000
