"""Jobs against brute-force recomputations in plain Python on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from paceline import schemas
from paceline.plans import history, splits


def _run(activity_id, athlete, day, miles, duration=1800):
    t = dt.datetime.combine(day, dt.time(7, 0))
    return (activity_id, athlete, t, day, duration, miles, None, None, None, None, None, None, None, None, None, None, None)


def test_fitness_fatigue_recurrence(spark):
    rng = random.Random(7)
    start = dt.date(2025, 5, 1)
    rows, aid = [], 0
    for athlete in (1, 2):
        for offset in sorted(rng.sample(range(50), 12)):
            for _ in range(rng.choice([1, 1, 2])):
                aid += 1
                rows.append(_run(aid, athlete, start + dt.timedelta(days=offset), round(rng.uniform(1, 9), 3)))
    # made up for the test: a run after the report date and an invalid run, both ignored
    rows.append(_run(999, 1, dt.date(2025, 7, 1), 5.0))
    rows.append(_run(998, 2, dt.date(2025, 5, 3), -2.0))
    as_of = "2025-06-28 12:00:00"
    got = {(r.athlete_id, r.activity_date): r for r in history.daily_mileage_ewma(spark.createDataFrame(rows, schemas.RUNS), as_of).collect()}
    end = dt.date(2025, 6, 28)
    for athlete in (1, 2):
        days = {}
        for r in rows:
            if r[1] == athlete and r[3] <= end and r[5] > 0:
                days[r[3]] = days.get(r[3], 0.0) + r[5]
        d, fitness, fatigue = min(days), 0.0, 0.0
        while d <= end:
            m = days.get(d, 0.0)
            fitness = fitness + (m - fitness) / 42
            fatigue = fatigue + (m - fatigue) / 7
            row = got.pop((athlete, d))
            assert math.isclose(row.miles, m, rel_tol=1e-12, abs_tol=1e-12)
            assert math.isclose(row.fitness, fitness, rel_tol=1e-9) and math.isclose(row.fatigue, fatigue, rel_tol=1e-9)
            d += dt.timedelta(days=1)
    assert not got


def test_fastest_segment_brute_force(spark):
    rng = random.Random(11)
    day = dt.date(2025, 6, 1)
    runs = [_run(a, a % 3, day, 12.0, 7200) for a in range(1, 9)]
    rows = []
    for a in range(1, 9):
        miles = sorted(rng.sample(range(1, 12), rng.randint(1, 10)))
        rows += [(a, m, 500, rng.choice([400, 450, 500, 500, 520]), None, None) for m in miles]
    # made up for the test: an invalid split (pace over an hour) breaks its run's consecutive miles
    rows.append((1, 20, 500, 4000, None, None))
    got = {r.activity_id: (r.start_mile, r.segment_s) for r in splits.fastest_segment(
        spark.createDataFrame(rows, schemas.SPLITS), spark.createDataFrame(runs, schemas.RUNS)).collect()}
    expected = {}
    for a in range(1, 9):
        pace = {m: p for (aid, m, _, p, _, _) in rows if aid == a and p <= 3599}
        best = None
        for m in sorted(pace):
            if all(m + j in pace for j in range(3)):
                total = sum(pace[m + j] for j in range(3))
                if best is None or total < best[1]:
                    best = (m, total)
        if best:
            expected[a] = best
    assert got == expected
