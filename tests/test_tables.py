"""Feed normalization, detail splits, upserts, inserts and new ids on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paceline import schemas
from paceline.operators.feed import explode_feed_splits, normalize_feed

LANDED = dt.datetime(2025, 6, 8, 1, 0)


def feed_row(seq, activity_id="101", start="2025-06-07T22:20:00-04:00", duration="1815.9", distance="5", **extra):
    fields = {name: None for name in schemas.FEED_FIELDS}
    fields.update(activityId=activity_id, startDateTimeLocal=start, duration=duration, distance=distance, **extra)
    return (seq, LANDED, 1, *[fields[n] for n in schemas.FEED_FIELDS])


def test_normalize_feed_reasons(spark):
    rows = [
        feed_row(1),
        feed_row(2, start=""),
        feed_row(3, start="yesterday"),
        feed_row(4, duration="0"),
        feed_row(5, duration="-5"),
        feed_row(6, distance="0"),
        feed_row(7, distance="NaN"),
        feed_row(8, windSpeed="8.5"),
        feed_row(9, duration="86399", distance="1"),
        feed_row(10, activity_id="0"),
        feed_row(11, heartRateAverage="145.0", temperature="-0.5", weatherType=" Sunny "),
        feed_row(12, duration="0.5"),
        feed_row(13, distance="5,2"),
    ]
    out = {r.ingest_seq: r for r in normalize_feed(spark.createDataFrame(rows, schemas.FEED_ACTIVITIES)).collect()}
    reasons = {k: v.reject_reason for k, v in out.items()}
    assert reasons == {
        1: None, 2: "missing_date", 3: "bad_date", 4: "missing_duration", 5: "bad_duration", 6: "missing_distance",
        7: "bad_distance", 8: "bad_field", 9: "bad_pace", 10: "missing_id", 11: None, 12: None, 13: "bad_distance",
    }
    good = out[1]
    assert (good.activity_id, good.ts, good.duration_s, good.pace_s) == (101, dt.datetime(2025, 6, 7, 22, 20), 1815, 584)
    assert good.distance_miles == 5 * 0.621371
    assert (out[11].heart_rate_avg, out[11].temperature, out[11].weather_type) == (145, -0.5, " Sunny ")
    assert out[12].duration_s == 0
    assert out[2].athlete_id == 1 and out[2].ts is None


def test_explode_feed_splits(spark):
    def split(d, p, h=None, c=None):
        return {"duration": d, "pace": p, "heartRate": h, "cadence": c}

    docs = [
        (1, LANDED, 1, "101", [split("510.7", "510.2", "150.0"), split(None, None)]),
        (2, LANDED, 1, "102", [split("500", "500"), split("500", "3600")]),
        (3, LANDED, 1, "103", []),
        (4, LANDED, 1, "104", None),
        (5, LANDED, 1, "0", [split("500", "500")]),
        (6, LANDED, 1, "106", [split("500", "9:30")]),
    ]
    got = sorted(tuple(r) for r in explode_feed_splits(spark.createDataFrame(docs, schemas.FEED_DETAILS)).collect())
    assert got == [(1, 101, 1, 510, 510, 150, None), (1, 101, 2, 0, 0, None, None)]


def _runs(spark, rows):
    return spark.createDataFrame(rows, schemas.RUNS)


def test_reject_rows_keep_only_identifiers(spark):
    df = normalize_feed(spark.createDataFrame([feed_row(1, distance="-3")], schemas.FEED_ACTIVITIES))
    row = df.collect()[0]
    assert row.reject_reason == "bad_distance"
    assert all(row[c] is None for c in df.columns if c not in ("ingest_seq", "athlete_id", "reject_reason"))
    assert df.where(F.col("reject_reason").isNull()).count() == 0
