"""Column parsers and formatters on hand-built rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from paceline.functions.dates import clean_dates, local_timestamp, utc_offset_minutes
from paceline.functions.durations import clean_durations, hms_text, mmss_text, unpadded_hms_text, whole_seconds
from paceline.functions.numbers import decimal_value, integral_value
from paceline.functions.pace import derive_pace, distance_to_miles
from paceline.functions.text import one_decimal, weekday_date, weekday_date_time, whole_number


def values(spark, texts, expr, schema="t string"):
    df = spark.createDataFrame([(t,) for t in texts], schema)
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_clean_durations(spark):
    texts = ["0:5:7", "23:59:59", "00:00:00", "30:15", "24:00:00", "00:60:00", "00:-1:00", "00:01:1.5",
             None, "", "invalid_format", " 00:30:15 ", "００:３０:００", "1:2:3:4", "-0:00:05", "+1:00:00", "0 0:00:01"]
    assert values(spark, texts, clean_durations) == [
        307, 86399, 0, None, None, None, None, None, None, None, None, 1815, 1800, None, 5, 3600, None
    ]


def test_whole_seconds(spark):
    texts = ["1815.9", "0.5", "0", "-5", "86400", "abc", "", None, "NaN", "Infinity", "86399.99", "1e3"]
    assert values(spark, texts, whole_seconds) == [1815, 0, 0, None, None, None, None, None, None, None, 86399, 1000]


def test_decimal_and_integral(spark):
    got = values(spark, ["145.0", "8.5", "1.5d", "0x10", "+nan", "-Infinity", "1e2", "5,2", " 3"], decimal_value)
    assert got[0] == 145.0 and got[1] == 8.5 and got[2] is None and got[3] is None
    assert math.isnan(got[4]) and got[5] == float("-inf") and got[6] == 100.0 and got[7] is None and got[8] is None
    assert values(spark, ["145.0", "8.5", "150", "NaN", "1e10", None], integral_value) == [145, None, 150, None, None, None]


def test_distance_to_miles(spark):
    got = values(spark, ["5", "5000", "1000", "0", "-3.1", "NaN", "Infinity", "5,2", "", None], distance_to_miles)
    assert got[0] == 5 * 0.621371 and got[1] == 5 * 0.621371 and got[2] == 1000 * 0.621371
    assert got[3] == 0.0 and got[4] == -3.1 * 0.621371
    assert got[5:] == [None, None, None, None, None]


def test_local_timestamps(spark):
    texts = ["2025-06-07T22:20:00.9-04:00", "2025-06-07T22:20-04:00", "2025-06-07 22:20:00", "2025-06-07T22:20:00Z",
             "2025-06-07T22:20:00+0530", "2025-06-07", "2025", "2025-13-01T07:00:00", "2024-02-24T07:21:02.673+0",
             "06/07/2025 7:00 AM", "", None, "2025-06-07T24:00:00"]
    ts = values(spark, texts, local_timestamp)
    off = values(spark, texts, utc_offset_minutes)
    d = dt.datetime(2025, 6, 7, 22, 20)
    assert ts[:5] == [d, d, d, d, d] and ts[5] == dt.datetime(2025, 6, 7)
    assert ts[6:] == [None] * 7
    assert off[:6] == [-240, -240, 0, 0, 330, 0] and off[6:] == [None] * 7


def test_offsets_of_hours_alone_follow_a_time(spark):
    texts = ["2025-06-07T22:20:00.43-04", "2025-06-07 22:20+09", "2025-06-07-04:00", "2025-06-07+0530",
             "2025-06-07-04", "2025-06-07.5+04", "2025-06-07T22:20:00.866+1", "2025-06-07T22:20:00.4-05:"]
    evening, midnight = dt.datetime(2025, 6, 7, 22, 20), dt.datetime(2025, 6, 7)
    assert values(spark, texts, local_timestamp) == [evening, evening, midnight, midnight] + [None] * 4
    assert values(spark, texts, utc_offset_minutes) == [-240, 540, -240, 330] + [None] * 4


def test_clean_dates(spark):
    received = dt.datetime(2025, 6, 7, 9, 30, 15, 123456)
    texts = ["6/7/25", "2025-6-7", "06/07/68", "06/07/69", None, "", "06/07/2025", "02/30/25", "20250607", " ",
             "13/01/24", "June 7", "2025/06/07", "0000-01-01"]
    df = spark.createDataFrame([(t, received) for t in texts], "t string, r timestamp_ntz")
    got = [r[0] for r in df.select(clean_dates("t", "r")).collect()]
    june7 = dt.datetime(2025, 6, 7)
    assert got[:4] == [june7, june7, dt.datetime(2068, 6, 7), dt.datetime(1969, 6, 7)]
    assert got[4] == got[5] == dt.datetime(2025, 6, 7, 9, 30, 15)
    assert got[6:] == [None] * 8


def test_derive_pace(spark):
    df = spark.createDataFrame(
        [(1980, 1.1), (3599, 1.0), (0, 1.0), (1800, 3.0), (1800, 0.0), (None, 1.0), (1800, float("nan")), (1800, float("inf"))],
        "d int, m double",
    )
    assert [r[0] for r in df.select(derive_pace("d", "m")).collect()] == [1799, 3599, 0, 600, None, None, None, None]


def test_text_formats(spark):
    df = spark.createDataFrame([(585.2, 62.5, 2.25, 0.05, 546)], "a double, b double, c double, e double, s int")
    row = df.select(
        unpadded_hms_text(F.floor("a")), whole_number("b"), one_decimal("c"), one_decimal("e"), hms_text("s"), mmss_text("s")
    ).first()
    assert list(row) == ["0:09:45", "62", "2.2", "0.1", "00:09:06", "09:06"]
    d = spark.createDataFrame([(dt.datetime(2025, 6, 7, 7, 0),)], "t timestamp_ntz")
    assert d.select(weekday_date_time("t"), weekday_date(F.to_date("t"))).first() == ("Saturday 06/07/25 07:00 AM", "Saturday 06/07/25")
