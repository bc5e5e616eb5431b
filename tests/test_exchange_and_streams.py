"""Documents, CSV numbers, typed dates and commit logs that must not lose or invent rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paceline.functions.dates import SLASH_DATE_PATTERN, local_timestamp
from paceline.sources.exchange import _plain_decimal, import_run_documents, read_run_documents


def test_documents_are_loaded_or_quarantined_whole(spark, scratch):
    run = '{"kind":"run","athlete_id":1,"activity_id":%s,"doc":{"activity_id":%s,"date":"2025-06-07T07:00:00","duration":"00:30:00","distance_miles":3.0,"heart_rate_avg":%s,"splits":[]}}'
    # Made up for the test: one good run, a text in an integer field, a cut line, another kind.
    lines = [run % (1, 1, 140), run % (2, 2, '"fast"'), '{"kind":"run","athlete_id":1,', '{"kind":"swim","athlete_id":1}', '{"kind":"pushup","athlete_id":1,"doc":{"count":3}}']
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/docs")
    tables = import_run_documents(read_run_documents(spark, f"{scratch}/docs"))
    assert [r.activity_id for r in tables["runs"].collect()] == [1]
    quarantine = {r.document: r.reject_reason for r in tables["quarantine"].collect()}
    assert quarantine == {lines[1]: "unreadable", lines[2]: "unreadable", lines[3]: "unknown_kind"}


def test_plain_decimals_keep_every_double(spark):
    values = [1e21, 1e-19, -2.5e-7, 1.2345678901234567e19, 3.0, 0.001, 123456789.125, 5e-324, 1.7976931348623157e308, 0.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", _plain_decimal(F.col("x")).alias("text")).collect()
    assert all("E" not in r.text and float(r.text) == r.x for r in rows)


def test_trailing_line_breaks_are_not_dates(spark):
    rows = spark.createDataFrame([("2025-06-07T07:00:00", "6/7/25"), ("2025-06-07T07:00:00\n", "6/7/25\n")], "time string, day string")
    found = rows.select(local_timestamp("time").isNotNull().alias("time"), F.col("day").rlike(SLASH_DATE_PATTERN).alias("day")).collect()
    assert [tuple(r) for r in found] == [(True, True), (False, False)]
