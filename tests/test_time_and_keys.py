"""Time expressions and landing keys."""

import datetime as dt

from pyspark.sql import functions as F
from gridseries.functions.timefns import local_to_utc, parse_utc, request_bound


def test_parse_utc_formats(spark):
    df = spark.createDataFrame([("2024-01-01T00:15Z",), ("2024-01-02T03:04:05Z",), ("2024-01-01 00:00",)], "t string")
    got = [r[0] for r in df.select(parse_utc(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 15), dt.datetime(2024, 1, 2, 3, 4, 5), None]


def test_local_labels_across_clock_changes(spark):
    rows = [("202403310230", "Europe/Berlin"), ("202410270230", "Europe/Berlin"), ("202401011200", "Nowhere/Bad"),
            ("2024013", "Europe/Berlin")]
    df = spark.createDataFrame(rows, "l string, tz string")
    got = [r[0] for r in df.select(local_to_utc(F.col("l"), F.col("tz"))).collect()]
    assert got == [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 10, 27, 0, 30), None, None]


def test_request_bound_shift(spark):
    df = spark.createDataFrame([("202107010000", "Europe/Berlin"), ("202101010000", "Europe/Berlin")], "l string, tz string")
    got = [r[0] for r in df.select(request_bound(F.col("l"), F.col("tz"), 60)).collect()]
    assert got == [dt.datetime(2021, 6, 30, 23, 0), dt.datetime(2021, 1, 1, 0, 0)]
