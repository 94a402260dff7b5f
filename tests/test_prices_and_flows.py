"""Prices, flows and forecasts on small documents made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridseries.operators import documents as docs
from gridseries.plans import flows, generation, jobs
from builders import document, landed, series

A, B = "10YTEST-A", "10YTEST-B"
ROOT = """mRID string, revisionNumber string, type string, createdDateTime string,
 `period.timeInterval` struct<start string, end string>, TimeSeries array<struct<
 `in_Domain.mRID` struct<`#text` string>, `out_Domain.mRID` struct<`#text` string>, `currency_Unit.name` string,
 `price_Measure_Unit.name` string, curveType string, Period struct<timeInterval struct<start string, end string>,
 resolution string, Point array<struct<position string, `price.amount` string, quantity string>>>>>"""


def published(spark, documents):
    rows = [(f"day_ahead_prices__X__{i}__0.json", dt.datetime(2024, 3, 2), json.dumps(x)) for i, x in enumerate(documents)]
    frame = spark.createDataFrame(rows, "object_name string, landed_at timestamp, doc string")
    return frame.select("object_name", "landed_at", F.from_json("doc", f"struct<{ROOT}>").alias("Publication_MarketDocument"))


def one(mrid, points, revision="1", curve="A03", resolution="PT60M", into=A, out=A, kind="A44", end="2024-03-01T05:00Z"):
    value = "price.amount" if kind == "A44" else "quantity"
    return {"mRID": mrid, "revisionNumber": revision, "type": kind, "createdDateTime": "2024-02-29T12:00:00Z", "TimeSeries": [{
        "in_Domain.mRID": {"#text": into}, "out_Domain.mRID": {"#text": out}, "currency_Unit.name": "EUR",
        "price_Measure_Unit.name": "MWH", "curveType": curve, "Period": {
            "timeInterval": {"start": "2024-03-01T00:00Z", "end": end}, "resolution": resolution,
            "Point": None if points is None else [{"position": p, value: v} for p, v in points]}}]}


def test_price_job_writes_both_tables(spark, data_root, tmp_path):
    counts = jobs.run_prices(spark, str(data_root / "sf0.001"), str(tmp_path / "prices"), str(tmp_path / "rejects"))
    assert counts["prices"] == spark.read.parquet(str(tmp_path / "prices")).count() > 0


def test_flows_are_net_of_the_opposite_direction(spark):
    given = published(spark, [
        one("f", [("1", "30"), ("2", "8"), ("3", None)], kind="A11", into=B, out=A),
        one("g", [("1", "50")], kind="A11", into=B, out=A, revision="2"),
        one("h", [("1", "20")], kind="A11", into=A, out=B), one("i", [("1", "1")], kind="A11", into=None, out=B)])
    points = flows.flow_points(given)
    found = {(x.from_area, x.measured_at.hour, x.flow, x.net) for x in flows.net_flows(points).collect()}
    assert found == {(A, 0, 50.0, 30.0), (A, 1, 8.0, 8.0), (B, 0, 20.0, -30.0)}
    assert {x.reason for x in points.collect()} == {None, "null_quantity", "missing_zone"}


def test_forecast_serves_all_slots_it_covers(spark):
    at = dt.datetime(2024, 3, 1)
    schema = "area string, measured_at timestamp, resolution string, quantity double, revision int, created_at timestamp, document_id string"
    forecasts = spark.createDataFrame([(A, at, "PT60M", 12.0, 1, at, "x"), (A, at, "PT30M", 9.0, 2, at, "y")], schema)
    slots = [(A, at, 10.0), (A, at + dt.timedelta(minutes=45), 0.0), (A, at + dt.timedelta(minutes=60), 5.0), (B, at, 1.0)]
    load = spark.createDataFrame(slots, "area string, measured_at timestamp, load double")
    found = {(x.measured_at.minute, x.forecast, x.error, x.abs_pct_error) for x in flows.forecast_errors(forecasts, load).collect()}
    assert found == {(0, 9.0, -1.0, 10.0), (45, 12.0, 12.0, None)}


def test_price_and_quantity_documents_normalize_alike(spark, data_root):
    header, rows = docs.normalize_documents(published(spark, [one("a", [("1", "2.5"), ("x", None)])]), "day_ahead_prices")
    row = rows.first()
    assert header.count() == 1 and [tuple(p) for p in row.points] == [(1, 2.5), (None, None)]
    assert (row.metric, row.in_area, row.unit, row.currency, row.resource_code) == ("day_ahead_prices", A, "MWH", "EUR", None)
    frame = landed(spark, [("total_generation__X__0__0.json", document("d", [series("B16", [(1, 5)])]))])
    assert docs.normalize_documents(frame, "total_generation")[1].schema == rows.schema
    with pytest.raises(docs.UnknownMetricError):
        generation.normalize_documents(spark, str(data_root / "missing"), ("wind_forecast",))
    assert generation.normalize_documents(spark, str(data_root / "sf0.001")).select("metric").distinct().count() >= 2
