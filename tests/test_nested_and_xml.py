"""Nested-schema tools, XML conversion and lenient JSON reads."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from gridseries.sources import landing
from gridseries.sources.xml import parse_xml


def test_xml_conversion_rules():
    # Invented document for the test.
    body = ('<?xml version="1.0"?><p:Doc xmlns="urn:x" xmlns:p="urn:p"><mRID codingScheme="A01">ID1</mRID>'
            '<TS><v>1</v></TS><TS><v>2</v><e/></TS>\n  <note> keep </note></p:Doc>')
    doc = parse_xml(body)
    assert doc == {"Doc": {"@xmlns": "urn:x", "@xmlns:p": "urn:p",
                           "mRID": {"@codingScheme": "A01", "#text": "ID1"},
                           "TS": [{"v": "1"}, {"v": "2", "e": None}], "note": " keep "}}
    assert parse_xml("<a><b></a>") is None


def test_lenient_read_keeps_lone_objects(spark):
    schema = landing.stored_schema(landing.MARKET_DOCUMENT_SCHEMA)
    lone = {"GL_MarketDocument": {"mRID": "d", "TimeSeries": {"mRID": "1", "Period": {
        "resolution": "PT60M", "Point": {"position": "1", "quantity": "5"}}}}}
    listed = {"GL_MarketDocument": {"mRID": "d", "TimeSeries": [{"mRID": "1", "Period": [
        {"resolution": "PT60M", "Point": [{"position": "1", "quantity": "5"}, {"position": "2", "quantity": "6"}]},
        {"resolution": "PT60M", "Point": []}]}]}}
    df = spark.createDataFrame([(json.dumps(lone),), (json.dumps(listed),)], "t string")
    parsed = df.select(landing.parse_lenient(F.col("t"), schema).alias("d")).select("d.GL_MarketDocument.*")
    counts = parsed.select(
        F.size("TimeSeries").alias("s"),
        F.size(F.flatten(F.transform("TimeSeries", lambda s: s["Period"]))).alias("p"),
    ).collect()
    assert [(r.s, r.p) for r in counts] == [(1, 1), (1, 2)]
