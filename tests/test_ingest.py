"""One ingest run over JSON and XML landings of every kind."""

import datetime as dt
import json
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import functions as F

from builders import document, series
from gridseries.plans import ingest, landings


def xml(name, value):
    """A document as XML: '@' names are attributes, '#text' is text beside them, lists repeat their element."""
    if isinstance(value, list):
        return "".join(xml(name, x) for x in value)
    if value is None:
        return ""
    if not isinstance(value, dict):
        return f"<{name}>{escape(str(value))}</{name}>"
    attributes = "".join(f' {k[1:]}="{v}"' for k, v in value.items() if k.startswith("@") and v is not None)
    inner = "".join(escape(v) if k == "#text" else xml(k, v) for k, v in value.items() if not k.startswith("@"))
    return f"<{name}{attributes}>{inner}</{name}>"


def price_document(amounts, created="2024-03-01T01:00:00Z"):
    zone = {"#text": "10YTEST-AREA---X", "@codingScheme": "A01"}
    interval = {"start": "2024-03-01T00:00Z", "end": "2024-03-01T03:00Z"}
    points = [{"position": str(i), "price.amount": x} for i, x in amounts]
    return {"mRID": "p1", "revisionNumber": "1", "type": "A44", "createdDateTime": created, "period.timeInterval": interval,
            "TimeSeries": {"mRID": "1", "in_Domain.mRID": zone, "curveType": "A03",
                           "Period": {"timeInterval": interval, "resolution": "PT60M", "Point": points}}}


#: Made-up landings: metric, root, document, expected outcome, valid points, reason code.
GL, PRICES = "GL_MarketDocument", "Publication_MarketDocument"
DOCUMENTS = [
    ("total_generation", GL, document("d1", [series("B16", [(1, 5), (2, 6), (9, 7)]), series("B99", [(1, 1)])]), "staged", 2, None),
    ("total_generation", GL, document("d2", series("B16", [(1, 5)])), "staged", 1, None),  # a lone series is no list
    ("total_load", GL, document("d3", [series(None, [(1, 70), (2, None)], in_zone=False)], doc_type="A65"), "staged", 1, None),
    ("total_generation", GL, document("d4", [series("B16", [(1, "many")])]), "no_points", 0, None),
    ("total_generation", GL, document("d5", [series("B16", [(1, 5)])], created="yesterday"), "bad_header", 0, None),
    ("total_generation", GL, document(None, [series("B16", [(1, 5)])]), "bad_header", 0, None),
    ("day_ahead_prices", PRICES, price_document([(1, "5.5"), (3, "-1"), (4, "9"), (2, None)]), "staged", 2, None),
    ("day_ahead_prices", PRICES, price_document([(1, "5")], created="2024-03-01"), "bad_header", 0, None),
    ("total_load", "Acknowledgement_MarketDocument", {"mRID": "a", "Reason": [{"code": "999"}, {"code": "1"}]}, "no_data", 0, "999"),
    ("total_load", "Acknowledgement_MarketDocument", {"mRID": "a", "Reason": {"code": "998", "text": "x"}}, "no_data", 0, "998"),
    ("total_load", "Other_Document", {"mRID": "o"}, "unknown_root", 0, None),
]


@pytest.fixture(scope="module")
def objects(spark):
    rows, expected = [], {}
    for i, (metric, root, doc, *outcome) in enumerate(DOCUMENTS):
        for kind, body in (("json", json.dumps({root: doc})), ("xml", xml(root, doc))):
            rows += [(f"{metric}__{i}.{kind}", f"application/{kind}", body)] * 2
            expected[f"{metric}__{i}.{kind}"] = (metric, *outcome)
    for i, (kind, body) in enumerate([("json", ""), ("xml", ""), ("json", '{"GL_MarketDocument": {'), ("xml", "<a><b></a>"), ("json", "<a/>"),
                                      ("xml", "{}"), ("json", "{} {}")]):
        rows.append((f"broken__{i}", f"application/{kind}", body))
        expected[f"broken__{i}"] = ("broken", "unreadable", 0, None)
    landed = spark.createDataFrame(rows, "object_name string, content_type string, body string").withColumn(
        "landed_at", F.lit(dt.datetime(2024, 3, 1, 2)))
    return landed, expected


def test_every_object_has_one_outcome_as_json_and_as_xml(objects):
    landed, expected = objects
    found = ingest.read_objects(landed).select(*ingest.OUTCOME_COLUMNS).collect()
    assert len(found) == len(expected)
    assert {x.object_name: tuple(x)[1:] for x in found} == expected


def test_a_run_fills_all_tables_and_goes_on_past_bad_objects(spark, objects, tmp_path):
    landed, expected = objects
    landed = landed.where("object_name not like '%.xml'")  # one name for each document
    counts = ingest.run_ingest(spark, landed, str(tmp_path))
    table = lambda name: spark.read.parquet(f"{tmp_path}/{name}")
    assert sum(counts.values()) == len(DOCUMENTS) + 7 == table("outcomes").count()
    assert table("quarantine").where("outcome = 'unreadable'").count() == 7
    solar = "`Solar___Actual_Aggregated`"
    assert {x[0] for x in table("generation").select(solar).collect()} == {5.0, 6.0}
    assert [x.load for x in table("load").collect()] == [70.0]
    assert sorted((x.measured_at.hour, x.price, x.filled) for x in table("prices").collect()) == [(0, 5.5, False), (1, 5.5, True), (2, -1.0, False)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_points_are_those_of_the_long_table(spark, data_root, folder):
    path = str(data_root / folder)
    counted = ingest.ingest_landings(spark, path).where("metric <> 'day_ahead_prices'").dropDuplicates(["object_name", "points"])
    rows = landings.landed_bodies_long(spark, path)
    long = {x.object_name: x.n for x in rows.groupBy("object_name", "document_id").agg(F.count("*").alias("n")).collect()}
    found = {x.object_name: x.points for x in counted.collect() if x.points}
    assert found.keys() == long.keys() and found


def test_each_body_is_parsed_once(objects):
    plan = ingest.read_objects(objects[0])._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"StructField({root},") for root in (GL, PRICES)] == [1, 1]


def test_fields_of_an_unexpected_kind_leave_the_others_readable(spark):
    # Made-up documents: each has text, a number, null or a list where an object or a list of objects is expected.
    good = document("d", [series("B16", [(1, 5)])])
    odd = {"text header": good | {"time_Period.timeInterval": "x"}, "null series": good | {"TimeSeries": None},
           "number series": good | {"TimeSeries": 5}, "mixed series": good | {"TimeSeries": [None, *good["TimeSeries"]]},
           "list sender": good | {"sender_MarketParticipant.mRID": [1]}, "text root": "x"}
    landed = spark.createDataFrame([(k, json.dumps({GL: v})) for k, v in odd.items()], "object_name string, body string").select(
        "object_name", F.lit("application/json").alias("content_type"), F.lit(dt.datetime(2024, 3, 1)).alias("landed_at"), "body")
    found = {x.object_name: (x.outcome, x.points) for x in ingest.read_objects(landed).collect()}
    assert found == {"text header": ("bad_header", 0), "null series": ("no_points", 0), "number series": ("no_points", 0),
                     "mixed series": ("staged", 1), "list sender": ("staged", 1), "text root": ("bad_header", 0)}
