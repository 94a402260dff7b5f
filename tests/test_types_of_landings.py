"""Schemas and types derived from landed text."""

import datetime as dt
import json

import pytest

from builders import landed
from gridseries.plans import jobs, landings
from gridseries.sources import landing
from gridseries.sources.jsonpaths import NOT_DOUBLE, NOT_INT, NOT_TIMESTAMP, misfits


def bodies(spark, texts):
    rows = [(f"m__{i}", "application/json", dt.datetime(2024, 3, 1 + i), x) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "object_name string, content_type string, landed_at timestamp, body string")


@pytest.mark.parametrize("text, fits", [
    ("12", "int"), ("-0", "int"), ("2147483648", "double"), ("1e3", "double"), ("-0.50", "double"), ("01", None), ("+1", None),
    (" 1", None), ("1.", None), (True, None), ("", None), ("١", None), ("2024-02-29T23:59Z", "timestamp"),
    ("2023-02-29T23:59Z", None), ("2024-01-01T00:00:61Z", None), ("2024-01-01 00:00Z", None), ("2024-01-01T00:00:00Z", "timestamp")])
def test_narrowest_type_of_a_value(text, fits):
    found = {"int": not misfits(text) & NOT_INT, "double": not misfits(text) & NOT_DOUBLE, "timestamp": not misfits(text) & NOT_TIMESTAMP}
    assert next((x for x, fit in found.items() if fit), None) == fits


def test_types_widen_within_a_version_and_change_between_versions(spark):
    texts = ['{"a": "1", "b": [{"c": null}, {"c": "2024-01-01T00:00Z"}]}', '{"b": {"c": null}, "a": 2.5}', '{"a": "x", "d": null}',
             '{"a": 7, "b": {"c": 1}, "d": true}', "not json", "[1]", "<a/>", None]
    found = {tuple(x) for x in landings.shape_types(bodies(spark, texts)).collect()}
    assert found == {
        ("m", 1, "a", "double", None, False), ("m", 1, "b/c", "timestamp", None, False),
        ("m", 2, "a", "string", "double", True), ("m", 2, "d", None, None, False),
        ("m", 3, "a", "int", "string", True), ("m", 3, "b/c", "int", "timestamp", True), ("m", 3, "d", "string", None, False)}


def test_versions_and_paths_are_those_of_the_shapes(spark, sf001):
    shapes = {(x.metric, x.version, p) for x in landings.schema_versions(spark, sf001).collect() for p in x.paths}
    typed = landings.typed_schema_history(spark, sf001)
    assert {(x.metric, x.version, x.path) for x in typed.collect()} == shapes
    plan = landings.schema_versions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_type_history_grows_by_what_is_new(spark, sf001, tmp_path):
    first = jobs.run_schema_types(spark, sf001, f"{tmp_path}/types", f"{tmp_path}/changes")
    again = jobs.run_schema_types(spark, sf001, f"{tmp_path}/types", f"{tmp_path}/changes")
    assert first["recorded"] > 0 == again["recorded"] and first["changed"] == again["changed"]


def test_inferred_scan_keeps_every_object_with_its_name(spark, sf001):
    texts = ['{"a": {"x.y": 1, "@z": "t"}, "l": {"p": 1}}', '{"a": {"x.y": 1.5}, "l": [{"p": 1}], "n": null}', "{", '{"a": {"x.y": 1, "@z": "t"}, "l": {"p": 1}}']
    found = {x.object_name: x for x in landing.scan_json_inferred(bodies(spark, texts)).collect()}
    assert len(found) == 4 and found["m__0"][1:] == found["m__3"][1:]
    assert (float(found["m__1"].a["x.y"]), found["m__0"].a["@z"], json.loads(found["m__0"].l), json.loads(found["m__1"].l)) == (
        1.5, "t", {"p": 1}, [{"p": 1}])
    assert found["m__2"]._corrupt_record == "{" and found["m__0"]._corrupt_record is None
    assert landing.scan_json_inferred(bodies(spark, ["{", None])).count() == 2
    rows = landings.scan_json_inferred(spark, sf001)
    given = landings.landed_bodies(spark, sf001).where("content_type = 'application/json'").select("object_name", "body").distinct()
    assert rows.count() == given.count() and "GL_MarketDocument" in rows.columns
