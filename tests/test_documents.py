"""Document normalisation, alignment and rejects on small invented documents."""

import datetime as dt

from pyspark.sql import functions as F

from builders import base_document, document, landed, series
from gridseries.operators import documents as docs
from gridseries.plans.analytics import net_by_slot
from gridseries.plans.generation import stage_rows

NAME = "total_generation__10YTEST-AREA---X__202403010000__202403010045.json"
T0 = dt.datetime(2024, 3, 1, 0, 0)
T1 = dt.datetime(2024, 3, 1, 0, 15)
T2 = dt.datetime(2024, 3, 1, 0, 30)


def test_long_rows_of_base_document(spark):
    long = docs.generation_long(landed(spark, [(NAME, base_document())]))
    assert long.count() == 8
    labels = {r.label for r in long.select("label").distinct().collect()}
    assert labels == {"Solar - Actual Aggregated", "Hydro Pumped Storage - Actual Aggregated",
                      "Hydro Pumped Storage - Actual Consumption"}


def test_inner_and_outer_alignment(spark):
    pts = docs.long_points(landed(spark, [(NAME, base_document())]))
    inner = stage_rows(pts, "inner").orderBy("measured_at").collect()
    assert [r.measured_at for r in inner] == [T0, T2]
    outer = stage_rows(pts, "outer").orderBy("measured_at").collect()
    assert [r.measured_at for r in outer] == [T0, T1, T2]
    assert outer[1]["Hydro_Pumped_Storage___Actual_Aggregated"] is None
    assert outer[1]["Hydro_Pumped_Storage___Actual_Consumption"] == 2.0


def test_exact_copies_count_once(spark):
    frame = landed(spark, [(NAME, base_document()), (NAME, base_document())])
    assert docs.generation_long(frame).count() == 8


def test_positions_outside_the_window(spark):
    doc = document("doc-2", [series("B16", [(0, 1), (1, 5), (2, 6), (3, 7), (4, 8), (5, 9)])])
    frame = landed(spark, [(NAME, doc)])
    positions = sorted(r.position for r in docs.generation_long(frame).collect())
    assert positions == [1, 2, 3]
    rejects = {(r.position, r.reason) for r in docs.point_rejects(frame).collect()}
    assert rejects == {("0", "bad_position"), ("4", "bad_position"), ("5", "bad_position")}


def test_reject_reasons_in_order(spark):
    doc = document("doc-3", [
        series("B16", [(1, 5)], resolution="PT5M", mrid="1"),
        series(None, [(1, 5)], mrid="2"),
        series("B99", [(1, 5)], mrid="3"),
        series("B01", [(1, None), (2, "x"), (3, 1), (3, 2)], mrid="4"),
        series("B02", [], mrid="5"),
    ])
    got = sorted((r.series_pos, r.position, r.reason) for r in docs.point_rejects(landed(spark, [(NAME, doc)])).collect())
    assert got == [
        (1, "1", "unknown_resolution"), (2, "1", "null_code"), (3, "1", "unknown_code"),
        (4, "1", "null_quantity"), (4, "2", "bad_quantity"), (4, "3", "repeated_position"),
        (4, "3", "repeated_position"), (5, None, "no_points"),
    ]


def test_series_without_points_blocks_inner_rows(spark):
    doc = document("doc-4", [series("B16", [(1, 5), (2, 6), (3, 7)], mrid="1"), series("B01", [], mrid="2")])
    pts = docs.long_points(landed(spark, [(NAME, doc)]))
    assert stage_rows(pts, "inner").count() == 0
    assert stage_rows(pts, "outer").count() == 3


def test_repeated_label_cell_is_absent(spark):
    doc = document("doc-5", [series("B16", [(1, 5), (1, 6), (2, 7)], mrid="1")])
    pts = docs.long_points(landed(spark, [(NAME, doc)]))
    rows = stage_rows(pts, "outer").orderBy("measured_at").collect()
    assert [r.measured_at for r in rows] == [T1]


def test_calendar_resolution_multiplies_from_start(spark):
    doc = document("doc-6", [series("B16", [(1, 1), (2, 2), (3, 3)], start="2024-01-31T00:00Z",
                                    end="2024-05-01T00:00Z", resolution="P1M")],
                   start="2024-01-31T00:00Z", end="2024-05-01T00:00Z")
    long = docs.generation_long(landed(spark, [(NAME, doc)])).orderBy("position")
    assert [r.measured_at for r in long.collect()] == [
        dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 31)]


def test_plan_has_no_python_and_fixed_exchanges(spark):
    frame = landed(spark, [(NAME, base_document())])
    plan = stage_rows(docs.long_points(frame), "inner")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("Exchange") <= 3


def test_net_generation_rule(spark):
    pts = docs.long_points(landed(spark, [(NAME, base_document())]))
    net = net_by_slot(pts).where(F.col("resource_code") == "B10").orderBy("measured_at").collect()
    assert [r.net for r in net] == [39.0, -2.0, -30.0]
    assert [r.consumption for r in net] == [1.0, 2.0, 30.0]
