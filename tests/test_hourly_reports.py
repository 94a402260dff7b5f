"""Gap filling, plant months, import shares, clouds and revision changes on small hand-written rows."""

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from builders import document, landed, series
from gridseries.operators.documents import long_points
from gridseries.plans import analytics, flows, weather


def at(hour, day=1, minute=0):
    return dt.datetime(2024, 3, day, hour, minute)


def test_gaps_of_three_hours_close_and_of_four_stay(spark):
    hours = {0: 10.0, 4: 50.0, 9: 0.0, 10: 5.0, 12: 7.0}
    rows = [("x", "B16", "Actual Aggregated", at(h), mw) for h, mw in hours.items()] + [("x", "B16", "Actual Consumption", at(2), 1.0)]
    hourly = spark.createDataFrame(rows, "area string, resource_code string, direction string, hour timestamp, mean_mw double")
    found = analytics.fill_gaps(hourly).where("direction = 'Actual Aggregated'").collect()
    assert sorted((x.hour.hour, x.mean_mw, x.filled) for x in found) == [
        (0, 10.0, False), (1, 20.0, True), (2, 30.0, True), (3, 40.0, True), (4, 50.0, False), (9, 0.0, False),
        (10, 5.0, False), (11, 6.0, True), (12, 7.0, False)]
    assert analytics.fill_gaps(hourly, max_gap=0).count() == len(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_filled_gaps_equal_a_walk_along_each_series(spark, data_root, folder):
    path = str(data_root / folder)
    hourly = sorted((x.area, x.resource_code, x.direction, x.hour, x.mean_mw) for x in
                    analytics.hourly_generation_by_resource(spark, path).collect())
    expected = {}
    for key, rows in groupby(hourly, lambda x: x[:3]):
        before = None
        for *_, hour, mw in rows:
            gap = int((hour - before[0]).total_seconds() // 3600) - 1 if before else 0
            for k in range(1, gap + 1) if gap <= 3 else ():
                expected[*key, before[0] + dt.timedelta(hours=k)] = (before[1] + (mw - before[1]) * k / (gap + 1), True)
            expected[*key, hour], before = (mw, False), (hour, mw)
    found = {(x.area, x.resource_code, x.direction, x.hour): (x.mean_mw, x.filled) for x in
             analytics.fill_generation_gaps(spark, path).collect()}
    assert found.keys() == expected.keys() and any(x[1] for x in found.values())
    assert all(found[k][1] == expected[k][1] and found[k][0] == pytest.approx(expected[k][0]) for k in expected)


def test_units_that_peak_at_different_times(spark):
    units = [("1", ("Dam", "u1"), [(1, 100), (2, 10), (3, 0)]), ("2", ("Dam", "u2"), [(1, 5), (2, 90), (3, 70)]),
             ("3", ("dam", "u3"), [(1, 1)]), ("4", None, [(1, 999)])]
    docs = landed(spark, [("per_plant_generation__x__202403010000__202403010045.json", document(
        "plants", [series("B12", points, mrid=i, plant=plant) for i, plant, points in units], doc_type="A73"))])
    found = {(x.plant_name, x.plant_id if "plant_id" in x else None): (x.month, x.energy_mwh, x.peak_mw, x.units)
             for by_id in (False, True) for x in analytics.monthly_plant_energy(long_points(docs), by_id).collect()}
    month = dt.date(2024, 3, 1)
    assert found == {
        ("Dam", None): (month, 275 / 4, 105.0, 2), ("dam", None): (month, 1 / 4, 1.0, 1),
        ("Dam", "u1"): (month, 110 / 4, 100.0, 1), ("Dam", "u2"): (month, 165 / 4, 90.0, 1), ("dam", "u3"): (month, 1 / 4, 1.0, 1)}


def test_both_sides_of_a_border_cancel_out(spark):
    rows = [("a", "b", at(0), "PT60M", 100.0), ("b", "a", at(0), "PT60M", 0.0), ("a", "c", at(0, minute=30), "PT30M", 40.0),
            ("a", "a", at(0), "PT60M", 7.0), ("b", "c", at(1), "PT60M", 5.0)]
    trades = spark.createDataFrame(rows, "from_area string, to_area string, measured_at timestamp, resolution string, flow double")
    load = spark.createDataFrame([(x, at(0), mwh) for x, mwh in (("a", 400.0), ("b", 200.0), ("c", 0.0), ("d", 9.0))],
                                 "area string, hour timestamp, load_mwh double")
    found = {x.area: (x.import_mwh, x.export_mwh, x.net_import_mwh, x.import_share) for x in flows.import_shares(trades, load).collect()}
    assert found == {"a": (0.0, 120.0, -120.0, -0.3), "b": (100.0, 0.0, 100.0, 0.5), "c": (20.0, 0.0, 20.0, None)}
    assert sum(x[2] for x in found.values()) == 0


def test_clouds_of_the_locations_in_an_area(spark):
    seen = [(1, at(9, minute=5), 50.0), (1, at(9, minute=5), 50.0), (1, at(9, minute=5), 70.0), (1, at(10), 0.0), (2, at(9), 10.0),
            (3, at(9), 20.0), (4, at(9), 30.0), (1, None, 90.0), (1, at(9), None)]
    observations = spark.createDataFrame(seen, "location_id long, measured_time timestamp_ntz, cloud_cover double")
    locations = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "location_id long, area string")
    solar = spark.createDataFrame([("a", at(9), 12.5), ("b", at(9), 1.0)], "area string, hour timestamp, solar_mwh double")
    found = {tuple(x) for x in weather.cloud_and_solar(observations, locations, solar).collect()}
    assert found == {("a", at(9), 1, 2, 60.0, 12.5), ("a", at(9), 2, 1, 10.0, 12.5)}


def test_solar_alone_is_picked_by_revisions_of_all_resources(spark, tmp_path):
    solar, gas = (series(code, [(1, 4), (2, 8), (3, None)]) for code in ("B16", "B04"))
    used = series("B16", [(1, 100)], in_zone=False)
    later = {"start": "2024-03-01T01:00Z", "end": "2024-03-01T01:45Z"}
    docs = [("a", document("d1", [solar, gas], revision="1")), ("a", document("d2", [gas], revision="2")),
            ("b", document("d3", [series("B16", [(1, 4)], **later)], **later, revision="1")),
            ("b", document("d4", [series("B16", [(1, 6), (2, 10)], **later), used], **later, revision="2")),
            ("b", document("d5", [series("B16", [(1, None)], **later), series(None, [(1, 9)], **later)], **later, revision="3"))]
    landed(spark, [*docs, docs[3]]).write.parquet(f"{tmp_path}/market_documents.parquet")
    is_solar = (F.col("resource_code") == "B16") & (F.col("direction") == "Actual Aggregated")
    everything = analytics.hourly_generation_by_resource(spark, str(tmp_path))
    only = analytics.hourly_generation_by_resource(spark, str(tmp_path), only=is_solar)
    assert [(x.hour, x.energy_mwh, x.mean_mw, x.points) for x in only.collect()] == [(at(1), 4.0, 8.0, 2)]
    assert only.collect() == everything.where(is_solar).collect()


def test_only_solar_sums_are_moved_for_clouds_and_solar(spark, sf001):
    plan = weather.zone_hourly_weather_generation(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert " = B16)" in plan.split("Window [")[1]  # what stands below the pick of revisions


def test_changes_against_a_revision_without_valid_points(spark):
    name = "total_generation__x__202403010000__202403010045.json"
    docs = landed(spark, [
        (name, document("d1", [series("B16", [(1, 5), (2, 6)])], revision="1")),
        (name, document("d2", [series("B16", [(1, 5), (2, 7), (3, 8)])], revision="2")),
        (f"{name}.x", document("d3", [series("B16", [(1, 5)])], revision="1")),
        (f"{name}.x", document("d4", [series("B16", [(1, 6)])], revision="2")),
        (f"{name}.x", document("d5", [series("B16", [(1, None)])], revision="3"))])
    points = long_points(docs)
    latest = spark.createDataFrame([(name, "d2"), (f"{name}.x", "d5")], "object_name string, document_id string")
    found = {(x.object_name, x.measured_at.minute, x.old_quantity, x.new_quantity) for x in analytics.revision_changes(points, latest).collect()}
    assert found == {(name, 15, 6.0, 7.0), (name, 30, None, 8.0), (f"{name}.x", 0, 5.0, None)}
