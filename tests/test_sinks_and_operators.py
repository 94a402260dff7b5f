"""Writers (append, replace, landing folders, schema history) and time-grid
operators."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from builders import base_document, landed
from gridseries.operators import documents as docs
from gridseries.operators import timegrid
from gridseries.plans import generation, landings, staging
from gridseries.sinks import tables as sinks
from gridseries.sources import landing

NAME = "total_generation__10YTEST-AREA---X__202403010000__202403010045.json"


def test_append_counts_and_appends_again(spark):
    rows = generation.stage_rows(docs.long_points(landed(spark, [(NAME, base_document())])))
    path = tempfile.mkdtemp(prefix="gridseries-stage-") + "/staging"
    assert sinks.append_staging(rows, path) == 2
    assert sinks.append_staging(rows, path) == 2
    assert spark.read.parquet(path).count() == 4


def test_conform_rejects_unknown_and_null_required(spark):
    rows = generation.stage_rows(docs.long_points(landed(spark, [(NAME, base_document())])))
    with pytest.raises(sinks.SchemaMismatchError):
        sinks.conform_to_staging(rows.withColumn("surprise", F.lit(1)))
    broken = sinks.conform_to_staging(rows.withColumn("created_at", F.lit(None).cast("timestamp")))
    with pytest.raises(Exception):
        broken.collect()


def test_replace_is_rerun_safe_and_keeps_other_windows(spark, data_root):
    folder = str(data_root / "sf0.001")
    path = tempfile.mkdtemp(prefix="gridseries-replace-") + "/staging"
    merged = staging.restage_windows_replace(spark, folder)
    sinks.replace_staging(spark, merged, path)
    first = sorted(tuple(r) for r in spark.read.parquet(path).drop("day").collect())
    sinks.replace_staging(spark, staging.restage_windows_replace(spark, folder), path)
    second = sorted(tuple(r) for r in spark.read.parquet(path).drop("day").collect())
    assert first == second
    assert len(first) == merged.count()


def test_land_objects_overwrites_only_present_keys(spark, data_root):
    latest = landing.latest_landings(spark.read.parquet(str(data_root / "sf0.001" / "landed_bodies.parquet")))
    root = tempfile.mkdtemp(prefix="gridseries-land-") + "/landing"
    valid = latest.where("valid")
    sinks.land_objects(valid, root)
    total = spark.read.json(root).count()
    one = valid.limit(1).withColumn("body", F.lit("{}"))
    sinks.land_objects(one, root)
    after = spark.read.json(root)
    assert after.count() == total
    assert after.where(F.col("body") == "{}").count() == 1


def test_schema_history_appends_new_shapes_only(spark, data_root):
    shapes = landings.schema_versions(spark, str(data_root / "odd"))
    path = tempfile.mkdtemp(prefix="gridseries-schemas-") + "/history"
    n = sinks.append_schema_history(spark, shapes, path)
    assert n == shapes.count()
    assert sinks.append_schema_history(spark, shapes, path) == 0
    assert spark.read.parquet(path).count() == n


def test_time_index_inclusive_and_half_open(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1), "PT15M")],
                               "period_start timestamp, period_end timestamp, resolution string")
    assert timegrid.time_index(df).count() == 5
    assert timegrid.time_index(df, inclusive=False).count() == 4


def test_zoned_days_across_clock_change(spark):
    df = spark.createDataFrame([("Europe/Berlin", dt.datetime(2024, 3, 29, 23), dt.datetime(2024, 4, 1, 22), "P1D")],
                               "tz string, period_start timestamp, period_end timestamp, resolution string")
    got = [r.measured_at for r in timegrid.zoned_time_index(df).orderBy("position").collect()]
    assert got == [dt.datetime(2024, 3, 29, 23), dt.datetime(2024, 3, 30, 23), dt.datetime(2024, 3, 31, 22),
                   dt.datetime(2024, 4, 1, 22)]


def test_clip_require_and_sort(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, h), float(h)) for h in (3, 1, 2)] +
                               [(dt.datetime(2024, 1, 1, 4), None)], "measured_at timestamp, quantity double")
    clipped = timegrid.clip_period(df, dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 1, 3))
    assert sorted(r.quantity for r in clipped.collect()) == [1.0, 2.0]
    assert [r.quantity for r in timegrid.sort_by_time(clipped).collect()] == [1.0, 2.0]
    with pytest.raises(Exception):
        timegrid.require_quantity(df).collect()


def test_unknown_metric_fails_before_reading(spark):
    frame = landed(spark, [(NAME, base_document())])
    with pytest.raises(docs.UnknownMetricError):
        docs.normalize_documents(frame, "wind_forecast")
    header, series = docs.normalize_documents(frame, "total_generation")
    assert header.count() == 1 and series.count() == 3


def test_scan_landing_raises_when_nothing_landed(spark, data_root):
    md = spark.read.parquet(str(data_root / "sf0.001" / "market_documents.parquet"))
    with pytest.raises(landing.NothingLandedError):
        landing.scan_landing(md, "total_generation", "NO-SUCH-AREA", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))


def test_lone_objects_and_lists_give_the_same_long_rows(spark):
    # Invented bodies for the test: one JSON with lone objects, one XML twin.
    json_body = ('{"GL_MarketDocument": {"mRID": "d1", "revisionNumber": "1", "type": "A75", '
                 '"createdDateTime": "2024-03-01T01:00:00Z", '
                 '"time_Period.timeInterval": {"start": "2024-03-01T00:00Z", "end": "2024-03-01T01:00Z"}, '
                 '"TimeSeries": {"mRID": "1", "inBiddingZone_Domain.mRID": {"#text": "AREA-1", "@codingScheme": "A01"}, '
                 '"MktPSRType": {"psrType": "B16"}, "Period": {"timeInterval": {"start": "2024-03-01T00:00Z", '
                 '"end": "2024-03-01T01:00Z"}, "resolution": "PT60M", "Point": {"position": "1", "quantity": "12.5"}}}}}')
    xml_body = ('<GL_MarketDocument xmlns="urn:x"><mRID>d1</mRID><revisionNumber>1</revisionNumber><type>A75</type>'
                '<createdDateTime>2024-03-01T01:00:00Z</createdDateTime><time_Period.timeInterval><start>2024-03-01T00:00Z'
                '</start><end>2024-03-01T01:00Z</end></time_Period.timeInterval><TimeSeries><mRID>1</mRID>'
                '<inBiddingZone_Domain.mRID codingScheme="A01">AREA-1</inBiddingZone_Domain.mRID><MktPSRType>'
                '<psrType>B16</psrType></MktPSRType><Period><timeInterval><start>2024-03-01T00:00Z</start>'
                '<end>2024-03-01T01:00Z</end></timeInterval><resolution>PT60M</resolution><Point><position>1</position>'
                '<quantity>12.5</quantity></Point></Period></TimeSeries></GL_MarketDocument>')
    rows = [("total_generation__AREA-1__202403010000__202403010100.json", "application/json",
             dt.datetime(2024, 3, 1, 2), json_body),
            ("total_generation__AREA-1__202403010000__202403010100.xml", "application/xml",
             dt.datetime(2024, 3, 1, 2), xml_body)]
    bodies = spark.createDataFrame(rows, "object_name string, content_type string, landed_at timestamp, body string")
    parsed = landing.parsed_bodies(bodies, "GL_MarketDocument").where(F.col("GL_MarketDocument").isNotNull())
    long = docs.generation_long(parsed.select("object_name", "landed_at", "GL_MarketDocument"))
    got = sorted((r.object_name[-4:], r.label, r.measured_at, r.quantity) for r in long.collect())
    assert got == [(".xml", "Solar - Actual Aggregated", dt.datetime(2024, 3, 1), 12.5),
                   ("json", "Solar - Actual Aggregated", dt.datetime(2024, 3, 1), 12.5)]
