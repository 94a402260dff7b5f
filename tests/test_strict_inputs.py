"""Bad values beside good ones: each has its defined result and stops nothing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from gridseries.functions.jsontext import is_json, is_json_object
from gridseries.functions.timefns import instant_from_parts, local_to_utc
from gridseries.plans.jobs import merge_into_staging
from gridseries.plans.staging import MEASURES, STAGING_COLUMNS
from gridseries.plans.weather import distinct_locations_per_day
from gridseries.streaming.jobs import stamp_payload

# Deliberately broken JSON beside valid texts, made up for the test.
TEXTS = {
    '{"a": 1}': (True, True), ' {"a": {"b": [1, 2]}} \n': (True, True), '{"a": 1, "a": 2}': (True, True),
    "[1, 2]": (True, False), "3": (True, False), '{"a": 1} junk': (False, False), '{"a": 1}}': (False, False),
    "{'a': 1}": (False, False), '{"a": ': (False, False), "": (False, False), '{"a": 1},{"b": 2}': (False, False),
    None: (False, False),
}


def test_only_one_whole_value_is_json(spark):
    df = spark.createDataFrame([(x,) for x in TEXTS], "x string").select("x", is_json(F.col("x")), is_json_object(F.col("x")))
    assert {row[0]: (row[1], row[2]) for row in df.collect()} == TEXTS


def test_unknown_zones_give_null(spark):
    zones = ["Europe/Berlin", "+01:00", "+19:00", "Factory", "Mars/Base", "", None, "UTC"]
    df = spark.createDataFrame([(z,) for z in zones], "tz string")
    found = [x[0] is not None for x in df.select(local_to_utc(F.lit("202401010000"), F.col("tz"))).collect()]
    assert found == [True, True, False, False, False, False, False, True]


def test_far_instants_are_computed_and_overflow_is_null(spark):
    steps = F.array(*[F.lit(x) for x in (20_000_000, 1 << 60)])
    start = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp")
    row = spark.range(1).select(
        F.transform(steps, lambda k: instant_from_parts(start, F.lit(0), F.lit(60_000_000), k)).alias("x")).first()
    assert row.x[0] is not None and row.x[1] is None


def test_repeated_keys_keep_the_last_value(spark):
    text = F.lit('{"a": 1, "b": {"c": 2}, "a": 3, "measured_time": "x"}')
    value = spark.range(1).select(stamp_payload(text, F.lit("2024-01-01T00:00:00").cast("timestamp_ntz"))).first()[0]
    assert json.loads(value) == {"a": 3, "b": {"c": 2}, "measured_time": "2024-01-01T00:00:00", "created_time": "2024-01-01T00:00:00"}


def test_small_counts_of_locations_are_exact(spark):
    rows = spark.range(1, 100).select(
        F.explode(F.sequence(F.lit(1), "id")).alias("location_id"), F.expr("timestamp_ntz'2024-01-01' + make_interval(0,0,0,int(id))").alias("measured_time"))
    found = distinct_locations_per_day(rows).orderBy("day").collect()
    assert [x.locations for x in found] == list(range(1, 100))


def test_a_replaced_window_clears_all_its_days(spark, tmp_path):
    path = str(tmp_path / "staging")

    def row(day, hour, value):
        at = dt.datetime(2024, 1, day, hour)
        return {"measured_at": at, "created_at": at, "area": "Z", **dict.fromkeys(MEASURES), MEASURES[0]: value,
                "header_start": dt.datetime(2024, 1, 1), "header_end": dt.datetime(2024, 1, 3)}

    kinds = ", ".join(f"`{c}` {'string' if c == 'area' else 'timestamp' if c in ('measured_at', 'created_at') else 'double'}" for c in STAGING_COLUMNS)
    frame = lambda rows: spark.createDataFrame(rows, f"{kinds}, header_start timestamp, header_end timestamp")
    merge_into_staging(spark, frame([row(1, 0, 1.0), row(2, 0, 2.0)]), path)
    merge_into_staging(spark, frame([row(1, 5, 3.0)]), path)
    assert [x[0] for x in spark.read.parquet(path).select(f"`{MEASURES[0]}`").collect()] == [3.0]
