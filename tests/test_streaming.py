"""Streaming jobs: a restarted stream equals one batch pass, without repeats."""

import tempfile

from pyspark.sql import functions as F

from gridseries.plans import weather
from gridseries.sinks.parts import read_parts
from gridseries.streaming import jobs
from helpers import same_rows


def _write_part(messages, folder, lo, hi):
    messages.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_restart_equals_batch(spark, data_root):
    messages = spark.read.parquet(str(data_root / "sf0.001" / "weather_messages.parquet"))
    work = tempfile.mkdtemp(prefix="gridseries-stream-")
    source, sink, bad, ckpt = (f"{work}/{n}" for n in ("source", "sink", "quarantine", "ckpt"))
    _write_part(messages, source, 0, 30)
    for q in jobs.run_weather_ingest(spark, jobs.message_stream(spark, source), sink, bad, ckpt):
        q.awaitTermination()
    _write_part(messages, source, 30, 10**9)
    for q in jobs.run_weather_ingest(spark, jobs.message_stream(spark, source), sink, bad, ckpt):
        q.awaitTermination()
    streamed = read_parts(spark, sink).select(*weather.INGEST_COLUMNS)
    batch = weather.decode_observations(messages)
    assert same_rows(streamed.collect(), batch.collect())
    assert streamed.count() == streamed.select("partition", "offset").distinct().count()


def test_stamp_keeps_fields_and_overwrites_times(spark):
    # Invented payloads for the test.
    rows = [("weather_observations", 0, 1, '{"id": 5, "main": {"temp": 270.5}, "created_time": "old"}'),
            ("weather_observations", 0, 2, "not json")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v string") \
        .withColumn("value", F.col("v").cast("binary")).drop("v")
    out = jobs.stamp_messages(df, jobs.DEFAULT_CLOCK).collect()
    assert len(out) == 1
    import json
    payload = json.loads(out[0].value)
    assert payload == {"id": 5, "main": {"temp": 270.5}, "measured_time": "2024-07-01T00:00:00",
                       "created_time": "2024-07-01T00:00:00"}
    assert out[0].key is None


def test_stamping_reads_the_fields_of_a_payload_once(spark):
    # Invented payloads for the test: repeated keys and times, no fields, nulls and texts that are no object.
    texts = ['{"a": 1, "b": null, "created_time": 1, "a": {"c": [2]}, "created_time": 2}', "{}", "[1]", '{"a": 1', None]
    df = spark.createDataFrame(list(enumerate(texts)), "offset bigint, v string").select(
        F.lit("weather_observations").alias("topic"), F.lit(0).alias("partition"), "offset", F.col("v").cast("binary").alias("value"))
    out = jobs.stamp_messages(df, jobs.DEFAULT_CLOCK)
    stamps = '"measured_time":"2024-07-01T00:00:00","created_time":"2024-07-01T00:00:00"}'
    assert {x.offset: x.value for x in out.collect()} == {0: '{"b":null,"a":{"c":[2]},' + stamps, 1: "{" + stamps}
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(MapType(") == 1


def test_latest_upsert_stream_matches_batch(spark, data_root):
    messages = spark.read.parquet(str(data_root / "sf0.001" / "weather_messages.parquet"))
    work = tempfile.mkdtemp(prefix="gridseries-upsert-")
    source = f"{work}/source"
    _write_part(messages, source, 0, 40)
    jobs.run_latest_upsert(jobs.message_stream(spark, source), f"{work}/table", f"{work}/ckpt").awaitTermination()
    _write_part(messages, source, 40, 10**9)
    jobs.run_latest_upsert(jobs.message_stream(spark, source), f"{work}/table", f"{work}/ckpt").awaitTermination()
    latest = jobs.read_latest_by_location(spark, f"{work}/table").select(
        "location_id", "name", "measured_time", "temp_k", "humidity", "wind_speed", "messages")
    batch = weather.latest_by_location(weather.decode_observations(messages))
    assert same_rows(latest.collect(), batch.collect())


def test_hourly_stats_stream_matches_batch(spark, data_root):
    messages = spark.read.parquet(str(data_root / "sf0.001" / "weather_messages.parquet"))
    work = tempfile.mkdtemp(prefix="gridseries-hourly-")
    source = f"{work}/source"
    _write_part(messages, source, 0, 25)
    jobs.run_hourly_stats(jobs.message_stream(spark, source), f"{work}/table", f"{work}/ckpt").awaitTermination()
    resent = messages.where(F.col("offset") < 25)
    resent.withColumn("offset", F.col("offset") + 100000).coalesce(1).write.mode("append").parquet(source)
    _write_part(messages, source, 25, 10**9)
    jobs.run_hourly_stats(jobs.message_stream(spark, source), f"{work}/table", f"{work}/ckpt").awaitTermination()
    streamed = jobs.read_hourly_stats(spark, f"{work}/table")
    batch = weather.hourly_stats(weather.decode_observations(messages))
    assert same_rows(streamed.collect(), batch.collect())


def test_stamp_publish_restart_without_repeats(spark, data_root):
    messages = spark.read.parquet(str(data_root / "sf0.001" / "weather_messages.parquet"))
    work = tempfile.mkdtemp(prefix="gridseries-publish-")
    source, sink, ckpt = f"{work}/source", f"{work}/sink", f"{work}/ckpt"
    _write_part(messages, source, 0, 30)
    jobs.run_stamp_publish(jobs.message_stream(spark, source), sink, ckpt, clock=jobs.DEFAULT_CLOCK).awaitTermination()
    _write_part(messages, source, 30, 10**9)
    jobs.run_stamp_publish(jobs.message_stream(spark, source), sink, ckpt, clock=jobs.DEFAULT_CLOCK).awaitTermination()
    published = spark.read.parquet(sink)
    batch = jobs.stamp_messages(messages, jobs.DEFAULT_CLOCK)
    assert published.count() == published.select("partition", "offset").distinct().count() == batch.count()
    assert same_rows(published.select("partition", "offset", "value").collect(),
                     batch.select("partition", "offset", "value").collect())


def test_deliver_to_memory(spark, data_root):
    work = tempfile.mkdtemp(prefix="gridseries-deliver-")
    messages = spark.read.parquet(str(data_root / "sf0.001" / "weather_messages.parquet"))
    _write_part(messages, f"{work}/source", 0, 10**9)
    decoded = weather.decode_observations(jobs.message_stream(spark, f"{work}/source"))
    q = jobs.deliver(decoded, fmt="memory", query_name="delivered_observations", checkpoint=f"{work}/ckpt",
                     available_now=True)
    q.awaitTermination()
    assert spark.table("delivered_observations").count() == weather.decode_observations(messages).count()
