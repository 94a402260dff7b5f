"""Weather message topic: decoding, quarantine and analyses.

The decoding and classification functions work on batch and streaming
DataFrames alike (``gridseries.streaming.jobs`` runs them as streams); the
analyses here read the topic as a table, which equals one full pass of the
stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.sources.jsonpaths import json_typed_paths
from gridseries.functions.jsontext import is_json_object
from gridseries.sources.tables import read_table

WEATHER_TOPIC = "weather_observations"

# Fields of an observation payload that the consumer decodes; every value is
# read as text first so numbers given as strings survive.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.StringType()), T.StructField("lat", T.StringType())])),
    T.StructField("weather", T.ArrayType(T.StructType([T.StructField("main", T.StringType())]))),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.StringType()), T.StructField("pressure", T.StringType()),
        T.StructField("humidity", T.StringType())])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.StringType())])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.StringType())])),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.StringType()),
    T.StructField("measured_time", T.StringType()),
    T.StructField("created_time", T.StringType()),
])

ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"

INGEST_COLUMNS = [
    "partition", "offset", "timestamp", "location_id", "name", "lat", "lon", "temp_k", "humidity",
    "pressure", "wind_speed", "conditions", "measured_time", "created_time",
]


def weather_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_messages")


def value_text(value: Column) -> Column:
    """Message payload as text; null when the bytes are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def local_time(text: Column) -> Column:
    """ISO local date-time text as ``timestamp_ntz``; null otherwise."""
    return F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp_ntz"))


def _num(c: Column, to: str) -> Column:
    return c.try_cast("double").try_cast(to) if to != "double" else c.try_cast("double")


def classify(messages: DataFrame) -> DataFrame:
    """Adds ``text``, ``payload`` (decoded fields) and ``reason`` (null for a
    good observation) to each message. Works on streams too."""
    text = value_text(F.col("value"))
    with_text = messages.withColumn("text", text)
    obj = is_json_object(F.col("text"))
    payload = F.when(obj, F.from_json(F.col("text"), PAYLOAD_SCHEMA))
    p = F.col("payload")
    # Read as text, a number 200 and a string "200" both give "200".
    cod = p.getField("cod")
    reason = (
        F.when(~obj, F.lit("not_json"))
        .when(cod.isNotNull() & (cod != "200"), F.lit("service_error"))
        .when(p.getField("id").isNull() | p.getField("main").getField("temp").isNull()
              | p.getField("measured_time").isNull(), F.lit("missing_field"))
        .when(local_time(p.getField("measured_time")).isNull(), F.lit("bad_time"))
    )
    return (with_text.withColumn("payload", payload).withColumn("cod_text", cod)
            .withColumn("reason", reason))


def decode_observations(messages: DataFrame, extra: bool = False) -> DataFrame:
    """Observation rows of the weather topic: JSON objects with cod 200.

    Missing fields give null. Stream/batch agnostic (pure projection).
    """
    c = classify(messages.where(F.col("topic") == WEATHER_TOPIC))
    p = F.col("payload")
    good = c.where(is_json_object(F.col("text")) & (F.col("cod_text") == "200"))
    cols = [
        F.col("partition"), F.col("offset"), F.col("timestamp"),
        _num(p.getField("id"), "bigint").alias("location_id"),
        p.getField("name").alias("name"),
        _num(p.getField("coord").getField("lat"), "double").alias("lat"),
        _num(p.getField("coord").getField("lon"), "double").alias("lon"),
        _num(p.getField("main").getField("temp"), "double").alias("temp_k"),
        _num(p.getField("main").getField("humidity"), "int").alias("humidity"),
        _num(p.getField("main").getField("pressure"), "int").alias("pressure"),
        _num(p.getField("wind").getField("speed"), "double").alias("wind_speed"),
        F.array_join(F.transform(p.getField("weather"), lambda w: w.getField("main")), ",").alias("conditions"),
        local_time(p.getField("measured_time")).alias("measured_time"),
        local_time(p.getField("created_time")).alias("created_time"),
    ]
    if extra:
        cols.append(_num(p.getField("clouds").getField("all"), "double").alias("cloud_cover"))
    return good.select(*cols)


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Weather-topic messages the consumer does not decode, with the reason."""
    c = classify(messages.where(F.col("topic") == WEATHER_TOPIC))
    bad = c.where(~is_json_object(F.col("text")) | F.col("cod_text").isNull() | (F.col("cod_text") != "200"))
    return bad.select("partition", "offset", F.coalesce(F.col("reason"), F.lit("missing_cod")).alias("reason"))


def weather_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded observations (the table a full pass of the stream produces)."""
    return decode_observations(weather_messages(spark, folder))


def weather_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are not JSON, report a service error, or miss fields."""
    c = classify(weather_messages(spark, folder).where(F.col("topic") == WEATHER_TOPIC))
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def weather_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Which payload paths occur, with which JSON types, in how many messages."""
    msgs = weather_messages(spark, folder)
    paths = msgs.select("topic", F.explode(json_typed_paths(value_text(F.col("value")))).alias("p"))
    return (
        paths.groupBy("topic", F.col("p.path").alias("path"), F.col("p.json_type").alias("json_type"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def weather_dedupe_resends(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct payload: its first copy and how many copies exist."""
    msgs = weather_messages(spark, folder).where(F.col("topic") == WEATHER_TOPIC)
    first = F.min_by(F.struct("partition", "offset", "timestamp"), F.struct("timestamp", "partition", "offset"))
    return (
        msgs.groupBy("value").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select("f.partition", "f.offset", "f.timestamp", F.col("value").cast("string").alias("value"), "copies")
    )


def late_messages(observations: DataFrame, allowed_seconds: int = 600) -> DataFrame:
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("measured_time").cast("timestamp"))) / 1e6
    return (
        observations.withColumn("lag_seconds", lag.cast("double"))
        .where(F.col("lag_seconds") > allowed_seconds)
        .select("partition", "offset", "location_id", "measured_time", "lag_seconds")
    )


def weather_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that reached the broker more than 10 minutes after measurement."""
    return late_messages(weather_stream_ingest(spark, folder))


def latest_by_location(observations: DataFrame) -> DataFrame:
    """Latest observation per location (aggregate with ``max_by``: a hot
    location is combined map-side, not sorted in one task)."""
    obs = observations.where(F.col("location_id").isNotNull())
    order = F.struct("measured_time", "timestamp", "partition", "offset")
    row = F.struct("name", "measured_time", "temp_k", "humidity", "wind_speed")
    return (
        obs.groupBy("location_id")
        .agg(F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("messages"))
        .select("location_id", "r.name", "r.measured_time", "r.temp_k", "r.humidity", "r.wind_speed", "messages")
    )


def weather_latest_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """The latest observation of every location."""
    return latest_by_location(weather_stream_ingest(spark, folder))


def hourly_stats(observations: DataFrame) -> DataFrame:
    """Hourly temperature and wind per location; resends of one (location,
    measurement time) count once."""
    once = observations.dropDuplicates(["location_id", "measured_time"])
    return (
        once.withColumn("hour", F.date_trunc("hour", F.col("measured_time")).cast("timestamp_ntz"))
        .groupBy("location_id", "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("temp_k").alias("mean_temp_k"), F.min("temp_k").alias("min_temp_k"),
             F.max("temp_k").alias("max_temp_k"), F.avg("wind_speed").alias("mean_wind"))
    )


def weather_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature and wind statistics per location."""
    return hourly_stats(weather_stream_ingest(spark, folder))


def distinct_locations_per_day(observations: DataFrame) -> DataFrame:
    """Messages and distinct locations per day, by one HyperLogLog sketch for each day."""
    obs = observations.where(F.col("location_id").isNotNull()).withColumn("day", F.to_date("measured_time"))
    sketch = F.hll_sketch_agg("location_id", F.lit(14))
    return obs.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_estimate(sketch).cast("bigint").alias("locations"))


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct reporting locations per day."""
    return distinct_locations_per_day(weather_stream_ingest(spark, folder))


def cloud_and_solar(observations: DataFrame, locations: DataFrame, solar: DataFrame) -> DataFrame:
    """Hourly cloud cover of each weather location beside the solar energy of the area it lies in.

    ``observations`` have ``cloud_cover``; equal ones (location, time and cover)
    count once. ``locations`` gives the area of a ``location_id``, ``solar`` the
    ``solar_mwh`` of an area and hour. Only hours with both give rows.
    """
    once = observations.where(F.col("cloud_cover").isNotNull() & F.col("measured_time").isNotNull()).select(
        "location_id", "measured_time", "cloud_cover").distinct()
    hourly = once.groupBy("location_id", F.date_trunc("hour", F.col("measured_time").cast("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.avg("cloud_cover").alias("cloud_cover"))
    placed = hourly.join(locations.where(F.col("area").isNotNull()).select("location_id", "area"), "location_id")
    return placed.join(solar, ["area", "hour"]).select(
        "area", "hour", "location_id", "messages", "cloud_cover", "solar_mwh")


def zone_hourly_weather_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Cloud cover of an area's weather locations beside its solar generation, per hour."""
    from gridseries.plans.analytics import hourly_generation_by_resource

    solar = hourly_generation_by_resource(
        spark, folder, only=(F.col("resource_code") == "B16") & (F.col("direction") == "Actual Aggregated"))
    return cloud_and_solar(
        decode_observations(weather_messages(spark, folder), extra=True), read_table(spark, folder, "weather_locations"),
        solar.select("area", "hour", F.col("energy_mwh").alias("solar_mwh")))
