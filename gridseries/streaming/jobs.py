"""Structured Streaming jobs over the weather message topic.

The topic is read with ``readStream`` (Kafka in production, a folder of
Parquet message files offline); the transformations are the same functions
the batch analyses use, so a stream equals one pass over the table.

Delivery guarantees: file sinks with a checkpoint are exactly-once across
restarts; upserts use ``foreachBatch`` and write one table version per batch
id, so replaying a batch after a failure rewrites the same version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridseries.functions.timefns import utc_lit
from gridseries.plans import weather
from gridseries.sinks.parts import has_batch, write_part
from gridseries.session import ensure_utc
from gridseries.sources.tables import is_folder, table_path

# Processing-time clock used by the stamp job when none is given: it stands
# for "now" and keeps reruns deterministic.
DEFAULT_CLOCK = dt.datetime(2024, 7, 1, 0, 0, 0)


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet", table: str | None = None,
                   options: dict | None = None) -> DataFrame:
    """The topic as a stream from the earliest offset.

    ``fmt="kafka"`` passes ``options`` (servers, topic) to the Kafka source;
    ``fmt="parquet"`` reads message files from the ``source`` folder, only
    ``{table}.parquet`` when a table name is given: one file, or a folder of files.
    """
    ensure_utc(spark)
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
    else:
        path = table_path(source, table) if table else source
        reader = reader.schema(spark.read.parquet(path).schema)
        if table and is_folder(spark, path):
            source = path
        elif table:  # a stream cannot start from a single file, only from the folder around it
            reader = reader.option("pathGlobFilter", f"{table}.parquet")
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source) if fmt != "kafka" else reader.load()


def start_file_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append-only Parquet sink; the checkpoint makes restarts exactly-once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Run ``write(rows, batch)`` on every batch; the checkpoint lets a restart go on where it stopped."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_observation_table(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the decoded observations of each batch to ``table``, to be read with ``read_parts``.

    A batch that is repeated after a failure adds nothing."""
    def write(rows: DataFrame, batch: int) -> None:
        if not has_batch(rows.sparkSession, table, batch):
            write_part(rows, table, batch, batch)

    return start_batches(weather.decode_observations(messages), write, checkpoint, available_now)


def run_weather_ingest(spark: SparkSession, messages: DataFrame, sink: str, quarantine: str,
                       checkpoint_root: str, available_now: bool = True) -> list[StreamingQuery]:
    """Decode weather messages into a table of parts (see ``sinks.parts``), quarantine the rest.

    Two queries on the same source, each with its own checkpoint, so a
    restart resumes from the committed offsets of each without loss or
    repeats.
    """
    bad = weather.quarantine_messages(messages)
    root = checkpoint_root.rstrip("/")
    return [
        run_observation_table(messages, sink, f"{root}/ingest", available_now),
        start_file_sink(bad, quarantine, f"{root}/quarantine", available_now),
    ]


def stamp_payload(text: Column, clock: Column) -> Column:
    """The JSON object with ``measured_time`` and ``created_time`` set to the
    clock as zoneless ISO text; every other field keeps its value and nesting.

    The object is read as ``map<string, variant>``, so nested values and
    number types pass through unchanged.
    """
    stamp = F.parse_json(F.concat(F.lit('"'), F.date_format(clock, "yyyy-MM-dd'T'HH:mm:ss"), F.lit('"')))
    stamps = F.map_entries(F.create_map(F.lit("measured_time"), stamp, F.lit("created_time"), stamp))
    fields = F.concat(F.map_entries(F.from_json(text, "map<string,variant>")), stamps)

    def put(kept: Column, field: Column) -> Column:
        return F.concat(F.filter(kept, lambda x: x["key"] != field["key"]), F.array(field))

    # Of a repeated key the last value counts, as JSON readers have it; so the stamps replace earlier times.
    # Functions of single fields must not refer to the whole list: it would be parsed again for each field.
    return F.to_json(F.map_from_entries(F.aggregate(fields, F.array().cast("array<struct<key:string,value:variant>>"), put)))


def stamp_messages(messages: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Stamped weather payloads as unkeyed UTF-8 JSON records."""
    clock_col = utc_lit(clock) if clock is not None else F.current_timestamp()
    c = weather.classify(messages.where(F.col("topic") == weather.WEATHER_TOPIC))
    objects = c.where(weather.is_json_object(F.col("text")))
    return objects.select(
        "partition", "offset", F.lit(None).cast("binary").alias("key"),
        stamp_payload(F.col("text"), clock_col.cast("timestamp_ntz")).alias("value"),
    )


def run_stamp_publish(messages: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                      options: dict | None = None, clock: dt.datetime | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Republish stamped payloads; ``fmt="kafka"`` writes ``key``/``value``
    (UTF-8 bytes) to a topic given in ``options``."""
    out = stamp_messages(messages, clock)
    if fmt == "kafka":
        out = out.select("key", F.col("value").cast("binary").alias("value"))
    writer = out.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink) if fmt != "kafka" else writer.start()


def weather_stream_stamp_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Stamped payloads of the whole topic (the output of one full pass)."""
    return stamp_messages(weather.weather_messages(spark, folder), DEFAULT_CLOCK)


def _batch_writer(table_root: str):
    """``foreachBatch`` sink writing each batch's changed keys to
    ``batch_id=<id>``; a replayed batch overwrites its own folder, so the
    table is exactly-once without rewriting older batches."""
    root = table_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id:012d}")

    return write


def current_rows(spark: SparkSession, table_root: str, keys: list[str]) -> DataFrame:
    """Latest row per key over all batch folders of an update-mode table
    (``batch_id`` comes from the folder names)."""
    rows = spark.read.parquet(table_root)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    best = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col("batch_id"))
    return rows.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_latest_upsert(messages: DataFrame, table_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the latest observation per location current as messages arrive.

    A streaming aggregate per location (``max_by`` on measurement time, then
    broker time, partition and offset) keeps its running value in the state
    store; update mode emits only the locations a batch changed, and each
    batch lands in its own folder. ``read_latest_by_location`` takes the
    newest row per location.
    """
    obs = weather.decode_observations(messages).where(F.col("location_id").isNotNull())
    order = F.struct("measured_time", "timestamp", "partition", "offset")
    row = F.struct("name", "measured_time", "temp_k", "humidity", "wind_speed")
    latest = obs.groupBy("location_id").agg(F.max_by(row, order).alias("r"), F.count(F.lit(1)).alias("messages"))
    out = latest.select("location_id", "r.name", "r.measured_time", "r.temp_k", "r.humidity", "r.wind_speed",
                        "messages")
    writer = (out.writeStream.outputMode("update").foreachBatch(_batch_writer(table_root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_latest_by_location(spark: SparkSession, table_root: str) -> DataFrame:
    return current_rows(spark, table_root, ["location_id"])


def deliver(df: DataFrame, fmt: str = "console", checkpoint: str | None = None, path: str | None = None,
            query_name: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Emit each decoded record as it arrives: ``console`` or ``memory``
    (inspection), or a file format with a path and checkpoint."""
    writer = df.writeStream.format(fmt).outputMode("append")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def run_hourly_stats(messages: DataFrame, table_root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Hourly statistics per location kept current batch by batch.

    No watermark: every message counts however late, so the de-duplication of
    resends (same location and measurement time) and the hourly aggregates
    keep their keys in the state store (use the RocksDB provider for large
    state). Update mode emits only the (location, hour) cells a batch changed;
    each batch lands in its own folder, exactly-once on replay.
    """
    obs = weather.decode_observations(messages)
    stats = weather.hourly_stats(obs)
    writer = (stats.writeStream.outputMode("update").foreachBatch(_batch_writer(table_root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_stats(spark: SparkSession, table_root: str) -> DataFrame:
    """Current hourly statistics written by ``run_hourly_stats``."""
    return current_rows(spark, table_root, ["location_id", "hour"])
