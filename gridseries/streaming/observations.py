"""Upkeep of the table of weather observations that a stream fills, and hourly values that late messages correct."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridseries.plans import weather
from gridseries.session import checkpoint_dir
from gridseries.sinks.parts import has_batch, read_parts, visible_parts, write_part
from gridseries.streaming.jobs import message_stream, start_batches

READINGS = ("location_id long, measured_time timestamp_ntz, timestamp timestamp, partition int, offset long, temp_k double, "
            "day date")
CLOSES_AFTER = "INTERVAL 70 MINUTES"  # from the start of an hour


def compact(spark: SparkSession, table: str, since: int = 0) -> bool:
    """Merge the parts from batch ``since`` on into one, whose files hold whole days where these are not too large.

    Returns whether there was anything to merge. Readers see the old parts until
    the new one is complete, and a run that stops before leaves the table as it
    is. The stream can go on meanwhile: later batches are not touched. Frequent
    runs can merge what is new since the last one, rare ones all.
    """
    merged = [x for x in visible_parts(spark, table) if x[0] >= since]
    if len(merged) < 2:
        return False
    paths = [f"{table}/{name}" for _, _, name in merged]
    rows = spark.read.option("basePath", table).parquet(*paths).drop("part")
    # Rebalanced partitions hold whole days, up to the size that the session advises.
    by_day = rows.withColumn("day", F.to_date("timestamp")).hint("rebalance", F.col("day"))
    write_part(by_day.sortWithinPartitions("timestamp", "partition", "offset").drop("day"), table, merged[0][0], merged[-1][1])
    return True


def files_by_day(spark: SparkSession, table: str) -> DataFrame:
    """How many observations each UTC day of the broker time has, and how many files hold them."""
    paths = [f"{table}/{name}" for _, _, name in visible_parts(spark, table)]
    rows = spark.read.option("basePath", table).parquet(*paths).select("timestamp", F.col("_metadata.file_path").alias("file"))
    return rows.groupBy(F.to_date("timestamp").alias("day"), "file").agg(F.count(F.lit(1)).alias("rows")).groupBy("day").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def compact_and_report(spark: SparkSession, table: str) -> DataFrame:
    """Compact the whole table; returns each day's rows, and the files that held them before and hold them now."""
    checkpoint_dir(spark)
    before = files_by_day(spark, table).select("day", F.col("files").alias("files_before")).checkpoint()
    compact(spark, table)
    return files_by_day(spark, table).join(before, "day").select("day", "rows", "files_before", F.col("files").alias("files_after"))


# ---------------------------------------------------------------------------
# Hourly values with corrections

def hours_of(readings: DataFrame) -> DataFrame:
    """Each location's hours: what was on time when the hour closed, what came late, and all together.

    An hour closes ten minutes after its end; a reading is late if the broker got
    it at that instant or after. Of readings of one location and time, the one
    that the broker got first counts. ``last_seen`` is the latest broker time.
    """
    first = readings.groupBy("location_id", "measured_time").agg(
        F.min_by(F.struct("timestamp", "temp_k"), F.struct("timestamp", "partition", "offset")).alias("r"))
    hour = F.date_trunc("hour", "measured_time").cast("timestamp_ntz")
    on_time = F.col("r.timestamp") < hour.cast("timestamp") + F.expr(CLOSES_AFTER)
    temp = F.col("r.temp_k")
    return first.groupBy("location_id", hour.alias("hour")).agg(
        F.count_if(on_time).alias("published_n"), F.avg(F.when(on_time, temp)).alias("published_mean_temp_k"),
        F.count_if(~on_time).alias("late_n"), F.count(F.lit(1)).alias("n"), F.avg(temp).alias("mean_temp_k"),
        F.max("r.timestamp").alias("last_seen"))


def run_hourly_corrections(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep hourly values under ``root`` up to date; read them with ``read_hours``.

    Readings go to a table by day. Each batch computes the hours that it touches
    again, from that table, so a message counts however late it comes, and the
    stream itself keeps no state of any hour. A batch that is repeated after a
    failure writes the same rows.
    """
    readings, hours = f"{root}/readings", f"{root}/hours"

    def write(rows: DataFrame, batch: int) -> None:
        spark = rows.sparkSession
        if has_batch(spark, hours, batch):
            return
        rows.persist()
        if not has_batch(spark, readings, batch):
            write_part(rows.hint("rebalance", F.col("day")), readings, batch, batch, ("day",))  # few files a day
        known = read_parts(spark, readings, READINGS)
        touched = rows.select("location_id", F.date_trunc("hour", "measured_time").alias("_hour"), "day").distinct()
        days = [x.day for x in touched.select("day").distinct().collect()]  # those of one batch; other days are not read
        again = known.where(F.col("day").isin(days)).withColumn("_hour", F.date_trunc("hour", "measured_time")).join(
            touched, ["location_id", "_hour", "day"], "left_semi")
        write_part(hours_of(again).withColumn("batch", F.lit(batch).cast("long")), hours, batch, batch)
        rows.unpersist()

    kept = weather.decode_observations(messages).where(F.col("location_id").isNotNull() & F.col("measured_time").isNotNull())
    stream = kept.withColumn("day", F.to_date("measured_time")).select(*[x.split()[0] for x in READINGS.split(", ")])
    return start_batches(stream, write, checkpoint, available_now)


def read_hours(spark: SparkSession, root: str, closed: bool = True) -> DataFrame:
    """Current hourly values, only of hours that have ``closed`` by the latest broker time seen, or of all."""
    rows = read_parts(spark, f"{root}/hours")
    values = [x for x in rows.columns if x not in ("location_id", "hour", "batch", "last_seen")]
    latest = rows.groupBy("location_id", "hour").agg(F.max_by(F.struct(*values), "batch").alias("v"))
    if closed:
        seen = rows.agg(F.max(F.unix_micros("last_seen"))).first()[0]
        latest = latest.where(F.unix_micros(F.col("hour").cast("timestamp") + F.expr(CLOSES_AFTER)) <= seen)
    return latest.select("location_id", "hour", "v.*")


def weather_hourly_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperatures after one full pass of the message stream, with what late messages changed."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/hourly-{uuid.uuid4().hex}"
    messages = message_stream(spark, folder, table="weather_messages")
    run_hourly_corrections(messages, root, f"{root}/checkpoint").awaitTermination()
    return read_hours(spark, root, closed=False)
