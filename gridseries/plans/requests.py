"""Extract requests, landing keys and the audit of an extract run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions.jsontext import is_json
from gridseries.functions import codes
from gridseries.functions.landing_keys import key_area, key_metric, landing_key, parse_key
from gridseries.functions.timefns import (
    label_to_utc, local_to_utc as local_label_to_utc, parse_utc, request_bound, seconds_between,
    utc_lit, utc_to_label,
)
from gridseries.sources.tables import read_table

GL = "GL_MarketDocument"

# Default extract range: the first half of 2024, hourly.
RANGE_FIRST = dt.datetime(2024, 1, 1, 0, 0)
RANGE_LAST = dt.datetime(2024, 6, 30, 23, 0)
EXTRACT_METRICS = ["total_generation", "total_load"]


def _ts(value: dt.datetime) -> Column:
    return utc_lit(value)


def hours_between(first: Column, last: Column, step_minutes: int = 60) -> Column:
    """Array of window starts from ``first`` to ``last`` inclusive; empty if
    first is after last."""
    step = F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(step_minutes), F.lit(0))
    return F.when(first <= last, F.sequence(first, last, step)).otherwise(F.array().cast("array<timestamp>"))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread a small driving table over the cluster's task slots before
    a generator multiplies its rows (an explicit count, which AQE keeps)."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def request_windows_for(areas: DataFrame, metrics: list[str], first: dt.datetime, last: dt.datetime,
                        step_minutes: int = 60) -> DataFrame:
    """One half-open window per metric, area and step.

    Windows are generated per area row (``explode(sequence)``) after the
    areas are spread over the task slots, so no single task produces the
    whole grid; no cross join.
    """
    starts = hours_between(_ts(first), _ts(last), step_minutes)
    rows = spread(areas, "area").select(
        F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"), "area", "tz",
    ).select("metric", "area", "tz", F.explode(starts).alias("window_start"))
    end = F.timestamp_add("MINUTE", F.lit(step_minutes), F.col("window_start"))
    return rows.select(
        "metric", "area", "window_start", end.alias("window_end"),
        utc_to_label(F.col("window_start")).alias("label_start"),
        utc_to_label(end).alias("label_end"),
        landing_key(F.col("metric"), F.col("area"), F.col("window_start"), end).alias("object_name"),
        "tz",
    )


def request_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract requests for every area of the zone table over the default range."""
    zones = read_table(spark, folder, "bidding_zones").select("area", "tz")
    return request_windows_for(zones, EXTRACT_METRICS, RANGE_FIRST, RANGE_LAST)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request log with repeated log lines (copies of a request id) removed."""
    return read_table(spark, folder, "request_log").dropDuplicates(["request_id"])


def local_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's wall-clock window labels, read in its zone, as UTC instants."""
    req = _requests(spark, folder)
    return req.select(
        "request_id", "tz", "period_start",
        local_label_to_utc(F.col("period_start"), F.col("tz")).alias("start_utc"),
        "period_end",
        local_label_to_utc(F.col("period_end"), F.col("tz")).alias("end_utc"),
    )


def request_bounds(spark: SparkSession, folder: str, shift_minutes: int = 60) -> DataFrame:
    """The extract's request bounds: label read in the row's zone, then shifted."""
    req = _requests(spark, folder)
    return req.select(
        "request_id",
        request_bound(F.col("period_start"), F.col("tz"), shift_minutes).alias("bound_start"),
        request_bound(F.col("period_end"), F.col("tz"), shift_minutes).alias("bound_end"),
    )


def parse_landing_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct object name of the landing tables, split and validated."""
    names = (
        read_table(spark, folder, "market_documents").select("object_name")
        .unionByName(read_table(spark, folder, "landed_bodies").select("object_name"))
        .unionByName(read_table(spark, folder, "price_documents").select("object_name"))
        .distinct()
    )
    return names.select("object_name", parse_key(F.col("object_name")).alias("k")).select("object_name", "k.*")


def request_retry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Attempts, retries, failures and time-outs per metric, area and month.

    Two aggregates: per window (distinct request ids, so copies of a log line
    count once), then per month over the window rows.
    """
    log = read_table(spark, folder, "request_log")
    month = F.trunc(F.to_date(label_to_utc(F.col("period_start"))), "month")
    rid = F.col("request_id")
    per_window = (
        log.withColumn("month", month)
        .groupBy("metric", "area", "month", "period_start", "period_end")
        .agg(F.count_distinct(rid).alias("attempts"),
             F.count_distinct(F.when(F.col("object_name").isNull(), rid)).alias("failed"),
             F.count_distinct(F.when(F.col("http_status").isNull(), rid)).alias("timeouts"),
             F.max(F.col("object_name").isNotNull()).alias("succeeded"),
             F.max("attempt").alias("max_attempt"))
    )
    return per_window.groupBy("metric", "area", "month").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed_attempts"),
        F.sum("timeouts").alias("timeouts"),
        F.count_if(~F.col("succeeded")).alias("windows_never_succeeded"),
        F.max("max_attempt").alias("max_attempt"),
    )


def _document_fingerprints(md: DataFrame, *cols: Column) -> DataFrame:
    """Distinct landed rows, projected to a few header fields.

    Rows equal in every column share (object_name, landed_at, 96-bit hash of
    the document), so de-duplicating on that key counts them once while the
    shuffle carries only the projected fields, not whole documents.
    """
    fp = F.struct(*(h(F.to_json(GL, {"ignoreNullFields": "false"})) for h in (F.xxhash64, F.hash)))
    return (
        md.where(F.col(GL).isNotNull())
        .select("object_name", "landed_at", fp.alias("_fp"), *cols)
        .dropDuplicates(["object_name", "landed_at", "_fp"])
        .drop("_fp")
    )


def landed_object_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed object name: whether some copy of it parses as a document."""
    md = read_table(spark, folder, "market_documents").select(
        "object_name", F.col(GL).isNotNull().alias("ok"))
    bodies = read_table(spark, folder, "landed_bodies").select(
        "object_name", well_formed(F.col("body"), F.col("content_type")).alias("ok"))
    return md.unionByName(bodies).groupBy("object_name").agg(F.max("ok").alias("parsed"))


def well_formed(body: Column, content_type: Column) -> Column:
    """Body is well-formed JSON, or well-formed XML (per its content type or shape)."""
    from gridseries.sources.xml import xml_is_well_formed
    looks_xml = F.coalesce(content_type.contains("xml"), F.lit(False)) | F.ltrim(body).startswith("<")
    json_ok = is_json(body)
    # A Python UDF sees every row of its input; mask non-XML bodies so only
    # XML text travels to the parser.
    return F.when(looks_xml, xml_is_well_formed(F.when(looks_xml, body))).otherwise(json_ok)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested window: attempts, success, landing and parse status."""
    log = read_table(spark, folder, "request_log")
    keys = ["metric", "area", "period_start", "period_end"]
    success = (F.col("http_status") == 200) & F.col("object_name").isNotNull()
    order = F.struct("requested_at", "request_id")
    per_window = log.groupBy(*keys).agg(
        F.count_distinct("request_id").alias("attempts"),
        F.coalesce(F.max(success), F.lit(False)).alias("succeeded"),
        F.max_by(F.when(success, F.col("object_name")), F.when(success, order)).alias("object_name"),
        F.max_by("error", order).alias("last_error"),
    )
    status = landed_object_status(spark, folder)
    joined = per_window.join(status, "object_name", "left")
    landed = F.col("object_name").isNotNull() & F.col("parsed").isNotNull()
    return joined.select(
        *keys, "attempts", "succeeded", "object_name",
        landed.alias("landed"),
        (landed & F.coalesce(F.col("parsed"), F.lit(False))).alias("parsed"),
        "last_error",
    )


def missing_windows(spark: SparkSession, folder: str, first: dt.datetime = RANGE_FIRST,
                    last: dt.datetime = RANGE_LAST) -> DataFrame:
    """Hourly generation windows of each requested area with no landed document."""
    log = read_table(spark, folder, "request_log").where(F.col("metric") == "total_generation")
    areas = spread(log.select("area").distinct(), "area")
    expected = areas.select("area", F.explode(hours_between(_ts(first), _ts(last))).alias("hour"))
    md = read_table(spark, folder, "market_documents")
    root = F.col(GL)
    interval = root.getField("time_Period.timeInterval")
    docs = md.where(root.isNotNull() & (root.getField("type") == codes.DOC_GENERATION)).select(
        key_area(F.col("object_name")).alias("area"),
        parse_utc(interval.getField("start")).alias("hs"),
        parse_utc(interval.getField("end")).alias("he"),
    ).where(F.col("hs").isNotNull() & F.col("he").isNotNull()).distinct()
    first_hour = F.when(F.date_trunc("hour", "hs") == F.col("hs"), F.col("hs")).otherwise(
        F.date_trunc("hour", "hs") + F.expr("INTERVAL 1 HOUR"))
    last_hour = F.date_trunc("hour", F.col("he") - F.expr("INTERVAL 1 HOUR"))
    covered = docs.select("area", F.explode(hours_between(first_hour, last_hour)).alias("hour")).distinct()
    uncovered = expected.join(covered, ["area", "hour"], "left_anti")
    attempts = (
        log.dropDuplicates(["request_id"])
        .groupBy("area", F.col("period_start").alias("label"))
        .agg(F.count_if(F.col("object_name").isNull()).alias("failed_attempts"))
    )
    out = uncovered.withColumn("label", utc_to_label(F.col("hour"))).join(attempts, ["area", "label"], "left")
    return out.select(
        "area", "hour", F.col("failed_attempts").isNotNull().alias("requested"),
        F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts"),
    )


def extraction_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from window end to creation and to landing, per area, metric and day."""
    md = read_table(spark, folder, "market_documents")
    root = F.col(GL)
    rows = _document_fingerprints(
        md,
        parse_utc(root.getField("createdDateTime")).alias("created_at"),
        parse_utc(root.getField("time_Period.timeInterval").getField("end")).alias("he"),
    ).where(F.col("created_at").isNotNull() & F.col("he").isNotNull())
    created = seconds_between(F.col("created_at"), F.col("he"))
    landed = seconds_between(F.col("landed_at"), F.col("he"))
    return (
        rows.select(key_metric(F.col("object_name")).alias("metric"), key_area(F.col("object_name")).alias("area"),
                    F.to_date("he").alias("day"), created.alias("cd"), landed.alias("ld"))
        .groupBy("metric", "area", "day")
        .agg(F.count(F.lit(1)).alias("documents"), F.avg("cd").alias("mean_created_delay"),
             F.max("cd").alias("max_created_delay"), F.avg("ld").alias("mean_landed_delay"),
             F.max("ld").alias("max_landed_delay"), F.count_if(F.col("ld") > 86400).alias("late_documents"))
    )
