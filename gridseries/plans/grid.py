"""Time grids of documents and views of the long table.

Per-document work (numbering slots, grids) is keyed by the document, so
windows hold one document's instants at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.functions import codes
from gridseries.functions.codes import resolution_parts
from gridseries.functions.timefns import parse_utc, step_interval
from gridseries.operators import documents as docs
from gridseries.plans.generation import market_documents

GL_NAME = docs.GL_ROOT


def instant_count(start: Column, end: Column, resolution: Column) -> Column:
    """Instants ``start + k x step`` that are ``<= end`` (inclusive end).

    Fixed steps are counted arithmetically; calendar steps (months, years)
    by a bounded sequence, as month lengths vary.
    """
    months, days, minutes = resolution_parts(resolution)
    step_us = (days.cast("bigint") * 1440 + minutes.cast("bigint")) * 60_000_000
    fixed = F.floor((F.unix_micros(end) - F.unix_micros(start)) / step_us) + 1
    calendar = F.size(F.sequence(start, end, step_interval(resolution)))
    return (
        F.when(months.isNull() | start.isNull() | end.isNull(), F.lit(None))
        .when(start > end, F.lit(0))
        .when(months > 0, calendar)
        .otherwise(fixed)
    ).cast("int")


def time_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every instant of each series period at its resolution, end included."""
    series = docs.documents_series(docs.distinct_documents(market_documents(spark, folder)))
    periods = (
        series.where(codes.is_known_resolution(F.col("resolution"))
                     & (F.col("period_start") <= F.col("period_end")))
        .select("document_id", "resolution", "period_start", "period_end")
        .distinct()
    )
    instants = F.sequence(F.col("period_start"), F.col("period_end"), step_interval(F.col("resolution")))
    return periods.select(
        "document_id", "resolution", "period_start", "period_end",
        F.posexplode(instants).alias("k", "measured_at"),
    ).select("document_id", "resolution", "period_start", "period_end",
             (F.col("k") + 1).cast("int").alias("position"), "measured_at")


def document_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Header interval, creation time and the first series' resolution per document."""
    d = docs.distinct_documents(market_documents(spark, folder))
    GL = F.col(GL_NAME)
    ts = GL.getField("TimeSeries")
    interval = GL.getField("time_Period.timeInterval")
    grid = d.where(F.size(ts) > 0).select(
        "object_name",
        GL.getField("mRID").alias("document_id"),
        parse_utc(interval.getField("start")).alias("start"),
        parse_utc(interval.getField("end")).alias("end"),
        parse_utc(GL.getField("createdDateTime")).alias("created_at"),
        F.get(ts, 0).getField("Period").getField("resolution").alias("resolution"),
    )
    return grid.withColumn("slots", instant_count(F.col("start"), F.col("end"), F.col("resolution")))


def number_positions(spark: SparkSession, folder: str) -> DataFrame:
    """1-based slot index of each distinct instant of a document, in time order."""
    long = docs.long_points(market_documents(spark, folder))
    instants = long.select("object_name", "document_id", "measured_at").distinct()
    w = Window.partitionBy("object_name", "document_id").orderBy("measured_at")
    return instants.withColumn("slot_index", F.dense_rank().over(w).cast("int"))


def first_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Preview: the first ``n`` long rows in a total order (a top-n sort)."""
    long = docs.generation_long(market_documents(spark, folder))
    order = ["measured_at", "area", "document_id", "series_pos", "position", "quantity", "object_name"]
    return (
        long.select(*order[:-2], "quantity", "object_name")
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .limit(n)
    )


JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "ignoreNullFields": "false"}


def to_json_lines(df: DataFrame) -> DataFrame:
    """Each row as one JSON object text; nulls kept as null, instants in UTC ISO."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("json"))


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """The long generation table as JSON Lines records."""
    return to_json_lines(docs.generation_long(market_documents(spark, folder)))


def per_plant_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Generation per plant unit and slot from per-plant documents."""
    pts = docs.long_points(market_documents(spark, folder)).where(
        (F.col("doc_type") == codes.DOC_PER_PLANT) & F.col("plant_id").isNotNull()
        & F.col("plant_name").isNotNull())
    label = F.concat_ws(" - ", codes.resource_name(F.col("resource_code")), F.col("plant_name"),
                        F.col("plant_id"), F.col("direction"))
    return (
        pts.withColumn("label", label)
        .groupBy("area", "document_id", "label", "measured_at")
        .agg(F.max("created_at").alias("created_at"), F.first("resource_code").alias("resource_code"),
             F.first("plant_name").alias("plant_name"), F.first("plant_id").alias("plant_id"),
             F.first("direction").alias("direction"), F.sum("quantity").alias("quantity"))
        .select("area", "document_id", "created_at", "resource_code", "plant_name", "plant_id",
                "direction", "label", "measured_at", "quantity")
    )
