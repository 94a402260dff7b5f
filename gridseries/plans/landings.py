"""Jobs over the raw landing: XML conversion, lenient reads, schema history,
landing folders keyed by metric, area and window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.functions.landing_keys import key_metric
from gridseries.operators import documents as docs
from gridseries.sources import landing
from gridseries.sources.jsonpaths import NOT_DOUBLE, NOT_INT, NOT_TIMESTAMP, json_leaves
from gridseries.sources.tables import read_table
from gridseries.sources.xml import xml_to_json

GL = "GL_MarketDocument"


def landed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_bodies")


def xml_to_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed XML landings converted to the JSON document form."""
    bodies = (
        landed_bodies(spark, folder).where(F.col("content_type") == "application/xml")
        .select("object_name", "body").distinct()
    )
    return bodies.select("object_name", xml_to_json(F.col("body")).alias("json")).where(F.col("json").isNotNull())


def xml_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """XML landings that are not well-formed."""
    bodies = (
        landed_bodies(spark, folder).where(F.col("content_type") == "application/xml")
        .select("object_name", "body").distinct()
    )
    return bodies.where(xml_to_json(F.col("body")).isNull()).select("object_name", F.lit("malformed_xml").alias("reason"))


def parsed_market_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return landing.parsed_bodies(landed_bodies(spark, folder), GL)


def landed_bodies_long(spark: SparkSession, folder: str) -> DataFrame:
    """The long point table built from raw JSON and XML landings.

    Bodies are distinct by (object_name, body) already, so the parsed
    documents go straight to the point operators: no second de-duplication
    (which would also merge two differently written copies of one document).
    """
    parsed = parsed_market_bodies(spark, folder).where(F.col(GL).isNotNull())
    return docs.long_from_documents(docs.keyed_documents(parsed.select("object_name", "landed_at", GL)))


def landed_bodies_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landings that give no document: unreadable, acknowledgements, other roots."""
    return landing.body_quarantine(parsed_market_bodies(spark, folder), GL)


def scan_json_enforced(spark: SparkSession, folder: str) -> DataFrame:
    """JSON landings under the stored schema, with series, period and point counts."""
    return landing.scan_json_enforced(landed_bodies(spark, folder), GL)


def scan_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """JSON landings with the schema inferred from the data, one nested row per landed document."""
    return landing.scan_json_inferred(landed_bodies(spark, folder).where(F.col("content_type") == "application/json"))


def json_bodies(landed: DataFrame) -> DataFrame:
    """The leaves of each landed JSON object: ``metric``, ``landed_at``, ``body_hash`` and ``leaves``."""
    text = F.when(~F.ltrim("body").startswith("<"), F.col("body"))  # XML does not travel to Python
    return landed.select(
        key_metric(F.col("object_name")).alias("metric"), "landed_at",
        F.struct(F.xxhash64("object_name", "body"), F.hash("object_name", "body")).alias("body_hash"),
        json_leaves(text).alias("leaves")).where(F.col("leaves").isNotNull())


def schema_shapes(landed: DataFrame) -> DataFrame:
    """Each distinct document shape per metric with a version number.

    A shape is the sorted set of leaf paths; the version is the rank of its
    first landing within the metric (ties by shape text).
    """
    bodies = json_bodies(landed).withColumn("paths", F.col("leaves.path"))
    shapes = bodies.groupBy("metric", "paths").agg(
        F.min("landed_at").alias("first_seen"), F.count_distinct("body_hash").alias("bodies"))
    w = Window.partitionBy("metric").orderBy("first_seen", F.array_join("paths", "\n"))
    return shapes.select("metric", F.row_number().over(w).cast("int").alias("version"), "first_seen",
                         "bodies", "paths")


def shape_types(landed: DataFrame) -> DataFrame:
    """The narrowest type of every path in each schema version, and what it was before.

    ``type`` is the first of int, double, timestamp and string that all values of
    the path in the version's bodies fit; null without any value. Versions are
    those of ``schema_shapes``. ``previous_type`` comes from the nearest earlier
    version that gives the path a type.
    """
    # Bodies with equal paths and types are many, so they are merged before their paths become rows.
    alike = json_bodies(landed).groupBy("metric", "leaves").agg(F.min("landed_at").alias("landed_at"))
    shape = F.array_join("leaves.path", "\n").alias("shape")
    paths = alike.select("metric", "landed_at", shape, F.inline("leaves")).groupBy("metric", "shape", "path").agg(
        F.min("landed_at").alias("first_seen"), F.bit_or("misfits").alias("misfits"))
    versions = Window.partitionBy("metric").orderBy("first_seen", "shape")
    found = F.when(F.col("misfits").isNotNull(), F.lit("string"))
    for name, misfit in (("timestamp", NOT_TIMESTAMP), ("double", NOT_DOUBLE), ("int", NOT_INT)):
        found = F.when(F.col("misfits").bitwiseAND(misfit) == 0, name).otherwise(found)
    typed = paths.select("metric", F.dense_rank().over(versions).cast("int").alias("version"), "path", found.alias("type"))
    earlier = Window.partitionBy("metric", "path").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    before = typed.withColumn("previous_type", F.last("type", ignorenulls=True).over(earlier))
    return before.withColumn("changed", F.coalesce(F.col("type") != F.col("previous_type"), F.lit(False)))


def typed_schema_history(spark: SparkSession, folder: str) -> DataFrame:
    """Types of all fields of the landed documents per schema version, with changes marked."""
    return shape_types(landed_bodies(spark, folder))


def schema_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct document shape seen in the landing, numbered per metric."""
    return schema_shapes(landed_bodies(spark, folder))


def land_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The latest body of each well-keyed object name, with its key parts."""
    latest = landing.latest_landings(landed_bodies(spark, folder))
    return latest.where(F.col("valid")).drop("valid")


def rejected_landing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Object names that do not split into four key parts."""
    latest = landing.latest_landings(landed_bodies(spark, folder))
    return latest.where(~F.col("valid")).select("object_name")


SCAN_METRIC = "total_generation"
SCAN_AREA = "10YX000A-------D"
SCAN_FIRST = dt.datetime(2024, 2, 1)
SCAN_END = dt.datetime(2024, 3, 1)


def scan_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed generation documents of one area for February 2024, by key only."""
    md = read_table(spark, folder, "market_documents")
    return landing.scan_landing(md, SCAN_METRIC, SCAN_AREA, SCAN_FIRST, SCAN_END, GL)
