"""Reading landed objects: raw JSON/XML bodies, landing keys, CSV exports.

Raw document bodies are read under a stored schema with every leaf as text.
Converted XML makes a list only where an element repeats, so ``TimeSeries``,
``Period`` and ``Point`` may each be a lone object. Spark's JSON reader turns
an object into null where the schema says array, so such fields are first read
as raw JSON text and then parsed again as ``array<struct>``, which wraps a
lone object into a one-element list. All of it runs in the JVM.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.functions.jsontext import is_json, is_json_object
from gridseries.functions.landing_keys import KEY_SEPARATOR, key_base, key_extension
from gridseries.functions.timefns import label_to_utc, utc_lit
from gridseries.sources.xml import xml_to_json

SCHEMA_DIR = Path(__file__).parent / "schemas"
MARKET_DOCUMENT_SCHEMA = "market_document_raw"
PRICE_DOCUMENT_SCHEMA = "price_document_raw"


class NothingLandedError(LookupError):
    """No landed object matches the requested metric, area and windows."""


def stored_schema(name: str) -> T.StructType:
    """A raw document schema stored as JSON beside this module."""
    with open(SCHEMA_DIR / f"{name}.json", encoding="utf-8") as fh:
        return T.StructType.fromJson(json.load(fh))


def _lists_as_text(dt: T.DataType) -> T.DataType:
    """The same struct with list fields (at this level) read as raw text."""
    if isinstance(dt, T.StructType):
        return T.StructType([
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else _lists_as_text(f.dataType),
                          True)
            for f in dt.fields
        ])
    return dt


def _rebuild(col: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.StructType):
        parts = [_rebuild(col.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]
        return F.when(col.isNotNull(), F.struct(*parts))
    if isinstance(dt, T.ArrayType):
        element = dt.elementType
        parsed = F.from_json(col, T.ArrayType(_lists_as_text(element)))
        return F.transform(parsed, lambda e: _rebuild(e, element))
    return col


def parse_lenient(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text under ``schema``, accepting a lone object wherever the
    schema has a list. Fields not in the schema are ignored.

    The text is read as the only element of a list, like the lists inside it:
    so it is parsed once, not again for every field that is taken from it."""
    return F.get(_rebuild(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema)), 0)


def is_xml(body: Column, content_type: Column) -> Column:
    return F.coalesce(content_type.contains("xml"), F.lit(False)) | F.ltrim(body).startswith("<")


def body_json(body: Column, content_type: Column) -> Column:
    """JSON text of a landed body: XML converted to the document form (only
    XML rows reach the converter), JSON as is; null when not well-formed."""
    xml = is_xml(body, content_type)
    return F.when(xml, xml_to_json(F.when(xml, body))).when(is_json(body), body)


def root_name(json_text: Column) -> Column:
    """Name of the single top-level key of a JSON object text."""
    return F.get(F.json_object_keys(json_text), 0)


def parsed_bodies(landed: DataFrame, root: str, schema_name: str = MARKET_DOCUMENT_SCHEMA,
                  json_only: bool = False) -> DataFrame:
    """Distinct bodies with ``json`` text, ``root_name`` and the document under
    ``root`` parsed with the stored schema (null for other roots).

    One scan: the XML converter gets the body only on XML rows (null
    elsewhere, so JSON bodies never travel to Python) and runs once per landed
    row before the de-duplication, whose output later filters cannot push
    back through.
    """
    rows = landed.where(F.col("content_type") == "application/json") if json_only else landed
    xml = is_xml(F.col("body"), F.col("content_type"))
    converted = F.when(xml, xml_to_json(F.when(xml, F.col("body"))))
    bodies = rows.withColumn("_xml", xml).withColumn("_converted", converted).groupBy("object_name", "body").agg(
        F.min("landed_at").alias("landed_at"), F.first("content_type").alias("content_type"),
        F.first("_xml").alias("_xml"), F.first("_converted").alias("_converted"))
    text = F.when(F.col("_xml"), F.col("_converted")).when(
        is_json(F.col("body")), F.col("body"))
    schema = stored_schema(schema_name)
    with_root = bodies.withColumn("json", text).drop("_xml", "_converted").withColumn(
        "root_name", root_name(F.col("json")))
    doc = F.when(F.col("root_name") == root, parse_lenient(F.col("json"), schema).getField(root))
    return with_root.withColumn(root, doc)


def body_quarantine(parsed: DataFrame, root: str) -> DataFrame:
    """Bodies that give no document: unreadable, no-data acknowledgements,
    other roots; with the acknowledgement's reason code when there is one."""
    reason_code = F.get_json_object(F.col("json"), "$.Acknowledgement_MarketDocument.Reason.code")
    reason = (
        F.when(F.col("json").isNull(), F.lit("unreadable"))
        .when(F.col("root_name") == "Acknowledgement_MarketDocument", F.lit("no_data"))
        .otherwise(F.lit("other_root"))
    )
    return parsed.where(F.col(root).isNull()).select(
        "object_name", "landed_at", "content_type", reason.alias("reason"), reason_code.alias("reason_code"),
        F.col("root_name"))


def scan_json_enforced(landed: DataFrame, root: str = "GL_MarketDocument") -> DataFrame:
    """JSON landings read under the stored schema, with counts that show no
    lone series, period or point was lost."""
    parsed = parsed_bodies(landed, root, json_only=True).where(F.col(root).isNotNull())
    r = F.col(root)
    series = F.coalesce(r.getField("TimeSeries"), F.array())
    periods = F.flatten(F.transform(series, lambda s: F.coalesce(s.getField("Period"), F.array())))
    points = F.flatten(F.transform(periods, lambda p: F.coalesce(p.getField("Point"), F.array())))
    return parsed.select(
        "object_name",
        r.getField("mRID").alias("document_id"),
        r.getField("createdDateTime").alias("created_text"),
        F.size(series).cast("int").alias("n_series"),
        F.size(periods).cast("int").alias("n_periods"),
        F.size(points).cast("int").alias("n_points"),
    )


def inferred_schema(texts: DataFrame, column: str = "body") -> str:
    """The common schema of JSON object texts as a DDL type, found by one aggregate over all of them.

    Where texts differ in kind (an object here, a list there) the field keeps its
    JSON text, as does a field that is always null.
    """
    objects = texts.where(is_json_object(F.col(column)))
    found = objects.select(F.schema_of_variant_agg(F.try_parse_json(column))).first()[0]
    # Names stand in backquotes; only the types around them are translated.
    types = {"OBJECT<": "STRUCT<", "VARIANT": "STRING", "VOID": "STRING"}
    ddl = re.sub(r"`(?:[^`]|``)*`|\w+<?", lambda x: types.get(x[0], x[0]), found)
    return ddl if ddl.startswith("STRUCT<") else "STRUCT<>"


def scan_json_inferred(landed: DataFrame) -> DataFrame:
    """Landed JSON bodies under the schema inferred from all of them.

    One nested row per distinct (object_name, body), the roots as columns. A
    body that is not a JSON object has only its text, in ``_corrupt_record``.
    """
    fields = inferred_schema(landed)[len("STRUCT<"):-1]
    schema = ", ".join(x for x in (fields, "_corrupt_record: STRING") if x)
    bodies = landed.select("object_name", "body").distinct()
    return bodies.select("object_name", F.from_json("body", f"STRUCT<{schema}>").alias("document")).select("object_name", "document.*")


def scan_json_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Whole-file JSON landings (one document per file); inferred or enforced."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_landing(landed: DataFrame, metric: str, area: str, first_start, last_start_exclusive,
                 root: str = "GL_MarketDocument") -> DataFrame:
    """Landed documents of one metric and area whose window starts in
    ``[first_start, last_start_exclusive)``, selected by landing key only.

    The key prefix filter reaches the Parquet scan; the exact split on '__'
    follows. Raises ``NothingLandedError`` when no key matches.
    """
    prefix = f"{metric}{KEY_SEPARATOR}{area}{KEY_SEPARATOR}"
    parts = F.split(F.col("object_name"), KEY_SEPARATOR)
    start = label_to_utc(F.get(parts, 2))
    end_part = F.get(parts, 3)
    rows = (
        landed.where(F.col("object_name").startswith(prefix))
        .where((F.size(parts) == 4) & (F.get(parts, 0) == metric) & (F.get(parts, 1) == area)
               & end_part.endswith(".json")
               & (start >= utc_lit(first_start)) & (start < utc_lit(last_start_exclusive)))
        .select("object_name", start.alias("window_start"),
                label_to_utc(F.regexp_replace(end_part, r"\.json$", "")).alias("window_end"),
                "landed_at", F.col(root).getField("mRID").alias("document_id"))
    )
    if rows.isEmpty():
        raise NothingLandedError(
            f"nothing landed for metric={metric} area={area} windows [{first_start}, {last_start_exclusive})")
    return rows


def latest_landings(landed: DataFrame) -> DataFrame:
    """One row per object name with its latest body and the key parts.

    Latest means latest ``landed_at``, ties broken by the greatest body. Names
    that do not split into four parts get ``valid`` false.
    """
    latest = landed.groupBy("object_name").agg(
        F.max(F.struct("landed_at", "body")).alias("b"))
    parts = F.split(key_base(F.col("object_name")), KEY_SEPARATOR)
    ext = key_extension(F.col("object_name"))
    return latest.select(
        "object_name",
        (F.size(parts) == 4).alias("valid"),
        F.get(parts, 0).alias("metric"), F.get(parts, 1).alias("area"),
        F.get(parts, 2).alias("window_start"), F.get(parts, 3).alias("window_end"),
        F.when(ext == "xml", F.lit("xml")).when(ext == "json", F.lit("json")).alias("format"),
        F.col("b.landed_at").alias("landed_at"), F.col("b.body").alias("body"),
    )


def scan_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """CSV exports with a header row and inferred column types."""
    return spark.read.csv(path, header=True, inferSchema=infer)


def merge_header_row(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a two-row header: columns become '{column} - {first row value}'
    and rows with a null first column are dropped (which also drops the second
    header row, whose first cell is empty).

    Only the first data row is read on the driver (bounded metadata); the rows
    themselves stay distributed.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False)
    first = raw.limit(1).collect()
    if not first:
        return raw
    second = first[0]
    names = [c if second[i] is None else f"{c} - {second[i]}" for i, c in enumerate(raw.columns)]
    renamed = raw.toDF(*names)
    return renamed.where(F.col(f"`{names[0]}`").isNotNull())
