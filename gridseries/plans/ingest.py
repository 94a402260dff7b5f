"""One ingest run for all kinds of raw landings.

Generation, load and price documents arrive as JSON or XML in one table. They are
read in one scan: each body is converted and parsed once, and every landed object
gets exactly one outcome. What can be staged goes to the staging table of its
kind, everything else to quarantine; a bad object never stops the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions import codes
from gridseries.functions.jsontext import is_json
from gridseries.functions.landing_keys import key_metric
from gridseries.functions.timefns import instant_from_parts, parse_utc, step_parts
from gridseries.operators import documents as docs
from gridseries.plans.analytics import load_by_instant
from gridseries.plans.generation import stage_rows
from gridseries.plans.prices import price_rows
from gridseries.session import checkpoint_dir
from gridseries.sinks import tables as sinks
from gridseries.sources import landing
from gridseries.sources.tables import read_table
from gridseries.sources.xml import xml_to_json

GL, PRICES = docs.GL_ROOT, docs.PRICE_ROOT
ACKNOWLEDGEMENT = "Acknowledgement_MarketDocument"
INTERVALS = {GL: "time_Period.timeInterval", PRICES: "period.timeInterval"}
VALUES = {GL: "quantity", PRICES: "price.amount"}


def with_single_periods(document: Column) -> Column:
    """The document with one series for each period, as parsed landings have them; a series without periods stays."""
    def split(series: Column) -> Column:
        periods = series.getField("Period")
        return F.transform(F.when(F.size(periods) > 0, periods).otherwise(F.array(F.get(periods, F.lit(0)))),
                           lambda period: series.withField("Period", period))

    return document.withField("TimeSeries", F.flatten(F.transform(document.getField("TimeSeries"), split)))


def valid_points(document: Column, root: str) -> Column:
    """How many points of a document give a row: known series, a number, and an instant inside the window.

    The window is that of the header, for prices that of the period.
    """
    interval = document.getField(INTERVALS[root])

    def readable(series: Column) -> Column:
        period = series.getField("Period")
        months, micros = step_parts(period.getField("resolution"))
        start, end = (parse_utc(period.getField("timeInterval").getField(x)) for x in ("start", "end"))
        known = F.lit(True) if root == PRICES else docs.series_reason(series, document.getField("type")).isNull()
        first, last = (start, end) if root == PRICES else (parse_utc(interval.getField(x)) for x in ("start", "end"))
        return F.struct(known.alias("known"), months.alias("months"), micros.alias("micros"), start.alias("start"),
                        first.alias("first"), last.alias("last"), period.getField("Point").alias("points"))

    def valid(series: Column, point: Column) -> Column:
        position = docs.parse_position(point.getField("position"))
        instant = instant_from_parts(series["start"], series["months"], series["micros"], position - 1)
        return ((position >= 1) & docs.parse_number(point.getField(VALUES[root])).isNotNull()
                & (instant >= series["first"]) & (instant < series["last"]))

    # What a series' points share is computed once for the series.
    counts = F.transform(F.transform(document.getField("TimeSeries"), readable), lambda s: F.when(
        s["known"], F.size(F.filter(s["points"], lambda p: valid(s, p)))))
    return F.aggregate(F.filter(counts, lambda n: n > 0), F.lit(0).cast("long"), lambda total, n: total + n)


def read_objects(landed: DataFrame) -> DataFrame:
    """One row per distinct (object_name, content_type, body) with its ``outcome``.

    Adds ``metric``, ``points`` (valid ones of staged documents), the
    ``reason_code`` of an acknowledgement, and the parsed documents under their
    root names. ``outcome`` is the first that applies: ``unreadable``, ``no_data``,
    ``unknown_root``, ``bad_header``, ``no_points``, ``staged``.
    """
    xml = F.coalesce(F.col("content_type").contains("xml"), F.lit(False))
    converted = xml_to_json(F.when(xml, F.col("body")))
    # The converter runs before the rows are made distinct, so nothing can push it into later steps.
    bodies = landed.withColumn("converted", converted).groupBy("object_name", "content_type", "body").agg(
        F.min("landed_at").alias("landed_at"), F.first("converted").alias("converted"))
    read = bodies.withColumn("json", F.when(xml, F.col("converted")).when(is_json(F.col("body")), F.col("body")))
    rooted = read.withColumn("root", landing.root_name(F.col("json")))

    def parsed(root: str, schema: str) -> Column:
        text = F.when(F.col("root") == root, F.col("json"))
        return landing.parse_lenient(text, landing.stored_schema(schema)).getField(root)

    # Bodies are parsed in a step of their own: what follows refers to a document many times.
    trees = rooted.withColumns({
        GL: parsed(GL, landing.MARKET_DOCUMENT_SCHEMA), PRICES: parsed(PRICES, landing.PRICE_DOCUMENT_SCHEMA)})
    documents = trees.withColumns({
        root: F.when(F.col(root).isNotNull(), with_single_periods(F.col(root))) for root in (GL, PRICES)})

    def good_header(root: str) -> Column:
        document = F.col(root)
        interval = document.getField(INTERVALS[root])
        times = document.getField("createdDateTime"), interval.getField("start"), interval.getField("end")
        good = document.getField("mRID") != ""
        for time in times:
            good &= parse_utc(time).isNotNull()
        return F.coalesce(good, F.lit(False))

    is_gl = F.col("root") == GL
    counted = documents.withColumns({
        "headed": F.when(is_gl, good_header(GL)).otherwise(good_header(PRICES)),
        "valid": F.coalesce(F.when(is_gl, valid_points(F.col(GL), GL)).otherwise(valid_points(F.col(PRICES), PRICES)), F.lit(0))})
    outcome = (
        F.when(F.col("json").isNull(), "unreadable").when(F.col("root") == ACKNOWLEDGEMENT, "no_data")
        .when(~F.coalesce(F.col("root").isin(GL, PRICES), F.lit(False)), "unknown_root")
        .when(~F.col("headed"), "bad_header").when(F.col("valid") == 0, "no_points").otherwise("staged"))
    reasons = [F.get_json_object("json", f"$.{ACKNOWLEDGEMENT}.Reason{x}.code") for x in ("[0]", "")]
    judged = counted.withColumn("outcome", outcome)
    return judged.select(
        "object_name", key_metric(F.col("object_name")).alias("metric"), "outcome",
        F.when(F.col("outcome") == "staged", F.col("valid")).otherwise(0).cast("long").alias("points"),
        F.when(F.col("outcome") == "no_data", F.coalesce(*reasons)).alias("reason_code"),
        "content_type", "landed_at", "body", GL, PRICES)


OUTCOME_COLUMNS = ["object_name", "metric", "outcome", "points", "reason_code"]


def ingest_landings(spark: SparkSession, folder: str) -> DataFrame:
    """What an ingest run makes of every landed object."""
    return read_objects(read_table(spark, folder, "landed_bodies")).select(*OUTCOME_COLUMNS)


def staged_tables(objects: DataFrame) -> dict[str, DataFrame]:
    """The rows that read objects add to the three staging tables."""
    staged = objects.where(F.col("outcome") == "staged").select("object_name", "landed_at", GL, PRICES)
    points = docs.long_points(staged.where(F.col(GL).isNotNull()).drop(PRICES))
    rows = stage_rows(points)
    return {
        "generation": sinks.conform_to_staging(rows.where(F.col("area").isNotNull())),
        "load": load_by_instant(points.where(F.col("doc_type") == codes.DOC_LOAD)),
        "prices": price_rows(staged.where(F.col(PRICES).isNotNull()).drop(GL)),
    }


def run_ingest(spark: SparkSession, landed: DataFrame, root: str) -> dict[str, int]:
    """Stage the ``landed`` objects of one run; returns the number of objects by outcome.

    Appends to the tables ``generation``, ``load``, ``prices``, ``quarantine`` (the
    objects that were not staged, with their bodies) and ``outcomes`` under ``root``.
    Bodies are parsed once, into the checkpoint folder. ``outcomes`` is written
    last: a run that stopped has none there and can be repeated; readers of the
    staging tables take the newest row of a slot, so repeated rows do no harm.
    """
    checkpoint_dir(spark)
    objects = read_objects(landed).checkpoint()
    for name, rows in staged_tables(objects).items():
        rows.write.mode("append").parquet(f"{root}/{name}")
    objects.where(F.col("outcome") != "staged").drop(GL, PRICES).write.mode("append").parquet(f"{root}/quarantine")
    objects.select(*OUTCOME_COLUMNS, "landed_at").write.mode("append").parquet(f"{root}/outcomes")
    return {x.outcome: x["count"] for x in objects.groupBy("outcome").count().collect()}
