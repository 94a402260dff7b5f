"""Physical flows between areas, and load forecasts against the actual load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.functions.timefns import instant_from_parts, parse_utc, slot_hours, step_instant, step_parts
from gridseries.operators.documents import GL_ROOT, distinct_documents, long_points, parse_number, parse_position
from gridseries.plans.analytics import hourly_load, load_rows, load_table
from gridseries.sources.tables import read_table

FLOW_ROOT = "Publication_MarketDocument"
FLOW = "A11"
LOAD_FORECAST = "A65"
DAY_AHEAD = "A01"
NEWEST = ("revision", "created_at", "document_id")


def flow_points(landed: DataFrame) -> DataFrame:
    """Every point of every distinct flow document; ``reason`` says why one cannot be used, else it is null."""
    r = F.col(FLOW_ROOT)
    series = distinct_documents(landed, FLOW_ROOT).where(r.getField("type") == FLOW).select(
        "object_name", r.getField("mRID").alias("document_id"),
        r.getField("revisionNumber").try_cast("int").alias("revision"),
        parse_utc(r.getField("createdDateTime")).alias("created_at"),
        F.posexplode(r.getField("TimeSeries")).alias("series_idx", "s"))
    s = F.col("s")
    period = s.getField("Period")
    months, micros = step_parts(period.getField("resolution"))
    points = series.select(
        "object_name", *NEWEST, (F.col("series_idx") + 1).alias("series_pos"),
        s.getField("out_Domain.mRID").getField("#text").alias("from_area"),
        s.getField("in_Domain.mRID").getField("#text").alias("to_area"),
        period.getField("resolution").alias("resolution"), months.alias("months"), micros.alias("micros"),
        parse_utc(period.getField("timeInterval").getField("start")).alias("start"),
        parse_utc(period.getField("timeInterval").getField("end")).alias("end"),
        F.explode(period.getField("Point")).alias("p"))
    position = parse_position(F.col("p").getField("position"))
    amount = F.col("p").getField("quantity")
    timed = points.withColumns({
        "position": F.col("p").getField("position"), "quantity": parse_number(amount), "amount": amount,
        "measured_at": F.when(position >= 1, instant_from_parts(F.col("start"), F.col("months"), F.col("micros"), position - 1))})
    reason = (
        F.when(F.col("from_area").isNull() | F.col("to_area").isNull(), "missing_zone")
        .when(F.col("months").isNull(), "unknown_resolution")
        .when(~F.coalesce(F.col("measured_at") < F.col("end"), F.lit(False)), "bad_position")
        .when(F.col("amount").isNull(), "null_quantity")
        .when(F.col("quantity").isNull(), "bad_quantity"))
    return timed.withColumn("reason", reason).drop("p", "start", "end")


def net_flows(points: DataFrame) -> DataFrame:
    """Flow of each direction and instant from its newest document, and net of the opposite direction."""
    slot = ["from_area", "to_area", "measured_at"]
    step = F.struct("months", "micros", "resolution")
    of_document = points.where(F.col("reason").isNull()).groupBy(*slot, *NEWEST).agg(
        F.avg("quantity").alias("flow"), F.min(step).alias("step"))
    newest = of_document.groupBy(*slot).agg(F.max_by(F.struct("flow", "step"), F.struct(*NEWEST)).alias("b"))
    flows = newest.select(*slot, F.col("b.step.resolution").alias("resolution"), F.col("b.flow").alias("flow"))
    # Both directions of a border meet at one key.
    border = Window.partitionBy(F.least("from_area", "to_area"), F.greatest("from_area", "to_area"), "measured_at")
    up, down = F.col("from_area") <= F.col("to_area"), F.col("from_area") >= F.col("to_area")
    opposite = F.when(up, F.max(F.when(down, F.col("flow"))).over(border)).otherwise(F.max(F.when(up, F.col("flow"))).over(border))
    return flows.withColumn("net", F.col("flow") - F.coalesce(opposite, F.lit(0.0)))


def cross_border_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Physical flow between areas per time slot, in each direction and net."""
    return net_flows(flow_points(read_table(spark, folder, "flow_documents")))


def flow_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Flow points that cannot be used, with the first reason that applies."""
    points = flow_points(read_table(spark, folder, "flow_documents")).where(F.col("reason").isNotNull())
    return points.select("object_name", "document_id", "series_pos", "position", F.col("amount").alias("quantity"), "reason")


def forecast_errors(forecasts: DataFrame, load: DataFrame) -> DataFrame:
    """Each actual load beside the newest forecast that covers its instant.

    A forecast point covers one step of its resolution. Both sides meet on the
    area and the UTC hour, so the range check compares few rows.
    """
    end = step_instant(F.col("measured_at"), F.col("resolution"), F.lit(1))
    hour = F.expr("INTERVAL 1 HOUR")
    covering = forecasts.select("area", F.col("measured_at").alias("since"), end.alias("until"), "quantity", *NEWEST)
    by_hour = covering.withColumn("hour", F.explode(F.sequence(
        F.date_trunc("hour", "since"), F.date_trunc("hour", F.col("until") - F.expr("INTERVAL 1 MICROSECOND")), hour)))
    actual = load.select("area", "measured_at", "load", F.date_trunc("hour", "measured_at").alias("hour"))
    matched = actual.join(by_hour, ["area", "hour"]).where(
        (F.col("since") <= F.col("measured_at")) & (F.col("measured_at") < F.col("until")))
    of_document = matched.groupBy("area", "measured_at", "load", *NEWEST).agg(F.avg("quantity").alias("forecast"))
    newest = of_document.groupBy("area", "measured_at", "load").agg(F.max_by("forecast", F.struct(*NEWEST)).alias("forecast"))
    error = F.col("forecast") - F.col("load")
    return newest.withColumns({
        "error": error, "abs_pct_error": F.when(F.col("load") != 0, 100 * F.abs(error) / F.abs("load"))})


def load_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead load forecast against actual load per area and slot."""
    document = F.col(GL_ROOT)
    forecasts = read_table(spark, folder, "forecast_documents").where(
        (document.getField("type") == LOAD_FORECAST) & (document.getField("process.processType") == DAY_AHEAD))
    return forecast_errors(long_points(forecasts), load_table(spark, folder))


def import_shares(flows: DataFrame, load: DataFrame) -> DataFrame:
    """Imports, exports and net import of each area and hour beside its load.

    Every flow is entered twice, as an export of one area and an import of the
    other, so the entries of both sides of a border cancel out. ``load`` has
    ``load_mwh`` per area and hour. Flows from an area to itself do not count.
    """
    energy = F.col("flow") * slot_hours(F.col("measured_at"), F.col("resolution"))
    none = F.lit(0.0)
    entries = flows.where(F.col("from_area") != F.col("to_area")).select(
        F.date_trunc("hour", "measured_at").alias("hour"), F.inline(F.array(
            F.struct(F.col("to_area").alias("area"), energy.alias("import"), none.alias("export")),
            F.struct(F.col("from_area").alias("area"), none.alias("import"), energy.alias("export")))))
    traded = entries.groupBy("area", "hour").agg(F.sum("import").alias("import_mwh"), F.sum("export").alias("export_mwh"))
    net = F.col("import_mwh") - F.col("export_mwh")
    return load.where(F.col("load_mwh").isNotNull()).join(traded, ["area", "hour"]).select(
        "area", "hour", "load_mwh", "import_mwh", "export_mwh", net.alias("net_import_mwh"),
        F.when(F.col("load_mwh") != 0, net / F.col("load_mwh")).alias("import_share"))


def import_share_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """How far each area depends on its neighbours, per hour."""
    return import_shares(cross_border_flows(spark, folder), hourly_load(load_rows(spark, folder)))
